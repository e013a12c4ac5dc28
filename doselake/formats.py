"""Formats of the three kinds of doser log, and of the tables and reports derived from them.

Every value here is dictated by the controllers or by downstream consumers of the tables and reports.
"""

from dataclasses import dataclass

# Terminates every cell of a log line, and separates the cells of a table row.
DELIMITER = ";"

# Header labels that start a production log's blocks, and the block sizes in cells.
PROGRAM_LABEL = "Program number"
SEAM_LABEL = "Seam number"
PROGRAM_CELLS = 5
SEAM_CELLS = 8

# Report line for a program with empty seams, formatted with the program's cells and the count.
EMPTY_SEAMS_TEMPLATE = "Program Details:::\t%s\t:::---%d\tempty seams detected"


@dataclass(frozen=True)
class LogKind:
    """Format definition for one kind of log.

    Attributes:
        name: Identifier of the kind in query results.
        path_token: Substring that identifies a path as a log of this kind.
        report_suffix: Suffix of its quality report file names, before the timestamp.
        total_wording: Template for the last line of its quality report.
        columns: Column names of its table, all of string type.
    """

    name: str
    path_token: str
    report_suffix: str
    total_wording: str
    columns: tuple[str, ...]


MALFUNCTION = LogKind(
    name="malfunction",
    path_token="BALogFile",
    report_suffix="BALog",
    total_wording="Number of Malfunction details missing:\t%d",
    columns=(
        "prod_doser_line_number",
        "prod_doser_malf_mesg_num",
        "prod_doser_malf_dt",
        "prod_doser_number",
        "prod_doser_malf_mesg_typ",
        "prod_doser_malf_mesg_txt",
        "prod_doser_malf_usr",
    ),
)

CONFIG = LogKind(
    name="config",
    path_token="DosKonfigLog",
    report_suffix="DosLog",
    total_wording="Number of Doser configuration details missing:\t%d",
    columns=(
        "prod_doser_line_number",
        "prod_doser_mesg_num",
        "prod_doser_config_dt",
        "prod_doser_number",
        "prod_doser_part",
        "prod_doser_paramt_type",
        "prod_doser_org_val",
        "prod_doser_mod_val",
        "prod_doser_user",
        "prod_doser_commt",
    ),
)

PRODUCTION = LogKind(
    name="production",
    path_token="MasterPrgLog",
    report_suffix="seamLog",
    total_wording="Number of Empty Programs:\t%d",
    columns=(
        "prod_line_number",
        "prod_doser_id",
        "prod_seam_progm_num",
        "prod_seam_progm_sp_vol",
        "prod_seam_progm_act_vol",
        "prod_seam_progm_stat",
        "prod_seam_dt",
        "prod_seam_num",
        "prod_seam_stat",
        "prod_seam_sp_vol",
        "prod_seam_act_vol",
        "prod_seam_presu_max_sp",
        "prod_seam_presu_max_act",
        "prod_seam_presu_min_sp",
        "prod_seam_presu_min_act",
    ),
)

# In precedence order: a path that contains several tokens gets the first matching kind.
KINDS = (MALFUNCTION, CONFIG, PRODUCTION)

# Kinds whose lines repeat one group of cells; production lines nest seams in programs.
FLAT_KINDS = (MALFUNCTION, CONFIG)
