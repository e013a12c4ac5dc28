"""Individual load stages, each run over all pending files in ``data_dir``.

Use these to inspect the intermediate result of each step when a row is wrong or missing.
Invalid logs are included unless a stage states otherwise.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    explode,
    inline_outer,
    lit,
    posexplode,
    when,
)

from doselake.formats import (
    FLAT_KINDS,
    KINDS,
    PRODUCTION,
    PROGRAM_LABEL,
    SEAM_LABEL,
    LogKind,
)
from doselake.functions import layout, paths
from doselake.operators import blocks
from doselake.operators.logs import LogSet, filter_log_lines
from doselake.operators.quality import count_record_slots
from doselake.sources.tables import read_landing_lines, read_table
from doselake.sources.tree import open_tree, restore_tree, with_line_numbers
from doselake.workspace import new_temp_path


def scan_log_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the file tree and read back the numbered lines of files two folders deep."""
    root = new_temp_path(spark, "source")
    restore_tree(read_table(spark, data_dir, "landing_lines"), root)
    return with_line_numbers(open_tree(spark, root, paths.is_in_line_folder()).lines)


def route_log_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log kind of each file whose path identifies it as a log."""
    files_df = read_table(spark, data_dir, "landing_files")
    return files_df.where(paths.is_log()).select(
        "file_path", paths.kind().alias("kind")
    )


def path_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the three path segments and the line number of each file two folders deep."""
    files_df = read_table(spark, data_dir, "landing_files")
    return files_df.where(paths.has_log_depth()).select(
        "file_path",
        paths.extract_date_dir().alias("date_dir"),
        paths.folder().alias("folder"),
        paths.extract_file_name().alias("file_name"),
        paths.line_number().alias("line_number"),
    )


def doser_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the doser number from each production file name, or null if it is absent."""
    production_df = route_log_kind(spark, data_dir).where(
        col("kind") == PRODUCTION.name
    )
    return production_df.select("file_path", paths.doser().alias("doser"))


def file_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the header of each log."""
    return _read_headers(spark, data_dir, KINDS).select("file_path", "header")


def infer_group_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each flat log's group width from its header, or null if it cannot be inferred."""
    return _read_headers(spark, data_dir, FLAT_KINDS).select(
        "file_path", "kind", "width"
    )


def marker_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zero-based positions of the program and seam labels in each production header."""
    positions_by_label = create_map(
        lit(PROGRAM_LABEL), "program_positions", lit(SEAM_LABEL), "seam_positions"
    )
    return (
        _read_headers(spark, data_dir, (PRODUCTION,))
        .select("file_path", explode(positions_by_label).alias("label", "positions"))
        .select("file_path", "label", explode("positions").alias("position"))
    )


def assign_seams_to_programs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each seam position with its parent program's position, omitting orphan seams."""
    # A non-outer generator would make Catalyst recompute the whole layout in an inferred filter.
    return (
        _read_headers(spark, data_dir, (PRODUCTION,))
        .select(
            "file_path", inline_outer("programs").alias("program_position", "seams")
        )
        .select(
            "file_path", "program_position", explode("seams").alias("seam_position")
        )
    )


def drop_header_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data lines of each log, excluding the header and any repeats of it."""
    return _select_with_line_no(
        _read_logs(spark, data_dir, KINDS).data_lines(), "line_text"
    )


def split_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per data cell, including blank ones, with its zero-based position."""
    lines_df = _read_logs(spark, data_dir, KINDS).data_lines()
    return _select_with_line_no(lines_df, posexplode("cells").alias("position", "cell"))


def unpivot_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per complete group in the flat logs, including empty groups."""
    groups_df = _read_logs(spark, data_dir, FLAT_KINDS).groups()
    return _select_with_line_no(
        groups_df, "position", layout.join_cells("group").alias("cells")
    )


def explode_programs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per program slot of each production data line, including empty slots."""
    programs_df = _read_logs(spark, data_dir, (PRODUCTION,)).programs()
    return _select_with_line_no(
        programs_df, "program_slot", layout.join_cells("program").alias("program_cells")
    )


def explode_seams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per seam slot (even if empty) of each non-empty program, with its cells."""
    return _select_with_line_no(
        _read_logs(spark, data_dir, (PRODUCTION,)).seams(),
        "program_slot",
        "seam_slot",
        layout.join_cells("program").alias("program_cells"),
        layout.join_cells("seam").alias("seam_cells"),
    )


def filter_empty_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each group, program and seam the load drops and counts as empty."""
    logs = _read_logs(spark, data_dir, KINDS)
    empty_groups_df = logs.groups().where(~col("is_filled"))
    slots_df = blocks.explode_seam_slots(logs.programs(), keep_bare=True)
    empty_slots_df = _select_with_line_no(
        slots_df.where(~(col("program_filled") & col("is_filled"))),
        coalesce("position", "owner.position").alias("position"),
        when(col("program_filled"), "seam").otherwise("program").alias("block"),
    )
    return _select_with_line_no(
        empty_groups_df, "position", lit("group").alias("block")
    ).unionByName(empty_slots_df)


def count_empty_seams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the empty seams per production log and distinct ``program_cells`` value."""
    counts_df = count_record_slots(_read_logs(spark, data_dir, (PRODUCTION,))).dropna(
        subset=["program_cells"]
    )
    return counts_df.select(
        "file_path", "program_cells", col("n_empty").alias("n_empty_seams")
    )


def tag_source_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid logs' records, prefixed with the line and doser from the path, with lineage."""
    valid_logs = _read_logs(spark, data_dir, KINDS).sound()
    record = layout.join_cells("record").alias("record")
    tagged_dfs = (
        _select_with_line_no(valid_logs.records(kind), "position", "kind", record)
        for kind in KINDS
    )
    return reduce(DataFrame.unionByName, tagged_dfs)


def bind_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each record of the valid logs to its target table's columns, with lineage.

    Columns that belong to the other tables are null.
    """
    valid_logs = _read_logs(spark, data_dir, KINDS).sound()

    def apply_schema(kind: LogKind) -> DataFrame:
        df = valid_logs.rows(kind, keep=["file_path", "place", "position", "kind"])
        return _select_with_line_no(df, "position", "kind", *kind.columns)

    return reduce(
        lambda left, right: left.unionByName(right, True), map(apply_schema, KINDS)
    )


def _read_headers(
    spark: SparkSession, data_dir: str, kinds: tuple[LogKind, ...]
) -> DataFrame:
    lines_df = filter_log_lines(read_landing_lines(spark, data_dir), kinds)
    return blocks.with_layout(
        blocks.with_source_columns(blocks.extract_headers(lines_df))
    )


def _read_logs(
    spark: SparkSession, data_dir: str, kinds: tuple[LogKind, ...]
) -> LogSet:
    return LogSet.read(read_landing_lines(spark, data_dir), kinds)


def _select_with_line_no(lines: DataFrame, *columns) -> DataFrame:
    return lines.select("file_path", col("place").alias("line_no"), *columns)
