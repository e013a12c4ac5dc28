"""Data quality audits of the logs in the landing area: defects, empty slots and silent data loss."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_prepend,
    array_size,
    col,
    concat,
    count,
    count_if,
    exists,
    explode,
    flatten,
    get,
    inline,
    isnotnull,
    lit,
    struct,
    transform,
    when,
    zeroifnull,
)

from doselake.formats import (
    FLAT_KINDS,
    PRODUCTION,
    PROGRAM_CELLS,
    PROGRAM_LABEL,
    SEAM_CELLS,
    SEAM_LABEL,
)
from doselake.functions import layout
from doselake.operators import blocks
from doselake.operators.logs import LogSet, filter_log_lines, malformed_block_defect
from doselake.sinks.versioned import replace_table
from doselake.sources.tables import read_landing_lines
from doselake.workspace import new_temp_path


def list_defects_by_log(logs: LogSet) -> DataFrame:
    """Return one row per log and defect, with the count and first line of any malformed blocks."""
    is_block_defect = col("defect") == malformed_block_defect()
    return (
        logs.checked()
        .withColumn("defect", explode("defects"))
        .select(
            "file_path",
            "kind",
            "defect",
            when(is_block_defect, col("n_misfits")).alias("n_blocks"),
            when(is_block_defect, col("first_place")).alias("first_line_no"),
        )
    )


def find_malformed_records(logs: LogSet) -> DataFrame:
    """Return the raw cells and location of filled groups of the wrong width and truncated seams."""
    return logs.misfits().select(
        "file_path",
        col("place").alias("line_no"),
        "position",
        malformed_block_defect().alias("defect"),
        F.size("block").alias("n_cells"),
        layout.join_cells("block").alias("cells"),
    )


def reconcile_group_counts(logs: LogSet) -> DataFrame:
    """Count the lines and the empty and filled groups of each flat log with a known width."""
    logs_with_width = logs.where(isnotnull("width"))
    counts = (
        blocks.explode_groups(logs_with_width.data_lines(FLAT_KINDS), keep_bare=True)
        .groupBy("file_path")
        .agg(
            count_if(zeroifnull("position") == 0).alias("n_data_lines"),
            count("position").alias("n_groups"),
            count_if("is_filled").alias("n_filled"),
        )
    )
    return (
        logs_with_width.logs.join(counts, "file_path", "left")
        .fillna(0)
        .select(
            "file_path",
            "kind",
            "width",
            (col("n_lines") - 1 - col("n_data_lines")).alias("n_repeated_headers"),
            "n_data_lines",
            "n_groups",
            (col("n_groups") - col("n_filled")).alias("n_empty"),
            "n_filled",
        )
    )


def reconcile_program_counts(logs: LogSet) -> DataFrame:
    """Count the lines and the empty and filled program and seam slots of each production log."""
    programs = blocks.explode_program_slots(
        logs.data_lines([PRODUCTION]), keep_bare=True
    )
    is_first_in_program = zeroifnull("seam_slot") <= 1
    is_first_in_line = is_first_in_program & (zeroifnull("program_slot") <= 1)
    counts = (
        blocks.explode_seam_slots(programs, keep_bare=True)
        .groupBy("file_path")
        .agg(
            count_if(is_first_in_line).alias("n_data_lines"),
            count_if(is_first_in_program & isnotnull("program_slot")).alias(
                "n_programs"
            ),
            count_if(~col("program_filled")).alias("n_empty_programs"),
            count("seam_slot").alias("n_seams"),
            count_if(~col("is_filled")).alias("n_empty_seams"),
            count_if("is_filled").alias("n_filled_seams"),
        )
    )
    production_logs = logs.logs.where(col("kind") == PRODUCTION.name).select(
        "file_path"
    )
    return production_logs.join(counts, "file_path", "left").fillna(0)


def map_labels_to_slots(lines: DataFrame) -> DataFrame:
    """Map each program and seam label in the production headers to its slot numbers."""
    headers = blocks.extract_headers(filter_log_lines(lines, [PRODUCTION]))

    def build_entry(
        position: Column, label: str, program_slot=None, seam_slot=None
    ) -> Column:
        return struct(
            position.alias("position"),
            lit(label).alias("label"),
            lit(program_slot).cast("int").alias("program_slot"),
            lit(seam_slot).cast("int").alias("seam_slot"),
        )

    def build_program_entries(program: Column, program_index: Column) -> Column:
        seams = transform(
            program.seams,
            lambda pos, i: build_entry(pos, SEAM_LABEL, program_index + 1, i + 1),
        )
        return array_prepend(
            seams, build_entry(program.position, PROGRAM_LABEL, program_index + 1)
        )

    program_entries = flatten(transform("programs", build_program_entries))
    orphan_entries = transform(
        _orphan_seam_positions(), lambda pos: build_entry(pos, SEAM_LABEL)
    )
    layouts = blocks.with_layout(blocks.with_source_columns(headers))
    return layouts.select("file_path", inline(concat(program_entries, orphan_entries)))


def summarize_empty_slots(valid_logs: LogSet) -> DataFrame:
    """Count how often and in how many logs each seam slot was empty, per doser and program.

    Slots that were never empty are omitted.
    """
    slot_key = ["line_number", "doser", "program", "seam_slot"]
    return (
        valid_logs.seams()
        .withColumn("program", get("program", 0))
        .groupBy(*slot_key, "file_path")
        .agg(
            count("*").alias("in_log"),
            count_if(~col("is_filled")).alias("empty_in_log"),
        )
        .groupBy(*slot_key)
        .agg(
            F.sum("in_log").alias("n_slots"),
            F.sum("empty_in_log").alias("n_empty"),
            count_if(col("empty_in_log") > 0).alias("n_logs"),
        )
        .where(col("n_empty") > 0)
        .withColumn("never_filled", col("n_empty") == col("n_slots"))
    )


def find_silent_data_loss(valid_logs: LogSet) -> DataFrame:
    """Count the content that is written to neither a table nor a report, per log and reason."""

    def is_filled(position: Column, size: Column | int) -> Column:
        return layout.is_non_empty(layout.slice_block("cells", position, size))

    def count_filled_seams(positions: Column) -> Column:
        return array_size(F.filter(positions, lambda pos: is_filled(pos, SEAM_CELLS)))

    empty_programs = F.filter(
        "programs", lambda program: ~is_filled(program.position, PROGRAM_CELLS)
    )
    programs_without_seams = F.filter(
        "programs",
        lambda program: is_filled(program.position, PROGRAM_CELLS)
        & ~exists(program.seams, lambda pos: is_filled(pos, SEAM_CELLS)),
    )
    partial_group_start = F.size("cells") - F.size("cells") % col("width")
    losses = {
        "tail": layout.get_trailing_text("line_text") != "",
        "partial_group": is_filled(partial_group_start, col("width")),
        "seam_of_empty_program": count_filled_seams(flatten(empty_programs.seams)),
        "unowned_seam": count_filled_seams(_orphan_seam_positions()),
        "program_without_seam": array_size(programs_without_seams),
    }
    return (
        valid_logs.data_lines()
        .select(
            "file_path",
            "place",
            *(n.cast("int").alias(reason) for reason, n in losses.items())
        )
        .unpivot(["file_path", "place"], list(losses), "reason", "on_line")
        .where(col("on_line") > 0)
        .groupBy("file_path", "reason")
        .agg(F.sum("on_line").alias("n_lost"), F.min("place").alias("first_line_no"))
    )


def _orphan_seam_positions() -> Column:
    return array_except("seam_positions", flatten("programs.seams"))


def validate_landing_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each log in the landing area that a load would reject, with its defects."""
    return list_defects_by_log(LogSet.read(read_landing_lines(spark, data_dir)))


def quarantine_bad_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write malformed records to a quarantine table in ``out_dir`` for repair."""
    malformed_records = find_malformed_records(
        LogSet.read(read_landing_lines(spark, data_dir))
    )
    return replace_table(
        malformed_records, out_dir or new_temp_path(spark, "quarantine")
    )


def count_empty_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flat log's group width and its counts of filled and empty record slots."""
    return reconcile_group_counts(
        LogSet.read(read_landing_lines(spark, data_dir), FLAT_KINDS)
    )


def count_empty_programs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the filled and empty program and seam slots of each production log."""
    return reconcile_program_counts(
        LogSet.read(read_landing_lines(spark, data_dir), [PRODUCTION])
    )


def production_log_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the program and seam positions per production header, and each seam's program."""
    return map_labels_to_slots(read_landing_lines(spark, data_dir))


def empty_seams_by_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize empty seam slots, distinguishing never-used slots from occasionally skipped ones."""
    return summarize_empty_slots(
        LogSet.read(read_landing_lines(spark, data_dir), [PRODUCTION]).sound()
    )


def silent_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the data that loading the valid logs would drop without an error or a report."""
    return find_silent_data_loss(
        LogSet.read(read_landing_lines(spark, data_dir)).sound()
    )
