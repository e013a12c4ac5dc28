"""Recover rows from logs that the load rejects.

A single truncated line or unknown column causes a whole log to be rejected. Its rows are returned
here to be reviewed and appended manually; nothing is loaded. A log whose path lacks its line or
doser has to be renamed instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_position,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    get,
    isnotnull,
    lag,
    last,
    lit,
    map_from_entries,
    map_keys,
    sequence,
    size,
    struct,
    transform,
    when,
)

from doselake.formats import PRODUCTION, PROGRAM_CELLS, SEAM_CELLS, LogKind
from doselake.functions import layout, paths
from doselake.learning.layouts import (
    has_unknown_layout,
    train_field_model,
    get_logged_columns,
    map_cells_to_columns,
)
from doselake.operators import blocks
from doselake.operators.joins import Lookup
from doselake.operators.logs import LogSet
from doselake.sources.tables import read_landing_lines
from doselake.workspace import materialize


def build_record_layouts(mapping_df: DataFrame) -> DataFrame:
    """Return each mapped log's ``content_kind`` and ``slots``, one per record a line can hold.

    A slot lists the cell position of each logged column, or null if the log lacks that column.
    """

    def get_column_index(kind: LogKind) -> Column:
        return (
            array_position(lit(list(get_logged_columns(kind))), col("column_name")) - 1
        )

    index = col("index")
    position_window = Window.partitionBy("file_path").orderBy("position")
    starts_new_slot = index <= lag(index).over(position_window)
    # Forward-fill the program cell positions from the last slot that had any.
    program_positions = when(array_min(map_keys("own")) < PROGRAM_CELLS, col("own"))

    def get_cell_position(column_index: Column) -> Column:
        is_program_cell = (col("kind") == PRODUCTION.name) & (
            column_index < PROGRAM_CELLS
        )
        return when(is_program_cell, col("program")).otherwise(col("own"))[column_index]

    last_index = paths.map_by_kind(
        col("kind"), lambda kind: len(get_logged_columns(kind)) - 1
    )
    return (
        mapping_df.dropna(subset=["column_name"])
        .withColumn("index", paths.map_by_kind(col("kind"), get_column_index))
        .withColumn("starts_over", starts_new_slot)
        .withColumn("slot", count_if("starts_over").over(position_window))
        .groupBy("file_path", "kind", "slot")
        .agg(
            F.min("position").alias("position"),
            map_from_entries(collect_list(struct("index", "position"))).alias("own"),
        )
        .withColumn(
            "program", last(program_positions, ignorenulls=True).over(position_window)
        )
        .withColumn(
            "positions", transform(sequence(lit(0), last_index), get_cell_position)
        )
        .groupBy("file_path", col("kind").alias("content_kind"))
        .agg(collect_list("positions").alias("slots"))
    )


def extract_mapped_records(logs: LogSet, mapping_df: DataFrame) -> DataFrame:
    """Parse the logs using ``mapping_df`` and return the complete, non-empty records."""
    line_counts_df = logs.logs.select("file_path", col("n_lines").alias("weight"))
    layout_lookup = Lookup.of(
        build_record_layouts(mapping_df).join(line_counts_df, "file_path"),
        ["file_path"],
        "weight",
    )
    slot_cells = transform(
        "positions", lambda position: coalesce(get("cells", position), lit(""))
    )
    is_production = col("content_kind") == PRODUCTION.name
    has_seam = (
        layout.is_non_empty("program")
        & layout.is_non_empty("seam")
        & isnotnull("doser")
    )
    return (
        layout_lookup.attach(logs.data_lines())
        .withColumn("positions", explode("slots"))
        .where(array_max("positions") < size("cells"))
        .withColumn("group", slot_cells)
        .withColumns(
            {
                "kind": col("content_kind"),
                "doser": paths.extract_doser(paths.extract_file_name()),
                "width": size("group"),
                "program": F.slice("group", 1, PROGRAM_CELLS),
                "seam": F.slice("group", PROGRAM_CELLS + 1, SEAM_CELLS),
            }
        )
        .where(when(is_production, has_seam).otherwise(layout.is_non_empty("group")))
        .withColumn(
            "record",
            when(is_production, blocks.seam_record()).otherwise(blocks.group_record()),
        )
    )


def salvage_rows(logs: LogSet) -> DataFrame:
    """Return the usable rows of invalid logs as ``row_text``, with the method used in ``read_by``.

    In a log with a truncated seam, the complete seams are parsed using the header and are reliable.
    A log with an unusable header is parsed by content, using a layout learned from the valid logs.
    ``may_be_header`` flags rows from a line without digits, which may be a misplaced header.
    """
    checked_logs = logs.described_by(materialize(logs.checked()))

    def filter_by_sole_defect(*defect_names: str) -> LogSet:
        return checked_logs.where(
            (size("defects") == 1) & get("defects", 0).isin(*defect_names)
        )

    def format_output(records_df: DataFrame, method: str) -> DataFrame:
        return records_df.select(
            "file_path",
            col("place").alias("line_no"),
            "kind",
            lit(method).alias("read_by"),
            layout.join_cells("record").alias("row_text"),
            (~col("line_text").rlike("[0-9]")).alias("may_be_header"),
        )

    complete_seams_df = (
        filter_by_sole_defect("cut_seam")
        .records(PRODUCTION)
        .where(~blocks.is_truncated_seam())
    )
    unknown_layout_logs = filter_by_sole_defect("bad_header", "bad_width")
    training_logs = checked_logs.where((size("defects") == 0) & ~has_unknown_layout())
    mapping_df = map_cells_to_columns(
        unknown_layout_logs, train_field_model(training_logs)
    )
    recovered_df = extract_mapped_records(unknown_layout_logs, mapping_df)
    return format_output(complete_seams_df, "header").union(
        format_output(recovered_df, "content")
    )


def salvage_refused_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the usable rows of the logs that a load would reject, to be reviewed and appended."""
    return salvage_rows(LogSet.read(read_landing_lines(spark, data_dir)))
