"""Table maintenance jobs: merging, deduplicating reruns, type casting and exporting.

Inputs are never modified. Each job writes under its ``out_dir``, which defaults to a new directory
in the shared workspace.
"""

from collections.abc import Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    length,
    lit,
    nvl2,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from doselake.formats import CONFIG, KINDS, MALFUNCTION, PRODUCTION, LogKind
from doselake.functions.cells import serialize_cells
from doselake.functions.times import to_utc_date
from doselake.operators.fingerprints import compute_fingerprints
from doselake.operators.joins import Lookup, with_group_aggregates
from doselake.operators.logs import LogSet
from doselake.operators.merges import insert_missing, upsert
from doselake.operators.records import PRESSURE_FIELDS, SEAMS_VIEW, VOLUME_FIELDS
from doselake.session import run_concurrently
from doselake.sinks.delimited import append_delimited, append_partitions, read_delimited
from doselake.sinks.named import TABLE_NAMES, register_delimited
from doselake.sinks.versioned import replace_table
from doselake.sources.tables import read_landing_lines, read_table, read_tables
from doselake.sources.waves import assign_wave
from doselake.workspace import materialize, new_temp_path, materialize_as_parquet

# Merge keys for parameter changes and seams, so that a correction replaces the original row.
CHANGE_KEY = ("prod_doser_line_number", "prod_doser_mesg_num")
RUN_KEY = ("prod_line_number", "prod_doser_id", "prod_seam_progm_num", "prod_seam_dt")
SEAM_KEY = (*RUN_KEY, "prod_seam_num")

PROGRAM_VOLUMES = ("program_set_volume", "program_actual_volume")
PARSED_FIELDS = (*PROGRAM_VOLUMES, "run_time", *VOLUME_FIELDS, *PRESSURE_FIELDS)
TYPED_FIELDS = (
    *("doser", "program", *PROGRAM_VOLUMES, "program_status", "run_time"),
    *("seam", "seam_status", *VOLUME_FIELDS, *PRESSURE_FIELDS),
)


def convert_blanks_to_nulls(df: DataFrame, kind: LogKind) -> DataFrame:
    """Replace empty strings in log rows with nulls to match the history tables."""
    return df.replace("", None, subset=list(kind.columns))


def upsert_logs(
    history: DataFrame,
    files: DataFrame,
    lines: DataFrame,
    kind: LogKind,
    key: Sequence[str],
    out_dir: str,
    together: Sequence[str] = (),
) -> DataFrame:
    """Upsert the valid logs of a kind into its history, keeping the latest version by arrival.

    The result is written to ``merged``. Rows on either side with a null key column cannot be
    matched and are written to ``incomplete_keys``. For ``together``, see ``upsert``.
    """
    arrival_order = ["arrived_at", "file_path", "place", "position"]
    logs = LogSet.read(lines, [kind], details=files).sound()
    source = materialize_as_parquet(
        convert_blanks_to_nulls(logs.rows(kind, keep=arrival_order), kind)
    )
    has_null_key = reduce(or_, map(isnull, key))
    all_rows = history.unionByName(source, allowMissingColumns=True)
    merged = upsert(
        history.where(~has_null_key),
        source.where(~has_null_key),
        key,
        target_order=["loaded_at"],
        source_order=arrival_order,
        together=together,
    )
    merged_table, _ = run_concurrently(
        history.sparkSession,
        partial(replace_table, merged, f"{out_dir}/merged"),
        partial(
            replace_table, all_rows.where(has_null_key), f"{out_dir}/incomplete_keys"
        ),
    )
    return merged_table


def detect_rerun_loads(history: DataFrame, kind: LogKind) -> DataFrame:
    """Return one row per line and ``loaded_at``, flagging exact duplicates of an earlier load."""
    rows = history.withColumn("line_number", col(kind.columns[0]))
    loads = materialize(
        compute_fingerprints(
            rows, ["line_number", "loaded_at"], serialize_cells(kind.columns)
        )
    )
    dedup_keys = ["line_number", "n_rows", "fingerprint"]
    return with_group_aggregates(
        loads, dedup_keys, first_loaded_at=F.min("loaded_at")
    ).select(
        "line_number",
        "loaded_at",
        "n_rows",
        "first_loaded_at",
        (col("first_loaded_at") < col("loaded_at")).alias("is_rerun"),
    )


def drop_rerun_rows(history: DataFrame, kind: LogKind, loads: DataFrame) -> DataFrame:
    """Drop the history rows that belong to ``loads`` flagged as reruns."""
    line_col = kind.columns[0]
    reruns = loads.where("is_rerun").select(
        col("line_number").alias(line_col), "loaded_at", "n_rows"
    )
    deduplicated = Lookup.of(reruns, [line_col, "loaded_at"], "n_rows").attach(
        history, "left_anti"
    )
    return deduplicated.select(*history.columns)


def parse_seam_records(history: DataFrame) -> DataFrame:
    """Parse typed seam records, keeping the original text in ``raw`` if any cell fails to parse."""
    parsed = SEAMS_VIEW.records_by(
        history, "run_date", keep=[*TYPED_FIELDS, *SEAMS_VIEW.cells]
    )
    failures = (
        isnull(name) & isnotnull(SEAMS_VIEW.cell_of(name)) for name in PARSED_FIELDS
    )
    return parsed.withColumn(
        "n_unreadable", sum(failed.cast("int") for failed in failures)
    ).select(
        "line_number",
        *TYPED_FIELDS,
        "n_unreadable",
        to_utc_date("run_time").alias("run_date"),
        when(col("n_unreadable") > 0, struct(*SEAMS_VIEW.cells)).alias("raw"),
    )


def merge_new_malfunctions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert the pending malfunction messages that are not already in the history."""
    history = read_table(spark, data_dir, "malfunction_history").select(
        *MALFUNCTION.columns
    )
    logs = LogSet.read(read_landing_lines(spark, data_dir), [MALFUNCTION]).sound()
    merged = insert_missing(
        history, convert_blanks_to_nulls(logs.rows(MALFUNCTION), MALFUNCTION)
    )
    return replace_table(
        merged, f"{out_dir or new_temp_path(spark, 'malfunctions')}/merged"
    )


def upsert_config_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert pending parameter changes into the history, keeping each message's latest version."""
    history, files = read_tables(spark, data_dir, "config_history", "landing_files")
    lines = read_landing_lines(spark, data_dir)
    out_dir = out_dir or new_temp_path(spark, "changes")
    return upsert_logs(history, files, lines, CONFIG, CHANGE_KEY, out_dir)


def upsert_production_seams(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert pending seams into the history; redelivered and corrected seams replace old rows."""
    history, files = read_tables(spark, data_dir, "seam_history", "landing_files")
    lines = read_landing_lines(spark, data_dir)
    out_dir = out_dir or new_temp_path(spark, "seams")
    return upsert_logs(
        history, files, lines, PRODUCTION, SEAM_KEY, out_dir, together=RUN_KEY
    )


def remove_rerun_loads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the seam history to ``seams`` without rerun loads, and return a row for every load."""
    history = read_table(spark, data_dir, "seam_history")
    loads = detect_rerun_loads(history, PRODUCTION)
    out_dir = out_dir or new_temp_path(spark, "seams")
    replace_table(drop_rerun_rows(history, PRODUCTION, loads), f"{out_dir}/seams")
    return loads


def typed_seam_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compact the seam history into a deduplicated ``typed`` table, partitioned by date.

    The table is shuffled and written once, including a mostly null ``raw`` column with the text of
    records that have unparseable cells. Those records are then copied from it to ``unreadable``.
    """
    out_dir = out_dir or new_temp_path(spark, "seams")
    rows = parse_seam_records(read_table(spark, data_dir, "seam_history"))
    typed = replace_table(
        rows, f"{out_dir}/typed", partition_by=["run_date"], rebalance=False
    )
    replace_table(
        typed.where(col("n_unreadable") > 0).select("raw.*"), f"{out_dir}/unreadable"
    )
    return typed.drop("raw")


def append_delimited_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, appends: int = 2
) -> DataFrame:
    """Export the config history as delimited text, oldest loads first, and read it all back."""
    out_dir = out_dir or new_temp_path(spark, "config-table")
    history = read_table(spark, data_dir, "config_history")
    batch_col = assign_wave(history, unix_micros("loaded_at"), appends)
    for batch_id in range(appends):
        append_delimited(
            history.where(batch_col == batch_id).select(*CONFIG.columns),
            out_dir,
            batch_id,
        )
    return read_delimited(spark, out_dir, CONFIG.columns)


def publish_catalog_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the history tables by load date, register them in the catalog, and profile them.

    Each table's latest partition is appended after registration to simulate an incremental load.
    Profiling reads the tables through the catalog.
    """
    out_dir = out_dir or new_temp_path(spark, "published")

    def publish_table(kind: LogKind, history_table: str) -> DataFrame:
        name = TABLE_NAMES[kind]
        rows = read_table(spark, data_dir, history_table).select(
            *kind.columns, to_utc_date("loaded_at").alias("load_date")
        )
        is_latest = col("load_date") == lit(rows.agg(F.max("load_date")).first()[0])
        for batch_df in (rows.where(~is_latest), rows.where(is_latest)):
            append_partitions(batch_df, f"{out_dir}/{name}", "load_date")
            register_delimited(
                spark, name, f"{out_dir}/{name}", kind.columns, "load_date date"
            )
        cells = spark.table(name).unpivot(
            "load_date", list(kind.columns), "column_name", "cell"
        )
        return cells.withColumn("table_name", lit(name))

    histories = ("malfunction_history", "config_history", "seam_history")
    tables = run_concurrently(
        spark, *(partial(publish_table, *pair) for pair in zip(KINDS, histories))
    )
    group_keys = ["table_name", "load_date", "column_name"]
    # Pre-aggregate by value to shrink the input to the sort that min/max on strings requires.
    return (
        reduce(DataFrame.union, tables)
        .groupBy(*group_keys, "cell")
        .count()
        .groupBy(*group_keys)
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(nvl2("cell", "count", lit(0))).alias("n_filled"),
            F.sum(zeroifnull(length("cell")) * col("count")).alias("total_length"),
            F.min("cell").alias("min_value"),
            F.max("cell").alias("max_value"),
        )
    )
