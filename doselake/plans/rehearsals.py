"""Dry runs of the load jobs against a snapshot of the landing directory.

Each restores the snapshot in ``data_dir`` as files in a new shared directory, runs the real job on
them and returns its output. Use them to test a delivery or a restart without touching live tables.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    zeroifnull,
)

from doselake.files import list_files
from doselake.formats import (
    CONFIG,
    DELIMITER,
    FLAT_KINDS,
    KINDS,
    MALFUNCTION,
    PRODUCTION,
    LogKind,
)
from doselake.operators.logs import LogSet, filter_log_lines
from doselake.operators.quality import Inspection
from doselake.plans.accounts import load_outcome, with_has_report
from doselake.plans.load import Batch, Load, load_tree
from doselake.plans.settings import LoadSettings
from doselake.session import run_concurrently
from doselake.sinks.delimited import append_delimited, read_delimited
from doselake.sinks.reports import read_reports, write_reports
from doselake.sources.tables import read_landing_lines, read_table
from doselake.sources.tree import restore_tree
from doselake.workspace import new_temp_path


def read_stored_rows(spark: SparkSession, settings: LoadSettings) -> DataFrame:
    """Read all three tables as ``kind``, ``line_number`` and the joined cells in ``row_text``."""

    def read_rows(kind: LogKind) -> DataFrame:
        return read_delimited(spark, settings.table(kind), kind.columns).select(
            lit(kind.name).alias("kind"),
            coalesce(kind.columns[0], lit("")).alias("line_number"),
            array_join(array(*kind.columns), DELIMITER, "").alias("row_text"),
        )

    return reduce(DataFrame.union, map(read_rows, KINDS))


def ingest_log_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full load once and return the outcome of every file.

    The outcome is ``loaded``, ``refused`` (invalid log) or ``ignored`` (not a log). The report and
    archive flags are determined from the file system after the load.
    """
    files = read_table(spark, data_dir, "landing_files")
    settings = LoadSettings.below(new_temp_path(spark, "load"))
    restore_tree(read_table(spark, data_dir, "landing_lines"), settings.source, files)
    outcomes = load_tree(spark, settings)

    def list_with_flag(directory: str, flag_col: str) -> DataFrame:
        return list_files(spark, directory).select(
            "file_path", lit(True).alias(flag_col)
        )

    return (
        with_has_report(files.join(outcomes, "file_path", "left"), settings)
        .join(list_with_flag(settings.archive, "in_archive"), "file_path", "left")
        .join(list_with_flag(settings.source, "in_source"), "file_path", "left")
        .select(
            "file_path",
            "kind",
            coalesce(load_outcome(), lit("ignored")).alias("outcome"),
            zeroifnull("n_rows").alias("n_rows"),
            zeroifnull("n_empty").alias("n_empty"),
            "has_report",
            (isnotnull("in_archive") & isnull("in_source")).alias("archived"),
        )
    )


def load_malfunction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load malfunction logs and write their reports; return one row per controller message."""
    return _load_kind(spark, data_dir, MALFUNCTION)


def load_config_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load config logs and write their reports; return one row per parameter change."""
    return _load_kind(spark, data_dir, CONFIG)


def load_production_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load production logs and write their reports; return each dosed seam with its program."""
    return _load_kind(spark, data_dir, PRODUCTION)


def missing_details_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the number of blank record slots in each valid flat log that has any."""
    batch = _begin_batch(spark, data_dir, FLAT_KINDS)
    run_concurrently(
        spark, *(partial(batch.write_reports, kind) for kind in FLAT_KINDS)
    )
    lines = reduce(DataFrame.union, map(batch.inspection.report_lines, FLAT_KINDS))
    return lines.select(
        "file_path", "report_name", col("n_blank").alias("n_missing"), "message"
    )


def seam_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the programs with blank seams and a total for each valid production log."""
    batch = _begin_batch(spark, data_dir, (PRODUCTION,))
    batch.write_reports(PRODUCTION)
    lines = batch.inspection.report_lines(PRODUCTION)
    return lines.select("file_path", "report_name", "message", "is_total")


def resume_interrupted_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a load after its first table write, restart it, and return the table row counts."""
    interrupted_batch = _begin_batch(spark, data_dir, KINDS)
    interrupted_batch.append_rows(MALFUNCTION)
    settings = interrupted_batch.load.settings
    load_tree(spark, settings)
    return (
        read_stored_rows(spark, settings)
        .groupBy("kind", "line_number")
        .agg(count("*").alias("n_rows"), count_distinct("row_text").alias("n_distinct"))
    )


def sink_delimited_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the pending malfunction rows to a new table, replay the append, and read it back."""
    table_dir = new_temp_path(spark, "malfunction-table")
    rows = (
        LogSet.read(read_landing_lines(spark, data_dir), [MALFUNCTION])
        .sound()
        .rows(MALFUNCTION)
    )
    append_delimited(rows, table_dir, batch=1)
    append_delimited(rows, table_dir, batch=1)
    return read_delimited(spark, table_dir, MALFUNCTION.columns)


def sink_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the reports for all pending logs with timestamp 0, and read every line back."""
    root = new_temp_path(spark, "reports")
    inspection = Inspection.of(LogSet.read(read_landing_lines(spark, data_dir)))

    def write_kind_reports(kind: LogKind) -> None:
        write_reports(
            inspection.report_lines(kind), kind, f"{root}/{kind.name}", stamp=0
        )

    run_concurrently(spark, *(partial(write_kind_reports, kind) for kind in KINDS))
    return read_reports(spark, root)


def _begin_batch(
    spark: SparkSession, data_dir: str, kinds: tuple[LogKind, ...]
) -> Batch:
    settings = LoadSettings.below(new_temp_path(spark, "load"))
    # Restore only logs of the requested kinds, since the load would not read any other file.
    restore_tree(
        filter_log_lines(read_table(spark, data_dir, "landing_lines"), kinds),
        settings.source,
    )
    load = Load(spark, settings)
    return load.begin(load.waiting_logs(kinds))


def _load_kind(spark: SparkSession, data_dir: str, kind: LogKind) -> DataFrame:
    """Load one log kind and return its rows as parsed, before the table write trims the cells."""
    batch = _begin_batch(spark, data_dir, (kind,))
    batch.complete()
    return batch.inspection.sound_logs().rows(kind)
