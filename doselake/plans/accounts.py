"""Reconciliation of completed loads against their folder contents rather than the journal."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    concat,
    count,
    isnotnull,
    lit,
    struct,
    when,
)

from doselake.files import list_files, with_checksums
from doselake.formats import KINDS
from doselake.functions import paths
from doselake.operators.logs import UNREADABLE
from doselake.plans.settings import LoadSettings
from doselake.sinks.archive import archive_path
from doselake.sinks.reports import list_reports
from doselake.sources.tree import open_tree


def load_outcome() -> Column:
    """Classify a log as loaded, refused or unreadable from ``defects`` and ``is_sound``."""
    is_valid = col("is_sound")
    unreadable = when(array_contains("defects", UNREADABLE), UNREADABLE)
    return unreadable.when(is_valid, "loaded").when(~is_valid, "refused")


def with_has_report(files: DataFrame, settings: LoadSettings) -> DataFrame:
    """Set ``has_report`` to whether a report exists for each ``file_path`` and ``batch``."""
    report_folders = dict.fromkeys(map(settings.reports, KINDS))
    listings = (list_reports(files.sparkSession, folder) for folder in report_folders)
    existing_reports = (
        reduce(DataFrame.union, listings).distinct().withColumn("found", lit(True))
    )
    return (
        files.withColumn("report_name", concat(paths.build_report_name(), "batch"))
        .join(existing_reports, "report_name", "left")
        .withColumn("has_report", isnotnull("found"))
        .drop("report_name", "found")
    )


def reconcile_logs(outcomes: DataFrame, settings: LoadSettings) -> DataFrame:
    """Return each log's ``outcome``, ``n_rows`` and the ``n_lines`` of its first archived version."""
    lines = open_tree(outcomes.sparkSession, settings.archive, paths.is_log()).lines
    line_counts = lines.dropna().groupBy("file_path").agg(count("*").alias("n_lines"))
    joined = outcomes.join(line_counts, "file_path", "left")
    return joined.select(
        "file_path", load_outcome().alias("outcome"), "n_lines", "n_rows"
    )


def reconcile_files(deliveries: DataFrame, settings: LoadSettings) -> DataFrame:
    """Return each delivered file's current location, size, checksum and whether it has a report.

    ``deliveries`` has the ``file_path``, the 1-based ``delivery`` number for that path, and the
    ``batch`` that loaded it, if any. A missing file has a null size and checksum.
    """
    spark = deliveries.sparkSession

    def list_file_stats(folder: str, path_column: str, stats_column: str) -> DataFrame:
        file_stats = with_checksums(list_files(spark, folder), folder)
        return file_stats.select("file_path", struct("n_bytes", "sha256")).toDF(
            path_column, stats_column
        )

    is_archived = isnotnull("in_archive")
    stats = coalesce("in_archive", "in_source")
    return (
        with_has_report(deliveries, settings)
        .withColumn("archive_path", archive_path(col("delivery")))
        .join(
            list_file_stats(settings.archive, "archive_path", "in_archive"),
            "archive_path",
            "left",
        )
        .join(
            list_file_stats(settings.source, "file_path", "in_source"),
            "file_path",
            "left",
        )
        .select(
            "file_path",
            "delivery",
            is_archived.alias("archived"),
            when(is_archived, col("archive_path")).alias("archive_path"),
            stats["n_bytes"].alias("n_bytes"),
            stats["sha256"].alias("sha256"),
            "has_report",
        )
    )
