"""Completeness checks on loaded data: column profiles, report history and missing messages."""

import re
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    get,
    isnull,
    length,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    right,
    shiftright,
    substring,
    timestamp_millis,
    try_divide,
    when,
)

from doselake.formats import (
    CONFIG,
    EMPTY_SEAMS_TEMPLATE,
    FLAT_KINDS,
    KINDS,
    MALFUNCTION,
    PRODUCTION,
    LogKind,
)
from doselake.functions import paths
from doselake.functions.cells import as_counter, as_number, as_time
from doselake.functions.times import to_utc_date
from doselake.operators.ordered import with_previous_row
from doselake.sources.tables import read_table, read_tables

HISTORY_TABLES = ("malfunction_history", "config_history", "seam_history")
TIMESTAMP_DIGITS = 13

# Message numbers are sequential, so each production line spans a few buckets of bounded size.
NUMBERS_PER_BUCKET_LOG2 = 16


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return null, distinct and parseable value counts for each string column of the tables.

    Cells are grouped by value first, so each table is scanned once and each value is parsed once.
    """

    def count_values(name: str, df: DataFrame) -> DataFrame:
        columns = [column for column, data_type in df.dtypes if data_type == "string"]
        cells = df.select(posexplode(array(*columns)).alias("index", "cell"))
        # Add a zero count per column so that the columns of an empty table are still profiled.
        zero_counts = df.sparkSession.range(0, len(columns), 1, 1).select(
            col("id").cast("int"), lit(None), lit(0)
        )
        counts = cells.groupBy("index", "cell").count().union(zero_counts)
        column_name = get(lit(columns), col("index")).alias("column_name")
        return counts.select(
            lit(name).alias("table_name"), column_name, "cell", "count"
        )

    def count_cells(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        reduce(DataFrame.union, (count_values(name, df) for name, df in tables.items()))
        .groupBy("table_name", "column_name")
        .agg(
            F.sum("count").alias("n_rows"),
            count_cells(isnull("cell")).alias("n_null"),
            count("cell").alias("n_distinct"),
            count_cells(as_number("cell").isNotNull()).alias("n_numbers"),
            count_cells(as_time("cell").isNotNull()).alias("n_times"),
            F.max(length("cell")).alias("max_length"),
        )
    )


def _extract_reported_count(template: str) -> Column:
    """Extract the count from a report line, or null if it does not fully match ``template``."""
    pattern = re.escape(template).replace("%s", ".*").replace("%d", "([0-9]{1,9})")
    matches = regexp_extract_all("line_text", lit(rf"(?s)\A{pattern}\z"))
    return get(matches, 0).cast("bigint")


def parse_report_counts(report_lines: DataFrame) -> DataFrame:
    """Return one row per text report, with its file name metadata and its reported counts."""
    counts = {
        "n_missing": coalesce(
            *(_extract_reported_count(kind.total_wording) for kind in FLAT_KINDS)
        ),
        "n_empty_seams": _extract_reported_count(EMPTY_SEAMS_TEMPLATE),
        "n_empty_programs": _extract_reported_count(PRODUCTION.total_wording),
    }
    is_unparseable = (col("line_text") != "") & coalesce(*counts).isNull()
    name = col("report_name")
    ts_regex = f"[0-9]{{{TIMESTAMP_DIGITS}}}"
    kind = coalesce(
        *(when(name.rlike(rf"_{k.report_suffix}{ts_regex}\z"), k.name) for k in KINDS)
    )
    written_at = timestamp_millis(right(name, lit(TIMESTAMP_DIGITS)).try_cast("bigint"))
    name_without_prefix = regexp_extract(name, "(?s)_(.*)", 1)
    return (
        report_lines.withColumns(counts)
        .groupBy("report_name")
        .agg(
            *(F.sum(n).alias(n) for n in counts),
            count_if(is_unparseable).alias("n_unreadable"),
        )
        .select(
            "report_name",
            kind.alias("kind"),
            when(kind.isNotNull(), written_at).alias("written_at"),
            paths.extract_line_number(name_without_prefix).alias("line_number"),
            *counts,
            "n_unreadable",
        )
    )


def compute_load_completeness(
    seam_rows: DataFrame, report_lines: DataFrame
) -> DataFrame:
    """Compare loaded seam rows with reported empty seams, per production line and load date."""
    group_keys = ["line_number", "load_date"]
    loaded = (
        seam_rows.groupBy(col(PRODUCTION.columns[0]).alias("line_number"), "loaded_at")
        .count()
        .withColumn("load_date", to_utc_date("loaded_at"))
        .groupBy(*group_keys)
        .agg(count("*").alias("n_loads"), F.sum("count").alias("n_rows"))
    )
    reported = (
        parse_report_counts(report_lines)
        .where(col("kind") == PRODUCTION.name)
        .withColumn("load_date", to_utc_date("written_at"))
        .groupBy(*group_keys)
        .agg(
            count("*").alias("n_reports"),
            count("n_empty_programs").alias("n_complete_reports"),
            F.sum("n_empty_seams").alias("n_empty_seams"),
        )
    )
    fill_rate = try_divide("n_rows", col("n_rows") + col("n_empty_seams"))
    joined = loaded.join(reported, group_keys, "full").fillna(0)
    return joined.withColumn("filled_share", when(col("n_reports") > 0, fill_rate))


def find_message_number_gaps(tables: Mapping[LogKind, DataFrame]) -> DataFrame:
    """Return the gaps in the message number sequence of each log kind and production line."""

    def select_numbers(kind: LogKind, df: DataFrame) -> DataFrame:
        line_col, number_col = kind.columns[:2]
        # Truncate the line number so that trailing spacer text does not create a separate line.
        return df.select(
            lit(kind.name).alias("kind"),
            substring(line_col, 1, paths.LINE_NUMBER_LENGTH).alias("line_number"),
            as_counter(number_col).alias("number"),
        )

    numbers = reduce(
        DataFrame.union, (select_numbers(*entry) for entry in tables.items())
    )
    partition_keys = ["kind", "line_number"]
    bucket = shiftright("number", NUMBERS_PER_BUCKET_LOG2)
    previous_number = col("previous.number")
    return (
        with_previous_row(
            numbers.dropna().distinct(), partition_keys, ["number"], bucket
        )
        .select(
            *partition_keys,
            (previous_number + 1).alias("first_missing"),
            (col("number") - 1).alias("last_missing"),
            (col("number") - previous_number - 1).alias("n_missing"),
        )
        .where(col("n_missing") > 0)
    )


def history_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every string column of the history tables for nulls and parseable values."""
    return profile_columns(
        {name: read_table(spark, data_dir, name) for name in HISTORY_TABLES}
    )


def read_quality_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the text reports of previous loads into a table of blank counts."""
    return parse_report_counts(read_table(spark, data_dir, "report_history"))


def daily_load_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily seam loads with their reports to show missing reports and the fill rate."""
    return compute_load_completeness(
        *read_tables(spark, data_dir, "seam_history", "report_history")
    )


def message_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the message numbers that are missing from the malfunction and config tables."""
    malfunctions, changes = read_tables(
        spark, data_dir, "malfunction_history", "config_history"
    )
    return find_message_number_gaps({MALFUNCTION: malfunctions, CONFIG: changes})
