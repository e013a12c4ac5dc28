"""Landing file checks: inventory, missing deliveries, duplicates and header drift."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    date_from_unix_date,
    datediff,
    explode,
    isnotnull,
    isnull,
    lit,
    sequence,
    sha2,
    size,
    struct,
    unix_date,
    when,
    xxhash64,
    zeroifnull,
)

from doselake.formats import DELIMITER
from doselake.functions import layout, paths
from doselake.functions.cells import parse_date
from doselake.functions.times import to_utc_date
from doselake.operators import blocks
from doselake.operators.fingerprints import compute_fingerprints
from doselake.operators.joins import with_group_aggregates
from doselake.operators.logs import LogSet, has_invalid_file_name, filter_log_lines
from doselake.operators.ordered import with_previous_row
from doselake.operators.overlaps import find_overlap_groups
from doselake.sources.tables import read_landing_lines, read_table
from doselake.workspace import materialize, materialize_with_metrics

# A source is one controller's series of logs. Only production logs have a doser.
SOURCE_KEY = ("line_number", "kind", "doser")

# A daily log is on time if it arrives by the end of the next day.
GRACE_DAYS = 1


def build_file_inventory(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return one row per file, with its source if it is a log or the reason it is skipped."""
    line_counts = lines.groupBy("file_path").agg(count("*").alias("n_lines"))
    has_log_depth = paths.has_log_depth()
    status = (
        when(~has_log_depth, "wrong_depth")
        .when(paths.is_hidden(), "hidden")
        .when(paths.kind().isNull(), "no_kind")
        .when(isnull("n_lines"), "zero_bytes")
        .otherwise("log")
    )
    return (
        blocks.with_source_columns(files.join(line_counts, "file_path", "left"))
        .withColumn("status", status)
        .select(
            "file_path",
            "status",
            zeroifnull("n_lines").alias("n_lines"),
            when(has_log_depth, paths.extract_date_dir()).alias("date_dir"),
            when(has_log_depth, paths.folder()).alias("folder"),
            when(has_log_depth, paths.extract_file_name()).alias("file_name"),
            *(
                when(col("status") == "log", col(name)).alias(name)
                for name in ("kind", "line_number", "doser")
            ),
        )
    )


def detect_header_changes(lines: DataFrame) -> DataFrame:
    """Return logs whose header differs from the previous log of the same source, in path order."""
    headers = blocks.with_source_columns(
        blocks.extract_headers(filter_log_lines(lines))
    )
    with_valid_names = headers.where(
        isnotnull("line_number") & ~has_invalid_file_name()
    )
    with_cell_counts = with_valid_names.withColumn(
        "n_cells", size(layout.cells_of("header"))
    )
    logs = materialize(blocks.with_header_digest(with_cell_counts))
    first_occurrences = (
        logs.groupBy(*SOURCE_KEY, "header_digest")
        .agg(F.min("file_path").alias("file_path"))
        .select("file_path", lit(True).alias("debut"))
    )
    # The trailing slash makes date directories sort in the same order as their file paths.
    bucket = concat(paths.extract_date_dir(), lit("/"))
    return (
        with_previous_row(
            logs, SOURCE_KEY, ["file_path"], bucket, carry=["header_digest", "n_cells"]
        )
        .where(col("header_digest") != col("previous.header_digest"))
        .join(first_occurrences, "file_path", "left")
        .select(
            "file_path",
            col("previous.file_path").alias("previous_path"),
            *SOURCE_KEY,
            "n_cells",
            col("previous.n_cells").alias("previous_n_cells"),
            isnotnull("debut").alias("is_new"),
        )
    )


def find_duplicate_logs(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return identical logs of the same kind that contain data, with the earliest copy's path."""
    line_hash = xxhash64("line_text")
    fingerprints = compute_fingerprints(
        filter_log_lines(lines),
        ["file_path"],
        concat_ws(" ", "place", "line_text"),
        has_data=F.min(line_hash) != F.max(line_hash),
    )
    logs = (
        fingerprints.where("has_data")
        .join(files, "file_path")
        .withColumn("kind", paths.kind())
    )
    with_copy_counts = with_group_aggregates(
        materialize(logs),
        ["kind", "n_rows", "fingerprint"],
        original_path=F.min(struct("arrived_at", "file_path"))["file_path"],
        n_copies=count("*"),
    )
    copies = with_copy_counts.where(col("n_copies") > 1)
    return copies.select(
        "file_path", "original_path", "n_copies", col("n_rows").alias("n_lines")
    )


def find_delivery_gaps(files: DataFrame, valid_logs: LogSet) -> DataFrame:
    """Return the dates on which a source's log is missing or late.

    Each source is checked from its own first log date to the latest log date of any source.
    """
    arrivals = (
        valid_logs.logs.join(files, "file_path")
        .fillna({"doser": ""})
        .withColumn("log_date", parse_date(paths.extract_date_dir()))
        .dropna(subset=["log_date"])
        .groupBy(*SOURCE_KEY, "log_date")
        .agg(datediff(to_utc_date(F.min("arrived_at")), "log_date").alias("delay_days"))
    )
    arrivals, metrics = materialize_with_metrics(
        arrivals, last_day=F.max(unix_date("log_date"))
    )
    last_date = date_from_unix_date(lit(metrics["last_day"]))
    expected_deliveries = (
        arrivals.groupBy(*SOURCE_KEY)
        .agg(F.min("log_date").alias("first_date"))
        .select(
            *SOURCE_KEY, explode(sequence("first_date", last_date)).alias("log_date")
        )
    )
    delay = col("delay_days")
    status = when(delay.isNull(), "missing").when(delay > GRACE_DAYS, "late")
    return (
        expected_deliveries.join(arrivals, [*SOURCE_KEY, "log_date"], "left")
        .select(*SOURCE_KEY, "log_date", status.alias("status"), "delay_days")
        .dropna(subset=["status"])
    )


def find_overlapping_logs(valid_logs: LogSet) -> DataFrame:
    """Group logs of the same kind and production line that are connected by shared data lines."""
    non_blank_lines = valid_logs.data_lines().where(
        col("line_text").rlike(f"[^{DELIMITER} ]")
    )
    line_digests = non_blank_lines.select(
        col("file_path").alias("member"), _line_digest()
    )
    return find_overlap_groups(line_digests).select(
        col("member").alias("file_path"),
        col("first_member").alias("group_path"),
        col("n_members").alias("n_logs"),
        col("n_partners").alias("n_neighbours"),
    )


def _line_digest() -> Column:
    """Hash each line so that the shuffle carries a short digest instead of kilobytes of text."""
    return sha2(concat_ws("/", "kind", "line_number", "line_text"), 256).alias("item")


def landing_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files in the source directory, with the reason for any that a load would skip."""
    files = read_table(spark, data_dir, "landing_files")
    return build_file_inventory(files, read_landing_lines(spark, data_dir))


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the deliveries in which a controller changed its log header."""
    return detect_header_changes(read_landing_lines(spark, data_dir))


def duplicate_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find logs that were delivered under multiple paths and would produce duplicate rows."""
    files = read_table(spark, data_dir, "landing_files")
    return find_duplicate_logs(files, read_landing_lines(spark, data_dir))


def missing_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the dates on which a controller delivered a valid log late or not at all."""
    files = read_table(spark, data_dir, "landing_files")
    return find_delivery_gaps(
        files, LogSet.read(read_landing_lines(spark, data_dir)).sound()
    )


def overlapping_log_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group logs with overlapping content, such as snapshots and rolling dumps."""
    return find_overlapping_logs(
        LogSet.read(read_landing_lines(spark, data_dir)).sound()
    )
