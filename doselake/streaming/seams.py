"""Streaming jobs over dosed seams.

Each job takes a stream of seam rows and a folder for its checkpoint and tables. It processes all
available data and returns the stored result. Late rows are never dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, md5, unhex, window

from doselake.functions.cells import serialize_cells
from doselake.functions.times import HOUR
from doselake.operators.records import DOSER_KEY, SEAMS_VIEW
from doselake.operators.timelines import merge_partial_sessions, build_partial_sessions
from doselake.sinks.batches import DatePartitionedTable, KeyedTable
from doselake.streaming.runner import backfill, deduplicate_stream, run_update_batches

ALERT_WINDOW_DURATION = "6 hours"
ALERT_SLIDE_DURATION = "2 hours"
ALERT_MIN_SAMPLE_SIZE = 20
ALERT_REJECT_RATE_THRESHOLD = 0.05

SESSION_GAP_SECONDS = 2 * HOUR

ALERT_WINDOWS_SCHEMA = (
    "line_number string, doser string, period_start timestamp, n_judged bigint, "
    "n_rejected bigint, reject_share double, is_alert boolean"
)
PARTIAL_SESSIONS_SCHEMA = (
    "line_number string, doser string, slot bigint, started_at timestamp, ended_at timestamp, "
    "n_rows bigint"
)


def watch_rejects(seams: DataFrame, folder: str) -> DataFrame:
    """Track the sliding windows in which a doser's reject rate exceeds the alert threshold.

    Every window is stored with its counts and ``is_alert``, so later rows can raise or clear an
    alert. Duplicate rows count once: the stream state holds a 128-bit digest of each row with a
    known reject status.
    """
    window_key = [*DOSER_KEY, "period_start"]
    windows_table = DatePartitionedTable(
        seams.sparkSession, f"{folder}/periods", ALERT_WINDOWS_SCHEMA, "period_start"
    )
    hashed_df = seams.withColumn(
        "digest", unhex(md5(serialize_cells(SEAMS_VIEW.cells)))
    )
    inspected_df = SEAMS_VIEW.rows(
        hashed_df, need=["doser", "run_time", "rejected"], keep=["digest"]
    )

    def update_alerts(batch_df: DataFrame, batch_id: int) -> None:
        window_start = window("run_time", ALERT_WINDOW_DURATION, ALERT_SLIDE_DURATION)[
            "start"
        ]
        by_window = batch_df.withColumn("period_start", window_start).groupBy(
            *window_key
        )
        batch_counts_df, dates = windows_table.with_dates(
            by_window.agg(
                count("*").alias("n_judged"), count_if("rejected").alias("n_rejected")
            )
        )
        counts_df = (
            windows_table.read(dates, before=batch_id)
            .unionByName(batch_counts_df, allowMissingColumns=True)
            .groupBy(*window_key)
            .agg(*(F.sum(name).alias(name) for name in ("n_judged", "n_rejected")))
        )
        reject_rate = col("n_rejected") / col("n_judged")
        is_alert = (col("n_judged") >= ALERT_MIN_SAMPLE_SIZE) & (
            reject_rate > ALERT_REJECT_RATE_THRESHOLD
        )
        alert_status_df = counts_df.withColumns(
            {"reject_share": reject_rate, "is_alert": is_alert}
        )
        windows_table.replace_dates(alert_status_df, batch_id)

    run_update_batches(
        deduplicate_stream(inspected_df, inspected_df.columns), folder, update_alerts
    )
    return windows_table.read().where("is_alert").drop("is_alert")


def track_sessions(seams: DataFrame, folder: str) -> DataFrame:
    """Sessionize each doser's production, starting a new session after a gap of over two hours.

    Spark's session windows would have to drop late rows or rewrite all sessions in every batch.
    Instead, the stream stores a partial session per fixed two-hour slot, and these are merged on read.
    """
    table = KeyedTable(
        seams.sparkSession,
        f"{folder}/pieces",
        PARTIAL_SESSIONS_SCHEMA,
        [*DOSER_KEY, "slot"],
    )
    parsed_df = SEAMS_VIEW.rows(seams, need=["doser", "run_time"])
    partial_sessions_df = build_partial_sessions(
        parsed_df, DOSER_KEY, "run_time", SESSION_GAP_SECONDS, n_rows=(F.sum, lit(1))
    )
    run_update_batches(partial_sessions_df, folder, table.upsert)
    return merge_partial_sessions(
        table.read(), DOSER_KEY, SESSION_GAP_SECONDS, n_rows=F.sum
    )


def stream_reject_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the seam history and alert on six-hour windows with a reject rate above 5 percent."""
    return backfill(spark, data_dir, watch_rejects, "seam_history")


def stream_production_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the seam history and track each doser's production sessions."""
    return backfill(spark, data_dir, track_sessions, "seam_history")
