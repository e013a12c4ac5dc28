"""Streaming jobs over controller messages and parameter changes.

Each job takes streaming DataFrames and a folder for its checkpoint and tables. It processes all
available data and returns the stored result. Late rows are never dropped.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, isnull, lit, struct

from doselake.functions.times import (
    DAY,
    HOUR,
    add_seconds,
    time_slot_index,
    time_slot_start,
)
from doselake.operators.joins import Lookup
from doselake.operators.ordered import (
    RunningAggregate,
    time_bucket,
    with_running_aggregates,
)
from doselake.operators.records import (
    CHANGES_VIEW,
    DOSER_KEY,
    FAULT,
    MESSAGES_VIEW,
    SETTING_KEY,
    WARNING,
)
from doselake.operators.timelines import with_trailing_aggregates
from doselake.sinks.batches import AppendOnlyTable, DatePartitionedTable, KeyedTable
from doselake.sources.tables import SCHEMAS, text_schema
from doselake.streaming.runner import (
    backfill,
    deduplicate_stream,
    run_batches,
    run_update_batches,
)
from doselake.workspace import materialize

# Lookback for changes before a fault, and the lag behind a line's watermark that counts as late.
SUSPECT_WINDOW_SECONDS = HOUR
LATE_THRESHOLD_SECONDS = DAY

TICK_SECONDS = 0.001

HOURLY_SCHEMA = (
    "line_number string, hour_start timestamp, n_messages bigint, n_warnings bigint, "
    "n_faults bigint"
)
SETTINGS_SCHEMA = f"{text_schema(SETTING_KEY)}, current_value string, changed_at timestamp, changed_by string"
EVENTS_SCHEMA = "line_number string, doser string, at timestamp, is_fault boolean"
FLAGS_SCHEMA = (
    "line_number string, doser string, fault_at timestamp, n_change_times bigint, "
    "last_change_at timestamp"
)
WATERMARKS_SCHEMA = "line_number string, latest timestamp"
LOADS_SCHEMA = (
    "line_number string, loaded_at timestamp, high_mark timestamp, n_rows bigint, "
    "n_untimed bigint, n_late bigint"
)


def count_hourly(messages: DataFrame, folder: str) -> DataFrame:
    """Maintain counts of messages, warnings and faults per line and event-time hour."""
    key_cols = ["line_number", "hour_start"]
    table = KeyedTable(
        messages.sparkSession, f"{folder}/hourly", HOURLY_SCHEMA, key_cols
    )
    counts_df = (
        MESSAGES_VIEW.rows(messages, need=["logged_at"], keep=["type"])
        .withColumn("hour_start", time_slot_start("logged_at", HOUR))
        .groupBy(*key_cols)
        .agg(
            count("*").alias("n_messages"),
            count_if(col("type") == WARNING).alias("n_warnings"),
            count_if(col("type") == FAULT).alias("n_faults"),
        )
    )
    run_update_batches(counts_df, folder, table.upsert)
    return table.read()


def pass_once(messages: DataFrame, folder: str) -> DataFrame:
    """Append the first occurrence of each message, dropping duplicates however late they arrive."""
    schema = f"{text_schema(MESSAGES_VIEW.cells)}, first_loaded_at timestamp"
    table = AppendOnlyTable(messages.sparkSession, f"{folder}/messages", schema)
    deduplicated_df = deduplicate_stream(
        messages, MESSAGES_VIEW.cells, first_loaded_at=F.min("loaded_at")
    )
    run_update_batches(deduplicated_df, folder, table.append)
    return table.read()


def track_settings(changes: DataFrame, folder: str) -> DataFrame:
    """Upsert the latest change per setting. A late-arriving older change never overwrites it."""
    table = KeyedTable(
        changes.sparkSession, f"{folder}/settings", SETTINGS_SCHEMA, SETTING_KEY
    )
    detail_cols = ["tiebreak", "new_value", "changed_by"]
    latest_df = (
        CHANGES_VIEW.rows(changes, need=[*SETTING_KEY, "changed_at"], keep=detail_cols)
        .groupBy(*SETTING_KEY)
        .agg(F.max(struct("changed_at", *detail_cols)).alias("newest"))
        .select(*SETTING_KEY, "newest.*")
        .withColumnRenamed("new_value", "current_value")
        .drop("tiebreak")
    )
    run_update_batches(latest_df, folder, table.upsert)
    return table.read()


def flag_faults(messages: DataFrame, changes: DataFrame, folder: str) -> DataFrame:
    """Flag faults within an hour after a change on the same doser, regardless of arrival order.

    A stream-stream join would emit every fault-change pair. Instead, distinct event times are
    stored in a date-partitioned table, and each batch recomputes the hours its events affect.
    """
    spark = messages.sparkSession
    events_table = DatePartitionedTable(spark, f"{folder}/events", EVENTS_SCHEMA, "at")
    flags_table = KeyedTable(
        spark, f"{folder}/flags", FLAGS_SCHEMA, [*DOSER_KEY, "fault_at"]
    )
    parsed_df = MESSAGES_VIEW.rows(messages, need=["doser", "logged_at", "type"])
    fault_events_df = parsed_df.where(col("type") == FAULT).select(
        *DOSER_KEY, "logged_at", lit(True)
    )
    change_events_df = CHANGES_VIEW.rows(changes, need=["doser", "changed_at"]).select(
        "*", lit(False)
    )
    events_df = fault_events_df.union(change_events_df).toDF(
        *DOSER_KEY, "at", "is_fault"
    )

    def update_flags(batch_df: DataFrame, batch_id: int) -> None:
        new_events_df, dates = events_table.with_dates(batch_df.distinct())
        events_table.replace_dates(
            events_table.read(dates, before=batch_id).union(new_events_df).distinct(),
            batch_id,
        )
        nearby_dates = {
            day + timedelta(days=offset) for day in dates for offset in (-1, 0, 1)
        }
        flags_table.upsert(
            _flag_suspect_faults(events_table.read(nearby_dates), new_events_df),
            batch_id,
        )

    run_batches(events_df, folder, update_flags)
    return flags_table.read()


def _flag_suspect_faults(events_df: DataFrame, new: DataFrame) -> DataFrame:
    """Compute flags for faults in each new event's hour and the next, with a one-hour lookback."""
    hour_index = time_slot_index("at", SUSPECT_WINDOW_SECONDS)
    affected_hours_df = (
        new.withColumn("step", explode(lit([-1, 0, 1])))
        .groupBy(*DOSER_KEY, (hour_index + col("step")).alias("hour"))
        .agg((F.max("step") >= 0).alias("recount"))
    )
    nearby_events_df = materialize(
        events_df.withColumn("hour", hour_index).join(
            affected_hours_df, [*DOSER_KEY, "hour"]
        )
    )
    faults_df = nearby_events_df.where(col("is_fault") & col("recount")).select(
        *DOSER_KEY,
        col("at").alias("fault_at"),
        add_seconds("at", TICK_SECONDS).alias("just_after"),
    )
    change_counts_df = with_trailing_aggregates(
        faults_df,
        nearby_events_df.where(~col("is_fault")),
        DOSER_KEY,
        end="just_after",
        event_time="at",
        seconds=SUSPECT_WINDOW_SECONDS + TICK_SECONDS,
        n_change_times=(F.sum, lit(1)),
        last_change_at=(F.max, col("at")),
    )
    return change_counts_df.dropna(subset=["last_change_at"])


def measure_lateness(messages: DataFrame, folder: str) -> DataFrame:
    """Count each load's messages that are over a day behind the high watermark of earlier loads.

    Loads must arrive complete and in ``loaded_at`` order. Late rows are stored in ``late_rows``.
    """
    spark = messages.sparkSession
    load_key = ["line_number", "loaded_at"]
    watermarks_table = KeyedTable(
        spark, f"{folder}/marks", WATERMARKS_SCHEMA, ["line_number"]
    )
    late_rows_table = AppendOnlyTable(
        spark, f"{folder}/late_rows", SCHEMAS["malfunction_history"]
    )
    metrics_table = AppendOnlyTable(spark, f"{folder}/loads", LOADS_SCHEMA)

    def record_lateness(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = MESSAGES_VIEW.rows(batch_df, keep=["logged_at", *batch_df.columns])
        load_lookup = Lookup.of(
            _with_high_watermarks(parsed_df, watermarks_table.read(before=batch_id)),
            load_key,
            "n_rows",
        )
        is_late = col("logged_at") < add_seconds("high_mark", -LATE_THRESHOLD_SECONDS)
        late_rows_table.append(load_lookup.attach(parsed_df).where(is_late), batch_id)
        late_df = MESSAGES_VIEW.rows(
            late_rows_table.read_batches([batch_id]), keep=["loaded_at"]
        )
        late_counts_df = late_df.groupBy(*load_key).agg(count("*").alias("n_late"))
        metrics_table.append(
            load_lookup.table.join(late_counts_df, load_key, "left").fillna(
                {"n_late": 0}
            ),
            batch_id,
        )
        watermarks_table.accumulate(load_lookup.table, batch_id, latest=F.max)

    run_batches(messages, folder, record_lateness)
    return metrics_table.read()


def _with_high_watermarks(
    messages_df: DataFrame, watermarks_df: DataFrame
) -> DataFrame:
    """Return one row per load in a batch, with the max event time of its line's earlier loads."""
    loads_df = messages_df.groupBy("line_number", "loaded_at").agg(
        count("*").alias("n_rows"),
        count_if(isnull("logged_at")).alias("n_untimed"),
        F.max("logged_at").alias("latest"),
    )
    # Stored watermarks have a null loaded_at, so they sort before the loads in this batch.
    combined_df = loads_df.unionByName(watermarks_df, allowMissingColumns=True)
    preceding_max = RunningAggregate(F.max, col("latest"), inclusive=False)
    bucket = time_bucket("loaded_at")
    running_df = with_running_aggregates(
        combined_df, ["line_number"], ["loaded_at"], bucket, high_mark=preceding_max
    )
    return running_df.dropna(subset=["n_rows"])


def stream_hourly_malfunctions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the malfunction history into hourly counts per line, updated as late rows arrive."""
    return backfill(spark, data_dir, count_hourly, "malfunction_history")


def stream_dedupe_malfunctions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the malfunction history and emit each distinct message exactly once."""
    return backfill(spark, data_dir, pass_once, "malfunction_history")


def stream_current_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the config history into a table of every doser's current settings."""
    return backfill(spark, data_dir, track_settings, "config_history")


def stream_faults_after_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both histories and flag the faults that closely follow a parameter change."""
    return backfill(
        spark, data_dir, flag_faults, "malfunction_history", "config_history"
    )


def stream_late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the malfunction history and count the late messages in each load."""
    return backfill(spark, data_dir, measure_lateness, "malfunction_history")
