"""Parameter change analytics: setting history, user audit trail and impact on rejects.

A setting is one parameter of one component of a doser.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnull,
    lit,
    struct,
    when,
)

from doselake.functions.cells import is_same_value
from doselake.functions.times import DAY, to_utc_date, add_seconds
from doselake.operators.ordered import (
    RunningAggregate,
    time_bucket,
    with_previous_row,
    with_running_aggregates,
)
from doselake.operators.records import (
    CHANGES_VIEW,
    DOSER_KEY,
    MESSAGES_VIEW,
    RUNS_VIEW,
    SETTING_KEY,
)
from doselake.operators.timelines import with_last_event, with_trailing_aggregates
from doselake.sources.tables import read_table, read_tables

TIME_ORDER = ("changed_at", "tiebreak")


def build_setting_history(change_rows: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each setting, keeping the last change per timestamp."""
    change_cols = ["tiebreak", "new_value", "changed_by"]
    deduplicated = (
        CHANGES_VIEW.records(
            change_rows, need=[*SETTING_KEY, "changed_at"], keep=change_cols
        )
        .groupBy(*SETTING_KEY, col("changed_at").alias("valid_from"))
        .agg(F.max(struct(*change_cols)).alias("last"))
    )
    versions = with_running_aggregates(
        deduplicated,
        SETTING_KEY,
        ["valid_from"],
        time_bucket("valid_from"),
        version=RunningAggregate(F.sum, lit(1)),
        valid_to=RunningAggregate(
            F.min, col("valid_from"), backward=True, inclusive=False
        ),
    )
    return versions.select(
        *SETTING_KEY,
        "valid_from",
        "valid_to",
        "version",
        "last.new_value",
        "last.changed_by",
        isnull("valid_to").alias("is_current"),
    )


def _with_previous_change(change_rows: DataFrame) -> DataFrame:
    change_cols = ["message_number", "old_value", "new_value", "changed_by"]
    changes = CHANGES_VIEW.records(
        change_rows, [*SETTING_KEY, "changed_at"], ["tiebreak", *change_cols]
    )
    return with_previous_row(
        changes, SETTING_KEY, TIME_ORDER, time_bucket("changed_at"), change_cols
    )


def find_inconsistent_changes(change_rows: DataFrame) -> DataFrame:
    """Find changes whose old value differs from the new value of the setting's previous change.

    A record with the same message number as the previous one is an amendment and is not flagged.
    """
    is_amendment = coalesce(
        col("message_number") == col("previous.message_number"), lit(False)
    )
    return (
        _with_previous_change(change_rows)
        .where(~is_amendment & ~is_same_value("previous.new_value", "old_value"))
        .select(
            *SETTING_KEY,
            col("previous.changed_at").alias("previous_at"),
            "changed_at",
            col("previous.new_value").alias("logged_value"),
            col("old_value").alias("found_value"),
        )
    )


def find_reverted_changes(
    change_rows: DataFrame, within_seconds: int = DAY
) -> DataFrame:
    """Find changes reverted by the setting's next change within the time limit, ignoring no-ops."""
    return (
        _with_previous_change(change_rows)
        .where(col("changed_at") <= add_seconds("previous.changed_at", within_seconds))
        .where(~is_same_value("previous.old_value", "previous.new_value"))
        .where(is_same_value("previous.old_value", "new_value"))
        .select(
            *SETTING_KEY,
            "previous.changed_at",
            col("changed_at").alias("reverted_at"),
            "previous.old_value",
            "previous.new_value",
            "previous.changed_by",
            col("changed_by").alias("reverted_by"),
        )
    )


def summarize_user_activity(
    message_rows: DataFrame, change_rows: DataFrame
) -> DataFrame:
    """Count messages, changes and dosers per user and day, with the first and last timestamps."""
    common_cols = [*DOSER_KEY, "user_name"]
    messages = MESSAGES_VIEW.records(
        message_rows, need=["user_name", "logged_at"], keep=["doser"]
    )
    changes = CHANGES_VIEW.records(
        change_rows, need=["user_name", "changed_at"], keep=["doser"]
    )
    return (
        messages.select(*common_cols, "logged_at", lit(False))
        .union(changes.select(*common_cols, "changed_at", lit(True)))
        .toDF(*common_cols, "at", "is_change")
        .groupBy("user_name", to_utc_date("at").alias("log_date"))
        .agg(
            count_if(~col("is_change")).alias("n_messages"),
            count_if("is_change").alias("n_changes"),
            count_distinct(*DOSER_KEY).alias("n_dosers"),
            F.min("at").alias("first_at"),
            F.max("at").alias("last_at"),
        )
    )


def join_runs_to_latest_change(
    seam_rows: DataFrame, change_rows: DataFrame
) -> DataFrame:
    """As-of join each run to the latest change of any setting on its doser, with no time limit."""
    run_cols = ["program", "run_time", "program_status"]
    change_cols = ["changed_at", "component", "parameter", "new_value"]
    runs = RUNS_VIEW.records(seam_rows, need=["doser", "run_time"], keep=run_cols)
    changes = CHANGES_VIEW.records(
        change_rows, ["doser", "changed_at"], keep=["tiebreak", *change_cols]
    )
    joined = with_last_event(runs, changes, DOSER_KEY, "run_time", TIME_ORDER)
    return joined.select(
        *DOSER_KEY, *run_cols, *(f"event.{name}" for name in change_cols)
    )


def compare_reject_rates_around_changes(
    change_rows: DataFrame, seam_rows: DataFrame, seconds: int = DAY
) -> DataFrame:
    """Compute the run reject rate in the windows before and after each doser's change times."""
    group_cols = [*DOSER_KEY, "changed_at", "n_changes"]
    changes = (
        CHANGES_VIEW.records(change_rows, need=["doser", "changed_at"])
        .groupBy(*DOSER_KEY, "changed_at")
        .agg(count("*").alias("n_changes"))
    )
    period_ends = explode(array("changed_at", add_seconds("changed_at", seconds)))
    periods = with_trailing_aggregates(
        changes.withColumn("period_end", period_ends),
        RUNS_VIEW.records(seam_rows, need=["doser", "run_time", "run_rejected"]),
        DOSER_KEY,
        end="period_end",
        event_time="run_time",
        seconds=seconds,
        n_runs=(F.sum, lit(1)),
        n_rejected=(F.sum, col("run_rejected").cast("int")),
    )
    is_before = col("period_end") == col("changed_at")
    n_runs = coalesce("n_runs", lit(0))
    reject_rate = col("n_rejected") / col("n_runs")

    def max_when(condition: Column, value: Column) -> Column:
        return F.max(when(condition, value))

    return periods.groupBy(*group_cols).agg(
        max_when(is_before, n_runs).alias("n_before"),
        max_when(~is_before, n_runs).alias("n_after"),
        max_when(is_before, reject_rate).alias("reject_share_before"),
        max_when(~is_before, reject_rate).alias("reject_share_after"),
    )


def parameter_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history of every doser's settings, with the validity period of each value."""
    return build_setting_history(read_table(spark, data_dir, "config_history"))


def unlogged_parameter_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the settings that must have changed without a log entry."""
    return find_inconsistent_changes(read_table(spark, data_dir, "config_history"))


def reverted_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find parameter changes reverted within a day, and who made and reverted them."""
    return find_reverted_changes(read_table(spark, data_dir, "config_history"))


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily audit trail of each user's messages and parameter changes."""
    return summarize_user_activity(
        *read_tables(spark, data_dir, "malfunction_history", "config_history")
    )


def runs_with_last_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each run to the most recent parameter change on its doser."""
    return join_runs_to_latest_change(
        *read_tables(spark, data_dir, "seam_history", "config_history")
    )


def change_impact_on_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a doser's reject rate in the day before and the day after each parameter change."""
    return compare_reject_rates_around_changes(
        *read_tables(spark, data_dir, "config_history", "seam_history")
    )
