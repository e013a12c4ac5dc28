"""Malfunction analytics: alarm frequency, alarm floods, breakdowns and root cause analysis."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    isnotnull,
    lit,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from doselake.formats import DELIMITER
from doselake.functions.times import (
    HOUR,
    MINUTE,
    millis_between,
    seconds_between,
    time_slot_index,
)
from doselake.operators.graphs import page_rank
from doselake.operators.joins import Lookup, with_group_aggregates
from doselake.operators.ordered import (
    RunningAggregate,
    time_bucket,
    with_previous_row,
    with_running_aggregates,
)
from doselake.operators.records import (
    DOSER_KEY,
    FAULT,
    MESSAGES_VIEW,
    RUN_TIMES_VIEW,
    SEAMS_VIEW,
    filter_alarms,
    get_fault_records,
)
from doselake.operators.timelines import (
    sessionize,
    with_next_event,
    with_trailing_aggregates,
)
from doselake.sources.tables import read_table, read_tables
from doselake.workspace import materialize

# Maximum gap between consecutive messages of a doser within one episode (session).
EPISODE_GAP_SECONDS = 10 * MINUTE


def compute_alarm_pareto(message_rows: DataFrame) -> DataFrame:
    """Rank each line's warnings and faults by descending frequency, with cumulative share."""
    counts = (
        MESSAGES_VIEW.records(filter_alarms(message_rows), need=["message"])
        .groupBy("line_number", "message")
        .agg(count("*").alias("n_records"), (-count("*")).alias("rarity"))
    )
    ranked = with_running_aggregates(
        counts,
        ["line_number"],
        ["rarity", "message"],
        col("rarity"),
        place=RunningAggregate(F.sum, lit(1)),
        so_far=RunningAggregate(F.sum, col("n_records")),
        to_come=RunningAggregate(
            F.sum, col("n_records"), backward=True, inclusive=False
        ),
    )
    line_total = col("so_far") + zeroifnull("to_come")
    return ranked.select(
        "line_number",
        "message",
        "n_records",
        "place",
        (col("n_records") / line_total).alias("share"),
        (col("so_far") / line_total).alias("cumulative_share"),
    )


def sessionize_messages(
    message_rows: DataFrame, gap_seconds: int = EPISODE_GAP_SECONDS
) -> DataFrame:
    """Sessionize messages per doser, with the text of each session's first message and fault."""
    messages = MESSAGES_VIEW.records(
        message_rows, ["doser", "logged_at"], ["tiebreak", "type", "text"]
    )
    is_fault = col("type") == FAULT
    text_by_time = struct("logged_at", "tiebreak", "text")
    sessions = sessionize(
        messages,
        DOSER_KEY,
        "logged_at",
        gap_seconds,
        n_messages=(F.sum, lit(1)),
        n_faults=(F.sum, when(is_fault, 1).otherwise(0)),
        first_text=(F.min, text_by_time),
        first_fault_text=(F.min, when(is_fault, text_by_time)),
    )
    return sessions.withColumns(
        {name: col(name)["text"] for name in ("first_text", "first_fault_text")}
    )


def find_breakdowns(
    message_rows: DataFrame, gap_seconds: int = EPISODE_GAP_SECONDS
) -> DataFrame:
    """Sessionize faults into breakdowns and return the doser and ``started_at`` of each."""
    return sessionize(
        get_fault_records(message_rows), DOSER_KEY, "logged_at", gap_seconds
    ).drop("ended_at")


def compute_reliability_metrics(
    message_rows: DataFrame, seam_rows: DataFrame
) -> DataFrame:
    """Compute each doser's mean time between breakdowns and from breakdown to next seam."""
    run_times = RUN_TIMES_VIEW.records(seam_rows, need=["doser", "run_time"])
    restarts = with_next_event(
        find_breakdowns(message_rows), run_times, DOSER_KEY, "started_at", ["run_time"]
    )
    span_seconds = seconds_between(F.min("started_at"), F.max("started_at"))
    return restarts.groupBy(*DOSER_KEY).agg(
        count("*").alias("n_breakdowns"),
        try_divide(span_seconds, count("*") - 1).alias("mean_seconds_between"),
        count("event").alias("n_restarted"),
        avg(seconds_between("started_at", "event.run_time")).alias(
            "mean_seconds_to_restart"
        ),
    )


def _pair_consecutive_messages(message_rows: DataFrame) -> DataFrame:
    """Pair each ``message`` with the doser's ``next_message`` if it is within the episode gap."""
    messages = MESSAGES_VIEW.records(
        message_rows, ["doser", "logged_at", "message"], ["tiebreak"]
    )
    order_cols = ["logged_at", "tiebreak"]
    return (
        with_previous_row(
            messages, DOSER_KEY, order_cols, time_bucket("logged_at"), carry=["message"]
        )
        .select(
            *DOSER_KEY,
            "previous.message",
            col("message").alias("next_message"),
            millis_between("previous.logged_at", "logged_at").alias("millis"),
        )
        .where(col("millis") <= EPISODE_GAP_SECONDS * 1000)
    )


def summarize_message_transitions(message_rows: DataFrame) -> DataFrame:
    """Compute the count, distinct dosers, share and mean delay of each message transition."""
    pair_cols = ["message", "next_message"]
    counts = materialize(
        _pair_consecutive_messages(message_rows)
        .groupBy(*pair_cols)
        .agg(
            count("*").alias("n_pairs"),
            count_distinct(*DOSER_KEY).alias("n_dosers"),
            (avg("millis") / 1000).alias("mean_seconds"),
        )
    )
    share = (col("n_pairs") / col("n_from_message")).alias("share")
    with_totals = with_group_aggregates(
        counts, ["message"], n_from_message=F.sum("n_pairs")
    )
    return with_totals.select(*pair_cols, "n_pairs", "n_dosers", share, "mean_seconds")


def compute_alarm_pagerank(
    message_rows: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank on a graph with an edge from each alarm to its immediate predecessor."""
    edges = (
        _pair_consecutive_messages(filter_alarms(message_rows))
        .where(col("message") != col("next_message"))
        .groupBy(col("next_message").alias("node"), col("message").alias("target"))
        .agg(count("*").alias("weight"))
    )
    return page_rank(edges, iterations, damping).toDF("message", "score", "n_followers")


def find_frequent_alarm_sets(
    message_rows: DataFrame, min_baskets: int = 5, min_percent: int = 1
) -> DataFrame:
    """Mine frequent alarm itemsets with FP-Growth, using one basket per doser and clock hour.

    Infrequent alarms cannot belong to a frequent itemset, so they are dropped before aggregation.
    This keeps baskets small even when there are many distinct message texts.
    """
    basket_key = [*DOSER_KEY, "hour"]
    alarms = MESSAGES_VIEW.rows(
        filter_alarms(message_rows), need=["doser", "logged_at", "message"]
    )
    hourly = alarms.withColumn("hour", time_slot_index("logged_at", HOUR))
    items = materialize(hourly.select(*basket_key, "message").distinct())
    n_baskets = items.select(*basket_key).distinct().count()
    min_count = max(min_baskets, -(-n_baskets * min_percent // 100))
    frequent_items = items.groupBy("message").count().where(col("count") >= min_count)
    baskets = materialize(
        Lookup.of(frequent_items, ["message"], "count")
        .attach(items, "left")
        .groupBy(*basket_key)
        .agg(collect_list(when(isnotnull("count"), col("message"))).alias("items"))
        .select("items")
    )
    # Subtract 0.5 so that floating-point rounding cannot shift the support threshold.
    fp_growth = FPGrowth(minSupport=(min_count - 0.5) / max(n_baskets, min_count))
    itemsets = fp_growth.fit(baskets).freqItemsets
    return itemsets.where((size("items") > 1) & (col("freq") >= min_count)).select(
        array_join(sort_array("items"), DELIMITER).alias("messages"),
        size("items").alias("n_messages"),
        col("freq").alias("n_baskets"),
        try_divide("freq", lit(n_baskets)).alias("support"),
    )


def summarize_seams_before_faults(
    message_rows: DataFrame, seam_rows: DataFrame, seconds: int = 6 * HOUR
) -> DataFrame:
    """Aggregate seam counts and peak pressures over a trailing window per doser and fault time."""
    faults = (
        get_fault_records(message_rows)
        .withColumnRenamed("logged_at", "fault_at")
        .distinct()
    )
    peak = col("peak_pressure")
    totals = with_trailing_aggregates(
        faults,
        SEAMS_VIEW.records(
            seam_rows, need=["doser", "run_time"], keep=["rejected", "peak_pressure"]
        ),
        DOSER_KEY,
        end="fault_at",
        event_time="run_time",
        seconds=seconds,
        n_seams=(F.sum, lit(1)),
        n_rejected=(F.sum, col("rejected").cast("int")),
        n_peaks=(F.sum, peak.isNotNull().cast("int")),
        sum_of_peaks=(F.sum, peak),
        max_peak=(F.max, peak),
    )
    return totals.fillna(0, ["n_seams", "n_rejected"]).select(
        *DOSER_KEY,
        "fault_at",
        "n_seams",
        "n_rejected",
        try_divide(col("sum_of_peaks").cast("double"), "n_peaks").alias("mean_peak"),
        "max_peak",
    )


def malfunction_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the faults and warnings of each line by frequency."""
    return compute_alarm_pareto(read_table(spark, data_dir, "malfunction_history"))


def malfunction_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group bursts of controller messages into episodes and report the first message of each."""
    return sessionize_messages(read_table(spark, data_dir, "malfunction_history"))


def doser_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each doser's mean time between breakdowns and mean time to resume production."""
    return compute_reliability_metrics(
        *read_tables(spark, data_dir, "malfunction_history", "seam_history")
    )


def message_follow_ups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between consecutive controller messages across the plant."""
    return summarize_message_transitions(
        read_table(spark, data_dir, "malfunction_history")
    )


def root_cause_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank warnings and faults as likely root causes of alarm chains, using PageRank."""
    return compute_alarm_pagerank(read_table(spark, data_dir, "malfunction_history"))


def frequent_alarm_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find warnings and faults that frequently co-occur on a doser in the same clock hour."""
    return find_frequent_alarm_sets(read_table(spark, data_dir, "malfunction_history"))


def seams_before_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the seams dosed in the six hours before each fault, which may need inspection."""
    return summarize_seams_before_faults(
        *read_tables(spark, data_dir, "malfunction_history", "seam_history")
    )
