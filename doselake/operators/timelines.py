"""Time-series operators: as-of joins, trailing-window aggregates and sessionization.

None of these uses a pairwise join, so their cost stays linear however dense a key's events are.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    isnull,
    lag,
    least,
    lit,
    struct,
    when,
)

from doselake.functions.times import millis_between, add_seconds, time_slot_index
from doselake.operators.ordered import (
    AggregateFn,
    RunningAggregate,
    time_bucket,
    with_running_aggregates,
)

AggregateSpec = tuple[AggregateFn, Column]


def _null_safe_add(left: str, right: str) -> Column:
    return coalesce(col(left) + col(right), left, right)


_PAIRWISE_COMBINERS = {F.sum: _null_safe_add, F.min: least, F.max: greatest}


def with_last_event(
    rows: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time: str,
    order: Sequence[str],
) -> DataFrame:
    """Add ``event``: the key's last event at or before the row's ``time``, or null.

    ``order`` lists the events' sort columns, starting with their timestamp. The struct contains
    all event columns except the keys.
    """
    return _with_nearest_event(
        rows, events, keys, time, order, RunningAggregate(F.max, col("event"))
    )


def with_next_event(
    rows: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time: str,
    order: Sequence[str],
) -> DataFrame:
    """Add ``event``: the key's first event strictly after the row's ``time``, or null."""
    next_event = RunningAggregate(F.min, col("event"), backward=True)
    return _with_nearest_event(rows, events, keys, time, order, next_event)


def _with_nearest_event(
    rows: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time: str,
    order: Sequence[str],
    nearest_event: RunningAggregate,
) -> DataFrame:
    payload_columns = [name for name in events.columns if name not in (*keys, *order)]
    event_rows = events.select(
        *keys,
        col(order[0]).alias("_at"),
        struct(*order, *payload_columns).alias("event"),
        lit(False).alias("_asks"),
    )
    query_rows = rows.withColumns({"_at": col(time), "_asks": lit(True)})
    timeline = query_rows.unionByName(event_rows, allowMissingColumns=True)
    scanned = with_running_aggregates(
        timeline, keys, ["_at", "_asks"], time_bucket("_at"), event=nearest_event
    )
    return scanned.where("_asks").drop("_at", "_asks")


def with_trailing_aggregates(
    rows: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    *,
    end: str,
    event_time: str,
    seconds: float,
    **aggregates: AggregateSpec,
) -> DataFrame:
    """Add aggregates of the key's events in the trailing window ``[end - seconds, end)``.

    Each aggregate is a function (``F.sum``, ``F.min`` or ``F.max``) and a value expression. Its
    result is null if the window has no events.

    Time is divided into blocks of the window's length, so a window is a prefix of one block plus a
    suffix of the previous block. Each event is emitted twice, at its own time and one window length
    later. A forward scan of the originals gives the prefix, and a backward scan of the shifted
    copies gives the suffix.
    """
    per_timestamp = events.groupBy(*keys, event_time).agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggregates.items())
    )
    event_copies = per_timestamp.withColumn(
        "_echo", explode(array(lit(False), lit(True)))
    )
    effective_time = when(col("_echo"), add_seconds(event_time, seconds)).otherwise(
        col(event_time)
    )
    timeline = (
        rows.withColumn("_at", col(end))
        .unionByName(
            event_copies.select(
                *keys, *aggregates, "_echo", effective_time.alias("_at")
            ),
            True,
        )
        .withColumn(
            "_block", expr(f"unix_micros(_at) div {round(seconds * 1_000_000)}")
        )
    )
    running_aggs = {}
    for name, (agg_fn, _) in aggregates.items():
        running_aggs[f"_late_{name}"] = RunningAggregate(
            agg_fn, when(~col("_echo"), col(name))
        )
        running_aggs[f"_early_{name}"] = RunningAggregate(
            agg_fn, when(col("_echo"), col(name)), backward=True
        )
    # Input rows have a null _echo, which sorts them before events with the same timestamp.
    scanned = with_running_aggregates(
        timeline,
        [*keys, "_block"],
        ["_at", "_echo"],
        time_bucket("_at"),
        **running_aggs,
    )
    combined = (
        _PAIRWISE_COMBINERS[agg_fn](f"_early_{name}", f"_late_{name}").alias(name)
        for name, (agg_fn, _) in aggregates.items()
    )
    return scanned.where(isnull("_echo")).select(*rows.columns, *combined)


def build_partial_sessions(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    gap_seconds: int,
    **aggregates: AggregateSpec,
) -> DataFrame:
    """Aggregate rows per key and time ``slot`` of ``gap_seconds``; no slot can span two sessions.

    This is a plain aggregation, so it also works on a streaming DataFrame.
    """
    return rows.groupBy(*keys, time_slot_index(time, gap_seconds).alias("slot")).agg(
        F.min(time).alias("started_at"),
        F.max(time).alias("ended_at"),
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggregates.items()),
    )


def merge_partial_sessions(
    partial_sessions: DataFrame,
    keys: Sequence[str],
    gap_seconds: int,
    **agg_fns: AggregateFn,
) -> DataFrame:
    """Merge partial sessions that are at most ``gap_seconds`` apart.

    The window has one row per slot, so its size is bounded by the time span, not the row count.
    """
    window = Window.partitionBy(*keys).orderBy("slot")
    gap_millis = millis_between(lag("ended_at").over(window), "started_at")
    return (
        partial_sessions.withColumn("_opens", gap_millis > gap_seconds * 1000)
        .withColumn("_session", count_if("_opens").over(window))
        .groupBy(*keys, "_session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *(agg_fn(name).alias(name) for name, agg_fn in agg_fns.items()),
        )
        .drop("_session")
    )


def sessionize(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    gap_seconds: int,
    **aggregates: AggregateSpec,
) -> DataFrame:
    """Group each key's rows into sessions whose consecutive rows are at most ``gap_seconds`` apart.

    Returns one row per session with the keys, ``started_at``, ``ended_at`` and the aggregates.
    """
    partial_sessions = build_partial_sessions(
        rows, keys, time, gap_seconds, **aggregates
    )
    agg_fns = {name: agg_fn for name, (agg_fn, _) in aggregates.items()}
    return merge_partial_sessions(partial_sessions, keys, gap_seconds, **agg_fns)
