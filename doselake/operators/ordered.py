"""Skew-tolerant running aggregates and previous-row lookups over the ordered rows of each key.

A window partitioned by doser would sort all rows of the busiest doser in one task. Instead, each
key's rows are split into order-preserving buckets. Each bucket is aggregated to one summary row, a
prefix scan over the summaries computes the aggregates before and after each bucket, and the result
is added to the bucket as a seed row. A window partition therefore holds only a single bucket or
the summary rows of one key.

The caller supplies natural buckets, such as half hours, and the summaries record their row counts.
An oversized bucket, caused by a stuck clock for example, is range-partitioned into even
sub-buckets. If there are too many summaries, they are themselves scanned in buckets.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from doselake.functions.times import MINUTE, time_slot_index
from doselake.operators.joins import Lookup
from doselake.session import get_shuffle_partitions
from doselake.workspace import materialize_with_metrics, materialize_as_parquet

AggregateFn = Callable[[Column | str], Column]

TIME_BUCKET_SECONDS = 30 * MINUTE

BUCKET_LIMIT_CONF = "spark.doselake.maxRowsPerBucket"
DEFAULT_BUCKET_LIMIT = 250_000

# Ranges are hash-partitioned like any other bucket; several per task keeps the load balanced.
RANGES_PER_TASK = 4


@dataclass(frozen=True)
class RunningAggregate:
    """Specification of a running aggregate.

    Attributes:
        fold: ``F.sum``, ``F.min`` or ``F.max``: an aggregate that can merge its partial results.
        value: The expression to aggregate. Nulls are ignored.
        backward: Aggregate the following rows instead of the preceding rows.
        inclusive: Include the current row.
    """

    fold: AggregateFn
    value: Column
    backward: bool = False
    inclusive: bool = True


def time_bucket(time: Column | str) -> Column:
    """Return the bucket for time-ordered rows. A key's time span bounds its number of buckets."""
    return time_slot_index(time, TIME_BUCKET_SECONDS)


def _summarize_buckets(
    rows: DataFrame, keys: Sequence[str], aggregates: dict[str, RunningAggregate]
) -> DataFrame:
    agg_exprs = (agg.fold(agg.value).alias(name) for name, agg in aggregates.items())
    return rows.groupBy(*keys, "_bucket").agg(count("*").alias("_n_rows"), *agg_exprs)


def _split(
    rows: DataFrame, overfull: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Split the ``overfull`` buckets into evenly sized ranges, leaving the other buckets intact."""
    # Joining on a struct is null-safe, unlike joining on its individual fields.
    join_key = struct(*keys, "_bucket").alias("_identity")
    oversized_lookup = Lookup.of(
        overfull.select(join_key, "_n_rows"), ["_identity"], "_n_rows"
    )
    keyed = rows.select("*", join_key)
    unsplit_rows = oversized_lookup.attach(keyed, "left_anti").withColumn(
        "_range", lit(0)
    )
    # The row ID lets a range boundary fall between ties, and Spark samples to choose boundaries.
    # Both are nondeterministic, so materialize them to keep retries, summaries and rows consistent.
    row_id = monotonically_increasing_id()
    numbered = materialize_as_parquet(
        oversized_lookup.attach(keyed, "left_semi").withColumn("_range", row_id)
    )
    n_ranges = RANGES_PER_TASK * get_shuffle_partitions(rows.sparkSession)
    repartitioned = numbered.repartitionByRange(n_ranges, *keys, *order, "_range")
    split_rows = materialize_as_parquet(
        repartitioned.withColumn("_range", spark_partition_id())
    )
    return (
        unsplit_rows.unionByName(split_rows)
        .withColumn("_bucket", struct("_bucket", "_range"))
        .select(*rows.columns)
    )


def _compute_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: dict[str, RunningAggregate],
    may_nest: bool = True,
) -> DataFrame:
    """Compute the running aggregates over materialized rows that have a ``_bucket`` column."""
    limit = int(
        rows.sparkSession.conf.get(BUCKET_LIMIT_CONF, str(DEFAULT_BUCKET_LIMIT))
    )
    summaries, metrics = materialize_with_metrics(
        _summarize_buckets(rows, keys, aggregates),
        fullest=F.max("_n_rows"),
        n_buckets=count("*"),
    )
    if (metrics["fullest"] or 0) > limit:
        rows = _split(rows, summaries.where(col("_n_rows") > limit), keys, order)
        summaries = _summarize_buckets(rows, keys, aggregates)

    def scan_across_buckets(name: str, agg: RunningAggregate) -> Column:
        direction = desc if agg.backward else asc
        key_window = Window.partitionBy(*keys).orderBy(direction("_bucket"))
        return agg.fold(name).over(
            key_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def scan_within_bucket(name: str, agg: RunningAggregate) -> Column:
        direction = desc if agg.backward else asc
        bucket_window = Window.partitionBy(*keys, "_bucket").orderBy(
            "_is_row", *map(direction, order)
        )
        frame_end = Window.currentRow if agg.inclusive else -1
        return agg.fold(name).over(
            bucket_window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    if may_nest and metrics["n_buckets"] > limit:
        summary_rows = summaries.withColumns(
            {"_place": col("_bucket"), "_bucket": lit(0)}
        )
        seed_aggregates = {
            name: RunningAggregate(agg.fold, col(name), agg.backward, inclusive=False)
            for name, agg in aggregates.items()
        }
        scanned = _compute_running_aggregates(
            summary_rows, keys, ["_place"], seed_aggregates, may_nest=False
        )
        seeds = scanned.withColumnRenamed("_place", "_bucket")
    else:
        seeds = summaries.withColumns(
            {name: scan_across_buckets(name, aggregates[name]) for name in aggregates}
        )
    values = {name: agg.value for name, agg in aggregates.items()}
    return (
        rows.withColumns(values | {"_is_row": lit(True)})
        .unionByName(seeds.drop("_n_rows").withColumn("_is_row", lit(False)), True)
        .withColumns(
            {name: scan_within_bucket(name, agg) for name, agg in aggregates.items()}
        )
        .where("_is_row")
        .drop("_bucket", "_is_row")
    )


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per running aggregate, partitioned by ``keys`` and ordered by ``order``.

    ``bucket`` must be non-decreasing with respect to ``order``.
    """
    return _compute_running_aggregates(
        materialize_as_parquet(rows.withColumn("_bucket", bucket)),
        keys,
        order,
        aggregates,
    )


def with_previous_row(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Add ``previous``, a struct of the preceding row's ``order`` and ``carry`` columns.

    It is null for the first row of each key. ``order`` must be unique within a key.
    """
    previous_row = RunningAggregate(F.max, struct(*order, *carry), inclusive=False)
    return with_running_aggregates(rows, keys, order, bucket, previous=previous_row)
