"""Exact medians for groups of any size.

Spark's ``median`` holds all values of a group in one task's memory. This module first builds a
fine-grained histogram to find the bucket containing the median, then ranks only that bucket.
Duplicates are pre-aggregated, and three-decimal readings leave few distinct values per bucket.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, floor, lit, log1p, signum

from doselake.operators.joins import Lookup
from doselake.operators.parts import PARTITION_COLUMN, aggregate_by_partition
from doselake.workspace import materialize

# Buckets are uniform in log(1 + |value|). Magnitudes up to 1e12 need fewer than 250,000 buckets.
BUCKETS_PER_LOG_UNIT = 4096


def count_value_frequencies(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return a materialized table with the ``frequency`` of each distinct ``value`` per key."""
    frequencies = df.groupBy(*keys, col(value_col).alias("value")).agg(
        F.count("*").alias("frequency")
    )
    return materialize(frequencies)


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, frequency_col: str | None = None
) -> DataFrame:
    """Compute ``n_values`` and ``median`` per key, averaging the middle two for an even count.

    Null values are skipped, and keys must not be null. Rows are weighted by ``frequency_col`` if
    given. ``df`` is read three times, so materialize it first if it is expensive to compute.
    """
    weight = col(frequency_col) if frequency_col else lit(1)
    bucket = floor(signum("value") * log1p(F.abs("value")) * BUCKETS_PER_LOG_UNIT)
    bucketed = (
        df.select(
            *keys, col(value_col).cast("double").alias("value"), weight.alias("weight")
        )
        .dropna(subset=["value"])
        .withColumn("band", bucket)
    )

    def find_median_buckets(partitioned: DataFrame) -> DataFrame:
        key_window = Window.partitionBy(PARTITION_COLUMN, *keys)
        return (
            partitioned.groupBy(PARTITION_COLUMN, *keys, "band")
            .agg(F.sum("weight").alias("in_band"))
            .withColumn(
                "below_band",
                _exclusive_running_sum("in_band", key_window.orderBy("band")),
            )
            .withColumn("n_values", F.sum("in_band").over(key_window))
            .where(_contains_median_rank(col("below_band"), col("in_band")))
        )

    median_buckets = aggregate_by_partition(bucketed, keys, find_median_buckets)
    value_window = Window.partitionBy(*keys).orderBy("value")
    return (
        Lookup.of(median_buckets, [*keys, "band"], "in_band")
        .attach(bucketed)
        .groupBy(*keys, "n_values", "below_band", "value")
        .agg(F.sum("weight").alias("weight"))
        .withColumn(
            "below",
            F.min("below_band").over(value_window)
            + _exclusive_running_sum("weight", value_window),
        )
        .where(_contains_median_rank(col("below"), col("weight")))
        .groupBy(*keys)
        .agg(F.max("n_values").alias("n_values"), avg("value").alias("median"))
    )


def _exclusive_running_sum(count_col: str, window: WindowSpec) -> Column:
    return F.sum(count_col).over(window) - col(count_col)


def _contains_median_rank(n_below: Column, count: Column) -> Column:
    """Check whether ranks ``n_below + 1`` through ``n_below + count`` include a median rank."""
    return col("n_values").between(2 * n_below, 2 * (n_below + count))
