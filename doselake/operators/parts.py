"""High-cardinality aggregations with a bounded number of rows per task.

Spark partially aggregates each input split before the shuffle. When few rows merge, that only
fills the task's memory with the whole split and causes a spill. Instead, rows are repartitioned
first, with the task count derived from the row count. Similar rows stay adjacent, so the shuffle
compresses well.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, pmod, when, xxhash64

PARTITION_COLUMN = "_part"
N_HASH_PARTITIONS = 2**16
ROWS_PER_TASK = 500_000

# Partitions are assigned to tasks by hash, so each task needs many of them for a balanced load.
SLICES_PER_TASK = 32


def _hash_partition_id(keys: Sequence[Column | str]) -> Column:
    return pmod(xxhash64(*keys), lit(N_HASH_PARTITIONS))


def skew_split_keys(
    df: DataFrame, group_keys: Sequence[Column], within: Sequence[str]
) -> list[Column]:
    """Return keys for ``aggregate_by_partition`` that salt only large groups, by ``within``."""
    partition_id = _hash_partition_id(group_keys)
    limit = math.ceil(ROWS_PER_TASK / SLICES_PER_TASK)
    skewed_counts = (
        df.groupBy(partition_id.alias(PARTITION_COLUMN))
        .count()
        .where(col("count") > limit)
    )
    skewed_ids, max_count = skewed_counts.agg(
        collect_list(PARTITION_COLUMN), F.max("count")
    ).first()
    n_salts = math.ceil((max_count or 1) / limit)
    return [
        *group_keys,
        when(partition_id.isin(skewed_ids), pmod(xxhash64(*within), lit(n_salts))),
    ]


def aggregate_by_partition(
    df: DataFrame,
    together: Sequence[Column | str],
    aggregate: Callable[[DataFrame], DataFrame],
    ranges: Sequence[str] = (),
    fallback_keys: Sequence[str] = (),
) -> DataFrame:
    """Apply ``aggregate``, which must group by the added ``PARTITION_COLUMN`` and by ``together``.

    A partition too large for one task, such as one with many duplicates of a row, uses Spark's
    usual partial aggregation. ``df`` is also read to count it, so materialize it if it is costly.

    ``ranges`` and ``fallback_keys`` name additional columns that ``aggregate`` groups by. Rows are
    range-partitioned by the former. Oversized partitions are first repartitioned by the latter.
    """
    keyed = df.withColumn(PARTITION_COLUMN, _hash_partition_id(together))
    skewed_ids_expr = collect_list(
        when(col("count") > ROWS_PER_TASK, col(PARTITION_COLUMN))
    )
    n_rows, skewed_ids = (
        keyed.groupBy(PARTITION_COLUMN)
        .count()
        .agg(F.sum("count"), skewed_ids_expr)
        .first()
    )
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_tasks = n_cores * math.ceil((n_rows or 1) / (ROWS_PER_TASK * n_cores))
    is_skewed = col(PARTITION_COLUMN).isin(skewed_ids)
    unskewed_rows = keyed.where(~is_skewed)
    repartition = (
        unskewed_rows.repartitionByRange if ranges else unskewed_rows.repartition
    )
    result = aggregate(repartition(n_tasks, *ranges, PARTITION_COLUMN)).drop(
        PARTITION_COLUMN
    )
    if not skewed_ids:
        return result
    skewed_rows = keyed.where(is_skewed)
    if fallback_keys:
        return result.unionByName(
            aggregate_by_partition(
                skewed_rows.drop(PARTITION_COLUMN), fallback_keys, aggregate, ranges
            )
        )
    return result.unionByName(aggregate(skewed_rows).drop(PARTITION_COLUMN))
