"""Merge source rows into a target table using a union and one aggregation instead of a join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, coalesce, col, lit, struct, when, xxhash64

from doselake.operators.parts import PARTITION_COLUMN, aggregate_by_partition


def insert_missing(target: DataFrame, source: DataFrame) -> DataFrame:
    """Return all target rows plus the distinct source rows missing from it, flagged ``is_new``."""
    existing = target.withColumn("is_new", lit(False))
    combined = existing.unionByName(source.withColumn("is_new", lit(True)))
    flagged = combined.groupBy(*target.columns).agg(bool_and("is_new").alias("is_new"))
    return existing.unionByName(flagged.where("is_new"))


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    *,
    target_order: Sequence[str],
    source_order: Sequence[str],
    together: Sequence[str] = (),
) -> DataFrame:
    """Return one row per key: the latest source version if there is one, else the target's.

    Each side is ranked by its order columns, with ties broken by the non-key values. The order
    columns are dropped from the result. ``action`` is kept, inserted, unchanged or updated.
    ``together`` lists key columns shared by adjacent rows; partitioning on them shrinks the shuffle.
    """
    if not set(together) <= set(keys):
        raise ValueError("Rows can only be kept together by columns of their key.")
    columns = [name for name in target.columns if name not in target_order]
    values = struct(*(name for name in columns if name not in keys)).alias("cells")
    existing = target.select(*keys, struct(*target_order, values).alias("old"))
    incoming = source.select(*keys, struct(*source_order, values).alias("new"))
    old, new = col("old"), col("new")
    action = (
        when(new.isNull(), "kept")
        .when(old.isNull(), "inserted")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )

    def get_latest_versions(versions: DataFrame) -> DataFrame:
        # Spark uses a sort-based aggregate here. A leading hash resolves most comparisons at once;
        # otherwise keys sharing the same line and doser prefix are compared column by column.
        by_key = versions.groupBy(xxhash64(*keys), PARTITION_COLUMN, *keys)
        return by_key.agg(
            F.max(old)["cells"].alias("old"), F.max(new)["cells"].alias("new")
        )

    return (
        aggregate_by_partition(
            existing.unionByName(incoming, allowMissingColumns=True),
            together or keys,
            get_latest_versions,
        )
        .select(*keys, coalesce(new, old).alias("winner"), action.alias("action"))
        .select(
            *(name if name in keys else f"winner.{name}" for name in columns), "action"
        )
    )
