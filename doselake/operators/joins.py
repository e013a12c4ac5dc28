"""Many-to-one lookup joins that handle skewed join keys."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    desc,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    to_json,
)

from doselake.session import get_shuffle_partitions
from doselake.workspace import (
    materialize,
    materialize_with_metrics,
    materialize_as_parquet,
)

BROADCAST_LIMIT_CONF = "spark.doselake.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
ROW_OVERHEAD_BYTES = 48

# Any key outside the 1000 most frequent accounts for less than 0.1% of the rows.
MAX_SALTED_KEYS = 1000


@dataclass(frozen=True)
class Lookup:
    """A lookup table with one row per key and a join strategy chosen by its size.

    Tables measured to be small are broadcast. Larger tables use a shuffle join in which hot keys
    are salted across all partitions.

    Attributes:
        table: The lookup table. Key columns must not contain nulls.
        keys: The join key columns.
        n_keys: The table's row count when it was measured.
        busiest: The hot keys to salt, or None if the table is broadcast.
    """

    table: DataFrame
    keys: list[str]
    n_keys: int
    busiest: DataFrame | None

    @classmethod
    def of(
        cls, table: DataFrame, keys: Sequence[str], weight: Column | str
    ) -> "Lookup":
        """Materialize and measure ``table``. ``weight`` estimates the matching rows per key."""
        row_bytes = octet_length(to_json(struct(*table.columns))) + ROW_OVERHEAD_BYTES
        table, metrics = materialize_with_metrics(
            table, n_keys=count("*"), n_bytes=F.sum(row_bytes)
        )
        limit = table.sparkSession.conf.get(
            BROADCAST_LIMIT_CONF, str(DEFAULT_BROADCAST_LIMIT)
        )
        hot_keys = (
            _find_hot_keys(table, keys, weight)
            if (metrics["n_bytes"] or 0) > int(limit)
            else None
        )
        return cls(table, list(keys), metrics["n_keys"], hot_keys)

    @classmethod
    def large(
        cls, table: DataFrame, keys: Sequence[str], weight: Column | str
    ) -> "Lookup":
        """Like ``of``, but never broadcast. Use for tables that grow with the input."""
        table = materialize_as_parquet(table)
        return cls(
            table, list(keys), table.count(), _find_hot_keys(table, keys, weight)
        )

    def holding(self, table: DataFrame) -> "Lookup":
        """Reuse the join strategy for ``table``, which must not have more keys or wider rows."""
        return replace(self, table=table)

    def attach(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``df`` to the lookup table. ``how`` is inner, left, left_semi or left_anti."""
        if self.busiest is None:
            return df.join(broadcast(self.table), self.keys, how)
        hot_keys = self.busiest.withColumn(
            "_salts", lit(get_shuffle_partitions(df.sparkSession))
        )
        n_salts = coalesce("_salts", lit(1))

        def add_salt(side: DataFrame, salt: Column) -> DataFrame:
            joined = side.join(broadcast(hot_keys), self.keys, "left")
            return joined.withColumn("_salt", salt).drop("_salts")

        # Salting by input partition ID distributes even identical rows and is stable on retries.
        left = add_salt(df, spark_partition_id() % n_salts)
        right = add_salt(self.table, explode(sequence(lit(0), n_salts - 1)))
        return left.join(right, [*self.keys, "_salt"], how).drop("_salt")


def _find_hot_keys(
    table: DataFrame, keys: Sequence[str], weight: Column | str
) -> DataFrame:
    return materialize(table.orderBy(desc(weight)).limit(MAX_SALTED_KEYS).select(*keys))


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row without shuffling a whole group to one task.

    ``df`` is read twice, so materialize it first if it is expensive to compute.
    """
    agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
    groups = df.groupBy(*keys).agg(count("*").alias("_n_rows"), *agg_exprs)
    return Lookup.of(groups, keys, "_n_rows").attach(df).drop("_n_rows")
