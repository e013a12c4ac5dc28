"""Parquet tables that a stream writes as one ``batch=<number>`` folder per micro-batch.

Existing folders are never rewritten, so writes are idempotent when Spark replays a batch.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import bool_or, col, collect_set, desc, lit, row_number
from pyspark.sql.types import StructType

from doselake import folders
from doselake.functions.times import to_utc_date
from doselake.operators.ordered import AggregateFn
from doselake.workspace import materialize_with_metrics

# Number of batches between full snapshots of a keyed table. Reads start from the latest snapshot.
FULL_EVERY = 16


@dataclass(frozen=True)
class AppendOnlyTable:
    """A table to which each batch appends rows."""

    spark: SparkSession
    folder: str
    schema: str
    partition_by: Sequence[str] = ()

    def append(self, df: DataFrame, batch: int) -> None:
        """Append the rows of a batch, unless it has already been written."""
        fields = StructType.fromDDL(self.schema).fields
        typed_df = df.select(
            *(col(field.name).cast(field.dataType) for field in fields)
        )
        batch_path = f"{self.folder}/batch={batch}"
        if folders.exists(self.spark, batch_path):
            # A replayed batch must still be consumed, or the stream's state would not advance.
            typed_df.write.format("noop").mode("append").save()
        else:
            output_df = (
                typed_df.hint("rebalance", *self.partition_by)
                if self.partition_by
                else typed_df
            )
            writer = output_df.write.partitionBy(*self.partition_by)
            folders.publish_atomically(self.spark, batch_path, writer.parquet)

    def batches(self) -> list[int]:
        """Return the IDs of the written batches in ascending order."""
        return folders.list_folder_numbers(self.spark, self.folder, "batch=")

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including the ``batch`` partition column."""
        batch_paths = [
            folders.literal(f"{self.folder}/batch={batch_id}") for batch_id in batch_ids
        ]
        reader = self.spark.read.schema(f"{self.schema}, batch bigint")
        return (
            reader.option("basePath", self.folder).parquet(*batch_paths)
            if batch_paths
            else reader.parquet()
        )

    def read(self) -> DataFrame:
        """Read all rows."""
        return self.read_batches(self.batches()).drop("batch")


class KeyedTable:
    """A table with one row per key. Between snapshots, a batch stores only the changed keys."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, keys: Sequence[str]
    ):
        self.changes = AppendOnlyTable(spark, folder, schema)
        self.keys = list(keys)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current rows, or the rows as they were before the given batch."""
        batch_ids = [
            batch_id
            for batch_id in self.changes.batches()
            if before is None or batch_id < before
        ]
        snapshot_id = max(
            (batch_id for batch_id in batch_ids if batch_id % FULL_EVERY == 0),
            default=0,
        )
        ids_to_read = [batch_id for batch_id in batch_ids if batch_id >= snapshot_id]
        versions_df = self.changes.read_batches(ids_to_read)
        return (
            self._newest(versions_df)
            if len(ids_to_read) > 1
            else versions_df.drop("batch")
        )

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        version_rank = row_number().over(
            Window.partitionBy(*self.keys).orderBy(desc("batch"))
        )
        return (
            versions_df.withColumn("_age", version_rank)
            .where(col("_age") == 1)
            .drop("_age", "batch")
        )

    def upsert(self, df: DataFrame, batch: int) -> None:
        """Insert or replace the rows in ``df``, which must have one row per key."""
        if batch > 0 and batch % FULL_EVERY == 0:
            existing_df = self.read(before=batch)
            updates_df = df.select(*existing_df.columns, lit(batch).alias("batch"))
            df = self._newest(
                updates_df.unionByName(existing_df, allowMissingColumns=True)
            )
        self.changes.append(df, batch)

    def folded_in(
        self, df: DataFrame, batch: int, **aggregations: AggregateFn
    ) -> DataFrame:
        """Aggregate ``df`` with the stored rows, returning one row per distinct key in ``df``."""
        columns = [*self.keys, *aggregations]
        existing_df = self.read(before=batch).select(
            *columns, lit(False).alias("_changed")
        )
        aggregated_df = (
            existing_df.union(df.select(*columns, lit(True)))
            .groupBy(*self.keys)
            .agg(
                bool_or("_changed").alias("_changed"),
                *(agg_fn(name).alias(name) for name, agg_fn in aggregations.items()),
            )
        )
        return aggregated_df.where("_changed").drop("_changed")

    def accumulate(
        self, df: DataFrame, batch: int, **aggregations: AggregateFn
    ) -> None:
        """Aggregate ``df`` with the stored rows and upsert the result."""
        self.upsert(self.folded_in(df, batch, **aggregations), batch)


class DatePartitionedTable:
    """A table partitioned by the date of its ``time`` column. A batch replaces whole partitions.

    A batch only reads and writes the affected dates, however long the stream has run. It is staged
    in a single write, then moved one partition at a time; a replay completes any remaining moves.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str, time: str):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.time = time
        self.staged = AppendOnlyTable(
            spark, f"{folder}/_staged", f"{schema}, day date", ["day"]
        )

    def with_dates(self, df: DataFrame) -> tuple[DataFrame, list[date]]:
        """Materialize ``df`` and return it with its distinct dates (few enough to collect)."""
        df, metrics = materialize_with_metrics(
            df, dates=collect_set(to_utc_date(self.time))
        )
        return df, metrics["dates"]

    def read(
        self, dates: Iterable[date] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the given dates (all by default), optionally as they were before the given batch."""
        partitions = (
            folders.subfolders(self.spark, self.folder) if dates is None else dates
        )
        batch_paths = []
        for date_dir in (
            f"{self.folder}/{name}" for name in map(str, partitions) if name[0] != "_"
        ):
            batch_ids = folders.list_folder_numbers(self.spark, date_dir)
            if visible_ids := [
                batch_id
                for batch_id in batch_ids
                if before is None or batch_id < before
            ]:
                batch_paths.append(folders.literal(f"{date_dir}/{visible_ids[-1]}"))
        return self.spark.read.schema(self.schema).parquet(*batch_paths)

    def replace_dates(self, df: DataFrame, batch: int) -> None:
        """Replace the date partitions present in ``df`` with its rows."""
        self.staged.append(df.withColumn("day", to_utc_date(self.time)), batch)
        staging_path = f"{self.staged.folder}/batch={batch}"
        for partition_dir in folders.subfolders(self.spark, staging_path):
            target_path = f"{self.folder}/{partition_dir.removeprefix('day=')}/{batch}"
            folders.move(self.spark, f"{staging_path}/{partition_dir}", target_path)
