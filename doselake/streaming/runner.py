"""Shared helpers for running ``availableNow`` streaming queries and for stateful deduplication."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

from doselake import session
from doselake.sources.tables import read_table
from doselake.sources.tree import limit_listing_parallelism
from doselake.sources.waves import replay_table
from doselake.workspace import new_temp_path

BatchHandler = Callable[[DataFrame, int], None]

# These streams never drop late rows, so state grows without bound. RocksDB keeps it off-heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def run_batches(
    stream_df: DataFrame,
    folder: str,
    batch_handler: BatchHandler,
    output_mode: str = "append",
) -> None:
    """Call ``batch_handler`` with each available micro-batch and its ID, then stop.

    The checkpoint is stored under ``folder``. A failed batch is retried on the next run.
    """
    spark = stream_df.sparkSession
    writer = (
        stream_df.writeStream.foreachBatch(batch_handler)
        .outputMode(output_mode)
        .trigger(availableNow=True)
    )
    with limit_listing_parallelism(spark):
        with session.defaults(spark, STATE_STORE_SETTINGS):
            query = writer.option("checkpointLocation", f"{folder}/checkpoint").start()
        query.awaitTermination()


def run_update_batches(
    aggregated_df: DataFrame, folder: str, batch_handler: BatchHandler
) -> None:
    """Run an aggregation with ``run_batches`` in update mode: each batch holds the changed groups.

    Reading the batch updates the state, so ``batch_handler`` must consume it fully, exactly once.
    """
    run_batches(aggregated_df, folder, batch_handler, "update")


def deduplicate_stream(
    stream_df: DataFrame, key_cols: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Deduplicate on ``key_cols`` with an aggregation that emits each key only in its first batch.

    Unlike ``dropDuplicates``, this combines duplicates before the shuffle, so a hot key does not
    overload one task. It can also compute ``aggregates`` over the duplicates in that first batch.
    """
    return (
        stream_df.withColumn("_batch_time", current_timestamp())
        .groupBy(*key_cols)
        .agg(
            (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"),
            *(agg_expr.alias(name) for name, agg_expr in aggregates.items()),
        )
        .where("_is_new")
        .drop("_is_new")
    )


def backfill(
    spark: SparkSession, data_dir: str, job: Callable[..., DataFrame], *table_names: str
) -> DataFrame:
    """Replay history tables through ``job(*streams, folder)``, restarting it after each wave."""
    folder = new_temp_path(spark, job.__name__)
    replays = (
        replay_table(read_table(spark, data_dir, name), f"{folder}/{name}")
        for name in table_names
    )
    results = [job(*streams, folder) for streams in zip(*replays)]
    return results[-1]
