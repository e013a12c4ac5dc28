"""Replay stored data in its original arrival order to backfill or simulate a stream."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, percentile_approx, unix_micros

from doselake import folders
from doselake.sources.tree import restore_tree

DEFAULT_WAVE_COUNT = 3


def assign_wave(df: DataFrame, order_col: Column, num_waves: int) -> Column:
    """Return a zero-based wave index that splits ``df`` by approximate quantiles of ``order_col``.

    ``order_col`` must be numeric. Rows with equal values are assigned to the same wave.
    """
    quantiles = [wave / num_waves for wave in range(1, num_waves + 1)]
    upper_bounds = df.agg(percentile_approx(order_col, quantiles, 100)).first()[0] or []
    return sum(((order_col > bound).cast("int") for bound in upper_bounds[:-1]), lit(0))


def replay_tree(
    files_df: DataFrame,
    lines_df: DataFrame,
    root: str,
    order_col: Column,
    num_waves: int = DEFAULT_WAVE_COUNT,
) -> Iterator[int]:
    """Write a snapshot's files under ``root`` in ``order_col`` order, yielding after each wave."""
    wave_col = assign_wave(files_df, order_col, num_waves)
    for wave in range(num_waves):
        wave_files_df = files_df.where(wave_col == wave)
        restore_tree(
            lines_df.join(wave_files_df, "file_path", "left_semi"), root, wave_files_df
        )
        yield wave


def replay_table(
    df: DataFrame, folder: str, num_waves: int = DEFAULT_WAVE_COUNT
) -> Iterator[DataFrame]:
    """Replay ``df`` as a file stream in ``loaded_at`` order, yielding the stream after each wave.

    Each wave is published with a single rename, so a micro-batch never contains a partial load.
    """
    spark = df.sparkSession
    staging_dir = f"{folder}/held"
    input_dir = f"{folder}/inbox"
    waves_df = df.withColumn(
        "wave", assign_wave(df, unix_micros("loaded_at"), num_waves)
    )
    waves_df.write.partitionBy("wave").parquet(staging_dir)
    folders.make_dirs(spark, input_dir)
    reader = spark.readStream.schema(df.schema)
    stream_df = reader.parquet(folders.literal(input_dir), recursiveFileLookup=True)
    for wave in range(num_waves):
        if folders.exists(spark, f"{staging_dir}/wave={wave}"):
            folders.move(spark, f"{staging_dir}/wave={wave}", f"{input_dir}/{wave}")
        yield stream_df
