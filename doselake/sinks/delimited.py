"""Tables stored as headerless, semicolon-delimited UTF-8 text, one subfolder per append."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, split, timestamp_millis, try_element_at

from doselake import folders
from doselake.formats import DELIMITER
from doselake.sources.tables import text_schema


def append_delimited(df: DataFrame, table_path: str, batch: int) -> None:
    """Append ``df`` as the subfolder ``batch``. Appending the same batch again is a no-op.

    Leading and trailing whitespace and control characters are trimmed from cells. Nulls and blanks
    are written as empty fields; cells that contain a quote are quoted.
    """

    def write_csv(path: str) -> None:
        df.write.csv(path, sep=DELIMITER, emptyValue="")

    folders.publish_atomically(df.sparkSession, f"{table_path}/{batch}", write_csv)


def append_partitions(df: DataFrame, table_path: str, partition_col: str) -> None:
    """Append one subfolder per value of ``partition_col`` (a date or number), named by that value.

    All partitions are written in one pass. Partitions that already exist are skipped.
    """
    spark = df.sparkSession
    staging_path = folders.make_staging_path(table_path)
    rebalanced_df = df.hint("rebalance", partition_col)
    rebalanced_df.write.partitionBy(partition_col).csv(
        staging_path, sep=DELIMITER, emptyValue=""
    )
    for partition_dir in folders.subfolders(spark, staging_path):
        target_path = f"{table_path}/{partition_dir.removeprefix(f'{partition_col}=')}"
        if not folders.exists(spark, target_path):
            folders.move(spark, f"{staging_path}/{partition_dir}", target_path)


def read_delimited(
    spark: SparkSession, table_path: str, columns: Sequence[str]
) -> DataFrame:
    """Read the whole table as string columns, matched by position. Blank cells become null."""
    input_paths = (
        [folders.literal(table_path)] if folders.exists(spark, table_path) else []
    )
    return spark.read.csv(
        input_paths, text_schema(columns), sep=DELIMITER, recursiveFileLookup=True
    )


def read_history(
    spark: SparkSession, table_path: str, columns: Sequence[str]
) -> DataFrame:
    """Read the table and add ``loaded_at``, parsed from the subfolder name (epoch milliseconds)."""
    batch_millis = try_element_at(split("_metadata.file_path", "/"), lit(-2)).cast(
        "bigint"
    )
    return read_delimited(spark, table_path, columns).withColumn(
        "loaded_at", timestamp_millis(batch_millis)
    )
