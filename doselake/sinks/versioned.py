"""Versioned Parquet tables that a job replaces in full.

Each run publishes a new ``v<number>`` folder and readers use the highest version, so a failed run
never leaves a partially written table. Old versions are left to the storage retention policy.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from doselake import folders


def get_latest_version_path(spark: SparkSession, table: str) -> str:
    """Return the path of the table's latest version."""
    versions = folders.list_folder_numbers(spark, table, "v")
    if not versions:
        raise FileNotFoundError(f"No version has been written to {table}")
    return f"{table}/v{versions[-1]}"


def get_next_version_path(spark: SparkSession, table: str) -> str:
    """Return the path for the table's next version."""
    return (
        f"{table}/v{max(folders.list_folder_numbers(spark, table, 'v'), default=0) + 1}"
    )


def read_latest(
    spark: SparkSession, table: str, schema: StructType | None = None
) -> DataFrame:
    """Read the latest version of the table."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(folders.literal(get_latest_version_path(spark, table)))


def replace_table(
    rows: DataFrame,
    table: str,
    partition_by: Sequence[str] = (),
    rebalance: bool = True,
) -> DataFrame:
    """Write ``rows`` as a new version of the table and read it back.

    Disable ``rebalance`` if each output partition's rows are already clustered in a few tasks.
    """
    spark = rows.sparkSession
    # Rebalancing keeps the file count per partition low while splitting large ones across tasks.
    output_df = (
        rows.hint("rebalance", *partition_by) if partition_by and rebalance else rows
    )
    writer = output_df.write.partitionBy(*partition_by)
    folders.publish_atomically(
        spark, get_next_version_path(spark, table), writer.parquet
    )
    return read_latest(spark, table, rows.schema).select(*rows.columns)
