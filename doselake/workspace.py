"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

Nothing is kept on an executor alone, so a job survives the loss of any of them.
"""

import atexit
import shutil
import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from doselake import folders

SHARED_FOLDER_CONF = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the application's checkpoint directory on storage shared by all executors."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        folder = spark.conf.get(SHARED_FOLDER_CONF, None)
        sc.setCheckpointDir(folder or create_local_shared_folder(sc.master))
    return sc.getCheckpointDir()


def create_local_shared_folder(master: str) -> str:
    """Create a fallback checkpoint directory for local mode, deleted when the process exits."""
    if not master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_CONF} to a folder that all executors share."
        )
    folder = tempfile.mkdtemp(prefix="doselake-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return f"file:{folder}"


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder, truncating its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and return it with the named aggregates, computed in the same pass."""
    observation = Observation()
    observed_df = df.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return materialize(observed_df), observation.get


def materialize_as_parquet(df: DataFrame, compression: str = "snappy") -> DataFrame:
    """Materialize a large ``df`` as Parquet to enable column pruning and predicate pushdown."""
    spark = df.sparkSession
    folder = new_temp_path(spark, "table")
    df.write.parquet(folder, compression=compression)
    return spark.read.schema(df.schema).parquet(folders.literal(folder))
