"""Spark session settings. These improve performance and do not affect job results."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Text cells compress so well that even a small Parquet file is worth splitting across tasks.
    "spark.sql.files.openCostInBytes": str(256 * 1024),
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column expression slows plan building fivefold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    conf = SparkConf().setAppName("doselake")
    conf.setAll(list({**RECOMMENDED_SETTINGS, **(settings or {})}.items()))
    return SparkSession.builder.config(conf=conf).getOrCreate()


def set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    """Apply the ``settings`` that the user has not already set, and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


@contextmanager
def defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the ``settings`` that the user has not already set."""
    applied_keys = set_defaults(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently so straggler tasks do not leave the cluster idle.

    Waits for all actions, then returns their results or raises the first error in argument order.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
