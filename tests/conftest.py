"""Shared fixtures: the Spark session and a helper for running queries on small inputs."""

from collections.abc import Callable, Iterator
from contextlib import chdir

import pytest
from pyspark.sql import DataFrame, SparkSession

from doselake import catalog
from doselake.session import build_session
from tests.building import make_timestamp, make_landing_line_rows, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Provide a local Spark session that retries failed tasks, as a cluster does.

    The non-UTC time zone exposes code that fails to treat timestamps as UTC. The session starts in
    an empty directory so that, as on a cluster, workers cannot import the package from there.
    """
    with chdir(tmp_path_factory.mktemp("session")):
        session = build_session(
            {
                "spark.master": "local[*,2]",
                "spark.driver.memory": "6g",
                "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms3g",
                "spark.sql.shuffle.partitions": "8",
                "spark.sql.session.timeZone": "America/St_Johns",
            }
        )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def run(spark, tmp_path) -> Callable[..., DataFrame]:
    """Provide a query runner for the given tables and a ``tree`` of files in arrival order."""

    def run_query(name: str, tree: dict | None = None, **tables) -> DataFrame:
        file_rows = [
            (path, make_timestamp(days=day)) for day, path in enumerate(tree or {})
        ]
        landing_tables = {
            "landing_files": file_rows,
            "landing_lines": make_landing_line_rows(tree or {}),
        }
        return catalog.get_queries()[name](
            spark, write_tables(tmp_path, **landing_tables, **tables)
        )

    return run_query
