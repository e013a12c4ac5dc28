"""Small synthetic corpora and reference implementations shared by the operator tests."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from doselake import catalog
from doselake.operators.joins import BROADCAST_LIMIT_CONF
from tests.comparing import collect_sorted_rows, get_sample_dir

NO_BROADCAST_SETTINGS = {
    BROADCAST_LIMIT_CONF: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    """block component_id count digest hash ids key kind names rank row score shingles
    size start value a.b""".split()
)


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Build a DataFrame of up to three partitions, with extra columns to expose name collisions."""
    df = spark.createDataFrame(list(rows), schema).coalesce(3)
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text)`` rows."""
    return table(spark, rows, "doc_id long, text string")


def words(rng: random.Random, count: int) -> list[str]:
    """Generate ``count`` random words from a synthetic vocabulary of about 15,000."""
    syllables = [consonant + vowel for consonant in "bdklm" for vowel in "aeioé"]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(count)]


def sample(table_name: str, *columns: str, scale: str = "sf0.01") -> list[tuple]:
    """Read the given columns of a sample table as row tuples."""
    arrow_table = pq.read_table(
        f"{get_sample_dir(scale)}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))


def run_reference_sql(query: catalog.Query, data_dir: str) -> list[tuple]:
    """Run the query's reference SQL in DuckDB and return the sorted rows."""
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return collect_sorted_rows(
            connection.sql(catalog.get_query_sql(query)).to_arrow_table()
        )


def reference_connected_components(
    nodes: Iterable[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node ID in its connected component."""
    labels = {node: node for node in nodes}
    while unconverged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unconverged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
