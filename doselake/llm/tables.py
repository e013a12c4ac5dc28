"""Helpers for reading, filtering and deduplicating the Parquet tables of a corpus."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct

from doselake import folders
from doselake.operators.joins import Lookup


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``embeddings`` or ``pages`` table."""
    return spark.read.parquet(folders.literal(f"{data_dir}/{name}.parquet"))


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls as empty strings and invalid UTF-8 replaced."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the full, sanitized ``text``."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), sanitized_text().alias("text")
    )


def without(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``excluded`` on ``doc_id``, keeping all columns.

    The join is null-safe. Texts are not shuffled as long as the ids can be broadcast.
    """
    excluded_ids = Lookup.of(
        _pack_rows_with_key(excluded).groupBy("key").count(), ["key"], "count"
    )
    return excluded_ids.attach(_pack_rows_with_key(docs), "left_anti").select("row.*")


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Keep one row per non-null ``doc_id``. Only rows with duplicate ids are shuffled."""
    packed = _pack_rows_with_key(docs)
    counts = packed.where("key.doc_id IS NOT NULL").groupBy("key").count()
    duplicate_ids = Lookup.of(counts.where("count > 1"), ["key"], "count")
    if duplicate_ids.n_keys == 0:
        return docs
    deduplicated = duplicate_ids.attach(packed, "left_semi").dropDuplicates(["key"])
    return (
        duplicate_ids.attach(packed, "left_anti")
        .unionByName(deduplicated)
        .select("row.*")
    )


def _pack_rows_with_key(docs: DataFrame) -> DataFrame:
    """Nest all columns in a ``row`` struct to avoid name clashes, with a non-null join ``key``."""
    key = struct(col("doc_id").cast("long").alias("doc_id"))
    return docs.select(key.alias("key"), struct("*").alias("row"))
