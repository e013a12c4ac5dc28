"""Test jump consistent hashing against the published algorithm, and per-shard slot numbering."""

import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from doselake import session
from doselake.llm.queries import document_shards
from doselake.llm.sharding import (
    assign_shards,
    jump_hash,
    find_rows_to_move,
    shard_for_key,
    write_shards,
)
from doselake.operators.ordered import BUCKET_LIMIT_CONF
from tests.comparing import assert_rows_equal, collect_sorted_rows, get_sample_dir
from tests.llm.corpus import make_documents_df, sample


def reference_shard(key: int, n_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < n_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (float(1 << 31) / float((key >> 33) + 1)))
    return shard


def assert_contiguous_positions(assignments) -> None:
    slots_by_shard = defaultdict(list)
    for shard, slot in assignments:
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_jump_hash_matches_published_algorithm(spark):
    rng = random.Random(0)
    keys = [0, 1, -1, 2**32 - 1, 2**63 - 1, -(2**63)]
    keys += [rng.getrandbits(64) - 2**63 for _ in range(2000)]
    shard_counts = (1, 2, 40, 1000, 2**31 - 1)
    result_df = spark.createDataFrame([(key,) for key in keys], "key long").select(
        "key",
        *(jump_hash(col("key"), count).alias(f"of_{count}") for count in shard_counts),
    )
    assert_rows_equal(
        result_df,
        [
            (key, *(reference_shard(key, count) for count in shard_counts))
            for key in keys
        ],
    )


def test_resharding_is_balanced_and_moves_rows_only_to_new_shards(spark):
    df = spark.range(40_000)
    shard_sizes = [
        size
        for _, size in collect_sorted_rows(
            df.groupBy(shard_for_key("id", 8).alias("s")).count()
        )
    ]
    assert shard_sizes == pytest.approx([5000] * 8, rel=0.05)
    moved_counts = Counter(
        new_shard
        for _, _, new_shard in collect_sorted_rows(find_rows_to_move(df, "id", 8, 10))
    )
    assert moved_counts == pytest.approx({8: 4000, 9: 4000}, rel=0.05)


def test_slots_are_contiguous_with_null_and_hot_keys(spark):
    rows = (
        [(i, "text") for i in range(200)]
        + [(5, None)] * 100
        + [(None, "x" * 10**6)] * 3
    )
    docs_df = make_documents_df(spark, rows).withColumn("slot", lit("old"))
    with session.defaults(spark, {BUCKET_LIMIT_CONF: "10"}):
        result_df = assign_shards(docs_df, "doc_id", 7)
    assert result_df.columns == [*docs_df.columns, "shard"]
    assert_rows_equal(
        result_df.select("doc_id", "text", "key"), [(*row, "extra") for row in rows]
    )
    assert_contiguous_positions(collect_sorted_rows(result_df.select("shard", "slot")))
    assert result_df.select("doc_id", "shard").distinct().count() == 201


def test_written_shards_match_assignments(spark, tmp_path):
    df = spark.range(100)
    write_shards(df, "id", 3, f"{tmp_path}/shards")
    expected = collect_sorted_rows(assign_shards(df, "id", 3).drop("slot"))
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/shards"), expected)


def test_empty_table(spark):
    assert assign_shards(make_documents_df(spark, []), "doc_id", 3).isEmpty()


def test_document_shards_query(spark):
    actual = collect_sorted_rows(document_shards(spark, get_sample_dir("sf0.01")))
    encoded_texts = [
        (doc_id, text.encode())
        for doc_id, text in sample("documents", "doc_id", "text")
    ]
    assert [row[:4] for row in actual] == [
        (i, len(t) + 16, zlib.crc32(t), "key") for i, t in encoded_texts
    ]
    assert_contiguous_positions(row[4:6] for row in actual)
    assert {row[4] for row in actual} == set(range(40))
    assert {new_shard for *_, shard, _, new_shard in actual if new_shard != shard} == {
        40
    }
