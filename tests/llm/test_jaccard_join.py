"""Test the grouped prefix-filter Jaccard join against a brute-force reference."""

import itertools
import random
import re
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from doselake import session
from doselake.llm import jaccard_join
from doselake.llm.jaccard_join import group_similar_documents
from doselake.llm.queries import near_duplicate_documents
from doselake.llm.words import build_shingle_sets, split_words
from tests.comparing import assert_rows_equal, collect_sorted_rows, get_sample_dir
from tests.llm.corpus import (
    NO_BROADCAST_SETTINGS,
    make_documents_df,
    reference_connected_components,
    run_reference_sql,
    words,
)


def word_shingles(text: str | None, n_words: int) -> set[tuple]:
    tokens = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    return {
        tuple(tokens[i : i + n_words])
        for i in range(max(len(tokens) - n_words + 1, bool(tokens)))
    }


def brute_force_jaccard_join(
    rows: list[tuple], n_words: int, threshold: str
) -> list[tuple]:
    shingle_sets = {
        doc_id: word_shingles(text, n_words)
        for doc_id, text in rows
        if doc_id is not None
    }
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in itertools.combinations(
            shingle_sets.items(), 2
        )
        if left and len(left & right) >= Fraction(threshold) * len(left | right)
    ]
    components = reference_connected_components(shingle_sets, edges)
    return [
        (doc_id, len(word_shingles(text, n_words)), components.get(doc_id))
        for doc_id, text in rows
    ]


def make_near_duplicate_texts(seed: int) -> list[str]:
    """Generate texts by cumulative random edits, so that many pairs fall near any threshold."""
    rng = random.Random(seed)
    boilerplate, texts = words(rng, 25), []
    for size in (3, 8, 20, 40, 60, 90):
        variants = [words(rng, size) + boilerplate * (size % 20 == 0)]
        for _ in range(45):
            edited = list(rng.choice(variants))
            for _ in range(rng.randint(0, 3)):
                pos = rng.randrange(len(edited) + 1)
                edited[pos : pos + rng.randint(0, 1)] = words(rng, rng.randint(0, 1))
            variants.append(edited)
        texts += [" ".join(variant) for variant in variants]
    rng.shuffle(texts)
    return texts


@given(
    st.lists(st.text("aAb \t\n\x00é\xa0", max_size=60), min_size=1), st.integers(1, 5)
)
@settings(deadline=None)
def test_shingle_hashing_preserves_set_and_intersection_sizes(texts, n_words):
    hashes, sizes = build_shingle_sets(split_words(pa.array(texts)), n_words)
    hashed_sets = [
        set(doc_hashes) for doc_hashes in np.split(hashes, np.cumsum(sizes)[:-1])
    ]
    exact_sets = [word_shingles(text, n_words) for text in texts]
    assert list(sizes) == [len(s) for s in exact_sets]
    assert [len(s & hashed_sets[0]) for s in hashed_sets] == [
        len(s & exact_sets[0]) for s in exact_sets
    ]


@pytest.mark.parametrize(("n_words", "threshold"), [(4, "0.85"), (2, "0.7")])
def test_components_match_brute_force_with_small_tiles(
    spark, monkeypatch, n_words, threshold
):
    monkeypatch.setattr(jaccard_join, "CELL_WEIGHT", 3000)
    rows = list(enumerate(make_near_duplicate_texts(n_words)))
    with session.defaults(spark, NO_BROADCAST_SETTINGS if n_words == 4 else {}):
        result_df = group_similar_documents(
            make_documents_df(spark, rows), n_words, float(threshold)
        )
        assert_rows_equal(result_df, brute_force_jaccard_join(rows, n_words, threshold))


def test_components_match_brute_force_with_small_vocabulary(spark):
    rng = random.Random(3)
    vocabulary = words(rng, 24)
    rows = [
        (i, " ".join(rng.sample(vocabulary, rng.randint(4, 9)))) for i in range(400)
    ]
    assert_rows_equal(
        group_similar_documents(make_documents_df(spark, rows), 1, 0.6),
        brute_force_jaccard_join(rows, 1, "0.6"),
    )


def test_handles_edge_case_rows_and_pairs_exactly_at_threshold(spark):
    numbered_words = [f"w{number}" for number in range(23)]
    long_doc_words = words(random.Random(0), 60_000)
    rows = [
        *enumerate(
            [None, None, "", " \n", "One two", "one\tTWO", "one two three", "É", "é"]
        ),
        (10, " ".join(numbered_words)),
        (11, " ".join(numbered_words[:20])),
        (12, " ".join(numbered_words[4:])),
        (-(2**63), " ".join(long_doc_words)),
        (2**63 - 1, " ".join(long_doc_words[500:])),
        (11, " ".join(numbered_words[:20])),
        (None, " ".join(numbered_words)),
    ]
    actual = collect_sorted_rows(
        group_similar_documents(make_documents_df(spark, rows), 4, 0.85)
    )
    assert {(11, 17, 10), (12, 16, 12), (5, 1, 4), (1, 0, 1), (None, 20, None)} <= set(
        actual
    )
    assert sorted(actual, key=str) == sorted(
        brute_force_jaccard_join(rows, 4, "0.85"), key=str
    )


def test_join_input_is_linear_in_near_duplicate_cluster_size(spark, monkeypatch):
    input_row_counts = []

    def spy_join_tiles(df, *args):
        input_row_counts.append(df.count())
        return original_join_tiles(df, *args)

    original_join_tiles = jaccard_join._join_tiles
    monkeypatch.setattr(jaccard_join, "_join_tiles", spy_join_tiles)
    monkeypatch.setattr(jaccard_join, "CELL_WEIGHT", 20_000)
    base_text = " ".join(words(random.Random(1), 80))
    result_df = group_similar_documents(
        make_documents_df(spark, [(i, f"{base_text} page {i}") for i in range(3000)])
    )
    assert {component for _, _, component in collect_sorted_rows(result_df)} == {0}
    assert sum(input_row_counts) <= 2 * 3000


def test_empty_table(spark):
    assert group_similar_documents(make_documents_df(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark):
    data_dir = get_sample_dir("sf0.001")
    expected = run_reference_sql(near_duplicate_documents, data_dir)
    assert_rows_equal(near_duplicate_documents(spark, data_dir), expected)
