"""Test benchmark search against a reference edit distance, and its recall on injected passages."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from doselake.llm.decontamination import (
    Index,
    find_closest_passage,
    find_benchmark_items,
    remove_contaminated_documents,
)
from doselake.llm.queries import contaminated_documents
from tests.comparing import assert_rows_equal, collect_sorted_rows, get_sample_dir
from tests.llm.corpus import make_documents_df, sample, table, words

SCHEMA = "item_id long, text string"


def reference_edit_distances(item: list, text: list, anywhere: bool) -> list[int]:
    """Return the last row of the Levenshtein dynamic programming matrix."""
    row = [0 if anywhere else end for end in range(len(text) + 1)]
    for item_word in item:
        prev_row, row = row, [row[0] + 1]
        for end, text_word in enumerate(text):
            row.append(
                min(
                    prev_row[end] + (item_word != text_word),
                    prev_row[end + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row


def apply_random_edits(rng: random.Random, item: list[str], n_edits: int) -> list[str]:
    edited = list(item)
    for pos in sorted(rng.sample(range(len(item)), n_edits), reverse=True):
        edited[pos : pos + 1] = rng.choice([[], ["other"], ["added", edited[pos]]])
    return edited


@given(st.lists(st.integers(1, 3), min_size=1, max_size=8), st.lists(st.integers(1, 3)))
@settings(deadline=None)
def test_closest_passage_matches_reference_edit_distance(item, text):
    distance, start, end = find_closest_passage(np.array(item), np.array(text))
    assert distance == min(reference_edit_distances(item, text, anywhere=True))
    assert (
        distance == reference_edit_distances(item, text[start:end], anywhere=False)[-1]
    )


@pytest.mark.parametrize(
    ("edit_share", "least_recall"), [(0, 1), (0.1, 0.98), (0.2, 0.95)]
)
def test_recall_on_injected_passages(edit_share, least_recall):
    rng = random.Random(0)
    items = [words(rng, rng.choice([10, 15, 24, 40, 60, 150])) for _ in range(300)]
    texts = [
        words(rng, 30)
        + apply_random_edits(rng, item, int(edit_share * len(item)))
        + words(rng, 9)
        for item in items
    ]
    benchmark_table = pa.table(
        {"item_id": range(300), "text": [" ".join(item) for item in items]}
    )
    matches = list(
        Index.of(benchmark_table, 0.2, 0.95, 0).matches(pa.array(map(" ".join, texts)))
    )
    assert len(matches) >= least_recall * len(items)
    for text_idx, item_idx, distance, _, _ in matches:
        assert text_idx == item_idx
        assert distance == min(
            reference_edit_distances(items[item_idx], texts[text_idx], anywhere=True)
        )


def test_handles_edge_cases_across_multiple_passes(spark):
    rng = random.Random(1)
    question = "Which of the ten rivers flows through Köln on its way?"
    long_item = " ".join(words(rng, 900))
    filler = " ".join(words(rng, 200_000))
    items = [
        (1, question),
        (1, question),
        (2, long_item),
        (None, "哪条河流经科隆"),
        (4, None),
        (5, "?!"),
    ]
    rows = [
        *enumerate(
            [
                None,
                "",
                "rivers " * 50_000,
                "Which of the ten rivers",
                "flows through Köln",
            ]
        ),
        (5, "Quiz: “WHICH of the ten—rivers flows through KÖLN on its way”"),
        (6, "Which of the nine rivers flows through Köln on way"),
        (6, "Which of the nine rivers flows through Köln on way"),
        (7, "Which of the nine rivers runs through Köln on way"),
        (8, f"{filler} {long_item}"),
        (None, "问题是哪条河流经科隆呢"),
    ]
    docs_df = make_documents_df(spark, rows)
    benchmark_df = table(spark, items, SCHEMA)
    assert_rows_equal(
        find_benchmark_items(docs_df, benchmark_df, index_bytes=2000),
        [
            (5, 1, 0, 7, 60),
            *[(6, 1, 2, 0, 50)] * 2,
            (8, 2, 0, len(filler) + 1, len(filler) + 1 + len(long_item)),
            (None, None, 0, 3, 10),
        ],
    )
    clean_df = remove_contaminated_documents(docs_df, benchmark_df, index_bytes=2000)
    assert clean_df.columns == docs_df.columns
    assert_rows_equal(clean_df.select("doc_id", "text"), [*rows[:5], rows[8]])


def test_empty_inputs_return_no_matches(spark):
    rows = [(1, "some text")]
    assert find_benchmark_items(
        make_documents_df(spark, []), table(spark, rows, SCHEMA)
    ).isEmpty()
    assert find_benchmark_items(
        make_documents_df(spark, rows), table(spark, [], SCHEMA)
    ).isEmpty()


def test_query_flags_only_contaminated_documents(spark):
    def normalize(text: str) -> str:
        return " ".join(["", *re.findall(r"[^\W_]+", text.lower()), ""])

    items = {
        item_id: normalize(text)
        for item_id, text in sample("benchmark", "item_id", "text")
    }
    texts = dict(sample("documents", "doc_id", "text"))
    actual_rows = collect_sorted_rows(
        contaminated_documents(spark, get_sample_dir("sf0.01"))
    )
    assert len(actual_rows) == len(texts) and any(row[1] for row in actual_rows)
    for doc_id, is_contaminated, n_items, _, passages in actual_rows:
        text = normalize(texts[doc_id])
        assert n_items >= sum(item in text for item in items.values())
        assert is_contaminated == bool(passages)
        for item_id, start, end in (
            map(int, p.split(":")) for p in passages.split(",") if p
        ):
            item, passage = (
                items[item_id].split(),
                normalize(texts[doc_id][start:end]).split(),
            )
            assert (
                reference_edit_distances(item, passage, anywhere=False)[-1]
                <= len(item) / 5
            )
