"""Test that BPE encoding by tree concatenation matches tokenizing the full text."""

import functools
import hashlib
import os
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from doselake.llm.bpe import (
    Codec,
    merge_encodings,
    decode_documents,
    encode_documents,
    split_into_leaves,
)
from doselake.llm.queries import token_round_trip, get_tokenizer_path
from tests.comparing import assert_rows_equal, get_sample_dir
from tests.llm.corpus import make_documents_df, sample, words

TOKENIZERS = ["word_bpe_49k.json", "byte_bpe_50k.json"]

# Split-sensitive inputs: contractions, special tokens, Unicode composition, case and whitespace.
FRAGMENTS = [
    *(
        "a",
        "the",
        "ing",
        "'",
        "'re",
        "s",
        "7",
        "!",
        "~",
        " ",
        "\n",
        "\xa0",
        "\x1c",
        "\x00",
    ),
    *(
        "<|endoftext|>",
        "<|",
        "e\u0301",
        "\u0316",
        "\u0301",
        "\u1100",
        "\u1161",
        "\u11a8",
    ),
    *("İ", "Σ", "😀", "語"),
]
FRAGMENT_RUN_STRATEGY = st.tuples(
    st.sampled_from(FRAGMENTS), st.sampled_from([1, 1, 1, 2, 7, 150])
)
TEXT_STRATEGY = st.lists(FRAGMENT_RUN_STRATEGY, max_size=40).map(
    lambda runs: "".join(fragment * n for fragment, n in runs)
)


def tokenizer_file_path(name: str) -> str:
    return os.path.join(os.path.dirname(get_tokenizer_path()), name)


@functools.cache
def codec_of(name: str) -> Codec:
    return Codec(tokenizer_file_path(name))


def encode_and_decode(name: str, rows: list[tuple]) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_file_path(name))
    encoded = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    ]
    return [
        (doc_id, ids, tokenizer.decode(ids, skip_special_tokens=False))
        for doc_id, ids in encoded
    ]


@pytest.mark.parametrize("name", TOKENIZERS)
@given(TEXT_STRATEGY, st.sampled_from([5, 100, 400]))
@settings(deadline=None, max_examples=150)
def test_merged_leaf_encodings_match_full_text_encoding(name, text, leaf_chars):
    codec = codec_of(name)
    leaves = split_into_leaves(text, leaf_chars)
    leaf_encodings = [
        ids.values.to_numpy() for ids in next(codec.encode([pa.array(leaves)]))
    ]
    expected = codec.tokenizer.encode(text, add_special_tokens=False).ids
    assert merge_encodings(codec, leaves, leaf_encodings).tolist() == expected


def test_merge_inside_long_word_reencodes_only_a_small_window(monkeypatch):
    codec = Codec(get_tokenizer_path())
    text = "".join(words(random.Random(0), 20_000))
    leaves = split_into_leaves(text, 50_000)
    expected = codec.encode_text(text)
    encode = codec.encode_text
    leaf_encodings = [encode(leaf) for leaf in leaves]
    windows = []
    monkeypatch.setattr(
        codec, "encode_text", lambda window: windows.append(window) or encode(window)
    )
    assert merge_encodings(codec, leaves, leaf_encodings).tolist() == expected.tolist()
    assert 0 < max(map(len, windows)) <= 512


@pytest.mark.parametrize("name", TOKENIZERS)
def test_encode_and_decode_match_tokenizer_on_edge_cases(spark, name):
    rng = random.Random(1)
    long_text = " ".join(words(rng, 30_000))
    texts = [
        None,
        "",
        " \n",
        "a" * 20_001,
        " " * 5000,
        "".join(rng.choices(FRAGMENTS, k=9000)),
    ]
    rows = [
        *enumerate(texts),
        (7, long_text),
        (7, long_text),
        (7, long_text[5:]),
        (None, long_text),
        (None, "It's 42"),
    ]
    expected = encode_and_decode(name, rows)
    encoded_df = encode_documents(
        make_documents_df(spark, rows),
        tokenizer_file_path(name),
        2000,
        with_decoded=True,
    )
    assert_rows_equal(encoded_df, expected)
    assert_rows_equal(
        decode_documents(encoded_df, tokenizer_file_path(name)),
        [(doc_id, text) for doc_id, _, text in expected],
    )


def test_decode_skips_null_and_unknown_ids(spark):
    rows = [(1, None), (2, []), (3, [0, None, -1, 10**9, 2])]
    encoded_df = spark.createDataFrame(rows, "doc_id int, ids array<int>")
    assert_rows_equal(
        decode_documents(encoded_df, get_tokenizer_path()),
        [(1, ""), (2, ""), (3, "! #")],
    )


def test_empty_input_returns_no_rows(spark):
    assert encode_documents(
        make_documents_df(spark, []), get_tokenizer_path()
    ).isEmpty()


def test_token_round_trip_query_matches_tokenizer(spark):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    expected = [
        (doc_id, len(ids), sha256_hex(" ".join(map(str, ids))), sha256_hex(text))
        for doc_id, ids, text in encode_and_decode(
            TOKENIZERS[0], sample("documents", "doc_id", "text")
        )
    ]
    assert_rows_equal(token_round_trip(spark, get_sample_dir("sf0.01")), expected)
