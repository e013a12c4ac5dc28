"""Test Huffman codes against exhaustive search, and token files for lossless round trips."""

import itertools
import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from doselake.llm.huffman import HuffmanCode, compute_code_lengths
from doselake.llm.queries import coded_token_files, get_tokenizer_path
from doselake.llm.token_files import read_token_files, write_token_files
from tests.comparing import assert_rows_equal, get_sample_dir
from tests.llm.corpus import make_documents_df, sample, words


def expected_token_layout(rows: list[tuple], end_id: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    offset, expected = 0, []
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is not None, row[0])):
        token_ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            end_id,
        ]
        expected.append((doc_id, offset, len(token_ids), token_ids))
        offset += len(token_ids)
    return expected


@given(st.lists(st.integers(1, 1000), min_size=1, max_size=7), st.integers(3, 5))
@settings(deadline=None)
def test_length_limited_code_is_optimal(counts, max_bits):
    lengths = compute_code_lengths(np.array(counts), max_bits)
    assert lengths.max() <= max_bits and (0.5**lengths).sum() <= 1
    candidates = itertools.combinations_with_replacement(
        range(1, max_bits + 1), len(counts)
    )
    feasible = (
        candidate
        for candidate in candidates
        if sum(0.5**bits for bits in candidate) <= 1
    )
    assert lengths @ counts == min(
        np.dot(candidate, sorted(counts)[::-1]) for candidate in feasible
    )


def test_codes_are_canonical():
    code = HuffmanCode(np.array([2, 0, 1, 3, 3]), block_ids=2)
    data, n_bytes, checkpoints = code.encode(np.array([0, 2, 3, 4]), np.array([4]))
    assert data[: n_bytes[0]].tolist() == [0b10_0_110_11, 0b1_0000000]
    assert checkpoints.tolist() == [0, 3]


def test_raises_when_vocabulary_does_not_fit_max_bits():
    with pytest.raises(ValueError):
        compute_code_lengths(np.ones(9, np.int64), 3)


@pytest.mark.parametrize("max_bits", [6, 25])
def test_block_decodes_independently_of_preceding_data(max_bits):
    code = HuffmanCode(compute_code_lengths(2 ** np.arange(40), max_bits), block_ids=16)
    assert code.width == max_bits
    token_ids = np.random.default_rng(0).integers(40, size=1000)
    n_tokens = np.array([1000])
    data, n_bytes, checkpoints = code.encode(token_ids, n_tokens)
    assert (
        code.decode(data, n_bytes, checkpoints, n_tokens).tolist() == token_ids.tolist()
    )
    data[: checkpoints[30] // 8] = 0
    block = code.decode(data, n_bytes, checkpoints[30:31], np.array([16]))
    assert block.tolist() == token_ids[480:496].tolist()


def test_edge_case_documents_round_trip_in_doc_id_order(spark, tmp_path):
    rng = random.Random(0)
    rows = [(rng.getrandbits(64) - 2**63, " ".join(words(rng, 40))) for _ in range(300)]
    rows += [
        (None, "no id"),
        (1, None),
        (2, ""),
        *[(3, "twice")] * 2,
        (4, "long text " * 10**5),
    ]
    output_dir = f"{tmp_path}/tokens [1]"
    write_token_files(
        make_documents_df(spark, rows),
        get_tokenizer_path(),
        output_dir,
        70_000,
        max_bits=11,
    )
    assert_rows_equal(
        read_token_files(spark, output_dir), expected_token_layout(rows, 70_000)
    )
    part_files = sorted((tmp_path / "tokens [1]/documents").glob("part-*"))
    stored_doc_ids = [
        doc_id
        for file in part_files
        for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ]
    assert len(part_files) > 1 and stored_doc_ids == [
        row[0] for row in expected_token_layout(rows, 0)
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_round_trip_with_zero_or_one_distinct_token(spark, tmp_path, rows):
    write_token_files(
        make_documents_df(spark, rows), get_tokenizer_path(), str(tmp_path), end_id=2
    )
    assert_rows_equal(
        read_token_files(spark, str(tmp_path)), expected_token_layout(rows, 2)
    )


def test_coded_token_files_query(spark):
    expected = [
        (*row, zlib.crc32(np.array(token_ids, "<u4")))
        for *row, token_ids in expected_token_layout(
            sample("documents", "doc_id", "text"), 2
        )
    ]
    assert_rows_equal(coded_token_files(spark, get_sample_dir("sf0.01")), expected)
