"""Tokenize text batches into 64-bit word and shingle hashes without allocating per-word strings."""

import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from doselake.llm.batches import (
    flatten_binary_column,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    lengths_to_starts,
)

SPACE = ord(" ")

# ``bytes.translate`` tables that lowercase ASCII letters and map word delimiters to spaces.
WHITESPACE_SPLIT_TABLE = bytes(
    SPACE if 9 <= byte <= 13 else byte for byte in range(256)
).lower()
PUNCTUATION_SPLIT_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else SPACE for byte in range(256)
).lower()

# Range of UTF-8 lead bytes for kana and common CJK ideographs, which take three bytes each.
IDEOGRAPH_LEAD_BYTES = (0xE3, 0xE9)

# Words up to this many bytes use vectorized hashing, eight bytes at a time.
SHORT_WORD_BYTES = 32
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, stored as flat arrays.

    Attributes:
        hashes: The hash of each word.
        counts: The number of words in each text.
        starts: The byte offset of each word within its text.
        lengths: The length of each word in bytes.
    """

    hashes: np.ndarray
    counts: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def split_words(
    texts: pa.Array, table: bytes = WHITESPACE_SPLIT_TABLE, ideographs: bool = False
) -> Words:
    """Split texts on bytes that ``table`` maps to spaces, and optionally around each ideograph."""
    values, sizes = flatten_binary_column(pc.binary_join_element_wise(texts, "", " "))
    normalized = values.tobytes().translate(table) + b" " * 8
    data = np.frombuffer(normalized, np.uint8)
    in_word = data != SPACE
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    if ideographs:
        lead_offsets = np.flatnonzero(
            (data >= IDEOGRAPH_LEAD_BYTES[0]) & (data <= IDEOGRAPH_LEAD_BYTES[1])
        )
        splits = np.union1d(lead_offsets, lead_offsets + 3)
        splits = np.repeat(splits[in_word[splits - 1] & in_word[splits]], 2)
        boundaries = np.insert(boundaries, np.searchsorted(boundaries, splits), splits)
    starts = np.ascontiguousarray(boundaries[::2])
    lengths = boundaries[1::2] - starts
    counts = np.diff(np.searchsorted(starts, lengths_to_offsets(sizes)))
    relative_starts = starts - np.repeat(lengths_to_starts(sizes), counts)
    return Words(
        _hash_words(normalized, starts, lengths), counts, relative_starts, lengths
    )


def _hash_words(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = lengths.astype(np.uint64) * GOLDEN_RATIO_64
    for offset in range(0, SHORT_WORD_BYTES, 8):
        active = np.flatnonzero(lengths > offset) if offset else slice(None)
        chunks = (
            uint64_view[starts[active] + offset]
            & LOW_BYTE_MASKS[np.minimum(lengths[active] - offset, 8)]
        )
        hashes[active] = mix64(hashes[active] ^ chunks)
    for i in np.flatnonzero(lengths > SHORT_WORD_BYTES):
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : starts[i] + lengths[i]])
    return hashes


def build_shingle_sets(words: Words, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct ``n_words``-word shingle hashes and their count.

    A shorter text yields one shingle of all its words, and a text without words yields none.
    """
    padding = n_words - 1
    starts = lengths_to_starts(words.counts + padding)
    padded = np.zeros(len(words.hashes) + padding * (len(starts) + 1), np.uint64)
    padded[concat_ranges(starts, words.counts)] = words.hashes
    rolling_hashes = padded[: len(padded) - padding]
    for shift in range(1, n_words):
        rolling_hashes = (
            rolling_hashes * GOLDEN_RATIO_64
            + padded[shift : shift + len(rolling_hashes)]
        )

    counts = np.maximum(words.counts - padding, words.counts > 0)
    shingles = rolling_hashes[concat_ranges(starts, counts)]
    offsets = lengths_to_offsets(counts)
    for start, end in itertools.pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    return shingles[is_first[:-1]], row_sums(is_first[:-1], counts)
