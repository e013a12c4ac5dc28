"""Benchmark decontamination: fuzzy search for benchmark items in documents.

Windows about as long as the items slide over every document, word by word. Each window is embedded
with random walks and looked up by sampled keys (see ``random_walks``), and each hit is verified by
exact edit distance. A lossless prefilter skips windows that share too few bigrams with the
benchmark to match any item. The documents are scanned in place and never shuffled.
"""

import functools
import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, lit, octet_length, pmod, xxhash64

from doselake.llm.batches import (
    MIB,
    lengths_to_offsets,
    concat_ranges,
    slice_batches,
    lengths_to_starts,
)
from doselake.llm.random_walks import Walks
from doselake.llm.tables import select_texts, sanitized_text
from doselake.llm.words import (
    PUNCTUATION_SPLIT_TABLE,
    GOLDEN_RATIO_64,
    Words,
    mix64,
    split_words,
)
from doselake.workspace import materialize_with_metrics, materialize_as_parquet

# Items share a window size if they are less than 20% longer than the window.
WINDOW_GROWTH_FACTOR = 1.2
# Longer items are split into segments that are all indexed. By the pigeonhole principle, one
# segment has at most its proportional share of the edits.
MAX_WINDOW_WORDS = 128

SLOTS_PER_WORD_PAIR = 32
SLICE_BYTES = 2 * MIB

MATCH_SCHEMA = "doc_id long, item_id long, distance long, start long, end long"


def find_benchmark_items(
    docs_df: DataFrame,
    items_df: DataFrame,
    max_edit_share: float = 0.2,
    recall: float = 0.95,
    index_bytes: int = 8 * MIB,
    seed: int = 0,
) -> DataFrame:
    """Find benchmark items (``item_id``, ``text``) in documents (``doc_id``, ``text``).

    Words are case-insensitive runs of letters and digits, or single ideographs. A passage matches
    an item if their word-level edit distance is at most ``max_edit_share`` times the item's word
    count. There are no false positives, and exact copies are always found. A passage with the
    maximum number of edits is found with probability ``recall``, and one with fewer edits with
    higher probability.

    About ``index_bytes`` of items are indexed and broadcast at a time; a larger benchmark takes
    several passes over the documents.

    Returns one row per document row and distinct item found in it: ``doc_id``, ``item_id``, and the
    ``distance``, ``start`` and ``end`` (in code points, end exclusive) of the first closest
    passage. A text that is null or has no words matches nothing. Null and duplicate ids pass
    through, other columns are ignored, and the result is empty if either input is empty.
    """
    indexes = _build_indexes(items_df, max_edit_share, recall, index_bytes, seed)
    return functools.reduce(
        DataFrame.union,
        (_search_index(select_texts(docs_df), index) for index in indexes),
    )


def remove_contaminated_documents(
    docs_df: DataFrame,
    items_df: DataFrame,
    max_edit_share: float = 0.2,
    recall: float = 0.95,
    index_bytes: int = 8 * MIB,
    seed: int = 0,
) -> DataFrame:
    """Drop documents in which ``find_benchmark_items`` finds a match, preserving all columns.

    Each row is filtered on its own ``text`` during the scan, so no ids or join are needed.
    """

    def drop_matches(df: DataFrame, index: Index) -> DataFrame:
        def get_match_mask(batch: pa.RecordBatch) -> np.ndarray:
            return np.isin(
                range(len(batch)), [match[0] for match in index.matches(batch["text"])]
            )

        @arrow_udf("boolean")
        def is_contaminated(texts: pa.Array) -> pa.Array:
            slices = slice_batches(
                [pa.record_batch({"text": texts})], n_bytes=SLICE_BYTES
            )
            return pa.array(np.concatenate([*map(get_match_mask, slices)]))

        return df.where(~is_contaminated(sanitized_text()))

    for shard, index in enumerate(
        _build_indexes(items_df, max_edit_share, recall, index_bytes, seed)
    ):
        docs_df = drop_matches(
            materialize_as_parquet(docs_df) if shard else docs_df, index
        )
    return docs_df


def _build_indexes(
    items_df: DataFrame,
    max_edit_share: float,
    recall: float,
    index_bytes: int,
    seed: int,
) -> Iterator["Index"]:
    """Yield one index per benchmark shard of about ``index_bytes``, and always at least one."""
    if not 0 <= max_edit_share < 0.5 or not 0 < recall < 1:
        raise ValueError(
            "The share of edits must be under a half, and the recall between 0 and 1."
        )
    valid_df = items_df.where("text IS NOT NULL").selectExpr(
        "CAST(item_id AS long) AS item_id", "text"
    )
    valid_df, metrics = materialize_with_metrics(
        valid_df.distinct(), n_bytes=F.sum(octet_length("text") + 8)
    )
    n_shards = math.ceil((metrics["n_bytes"] or 1) / index_bytes)
    for shard in range(n_shards):
        shard_df = valid_df.where(
            pmod(xxhash64("item_id", "text"), lit(n_shards)) == shard
        )
        yield Index.of(shard_df.toArrow(), max_edit_share, recall, seed)


def _search_index(texts_df: DataFrame, index: "Index") -> DataFrame:
    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, n_bytes=SLICE_BYTES):
            matches = np.array([*index.matches(batch["text"])], np.int64).reshape(-1, 5)
            row_indices, item_indices, distances, starts, ends = matches.T
            id_columns = {
                "doc_id": batch["doc_id"].take(row_indices),
                "item_id": index.ids.take(item_indices),
            }
            yield pa.record_batch(
                id_columns | {"distance": distances, "start": starts, "end": ends}
            )

    return materialize_as_parquet(texts_df.mapInArrow(search_batches, MATCH_SCHEMA))


def _normalize_and_tokenize(texts: pa.Array) -> tuple[pa.Array, Words]:
    """Return the texts, lowercased with non-ASCII punctuation replaced by spaces, and their words."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pN\pM]", " "
    )
    return normalized, split_words(normalized, PUNCTUATION_SPLIT_TABLE, ideographs=True)


def _hash_bigrams(words: np.ndarray) -> np.ndarray:
    """Return a non-negative hash of each pair of adjacent words along the last axis."""
    return ((words[..., :-1] * GOLDEN_RATIO_64 + words[..., 1:]) >> 1).view(np.int64)


def _get_size_class(n_words: int) -> tuple[int, int]:
    """Return the window size for ``n_words`` and the largest word count that uses that size."""
    size = 1
    while (next_size := math.ceil(size * WINDOW_GROWTH_FACTOR)) <= n_words:
        size = next_size
    return size, next_size - 1


def _max_allowed_edits(n_words: int, max_edit_share: float) -> int:
    return math.floor(n_words * max_edit_share + 1e-9)


@dataclass(frozen=True)
class Table:
    """Hash tables for the items that share a window size.

    Attributes:
        walks: The random walks that map a window to its keys.
        min_pairs: The minimum number of bigrams that a matching window shares with an item.
        has_pair: Bitmap of the items' bigrams, indexed by hash modulo its length.
        keys: The items' keys, in ascending order.
        owners: For each key, the item index and the segment's word offset within that item.
    """

    walks: Walks
    min_pairs: int
    has_pair: np.ndarray
    keys: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(
        cls, windows: np.ndarray, owners: np.ndarray, walks: Walks, n_edits: int
    ) -> "Table":
        """Build a table that indexes one window per row of ``owners``."""
        bigram_bitmap = np.zeros(
            1 << (SLOTS_PER_WORD_PAIR * windows.size).bit_length() - 1, bool
        )
        bigram_bitmap[_hash_bigrams(windows) & (len(bigram_bitmap) - 1)] = True
        chunks = np.array_split(windows, 1 + len(windows) // walks.chunk_rows)
        keys = np.concatenate([walks.keys(chunk) for chunk in chunks])
        order = np.argsort(keys, axis=None)
        sorted_owners = owners.astype(np.int32)[order // keys.shape[1]]
        # Each edit changes at most two of a window's bigrams.
        return cls(
            walks,
            walks.size - 1 - 2 * n_edits,
            bigram_bitmap,
            keys.ravel()[order],
            sorted_owners,
        )

    def hits(self, words: Words, bigrams: np.ndarray) -> Iterator[np.ndarray]:
        """Yield rows of (text index, item index, estimated start word) for matching keys."""
        size = self.walks.size
        prefix_counts = np.zeros(len(words.hashes) + size, np.int32)
        prefix_counts[1 : len(bigrams) + 1] = self.has_pair[
            bigrams & (len(self.has_pair) - 1)
        ]
        np.cumsum(prefix_counts, out=prefix_counts)
        starts = np.flatnonzero(
            prefix_counts[size - 1 : -1] - prefix_counts[:-size] >= self.min_pairs
        )
        offsets = lengths_to_offsets(words.counts)
        multipliers = mix64(np.arange(1, size + 1, dtype=np.uint64)) | 1

        for chunk_start in range(0, len(starts), self.walks.chunk_rows):
            chunk = starts[chunk_start : chunk_start + self.walks.chunk_rows]
            text_indices = np.searchsorted(offsets, chunk, "right") - 1
            positions = chunk[:, None] + np.arange(size)
            windows = words.hashes.take(positions, mode="clip") * (
                positions < offsets[text_indices + 1, None]
            )
            # Repetitive text has many identical windows, so deduplicate before computing keys.
            _, unique_indices, inverse = np.unique(
                windows @ multipliers, return_index=True, return_inverse=True
            )
            matches = self._owners_met(self.walks.keys(windows[unique_indices]))
            n_matches = np.bincount(matches[:, 0], minlength=len(unique_indices))
            _, item_indices, segment_offsets = matches[
                concat_ranges(lengths_to_starts(n_matches)[inverse], n_matches[inverse])
            ].T
            text_indices, chunk = np.repeat(
                [text_indices, chunk], n_matches[inverse], axis=1
            )
            yield np.column_stack(
                [
                    text_indices,
                    item_indices,
                    chunk - offsets[text_indices] - segment_offsets,
                ]
            )

    def _owners_met(self, keys: np.ndarray) -> np.ndarray:
        """Return the sorted, distinct (window, item, segment offset) rows for matching keys."""
        flat_keys = keys.ravel()
        lower_bounds = np.searchsorted(self.keys, flat_keys)
        matched = np.flatnonzero(self.keys.take(lower_bounds, mode="clip") == flat_keys)
        n_matches = (
            np.searchsorted(self.keys, flat_keys[matched], "right")
            - lower_bounds[matched]
        )
        window_indices = np.repeat(matched // keys.shape[1], n_matches)
        return _distinct_rows(
            np.column_stack(
                [
                    window_indices,
                    self.owners[concat_ranges(lower_bounds[matched], n_matches)],
                ]
            )
        )


@dataclass(frozen=True)
class Index:
    """Search index of benchmark items: their ``ids``, ``words`` and ``tables`` by window size."""

    ids: pa.Array
    words: list[np.ndarray]
    tables: list[Table]
    max_edit_share: float

    @classmethod
    def of(
        cls, items: pa.Table, max_edit_share: float, recall: float, seed: int
    ) -> "Index":
        """Index items (``item_id``, ``text``), using enough random walks to reach ``recall``."""
        _, tokenized = _normalize_and_tokenize(items["text"].combine_chunks())
        words = np.split(tokenized.hashes, lengths_to_starts(tokenized.counts)[1:])
        segments_by_size = defaultdict(list)
        for item_idx, item_words in enumerate(words):
            n_segments = math.ceil(len(item_words) / MAX_WINDOW_WORDS)
            for segment in range(n_segments):
                start, end = (
                    segment * len(item_words) // n_segments,
                    (segment + 1) * len(item_words) // n_segments,
                )
                segments_by_size[_get_size_class(end - start)].append((item_idx, start))

        tables = []
        for (size, max_words), owners in segments_by_size.items():
            n_edits = _max_allowed_edits(max_words, max_edit_share)
            windows = np.stack(
                [words[item_idx][start : start + size] for item_idx, start in owners]
            )
            walks = Walks.reaching(recall, size, n_edits, seed)
            tables.append(Table.of(windows, np.array(owners), walks, n_edits))
        return cls(items["item_id"].combine_chunks(), words, tables, max_edit_share)

    def matches(self, texts: pa.Array) -> Iterator[tuple[int, ...]]:
        """Yield (text index, item index, distance, start, end) of the best match per text and item."""
        normalized, words = _normalize_and_tokenize(texts)
        bigrams = _hash_bigrams(words.hashes)
        text_starts = lengths_to_starts(words.counts)
        n_item_words = np.array([len(item_words) for item_words in self.words])
        candidates = set()
        for hits in (
            hits for table in self.tables for hits in table.hits(words, bigrams)
        ):
            hits[:, 2] //= n_item_words[hits[:, 1]]
            candidates.update(map(tuple, _distinct_rows(hits).tolist()))

        passages = defaultdict(list)
        for text_idx, item_idx, bucket in candidates:
            # A window offset from the passage can also share a key, so search nearby buckets too.
            search_range = np.array([bucket - 1, bucket + 3]) * n_item_words[item_idx]
            low, high = text_starts[text_idx] + search_range.clip(
                0, words.counts[text_idx]
            )
            distance, start, end = find_closest_passage(
                self.words[item_idx], words.hashes[low:high]
            )
            if distance <= _max_allowed_edits(
                n_item_words[item_idx], self.max_edit_share
            ):
                passages[text_idx, item_idx].append(
                    (distance, low + end - 1, low + start)
                )

        for (text_idx, item_idx), verified in sorted(passages.items()):
            distance, last_word, first_word = min(verified)
            text_bytes = normalized[text_idx].as_buffer().to_pybytes()
            byte_offsets = (
                words.starts[first_word],
                words.starts[last_word] + words.lengths[last_word],
            )
            yield text_idx, item_idx, distance, *(
                len(text_bytes[:offset].decode()) for offset in byte_offsets
            )


def _distinct_rows(rows: np.ndarray) -> np.ndarray:
    """Return the distinct rows of a matrix in ascending order."""
    rows = rows[np.lexsort(rows.T[::-1])]
    is_first = np.ones(len(rows), bool)
    is_first[1:] = (rows[1:] != rows[:-1]).any(axis=1)
    return rows[is_first]


def find_closest_passage(item: np.ndarray, words: np.ndarray) -> tuple[int, int, int]:
    """Return the edit distance, start and end of the first span of ``words`` closest to ``item``."""
    # Each dynamic programming cell packs two values: distance * scale + span start.
    scale = len(words) + 1
    row = np.arange(scale)
    insertion_costs = row * scale
    for word in item:
        diagonal = row[:-1] + (words != word) * scale
        row += scale
        np.minimum(row[1:], diagonal, out=row[1:])
        row = np.minimum.accumulate(row - insertion_costs) + insertion_costs
    end = int((row // scale).argmin())
    return int(row[end] // scale), int(row[end] % scale), end
