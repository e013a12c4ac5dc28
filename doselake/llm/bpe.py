"""Byte-pair encoding and decoding of documents of any length, matching the tokenizer exactly.

A long text is split recursively at its midpoint, and Spark encodes the leaves in parallel. The
results are then merged back up the tree. Splitting changes the tokens near the boundary, so a
window around each boundary is re-encoded, and doubled until it matches both sides exactly. Tokens
beyond a matching run cannot differ, because a byte-pair encoding is correct if every pair of
adjacent tokens is (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023).
"""

import itertools
import os
import string
import unicodedata
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    length,
    lit,
    octet_length,
    sequence,
)
from tokenizers import Encoding, Tokenizer

from doselake.llm.batches import (
    MIB,
    flatten_list_column,
    row_sums,
    slice_batches,
    to_lists,
)
from doselake.llm.tables import select_texts

# Initial window size in characters on each side of a boundary, and how many tokens must match.
INITIAL_WINDOW_SIZE = 128
MIN_MATCHING_TOKENS = 16

WORDS_PER_CALL = 256

# Delimiter inserted between words to separate their ids, and punctuation split off word endings.
WORD_MARKER = "~"
CLOSING_PUNCTUATION = "!#$%&)*,.:;?"

TOKEN_IDS_TYPE = pa.list_(pa.int32())


class Codec:
    """Applies a tokenizer file to Arrow columns without truncation, padding or added tokens."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(str(path))
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.n_ids = max(self.tokenizer.get_vocab().values()) + 1
        self.tokens = pa.array(
            [self.tokenizer.id_to_token(id_) for id_ in range(self.n_ids)]
        )
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        has_suffix = pc.ends_with(self.tokens, suffix or "").fill_null(False)
        self.ends_word = has_suffix.to_numpy(zero_copy_only=False) if suffix else None
        self.mark_ids = self._probe(WORD_MARKER).ids
        self.goes_by_words = self._goes_by_words()

    def _probe(self, text: str) -> Encoding:
        return self.tokenizer.encode(text, add_special_tokens=False)

    def _goes_by_words(self) -> bool:
        """Check that whitespace yields no tokens, and words split at it and closing punctuation."""
        cases = [
            ("a", " \t\n\v\f\r ", "b"),
            *(("a", "", punct) for punct in CLOSING_PUNCTUATION),
        ]
        for first, separator, second in cases:
            combined = self._probe(first + separator + second)
            separate_ids = self._probe(first).ids + self._probe(second).ids
            if combined.ids != separate_ids or len(set(combined.word_ids)) != 2:
                return False
        added_chars = "".join(
            map(str, self.tokenizer.get_added_tokens_decoder().values())
        )
        return len(self.mark_ids) == 1 and set(added_chars).isdisjoint(
            string.whitespace + CLOSING_PUNCTUATION
        )

    def encode_text(self, text: str) -> np.ndarray:
        """Encode a single text directly with the tokenizer."""
        # Each Spark task gets a single core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        (encoding,) = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, np.int32)

    def encode(self, columns: Iterable[pa.Array]) -> Iterator[pa.ListArray]:
        """Encode each text column, deduplicating words first if the tokenizer allows it."""
        if self.goes_by_words:
            return _encode_by_word(columns, self._encode_words)
        return (self._encode_each(texts.to_pylist()) for texts in columns)

    def with_ids(
        self, batches: Iterator[pa.RecordBatch], n_bytes: int = 6 * MIB
    ) -> Iterator[pa.RecordBatch]:
        """Yield the batches in small slices, with the token ``ids`` of their ``text`` appended.

        Words are deduplicated per ``n_bytes`` of text. Larger values are faster but use more memory.
        """
        for chunk in slice_batches(batches, n_bytes=n_bytes):
            slices = list(slice_batches([chunk]))
            for batch, ids in zip(
                slices, self.encode(batch["text"] for batch in slices)
            ):
                yield batch.append_column("ids", ids)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode distinct words, many of which differ only in their trailing punctuation."""
        punctuation_regex = f"([A-Za-z])([{CLOSING_PUNCTUATION}]+)$"
        slices = slice_batches([pa.record_batch({"text": words})], n_bytes=MIB // 4)
        separated = (
            pc.replace_substring_regex(batch["text"], punctuation_regex, r"\1 \2")
            for batch in slices
        )
        return pa.concat_arrays(_encode_by_word(separated, self._encode_pieces))

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        # Batch purely alphabetic pieces together, since they need no delimiter between them.
        order = pc.sort_indices(pc.utf8_is_alpha(pieces))
        batches = itertools.batched(pieces.take(order).to_pylist(), WORDS_PER_CALL)
        return pa.concat_arrays([*map(self._encode_together, batches)]).take(
            pc.sort_indices(order)
        )

    def _encode_together(self, pieces: Sequence[str]) -> pa.ListArray:
        """Encode pieces in one call if their boundaries are unambiguous, or else one by one."""
        if self.ends_word is not None and all(map(str.isalpha, pieces)):
            ids = self.encode_text(" ".join(pieces))
            if len(ends := np.flatnonzero(self.ends_word[ids])) == len(pieces):
                return to_lists(ids, np.diff(ends, prepend=-1))
        ids = self.encode_text(f" {WORD_MARKER} ".join([*pieces, ""]))
        if len(ends := np.flatnonzero(ids == self.mark_ids[0])) == len(pieces):
            return to_lists(np.delete(ids, ends), np.diff(ends, prepend=-1) - 1)
        return self._encode_each(pieces)

    def _encode_each(self, texts: Sequence[str]) -> pa.ListArray:
        return pa.array([self.encode_text(text) for text in texts], TOKEN_IDS_TYPE)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text, including special tokens. Unknown ids are skipped."""
        values, lengths = flatten_list_column(ids)
        is_known = (values >= 0) & (values < self.n_ids)
        if not is_known.all():
            values, lengths = values[is_known], row_sums(is_known, lengths)
        if self.tokenizer.decoder is None and not self.tokens.null_count:
            return pc.binary_join(to_lists(self.tokens.take(values), lengths), " ")
        rows = (row.as_py() for row in to_lists(values, lengths))
        texts = [self.tokenizer.decode(row, skip_special_tokens=False) for row in rows]
        return pa.array(texts, pa.string())


def _encode_by_word(
    columns: Iterable[pa.Array], encode: Callable[[pa.Array], pa.ListArray]
) -> Iterator[pa.ListArray]:
    """Encode each text column by calling ``encode`` once on the distinct words of all columns.

    Only one column at a time is expanded into words or token ids.
    """
    splits = map(pc.ascii_split_whitespace, columns)
    dict_encoded = [
        (split.offsets, split.flatten().dictionary_encode()) for split in splits
    ]
    offsets = [column_offsets for column_offsets, _ in dict_encoded]
    dict_encoded = pa.chunked_array(
        [words for _, words in dict_encoded]
    ).unify_dictionaries()
    dictionary_ids = encode(dict_encoded.chunk(0).dictionary)
    for column_offsets, words in zip(offsets, dict_encoded.chunks):
        ids_per_word = dictionary_ids.take(words.indices)
        yield pa.ListArray.from_arrays(
            ids_per_word.offsets.take(column_offsets), ids_per_word.values
        )


def encode_documents(
    docs_df: DataFrame,
    tokenizer_path: str,
    leaf_chars: int = 32_768,
    with_decoded: bool = False,
) -> DataFrame:
    """Encode documents (``doc_id``, ``text``) into ``doc_id`` and ``ids``, one row per input row.

    A text of up to ``leaf_chars`` characters is a single leaf and is not shuffled. ``with_decoded``
    adds the decoded text as ``decoded`` in the same pass. A null or empty text yields no tokens.
    Null and duplicate document ids pass through, other columns are ignored, and an empty input
    returns no rows.
    """
    if leaf_chars < 1:
        raise ValueError("A leaf needs at least one character.")
    codec = Codec(tokenizer_path)
    schema = "doc_id long, ids array<int>" + (
        ", decoded string" if with_decoded else ""
    )

    def build_output_batch(doc_ids: pa.Array, ids: pa.ListArray) -> pa.RecordBatch:
        decoded = {"decoded": codec.decode(ids)} if with_decoded else {}
        return pa.record_batch({"doc_id": doc_ids, "ids": ids, **decoded})

    def encode_short_texts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in codec.with_ids(batches):
            yield build_output_batch(batch["doc_id"], batch["ids"])

    def split_long_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            split_docs = [
                (
                    row,
                    xxhash.xxh3_128_digest(text.as_buffer()),
                    split_into_leaves(text.as_py(), leaf_chars),
                )
                for row, text in enumerate(batch["text"])
            ]
            rows, digests, positions, texts = zip(
                *(
                    (row, digest, *leaf)
                    for row, digest, leaves in split_docs
                    for leaf in enumerate(leaves)
                )
            )
            doc_ids = batch["doc_id"].take(pa.array(rows))
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "digest": digests,
                    "place": positions,
                    "text": texts,
                }
            )

    def merge_leaves(leaves: pa.Table) -> pa.Table:
        leaves = leaves.sort_by("place")
        leaf_ids = [ids.values.to_numpy() for ids in leaves["ids"]]
        ids = merge_encodings(codec, leaves["text"].to_pylist(), leaf_ids)
        merged = build_output_batch(
            leaves["doc_id"][:1].combine_chunks(), to_lists(ids, [len(ids)])
        )
        return pa.table(merged).append_column("count", leaves["count"][:1])

    texts_df = select_texts(docs_df)
    # Check the byte length first: it is free and avoids counting characters for nearly all texts.
    is_long = (octet_length("text") > leaf_chars) & (length("text") > leaf_chars)
    leaf_schema = "doc_id long, digest binary, place long, text string"
    encoded_long_df = (
        texts_df.where(is_long)
        .mapInArrow(split_long_texts, leaf_schema)
        .groupBy("doc_id", "digest", "place", "text")
        .count()
        .mapInArrow(codec.with_ids, f"{leaf_schema}, count long, ids array<int>")
        .groupBy("doc_id", "digest")
        .applyInArrow(merge_leaves, f"{schema}, count long")
        .withColumn("count", explode(sequence(lit(1), "count")))
        .drop("count")
    )
    return (
        texts_df.where(~is_long)
        .mapInArrow(encode_short_texts, schema)
        .union(encoded_long_df)
    )


def decode_documents(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row's ``ids`` into ``doc_id`` and ``text``, skipping null or unknown tokens."""
    codec = Codec(tokenizer_path)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": codec.decode(batch["ids"])}
            )

    ids = coalesce(array_compact("ids"), array()).cast("array<long>").alias("ids")
    ids_df = encoded_df.select(col("doc_id").cast("long").alias("doc_id"), ids)
    return ids_df.mapInArrow(decode_batches, "doc_id long, text string")


def split_into_leaves(text: str, leaf_chars: int) -> list[str]:
    """Split a text recursively into leaves, possibly mid-word but never before a combining mark.

    Normalization can move a mark arbitrarily far, which no window around the split would detect.
    """
    if len(text) <= leaf_chars:
        return [text]
    middle = len(text) // 2
    positions = itertools.chain(range(middle, len(text)), range(middle, 0, -1))
    split_pos = next(
        (
            pos
            for pos in positions
            if not unicodedata.category(text[pos]).startswith("M")
        ),
        None,
    )
    if split_pos is None:
        return [text]
    return split_into_leaves(text[:split_pos], leaf_chars) + split_into_leaves(
        text[split_pos:], leaf_chars
    )


def merge_encodings(
    codec: Codec, texts: Sequence[str], ids: Sequence[np.ndarray]
) -> np.ndarray:
    """Merge the ``ids`` of separately encoded ``texts`` into the encoding of their concatenation."""
    if len(texts) == 1:
        return ids[0]
    middle = len(texts) // 2
    left_text = "".join(texts[:middle])
    right_text = "".join(texts[middle:])
    left_ids = merge_encodings(codec, texts[:middle], ids[:middle])
    right_ids = merge_encodings(codec, texts[middle:], ids[middle:])
    radius = INITIAL_WINDOW_SIZE
    while True:
        # Each half of the window shares one end with its side and the other with the full window,
        # which aligns the two: they match wherever both match that half.
        tail = codec.encode_text(left_text[-radius:])
        head = codec.encode_text(right_text[:radius])
        window = codec.encode_text(left_text[-radius:] + right_text[:radius])
        n_leading = _common_prefix_length(tail, window)
        n_trailing = _common_prefix_length(head[::-1], window[n_leading:][::-1])
        left_overlap = (
            n_leading + _common_prefix_length(tail[::-1], left_ids[::-1]) - len(tail)
        )
        right_overlap = n_trailing + _common_prefix_length(head, right_ids) - len(head)
        left_matches = left_overlap >= MIN_MATCHING_TOKENS or radius >= len(left_text)
        right_matches = right_overlap >= MIN_MATCHING_TOKENS or radius >= len(
            right_text
        )
        if left_matches and right_matches:
            boundary_ids = window[n_leading : len(window) - n_trailing]
            left_end = len(left_ids) - len(tail) + n_leading
            return np.concatenate(
                [left_ids[:left_end], boundary_ids, right_ids[len(head) - n_trailing :]]
            )
        radius *= 2


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    """Return the length of the longest common prefix of two arrays."""
    min_length = min(len(left), len(right))
    return int(np.append(left[:min_length] != right[:min_length], True).argmax())
