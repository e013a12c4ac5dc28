"""Canonical length-limited Huffman coding of token ids, vectorized over a batch of documents."""

from functools import cached_property

import numpy as np

from doselake.llm.batches import lengths_to_offsets, concat_ranges, lengths_to_starts

# A code must fit in a single 32-bit read, starting at any bit offset within its first byte.
MAX_CODE_BITS = 25


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute the optimal prefix code length per id, limited to ``max_bits``; 0 for unused ids.

    Uses package-merge (Larmore and Hirschberg, 1990). If only one id is used, it gets one bit.
    """
    used_ids = np.flatnonzero(counts)
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    if not 0 < max_bits <= MAX_CODE_BITS or len(used_ids) > 1 << max_bits:
        raise ValueError(
            f"{len(used_ids)} ids cannot be coded in at most {max_bits} bits."
        )
    leaves = counts[used_ids]
    items, levels = leaves[:0], []
    for _ in range(max_bits):
        packages = items[: len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)
        items = np.concatenate([leaves, packages])
        order = np.argsort(items, kind="stable")
        items = items[order]
        levels.append(order < len(leaves))

    lengths = np.zeros(len(counts), np.int64)
    n_selected = max(2 * len(used_ids) - 2, 1)
    for is_leaf in reversed(levels):
        n_leaves = is_leaf[:n_selected].sum()
        lengths[used_ids[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


class HuffmanCode:
    """A canonical Huffman code built from per-id code lengths, ordered by length and then by id.

    Each document is byte-aligned and split into blocks of ``block_ids`` ids. A *checkpoint* is the
    bit offset at which a block starts, which lets each block be decoded independently.
    """

    def __init__(self, lengths: np.ndarray, block_ids: int):
        self.lengths = lengths
        self.block_ids = block_ids
        self.width = int(lengths.max(initial=1))
        used_ids = np.flatnonzero(lengths)
        self.in_order = used_ids[np.argsort(lengths[used_ids], kind="stable")]
        self.shares = 1 << (self.width - lengths[self.in_order])

    @cached_property
    def codes(self) -> np.ndarray:
        """The code for each id, left-aligned in 64 bits."""
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[self.in_order] = lengths_to_starts(self.shares).astype(np.uint64) << (
            64 - self.width
        )
        return codes

    @cached_property
    def table(self) -> np.ndarray:
        """The decoding table, mapping the next ``width`` bits to a packed id and code length."""
        entries = self.in_order << 5 | self.lengths[self.in_order]
        return np.repeat(entries.astype(np.uint32), self.shares)

    def n_blocks(self, n_ids: np.ndarray) -> np.ndarray:
        """Return the number of blocks in each document, given its token count ``n_ids``."""
        return -(-n_ids // self.block_ids)

    def encode(self, ids: np.ndarray, n_ids: np.ndarray) -> tuple[np.ndarray, ...]:
        """Encode documents and return the bytes, the byte count per document and the checkpoints."""
        unpadded_offsets = lengths_to_offsets(self.lengths[ids])
        doc_offsets = lengths_to_offsets(n_ids)
        n_bytes = (np.diff(unpadded_offsets[doc_offsets]) + 7) // 8
        doc_start_bits = unpadded_offsets[doc_offsets[:-1]]
        bit_offsets = unpadded_offsets[:-1] + np.repeat(
            8 * lengths_to_starts(n_bytes) - doc_start_bits, n_ids
        )

        # Codes never overlap, so addition acts as a bitwise OR. A code may cross a word boundary.
        word_pairs = np.zeros(n_bytes.sum() // 4 + 1, np.uint64)
        np.add.at(
            word_pairs,
            bit_offsets >> 5,
            self.codes[ids] >> (bit_offsets & 31).view(np.uint64),
        )
        words = (word_pairs >> 32).astype(np.uint32)
        words[1:] |= word_pairs[:-1].astype(np.uint32)

        n_blocks = self.n_blocks(n_ids)
        block_starts = (
            np.repeat(doc_offsets[:-1], n_blocks)
            + concat_ranges(0, n_blocks) * self.block_ids
        )
        checkpoints = unpadded_offsets[block_starts] - np.repeat(
            doc_start_bits, n_blocks
        )
        return words.astype(">u4").view(np.uint8), n_bytes, checkpoints

    def decode(
        self,
        data: np.ndarray,
        n_bytes: np.ndarray,
        checkpoints: np.ndarray,
        n_ids: np.ndarray,
    ) -> np.ndarray:
        """Decode documents to token ids, all blocks in lockstep with one table lookup per id."""
        n_blocks = self.n_blocks(n_ids)
        bit_offsets = checkpoints + np.repeat(8 * lengths_to_starts(n_bytes), n_blocks)
        remaining = (
            np.repeat(n_ids, n_blocks) - concat_ranges(0, n_blocks) * self.block_ids
        )
        n_steps = min(self.block_ids, remaining.max(initial=0))
        # Short blocks read past their end; the extra ids are discarded after decoding.
        padded = np.concatenate(
            [data, np.zeros(n_steps * self.width // 8 + 5, np.uint8)]
        )
        word_at_byte = np.ndarray(len(padded) - 3, ">u4", padded, strides=(1,)).astype(
            np.uint32
        )
        entries = np.empty((n_steps, len(bit_offsets)), np.uint32)
        for step in range(n_steps):
            lookahead = word_at_byte[bit_offsets >> 3] << (bit_offsets & 7).astype(
                np.uint32
            )
            entries[step] = self.table[lookahead >> (32 - self.width)]
            bit_offsets += entries[step] & 31
        return entries.T[np.arange(n_steps) < remaining[:, None]] >> 5
