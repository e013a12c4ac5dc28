"""Locality-sensitive hashing (LSH) for the edit distance of word sequences.

The CGK embedding is a random walk over a sequence. Each step emits the current word, then either
advances or stays, depending on a random function of the word and the step. Two walks misaligned by
an edit eventually realign and then stay aligned, so a small edit distance gives a small Hamming
distance between the outputs (Chakraborty, Goldenberg and Koucky, 2016). An LSH *key* is the hash of
a few sampled output positions, and similar sequences are likely to share some of their many keys
(Zhang and Zhang, "EmbedJoin", 2017).
"""

from dataclasses import dataclass

import numpy as np

KEYS_PER_WALK = 4
POSITIONS_PER_KEY = 3
N_TRIALS = 1000

# Maximum number of values held in memory at once while hashing sequences.
CHUNK_VALUES = 1 << 19


@dataclass(frozen=True)
class Walks:
    """Independent random walks over windows of ``size`` words, each producing several LSH keys.

    Attributes:
        size: Number of words per window. A zero word marks the end of the text.
        coins: Hash multiplier per step and walk. Its product with the current word determines
            whether the walk advances.
        places: Sampled step per walk, key and sample.
        factors: Hash multiplier per sample, which keeps different keys from colliding.
    """

    size: int
    coins: np.ndarray
    places: np.ndarray
    factors: np.ndarray

    @classmethod
    def draw(cls, size: int, n_walks: int, rng: np.random.Generator) -> "Walks":
        """Generate walks with two steps per word, the expected number needed to advance by one."""
        shape = (n_walks, KEYS_PER_WALK, POSITIONS_PER_KEY)
        positions = rng.integers(2 * size, size=shape)
        # Take each key's first sample before any walk can have ended, so no key is all padding.
        positions[..., 0] //= 2
        return cls(
            size,
            _random_odd_uint64(rng, (2 * size, n_walks)),
            positions,
            _random_odd_uint64(rng, shape),
        )

    @classmethod
    def reaching(cls, recall: float, size: int, n_edits: int, seed: int) -> "Walks":
        """Generate enough walks to reach ``recall`` on windows with ``n_edits`` random edits.

        The fraction of trials in which the edited window shares a key with its original must exceed
        ``recall`` by two standard errors.
        """
        rng = np.random.default_rng([seed, size])
        originals = _random_odd_uint64(rng, (N_TRIALS, size))
        edited = np.array(
            [_apply_random_edits(row, n_edits, rng) for row in originals.tolist()],
            np.uint64,
        )
        required_recall = min(recall + 2 * np.sqrt(recall * (1 - recall) / N_TRIALS), 1)
        n_walks = 1
        while True:
            walks = cls.draw(size, n_walks, rng)
            if (walks.keys(originals) == walks.keys(edited)).any(
                axis=1
            ).mean() >= required_recall:
                return walks
            n_walks += 1 + n_walks // 3

    @property
    def chunk_rows(self) -> int:
        """Number of windows to hash per chunk."""
        return 1 + CHUNK_VALUES // (self.size + self.places.size)

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Compute all LSH keys for each row of ``windows``."""
        n_windows = len(windows)
        n_walks = len(self.places)
        words = np.pad(windows, ((0, 0), (0, 1))).ravel()
        cursors = np.tile(np.arange(n_windows) * (self.size + 1), (n_walks, 1))
        samples = np.empty((*self.places.shape, n_windows), np.uint64)
        for step, multipliers in enumerate(self.coins):
            current_words = words[cursors]
            sample_indices = np.nonzero(self.places == step)
            samples[sample_indices] = current_words[sample_indices[0]]
            cursors += (current_words * multipliers[:, None] >> 63).view(np.int64)
        keys = (samples * self.factors[..., None]).sum(axis=2)
        return keys.reshape(n_walks * KEYS_PER_WALK, n_windows).T


def _random_odd_uint64(
    rng: np.random.Generator, shape: int | tuple[int, ...]
) -> np.ndarray:
    return rng.integers(2**64, size=shape, dtype=np.uint64) | 1


def _apply_random_edits(
    words: list[int], n_edits: int, rng: np.random.Generator
) -> list[int]:
    """Apply ``n_edits`` insertions, substitutions or deletions and return a same-size window."""
    size = len(words)
    new_words = _random_odd_uint64(rng, 2 * n_edits).tolist()
    positions = sorted(rng.permutation(size)[:n_edits], reverse=True)
    for pos, edit_type in zip(positions, rng.integers(3, size=n_edits)):
        word = new_words.pop()
        words[pos : pos + 1] = ([word, words[pos]], [word], [])[edit_type]
    return (words + new_words)[:size]
