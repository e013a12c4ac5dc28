"""Document quality scoring with a Bradley-Terry model and a quantile cutoff.

A document's *raw score* (its Bradley-Terry strength) is a weighted sum of features of its full
text. The probability that one document is preferred to another is the logistic function of the
difference between their raw scores. The weights are learned from preference pairs, so any source of
pairwise comparisons can serve as training data.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bool_and,
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    exp,
    explode,
    expr,
    floor,
    lit,
    min_by,
    pmod,
    sequence,
    when,
    xxhash64,
)

from doselake.llm.batches import (
    flatten_binary_column,
    row_sums,
    slice_batches,
    lengths_to_starts,
)
from doselake.llm.logistic import fit_logistic
from doselake.llm.tables import select_texts, sanitized_text
from doselake.llm.words import build_shingle_sets, split_words
from doselake.operators.joins import Lookup
from doselake.workspace import materialize, materialize_as_parquet

# Each class yields one feature: the fraction of a text's bytes that belong to it.
BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode() + bytes(range(128, 256)),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t",
    "line_ends": b"\n",
    "punctuation": b".,;:?'\"()-",
    "symbols": b"!#$%&*+/<=>@[\\]^_`{|}~",
}
FEATURES = (
    *BYTE_CLASSES,
    *(
        "entropy",
        "length",
        "word_length",
        "one_byte_words",
        "doubled_words",
        "repeated_phrases",
    ),
)
FEATURES_TYPE = f"struct<{', '.join(f'{name}: float' for name in FEATURES)}>"
PHRASE_WORDS = 3

# The raw score histogram uses bins of width 0.01. Features lie in [0, 1] and regularization bounds
# the weights, so the number of bins does not grow with the corpus.
BINS_PER_UNIT = 100
MIN_FEATURE_SPREAD = 0.01


@dataclass(frozen=True)
class QualityModel:
    """Feature ``weights`` and the raw score cutoff (``cut``) that maps to ``pass_score``."""

    weights: dict[str, float]
    cut: float
    pass_score: float

    def score(self, features: Column) -> Column:
        """Return the probability of being preferred to a fixed baseline, or 0 without words."""
        margin = compute_raw_score(features, self.weights) - self.cut
        odds_against = exp(-margin) * (1 - self.pass_score) / self.pass_score
        return when(features["length"] > 0, 1 / (1 + odds_against)).otherwise(0.0)

    def passing(self, docs: DataFrame) -> DataFrame:
        """Filter to rows whose ``text`` passes, keeping all columns. Needs no ids and no join."""
        features_udf = arrow_udf(_compute_feature_struct, FEATURES_TYPE)
        return docs.where(self.score(features_udf(sanitized_text())) >= self.pass_score)


def compute_raw_score(features: Column, weights: dict[str, float]) -> Column:
    """Return the weighted sum of a document's features."""
    return sum(weight * features[name] for name, weight in weights.items())


def extract_text_features(docs: DataFrame) -> DataFrame:
    """Compute and materialize the ``features`` of each ``doc_id``. All features lie in [0, 1]."""

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "features": _compute_feature_struct(batch["text"]),
                }
            )

    features = select_texts(docs).mapInArrow(
        featurize_batches, f"doc_id long, features {FEATURES_TYPE}"
    )
    # Rebalance to avoid writing one small file per input split.
    return materialize_as_parquet(features.hint("rebalance"))


def _compute_feature_struct(texts: pa.Array) -> pa.Array:
    chunks = [
        _compute_features(batch["text"])
        for batch in slice_batches([pa.record_batch({"text": texts})])
    ]
    values = [
        np.concatenate([chunk[name] for chunk in chunks], dtype="f4")
        for name in FEATURES
    ]
    return pa.StructArray.from_arrays(values, FEATURES)


def _compute_features(texts: pa.Array) -> dict[str, np.ndarray]:
    data, sizes = flatten_binary_column(texts)
    byte_counts = np.stack(
        [
            np.bincount(d, minlength=256)
            for d in np.split(data, lengths_to_starts(sizes)[1:])
        ]
    )
    byte_freqs = byte_counts / np.maximum(sizes, 1)[:, None]
    words = split_words(texts)
    n_words = np.maximum(words.counts, 1)
    mean_word_length = row_sums(words.lengths, words.counts) / n_words
    repeats_previous = np.append(words.hashes == np.roll(words.hashes, 1), False)
    repeats_previous[lengths_to_starts(words.counts)] = False
    n_shingles = np.maximum(words.counts - PHRASE_WORDS + 1, 1)
    n_distinct_shingles = np.maximum(build_shingle_sets(words, PHRASE_WORDS)[1], 1)
    return {
        **{
            name: byte_freqs[:, list(byte_values)].sum(axis=1)
            for name, byte_values in BYTE_CLASSES.items()
        },
        "entropy": -(byte_freqs * np.log2(np.where(byte_counts, byte_freqs, 1))).sum(
            axis=1
        )
        / 8,
        "length": words.counts / (words.counts + 50),
        "word_length": mean_word_length / (mean_word_length + 5),
        "one_byte_words": row_sums(words.lengths == 1, words.counts) / n_words,
        "doubled_words": row_sums(repeats_previous[:-1], words.counts) / n_words,
        "repeated_phrases": 1 - n_distinct_shingles / n_shingles,
    }


def sample_preference_pairs(labels: DataFrame, n_draws: int = 8) -> DataFrame:
    """Sample preference pairs (``winner``, ``loser``) from labels (``doc_id``, ``is_good``).

    Each draw hashes the documents into buckets and pairs each with one document of the opposite
    label from its bucket. This yields at most ``n_draws`` pairs per labeled document and avoids a
    cross join.
    """
    n_minority = min(labels.agg(count_if("is_good"), count_if(~col("is_good"))).first())
    bucketed = (
        labels.withColumn("draw", explode(sequence(lit(1), lit(n_draws))))
        .withColumn("lot", xxhash64("draw", "doc_id"))
        .withColumn("bucket", pmod("lot", lit(max(n_minority // 2, 1))))
    )
    opposite_label_docs = bucketed.groupBy(
        "draw", "bucket", (~col("is_good")).alias("is_good")
    ).agg(min_by("doc_id", "lot").alias("rival"), count("*").alias("n_drawn"))
    pairs = Lookup.of(
        opposite_label_docs, ["draw", "bucket", "is_good"], "n_drawn"
    ).attach(bucketed)
    return pairs.selectExpr(
        "if(is_good, doc_id, rival) AS winner", "if(is_good, rival, doc_id) AS loser"
    )


def fit_feature_weights(
    features: DataFrame,
    preferences: DataFrame,
    max_pairs: int = 200_000,
    l2_penalty: float = 0.01,
) -> dict[str, float]:
    """Fit the feature weights to preference pairs (``winner``, ``loser``).

    Trains on a hash-based sample of up to roughly ``max_pairs`` pairs. Pairs that reference an
    unknown document are skipped. If there are no pairs, all weights are 0.
    """
    pairs = materialize(preferences.select("winner", "loser").distinct())
    hash_bucket = pmod(xxhash64("winner", "loser"), lit(max(pairs.count(), 1)))
    sample = pairs.where(hash_bucket < max_pairs)
    sampled_ids = broadcast(
        sample.select(explode(array("winner", "loser")).alias("doc_id"))
    )
    sampled_features = features.join(sampled_ids, "doc_id", "left_semi").dropDuplicates(
        ["doc_id"]
    )
    flat_features = sampled_features.select("doc_id", "features.*")
    differences = (
        sample.join(flat_features.alias("better"), expr("winner = better.doc_id"))
        .join(flat_features.alias("worse"), expr("loser = worse.doc_id"))
        .selectExpr(
            "winner", "loser", *(f"better.{f} - worse.{f} AS {f}" for f in FEATURES)
        )
        .toArrow()
        .sort_by([("winner", "ascending"), ("loser", "ascending")])
    )
    examples = np.column_stack(
        [differences[name].to_numpy() for name in FEATURES]
    ).astype(float)
    scale = (
        np.sqrt((examples**2).sum(axis=0) / max(len(examples), 1)) + MIN_FEATURE_SPREAD
    )
    weights = fit_logistic(examples / scale, np.ones(len(examples)), l2_penalty) / scale
    return dict(zip(FEATURES, weights.tolist()))


def find_raw_score_cutoff(
    raw_scores: DataFrame, labels: DataFrame, reject_share: float | None = None
) -> float:
    """Return the raw score at the ``reject_share`` quantile, as closely as ties allow.

    By default, choose the cutoff that misclassifies the fewest labeled documents, breaking ties by
    the widest gap between scores. The cutoff is the midpoint of its gap.
    """
    histogram = (
        raw_scores.join(labels, "doc_id", "left")
        .groupBy(floor(col("strength") * BINS_PER_UNIT))
        .agg(count("*"), count_if("is_good") - count_if(~col("is_good")))
        .collect()
    )
    if not histogram:
        return 0.0
    bins, counts, net_positives = np.array(sorted(histogram)).T
    gap_starts = np.append(bins[0] - 1, bins + 1)
    gap_ends = np.append(bins, bins[-1] + 2)
    if reject_share is None:
        cost = np.append(0, np.cumsum(net_positives))
    else:
        cost = np.abs(np.append(0, np.cumsum(counts)) / counts.sum() - reject_share)
    best_gap = np.lexsort((gap_starts - gap_ends, cost))[0]
    return float(gap_starts[best_gap] + gap_ends[best_gap]) / 2 / BINS_PER_UNIT


def fit_model(
    features: DataFrame,
    labels: DataFrame,
    pass_score: float = 0.7,
    reject_share: float | None = None,
    max_pairs: int = 200_000,
) -> QualityModel:
    """Train on ``extract_text_features`` output and labels (``doc_id``, ``quality`` 0 or 1).

    ``max_pairs`` limits the sample used to fit the weights. The quantile (see
    ``find_raw_score_cutoff``) is computed over all documents that contain words. Null labels,
    conflicting labels and labels without an id are ignored. If there are no labels, every text that
    contains words passes.
    """
    if not 0 < pass_score < 1:
        raise ValueError("The pass score must lie between 0 and 1.")
    is_good = col("quality").cast("boolean")
    valid_labels = materialize(
        labels.groupBy("doc_id")
        .agg(bool_and(is_good).alias("is_good"), bool_or(is_good).alias("is_ever_good"))
        .where("is_good = is_ever_good")
        .join(features, "doc_id", "left_semi")
        .select("doc_id", "is_good")
    )
    weights = fit_feature_weights(
        features, sample_preference_pairs(valid_labels), max_pairs
    )
    raw_score = compute_raw_score(col("features"), weights).alias("strength")
    raw_scores = features.where("features.length > 0").select("doc_id", raw_score)
    return QualityModel(
        weights,
        find_raw_score_cutoff(raw_scores, valid_labels, reject_share),
        pass_score,
    )


def score_documents(docs: DataFrame, labels: DataFrame, **fit_kwargs) -> DataFrame:
    """Train a model on documents (``doc_id``, ``text``) with ``fit_model``, then score them.

    Returns one row per input row with ``doc_id``, ``score`` in [0, 1], and ``is_kept``, which is
    true if the score passes. Identical texts get the same score, and null or blank texts score 0.
    Null and duplicate ids pass through, other columns are ignored, and empty input returns no rows.
    """
    features = extract_text_features(docs)
    model = fit_model(features, labels, **fit_kwargs)
    scores = features.select("doc_id", model.score(col("features")).alias("score"))
    return scores.withColumn("is_kept", col("score") >= model.pass_score)
