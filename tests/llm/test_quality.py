"""Test the Bradley-Terry ranker on synthetic strengths and held-out labels."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, struct, when

from doselake.llm.quality import (
    FEATURES,
    fit_feature_weights,
    sample_preference_pairs,
    score_documents,
)
from doselake.llm.queries import is_held_out, quality_scores
from doselake.llm.tables import read_table
from tests.comparing import assert_rows_equal, collect_sorted_rows, get_sample_dir
from tests.llm.corpus import make_documents_df, sample, table, words

SCHEMA = "doc_id long, quality int"


def test_recovers_true_strengths_from_noisy_preferences(spark):
    rng = np.random.default_rng(0)
    feature_values = rng.random((len(FEATURES), 300))
    true_strengths = rng.normal(0, 2, len(FEATURES)) @ feature_values
    left, right = rng.integers(300, size=(2, 8000))
    left_wins = rng.logistic(size=8000) < true_strengths[left] - true_strengths[right]
    pairs = pa.table(
        {
            "winner": np.where(left_wins, left, right),
            "loser": np.where(left_wins, right, left),
        }
    )
    flat_df = spark.createDataFrame(
        pa.table([range(300), *feature_values], ["doc_id", *FEATURES])
    )
    features_df = flat_df.select("doc_id", struct(*FEATURES).alias("features"))
    weights = fit_feature_weights(
        features_df, spark.createDataFrame(pairs), max_pairs=5000
    )
    fitted_strengths = np.array([weights[name] for name in FEATURES]) @ feature_values
    assert np.corrcoef(fitted_strengths, true_strengths)[0, 1] > 0.99


def test_pair_count_is_linear_in_label_count(spark):
    labels_df = spark.range(2000).selectExpr("id AS doc_id", "id >= 500 AS is_good")
    pairs = collect_sorted_rows(sample_preference_pairs(labels_df, n_draws=8))
    assert (
        len(pairs) <= 8 * 2000
        and len({doc_id for pair in pairs for doc_id in pair}) == 2000
    )
    assert all(loser < 500 <= winner for winner, loser in pairs)


def test_handles_edge_case_rows_and_explicit_reject_share(spark):
    rng = random.Random(0)
    prose_rows = [(i, " ".join(words(rng, 80)) + ".") for i in range(75)]
    spam_rows = [(i, "$$$ ".join(words(rng, 80))) for i in range(75, 100)]
    edge_cases = [
        (100, None),
        (101, ""),
        (102, " \n"),
        (None, prose_rows[0][1]),
        prose_rows[1],
        (103, "# " * 10**6),
    ]
    labels = [(i, int(i < 75)) for i in range(0, 100, 2)] + [
        (None, 1),
        (1, None),
        (2, 0),
        (999, 0),
    ]
    docs_df = make_documents_df(spark, prose_rows + spam_rows + edge_cases)
    labels = table(spark, labels, SCHEMA)

    actual = collect_sorted_rows(score_documents(docs_df, labels))
    assert [doc_id for doc_id, _, is_kept in actual if is_kept] == [
        None,
        0,
        1,
        *range(1, 75),
    ]
    scores = {doc_id: score for doc_id, score, _ in actual}
    assert (
        scores[100] == scores[101] == scores[102] == 0
        and scores[None] == scores[0] <= 1
    )
    n_kept = score_documents(docs_df, labels, reject_share=0.6).where("is_kept").count()
    assert n_kept == pytest.approx(0.4 * 103, abs=3)


def test_handles_empty_labels_or_documents(spark):
    empty_labels_df = table(spark, [], SCHEMA)
    result_df = score_documents(
        make_documents_df(spark, [(1, "Some text."), (2, "")]), empty_labels_df
    )
    assert_rows_equal(result_df.select("doc_id", "is_kept"), [(1, True), (2, False)])
    assert score_documents(
        make_documents_df(spark, []), table(spark, [(1, 1)], SCHEMA)
    ).isEmpty()


def test_query_is_accurate_on_held_out_labels_without_leakage(spark, tmp_path):
    data_dir = get_sample_dir("sf0.01")
    actual = collect_sorted_rows(quality_scores(spark, data_dir))
    for doc_id, held_out, score, predicted in actual:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= score <= 1 and predicted == (score >= 0.7)
    labels = dict(sample("labels", "doc_id", "quality"))
    is_correct = [
        labels[i] == predicted
        for i, held_out, _, predicted in actual
        if held_out and i in labels
    ]
    assert np.mean(is_correct) >= 0.93

    flipped_quality = when(is_held_out(), 1 - col("quality")).otherwise(col("quality"))
    flipped_labels_df = read_table(spark, data_dir, "labels").withColumn(
        "quality", flipped_quality
    )
    flipped_labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    docs_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    docs_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert_rows_equal(quality_scores(spark, str(tmp_path)), actual)
