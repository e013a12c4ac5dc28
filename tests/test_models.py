"""Tests for preprocessing training data before fitting a classifier."""

from types import SimpleNamespace

from doselake.learning.models import fit_binary_classifier


def test_finding_label_classes_does_not_trigger_shuffle(spark):
    train_df = spark.range(9).selectExpr(
        "array(1D) AS inputs", "id > 4 AS label", "id AS weight"
    )
    sc = spark.sparkContext
    sc.setJobGroup("before the fit", "before the fit")
    prepared_df = fit_binary_classifier(
        SimpleNamespace(fit=lambda df: df), train_df, n_inputs=1
    )
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("before the fit"))
    assert {len(job.stageIds) for job in jobs} == {1}
    assert prepared_df.schema["label"].metadata["ml_attr"]["num_vals"] == 2
    assert prepared_df.count() == 9
