"""Helpers for training Spark ML models reproducibly and storing them in versioned folders."""

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from doselake import folders
from doselake.sinks.versioned import get_latest_version_path, get_next_version_path
from doselake.workspace import materialize_with_metrics

SEED = 7
ROWS_PER_TASK = 250_000

# Declares the number of classes, which saves Spark ML an extra pass over the data to count them.
BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


def with_features(df: DataFrame) -> DataFrame:
    """Convert the ``inputs`` array to the ``features`` vector column that Spark ML requires."""
    return df.withColumn("features", array_to_vector(col("inputs")))


def repartition_deterministically(examples_df: DataFrame) -> DataFrame:
    """Repartition and sort the examples so that their placement depends only on their content.

    Spark ML samples per partition. Without this, rows outside the training set could change a
    model by changing how the training rows are partitioned.
    """
    examples_df, metrics = materialize_with_metrics(examples_df, n_rows=count("*"))
    return _repartition_and_sort(examples_df, metrics["n_rows"])


def _repartition_and_sort(examples_df: DataFrame, n_rows: int) -> DataFrame:
    n_partitions = n_rows // ROWS_PER_TASK + 1
    return examples_df.repartition(
        n_partitions, *examples_df.columns
    ).sortWithinPartitions(*examples_df.columns)


def fit_binary_classifier(
    estimator: Estimator, examples_df: DataFrame, n_inputs: int
) -> Model:
    """Fit a classifier to ``inputs``, a boolean ``label`` and a ``weight``.

    Training requires both classes. If either is missing, the model gives every row the same score.
    """
    examples_df, metrics = materialize_with_metrics(
        examples_df.select("inputs", "label", "weight"),
        n_rows=count("*"),
        has_both=F.min("label") != F.max("label"),
    )
    if metrics["has_both"]:
        examples_df = _repartition_and_sort(examples_df, metrics["n_rows"])
    else:
        placeholder_rows = [([0.0] * n_inputs, label, 1) for label in (False, True)]
        examples_df = examples_df.sparkSession.createDataFrame(
            placeholder_rows, examples_df.schema
        )
    training_df = with_features(examples_df).withColumn(
        "label", col("label").cast("double")
    )
    return estimator.fit(training_df.withMetadata("label", BINARY_LABEL_METADATA))


def with_score(model: Model, df: DataFrame) -> DataFrame:
    """Add ``score``, the binary classifier's positive-class probability for ``inputs``."""
    positive_probability = vector_to_array(col("probability"))[1]
    return model.transform(with_features(df)).select(
        *df.columns, positive_probability.alias("score")
    )


def save_model(spark: SparkSession, model: Model, model_dir: str) -> None:
    """Publish ``model`` as the latest version in ``model_dir``."""
    folders.publish_atomically(
        spark, get_next_version_path(spark, model_dir), model.save
    )


def load_model(spark: SparkSession, model_class: type[Model], model_dir: str) -> Model:
    """Load the latest model version from ``model_dir``."""
    return model_class.load(get_latest_version_path(spark, model_dir))
