"""Cluster doser days into operating states by dosing accuracy, pressure and reject rate."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    lit,
    max_by,
    min_by,
    posexplode,
    stddev_pop,
    when,
)

from doselake.functions.cells import safe_ratio
from doselake.learning.models import SEED, repartition_deterministically, with_features
from doselake.operators.medians import exact_median
from doselake.operators.records import DOSER_KEY, compute_volume_ratios
from doselake.sources.tables import read_table
from doselake.workspace import materialize, materialize_with_metrics

DOSER_DAY_KEY = (*DOSER_KEY, "run_date")
FEATURE_COLUMNS = ("volume_ratio", "pressure_ratio", "reject_share")


def build_daily_profiles(seam_history_df: DataFrame, min_seams: int = 10) -> DataFrame:
    """Compute the median volume ratio, median pressure ratio and reject rate per doser and day.

    Doser days with fewer than ``min_seams`` usable seams are excluded.
    """
    required_cols = [*DOSER_DAY_KEY, "upper_limit", "peak_pressure"]
    ratios = array("ratio", safe_ratio("peak_pressure", "upper_limit")).alias("ratios")
    valid_df = compute_volume_ratios(
        seam_history_df, required_cols, keep=["rejected"]
    ).where(col("upper_limit") > 0)
    seams_df = materialize(valid_df.select(*DOSER_DAY_KEY, ratios, "rejected"))
    readings_df = seams_df.select(
        *DOSER_DAY_KEY, posexplode("ratios").alias("measure", "reading")
    )
    medians_df = (
        exact_median(readings_df, [*DOSER_DAY_KEY, "measure"], "reading")
        .groupBy(*DOSER_DAY_KEY)
        .agg(
            min_by("median", "measure").alias("volume_ratio"),
            max_by("median", "measure").alias("pressure_ratio"),
        )
    )
    reject_rates_df = (
        seams_df.groupBy(*DOSER_DAY_KEY)
        .agg(count("*").alias("n_seams"), count_if("rejected").alias("n_rejected"))
        .where(col("n_seams") >= min_seams)
        .select(
            *DOSER_DAY_KEY, (col("n_rejected") / col("n_seams")).alias("reject_share")
        )
    )
    return medians_df.join(reject_rates_df, list(DOSER_DAY_KEY))


def with_cluster(
    profiles_df: DataFrame, n_clusters: int = 4, n_init: int = 2
) -> DataFrame:
    """Add ``cluster`` using k-means on the standardised features, with the best of ``n_init`` runs."""
    moments = {
        name: array(avg(name), when(F.min(name) < F.max(name), stddev_pop(name)))
        for name in FEATURE_COLUMNS
    }
    profiles_df, metrics = materialize_with_metrics(
        profiles_df, n_days=count("*"), **moments
    )
    if metrics.pop("n_days") == 0:
        return profiles_df.withColumn("cluster", lit(0))
    z_scores = (
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in sorted(metrics.items())
    )
    features_df = with_features(profiles_df.withColumn("inputs", array(*z_scores)))
    training_df = with_features(
        repartition_deterministically(features_df.select("inputs"))
    )
    kmeans = KMeans(k=n_clusters, predictionCol="cluster", maxIter=100, tol=0.01)
    models = (
        kmeans.setSeed(SEED + seed_offset).fit(training_df)
        for seed_offset in range(n_init)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).select(*profiles_df.columns, "cluster")


def cluster_doser_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster doser days into four operating states by dosing accuracy, pressure and reject rate."""
    return with_cluster(
        build_daily_profiles(read_table(spark, data_dir, "seam_history"))
    )
