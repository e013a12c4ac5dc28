"""Small per-doser and per-line models, fitted for all groups at once.

Fitting each group in its own task would bottleneck the busiest doser on a single core. Instead,
each iteration is a join and an aggregation over all groups, so only per-group sums are gathered.
"""

import itertools
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_samp,
    exp,
    greatest,
    isnotnull,
    lag,
    least,
    lit,
    log,
    stddev,
    try_divide,
    when,
)

from doselake.analytics.malfunctions import find_breakdowns
from doselake.functions.cells import safe_ratio
from doselake.functions.times import HOUR, seconds_between
from doselake.operators.joins import Lookup
from doselake.operators.medians import exact_median, count_value_frequencies
from doselake.operators.records import DOSER_KEY, PRESSURE_FIELDS, compute_volume_ratios
from doselake.sources.tables import read_table
from doselake.workspace import (
    materialize,
    materialize_with_metrics,
    materialize_as_parquet,
)

SHAPE_TOLERANCE = 1e-9
MAX_NEWTON_STEPS = 100

# The 99.9th percentile of the chi-squared distribution with three degrees of freedom.
ANOMALY_THRESHOLD = 16.27
MIN_NORMAL_SEAMS = 30
MIN_DETERMINANT = 1e-6


def estimate_huber_gains(
    seam_rows: DataFrame, delta: float = 0.02, iterations: int = 10
) -> DataFrame:
    """Compute the Huber estimate and the mean of each doser's actual-to-set volume ratio.

    Uses iteratively reweighted least squares, initialized at the median. The influence of a ratio
    is capped once it is more than ``delta`` from the estimate.
    """
    ratio_counts = count_value_frequencies(
        compute_volume_ratios(seam_rows, DOSER_KEY), DOSER_KEY, "ratio"
    )
    medians = exact_median(ratio_counts, DOSER_KEY, "value", "frequency")
    gains = Lookup.of(
        medians.withColumnRenamed("median", "gain"), DOSER_KEY, "n_values"
    )
    value = col("value")
    frequency = col("frequency")
    weight = frequency * delta / greatest(F.abs(value - col("gain")), lit(delta))
    agg_exprs = (
        F.sum(frequency).alias("n_seams"),
        (F.sum(weight * value) / F.sum(weight)).alias("gain"),
        (F.sum(frequency * value) / F.sum(frequency)).alias("mean_ratio"),
    )
    for _ in range(iterations):
        gains = gains.holding(
            gains.attach(ratio_counts).groupBy(*DOSER_KEY).agg(*agg_exprs)
        )
    return gains.table


def fit_weibull(
    durations: DataFrame, key: str, value_col: str, min_values: int = 5
) -> DataFrame:
    """Fit a maximum-likelihood Weibull distribution per key: ``n_values``, ``shape`` and ``scale``.

    Keys with too few values, or only identical ones, are dropped. Newton's method runs on the log
    of the shape and falls back to bisection whenever a step would leave the bracket.
    """
    log_values = materialize(durations.select(key, log(value_col).alias("log")))
    moment_estimate = log(try_divide(lit(math.pi / math.sqrt(6)), stddev("log")))
    initial_state = (
        log_values.groupBy(key)
        .agg(
            count("*").alias("n_values"),
            F.max("log").alias("top"),
            when(F.min("log") < F.max("log"), moment_estimate).alias("log_shape"),
            lit(-math.inf).alias("low"),
            lit(math.inf).alias("high"),
        )
        .where((col("n_values") >= min_values) & isnotnull("log_shape"))
    )
    fits = Lookup.of(initial_state, [key], "n_values")
    for _ in range(MAX_NEWTON_STEPS):
        next_state = _newton_step(fits.attach(log_values), initial_state.columns)
        next_state, metrics = materialize_with_metrics(
            next_state, miss=F.max(F.abs("miss"))
        )
        if (metrics["miss"] or 0) < SHAPE_TOLERANCE:
            return next_state.select(
                key, "n_values", exp("log_shape").alias("shape"), "scale"
            )
        fits = fits.holding(next_state.select(*initial_state.columns))
    raise ArithmeticError(f"A Weibull fit is still off by {metrics['miss']:.1e}.")


def _newton_step(df: DataFrame, state_cols: list[str]) -> DataFrame:
    """Take one safeguarded Newton step on ``shape * (weighted mean log - mean log) = 1``."""
    log_shape = col("log_shape")
    shape = exp("log_shape")
    # Subtract the maximum so that the exponential cannot overflow.
    shifted_log = col("log") - col("top")
    weight = exp(shape * shifted_log)
    moments = df.groupBy(*state_cols).agg(
        avg(weight).alias("mean_weight"),
        (F.sum(weight * shifted_log) / F.sum(weight)).alias("first"),
        (F.sum(weight * shifted_log * shifted_log) / F.sum(weight)).alias("second"),
        avg(shifted_log).alias("plain"),
    )
    mean_diff = col("first") - col("plain")
    slope = 1 + shape * (col("second") - col("first") ** 2) / mean_diff
    residual = col("miss")
    low = col("low")
    high = col("high")
    candidate = log_shape - residual / slope
    next_log_shape = when(candidate.between(low, high), candidate).otherwise(
        (low + high) / 2
    )
    # The slope is at least 1, so the root is within ``abs(residual)`` of the current estimate.
    return (
        moments.withColumn("miss", log(shape * mean_diff))
        .withColumn("scale", exp(col("top") + log("mean_weight") / shape))
        .withColumn("low", greatest(low, least(log_shape, log_shape - residual)))
        .withColumn("high", least(high, greatest(log_shape, log_shape - residual)))
        .withColumn("log_shape", next_log_shape)
    )


def fit_breakdown_intervals(message_rows: DataFrame) -> DataFrame:
    """Fit a Weibull distribution per line to the hours between each doser's consecutive breakdowns."""
    # A doser's breakdowns are over ten minutes apart, so the date range bounds the partition size.
    prev_start = lag("started_at").over(
        Window.partitionBy(*DOSER_KEY).orderBy("started_at")
    )
    hours = seconds_between(prev_start, "started_at") / HOUR
    intervals = find_breakdowns(message_rows).withColumn("hours", hours).dropna()
    fits = fit_weibull(intervals, "line_number", "hours")
    return fits.toDF("line_number", "n_intervals", "shape", "scale_hours")


def _compute_baseline_stats(seams: DataFrame, ratio_cols: list[str]) -> DataFrame:
    """Compute per-doser means, standard deviations and correlations of the plausible seam ratios."""
    for name in ratio_cols:
        seams = seams.where((col(name) > 0) & (col(name) < 2))

    def stddev_or_null(name: str) -> Column:
        return when(F.min(name) < F.max(name), stddev(name))

    correlations = (
        try_divide(covar_samp(a, b), stddev_or_null(a) * stddev_or_null(b))
        for a, b in itertools.combinations(ratio_cols, 2)
    )
    xy, xz, yz = (col("correlations")[index] for index in range(3))
    return (
        seams.groupBy(*DOSER_KEY)
        .agg(
            count("*").alias("n_seams"),
            array(*map(avg, ratio_cols)).alias("means"),
            array(*map(stddev_or_null, ratio_cols)).alias("deviations"),
            array(*correlations).alias("correlations"),
        )
        .withColumn("determinant", 1 + 2 * xy * xz * yz - xy * xy - xz * xz - yz * yz)
        .where(
            (col("n_seams") >= MIN_NORMAL_SEAMS)
            & (col("determinant") >= MIN_DETERMINANT)
        )
    )


def find_anomalous_seams(
    seam_rows: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return seams whose squared Mahalanobis distance from the doser baseline exceeds ``threshold``.

    The features are volume, peak pressure and lowest pressure, each as a ratio to its target.
    """
    output_cols = [*DOSER_KEY, "program", "seam", "run_time", "seam_status"]
    ratio_cols = ["ratio", "peak_ratio", "lowest_ratio"]
    seams = materialize_as_parquet(
        compute_volume_ratios(
            seam_rows, need=[*DOSER_KEY, *PRESSURE_FIELDS], keep=output_cols
        )
        .where((col("upper_limit") > 0) & (col("lower_limit") > 0))
        .withColumn("peak_ratio", safe_ratio("peak_pressure", "upper_limit"))
        .withColumn("lowest_ratio", safe_ratio("lowest_pressure", "lower_limit"))
        .select(*output_cols, *ratio_cols)
    )
    baselines = Lookup.of(
        _compute_baseline_stats(seams, ratio_cols), DOSER_KEY, "n_seams"
    )
    z_scores = {
        name: (col(name) - col("means")[index]) / col("deviations")[index]
        for index, name in enumerate(ratio_cols)
    }
    x, y, z = map(col, ratio_cols)
    xy, xz, yz = (col("correlations")[index] for index in range(3))
    # Quadratic form of the inverse 3 x 3 correlation matrix, expanded using its cofactors.
    diagonal_terms = (
        x * x * (1 - yz * yz) + y * y * (1 - xz * xz) + z * z * (1 - xy * xy)
    )
    cross_terms = (
        x * y * (xz * yz - xy) + x * z * (xy * yz - xz) + y * z * (xy * xz - yz)
    )
    return (
        baselines.attach(seams)
        .withColumns(z_scores)
        .select(
            *output_cols,
            ((diagonal_terms + 2 * cross_terms) / col("determinant")).alias("score"),
        )
        .where(col("score") > threshold)
    )


def robust_volume_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each doser's over- or underdosing factor, robust to air bubbles and bad readings."""
    return estimate_huber_gains(read_table(spark, data_dir, "seam_history"))


def breakdown_interval_weibull(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Weibull distribution to each line's times between breakdowns, to plan maintenance."""
    return fit_breakdown_intervals(read_table(spark, data_dir, "malfunction_history"))


def seam_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the seams whose volume and pressures are multivariate outliers for their doser."""
    return find_anomalous_seams(read_table(spark, data_dir, "seam_history"))
