"""Forecast each line's material usage as a baseline level times a weekday seasonality factor."""

import sys
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    datediff,
    explode,
    greatest,
    lit,
    sequence,
    try_divide,
    weekday,
    when,
)

from doselake.operators.records import SEAMS_VIEW, VOLUME_FIELDS
from doselake.sources.tables import read_table
from doselake.workspace import materialize

# Half-life of the exponential decay applied to observation weights.
HALF_LIFE_DAYS = 28


def compute_daily_usage(seam_rows: DataFrame) -> DataFrame:
    """Sum the dosed volume per line and date, excluding readings below 0 or over twice the target."""
    return (
        SEAMS_VIEW.records(seam_rows, need=["run_date", *VOLUME_FIELDS])
        .where(col("actual_volume").between(0, 2 * col("set_volume")))
        .groupBy("line_number", "run_date")
        .agg(F.sum("actual_volume").alias("actual_volume"))
    )


def _weighted_median(df: DataFrame, keys: list[str], value_col: str) -> DataFrame:
    """Return the median of ``value_col`` per key, weighted by the ``weight`` column."""
    window = Window.partitionBy(*keys)
    weight_sum = F.sum("weight")
    cumulative_df = df.withColumn(
        "share", weight_sum.over(window.orderBy(value_col)) / weight_sum.over(window)
    )
    median = F.min(when(col("share") >= 0.5, col(value_col)))
    return cumulative_df.groupBy(*keys).agg(median.alias(value_col))


def forecast_usage(daily_usage: DataFrame, cutoff: date, days: int) -> DataFrame:
    """Return each line's ``forecast`` for ``days`` days from ``cutoff``, using all earlier usage.

    Levels and factors are recency-weighted medians, which are robust to partially loaded days and
    clock resets. The plant-wide weekday factor acts as a prior worth one full-weight observation,
    and as the fallback when a line has no factor for that weekday. The input has one row per line
    and date, so a line's window partitions are bounded by the number of days.
    """
    age_days = datediff(
        F.max("run_date").over(Window.partitionBy("line_number")), "run_date"
    )
    history = daily_usage.where(col("run_date") < cutoff).select(
        "line_number",
        weekday("run_date").alias("weekday"),
        col("actual_volume").cast("double").alias("volume"),
        greatest(F.pow(0.5, age_days / HALF_LIFE_DAYS), lit(sys.float_info.min)).alias(
            "weight"
        ),
    )
    levels = _weighted_median(history, ["line_number"], "volume").withColumnRenamed(
        "volume", "level"
    )
    factors = history.join(levels, "line_number").withColumn(
        "factor", try_divide("volume", "level")
    )
    line_factors = materialize(
        factors.select("line_number", "weekday", "factor", "weight").dropna()
    )
    # Rounding bounds the row count per weekday, regardless of the number of lines.
    factor_bins = line_factors.groupBy("weekday", F.round("factor", 3).alias("factor"))
    plant_factors = _weighted_median(
        factor_bins.agg(F.sum("weight").alias("weight")), ["weekday"], "factor"
    )

    dates = sequence(lit(cutoff), lit(cutoff + timedelta(days - 1)))
    horizon = levels.withColumn("run_date", explode(dates))
    horizon = horizon.withColumn("weekday", weekday("run_date"))
    weekday_key = ["line_number", "weekday"]
    priors = (
        horizon.select(*weekday_key)
        .distinct()
        .join(broadcast(plant_factors), "weekday", "left")
    )
    observations = line_factors.unionByName(
        priors.fillna({"factor": 1.0}).withColumn("weight", lit(1.0))
    )
    return horizon.join(
        _weighted_median(observations, weekday_key, "factor"), weekday_key
    ).select(
        "line_number", "run_date", (col("level") * col("factor")).alias("forecast")
    )


def forecast_material_use(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 3, 30), days: int = 2
) -> DataFrame:
    """Forecast each line's daily usage to plan barrel changes, with actuals where available."""
    daily_usage = materialize(
        compute_daily_usage(read_table(spark, data_dir, "seam_history"))
    )
    joined_df = forecast_usage(daily_usage, cutoff, days).join(
        daily_usage, ["line_number", "run_date"], "left"
    )
    return joined_df.select("line_number", "run_date", "actual_volume", "forecast")
