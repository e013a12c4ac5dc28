"""Single-pass approximate aggregations using mergeable sketches. Only sketches are shuffled."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    expr,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
)

from doselake.functions.cells import serialize_cells
from doselake.operators.records import DOSER_KEY, MESSAGES_VIEW, RUNS_VIEW, SEAMS_VIEW
from doselake.sinks.versioned import replace_table
from doselake.sources.tables import read_table
from doselake.workspace import new_temp_path

QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# 2**14 registers: at most 16 KB per sketch, and a standard error of 0.8 percent.
HLL_LG_CONFIG_K = 14

# Tracking this many texts bounds the error of each count to 0.05 percent of the total row count.
MAX_TRACKED_TEXTS = 6000

# Number of intermediate tasks that merge per-task sketches before the final single-task merge.
MERGE_FAN_IN = 64


def estimate_pressure_quantiles(seam_rows: DataFrame) -> DataFrame:
    """Estimate the median and upper quantiles of peak pressure per doser, including duplicates."""
    peak = col("peak_pressure").cast("double")
    estimates = percentile_approx(peak, list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        SEAMS_VIEW.rows(seam_rows, need=["doser", "peak_pressure"])
        .groupBy(*DOSER_KEY)
        .agg(
            count("*").alias("n_values"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def run_summaries(seam_rows: DataFrame) -> DataFrame:
    """Return ``n_rows`` and a HyperLogLog ``sketch`` of the runs for each line and day."""
    runs = seam_rows.withColumn("run", serialize_cells(RUNS_VIEW.cells))
    return (
        RUNS_VIEW.rows(runs, need=["run_date"], keep=["run"])
        .groupBy("line_number", "run_date")
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg("run", HLL_LG_CONFIG_K).alias("sketch"),
        )
    )


def estimate_distinct_runs(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct runs per day, line and plant using only the daily sketches."""
    level = get(lit(["day", "line", "plant"]), bit_count(grouping_id()))
    # An unmerged sketch's estimate depends on input order. After a union, even with itself, it
    # depends only on the set of runs, so loading a file twice does not change the estimate.
    estimate = hll_sketch_estimate(hll_union("sketch", "sketch"))
    return (
        daily_sketches.rollup("line_number", "run_date")
        .agg(
            level.alias("level"),
            F.sum("n_rows").alias("n_rows"),
            hll_union_agg("sketch").alias("sketch"),
        )
        .select(
            "level", "line_number", "run_date", "n_rows", estimate.alias("est_runs")
        )
    )


def estimate_frequent_messages(
    message_rows: DataFrame, min_share: float = 0.009
) -> DataFrame:
    """Find messages estimated to make up at least ``min_share`` of rows, including duplicates.

    The default finds every message with a true share of at least 1 percent, and none below 0.8.
    """
    top_k = math.ceil(1 / min_share) + 1
    return (
        MESSAGES_VIEW.rows(message_rows, need=["message"])
        .withColumn("merger", spark_partition_id() % MERGE_FAN_IN)
        .groupBy("merger")
        .agg(
            count("*").alias("n_rows"),
            expr(f"approx_top_k_accumulate(message, {MAX_TRACKED_TEXTS})").alias(
                "sketch"
            ),
        )
        .groupBy(lit(0).alias("plant"))
        .agg(
            F.sum("n_rows").alias("n_total"),
            expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_TEXTS})").alias("sketch"),
        )
        .select("n_total", inline(expr(f"approx_top_k_estimate(sketch, {top_k})")))
        .where(col("count") >= min_share * col("n_total"))
        .select(
            col("item").alias("message"), col("count").alias("est_count"), "n_total"
        )
    )


def approx_pressure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each doser's p50, p95 and p99 peak pressure, as a basis for setting limits."""
    return estimate_pressure_quantiles(read_table(spark, data_dir, "seam_history"))


def approx_distinct_runs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a sketch per line and day to ``out_dir`` and estimate distinct runs from them."""
    daily_sketches = run_summaries(read_table(spark, data_dir, "seam_history"))
    return estimate_distinct_runs(
        replace_table(daily_sketches, out_dir or new_temp_path(spark, "run-summaries"))
    )


def approx_frequent_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the plant's most frequent nuisance messages without shuffling the many rare texts."""
    return estimate_frequent_messages(
        read_table(spark, data_dir, "malfunction_history")
    )
