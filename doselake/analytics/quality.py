"""Dosing quality metrics per seam position, identified by doser, program and seam number."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    desc,
    explode,
    expr,
    greatest,
    lit,
    row_number,
    sequence,
    sqrt,
    try_divide,
    when,
)

from doselake.functions.cells import TOTAL_TYPE, safe_ratio, to_thousandths
from doselake.functions.times import to_utc_date
from doselake.operators.joins import Lookup
from doselake.operators.medians import exact_median
from doselake.operators.parts import PARTITION_COLUMN, aggregate_by_partition
from doselake.operators.records import (
    DOSER_KEY,
    POSITION_KEY,
    PRESSURE_FIELDS,
    SEAMS_VIEW,
    VOLUME_FIELDS,
)
from doselake.sources.tables import read_table
from doselake.workspace import materialize, materialize_as_parquet

EXACT_INTEGER_TYPE = "decimal(38,0)"


def summarize_limit_breaches(seam_rows: DataFrame) -> DataFrame:
    """Summarise pressure limit breaches per position: counts, max excess and how many passed."""
    upper_excess = col("peak_pressure") - col("upper_limit")
    lower_excess = col("lower_limit") - col("lowest_pressure")
    excess = greatest(upper_excess, lower_excess)
    return (
        SEAMS_VIEW.records(
            seam_rows, need=[*POSITION_KEY, *PRESSURE_FIELDS], keep=["rejected"]
        )
        .groupBy(*POSITION_KEY)
        .agg(
            count("*").alias("n_seams"),
            count_if(upper_excess > 0).alias("n_over"),
            count_if(lower_excess > 0).alias("n_under"),
            count_if((excess > 0) & ~col("rejected")).alias("n_passed"),
            F.max(excess).cast(TOTAL_TYPE).alias("max_excess"),
        )
        .where(col("max_excess") > 0)
    )


def count_volume_ratios(seam_rows: DataFrame) -> DataFrame:
    """Return the ``frequency`` of each actual-to-set volume ratio (``value``) per position.

    Counts are computed in the same bounded-size tasks that deduplicate the seams. A high-volume
    program spans several tasks, so the same value may appear in multiple rows.
    """

    def count_ratios(seams: DataFrame) -> DataFrame:
        ratio = safe_ratio("actual_volume", "set_volume").alias("value")
        grouped = seams.where(col("set_volume") > 0).groupBy(
            PARTITION_COLUMN, *POSITION_KEY, ratio
        )
        return grouped.agg(count("*").alias("frequency"))

    return SEAMS_VIEW.summaries(
        seam_rows,
        [*POSITION_KEY, *VOLUME_FIELDS],
        [*DOSER_KEY, "program"],
        count_ratios,
    )


def compute_volume_ratio_stats(seam_rows: DataFrame) -> DataFrame:
    """Compute the mean, stddev and exact median of the actual-to-set volume ratio per position."""
    ratio_counts = materialize(count_volume_ratios(seam_rows))
    medians = Lookup.of(
        exact_median(ratio_counts, POSITION_KEY, "value", "frequency"),
        POSITION_KEY,
        "n_values",
    )
    # Centre on the median: summing small deviations avoids catastrophic cancellation.
    deviation = col("value") - col("median")
    sum_dev, sum_sq_dev = (
        F.sum(col("frequency") * deviation**power) for power in (1, 2)
    )
    n = F.sum("frequency")
    return (
        medians.attach(ratio_counts)
        .groupBy(*POSITION_KEY)
        .agg(
            n.alias("n_seams"),
            (F.max("median") + sum_dev / n).alias("mean_ratio"),
            sqrt(try_divide(sum_sq_dev - sum_dev * sum_dev / n, n - 1)).alias(
                "sd_ratio"
            ),
            F.max("median").alias("median_ratio"),
        )
    )


def rank_positions_by_reject_rate(
    seam_rows: DataFrame, top_n: int = 5, min_samples: int = 20
) -> DataFrame:
    """Return the ``top_n`` positions per line by reject rate.

    Only positions with at least ``min_samples`` seams of known status are ranked. Spark pushes the
    rank limit down into each task, so no single task sorts all of a line's positions.
    """
    rank_window = Window.partitionBy("line_number").orderBy(
        desc("reject_share"), desc("n_judged"), *POSITION_KEY[1:]
    )
    return (
        SEAMS_VIEW.records(seam_rows, need=[*POSITION_KEY, "rejected"])
        .groupBy(*POSITION_KEY)
        .agg(count("*").alias("n_judged"), count_if("rejected").alias("n_rejected"))
        .where((col("n_judged") >= min_samples) & (col("n_rejected") > 0))
        .withColumn("reject_share", col("n_rejected") / col("n_judged"))
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= top_n)
        .select(
            "line_number",
            "place",
            *POSITION_KEY[1:],
            "n_judged",
            "n_rejected",
            "reject_share",
        )
    )


def _compute_rolling_baselines(seams: DataFrame, days: int) -> DataFrame:
    """Compute volume moments over the preceding ``days`` days for each position and run date.

    Volumes are summed exactly, as integer thousandths. ``centre`` is the integer part of the mean,
    ``rest`` is the remainder of that division, and ``spread`` is n times the sum of squared
    deviations from the mean.
    """
    amount = col("amount").cast("decimal(13,0)")
    daily = seams.groupBy(PARTITION_COLUMN, *POSITION_KEY, "run_date").agg(
        count("*").alias("n"),
        F.sum(amount).alias("total"),
        F.sum(amount * amount).alias("squares"),
    )
    is_prior_day = col("age") > 0
    n = col("n").cast("decimal(15,0)")
    centre = col("centre")
    remainder = col("rest")
    centred_sum_sq = col("squares") - centre * (col("total") + remainder).cast(
        EXACT_INTEGER_TYPE
    )
    return (
        daily.withColumn("age", explode(sequence(lit(0), lit(days))))
        .groupBy(
            PARTITION_COLUMN,
            *POSITION_KEY,
            date_add("run_date", col("age")).alias("run_date"),
        )
        .agg(
            F.sum(when(~is_prior_day, col("n"))).alias("n_that_day"),
            *(
                F.sum(when(is_prior_day, col(name))).alias(name)
                for name in ("n", "total", "squares")
            ),
        )
        .dropna(subset=["n_that_day", "n"])
        .withColumn("centre", expr("total div n"))
        .withColumn("rest", (col("total") - centre * n).cast("bigint"))
        .withColumn(
            "spread", col("n") * centred_sum_sq.cast("double") - F.pow(remainder, 2)
        )
        .drop("total", "squares")
    )


def find_out_of_control_seams(
    seam_rows: DataFrame, days: int = 7, min_baseline: int = 20, sigmas: int = 3
) -> DataFrame:
    """Find seams more than ``sigmas`` standard deviations from their position's trailing mean."""
    records = SEAMS_VIEW.records(
        seam_rows, need=[*POSITION_KEY, "run_time", "actual_volume"]
    )
    seams = materialize_as_parquet(records).withColumns(
        {"run_date": to_utc_date("run_time"), "amount": to_thousandths("actual_volume")}
    )
    moments = aggregate_by_partition(
        seams, POSITION_KEY, lambda df: _compute_rolling_baselines(df, days)
    )
    baselines = moments.where(col("n") >= min_baseline)
    n = col("n").cast("double")
    remainder = col("rest")
    spread = col("spread")
    # Cross-multiply the comparison so that rounding cannot flag a volume exactly on a limit.
    scaled_deviation = n * (col("amount") - col("centre")) - remainder
    return (
        Lookup.of(baselines, [*POSITION_KEY, "run_date"], "n_that_day")
        .attach(seams)
        .where(scaled_deviation * scaled_deviation * (n - 1) > sigmas**2 * n * spread)
        .select(
            *POSITION_KEY,
            "run_time",
            "actual_volume",
            col("n").alias("n_baseline"),
            ((col("centre") + remainder / n) / 1000).alias("baseline_mean"),
            (sqrt(spread / n / (n - 1)) / 1000).alias("baseline_sd"),
        )
    )


def pressure_limit_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pressure limit breaches per position, and how many the controller still accepted."""
    return summarize_limit_breaches(read_table(spark, data_dir, "seam_history"))


def seam_volume_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the dosing accuracy and variability of each seam position."""
    return compute_volume_ratio_stats(read_table(spark, data_dir, "seam_history"))


def worst_seams_per_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the five seam positions with the highest reject rate on each line."""
    return rank_positions_by_reject_rate(read_table(spark, data_dir, "seam_history"))


def seam_control_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the seams outside the three-sigma limits of their position's preceding week."""
    return find_out_of_control_seams(read_table(spark, data_dir, "seam_history"))
