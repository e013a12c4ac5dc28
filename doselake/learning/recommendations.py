"""Recommend the historical value of each setting that should minimise its doser's rejects.

A value's risk is the ratio of its observed rejects to those expected at the doser's overall reject
rate. Rejects are rare, so a doser's estimate is shrunk towards the plant-wide estimate for the same
value, which is in turn shrunk towards no effect (a gamma-Poisson model). The data is observational,
so any other change made at the same time is a confounder and is attributed to the value too.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    hypot,
    isnull,
    lit,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from doselake.analytics.parameters import build_setting_history
from doselake.functions.cells import as_code, as_number
from doselake.operators.joins import Lookup, with_group_aggregates
from doselake.operators.ordered import (
    RunningAggregate,
    time_bucket,
    with_running_aggregates,
)
from doselake.operators.records import CHANGES_VIEW, DOSER_KEY, SEAMS_VIEW, SETTING_KEY
from doselake.sources.tables import read_tables
from doselake.workspace import materialize

PARAMETER_KEY = ("component", "parameter")
COUNT_COLUMNS = ("n_judged", "n_rejected")

# Strength of the prior, as a pseudo-count of expected rejects.
PRIOR_REJECTS = 5.0

# Minimum sample size. A value with fewer judged seams may be an entry error or look good by chance.
MIN_JUDGED = 100

# Minimum improvement over the current value, in standard deviations, to recommend a change.
MIN_LEAD_TO_RECOMMEND = 2.0


def _get_versions_with_value(change_history_df: DataFrame) -> DataFrame:
    """Return each setting's validity periods with a normalised ``value``, dropping null values."""
    value = coalesce(
        as_number("new_value").cast("double").cast("string"), as_code("new_value")
    )
    return (
        build_setting_history(change_history_df)
        .withColumn("value", value)
        .dropna(subset=["value"])
    )


def compute_outcomes_by_value(
    change_history_df: DataFrame, seam_history_df: DataFrame
) -> DataFrame:
    """Count the judged and rejected seams per setting and value, and add the doser's reject rate.

    The counts for a validity period are the doser's running totals at its end minus those at its
    start.
    """
    seam_counts_df = materialize(
        SEAMS_VIEW.records(seam_history_df, need=["doser", "run_time", "rejected"])
        .groupBy(*DOSER_KEY, col("run_time").alias("at"))
        .agg(count("*").alias("n_judged"), count_if("rejected").alias("n_rejected"))
    )
    doser_totals_df = seam_counts_df.groupBy(*DOSER_KEY).agg(
        *(F.sum(name).alias(f"all_{name}") for name in COUNT_COLUMNS)
    )
    signed_boundaries = explode(create_map(lit(-1), "valid_from", lit(1), "valid_to"))
    boundaries_df = (
        _get_versions_with_value(change_history_df)
        .select(
            *SETTING_KEY, "value", "is_current", signed_boundaries.alias("sign", "at")
        )
        .dropna(subset=["at"])
    )
    timeline_df = boundaries_df.unionByName(seam_counts_df, True).withColumn(
        "is_seam", isnull("sign")
    )
    running_totals = {
        name: RunningAggregate(F.sum, zeroifnull(name)) for name in COUNT_COLUMNS
    }
    value_counts_df = (
        with_running_aggregates(
            timeline_df,
            DOSER_KEY,
            ["at", "is_seam"],
            time_bucket("at"),
            **running_totals,
        )
        .where(~col("is_seam"))
        .groupBy(*SETTING_KEY, "value")
        .agg(
            bool_or("is_current").alias("is_current"),
            *(F.sum(col("sign") * col(name)).alias(name) for name in COUNT_COLUMNS),
        )
    )
    # The current period is open-ended, so the doser's totals serve as its end counts.
    open_period_flag = col("is_current").cast("int")
    return (
        Lookup.of(doser_totals_df, DOSER_KEY, "all_n_judged")
        .attach(value_counts_df, "left")
        .select(
            *SETTING_KEY,
            "value",
            "is_current",
            *(
                (col(name) + open_period_flag * zeroifnull(f"all_{name}")).alias(name)
                for name in COUNT_COLUMNS
            ),
            (col("all_n_rejected") / col("all_n_judged")).alias("doser_share"),
        )
    )


def select_best_values(
    outcomes_df: DataFrame, min_judged: int = MIN_JUDGED
) -> DataFrame:
    """Select the historical value with the lowest estimated reject rate for each setting.

    Values are ranked by an upper confidence bound on their risk, so that a small sample does not
    win by chance. ``lead`` is the improvement over the current value in standard deviations.
    ``is_doubtful`` flags a value with fewer than ``min_judged`` seams; no change is advised then.
    """
    expected_rejects = col("n_judged") * zeroifnull("doser_share")
    plant_risk = (F.sum("n_rejected") + PRIOR_REJECTS) / (
        F.sum(expected_rejects) + PRIOR_REJECTS
    )
    pooled_df = with_group_aggregates(
        materialize(outcomes_df), [*PARAMETER_KEY, "value"], plant_risk=plant_risk
    )
    smoothed_rejects = col("n_rejected") + PRIOR_REJECTS * col("plant_risk")
    exposure = expected_rejects + PRIOR_REJECTS
    estimate = struct(
        (smoothed_rejects / exposure + MIN_LEAD_TO_RECOMMEND / sqrt(exposure)).alias(
            "at_worst"
        ),
        (smoothed_rejects / exposure).alias("risk"),
        (-col("n_judged")).alias("inexperience"),
        (~col("is_current")).alias("is_a_change"),
        "value",
        "n_judged",
        (smoothed_rejects / exposure * col("doser_share")).alias("share"),
        (sqrt(smoothed_rejects) / exposure).alias("deviation"),
    )
    z_score = (col("current.risk") - col("best.risk")) / hypot(
        "current.deviation", "best.deviation"
    )
    is_significant = coalesce(z_score >= MIN_LEAD_TO_RECOMMEND, lit(False))
    is_small_sample = col("best.n_judged") < min_judged
    return (
        pooled_df.groupBy(*SETTING_KEY)
        .agg(
            F.min(estimate).alias("best"),
            F.min(when(col("is_current"), estimate)).alias("current"),
        )
        .select(
            *SETTING_KEY,
            col("best.value").alias("recommended_value"),
            col("best.share").alias("expected_reject_share"),
            "best.n_judged",
            col("current.value").alias("current_value"),
            col("current.share").alias("current_reject_share"),
            z_score.alias("lead"),
            is_small_sample.alias("is_doubtful"),
            (is_significant & ~is_small_sample).alias("change_advised"),
        )
    )


def build_recommendations(
    change_history_df: DataFrame, seam_history_df: DataFrame
) -> DataFrame:
    """Return the ``select_best_values`` result for every setting.

    A setting that never had a timestamped value gets a null recommendation.
    """
    settings_df = CHANGES_VIEW.rows(change_history_df, need=SETTING_KEY).distinct()
    recommendations_df = settings_df.join(
        select_best_values(
            compute_outcomes_by_value(change_history_df, seam_history_df)
        ),
        list(SETTING_KEY),
        "left",
    )
    return recommendations_df.fillna(
        {"n_judged": 0, "is_doubtful": True, "change_advised": False}
    )


def recommend_parameter_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend for each doser the parameter values expected to give the fewest rejects."""
    return build_recommendations(
        *read_tables(spark, data_dir, "config_history", "seam_history")
    )


def recommend_trial_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify which values tested on the trial lines gave each doser the fewest rejects."""
    return build_recommendations(
        *read_tables(spark, data_dir, "trial_changes", "trial_seams")
    )
