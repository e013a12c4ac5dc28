"""Production output analytics: yield, material usage, reject streaks, stops and daily health."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    count_if,
    get,
    greatest,
    grouping_id,
    isnull,
    lit,
    try_divide,
    when,
)

from doselake.functions.cells import TOTAL_TYPE
from doselake.functions.times import to_utc_date, millis_between
from doselake.operators.joins import Lookup
from doselake.operators.medians import exact_median
from doselake.operators.ordered import (
    RunningAggregate,
    time_bucket,
    with_running_aggregates,
)
from doselake.operators.records import (
    CHANGES_VIEW,
    DOSER_KEY,
    FAULT,
    MESSAGES_VIEW,
    RUN_TIMES_VIEW,
    RUNS_VIEW,
    SEAMS_VIEW,
    VOLUME_FIELDS,
    WARNING,
    get_fault_records,
)
from doselake.sources.tables import read_table, read_tables
from doselake.workspace import materialize


def compute_program_yield(seam_rows: DataFrame) -> DataFrame:
    """Compute run counts and yield per doser, program and day. Yield ignores unknown statuses."""
    return (
        RUNS_VIEW.records(
            seam_rows, need=["doser", "program", "run_date"], keep=["run_rejected"]
        )
        .groupBy(*DOSER_KEY, "program", "run_date")
        .agg(
            count("*").alias("n_runs"),
            count_if(~col("run_rejected")).alias("n_ok"),
            count_if("run_rejected").alias("n_rejected"),
        )
        .withColumn("good_share", try_divide("n_ok", col("n_ok") + col("n_rejected")))
    )


def rollup_material_usage(seam_rows: DataFrame) -> DataFrame:
    """Roll up exact totals of set, actual and overdosed volume by day, doser, line and plant."""
    excess = greatest(col("actual_volume") - col("set_volume"), lit(0))
    volume_cols = [*VOLUME_FIELDS, "overdose"]
    # Pre-aggregate by day so that the rollup expands daily totals fourfold, not every seam row.
    daily_totals = (
        SEAMS_VIEW.records(seam_rows, need=["doser", "run_date", *VOLUME_FIELDS])
        .withColumn("overdose", excess)
        .groupBy(*DOSER_KEY, "run_date")
        .agg(
            count("*").alias("n_seams"),
            *(F.sum(name).alias(name) for name in volume_cols),
        )
    )
    level = get(lit(["day", "doser", "line", "plant"]), bit_count(grouping_id()))
    return (
        daily_totals.rollup(*DOSER_KEY, "run_date")
        .agg(
            level.alias("level"),
            F.sum("n_seams").alias("n_seams"),
            *(F.sum(name).cast(TOTAL_TYPE).alias(name) for name in volume_cols),
        )
        .select("level", *DOSER_KEY, "run_date", "n_seams", *volume_cols)
    )


def find_volume_mismatches(seam_rows: DataFrame) -> DataFrame:
    """Find runs whose volumes are all numeric but whose seams do not sum to the program volume."""
    totals = (
        SEAMS_VIEW.records(seam_rows, keep=[*RUNS_VIEW.cells, "actual_volume"])
        .groupBy(*RUNS_VIEW.cells)
        .agg(
            count("*").alias("n_seams"),
            count("actual_volume").alias("n_numbers"),
            F.sum("actual_volume").alias("seam_volume"),
        )
        .where(col("n_numbers") == col("n_seams"))
    )
    run_cols = ["doser", "program", "run_time", "n_seams"]
    return (
        RUNS_VIEW.rows(
            totals, need=["program_actual_volume"], keep=[*run_cols, "seam_volume"]
        )
        .withColumnRenamed("program_actual_volume", "program_volume")
        .withColumn(
            "difference", (col("program_volume") - col("seam_volume")).cast(TOTAL_TYPE)
        )
        .where(col("difference") != 0)
        .select("line_number", *run_cols, "program_volume", "seam_volume", "difference")
    )


def find_reject_streaks(seam_rows: DataFrame, min_runs: int = 3) -> DataFrame:
    """Find streaks of at least ``min_runs`` consecutive rejected runs per doser."""
    program_cols = RUNS_VIEW.cells[len(DOSER_KEY) :]
    runs = RUNS_VIEW.records(
        seam_rows, ["doser", "run_time"], keep=["run_rejected", *program_cols]
    )
    numbered_runs = with_running_aggregates(
        runs,
        DOSER_KEY,
        ["run_time", *program_cols],
        time_bucket("run_time"),
        run_no=RunningAggregate(F.sum, lit(1)),
        streak=RunningAggregate(F.sum, when(col("run_rejected"), 0).otherwise(1)),
    )
    return (
        numbered_runs.where("run_rejected")
        .groupBy(*DOSER_KEY, "streak")
        .agg(
            F.min("run_no").alias("first_run_no"),
            count("*").alias("n_runs"),
            F.min("run_time").alias("started_at"),
            F.max("run_time").alias("ended_at"),
        )
        .where(col("n_runs") >= min_runs)
        .drop("streak")
    )


def _find_production_gaps(seam_rows: DataFrame, message_rows: DataFrame) -> DataFrame:
    """Return every gap between a doser's consecutive run times, with its fault count."""
    runs = RUN_TIMES_VIEW.records(seam_rows, need=["doser", "run_time"])
    timeline = runs.unionByName(
        get_fault_records(message_rows), allowMissingColumns=True
    ).withColumns(
        {"at": coalesce("run_time", "logged_at"), "is_fault": isnull("run_time")}
    )
    with_gap_bounds = with_running_aggregates(
        timeline,
        DOSER_KEY,
        ["at", "is_fault"],
        time_bucket("at"),
        stopped_at=RunningAggregate(F.max, col("run_time")),
        resumed_at=RunningAggregate(
            F.min, col("run_time"), backward=True, inclusive=False
        ),
    )
    return (
        with_gap_bounds.where(col("stopped_at") < col("resumed_at"))
        .groupBy(*DOSER_KEY, "stopped_at", "resumed_at")
        .agg(count_if("is_fault").alias("n_faults"))
        .withColumn("millis", millis_between("stopped_at", "resumed_at"))
    )


def find_long_stops(
    seam_rows: DataFrame, message_rows: DataFrame, factor: float = 3
) -> DataFrame:
    """Find gaps longer than ``factor`` times the doser's median gap, with their fault counts."""
    gaps = materialize(_find_production_gaps(seam_rows, message_rows))
    median_lookup = Lookup.of(
        exact_median(gaps, DOSER_KEY, "millis"), DOSER_KEY, "n_values"
    )
    return (
        median_lookup.attach(gaps)
        .where(col("millis") > factor * col("median"))
        .select(
            *DOSER_KEY,
            "stopped_at",
            "resumed_at",
            (col("millis") / 1000).alias("stop_seconds"),
            (col("median") / 1000).alias("usual_seconds"),
            "n_faults",
        )
    )


def compute_daily_health(
    seam_rows: DataFrame, message_rows: DataFrame, change_rows: DataFrame
) -> DataFrame:
    """Count runs, seams, rejects, faults, warnings and parameter changes per doser and day."""
    join_keys = [*DOSER_KEY, "log_date"]
    seam_count_cols = ["n_seams", "n_rejected_seams"]
    per_run = (
        SEAMS_VIEW.records(seam_rows, keep=[*RUNS_VIEW.cells, "rejected"])
        .groupBy(*RUNS_VIEW.cells)
        .agg(
            count("*").alias("n_seams"), count_if("rejected").alias("n_rejected_seams")
        )
    )
    output = (
        RUNS_VIEW.rows(
            per_run, need=["doser", "run_date"], keep=["run_rejected", *seam_count_cols]
        )
        .groupBy(*DOSER_KEY, col("run_date").alias("log_date"))
        .agg(
            count("*").alias("n_runs"),
            count_if("run_rejected").alias("n_rejected_runs"),
            *(F.sum(name).alias(name) for name in seam_count_cols),
        )
    )
    messages = (
        MESSAGES_VIEW.records(message_rows, need=["doser", "logged_at"], keep=["type"])
        .groupBy(*DOSER_KEY, to_utc_date("logged_at").alias("log_date"))
        .agg(
            count_if(col("type") == FAULT).alias("n_faults"),
            count_if(col("type") == WARNING).alias("n_warnings"),
        )
    )
    changes = (
        CHANGES_VIEW.records(change_rows, need=["doser", "changed_at"])
        .groupBy(*DOSER_KEY, to_utc_date("changed_at").alias("log_date"))
        .agg(count("*").alias("n_changes"))
    )
    return (
        output.join(messages, join_keys, "full")
        .join(changes, join_keys, "full")
        .fillna(0)
    )


def daily_program_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of good runs for each doser, program and day."""
    return compute_program_yield(read_table(spark, data_dir, "seam_history"))


def material_use_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up actual versus target material usage by day, doser, line and plant."""
    return rollup_material_usage(read_table(spark, data_dir, "seam_history"))


def run_volume_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs whose seams do not sum to the program volume, suggesting lost seams or a leak."""
    return find_volume_mismatches(read_table(spark, data_dir, "seam_history"))


def reject_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of three or more consecutive rejected runs on a doser."""
    return find_reject_streaks(read_table(spark, data_dir, "seam_history"))


def production_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stops far longer than a doser's median cycle time and count the faults in each."""
    return find_long_stops(
        *read_tables(spark, data_dir, "seam_history", "malfunction_history")
    )


def doser_daily_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine output, rejects, messages and parameter changes into one row per doser and day."""
    table_names = ("seam_history", "malfunction_history", "config_history")
    return compute_daily_health(*read_tables(spark, data_dir, *table_names))
