"""Supervised models that are trained on data before a cutoff, saved, and applied from then on."""

from datetime import date

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    NaiveBayes,
    NaiveBayesModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    avg,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    get,
    lag,
    lit,
    signum,
    split,
    try_divide,
    unix_date,
    when,
)

from doselake.functions.cells import safe_ratio
from doselake.functions.times import to_utc_date
from doselake.learning.models import (
    SEED,
    fit_binary_classifier,
    load_model,
    save_model,
    with_score,
)
from doselake.learning.templates import mask_variables
from doselake.operators.records import (
    DOSER_KEY,
    FAULT,
    INFO,
    MESSAGES_VIEW,
    PRESSURE_FIELDS,
    SEAMS_VIEW,
    VOLUME_FIELDS,
    WARNING,
    get_fault_records,
)
from doselake.sources.tables import read_table, read_tables
from doselake.workspace import materialize, new_temp_path, materialize_as_parquet

# Number of quantile bins per margin for the tree's splits, fine enough to isolate rare rejects.
MARGIN_BINS = 1024

WEAR_LOOKBACK_DAYS = 14

MESSAGE_TYPES = (INFO, WARNING, FAULT)
TERM_BUCKETS = 2**14


def _build_margin_features() -> list[Column]:
    """Return a seam's relative deviations from its set volume and its pressure limits."""

    def relative_deviation(value_col: str, limit_col: str) -> Column:
        # The ratio is undefined for a limit of 0, so fall back to the sign of the value.
        return coalesce(safe_ratio(value_col, limit_col) - 1, signum(value_col))

    volume_deviation = relative_deviation("actual_volume", "set_volume")
    overshoot = relative_deviation("peak_pressure", "upper_limit")
    undershoot = -relative_deviation("lowest_pressure", "lower_limit")
    return [F.abs(volume_deviation), volume_deviation, overshoot, undershoot]


def build_seam_examples(seam_history_df: DataFrame) -> DataFrame:
    """Return seams that have all six readings, with ``rejected`` and their margins as ``inputs``."""
    output_cols = [*DOSER_KEY, "program", "seam", "run_time", "rejected"]
    seams_df = SEAMS_VIEW.records(
        seam_history_df,
        ["doser", "run_time", *VOLUME_FIELDS, *PRESSURE_FIELDS],
        keep=output_cols,
    )
    return seams_df.select(
        *output_cols,
        array(*_build_margin_features()).cast("array<double>").alias("inputs")
    )


def train_seam_classifier(examples_df: DataFrame) -> DecisionTreeClassificationModel:
    """Train a decision tree to predict the controllers' reject decision.

    The controllers apply thresholds, which a shallow tree can recover.
    """
    labelled_df = examples_df.dropna(subset=["rejected"]).withColumnRenamed(
        "rejected", "label"
    )
    weighted_df = labelled_df.groupBy("inputs", "label").agg(count("*").alias("weight"))
    tree = DecisionTreeClassifier(
        weightCol="weight", maxDepth=5, maxBins=MARGIN_BINS, seed=SEED
    )
    return fit_binary_classifier(tree, weighted_df, len(_build_margin_features()))


def _build_wear_features() -> list[Column]:
    """Return a doser's wear features as of the end of each day. No window includes later days."""
    doser_window = Window.partitionBy(*DOSER_KEY).orderBy(unix_date("log_date"))
    lookback_window = doser_window.rangeBetween(-WEAR_LOOKBACK_DAYS, 0)
    pressure = col("pressure")
    volume = col("volume")
    last_fault_date = F.max(when(col("n_faults") > 0, col("log_date"))).over(
        lookback_window
    )
    features = [
        pressure,
        pressure - F.min(pressure).over(lookback_window),
        pressure - lag(pressure).over(doser_window),
        volume - avg(volume).over(lookback_window),
        col("n_faults"),
        coalesce(datediff("log_date", last_fault_date), lit(WEAR_LOOKBACK_DAYS + 1)),
    ]
    return [coalesce(feature.cast("double"), lit(0.0)) for feature in features]


def build_doser_day_examples(
    seam_history_df: DataFrame, message_history_df: DataFrame
) -> DataFrame:
    """Return wear features (``inputs``) and ``fault_next_day`` per doser and day with seams."""
    doser_day_key = [*DOSER_KEY, "log_date"]

    def ratio_of_sums(value_col: str, target_col: str) -> Column:
        is_plausible = safe_ratio(value_col, target_col).between(0.5, 1.5)
        value_sum, target_sum = (
            F.sum(when(is_plausible, col(name))) for name in (value_col, target_col)
        )
        return try_divide(value_sum.cast("double"), target_sum.cast("double"))

    reading_cols = [*VOLUME_FIELDS, "upper_limit", "peak_pressure"]
    daily_ratios_df = (
        SEAMS_VIEW.records(
            seam_history_df,
            ["doser", "run_date"],
            keep=reading_cols,
            near=[*DOSER_KEY, "date_text"],
        )
        .groupBy(*DOSER_KEY, col("run_date").alias("log_date"))
        .agg(
            ratio_of_sums("peak_pressure", "upper_limit").alias("pressure"),
            ratio_of_sums("actual_volume", "set_volume").alias("volume"),
        )
    )
    daily_faults_df = (
        get_fault_records(message_history_df)
        .withColumn("ahead", explode(lit([0, 1])))
        .groupBy(
            *DOSER_KEY,
            date_sub(to_utc_date("logged_at"), col("ahead")).alias("log_date")
        )
        .agg(
            count_if(col("ahead") == 0).alias("n_faults"),
            bool_or(col("ahead") == 1).alias("fault_next_day"),
        )
    )
    doser_days_df = daily_ratios_df.join(daily_faults_df, doser_day_key, "left").fillna(
        {"fault_next_day": False}
    )
    return doser_days_df.select(
        *doser_day_key, "fault_next_day", array(*_build_wear_features()).alias("inputs")
    )


def train_fault_classifier(examples_df: DataFrame) -> RandomForestClassificationModel:
    """Train a random forest to predict a next-day fault from the wear features."""
    labelled_df = examples_df.withColumns(
        {"label": col("fault_next_day"), "weight": lit(1)}
    )
    forest = RandomForestClassifier(
        numTrees=30, maxDepth=5, minInstancesPerNode=5, seed=SEED
    )
    return fit_binary_classifier(forest, labelled_df, len(_build_wear_features()))


def build_message_examples(message_history_df: DataFrame) -> DataFrame:
    """Return messages that have a timestamp and text, with ``known_type`` if the type is valid."""
    messages_df = MESSAGES_VIEW.records(
        message_history_df, ["logged_at", "message"], ["message_number", "type"]
    )
    known_type = when(col("type").isin(*MESSAGE_TYPES), col("type")).alias("known_type")
    return messages_df.select(
        "line_number", "message_number", "logged_at", "message", known_type
    )


def _with_term_features(df: DataFrame) -> DataFrame:
    """Add ``features`` by hashing the distinct words of each ``pattern`` and the whole pattern."""
    terms = array_append(split("pattern", " "), concat(lit(" "), "pattern"))
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=TERM_BUCKETS
    )
    return hashing_tf.setBinary(True).transform(df.withColumn("terms", terms))


def train_type_classifier(examples_df: DataFrame) -> NaiveBayesModel:
    """Train a naive Bayes model to predict a message's type from its words.

    Numbers are masked and identical texts are aggregated into weighted examples first.
    """
    label = array_position(lit(list(MESSAGE_TYPES)), col("known_type")) - 1
    weighted_df = (
        examples_df.dropna(subset=["known_type"])
        .groupBy(label.alias("label"), mask_variables("message").alias("pattern"))
        .agg(count("*").alias("weight"))
    )
    # Add one blank example per type to keep the label indices stable even if a type never occurs.
    placeholders_df = examples_df.sparkSession.range(0, len(MESSAGE_TYPES), 1, 1)
    training_df = weighted_df.union(placeholders_df.select("id", lit(""), lit(1)))
    return NaiveBayes(weightCol="weight", smoothing=0.01).fit(
        _with_term_features(training_df)
    )


def with_predicted_type(model: NaiveBayesModel, messages_df: DataFrame) -> DataFrame:
    """Add the ``predicted_type`` of each ``message``."""
    predictions_df = model.transform(
        _with_term_features(
            messages_df.withColumn("pattern", mask_variables("message"))
        )
    )
    type_name = get(lit(list(MESSAGE_TYPES)), col("prediction").cast("int"))
    return predictions_df.select(
        *messages_df.columns, type_name.alias("predicted_type")
    )


def predict_seam_reject(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = date(2024, 3, 30),
) -> DataFrame:
    """Score the seams from ``cutoff`` on, to impute missing statuses and cross-check the rest."""
    out_dir = out_dir or new_temp_path(spark, "seam-judge")
    examples_df = materialize_as_parquet(
        build_seam_examples(read_table(spark, data_dir, "seam_history"))
    )
    is_before_cutoff = to_utc_date("run_time") < cutoff
    save_model(
        spark, train_seam_classifier(examples_df.where(is_before_cutoff)), out_dir
    )
    model = load_model(spark, DecisionTreeClassificationModel, out_dir)
    return with_score(model, examples_df.where(~is_before_cutoff)).drop("inputs")


def predict_next_day_fault(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = date(2024, 3, 28),
    days: int = 3,
) -> DataFrame:
    """Predict each doser's next-day fault probability for ``days`` days starting at ``cutoff``."""
    out_dir = out_dir or new_temp_path(spark, "fault-warning")
    tables = read_tables(spark, data_dir, "seam_history", "malfunction_history")
    examples_df = materialize(build_doser_day_examples(*tables))
    days_since_cutoff = datediff("log_date", lit(cutoff))
    save_model(
        spark, train_fault_classifier(examples_df.where(days_since_cutoff < 0)), out_dir
    )
    model = load_model(spark, RandomForestClassificationModel, out_dir)
    return with_score(
        model, examples_df.where(days_since_cutoff.between(0, days - 1))
    ).drop("inputs")


def classify_message_type(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = date(2024, 3, 30),
) -> DataFrame:
    """Predict the severity of messages from ``cutoff`` on by their text, to impute blank types."""
    out_dir = out_dir or new_temp_path(spark, "type-classifier")
    examples_df = materialize(
        build_message_examples(read_table(spark, data_dir, "malfunction_history"))
    )
    is_before_cutoff = to_utc_date("logged_at") < cutoff
    save_model(
        spark, train_type_classifier(examples_df.where(is_before_cutoff)), out_dir
    )
    model = load_model(spark, NaiveBayesModel, out_dir)
    return with_predicted_type(model, examples_df.where(~is_before_cutoff))
