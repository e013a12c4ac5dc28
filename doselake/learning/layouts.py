"""Infer the layout of a log from its content when the header does not define it.

A model of the cell values in each table column is trained on valid logs. For a log with an unknown
layout, the model's scores are averaged per position over all lines. The most likely sequence of
columns is then decoded with the Viterbi algorithm: columns appear in their usual order, but one may
be missing or an extra cell may appear between two. The log kind is also inferred from the content.
"""

import math
import sys
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    flatten,
    get,
    isnull,
    lit,
    log,
    lower,
    map_from_entries,
    pmod,
    posexplode,
    regexp_replace,
    size,
    struct,
    transform,
    translate,
    trim,
    when,
    xxhash64,
    zeroifnull,
)

from doselake.formats import (
    FLAT_KINDS,
    KINDS,
    PRODUCTION,
    PROGRAM_CELLS,
    SEAM_CELLS,
    LogKind,
)
from doselake.operators import blocks
from doselake.operators.logs import LogSet
from doselake.sources.tables import read_landing_lines

# Serialize this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Features are hashed into this many buckets, which limits the model to a few megabytes.
FEATURE_BUCKETS = 2**15

# Weight of the average column in each column's model, so one outlier cell cannot rule out a column.
SMOOTHING = 0.05

# Penalty for a missing column or an extra cell, and the spacer score of an always-blank position.
IRREGULARITY_LOG_WEIGHT = math.log(0.1)
BLANK_SPACER_WEIGHT = 1.0

MAPPING_SCHEMA = (
    "file_path string, position int, kind string, column_name string, n_filled bigint, "
    "evidence double"
)


def get_logged_columns(kind: LogKind) -> tuple[str, ...]:
    """Return the columns read from the cells of a line. In a flat log, the first is the spacer."""
    return (
        kind.columns
        if kind in FLAT_KINDS
        else kind.columns[-(PROGRAM_CELLS + SEAM_CELLS) :]
    )


FIELDS = [(kind.name, column) for kind in KINDS for column in get_logged_columns(kind)]
SPACER_FIELDS = [(kind.name, kind.columns[0]) for kind in FLAT_KINDS]


def _hash_cell_features(cell_col: str) -> Column:
    """Hash a cell's value and its shape, such as ``99.9`` or ``a a``, into feature buckets."""
    value = translate(lower(trim(cell_col)), ",", ".")
    shape = regexp_replace(regexp_replace(value, "[0-9]", "9"), r"\p{L}+", "a")
    hashes = (
        xxhash64(lit(index), feature) for index, feature in enumerate((value, shape))
    )
    return array(*(pmod(hashed, FEATURE_BUCKETS) for hashed in hashes))


def train_field_model(valid_logs: LogSet) -> DataFrame:
    """Compute each hashed feature's log-likelihood ratio in each of ``FIELDS`` versus the average.

    Returns one row per feature bucket (``trait``), with the ratios in ``weights``.
    """

    def explode_cells(kind: LogKind) -> DataFrame:
        columns = get_logged_columns(kind)
        logged_cells = F.slice("record", -len(columns), len(columns))
        cells_df = valid_logs.records(kind).select(
            posexplode(logged_cells).alias("field", "cell")
        )
        return cells_df.withColumn(
            "field", col("field") + FIELDS.index((kind.name, columns[0]))
        )

    non_empty_df = reduce(DataFrame.union, map(explode_cells, KINDS)).where(
        col("cell") != ""
    )
    counts_df = (
        non_empty_df.groupBy("field", "cell")
        .count()
        .withColumn("trait", explode(_hash_cell_features("cell")))
        .groupBy("field", "trait")
        .agg(F.sum("count").alias("count"))
    )
    share = col("count") / F.sum("count").over(Window.partitionBy("field"))

    def compute_log_weight(field: Column) -> Column:
        lift = coalesce(col("shares")[field], lit(0.0)) / col("average")
        return log((1 - SMOOTHING) * lift + SMOOTHING)

    return (
        counts_df.withColumn("share", share)
        .groupBy("trait")
        .agg(
            map_from_entries(collect_list(struct("field", "share"))).alias("shares"),
            (F.sum("share") / len(FIELDS)).alias("average"),
        )
        .select(
            "trait",
            transform(lit(list(range(len(FIELDS)))), compute_log_weight).alias(
                "weights"
            ),
        )
    )


def _build_transition_model() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, transition and end log weights of the states.

    State ``i`` is the field ``i``. State ``len(FIELDS) + i`` is an extra cell after that field.
    """
    n_fields = len(FIELDS)
    adjacency = np.zeros((n_fields, n_fields), dtype=bool)
    is_start = np.zeros(n_fields, dtype=bool)
    for kind in KINDS:
        field_indices = [
            index for index, (name, _) in enumerate(FIELDS) if name == kind.name
        ]
        adjacency[field_indices, np.roll(field_indices, -1)] = True
        if kind == PRODUCTION:
            adjacency[field_indices[-1], field_indices[PROGRAM_CELLS]] = True
        is_start[field_indices[0]] = True
    to_field = np.where(
        adjacency,
        0.0,
        np.where(adjacency @ adjacency, IRREGULARITY_LOG_WEIGHT, -np.inf),
    )
    to_extra = np.where(np.eye(n_fields, dtype=bool), IRREGULARITY_LOG_WEIGHT, -np.inf)
    start = np.concatenate(
        [
            np.where(is_start, 0.0, IRREGULARITY_LOG_WEIGHT),
            np.full(n_fields, IRREGULARITY_LOG_WEIGHT),
        ]
    )
    # A line should end at a record boundary.
    end = np.maximum(to_field[:, is_start].max(axis=1), 2 * IRREGULARITY_LOG_WEIGHT)
    return (
        start,
        np.block([[to_field, to_extra], [to_field, to_extra]]),
        np.tile(end, 2),
    )


def viterbi_decode(
    evidence: np.ndarray, start: np.ndarray, transitions: np.ndarray, end: np.ndarray
) -> list[int]:
    """Return the state sequence, one per row of ``evidence``, with the highest total log weight."""
    best_scores = start + evidence[0]
    backpointers = []
    for emission_scores in evidence[1:]:
        candidate_scores = best_scores[:, None] + transitions
        backpointers.append(candidate_scores.argmax(axis=0))
        best_scores = candidate_scores.max(axis=0) + emission_scores
    path = [int((best_scores + end).argmax())]
    for previous_states in reversed(backpointers):
        path.append(int(previous_states[path[-1]]))
    return path[::-1]


def map_cells_to_columns(logs: LogSet, model_df: DataFrame) -> DataFrame:
    """Map each cell position of every non-empty log to a ``kind`` and ``column_name``.

    The column is null for an extra cell. ``n_filled`` counts the non-empty cells at the position;
    ``evidence`` is positive if they match that column better than an average column.
    """
    cells_df = logs.data_lines().select(
        "file_path", posexplode("cells").alias("position", "cell")
    )
    is_non_empty = col("cell") != ""
    weights = (zeroifnull(get("weights", field)) for field in range(len(FIELDS)))
    mean_weights = (avg(when(is_non_empty, weight)) for weight in weights)
    blank_weights = (
        lit(BLANK_SPACER_WEIGHT * (field in SPACER_FIELDS)) for field in FIELDS
    )
    positions_df = (
        cells_df.select(
            "*", posexplode(_hash_cell_features("cell")).alias("trait_no", "trait")
        )
        .join(broadcast(model_df), "trait", "left")
        .groupBy("file_path", "position")
        .agg(
            count_if(is_non_empty & (col("trait_no") == 0)).alias("n_filled"),
            array(*map(coalesce, mean_weights, blank_weights)).alias("evidence"),
        )
    )
    transition_model = _build_transition_model()
    state_kinds = np.array([kind for kind, _ in FIELDS] * 2)
    state_columns = np.array([column for _, column in FIELDS] + [None] * len(FIELDS))

    def decode_layout(log_pdf: pd.DataFrame) -> pd.DataFrame:
        log_pdf = log_pdf.sort_values("position")
        field_evidence = np.stack(log_pdf["evidence"].to_numpy())
        evidence = np.hstack([field_evidence, np.zeros_like(field_evidence)])
        states = viterbi_decode(evidence, *transition_model)
        path_evidence = evidence[np.arange(len(states)), states]
        mapped_pdf = log_pdf.assign(
            kind=state_kinds[states],
            column_name=state_columns[states],
            evidence=path_evidence,
        )
        return mapped_pdf if log_pdf["n_filled"].any() else mapped_pdf.head(0)

    # Each group has one row per position, regardless of how many lines the log has.
    return positions_df.groupBy("file_path").applyInPandas(
        decode_layout, MAPPING_SCHEMA
    )


def has_unknown_layout() -> Column:
    """Check whether a header has no valid width, no seams, or labels that belong to no block."""
    has_invalid_labels = (size(flatten("programs.seams")) == 0) | (
        col("n_stray_labels") > 0
    )
    has_invalid_width = isnull("width") | blocks.has_wrong_width()
    return when(col("kind") == PRODUCTION.name, has_invalid_labels).otherwise(
        has_invalid_width
    )


def infer_unknown_layouts(logs: LogSet) -> DataFrame:
    """Map the cells of logs with an unknown layout, using a model trained on the other valid logs."""
    training_logs = logs.where(~has_unknown_layout()).sound()
    return map_cells_to_columns(
        logs.where(has_unknown_layout()), train_field_model(training_logs)
    )


def recover_unknown_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a table column for each position of the logs with unknown widths or labels."""
    return infer_unknown_layouts(LogSet.read(read_landing_lines(spark, data_dir)))
