"""Change point detection by binary segmentation of each doser's daily median volume ratio."""

import itertools
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from doselake.operators.medians import exact_median
from doselake.operators.records import DOSER_KEY, compute_volume_ratios
from doselake.sources.tables import read_table
from doselake.workspace import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_DAYS = 2
MIN_GAIN = 0.0005

# Gains within this relative tolerance are tied, as they differ only by floating-point error.
TIE_TOLERANCE = 1e-11

SEGMENT_SCHEMA = (
    "line_number string, doser string, first_date date, last_date date, n_days bigint, "
    "mean_ratio double"
)


def find_segment_bounds(values: np.ndarray, min_gain: float) -> list[int]:
    """Return the sorted segment boundary indexes, from 0 to ``len(values)``.

    Each segment is split at the point that most reduces the sum of squared deviations, with ties
    going to the earliest point. Splitting continues while the gain exceeds ``min_gain``.
    """
    bounds = [0, len(values)]
    stack = [(0, len(values))]
    while stack:
        start, end = stack.pop()
        length = end - start
        left_sizes = np.arange(MIN_DAYS, length - MIN_DAYS + 1)
        cusum = np.cumsum(values[start:end] - values[start:end].mean())[left_sizes - 1]
        gains = cusum**2 * length / (left_sizes * (length - left_sizes))
        if gains.max(initial=0) > min_gain:
            split = start + int(
                left_sizes[np.argmax(gains >= gains.max() * (1 - TIE_TOLERANCE))]
            )
            bounds.append(split)
            stack += [(start, split), (split, end)]
    return sorted(bounds)


def find_steady_periods(seam_rows: DataFrame, min_gain: float = MIN_GAIN) -> DataFrame:
    """Return each doser's periods of steady dosing, with the mean of their daily median ratios.

    Seams are aggregated to one value per day first, so each pandas group is bounded by the number
    of days.
    """
    daily_key = [*DOSER_KEY, "run_date"]
    ratios = materialize(
        compute_volume_ratios(seam_rows, need=daily_key).select(*daily_key, "ratio")
    )
    daily_medians = exact_median(ratios, daily_key, "ratio")

    def segment_series(doser_key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("run_date")
        dates = pdf["run_date"].to_numpy()
        values = pdf["median"].to_numpy()
        return pd.DataFrame(
            (
                *doser_key,
                dates[start],
                dates[end - 1],
                end - start,
                values[start:end].mean(),
            )
            for start, end in itertools.pairwise(find_segment_bounds(values, min_gain))
        )

    return daily_medians.groupBy(*DOSER_KEY).applyInPandas(
        segment_series, SEGMENT_SCHEMA
    )


def volume_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each doser's history into periods of steady dosing, to show when its volume shifted."""
    return find_steady_periods(read_table(spark, data_dir, "seam_history"))
