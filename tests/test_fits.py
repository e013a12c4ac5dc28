"""Compare the distributed model fits with NumPy reference implementations on synthetic readings."""

import itertools

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from doselake.analytics.quality import find_out_of_control_seams
from doselake.learning import change_points, fits, states
from tests.building import make_timestamp, make_cell_timestamp, make_df, message, seam
from tests.comparing import assert_rows_equal


def test_huber_gain_matches_iteratively_reweighted_mean(spark):
    noisy_volumes = np.random.default_rng(1).normal(10.3, 0.2, 100).round(2)
    volumes = {"1": [*noisy_volumes, 0, -1, 9999.9], "2": [9, 11], "3": [10.5]}
    rows = [
        seam(doser=d, seam=n, actual=v)
        for d in volumes
        for n, v in enumerate(volumes[d])
    ]
    invalid_rows = [seam(set="0"), seam(actual="n/a"), seam(doser=None)]

    def compute_expected_row(doser):
        ratios = np.array(volumes[doser]) / 10
        gain = np.median(ratios)
        for _ in range(10):
            gain = np.average(
                ratios, weights=0.02 / np.maximum(abs(ratios - gain), 0.02)
            )
        return "0001", doser, len(ratios), gain, ratios.mean()

    result_df = fits.estimate_huber_gains(
        make_df(spark, rows + rows[:9] + invalid_rows, "seam_history")
    )
    assert_rows_equal(result_df, map(compute_expected_row, volumes))


def fit_weibull_by_bisection(values) -> tuple[float, float]:
    log_ratios = np.log(values) - np.log(max(values))
    low, high = 1e-3, 1e12
    for _ in range(200):
        shape = (low * high) ** 0.5
        too_high = (
            np.average(log_ratios, weights=np.exp(shape * log_ratios))
            - log_ratios.mean()
            > 1 / shape
        )
        low, high = (low, shape) if too_high else (shape, high)
    return shape, max(values) * np.exp(shape * log_ratios).mean() ** (1 / shape)


def test_weibull_converges_on_typical_and_degenerate_samples(spark):
    rng = np.random.default_rng(2)
    samples = {
        "wear": 40 * rng.weibull(2.5, 200),
        "early": 5 * rng.weibull(0.4, 50),
        "reset clock": [1.0] * 400 + [2e5],
        "one short": [24.0] * 400 + [0.2],
        "nearly equal": [24.0] * 4 + [24.001],
    }
    excluded_samples = {"few": [1.0, 2.0, 3.0, 4.0], "equal": [2.0] * 9}
    rows = [
        (key, float(x))
        for key, values in (samples | excluded_samples).items()
        for x in values
    ]
    result_df = fits.fit_weibull(
        make_df(spark, rows, "key string, x double"), "key", "x"
    )
    assert_rows_equal(
        result_df,
        ((k, len(v), *fit_weibull_by_bisection(v)) for k, v in samples.items()),
    )


def test_breakdown_fit_pools_intervals_computed_per_doser(spark):
    hours = {"1": [0, 0.125, 0.25, 5, 12, 12], "2": [1, 3, 30, 31.5]}
    rows = [
        message(doser=d, time=make_cell_timestamp(h * 3600))
        for d in hours
        for h in hours[d]
    ]
    result_df = fits.fit_breakdown_intervals(
        make_df(spark, rows, "malfunction_history")
    )
    assert_rows_equal(
        result_df, [("0001", 5, *fit_weibull_by_bisection([5, 7, 2, 27, 1.5]))]
    )


def test_anomaly_scores_match_squared_mahalanobis_distances(spark):
    rng = np.random.default_rng(3)
    mixing_matrix = np.array([[0.2, 2.0, 0.1], [0.0, 3.0, 0.5], [0.0, 0.0, 0.7]])
    normal_readings = (rng.normal(size=(300, 3)) @ mixing_matrix + [10, 170, 28]).round(
        3
    )
    readings = np.vstack(
        [normal_readings, [10.6, 160, 28], [0, 170, 28], [10, 9999.9, 28]]
    )

    def make_rows(doser, values):
        return [
            seam(doser=doser, seam=n, actual=actual, peak=peak, lowest=lowest)
            for n, (actual, peak, lowest) in enumerate(values)
        ]

    constant = np.column_stack([readings[:, :2], np.full(len(readings), 28.1)])
    collinear = np.column_stack([readings[:, :2], readings[:, 0] * 2])
    rows = (
        make_rows(1, readings)
        + make_rows(2, readings[-20:])
        + make_rows(3, constant)
        + make_rows(4, collinear)
    )
    inliers = readings[:-2]
    centred = readings - inliers.mean(axis=0)
    scores = np.einsum(
        "ij,jk,ik->i", centred, np.linalg.inv(np.cov(inliers.T)), centred
    )
    result_df = fits.find_anomalous_seams(make_df(spark, rows * 2, "seam_history"))
    expected = [("1", str(n), score) for n, score in enumerate(scores) if score > 16.27]
    assert len(expected) >= 3
    assert_rows_equal(result_df.select("doser", "seam", "score"), expected)


def test_volume_exactly_on_a_control_limit_is_not_flagged(spark):
    baseline = [9.9, 10.1] * 10 + [10.0]
    rows = [
        seam(time=make_cell_timestamp(n), actual=volume)
        for n, volume in enumerate(baseline)
    ]
    rows += [
        seam(time=make_cell_timestamp(days=7), actual=v)
        for v in (9.699, 9.7, 10.3, 10.301)
    ]
    result_df = find_out_of_control_seams(make_df(spark, rows, "seam_history"))
    flagged_df = result_df.selectExpr("double(actual_volume)", *result_df.columns[-3:])
    assert_rows_equal(flagged_df, [(9.699, 21, 10.0, 0.1), (10.301, 21, 10.0, 0.1)])


@given(st.lists(st.fractions(0, 1, max_denominator=4), min_size=1, max_size=16))
def test_segmentation_matches_exact_brute_force_search(values):
    def compute_sse(segment):
        return sum((value - sum(segment) / len(segment)) ** 2 for value in segment)

    def find_segment_lengths(segment):
        splits = range(2, len(segment) - 1)
        best_sse, best_split = min(
            ((compute_sse(segment[:i]) + compute_sse(segment[i:]), i) for i in splits),
            default=(99, 0),
        )
        if compute_sse(segment) - best_sse > 0.0107:
            return find_segment_lengths(segment[:best_split]) + find_segment_lengths(
                segment[best_split:]
            )
        return [len(segment)]

    bounds = change_points.find_segment_bounds(np.array(values, dtype=float), 0.0107)
    assert bounds == [0, *itertools.accumulate(find_segment_lengths(values))]


def test_steady_periods_are_based_on_daily_medians(spark):
    daily_medians = {0: 10.0, 1: 10.0, 3: 10.0, 4: 10.5, 8: 10.5}
    rows = [
        seam(time=make_cell_timestamp(days=d), actual=v)
        for d in daily_medians
        for v in (0, daily_medians[d], 9999)
    ]
    result_df = change_points.find_steady_periods(
        make_df(spark, [*rows, seam(doser=2)], "seam_history")
    )
    periods = [("1", 0, 3, 3, 1.0), ("1", 4, 8, 2, 1.05), ("2", 0, 0, 1, 1.0)]
    expected = [
        (
            "0001",
            doser,
            make_timestamp(days=first_day).date(),
            make_timestamp(days=last_day).date(),
            *metrics,
        )
        for doser, first_day, last_day, *metrics in periods
    ]
    assert_rows_equal(result_df, expected)


def test_clustering_daily_profiles_recovers_ground_truth_states(spark):
    true_states = [
        (10.0, 170.0, 0),
        (11.0, 170.0, 0),
        (10.0, 195.0, 0),
        (10.0, 170.0, 5),
    ]
    rows = [seam(doser=2, seam=n) for n in range(9)]
    expected = []
    for day in range(24):
        volume, peak, n_rejected = true_states[day % 4]
        for n in range(10):
            readings = {"actual": volume + (day + n) / 100, "peak": peak + n}
            status = "NOK" if n < n_rejected else None
            rows.append(
                seam(time=make_cell_timestamp(n, day), status=status, **readings)
            )
        median_ratios = (volume + (day + 4.5) / 100) / 10, (peak + 4.5) / 200
        expected.append(
            (
                "0001",
                "1",
                make_timestamp(days=day).date(),
                *median_ratios,
                n_rejected / 10,
            )
        )
    result_df = states.with_cluster(
        states.build_daily_profiles(make_df(spark, rows, "seam_history"))
    )
    assert_rows_equal(result_df.drop("cluster"), expected)
    clusters = [row.cluster for row in result_df.orderBy("run_date").collect()]
    assert sorted(clusters[:4]) == [0, 1, 2, 3] and clusters == clusters[:4] * 6
