"""Test the skew-safe operators against naive Python reference implementations."""

import itertools
import random
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, spark_partition_id, when

from doselake import session
from doselake.operators import ordered, overlaps
from doselake.operators.fingerprints import compute_fingerprints
from doselake.operators.graphs import connected_components, page_rank
from doselake.operators.joins import BROADCAST_LIMIT_CONF, Lookup
from doselake.operators.medians import exact_median
from doselake.operators.ordered import (
    BUCKET_LIMIT_CONF,
    RunningAggregate,
    with_running_aggregates,
)
from doselake.operators.overlaps import find_overlap_groups
from doselake.operators.timelines import (
    sessionize,
    with_last_event,
    with_next_event,
    with_trailing_aggregates,
)
from tests.building import make_timestamp, make_df
from tests.comparing import assert_rows_equal, collect_sorted_rows

KEYS = ["hot"] * 4 + ["a", "b"]
TIMESTAMPED_SCHEMA = "key string, second bigint, time timestamp, value bigint"


def make_timestamped_rows(seed: int, count: int) -> list[tuple]:
    """Generate rows on a ten-minute grid over two days, so that timestamp ties are common."""
    rng = random.Random(seed)
    seconds = (
        rng.randrange(288) * 600 + rng.choice([0, 0, 0, 1]) for _ in range(count)
    )
    return [
        (rng.choice(KEYS), s, make_timestamp(s), rng.choice([None, -2, 1, 5, 9]))
        for s in seconds
    ]


@pytest.mark.parametrize("limit", [3, 1000])
def test_running_aggregates_span_buckets_in_both_directions(spark, monkeypatch, limit):
    monkeypatch.setattr(ordered, "DEFAULT_BUCKET_LIMIT", limit)
    rng = random.Random(1)
    rows = [
        (rng.choice([*KEYS, None]), n, rng.choice([None, 1, 7])) for n in range(300)
    ]
    result_df = with_running_aggregates(
        make_df(spark, rows, "key string, n bigint, value bigint"),
        ["key"],
        ["n"],
        floor(col("n") / 7),
        total=RunningAggregate(F.sum, col("value")),
        following=RunningAggregate(F.min, col("n"), backward=True, inclusive=False),
    )

    def expected_row(key, n, value):
        total = sum(v or 0 for k, m, v in rows if k == key and m <= n) or None
        following = min((m for k, m, _ in rows if k == key and m > n), default=None)
        return key, n, value, total, following

    assert_rows_equal(result_df, itertools.starmap(expected_row, rows))


def test_oversized_bucket_of_identical_rows_is_split_across_partitions(spark):
    identical_df = spark.range(0, 3000, 1, 3).selectExpr("'hot' AS key", "0 AS time")
    small_bucket_conf = {
        BUCKET_LIMIT_CONF: "100",
        "spark.sql.adaptive.enabled": "false",
    }
    with session.defaults(spark, small_bucket_conf):
        running_count = RunningAggregate(F.sum, lit(1))
        numbered_df = with_running_aggregates(
            identical_df, ["key"], ["time"], col("time"), number=running_count
        )
        actual = collect_sorted_rows(numbered_df.select("number", spark_partition_id()))
    assert [number for number, _ in actual] == list(range(1, 3001))
    assert max(Counter(partition_id for _, partition_id in actual).values()) < 1500


@pytest.fixture
def split_sizes(monkeypatch) -> list[int]:
    """Set the bucket limit to 10 and record the row count of each bucket that gets split."""
    original_split, sizes = ordered._split, []

    def split_spy(df, oversized_df, *args):
        sizes.extend(size for (size,) in oversized_df.select("_n_rows").collect())
        return original_split(df, oversized_df, *args)

    monkeypatch.setattr(ordered, "_split", split_spy)
    monkeypatch.setattr(ordered, "DEFAULT_BUCKET_LIMIT", 10)
    return sizes


def test_splits_only_oversized_bucket_even_if_small_fraction_of_rows(
    spark, split_sizes
):
    df = spark.range(200_000).selectExpr("if(id < 200, 0, id div 5) AS key", "id")
    numbered_df = with_running_aggregates(
        df, ["key"], ["id"], lit(0), number=RunningAggregate(F.sum, lit(1))
    )
    assert numbered_df.where("number = if(key = 0, id, id % 5) + 1").count() == 200_000
    # The partial aggregates of the bucket's 32 ranges also exceed this small limit.
    assert split_sizes == [200, 32]


def test_splits_partial_aggregates_when_key_has_many_buckets(spark, split_sizes):
    df = spark.range(3000).selectExpr("'sparse' AS key", "id")
    numbered_df = with_running_aggregates(
        df, ["key"], ["id"], col("id"), number=RunningAggregate(F.sum, lit(1))
    )
    assert numbered_df.where("number = id + 1").count() == 3000
    assert split_sizes == [3000]


@pytest.mark.parametrize("forward", [False, True])
def test_asof_join_matches_equal_timestamps_only_when_backward(spark, forward):
    rows = make_timestamped_rows(2, 200)
    events = make_timestamped_rows(3, 90)
    asof_join = with_next_event if forward else with_last_event
    input_dfs = make_df(spark, rows, TIMESTAMPED_SCHEMA), make_df(
        spark, events, TIMESTAMPED_SCHEMA
    )
    result_df = asof_join(*input_dfs, ["key"], "time", ["time"])

    def expected_row(key, second, *_):
        candidates = [s for k, s, *_ in events if k == key and (s > second) == forward]
        return key, second, (min if forward else max)(candidates, default=None)

    assert_rows_equal(
        result_df.select("key", "second", "event.second"),
        itertools.starmap(expected_row, rows),
    )


@pytest.mark.parametrize("seconds", [600, 7201])
def test_trailing_window_includes_start_and_excludes_end(spark, seconds):
    rows = make_timestamped_rows(4, 200)
    events = make_timestamped_rows(5, 600)
    result_df = with_trailing_aggregates(
        make_df(spark, rows, TIMESTAMPED_SCHEMA),
        make_df(spark, events, TIMESTAMPED_SCHEMA),
        ["key"],
        end="time",
        event_time="time",
        seconds=seconds,
        total=(F.sum, col("value")),
        lowest=(F.min, col("value")),
    )

    def expected_row(key, end, *_):
        values = [
            v for k, s, _, v in events if k == key and end - seconds <= s < end and v
        ]
        return key, end, sum(values) if values else None, min(values, default=None)

    assert_rows_equal(
        result_df.drop("time", "value"), itertools.starmap(expected_row, rows)
    )


def test_gap_equal_to_timeout_continues_session(spark):
    rows, expected = make_timestamped_rows(6, 400), []
    for key, second in sorted(row[:2] for row in rows):
        if not expected or expected[-1][0] != key or second - expected[-1][2] > 600:
            expected.append([key, second, second, 0])
        expected[-1][2:] = second, expected[-1][3] + 1
    aggs = {"first": (F.min, col("second")), "last": (F.max, col("second"))}
    sessions_df = sessionize(
        make_df(spark, rows, TIMESTAMPED_SCHEMA),
        ["key"],
        "time",
        600,
        **aggs,
        n=(F.sum, lit(1)),
    )
    assert_rows_equal(sessions_df.drop("started_at", "ended_at"), map(tuple, expected))


def test_median_is_exact_across_distributions(spark):
    rng = random.Random(7)
    groups = {
        "single": [3.0],
        "far apart": [-1e12, 1e12 + 2],
        "constant": [2.5] * 50,
        "one band": [1 + rng.random() * 1e-7 for _ in range(100)],
        "around zero": [-0.001, -0.0, 0.0, 0.001, 5.0, 6.0],
        **{
            f"mixed {n}": [float(rng.randint(-3, 3)) for _ in range(n)]
            for n in range(2, 30)
        },
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    medians_df = exact_median(
        make_df(spark, rows, "key string, x double"), ["key"], "x"
    )
    assert collect_sorted_rows(medians_df) == sorted(
        (k, len(v), statistics.median(v)) for k, v in groups.items()
    )


def test_fingerprints_ignore_order_but_not_duplicates(spark):
    groups = {"a": "xyy", "b": "yxy", "c": "xxy", "d": "xzz"}
    df = make_df(
        spark, [(k, c) for k in groups for c in groups[k]], "key string, c string"
    )
    actual = {
        row.key: row.fingerprint
        for row in compute_fingerprints(df, ["key"], col("c")).collect()
    }
    assert actual["a"] == actual["b"] and len(set(actual.values())) == 3


def test_large_lookup_join_splits_hot_key_of_identical_rows(spark):
    df = spark.range(0, 4000, 1, 8).select(
        when(col("id") % 4 > 0, 0).otherwise(col("id"))
    )
    df = df.toDF("key")
    no_broadcast_conf = {
        BROADCAST_LIMIT_CONF: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session.defaults(spark, no_broadcast_conf):
        lookup = Lookup.of(
            df.where("key < 2000").groupBy("key").count(), ["key"], "count"
        )
        joined_df = lookup.attach(df, "left")
        partition_counts = (
            joined_df.where("key = 0").groupBy(spark_partition_id()).count().collect()
        )
        assert max(count for _, count in partition_counts) < 1600
        assert joined_df.agg(F.count("*"), F.count("count")).first() == (4000, 3500)
        assert lookup.attach(df, "left_anti").count() == 500


def test_connected_components_of_long_chain_star_and_pair(spark):
    components = [range(300), range(1000, 1200), range(2000, 2002)]
    edges = [
        *itertools.pairwise(components[0]),
        *((1100, n) for n in components[1]),
        (2001, 2000),
    ]
    nodes_by_label = defaultdict(list)
    labels_df = connected_components(make_df(spark, edges, "node bigint, other bigint"))
    for node, label in collect_sorted_rows(labels_df):
        nodes_by_label[label].append(node)
    assert sorted(nodes_by_label.values()) == list(map(list, components))


def test_page_rank_matches_power_iteration(spark):
    edges = [(0, 1, 3), (0, 2, 1), (1, 2, 1), (2, 0, 2), (2, 3, 5), (4, 3, 1)]
    weights = np.zeros((5, 5))
    for node, target, weight in edges:
        weights[node, target] = weight
    transitions = np.where(weights.any(axis=1, keepdims=True), weights, 1)
    scores = np.full(5, 0.2)
    for _ in range(7):
        scores = 0.15 / 5 + 0.85 * scores @ (
            transitions / transitions.sum(axis=1, keepdims=True)
        )
    ranks_df = page_rank(
        make_df(spark, edges, "node bigint, target bigint, weight bigint"), 7, 0.85
    )
    assert_rows_equal(ranks_df, zip(range(5), scores, map(int, weights.sum(axis=0))))


def test_overlap_counting_scales_linearly_for_rolling_dumps(spark, monkeypatch):
    original_run_ends = overlaps.run_ends
    row_counts = []

    def run_ends_spy(shared_df):
        row_counts.append(original_run_ends(shared_df).count())
        return original_run_ends(shared_df)

    monkeypatch.setattr(overlaps, "run_ends", run_ends_spy)
    # Randomize the names so that they do not reveal the order of the dumps.
    names = [f"dump{number}" for number in random.Random(0).sample(range(600), 600)]
    for window in (100, 200):
        rows = [
            (name, str(n + line))
            for n, name in enumerate(names)
            for line in range(window)
        ]
        groups_df = find_overlap_groups(
            make_df(spark, rows, "member string, item string")
        )
        expected_counts = [
            min(n, window - 1) + min(599 - n, window - 1) for n in range(600)
        ]
        assert_rows_equal(
            groups_df.select("member", "n_partners"), zip(names, expected_counts)
        )
    assert row_counts[1] < 2.5 * row_counts[0] < 2.5 * 20 * 600 * 100


@pytest.mark.parametrize("n_ordering", [1, 1000])
def test_overlap_groups_are_exact_with_hot_nested_and_rare_items(
    spark, monkeypatch, n_ordering
):
    monkeypatch.setattr(overlaps, "SIGNATURE_ITEMS", n_ordering)
    rng = random.Random(8)
    item_sets = {f"m{n:02}": {f"rare{rng.randrange(70)}", f"own{n}"} for n in range(60)}
    for n, items in enumerate(item_sets.values()):
        items |= {f"hot{k}" for k in range(3) if n < 40 and rng.random() < 0.5}
        items |= {f"nested{k}" for k in range(48, n)} | {
            f"twin{k}" for k in range(52, n)
        }
    neighbors = {
        m: {o for o in item_sets if o != m and item_sets[m] & item_sets[o]}
        for m in item_sets
    }

    def find_component(members: set) -> set:
        expanded = members.union(*(neighbors[member] for member in members))
        return members if expanded == members else find_component(expanded)

    df = make_df(
        spark,
        [(m, i) for m in item_sets for i in item_sets[m]] * 2,
        "member string, item string",
    )
    expected = [
        (m, min(g := find_component({m})), len(g), len(p))
        for m, p in neighbors.items()
        if p
    ]
    assert_rows_equal(find_overlap_groups(df), expected)
