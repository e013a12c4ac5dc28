"""Test that partition sizes stay bounded as data grows and that key skew does not change results."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from doselake.analytics.quality import (
    find_out_of_control_seams,
    count_volume_ratios,
    compute_volume_ratio_stats,
)
from doselake.learning.predictions import build_doser_day_examples
from doselake.learning.states import build_daily_profiles
from doselake.operators import parts
from doselake.operators.merges import upsert
from doselake.operators.records import DOSER_KEY, SEAMS_VIEW
from doselake.plans.maintenance import typed_seam_table, parse_seam_records
from doselake.sinks.versioned import get_latest_version_path
from tests.building import make_cell_timestamp, make_df, seam, write_tables
from tests.comparing import assert_rows_equal, collect_sorted_rows

LIMIT = 40


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch) -> None:
    monkeypatch.setattr(parts, "ROWS_PER_TASK", LIMIT)


@pytest.fixture
def history(spark) -> DataFrame:
    """Return 1,200 seams (30 a day for each of 20 dosers) plus duplicates of the first 100."""
    rows = [
        seam(doser=n % 20, time=make_cell_timestamp(n, days=n // 600))
        for n in range(1200)
    ]
    return make_df(spark, rows + rows[:100], "seam_history")


def max_rows_per_task(df: DataFrame) -> int:
    rows = collect_sorted_rows(df.select("*", spark_partition_id()))
    return max(Counter(row[-1] for row in rows).values())


def test_upsert_bounds_partition_size_with_hot_key(spark):
    target_df = spark.range(1500).selectExpr(
        "least(id, 999) AS key", "id AS cell", "id AS loaded"
    )
    source_df = spark.range(2).selectExpr("-id AS key", "7L AS cell", "id AS arrived")
    merged_df = upsert(
        target_df, source_df, ["key"], target_order=["loaded"], source_order=["arrived"]
    )
    unchanged = [(key, key, "kept") for key in range(1, 999)]
    assert_rows_equal(
        merged_df,
        [(-1, 7, "inserted"), (0, 7, "updated"), *unchanged, (999, 1499, "kept")],
    )
    assert max_rows_per_task(merged_df) <= 2 * LIMIT


def test_seam_deduplication_bounds_partition_size_with_null_key_skew(spark, history):
    null_key_rows = [seam(doser=None, time=None, seam=n % 2) for n in range(99)]
    records_df = SEAMS_VIEW.records(
        history.union(make_df(spark, null_key_rows, "seam_history")), need=["seam"]
    )
    assert_rows_equal(records_df.groupBy("seam").count(), [("0", 1), ("1", 1201)])
    assert max_rows_per_task(records_df) <= 2 * LIMIT


def test_parsed_seams_of_same_run_are_colocated(spark):
    rows = [seam(time=make_cell_timestamp(n // 5), seam=n % 5) for n in range(500)]
    parsed_df = parse_seam_records(make_df(spark, rows, "seam_history"))
    run_partitions = set(
        collect_sorted_rows(parsed_df.select("run_time", spark_partition_id()))
    )
    assert (
        len(run_partitions) == 100
        and len({partition_id for _, partition_id in run_partitions}) > 8
    )


@pytest.fixture
def dealt(monkeypatch, history) -> list[int]:
    """Record the partition count of each repartition on ``parts.PARTITION_COLUMN``."""
    original_repartition = type(history).repartition
    partition_counts = []

    def repartition_spy(df, *args):
        if isinstance(args[-1], str) and args[-1] == parts.PARTITION_COLUMN:
            partition_counts.append(args[0])
        return original_repartition(df, *args)

    monkeypatch.setattr(type(history), "repartition", repartition_spy)
    return partition_counts


def test_daily_medians_use_small_partitions(history, dealt):
    profiles_df = build_daily_profiles(history).select(
        "volume_ratio", "pressure_ratio", "reject_share"
    )
    assert_rows_equal(profiles_df, [(1.0, 0.85, 0.0)] * 40)
    assert len(dealt) == 2 and dealt[1] >= 2400 / LIMIT


def test_doser_day_aggregation_uses_small_partitions(spark, history, dealt):
    assert (
        build_doser_day_examples(
            history, make_df(spark, [], "malfunction_history")
        ).count()
        == 40
    )
    assert len(dealt) == 1 and dealt[0] >= 1300 / LIMIT


def test_baseline_aggregation_uses_small_partitions(spark, history, dealt):
    outlier_df = make_df(
        spark, [seam(time=make_cell_timestamp(days=1), actual=11)], "seam_history"
    )
    flagged_df = find_out_of_control_seams(history.union(outlier_df))
    assert_rows_equal(
        flagged_df.select("doser", "actual_volume", "n_baseline"), [("1", 11, 30)]
    )
    assert len(dealt) == 2 and min(dealt) >= 1200 / LIMIT


def test_volume_ratio_stats_use_small_partitions(history, dealt):
    assert_rows_equal(
        compute_volume_ratio_stats(history).select("n_seams", "median_ratio"),
        [(60, 1.0)] * 20,
    )
    assert len(dealt) == 2 and dealt[0] >= 1300 / LIMIT


def test_date_partitions_are_deduplicated_and_written_by_same_small_tasks(
    spark, tmp_path
):
    rows = [seam(time=make_cell_timestamp(n, days=n % 4)) for n in range(600)]
    data_dir = write_tables(tmp_path / "in", seam_history=rows + rows[:50])
    assert typed_seam_table(spark, data_dir, str(tmp_path)).count() == 600
    files = list(
        Path(get_latest_version_path(spark, str(tmp_path / "typed"))).glob("*/part-*")
    )
    assert max(pq.read_metadata(path).num_rows for path in files) <= 2 * LIMIT
    task_ids = {path.name.split("-")[1] for path in files}
    assert len(files) < len(task_ids) + 4


def test_distinct_seams_with_same_timestamp_are_split_across_small_partitions(spark):
    rows = [seam(actual=n) for n in range(600)] + [seam(actual=0)] * 99
    records_df = SEAMS_VIEW.records(
        make_df(spark, rows, "seam_history"), ["actual_volume"], near=DOSER_KEY
    )
    assert_rows_equal(records_df.select("actual_volume"), zip(range(600)))
    assert max_rows_per_task(records_df) <= 2 * LIMIT


def test_partitioning_colocates_small_doser_days_and_splits_skewed_ones(
    spark, monkeypatch
):
    monkeypatch.setattr(parts, "SLICES_PER_TASK", 10)
    uniform_rows = [
        seam(doser=n % 100, time=make_cell_timestamp(n)) for n in range(300)
    ]
    skewed_rows = [seam(doser="busy", time=make_cell_timestamp(n)) for n in range(300)]
    history = make_df(
        spark, uniform_rows + skewed_rows + skewed_rows[:50], "seam_history"
    )
    records_df = SEAMS_VIEW.records(history, ["doser"], near=[*DOSER_KEY, "date_text"])
    doser_partitions = collect_sorted_rows(
        records_df.select("doser", spark_partition_id())
    )
    n_partitions = Counter(doser for doser, _ in set(doser_partitions))
    assert (
        len(doser_partitions) == 600
        and n_partitions.pop("busy") > 8
        and set(n_partitions.values()) == {1}
    )


def test_volume_ratio_counts_use_small_partitions_and_single_shuffle(spark, capsys):
    rows = [seam(time=make_cell_timestamp(n), actual=n // 2) for n in range(600)]
    history = make_df(spark, [*rows, *rows[:50], seam(set=0)], "seam_history")
    counts_df = count_volume_ratios(history)
    counts_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert max_rows_per_task(counts_df) <= 2 * LIMIT
    stats_df = compute_volume_ratio_stats(history).select(
        "n_seams", "mean_ratio", "median_ratio"
    )
    assert_rows_equal(stats_df, [(600, 14.95, 14.95)])
