"""Test that estimates stay within their error bounds on enough rows for sketches to be lossy."""

import pytest
from pyspark.sql.functions import expr, lit

from doselake.analytics import sketches
from tests.building import make_df, message, seam

N_ROWS = 120_000


def replicate_row(spark, row: tuple, table: str, **column_exprs: str):
    """Replicate a row ``N_ROWS`` times, overriding columns with SQL expressions over the row ``id``."""
    template = make_df(spark, [row], table).first().asDict()
    literals = {name: lit(value) for name, value in template.items()}
    overrides = {name: expr(sql).cast("string") for name, sql in column_exprs.items()}
    return spark.range(0, N_ROWS, 1, 8).withColumns(literals | overrides).drop("id")


def test_quantile_estimates_are_within_rank_error(spark):
    peak_expr = f"id * 7919 % {N_ROWS} + 1"
    df = replicate_row(spark, seam(), "seam_history", prod_seam_presu_max_act=peak_expr)
    edge_cases = [
        seam(doser=2, peak="9999,9"),
        seam(doser=2, peak="n/a"),
        seam(doser=None),
    ]
    quantiles_df = sketches.estimate_pressure_quantiles(
        df.union(make_df(spark, edge_cases, "seam_history"))
    )
    large_group, single_value_group = sorted(quantiles_df.collect())
    assert large_group.n_values == N_ROWS
    for name, quantile in sketches.QUANTILES.items():
        assert abs(large_group[name] - quantile * N_ROWS) <= 0.002 * N_ROWS
    assert single_value_group == ("0001", "2", 1, 9999.9, 9999.9, 9999.9)


def test_distinct_run_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    time_expr = "concat('2024-03-0', length(string(id)), ' 10:00:00')"
    df = replicate_row(
        spark,
        seam(),
        "seam_history",
        prod_seam_dt=time_expr,
        prod_seam_progm_num="id div 2",
    )

    def collect_estimates(seams_df):
        estimates_df = sketches.estimate_distinct_runs(sketches.run_summaries(seams_df))
        return {row[:3]: row for row in estimates_df.collect()}

    baseline = collect_estimates(df.coalesce(1))
    duplicated = collect_estimates(df.union(df).repartition(5))
    assert len(baseline) == 8
    for group, row in baseline.items():
        assert row.est_runs == pytest.approx(row.n_rows / 2, rel=0.05)
        assert (duplicated[group].n_rows, duplicated[group].est_runs) == (
            2 * row.n_rows,
            row.est_runs,
        )


def test_null_key_fields_distinguish_runs(spark):
    runs = [
        seam(doser=None, program="1"),
        seam(doser="1", program=None),
        seam(program=""),
    ]
    summaries_df = sketches.run_summaries(
        make_df(spark, [*runs, seam(time=None)], "seam_history")
    )
    assert {
        row[3:] for row in sketches.estimate_distinct_runs(summaries_df).collect()
    } == {(3, 3)}


def test_finds_frequent_messages_among_many_rare_ones(spark):
    text_expr = """CASE WHEN id % 100 = 0 THEN ' flood' WHEN id % 3 = 0 THEN 'Hot'
        WHEN id < 1440 THEN 'almost' ELSE concat('rare ', id) END"""
    df = replicate_row(
        spark, message(), "malfunction_history", prod_doser_malf_mesg_txt=text_expr
    )
    estimates = {
        row.message: row for row in sketches.estimate_frequent_messages(df).collect()
    }
    assert set(estimates) == {"FLOOD", "HOT"}
    for name, count in {"FLOOD": 1200, "HOT": 39_600}.items():
        assert estimates[name].n_total == N_ROWS
        assert abs(estimates[name].est_count - count) <= 0.002 * N_ROWS
