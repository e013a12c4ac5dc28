"""Tests for the outputs that maintenance jobs write in addition to their return values."""

from pathlib import Path

from doselake.plans import audits, maintenance
from doselake.sinks.versioned import get_latest_version_path, read_latest
from tests.building import (
    CONFIG_HEADER,
    BASE_TIME,
    make_timestamp,
    change,
    make_landing_line_rows,
    seam,
    write_tables,
)
from tests.comparing import assert_rows_equal, collect_sorted_rows

# Synthetic logs: a config change, a late-arriving correction to it, and a change with a missing key.
SOURCE_TREE = {
    "2024-04-02/Line0001/DosKonfigLog.txt": [
        CONFIG_HEADER,
        ";1;t;1;Pump;Speed;1;2;op;first;",
    ],
    "2024-04-01/Line0001/DosKonfigLog.txt": [
        CONFIG_HEADER,
        ";1;t;1;Pump;Speed;1;3;op;;",
        ";;t;1;Pump;Speed;1;4;op;no key;",
    ],
}
LANDING_TABLES = {
    "landing_files": [
        (path, make_timestamp(days=day)) for day, path in enumerate(SOURCE_TREE)
    ],
    "landing_lines": make_landing_line_rows(SOURCE_TREE),
}


def test_upsert_keeps_latest_arrival_and_quarantines_incomplete_keys(spark, tmp_path):
    history = [change(number=1, comment="old"), change(number=None, comment="lost key")]
    data_dir = write_tables(
        tmp_path / "before", config_history=history, **LANDING_TABLES
    )
    merged_df = maintenance.upsert_config_changes(
        spark, data_dir, str(tmp_path / "out")
    )
    corrected_row = ("0001", "1", "t", "1", "Pump", "Speed", "1", "3", "op", None)
    assert_rows_equal(merged_df, [(*corrected_row, "updated")])
    quarantined_df = read_latest(spark, str(tmp_path / "out/incomplete_keys"))
    assert_rows_equal(
        quarantined_df.select("prod_doser_commt"), [("lost key",), ("no key",)]
    )

    data_dir = write_tables(
        tmp_path / "after",
        config_history=[(*corrected_row, BASE_TIME)],
        **LANDING_TABLES
    )
    assert_rows_equal(
        maintenance.upsert_config_changes(spark, data_dir),
        [(*corrected_row, "unchanged")],
    )


def test_remove_rerun_loads_drops_only_exact_duplicate_loads(spark, tmp_path):
    seams_by_day = {0: "112", 1: "121", 2: "122", 3: "12"}
    rows = [
        seam(seam=n, loaded_at=make_timestamp(days=day))
        for day, seams in seams_by_day.items()
        for n in seams
    ]
    data_dir = write_tables(tmp_path / "in", seam_history=rows)
    maintenance.remove_rerun_loads(spark, data_dir, str(tmp_path))
    expected = [
        (*row[:-1], row[-1].replace(tzinfo=None))
        for row in rows
        if row[-1] != make_timestamp(days=1)
    ]
    assert_rows_equal(read_latest(spark, str(tmp_path / "seams")), expected)


def test_typed_table_is_partitioned_by_date_and_replaced_on_rerun(spark, tmp_path):
    unparseable_row = seam(time="n/a", peak="1e3")
    data_dir = write_tables(
        tmp_path / "in", seam_history=[seam(), seam(), unparseable_row]
    )
    first_run, second_run = (
        collect_sorted_rows(
            maintenance.typed_seam_table(spark, data_dir, str(tmp_path))
        )
        for _ in range(2)
    )
    assert first_run == second_run and len(first_run) == 2
    assert Path(
        get_latest_version_path(spark, str(tmp_path / "typed")), "run_date=2024-03-04"
    ).is_dir()
    assert_rows_equal(
        read_latest(spark, str(tmp_path / "unreadable")), [unparseable_row[:-1]]
    )


def test_quarantine_writes_malformed_record_with_source_location(spark, tmp_path):
    path = "d/Line0001/BALogFile.txt"
    lines = make_landing_line_rows({path: [";a;b;;a;b;", ";;;; x ;;"]})
    data_dir = write_tables(tmp_path / "in", landing_lines=lines)
    audits.quarantine_bad_records(spark, data_dir, str(tmp_path / "out"))
    assert_rows_equal(
        read_latest(spark, str(tmp_path / "out")),
        [(path, 2, 3, "bad_width", 3, "; x ;")],
    )
