"""Tests that trees with many files are listed and read on executors, with the same results as small trees."""

from pathlib import Path

import pytest

from doselake import folders
from doselake.formats import MALFUNCTION, PRODUCTION
from doselake.plans.journal import OPEN
from doselake.plans.load import FaultyLogsError, Load, load_tree
from doselake.plans.settings import LoadSettings
from doselake.sinks.reports import list_reports
from doselake.sources import tree
from doselake.streaming.arrivals import load_arrivals, total_production
from tests.building import make_landing_line_rows, read_tree, write_tree
from tests.comparing import assert_rows_equal
from tests.test_load import (
    LINE_DIR,
    EXPECTED_ROWS,
    SOURCE_TREE,
    assert_loaded_once,
    read_table_rows,
)


@pytest.fixture
def settings(tmp_path, monkeypatch) -> LoadSettings:
    """Return settings for a source that exceeds the file count threshold and has one large file."""
    monkeypatch.setattr(tree, "MAX_SCANNED_FILES", 1)
    settings = LoadSettings.below(str(tmp_path / "[a+b] 100% ü"))
    write_tree(settings.source, SOURCE_TREE)
    largest_file = Path(settings.source, LINE_DIR, "MasterPrgLog3.txt")
    monkeypatch.setattr(tree, "LARGE_FILE_BYTES", largest_file.stat().st_size)
    return settings


def test_spark_scans_only_large_files_above_file_count_threshold(spark, settings):
    lines_df = tree.open_tree(spark, settings.source).lines
    scanned_files = [
        Path(path).name for path in lines_df.inputFiles() if "/source/" in path
    ]
    assert scanned_files == ["MasterPrgLog3.txt"]
    assert_rows_equal(
        tree.with_line_numbers(lines_df), make_landing_line_rows(SOURCE_TREE)
    )


def test_report_dirs_are_listed_only_on_executors(spark, tmp_path, monkeypatch):
    names = [f"report{number}" for number in range(30)]
    write_tree(tmp_path, {f"{name}/part-00000": ["total"] for name in names})
    monkeypatch.setattr(folders, "subfolders", None)
    assert_rows_equal(list_reports(spark, str(tmp_path)), zip(names))


def test_stream_checkpoint_tracks_manifests_instead_of_log_files(
    spark, settings, tmp_path
):
    for _ in range(2):
        totals_df = total_production(spark, settings.source, str(tmp_path / "totals"))
        assert_rows_equal(
            totals_df.select("doser", "program", "n_seams"),
            [("3", "7", 3), ("3", "8", 1)],
        )
    checkpoint_log = (tmp_path / "totals/checkpoint/sources/0/0").read_text()
    assert "manifests" in checkpoint_log and "MasterPrgLog" not in checkpoint_log


def test_strict_stream_resumes_after_rejected_file_is_removed(
    spark, settings, tmp_path
):
    with pytest.raises(Exception, match=FaultyLogsError.__name__):
        load_arrivals(spark, settings, strict=True)
    checkpoint_log = Path(
        settings.journal, "arrivals/0/checkpoint/sources/0/0"
    ).read_text()
    assert "manifests" in checkpoint_log and "MasterPrgLog" not in checkpoint_log
    Path(settings.source, LINE_DIR, "MasterPrgLog4.txt").rename(tmp_path / "set aside")
    load_arrivals(spark, settings, strict=True)
    assert read_table_rows(settings) == EXPECTED_ROWS


def test_interrupted_load_of_many_files_completes_exactly_once(spark, settings):
    interrupted_load = Load(spark, settings)
    logs = interrupted_load.waiting_logs()
    assert not any("BALogFile" in path for path in logs.lines.inputFiles())
    interrupted_load.begin(logs).append_rows(MALFUNCTION)
    load_tree(spark, settings)
    assert_loaded_once(settings)


def test_restart_does_not_broadcast_layouts_or_journal(
    spark, settings, monkeypatch, capsys
):
    monkeypatch.setattr(tree, "LARGE_FILE_BYTES", 2**30)
    load = Load(spark, settings)
    logs = load.waiting_logs()
    planned_df = load.journal.outcomes(OPEN, [load.begin(logs).number])
    logs.only(planned_df).rows(PRODUCTION).explain("formatted")
    plan_nodes = capsys.readouterr().out.split("\n\n")
    (broadcast_node,) = (node for node in plan_nodes if ") BroadcastExchange" in node)
    assert "programs" not in broadcast_node and "header_digest" not in broadcast_node
