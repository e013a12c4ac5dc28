"""End-to-end CLI tests, from reading a properties file to loading tables."""

import pytest

from doselake import cli
from doselake.plans.completeness import read_quality_reports
from doselake.plans.settings import PROPERTY_KEYS, LoadSettings
from doselake.sources.tables import read_table
from tests.building import MALFUNCTION_HEADER, write_tree
from tests.comparing import assert_rows_equal, collect_sorted_rows

SOURCE_TREE = {
    "d/Line0001/BALogFile.txt": [MALFUNCTION_HEADER, ";1;t;1;Info;Start;;", ";;;;;;;"],
    "d/L1/BALogFile.txt": [MALFUNCTION_HEADER],
}


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


@pytest.fixture
def properties(tmp_path) -> str:
    settings = LoadSettings.below(str(tmp_path))
    lines = (
        f"{key} = file\\:{getattr(settings, name)}"
        for name, key in PROPERTY_KEYS.items()
    )
    write_tree(tmp_path, {"load.properties": ["# folders", *lines]})
    write_tree(settings.source, SOURCE_TREE)
    return str(tmp_path / "load.properties")


def test_load_and_snapshot_write_rows_and_reports_to_history_tables(
    spark, tmp_path, properties, capsys
):
    cli.main(["load", properties])
    assert "refused d/L1/BALogFile.txt: short_folder" in capsys.readouterr().out
    data_dir = str(tmp_path / "data")
    cli.main(["snapshot", properties, data_dir])
    ((*cells, loaded_at),) = collect_sorted_rows(
        read_table(spark, data_dir, "malfunction_history")
    )
    assert cells == ["0001", "1", "t", "1", "Info", "Start", None]
    reports_df = read_quality_reports(spark, data_dir).select(
        "line_number", "written_at", "n_missing"
    )
    assert_rows_equal(reports_df, [("0001", loaded_at, 1)])


def test_error_lists_missing_settings(tmp_path):
    write_tree(tmp_path, {"load.properties": ["dataSource=/in", "#archivePath=/old"]})
    with pytest.raises(ValueError, match="seamLogPath, archivePath"):
        LoadSettings.from_properties(tmp_path / "load.properties")


def test_landing_files_can_be_audited_before_first_load(spark, tmp_path, properties):
    source_dir, data_dir, result_dir = (
        str(tmp_path / name) for name in ("source", "data", "result")
    )
    write_tree(
        source_dir, {"d/Line0001/_BALogFile.txt": ["x"], "d/Line0001/BALogFile.0": []}
    )
    cli.main(["snapshot", properties, data_dir])
    cli.main(["query", "landing_inventory", data_dir, "--save", result_dir])
    status_df = spark.read.parquet(result_dir).select("status")
    assert_rows_equal(status_df, [("hidden",), ("log",), ("log",), ("zero_bytes",)])


def test_list_prints_available_queries(capsys):
    cli.main(["list"])
    assert "load_production_log" in capsys.readouterr().out
