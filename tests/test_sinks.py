"""Test that sinks round-trip data exactly and that writes are idempotent."""

import itertools

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from doselake import folders, session
from doselake.formats import PRODUCTION
from doselake.operators.logs import LogSet
from doselake.operators.quality import Inspection
from doselake.sinks import batches
from doselake.sinks.delimited import append_delimited, read_delimited
from doselake.sinks.named import register_delimited
from doselake.sinks.reports import read_reports, write_reports
from doselake.sinks.versioned import read_latest, replace_table
from doselake.sources.tree import open_tree, restore_tree, with_line_numbers
from tests.building import (
    PROGRAM_HEADER,
    SEAM_HEADER,
    make_df,
    make_lines_df,
    make_landing_line_rows,
    read_tree,
)
from tests.comparing import assert_rows_equal, collect_sorted_rows


def test_delimited_table_round_trips_special_characters(spark, tmp_path):
    combinations = (
        itertools.product('"\\a \t#ü', repeat=length) for length in range(6)
    )
    texts = ["".join(chars) for chars in itertools.chain(*combinations)]
    texts += ["a\0b", '"\0"', "\x85\u2028", "\\N", "NULL", "\U0001f525", '\\"' * 50_000]
    df = make_df(
        spark, [(text, text, text) for text in texts], "a string, b string, c string"
    )
    append_delimited(df, str(tmp_path), batch=1)
    expected = [(text.strip(" \t") or None,) * 3 for text in texts]
    assert_rows_equal(read_delimited(spark, str(tmp_path), df.columns), expected)


def test_appends_accumulate_and_replay_is_idempotent(spark, tmp_path):
    table_path = str(tmp_path / "table")
    assert read_delimited(spark, table_path, ["a", "b"]).isEmpty()
    for batch_id in (1, 2, 2):
        append_delimited(
            make_df(spark, [(f"0{batch_id}", None)], "a string, b string"),
            table_path,
            batch_id,
        )
    assert_rows_equal(
        read_delimited(spark, table_path, ["a", "b"]), [("01", None), ("02", None)]
    )


def test_registered_table_reflects_appends_and_keeps_files_on_drop(spark, tmp_path):
    table_path = str(tmp_path / "the plant's 100%")
    for batch_id in (1, 2, 2):
        append_delimited(
            make_df(spark, [(f'0{batch_id}"\\',)], "a string"), table_path, batch_id
        )
        register_delimited(spark, "appends", table_path, ["a"], "batch bigint")
    assert_rows_equal(spark.sql("SELECT * FROM appends"), [('01"\\', 1), ('02"\\', 2)])
    assert register_delimited(
        spark, "appends", f"{table_path}2", ["a"], "batch bigint"
    ).isEmpty()
    spark.sql("DROP TABLE appends")
    assert read_delimited(spark, table_path, ["a"]).count() == 2


def test_register_refuses_to_replace_unrelated_table(spark, tmp_path):
    spark.range(1).write.saveAsTable("theirs", path=str(tmp_path / "theirs"))
    with pytest.raises(ValueError, match="another table"):
        register_delimited(
            spark, "theirs", str(tmp_path / "ours"), ["a"], "batch bigint"
        )


def test_file_tree_round_trips_with_line_numbers_across_splits(spark, tmp_path):
    tree = {
        "a b/[x]+%41/long.txt": [
            f"line {number}" * (number % 3) for number in range(200)
        ],
        "a b/c=d/marked.txt": ["\ufeffmarked", "", "\u2028"],
        **{f"packed.{extension}": ["one", "two"] for extension in ("gz", "bz2", "zst")},
    }
    restore_tree(
        make_df(spark, make_landing_line_rows(tree)[::-1], "landing_lines"),
        str(tmp_path),
    )
    with session.defaults(spark, {"spark.sql.files.maxPartitionBytes": "100"}):
        assert_rows_equal(
            with_line_numbers(open_tree(spark, str(tmp_path)).lines),
            make_landing_line_rows(tree),
        )
    assert (tmp_path / "packed.gz").read_text() == "one\ntwo\n"


def test_long_report_is_split_into_part_files_and_ends_with_total(spark, tmp_path):
    log = [
        PROGRAM_HEADER + SEAM_HEADER,
        *(f"{number};1;1;OK;t;" for number in range(40)),
    ]
    inspection = Inspection.of(
        LogSet.read(make_lines_df(spark, {"d/Line0001/MasterPrgLog1.x": log}))
    )
    report_df = inspection.report_lines(PRODUCTION)
    for _ in range(2):
        write_reports(report_df, PRODUCTION, str(tmp_path), stamp=5, lines_per_part=15)
    assert len(read_tree(tmp_path)) == 3
    expected_last_row = (
        "d_Line0001_MasterPrgLog1.x_seamLog5",
        41,
        "Number of Empty Programs:\t0",
    )
    assert (
        collect_sorted_rows(read_reports(spark, str(tmp_path)))[-1] == expected_last_row
    )


def test_failed_replace_leaves_table_unchanged(spark, tmp_path):
    table_path = str(tmp_path)
    replace_table(spark.range(3), table_path)
    with pytest.raises(Exception, match="lost"):
        replace_table(spark.range(1).where(raise_error("lost").isNull()), table_path)
    assert read_latest(spark, table_path).count() == 3
    assert replace_table(spark.range(2), table_path).count() == 2


def test_move_refuses_to_overwrite_directory(spark, tmp_path):
    for name in "ab":
        (tmp_path / name).mkdir()
    with pytest.raises(FileExistsError):
        folders.move(spark, str(tmp_path / "a"), str(tmp_path / "b"))


def test_keyed_table_accumulates_across_full_snapshots_and_replays(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batches, "FULL_EVERY", 2)
    schema = "key string, n bigint"
    table = batches.KeyedTable(spark, str(tmp_path), schema, ["key"])
    for batch_id, keys in [(0, "aab"), (1, "bc"), (2, "c"), (2, "c"), (3, "ad")]:
        table.accumulate(
            make_df(spark, [(key, 1) for key in keys], schema), batch_id, n=F.sum
        )
    assert_rows_equal(table.read(), [("a", 3), ("b", 2), ("c", 2), ("d", 1)])
    assert_rows_equal(table.read(before=2), [("a", 2), ("b", 2), ("c", 1)])
    assert table.changes.read_batches([3]).count() == 2
