"""Tasks that write or move files can fail partway through, so Spark retries must be idempotent."""

import pytest
from pyspark import TaskContext

from doselake import files
from tests.building import make_df, make_landing_line_rows, read_tree, write_tree
from tests.comparing import assert_rows_equal

SOURCE_TREE = {
    f"day{n % 3}/file{n}": [f"line {line}" for line in range(1500)] for n in range(40)
}


@pytest.fixture
def dying(monkeypatch, tmp_path):
    """Patch a helper to fail on its second call during each task's first attempt."""
    failure_marker = tmp_path / "a task died"

    def inject_failure(helper_name: str) -> None:
        original_helper = getattr(files, helper_name)
        calls = []

        def failing_helper(*args):
            calls.append(helper_name)
            if TaskContext.get().attemptNumber() == 0 and len(calls) == 2:
                failure_marker.touch()
                raise OSError("executor lost")
            return original_helper(*args)

        monkeypatch.setattr(files, helper_name, failing_helper)

    yield inject_failure
    assert failure_marker.exists()


def test_write_retry_leaves_no_duplicate_or_partial_files(spark, tmp_path, dying):
    dying("_write_lines")
    lines_df = make_df(spark, make_landing_line_rows(SOURCE_TREE), "landing_lines")
    files.write_text_files(lines_df, str(tmp_path / "out"), ["line_no"])
    assert read_tree(tmp_path / "out") == SOURCE_TREE


def test_move_retry_skips_already_moved_files(spark, tmp_path, dying):
    dying("_free_name")
    source = str(tmp_path / "source")
    target = str(tmp_path / "target")
    write_tree(source, SOURCE_TREE)
    files.move_files(
        make_df(spark, [(path,) for path in SOURCE_TREE], "file_path string"),
        source,
        target,
    )
    assert (read_tree(source), read_tree(target)) == ({}, SOURCE_TREE)


def test_listing_includes_hidden_empty_and_top_level_files(spark, tmp_path):
    write_tree(
        tmp_path, {"loose": ["a"], "_hidden/deep/.file": ["ab"], "day/empty": []}
    )
    files_df = files.list_files(spark, str(tmp_path)).select("file_path", "n_bytes")
    assert_rows_equal(
        files_df, [("loose", 2), ("_hidden/deep/.file", 3), ("day/empty", 0)]
    )
