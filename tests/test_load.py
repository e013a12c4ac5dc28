"""Load tests on a real filesystem: written outputs and exactly-once recovery from failures."""

import bz2
import gzip
import zlib
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pytest

from doselake import files, folders, session
from doselake.formats import KINDS, MALFUNCTION, PRODUCTION
from doselake.plans.load import FaultyLogsError, Load, load_tree
from doselake.plans.rehearsals import ingest_log_tree, sink_quality_report
from doselake.plans.settings import LoadSettings
from doselake.sinks.archive import archive_date_folders
from doselake.streaming.arrivals import load_arrivals
from tests.building import (
    CONFIG_HEADER,
    MALFUNCTION_HEADER,
    PROGRAM_HEADER,
    SEAM_HEADER,
    BASE_TIME,
    make_df,
    make_landing_line_rows,
    read_tree,
    write_tables,
    write_tree,
)
from tests.comparing import assert_rows_equal

LINE_DIR = "2016-09-01/Line0012"

# Synthetic logs with common defects: empty slots, a repeated header, a truncated line
# and a non-empty spacer column.
SOURCE_TREE = {
    f"{LINE_DIR}/BALogFile.txt": [
        MALFUNCTION_HEADER * 2,
        ";101;08:00;1;Fault;Low pressure;op1;;;;;;;;",
        ";102;08:05;2;Warn;Refill;;;103;08:06;2;Info;Refilled;op2;",
        MALFUNCTION_HEADER * 2,
        ";;;;;;;;104;08:10;1;Fault;Blocked;op1;",
        ";105;08:15;3;Info;Start;op3;;106;08:16;3;Info;Stop;op3",
    ],
    f"{LINE_DIR}/DosKonfigLog.txt": [
        CONFIG_HEADER * 2,
        ";201;09:00;1;Pump;Speed;10,5;11,0;op1;tuning;;202;09:01;1;Valve;Delay;5;6;op1;;",
        "X;203;09:30;2;Pump;Speed;11,0;9,5;op2;undo;;;;;;;;;;;",
    ],
    f"{LINE_DIR}/MasterPrgLog3.txt": [
        PROGRAM_HEADER + SEAM_HEADER * 2 + PROGRAM_HEADER + SEAM_HEADER,
        "7;100;98;OK;10:00;1;OK;50;49;200;190;20;22;2;OK;50;49;200;195;20;21;"
        "8;40;45;NOK;10:01;1;NOK;40;45;180;185;15;14;",
        "7;100;51;NOK;10:05;1;OK;50;51;200;191;20;23;;;;;;;;;;;;;;9;OK;1;1;1;1;1;1;",
        "7;100;51;NOK;10:05;",
    ],
    f"{LINE_DIR}/MasterPrgLog4.txt": [
        PROGRAM_HEADER + SEAM_HEADER,
        "7;1;1;OK;10:00;1;OK;1;1;1;1;1;1;",
        "7;1;1;OK;10:01;1;OK;",
    ],
    f"{LINE_DIR}/notes.txt": ["not a log"],
    f"{LINE_DIR}/BALogFile.new.txt": [],
}

EXPECTED_ROWS = {
    "malfunction": [
        "0012;101;08:00;1;Fault;Low pressure;op1",
        "0012;102;08:05;2;Warn;Refill;",
        "0012;103;08:06;2;Info;Refilled;op2",
        "0012;104;08:10;1;Fault;Blocked;op1",
        "0012;105;08:15;3;Info;Start;op3",
    ],
    "config": [
        "0012;201;09:00;1;Pump;Speed;10,5;11,0;op1;tuning",
        "0012;202;09:01;1;Valve;Delay;5;6;op1;",
        "0012X;203;09:30;2;Pump;Speed;11,0;9,5;op2;undo",
    ],
    "production": [
        "0012;3;7;100;51;NOK;10:05;1;OK;50;51;200;191;20;23",
        "0012;3;7;100;98;OK;10:00;1;OK;50;49;200;190;20;22",
        "0012;3;7;100;98;OK;10:00;2;OK;50;49;200;195;20;21",
        "0012;3;8;40;45;NOK;10:01;1;NOK;40;45;180;185;15;14",
    ],
}

EXPECTED_REPORTS = [
    (
        "2016-09-01_Line0012_BALogFile.txt_BALog",
        ["Number of Malfunction details missing:\t2", "", ""],
    ),
    (
        "2016-09-01_Line0012_DosKonfigLog.txt_DosLog",
        ["Number of Doser configuration details missing:\t1", "", ""],
    ),
    (
        "2016-09-01_Line0012_MasterPrgLog3.txt_seamLog",
        [
            "Program Details:::\t7;100;51;NOK;10:05\t:::---3\tempty seams detected",
            "Number of Empty Programs:\t2",
        ],
    ),
]

LATE_LOG = {
    f"{LINE_DIR}/BALogFile.late.txt": [
        MALFUNCTION_HEADER,
        ";107;09:00;1;Info;Late;op1;",
    ]
}
LATE_ROW = "0012;107;09:00;1;Info;Late;op1"

parametrize_loaders = pytest.mark.parametrize("load", [load_tree, load_arrivals])


@pytest.fixture
def settings(tmp_path) -> LoadSettings:
    """Return settings whose root path contains a log kind token and glob characters to test path handling."""
    settings = LoadSettings.below(str(tmp_path / "BALogFile [a+b] 100% ü"))
    write_tree(settings.source, SOURCE_TREE)
    return settings


def read_table_rows(settings: LoadSettings) -> dict[str, list[str]]:
    return {
        kind.name: sorted(sum(read_tree(settings.table(kind)).values(), []))
        for kind in KINDS
    }


def reports(settings: LoadSettings) -> list[tuple]:
    report_files = (
        entry for kind in KINDS for entry in read_tree(settings.reports(kind)).items()
    )
    return [(path.partition("/")[0][:-13], lines) for path, lines in report_files]


def assert_loaded_once(settings: LoadSettings) -> None:
    assert read_table_rows(settings) == EXPECTED_ROWS
    assert reports(settings) == EXPECTED_REPORTS
    assert read_tree(settings.archive) == SOURCE_TREE
    assert not list(Path(settings.source).iterdir())


@parametrize_loaders
def test_load_writes_outputs_and_archives_exactly_once(spark, settings, load):
    outcomes_df = load(spark, settings).select(
        "file_path", "defects", "n_rows", "n_empty"
    )
    assert sorted(outcomes_df.collect()) == [
        (f"{LINE_DIR}/BALogFile.txt", [], 5, 2),
        (f"{LINE_DIR}/DosKonfigLog.txt", [], 3, 1),
        (f"{LINE_DIR}/MasterPrgLog3.txt", [], 4, 5),
        (f"{LINE_DIR}/MasterPrgLog4.txt", ["cut_seam"], 0, 0),
    ]
    assert load(spark, settings).isEmpty()
    assert_loaded_once(settings)


def test_input_splits_and_crlf_line_endings_do_not_affect_output(spark, settings):
    for path in Path(settings.source).rglob("*.txt"):
        path.write_bytes(
            path.read_bytes().replace(b"\n", b"\r\n").removesuffix(b"\r\n")
        )
    with session.defaults(spark, {"spark.sql.files.maxPartitionBytes": "50"}):
        load_tree(spark, settings)
    assert (read_table_rows(settings), reports(settings)) == (
        EXPECTED_ROWS,
        EXPECTED_REPORTS,
    )


@parametrize_loaders
def test_load_recovers_from_failure_before_each_commit(
    spark, settings, load, monkeypatch
):
    failure_points = [
        "/open/",
        "/tables/config/",
        "/written/",
        "/archive/2016",
        "/done/",
    ]
    original_move = folders.move

    def failing_move(session, source, target):
        if failure_points and failure_points[0] in target:
            raise OSError(f"stopped at {failure_points.pop(0)}")
        original_move(session, source, target)

    monkeypatch.setattr(folders, "move", failing_move)
    while failure_points:
        with pytest.raises(Exception, match="stopped at"):
            load(spark, settings)
        assert all(
            rows in ([], EXPECTED_ROWS[kind])
            for kind, rows in read_table_rows(settings).items()
        )
    load(spark, settings)
    assert_loaded_once(settings)


def test_log_arriving_during_load_is_deferred_to_next_run(spark, settings):
    running_load = Load(spark, settings)
    running_load.write(running_load.waiting_logs())
    write_tree(settings.source, LATE_LOG)
    running_load.archive()
    assert read_tree(settings.source) == LATE_LOG

    load_tree(spark, settings)
    assert read_table_rows(settings)["malfunction"] == [
        *EXPECTED_ROWS["malfunction"],
        LATE_ROW,
    ]
    assert read_tree(settings.archive) == SOURCE_TREE | LATE_LOG


def test_log_arriving_just_before_archive_rename_is_restored_to_source(
    spark, tmp_path, monkeypatch
):
    source = tmp_path / "source"
    archive = tmp_path / "archive"
    original_move = folders.move

    def move_after_late_arrival(*args):
        write_tree(source, LATE_LOG)
        original_move(*args)

    monkeypatch.setattr(folders, "move", move_after_late_arrival)
    write_tree(source, SOURCE_TREE)
    processed_df = make_df(spark, [(path,) for path in SOURCE_TREE], "file_path string")
    archive_date_folders(processed_df, str(source), str(archive))
    assert (read_tree(source), read_tree(archive)) == (LATE_LOG, SOURCE_TREE)


def test_restart_excludes_new_log_from_interrupted_batch(spark, settings):
    interrupted_load = Load(spark, settings)
    interrupted_load.begin(interrupted_load.waiting_logs()).append_rows(MALFUNCTION)
    write_tree(settings.source, LATE_LOG)
    batch_sizes = Counter(row.batch for row in load_tree(spark, settings).collect())
    assert sorted(batch_sizes.values()) == [1, 4]
    assert read_table_rows(settings) == EXPECTED_ROWS | {
        "malfunction": [*EXPECTED_ROWS["malfunction"], LATE_ROW]
    }


def test_restart_raises_if_log_changed_since_interruption(spark, settings):
    interrupted_load = Load(spark, settings)
    interrupted_load.begin(interrupted_load.waiting_logs((PRODUCTION,)))
    write_tree(settings.source, {f"{LINE_DIR}/MasterPrgLog3.txt": [PROGRAM_HEADER]})
    with pytest.raises(RuntimeError, match="MasterPrgLog3.txt has changed"):
        load_tree(spark, settings)


def test_redelivered_path_is_loaded_and_archived_separately(spark, tmp_path):
    settings = LoadSettings.below(str(tmp_path))
    for _ in range(2):
        write_tree(settings.source, LATE_LOG)
        load_arrivals(spark, settings)
    assert read_table_rows(settings)["malfunction"] == [LATE_ROW] * 2
    assert list(read_tree(settings.archive)) == [
        *LATE_LOG,
        f"delivery-2/{LINE_DIR}/BALogFile.late.txt",
    ]


def test_backlog_is_loaded_in_bounded_batches(spark, settings):
    outcomes_df = load_arrivals(spark, settings, bytes_per_batch=700)
    assert outcomes_df.select("batch").distinct().count() > 1
    assert_loaded_once(settings)


def test_strict_load_raises_on_invalid_log_without_side_effects(spark, settings):
    with pytest.raises(FaultyLogsError, match="MasterPrgLog4.txt.*cut_seam"):
        load_tree(spark, settings, strict=True)
    assert [path.name for path in Path(settings.source).parent.iterdir()] == ["source"]
    assert read_tree(settings.source) == SOURCE_TREE


def test_long_report_names_round_trip_without_truncation(spark, tmp_path):
    suffixes = ["x" * 199, "x" * 200, "x" * 201, "x" * 238, "._" * 120, "😀" * 60]
    tree = {
        f"{LINE_DIR}/MasterPrgLog1.{suffix}": [PROGRAM_HEADER] for suffix in suffixes
    }
    file_rows = [(path, BASE_TIME) for path in tree]
    data_dir = write_tables(
        tmp_path, landing_files=file_rows, landing_lines=make_landing_line_rows(tree)
    )
    names = [f"{path.replace('/', '_')}_seamLog" for path in tree]
    assert {241, 280} < {len(name.encode()) for name in names}
    expected = [(f"{name}0", 1, "Number of Empty Programs:\t0") for name in names]
    assert_rows_equal(sink_quality_report(spark, data_dir), expected)
    assert_rows_equal(
        ingest_log_tree(spark, data_dir).select("has_report"), [(True,)] * len(tree)
    )


def frame_hadoop_block(data: bytes, codec: str) -> bytes:
    block = pa.compress(data, codec, asbytes=True)
    return len(data).to_bytes(4) + len(block).to_bytes(4) + block


@parametrize_loaders
def test_load_detects_compression_from_content_and_flags_corrupt_files(
    spark, tmp_path, load
):
    # Synthetic files, some deliberately corrupted. The header is not valid UTF-8 and appears twice.
    header = MALFUNCTION_HEADER.replace("Doser", "Düse").encode("latin-1")
    lines = [
        header,
        *(b";%d;09:00;1;Info;Fine;op1;" % number for number in range(3000)),
        header,
    ]
    content = b"\xef\xbb\xbf" + b"\r\n".join(lines)
    plain_extensions = [
        "txt",
        "_COPYING_",
        "gz",
        "gzip",
        "deflate",
        "lz4",
        "snappy",
        "ZSTD",
    ]
    valid_files = {f"plain.{extension}": content for extension in plain_extensions} | {
        "real.gz": gzip.compress(content[:999]) + gzip.compress(content[999:]),
        "real.bz2": bz2.compress(content),
        "real.deflate": zlib.compress(content),
        "real.zst": pa.compress(content, "zstd", asbytes=True),
        "real.lz4": frame_hadoop_block(content, "lz4_raw"),
        "real.snappy": frame_hadoop_block(content, "snappy"),
        "disguised.txt": gzip.compress(content),
    }
    compressed_files = {
        name: data for name, data in valid_files.items() if data != content
    }
    corrupt_files = {
        f"cut.{name}": data[: len(data) // 2] for name, data in compressed_files.items()
    }
    corrupt_files["stump.gz"] = gzip.compress(content)[:10]
    settings = LoadSettings.below(str(tmp_path))
    Path(settings.source, LINE_DIR).mkdir(parents=True)
    for name, data in (valid_files | corrupt_files).items():
        Path(settings.source, LINE_DIR, f"BALogFile.{name}").write_bytes(data)

    expected = [(name, [], 3000) for name in valid_files]
    expected += [(name, ["unreadable"], 0) for name in corrupt_files]
    outcomes_df = load(spark, settings).select("file_path", "defects", "n_rows")
    assert_rows_equal(
        outcomes_df,
        [(f"{LINE_DIR}/BALogFile.{name}", *rest) for name, *rest in expected],
    )
    row_counts = Counter(read_table_rows(settings)["malfunction"])
    assert row_counts == {
        f"0012;{number};09:00;1;Info;Fine;op1": len(valid_files)
        for number in range(3000)
    }
    archived_files = {
        path.name: path.read_bytes()
        for path in Path(settings.archive, LINE_DIR).iterdir()
    }
    assert archived_files == {
        f"BALogFile.{name}": data
        for name, data in (valid_files | corrupt_files).items()
    }


def test_load_supports_viewfs_mount_defined_only_in_session_config(spark, tmp_path):
    local_settings = LoadSettings.below(str(tmp_path))
    write_tree(local_settings.source, SOURCE_TREE)
    with session.defaults(
        spark, {"fs.viewfs.mounttable.plant.link./logs": tmp_path.as_uri()}
    ):
        load_tree(spark, LoadSettings.below("viewfs://plant/logs"))
    assert_loaded_once(local_settings)


def test_load_writes_nothing_if_executors_cannot_access_report_dir(
    spark, settings, monkeypatch
):
    load = Load(spark, settings)
    logs = load.waiting_logs()
    original_connect = files.connect
    monkeypatch.setattr(
        files, "connect", lambda folder: original_connect(f"{folder}/not mounted")
    )
    with pytest.raises(Exception, match="Tasks cannot reach"):
        load.write(logs)
    assert [path.name for path in Path(settings.source).parent.iterdir()] == ["source"]


def test_load_rejects_overlapping_paths_that_would_lose_data(spark, settings):
    with pytest.raises(ValueError, match="outside the source: archive"):
        load_tree(spark, replace(settings, archive=f"{settings.source}/old"))
    with pytest.raises(ValueError, match="folder of its own"):
        load_tree(
            spark, replace(settings, config_table=f"{settings.production_table}/")
        )
