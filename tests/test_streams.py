"""Test streaming jobs with out-of-order input and failures between a write and its commit."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from doselake.sinks.batches import AppendOnlyTable, DatePartitionedTable
from doselake.sources.tables import SCHEMAS
from doselake.streaming import arrivals, messages, seams
from tests.building import (
    PROGRAM_HEADER,
    SEAM_HEADER,
    arrow_table,
    make_timestamp,
    make_cell_timestamp,
    change,
    message,
    seam,
    write_tree,
)
from tests.comparing import assert_rows_equal

HOUR = 3600


class ManualStreamSource:
    """A file stream source for one table, to which tests add rows manually."""

    def __init__(self, spark, root: Path, table: str):
        self.table = table
        self.folder = root / table
        self.deliveries = 0
        self.folder.mkdir()
        self.stream = spark.readStream.schema(SCHEMAS[table]).parquet(str(self.folder))

    def after(self, *rows: tuple):
        """Write the rows to a new Parquet file and return the streaming DataFrame."""
        self.deliveries += 1
        pq.write_table(
            arrow_table(rows, self.table), self.folder / f"{self.deliveries}.parquet"
        )
        return self.stream


@pytest.fixture
def run(tmp_path, monkeypatch):
    """Yield a job runner that fails the second batch after its first write, then restarts the job."""
    original_append = AppendOnlyTable.append
    failed_tables = []

    def failing_append(table, df, batch):
        original_append(table, df, batch)
        if batch == 1 and not failed_tables:
            failed_tables.append(table)
            raise OSError("stopped before the commit")

    def run_job(job, *inputs):
        try:
            return job(*inputs, str(tmp_path / "job"))
        except StreamingQueryException as error:
            assert "stopped before the commit" in str(error)
            return job(*inputs, str(tmp_path / "job"))

    monkeypatch.setattr(AppendOnlyTable, "append", failing_append)
    yield run_job
    assert failed_tables


def naive_utc(seconds: float = 0, days: int = 0) -> datetime:
    return make_timestamp(seconds, days).replace(tzinfo=None)


def test_late_rows_update_hourly_counts(spark, tmp_path, run):
    source = ManualStreamSource(spark, tmp_path, "malfunction_history")
    run(
        messages.count_hourly,
        source.after(message(), message(time=make_cell_timestamp(days=400))),
    )
    late_rows = [
        message(time=make_cell_timestamp(HOUR - 0.001), type=" warning"),
        message(time="n/a"),
    ]
    expected = [("0001", naive_utc(), 2, 1, 1), ("0001", naive_utc(days=400), 1, 0, 1)]
    assert_rows_equal(run(messages.count_hourly, source.after(*late_rows)), expected)


def test_deduplicates_messages_when_load_spans_batches(spark, tmp_path, run):
    source = ManualStreamSource(spark, tmp_path, "malfunction_history")
    original = message(number=None)
    amended = message(number=None, text="nozzle blocked")
    run(messages.pass_once, source.after(original))
    run(
        messages.pass_once,
        source.after(original, (*amended[:-1], make_timestamp(days=9)), amended),
    )
    deduplicated_df = run(
        messages.pass_once, source.after((*amended[:-1], make_timestamp(days=400)))
    )
    assert_rows_equal(
        deduplicated_df, [(*original[:-1], naive_utc()), (*amended[:-1], naive_utc())]
    )


def test_older_change_does_not_overwrite_newer_one(spark, tmp_path, run):
    source = ManualStreamSource(spark, tmp_path, "config_history")
    run(messages.track_settings, source.after(change(number=10, new=None)))
    older_changes = [
        change(number=9, new="9"),
        change(number=11, time=make_cell_timestamp(-1), new="11"),
    ]
    settings_df = run(messages.track_settings, source.after(*older_changes))
    assert_rows_equal(
        settings_df, [("0001", "1", "Pump", "Speed", None, naive_utc(), "op1")]
    )


def test_fault_is_flagged_regardless_of_stream_arrival_order(spark, tmp_path, run):
    faults = ManualStreamSource(spark, tmp_path, "malfunction_history")
    changes = ManualStreamSource(spark, tmp_path, "config_history")
    outside_window = [
        change(time=make_cell_timestamp(-HOUR - 0.001)),
        change(time=make_cell_timestamp(0.001)),
    ]
    assert run(
        messages.flag_faults, faults.after(message()), changes.after(*outside_window)
    ).isEmpty()
    at_window_start = change(time=make_cell_timestamp(-HOUR))
    later_fault = message(time=make_cell_timestamp(HOUR))
    flagged_df = run(
        messages.flag_faults, faults.after(later_fault), changes.after(at_window_start)
    )
    expected = [
        ("0001", "1", naive_utc(), 1, naive_utc(-HOUR)),
        ("0001", "1", naive_utc(HOUR), 1, naive_utc(0.001)),
    ]
    assert_rows_equal(flagged_df, expected)


def test_late_messages_are_counted_and_quarantined(spark, tmp_path, run):
    source = ManualStreamSource(spark, tmp_path, "malfunction_history")
    run(
        messages.measure_lateness,
        source.after(message(time=make_cell_timestamp(days=1))),
    )
    second_load = [
        message(time=t, loaded_at=make_timestamp(1))
        for t in (make_cell_timestamp(), make_cell_timestamp(-0.001), None)
    ]
    load_stats_df = run(messages.measure_lateness, source.after(*second_load))
    assert_rows_equal(
        load_stats_df,
        [
            ("0001", naive_utc(), None, 1, 0, 0),
            ("0001", naive_utc(1), naive_utc(days=1), 3, 1, 1),
        ],
    )
    late_df = spark.read.parquet(str(tmp_path / "job/late_rows"))
    assert_rows_equal(
        late_df.select("prod_doser_malf_dt"), [(make_cell_timestamp(-0.001),)]
    )


def test_later_rows_retract_alert_and_duplicates_do_not_trigger_it(
    spark, tmp_path, run
):
    source = ManualStreamSource(spark, tmp_path, "seam_history")
    rejects = [seam(seam=n, status="NOK") for n in range(2)]
    ok_seams = [seam(seam=n) for n in range(38)]
    alerts_df = run(seams.watch_rejects, source.after(*rejects, *ok_seams[:18]))
    assert_rows_equal(
        alerts_df, [("0001", "1", naive_utc(-n * HOUR), 20, 2, 0.1) for n in (0, 2, 4)]
    )
    assert run(seams.watch_rejects, source.after(*rejects, *ok_seams[18:])).isEmpty()


def test_late_row_merges_two_sessions(spark, tmp_path, run):
    source = ManualStreamSource(spark, tmp_path, "seam_history")
    sessions_df = run(
        seams.track_sessions,
        source.after(seam(), seam(), seam(time=make_cell_timestamp(4 * HOUR))),
    )
    assert sessions_df.count() == 2
    merged_df = run(
        seams.track_sessions, source.after(seam(time=make_cell_timestamp(2 * HOUR)))
    )
    assert_rows_equal(merged_df, [("0001", "1", naive_utc(), naive_utc(4 * HOUR), 4)])


def test_production_totals_count_each_valid_log_once(spark, tmp_path, run):
    source_dir = str(tmp_path / "source")
    log = [
        PROGRAM_HEADER + SEAM_HEADER,
        f"7;1;1;OK;{make_cell_timestamp()};1;nok;1;1,5;1;1;1;1;",
    ]
    for day in ("2024-04-02", "2001-01-01"):
        folder = f"{day}/Line0001"
        truncated_log = [*log, "7;1;1;OK;t;1;"]
        write_tree(
            source_dir,
            {
                f"{folder}/MasterPrgLog1.a": log,
                f"{folder}/MasterPrgLog1.b": truncated_log,
            },
        )
        totals_df = run(arrivals.total_production, spark, source_dir)
    assert_rows_equal(totals_df, [("0001", "1", "7", 2, 2, Decimal(3), naive_utc())])


@pytest.mark.parametrize("stored", ["periods", "events"])
def test_batch_reads_only_nearby_date_partitions(spark, tmp_path, monkeypatch, stored):
    row_factories = {
        "seam_history": seam,
        "malfunction_history": message,
        "config_history": change,
    }
    job, tables = seams.watch_rejects, list(row_factories)[:1]
    if stored == "events":
        job, tables = messages.flag_faults, list(row_factories)[1:]
    sources = [ManualStreamSource(spark, tmp_path, table) for table in tables]

    def run_batch(*days: float) -> None:
        rows_per_source = (
            [
                row_factories[source.table](time=make_cell_timestamp(days=day))
                for day in days
            ]
            for source in sources
        )
        job(
            *(source.after(*rows) for source, rows in zip(sources, rows_per_source)),
            str(tmp_path / "job"),
        )

    def read_spy(table, dates=None, **options):
        df = original_read(table, dates, **options)
        if dates is not None:
            scanned_dates.update(Path(file).parts[-3] for file in df.inputFiles())
        return df

    run_batch(*(day + 0.5 for day in range(20)))
    original_read = DatePartitionedTable.read
    scanned_dates = set()
    monkeypatch.setattr(DatePartitionedTable, "read", read_spy)
    run_batch(9.6)
    assert {"2024-03-13"} <= scanned_dates <= {"2024-03-12", "2024-03-13", "2024-03-14"}
