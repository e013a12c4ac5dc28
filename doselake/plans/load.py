"""Load pipeline: validate pending logs, append their rows, write quality reports and archive.

A load can be interrupted at any point. The journal records a batch's logs and ID before any output
is written, and every write is named after that ID, so a restart completes the same batch without
losing or duplicating rows or reports. The Spark job count does not grow with the number of files.
"""

import logging
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from doselake import folders
from doselake.files import require_reachable
from doselake.formats import KINDS, LogKind
from doselake.operators.logs import LogSet
from doselake.operators.quality import Inspection
from doselake.plans.journal import DONE, OPEN, WRITTEN, Journal
from doselake.plans.settings import LoadSettings
from doselake.session import run_concurrently
from doselake.sinks.archive import archive_date_folders
from doselake.sinks.delimited import append_delimited
from doselake.sinks.reports import write_reports

log = logging.getLogger(__name__)


class FaultyLogsError(ValueError):
    """Raised when a strict load finds invalid logs.

    ``refused`` holds the ``file_path`` and ``defects`` of each rejected log.
    """

    def __init__(self, rejected_df: DataFrame, count: int):
        first = rejected_df.orderBy("file_path").first()
        super().__init__(
            f"Faulty logs: {count}, first {first.file_path} with {first.defects}"
        )
        self.refused = rejected_df


@dataclass(frozen=True)
class Batch:
    """Validated logs registered in the journal under a batch ID. Each step is safe to retry."""

    load: "Load"
    number: int
    inspection: Inspection

    def append_rows(self, kind: LogKind) -> None:
        """Append the rows from the valid logs of the given kind to its table."""
        rows = self.inspection.sound_logs().rows(kind)
        append_delimited(rows, self.load.settings.table(kind), self.number)

    def write_reports(self, kind: LogKind) -> None:
        """Write the quality reports for the valid logs of the given kind."""
        report_dir = self.load.settings.reports(kind)
        write_reports(self.inspection.report_lines(kind), kind, report_dir, self.number)

    def complete(self) -> None:
        """Write all tables and reports, then mark the batch as written in the journal."""
        steps = (self.append_rows, self.write_reports)
        writes = (
            partial(step, kind)
            for step in steps
            for kind in self.inspection.inspected.kinds
        )
        run_concurrently(self.load.spark, *writes)
        self.load.journal.advance(self.number, OPEN, WRITTEN)


class Load:
    """Runs the steps of a load on the directories configured in ``settings``.

    A ``strict`` load fails on invalid logs before their batch writes any output.
    """

    def __init__(
        self, spark: SparkSession, settings: LoadSettings, strict: bool = False
    ):
        _validate_folders(spark, settings)
        self.spark = spark
        self.settings = settings
        self.strict = strict
        self.journal = Journal(spark, settings.journal)

    def waiting_logs(self, kinds: tuple[LogKind, ...] = KINDS) -> LogSet:
        """Return the logs currently in the source directory."""
        return LogSet.open(self.spark, self.settings.source, kinds)

    def begin(self, logs: LogSet) -> Batch:
        """Validate ``logs`` and open a batch for them.

        Invalid logs are recorded in the journal with their defects and produce no rows or reports.
        """
        # Table writes can succeed even when executor tasks cannot write reports or move files.
        task_dirs = [*map(self.settings.reports, logs.kinds), self.settings.archive]
        check_access = partial(require_reachable, self.spark, task_dirs)
        inspection, _ = run_concurrently(
            self.spark, partial(Inspection.of, logs), check_access
        )
        if self.strict and inspection.n_faulty:
            rejected_df = (
                inspection.outcomes()
                .where("NOT is_sound")
                .select("file_path", "defects")
            )
            raise FaultyLogsError(rejected_df, inspection.n_faulty)
        batch_id = self.journal.begin(inspection.outcomes())
        if inspection.n_faulty:
            log.warning(
                "Batch %d refuses %d faulty logs; its journal entry in %s names them.",
                batch_id,
                inspection.n_faulty,
                self.journal.folder,
            )
        return Batch(self, batch_id, inspection)

    def write(self, logs: LogSet) -> None:
        """Load ``logs`` as one batch, skipping any that are already in a ``written`` batch."""
        if written_ids := self.journal.batches(WRITTEN):
            logs = logs.without(self.journal.outcomes(WRITTEN, written_ids))
        if not logs.logs.isEmpty():
            self.begin(logs).complete()

    def resume(self) -> None:
        """Complete the batches left open by an interrupted load, each with its original logs."""
        for batch_id in self.journal.batches(OPEN):
            log.info("Resuming batch %d.", batch_id)
            expected = self.journal.outcomes(OPEN, [batch_id])
            logs = self.waiting_logs().only(expected)
            inspection = Inspection.of(logs)
            changed = _find_changed_logs(expected, inspection.outcomes()).first()
            if changed:
                raise RuntimeError(
                    f"{changed.file_path} has changed since batch {batch_id} began."
                )
            Batch(self, batch_id, inspection).complete()

    def archive(self) -> DataFrame:
        """Archive the input of all written batches, and return the outcomes of their logs."""
        written_ids = self.journal.batches(WRITTEN)
        processed_logs = self.journal.outcomes(WRITTEN, written_ids)
        archive_date_folders(
            processed_logs, self.settings.source, self.settings.archive
        )
        for batch_id in written_ids:
            self.journal.advance(batch_id, WRITTEN, DONE)
        return self.journal.outcomes(DONE, written_ids)


def load_tree(
    spark: SparkSession, settings: LoadSettings, strict: bool = False
) -> DataFrame:
    """Load all pending logs from the source directory, and return one outcome per log."""
    load = Load(spark, settings, strict)
    load.resume()
    load.write(load.waiting_logs())
    return load.archive()


def _find_changed_logs(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Return the ``file_path`` of each expected log that is missing or has a different outcome."""
    outcome = struct(*actual.columns).alias("outcome")
    current = actual.select(outcome).hint("merge")
    return (
        expected.select("file_path", outcome)
        .join(current, "outcome", "left_anti")
        .drop("outcome")
    )


def _validate_folders(spark: SparkSession, settings: LoadSettings) -> None:
    """Reject directory layouts that would cause silent data loss.

    An output inside the source would be archived as if it were a date directory. If two tables
    shared a directory, the second would treat the first table's batch as its own and skip the write.
    """
    dirs = {
        name: folders.qualify_path(spark, path) + "/"
        for name, path in asdict(settings).items()
    }
    source_dir = dirs.pop("source")
    inside_source = [name for name, path in dirs.items() if path.startswith(source_dir)]
    if inside_source:
        raise ValueError(
            f"These folders must lie outside the source: {', '.join(inside_source)}"
        )
    if len({folders.qualify_path(spark, settings.table(kind)) for kind in KINDS}) < len(
        KINDS
    ):
        raise ValueError("Each table needs a folder of its own.")
