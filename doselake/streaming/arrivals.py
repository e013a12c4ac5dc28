"""Streaming jobs over raw log files as they land in the source folder."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, unix_micros, when, xxhash64

from doselake.formats import KINDS, PRODUCTION, LogKind
from doselake.functions.cells import TOTAL_TYPE
from doselake.operators.logs import LogSet, is_log_of_kinds
from doselake.operators.records import DOSER_KEY, SEAMS_VIEW
from doselake.plans.journal import DONE
from doselake.plans.load import Load
from doselake.plans.rehearsals import read_stored_rows
from doselake.plans.settings import LoadSettings
from doselake.sinks.batches import KeyedTable
from doselake.sources.tables import read_table, read_tables
from doselake.sources.tree import open_files, stream_files
from doselake.sources.waves import replay_tree
from doselake.streaming.runner import run_batches
from doselake.workspace import materialize, new_temp_path

# A batch's small and compressed files are copied to the shared folder for processing.
BYTES_PER_BATCH = 2**38

TOTALS_SCHEMA = (
    "line_number string, doser string, program string, n_seams bigint, n_rejected bigint, "
    f"actual_volume {TOTAL_TYPE}, last_run_at timestamp"
)


def _for_each_batch_of_logs(
    spark: SparkSession,
    source: str,
    kinds: Sequence[LogKind],
    folder: str,
    bytes_per_batch: int,
    handle: Callable[[LogSet, int], None],
) -> None:
    stream_df = stream_files(
        spark, source, is_log_of_kinds(kinds), f"{folder}/manifests", bytes_per_batch
    )

    def process_batch(files_df: DataFrame, batch_id: int) -> None:
        handle(LogSet.of(open_files(files_df, source), kinds), batch_id)

    run_batches(stream_df, folder, process_batch)


def load_arrivals(
    spark: SparkSession,
    settings: LoadSettings,
    strict: bool = False,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Load new files in size-limited batches, archive them, and return the outcomes.

    The journal is shared with ``load_tree``, so the two can run alternately on the same folders.
    """
    load = Load(spark, settings, strict)
    load.resume()
    # A file stream tracks every path indefinitely. Archived files no longer need tracking, so each
    # archive step starts a new checkpoint. This also allows a path to be redelivered.
    last_done_batch_id = max(load.journal.batches(DONE), default=0)
    folder = f"{settings.journal}/arrivals/{last_done_batch_id}"
    _for_each_batch_of_logs(
        spark,
        settings.source,
        KINDS,
        folder,
        bytes_per_batch,
        lambda logs, _: load.write(logs),
    )
    return load.archive()


def total_production(
    spark: SparkSession,
    source: str,
    folder: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Aggregate new, valid production logs in ``source`` into totals per doser and program."""
    totals_table = KeyedTable(
        spark, f"{folder}/totals", TOTALS_SCHEMA, [*DOSER_KEY, "program"]
    )

    def update_totals(logs: LogSet, batch_id: int) -> None:
        production_df = logs.sound().rows(PRODUCTION)
        seams_df = SEAMS_VIEW.rows(
            production_df,
            keep=["doser", "program", "rejected", "actual_volume", "run_time"],
        )
        increments_df = seams_df.withColumns(
            {
                "n_seams": lit(1),
                "n_rejected": when(col("rejected"), 1).otherwise(0),
                "last_run_at": col("run_time"),
            }
        )
        totals_table.accumulate(
            increments_df,
            batch_id,
            n_seams=F.sum,
            n_rejected=F.sum,
            actual_volume=F.sum,
            last_run_at=F.max,
        )

    _for_each_batch_of_logs(
        spark, source, [PRODUCTION], folder, bytes_per_batch, update_totals
    )
    return totals_table.read()


def ingest_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the snapshot in arrival order, load after each wave, and count the stored rows.

    A final run with no new files checks idempotency: it must not add any rows.
    """
    files_df, lines_df = read_tables(spark, data_dir, "landing_files", "landing_lines")
    settings = LoadSettings.below(new_temp_path(spark, "load"))
    for _ in replay_tree(
        files_df, lines_df, settings.source, unix_micros("arrived_at")
    ):
        load_arrivals(spark, settings)
    load_arrivals(spark, settings)
    stored_df = read_stored_rows(spark, settings)
    return stored_df.groupBy("kind", "row_text").agg(count("*").alias("n_copies"))


def stream_production_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the snapshot in path-hash order, updating seam counts and volumes after each wave."""
    lines_df = read_table(spark, data_dir, "landing_lines")
    folder = new_temp_path(spark, "production-totals")
    files_df = materialize(lines_df.select("file_path").distinct())
    for _ in replay_tree(files_df, lines_df, f"{folder}/source", xxhash64("file_path")):
        totals_df = total_production(spark, f"{folder}/source", folder)
    return totals_df
