"""Single-pass validation and empty-slot counting for a set of logs."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    format_string,
    isnotnull,
    lit,
    size,
    when,
    zeroifnull,
)

from doselake.formats import EMPTY_SEAMS_TEMPLATE, PRODUCTION, LogKind
from doselake.functions import layout, paths
from doselake.operators import blocks
from doselake.operators.logs import LogSet, defects
from doselake.workspace import materialize, materialize_with_metrics

COUNT_COLUMNS = ("n_rows", "n_empty", "n_empty_seams")


def count_record_slots(logs: LogSet) -> DataFrame:
    """Count each log's filled, empty and malformed slots (``n_filled``, ``n_empty``, ``n_misfits``).

    Empty seams are counted separately for each distinct program content in ``program_cells``.
    The row where it is null covers all other slots; its empty slots are groups or whole programs.
    """
    is_filled = col("is_filled")

    def count_slots(
        slots: DataFrame, program_cells: Column, filled: Column, malformed: Column
    ) -> DataFrame:
        return slots.groupBy("file_path", program_cells.alias("program_cells")).agg(
            count_if(filled).alias("n_filled"),
            count_if(~filled).alias("n_empty"),
            count_if(malformed).alias("n_misfits"),
        )

    def count_groups() -> DataFrame:
        return count_slots(
            logs.groups(),
            program_cells=lit(None).cast("string"),
            filled=is_filled,
            malformed=is_filled & blocks.has_wrong_width(),
        )

    def count_seams() -> DataFrame:
        return count_slots(
            blocks.explode_seam_slots(logs.programs(), keep_bare=True),
            program_cells=when(~is_filled, layout.join_cells("program")),
            filled=col("program_filled") & is_filled,
            malformed=blocks.is_truncated_seam(),
        )

    return logs.either_way(count_groups, count_seams)


@dataclass(frozen=True)
class Inspection:
    """Validation results and slot counts for a set of logs.

    Attributes:
        inspected: The logs, with the validation results added to their metadata.
        tally: The slot counts of all logs.
        n_faulty: The number of logs with a defect.
    """

    inspected: LogSet
    tally: DataFrame
    n_faulty: int

    @classmethod
    def of(cls, logs: LogSet) -> "Inspection":
        """Validate the logs in one pass and materialize the counts."""
        slot_counts = count_record_slots(logs)
        if PRODUCTION in logs.kinds:
            # Only the reports of production logs reuse the slot counts.
            slot_counts = materialize(slot_counts)
        totals = slot_counts.groupBy("file_path").agg(
            F.sum("n_filled").alias("n_rows"),
            F.sum("n_empty").alias("n_empty"),
            F.sum(when(isnotnull("program_cells"), col("n_empty"))).alias(
                "n_empty_seams"
            ),
            F.count("program_cells").alias("n_details"),
            F.sum("n_misfits").alias("n_misfits"),
        )
        is_valid = col("is_sound")
        needs_report = (col("kind") == PRODUCTION.name) | (col("n_empty") > 0)
        log_metadata = (
            logs.logs.join(totals.hint("merge"), "file_path", "left")
            .withColumn("defects", defects(col("n_misfits")))
            .withColumn("is_sound", size("defects") == 0)
            .withColumns(
                {name: zeroifnull(when(is_valid, col(name))) for name in COUNT_COLUMNS}
            )
            .withColumn("has_report", is_valid & needs_report)
        )
        log_metadata, metrics = materialize_with_metrics(
            log_metadata, n_faulty=count_if(~is_valid)
        )
        return cls(logs.described_by(log_metadata), slot_counts, metrics["n_faulty"])

    def outcomes(self) -> DataFrame:
        """Return each log's defects, output row count, empty-slot counts and report flag.

        All counts are zero for an invalid log.
        """
        status_columns = ["file_path", "kind", "defects", "is_sound"]
        return self.inspected.logs.select(*status_columns, *COUNT_COLUMNS, "has_report")

    def sound_logs(self) -> LogSet:
        """Return the logs that passed validation."""
        return self.inspected.where(col("is_sound"))

    def report_lines(self, kind: LogKind) -> DataFrame:
        """Return one row per quality report line for logs of the given kind.

        Each row has ``file_path``, ``report_name``, ``message``, the reported count ``n_blank``,
        ``is_total`` and ``n_report_lines``, the number of lines in its report.
        """
        logs_with_report = self.inspected.where(
            col("has_report") & (col("kind") == kind.name)
        )

        def format_lines(
            df: DataFrame, count: Column, template: str, *format_columns: str
        ) -> DataFrame:
            return df.select(
                "file_path",
                paths.build_report_name().alias("report_name"),
                format_string(template, *format_columns, count).alias("message"),
                count.alias("n_blank"),
                lit(template == kind.total_wording).alias("is_total"),
                (zeroifnull("n_details") + 1).alias("n_report_lines"),
            )

        n_empty_non_seam = col("n_empty") - col("n_empty_seams")
        totals = format_lines(
            logs_with_report.logs, n_empty_non_seam, kind.total_wording
        )
        if kind != PRODUCTION:
            return totals
        empty_counts = self.tally.select(
            "file_path", "program_cells", col("n_empty").alias("n_gaps")
        )
        details = logs_with_report.lookup.attach(empty_counts.dropna())
        return totals.union(
            format_lines(details, col("n_gaps"), EMPTY_SEAMS_TEMPLATE, "program_cells")
        )
