"""Parse a set of logs in a single query plan, using each file's own header."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    isnull,
    lit,
    size,
    when,
)

from doselake.formats import FLAT_KINDS, KINDS, PRODUCTION, LogKind
from doselake.functions import paths
from doselake.operators import blocks
from doselake.operators.joins import Lookup
from doselake.sources.tree import FileTree, open_tree
from doselake.workspace import materialize

DataFrameFactory = Callable[[], DataFrame]

UNREADABLE = "unreadable"

# Header-derived columns needed to parse each line. They make up most of a log's metadata.
HEADER_METADATA_COLUMNS = ("width", "programs", "header_bytes", "header_digest")


def is_kind_in(kind_name: Column, kinds: Sequence[LogKind]) -> Column:
    """Check whether ``kind_name`` is the name of one of ``kinds``."""
    return kind_name.isin([kind.name for kind in kinds])


def is_log_of_kinds(kinds: Sequence[LogKind]) -> Column:
    """Check whether ``file_path`` points to a log of one of ``kinds``."""
    return is_kind_in(paths.kind(), kinds) & paths.is_in_line_folder()


def filter_log_lines(lines: DataFrame, kinds: Sequence[LogKind] = KINDS) -> DataFrame:
    """Keep only lines from logs of the given kinds."""
    return lines.where(is_log_of_kinds(kinds))


def _describe_headers(headers: DataFrame) -> DataFrame:
    layouts = blocks.with_layout(blocks.with_source_columns(headers))
    return blocks.with_header_digest(layouts).drop("program_positions")


def _extract_header_metadata(headers: DataFrame) -> DataFrame:
    return _describe_headers(headers).select("file_path", *HEADER_METADATA_COLUMNS)


def malformed_block_defect() -> Column:
    """Return the defect name for a block that does not match the schema of its ``kind``."""
    return when(col("kind") == PRODUCTION.name, "cut_seam").otherwise("bad_width")


def has_invalid_file_name() -> Column:
    """Check whether ``doser`` could not be parsed from a production log's file name."""
    return (col("kind") == PRODUCTION.name) & isnull("doser")


def defects(n_malformed: Column) -> Column:
    """Return an array of a log's defect names, given its number of malformed blocks."""
    defect_names = array(
        when(isnull("line_number"), "short_folder"),
        when(has_invalid_file_name(), "bad_name"),
        when(is_kind_in(col("kind"), FLAT_KINDS) & isnull("width"), "bad_header"),
        when(n_malformed > 0, malformed_block_defect()),
    )
    return when(isnull("header_bytes"), lit([UNREADABLE])).otherwise(
        array_compact(defect_names)
    )


@dataclass(frozen=True)
class LogSet:
    """Text lines together with metadata for each log file.

    The metadata is computed once per file and takes a few hundred bytes, so for up to hundreds of
    thousands of files it is broadcast and the lines are never shuffled.

    Attributes:
        lines: ``file_path``, ``place`` and ``line_text``; may include files outside the set. With
            very many files, lines also carry ``HEADER_METADATA_COLUMNS``, which are then not joined.
        kinds: The log kinds that the set may contain.
        lookup: One metadata row per log in the set.
    """

    lines: DataFrame
    kinds: tuple[LogKind, ...]
    lookup: Lookup

    @classmethod
    def read(
        cls,
        lines: DataFrame,
        kinds: Sequence[LogKind] = KINDS,
        details: DataFrame | None = None,
    ) -> "LogSet":
        """Build a set of the given log kinds from ``lines``, where ``place`` is the line number.

        Each log's metadata includes ``n_lines``. ``details`` provides extra columns per
        ``file_path``, which are joined to every line of that file.
        """
        log_lines = filter_log_lines(lines, kinds)
        line_counts = log_lines.groupBy("file_path").agg(count("*").alias("n_lines"))
        logs = _describe_headers(blocks.extract_headers(log_lines)).join(
            line_counts, "file_path"
        )
        if details is not None:
            logs = logs.join(details, "file_path", "left")
        return cls(lines, tuple(kinds), Lookup.of(logs, ["file_path"], "n_lines"))

    @classmethod
    def open(
        cls, spark: SparkSession, root: str, kinds: Sequence[LogKind] = KINDS
    ) -> "LogSet":
        """Load the logs of the given kinds from the files under ``root``."""
        return cls.of(
            open_tree(spark, root, is_log_of_kinds(kinds), _extract_header_metadata),
            kinds,
        )

    @classmethod
    def of(cls, tree: FileTree, kinds: Sequence[LogKind] = KINDS) -> "LogSet":
        """Build a set from a ``tree`` that contains only logs of the given kinds."""
        logs = Lookup.of(_describe_headers(tree.files), ["file_path"], "n_bytes")
        return cls(tree.lines, tuple(kinds), logs)

    @property
    def logs(self) -> DataFrame:
        """One metadata row per log: its path, ``kind``, ``line_number``, ``doser`` and layout."""
        return self.lookup.table

    def where(self, condition: Column) -> "LogSet":
        """Keep the logs whose metadata satisfies ``condition``."""
        return self.described_by(self.logs.where(condition))

    def only(self, files: DataFrame) -> "LogSet":
        """Keep the logs whose ``file_path`` is in ``files``."""
        # Force a sort-merge join: paths compress so well that Spark would broadcast any number.
        return self.described_by(
            self.logs.join(files.hint("merge"), "file_path", "left_semi")
        )

    def without(self, files: DataFrame) -> "LogSet":
        """Exclude the logs whose ``file_path`` is in ``files``."""
        return self.described_by(
            self.logs.join(files.hint("merge"), "file_path", "left_anti")
        )

    def sound(self) -> "LogSet":
        """Keep the logs that have no defects. This scans the lines once."""
        valid_logs = self.checked().where(size("defects") == 0)
        return self.described_by(materialize(valid_logs.select(*self.logs.columns)))

    def described_by(self, logs: DataFrame) -> "LogSet":
        """Return a copy using ``logs``, a subset of the metadata that may add a few count columns."""
        return replace(self, lookup=self.lookup.holding(logs))

    def data_lines(self, kinds: Sequence[LogKind] = KINDS) -> DataFrame:
        """Return the lines that differ from their header, with ``cells`` and log metadata."""
        selected_kinds = [kind for kind in kinds if kind in self.kinds]
        existing_columns = (
            name for name in HEADER_METADATA_COLUMNS if name in self.lines.columns
        )
        lookup = self.lookup.holding(self.logs.drop(*existing_columns))
        enriched_lines = lookup.attach(
            self.lines.where(paths.has_token(selected_kinds))
        )
        is_data = is_kind_in(col("kind"), selected_kinds) & ~blocks.is_header()
        return blocks.with_cells(enriched_lines.where(is_data))

    def groups(self, kinds: Sequence[LogKind] = FLAT_KINDS) -> DataFrame:
        """Return the groups of the flat logs, including empty groups."""
        return blocks.explode_groups(self.data_lines(kinds))

    def programs(self) -> DataFrame:
        """Return the programs of the production logs, including empty programs."""
        return blocks.explode_program_slots(self.data_lines([PRODUCTION]))

    def seams(self) -> DataFrame:
        """Return the seams of non-empty programs, including empty seams."""
        return blocks.explode_seam_slots(self.programs())

    def records(self, kind: LogKind) -> DataFrame:
        """Return the non-empty groups or seams of ``kind``, with their values in ``record``."""
        if kind == PRODUCTION:
            return (
                self.seams()
                .where("is_filled")
                .withColumn("record", blocks.seam_record())
            )
        return (
            self.groups([kind])
            .where("is_filled")
            .withColumn("record", blocks.group_record())
        )

    def rows(self, kind: LogKind, keep: Sequence[str] = ()) -> DataFrame:
        """Parse the logs of ``kind`` into table rows. Filter with ``sound()`` first."""
        return blocks.bind_columns(self.records(kind), kind, keep)

    def misfits(self) -> DataFrame:
        """Return the location and cells of each non-empty ``block`` that violates its schema."""
        location_columns = ["file_path", "kind", "place", "position"]

        def malformed_groups() -> DataFrame:
            non_empty = self.where(blocks.has_wrong_width()).groups().where("is_filled")
            return non_empty.select(*location_columns, col("group").alias("block"))

        def truncated_seams() -> DataFrame:
            truncated = self.seams().where(blocks.is_truncated_seam())
            return truncated.select(*location_columns, col("seam").alias("block"))

        return self.either_way(malformed_groups, truncated_seams)

    def either_way(
        self, build_flat: DataFrameFactory, build_nested: DataFrameFactory
    ) -> DataFrame:
        """Union the flat and production log plans, skipping one if ``kinds`` does not need it."""
        if PRODUCTION not in self.kinds:
            return build_flat()
        return (
            build_nested()
            if self.kinds == (PRODUCTION,)
            else build_flat().unionByName(build_nested())
        )

    def checked(self) -> DataFrame:
        """Validate each log, adding ``defects``, ``n_misfits`` and ``first_place``.

        The last two are the number of malformed blocks and the first line that contains one.
        """
        by_file = self.misfits().groupBy("file_path")
        malformed_stats = by_file.agg(
            count("*").alias("n_misfits"), F.min("place").alias("first_place")
        )
        logs = self.logs.join(malformed_stats, "file_path", "left")
        return logs.withColumn("defects", defects(col("n_misfits")))
