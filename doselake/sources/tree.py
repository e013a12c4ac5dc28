"""Read a directory tree of text files as one DataFrame of lines, and restore it from lines."""

import uuid
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    replace,
    struct,
    substr,
    url_decode,
    when,
)

from doselake import folders, session
from doselake.files import LISTING_SCHEMA, list_files, write_text_files
from doselake.functions import paths
from doselake.operators.joins import Lookup
from doselake.sources.contents import (
    BYTE_ORDER_MARK,
    DECOMPRESSED_SCHEMA,
    read_first_lines,
    has_special_suffix,
    decompress_files,
)
from doselake.workspace import (
    materialize,
    materialize_with_metrics,
    materialize_as_parquet,
)

# By default, a file stream ignores files much older than the newest one it has seen.
UNLIMITED_FILE_AGE = "36500d"

# Spark's reader keeps every file's status on the driver and reopens each file on every scan.
# Above this file count it is only given the large files, which it reads in parallel splits.
MAX_SCANNED_FILES = 2000
LARGE_FILE_BYTES = 64 * 1024 * 1024

# Maps files with their ``header`` to ``file_path`` and the metadata columns to add to their lines.
MetadataExtractor = Callable[[DataFrame], DataFrame]


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit file listing to one task per core; Spark's default is one per path."""
    parallelism = str(spark.sparkContext.defaultParallelism)
    config_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    return session.defaults(spark, {config_key: parallelism})


def _relative_file_path(spark: SparkSession, root: str) -> Column:
    """Return the scanned file's percent-decoded path, relative to ``root``."""
    prefix = folders.to_uri(spark, root).rstrip("/") + "/"
    relative_path = substr("_metadata.file_path", lit(len(prefix) + 1))
    decoded_path = url_decode(replace(relative_path, lit("+"), lit("%2B")))
    return when(relative_path.contains("%"), decoded_path).otherwise(relative_path)


def _select_lines_with_path(text: DataFrame, root: str) -> DataFrame:
    return text.select(
        _relative_file_path(text.sparkSession, root).alias("file_path"),
        col("_metadata.file_block_start").alias("split"),
        col("value").alias("line_text"),
    ).where(~has_special_suffix())


def scan_plain_text(
    spark: SparkSession, root: str, only: Sequence[str] | None = None
) -> DataFrame:
    """Read lines with Spark's built-in text reader as ``file_path``, ``split`` and ``line_text``.

    Large files are read in parallel splits. Filters on ``file_path`` prune files before they
    are opened. Hidden files and files with a special extension are skipped. If ``only`` is given,
    listing is restricted to those paths, relative to ``root``.
    """
    input_paths = [root] if only is None else [f"{root}/{path}" for path in only]
    with limit_listing_parallelism(spark):
        text_df = spark.read.text(
            [*map(folders.literal, input_paths)], recursiveFileLookup=True
        )
    return _select_lines_with_path(text_df, root)


@dataclass(frozen=True)
class FileTree:
    """The text files under a folder, regardless of file name or compression.

    Attributes:
        files: ``file_path``, ``n_bytes`` and ``header``, which is null for a corrupt file.
        lines: ``file_path``, ``place`` and ``line_text``. A corrupt file has one null line. Files
            that arrived while the tree was being opened may appear here but not in ``files``.
    """

    files: DataFrame
    lines: DataFrame


def _list_visible_files(spark: SparkSession, root: str, wanted: Column) -> DataFrame:
    return list_files(spark, root).where(
        wanted & ~paths.is_hidden() & (col("n_bytes") > 0)
    )


def _explode_decompressed_lines(decompressed_df: DataFrame) -> DataFrame:
    lines_df = decompressed_df.withColumn("line_text", explode("lines")).drop("lines")
    return lines_df.withColumn("line_text", col("line_text").cast("string"))


def _build_file_path_lookup(packed: DataFrame) -> Lookup:
    return Lookup.of(packed.groupBy("file_path").count(), ["file_path"], "count")


def _is_large_plain_file() -> Column:
    return (col("n_bytes") >= LARGE_FILE_BYTES) & ~col("is_packed")


def _inspect_files(listing_df: DataFrame, root: str) -> tuple[DataFrame, dict]:
    return materialize_with_metrics(
        read_first_lines(listing_df, root),
        n_files=count("*"),
        n_packed=count_if("is_packed"),
        large=collect_set(when(_is_large_plain_file(), col("file_path"))),
    )


def _compact_small_files(
    files_df: DataFrame,
    root: str,
    large: Sequence[str],
    tags_of: MetadataExtractor | None,
) -> FileTree:
    """Compact all but the ``large`` plain files into a few Parquet files, on the executors."""
    small_files_df = files_df.where(~_is_large_plain_file())
    if tags_of:
        small_files_df = small_files_df.join(
            tags_of(small_files_df).hint("merge"), "file_path"
        )
    metadata_cols = [
        name for name in small_files_df.columns if name not in files_df.columns
    ]
    lines_df = with_line_sort_key(
        _explode_decompressed_lines(
            materialize_as_parquet(
                decompress_files(small_files_df, root, metadata_cols)
            )
        )
    )
    if large:
        scanned_df = with_line_sort_key(
            scan_plain_text(files_df.sparkSession, root, large)
        )
        if tags_of:
            scanned_df = scanned_df.join(
                broadcast(tags_of(files_df.where(_is_large_plain_file()))), "file_path"
            )
        lines_df = lines_df.unionByName(scanned_df)
    return FileTree(files_df.drop("is_packed"), lines_df)


def open_tree(
    spark: SparkSession,
    root: str,
    wanted: Column | bool = True,
    tags_of: MetadataExtractor | None = None,
) -> FileTree:
    """Open the non-hidden, non-empty files under ``root`` whose ``file_path`` matches ``wanted``.

    Compressed files and those with a special extension are staged once in the shared folder, where
    they can be read in splits. Above ``MAX_SCANNED_FILES``, small files are compacted there too.
    All lines then include their file's metadata from ``tags_of``, avoiding a broadcast per scan.
    """
    files_df, metrics = _inspect_files(
        _list_visible_files(spark, root, lit(wanted)), root
    )
    if metrics["n_files"] > MAX_SCANNED_FILES:
        return _compact_small_files(files_df, root, metrics["large"], tags_of)
    lines_df = with_line_sort_key(scan_plain_text(spark, root).where(lit(wanted)))
    if metrics["n_packed"]:
        compressed_df = files_df.where("is_packed")
        decompressed_df = with_line_sort_key(
            _explode_decompressed_lines(
                materialize_as_parquet(decompress_files(compressed_df, root))
            )
        )
        lines_df = (
            _build_file_path_lookup(compressed_df)
            .attach(lines_df, "left_anti")
            .unionByName(decompressed_df)
        )
    return FileTree(files_df.drop("is_packed"), lines_df)


def open_files(listing_df: DataFrame, root: str) -> FileTree:
    """Open only the files under ``root`` listed in ``listing_df`` (``file_path``, ``n_bytes``)."""
    repartitioned_df = listing_df.repartition(
        listing_df.sparkSession.sparkContext.defaultParallelism, "file_path"
    )
    files_df, metrics = _inspect_files(repartitioned_df, root)
    return _compact_small_files(files_df, root, metrics["large"], tags_of=None)


def stream_files(
    spark: SparkSession, root: str, wanted: Column, folder: str, bytes_per_batch: int
) -> DataFrame:
    """Stream a listing of the ``wanted`` files under ``root``; read batches with ``open_files``.

    Executors list the tree and record new files, oldest first, in manifests under ``folder``. Each
    manifest is one micro-batch and ends at the file where the cumulative size reaches a multiple
    of ``bytes_per_batch``. Spark thus tracks only a few manifests, however many files there are.
    """

    def read_manifests(reader) -> DataFrame:
        recursive_reader = reader.schema(LISTING_SCHEMA).option(
            "recursiveFileLookup", True
        )
        return recursive_reader.parquet(folders.literal(folder))

    folders.make_dirs(spark, folder)
    # Force a sort-merge join: paths compress so well that Spark would broadcast even a huge table.
    known_files_df = read_manifests(spark.read).hint("merge")
    new_files_df = _list_visible_files(spark, root, wanted).join(
        known_files_df, "file_path", "left_anti"
    )
    new_files_df, metrics = materialize_with_metrics(new_files_df, n_files=count("*"))
    if metrics["n_files"]:
        oldest_first_window = Window.orderBy("modified_at", "file_path")
        bytes_before = F.sum("n_bytes").over(oldest_first_window) - col("n_bytes")
        manifests_df = new_files_df.withColumn(
            "part", floor(bytes_before / bytes_per_batch)
        )
        writer = manifests_df.write.partitionBy("part")
        folders.publish_atomically(
            spark, f"{folder}/{uuid.uuid4().hex}", writer.parquet
        )
    return read_manifests(
        spark.readStream.options(maxFilesPerTrigger=1, maxFileAge=UNLIMITED_FILE_AGE)
    )


def with_line_sort_key(scanned_df: DataFrame) -> DataFrame:
    """Replace ``split`` with ``place``, a sort key for each file's lines. Call before any shuffle.

    Sort keys are only comparable within a single scan, since split boundaries can differ between
    scans.
    """
    row_id = monotonically_increasing_id().alias("row")
    return scanned_df.withColumn("place", struct("split", row_id)).drop("split")


def with_line_numbers(df: DataFrame) -> DataFrame:
    """Number each file's lines from 1, returning ``file_path``, ``line_no`` and ``line_text``.

    Only one count per split is shuffled, so even a very large file is numbered in parallel.
    """
    lines_df = materialize(df).select("file_path", "place.*", "line_text")
    file_window = Window.partitionBy("file_path").orderBy("split")
    lines_before = F.sum("n_lines").over(file_window) - col("n_lines")
    split_offsets_df = (
        lines_df.groupBy("file_path", "split")
        .agg(count("*").alias("n_lines"), F.min("row").alias("first_row"))
        .withColumn("shift", lines_before + 1 - col("first_row"))
    )
    joined_df = Lookup.of(split_offsets_df, ["file_path", "split"], "n_lines").attach(
        lines_df
    )
    line_no = (col("row") + col("shift")).alias("line_no")
    return joined_df.select("file_path", line_no, "line_text")


def restore_tree(
    lines: DataFrame, root: str, files_df: DataFrame | None = None
) -> None:
    """Write a snapshot's numbered lines as plain files. Pass ``files_df`` to add empty files."""
    # Readers strip one leading byte order mark (BOM), so prepend another to preserve a BOM that is
    # part of the text.
    starts_with_bom = (col("line_no") == 1) & col("line_text").startswith(
        BYTE_ORDER_MARK
    )
    bom_prefix = when(starts_with_bom, BYTE_ORDER_MARK).otherwise("")
    lines = lines.withColumn("line_text", concat(bom_prefix, "line_text"))
    if files_df is not None:
        lines = lines.unionByName(
            files_df.select("file_path"), allowMissingColumns=True
        )
    folders.make_dirs(lines.sparkSession, root)
    write_text_files(lines, root, ["line_no"])
