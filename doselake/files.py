"""Distributed listing, writing and moving of individual files.

Spark's readers skip hidden and empty files, and its writers generate their own file names.
Archiving must see every file and reports need exact names, so these tasks use PyArrow file
systems instead. Every task is safe to retry after a failure.
"""

import hashlib
import itertools
import math
import posixpath
import sys
import uuid
import zlib
from collections.abc import Callable, Iterator, Sequence
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from doselake import folders

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LISTING_SCHEMA = "file_path string, n_bytes bigint, modified_at timestamp"
LINES_PER_WRITE = 1024
FILES_PER_BATCH = 10_000
CHUNK_BYTES = 1 << 20

# Subdirectory for a file whose target path already exists, numbered by delivery of that path.
REDELIVERY_DIR_FORMAT = "delivery-%d"


def connect(folder: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a directory from ``folders.resolve_path``."""
    scheme, _, remainder = folder.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + remainder.lstrip("/")
    authority, _, path = remainder.removeprefix("//").partition("/")
    file_system, fs_root = fs.FileSystem.from_uri(
        f"{scheme.replace('s3a', 's3')}://{authority}/"
    )
    return file_system, posixpath.join(fs_root, path)


def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow record batches as tuples."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def for_each_partition(
    df: DataFrame, action: Callable[[Iterator[tuple]], None]
) -> None:
    """Call ``action`` on the executors with the rows of each partition."""

    def apply_action(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        action(iter_rows(batches))
        yield from ()

    df.mapInArrow(apply_action, "nothing int").write.format("noop").mode(
        "append"
    ).save()


def require_reachable(spark: SparkSession, paths: Sequence[str]) -> None:
    """Raise unless executors can access each directory, or its nearest existing ancestor."""
    dir_uris = {
        folders.resolve_path(spark, folders.find_nearest_existing_path(spark, path))
        for path in paths
    }

    def check_access(_: Iterator[tuple]) -> None:
        for dir_uri in dir_uris:
            file_system, base = connect(dir_uri)
            if file_system.get_file_info(base).type != fs.FileType.Directory:
                raise OSError(f"Tasks cannot reach the folder {dir_uri}")

    for_each_partition(spark.range(spark.sparkContext.defaultParallelism), check_access)


def list_files(
    spark: SparkSession, root: str, within: Sequence[str] | None = None
) -> DataFrame:
    """List all files under ``root``, even hidden and empty ones, with size and modification time.

    ``within`` limits the listing to the given subdirectories. They are walked in parallel each
    time the result is evaluated. With fewer directories than cores, each directory's entries are
    sharded across several tasks. An entry of "" means ``root`` itself, in which case its
    subdirectories are listed only on the executors.
    """
    root_uri = folders.resolve_path(spark, root)
    subdirs = ["", *folders.subfolders(spark, root)] if within is None else within
    parallelism = spark.sparkContext.defaultParallelism
    n_shards = math.ceil(parallelism / max(len(subdirs), 1))

    def list_shard(
        file_system: fs.FileSystem, base: str, shard_id: int
    ) -> Iterator[fs.FileInfo]:
        subdir = subdirs[shard_id // n_shards]
        selector = fs.FileSelector(posixpath.join(base, subdir), allow_not_found=True)
        for entry in file_system.get_file_info(selector):
            if zlib.crc32(entry.base_name.encode()) % n_shards == shard_id % n_shards:
                yield entry
                if (subdir or within) and not entry.is_file:
                    subtree = fs.FileSelector(
                        entry.path, allow_not_found=True, recursive=True
                    )
                    yield from file_system.get_file_info(subtree)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base = connect(root_uri)
        for (shard_id,) in iter_rows(batches):
            shard_files = (
                info for info in list_shard(file_system, base, shard_id) if info.is_file
            )
            for infos in itertools.batched(shard_files, FILES_PER_BATCH):
                yield pa.record_batch(
                    {
                        "file_path": [
                            posixpath.relpath(info.path, base) for info in infos
                        ],
                        "n_bytes": [info.size for info in infos],
                        "modified_at": [info.mtime for info in infos],
                    }
                )

    return spark.range(0, len(subdirs) * n_shards, 1, parallelism).mapInArrow(
        walk, LISTING_SCHEMA
    )


def with_checksums(paths: DataFrame, root: str) -> DataFrame:
    """Read each ``file_path`` under ``root`` and return it with its ``n_bytes`` and ``sha256``."""
    spark = paths.sparkSession
    root_uri = folders.resolve_path(spark, root)

    def hash_file(file_system: fs.FileSystem, base: str, file_path: str) -> dict:
        digest, n_bytes = hashlib.sha256(), 0
        with file_system.open_input_stream(
            posixpath.join(base, file_path), None
        ) as stream:
            while chunk := stream.read(CHUNK_BYTES):
                digest.update(chunk)
                n_bytes += len(chunk)
        return {
            "file_path": file_path,
            "n_bytes": n_bytes,
            "sha256": digest.hexdigest(),
        }

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base = connect(root_uri)
        for rows in itertools.batched(iter_rows(batches), FILES_PER_BATCH):
            yield pa.RecordBatch.from_pylist(
                [hash_file(file_system, base, *row) for row in rows]
            )

    partitioned_df = paths.select("file_path").repartition(
        spark.sparkContext.defaultParallelism
    )
    return partitioned_df.mapInArrow(
        hash_partition, "file_path string, n_bytes bigint, sha256 string"
    )


def write_text_files(lines: DataFrame, root: str, order: Sequence[str]) -> None:
    """Write each ``line_text`` to its ``file_path`` under ``root``.

    Lines are sorted by ``order`` and streamed out, so no file is ever held in memory. A file is
    renamed into place only once it is complete. A null text creates the file but adds no line.
    """
    root_uri = folders.resolve_path(lines.sparkSession, root)

    def write_partition(rows: Iterator[tuple]) -> None:
        file_system, base = connect(root_uri)
        for file_path, group in itertools.groupby(rows, key=itemgetter(0)):
            line_texts = (text for _, text in group if text is not None)
            _write_lines(file_system, posixpath.join(base, file_path), line_texts)

    sorted_df = lines.repartition("file_path").sortWithinPartitions("file_path", *order)
    for_each_partition(sorted_df.select("file_path", "line_text"), write_partition)


def _write_lines(file_system: fs.FileSystem, path: str, lines: Iterator[str]) -> None:
    parent_dir = posixpath.dirname(path)
    temp_path = posixpath.join(parent_dir, f".draft-{uuid.uuid4().hex}")
    file_system.create_dir(parent_dir)
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        for chunk in itertools.batched(lines, LINES_PER_WRITE):
            stream.write(("\n".join(chunk) + "\n").encode())
    file_system.move(temp_path, path)


def move_files(paths: DataFrame, source: str, target: str) -> None:
    """Move each ``file_path`` from ``source`` to the same relative path under ``target``.

    Existing files are never overwritten. On a collision, the incoming file goes to the first of
    the subdirectories ``delivery-2``, ``delivery-3``, ... in which its relative path is unused.
    """
    source_uri = folders.resolve_path(paths.sparkSession, source)
    target_uri = folders.resolve_path(paths.sparkSession, target)

    def move_partition(rows: Iterator[tuple]) -> None:
        file_system, source_base = connect(source_uri)
        _, target_base = connect(target_uri)
        for (file_path,) in rows:
            source_path = posixpath.join(source_base, file_path)
            if file_system.get_file_info(source_path).is_file:
                target_path = _free_name(file_system, target_base, file_path)
                file_system.create_dir(posixpath.dirname(target_path))
                file_system.move(source_path, target_path)

    n_partitions = paths.sparkSession.sparkContext.defaultParallelism
    for_each_partition(
        paths.select("file_path").repartition(n_partitions, "file_path"), move_partition
    )


def _free_name(file_system: fs.FileSystem, base: str, file_path: str) -> str:
    subdirs = itertools.chain(
        [""], (REDELIVERY_DIR_FORMAT % number for number in itertools.count(2))
    )
    candidates = (posixpath.join(base, subdir, file_path) for subdir in subdirs)
    return next(
        p
        for p in candidates
        if file_system.get_file_info(p).type == fs.FileType.NotFound
    )
