"""Read files by detecting their compression from magic bytes rather than the file extension.

Spark's text reader relies on the extension: it treats some as compressed, skips another, and fails
the whole job on one corrupt file. These tasks inspect every file and decompress those that are not
passed to the reader. Lines are handled as bytes, so they match the reader's even if not UTF-8.
"""

import itertools
import posixpath
import re
import sys
from collections import deque
from collections.abc import Iterator, Sequence
from contextlib import suppress

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull
from pyspark.sql.types import StructType

from doselake import folders
from doselake.files import connect, iter_rows

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# File extensions that Spark's readers handle specially.
SPECIAL_SUFFIX_PATTERN = (
    r"(?i)\.(?:_COPYING_|bz2|deflate|gz|gzip|lz4|lzo|snappy|zst|zstd)$"
)

# Magic bytes of each compression format.
CODEC_SIGNATURES = {
    "gzip": rb"\x1f\x8b|\x78[\x01\x9c\xda]",
    "bz2": rb"BZh[1-9](?:1AY&SY|\x17rE8P\x90)",
    "zstd": rb"\x28\xb5\x2f\xfd",
    "lz4": rb"\x04\x22\x4d\x18",
}
# Hadoop's block formats have no magic bytes. They start with a length, whose first byte is zero.
BLOCK_CODECS = {".lz4": "lz4_raw", ".snappy": "snappy"}

DECOMPRESSED_SCHEMA = "file_path string, split bigint, lines array<binary>"

CHUNK_BYTES = 32 * 1024
CHUNKS_PER_BATCH = 256
HEADERS_PER_BATCH = 1000
BYTE_ORDER_MARK = "\ufeff"


def has_special_suffix(path_col: str = "file_path") -> Column:
    """Check whether the extension stops Spark's text reader from reading the file as plain text."""
    return col(path_col).rlike(SPECIAL_SUFFIX_PATTERN)


def read_first_lines(listing_df: DataFrame, root: str) -> DataFrame:
    """Return ``file_path``, ``n_bytes``, ``header`` and ``is_packed`` for each listed file.

    Only the start of a plain file is read. A compressed file is read in full and has a null header
    if it is corrupt. ``is_packed`` is true for files that are compressed or have a special
    extension. Files removed since the listing are skipped.
    """
    resolved_root = folders.resolve_path(listing_df.sparkSession, root)
    arrow_types = {
        "file_path": pa.string(),
        "n_bytes": pa.int64(),
        "header": pa.binary(),
    }
    arrow_schema = pa.schema(arrow_types | {"is_compressed": pa.bool_()})

    def iter_file_metadata(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        file_system, base_path = connect(resolved_root)
        for file_path, n_bytes in iter_rows(batches):
            with suppress(FileNotFoundError):
                yield file_path, n_bytes, *_inspect_file(
                    file_system, posixpath.join(base_path, file_path)
                )

    def inspect_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in itertools.batched(iter_file_metadata(batches), HEADERS_PER_BATCH):
            yield pa.record_batch(list(zip(*rows)), arrow_schema)

    output_schema = (
        "file_path string, n_bytes bigint, header binary, is_compressed boolean"
    )
    return (
        listing_df.select("file_path", "n_bytes")
        .mapInArrow(inspect_partition, output_schema)
        .withColumn("header", col("header").cast("string"))
        .withColumn("is_packed", col("is_compressed") | has_special_suffix())
        .drop("is_compressed")
    )


def decompress_files(
    files_df: DataFrame, root: str, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Read files from ``read_first_lines`` into chunks of ``file_path``, ``split`` and ``lines``.

    A corrupt file yields a single null line. ``passthrough_cols`` are copied to every chunk.
    """
    spark = files_df.sparkSession
    resolved_root = folders.resolve_path(spark, root)
    arrow_types = {
        "file_path": pa.string(),
        "split": pa.int64(),
        "lines": pa.list_(pa.binary()),
    }

    def iter_splits(
        file_system: fs.FileSystem, base_path: str, batch: pa.RecordBatch
    ) -> Iterator[tuple]:
        for file_path, is_corrupt, *passthrough_values in iter_rows([batch]):
            path = posixpath.join(base_path, file_path)
            chunks = _iter_chunks(file_system, path, _detect_codec(file_system, path))
            for split, lines in enumerate(
                [[None]] if is_corrupt else _iter_line_batches(chunks)
            ):
                yield file_path, split, lines, *passthrough_values

    def decompress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        file_system, base_path = connect(resolved_root)
        for batch in batches:
            arrow_schema = pa.schema(
                [*arrow_types.items(), *batch.select(passthrough_cols).schema]
            )
            for rows in itertools.batched(
                iter_splits(file_system, base_path, batch), CHUNKS_PER_BATCH
            ):
                yield pa.record_batch(list(zip(*rows)), arrow_schema)

    repartitioned_df = files_df.repartition(
        spark.sparkContext.defaultParallelism, "file_path"
    )
    input_df = repartitioned_df.select(
        "file_path", isnull("header").alias("is_damaged"), *passthrough_cols
    )
    output_schema = StructType(
        [
            *StructType.fromDDL(DECOMPRESSED_SCHEMA),
            *files_df.select(*passthrough_cols).schema,
        ]
    )
    return input_df.mapInArrow(decompress_partition, output_schema)


def _inspect_file(file_system: fs.FileSystem, path: str) -> tuple[bytes | None, bool]:
    codec = _detect_codec(file_system, path)
    if codec:
        try:
            deque(_iter_chunks(file_system, path, codec), maxlen=0)
        except (OSError, ValueError):
            # If the raw bytes are unreadable too, it is a storage error: fail so the task retries.
            deque(_iter_chunks(file_system, path, None), maxlen=0)
            return None, True
    return (
        next(_iter_line_batches(_iter_chunks(file_system, path, codec)))[0],
        codec is not None,
    )


def _detect_codec(file_system: fs.FileSystem, path: str) -> str | None:
    with file_system.open_input_stream(path, compression=None) as stream:
        magic_bytes = stream.read(16)
    if magic_bytes.startswith(b"\0"):
        return BLOCK_CODECS.get(posixpath.splitext(path)[1])
    return next(
        (
            codec
            for codec, pattern in CODEC_SIGNATURES.items()
            if re.match(pattern, magic_bytes)
        ),
        None,
    )


def _iter_chunks(
    file_system: fs.FileSystem, path: str, codec: str | None
) -> Iterator[bytes]:
    is_block_codec = codec in BLOCK_CODECS.values()
    with file_system.open_input_stream(
        path, compression=None if is_block_codec else codec
    ) as stream:
        if not is_block_codec:
            yield from iter(lambda: stream.read(CHUNK_BYTES), b"")
        while is_block_codec and (decompressed_size := int.from_bytes(stream.read(4))):
            block = stream.read(int.from_bytes(stream.read(4)))
            yield pa.decompress(block, decompressed_size, codec, asbytes=True)


def _iter_line_batches(chunks: Iterator[bytes]) -> Iterator[list[bytes]]:
    """Yield batches of lines, split as Spark's text reader would. Yields at least one line."""
    buffer = [next(chunks, b"").removeprefix(BYTE_ORDER_MARK.encode())]
    for chunk in chunks:
        if b"\n" in buffer[-1] or b"\r" in buffer[-1]:
            # The last line may continue in the next chunk, even if only with the LF of a CRLF.
            *complete_lines, remainder = b"".join(buffer).splitlines(keepends=True)
            buffer = [remainder]
            if complete_lines:
                yield [line.rstrip(b"\r\n") for line in complete_lines]
        buffer.append(chunk)
    yield b"".join(buffer).splitlines() or [b""]
