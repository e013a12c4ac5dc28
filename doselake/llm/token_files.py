"""On-disk storage for token ids, Huffman-coded by their corpus-wide frequencies.

A token directory holds three Parquet tables, so Spark's writers can commit it on any file system:

``documents``
    One file per ``part``, sorted by ``doc_id`` within and across parts. Each row has the document's
    ``n_tokens``, its token ``offset`` within the part, its encoded ids (``bits``, most significant
    bit first) and the bit offsets of its blocks (``checkpoints``).
``parts``
    The global token offset (``start``) of each ``part``: the total tokens in all preceding parts.
``code``
    A single row with the canonical code ``lengths``, in bits, of all token ids and the number of
    ids per block (``block_ids``). It is written last, so it also serves as the completion marker.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id, zeroifnull

from doselake import folders
from doselake.llm import batches as columns
from doselake.llm.batches import MIB, slice_batches
from doselake.llm.bpe import Codec
from doselake.llm.huffman import HuffmanCode, compute_code_lengths
from doselake.llm.tables import select_texts
from doselake.operators.joins import Lookup
from doselake.workspace import materialize_as_parquet

ENCODED_SCHEMA = (
    "doc_id long, part int, n_tokens long, checkpoints array<long>, bits binary"
)
MIN_DOC_ID = -(2**63)

# Encoded ids expand 4x when decoded, so use small row groups to let readers split a part finely.
ROW_GROUP_BYTES = 4 * MIB


def write_token_files(
    docs: DataFrame,
    tokenizer_path: str,
    token_dir: str,
    end_id: int,
    max_bits: int = 18,
    ids_per_block: int = 128,
    part_bytes: int = 64 * MIB,
) -> None:
    """Tokenize documents (``doc_id``, ``text``), append ``end_id``, and write to a new directory.

    Code lengths are capped at ``max_bits``, which bounds the size of the decoding table. A null or
    empty text is stored as just ``end_id``. Rows with a null ``doc_id`` sort first; rows with a
    duplicate ``doc_id`` are all written, ordered by their encoded bits. Other columns are ignored,
    and empty input produces a token directory with no documents.
    """
    spark = docs.sparkSession
    codec = Codec(tokenizer_path)
    vocab_size = max(codec.n_ids, end_id + 1)
    dtype = "<u2" if vocab_size <= 1 << 16 else "<u4"
    tokenized = materialize_as_parquet(
        _tokenize_texts(select_texts(docs), codec, end_id, dtype), compression="zstd"
    )

    counts = _count_token_ids(tokenized, vocab_size, dtype)
    code = HuffmanCode(compute_code_lengths(counts, max_bits), ids_per_block)
    n_parts = max(
        math.ceil(counts @ code.lengths / 8 / part_bytes),
        spark.sparkContext.defaultParallelism,
    )
    # Range-partition only the doc ids, so Spark's sampling pass doesn't encode everything twice.
    partitioned_ids = (
        tokenized.select("doc_id").dropna().repartitionByRange(n_parts, "doc_id")
    )
    max_doc_ids = (
        partitioned_ids.groupBy(spark_partition_id())
        .agg(F.max("doc_id").alias("last"))
        .toArrow()
    )
    upper_bounds = np.sort(max_doc_ids["last"].to_numpy())[:-1]

    part_window = Window.partitionBy("part").orderBy("doc_id", "bits")
    preceding_tokens = F.sum("n_tokens").over(
        part_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    sorted_docs = (
        _encode_documents(tokenized, code, upper_bounds, dtype)
        .repartitionById(n_parts, "part")
        .withColumn("offset", zeroifnull(preceding_tokens))
        .sortWithinPartitions("part", "doc_id", "bits")
    )
    sorted_docs.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(
        f"{token_dir}/documents"
    )

    preceding_parts_window = Window.orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    part_totals = (
        _read_parquet_table(spark, token_dir, "documents")
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("n"))
    )
    part_offsets = part_totals.select(
        "part", zeroifnull(F.sum("n").over(preceding_parts_window)).alias("start")
    )
    part_offsets.write.parquet(f"{token_dir}/parts")
    header = pa.table(
        {"lengths": [code.lengths.astype(np.int8)], "block_ids": [ids_per_block]}
    )
    spark.createDataFrame(header).write.parquet(f"{token_dir}/code")


def read_token_files(
    spark: SparkSession, token_dir: str, packed: bool = False
) -> DataFrame:
    """Read each document's ``doc_id``, global token offset (``start``), ``n_tokens`` and ``ids``.

    ``ids`` is an array or, if ``packed``, a binary column of little-endian uint32 values.
    """
    header = _read_parquet_table(spark, token_dir, "code").first()
    code = HuffmanCode(np.array(header.lengths, np.int64), header.block_ids)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "bits", MIB // 2):
            n_tokens = batch["n_tokens"].to_numpy()
            checkpoints, _ = columns.flatten_list_column(batch["checkpoints"])
            ids = code.decode(
                *columns.flatten_binary_column(batch["bits"]), checkpoints, n_tokens
            )
            to_column = columns.to_binaries if packed else columns.to_lists
            metadata = batch.select(["doc_id", "start", "n_tokens"])
            yield metadata.append_column("ids", to_column(ids.astype("<i4"), n_tokens))

    part_offsets = Lookup.of(
        _read_parquet_table(spark, token_dir, "parts"), ["part"], "part"
    )
    encoded = part_offsets.attach(
        _read_parquet_table(spark, token_dir, "documents")
    ).selectExpr("doc_id", "start + offset AS start", "n_tokens", "checkpoints", "bits")
    ids_type = "binary" if packed else "array<int>"
    return encoded.mapInArrow(
        decode_batches, f"doc_id long, start long, n_tokens long, ids {ids_type}"
    )


def _read_parquet_table(spark: SparkSession, token_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(folders.literal(f"{token_dir}/{table}"))


def _tokenize_texts(
    texts: DataFrame, codec: Codec, end_id: int, dtype: str
) -> DataFrame:
    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in codec.with_ids(batches, n_bytes=32 * MIB):
            ids, lengths = columns.flatten_list_column(batch["ids"])
            ids = np.insert(ids.astype(dtype), np.cumsum(lengths), end_id)
            packed = columns.to_binaries(ids, lengths + 1)
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": packed})

    return texts.mapInArrow(tokenize_batches, "doc_id long, ids binary")


def _count_token_ids(tokenized: DataFrame, vocab_size: int, dtype: str) -> np.ndarray:
    """Count the occurrences of each token id. Each task pre-aggregates to one row per id."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_counts = np.zeros(vocab_size, np.int64)
        for batch in slice_batches(batches, "ids"):
            local_counts += np.bincount(
                columns.flatten_binary_column(batch["ids"], dtype)[0],
                minlength=vocab_size,
            )
        yield pa.record_batch(
            {"id": np.flatnonzero(local_counts), "n": local_counts[local_counts > 0]}
        )

    partial_counts = tokenized.select("ids").mapInArrow(
        count_partition, "id long, n long"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["id"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _encode_documents(
    tokenized: DataFrame, code: HuffmanCode, upper_bounds: np.ndarray, dtype: str
) -> DataFrame:
    """Huffman-encode the documents ahead of the shuffle, and assign each to its ``part``."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "ids", MIB // 4):
            ids, n_tokens = columns.flatten_binary_column(batch["ids"], dtype)
            data, n_bytes, checkpoints = code.encode(ids.astype(np.intp), n_tokens)
            part_ids = np.searchsorted(
                upper_bounds, batch["doc_id"].fill_null(MIN_DOC_ID).to_numpy()
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "part": part_ids.astype(np.int32),
                    "n_tokens": n_tokens,
                    "checkpoints": columns.to_lists(
                        checkpoints, code.n_blocks(n_tokens)
                    ),
                    "bits": columns.to_binaries(data, n_bytes),
                }
            )

    return tokenized.mapInArrow(encode_batches, ENCODED_SCHEMA)
