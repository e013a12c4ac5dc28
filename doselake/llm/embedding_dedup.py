"""Near-duplicate embedding detection: an exact cosine self-join with an int8 prefilter.

Each unit vector is quantized to ``scale * codes`` with int8 codes, and ``error`` is the L2 norm of
the quantization residual. By Cauchy-Schwarz, the cosine similarity of two vectors exceeds the dot
product of their quantized forms by at most ``error_a + error_b + error_a * error_b``. This upper
bound prunes nearly all pairs without dropping any that reach the threshold.

Identical vectors are deduplicated and the distinct vectors are hash-partitioned into blocks. Each
pair of blocks forms a tile, which is first compared using only the quantized codes. The few
remaining candidates are then verified in full precision. A tile returns link counts and a spanning
forest rather than pairs. The number of dot products is still quadratic in the number of distinct
vectors, which is the cost of guaranteeing no false negatives.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_distinct,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)

from doselake.llm.batches import flatten_binary_column, flatten_list_column, to_binaries
from doselake.llm.components import union_components, find_connected_components
from doselake.operators.joins import Lookup, with_group_aggregates
from doselake.session import get_shuffle_partitions
from doselake.workspace import materialize, materialize_as_parquet

MAX_QUANTIZED_VALUE = 127

# Maximum number of values a task holds in one matrix product or one batch of exact pairs.
STRIP_VALUES = 1 << 21

# Candidate pairs are dense if they fill this fraction of the submatrix of their rows and columns.
DENSITY_THRESHOLD = 0.25

TILE_KEY = ["n_dims", "low", "high"]


@dataclass(frozen=True)
class Rounded:
    """Quantized unit vectors: int8 ``codes`` with a per-row ``scale`` and residual ``error``."""

    codes: np.ndarray
    scale: np.ndarray
    error: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> "Rounded":
        """Normalize and quantize the rows of a matrix."""
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        scale = np.abs(unit_vectors).max(axis=1, initial=0) / MAX_QUANTIZED_VALUE
        codes = np.rint(unit_vectors / scale[:, None])
        error = np.linalg.norm(unit_vectors - codes * scale[:, None], axis=1)
        return cls(codes.astype(np.int8), scale, error)

    def possible_pairs(
        self, blocks: np.ndarray, same_block: bool, threshold: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row pairs that may reach ``threshold``, within one block or across two."""
        is_first = blocks == blocks[0]
        left = np.flatnonzero(is_first)
        right = np.flatnonzero(is_first if same_block else ~is_first)
        # float32 matrix routines are the fast way to multiply small integers. The tolerance covers
        # their worst-case rounding error.
        tolerance = (self.codes.shape[1] + 16) * float(np.finfo(np.float32).eps)
        right_codes = self.codes[right].T.astype(np.float32)
        scale = self.scale.astype(np.float32)
        error_margin = (self.error[right] * (1 + self.error.max())).astype(np.float32)
        cutoffs = (threshold - tolerance - self.error).astype(np.float32)
        for rows in np.array_split(left, 1 + len(left) * len(right) // STRIP_VALUES):
            upper_bounds = self.codes[rows].astype(np.float32) @ right_codes
            upper_bounds *= scale[rows, None]
            upper_bounds *= scale[right]
            upper_bounds += error_margin
            left_idx, right_idx = np.divmod(
                np.flatnonzero(upper_bounds >= cutoffs[rows, None]), len(right)
            )
            left_idx = rows[left_idx]
            right_idx = right[right_idx]
            unique_pairs = left_idx < right_idx if same_block else slice(None)
            yield left_idx[unique_pairs], right_idx[unique_pairs]


def link_similar_vectors(
    vectors: DataFrame, threshold: float = 0.9, block_values: int = 1 << 22
) -> DataFrame:
    """Link vectors (``vec_id``, ``embedding``) whose cosine similarity is at least ``threshold``.

    Similarity is computed in double precision. ``block_values`` is the approximate maximum number
    of vector elements per block; larger blocks reduce the shuffle size.

    Returns one row per input row with ``vec_id``, ``n_links`` (the number of other ids it links
    to), ``component_id`` (the lowest id in its connected component) and ``kept`` (whether that id
    is its own). Vectors that are null, empty or zero, or contain a null or non-finite element, are
    never linked, and neither are vectors of different dimensions. A row with a null id has no links
    and no component, and is kept. Each id must identify one vector; rows with the same id get the
    same result. Other columns are ignored, and an empty input returns no rows.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("A cosine lies between -1 and 1.")
    embeddings = vectors.select(
        col("vec_id").cast("long").alias("vec_id"),
        col("embedding").cast("array<double>").alias("embedding"),
    )
    schema = "vec_id long, digest binary, n_dims long, codes binary, scale double, error double"
    quantized = materialize_as_parquet(embeddings.mapInArrow(_quantize_batches, schema))
    distinct_vectors = materialize_as_parquet(
        quantized.where("digest IS NOT NULL")
        .groupBy("digest", "n_dims")
        .agg(
            F.min("vec_id").alias("vec_id"),
            count_distinct("vec_id").alias("n_copies"),
            F.max(struct("codes", "scale", "error")).alias("rounded"),
        )
        .select("digest", "n_dims", "vec_id", "n_copies", "rounded.*")
    )
    candidates = _filter_candidates(
        _assign_tiles(distinct_vectors, block_values), threshold
    )
    links = materialize(
        _verify_candidates(candidates.join(embeddings, "vec_id"), threshold)
    )

    degrees = links.groupBy(col("node").alias("vec_id")).agg(
        F.sum("n_links").alias("n_links")
    )
    linked = (
        distinct_vectors.join(degrees, "vec_id", "left")
        .join(find_connected_components(links, "vec_id"), "vec_id", "left")
        .select(
            "digest",
            "n_copies",
            (zeroifnull("n_links") + col("n_copies") - 1).alias("n_links"),
            coalesce("component_id", "vec_id").alias("lowest"),
        )
        .where("n_links > 0")
    )
    component_id = coalesce("lowest", "vec_id")
    return (
        Lookup.of(linked, ["digest"], "n_copies")
        .attach(quantized.where("digest IS NOT NULL"), "left")
        .unionByName(quantized.where("digest IS NULL"), allowMissingColumns=True)
        .select(
            "vec_id",
            zeroifnull("n_links").alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("vec_id")).alias("kept"),
        )
    )


def _to_scaled_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length vectors, scaling each by a power of two so squaring cannot overflow."""
    matrix = flatten_list_column(embeddings)[0].reshape(len(embeddings), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _quantize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Quantize every vector. Rows that cannot be linked get a null ``digest``."""
    for batch in batches:
        lengths = pc.list_value_length(batch["embedding"]).fill_null(0).to_numpy()
        for n_dims in np.unique(lengths):
            dim_batch = batch.filter(lengths == n_dims)
            matrix = (
                _to_scaled_matrix(dim_batch["embedding"])
                if n_dims
                else np.zeros((len(dim_batch), 1))
            )
            has_id = dim_batch["vec_id"].is_valid().to_numpy(zero_copy_only=False)
            is_valid = has_id & np.isfinite(matrix).all(axis=1) & matrix.any(axis=1)
            quantized = Rounded.of(np.where(is_valid[:, None], matrix, 1.0))
            widths = np.full(len(dim_batch), matrix.shape[1])
            digests = [xxhash.xxh3_128_digest(vector) for vector in matrix]
            yield pa.record_batch(
                {
                    "vec_id": dim_batch["vec_id"],
                    "digest": pa.array(digests, pa.binary(), mask=~is_valid),
                    "n_dims": widths,
                    "codes": to_binaries(quantized.codes.ravel(), widths),
                    "scale": quantized.scale,
                    "error": quantized.error,
                }
            )


def _assign_tiles(distinct_vectors: DataFrame, block_values: int) -> DataFrame:
    """Assign each vector to a ``block`` and replicate it to every tile containing that block."""
    min_blocks = math.isqrt(2 * get_shuffle_partitions(distinct_vectors.sparkSession))
    n_blocks = greatest(ceil(F.sum("n_dims") / block_values), lit(min_blocks))
    return (
        with_group_aggregates(distinct_vectors, ["n_dims"], n_blocks=n_blocks)
        .withColumn("block", pmod(xxhash64("vec_id"), "n_blocks"))
        .withColumn("other", explode(expr("sequence(0L, n_blocks - 1)")))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .select(*TILE_KEY, "block", "vec_id", "n_copies", "codes", "scale", "error")
    )


def _group_by_tile(df: DataFrame) -> GroupedData:
    # An explicit partition count stops AQE from coalescing tiles that are small but compute-heavy.
    return df.repartition(get_shuffle_partitions(df.sparkSession), *TILE_KEY).groupBy(
        *TILE_KEY
    )


def _filter_candidates(tiled_vectors: DataFrame, threshold: float) -> DataFrame:
    """Keep the rows of each tile that belong to at least one candidate pair."""
    output_columns = [*TILE_KEY, "block", "vec_id", "n_copies"]

    def filter_tile(tile: pa.Table) -> pa.Table:
        codes = flatten_binary_column(tile["codes"].combine_chunks(), "i1")[0].reshape(
            len(tile), -1
        )
        quantized = Rounded(codes, tile["scale"].to_numpy(), tile["error"].to_numpy())
        is_candidate = np.zeros(len(tile), bool)
        for left, right in _find_candidate_pairs(tile, quantized, threshold):
            is_candidate[left] = is_candidate[right] = True
        return tile.select(output_columns).filter(is_candidate)

    return _group_by_tile(tiled_vectors).applyInArrow(
        filter_tile, tiled_vectors.select(output_columns).schema
    )


def _verify_candidates(candidates: DataFrame, threshold: float) -> DataFrame:
    """Verify candidate pairs in full precision.

    Returns one row per tile and linked vector (``node``), with its ``n_links`` in that tile and the
    lowest id connected to it there (``other``).
    """

    def verify_tile(tile: pa.Table) -> pa.Table:
        ids, first_indices = np.unique(tile["vec_id"].to_numpy(), return_index=True)
        tile = tile.take(first_indices)
        matrix = _to_scaled_matrix(tile["embedding"])
        n_copies = tile["n_copies"].to_numpy()
        norms = np.linalg.norm(matrix, axis=1)
        roots = np.arange(len(ids))
        n_links = np.zeros(len(ids), np.int64)
        for left, right in _find_candidate_pairs(tile, Rounded.of(matrix), threshold):
            cosines = compute_exact_dot_products(matrix, left, right) / (
                norms[left] * norms[right]
            )
            left = left[cosines >= threshold]
            right = right[cosines >= threshold]
            np.add.at(n_links, left, n_copies[right])
            np.add.at(n_links, right, n_copies[left])
            union_components(roots, left, right)
        return pa.table({"node": ids, "other": ids[roots], "n_links": n_links}).filter(
            n_links > 0
        )

    return _group_by_tile(candidates).applyInArrow(
        verify_tile, "node long, other long, n_links long"
    )


def compute_exact_dot_products(
    matrix: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute full-precision dot products for the row pairs indexed by ``left`` and ``right``.

    Pairs are dense within a cluster of near-duplicates, where a single matrix multiplication is far
    cheaper than gathering two vectors per pair.
    """
    row_mask, column_mask = (
        np.bincount(side, minlength=len(matrix)) > 0 for side in (left, right)
    )
    if len(left) >= DENSITY_THRESHOLD * row_mask.sum() * column_mask.sum():
        products = matrix[row_mask] @ matrix[column_mask].T
        return products[
            (row_mask.cumsum() - 1)[left], (column_mask.cumsum() - 1)[right]
        ]
    n_chunks = 1 + len(left) * matrix.shape[1] // STRIP_VALUES
    chunks = np.array_split(np.stack([left, right]), n_chunks, axis=1)
    return np.concatenate([np.einsum("ij,ij->i", *matrix[pairs]) for pairs in chunks])


def _find_candidate_pairs(
    tile: pa.Table, quantized: Rounded, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    same_block = tile["low"][0] == tile["high"][0]
    return quantized.possible_pairs(tile["block"].to_numpy(), same_block, threshold)
