"""Exact Jaccard self-join on word shingles, using grouped prefix filtering.

With shingles in a global order, rarest first, two sets can only be similar if their prefixes
overlap. Documents with the same size and prefix form a *group*. Pairs of groups go through prefix,
size and positional filters, and only those that pass are expanded to their members and verified
(Bouros, Ge and Mamoulis, "Spatio-textual similarity joins", 2012).

The algorithm has five steps, none of which introduces false negatives:

1. Deduplicate documents with identical shingle sets.
2. Count the shingles in a fixed part of the hash range, and prune documents with too many unique
   shingles to reach the threshold. This leaves few candidates without shuffling all shingles.
3. Count the shingles of the remaining documents and sort them by ascending frequency.
4. Run the join in tiles of bounded size, first among documents that share an *anchor* shingle.
   Near-duplicates usually do, so even a very large cluster is connected with linear work.
5. Run the join again wherever a prefix shingle still occurs in more than one component.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    call_function,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    struct,
    xxhash64,
    zeroifnull,
)

from doselake.llm.batches import (
    flatten_list_column,
    concat_ranges,
    row_sums,
    slice_batches,
    lengths_to_starts,
    to_lists,
)
from doselake.llm.components import union_components, find_connected_components
from doselake.llm.tables import select_texts
from doselake.llm.words import build_shingle_sets, split_words
from doselake.operators.joins import Lookup, with_group_aggregates
from doselake.session import defaults, get_shuffle_partitions
from doselake.workspace import materialize, materialize_as_parquet

# Step 2 samples this multiple of the fraction of shingles that may be unmatched (1 - threshold).
PREFILTER_FACTOR = 1.6

# A tile holds two cells. A document's weight is its shingle count plus a constant, which bounds
# both memory and pair count per cell. Cells shrink, down to a minimum size, so every task gets one.
CELL_WEIGHT = 1 << 21
DOCUMENT_WEIGHT = 512
MIN_CELL_DOCUMENTS = 32

# The grouping key used after the first join pass.
GROUP_COLUMNS = ("size", "prefix", "anchor", "component")

# Every step materializes its result, so its shuffle files can be deleted once it finishes.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

ColumnOrArray = Column | np.ndarray


@dataclass(frozen=True)
class JaccardThreshold:
    """A Jaccard threshold stored as a fraction, so rounding never drops a pair exactly on it."""

    above: int
    below: int

    def is_met(self, overlap: ColumnOrArray, size_sum: ColumnOrArray) -> ColumnOrArray:
        """Return whether two sets with this overlap and combined size meet the threshold."""
        return overlap * (self.above + self.below) >= size_sum * self.above

    def least_overlap(self, size: Column) -> Column:
        """Return the minimum number of shingles a set of ``size`` shares with any similar set."""
        return call_function("div", size * self.above + self.below - 1, lit(self.below))


def group_similar_documents(
    docs: DataFrame, n_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Cluster documents (``doc_id``, ``text``) whose shingle sets reach a Jaccard ``threshold``.

    Text is split on ASCII whitespace and only A to Z are lowercased. A text with fewer than
    ``n_words`` words is a single shingle. Shingles are compared by their 64-bit hashes.

    Returns one row per input row with ``doc_id``, ``n_shingles`` and ``component_id`` (the lowest
    id in its connected component). A null or blank text has no shingles and forms a singleton
    component. A row with a null id has no links and no component. Each id must identify one text;
    rows with the same id get the same result. Other columns are ignored, and an empty input returns
    no rows.
    """
    if n_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "A shingle needs a word, and the threshold must be above 0 and at most 1."
        )
    limit = JaccardThreshold(
        *Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
    )
    texts = select_texts(docs)
    with defaults(docs.sparkSession, SHUFFLE_CLEANUP_CONF):
        # Recomputing these shingles costs about as much as materializing them and needs no storage.
        sampled_sets = _build_shingle_sets(
            texts, n_words, share=PREFILTER_FACTOR * (1 - threshold)
        )
        fingerprints = materialize_as_parquet(
            sampled_sets.drop("shingles").hint("rebalance")
        )
        can_link = expr("n_shingles > 0 AND doc_id IS NOT NULL")
        fingerprints, unlinkable = fingerprints.where(can_link), fingerprints.where(
            ~can_link
        )
        by_set = fingerprints.groupBy("digest", "n_shingles")
        distinct_sets = materialize_as_parquet(
            by_set.agg(F.min("doc_id").alias("doc_id"), count("*").alias("n_copies"))
        )
        candidates = _filter_candidates(
            sampled_sets.where(can_link), distinct_sets, limit
        )
        candidate_lookup = Lookup.of(candidates, ["doc_id"], "n_copies")
        sets = _sort_shingles_by_frequency(
            _build_shingle_sets(candidate_lookup.attach(texts, "left_semi"), n_words),
            limit,
        )

        anchor_links = _join_by_anchor(
            sets.withColumn("component", col("doc_id")), limit
        )
        anchor_components = materialize(
            find_connected_components(anchor_links, "doc_id")
        )
        labeled_sets = sets.join(anchor_components, "doc_id", "left")
        cross_links = _join_across_components(
            materialize_as_parquet(
                labeled_sets.withColumn("component", coalesce("component_id", "doc_id"))
            ),
            limit,
        )
        components = find_connected_components(
            cross_links.union(anchor_components), "doc_id"
        )

        digest_components = (
            distinct_sets.join(components, "doc_id", "left")
            .where("n_copies > 1 OR component_id IS NOT NULL")
            .select(
                "digest", "n_copies", coalesce("component_id", "doc_id").alias("lowest")
            )
        )
        members = Lookup.large(digest_components, ["digest"], "n_copies").attach(
            fingerprints, "left"
        )
    all_docs = members.unionByName(unlinkable, allowMissingColumns=True)
    return all_docs.select(
        "doc_id", "n_shingles", coalesce("lowest", "doc_id").alias("component_id")
    )


def _build_shingle_sets(
    texts: DataFrame, n_words: int, share: float = 1.0
) -> DataFrame:
    """Return each set's size, digest and ``shingles`` in the lowest ``share`` of the hash range."""
    max_hash = min(int(share * 2**64), 2**64 - 1)

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingles, sizes = build_shingle_sets(split_words(batch["text"]), n_words)
            shingle_sets = np.split(shingles, lengths_to_starts(sizes)[1:])
            is_sampled = shingles <= max_hash
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": sizes,
                    "digest": [
                        xxhash.xxh3_128_digest(shingle_set)
                        for shingle_set in shingle_sets
                    ],
                    "shingles": to_lists(
                        shingles[is_sampled].view(np.int64), row_sums(is_sampled, sizes)
                    ),
                }
            )

    schema = "doc_id long, n_shingles long, digest binary, shingles array<long>"
    return texts.mapInArrow(shingle_batches, schema)


def _filter_candidates(
    sampled_sets: DataFrame, distinct_sets: DataFrame, limit: JaccardThreshold
) -> DataFrame:
    """Return the lowest ``doc_id`` of each distinct set, unless it has too many unique shingles."""
    duplicated_sets = distinct_sets.where("n_copies > 1").selectExpr(
        "digest", "n_copies", "doc_id AS first"
    )
    annotated = Lookup.of(duplicated_sets, ["digest"], "n_copies").attach(
        sampled_sets, "left"
    )
    unique_shingle_counts = (
        annotated.where("doc_id = coalesce(first, doc_id)")
        .select("doc_id", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("n_holders"))
        .where("n_holders = 1")
        .groupBy("doc_id")
        .agg(count("*").alias("n_alone"))
    )
    size = col("n_shingles")
    return (
        distinct_sets.join(unique_shingle_counts, "doc_id", "left")
        .where(size - zeroifnull("n_alone") >= limit.least_overlap(size))
        .select("doc_id", "n_copies")
    )


def _sort_shingles_by_frequency(
    candidates: DataFrame, limit: JaccardThreshold
) -> DataFrame:
    """Return each set's ``size``, ``anchor`` and the shingles ``shared`` with others, rarest first.

    The anchor is the lowest shingle hash among those with a frequency near the set's median. This
    excludes both document-specific edits and boilerplate common to unrelated documents.
    """
    deduplicated = materialize_as_parquet(
        candidates.groupBy("doc_id").agg(F.max("shingles").alias("shingles"))
    )
    with_size = deduplicated.withColumn("size", F.size("shingles").cast("long"))
    postings = with_size.select("doc_id", "size", explode("shingles").alias("shingle"))
    shared_counts = postings.groupBy("shingle").count().where("count > 1")
    shared_postings = Lookup.large(shared_counts, ["shingle"], "count").attach(postings)
    schema = "doc_id long, size long, shared array<long>, anchor long"
    ranked = shared_postings.groupBy("doc_id").applyInArrow(_rank_shingles, schema)
    eligible = ranked.where(F.size("shared") >= limit.least_overlap(col("size")))
    # The arrays are much smaller than their postings, so use fewer partitions to avoid small files.
    n_files = math.ceil(get_shuffle_partitions(candidates.sparkSession) / 8)
    return materialize_as_parquet(eligible.repartition(n_files, "doc_id"))


def _rank_shingles(postings: pa.Table) -> pa.Table:
    shingles = postings["shingle"].to_numpy()
    counts = postings["count"].to_numpy()
    order = np.lexsort((shingles, counts))
    median = counts[order[len(order) // 2]]
    near_median = shingles[(2 * counts >= median) & (counts <= 2 * median)]
    doc_columns = {name: postings[name][:1] for name in ("doc_id", "size")}
    shared = to_lists(shingles[order], [len(order)])
    return pa.table(
        doc_columns | {"shared": shared, "anchor": near_median.min(keepdims=True)}
    )


def _compute_cell_count(
    n_documents: Column, n_shingles: Column, target_cells: int
) -> Column:
    min_cells = ceil((n_shingles + n_documents * DOCUMENT_WEIGHT) / CELL_WEIGHT)
    return greatest(
        min_cells, least(floor(n_documents / MIN_CELL_DOCUMENTS), lit(target_cells))
    )


def _join_by_anchor(sets: DataFrame, limit: JaccardThreshold) -> DataFrame:
    """Link sets with the same anchor. Its cells form a ring, and adjacent cells share a tile."""
    n_cells = _compute_cell_count(
        count("*"), F.sum("size"), get_shuffle_partitions(sets.sparkSession)
    )
    cell_index = pmod(xxhash64("doc_id"), "n_cells")
    tiles = array_distinct(array(cell_index, (cell_index + 1) % col("n_cells")))
    tiled_sets = with_group_aggregates(sets, ["anchor"], n_cells=n_cells).select(
        "*", lit(0).alias("cell"), explode(tiles).alias("turn")
    )
    return _join_tiles(tiled_sets, ["anchor", "turn"], limit)


def _join_across_components(sets: DataFrame, limit: JaccardThreshold) -> DataFrame:
    """Link components whose prefixes still overlap.

    A shingle's main component (the one with the most documents containing it) need not be compared
    with itself, so the cost is that of comparing the remaining documents with all documents. Groups
    with the same anchor and ``is_main`` flag form a block. Only blocks are paired here; their
    groups are paired within the tiles.
    """
    prefix_length = F.size("shared") - limit.least_overlap(col("size")) + 1
    sets = sets.withColumn("prefix", F.slice("shared", 1, prefix_length.cast("int")))
    sets = sets.withColumn("group", xxhash64(*GROUP_COLUMNS))
    prefix_postings = _find_cross_component_prefixes(sets, limit)

    target_cells = math.isqrt(2 * get_shuffle_partitions(sets.sparkSession))
    n_cells = _compute_cell_count(
        F.sum("n_members"), F.sum(expr("n_members * size")), target_cells
    )
    group_blocks = materialize(
        prefix_postings.select("group", "block", "size", "n_members").distinct()
    )
    block_lookup = Lookup.of(
        group_blocks.groupBy("block").agg(n_cells.alias("n_cells")),
        ["block"],
        "n_cells",
    )
    by_group = block_lookup.attach(group_blocks).groupBy("group")
    blocks_per_group = by_group.agg(
        collect_set(struct("block", "n_cells")).alias("seats"),
        F.max("n_members").alias("n"),
    )
    members = (
        Lookup.of(blocks_per_group, ["group"], "n")
        .attach(sets)
        .select("doc_id", "component", "size", "shared", inline("seats"))
        .withColumn("cell", xxhash64("block", pmod(xxhash64("doc_id"), "n_cells")))
    )

    def explode_and_swap(block_pairs: DataFrame) -> DataFrame:
        """Explode ``block`` into its cells, then swap the ``block`` and ``other`` columns."""
        cell_indices = explode(expr("sequence(0L, n_cells - 1)"))
        cells = block_lookup.attach(block_pairs).withColumn("cell", cell_indices)
        return cells.select("other", xxhash64("block", "cell")).toDF("block", "other")

    tiles = explode_and_swap(
        explode_and_swap(_find_candidate_block_pairs(prefix_postings, limit))
    ).toDF("one", "other")
    tile_cells = tiles.withColumn(
        "cell", explode(array_distinct(array("one", "other")))
    )
    return _join_tiles(members.join(tile_cells, "cell"), ["one", "other"], limit)


def _find_cross_component_prefixes(
    sets: DataFrame, limit: JaccardThreshold
) -> DataFrame:
    """Return one row per group and prefix shingle found in multiple components, with its block."""
    groups = materialize_as_parquet(
        sets.groupBy("group", *GROUP_COLUMNS).agg(count("*").alias("n_members"))
    )
    postings = (
        groups.withColumn(
            "n_shared", F.size("prefix") + limit.least_overlap(col("size")) - 1
        )
        .select("*", posexplode("prefix").alias("place", "shingle"))
        .drop("prefix")
    )
    cross_component_shingles = (
        postings.groupBy("shingle", "component")
        .agg(F.sum("n_members").alias("n_holders"))
        .groupBy("shingle")
        .agg(
            F.max(struct("n_holders", "component")).alias("main"),
            F.sum("n_holders").alias("n_holders"),
        )
        .where("n_holders > main.n_holders")
    )
    return materialize_as_parquet(
        Lookup.large(cross_component_shingles, ["shingle"], "n_holders")
        .attach(postings)
        .withColumn("is_main", expr("component = main.component"))
        .withColumn("block", xxhash64("anchor", "is_main"))
    )


def _find_candidate_block_pairs(
    prefix_postings: DataFrame, limit: JaccardThreshold
) -> DataFrame:
    """Return the pairs (``block``, ``other``) in which some pair of groups may pass the filters."""
    block_stats = prefix_postings.groupBy("shingle", "block", "is_main").agg(
        F.max(expr("n_shared - place")).alias("reach"),
        F.min("size").alias("size"),
        F.min("component").alias("lowest"),
        F.max("component").alias("highest"),
    )
    return (
        block_stats.where("NOT is_main")
        .alias("a")
        .join(block_stats.alias("b"), "shingle")
        .where("least(a.lowest, b.lowest) < greatest(a.highest, b.highest)")
        .where(limit.is_met(least("a.reach", "b.reach"), expr("a.size + b.size")))
        .selectExpr(
            "least(a.block, b.block) AS block", "greatest(a.block, b.block) AS other"
        )
        .distinct()
    )


def _join_tiles(
    dealt: DataFrame, tile: list[str], limit: JaccardThreshold
) -> DataFrame:
    def find_links(rows: pa.Table) -> pa.Table:
        return _link_tile(rows, limit)

    rows = dealt.select(*tile, "cell", "component", "size", "shared")
    # An explicit partition count stops AQE from coalescing tiles that are small but compute-heavy.
    tiles = rows.repartition(get_shuffle_partitions(dealt.sparkSession), *tile).groupBy(
        *tile
    )
    # Deduplicate links found by several tiles. The shuffle also avoids one tiny file per tile.
    return materialize(
        tiles.applyInArrow(find_links, "node long, other long").distinct()
    )


def _link_tile(tile: pa.Table, limit: JaccardThreshold) -> pa.Table:
    """Return a spanning forest of the links between the components in one tile."""
    shingles, lengths = flatten_list_column(tile["shared"])
    vocabulary, shingles = np.unique(shingles, return_inverse=True)
    starts = lengths_to_starts(lengths)
    sizes = tile["size"].to_numpy()
    components, nodes = np.unique(tile["component"].to_numpy(), return_inverse=True)
    roots = np.arange(len(components))
    last_seen_row = np.full(len(vocabulary), -1)

    for row, candidates in _generate_candidates(
        shingles, lengths, sizes, tile["cell"].to_numpy(), limit
    ):
        last_seen_row[shingles[starts[row] : starts[row] + lengths[row]]] = row
        # One link lets us skip the rest of that component, so start with a small batch.
        batch_size = 4
        while len(
            candidates := candidates[roots[nodes[candidates]] != roots[nodes[row]]]
        ):
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            is_shared = (
                last_seen_row[shingles[concat_ranges(starts[batch], lengths[batch])]]
                == row
            )
            overlaps = row_sums(is_shared, lengths[batch])
            linked = nodes[batch[limit.is_met(overlaps, sizes[row] + sizes[batch])]]
            union_components(roots, linked, np.full_like(linked, nodes[row]))
            batch_size *= 4
    is_merged = components != components[roots]
    return pa.table(
        {"node": components[is_merged], "other": components[roots][is_merged]}
    )


def _generate_candidates(
    shingles: np.ndarray,
    lengths: np.ndarray,
    sizes: np.ndarray,
    cells: np.ndarray,
    limit: JaccardThreshold,
) -> Iterator[tuple[int, np.ndarray]]:
    """Filter pairs of groups, then yield each row with its candidates among the preceding rows.

    If the tile has two different cells, only cross-cell pairs are considered.
    """
    prefix_lengths = lengths + (-sizes * limit.above) // limit.below + 1
    groups: dict[tuple, list[int]] = {}
    for row, start in enumerate(lengths_to_starts(lengths)):
        prefix = shingles[start : start + prefix_lengths[row]].tobytes()
        groups.setdefault((sizes[row], prefix, cells[row]), []).append(row)
    members = np.concatenate(list(groups.values()))
    n_members = np.array([len(rows) for rows in groups.values()])
    group_starts = lengths_to_starts(n_members)
    representatives = members[group_starts]
    is_single_cell = (cells == cells[0]).all()

    # Inverted index: one entry per group and prefix shingle, with the suffix length from there.
    n_entries = prefix_lengths[representatives]
    entry_groups = np.repeat(np.arange(len(representatives)), n_entries)
    suffix_lengths = lengths[representatives][entry_groups] - concat_ranges(
        0, n_entries
    )
    keys = shingles[
        concat_ranges(lengths_to_starts(lengths)[representatives], n_entries)
    ]
    index = np.argsort(keys, kind="stable")
    posting_starts = np.searchsorted(keys[index], keys)
    n_preceding = np.argsort(index) - posting_starts

    sizes = sizes[representatives]
    cells = cells[representatives]
    for group, (start, rows) in enumerate(
        zip(lengths_to_starts(n_entries), groups.values())
    ):
        entries = slice(start, start + n_entries[group])
        matches = index[concat_ranges(posting_starts[entries], n_preceding[entries])]
        max_overlap = np.minimum(
            suffix_lengths[matches],
            np.repeat(suffix_lengths[entries], n_preceding[entries]),
        )
        candidate_groups = np.unique(
            entry_groups[
                matches[
                    limit.is_met(
                        max_overlap, sizes[group] + sizes[entry_groups[matches]]
                    )
                ]
            ]
        )
        candidate_groups = candidate_groups[
            is_single_cell | (cells[candidate_groups] != cells[group])
        ]
        candidates = members[
            concat_ranges(group_starts[candidate_groups], n_members[candidate_groups])
        ]
        for row in rows:
            yield row, candidates
            if is_single_cell:
                candidates = np.append(row, candidates)
