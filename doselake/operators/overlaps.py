"""Overlap detection for sets given as (``member``, ``item``) rows, where a member holds items.

A self-join on item would be quadratic in the number of members that hold a popular item. Finding
the groups needs only a star graph per item. To count partners, members with similar items get
adjacent numbers, so an item's holders can be run-length encoded as a few intervals however many
there are. A member's partners are then the union of its items' intervals. All results are exact.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    create_map,
    desc,
    explode,
    get,
    lead,
    lit,
    row_number,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from doselake.operators.fingerprints import compute_fingerprints
from doselake.operators.graphs import connected_components
from doselake.operators.joins import Lookup, with_group_aggregates
from doselake.operators.ordered import RunningAggregate, with_running_aggregates
from doselake.workspace import materialize

# Members are sorted by this many of their most common items. Affects performance, not results.
SIGNATURE_ITEMS = 128


def find_overlap_groups(member_items: DataFrame) -> DataFrame:
    """Return ``first_member``, ``n_members`` and ``n_partners`` per member that shares an item.

    The first two describe its group, the connected component of members linked by shared items.
    Partners are the other members that it directly shares an item with.
    """
    shared = materialize(_find_shared_items(member_items))
    edges = shared.select(
        col("member").alias("node"), col("first_holder").alias("other")
    )
    groups = with_group_aggregates(
        materialize(connected_components(edges)).withColumnRenamed("node", "member"),
        ["component"],
        first_member=F.min("member"),
        n_members=count("*"),
    )
    # Each window partition holds only one row per distinct endpoint of the member's intervals.
    window = Window.partitionBy("member").orderBy("number")
    covered_length = when(
        F.sum("step").over(window) > 0, lead("number").over(window) - col("number")
    )
    partner_counts = (
        run_ends(shared)
        .groupBy("member", "number")
        .agg(F.sum("step").alias("step"))
        .withColumn("covered", covered_length)
        .groupBy("member")
        .agg((F.sum("covered") - 1).alias("n_partners"))
    )
    return groups.join(partner_counts, "member").drop("component")


def _find_shared_items(member_items: DataFrame) -> DataFrame:
    """Return the rows of items with multiple holders, keeping one item per distinct holder set."""
    distinct_pairs = materialize(member_items.select("member", "item").distinct())
    items = (
        compute_fingerprints(
            distinct_pairs, ["item"], col("member"), first_holder=F.min("member")
        )
        .where(col("n_rows") > 1)
        .groupBy(col("n_rows").alias("n_holders"), "fingerprint", "first_holder")
        .agg(F.min("item").alias("item"))
        .drop("fingerprint")
    )
    return Lookup.of(items, ["item"], "n_holders").attach(distinct_pairs)


def run_ends(shared: DataFrame) -> DataFrame:
    """Return the endpoints of the item's holder intervals for each (member, item) row.

    ``step`` is +1 at the ``number`` that starts an interval and -1 at its exclusive end.
    """
    numbered = _assign_member_numbers(shared).attach(shared)
    endpoint_steps = create_map("number", lit(1), col("number") + 1, lit(-1))
    endpoints = (
        numbered.select("item", explode(endpoint_steps).alias("number", "step"))
        .groupBy("item", "number")
        .agg(F.sum("step").alias("step"))
        .where(col("step") != 0)
    )
    return shared.join(materialize(endpoints), "item").select(
        "member", "number", "step"
    )


def _assign_member_numbers(shared: DataFrame) -> Lookup:
    """Assign each member a sequential ``number``, sorting by its items, most common first."""
    item_hash = xxhash64("item")
    rank = row_number().over(
        Window.partitionBy("member").orderBy(desc("n_holders"), item_hash)
    )
    signatures = (
        shared.select("member", rank.alias("rank"), item_hash.alias("mark"))
        .where(col("rank") <= SIGNATURE_ITEMS)
        .groupBy("member")
        .agg(
            sort_array(collect_list(struct("rank", "mark")))["mark"].alias("signature")
        )
        .join(shared.groupBy("member").agg(count("*").alias("n_items")), "member")
    )
    order = ["signature", "n_items", "member"]
    bucket = shiftright(get("signature", 0), 52)
    numbered = with_running_aggregates(
        signatures, [], order, bucket, number=RunningAggregate(F.sum, lit(1))
    )
    return Lookup.of(numbered.drop("signature"), ["member"], "n_items")
