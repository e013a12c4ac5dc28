"""Connected components of a similarity join, without materializing the matching pairs.

Each task merges the pairs in its tile immediately and emits only a spanning forest, which has fewer
edges than the tile has rows no matter how similar they are. Spark then merges all the forests.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from doselake.operators.graphs import connected_components
from doselake.operators.joins import with_group_aggregates


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union ``left`` and ``right`` pairwise; ``roots`` maps each node to its component's minimum."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots[:] = grandparents


def find_connected_components(edges_df: DataFrame, key: str) -> DataFrame:
    """Return each id in the edges (``node``, ``other``) as ``key``, with its component's lowest id."""
    labels_df = connected_components(edges_df)
    components_df = with_group_aggregates(
        labels_df, ["component"], component_id=F.min("node")
    )
    return components_df.select(col("node").alias(key), "component_id")
