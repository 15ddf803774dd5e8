"""Rebalance an index by clustering oversized inverted lists into sub-lists."""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit

from quire.operators.clustering import (
    Centroids,
    assign_lists,
    validate_list_count,
    refine_until_converged,
    compute_cluster_stats,
    seed_centroids,
)
from quire.operators.skew import get_hot_key_threshold, with_row_number
from quire.sources.storage import materialize


def split_lists(
    entries: DataFrame, centroids: Centroids, sizes: Mapping[int, int], max_size: int
) -> tuple[DataFrame, Centroids]:
    """Split lists, given their current ``sizes``, so that none exceeds ``max_size``.

    An oversized list is clustered into at most three times the minimum number of sub-lists it needs.
    Clusters that are still too large, such as duplicate vectors, are split evenly by row number, giving
    at most four times the minimum. Returns the entries with ``sub_list`` (zero-based within each parent
    list) and a new ``list_id``, along with the centroid of each new list.
    """
    members = entries.withColumnRenamed("list_id", "parent")
    vectors = materialize(members.select("chunk_id", "parent", "embedding"))
    clustering = refine_until_converged(
        vectors, _seed_sublists(vectors, centroids, sizes, max_size)
    )
    parents = clustering.router.parents
    n_splits = np.ceil(clustering.sizes / max_size).astype(np.int64)
    list_offsets = np.cumsum(n_splits) - n_splits
    layout = pa.table(
        {
            "list_id": clustering.router.ids,
            "_size": clustering.sizes,
            "_runs": n_splits,
            "_first_list": list_offsets,
            "_first_of_parent": list_offsets[np.searchsorted(parents, parents)],
        }
    )
    assigned = assign_lists(members, clustering.router)
    assigned = assigned.join(
        broadcast(entries.sparkSession.createDataFrame(layout)), "list_id"
    )
    new_ids = np.arange(n_splits.sum())
    means = np.repeat(clustering.means.matrix, n_splits, axis=0)
    if n_splits.max() == 1:
        assigned = assigned.withColumn("list_id", col("_first_list"))
    else:
        assigned = _split_by_row_number(
            materialize(assigned),
            clustering.sizes.max() > get_hot_key_threshold(entries.sparkSession),
        )
        means = compute_cluster_stats(
            assigned.withColumn("parent", col("list_id")),
            Centroids(new_ids, means, new_ids),
        ).means.matrix
    rebalanced = assigned.selectExpr(
        *entries.columns, "int(list_id - _first_of_parent) AS sub_list"
    )
    return rebalanced, Centroids(new_ids, means)


def _split_by_row_number(assigned: DataFrame, is_skewed: bool) -> DataFrame:
    oversized = with_row_number(
        assigned.filter("_runs > 1"),
        "_number",
        ["list_id"],
        ["similarity", "chunk_id"],
        hot=is_skewed,
    )
    numbered = oversized.unionByName(
        assigned.filter("_runs = 1").withColumn("_number", lit(1))
    )
    return numbered.withColumn(
        "list_id", expr("_first_list + (_number - 1) * _runs DIV _size")
    )


def _seed_sublists(
    members: DataFrame, centroids: Centroids, sizes: Mapping[int, int], max_size: int
) -> Centroids:
    """Return initial centroids per list: the existing one if the list fits ``max_size``, otherwise several new seeds."""
    seeds = {
        parent: centroids.matrix[centroids.ids == parent] for parent in sorted(sizes)
    }
    min_splits = {
        parent: math.ceil(size / max_size)
        for parent, size in sizes.items()
        if size > max_size
    }
    validate_list_count(len(sizes) + 4 * sum(min_splits.values()), centroids.dim)
    seed_counts = {
        parent: max(n_splits, min(3 * n_splits, sizes[parent] // 3))
        for parent, n_splits in min_splits.items()
    }
    sampled = seed_centroids(members, ["chunk_id"], seed_counts, centroids.dim, seed=0)
    seeds |= {
        parent: sampled.matrix[sampled.parents == parent] for parent in seed_counts
    }
    parents = np.repeat(list(seeds), [len(matrix) for matrix in seeds.values()])
    return Centroids(np.arange(len(parents)), np.vstack(list(seeds.values())), parents)
