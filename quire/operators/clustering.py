"""Spherical k-means clustering and list assignment for an inverted file (IVF) index.

All operators expect valid vectors in an ``embedding`` column. Each pass aggregates map-side,
so only one partial sum per list and task is shuffled, regardless of list size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr, lit, posexplode

from quire.functions.matchers import iter_query_slices
from quire.functions.vectors import (
    cosine_millionths,
    from_millionths,
    is_valid_vector,
    row_norms,
    to_unit_matrix,
    to_vectors,
)
from quire.operators.skew import is_in_values, top_k_per_key
from quire.sources.storage import materialize

# Centroids are broadcast, so list count times dimension is capped at 128 MiB of doubles.
MAX_CENTROID_VALUES = 2**24
# Spark's pre-shuffle top-k handles at most this many rows per key and task, so more seeds need more rounds.
_SEEDS_PER_ROUND = 1000


@dataclass(frozen=True)
class Centroids:
    """IVF list centroids: ascending ``ids``, each with one unit-length row in ``matrix``.

    If ``parents`` is set, a centroid is only assigned vectors whose ``parent`` column matches its own.
    """

    ids: np.ndarray
    matrix: np.ndarray
    parents: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.ids)

    @property
    def dim(self) -> int:
        return self.matrix.shape[1]

    @classmethod
    def read(cls, table: DataFrame, dim: int) -> Centroids:
        """Load the valid centroids from a ``list_id, centroid`` table."""
        valid_centroids = table.filter(is_valid_vector("centroid", dim)).selectExpr(
            "bigint(list_id)", "centroid"
        )
        rows = valid_centroids.limit(max_lists(dim) + 1).toArrow().sort_by("list_id")
        validate_list_count(len(rows), dim)
        return cls(rows["list_id"].to_numpy(), to_unit_matrix(rows["centroid"], dim))

    def to_frame(self, spark: SparkSession, **columns: np.ndarray) -> DataFrame:
        """Return a ``list_id, centroid`` DataFrame, plus any extra ``columns`` with one value per list."""
        table = pa.table(
            {"list_id": self.ids, "centroid": to_vectors(self.matrix), **columns}
        )
        return spark.createDataFrame(table).coalesce(1)

    def closest(
        self, unit_vectors: np.ndarray, parents: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index of each vector's nearest centroid and their cosine similarity to six decimals."""
        indices = np.empty(len(unit_vectors), np.int64)
        similarities = np.empty(len(unit_vectors))
        for rows in iter_query_slices(len(unit_vectors), len(self)):
            scores = cosine_millionths(unit_vectors[rows], self.matrix)
            if self.parents is not None:
                scores[parents[rows].to_numpy()[:, None] != self.parents] = -np.inf
            indices[rows], similarities[rows] = scores.argmax(axis=1), scores.max(
                axis=1
            )
        return indices, from_millionths(similarities)


@dataclass(frozen=True)
class Clustering:
    """The result of assigning vectors to the ``router`` centroids.

    ``means`` holds each list's normalized mean vector, and ``fit`` is the average cosine similarity
    between a vector and the mean of its list.
    """

    router: Centroids
    means: Centroids
    sizes: np.ndarray
    fit: float


def max_lists(dim: int) -> int:
    return MAX_CENTROID_VALUES // dim


def validate_list_count(k: int, dim: int) -> None:
    if k > max_lists(dim):
        raise ValueError(
            f"an index of dimension {dim} can have {max_lists(dim)} lists, not {k}; ask for fewer"
        )


def assign_lists(
    vectors: DataFrame, centroids: Centroids, *, measured_to: Centroids | None = None
) -> DataFrame:
    """Add the ``list_id`` of the nearest centroid (lowest id on ties) and the cosine ``similarity`` to it.

    Similarities are rounded to six decimals. If ``measured_to`` supplies other centroids for the same lists,
    similarity is computed against those instead, unrounded. Both columns are null if the vector is null
    or there are no centroids.
    """
    if len(centroids) == 0:
        return vectors.withColumns(
            {"list_id": expr("bigint(NULL)"), "similarity": expr("double(NULL)")}
        )
    broadcast = vectors.sparkSession.sparkContext.broadcast(
        (vars(centroids), measured_to and measured_to.matrix)
    )

    @arrow_udf("list_id bigint, similarity double")
    def find_nearest_list(embeddings: pa.Array, parents: pa.Array) -> pa.Array:
        quantizer = Centroids(**broadcast.value[0])
        means = broadcast.value[1]
        not_null = embeddings.is_valid().to_numpy(zero_copy_only=False)
        unit_vectors = to_unit_matrix(embeddings.drop_null(), quantizer.dim)
        indices, similarities = quantizer.closest(
            unit_vectors, parents.filter(not_null)
        )
        if means is not None:
            similarities = np.einsum("ij,ij->i", unit_vectors, means[indices])
        assignments = pa.StructArray.from_arrays(
            [quantizer.ids[indices], similarities], ["list_id", "similarity"]
        )
        return assignments.take(pa.array(np.cumsum(not_null) - 1, mask=~not_null))

    parent = lit(0) if centroids.parents is None else col("parent")
    return (
        vectors.withColumn(
            "_closest", find_nearest_list.asNondeterministic()("embedding", parent)
        )
        .withColumns(
            {name: col(f"_closest.{name}") for name in ("list_id", "similarity")}
        )
        .drop("_closest")
    )


def probe_lists(
    vectors: DataFrame,
    centroids: Centroids,
    n_probe: int,
    *,
    avoid: tuple[str, Mapping[int, object]] | None = None,
    save: bool = False,
) -> DataFrame:
    """Return one row for each of a vector's ``n_probe`` nearest lists, with ``list_id`` and a one-based ``probe`` rank.

    ``avoid`` is a column name and a mapping from list id to value. A list is ranked last for rows with its value.
    ``save`` materializes the selected lists so they are not recomputed each time the result is read.
    """
    if n_probe < 1:
        raise ValueError("n_probe must be positive")
    if len(centroids) == 0:
        return vectors.limit(0).withColumns(
            {"probe": lit(1), "list_id": expr("bigint(NULL)")}
        )
    avoid_col, value_by_list = avoid or (lit(0), {})
    avoid_arrays = np.searchsorted(centroids.ids, list(value_by_list)), np.array(
        list(value_by_list.values())
    )
    broadcast = vectors.sparkSession.sparkContext.broadcast(
        (centroids.ids, centroids.matrix, *avoid_arrays)
    )
    n_lists = len(centroids)
    top_k = min(n_probe, len(centroids))

    @arrow_udf("array<bigint>")
    def find_nearest_lists(embeddings: pa.Array, row_values: pa.Array) -> pa.Array:
        ids, matrix, avoid_indices, avoid_values = broadcast.value
        unit_vectors = to_unit_matrix(embeddings, matrix.shape[1])
        list_ids = np.empty((len(embeddings), top_k), np.int64)
        for rows in iter_query_slices(len(unit_vectors), n_lists):
            distances = -cosine_millionths(unit_vectors[rows], matrix).astype(np.int64)
            distances[:, avoid_indices] += 2**22 * (
                row_values[rows].to_numpy(False)[:, None] == avoid_values
            )
            # Pack (distance, list index) into one integer sort key; the modulo recovers the index.
            sort_keys = np.sort(
                np.partition(distances * n_lists + np.arange(n_lists), top_k - 1)[
                    :, :top_k
                ]
            )
            list_ids[rows] = ids[sort_keys % n_lists]
        return to_vectors(list_ids)

    with_lists = vectors.withColumn(
        "_lists", find_nearest_lists.asNondeterministic()("embedding", avoid_col)
    )
    probes = (materialize(with_lists) if save else with_lists).select(
        "*", posexplode("_lists").alias("probe", "list_id")
    )
    return probes.withColumn("probe", expr("probe + 1")).drop("_lists")


def compute_cluster_stats(vectors: DataFrame, centroids: Centroids) -> Clustering:
    """Compute each list's size and normalized mean in one pass. Empty or zero-sum lists keep their centroid."""
    k, dim = centroids.matrix.shape
    broadcast = vectors.sparkSession.sparkContext.broadcast(vars(centroids))

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Yield this partition's vector sum followed by its member count for each list."""
        quantizer = Centroids(**broadcast.value)
        totals = np.zeros((k, dim + 1))
        for batch in batches:
            unit_vectors = to_unit_matrix(batch["embedding"], dim)
            indices = quantizer.closest(unit_vectors, batch["parent"])[0]
            totals += _sum_by_group(
                indices, np.column_stack([unit_vectors, np.ones(len(unit_vectors))]), k
            )
        cells = np.flatnonzero(totals)
        yield pa.record_batch({"cell": cells, "total": totals.ravel()[cells]})

    totals = np.zeros((k, dim + 1))
    if k:
        inputs = vectors.selectExpr(
            "embedding", "0 AS parent" if centroids.parents is None else "parent"
        )
        cell_sums = (
            inputs.mapInArrow(compute_partial_sums, "cell bigint, total double")
            .groupBy("cell")
            .sum("total")
            .toArrow()
        )
        totals.ravel()[cell_sums[0].to_numpy()] = cell_sums[1].to_numpy()
    broadcast.unpersist()
    sums = totals[:, :dim]
    sizes = totals[:, dim].astype(np.int64)
    means = replace(centroids, matrix=_normalize_rows(sums, centroids.matrix))
    return Clustering(
        centroids, means, sizes, float(row_norms(sums).sum() / max(sizes.sum(), 1))
    )


def refine_centroids(
    vectors: DataFrame, centroids: Centroids, iterations: int
) -> Clustering:
    """Move each centroid to the mean of its members, ``iterations`` times, keeping the list ids."""
    if iterations < 1:
        raise ValueError("iterations must be positive")
    for _ in range(iterations):
        clustering = compute_cluster_stats(vectors, centroids)
        centroids = clustering.means
    return clustering


def k_means(
    vectors: DataFrame,
    id_cols: Sequence[str],
    k: int,
    dim: int,
    seed: int = 0,
    tolerance: float = 1e-3,
) -> Clustering:
    """Fit at most ``k`` clusters with :func:`seed_centroids` and :func:`refine_until_converged`, at any input size."""
    seeds = seed_centroids(
        vectors.withColumn("parent", lit(0)), id_cols, {0: k}, dim, seed
    )
    return refine_until_converged(vectors, replace(seeds, parents=None), tolerance)


def cluster_vectors(
    vectors: DataFrame, id_column: str, k: int, dim: int, seed: int = 0
) -> tuple[DataFrame, Clustering]:
    """Cluster ``vectors`` into at most ``k`` lists, independently of partitioning. Identical vectors share a list.

    Returns each id with its ``list_id`` and its ``similarity`` to that list's mean, and the clustering.
    """
    vectors = materialize(vectors.select(id_column, "embedding"))
    clustering = k_means(vectors, [id_column], k, dim, seed, tolerance=1e-4)
    return (
        assign_lists(vectors, clustering.router, measured_to=clustering.means).drop(
            "embedding"
        ),
        clustering,
    )


def seed_centroids(
    vectors: DataFrame,
    id_cols: Sequence[str],
    k_by_parent: Mapping[int, int],
    dim: int,
    seed: int,
) -> Centroids:
    """Sample ``k_by_parent`` initial centroids for each ``parent``, or all its distinct unit vectors if fewer.

    Each round samples a third of them from all rows, with probability proportional to the squared distance
    to the nearest centroid selected so far (Bahmani et al., 2012). Only the sampled vectors are collected.
    """
    validate_list_count(sum(k_by_parent.values()), dim)
    seeds, remaining = Centroids(np.arange(0), np.empty((0, dim)), np.arange(0)), dict(
        k_by_parent
    )
    per_round = {
        parent: min(max(math.ceil(k / 3), 4), _SEEDS_PER_ROUND)
        for parent, k in k_by_parent.items()
    }
    while remaining:
        quotas = {
            parent: min(count, per_round[parent]) for parent, count in remaining.items()
        }
        assigned = assign_lists(
            vectors.select(*id_cols, "parent", "embedding").filter(
                is_in_values("parent", [*quotas])
            ),
            seeds,
        )
        uniform = f"(xxhash64({', '.join(id_cols)}, {int(seed)}, {len(seeds)}) / pow(2, 64) + 0.5)"
        sampling_key = expr(f"-ln({uniform}) / (1 - coalesce(similarity, 0))")
        candidates = assigned.filter("(similarity < 1) IS NOT FALSE")
        sampled = top_k_per_key(
            candidates, ["parent"], [sampling_key, *id_cols], max(quotas.values())
        )
        sampled = (
            sampled.select("parent", "rank", "embedding").toArrow().sort_by("rank")
        )
        unit_vectors, sampled_parents = (
            to_unit_matrix(sampled["embedding"], dim),
            sampled["parent"].to_numpy(),
        )
        new_seeds = {
            parent: np.unique(unit_vectors[sampled_parents == parent][:quota], axis=0)
            for parent, quota in quotas.items()
        }
        parents = np.append(
            seeds.parents,
            np.repeat(list(new_seeds), [len(matrix) for matrix in new_seeds.values()]),
        )
        seeds = Centroids(
            np.arange(len(parents)),
            np.vstack([seeds.matrix, *new_seeds.values()]),
            parents,
        )
        remaining = {
            parent: n - len(new_seeds[parent])
            for parent, n in remaining.items()
            if 0 < len(new_seeds[parent]) < n
        }
    return seeds


def refine_until_converged(
    vectors: DataFrame, centroids: Centroids, tolerance: float = 1e-3
) -> Clustering:
    """Run Lloyd's algorithm over all rows until an iteration improves the fit by less than ``tolerance``.

    The fit is non-decreasing and bounded by 1, so the loop always terminates.
    """
    if tolerance <= 0:
        raise ValueError("tolerance must be positive")
    clustering = compute_cluster_stats(vectors, centroids)
    while (
        refined := compute_cluster_stats(vectors, clustering.means)
    ).fit - clustering.fit >= tolerance:
        clustering = refined
    return refined


def _sum_by_group(group_indices: np.ndarray, values: np.ndarray, k: int) -> np.ndarray:
    order = np.argsort(group_indices, kind="stable")
    groups, starts = np.unique(group_indices[order], return_index=True)
    sums = np.zeros((k, values.shape[1]))
    sums[groups] = np.add.reduceat(values[order], starts)
    return sums


def _normalize_rows(sums: np.ndarray, fallback: np.ndarray) -> np.ndarray:
    norms = row_norms(sums)[:, None]
    return np.divide(sums, norms, out=fallback.copy(), where=norms > 0)
