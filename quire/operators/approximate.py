"""Approximate nearest neighbour search between large tables using inverted lists (IVF), and recall evaluation."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    explode,
    expr,
    try_divide,
    xxhash64,
)
from pyspark.sql.types import StructType

from quire.functions.matchers import (
    CosineMatcher,
    may_reach_threshold,
    iter_query_slices,
)
from quire.functions.vectors import MILLION, to_unit_matrix
from quire.operators.blocks import split_by_key
from quire.operators.clustering import Centroids, assign_lists, k_means, probe_lists
from quire.operators.search import VectorSearch
from quire.operators.shards import Shards
from quire.operators.skew import top_k_per_key
from quire.sources.storage import materialize

# Number of lists probed in the first pass to estimate each query's nearest neighbour distances.
_INITIAL_PROBES = 2


def search_approximately(
    search: VectorSearch,
    queries: DataFrame,
    items: DataFrame,
    k: int = 5,
    *,
    reach: float | None = None,
    n_lists: int | None = None,
) -> DataFrame:
    """Return ``k`` approximate nearest neighbours per query, provided that many exist. Scores are exact.

    Items are clustered into ``n_lists`` inverted lists, by default the square root of the item count. Probing is
    adaptive: each query searches its closest lists, then any list whose boundary is within ``reach`` times the
    distance to its k-th hit. A ``reach`` of 1 gives full recall. The default, ``1.25 / sqrt(dim)``, slightly
    exceeds the typical projection of a randomly oriented neighbour's offset toward a given boundary.
    """
    queries = materialize(search.usable_queries(queries))
    items = materialize(_drop_excess_duplicates(search, search.usable_items(items), k))
    if (n_items := items.count()) == 0:
        return search.exact(queries, items, k)
    centroids = k_means(
        items, search.item_id, n_lists or math.isqrt(n_items), search.dim
    ).means
    entries = materialize(assign_lists(items, centroids).drop("similarity"))

    id_cols = list(search.query_id)
    initial_probes = probe_lists(
        queries,
        centroids,
        _INITIAL_PROBES,
        avoid=_find_excluded_lists(search, entries),
        save=True,
    )
    hits = materialize(search.in_lists(initial_probes, entries, k))
    query_state = queries.join(
        initial_probes.groupBy(id_cols).agg(collect_list("list_id").alias("_probed")),
        id_cols,
    )
    query_state = query_state.join(
        hits.filter(f"rank = {k}").select(*id_cols, col("score").alias("_bar")),
        id_cols,
        "left",
    )
    reach = 1.25 / math.sqrt(search.dim) if reach is None else reach
    hits = hits.drop("rank")
    additional_hits = _search_unprobed_lists(
        search, query_state, entries, centroids, reach, k, hits.schema
    )
    return search.ranked(hits.unionByName(additional_hits), k)


def _search_unprobed_lists(
    search: VectorSearch,
    queries: DataFrame,
    entries: DataFrame,
    centroids: Centroids,
    reach: float,
    k: int,
    schema: StructType,
) -> DataFrame:
    """Return the top ``k`` hits per query and shard scoring at least ``_bar``, from candidate lists not in ``_probed``.

    The number of candidate lists per query grows with the index, so each task computes them locally instead of
    materializing them as rows.
    """
    shards = Shards.of(entries, centroids)
    centroids_bc = queries.sparkSession.sparkContext.broadcast(centroids.matrix)
    id_cols = list(search.query_id)
    within = search.within
    columns = schema.names
    item_fields = [name for name in columns if name not in (*id_cols, "score")]
    matcher = CosineMatcher(
        search.dim,
        [*id_cols, "_row", "_bar"],
        item_fields,
        search.item_id,
        search.allow,
        k,
    )

    def search_shard(
        query_batch: pa.Table, lists: dict[int, pa.Table]
    ) -> list[pa.RecordBatch]:
        vectors, thresholds = (
            to_unit_matrix(query_batch["embedding"], matcher.dim),
            query_batch["_bar"].to_numpy(),
        )
        closest = centroids_bc.value[query_batch["_closest"].to_numpy()]
        centres = centroids_bc.value[list(lists)]
        slices = iter_query_slices(len(vectors), len(lists))
        list_mask = np.vstack(
            [
                _candidate_list_mask(
                    vectors[s], thresholds[s], closest[s], centres, reach
                )
                for s in slices
            ]
        )
        probed, vectors = query_batch["_probed"].combine_chunks(), vectors.astype(
            np.float32
        )
        query_indices = probed.value_parent_indices().to_numpy()
        probed = probed.flatten().to_numpy()
        query_batch = query_batch.drop_columns("_probed").append_column(
            "_row", pa.array(np.arange(len(query_batch)))
        )
        hits = []
        for (list_id, items), mask in zip(lists.items(), list_mask.T):
            mask[query_indices[probed == list_id]] = False
            candidate_queries = query_batch.take(
                np.flatnonzero(mask)[
                    may_reach_threshold(vectors[mask], thresholds[mask], items)
                ]
            )
            keys = pc.unique(candidate_queries[within]).drop_null() if within else None
            query_blocks, item_blocks = (
                split_by_key(side, within, keys) for side in (candidate_queries, items)
            )
            for code in query_blocks.keys() & item_blocks.keys():
                for pairs in matcher(query_blocks[code], item_blocks[code]):
                    hits.append(
                        pairs.filter(pc.greater_equal(pairs["score"], pairs["_bar"]))
                    )
            if sum(map(len, hits)) > 4 * k * len(query_batch):
                hits = _top_k_per_query(hits, matcher.item_id, k).to_batches()
        return (
            _top_k_per_query(hits, matcher.item_id, k).select(columns).to_batches()
            if hits
            else []
        )

    routed_queries = _route_queries_to_shards(
        queries.fillna({"_bar": -1.0}), centroids, shards, reach
    )
    return shards.join(
        routed_queries, entries, search_shard, schema, id_cols, search.item_id
    )


def _route_queries_to_shards(
    queries: DataFrame, centroids: Centroids, shards: Shards, reach: float
) -> DataFrame:
    """Return one row per query and ``_shard`` containing a candidate list. ``_closest`` is the query's closest list."""
    centroids_bc = queries.sparkSession.sparkContext.broadcast(centroids.matrix)

    @arrow_udf("_closest bigint, _place bigint, _shards array<bigint>")
    def route(embeddings: pa.Array, thresholds: pa.Array) -> pa.Array:
        matrix = centroids_bc.value
        thresholds = thresholds.to_numpy()
        shard_ids = []
        vectors = to_unit_matrix(embeddings, matrix.shape[1])
        centres = matrix[shards.lists]
        closest = np.empty(len(vectors), np.int64)
        list_positions = np.zeros(len(matrix), np.int64)
        list_positions[shards.lists] = np.arange(len(centres))
        for rows in iter_query_slices(len(vectors), len(matrix)):
            closest[rows] = (vectors[rows] @ matrix.T).argmax(axis=1)
            list_mask = _candidate_list_mask(
                vectors[rows], thresholds[rows], matrix[closest[rows]], centres, reach
            )
            shard_ids += map(np.flatnonzero, shards.holding(list_mask))
        fields = [
            closest,
            list_positions[closest],
            pa.array(shard_ids, pa.list_(pa.int64())),
        ]
        return pa.StructArray.from_arrays(fields, ["_closest", "_place", "_shards"])

    routed = materialize(
        queries.withColumn("_route", route.asNondeterministic()("embedding", "_bar"))
    )
    return (
        routed.select(*queries.columns, "_route.*")
        .withColumn("_shard", explode("_shards"))
        .drop("_shards")
    )


def _candidate_list_mask(
    unit_vectors: np.ndarray,
    thresholds: np.ndarray,
    closest: np.ndarray,
    centres: np.ndarray,
    reach: float,
) -> np.ndarray:
    """Return a query-by-list mask of the lists that may contain an item scoring at least the query's threshold."""
    tolerance = 2 / MILLION
    cosines = np.maximum(thresholds - tolerance, 0)[:, None]
    # A list's items lie beyond the hyperplane halfway between its centroid and the query's closest centroid.
    centroid_distances = np.sqrt(np.maximum(2 - 2 * closest @ centres.T, 0))
    similarity_gaps = (
        np.einsum("ij,ij->i", unit_vectors, closest)[:, None] - unit_vectors @ centres.T
    )
    return (
        similarity_gaps * cosines
        <= reach * np.sqrt(1 - cosines**2) * centroid_distances + tolerance
    )


def _top_k_per_query(
    batches: Sequence[pa.RecordBatch], item_id: Sequence[str], k: int
) -> pa.Table:
    """Return the ``k`` highest-scoring pairs for each query, identified by ``_row``."""
    order = [
        ("_row", "ascending"),
        ("score", "descending"),
        *((name, "ascending") for name in item_id),
    ]
    pairs = (
        pa.Table.from_batches(batches)
        .combine_chunks()
        .sort_by(order, null_placement="at_start")
    )
    rows = pairs["_row"].to_numpy()
    return pairs.filter(np.arange(len(rows)) - np.searchsorted(rows, rows) < k)


def probe_recall(
    search: VectorSearch,
    queries: DataFrame,
    entries: DataFrame,
    centroids: Centroids,
    n_probes: Sequence[int],
    k: int = 5,
) -> DataFrame:
    """Compute the mean ``recall`` and mean fraction of entries scanned (``scanned_share``) for each ``n_probe``.

    An exact hit is found whenever its list is probed, so one exact search is enough to evaluate every setting.
    """
    id_cols = list(search.query_id)
    probes = probe_lists(search.usable_queries(queries), centroids, max(n_probes))
    recalls = (
        _exact_hits_by_probe(search, queries, entries, probes, k)
        .groupBy(id_cols)
        .agg(
            *(
                expr(f"count_if(probe <= {n}) / count(*) AS recall_{n}")
                for n in n_probes
            )
        )
    )
    scanned = (
        probes.join(entries.groupBy("list_id").count(), "list_id")
        .groupBy(id_cols)
        .agg(
            *(expr(f"sum(if(probe <= {n}, count, 0)) AS scanned_{n}") for n in n_probes)
        )
    )
    metric_structs = ", ".join(
        f"""struct({n} AS n_probe, count(*) AS n_questions, avg(recall_{n}) AS recall,
                   avg(coalesce(scanned_{n}, 0)) AS scanned)""" for n in n_probes
    )
    return (
        recalls.join(scanned, id_cols, "left")
        .selectExpr(f"array({metric_structs}) AS settings")
        .selectExpr("inline(settings)")
        .withColumn(
            "scanned_share", try_divide("scanned", entries.groupBy().count().scalar())
        )
        .drop("scanned")
    )


def _exact_hits_by_probe(
    search: VectorSearch,
    queries: DataFrame,
    entries: DataFrame,
    probes: DataFrame,
    k: int,
) -> DataFrame:
    """Return the exact hits with the ``probe`` number of their list, or null if the list is not probed."""
    join_keys = [*search.query_id, "list_id"]
    return (
        replace(search, carry=["list_id"])
        .exact(queries, entries, k)
        .join(probes.select(*join_keys, "probe"), join_keys, "left")
    )


def _excludes_one_value(search: VectorSearch) -> bool:
    return search.allow is not None and search.allow.compare is np.not_equal


def _drop_excess_duplicates(
    search: VectorSearch, items: DataFrame, k: int
) -> DataFrame:
    """Drop duplicate vectors that can never rank in the top ``k`` after tie-breaking. Results are unaffected.

    Clustering cannot separate identical vectors, so many duplicates would otherwise produce one oversized list.
    """
    vector_keys = ["_vector", search.within] if search.within else ["_vector"]
    dedup_keys = (
        [*vector_keys, search.allow.item_column] if search.allow else vector_keys
    )
    deduplicated = top_k_per_key(
        items.withColumn("_vector", xxhash64("embedding")),
        dedup_keys,
        search.item_id,
        k,
    )
    if _excludes_one_value(search):
        # With at most k duplicates per value, at least k of the first 2k remain whichever value a query excludes.
        deduplicated = top_k_per_key(deduplicated, vector_keys, search.item_id, 2 * k)
    return deduplicated.select(items.columns)


def _find_excluded_lists(
    search: VectorSearch, entries: DataFrame
) -> tuple[str, dict[int, object]] | None:
    """Find lists whose items all share one value that a query may exclude, e.g. chunks of one very large document."""
    if not _excludes_one_value(search):
        return None
    column = search.allow.item_column
    value_ranges = entries.groupBy("list_id").agg(
        F.min(column).alias("lowest"), F.max(column).alias("highest")
    )
    return search.allow.query_column, dict(
        value_ranges.filter("lowest = highest").select("list_id", "lowest").collect()
    )
