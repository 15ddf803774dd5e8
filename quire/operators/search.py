"""Nearest-neighbour search by cosine similarity.

Queries and items store their vectors in an ``embedding`` column; invalid vectors match nothing. Scores are
rounded to six decimal places and ties are broken by the lowest item id, so results do not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    desc,
    expr,
    sort_array,
    struct,
)
from pyspark.sql.types import DoubleType, StructType

from quire.functions.matchers import CosineMatcher, PairFilter
from quire.functions.vectors import (
    cosine_millionths,
    is_valid_vector,
    to_millionths,
    to_unit_matrix,
)
from quire.operators.blocks import BlockJoin
from quire.operators.clustering import Centroids, probe_lists
from quire.operators.skew import join_item_columns, top_k_per_key


@dataclass(frozen=True)
class VectorSearch:
    """Configurable vector search that matches queries to items.

    ``query_id`` and ``item_id`` are the id columns of each side, and ``carry`` lists additional item
    columns to return. ``within`` names a column that must be equal on both sides. ``within`` and ``allow``
    are applied before ranking; to filter only the items, call ``where`` on their DataFrame.
    """

    dim: int
    query_id: Sequence[str] = ("question_id",)
    item_id: Sequence[str] = ("chunk_id",)
    carry: Sequence[str] = ()
    within: str | None = None
    allow: PairFilter | None = None

    def usable_queries(self, queries: DataFrame, own_k: str | None = None) -> DataFrame:
        """Filter to queries with a valid embedding and select the columns needed for search."""
        columns = _unique_names(
            *self.query_id,
            "embedding",
            self.within,
            self.allow and self.allow.query_column,
            own_k,
        )
        return queries.filter(is_valid_vector("embedding", self.dim)).select(columns)

    def usable_items(self, items: DataFrame) -> DataFrame:
        """Filter to items with a valid embedding and select the columns needed for search."""
        columns = _unique_names(
            *self.item_id,
            *self.carry,
            "embedding",
            self.within,
            self.allow and self.allow.item_column,
        )
        return items.filter(is_valid_vector("embedding", self.dim)).select(columns)

    def exact(
        self,
        queries: DataFrame,
        items: DataFrame,
        k: int = 5,
        *,
        own_k: str | None = None,
    ) -> DataFrame:
        """Return the ``k`` nearest items for each query, with ``score`` and a 1-based ``rank``.

        ``own_k`` names a column with a per-query limit, which is capped at ``k``.
        """
        hits = self.ranked(self._candidates(queries, items, k=k, own_k=own_k), k)
        return hits.filter(f"rank <= `{own_k}`").drop(own_k) if own_k else hits

    def above(
        self, queries: DataFrame, items: DataFrame, threshold: float
    ) -> DataFrame:
        """Return all query-item pairs whose ``score`` is at least ``threshold``."""
        return self._candidates(queries, items, threshold=threshold).filter(
            col("score") >= threshold
        )

    def best_groups(
        self, queries: DataFrame, items: DataFrame, group_col: str, k: int = 5
    ) -> DataFrame:
        """Group items by ``group_col`` and return each query's top ``k`` groups, each with its top-scoring item."""
        search = replace(self, item_id=(group_col, *self.item_id))
        candidates = search._candidates(queries, items, k=k, group=group_col)
        best_per_group = top_k_per_key(
            candidates, [*self.query_id, group_col], [desc("score"), *self.item_id], 1
        )
        return search.ranked(best_per_group.drop("rank"), k)

    def probed(
        self,
        queries: DataFrame,
        entries: DataFrame,
        centroids: Centroids,
        n_probe: int,
        k: int = 5,
        *,
        own_k: str | None = None,
    ) -> DataFrame:
        """Run :meth:`exact` over only the ``entries`` in each query's ``n_probe`` nearest inverted lists.

        This is inverted-file (IVF) search (Jégou et al., 2011). Probing every list gives the exact result.
        """
        probes = probe_lists(self.usable_queries(queries, own_k), centroids, n_probe)
        return self.in_lists(probes, entries, k, own_k=own_k)

    def in_lists(
        self,
        probes: DataFrame,
        entries: DataFrame,
        k: int = 5,
        *,
        own_k: str | None = None,
    ) -> DataFrame:
        """Run :meth:`exact` over the lists given in ``probes``, which has one row per query and ``list_id``."""
        if self.within is None:
            return replace(self, within="list_id").exact(
                probes, entries, k, own_k=own_k
            )
        scope_key = expr(f"concat(list_id, ':', `{self.within}`)")
        probes = probes.withColumn("_scope", scope_key)
        entries = entries.withColumn("_scope", scope_key)
        return replace(self, within="_scope").exact(probes, entries, k, own_k=own_k)

    def diverse(
        self, queries: DataFrame, items: DataFrame, k: int = 5, n_candidates: int = 20
    ) -> DataFrame:
        """Select ``k`` diverse results from each query's ``n_candidates`` nearest items.

        Uses maximal marginal relevance (MMR; Carbonell and Goldstein, 1998): each step selects the item that
        maximizes its similarity to the query minus its highest similarity to an already selected item.
        """

        @arrow_udf("array<int>")
        def select_mmr_indices(scores: pa.Array, vectors: pa.Array) -> pa.Array:
            selected = [
                _select_diverse_indices(
                    to_millionths(relevance.values.to_numpy()),
                    to_unit_matrix(candidates.values, self.dim),
                    k,
                )
                for relevance, candidates in zip(scores, vectors)
            ]
            return pa.array(selected, pa.list_(pa.int32()))

        hits = self.exact(queries, items, n_candidates)
        output_cols = [*self.item_id, *self.carry, "score"]
        return (
            join_item_columns(
                hits, items.select(*self.item_id, "embedding"), self.item_id
            )
            .groupBy(*self.query_id)
            .agg(
                sort_array(collect_list(struct(*output_cols, "embedding"))).alias(
                    "_hits"
                )
            )
            .withColumn(
                "_picks",
                select_mmr_indices.asNondeterministic()(
                    "_hits.score", "_hits.embedding"
                ),
            )
            .select(
                *self.query_id, expr("posexplode(transform(_picks, i -> _hits[i]))")
            )
            .select(
                *self.query_id,
                *(f"col.{name}" for name in output_cols),
                expr("pos + 1 AS rank"),
            )
        )

    def ranked(self, candidates: DataFrame, k: int) -> DataFrame:
        """Return the top ``k`` candidates per query by score, with their ``rank``."""
        return top_k_per_key(
            candidates, self.query_id, [desc("score"), *self.item_id], k
        )

    def _candidates(
        self,
        queries: DataFrame,
        items: DataFrame,
        own_k: str | None = None,
        **matcher_kwargs: Any,
    ) -> DataFrame:
        """Return the candidate matches from each block pair. An id column shared by both sides is returned once."""
        query_fields = _unique_names(*self.query_id, own_k)
        item_fields = [
            name
            for name in _unique_names(*self.item_id, *self.carry)
            if name not in query_fields
        ]
        if any(name in query_fields and name != self.within for name in self.item_id):
            raise ValueError("queries and items need id columns of different names")
        queries, items = self.usable_queries(queries, own_k), self.usable_items(items)
        fields = [queries.schema[name] for name in query_fields] + [
            items.schema[name] for name in item_fields
        ]
        schema = StructType(fields).add("score", DoubleType()).toNullable()
        matcher = CosineMatcher(
            self.dim,
            query_fields,
            item_fields,
            self.item_id,
            self.allow,
            own_k=own_k,
            **matcher_kwargs,
        )
        return BlockJoin(
            matcher, schema, self.query_id, self.item_id, 4 * self.dim, self.within
        ).run(queries, items)


def fuse_rankings(
    rankings: dict[str, DataFrame], k: int = 5, rank_constant: int = 60
) -> DataFrame:
    """Combine ``question_id, chunk_id, rank`` DataFrames using reciprocal rank fusion (Cormack et al., 2009).

    A chunk's score is the sum of ``1 / (rank_constant + rank)``. Its rank in each input is returned in a
    column named after that input, which is null if the chunk is absent from it.
    """
    renamed_dfs = [
        hits.selectExpr("question_id", "chunk_id", f"rank AS `{name}`")
        for name, hits in rankings.items()
    ]
    unioned = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), renamed_dfs
    )
    ranks = unioned.groupBy("question_id", "chunk_id").agg(
        *(F.min(name).alias(name) for name in rankings)
    )
    score_sql = " + ".join(
        f"coalesce(1D / ({int(rank_constant)} + `{name}`), 0D)" for name in rankings
    )
    fused = ranks.withColumn("score", expr(f"round({score_sql}, 9)"))
    return top_k_per_key(fused, ["question_id"], [desc("score"), "chunk_id"], k)


def _select_diverse_indices(
    relevance: np.ndarray, unit_vectors: np.ndarray, k: int
) -> list[int]:
    similarities = cosine_millionths(unit_vectors, unit_vectors)
    selected = [int(relevance.argmax())]
    while len(selected) < min(k, len(unit_vectors)):
        mmr_scores = relevance - similarities[selected].max(axis=0)
        mmr_scores[selected] = -np.inf
        selected.append(int(mmr_scores.argmax()))
    return selected


def _unique_names(*names: str | None) -> list[str]:
    return list(dict.fromkeys(name for name in names if name))
