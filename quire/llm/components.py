"""Local (in-memory) and distributed connected components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, count

from quire.llm.frames import save
from quire.operators.skew import skew_join


def build_star_edges(src: np.ndarray, dst: np.ndarray) -> dict[str, np.ndarray]:
    """Return edges from each non-root ``node`` to the smallest node in its component, preserving connectivity."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    root = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
    is_leaf = root != np.arange(len(nodes))
    return {"node": nodes[is_leaf], "root": nodes[root[is_leaf]]}


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots get no row of their own.

    Each edge must point from a ``node`` to a smaller ``root``. Large-star and small-star steps alternate until
    every component is a star (Kiveris et al., 2014). High-degree nodes are salted, and each iteration is
    materialized.
    """
    edges = save(edges.select("node", "root").distinct(), "links")
    while not _is_star_forest(edges):
        parents = (
            edges.groupBy("node")
            .agg(F.min("root").alias("least"))
            .withColumnRenamed("node", "root")
        )
        large_star = skew_join(edges, parents, ["root"], "left").select(
            "node", coalesce("least", "root").alias("root")
        )
        min_roots = large_star.groupBy("node").agg(F.min("root").alias("least"))
        joined = skew_join(large_star, min_roots, ["node"], like=edges)
        edges = save(
            joined.selectExpr(
                "if(root = least, node, root) AS node", "least AS root"
            ).distinct(),
            "links",
        )
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, leads)")
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("degree"), bool_or("leads").alias("leads")
    )
    return degrees.filter("leads AND degree > 1").isEmpty()
