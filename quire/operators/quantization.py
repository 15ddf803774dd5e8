"""Int8 scalar quantization, which stores vectors at a quarter of their float32 size."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc

from quire.functions.vectors import cosine, to_unit_matrix, to_vectors
from quire.operators.search import VectorSearch
from quire.operators.skew import join_item_columns, top_k_per_key


def quantize(entries: DataFrame, dim: int) -> DataFrame:
    """Replace ``embedding``, which must be a valid vector, with int8 ``codes`` and their ``scale``.

    ``code * scale`` reconstructs each element of the unit vector to within ``scale / 2``.
    """

    @arrow_udf("scale double, codes binary")
    def encode(embeddings: pa.Array) -> pa.Array:
        unit_vectors = to_unit_matrix(embeddings, dim)
        scales = np.abs(unit_vectors).max(axis=1) / 127
        codes = np.rint(unit_vectors / scales[:, None]).astype(np.int8)
        packed = pa.Array.from_buffers(
            pa.binary(dim), len(codes), [None, pa.py_buffer(codes)]
        )
        return pa.StructArray.from_arrays(
            [scales, packed.cast(pa.binary())], ["scale", "codes"]
        )

    return (
        entries.withColumn("_compact", encode("embedding"))
        .select("*", "_compact.*")
        .drop("embedding", "_compact")
    )


def unpack_codes(quantized: DataFrame, dim: int) -> DataFrame:
    """Decode ``codes`` into an integer ``embedding``. Cosine similarity is scale-invariant, so no rescaling is needed."""

    @arrow_udf("array<tinyint>")
    def decode(codes: pa.Array) -> pa.Array:
        return to_vectors(
            np.frombuffer(b"".join(codes.to_pylist()), np.int8).reshape(len(codes), dim)
        )

    return quantized.withColumn("embedding", decode.asNondeterministic()("codes"))


def search_quantized(
    search: VectorSearch,
    queries: DataFrame,
    quantized: DataFrame,
    items: DataFrame,
    k: int = 5,
    depth: int = 20,
) -> DataFrame:
    """Retrieve ``depth`` candidates per query from the ``quantized`` vectors and return the top ``k`` by exact ``score``."""
    candidates = search.exact(queries, unpack_codes(quantized, search.dim), depth)
    rescored = (
        join_item_columns(
            candidates,
            items.select(*search.item_id, col("embedding").alias("_item")),
            search.item_id,
        )
        .join(queries.select(*search.query_id, "embedding"), list(search.query_id))
        .withColumn("score", F.round(cosine("embedding", "_item"), 6))
        .select(candidates.columns)
    )
    return top_k_per_key(rescored, search.query_id, [desc("score"), *search.item_id], k)
