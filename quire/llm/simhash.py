"""Group near-duplicates by SimHash (Charikar, 2002), using pivot distance tables to find matching pairs.

By the triangle inequality, if two fingerprints are within Hamming distance ``d``, their distances to any pivot
differ by at most ``d``. A table of distances to fixed pivots therefore prunes most pairs before comparison. To fit
each table in one task, fingerprints are first assigned to size-bounded buckets without losing any matching pair.
"""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, explode, expr, lit

from quire.llm import arrays
from quire.llm.components import connected_components, build_star_edges
from quire.llm.frames import (
    ROW_ID,
    attach,
    join_lookup,
    map_small_groups,
    batched_udf,
    save,
    with_row_ids,
)
from quire.operators.skew import broadcast_if_small

_SEED = 42
_NUM_PIVOTS = 32
_MAX_BUCKET_ROWS = 2048


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash: the bits set in over half of a text's XXH64 shingle hashes, counting repeats.

    Text is split on ASCII whitespace, and only A to Z are lowercased. Text shorter than ``shingle_words``
    words forms a single shingle. Null or blank text yields zero.
    """
    return batched_udf(partial(_compute_fingerprints, shingle_words), "long")(text)


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    *,
    pivots: int = _NUM_PIVOTS,
    bucket_rows: int = _MAX_BUCKET_ROWS,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints at most ``max_distance`` bits apart.

    Adds ``fingerprint``, ``component_id`` (the group's minimum ID) and ``is_first``, which is true for exactly
    one row per group, even with duplicate rows. Null and blank texts are treated as duplicates of each other.
    A group with only null IDs has a null ``component_id``. See :mod:`quire.llm` for column name conflicts.

    The number of ``pivots`` and the bucket size limit ``bucket_rows`` do not affect the result.
    """
    docs = with_row_ids(docs)
    return attach(
        docs, _groups(docs, shingle_words, max_distance, pivots, bucket_rows)
    ).drop(ROW_ID)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the first row of each :func:`group_near_duplicates` group. Text is not shuffled if few rows are dropped."""
    docs = with_row_ids(docs)
    groups = _groups(docs, shingle_words, max_distance, _NUM_PIVOTS, _MAX_BUCKET_ROWS)
    duplicate_ids = save(groups.filter("NOT is_first").select(ROW_ID), "near_copies")
    return docs.join(broadcast_if_small(duplicate_ids), ROW_ID, "left_anti").drop(
        ROW_ID
    )


def _groups(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    pivots: int,
    bucket_rows: int,
) -> DataFrame:
    if (
        shingle_words < 1
        or max_distance < 0
        or pivots < 1
        or bucket_rows < 2**max_distance
    ):
        raise ValueError(
            "shingle_words and pivots must be positive, and bucket_rows at least 2 ** max_distance"
        )
    hashed = save(
        docs.select(
            ROW_ID, "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
        ),
        "fingerprints",
    )
    nodes = save(
        hashed.groupBy("fingerprint").agg(
            F.min(ROW_ID).alias("node"), count("*").alias("n")
        ),
        "distinct",
    )
    buckets = _assign_bounded_buckets(nodes.drop("n"), max_distance, bucket_rows)
    edges = map_small_groups(
        buckets,
        "bucket",
        partial(_find_near_duplicate_edges, max_distance, pivots),
        "node long, root long",
    )

    roots = nodes.join(connected_components(edges), "node", "left").filter(
        "n > 1 OR root IS NOT NULL"
    )
    roots = save(
        roots.select("fingerprint", coalesce("root", "node").alias("root")), "roots"
    )
    root_ids = hashed.selectExpr(f"{ROW_ID} AS root", "doc_id AS root_id").join(
        roots.select("root").distinct(), "root"
    )
    members = join_lookup(
        join_lookup(hashed, roots, ["fingerprint"], "left"),
        save(root_ids, "root_ids"),
        ["root"],
        "left",
    )
    return members.selectExpr(
        ROW_ID,
        "fingerprint",
        "if(root IS NULL, doc_id, root_id) AS component_id",
        f"coalesce(root = {ROW_ID}, true) AS is_first",
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    words = arrays.TokenizedTexts.split(texts)
    word_counts = np.diff(words.bounds)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    shingle_starts = arrays.concat_ranges(words.bounds[:-1], shingle_counts)
    shingle_stops = shingle_starts + np.repeat(
        np.minimum(word_counts, shingle_words), shingle_counts
    )
    text = words.data.tobytes().lower()
    digest = xxhash.xxh64_intdigest
    spans = zip(
        words.starts[shingle_starts].tolist(),
        (words.starts[shingle_stops] - 1).tolist(),
    )
    hashes = np.array(
        [digest(text[start:stop], _SEED) for start, stop in spans], np.uint64
    )

    fingerprints = np.zeros(len(texts), np.uint64)
    non_empty = np.flatnonzero(shingle_counts)
    offsets = arrays.lengths_to_offsets(shingle_counts)[non_empty]
    for bit in np.arange(64, dtype=np.uint64):
        bit_counts = np.add.reduceat((hashes >> bit) & np.uint64(1), offsets)
        fingerprints[non_empty] |= (2 * bit_counts > shingle_counts[non_empty]).astype(
            np.uint64
        ) << bit
    return pa.array(fingerprints.view(np.int64))


def _assign_bounded_buckets(
    fingerprints: DataFrame, max_distance: int, bucket_rows: int
) -> DataFrame:
    """Replicate distinct fingerprints into buckets of at most ``bucket_rows`` so every matching pair shares one.

    The varying bits of an oversized bucket are split into ``max_distance + 1`` blocks. A matching pair must
    agree on at least one block, so block values become the new bucket keys. This repeats until all buckets fit.
    """
    num_blocks = max_distance + 1
    masks_expr = f"""transform(sequence(0, {num_blocks - 1}), block -> aggregate(
        filter(filter(sequence(0, 63), bit -> getbit(varying, bit) = 1), (bit, i) -> i % {num_blocks} = block),
        0L, (mask, bit) -> mask | shiftleft(1L, bit))) AS masks"""
    varying_bits = expr("bit_or(fingerprint) ^ bit_and(fingerprint)").alias("varying")
    pending = fingerprints.withColumn("bucket", lit(0).cast("long"))
    completed = []
    while True:
        bucket_stats = pending.groupBy("bucket").agg(
            count("*").alias("n"), varying_bits
        )
        oversized = save(
            bucket_stats.filter(f"n > {bucket_rows}").selectExpr("bucket", masks_expr),
            "large_buckets",
        )
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, completed, pending)
        with_masks = save(
            join_lookup(pending, oversized, ["bucket"], "left"), "buckets"
        )
        completed.append(with_masks.filter("masks IS NULL").drop("masks"))
        pending = with_masks.select("*", explode("masks").alias("mask")).selectExpr(
            "fingerprint",
            "node",
            "xxhash64(bucket, mask, fingerprint & mask) AS bucket",
        )


def _find_near_duplicate_edges(
    max_distance: int, pivots: int, batch: pa.RecordBatch
) -> pa.RecordBatch:
    """Return edges connecting the near-duplicates in each bucket, using fewer edges than there are fingerprints."""
    fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
    pivot_hashes = arrays.mix64(np.arange(1, pivots + 1, dtype=np.uint64))
    distances = np.bitwise_count(fingerprints[:, None] ^ pivot_hashes).astype(np.int8)
    # Sort by bucket and distance to the first pivot so that each row's candidates immediately follow it.
    sort_key = (
        np.cumsum(arrays.is_run_start(batch["bucket"].to_numpy())) * 256
        + distances[:, 0]
    )
    order = np.argsort(sort_key)
    sort_key = sort_key[order]
    distances = distances[order]
    fingerprints = fingerprints[order]
    nodes = batch["node"].to_numpy()[order]
    window_sizes = np.searchsorted(
        sort_key, sort_key + max_distance, "right"
    ) - np.arange(len(sort_key))
    rows = np.arange(len(sort_key))
    edges = [np.empty((2, 0), np.int64)]
    for offset in range(1, window_sizes.max()):
        rows = rows[window_sizes[rows] > offset]
        candidates = rows[
            np.abs(distances[rows] - distances[rows + offset]).max(axis=1)
            <= max_distance
        ]
        matches = candidates[
            np.bitwise_count(
                fingerprints[candidates] ^ fingerprints[candidates + offset]
            )
            <= max_distance
        ]
        edges.append(nodes[[matches, matches + offset]])
    return pa.record_batch(build_star_edges(*np.concatenate(edges, axis=1)))
