"""Document fingerprints from spot signatures (Theobald, Siddharth and Paepcke, 2008).

Articles and other common words occur mostly in prose and rarely in menus or tables. A signature is one of
these anchor words plus the chain of content words that follows it, and a fingerprint is a text's set of
signatures. Sets of very different lengths cannot be similar, so they are partitioned by length and compared
only within the same or adjacent partitions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    coalesce,
    col,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    row_number,
    sha2,
    size,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from quire.llm import arrays
from quire.llm.components import connected_components
from quire.llm.frames import ROW_ID, attach, batched_udf, save, with_row_ids
from quire.operators.skew import skew_join

# Articles and forms of "to be" and "to have" in English, German, French and Spanish.
ANCHORS = """
    a an the is are was were be been has have had
    der die das den dem des ein eine ist sind war hat
    le la les un une du de est sont
    el los las una del es son
"""
# Other function words in those languages. Chains skip both these and the anchors.
STOP_WORDS = """
    and as at by for from in it not of on or that this to with
    als auf für im mit nicht sich und von zu
    au avec dans en et par pas pour que qui sur
    al con lo no para por se su y
"""
_MAX_ANCHOR_DISTANCE = 25
_SIGNATURE_BITS = 48
# Keeps rounding errors from pruning a pair that lies exactly on the threshold.
_EPSILON = 1e-9


@dataclass(frozen=True)
class SpotSigs:
    """Builds signatures from ``chain`` content words after an anchor, taking every ``distance``-th one."""

    chain: int = 2
    distance: int = 1
    anchors: str = ANCHORS
    stop_words: str = STOP_WORDS

    def signatures(self, text: Column | str) -> Column:
        """Return a text's sorted, distinct signature hashes, ignoring case and ASCII punctuation.

        Chains are truncated at the end of the text. A word with no anchor in the preceding 25 words acts as an
        anchor, so lists and other languages also get signatures. Null text or text without words yields an empty set.
        """
        return batched_udf(self._signatures, "array<long>")(text)

    def _signatures(self, texts: pa.Array) -> pa.Array:
        words = _split_words(texts)
        hashes = words.hashes()
        text_ids = arrays.segment_ids(np.diff(words.bounds))
        is_anchor = _is_in_word_list(hashes, self.anchors)
        content_idx = np.append(
            np.flatnonzero(~is_anchor & ~_is_in_word_list(hashes, self.stop_words)),
            len(hashes),
        )
        anchors_before = arrays.lengths_to_offsets(is_anchor)
        is_unanchored = (
            anchors_before[:-1]
            == anchors_before[
                np.maximum(
                    np.arange(len(text_ids)) - _MAX_ANCHOR_DISTANCE,
                    words.bounds[text_ids],
                )
            ]
        )
        anchor_idx = np.flatnonzero(is_anchor | is_unanchored)
        signatures = hashes[anchor_idx]
        text_ids = text_ids[anchor_idx]
        chain_starts = np.searchsorted(content_idx, anchor_idx, "right")
        for step in range(1, self.chain + 1):
            word_idx = content_idx[
                np.minimum(
                    chain_starts + step * self.distance - 1, len(content_idx) - 1
                )
            ]
            in_bounds = word_idx < words.bounds[text_ids + 1]
            signatures[in_bounds] = (
                arrays.mix64(signatures[in_bounds]) + hashes[word_idx[in_bounds]]
            )
        signatures = (signatures >> np.uint64(64 - _SIGNATURE_BITS)).astype(np.int64)
        signatures = signatures[np.lexsort([signatures, text_ids])]
        is_first = arrays.is_run_start(text_ids, signatures)
        return arrays.to_lists(
            signatures[is_first],
            np.searchsorted(text_ids[is_first], np.arange(len(texts) + 1)),
        )


def fingerprint(signatures: Column | str) -> Column:
    """Format a signature set as a string of space-separated hex values."""
    return array_join(transform(signatures, lambda signature: F.hex(signature)), " ")


def length_partition(length: Column, threshold: float) -> Column:
    """Map a set length to a partition index. Sets whose similarity meets ``threshold`` are at most one index apart."""
    return floor(
        log(greatest(length, lit(1))) / -math.log(max(threshold - _EPSILON, _EPSILON))
    )


def jaccard_similarity(
    left: Column | str, right: Column | str, threshold: float = 0.0
) -> Column:
    """Return the Jaccard similarity of two sets: 1 if both are empty, and 0 if it is below ``threshold``.

    The intersection is skipped when the sets' partitions or lengths rule out meeting the threshold.
    """
    min_size = least(size(left), size(right))
    max_size = greatest(size(left), size(right))
    too_far_apart = (
        length_partition(max_size, threshold) - length_partition(min_size, threshold)
        > 1
    )
    intersection_size = size(array_intersect(left, right))
    jaccard = transform(
        array(intersection_size),
        lambda overlap: overlap / (min_size + max_size - overlap),
    )
    similarity = coalesce(
        get(F.filter(jaccard, lambda value: value >= threshold), 0), lit(0.0)
    )
    return (
        when(max_size == 0, 1.0)
        .when(too_far_apart | (min_size < max_size * (threshold - _EPSILON)), 0.0)
        .otherwise(similarity)
    )


def compare_texts(
    df: DataFrame,
    other_cols: dict[str, str],
    threshold: float = 0.8,
    spots: SpotSigs = SpotSigs(),
) -> DataFrame:
    """Fingerprint the ``text`` column and compare it with other text columns in the same row.

    Adds ``fingerprint`` and, for each ``name: column`` in ``other_cols``, ``<name>_fingerprint``,
    ``near_<name>`` (the Jaccard similarity) and ``matches_<name>`` (whether it meets ``threshold``). Nulls are
    treated as empty text, rows are processed independently, and existing columns with those names are replaced.
    """
    signature_cols = {
        f"_quire_set_{name}": column
        for name, column in {"": "text", **other_cols}.items()
    }
    base_col, *comparison_cols = signature_cols
    output_cols = {"fingerprint": fingerprint(base_col)}
    for name, comparison_col in zip(other_cols, comparison_cols):
        output_cols[f"{name}_fingerprint"] = fingerprint(comparison_col)
        output_cols[f"near_{name}"] = jaccard_similarity(base_col, comparison_col)
        output_cols[f"matches_{name}"] = (
            jaccard_similarity(base_col, comparison_col, threshold) >= threshold
        )
    with_signatures = df.withColumns(
        {name: spots.signatures(column) for name, column in signature_cols.items()}
    )
    return with_signatures.withColumns(output_cols).drop(*signature_cols)


def group_similar(
    docs: DataFrame, threshold: float = 0.8, spots: SpotSigs = SpotSigs()
) -> DataFrame:
    """Add ``class_id``: the minimum ID in each component of documents linked by similarity >= ``threshold``.

    No matching pair is missed. Identical signature sets, such as those of duplicate rows or of null and empty
    texts, share a class. See :mod:`quire.llm` for null IDs and column name conflicts.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    docs = with_row_ids(docs)
    signatures = docs.select(ROW_ID, "doc_id", spots.signatures("text").alias("set"))
    signatures = save(
        signatures.withColumn("name", unhex(sha2(fingerprint("set"), 256))),
        "signatures",
    )
    nodes = save(
        signatures.groupBy("name").agg(F.min(ROW_ID).alias("node")), "set_names"
    )
    sets = save(
        signatures.selectExpr(f"{ROW_ID} AS node", "set").join(
            nodes, "node", "left_semi"
        ),
        "sets",
    )
    postings = save(_build_postings(sets, threshold), "postings")

    # The shortest set in a posting list needs the least overlap, so prune entries that cannot match even that set,
    # such as texts that only share a passage. Comparing the rest with it links large duplicate clusters in linear time.
    shortest = F.min(
        struct(col("length").alias("other_length"), col("node").alias("root"))
    ).alias("shortest")
    shortest_sets = postings.groupBy("list").agg(shortest).select("list", "shortest.*")
    candidates = skew_join(postings, shortest_sets, ["list"]).filter(
        _meets_threshold(col("rest"), threshold)
    )
    candidates = save(candidates.drop("other_length"), "led_postings")
    roots = connected_components(_verify_pairs(candidates, sets, threshold))
    roots = connected_components(
        roots.unionByName(
            _verify_pairs(
                _find_candidate_pairs(candidates, roots, threshold), sets, threshold
            )
        )
    )

    set_roots = nodes.join(roots, "node", "left").select(
        "name", coalesce("root", "node").alias("root")
    )
    class_ids = skew_join(
        set_roots,
        signatures.selectExpr(f"{ROW_ID} AS root", "doc_id AS class_id"),
        ["root"],
    )
    return attach(
        docs,
        skew_join(signatures.select(ROW_ID, "name"), class_ids, ["name"]).select(
            ROW_ID, "class_id"
        ),
    ).drop(ROW_ID)


def _build_postings(sets: DataFrame, threshold: float) -> DataFrame:
    """Build posting lists keyed by length partition and rare signature, so any two similar sets share a list.

    With a set's signatures ordered rarest first, ``rest`` counts those from the current one onward. It is an
    upper bound on the overlap with any set that contains none of the rarer signatures.
    """
    exploded = sets.select(
        "node", size("set").alias("length"), explode("set").alias("signature")
    )
    frequency_rank = row_number().over(
        Window.partitionBy("node").orderBy("count", "signature")
    )
    ranked = skew_join(
        exploded, exploded.groupBy("signature").count(), ["signature"]
    ).withColumn("place", frequency_rank)
    prefixes = ranked.filter(
        f"count > 1 AND place <= length - ceil(length * {threshold - _EPSILON}D) + 1"
    )
    partition = length_partition(col("length"), threshold)
    list_keys = array(
        xxhash64("signature", partition), xxhash64("signature", partition + 1)
    )
    return prefixes.select(
        "node",
        "length",
        expr("length - place + 1 AS rest"),
        explode(list_keys).alias("list"),
    )


def _meets_threshold(overlap: Column, threshold: float) -> Column:
    """Check whether sets of ``length`` and ``other_length`` sharing ``overlap`` signatures meet the threshold."""
    return overlap >= (col("length") + col("other_length") - overlap) * (
        threshold - _EPSILON
    )


def _find_candidate_pairs(
    postings: DataFrame, roots: DataFrame, threshold: float
) -> DataFrame:
    """Return each posting list's cross-component pairs that pass the positional filter (Xiao et al., 2008).

    A list's largest component is never joined with itself.
    """
    labeled = (
        postings.drop("root")
        .join(roots, "node", "left")
        .withColumn("part", coalesce("root", "node"))
    )
    labeled = save(labeled.drop("root"), "placed_postings")
    largest = (
        labeled.groupBy("list", "part")
        .count()
        .groupBy("list")
        .agg(F.max(struct("count", "part")).alias("top"))
    )
    outside_largest = skew_join(labeled, largest, ["list"]).filter("part != top.part")
    right = outside_largest.selectExpr(
        "list",
        "node AS root",
        *(f"{c} AS other_{c}" for c in ("part", "length", "rest")),
    )
    pairs = skew_join(labeled, right, ["list"]).filter("part != other_part")
    return pairs.filter(_meets_threshold(least("rest", "other_rest"), threshold))


def _verify_pairs(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    canonical_pairs = pairs.filter("node != root").selectExpr(
        "greatest(node, root) AS node", "least(node, root) AS root"
    )
    pairs = save(canonical_pairs.distinct(), "candidate_pairs")
    pairs_with_sets = skew_join(
        skew_join(pairs, sets, ["node"]),
        sets.toDF("root", "other"),
        ["root"],
        like=pairs,
    )
    return pairs_with_sets.filter(
        jaccard_similarity("set", "other", threshold) >= threshold
    ).select("node", "root")


def _split_words(texts: pa.Array) -> arrays.TokenizedTexts:
    return arrays.TokenizedTexts.split(pc.utf8_lower(texts), arrays.NOT_ALPHANUMERIC)


def _is_in_word_list(hashes: np.ndarray, words: str) -> np.ndarray:
    return pc.is_in(
        hashes, pa.array(_split_words(pa.array([words])).hashes())
    ).to_numpy(zero_copy_only=False)
