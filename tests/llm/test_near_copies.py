import random

import pytest

from quire.llm import frames, spotsigs
from quire.llm.components import connected_components
from quire.llm.simhash import group_near_duplicates
from quire.llm.spotsigs import (
    ANCHORS,
    STOP_WORDS,
    SpotSigs,
    compare_texts,
    group_similar,
)
from tests.llm import plain
from tests.llm.corpora import (
    sort_in_corpus_order,
    documents,
    edited,
    sort_rows,
    make_edge_case_documents,
    collect_sorted_columns,
    prose,
    with_null_and_duplicate_ids,
)
from tests.support import collect_dicts, create_df, collect_tuples


def make_near_duplicates(n_docs, n_words=300, max_edits=2):
    """Return (doc_id, text) rows that are near-duplicates of one base text."""
    rng = random.Random(2)
    base_text = prose(rng, n_words)
    return [
        (10_000 + i, edited(rng, base_text, rng.randint(1, max_edits)))
        for i in range(n_docs)
    ]


def check_simhash(spark, rows, max_distance=2, **options):
    rows = sort_in_corpus_order(rows)
    fingerprints = [plain.simhash(text) for _, text in rows]
    roots = plain.find_component_roots(
        len(rows),
        lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance,
    )
    expected = [
        (
            rows[i][0],
            (fingerprints[i] + 2**63) % 2**64 - 2**63,
            rows[root][0],
            root == i,
        )
        for i, root in enumerate(roots)
    ]
    result_df = group_near_duplicates(
        documents(spark, rows), max_distance=max_distance, **options
    )
    assert collect_sorted_columns(
        result_df, "doc_id", "fingerprint", "component_id", "is_first"
    ) == sort_rows(expected)


def reference_spot_signatures(text, chain=2, distance=1):
    words = (text or "").lower().split()
    anchors = set(ANCHORS.split())
    skipped_words = anchors | set(STOP_WORDS.split())
    starts = [
        i
        for i, word in enumerate(words)
        if word in anchors or anchors.isdisjoint(words[max(i - 25, 0) : i])
    ]
    chains = (
        [word for word in words[start + 1 : start + 60] if word not in skipped_words]
        for start in starts
    )
    return {
        (words[start], *following[distance - 1 :: distance][:chain])
        for start, following in zip(starts, chains)
    }


def test_connected_components_of_path_and_star_graphs(spark, split_everything):
    path = random.Random(0).sample(range(40), 40)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])] + [
        (500, leaf) for leaf in range(100, 160)
    ]
    roots = dict(
        collect_tuples(
            connected_components(create_df(spark, edges, "node long, root long"))
        )
    )
    assert roots == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 160), 500], 100
    )


def test_simhash_groups_near_duplicates(spark):
    check_simhash(spark, make_edge_case_documents() + make_near_duplicates(100))


def test_simhash_handles_null_and_duplicate_ids_with_small_buckets(
    spark, split_everything
):
    check_simhash(
        spark,
        with_null_and_duplicate_ids(
            make_edge_case_documents(1) + make_near_duplicates(100)
        ),
        max_distance=3,
        pivots=4,
        bucket_rows=16,
    )


def test_simhash_handles_empty_input(spark):
    check_simhash(spark, [])


@pytest.mark.parametrize("chain, distance", [(2, 1), (3, 2)])
def test_compare_texts_returns_jaccard_similarity_of_spot_signatures(
    spark, chain, distance
):
    rng = random.Random(3)
    texts = [prose(rng, rng.randrange(1, 200), 20) for _ in range(40)] + [
        prose(rng, 30_000)
    ]
    pairs = [(text, edited(rng, text, rng.randrange(12))) for text in texts] + list(
        zip(texts, texts[1:])
    )
    pairs += [
        (None, ""),
        (None, "the cat"),
        ("of x y", "of x z"),
        ("The Cat", "the cat"),
        ("The Cat", "the cat"),
    ]
    pairs_df = documents(spark, pairs, "text string, other string")
    result = collect_dicts(
        compare_texts(pairs_df, {"other": "other"}, spots=SpotSigs(chain, distance))
    )
    assert len(result) == len(pairs)
    for row in result:
        signatures, other_signatures = (
            reference_spot_signatures(row[column], chain, distance)
            for column in ("text", "other")
        )
        assert row["near_other"] == plain.jaccard(signatures, other_signatures) and row[
            "matches_other"
        ] == (row["near_other"] >= 0.8)
        assert len(row["fingerprint"].split()) == len(signatures)
        assert (row["fingerprint"] == row["other_fingerprint"]) == (
            signatures == other_signatures
        )


def check_similarity_classes(spark, rows):
    rows = sort_in_corpus_order(rows)
    signature_sets = [reference_spot_signatures(text) for _, text in rows]
    roots = plain.find_component_roots(
        len(rows),
        lambda a, b: plain.jaccard(signature_sets[a], signature_sets[b]) >= 0.8,
    )
    expected = [(doc_id, rows[root][0]) for (doc_id, _), root in zip(rows, roots)]
    assert collect_sorted_columns(
        group_similar(documents(spark, rows)), "doc_id", "class_id"
    ) == sort_rows(expected)


@pytest.mark.parametrize(
    "rows",
    [
        with_null_and_duplicate_ids(
            make_edge_case_documents() + make_near_duplicates(80, 60, 6)
        ),
        [],
    ],
    ids=["odd", "empty"],
)
def test_group_similar_matches_brute_force_reference(spark, rows):
    check_similarity_classes(spark, rows)


def test_shared_passage_does_not_cause_quadratic_candidate_pairs(spark, monkeypatch):
    def save_spy(df, label):
        saved.append((label, frames.save(df, label)))
        return saved[-1][1]

    rng, saved = random.Random(4), []
    monkeypatch.setattr(spotsigs, "save", save_spy)
    shared_passage = " ".join(f"the p{n} q{n}" for n in range(100))
    unique_prefixes = (
        " ".join(f"the d{doc_id} w{n}" for n in range(rng.randint(10, 25)))
        for doc_id in range(200)
    )
    check_similarity_classes(
        spark,
        [
            (doc_id, f"{prefix} {shared_passage}")
            for doc_id, prefix in enumerate(unique_prefixes)
        ],
    )
    assert sum(df.count() for label, df in saved if label == "candidate_pairs") < 400
