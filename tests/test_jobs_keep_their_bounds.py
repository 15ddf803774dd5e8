"""Tests that approximate and clustering jobs meet their accuracy and size guarantees."""

import math
from collections import Counter, defaultdict
from hashlib import md5

import numpy as np
import pytest
from pyspark.sql.functions import expr

from quire.operators.learning import Reranker, build_labelled_pairs, with_pair_features
from quire.plans import evaluations, indexes, request_log, searches
from quire.plans.indexes_sql import INDEXED_VECTORS
from quire.sources.tables import load_tables
from quire.sources.versioned import VersionedTable
from tests.brute_force import group_means, mean_similarity, unit_vectors
from tests.support import (
    assert_rows,
    collect_dicts,
    create_df,
    on_all_tables,
    run_sql,
    read_table_rows,
    collect_tuples,
)


def get_list_assignments(data_dir):
    rows = run_sql(INDEXED_VECTORS, data_dir).to_pylist()
    return {
        row["chunk_id"]: row["list_id"] for row in rows if row["status"] == "indexed"
    }


def assert_valid_clustering(rows, vectors, k):
    assignments = {key: cluster for key, cluster, *_ in rows}
    assert (
        len(rows) == len(vectors)
        and assignments.keys() == vectors.keys()
        and set(assignments.values()) <= set(range(k))
    )
    centroids = group_means(vectors, assignments)
    for key, cluster, similarity, *_ in rows:
        assert similarity == pytest.approx(vectors[key] @ centroids[cluster], abs=1e-6)
    cluster_by_vector = {
        vectors[key].tobytes(): cluster for key, cluster in assignments.items()
    }
    assert all(
        cluster_by_vector[vectors[key].tobytes()] == cluster
        for key, cluster in assignments.items()
    )
    in_nearest_cluster = [
        max(centroids, key=lambda other: vectors[key] @ centroids[other]) == cluster
        for key, cluster in assignments.items()
    ]
    assert sum(in_nearest_cluster) >= 0.9 * len(in_nearest_cluster)
    return assignments


def assert_near_neighbours(
    rows, queries, items, k, is_allowed=lambda query, item: True, min_recall=0.9
):
    hits_by_query, n_correct = defaultdict(list), 0
    for query, rank, item, score in sorted(rows):
        hits_by_query[query].append((-score, item))
        assert rank == len(hits_by_query[query]) and is_allowed(query, item)
        assert score == pytest.approx(queries[query] @ items[item], abs=5.1e-7)
    matrix = np.array(list(items.values())).reshape(-1, 64)
    for query, vector in queries.items():
        top_scores = np.sort(
            (matrix @ vector)[[is_allowed(query, item) for item in items]]
        )[-k:]
        assert hits_by_query[query] == sorted(set(hits_by_query[query])) and len(
            hits_by_query[query]
        ) == len(top_scores)
        n_correct += sum(
            -score >= top_scores[0] - 1e-6 for score, _ in hits_by_query[query]
        )
    assert n_correct >= min_recall * len(rows)


@on_all_tables
def test_search_approximate(spark, data_dir):
    queries = unit_vectors(data_dir, "chat_requests")
    items = unit_vectors(data_dir, "source_chunks")
    assert_near_neighbours(
        collect_tuples(searches.search_approximate(spark, data_dir)), queries, items, 5
    )


@on_all_tables
def test_search_with_permissions(spark, data_dir):
    sql = """SELECT DISTINCT request_id, g.folder FROM chat_requests JOIN folder_access g USING (user_id)
             WHERE valid_from <= requested_at AND (valid_to IS NULL OR valid_to > requested_at) AND g.folder NOT NULL"""
    permissions = {tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()}
    folders = {
        row["chunk_id"]: row["folder"]
        for row in read_table_rows(data_dir, "source_chunks")
    }
    rows = collect_tuples(searches.search_with_permissions(spark, data_dir))
    assert all(folders[chunk_id] == folder for _, _, chunk_id, folder, _ in rows)
    queries = unit_vectors(data_dir, "chat_requests")
    items = unit_vectors(data_dir, "source_chunks")
    hits = [(*row[:3], row[4]) for row in rows]
    assert_near_neighbours(
        hits,
        queries,
        items,
        5,
        lambda query, item: (query, folders[item]) in permissions,
        0.95,
    )


@on_all_tables
def test_search_quantized_index(spark, data_dir):
    queries = unit_vectors(data_dir, "eval_questions")
    items = unit_vectors(data_dir, "source_chunks")
    assert_near_neighbours(
        collect_tuples(searches.search_quantized_index(spark, data_dir)),
        queries,
        items,
        5,
    )


@on_all_tables
def test_find_related_chunks(spark, data_dir):
    vectors = unit_vectors(data_dir, "source_chunks")
    doc_ids = {
        row["chunk_id"]: row["doc_id"]
        for row in read_table_rows(data_dir, "source_chunks")
    }
    hits = collect_tuples(searches.find_related_chunks(spark, data_dir))
    assert_near_neighbours(
        hits, vectors, vectors, 3, lambda a, b: doc_ids[a] != doc_ids[b]
    )


@on_all_tables
def test_train_index_centroids(spark, data_dir):
    vectors = unit_vectors(data_dir, "source_chunks")
    assignments = assert_valid_clustering(
        collect_tuples(indexes.train_index_centroids(spark, data_dir)), vectors, 32
    )
    assert (
        not vectors
        or mean_similarity(vectors, assignments)
        >= mean_similarity(vectors, get_list_assignments(data_dir)) + 0.02
    )
    assert_rows(
        indexes.train_index_centroids(spark, data_dir).drop("similarity"),
        assignments.items(),
    )


@on_all_tables
def test_cluster_question_topics(spark, data_dir):
    vectors = unit_vectors(data_dir, "chat_requests")
    rows = collect_tuples(request_log.cluster_question_topics(spark, data_dir))
    topics = assert_valid_clustering(rows, vectors, 20)
    assert (
        not vectors
        or mean_similarity(vectors, topics)
        >= mean_similarity(vectors, dict.fromkeys(vectors, 0)) + 0.2
    )
    examples = {
        topic: key for key, topic, *_ in sorted(rows, key=lambda row: (row[2], -row[0]))
    }
    assert {key for key, *_, is_example in rows if is_example} == set(examples.values())


def check_and_measure_split_gain(spark, data_dir):
    """Validate sub-list sizes and return the gain in mean centroid similarity over round-robin assignment."""
    rows = sorted(collect_tuples(indexes.split_oversized_lists(spark, data_dir)))
    assignments = get_list_assignments(data_dir)
    assert [row[:2] for row in rows] == sorted(assignments.items())
    max_size = math.ceil(len(assignments) / 32)
    clustered = {}
    round_robin = {}
    for list_id, size in Counter(assignments.values()).items():
        members = {
            key: sub_list
            for key, parent_list_id, sub_list in rows
            if parent_list_id == list_id
        }
        sizes = Counter(members.values())
        assert (
            sorted(sizes) == list(range(len(sizes))) and max(sizes.values()) <= max_size
        )
        assert len(sizes) <= (4 * math.ceil(size / max_size) if size > max_size else 1)
        if size > max_size:
            clustered |= {key: (list_id, sub_list) for key, sub_list in members.items()}
            round_robin |= {
                key: (list_id, i % len(sizes)) for i, key in enumerate(members)
            }
    vectors = unit_vectors(data_dir, "source_chunks")
    return (
        mean_similarity(vectors, clustered) - mean_similarity(vectors, round_robin)
        if clustered
        else math.inf
    )


@on_all_tables
def test_split_oversized_lists(spark, data_dir):
    assert check_and_measure_split_gain(spark, data_dir) > 0


def test_split_lists_are_compact(spark, data_dir):
    assert check_and_measure_split_gain(spark, data_dir) >= 0.02


@pytest.mark.xfail(
    reason="known limit: sub-lists of three, from lists of copies and noise, gain less",
    strict=True,
)
def test_split_lists_of_three_vectors_are_compact(spark, odd_data_dir):
    assert check_and_measure_split_gain(spark, odd_data_dir) >= 0.02


@on_all_tables
def test_quantize_index(spark, data_dir):
    vectors = unit_vectors(data_dir, "source_chunks")
    rows = sorted(collect_tuples(indexes.quantize_index(spark, data_dir)))
    assert [row[0] for row in rows] == list(vectors)
    for key, scale, codes_csv in rows:
        codes = np.array([int(code) for code in codes_csv.split(",")])
        assert (
            scale == pytest.approx(np.abs(vectors[key]).max() / 127, rel=1e-12)
            and np.abs(codes).max() == 127
        )
        assert np.abs(codes * scale - vectors[key]).max() <= 0.501 * scale


@on_all_tables
def test_summarize_endpoint_usage(spark, data_dir):
    groups = defaultdict(list)
    for row in {
        row["request_id"]: row for row in read_table_rows(data_dir, "chat_requests")
    }.values():
        folder = "unknown" if row["folder"] is None else row["folder"]
        for key in (
            ("day", str(row["requested_at"].date())),
            ("folder", folder),
            ("all", "all"),
        ):
            groups[key].append(row)
    summary = collect_tuples(request_log.summarize_endpoint_usage(spark, data_dir))
    assert sorted(row[:2] for row in summary) == sorted(groups)
    for level, label, n_requests, n_users, *quantiles in summary:
        rows = groups[level, label]
        exact_n_users = len({row["user_id"] for row in rows} - {None})
        assert n_requests == len(rows) and abs(n_users - exact_n_users) <= max(
            2, 0.05 * exact_n_users
        )
        latencies = np.array(
            [
                r["latency_ms"]
                for r in rows
                if r["status_code"] == 200 and r["latency_ms"] is not None
            ]
        )
        for probability, value in zip((0.5, 0.95, 0.99), quantiles):
            if len(latencies) == 0:
                assert value is None
            else:
                assert value in latencies
                assert (
                    np.mean(latencies < value) <= probability + 0.01
                    and np.mean(latencies <= value) >= probability - 0.01
                )


@on_all_tables
def test_train_reranker_scores_every_labelled_pair(spark, data_dir):
    sql = """
        SELECT question_id, chunk_id, (max(grade) >= 1)::INT, question_id % 5 = 0
        FROM judgments SEMI JOIN eval_questions USING (question_id) SEMI JOIN source_chunks USING (chunk_id)
        WHERE grade IS NOT NULL GROUP BY ALL"""
    scored_df = evaluations.train_reranker(spark, data_dir).filter(
        "probability > 0 AND probability < 1"
    )
    assert_rows(
        scored_df.drop("probability"),
        [row.values() for row in run_sql(sql, data_dir).to_pylist()],
    )


@on_all_tables
def test_rerank_search_hits_reorders_nearest_chunks(spark, data_dir):
    candidates = collect_tuples(searches.search_exact(spark, data_dir, k=50))
    nearest_chunks = {
        (question_id, rank): chunk_id for question_id, rank, chunk_id, _ in candidates
    }
    rows = sorted(collect_tuples(searches.rerank_search_hits(spark, data_dir)))
    assert [row[:2] for row in rows] == sorted(
        key for key in nearest_chunks if key[1] <= 5
    )
    assert all(
        nearest_chunks[question_id, vector_rank] == chunk_id
        for question_id, _, chunk_id, _, vector_rank in rows
    )
    assert rows == sorted(rows, key=lambda row: (row[0], -row[3], row[2]))


def test_reranker_ranks_expected_phrase_first_for_held_out_questions(spark, data_dir):
    judgments_df, questions_df, chunks_df = load_tables(
        spark, data_dir, "judgments", "eval_questions", "source_chunks"
    )
    held_out_filter = "question_id % 2 = 0"
    reranker = Reranker.fit(
        with_pair_features(
            build_labelled_pairs(judgments_df.filter(f"NOT {held_out_filter}")),
            questions_df,
            chunks_df,
            64,
        )
    )
    candidates_df = (
        searches.search_exact(spark, data_dir, k=50)
        .filter(held_out_filter)
        .select("question_id", "chunk_id")
    )

    def get_answerable_questions(hits_df):
        joined_df = hits_df.join(chunks_df, "chunk_id").join(
            questions_df, "question_id"
        )
        return set(
            collect_tuples(
                joined_df.filter("contains(content, expected_phrase)").select(
                    "question_id"
                )
            )
        )

    top_hits_df = reranker.rerank(
        with_pair_features(candidates_df, questions_df, chunks_df, 64), k=1
    )
    assert (
        get_answerable_questions(top_hits_df)
        == get_answerable_questions(candidates_df)
        != set()
    )


def test_reranker_corrects_vector_ranking_errors(spark):
    # Each question's nearest chunk is irrelevant, and the relevant chunk ranks second.
    topics = [md5(bytes([n])).hexdigest() for n in range(40)]
    question_rows = [(n, topic, "en", [1.0, 0.0]) for n, topic in enumerate(topics)]
    chunk_rows = [
        (2 * n + 1, f"on {topic}", "en", [1.0, 0.2 + n / 40])
        for n, topic in enumerate(topics)
    ]
    chunk_rows += [(2 * n, "z" * 35, "en", [1.0, 0.1 + n / 40]) for n in range(40)]
    input_dfs = [
        create_df(
            spark,
            question_rows,
            "question_id bigint, question string, lang string, embedding array<float>",
        ),
        create_df(
            spark,
            chunk_rows,
            "chunk_id bigint, content string, lang string, embedding array<float>",
        ),
    ]
    pairs_df = spark.range(80).selectExpr(
        "id DIV 2 AS question_id", "id AS chunk_id", "int(id % 2) AS label"
    )
    train_df, held_out_df = (
        with_pair_features(pairs_df.filter(f"question_id % 2 = {n}"), *input_dfs, 2)
        for n in (0, 1)
    )
    nearest_labels_df = held_out_df.groupBy("question_id").agg(
        expr("max_by(label, features[0])")
    )
    assert {label for _, label in collect_tuples(nearest_labels_df)} == {0}
    assert_rows(
        Reranker.fit(train_df).rerank(held_out_df, k=1).select("label"), [(1,)] * 20
    )


def test_saved_reranker_is_accurate_on_held_out_questions(spark, data_dir, tmp_path):
    scored_df = evaluations.train_reranker(spark, data_dir, out=str(tmp_path))
    held_out_rows = collect_dicts(scored_df.filter("held_out"))
    labels, probabilities = (
        np.array([row[name] for row in held_out_rows])
        for name in ("label", "probability")
    )
    base_rate = scored_df.filter("NOT held_out").selectExpr("avg(label)").first()[0]
    log_loss, baseline_loss = (
        -np.log(np.where(labels, p, 1 - p)).mean() for p in (probabilities, base_rate)
    )
    roc_auc = (probabilities[labels == 1, None] > probabilities[labels == 0]).mean()
    assert (
        len(held_out_rows) >= 100
        and log_loss <= 0.8 * baseline_loss
        and roc_auc >= 0.75
    )

    properties = VersionedTable(spark, str(tmp_path)).properties()
    assert properties["log_loss"] == pytest.approx(log_loss) and properties[
        "roc_auc"
    ] == pytest.approx(roc_auc, abs=0.01)
    questions_df, chunks_df = load_tables(
        spark, data_dir, "eval_questions", "source_chunks"
    )
    pairs_df = with_pair_features(
        scored_df.drop("probability"), questions_df, chunks_df, 64
    )
    assert_rows(
        Reranker.load(properties["model_path"]).score(pairs_df),
        collect_tuples(scored_df),
    )
    reranked_df = searches.rerank_search_hits(spark, data_dir, trained=str(tmp_path))
    joined_df = reranked_df.join(
        scored_df.withColumnRenamed("probability", "at_training"),
        ["question_id", "chunk_id"],
    )
    assert_rows(joined_df.selectExpr("max(abs(probability - at_training))"), [(0.0,)])
