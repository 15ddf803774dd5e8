"""Scalability tests for large and skewed inputs: physical plans, block sizes and hot key distribution."""

import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from quire.functions.matchers import CosineMatcher, PairFilter
from quire.functions.vectors import to_vectors
from quire.operators.approximate import search_approximately
from quire.operators.blocks import BlockJoin
from quire.operators.clustering import k_means, compute_cluster_stats
from quire.operators.search import VectorSearch
from quire.operators.skew import has_hot_key, with_row_number, skew_join
from quire.plans import chunks, searches
from quire.plans.searches_sql import NEAREST_CHUNKS
from quire.session import session_settings
from quire.sources.storage import unique_name
from quire.sources.tables import load_tables
from tests.fakes import CallLog, LoggingEmbedder
from tests.support import (
    assert_matches_sql,
    assert_rows,
    get_physical_plan,
    collect_tuples,
)

N_ROWS = 6000


def skewed_df(spark):
    """Return a DataFrame in which a third of the rows have key 0."""
    return spark.range(N_ROWS).selectExpr("id", "if(id % 3 = 0, 0, id DIV 3) AS key")


def max_partition_rows(df):
    return max(
        count for _, count in collect_tuples(df.groupBy(spark_partition_id()).count())
    )


def count_shuffled_rows(spark, action):
    """Run ``action`` and return the total shuffle records written across its stages."""
    sc = spark.sparkContext
    job_group = unique_name("counted")
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty(60_000)
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    return sum(
        store.lastStageAttempt(stage).shuffleWriteRecords()
        for stage in stages
        if tracker.getStageInfo(stage)
    )


def test_salted_join_spreads_hot_key_across_partitions(spark, split_everything):
    lookup = spark.range(0, N_ROWS, 2).selectExpr("id AS key", "-id AS value")
    salted = skew_join(skewed_df(spark), lookup, ["key"], "left")
    unsalted = skewed_df(spark).join(lookup, "key", "left")
    assert sorted(collect_tuples(salted)) == sorted(collect_tuples(unsalted))
    assert (
        max_partition_rows(salted) < N_ROWS / 5
        and max_partition_rows(unsalted) > N_ROWS / 3
    )


def test_row_number_spreads_hot_key_across_partitions(spark, split_everything):
    numbered = with_row_number(
        skewed_df(spark),
        "n",
        ["key"],
        ["id"],
        hot=has_hot_key(skewed_df(spark), ["key"]),
    )
    hot_rows = sorted(
        row
        for row in collect_tuples(numbered.withColumn("task", spark_partition_id()))
        if row[1] == 0
    )
    assert [row[2] for row in hot_rows] == list(range(1, len(hot_rows) + 1)) and len(
        {row[3] for row in hot_rows}
    ) > 1


def test_block_join_bounds_block_size_and_compares_each_pair_once(spark):
    def get_block_sizes(queries, items):
        return [pa.record_batch({"queries": [len(queries)], "items": [len(items)]})]

    join = BlockJoin(
        get_block_sizes,
        StructType.fromDDL("queries bigint, items bigint"),
        ["id"],
        ["id"],
        8,
        within="key",
    )
    with session_settings(spark, {"spark.quire.blockRows": "200"}):
        block_sizes = np.array(
            collect_tuples(
                join.run(skewed_df(spark).filter("key < 20"), skewed_df(spark))
            )
        )
    key_counts = np.array(
        collect_tuples(skewed_df(spark).filter("key < 20").groupBy("key").count())
    )[:, 1]
    assert (
        block_sizes.max() < 250
        and block_sizes.prod(axis=1).sum() == (key_counts**2).sum()
    )


@pytest.mark.parametrize("noise", [0, 1e-7, 1e-5, 1])
@pytest.mark.parametrize("allow", [None, PairFilter("id", np.greater, "lowest")])
def test_float32_prefilter_does_not_change_results(noise, allow):
    rng = np.random.default_rng(0)
    left = rng.normal(size=(40, 64)).astype(np.float32)
    duplicates = rng.normal(size=(3, 64)).repeat(700, axis=0)
    right = (duplicates + noise * rng.normal(size=(2100, 64))).astype(np.float32)
    lower_bounds = rng.integers(0, 2110, len(left))
    queries = pa.table(
        {
            "query": range(len(left)),
            "embedding": to_vectors(left),
            "lowest": lower_bounds,
        }
    )
    items = pa.table({"id": range(len(right)), "embedding": to_vectors(right)}).take(
        rng.permutation(len(right))
    )
    hits = pa.Table.from_batches(
        CosineMatcher(64, ["query"], ["id"], ["id"], allow, k=5)(queries, items)
    )

    left, right = (
        m.astype(float) / np.linalg.norm(m.astype(float), axis=1, keepdims=True)
        for m in (left, right)
    )
    ranked = np.argsort(-np.round(left @ right.T, 6), kind="stable")
    expected = [
        row[row > bound][:5] if allow else row[:5]
        for row, bound in zip(ranked, lower_bounds)
    ]
    assert hits.sort_by("query")["id"].to_pylist() == np.concatenate(expected).tolist()


@pytest.mark.parametrize("shape", ["no structure", "one huge document"])
def test_approximate_search_auto_tunes_to_data_distribution(spark, shape):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3000, 16))
    doc_ids = np.arange(3000)
    if shape == "one huge document":
        vectors[:1000], doc_ids[:1000] = 5 + vectors[:1000], 0
    df = spark.createDataFrame(
        pa.table({"id": range(3000), "doc": doc_ids, "embedding": to_vectors(vectors)})
    )
    search = VectorSearch(
        16, ["query"], ["id"], allow=PairFilter("doc", np.not_equal, "own")
    )
    hits = collect_tuples(
        search_approximately(search, df.toDF("query", "own", "embedding"), df, 3)
    )

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    third_best = np.sort(
        np.where(doc_ids[:, None] == doc_ids, -1, unit_vectors @ unit_vectors.T)
    )[:, -3]
    assert len(hits) == 9000 and all(
        doc_ids[query] != doc_ids[item] for query, item, *_ in hits
    )
    assert (
        np.mean([score >= third_best[query] - 1e-6 for query, _, score, _ in hits])
        >= 0.9
    )


def test_query_is_not_shuffled_per_probed_list(spark):
    vectors = np.random.default_rng(0).normal(size=(3000, 16))
    n_shards = spark.sparkContext.defaultParallelism
    df = spark.createDataFrame(
        pa.table({"id": range(3000), "embedding": to_vectors(vectors)})
    )
    search = VectorSearch(16, ["query"], ["id"])
    queries = df.toDF("query", "embedding")
    expected = collect_tuples(search.exact(queries, df, 3))

    def run_search():
        assert_rows(
            search_approximately(search, queries, df, 3, reach=1, n_lists=300), expected
        )

    # Per query, each shard shuffles the query, at most one item replica and three hits. The rest is for clustering.
    assert count_shuffled_rows(spark, run_search) < len(vectors) * (5 * n_shards + 200)


def test_lists_spanning_shards_are_fully_searched_within_folder(spark):
    vectors = np.random.default_rng(0).normal(size=(600, 8))
    folders = [None, "a", "b", "a"] * 149 + ["rare"] * 4
    df = spark.createDataFrame(
        pa.table(
            {"id": range(600), "folder": folders, "embedding": to_vectors(vectors)}
        )
    )
    search = VectorSearch(8, ["query"], ["id"], carry=["folder"], within="folder")
    queries = df.withColumnRenamed("id", "query")
    with session_settings(spark, {"spark.quire.blockRows": "300"}):
        hits = search_approximately(search, queries, df, reach=1, n_lists=5)
    assert_rows(hits, collect_tuples(search.exact(queries, df)))


def test_search_filters_out_invalid_vectors(spark, odd_data_dir):
    hits = VectorSearch(64).exact(
        *load_tables(spark, odd_data_dir, "eval_questions", "source_chunks")
    )
    assert_matches_sql(
        hits.select("question_id", "rank", "chunk_id", "score"),
        NEAREST_CHUNKS,
        odd_data_dir,
    )


def test_small_query_set_does_not_shuffle_corpus(spark, tiny_data_dir):
    plan = get_physical_plan(searches.search_exact(spark, tiny_data_dir))
    assert (
        plan.count("Exchange") == 1
        and plan.index("Exchange") < plan.index("MapInArrow")
        and "Join" not in plan
    )
    assert (
        "ReadSchema: struct<chunk_id:bigint,embedding:array<float>>" in plan
        and "5, Partial" in plan
    )


def test_metadata_filters_are_pushed_down(spark, tiny_data_dir):
    pushed_filters = get_physical_plan(
        searches.search_with_filters(spark, tiny_data_dir)
    ).partition("PushedFilters")[2]
    assert (
        "GreaterThanOrEqual(updated_at" in pushed_filters
        and "In(folder" in pushed_filters
    )


@pytest.mark.parametrize(
    "job",
    [
        chunks.chunk_fixed,
        chunks.chunk_sentences,
        chunks.chunk_by_separators,
        chunks.chunk_by_tokens,
    ],
)
def test_chunker_scans_text_once_in_jvm(spark, tiny_data_dir, job):
    plan = get_physical_plan(job(spark, tiny_data_dir))
    text_scans = re.findall(r"regexp_extract_all\((?:regexp_replace\()?text#", plan)
    assert len(text_scans) == 1 and "Python" not in plan and "Window" not in plan


def test_filter_on_embedding_does_not_evaluate_udf_twice(spark, tiny_data_dir):
    assert (
        get_physical_plan(searches.search_plain_documents(spark, tiny_data_dir)).count(
            "ArrowEvalPython"
        )
        == 1
    )


def test_k_means_fits_thousands_of_clusters_on_all_rows(spark):
    vectors = np.random.default_rng(0).normal(size=(12_000, 8))
    df = spark.createDataFrame(
        pa.table({"id": range(len(vectors)), "embedding": to_vectors(vectors)})
    )
    clusters = k_means(df, ["id"], 3100, 8)
    assert len(clusters.means) == 3100 and clusters.sizes.sum() == len(vectors)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    baseline_similarity = (unit_vectors @ unit_vectors[:3100].T).max(axis=1).mean()
    assert 1 - clusters.fit < 0.75 * (1 - baseline_similarity)
    assert compute_cluster_stats(df, clusters.means).fit < clusters.fit + 1e-3


def test_approximate_search_with_full_reach_matches_exact_search(spark, odd_data_dir):
    questions, items = load_tables(
        spark, odd_data_dir, "eval_questions", "source_chunks"
    )
    search = VectorSearch(64)
    assert_rows(
        search_approximately(search, questions, items, reach=1),
        collect_tuples(search.exact(questions, items)),
    )


def test_tiled_and_broadcast_searches_make_the_same_model_calls(
    spark, odd_data_dir, tmp_path
):
    logs = {block_rows: CallLog(tmp_path / block_rows) for block_rows in ("8", "1000")}
    for block_rows, calls in logs.items():
        with session_settings(spark, {"spark.quire.blockRows": block_rows}):
            searches.search_plain_documents(
                spark, odd_data_dir, embedder=LoggingEmbedder(calls)
            ).collect()
    assert logs["8"].texts() == logs["1000"].texts()


def test_broadcast_block_join_batches_wide_rows_within_byte_limit(spark):
    def get_batch_size(queries, items):
        return [pa.record_batch({"items": [len(items)]})]

    join = BlockJoin(
        get_batch_size,
        StructType.fromDDL("items bigint"),
        ["id"],
        ["id"],
        row_bytes=4096,
    )
    batch_sizes = np.array(
        collect_tuples(join.run(spark.range(10), spark.range(N_ROWS, numPartitions=1)))
    )
    assert batch_sizes.sum() == N_ROWS and batch_sizes.max() * 4096 <= 4 * 2**20
