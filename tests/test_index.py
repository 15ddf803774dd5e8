"""Tests for the vector index lifecycle: build, resume, sync, migration and rollback."""

import re
import shutil
from dataclasses import replace

import numpy as np
import pytest

from quire.models.base import ModelLimits, ModelError
from quire.models.offline import HashingEmbedder
from quire.operators.chain import Chain
from quire.operators.changes import apply_changes, snapshot_as_changes
from quire.operators.clustering import assign_lists
from quire.operators.index import VectorIndex, embed_entries
from quire.operators.keywords import KeywordIndex
from quire.operators.releases import SearchIndex
from quire.operators.search import VectorSearch
from quire.plans import answers, indexes, searches
from quire.plans.inputs import load_centroids
from quire.plans.searches_sql import PROBED_HITS
from quire.sources.tables import (
    SCHEMAS,
    STORED_MODEL,
    load_request_vectors,
    load_table,
    load_vectors,
)
from tests import brute_force as plain
from tests.fakes import CallLog, LoggingEmbedder
from tests.support import (
    assert_rows,
    create_df,
    get_physical_plan,
    run_sql,
    read_table_rows,
    collect_tuples,
)

TEXTS = [f"policy number {n} on subject {n % 4}" for n in range(24)]


def chunks(spark, rows):
    return create_df(spark, rows, "chunk_id bigint, content string, folder string")


@pytest.fixture
def index(spark, tmp_path):
    return VectorIndex(spark, f"{tmp_path}/index")


def test_build_reports_skipped_row_count(spark, index):
    built = index.build(
        chunks(spark, enumerate([*TEXTS, " ", "", None])), HashingEmbedder(), n_lists=3
    )
    expected_properties = {
        "model_id": "trigram-hash-256",
        "dim": 256,
        "n_lists": 3,
        "n_left_out": 2,
        "centroids": 1,
    }
    assert (built.version, built.manifest.properties) == (1, expected_properties)
    reopened = VectorIndex(spark, index.path).open()
    assigned_df = assign_lists(reopened.entries, reopened.centroids)
    assert_rows(
        assigned_df.select("chunk_id", "list_id"),
        collect_tuples(built.entries.select("chunk_id", "list_id")),
    )


@pytest.mark.parametrize("second_id", [1, None])
def test_build_rejects_duplicate_and_null_ids(spark, index, second_id):
    with pytest.raises(ValueError, match="null or repeated"):
        index.build(chunks(spark, [(1, "a"), (second_id, "b")]), HashingEmbedder())
    assert not index.table.exists()


def test_failed_build_publishes_nothing_and_reuses_embeddings_on_resume(
    spark, index, tmp_path
):
    source_df = chunks(spark, enumerate(TEXTS))
    failed_log = CallLog(tmp_path / "one")
    resumed_log = CallLog(tmp_path / "two")
    with pytest.raises(ModelError, match="outage"):
        index.build(
            source_df, LoggingEmbedder(failed_log, TEXTS[20], ModelLimits(batch_size=4))
        )
    assert not index.table.exists()

    built = index.build(source_df, LoggingEmbedder(resumed_log))
    assert (
        sorted(failed_log.texts() + resumed_log.texts()) == sorted(TEXTS)
        and len(resumed_log.texts()) <= 4
    )
    assert built.version == 1
    assert_rows(
        built.entries.select("content", "embedding"),
        [(text, plain.embed(text).tolist()) for text in TEXTS],
    )


def test_sync_embeds_only_changed_content_and_matches_full_rebuild(
    spark, index, tmp_path
):
    sync_log = CallLog(tmp_path / "sync")
    build_embedder = LoggingEmbedder(CallLog(tmp_path / "other"))
    initial = index.build(
        chunks(spark, [(n, TEXTS[n], "old") for n in range(5)]),
        build_embedder,
        n_lists=2,
    )
    source_df = chunks(
        spark,
        [
            (0, TEXTS[0], "old"),
            (1, TEXTS[1], None),
            (2, "edited", "old"),
            (3, ""),
            (9, "new"),
        ],
    )
    with pytest.raises(ValueError, match="built with the model logging"):
        index.sync(source_df, HashingEmbedder())
    with pytest.raises(Exception, match="outage"):
        index.sync(source_df, LoggingEmbedder(build_embedder.calls, fails_on="new"))
    assert index.open().version == 1

    statuses = [
        (0, "unchanged"),
        (1, "unchanged"),
        (2, "updated"),
        (3, "deleted"),
        (4, "deleted"),
        (9, "inserted"),
    ]
    assert_rows(
        index.sync(source_df, LoggingEmbedder(sync_log)).select("chunk_id", "status"),
        statuses,
    )
    rebuilt = VectorIndex(spark, f"{tmp_path}/rebuilt").build(
        source_df, build_embedder, centroids=initial.centroids
    )
    assert_rows(index.open().entries, collect_tuples(rebuilt.entries))
    assert_rows(
        index.sync(source_df, LoggingEmbedder(sync_log)).select("status"),
        [("unchanged",)] * 4,
    )
    assert sync_log.texts() == ["edited", "new"] and index.open(1).entries.count() == 5


def test_migration_switches_model_and_index_atomically(spark, index):
    source_df = chunks(spark, enumerate(TEXTS))
    old_model = HashingEmbedder()
    new_model = HashingEmbedder(512)
    questions_df = create_df(spark, [(1, TEXTS[7])], "question_id int, question string")
    index.build_flat(source_df, old_model)
    staged = index.stage(embed_entries(source_df, new_model), new_model)
    reader = VectorIndex(spark, index.path)
    reader.open().require_model(old_model)

    index.switch_to(staged)
    with pytest.raises(ValueError, match="trigram-hash-512, not trigram-hash-256"):
        Chain(embedder=old_model).retrieve(questions_df, reader.open())
    assert_rows(
        Chain(embedder=new_model, top_k=1).retrieve(questions_df, reader.open()),
        [(1, 7, 1.0, 1)],
    )


def test_rollback_is_metadata_only_and_rejects_unreadable_versions(spark, index):
    good_build = index.build_flat(
        chunks(spark, [(1, "kept"), (2, "good"), (3, "lost")]), HashingEmbedder()
    )
    incomplete_version = index.table.commit(
        replace(good_build.manifest, base=["missing"])
    )
    bad_build = index.build_flat(
        chunks(spark, [(1, "kept"), (2, "bad"), (4, "junk")]), HashingEmbedder()
    )
    for target_version in (incomplete_version, 99):
        with pytest.raises(Exception, match="PATH_NOT_FOUND|no published version"):
            index.roll_back(target_version)
    assert index.open().version == bad_build.version

    actions_df = index.roll_back(good_build.version).select("chunk_id", "action")
    assert_rows(
        actions_df, [(1, "kept"), (2, "reverted"), (3, "restored"), (4, "removed")]
    )
    restored_manifest = index.open().manifest
    assert_rows(index.roll_back(good_build.version).select("action"), [("kept",)] * 3)
    assert (
        index.open().manifest == restored_manifest
        and restored_manifest.base == good_build.manifest.base
    )
    assert_rows(
        index.open(bad_build.version).entries.select("content"),
        [("kept",), ("bad",), ("junk",)],
    )


def test_probed_search_prunes_partitions(spark, index, tiny_data_dir):
    vectors_df = load_vectors(spark, tiny_data_dir, "source_chunks")
    centroids = load_centroids(spark, tiny_data_dir)
    entries_df = index.publish(vectors_df, STORED_MODEL, centroids).entries
    search = VectorSearch(64)
    questions_df = load_vectors(spark, tiny_data_dir, "eval_questions")
    pruned_df = search.probed(
        questions_df.filter("question_id = 1"), entries_df, centroids, 2
    )
    assert (
        " IN ("
        in get_physical_plan(pruned_df)
        .partition("PartitionFilters: [")[2]
        .partition("]")[0]
    )
    assert_rows(
        search.probed(questions_df, entries_df, centroids, len(centroids)),
        collect_tuples(search.exact(questions_df, vectors_df)),
    )


@pytest.mark.parametrize("within", [None, "folder"])
def test_chain_probing_all_lists_matches_exact_search(
    spark, index, odd_data_dir, within
):
    vectors_df = load_vectors(spark, odd_data_dir, "source_chunks").filter(
        "content != ''"
    )
    version = index.publish(
        vectors_df, STORED_MODEL, load_centroids(spark, odd_data_dir)
    )
    questions_df = load_request_vectors(spark, odd_data_dir).selectExpr(
        "request_id AS question_id",
        "'' AS question",
        "folder",
        "embedding",
        "nullif(int(request_id % 4), 0) AS top_k",
    )
    exact_chain = Chain(embedder=STORED_MODEL, within=within)
    probed_df = replace(exact_chain, n_probe=len(version.centroids)).answer(
        questions_df, version
    )
    assert_rows(probed_df, collect_tuples(exact_chain.answer(questions_df, version)))
    assert re.search(
        r"PartitionFilters: \[list_id#\d+L IN", get_physical_plan(probed_df)
    )


def test_each_sub_list_is_published_with_its_own_centroid(spark, index, odd_data_dir):
    indexes.split_oversized_lists(spark, odd_data_dir, out=index.path)
    rebalanced = index.open()
    assignments = dict(collect_tuples(rebalanced.entries.select("chunk_id", "list_id")))
    expected_centroids = plain.group_means(
        plain.unit_vectors(odd_data_dir, "source_chunks"), assignments
    )
    assert rebalanced.version == 2 and rebalanced.entries.select(
        "parent_list_id", "sub_list"
    ).distinct().count() == len(expected_centroids)
    assert np.allclose(
        rebalanced.centroids.matrix,
        [expected_centroids[list_id] for list_id in rebalanced.centroids.ids],
    )


def test_saved_keyword_index_is_searchable(spark, tiny_data_dir, tmp_path):
    indexes.build_keyword_index(spark, tiny_data_dir, out=str(tmp_path))
    hits_df = KeywordIndex.open(spark, str(tmp_path)).search(
        load_table(spark, tiny_data_dir, "eval_questions")
    )
    assert_rows(
        hits_df.select("question_id", "rank", "chunk_id", "score"),
        plain.bm25(tiny_data_dir, 5),
    )


def make_questions_only_dir(source_dir, target_dir):
    """Create an input directory containing only the ``eval_questions`` table and return its path."""
    target_dir.mkdir()
    shutil.copy(f"{source_dir}/eval_questions.parquet", target_dir)
    return str(target_dir)


def test_search_jobs_read_published_indexes_with_filter_pushdown(
    spark, tiny_data_dir, tmp_path
):
    vector_kwargs = {"vector_index": f"{tmp_path}/vectors"}
    keyword_kwargs = {"keyword_index": f"{tmp_path}/keywords"}
    indexes.index_given_vectors(spark, tiny_data_dir, out=vector_kwargs["vector_index"])
    indexes.build_keyword_index(
        spark, tiny_data_dir, out=keyword_kwargs["keyword_index"]
    )
    questions_dir = make_questions_only_dir(tiny_data_dir, tmp_path / "questions")
    for job, index_kwargs, filter_pattern in [
        (
            searches.search_probed_lists,
            vector_kwargs,
            r"PartitionFilters: \[[^]]*list_id#\d+L IN",
        ),
        (searches.search_keywords, keyword_kwargs, r"PushedFilters: \[In\(term"),
        (searches.search_hybrid, vector_kwargs | keyword_kwargs, ""),
    ]:
        plans = []
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(
                "quire.operators.keywords.materialize",
                lambda df: plans.append(get_physical_plan(df)) or df,
            )
            hits_df = job(spark, questions_dir, **index_kwargs)
        assert re.search(filter_pattern, "".join([*plans, get_physical_plan(hits_df)]))
        assert_rows(hits_df, collect_tuples(job(spark, tiny_data_dir)))


def test_search_uses_published_snapshot_of_each_release(spark, odd_data_dir, tmp_path):
    updated_dir = shutil.copytree(
        odd_data_dir,
        tmp_path / "changed",
        ignore=shutil.ignore_patterns("source_chunks.*"),
    )
    source_df, changes_df = (
        load_table(spark, odd_data_dir, name)
        for name in ("source_chunks", "chunk_changes")
    )
    apply_changes(source_df, changes_df).write.parquet(
        f"{updated_dir}/source_chunks.parquet"
    )
    expected = []
    for version, data_dir in enumerate([odd_data_dir, updated_dir], 1):
        rows = read_table_rows(data_dir, "source_chunks")
        chunks_by_id = {
            row["chunk_id"]: (row["doc_id"], row["folder"], row["content"])
            for row in rows
        }
        vector_hits = [
            tuple(row.values())
            for row in run_sql(PROBED_HITS, data_dir)
            .drop_columns("list_id")
            .to_pylist()
        ]
        hits_by_mode = {"vector": vector_hits, "keyword": plain.bm25(data_dir, 5)}
        expected += [
            (version, mode, *hit, *chunks_by_id[hit[2]])
            for mode, hits in hits_by_mode.items()
            for hit in hits
        ]
    for data_dir in (
        odd_data_dir,
        make_questions_only_dir(odd_data_dir, tmp_path / "questions"),
    ):
        assert_rows(
            searches.search_published_index(spark, data_dir, out=f"{tmp_path}/index"),
            expected,
        )
    with pytest.raises(LookupError):
        SearchIndex(spark, f"{tmp_path}/index").open(3)


def test_probing_chain_builds_ivf_index_and_rejects_flat_index(
    spark, index, tiny_data_dir, tmp_path
):
    answers.answer_questions(
        spark, tiny_data_dir, chain=Chain(n_probe=1), out=str(tmp_path)
    )
    assert index.open().centroids is not None
    flat_index = index.build_flat(chunks(spark, enumerate(TEXTS)), HashingEmbedder())
    with pytest.raises(ValueError, match="built with lists"):
        Chain(n_probe=1).retrieve(
            create_df(spark, [(1, "policy")], "question_id int, question string"),
            flat_index,
        )


@pytest.fixture
def change(spark, index):
    """Publish chunks 0 to 7 and return a function that applies a single change event to the index."""
    snapshot = [(n, 1, n, None, None, "text", [1.0] * 63 + [n]) for n in range(8)]
    index.publish(
        snapshot_as_changes(create_df(spark, snapshot, SCHEMAS["source_chunks"])),
        STORED_MODEL,
    )

    def apply_change(chunk_id, change_type, commit_version, **properties):
        row = (
            commit_version,
            chunk_id,
            change_type,
            commit_version,
            None,
            *snapshot[chunk_id][1:],
        )
        return index.apply_changes(
            create_df(spark, [row], SCHEMAS["chunk_changes"]), **properties
        )

    return apply_change


def test_rebalancing_preserves_tombstones_and_last_batch_id(index, change):
    change(1, "delete", 9, last_batch=4)
    assert index.split_oversized(parts=4).manifest.properties["last_batch"] == 4
    assert_rows(
        change(1, "update_postimage", 3).entries.select("chunk_id"),
        [(n,) for n in range(8) if n != 1],
    )


def test_switch_rejects_stale_staged_version(index, change):
    staged = index.stage(index.open().entries, STORED_MODEL)
    change(1, "delete", 9)
    with pytest.raises(FileExistsError):
        index.switch_to(staged)
    assert index.open().entries.count() == 7
