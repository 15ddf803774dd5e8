"""Tests for duplicate, late and replayed batches across stream restarts. All requests are synthetic."""

import shutil
from datetime import timedelta
from functools import partial

import pyarrow as pa
import pytest

from quire.operators.chain import Chain
from quire.operators.changes import snapshot_as_changes
from quire.operators.index import VectorIndex
from quire.operators.ingestion import ChunkTable
from quire.plans import streams, streams_sql
from quire.sources.catalog import Namespace
from quire.sources.tables import SCHEMAS, STORED_MODEL
from quire.sources.versioned import VersionedTable
from quire.streaming.corpus import chunk_uploads, index_uploads, sync_index
from quire.streaming.endpoint import answer_requests, track_traffic, track_visits
from quire.streaming.runner import run_available, write_exactly_once
from tests.fakes import CallLog, EchoChat, LoggingEmbedder
from tests.odd_tables import START
from tests.support import assert_matches_sql, assert_rows, create_df, read_table_rows
from tests.word_builder import text_docx


def at(minutes):
    return START + timedelta(minutes=minutes)


def make_request(request_id, minutes=0, payload=None, status=200):
    return request_id, 7, None, "hr", at(minutes), at(minutes), payload, None, status


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Stream rows to a sink. If ``stop_after_commit`` is set, fail after that table commits, then restart."""

    def deliver_rows(sink, source_table, rows, stop_after_commit=None):
        def run_stream():
            stream_df = spark.readStream.schema(SCHEMAS[source_table]).parquet(
                f"{tmp_path}/inbox"
            )
            run_available(spark, sink(stream_df, f"{tmp_path}/checkpoint"))

        def commit_then_fail(manifest):
            VersionedTable.commit(stop_after_commit, manifest)
            raise RuntimeError("stopped after the commit")

        create_df(spark, rows, SCHEMAS[source_table]).write.mode("append").parquet(
            f"{tmp_path}/inbox"
        )
        if stop_after_commit:
            with monkeypatch.context() as patch, pytest.raises(
                Exception, match="stopped after the commit"
            ):
                patch.setattr(stop_after_commit, "commit", commit_then_fail)
                run_stream()
        run_stream()

    return deliver_rows


def test_requests_are_answered_exactly_once(spark, tmp_path, deliver):
    calls = CallLog(tmp_path / "calls")
    answers = VersionedTable(spark, f"{tmp_path}/answers")
    chain = Chain(chat_model=EchoChat(calls), template="{question}: {context}")
    chunks_df = create_df(
        spark, [(5, "leave rules")], "chunk_id bigint, content string"
    )
    index = VectorIndex(spark, f"{tmp_path}/index").build_flat(
        chunks_df, chain.embedder
    )
    sink = partial(answer_requests, answers=answers, chain=chain, index=index)
    first_request = make_request(1, 0, '{"query": "a"}')

    deliver(
        sink,
        "chat_requests",
        [first_request, first_request, make_request(2, 0, "not JSON")],
        stop_after_commit=answers,
    )
    deliver(
        sink, "chat_requests", [first_request, make_request(3, -9999, '{"query": "b"}')]
    )
    expected = [
        (1, "a: leave rules", [5], None),
        (2, None, None, "bad_request"),
        (3, "b: leave rules", [5], None),
    ]
    assert_rows(answers.read(), expected)
    assert (
        calls.texts() == ["a: leave rules", "b: leave rules"]
        and answers.latest_version() == 2
    )


def test_stream_limits_arrow_batch_bytes_for_long_texts(spark, tmp_path, deliver):
    def measure_batch_sizes(batches):
        return (
            pa.record_batch({"n_rows": [len(batch)], "n_bytes": [batch.nbytes]})
            for batch in batches
        )

    def process_batch(batch_df, commit_properties):
        texts_df = batch_df.selectExpr("explode(sequence(1, 3000)) AS n").selectExpr(
            "rpad(string(n), 10000, 'x') AS text"
        )
        table.append(
            texts_df.mapInArrow(measure_batch_sizes, "n_rows bigint, n_bytes bigint"),
            **commit_properties,
        )

    table = VersionedTable(spark, f"{tmp_path}/sizes")
    deliver(
        lambda stream_df, checkpoint: write_exactly_once(
            stream_df, table, checkpoint, process_batch
        ),
        "chat_requests",
        [make_request(1)],
    )
    n_rows, max_batch_bytes = (
        table.read().selectExpr("sum(n_rows)", "max(n_bytes)").first()
    )
    assert n_rows == 3000 and max_batch_bytes < 5 * 2**20


def test_traffic_does_not_double_count_requests(spark, tmp_path, deliver):
    traffic = VersionedTable(spark, f"{tmp_path}/traffic")
    sink = partial(track_traffic, traffic=traffic)
    deliver(
        sink,
        "chat_requests",
        [make_request(1), make_request(2, 6000)],
        stop_after_commit=traffic,
    )
    deliver(sink, "chat_requests", [make_request(1), make_request(3, 59, status=429)])
    assert_rows(
        traffic.read().select("hour_start", "n_requests", "n_throttled"),
        [(at(0), 2, 1), (at(6000), 1, 0)],
    )


def test_traffic_drops_requests_older_than_watermark(spark, tmp_path, deliver):
    traffic = VersionedTable(spark, f"{tmp_path}/traffic")

    def sink(requests_df, checkpoint):
        return track_traffic(
            requests_df.withWatermark("requested_at", "1 day"), checkpoint, traffic
        )

    deliver(sink, "chat_requests", [make_request(1), make_request(2, 6000)])
    deliver(sink, "chat_requests", [make_request(3, 6001)])
    deliver(sink, "chat_requests", [make_request(4), make_request(3, 6001)])
    assert_rows(
        traffic.read().select("hour_start", "n_requests"), [(at(0), 1), (at(6000), 2)]
    )


def test_late_request_merges_two_visits(spark, tmp_path, deliver):
    visits = VersionedTable(spark, f"{tmp_path}/visits")
    sink = partial(track_visits, visits=visits)
    deliver(
        sink,
        "chat_requests",
        [make_request(1, 0), make_request(2, 60), make_request(3, 91)],
    )
    assert visits.read().count() == 3
    deliver(
        sink,
        "chat_requests",
        [make_request(2, 60), make_request(4, 30, status=500)],
        stop_after_commit=visits,
    )
    assert_rows(visits.read(), [(7, at(0), at(60), 3, 1), (7, at(91), at(91), 1, 0)])


def test_stale_upload_does_not_restore_deleted_file(spark, tmp_path, deliver):
    chunks = VersionedTable(spark, f"{tmp_path}/chunks")
    quarantine = VersionedTable(spark, f"{tmp_path}/quarantine")
    sink = partial(chunk_uploads, chunks=chunks, quarantine=quarantine)

    def make_event(event_id, name, minutes, content=None):
        return (
            event_id,
            f"{name}.docx",
            "put" if content else "delete",
            at(minutes),
            at(99),
            content,
        )

    deliver(
        sink,
        "file_events",
        [
            make_event(1, "a", 9),
            make_event(2, "b", 1, b"junk"),
            make_event(3, "c", 1, b"junk"),
        ],
        chunks,
    )
    deliver(
        sink,
        "file_events",
        [
            make_event(4, "a", 8, text_docx("late")),
            make_event(5, "b", 1, text_docx("mended")),
        ],
    )
    assert_rows(
        chunks.read().select("path", "content", "event_id"), [("b.docx", "mended", 5)]
    )
    assert_rows(quarantine.read(), [("c.docx", 3, "not_zip")])


def test_stale_change_does_not_override_delete(spark, tmp_path, deliver):
    index = VectorIndex(spark, f"{tmp_path}/index")
    vector = [1.0] * 64
    snapshot_df = create_df(
        spark,
        [(n, 1, n, "old", None, "text", vector) for n in (1, 2, 3)],
        SCHEMAS["source_chunks"],
    )
    index.publish(snapshot_as_changes(snapshot_df), STORED_MODEL)

    def make_change(change_id, chunk_id, change_type, commit_version, embedding=vector):
        return (
            change_id,
            chunk_id,
            change_type,
            commit_version,
            at(commit_version),
            1,
            0,
            "new",
            None,
            "text",
            embedding,
        )

    sink = partial(sync_index, index=index)
    deliver(
        sink,
        "chunk_changes",
        [make_change(1, 1, "delete", 5), make_change(2, 2, "update_postimage", 5, [])],
        index.table,
    )
    deliver(
        sink,
        "chunk_changes",
        [make_change(n + 2, n, "update_postimage", 4) for n in (1, 2, 3)],
    )
    assert_rows(
        index.open().entries.select("chunk_id", "folder", "commit_version"),
        [(3, "new", 4)],
    )
    assert_rows(index.open(2).entries.select("chunk_id", "folder"), [(3, "old")])


@pytest.mark.parametrize(
    "job, sql",
    [
        (streams.serve_request_stream, streams_sql.SERVED_ANSWERS),
        (streams.serve_promoted_chain, streams_sql.PROMOTED_ANSWERS),
    ],
    ids=["default chain", "promoted chain"],
)
def test_restart_keeps_pinned_versions_and_does_not_redeliver(
    spark, odd_data_dir, empty_data_dir, tmp_path, job, sql
):
    def run_once_then_fail(*args):
        run_available(*args)
        raise InterruptedError

    output_dir = f"{tmp_path}/out"
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("quire.streaming.runner.run_available", run_once_then_fail)
        job(spark, odd_data_dir, out=output_dir)
    # Before restarting, switch to input with no chunks or runs and publish an empty index version.
    modified_data_dir = shutil.copytree(empty_data_dir, tmp_path / "changed")
    shutil.copy(f"{odd_data_dir}/chat_requests.parquet", modified_data_dir)
    index = VectorIndex(spark, f"{output_dir}/index")
    index.publish(index.open().entries.limit(0), STORED_MODEL)

    assert_matches_sql(
        job(spark, str(modified_data_dir), out=output_dir), sql, odd_data_dir
    )
    delivered_df = spark.read.option("recursiveFileLookup", "true").parquet(
        f"{output_dir}/inbox"
    )
    assert delivered_df.count() == len(read_table_rows(odd_data_dir, "chat_requests"))
    answers = VersionedTable(spark, f"{output_dir}/answers")
    assert (
        answers.latest_version(),
        answers.properties()["index_version"],
        index.open().version,
    ) == (3, 1, 2)


def test_failure_between_table_and_index_writes_loses_no_data(spark, tmp_path, deliver):
    files = [
        (f"{name}.docx", at(0), 1, text_docx(f"old text {name}")) for name in "abc"
    ]
    ingested_df = create_df(spark, files, SCHEMAS["word_files"])
    table = ChunkTable(Namespace.fresh(spark))
    index = VectorIndex(spark, f"{tmp_path}/index")
    calls = CallLog(tmp_path / "calls")
    index.build_flat(
        table.ingest(ingested_df).selectExpr("*", "bigint(NULL) AS event_id"),
        LoggingEmbedder(calls),
    )
    sink = partial(index_uploads, table=table, ingested=ingested_df, index=index)
    events = [
        (1, "a.docx", "put", at(1), at(1), text_docx("new text")),
        (2, "b.docx", "delete", at(1), at(1)),
    ]
    with pytest.raises(Exception, match="outage"):
        deliver(
            partial(sink, embedder=LoggingEmbedder(calls, fails_on="new")),
            "file_events",
            events,
        )
    assert index.open().version == 1

    unchanged_upload = (3, "c.docx", "put", at(2), at(2), files[2][3])
    deliver(
        partial(sink, embedder=LoggingEmbedder(calls)),
        "file_events",
        [unchanged_upload],
    )
    assert_rows(
        index.open().entries.select("content", "event_id"),
        [("new text", 1), ("old text c", 3)],
    )
    assert calls.texts() == ["new text", "old text a", "old text b", "old text c"]
