"""Tests for job reruns: resumed workflows, idempotent merges and re-recorded runs."""

import json
import re
from dataclasses import replace
from pathlib import Path

import pytest

from quire.__main__ import main
from quire.operators.chain import Chain
from quire.operators.experiments import Deployment, record_runs, register_best_runs
from quire.plans import answers, chunks, request_log, word_files
from quire.sources.catalog import Namespace
from quire.sources.storage import unique_name
from quire.sources.versioned import VersionedTable
from quire.workflow import RECORDS_TABLE, Settings, Workflow
from tests.fakes import CallLog, EchoChat, LoggingEmbedder
from tests.support import (
    assert_rows,
    collect_dicts,
    create_df,
    read_table_rows,
    collect_tuples,
)
from tests.word_builder import text_docx


@pytest.fixture
def settings(tmp_path):
    # The policy documents and the unreadable file are synthetic test data.
    (tmp_path / "raw/hr").mkdir(parents=True)
    (tmp_path / "raw/hr/leave.docx").write_bytes(
        text_docx("Annual leave is 20 days.\nAsk your manager.")
    )
    (tmp_path / "raw/経費.docx").write_bytes(text_docx("経費の上限は5000円です。"))
    (tmp_path / "raw/broken.docx").write_bytes(b"junk")
    return Settings(
        f"{tmp_path}/raw",
        unique_name("docs"),
        schema_location=f"{tmp_path}/schema",
        chain=Chain(top_k=1),
    )


@pytest.fixture
def questions(spark):
    rows = [
        (1, "How many days of annual leave?", "20 days"),
        (2, "経費の上限は？", "9000円"),
        (3, None, None),
    ]
    return create_df(
        spark, rows, "question_id bigint, question string, expected_phrase string"
    )


EXPECTED_ANSWERS = [
    (1, "Annual leave is 20 days.", ["hr/leave.docx#0"], True),
    (2, "経費の上限は5000円です。", ["経費.docx#0"], False),
    (3, None, [], None),
]


def test_interrupted_workflow_completes_each_stage_once(
    spark, settings, questions, monkeypatch
):
    stages = ["ingest", "build_index", "answer", "record"]
    attempts = []

    def fail_on_first_attempt(name, stage):
        def wrapper(*args):
            attempts.append(name)
            if attempts.count(name) == 1:
                raise InterruptedError
            stage(*args)

        return wrapper

    for name in stages:
        monkeypatch.setattr(
            Workflow, name, fail_on_first_attempt(name, getattr(Workflow, name))
        )
    for _ in stages:
        with pytest.raises(InterruptedError):
            Workflow(spark, settings).run(questions)
        # Simulate a restart without a metastore: catalog entries are lost, but data files remain.
        for table in spark.catalog.listTables(settings.schema):
            spark.sql(f"DROP TABLE {settings.schema}.{table.name}")
    for _ in range(2):
        workflow = Workflow(spark, settings)
        assert_rows(
            workflow.run(questions).select(
                "question_id", "answer", "sources", "phrase_found"
            ),
            EXPECTED_ANSWERS,
        )
    assert attempts == [name for name in stages for _ in ("stopped", "finished")]
    assert_rows(
        workflow.namespace.table("chunked_contents_quarantine"),
        [("broken.docx", "not_zip")],
    )
    [record] = collect_dicts(workflow.namespace.table(RECORDS_TABLE))
    assert (
        record["phrase_rate"] == 0.5
        and json.loads(record["settings"])["chain"]["embedder"] == "trigram-hash-256"
    )


def test_new_run_embeds_only_changed_files(spark, settings, questions, tmp_path):
    calls = CallLog(tmp_path / "calls")
    settings = replace(
        settings, chain=Chain(embedder=LoggingEmbedder(calls), top_k=1, n_probe=2)
    )
    Workflow(spark, settings).run(questions.filter("question_id = 3"))
    (tmp_path / "raw/hr/leave.docx").write_bytes(text_docx("Annual leave is 25 days."))
    second_workflow = Workflow(spark, replace(settings, run="second"))
    assert (
        second_workflow.run(questions.filter("question_id = 1")).first().answer
        == "Annual leave is 25 days."
    )
    assert len(calls.texts()) == len(set(calls.texts())) == 4
    assert_rows(
        second_workflow.namespace.table(RECORDS_TABLE).select("run"),
        [("first",), ("second",)],
    )


def test_retrieval_can_be_scoped_to_question_folder(spark, settings, questions):
    scoped_settings = replace(settings, chain=Chain(within="folder"))
    answers_df = Workflow(spark, scoped_settings).run(
        questions.filter("question_id = 2").selectExpr("*", "'hr' AS folder")
    )
    assert_rows(answers_df.select("sources"), [(["hr/leave.docx#0"],)])


@pytest.mark.parametrize(
    "change",
    [
        {"table": "a b"},
        {"index": "../x"},
        {"experiment": ""},
        {"chunk_overlap": 500},
        {"raw_path": "/no/such"},
    ],
)
def test_invalid_settings_fail_fast(spark, settings, change):
    with pytest.raises((ValueError, FileNotFoundError)):
        Workflow(spark, replace(settings, **change))
    assert not spark.catalog.databaseExists(settings.schema)


def test_cli_runs_workflow_and_job(
    spark, settings, questions, tiny_data_dir, tmp_path, capsys
):
    (tmp_path / "settings.json").write_text(
        json.dumps({**vars(settings), "chain": {"name": "hr", "top_k": 1}})
    )
    questions.write.parquet(f"{tmp_path}/questions")
    command = [
        "workflow",
        f"{tmp_path}/settings.json",
        f"{tmp_path}/questions",
        "--output",
        f"{tmp_path}/result",
    ]
    with pytest.raises(ValueError, match="url is not set"):
        main(command)
    main([*command, "--dry-run"])
    result_df = spark.read.parquet(f"{tmp_path}/result").filter("chain = 'hr'")
    assert_rows(
        result_df.select("question_id", "answer", "sources", "phrase_found"),
        EXPECTED_ANSWERS,
    )
    main(["jobs"])
    main(["job", "audit_chunk_table", tiny_data_dir])
    stdout = capsys.readouterr().out
    assert "search_hybrid" in stdout and "n_bad_vectors" in stdout


def test_readme_examples_run(spark, settings, tmp_path):
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    example_globals = {}
    for example in re.findall(r"(?s)```python\n(.*?)```", readme):
        exec(
            example.replace("/data/policies", settings.raw_path).replace(
                "/data/index", f"{tmp_path}/index"
            ),
            example_globals,
        )
    assert example_globals["index"].open().entries.count() == 2


def test_ingest_and_refresh_are_idempotent(spark, odd_data_dir):
    namespace = Namespace.fresh(spark)
    ingested_rows = collect_tuples(
        word_files.ingest_word_folder(spark, odd_data_dir, namespace=namespace)
    )
    assert_rows(
        word_files.ingest_word_folder(spark, odd_data_dir, namespace=namespace),
        ingested_rows,
    )
    report_df = word_files.refresh_chunk_table(spark, odd_data_dir, namespace=namespace)
    remaining_rows = collect_tuples(
        report_df.filter("status != 'deleted'").drop("status")
    )
    rerun_df = word_files.refresh_chunk_table(spark, odd_data_dir, namespace=namespace)
    assert_rows(
        rerun_df,
        [
            (path, chunk_no, "unchanged", content)
            for path, chunk_no, content in remaining_rows
        ],
    )
    assert_rows(
        namespace.table("chunked_contents").select("path", "chunk_no", "content"),
        remaining_rows,
    )


def test_merge_is_idempotent(spark, odd_data_dir, tmp_path):
    first_run_rows = collect_tuples(
        chunks.merge_chunk_changes(spark, odd_data_dir, out=str(tmp_path))
    )
    assert_rows(
        chunks.merge_chunk_changes(spark, odd_data_dir, out=str(tmp_path)),
        first_run_rows,
    )
    assert "embedding" in VersionedTable(spark, str(tmp_path)).read().columns


def test_resume_calls_model_only_for_pending_prompts(spark, tiny_data_dir, tmp_path):
    first_calls = CallLog(tmp_path / "first")
    second_calls = CallLog(tmp_path / "second")
    output_dir = f"{tmp_path}/out"
    replies_df = answers.resume_failed_replies(
        spark, tiny_data_dir, chat_model=EchoChat(first_calls), out=output_dir
    )
    prompts_df = answers.render_prompts(spark, tiny_data_dir).join(
        replies_df, ["run_id", "question_id"]
    )
    assert (
        first_calls.texts()
        == sorted(
            {row.prompt for row in prompts_df.filter("origin != 'kept'").collect()}
        )
        != []
    )
    rerun_df = answers.resume_failed_replies(
        spark, tiny_data_dir, chat_model=EchoChat(second_calls), out=output_dir
    )
    assert_rows(rerun_df, collect_tuples(replies_df))
    assert second_calls.texts() == []


def test_invalid_requests_are_quarantined_with_payload(spark, odd_data_dir, tmp_path):
    parsed_df = request_log.parse_chat_requests(spark, odd_data_dir, out=str(tmp_path))
    payloads = {
        row["request_id"]: row["payload"]
        for row in read_table_rows(odd_data_dir, "chat_requests")
    }
    expected = [
        (payloads[row.request_id], row.error)
        for row in parsed_df.filter("error IS NOT NULL").collect()
    ]
    assert_rows(
        VersionedTable(spark, f"{tmp_path}/quarantine")
        .read()
        .select("payload", "error"),
        expected,
    )


def test_record_runs_upserts_by_experiment_and_run(spark, tmp_path):
    for rows in ([("a", 1, 0.1), ("a", 2, 0.2)], [("a", 2, 0.9), ("b", 2, 0.5)]):
        record_runs(
            create_df(spark, rows, "experiment string, run int, mrr double"),
            str(tmp_path),
            "run",
        )
    assert_rows(
        VersionedTable(spark, str(tmp_path)).read(),
        [("a", 1, 0.1), ("a", 2, 0.9), ("b", 2, 0.5)],
    )


def test_registry_adds_version_only_when_best_run_changes(spark, tmp_path):
    registry = VersionedTable(spark, str(tmp_path))
    schema = "experiment string, run_id int, mrr double, top_k int, max_chars int, prompt_template string"
    for best_runs in ([("a", 1), ("b", 2)], [("a", 1), ("b", 2)], [("a", 3), ("b", 2)]):
        register_best_runs(create_df(spark, best_runs, schema), registry, "hr")
    assert_rows(
        registry.read().select("experiment", "version", "run_id"),
        [("a", 1, 1), ("b", 1, 2), ("a", 2, 3)],
    )
    assert registry.latest_version() == 2 and Deployment("a", 2).load(
        registry, Chain("hr")
    ) == Chain("hr")
    with pytest.raises(LookupError):
        Deployment("b", 2).load(registry, Chain("hr"))


def test_ingest_rejects_ascii_jvm_filename_encoding(spark, settings):
    java_system = spark._jvm.System
    original_encoding = java_system.setProperty("sun.jnu.encoding", "ANSI_X3.4-1968")
    try:
        with pytest.raises(RuntimeError, match="LC_ALL"):
            Workflow(spark, settings).ingest()
    finally:
        java_system.setProperty("sun.jnu.encoding", original_encoding)
