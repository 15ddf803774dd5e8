"""The ready-made jobs on the sample tables, and the pipeline on planted cases."""

import html
import random
import re
import zlib
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from quire.llm import jobs, jobs_sql
from quire.llm.tokenizing import tokenizer_path
from tests.llm import plain
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    prose,
    with_null_and_duplicate_ids,
)
from tests.support import (
    arrow_table,
    assert_matches_sql,
    assert_rows,
    collect_dicts,
    read_table_rows,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def rows(data_dir):
    return sorted(
        (row["doc_id"], row["text"]) for row in read_table_rows(data_dir, "documents")
    )


def digest(value):
    return sha256(value if isinstance(value, bytes) else value.encode()).hexdigest()


def reference_token_ids(tokenizer_name, texts):
    tokenizer = Tokenizer.from_file(str(tokenizer_path(tokenizer_name)))
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(list(texts), add_special_tokens=False)
    ]


def test_encode_and_decode(spark, data_dir, rows):
    token_ids = reference_token_ids(jobs.BYTE_TOKENIZER, (text for _, text in rows))
    expected = [
        (doc_id, len(ids), digest(",".join(map(str, ids))), digest(text))
        for (doc_id, text), ids in zip(rows, token_ids)
    ]
    assert_rows(jobs.encode_and_decode(spark, data_dir), expected)


def test_pack_token_ids(spark, data_dir, rows):
    token_ids = [
        np.array([*ids, 2], "<u4")
        for ids in reference_token_ids(jobs.WORD_TOKENIZER, (text for _, text in rows))
    ]
    rows_with_offsets = zip(rows, accumulate(map(len, token_ids), initial=0), token_ids)
    expected = [
        (row[0], offset, len(ids), zlib.crc32(ids))
        for row, offset, ids in rows_with_offsets
    ]
    assert_rows(jobs.pack_token_ids(spark, data_dir), expected)


def test_find_near_duplicates(spark, data_dir, rows):
    fingerprints = [plain.simhash(text) for _, text in rows]
    roots = plain.find_component_roots(
        len(rows), lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    )
    expected = [
        (row[0], f"{fingerprint:016x}", rows[root][0])
        for row, fingerprint, root in zip(rows, fingerprints, roots)
    ]
    assert_rows(jobs.find_near_duplicates(spark, data_dir), expected)


def test_find_benchmark_leaks(spark, data_dir, rows):
    contamination = plain.contamination(
        rows,
        [tuple(row.values()) for row in read_table_rows(data_dir, "benchmark")],
        10,
    )
    expected = [
        (*counts, len(ids), digest(",".join(sorted(map(str, ids)))), hit)
        for *counts, ids, hit in contamination
    ]
    assert_rows(leaks_df := jobs.find_benchmark_leaks(spark, data_dir), expected)
    assert_matches_sql(leaks_df, jobs_sql.BENCHMARK_LEAKS, data_dir)


def test_extract_articles(spark, data_dir):
    expected = []
    for page in read_table_rows(data_dir, "pages"):
        parts = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<br?>", "", part)).split())
                    for part in parts
                ),
            )
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows(jobs.extract_articles(spark, data_dir), expected)


def test_deduplicate_byte_spans(spark, data_dir, rows):
    reference = zip(
        plain.without_repeated_bytes(rows, 400),
        plain.count_repeated_ngram_words(rows, 51),
    )
    expected = [
        (*counts, len(spans), digest(kept), n_repeated_words)
        for (*counts, spans, kept, _), (_, n_repeated_words) in reference
    ]
    assert_rows(jobs.deduplicate_byte_spans(spark, data_dir), expected)


def test_deduplicate_byte_spans_reports_passages_over_fifty_words_below_byte_threshold(
    spark, tmp_path
):
    # Synthetic passages, each in two documents: 51 short words, 50 short words, and 10 words totaling over 400 bytes.
    over_word_limit, at_word_limit = (
        " ".join(f"{letter}{n}" for n in range(count))
        for letter, count in [("é", 51), ("u", 50)]
    )
    over_byte_limit = " ".join(str(n) * 45 for n in range(10))
    texts = [
        f"a {over_word_limit} b",
        "c\t" + over_word_limit.replace(" ", "\n"),
        f"d {at_word_limit} e",
        f"f {at_word_limit} g",
        over_byte_limit,
        over_byte_limit,
        None,
    ]
    pq.write_table(
        arrow_table(list(enumerate(texts)), "doc_id long, text string"),
        tmp_path / "documents.parquet",
    )
    expected = [
        (0, 0, 51),
        (1, 0, 51),
        (2, 0, 0),
        (3, 0, 0),
        (4, len(over_byte_limit), 0),
        (5, len(over_byte_limit), 0),
        (6, 0, 0),
    ]
    deduplicated_df = jobs.deduplicate_byte_spans(spark, str(tmp_path))
    assert_rows(
        deduplicated_df.select("doc_id", "n_removed", "n_repeated_words"), expected
    )


def test_deduplicate_word_spans(spark, data_dir, rows):
    expected = [
        (*counts, digest(kept_text))
        for *counts, kept_text in plain.without_repeated_words(rows, 20)
    ]
    assert_rows(
        deduplicated_df := jobs.deduplicate_word_spans(spark, data_dir), expected
    )
    assert_matches_sql(deduplicated_df, jobs_sql.FIRST_OCCURRENCES, data_dir)


def test_toxicity_f1_score_on_held_out_labels(spark, data_dir, rows):
    scored = {
        row["doc_id"]: row
        for row in collect_dicts(jobs.train_and_score_toxicity(spark, data_dir))
    }
    assert {doc_id: row["held_out"] for doc_id, row in scored.items()} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id, _ in rows
    }
    held_out = [
        row
        for row in read_table_rows(data_dir, "labels")
        if scored[row["doc_id"]]["held_out"]
    ]
    y_true, y_pred = np.array(
        [(row["toxic"], scored[row["doc_id"]]["predicted"]) for row in held_out]
    ).T
    assert 2 * (y_true & y_pred).sum() / (y_true.sum() + y_pred.sum()) >= 0.85


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Write input tables with one case per stage and return their directory and the expected texts. The insult is synthetic."""
    rng = random.Random(9)
    input_dir = tmp_path_factory.mktemp("planted")
    passage = f" {prose(rng, 150)} "
    benchmark_text = prose(rng, 25)
    clean = {doc_id: prose(rng, 120) for doc_id in range(100)} | {100: None}
    toxic = {
        doc_id: f"snivelpox {prose(rng, 80)} snivelpox snivelpox"
        for doc_id in range(200, 230)
    }
    overlapping = {
        doc_id: f"{prose(rng, 200)} {doc_id}{passage}{doc_id % 10}"
        for doc_id in (302, 303)
    }
    duplicates_and_leaks = {
        300: clean[0],
        301: clean[1].replace(" ", "\n"),
        **overlapping,
        304: f"x {benchmark_text}",
    }
    texts = clean | toxic | duplicates_and_leaks
    tables = {
        "documents": arrow_table(
            [
                (doc_id, text, None, "web", text and len(text))
                for doc_id, text in texts.items()
            ],
            DOCUMENTS_SCHEMA,
        ),
        "labels": arrow_table(
            [(doc_id, int(doc_id in toxic)) for doc_id in [*clean, *toxic][:-5]],
            "doc_id long, toxic int",
        ),
        "benchmark": arrow_table([(1, benchmark_text)], "item_id long, text string"),
    }
    for name, table in tables.items():
        pq.write_table(table, input_dir / f"{name}.parquet")
    return str(input_dir), clean | {100: ""} | {
        doc_id: text.replace(passage, "") for doc_id, text in overlapping.items()
    }


def test_pipeline_removes_only_injected_cases(spark, planted):
    input_dir, expected_texts = planted
    expected = zip(
        expected_texts,
        map(digest, expected_texts.values()),
        reference_token_ids(jobs.BYTE_TOKENIZER, expected_texts.values()),
    )
    assert_rows(
        corpus_pipeline.run(spark, input_dir).select("doc_id", "decoded_sha256", "ids"),
        expected,
    )


def test_pipeline_removes_repeated_passages_over_fifty_words_regardless_of_byte_length(
    spark, planted
):
    # Synthetic passages, each in two documents: 51 short words, 50 short words, and 10 words totaling over 400 bytes.
    over_word_limit, at_word_limit = (
        " ".join(f"{letter}{n}" for n in range(count))
        for letter, count in [("é", 51), ("u", 50)]
    )
    over_byte_limit = " ".join(str(n) * 45 for n in range(10))
    assert len(over_word_limit.encode()) < 400 < len(over_byte_limit.encode())
    cases = [
        (over_word_limit, ""),
        (at_word_limit, at_word_limit),
        (over_byte_limit, ""),
    ]
    texts = [
        (f"a{n}\n{passage}\tb{n}", f"a{n}\n{kept_text}\tb{n}")
        for n, (passage, kept_text) in enumerate(cases)
    ]
    texts += [
        (f"c{n}  {passage} d{n}", f"c{n}  {kept_text} d{n}")
        for n, (passage, kept_text) in enumerate(cases)
    ]
    texts += [(over_word_limit.replace(" ", "\n"), "")]
    rows = [(i, text, "en", "web", len(text)) for i, (text, _) in enumerate(texts)]
    expected = [
        (i, kept_text, "en", "web", len(kept_text))
        for i, (_, kept_text) in enumerate(texts)
        if kept_text
    ]
    assert_rows(
        corpus_pipeline.cut_repeated_passages(
            spark, documents(spark, rows, DOCUMENTS_SCHEMA), planted[0]
        ),
        expected,
    )


def test_failed_pipeline_resumes_after_last_completed_stage(
    spark, planted, tiny_data_dir, tmp_path, monkeypatch
):
    def filter_stage(spark, docs, data_dir):
        calls.append("first")
        return docs.filter("doc_id < 3")

    def fail_once_stage(spark, docs, data_dir):
        calls.append("second")
        return docs.filter(
            f"assert_true({calls.count('second')} > 1, 'outage') IS NULL"
        ).select("doc_id")

    calls = []
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", filter_stage), ("second", fail_once_stage)],
    )
    with pytest.raises(Exception, match="outage"):
        corpus_pipeline.run(spark, planted[0], str(tmp_path))
    assert_rows(
        corpus_pipeline.run(spark, planted[0], str(tmp_path)), [(0,), (1,), (2,)]
    )
    assert calls == ["first", "second", "second"]
    with pytest.raises(ValueError, match="was made from"):
        corpus_pipeline.run(spark, tiny_data_dir, str(tmp_path))


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_empty_input(spark, planted, name, stage):
    clean_row = (123_456, prose(random.Random(10), 200), "en", None, None)
    edge_case_rows = [
        (doc_id, text)
        for doc_id, text in make_edge_case_documents()
        if not text or len(set(text)) > 3
    ]
    result_df = stage(
        spark,
        documents(
            spark,
            [*with_null_and_duplicate_ids(edge_case_rows), clean_row],
            DOCUMENTS_SCHEMA,
        ),
        planted[0],
    )
    empty_df = stage(spark, documents(spark, [], DOCUMENTS_SCHEMA), planted[0])
    assert empty_df.collect() == [] and empty_df.dtypes == result_df.dtypes
    [row] = [row for row in result_df.collect() if row.doc_id == clean_row[0]]
    assert (
        row.decoded_sha256 == digest(clean_row[1])
        if name == "bpe_encoding"
        else row == clean_row
    )
