"""Compare deterministic jobs that cannot be expressed in SQL against brute-force Python implementations."""

import hashlib
import json
import re
from collections import Counter, defaultdict
from datetime import datetime

import numpy as np

from quire.plans import (
    end_to_end,
    evaluations,
    hosted,
    indexes,
    request_log,
    searches,
    streams,
    word_files,
)
from quire.plans.answers_sql import REPLAYED_ANSWERS
from quire.plans.shared_sql import contexts, nearest, valid_vectors_sql
from tests import brute_force as plain
from tests.fakes import OverlapGrader
from tests.support import (
    assert_matches_sql,
    assert_rows,
    on_all_tables,
    run_sql,
    read_table_rows,
    collect_tuples,
)


def listed_files(tables):
    rows = read_table_rows(tables, "word_files")
    return {
        row["path"]: row["content"]
        for row in rows
        if plain.is_word_file(row["path"], row["content"])
    }


def readable_files(tables):
    return {
        path: content
        for path, content in listed_files(tables).items()
        if plain.parse_xml_part(content)[0]
    }


def ingested_chunks(tables):
    files = listed_files(tables).items()
    return {
        (path, n): chunk
        for path, content in files
        for n, chunk in enumerate(plain.word_chunks(path, content))
    }


def elements(content, part, name, namespace=plain.WORD_NAMESPACE):
    root = plain.parse_xml_part(content, part)[0]
    return root.getElementsByTagNameNS(namespace, name) if root else []


def get_child_val(node, container_tag, tag):
    matches = [
        elem
        for child in node.childNodes
        if child.localName == container_tag
        for elem in plain.find(child, tag)
    ]
    return matches[0].getAttributeNS(plain.WORD_NAMESPACE, "val") if matches else None


def get_latest_replies(tables):
    attempts = sorted(
        read_table_rows(tables, "run_replies"), key=lambda row: row["attempt"]
    )
    replies = {(row["run_id"], row["question_id"]): row["reply"] for row in attempts}
    return {key: reply for key, reply in replies.items() if reply is not None}


@on_all_tables
def test_extract_word_text(spark, tables):
    parsed = {
        path: plain.parse_xml_part(content)
        for path, content in listed_files(tables).items()
    }
    expected = [
        (path, root and plain.node_text(root), error)
        for path, (root, error) in parsed.items()
    ]
    assert_rows(word_files.extract_word_text(spark, tables), expected)


@on_all_tables
def test_extract_word_tables(spark, tables):
    expected = []
    for path, content in readable_files(tables).items():
        for table_no, table in enumerate(
            plain.find(plain.parse_xml_part(content)[0], "tbl")
        ):
            cell_texts, headers = {}, {}
            for row_no, row in enumerate(plain.find(table, "tr")):
                column = 0
                for cell in plain.find(row, "tc"):
                    span = int(get_child_val(cell, "tcPr", "gridSpan") or 1)
                    text = plain.node_text(cell)
                    if get_child_val(cell, "tcPr", "vMerge") not in (None, "restart"):
                        text = cell_texts.get((row_no - 1, column), text)
                    cell_texts[row_no, column] = text
                    expected.append(
                        (
                            path,
                            table_no,
                            row_no,
                            column,
                            span,
                            text,
                            headers.get(column),
                        )
                    )
                    if row_no == 0:
                        headers |= dict.fromkeys(range(column, column + span), text)
                    column += span
    assert_rows(word_files.extract_word_tables(spark, tables), expected)


@on_all_tables
def test_chunk_word_table_rows(spark, tables):
    lines_by_row = defaultdict(list)
    for path, table_no, row_no, _, _, text, header in sorted(
        collect_tuples(word_files.extract_word_tables(spark, tables))
    ):
        if row_no > 0 and plain.clean(text):
            labelled = ": ".join(
                filter(None, [plain.clean(header or ""), plain.clean(text)])
            )
            lines_by_row[path, table_no, row_no].append(labelled.replace("\n", " "))
    assert_rows(
        word_files.chunk_word_table_rows(spark, tables),
        [(*key, "\n".join(lines)) for key, lines in lines_by_row.items()],
    )


@on_all_tables
def test_extract_word_notes(spark, tables):
    expected = []
    for path, content in readable_files(tables).items():
        for kind in ("footnote", "comment"):
            for note in elements(content, f"word/{kind}s.xml", kind):
                note_id, note_type, author = (
                    note.getAttributeNS(plain.WORD_NAMESPACE, name)
                    for name in ("id", "type", "author")
                )
                if note_type in ("", "normal"):
                    expected.append(
                        (
                            path,
                            kind,
                            int(note_id),
                            plain.node_text(note),
                            author or None,
                        )
                    )
        for kind in ("header", "footer"):
            roots = {
                n: plain.parse_xml_part(content, f"word/{kind}{n}.xml")[0]
                for n in range(4)
            }
            expected += [
                (path, kind, n, plain.node_text(root), None)
                for n, root in roots.items()
                if root
            ]
    assert_rows(word_files.extract_word_notes(spark, tables), expected)


@on_all_tables
def test_extract_word_properties(spark, tables):
    expected = []
    for path, content in readable_files(tables).items():
        title, author, revision, created = (
            "".join(
                n.data
                for e in elements(content, "docProps/core.xml", name, "*")[:1]
                for n in e.childNodes
            )
            for name in ("title", "creator", "revision", "created")
        )
        try:
            created_at = datetime.strptime(created, "%Y-%m-%dT%H:%M:%S%z")
        except ValueError:
            created_at = None
        title = title.strip(" \t\r\n") or path.split("/")[-1][:-5]
        author = author.strip(" \t\r\n") or None
        expected.append(
            (
                path,
                title,
                author,
                int(revision) if revision.isdigit() else None,
                created_at,
            )
        )
    assert_rows(word_files.extract_word_properties(spark, tables), expected)


@on_all_tables
def test_chunk_word_sections(spark, tables):
    expected = []
    for path, content in readable_files(tables).items():
        style_names = {
            name.parentNode.getAttributeNS(
                plain.WORD_NAMESPACE, "styleId"
            ): name.getAttributeNS(plain.WORD_NAMESPACE, "val").lower()
            for name in elements(content, "word/styles.xml", "name")
        }
        sections = [([], [])]
        for block in plain.find(plain.parse_xml_part(content)[0], "p", "tbl"):
            style, text = style_names.get(
                get_child_val(block, "pPr", "pStyle"), ""
            ), plain.node_text(block)
            if re.fullmatch("heading [1-9]", style) and plain.clean(text):
                sections.append(
                    (
                        [h for h in sections[-1][0] if h[0] < style]
                        + [(style, plain.clean(text))],
                        [],
                    )
                )
            else:
                sections[-1][1].append(text)
        for section_no, (headings, lines) in enumerate(sections):
            chunks = enumerate(plain.windows(plain.clean("\n".join(lines))))
            expected += [
                (path, section_no, n, " > ".join(text for _, text in headings), chunk)
                for n, chunk in chunks
            ]
    assert_rows(word_files.chunk_word_sections(spark, tables), expected)


@on_all_tables
def test_ingest_word_folder(spark, tables):
    expected = [
        (f"{path}#{n}", path, n, 400 * n, chunk)
        for (path, n), chunk in ingested_chunks(tables).items()
    ]
    assert_rows(word_files.ingest_word_folder(spark, tables), expected)


def chunks_before_and_after_events(tables):
    mtimes = {
        row["path"]: row["modification_time"]
        for row in read_table_rows(tables, "word_files")
    }
    events = {
        p: e
        for p, e in plain.latest_events_by_path(tables).items()
        if p not in mtimes or e["event_time"] >= mtimes[p]
    }
    before = ingested_chunks(tables)
    after = {key: chunk for key, chunk in before.items() if key[0] not in events}
    after |= {
        (path, n): chunk
        for path, event in events.items()
        for n, chunk in enumerate(plain.event_chunks(event))
    }
    return before, after, events


@on_all_tables
def test_word_uploads_to_index(spark, tables):
    _, chunks, events = chunks_before_and_after_events(tables)
    expected = [
        (
            path,
            chunk_no,
            chunk,
            norm,
            events[path]["event_id"] if path in events else None,
        )
        for (path, chunk_no), chunk in chunks.items()
        if (norm := float(np.linalg.norm(plain.embed(chunk))))
    ]
    assert_rows(streams.word_uploads_to_index(spark, tables), expected)


@on_all_tables
def test_refresh_chunk_table(spark, tables):
    before, after, _ = chunks_before_and_after_events(tables)
    expected = [(*key, "deleted", None) for key in before.keys() - after.keys()]
    for key, chunk in after.items():
        status = (
            "inserted"
            if key not in before
            else "unchanged" if before[key] == chunk else "updated"
        )
        expected.append((*key, status, chunk))
    assert_rows(word_files.refresh_chunk_table(spark, tables), expected)


@on_all_tables
def test_stream_word_uploads(spark, tables):
    events = plain.latest_events_by_path(tables).values()
    expected = [
        (e["path"], n, chunk, e["event_id"])
        for e in events
        for n, chunk in enumerate(plain.event_chunks(e))
    ]
    assert_rows(streams.stream_word_uploads(spark, tables), expected)


@on_all_tables
def test_word_folder_to_answers(spark, tables):
    chunks = ingested_chunks(tables)
    unit_vectors = {
        key: v / np.linalg.norm(v)
        for key, chunk in chunks.items()
        if (v := plain.embed(chunk)).any()
    }
    expected = []
    for row in read_table_rows(tables, "eval_questions"):
        query, phrase = plain.embed(row["question"]), row["expected_phrase"]
        scores = [
            (-round(query @ v / np.linalg.norm(query), 6), key)
            for key, v in unit_vectors.items()
            if query.any()
        ]
        hits = sorted(scores)[:5]
        context = "\n\n".join(chunks[key] for _, key in hits)
        top = (
            (context.split("\n")[0] or context.split("\n")[1], *hits[0][1], -hits[0][0])
            if hits
            else [None] * 4
        )
        expected.append(
            (row["question_id"], *top, len(hits), phrase in context if phrase else None)
        )
    assert_rows(end_to_end.word_folder_to_answers(spark, tables), expected)


@on_all_tables
def test_embed_with_hosted_model_dry_run(spark, tables):
    expected = [
        (
            f"{path}#{n}",
            path,
            n,
            "trigram-hash-256",
            256,
            float(np.linalg.norm(plain.embed(chunk))),
            None,
        )
        for (path, n), chunk in ingested_chunks(tables).items()
    ]
    assert_rows(hosted.embed_with_hosted_model(spark, tables), expected)


@on_all_tables
def test_answer_with_hosted_model_dry_run(spark, tables):
    answers = hosted.answer_with_hosted_model(spark, tables).filter(
        "error IS NULL AND model_id = 'first-line'"
    )
    sql = f"SELECT request_id, answer, sources FROM ({REPLAYED_ANSWERS})"
    assert_matches_sql(answers.select("request_id", "answer", "sources"), sql, tables)


@on_all_tables
def test_judge_replies_with_model_passes_reply_and_sources_to_grader(spark, tables):
    hits_sql = """(SELECT run_id, question_id, chunk_id, content, min(hit_rank) AS rank
               FROM run_hits JOIN source_chunks USING (chunk_id)
               WHERE hit_rank BETWEEN 1 AND 5 AND content <> '' GROUP BY ALL)"""
    context_rows = run_sql(
        f"FROM {contexts(hits_sql, 'run_id, question_id')}", tables
    ).to_pylist()
    sources = {
        (row["run_id"], row["question_id"]): row["context"] for row in context_rows
    }
    phrases = {
        row["question_id"]: row["expected_phrase"]
        for row in read_table_rows(tables, "eval_questions")
    }
    checks_by_run = defaultdict(list)
    for (run, question), reply in get_latest_replies(tables).items():
        checks_by_run[run].append(
            (
                (phrases.get(question) or "") in reply,
                reply in sources.get((run, question), ""),
            )
        )
    expected = [
        (run, len(checks), 0, *(1 + 4 * np.mean(checks, axis=0)).tolist())
        for run, checks in checks_by_run.items()
    ]
    assert_rows(
        hosted.judge_replies_with_model(spark, tables, grader=OverlapGrader()).drop(
            "model_id"
        ),
        expected,
    )


@on_all_tables
def test_build_vector_index(spark, tables):
    expected = [
        (
            c["chunk_id"],
            c["doc_id"],
            c["folder"],
            c["lang"],
            hashlib.sha256(c["content"].encode()).hexdigest(),
            norm,
            1,
        )
        for c in read_table_rows(tables, "source_chunks")
        if (norm := float(np.linalg.norm(plain.embed(c["content"]))))
    ]
    entries = indexes.build_vector_index(spark, tables)
    assert_rows(entries.filter("list_id IS NOT NULL").drop("list_id"), expected)
    assert entries.select("content_hash", "list_id").distinct().count() == len(
        {row[4] for row in expected}
    )


@on_all_tables
def test_build_keyword_index(spark, tables):
    postings_by_term = defaultdict(list)
    for chunk in read_table_rows(tables, "source_chunks"):
        for term, term_freq in plain.terms(chunk["content"]).items():
            postings_by_term[term].append((chunk["doc_id"], term_freq))
    expected = []
    for term, postings in postings_by_term.items():
        doc_ids, term_freq = zip(*postings)
        expected.append(
            (term, len(postings), len(set(doc_ids)), sum(term_freq), max(term_freq))
        )
    assert_rows(indexes.build_keyword_index(spark, tables), expected)


@on_all_tables
def test_search_keywords(spark, tables):
    assert_rows(searches.search_keywords(spark, tables), plain.bm25(tables, 5))


@on_all_tables
def test_search_hybrid(spark, tables):
    knn_sql = nearest(
        valid_vectors_sql("eval_questions"),
        "question_id",
        valid_vectors_sql("source_chunks"),
        "chunk_id",
        50,
    )
    ranks = defaultdict(lambda: defaultdict(lambda: [None, None]))
    for hit in run_sql(knn_sql, tables).to_pylist():
        ranks[hit["question_id"]][hit["chunk_id"]][0] = hit["rank"]
    for question, rank, chunk, _ in plain.bm25(tables, 50):
        ranks[question][chunk][1] = rank
    expected = []
    for question, chunks in ranks.items():
        fused = sorted(
            (-round(sum(1 / (60 + r) for r in rank_pair if r), 9), chunk)
            for chunk, rank_pair in chunks.items()
        )
        expected += [
            (question, n, chunk, -score, *chunks[chunk])
            for n, (score, chunk) in enumerate(fused[:5], 1)
        ]
    assert_rows(searches.search_hybrid(spark, tables), expected)


@on_all_tables
def test_evaluate_replies(spark, tables):
    def normalize_answer(text):
        return re.sub("[ \t\r\n]", "", plain.normalize_text(text or ""))

    phrases = {
        row["question_id"]: normalize_answer(row["expected_phrase"])
        for row in read_table_rows(tables, "eval_questions")
    }
    phrases, replies = {
        key: phrase for key, phrase in phrases.items() if phrase
    }, get_latest_replies(tables)
    expected = []
    for run in (row["run_id"] for row in read_table_rows(tables, "experiment_runs")):
        pairs = [
            (normalize_answer(replies[run, key]), phrase)
            for key, phrase in phrases.items()
            if (run, key) in replies
        ]
        totals = (
            sum(reply == phrase for reply, phrase in pairs),
            sum(phrase in reply for reply, phrase in pairs),
            sum(
                2 * (Counter(reply) & Counter(phrase)).total() / len(reply + phrase)
                for reply, phrase in pairs
            ),
        )
        expected.append(
            (
                run,
                len(phrases),
                len(pairs),
                *(total / len(phrases) if phrases else None for total in totals),
            )
        )
    assert_rows(evaluations.evaluate_replies(spark, tables), expected)


@on_all_tables
def test_calibrate_hit_scores(spark, tables):
    sql = """
        SELECT score, count(*) AS n, sum(is_relevant::INT)::BIGINT AS relevant
        FROM (SELECT DISTINCT * FROM run_hits WHERE isfinite(score))
        JOIN (SELECT question_id, chunk_id, max(grade) >= 1 AS is_relevant FROM judgments GROUP BY ALL)
        USING (question_id, chunk_id) WHERE is_relevant IS NOT NULL GROUP BY score ORDER BY score"""
    scores, n_hits, n_relevant = run_sql(sql, tables).to_pydict().values()
    cum_hits = np.cumsum([0, *n_hits])
    cum_relevant = np.cumsum([0, *n_relevant])

    def compute_isotonic_fit(i):
        """Return the isotonic fit at ``i``: the max over starts <= ``i`` of the min mean over ends >= ``i``."""
        means = (cum_relevant[i + 1 :] - cum_relevant[: i + 1, None]) / (
            cum_hits[i + 1 :] - cum_hits[: i + 1, None]
        )
        return float(means.min(axis=1).max())

    expected = zip(
        scores, n_hits, n_relevant, map(compute_isotonic_fit, range(len(n_hits)))
    )
    assert_rows(evaluations.calibrate_hit_scores(spark, tables), expected)


@on_all_tables
def test_find_frequent_questions(spark, tables):
    questions_by_folder = defaultdict(lambda: defaultdict(list))
    for row in {
        row["request_id"]: row for row in read_table_rows(tables, "chat_requests")
    }.values():
        try:
            question = re.sub(
                "[ \t\r\n]+",
                " ",
                plain.normalize_text(json.loads(row["payload"])["query"]),
            ).strip(" ")
        except (TypeError, ValueError, KeyError):
            continue
        questions_by_folder["unknown" if row["folder"] is None else row["folder"]][
            question
        ].append(row)
    expected = []
    for folder, questions in questions_by_folder.items():
        ranked = sorted(
            (-len(rows), question, rows)
            for question, rows in questions.items()
            if question and len(rows) > 1
        )
        for rank, (_, question, rows) in enumerate(ranked[:10], 1):
            tokens = sum(
                (row["prompt_tokens"] or 0) + (row["completion_tokens"] or 0)
                for row in rows
            )
            expected.append(
                (
                    folder,
                    rank,
                    question,
                    len(rows),
                    len({row["user_id"] for row in rows} - {None}),
                    tokens,
                )
            )
    assert_rows(request_log.find_frequent_questions(spark, tables), expected)
