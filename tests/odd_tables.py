"""Small synthetic versions of every input table, covering the edge cases their schemas allow.

The data includes nulls, duplicate rows, invalid vectors, corrupt files, tied scores, orphaned foreign keys
and extreme values. It is skewed: one folder, document, chunk, user and session has about a third of the rows.
"""

import json
import random
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq

from quire.sources.tables import SCHEMAS
from tests.support import arrow_table
from tests.word_builder import (
    zip_archive,
    cell,
    docx,
    paragraph,
    styles,
    table,
    text_docx,
)

START = datetime(2025, 3, 2, 22, tzinfo=timezone.utc)
INT_MAX = 2**31 - 1
WORDS = [
    "leave",
    "Policy",
    "30",
    "days",
    "休暇",
    "の申請",
    "𠮷野家",
    "ＡＢＣ",
    "ｶﾞｲﾄﾞ",
    "{question}",
    "$1",
    "a\\b",
    "É",
]
SEPARATORS = [
    " ",
    " ",
    "",
    "",
    "。",
    ". ",
    "!?",
    "、",
    "\n",
    "\n\n",
    "\r\n",
    "\r",
    "\t",
    "\N{IDEOGRAPHIC SPACE}",
    "\xa0",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "x",
    "ab",
    "\n \nlate line",
    "\N{LINE SEPARATOR}\x85\x0b",
    "{context}",
]
FOLDERS = ["common", "common", "common", "人事", "unknown", "a b", "", None]
EDGE_CASE_PAYLOADS = [
    None,
    "",
    "null",
    "{}",
    '[{"query": "leave"}]',
    '{"query": "cut',
    '{"query": "leave"} trailing',
    '{"query": "leave"}{"query": "days"}',
    '{"query": "leave"}, 1',
    "{'query': 'leave'}",
    '{"Query": "leave"}',
    '{"query": ""}',
    '{"query": " \\t"}',
    '{"query": 404}',
    '{"query": ["leave"]}',
    '{"client": {"query": "leave"}}',
    ' {"query": "leave", "top_k": 2.0, "history": "[1]"}\n',
    '{"query": "leave", "top_k": "3", "history": {"a": 1}}',
    '{"query": "leave", "top_k": 99999999999999999999, "history": [null, 1, [2, 3]]}',
    '{"query": "leave", "client": {"x": 1, "x": 2}, "y": 1, "y": 2, "history": [{"a": 1, "a": 2}]}',
    '{"\\u0071uery": "_\\"a\\\\", "_query": "days", "top_k": 1e1}',
    '{"_query": "leave", "end of body": "1"}',
    '{"query": "leave", "client": "bad \\q escape"}',
]


def write_tables(output_dir, tables):
    """Write every input table to ``output_dir`` as Parquet. Tables missing from ``tables`` are written empty."""
    for name, ddl in SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), ddl),
            f"{output_dir}/{name}.parquet",
            row_group_size=50,
        )
    return str(output_dir)


class EdgeCaseTables:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.topics = [[self.random.gauss(0, 1) for _ in range(64)] for _ in range(6)]

    def build(self):
        return {name: getattr(self, name)() for name in SCHEMAS}

    def pick(self, *values):
        return self.random.choice(values)

    def hot(self, max_id):
        return 1 if self.random.random() < 1 / 3 else self.random.randint(-1, max_id)

    def time(self, step_minutes=30, steps=12):
        return START + timedelta(
            minutes=step_minutes * self.random.randrange(steps),
            microseconds=self.pick(0, 0, 1),
        )

    def prose(self, n_words):
        return "".join(
            self.pick(*WORDS) + self.pick(*SEPARATORS) for _ in range(n_words)
        )

    def text(self, *word_counts):
        return (
            self.pick(*EDGE_CASE_TEXTS)
            if self.random.random() < 0.2
            else self.prose(self.pick(*word_counts))
        )

    def vector(self):
        topic = self.pick(*self.topics)
        random_value = self.random.random()
        if random_value < 0.15:
            invalid_vectors = [
                [value, *topic[1:]]
                for value in (None, float("nan"), float("inf"), float("-inf"))
            ]
            return self.pick(
                None,
                [],
                topic[1:],
                [*topic, 1.0],
                [0.0] * 64,
                [-0.0] * 64,
                *invalid_vectors,
            )
        if random_value < 0.45:
            scale = self.pick(1, 1, 2.0**100, 2.0**-100)
            return [value * scale for value in self.topics[0]]
        return [value + self.random.gauss(0, 0.7) for value in topic]

    def arrived(self, rows):
        """Return the rows in random order, with a fifth of them duplicated and ten extra copies of the first."""
        rows = rows + self.random.sample(rows, len(rows) // 5) + rows[:1] * 10
        return self.random.sample(rows, len(rows))

    def word_content(self):
        sections = (
            paragraph("Intro")
            + paragraph(self.prose(2), "h")
            + table([cell("a"), cell(self.prose(3))])
        )
        return self.pick(
            *(text_docx(self.prose(n_words)) for n_words in (3, 120, 300, 300)),
            text_docx("the same in many files " * 30),
            docx(sections, styles({"h": "Heading 1"})),
            self.pick(
                b"",
                b"not a zip",
                docx(""),
                docx("<w:p>"),
                zip_archive({"other.xml": "<a/>"}),
            ),
        )

    def word_path(self, index):
        edge_case_paths = [
            "top.DOCX",
            "a/~$lock.docx",
            "_x/a.docx",
            "a/.b.docx",
            "_k=v/a.docx",
            "a/b.doc",
            "../out.docx",
        ]
        edge_case_paths += [
            "人事/50% #1 a+b%20.docx",
            "k=v/a:b [1]{2}*.docx",
            "~$dir/a.docx",
            "a/𠮷.docx",
            "a/ｶ.docx",
        ]
        return (
            edge_case_paths[index]
            if index < len(edge_case_paths)
            else f"common/{index}.docx"
        )

    def word_files(self):
        contents = [
            text_docx("odd name") if i < 12 else self.word_content() for i in range(36)
        ]
        return [
            (self.word_path(i), self.time(steps=4), len(content), content)
            for i, content in enumerate(contents)
        ]

    def file_events(self):
        return self.arrived(
            [
                (
                    event_id,
                    self.word_path(
                        self.pick(
                            20, self.random.randrange(44), self.random.randrange(44)
                        )
                    ),
                    self.pick("put", "put", "put", "delete", "PUT"),
                    self.time(steps=6),
                    self.time(),
                    self.pick(None, *(self.word_content() for _ in range(5))),
                )
                for event_id in range(70)
            ]
        )

    def doc_texts(self):
        boundary_texts = [
            letter * n
            for letter in ("𠮷", "a")
            for n in (256, 257, 480, 481, 499, 500, 501, 900, 901, 1000)
        ]
        boundary_texts += [
            "a" * n + separator + "b" * 600
            for n in (98, 99, 100, 498, 499, 500)
            for separator in ("\n\n", "...", " ")
        ]
        texts = [
            *EDGE_CASE_TEXTS,
            *boundary_texts,
            "." * 1200,
            self.prose(16_000),
            *(self.text(5, 200, 900) for _ in range(15)),
        ]
        return [
            (doc_id, self.pick(*FOLDERS), self.pick("ja", None), text)
            for doc_id, text in enumerate(texts)
        ]

    def chunk(self):
        position = self.pick(*range(8), -2, INT_MAX)
        content = self.pick(
            "standard notice", self.text(2, 20, 20, 200), self.text(2, 20, 20, 1000)
        )
        return (
            self.hot(12),
            position,
            self.pick(*FOLDERS),
            self.pick("ja", "en", None),
            content,
            self.vector(),
        )

    def source_chunks(self):
        ages = [timedelta(days=days) for days in (0, 89, 90, 90, 91)]
        return [
            (
                chunk_id,
                *self.chunk(),
                self.pick(None, *(self.time() - age for age in ages)),
            )
            for chunk_id in range(-1, 90)
        ]

    def chunk_changes(self):
        change_types = (
            "insert",
            "update_preimage",
            "update_postimage",
            "update_postimage",
            "delete",
            "DELETE",
        )
        return self.arrived(
            [
                (
                    change_id,
                    self.hot(100),
                    self.pick(*change_types),
                    self.pick(-1, 0, 5, 20, 21, 40),
                    self.time(),
                    *self.chunk(),
                )
                for change_id in range(90)
            ]
        )

    def index_centroids(self):
        vectors = [
            *self.topics,
            self.topics[0],
            [0.0] * 64,
            [1.0],
            [None] * 64,
            [-x for x in self.topics[1]],
        ]
        return [(2**33 - 7 * i, vector) for i, vector in enumerate(vectors)]

    def eval_questions(self):
        phrases = (None, "", " \t", "ＡＢＣ", "days", "休暇", "leave Policy")
        return [
            (
                question_id,
                self.text(2, 6),
                self.pick("ja", "en", "unknown", None),
                self.vector(),
                self.pick(*phrases),
            )
            for question_id in range(-1, 24)
        ]

    def judgments(self):
        grades = (None, -1, 0, 0, 1, 2, 3)
        names = (None, "a", "a", "A", "a ", "b", "")
        return [
            (
                i,
                self.hot(26),
                self.hot(95),
                self.pick(*grades),
                names[i % 7],
                self.time(),
            )
            for i in range(500)
        ]

    def experiment_runs(self):
        templates = (
            None,
            "",
            "{question}",
            "{{context}} {Context} {con{question}text} $0 \\ {question}{context}",
        )
        return [
            (
                run_id,
                self.pick("a", "a", "A", "b"),
                None,
                self.pick(None, 1, 1, run_id, 99),
                self.pick("FINISHED", "FINISHED", "finished", "FAILED"),
                self.time(),
                self.pick(None, 5),
                self.pick(None, -1, 0, 1, 15, 32, 300, INT_MAX),
                self.pick(*templates),
            )
            for run_id in range(10)
        ]

    def run_hits(self):
        search_keys = {(self.hot(7), self.hot(26)) for _ in range(150)}
        scores = (
            None,
            float("nan"),
            float("inf"),
            0.0,
            -0.0,
            -1.5,
            0.25,
            0.5,
            0.75,
            0.9,
        )
        return self.arrived(
            [
                (*search_key, rank, self.hot(95), self.pick(*scores))
                for search_key in sorted(search_keys)
                for rank in self.random.sample(range(-1, 13), self.pick(1, 5, 12))
            ]
        )

    def run_replies(self):
        attempt_keys = {
            (self.hot(11), self.hot(26), self.pick(1, 2, 3)) for _ in range(300)
        }
        return self.arrived(
            [
                (
                    *attempt_key,
                    self.pick(None, " abc", self.text(1, 4, 400)),
                    self.pick(None, None, "timeout"),
                    None,
                )
                for attempt_key in sorted(attempt_keys)
            ]
        )

    def chat_requests(self):
        rows = []
        for request_id in range(120):
            payload = {
                "query": self.pick("Leave  days", "ｌeave days\n", self.text(3, 70)),
                "top_k": self.pick(0, 1, 100),
            }
            requested_at = self.time(steps=16) + timedelta(days=self.pick(0, 0, 0, 21))
            rows.append(
                (
                    request_id,
                    *(
                        self.pick(None, self.hot(9), self.hot(9), self.hot(9))
                        for _ in ("user", "session")
                    ),
                    self.pick(*FOLDERS, "no such folder"),
                    requested_at,
                    requested_at + timedelta(minutes=10, microseconds=self.pick(0, 1)),
                    (
                        EDGE_CASE_PAYLOADS[request_id]
                        if request_id < len(EDGE_CASE_PAYLOADS)
                        else json.dumps(payload)
                    ),
                    self.vector(),
                    self.pick(200, 200, 400, 429, 500, None),
                    *(
                        self.pick(None, request_id, INT_MAX)
                        for _ in ("latency", "prompt", "completion")
                    ),
                )
            )
        return self.arrived(rows)

    def folder_access(self):
        user_ids = [
            self.pick(None, self.hot(9), self.hot(9), self.hot(9)) for _ in range(90)
        ]
        folders = (*FOLDERS, "Common", "common ")
        return [
            (
                grant_id,
                user_id,
                self.pick(*folders),
                self.time(),
                self.pick(None, self.time(), self.time()),
            )
            for grant_id, user_id in enumerate(user_ids)
        ]

    def documents(self):
        return [
            (
                doc_id,
                self.pick("copied text " * 60, self.text(5, 300)),
                None,
                None,
                None,
            )
            for doc_id in range(30)
        ]

    def benchmark(self):
        return [
            (item_id, self.pick("copied text", self.text(4))) for item_id in range(25)
        ]
