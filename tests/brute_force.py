"""Brute-force reference implementations of logic that SQL cannot express. They share no code with the library."""

import hashlib
import io
import math
import re
import unicodedata
import zipfile
from collections import Counter
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import numpy as np

from tests.support import read_table_rows

WORD_NAMESPACE = "http://schemas.openxmlformats.org/wordprocessingml/2006/main"


def clean(text):
    text = re.sub(
        "[ \t\xa0\N{IDEOGRAPHIC SPACE}]+",
        " ",
        text.replace("\r\n", "\n").replace("\r", "\n"),
    )
    return "\n".join(line.strip(" ") for line in text.split("\n") if line.strip(" "))


def windows(text, size=500, overlap=100):
    chunks = [text[:size]] if text else []
    while len(text) > size:
        text = text[size - overlap :]
        chunks.append(text[:size])
    return chunks


def embed(text, dim=256):
    vector, text = np.zeros(dim), (text or "").lower()
    for trigram in {text[i : i + 3] for i in range(max(len(text) - 2, 1))} - {""}:
        digest = hashlib.md5(trigram.encode()).hexdigest()
        vector[int(digest[:7], 16) % dim] += 1 if digest[7] < "8" else -1
    return vector


def normalize_text(text):
    return unicodedata.normalize("NFKC", text).lower()


def terms(text):
    term_counts = Counter(re.findall("[a-z0-9]+", normalize_text(text or "")))
    cjk_chars = (
        c if 0x3040 <= ord(c) <= 0x30FF or 0x4E00 <= ord(c) <= 0x9FFF else " "
        for c in normalize_text(text or "")
    )
    for segment in "".join(cjk_chars).split():
        term_counts.update(segment[i : i + 2] for i in range(max(len(segment) - 1, 1)))
    return term_counts


def bm25(data_dir, top_k):
    chunks = {
        row["chunk_id"]: terms(row["content"])
        for row in read_table_rows(data_dir, "source_chunks")
    }
    chunks = {chunk_id: counts for chunk_id, counts in chunks.items() if counts}
    doc_freqs = Counter(term for counts in chunks.values() for term in counts)
    avg_length = sum(counts.total() for counts in chunks.values()) / max(len(chunks), 1)

    def score_term(term, counts):
        idf = math.log(
            1 + (len(chunks) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
        )
        return (
            idf
            * counts[term]
            * 2.2
            / (counts[term] + 1.2 * (0.25 + 0.75 * counts.total() / avg_length))
        )

    for row in read_table_rows(data_dir, "eval_questions"):
        query_terms = terms(row["question"]).keys()
        scores = [
            (
                -round(
                    sum(
                        score_term(term, counts) for term in query_terms & counts.keys()
                    ),
                    6,
                ),
                chunk_id,
            )
            for chunk_id, counts in chunks.items()
            if query_terms & counts.keys()
        ]
        for rank, (negated_score, chunk_id) in enumerate(sorted(scores)[:top_k], 1):
            yield row["question_id"], rank, chunk_id, -negated_score


def unit_vectors(data_dir, table, column="embedding"):
    """Return a table's valid vectors, L2-normalized and keyed by its first column."""
    vectors = {
        next(iter(row.values())): np.array(row[column] or [], float)
        for row in read_table_rows(data_dir, table)
    }
    valid_vectors = {
        key: v
        for key, v in vectors.items()
        if len(v) == 64 and np.isfinite(v).all() and v.any()
    }
    return {key: v / np.linalg.norm(v) for key, v in sorted(valid_vectors.items())}


def group_means(vectors, assignments):
    """Return the L2-normalized centroid of each group, given a mapping from vector ID to group."""
    sums = {}
    for key, group in assignments.items():
        sums[group] = sums.get(group, 0) + vectors[key]
    return {group: total / np.linalg.norm(total) for group, total in sums.items()}


def mean_similarity(vectors, assignments):
    centroids = group_means(vectors, assignments)
    return np.mean(
        [vectors[key] @ centroids[group] for key, group in assignments.items()]
    )


def is_word_file(path, content):
    segments = path.split("/")
    is_hidden = segments[-1].startswith("~$") or any(
        segment.startswith(("_", ".")) for segment in segments
    )
    return bool(content) and path.lower().endswith(".docx") and not is_hidden


def parse_xml_part(content, name="word/document.xml"):
    """Parse a DOCX part, returning ``(root_element, None)`` on success or ``(None, error_code)`` on failure."""
    try:
        data = zipfile.ZipFile(io.BytesIO(content)).read(name)
        if len(data) > 16 * 2**20 or b"<!DOCTYPE" in data:
            return None, "too_large" if len(data) > 16 * 2**20 else "has_dtd"
        return minidom.parseString(data).documentElement, None
    except (zipfile.BadZipFile, KeyError, ExpatError) as error:
        return (
            None,
            {
                zipfile.BadZipFile: "not_zip",
                KeyError: "no_main_part",
                ExpatError: "bad_xml",
            }[type(error)],
        )


def find(node, *tags):
    for child in node.childNodes:
        tag = child.localName if child.namespaceURI == WORD_NAMESPACE else None
        if tag in tags:
            yield child
        elif tag not in ("del", "moveFrom", "rt", "txbxContent"):
            yield from find(child, *tags)


def node_text(node):
    if node.localName == "t":
        return "".join(child.data for child in node.childNodes)
    if node.localName in ("tab", "br", "cr"):
        return (
            ("\t" if node.localName == "tab" else "\n")
            if node.parentNode.localName == "r"
            else ""
        )
    layouts = {
        "p": ("", ["t", "tab", "br", "cr"]),
        "tbl": ("\n", ["tr"]),
        "tr": ("\t", ["tc"]),
    }
    separator, tags = layouts.get(node.localName, ("\n", ["p", "tbl"]))
    return separator.join(map(node_text, find(node, *tags)))


def word_chunks(path, content):
    root = parse_xml_part(content)[0] if is_word_file(path, content) else None
    return windows(clean(node_text(root))) if root else []


def latest_events_by_path(data_dir):
    events = sorted(
        read_table_rows(data_dir, "file_events"),
        key=lambda event: (event["event_time"], event["event_id"]),
    )
    return {
        event["path"]: event
        for event in events
        if event["event_type"] in ("put", "delete")
    }


def event_chunks(event):
    return (
        word_chunks(event["path"], event["content"])
        if event["event_type"] == "put"
        else []
    )
