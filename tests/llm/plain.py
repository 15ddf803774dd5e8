"""Brute-force reference implementations of the operators. Input rows are ``(doc_id, text)`` in corpus order."""

import re
from collections import Counter
from itertools import combinations, groupby

import xxhash


def without_repeated_bytes(rows, length, min_words=None):
    texts = [(text or "").encode() for _, text in rows]
    byte_ngram_counts = Counter(
        hash(text[offset : offset + length])
        for text in texts
        for offset in range(len(text) - length + 1)
    )
    word_ngram_counts = Counter(
        ngram for text in texts for ngram, _, _ in _iter_word_ngrams(text, min_words)
    )
    for (doc_id, _), text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for ngram, start, stop in _iter_word_ngrams(text, min_words):
            if word_ngram_counts[ngram] > 1:
                removal_mask[start:stop] = b"\1" * (stop - start)
        for offset in range(len(text) - length + 1):
            if byte_ngram_counts[hash(text[offset : offset + length])] > 1:
                removal_mask[offset : offset + length] = b"\1" * length
        spans = [
            {"start": match.start(), "stop": match.end()}
            for match in re.finditer(b"\1+", removal_mask)
        ]
        retained_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        yield doc_id, len(text), sum(
            removal_mask
        ), spans, retained_bytes, _decode_retained_bytes(text, removal_mask)


def count_repeated_ngram_words(rows, length):
    ngrams_per_doc = [
        [ngram for ngram, _, _ in _iter_word_ngrams((text or "").encode(), length)]
        for _, text in rows
    ]
    counts = Counter(ngram for doc_ngrams in ngrams_per_doc for ngram in doc_ngrams)
    for (doc_id, _), doc_ngrams in zip(rows, ngrams_per_doc):
        starts = [start for start, ngram in enumerate(doc_ngrams) if counts[ngram] > 1]
        yield doc_id, len(
            {position for start in starts for position in range(start, start + length)}
        )


def _iter_word_ngrams(text, length):
    words = list(re.finditer(rb"\S+", text))
    for start in range(len(words) - length + 1 if length else 0):
        ngram = words[start : start + length]
        yield b" ".join(word[0] for word in ngram), ngram[0].start(), ngram[-1].end()


def _decode_retained_bytes(text, removal_mask):
    segments = groupby(zip(text, removal_mask), key=lambda pair: pair[1])
    return "".join(
        bytes(byte for byte, _ in segment).decode(errors="ignore")
        for is_removed, segment in segments
        if not is_removed
    )


def without_repeated_words(rows, length):
    seen = set()
    for doc_id, text in rows:
        words, removed_positions = (text or "").encode().split(), set()
        for start in range(len(words) - length + 1):
            if (ngram := b" ".join(words[start : start + length])) in seen:
                removed_positions.update(range(start, start + length))
            seen.add(ngram)
        yield doc_id, len(words), len(removed_positions), b" ".join(
            w for i, w in enumerate(words) if i not in removed_positions
        ).decode()


def simhash(text, size=3):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    ]
    bit_columns = zip(
        *(f"{xxhash.xxh64_intdigest(shingle, 42):064b}" for shingle in shingles)
    )
    return int(
        "".join(str(int(2 * bits.count("1") > len(shingles))) for bits in bit_columns)
        or "0",
        2,
    )


def find_component_roots(n_rows, has_edge):
    """Return the lowest row index in each row's connected component."""
    roots = list(range(n_rows))
    for a, b in combinations(range(n_rows), 2):
        if roots[a] != roots[b] and has_edge(a, b):
            low, high = sorted([roots[a], roots[b]])
            roots = [low if root == high else root for root in roots]
    return roots


def jaccard(left, right):
    return len(left & right) / len(left | right) if left | right else 1.0


def contamination(rows, items, length):
    def tokenize(text):
        return tuple(
            re.findall(
                rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
            )
        )

    item_ids_by_ngram = {}
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - length + 1, bool(words))):
            item_ids_by_ngram.setdefault(words[start : start + length], set()).add(
                item_id
            )
    ngram_sizes = {len(ngram) for ngram in item_ids_by_ngram}
    for doc_id, text in rows:
        words = tokenize(text)
        matched_positions = set()
        matched_item_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if words[start : start + size] in item_ids_by_ngram:
                    matched_positions.update(range(start, start + size))
                    matched_item_ids |= item_ids_by_ngram[words[start : start + size]]
        yield doc_id, len(words), len(matched_positions), sorted(
            matched_item_ids - {None}
        ), bool(matched_positions)
