"""Text column expressions. Lengths and offsets are in code points, and words need not be space-delimited."""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import KeysView

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    arrow_udf,
    btrim,
    call_function,
    coalesce,
    col,
    least,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    sha2,
    split,
    struct,
    to_json,
    transform,
)

# Horizontal whitespace, all whitespace, and sentence-ending characters.
SPACES = " \t\N{NO-BREAK SPACE}\N{IDEOGRAPHIC SPACE}"
WHITESPACE = SPACES + "\r\n"
SENTENCE_TERMINATORS = ".!?。！？\n"

# Kana and the common kanji.
_JAPANESE = "[\u3040-\u30ff\u4e00-\u9fff]"
_WORD_OR_UNIGRAM = re.compile(f"[a-z0-9]+|(?<!{_JAPANESE}){_JAPANESE}(?!{_JAPANESE})")
_CHARACTER_BIGRAM = re.compile(f"(?=({_JAPANESE}{{2}}))")


def has_text(text: Column | str) -> Column:
    """Return whether ``text`` contains a non-whitespace character; false for null."""
    return coalesce(rlike(text, lit(f"[^{WHITESPACE}]")), lit(False))


def tidy(text: Column | str) -> Column:
    """Normalise whitespace: convert line endings to LF, collapse spaces, trim lines and drop empty lines."""
    collapsed = regexp_replace(text, f"[{SPACES}]{{2,}}|[{SPACES.lstrip(' ')}]", " ")
    return btrim(regexp_replace(collapsed, " ?[\r\n][ \r\n]*", "\n"), lit(" \n"))


def content_hash(content: Column | str) -> Column:
    """Return the SHA-256 hex digest of binary data or UTF-8 text."""
    return sha2(content, 256)


def fingerprint(*columns: str) -> Column:
    """Return a null-safe row hash that matches for two rows if and only if all ``columns`` match."""
    return content_hash(to_json(struct(*columns)))


def extract_matches(text: Column | str, pattern: str, group: int = 0) -> Column:
    """Extract capture group ``group`` from every match of ``pattern``, with DOTALL enabled."""
    return regexp_extract_all(text, lit("(?s)" + pattern), group)


def sentences(text: Column | str) -> Column:
    """Split ``text`` after each run of sentence terminators. Concatenating the sentences restores the text."""
    return extract_matches(
        text,
        f"[^{SENTENCE_TERMINATORS}]++[{SENTENCE_TERMINATORS}]*+|[{SENTENCE_TERMINATORS}]++",
    )


def join_with_commas(values: Column | str) -> Column:
    """Format an array as a comma-separated string."""
    values = col(values) if isinstance(values, str) else values
    return array_join(values.cast("array<string>"), ",")


def fill_template(template: Column, context: Column, question: Column) -> Column:
    """Substitute the ``{context}`` and ``{question}`` placeholders in ``template``.

    The template is split at the placeholders and joined with the values, so text inside a
    value is never interpreted as a placeholder.
    """
    parts = transform(
        split(template, r"\{context\}"),
        lambda p: replace(p, lit("{question}"), question),
    )
    return call_function("array_join", parts, context)


def count_shared_characters(text: Column, phrase: Column) -> Column:
    """Count the code points shared by a text and a short phrase, with multiplicity."""

    def count_char(string: Column, char: Column) -> Column:
        return length(string) - length(replace(string, char))

    chars = array_distinct(extract_matches(phrase, "."))
    return aggregate(
        chars,
        lit(0),
        lambda acc, c: acc + least(count_char(text, c), count_char(phrase, c)),
    )


def normalize_text(text: Column | str) -> Column:
    """Normalise ``text`` to lowercase NFKC for width- and case-insensitive matching.

    Spark has no Unicode normalisation, hence the UDF. Like the library's other UDFs, it is marked
    non-deterministic only so that a filter on its result does not evaluate it twice.
    """

    @arrow_udf("string")
    def normalize(texts: pa.Array) -> pa.Array:
        return pa.array(
            [text and _normalize_string(text) for text in texts.to_pylist()],
            pa.string(),
        )

    return normalize.asNondeterministic()(text)


def term_counts(text: Column | str) -> Column:
    """Return a map from each search term in ``text`` to its frequency; empty for null.

    The normalised text is tokenised into ASCII alphanumeric runs and, for Japanese runs, overlapping
    character bigrams. An isolated Japanese character is emitted as a unigram.
    """

    @arrow_udf("map<string, int>")
    def count_terms(texts: pa.Array) -> pa.Array:
        offsets, terms, frequencies = [0], [], []
        for text in texts.to_pylist():
            normalized = _normalize_string(text or "")
            counts = Counter(
                _WORD_OR_UNIGRAM.findall(normalized)
                + _CHARACTER_BIGRAM.findall(normalized)
            )
            terms += counts.keys()
            frequencies += counts.values()
            offsets.append(len(terms))
        return pa.MapArray.from_arrays(
            offsets, pa.array(terms, pa.string()), pa.array(frequencies, pa.int32())
        )

    return count_terms.asNondeterministic()(text)


def trigram_overlap(text: Column | str, other: Column | str) -> Column:
    """Count the distinct trigrams in ``text`` (``n_grams``) and how many also occur in ``other`` (``n_held``)."""

    @arrow_udf("n_grams int, n_held int")
    def count_overlap(texts: pa.Array, other_texts: pa.Array) -> pa.Array:
        pairs = zip(
            map(trigrams, texts.to_pylist()), map(trigrams, other_texts.to_pylist())
        )
        counts = [
            (len(grams), len(grams & other_grams)) for grams, other_grams in pairs
        ]
        return pa.array(
            counts, pa.struct([("n_grams", pa.int32()), ("n_held", pa.int32())])
        )

    return count_overlap.asNondeterministic()(text, other)


def trigrams(text: str | None) -> KeysView[tuple[str, str, str]]:
    """Return the distinct character trigrams of the lowercased text in first-seen order. Runs inside a task."""
    text = (text or "").lower()
    return dict.fromkeys(zip(text, text[1:], text[2:])).keys()


def _normalize_string(text: str) -> str:
    return unicodedata.normalize("NFKC", text).lower()
