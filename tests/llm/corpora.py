"""Small synthetic corpora for tests."""

import random

from pyspark.sql.functions import lit

from tests.support import collect_dicts, create_df

SCHEMA = "doc_id long, text string"
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = """
    _quire_row _quire_host _salt rank anchor start stop spans node root bucket words window group score predicted
    fingerprint component_id is_first n_words n_removed n_hit kept ids decoded set name class_id col pos page
""".split()


def prose(rng, n_words, vocab_size=3000):
    stopwords = ["the", "a", "of", "is", "und", "la"]
    return " ".join(
        (
            rng.choice(stopwords)
            if rng.random() < 0.3
            else f"{rng.choice('wWé語')}{rng.randrange(vocab_size)}"
        )
        for _ in range(n_words)
    )


def edited(rng, text, n_edits):
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_documents(seed=0):
    """Generate exact and near duplicates, shared and periodic passages, null, blank and long texts, and extreme IDs."""
    rng = random.Random(seed)
    originals = [prose(rng, rng.randrange(5, 400)) for _ in range(25)]
    shared_passage = prose(rng, 130)
    texts = [
        *originals,
        *rng.sample(originals, 4),
        *(edited(rng, rng.choice(originals), rng.randrange(1, 4)) for _ in range(25)),
        *(
            f"{prose(rng, 30)}\n{shared_passage[rng.randrange(150) : -rng.randrange(1, 150)]}\t {prose(rng, 9)}"
            for _ in range(30)
        ),
        f"{(repeated_passage := prose(rng, 120))} and again {repeated_passage}",
        *[
            None,
            None,
            "",
            " \t\r\n",
            "x",
            "two words",
            "a" * 399,
            "b" * 400,
            "c" * 401,
            "ha " * 300,
            "𠮷é" * 150,
        ],
        *["nul\0byte\x0b\x0cform\x1cfeed nbsp　wide", "ÀB àb ΑΣ ας İ K"],
        prose(rng, 40_000),
    ]
    rng.shuffle(texts)
    rows = [(7 * i - 50, text) for i, text in enumerate(texts)]
    return [*rows, (2**62 + 1, prose(rng, 30)), (-(2**62), originals[0])]


def with_null_and_duplicate_ids(rows):
    rng = random.Random(1)
    duplicate_id_rows = [rows[3], rows[3], (rows[5][0], prose(rng, 90))]
    return [
        *rows,
        *duplicate_id_rows,
        (None, rows[8][1]),
        (None, prose(rng, 50)),
        (None, None),
    ]


def sort_in_corpus_order(rows):
    return sorted(
        rows,
        key=lambda row: (
            row[0] is None,
            row[0] or 0,
            row[1] is not None,
            (row[1] or "").encode(),
        ),
    )


def documents(spark, rows, schema=SCHEMA):
    """Create a multi-partition DataFrame from ``rows``, adding conflicting column names and a passthrough column."""
    extra_columns = dict.fromkeys(
        [*CONFLICTING_COLUMNS, "passes.through"], lit("extra")
    )
    return create_df(spark, rows, schema).repartition(3).withColumns(extra_columns)


def collect_sorted_columns(result_df, *columns):
    """Collect ``columns`` as sorted tuples, asserting that the passthrough column remains and column names are unique."""
    assert "passes.through" in result_df.columns and len(set(result_df.columns)) == len(
        result_df.columns
    )
    return sort_rows(
        tuple(row.values()) for row in collect_dicts(result_df.select(*columns))
    )


def sort_rows(rows):
    return sorted(rows, key=repr)
