"""Training data pipeline: filter, deduplicate, decontaminate and tokenise raw documents.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
return the ``documents`` columns and drop any others. Rows are never dropped for containing nulls, null text
is treated as empty, and empty input produces empty output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from quire.llm.bpe import BytePairTokenizer, round_trip
from quire.llm.decontamination import find_contamination
from quire.llm.frames import load_or_materialize
from quire.llm.jobs import (
    BYTE_TOKENIZER,
    train_toxicity_model,
    read_table,
    token_digests,
)
from quire.llm.simhash import drop_near_duplicates
from quire.llm.suffix_array import remove_repeated_bytes
from quire.llm.tokenizing import tokenizer_path
from quire.llm.toxicity import score_toxicity
from quire.sources.storage import new_storage_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents in ``sf_dir``."""
    return (
        score_toxicity(docs, train_toxicity_model(spark, sf_dir))
        .filter("predicted = 0")
        .select(COLUMNS)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first row of each near-duplicate cluster. Exact duplicates form a cluster, as do all blank texts."""
    return drop_near_duplicates(docs.select(COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages of at least 400 bytes or 51 words, and drop documents that this leaves empty."""
    deduped = remove_repeated_bytes(docs.select(COLUMNS), min_words=51)
    changed = col("n_removed") > 0
    updates = {
        "text": when(changed, col("kept_text")).otherwise(col("text")),
        "n_chars": when(changed, length("kept_text")).otherwise(col("n_chars")),
    }
    return (
        deduped.filter(~changed | (col("kept_text") != ""))
        .withColumns(updates)
        .select(COLUMNS)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    flagged = find_contamination(
        docs.select(COLUMNS), read_table(spark, sf_dir, "benchmark")
    )
    return flagged.filter("NOT contaminated").select(COLUMNS)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids``, its token count, and digests of the ids and the decoded text."""
    tokenizer = BytePairTokenizer.from_file(tokenizer_path(BYTE_TOKENIZER))
    return round_trip(docs, tokenizer).select("doc_id", *token_digests(), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing each result as Parquet under ``out``.

    ``out`` defaults to a new directory in shared storage. Pass the ``out`` of an interrupted run to resume it
    without recomputing completed stages. Output produced from a different ``sf_dir`` is rejected.
    """
    docs = read_table(spark, sf_dir, "documents")
    out = out or new_storage_path(spark, "corpus")
    for name, stage in STAGES:
        docs = load_or_materialize(
            spark, f"{out}/{name}", str(sf_dir), partial(stage, spark, docs, sf_dir)
        )
    return docs
