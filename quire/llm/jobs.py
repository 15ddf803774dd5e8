"""Predefined training-data jobs. Each takes ``(spark, data_dir)`` and returns a result for every input row.

Jobs return counts and digests for comparing runs. Use the underlying operators to get the full texts and ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, coalesce, col, crc32, lit, sha2, size

from quire.llm.bit_packing import PackedTokenDataset
from quire.llm.bpe import BytePairTokenizer, round_trip
from quire.llm.decontamination import find_contamination
from quire.llm.main_text import extract_main_text
from quire.llm.simhash import group_near_duplicates
from quire.llm.suffix_array import remove_repeated_bytes
from quire.llm.suffix_trees import remove_repeated_words
from quire.llm.tokenizing import TextEncoder, tokenizer_path
from quire.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from quire.sources.storage import new_storage_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate on ``doc_id`` that selects the 25% of documents held out for evaluation."""
    return coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return train_toxicity(read_table(spark, data_dir, "documents"), labels)


def token_digests() -> list[Column]:
    """Return columns for the token count and the SHA-256 digests of ``ids`` and ``decoded``."""
    return [
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def encode_and_decode(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document with byte-level BPE and decode it again."""
    tokenizer = BytePairTokenizer.from_file(
        tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    )
    return round_trip(read_table(spark, data_dir, "documents"), tokenizer).select(
        "doc_id", *token_digests()
    )


def pack_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
    eos_id: int = 2,
) -> DataFrame:
    """Write every document's token ids to bit-packed files in ``output_dir`` and read them back."""
    encoder = TextEncoder.from_file(
        tokenizer_path(WORD_TOKENIZER, tokenizer_dir), by_word=True
    )
    dataset = PackedTokenDataset(
        spark, output_dir or new_storage_path(spark, "packed_tokens")
    )
    dataset.write(read_table(spark, data_dir, "documents"), encoder, eos_id)
    return dataset.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate cluster."""
    grouped = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return grouped.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the contaminated words and the matching benchmark items for each document."""
    result = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    digest = "sha2(array_join(sort_array(cast(item_ids AS array<string>)), ','), 256) AS items_sha256"
    return result.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        digest,
        "contaminated",
    )


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    articles = extract_main_text(read_table(spark, data_dir, "pages"))
    return articles.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def deduplicate_byte_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all 400-byte substrings that occur more than once in the corpus from each document.

    A duplicate passage of more than 50 words is retained if it is under 400 bytes. ``n_repeated_words`` counts
    the words in all duplicate passages of more than 50 words, whether or not they were removed.
    """
    deduplicated = remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), report_words=51
    )
    summary_exprs = ["bigint(size(spans)) AS n_spans", "sha2(kept, 256) AS kept_sha256"]
    return deduplicated.selectExpr(
        "doc_id", "n_bytes", "n_removed", *summary_exprs, "n_repeated_words"
    )


def deduplicate_word_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 20-word spans from each document, keeping the first occurrence in the corpus."""
    deduplicated = remove_repeated_words(read_table(spark, data_dir, "documents"))
    return deduplicated.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept_text, 256) AS kept_sha256"
    )


def train_and_score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on 75% of the labels and score every document."""
    scored = score_toxicity(
        read_table(spark, data_dir, "documents"), train_toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )
