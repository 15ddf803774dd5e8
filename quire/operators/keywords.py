"""Keyword search with BM25 ranking over an inverted index of Japanese and English terms."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr
from pyspark.sql.types import DoubleType, StructType

from quire.functions.matchers import TermMatcher
from quire.functions.text import term_counts
from quire.operators.blocks import BlockJoin
from quire.operators.skew import broadcast_if_small, is_in_values, top_k_per_key
from quire.sources.storage import materialize
from quire.sources.versioned import VersionedTable

# Maximum number of terms to push down as a filter when scanning a stored index. Larger sets use a join.
_MAX_PUSHED_TERMS = 10_000


@dataclass(frozen=True)
class KeywordIndex:
    """An inverted index over chunks.

    ``postings`` has the columns ``term, chunk_id, doc_id, n_uses, n_terms`` and ``lengths`` has
    ``chunk_id, n_terms``. Chunk length is denormalized into the postings to avoid a join when scoring.
    """

    postings: DataFrame
    lengths: DataFrame
    version: int | None = None

    @classmethod
    def of(cls, chunks: DataFrame, doc_id_column: str = "doc_id") -> KeywordIndex:
        """Index the ``content`` of a chunk table. Terms are counted within each row, with no shuffle."""
        chunk_terms = chunks.select(
            "chunk_id",
            col(doc_id_column).alias("doc_id"),
            term_counts("content").alias("terms"),
        )
        n_terms = expr("aggregate(map_values(terms), 0, (n, uses) -> n + uses)")
        chunk_terms = materialize(chunk_terms.withColumn("n_terms", n_terms))
        postings = chunk_terms.selectExpr(
            "explode(terms) AS (term, n_uses)", "chunk_id", "doc_id", "n_terms"
        )
        return cls(postings, chunk_terms.select("chunk_id", "n_terms"))

    @classmethod
    def open(
        cls, spark: SparkSession, path: str, version: int | None = None
    ) -> KeywordIndex:
        """Open a published version, defaulting to the latest."""
        postings = VersionedTable(spark, f"{path}/postings")
        lengths = VersionedTable(spark, f"{path}/lengths")
        manifest = postings.manifest(version)
        return cls(
            postings.read(manifest),
            lengths.read(manifest.properties["lengths_version"]),
            manifest.version,
        )

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        return VersionedTable(spark, f"{path}/postings").exists()

    def save(self, path: str) -> KeywordIndex:
        """Publish the index and return the stored version.

        Each file holds the postings for a subset of chunks, sorted by term. Lookups use Parquet page
        statistics for data skipping, and very common terms are spread across all files.
        """
        spark = self.postings.sparkSession
        sorted_postings = self.postings.sortWithinPartitions("term")
        lengths_version = VersionedTable(spark, f"{path}/lengths").publish(self.lengths)
        VersionedTable(spark, f"{path}/postings").publish(
            sorted_postings, lengths_version=lengths_version
        )
        return self.open(spark, path)

    def vocabulary(self) -> DataFrame:
        """Return each term's chunk count, document count, total frequency and maximum frequency in one chunk."""
        return self.postings.groupBy("term").agg(
            expr("count(*) AS n_chunks"),
            expr("count(DISTINCT doc_id) AS n_docs"),
            expr("sum(n_uses) AS n_uses"),
            expr("bigint(max(n_uses)) AS max_uses"),
        )

    def search(
        self, questions: DataFrame, k: int = 5, k1: float = 1.2, b: float = 0.75
    ) -> DataFrame:
        """Return the top ``k`` chunks for each ``question`` by BM25 (Robertson and Zaragoza, 2009).

        Joining questions and postings on a frequent term would emit a row for nearly every
        question-chunk pair. Instead, the postings are filtered to the query terms and scores are
        summed block by block, without dropping any terms. Scores are rounded to six decimal places.
        """
        n_chunks, mean_length = (
            self.lengths.filter("n_terms > 0")
            .selectExpr("count(*)", "avg(n_terms)")
            .first()
        )
        query_terms = questions.select(
            "question_id", term_counts("question").alias("terms")
        )
        query_terms = materialize(
            query_terms.selectExpr("question_id", "explode(map_keys(terms)) AS term")
        )
        tf_weight = f"n_uses * {k1 + 1}D / (n_uses + {k1}D * ({1 - b}D + {b}D * n_terms / {mean_length or 1}D))"
        chunks = materialize(
            self._postings_of(query_terms.select("term"))
            .groupBy("chunk_id")
            .agg(expr(f"collect_list(struct(term, {tf_weight} AS weight)) AS terms"))
        )
        term_idf = (
            chunks.selectExpr("explode(terms.term) AS term")
            .groupBy("term")
            .agg(
                expr(
                    f"ln(1 + ({n_chunks} - count(*) + 0.5D) / (count(*) + 0.5D)) AS rarity"
                )
            )
        )
        schema = StructType(
            [query_terms.schema["question_id"], chunks.schema["chunk_id"]]
        ).add("score", DoubleType())
        scoring_join = BlockJoin(
            TermMatcher(k),
            schema.toNullable(),
            ["question_id"],
            ["chunk_id"],
            row_bytes=1024,
        )
        candidates = scoring_join.run(query_terms.join(term_idf, "term"), chunks)
        return top_k_per_key(
            candidates, ["question_id"], [desc("score"), "chunk_id"], k
        )

    def _postings_of(self, terms: DataFrame) -> DataFrame:
        if (
            self.version
            and len(term_rows := terms.distinct().take(_MAX_PUSHED_TERMS + 1))
            <= _MAX_PUSHED_TERMS
        ):
            return self.postings.filter(
                is_in_values("term", [row.term for row in term_rows])
            )
        return self.postings.join(broadcast_if_small(terms), "term", "left_semi")
