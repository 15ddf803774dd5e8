"""Versioned releases that bundle a vector index, a keyword index and the chunk text."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quire.models.base import PrecomputedEmbedder
from quire.operators.clustering import Centroids
from quire.operators.index import IndexVersion, VectorIndex
from quire.operators.keywords import KeywordIndex
from quire.operators.search import VectorSearch
from quire.operators.skew import join_item_columns
from quire.sources.versioned import VersionedTable


@dataclass(frozen=True)
class Release:
    """A self-contained, read-only snapshot of one :class:`SearchIndex` version."""

    vectors: IndexVersion
    keywords: KeywordIndex
    chunks: DataFrame

    def nearest(self, questions: DataFrame, k: int = 5, n_probe: int = 4) -> DataFrame:
        """Return the top ``k`` hits for each question's ``embedding`` from its ``n_probe`` nearest lists."""
        search = VectorSearch(self.vectors.model.dim)
        return search.probed(
            questions, self.vectors.entries, self.vectors.centroids, n_probe, k
        )

    def describe(self, hits: DataFrame) -> DataFrame:
        """Join each hit to its chunk text and metadata as of this version."""
        return join_item_columns(hits, self.chunks, ["chunk_id"])


class SearchIndex:
    """The releases stored at ``path``. A version is visible only after all three components are committed."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._keywords = f"{path}/keywords"
        self._vectors = VectorIndex(spark, f"{path}/vectors")
        self._chunks = VersionedTable(spark, f"{path}/chunks")
        self._releases = VersionedTable(spark, f"{path}/releases")

    def latest_version(self) -> int:
        return self._releases.latest_version()

    def publish(
        self, chunks: DataFrame, model: PrecomputedEmbedder, centroids: Centroids
    ) -> int:
        """Index the ``embedding`` and ``content`` of ``chunks`` as a new release and return its version number."""
        chunks_version = self._chunks.publish(chunks.drop("embedding"))
        vectors = self._vectors.load_vectors(
            chunks.select("chunk_id", "embedding"), model, centroids
        )
        keywords = KeywordIndex.of(self._chunks.read(chunks_version)).save(
            self._keywords
        )
        return self._releases.note(
            chunks=chunks_version, vectors=vectors.version, keywords=keywords.version
        )

    def open(self, version: int | None = None) -> Release:
        """Open a published version, defaulting to the latest."""
        versions = self._releases.manifest(version).properties
        keywords = KeywordIndex.open(self._spark, self._keywords, versions["keywords"])
        return Release(
            self._vectors.open(versions["vectors"]),
            keywords,
            self._chunks.read(versions["chunks"]),
        )
