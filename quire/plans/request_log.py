"""Batch jobs over the request log of the deployed chain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quire.operators import usage
from quire.operators.access import find_violations
from quire.operators.clustering import cluster_vectors
from quire.operators.requests import (
    expand_follow_ups,
    parse_requests,
    get_valid_questions,
)
from quire.plans.inputs import load_centroids
from quire.sources.storage import materialize, new_storage_path
from quire.sources.tables import (
    STORED_MODEL,
    load_request_vectors,
    load_requests,
    load_table,
    load_vectors,
)
from quire.sources.versioned import publish_table


def parse_chat_requests(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Parse raw request payloads into a question table and quarantine invalid requests."""
    out = out or new_storage_path(spark, "requests")
    parsed = parse_requests(
        load_requests(spark, data_dir).select(
            "request_id", "folder", "requested_at", "payload"
        )
    )
    parsed = materialize(
        parsed.selectExpr(
            "* EXCEPT (payload)", "if(error IS NULL, NULL, payload) AS payload"
        )
    )
    questions = publish_table(
        parsed.filter("error IS NULL").drop("error", "payload"), f"{out}/questions"
    )
    invalid = publish_table(
        parsed.filter("error IS NOT NULL").drop("question", "top_k", "n_history"),
        f"{out}/quarantine",
    )
    return questions.unionByName(invalid.drop("payload"), allowMissingColumns=True)


def expand_follow_up_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepend earlier questions from the same conversation so that short follow-ups work as search queries."""
    return expand_follow_ups(load_table(spark, data_dir, "chat_requests"))


def summarize_endpoint_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate endpoint request counts, user counts and latency per day, per folder and overall."""
    return usage.summarize_usage(load_requests(spark, data_dir))


def find_frequent_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent questions per folder, as candidates for prepared or cached answers."""
    top_questions = usage.rank_frequent_questions(
        get_valid_questions(load_requests(spark, data_dir))
    )
    return top_questions.select(
        "folder", "rank", "question", "n_requests", "n_users", "tokens"
    )


def find_content_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count logged questions with no similar chunk per folder, so that owners can identify missing content."""
    chunks = load_vectors(spark, data_dir, "source_chunks")
    return usage.summarize_content_gaps(
        load_request_vectors(spark, data_dir), chunks, STORED_MODEL.dim
    )


def cluster_question_topics(
    spark: SparkSession,
    data_dir: str,
    *,
    n_topics: int = 20,
    seed: int = 0,
    out: str | None = None,
) -> DataFrame:
    """Cluster logged questions into topics, flag a representative example of each, and publish the centroids."""
    assignments, topics = cluster_vectors(
        load_request_vectors(spark, data_dir),
        "request_id",
        n_topics,
        STORED_MODEL.dim,
        seed,
    )
    centroids = topics.means.to_frame(spark, n_requests=topics.sizes).filter(
        "n_requests > 0"
    )
    publish_table(
        centroids.selectExpr("int(list_id) AS topic", "centroid", "n_requests"),
        out or new_storage_path(spark, "topics"),
    )
    return usage.mark_topic_examples(assignments)


def measure_question_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure weekly drift in the question topic distribution against the previous week and the corpus."""
    chunks = load_vectors(spark, data_dir, "source_chunks")
    return usage.compute_question_drift(
        load_request_vectors(spark, data_dir), chunks, load_centroids(spark, data_dir)
    )


def audit_folder_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests answered from a folder that the user had no permission to read at request time."""
    return find_violations(
        load_requests(spark, data_dir), load_table(spark, data_dir, "folder_access")
    )
