"""Streaming jobs that answer a deployed chain's requests and maintain its usage metrics."""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import DataStreamWriter

from quire.models.base import PrecomputedEmbedder
from quire.operators.chain import Chain
from quire.operators.experiments import Deployment
from quire.operators.index import IndexVersion
from quire.operators.requests import parse_requests
from quire.operators.skew import broadcast_if_small
from quire.operators.usage import (
    MICROS_PER_MINUTE,
    aggregate_hourly_traffic,
    merge_visits,
    aggregate_partial_visits,
)
from quire.sources.storage import materialize
from quire.sources.versioned import DELETED_COLUMN, VersionedTable
from quire.streaming.runner import write_exactly_once


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Drop duplicate requests, regardless of how late the duplicates arrive.

    This retains one small state entry per request indefinitely. To bound the state, set a watermark
    on ``requested_at`` first: older entries are then evicted, but very late requests are dropped.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(batch["request_id"].to_numpy(False), return_index=True)[1]
            )

    # Streaming dropDuplicates only runs after the shuffle, so deduplicate each Arrow batch first to limit skew.
    return requests.mapInArrow(deduplicate_batches, requests.schema).dropDuplicates(
        ["request_id", "requested_at"]
    )


def answer_requests(
    requests: DataFrame,
    checkpoint: str,
    answers: VersionedTable,
    chain: Chain,
    index: IndexVersion,
    deployed: Deployment | None = None,
) -> DataStreamWriter:
    """Answer each request once using a fixed index version. Invalid payloads get the error ``bad_request``.

    Requests are deduplicated against the ``answers`` table, so the stream is stateless. If ``deployed``
    is set, each answer is stored with its prompt, deployment metadata and index version.
    """
    input_columns = (
        "request_id",
        "payload",
        chain.within,
        isinstance(chain.embedder, PrecomputedEmbedder) and "embedding",
    )
    chain_properties = {
        "chain": chain.name,
        "index_version": index.version,
        "deployed": deployed and vars(deployed),
    }

    def process_batch(batch_df: DataFrame, commit_properties: dict[str, Any]) -> None:
        batch_df = batch_df.select(
            [name for name in batch_df.columns if name in input_columns]
        )
        new_requests_df = batch_df.dropDuplicates(["request_id"])
        if answers.exists():
            existing_df = answers.read(
                among=broadcast_if_small(batch_df.select("request_id"))
            )
            new_requests_df = new_requests_df.join(
                existing_df, "request_id", "left_anti"
            )
        parsed_df = materialize(
            parse_requests(new_requests_df).drop(
                "payload", "top_k", "n_history", "error"
            )
        )
        questions_df = parsed_df.filter("question IS NOT NULL").withColumnRenamed(
            "request_id", "question_id"
        )
        answered_df = chain.answer(questions_df, index).withColumnRenamed(
            "question_id", "request_id"
        )
        invalid_df = parsed_df.filter("question IS NULL").selectExpr(
            "request_id", "'bad_request' AS error"
        )
        output_df = answered_df.unionByName(invalid_df, allowMissingColumns=True)
        output_columns = ["request_id", "answer", "sources", "error"]
        if deployed:
            lineage = {
                "run_id": deployed.run_id,
                "chain_version": deployed.version,
                "index_version": index.version,
            }
            output_columns += [
                "prompt",
                *(
                    lit(value).cast("long").alias(name)
                    for name, value in lineage.items()
                ),
            ]
        answers.append(
            output_df.select(output_columns), **chain_properties, **commit_properties
        )

    return write_exactly_once(
        requests, answers, checkpoint, process_batch, stateful=False
    )


def track_traffic(
    requests: DataFrame, checkpoint: str, traffic: VersionedTable
) -> DataStreamWriter:
    """Upsert hourly metrics per folder into ``traffic``, rewriting only the hours affected by each batch."""
    hourly_df = aggregate_hourly_traffic(
        deduplicate_requests(requests.drop("payload", "embedding"))
    )
    return write_exactly_once(
        hourly_df,
        traffic,
        checkpoint,
        lambda batch_df, commit_properties: traffic.upsert(
            batch_df, ["hour_start", "folder"], **commit_properties
        ),
    )


def track_visits(
    requests: DataFrame,
    checkpoint: str,
    visits: VersionedTable,
    pause_minutes: int = 30,
) -> DataStreamWriter:
    """Sessionize each user's requests and upsert the results into ``visits``.

    Session windows require a watermark, which would drop late requests. Instead, each batch is merged
    with the stored visits within the inactivity gap, so a late request can still merge two visits.
    """
    gap_micros = pause_minutes * MICROS_PER_MINUTE

    def process_batch(batch_df: DataFrame, commit_properties: dict[str, Any]) -> None:
        partial_visits_df = aggregate_partial_visits(batch_df, pause_minutes)
        affected_df = partial_visits_df.limit(0)
        if visits.exists():
            time_bounds_df = batch_df.groupBy("user_id").agg(
                expr(
                    f"timestamp_micros(unix_micros(min(requested_at)) - {gap_micros}) AS _from"
                ),
                expr(
                    f"timestamp_micros(unix_micros(max(requested_at)) + {gap_micros}) AS _to"
                ),
            )
            existing_df = visits.read(
                among=broadcast_if_small(batch_df.select("user_id"))
            )
            overlapping_df = time_bounds_df.join(existing_df, "user_id").filter(
                "ended_at >= _from AND started_at <= _to"
            )
            affected_df = materialize(overlapping_df.select(partial_visits_df.columns))
        merged_df = merge_visits(partial_visits_df.union(affected_df), pause_minutes)
        changes_df = merged_df.withColumn(DELETED_COLUMN, lit(False)).union(
            affected_df.withColumn(DELETED_COLUMN, lit(True))
        )
        visits.upsert(changes_df, ["user_id", "started_at"], **commit_properties)

    user_requests_df = requests.filter("user_id IS NOT NULL").select(
        "request_id", "user_id", "requested_at", "status_code"
    )
    return write_exactly_once(
        deduplicate_requests(user_requests_df), visits, checkpoint, process_batch
    )
