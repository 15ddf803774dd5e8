"""Point-in-time folder access control: permission-aware search and request log auditing."""

from __future__ import annotations

import math
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from quire.operators.approximate import search_approximately
from quire.operators.search import VectorSearch
from quire.operators.skew import (
    broadcast_if_small,
    has_hot_key,
    with_running_aggregate,
    skew_join,
)
from quire.sources.storage import materialize

_GRANT_KEY = ["user_id", "folder"]
_MAX_TIMESTAMP = 2**63 - 1


def with_access(attempts: DataFrame, grants: DataFrame) -> DataFrame:
    """Add the access status as of ``requested_at`` to each ``user_id, folder, requested_at`` row.

    ``allowed`` is true if a grant is active, ``granted`` is true if a grant exists for any period, and
    ``expired_at`` is the most recent expiry. Grants and attempts are unioned into one timeline per user and
    folder instead of being joined.
    """
    grant_events = f"""inline(array(
        struct({-_MAX_TIMESTAMP}L AS _at, {-_MAX_TIMESTAMP}L AS _until, timestamp(NULL) AS expired_at),
        struct(unix_micros(valid_from) AS _at, coalesce(unix_micros(valid_to), {_MAX_TIMESTAMP}L) AS _until,
               NULL AS expired_at),
        struct(unix_micros(valid_to) AS _at, NULL AS _until, valid_to AS expired_at)))"""
    timeline = attempts.selectExpr(
        "*", "unix_micros(requested_at) AS _at", "true AS _is_attempt"
    ).unionByName(
        _filter_valid_grants(grants).selectExpr(
            *_GRANT_KEY, grant_events, "false AS _is_attempt"
        ),
        allowMissingColumns=True,
    )
    is_skewed = has_hot_key(timeline, _GRANT_KEY)
    for name in ("_until", "expired_at"):
        timeline = with_running_aggregate(
            timeline, name, F.max, _GRANT_KEY, ["_at", "_is_attempt"], hot=is_skewed
        )
    access_exprs = [
        "(_until > _at) IS TRUE AS allowed",
        "_until IS NOT NULL AS granted",
        "expired_at",
    ]
    return timeline.filter("_is_attempt").selectExpr(*attempts.columns, *access_exprs)


def find_violations(requests: DataFrame, grants: DataFrame) -> DataFrame:
    """Return successful requests made without an active grant on the folder, with the violation ``reason``."""
    successful = requests.filter("status_code = 200 AND folder IS NOT NULL").select(
        "request_id", *_GRANT_KEY, "requested_at"
    )
    reason = """CASE WHEN user_id IS NULL THEN 'anonymous' WHEN expired_at IS NOT NULL THEN 'expired'
                     WHEN granted THEN 'not_yet' ELSE 'never_granted' END AS reason"""
    return (
        with_access(successful, grants)
        .filter("NOT allowed")
        .selectExpr(*successful.columns, "expired_at", reason)
    )


def search_permitted(
    requests: DataFrame, grants: DataFrame, chunks: DataFrame, dim: int, k: int = 5
) -> DataFrame:
    """Return each request's ``k`` nearest chunks that the user could read at request time, with their ``folder``.

    Requests run an exact search in each permitted folder. This takes one row per folder, so users with grants on
    at least half of all folders first get an approximate search over all chunks, post-filtered by permission.
    Their requests fall back to the exact search only if fewer than ``k`` hits remain.
    """
    search = VectorSearch(dim, query_id=["request_id"], carry=["folder"])
    requests = requests.filter("user_id IS NOT NULL").select(
        "request_id", "user_id", "requested_at", "embedding"
    )
    requests = materialize(requests)
    grants = _filter_valid_grants(grants)
    chunks = chunks.filter("folder IS NOT NULL")
    folder_counts = grants.groupBy("user_id").agg(
        count_distinct("folder").alias("n_folders")
    )
    broad_access_users = folder_counts.filter(
        col("n_folders") * 2 >= chunks.select("folder").distinct().count()
    ).select("user_id")
    ann_requests = requests.join(
        broadcast_if_small(broad_access_users), "user_id", "left_semi"
    )

    candidates = search_approximately(
        search, ann_requests, chunks, 4 * k, reach=2 / math.sqrt(dim)
    ).drop("rank")
    permitted = with_access(
        materialize(candidates.join(ann_requests.drop("embedding"), "request_id")),
        grants,
    ).filter("allowed")
    ann_hits = materialize(search.ranked(permitted.select(candidates.columns), k))
    completed_ids = ann_hits.filter(f"rank = {k}").select("request_id")

    is_active = "valid_from <= requested_at AND (valid_to > requested_at) IS NOT FALSE"
    pending_requests = requests.drop("embedding").join(
        completed_ids, "request_id", "left_anti"
    )
    folders = (
        skew_join(pending_requests, grants, ["user_id"])
        .filter(is_active)
        .select("request_id", "folder")
        .distinct()
    )
    probes = materialize(
        folders.join(requests.select("request_id", "embedding"), "request_id")
    )
    exact_hits = replace(search, within="folder").exact(probes, chunks, k)
    return exact_hits.unionByName(
        ann_hits.join(completed_ids, "request_id", "left_semi")
    )


def _filter_valid_grants(grants: DataFrame) -> DataFrame:
    """Drop grants with a null user or folder, or an empty validity interval."""
    return (
        grants.dropna(subset=_GRANT_KEY)
        .filter("(valid_to > valid_from) IS NOT FALSE")
        .drop("grant_id")
    )
