"""Change data capture (CDC), snapshot diffs and data quality checks for chunk tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count_if,
    every,
    expr,
    greatest,
    isnotnull,
    isnull,
    lag,
    lead,
    length,
    lit,
    struct,
    when,
)

from quire.functions.text import has_text
from quire.functions.vectors import is_valid_vector
from quire.operators.skew import broadcast_if_small, latest_per_key
from quire.sources.storage import materialize
from quire.sources.versioned import DELETED_COLUMN, VersionedTable

# When a chunk has several changes, the latest by these columns takes precedence.
CHANGE_ORDER = ("commit_version", "change_id")
_CHANGE_TYPE_FILTER = "change_type IN ('insert', 'update_postimage', 'delete')"


def snapshot_as_changes(chunks: DataFrame) -> DataFrame:
    """Add the change feed's ordering columns to a snapshot, as nulls so that any change sorts after it."""
    return chunks.withColumns({name: lit(None).cast("bigint") for name in CHANGE_ORDER})


def get_latest_changes(feed: DataFrame) -> DataFrame:
    """Return the latest insert, update or delete for each chunk, as its new row with a ``deleted`` flag."""
    return (
        latest_per_key(feed.filter(_CHANGE_TYPE_FILTER), ["chunk_id"], CHANGE_ORDER)
        .withColumn(DELETED_COLUMN, expr("change_type = 'delete'"))
        .withColumnRenamed("committed_at", "updated_at")
        .drop("change_type")
    )


def apply_changes(chunks: DataFrame, feed: DataFrame) -> DataFrame:
    """Apply a change feed to ``chunks`` and return the result without writing it to a table."""
    changes = materialize(get_latest_changes(feed))
    unchanged = chunks.join(
        broadcast_if_small(changes.select("chunk_id")), "chunk_id", "left_anti"
    )
    return unchanged.unionByName(
        changes.filter(f"NOT {DELETED_COLUMN}").select(chunks.columns)
    )


def filter_newer_changes(
    table: VersionedTable,
    changes: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Keep the ``changes`` (one per key) that are newer, by ``order_by``, than the stored row or tombstone.

    Stored rows older than the earliest change cannot supersede any change. That lower bound is pushed down
    to the scan, which uses file statistics to skip the snapshot and older batches.
    """
    if not table.exists():
        return changes
    lower_bound_expr = when(every(isnotnull(order_by[0])), F.min(order_by[0]))
    count, lower_bound = (
        column[0].as_py()
        for column in changes.agg(F.count("*"), lower_bound_expr).toArrow().columns
    )
    stored = table.history(broadcast_if_small(changes.select(*key), count))
    if lower_bound is not None:
        stored = stored.filter(col(order_by[0]) >= lower_bound)
    latest_stored = stored.groupBy(*key).agg(F.max(struct(*order_by)).alias("_known"))
    is_newer = coalesce(struct(*order_by) > col("_known"), lit(True))
    return (
        changes.join(latest_stored, list(key), "left").filter(is_newer).drop("_known")
    )


def merge_changes(table: VersionedTable, feed: DataFrame) -> int:
    """Upsert a change feed into a stored table, writing only the changed rows, and return the new version.

    Changes that are not newer than the stored row or tombstone are ignored, so the merge is
    idempotent and feeds may arrive out of order.
    """
    return table.upsert(
        filter_newer_changes(
            table, get_latest_changes(feed), ["chunk_id"], CHANGE_ORDER
        ),
        ["chunk_id"],
    )


def chunk_history(chunks: DataFrame, feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per chunk and ``revision``.

    A revision is a range of commits in which the chunk existed with the same content and metadata.
    ``from_version`` and ``valid_from`` mark its start (0 and ``updated_at`` for snapshot rows), and
    ``to_version`` and ``valid_to`` mark its end. A chunk has at most one state per commit.
    """
    tracked_cols = ["doc_id", "chunk_no", "folder", "lang", "content"]
    state = f"struct({', '.join(tracked_cols)})"
    commits = latest_per_key(
        feed.filter(_CHANGE_TYPE_FILTER), ["chunk_id", "commit_version"], ["change_id"]
    ).selectExpr(
        "chunk_id",
        "commit_version",
        "committed_at AS valid_from",
        f"if(change_type = 'delete', NULL, {state}) AS state",
    )
    window = Window.partitionBy("chunk_id").orderBy(asc_nulls_first("commit_version"))
    end_cols = {
        "to_version": lead("commit_version").over(window),
        "valid_to": lead("valid_from").over(window),
    }
    validity_cols = [
        "coalesce(commit_version, 0) AS from_version",
        "to_version",
        "valid_from",
        "valid_to",
    ]
    return (
        commits.union(chunks.selectExpr("chunk_id", "NULL", "updated_at", state))
        .withColumn("previous", lag("state").over(window))
        .filter("NOT state <=> previous")
        .withColumns(
            {**end_cols, "revision": F.count("state").over(window).cast("int")}
        )
        .filter("state IS NOT NULL")
        .selectExpr("chunk_id", "revision", "state.*", *validity_cols)
    )


def compare_versions(
    old: DataFrame, new: DataFrame, key: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return one row per key in either DataFrame, with the columns of ``new`` and a ``status``.

    The status is ``inserted``, ``deleted``, ``updated`` if any of ``value_cols`` differs (using
    null-safe equality), or ``unchanged``.
    """
    old_values = old.select(*key, struct(*value_cols).alias("_old"))
    status = (
        when(isnull("_old"), "inserted")
        .when(isnull("_is_new"), "deleted")
        .when(col("_old").eqNullSafe(struct(*value_cols)), "unchanged")
        .otherwise("updated")
    )
    joined = old_values.join(new.withColumn("_is_new", lit(True)), list(key), "full")
    return joined.withColumn("status", status).drop("_old", "_is_new")


def audit_chunks(chunks: DataFrame, dim: int, max_chars: int = 4000) -> DataFrame:
    """Count duplicate and missing chunk numbers, blank and oversized content, and invalid vectors per document."""
    violation_cols = (
        "n_repeated",
        "n_missing",
        "n_blank",
        "n_oversized",
        "n_bad_vectors",
    )
    position_counts = chunks.groupBy("doc_id", "chunk_no").agg(
        F.count("*").alias("n_chunks"),
        count_if(~has_text("content")).alias("n_blank"),
        count_if(length("content") > max_chars).alias("n_oversized"),
        count_if(~is_valid_vector("embedding", dim)).alias("n_bad_vectors"),
    )
    document_counts = position_counts.groupBy("doc_id").agg(
        expr("sum(n_chunks) AS n_chunks"),
        expr("sum(n_chunks) - count(*) AS n_repeated"),
        expr("greatest(max(chunk_no) + 1L, 0L) - count_if(chunk_no >= 0) AS n_missing"),
        *(F.sum(name).alias(name) for name in violation_cols[2:]),
    )
    return document_counts.withColumn("sound", greatest(*violation_cols) == 0)
