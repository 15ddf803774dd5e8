"""Joins, rankings and running aggregates that stay parallel under data skew."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    isnotnull,
    isnull,
    lit,
    pmod,
    when,
    xxhash64,
)

from quire.sources.storage import materialize

# Maximum number of keys salted per join. Any remaining key accounts for less than 0.1% of the rows.
_MAX_HOT_KEYS = 1000
# Spark cannot hash a value that contains a map or a variant.
_UNHASHABLE_TYPE_PATTERN = re.compile(r"\bmap<|\bvariant\b(?!:)")


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is split across tasks."""
    return int(spark.conf.get("spark.quire.hotRows", "10000"))


def get_broadcast_row_limit(spark: SparkSession) -> int:
    """Return the maximum number of narrow rows, such as ids or hits, to broadcast."""
    return int(spark.conf.get("spark.quire.broadcastRows", "500000"))


def broadcast_if_small(df: DataFrame, row_count: int | None = None) -> DataFrame:
    """Broadcast a narrow DataFrame if it is within the row limit. Runs a count unless ``row_count`` is given."""
    row_count = df.count() if row_count is None else row_count
    return (
        broadcast(df) if row_count <= get_broadcast_row_limit(df.sparkSession) else df
    )


def is_in_values(column: str, values: Sequence[object]) -> Column:
    """Build an ``IN`` predicate. Plain ``isin`` takes seconds to pass thousands of values to the JVM one by one."""
    if not values or type(values[0]) not in (int, str):
        return col(column).isin(values)
    # Hex-encode strings to prevent SQL injection.
    literals = (
        f"string(X'{value.encode().hex()}')" if isinstance(value, str) else str(value)
        for value in values
    )
    return expr(f"`{column}` IN ({', '.join(literals)})")


def top_k_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows per key, with a 1-based rank in ``rank_col``.

    Spark keeps only ``k`` rows per key in each task before the shuffle, so a hot key stays small.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(f"`{rank_col}` <= {int(k)}")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the latest row according to ``order_by``."""
    return top_k_per_key(
        df, keys, [desc(name) for name in order_by], 1, "_recency"
    ).drop("_recency")


def skew_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    like: DataFrame | None = None,
) -> DataFrame:
    """Inner- or left-join ``facts`` to a ``lookup`` table with few rows per key, salting hot keys."""
    facts, lookup, join_keys = salt_hot_keys(facts, lookup, on, like=like)
    return facts.join(lookup, join_keys, how).drop("_salt")


def salt_hot_keys(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    *,
    like: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt any hot keys and return both DataFrames, plus join keys that give the same matches as ``on``.

    Fact rows with a hot key are salted by a hash of the whole row, and only the lookup rows for hot keys
    are replicated. Hot keys are detected from ``like``, a cheaper DataFrame with the same keys, if given.
    """
    spark = facts.sparkSession
    key_hash = f"xxhash64({', '.join(f'`{name}`' for name in on)})"
    key_counts = (
        (facts if like is None else like).groupBy(expr(key_hash).alias("key")).count()
    )
    hot_keys = (
        key_counts.filter(f"count > {get_hot_key_threshold(spark)}")
        .orderBy(desc("count"), "key")
        .take(_MAX_HOT_KEYS)
    )
    if not hot_keys:
        return facts, lookup, list(on)
    n_salts = 4 * min(
        _get_shuffle_partitions(spark),
        math.ceil(hot_keys[0]["count"] / get_hot_key_threshold(spark)),
    )
    is_hot = f"{key_hash} IN ({', '.join(str(row.key) for row in hot_keys)})"
    hashable_cols = [
        name
        for name, dtype in facts.dtypes
        if not _UNHASHABLE_TYPE_PATTERN.search(dtype)
    ]
    fact_salt = when(
        expr(is_hot), pmod(xxhash64(*hashable_cols), lit(n_salts))
    ).otherwise(0)
    lookup_salts = expr(f"explode(sequence(0L, if({is_hot}, {n_salts - 1}L, 0L)))")
    return (
        facts.withColumn("_salt", fact_salt),
        lookup.withColumn("_salt", lookup_salts),
        [*on, "_salt"],
    )


def join_item_columns(
    hits: DataFrame,
    items: DataFrame,
    item_id: Sequence[str],
    partition_cols: Sequence[str] = (),
) -> DataFrame:
    """Join the columns of ``items`` onto the narrow ``hits`` DataFrame.

    If ``hits`` is small, it is broadcast to avoid shuffling the items, and the item scan is pruned to the
    ``partition_cols`` values present in the hits. Otherwise a shuffle join is used, salted for items
    matched by a large share of the queries.
    """
    hits, limit = materialize(hits), get_broadcast_row_limit(hits.sparkSession)
    partition_counts = hits.groupBy(*partition_cols).count().limit(limit + 1).toArrow()
    if partition_counts["count"].to_numpy().sum() > limit:
        return skew_join(hits, items.drop(*partition_cols), item_id)
    for name in partition_cols:
        items = items.filter(
            is_in_values(name, partition_counts[name].unique().to_pylist())
        )
    return broadcast(hits).join(items.drop(*partition_cols), list(item_id))


def has_hot_key(df: DataFrame, keys: Sequence[str]) -> bool:
    """Check whether any key's row count exceeds both :func:`get_hot_key_threshold` and the average per task."""
    max_count, total = (
        df.groupBy(*keys).count().agg(F.max("count"), F.sum("count")).first()
    )
    return bool(total) and max_count > max(
        get_hot_key_threshold(df.sparkSession),
        total / _get_shuffle_partitions(df.sparkSession),
    )


def with_running_aggregate(
    df: DataFrame,
    column: str,
    agg_func: Callable[[str], Column],
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *,
    hot: bool,
) -> DataFrame:
    """Replace ``column`` with its running ``sum``, ``min`` or ``max`` per key, including the current row.

    A plain window would sort a hot key in a single task. If ``hot`` is set, the rows are
    range-partitioned instead, and each range is seeded with the aggregate of the preceding ranges.
    """
    running_frame = (Window.unboundedPreceding, Window.currentRow)
    if not hot:
        key_window = (
            Window.partitionBy(*keys).orderBy(*order_by).rowsBetween(*running_frame)
        )
        return df.withColumn(column, agg_func(column).over(key_window))

    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    range_id = expr(
        f"monotonically_increasing_id() DIV {math.ceil(get_hot_key_threshold(df.sparkSession) / 4)}"
    )
    # Partition boundaries are sampled, so materialize the ranges to keep them consistent across both uses.
    ranged_df = materialize(sorted_df.withColumn("_range", range_id))
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggregates = (
        ranged_df.groupBy(*keys, "_range")
        .agg(agg_func(column).alias(column))
        .withColumns(
            {column: agg_func(column).over(preceding_window), "_carried": lit(True)}
        )
        .filter(isnotnull(column))
    )
    range_window = (
        Window.partitionBy(*keys, "_range")
        .orderBy(desc("_carried"), *order_by)
        .rowsBetween(*running_frame)
    )
    return (
        ranged_df.unionByName(prefix_aggregates, allowMissingColumns=True)
        .withColumn(column, agg_func(column).over(range_window))
        .filter(isnull("_carried"))
        .drop("_range", "_carried")
    )


def with_row_number(
    df: DataFrame,
    column: str,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    hot: bool,
) -> DataFrame:
    """Add a 1-based row number per key as ``column``. Set ``hot`` if the keys may be skewed."""
    return with_running_aggregate(
        df.withColumn(column, lit(1)), column, F.sum, keys, order_by, hot=hot
    )


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
