"""DataFrame utilities shared by the operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    broadcast,
    col,
    count,
    count_distinct,
    monotonically_increasing_id,
)

from quire.llm.arrays import iter_batch_slices, value_lengths
from quire.operators.skew import get_broadcast_row_limit, skew_join
from quire.session import session_settings
from quire.sources.storage import new_storage_path, unique_name
from quire.sources.versioned import VersionedTable

# Column holding a unique numeric row id that sorts in the same order as doc_id.
ROW_ID = "_quire_row"

# Process text in batches of this size, since the intermediate arrays are many times larger than the input.
BATCH_BYTES = 2**20

_WRITE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def save(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` as Parquet on shared storage and read it back.

    The table survives executor loss, so its upstream shuffle files are cleaned up immediately.
    """
    spark = df.sparkSession
    path = new_storage_path(df.sparkSession, label)
    with session_settings(spark, _WRITE_CONF):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def load_or_materialize(
    spark: SparkSession, path: str, source: str, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Read the Parquet table at ``path``, first building it from ``source`` unless a previous run published it."""
    table = VersionedTable(spark, path)
    if not table.exists():
        df = build_df()
        with session_settings(spark, _WRITE_CONF):
            table.publish(df, source=source)
    if (stored_source := table.properties().get("source")) != source:
        raise ValueError(f"{path} was made from {stored_source}, not from {source}")
    return table.read()


def with_row_ids(docs: DataFrame) -> DataFrame:
    """Add :data:`ROW`. Unless ids are null or repeated it is the id, and no text has to move."""
    n_rows, n_distinct_ids = docs.agg(count("*"), count_distinct("doc_id")).first()
    if n_rows == n_distinct_ids and docs.select("doc_id").dtypes[0][1] in (
        "int",
        "bigint",
    ):
        return docs.withColumn(ROW_ID, col("doc_id").cast("long"))
    # The read-order id is only a tiebreaker, so that heavily duplicated rows are spread across partitions.
    with_tiebreaker = save(
        docs.withColumn(ROW_ID, monotonically_increasing_id()), "rows"
    )
    sorted_docs = with_tiebreaker.orderBy(asc_nulls_last("doc_id"), "text", ROW_ID)
    return save(
        sorted_docs.withColumn(ROW_ID, monotonically_increasing_id()), "numbered_rows"
    )


def attach(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``results`` (at most one row per document) on :data:`ROW_ID`, replacing columns of the same name."""
    return docs.drop(*(name for name in results.columns if name != ROW_ID)).join(
        results, ROW_ID, "left"
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column."""
    tmp_col = unique_name("fields")
    df = df.withColumn(tmp_col, struct)
    return df.withColumns(
        {field: col(tmp_col)[field] for field in df.schema[tmp_col].dataType.names}
    ).drop(tmp_col)


def join_lookup(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a materialized lookup table of fixed-width rows. Broadcast it if small; otherwise salt the hot keys."""
    if lookup.count() <= get_broadcast_row_limit(facts.sparkSession):
        return facts.join(broadcast(lookup), list(on), how)
    return skew_join(facts, lookup, on, how)


def batched_udf(
    func: Callable[..., pa.Array], return_type: str, max_size: int = BATCH_BYTES
) -> Callable[..., Column]:
    """Wrap ``func`` in an Arrow UDF that splits its input into batches bounded by the size of the first argument."""

    def apply(*columns: pa.Array) -> pa.Array:
        results = []
        for chunk in iter_batch_slices(value_lengths(columns[0]), max_size):
            results.append(func(*(column[chunk] for column in columns)))
            # Workers are reused across tasks, and Arrow would otherwise hold this memory for the worker's lifetime.
            pa.default_memory_pool().release_unused()
        return pa.concat_arrays(results)

    # Mark the UDF nondeterministic so the optimiser does not evaluate it again for a filter on its result.
    return arrow_udf(apply, return_type).asNondeterministic()


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    by: str = "text",
) -> DataFrame:
    """Apply ``func`` to record batches bounded by the size of column ``by``. It may return any number of rows."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                func(batch[chunk])
                for chunk in iter_batch_slices(value_lengths(batch[by]), BATCH_BYTES)
            )

    return df.mapInArrow(apply, schema)


def map_small_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, sorted by the numeric ``key``. Group size must be bounded."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            keys = batch[key].to_numpy()
            last_group_start = int(np.searchsorted(keys, keys[-1]))
            if last_group_start:
                yield func(batch[:last_group_start])
            pending = [batch[last_group_start:]]
        yield from map(func, pending)

    return df.repartition(key).sortWithinPartitions(key).mapInArrow(apply, schema)
