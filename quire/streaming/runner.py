"""Exactly-once streaming writes to versioned tables, and replay of stored logs as streams."""

from __future__ import annotations

import json
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import DataStreamWriter

from quire.session import session_settings
from quire.sources.storage import Location, materialize, unique_name
from quire.sources.versioned import VersionedTable

_ROWS_PER_STATE_PARTITION = 1_000_000
_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming."
# Keep state on local disk, since tracking every request ID would exhaust the heap.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": _STREAMING_PACKAGE
    + "state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# On a mounted filesystem, the default checkpoint file manager spawns several processes per rename.
_FILESYSTEM_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": _STREAMING_PACKAGE
    + "checkpointing.FileSystemBasedCheckpointFileManager"
}
# With long prompts, Arrow batches reach the 64 MiB default, and Python workers do not release that memory.
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def write_exactly_once(
    stream_df: DataFrame,
    table: VersionedTable,
    checkpoint: str,
    process_batch: Callable[[DataFrame, dict[str, Any]], object],
    *,
    stateful: bool = True,
) -> DataStreamWriter:
    """Return a writer that calls ``process_batch`` for each micro-batch not yet committed to ``table``.

    ``process_batch(batch_df, commit_properties)`` must end with a single commit to ``table`` that includes
    ``commit_properties``. Spark replays the last batch on restart, and the batch ID in these properties
    shows whether it was already committed. Each batch is materialized first, unless ``stateful`` is
    false, in which case it may be read multiple times.
    """

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A stateful stream must compute every batch exactly once, even one that is then skipped.
        batch_df = materialize(batch_df) if stateful else batch_df
        stream_id = json.loads(
            Location(table.spark, f"{checkpoint}/metadata").read_text()
        )["id"]
        last_batch_key = f"last_batch_of_{stream_id}"
        if table.properties().get(last_batch_key, -1) < batch_id:
            # Spark disables AQE for stateful streams. Re-enable it, since the callback runs as a batch job.
            settings = {"spark.sql.adaptive.enabled": "true"} | _get_conf_with_defaults(
                batch_df.sparkSession, _SMALL_ARROW_BATCH_CONF
            )
            with session_settings(batch_df.sparkSession, settings):
                process_batch(batch_df, {last_batch_key: batch_id})

    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(on_batch)
    )


def run_available(spark: SparkSession, writer: DataStreamWriter) -> None:
    """Start a stream from its checkpoint, process all available data, and stop."""
    with session_settings(spark, _get_conf_with_defaults(spark, ROCKSDB_STATE_CONF)):
        query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def replay(
    log_df: DataFrame,
    work_dir: str,
    sink: Callable[[DataFrame, str], DataStreamWriter],
    n_batches: int = 3,
) -> None:
    """Replay a Parquet log scan through ``sink(stream_df, checkpoint)`` in ``n_batches`` batches.

    Rows arrive in their stored order. The stream stops after each batch and restarts from its
    checkpoint, as a scheduled job would. Batch directories are named with a hash of the IDs in the
    log's first column, so a restarted job only adds the missing batches.
    """
    spark = log_df.sparkSession
    input_dir = f"{work_dir}/inbox"
    staging_dir = f"{work_dir}/{unique_name('staging')}"
    indexed_df = log_df.select("*", col("_metadata.row_index").alias("delivery"))
    digest_expr = f"hex(bit_xor(xxhash64(`{log_df.columns[0]}`, delivery)))"
    n_rows, max_file_rows, digest = indexed_df.selectExpr(
        "count(*)", "coalesce(max(delivery) + 1, 0)", digest_expr
    ).first()
    # Each state partition adds files and latency to every batch, and Spark cannot coalesce them later.
    n_partitions = max(
        spark.sparkContext.defaultParallelism, n_rows // _ROWS_PER_STATE_PARTITION
    )
    settings = {"spark.sql.shuffle.partitions": str(n_partitions)}
    if Location(spark, work_dir).qualified().startswith("file:"):
        settings |= _get_conf_with_defaults(spark, _FILESYSTEM_CHECKPOINT_CONF)
    n_batches = max(min(n_batches, max_file_rows), 1)
    batch_dirs = [
        Location(spark, f"{input_dir}/{digest}_{batch_index}_of_{n_batches}")
        for batch_index in range(n_batches)
    ]
    if not max_file_rows:
        log_df.write.parquet(f"{staging_dir}/delivery=0")
    elif not batch_dirs[-1].exists():
        batched_df = indexed_df.withColumn(
            "delivery", expr(f"delivery * {n_batches} DIV {max_file_rows}")
        )
        batched_df.write.partitionBy("delivery").parquet(staging_dir)
    for batch_index, batch_dir in enumerate(batch_dirs):
        staged_partition = Location(spark, f"{staging_dir}/delivery={batch_index}")
        if staged_partition.exists() and not batch_dir.exists():
            staged_partition.move_to(batch_dir)
        if batch_dir.exists():
            stream_df = (
                spark.readStream.schema(log_df.schema)
                .option("recursiveFileLookup", "true")
                .parquet(input_dir)
            )
            with session_settings(spark, settings):
                run_available(spark, sink(stream_df, f"{work_dir}/checkpoint"))


def _get_conf_with_defaults(
    spark: SparkSession, defaults: dict[str, str]
) -> dict[str, str]:
    return {key: spark.conf.get(key, default) for key, default in defaults.items()}
