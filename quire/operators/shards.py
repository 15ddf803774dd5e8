"""Sharded search over many inverted lists without replicating each query per list.

Neighbouring lists are grouped into shards that fit in memory. Each task loads one shard and then
streams the queries routed to it, processing each query once.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    floor,
    isnull,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from quire.operators.blocks import rows_per_block
from quire.operators.clustering import Centroids
from quire.session import create_empty_df

_BLOCKS_PER_SHARD = 16
_SHARD_BYTES = 64 * 2**20


@dataclass(frozen=True)
class Shards:
    """Shard layout: ``lists`` concatenated at offsets ``bounds`` and split every ``rows`` entries, even mid-list."""

    lists: np.ndarray
    bounds: np.ndarray
    rows: int
    queries_per_task: int

    @classmethod
    def of(cls, entries: DataFrame, centroids: Centroids) -> Shards:
        """Build a layout with one shard per core, or more if needed to keep each within its memory limit."""
        spark = entries.sparkSession
        row_bytes = 4 * centroids.dim
        list_sizes = dict(entries.groupBy("list_id").count().collect())
        list_ids = [
            list_id
            for list_id in _order_lists_by_proximity(centroids)
            if list_id in list_sizes
        ]
        bounds = np.cumsum([0, *map(list_sizes.get, list_ids)])
        block_rows = rows_per_block(spark, row_bytes)
        rows_per_core = math.ceil(bounds[-1] / spark.sparkContext.defaultParallelism)
        rows_per_shard = min(
            rows_per_core, _BLOCKS_PER_SHARD * block_rows, _SHARD_BYTES // row_bytes
        )
        return cls(
            np.array(list_ids), bounds, rows_per_shard, max(rows_per_shard, block_rows)
        )

    def holding(self, list_mask: np.ndarray) -> np.ndarray:
        """Convert a boolean mask with one column per list in ``lists`` to a mask with one column per shard."""
        starts = np.arange(0, self.bounds[-1], self.rows)
        spans = zip(
            np.searchsorted(self.bounds, starts, "right") - 1,
            np.searchsorted(self.bounds, starts + self.rows),
        )
        return np.column_stack(
            [list_mask[:, start:stop].any(axis=1) for start, stop in spans]
        )

    def join(
        self,
        visits: DataFrame,
        entries: DataFrame,
        matcher: Callable[[pa.Table, dict[int, pa.Table]], list[pa.RecordBatch]],
        schema: StructType,
        query_id: Sequence[str],
        item_id: Sequence[str],
    ) -> DataFrame:
        """Run ``matcher(queries, entries_by_list)`` on batches of ``visits`` (one row per query and ``_shard``).

        ``_place`` is the index in ``lists`` of the row's nearest list. A hot shard is replicated across as many
        tasks as its query count requires. ``visits`` is evaluated twice.
        """
        spark = visits.sparkSession
        query_counts = visits.groupBy("_shard").count().toArrow()
        if len(query_counts) == 0:
            return create_empty_df(spark, schema)

        def create_broadcast_df(**columns: np.ndarray | pa.ChunkedArray) -> DataFrame:
            return broadcast(spark.createDataFrame(pa.table(columns)))

        replicas = -(-query_counts["count"].to_numpy() // self.queries_per_task)
        tasks = create_broadcast_df(
            _shard=query_counts["_shard"],
            _first_task=np.cumsum(replicas) - replicas,
            _copies=replicas,
        )
        list_ranges = create_broadcast_df(
            list_id=self.lists, _start=self.bounds[:-1], _size=np.diff(self.bounds)
        )
        entry_offset = col("_start") + pmod(
            xxhash64(*item_id, "embedding"), col("_size")
        )
        sharded_entries = entries.join(list_ranges, "list_id").withColumn(
            "_shard", floor(entry_offset / self.rows)
        )
        task_entries = sharded_entries.join(tasks, "_shard").select(
            expr("explode(sequence(_first_task, _first_task + _copies - 1)) AS _task"),
            col("list_id").alias("_order"),
            struct(*entries.columns).alias("entry"),
        )
        task_queries = visits.join(tasks, "_shard").select(
            (col("_first_task") + pmod(xxhash64(*query_id), col("_copies"))).alias(
                "_task"
            ),
            # Order queries so that each batch probes the same few lists and duplicates can be scored once.
            expr("shiftleft(_place, 32) + hash(embedding) AS _order"),
            struct(*visits.drop("_shard", "_place").columns).alias("query"),
        )

        def match_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            entry_batches, entries_by_list = [], None
            for batch in batches:
                n_entries = batch["query"].null_count
                if n_entries:
                    entry_batches.append(
                        pa.RecordBatch.from_struct_array(batch["entry"][:n_entries])
                    )
                if entry_batches and n_entries < len(batch):
                    entries_by_list = entries_by_list or _split_by_list(
                        pa.Table.from_batches(entry_batches)
                    )
                    yield from matcher(
                        pa.Table.from_struct_array(batch["query"][n_entries:]),
                        entries_by_list,
                    )

        unioned = task_entries.unionByName(task_queries, allowMissingColumns=True)
        partitioned = unioned.repartitionById(
            int(replicas.sum()), col("_task").cast("int")
        )
        return (
            partitioned.sortWithinPartitions(isnull("entry"), "_order")
            .drop("_task", "_order")
            .mapInArrow(match_partition, schema)
        )


def _order_lists_by_proximity(centroids: Centroids) -> list[int]:
    """Return the list ids ordered by a greedy nearest-neighbour traversal of the centroids."""
    order = [0]
    visited = np.zeros(len(centroids), bool)
    for _ in range(len(centroids) - 1):
        visited[order[-1]] = True
        order.append(
            np.where(
                visited, -np.inf, centroids.matrix @ centroids.matrix[order[-1]]
            ).argmax()
        )
    return centroids.ids[order].tolist()


def _split_by_list(entries: pa.Table) -> dict[int, pa.Table]:
    """Split ``entries`` into one zero-copy slice per list. The input must be sorted by ``list_id``."""
    list_ids, starts = np.unique(entries["list_id"].to_numpy(), return_index=True)
    return {
        list_id: entries[start:stop]
        for list_id, (start, stop) in zip(list_ids, pairwise([*starts, len(entries)]))
    }
