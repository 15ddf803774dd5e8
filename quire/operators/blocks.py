"""Block nested-loop join of queries and search items, with bounded block sizes.

An exhaustive search must score every eligible pair, but does not need a row per pair. Each task
receives a query block and an item block, scores them as a matrix, and emits only the selected
matches. Queries that fit in one block are broadcast, so the items are never shuffled. Otherwise,
both sides of each join key are split into blocks by size, spreading a hot key evenly across tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import col, expr, isnotnull, pmod, xxhash64
from pyspark.sql.types import StructType

from quire.operators.skew import broadcast_if_small, is_in_values
from quire.sources.storage import materialize

_BLOCK_BYTES = 16 * 2**20
# Scoring makes several double-precision copies of the items, so wide rows are streamed in batches of this size.
_BATCH_BYTES = 2**22
_MAX_TASKS = 100_000


def rows_per_block(spark: SparkSession, row_bytes: int) -> int:
    """Return the maximum number of rows per block for the given row size."""
    return max(
        1,
        min(
            int(spark.conf.get("spark.quire.blockRows", "16384")),
            _BLOCK_BYTES // row_bytes,
        ),
    )


def split_by_key(
    table: pa.Table, column: str | None, keys: pa.Array | None
) -> dict[int, pa.Table]:
    """Map the index of each of ``keys`` found in ``column`` to its rows. Without keys, all rows form one group."""
    if keys is None:
        return {0: table} if len(table) else {}
    codes = pc.index_in(table[column], keys).fill_null(-1).to_numpy()
    order = np.argsort(codes, kind="stable")
    bounds, table = np.searchsorted(codes[order], np.arange(len(keys) + 1)), table.take(
        order
    )
    return {
        code: table[bounds[code] : bounds[code + 1]]
        for code in np.flatnonzero(np.diff(bounds))
    }


@dataclass(frozen=True)
class BlockJoin:
    """Applies ``matcher(query_block, item_block)`` so that each query-item pair is compared exactly once.

    The matcher returns the matching pairs as record batches with ``schema``. ``within`` is an optional
    equi-join key; null keys never match. Rows with the same ``query_id`` go to the same block.
    ``row_bytes`` is the row size, which determines the number of rows per block.
    """

    matcher: Callable[[pa.Table, pa.Table], list[pa.RecordBatch]]
    schema: StructType
    query_id: Sequence[str]
    item_id: Sequence[str]
    row_bytes: int
    within: str | None = None

    def run(self, queries: DataFrame, items: DataFrame) -> DataFrame:
        """Return the pairs selected by the matcher.

        Items are evaluated once. Queries that exceed one block are evaluated twice, so materialize
        them first if they are expensive to compute.
        """
        block_rows = rows_per_block(queries.sparkSession, self.row_bytes)
        if self.within:
            queries = queries.filter(isnotnull(self.within))
            items = items.filter(isnotnull(self.within))
        head = queries.limit(block_rows + 1).toArrow()
        if len(head) <= block_rows:
            return self._by_broadcast(head, items)
        return self._by_tiles(materialize(queries), materialize(items), block_rows)

    def _by_broadcast(self, queries: pa.Table, items: DataFrame) -> DataFrame:
        keys = pc.unique(queries[self.within]) if self.within else None
        if len(queries) == 0:
            items = items.limit(0)
        elif self.within:
            items = items.filter(is_in_values(self.within, keys.to_pylist()))
        broadcast_queries = items.sparkSession.sparkContext.broadcast(
            queries.combine_chunks()
        )
        # Every slice emits hits for all queries, so the slice size is at least the query count.
        slice_rows = max(1, _BATCH_BYTES // self.row_bytes, len(queries))

        def match_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            query_blocks = split_by_key(broadcast_queries.value, self.within, keys)
            for item_slice in (
                batch[i : i + slice_rows]
                for batch in batches
                for i in range(0, len(batch), slice_rows)
            ):
                for code, item_block in split_by_key(
                    pa.Table.from_batches([item_slice]), self.within, keys
                ).items():
                    yield from self.matcher(query_blocks[code], item_block)

        return items.mapInArrow(match_batches, self.schema)

    def _by_tiles(
        self, queries: DataFrame, items: DataFrame, block_rows: int
    ) -> DataFrame:
        join_key = [self.within] if self.within else []
        sides = queries.selectExpr(*join_key, "1 AS _queries", "0 AS _items").union(
            items.selectExpr(*join_key, "0", "1")
        )
        key_counts = sides.groupBy(*join_key).agg(
            expr("sum(_queries) AS _queries"), expr("sum(_items) AS _items")
        )
        key_counts = materialize(key_counts.filter("_queries > 0 AND _items > 0"))
        totals = key_counts.selectExpr(
            "count(*)", "sum(_queries)", "sum(_items)", "sum(double(_queries) * _items)"
        )
        n_keys, n_queries, n_items, n_pairs = (total or 1 for total in totals.first())
        # Size tasks by the number of pairs to score. With Spark's byte-based sizing, they could run for hours.
        full_tiles = max(
            n_pairs / block_rows**2, (n_queries + n_items) / block_rows / 8
        )
        parallelism = queries.sparkSession.sparkContext.defaultParallelism
        n_partitions = min(max(parallelism, math.ceil(full_tiles)), _MAX_TASKS)
        block_cols = ["_queries_block", "_items_block"]

        def group_by_tile(
            df: DataFrame, id_cols: Sequence[str], side: str, other_side: str
        ) -> GroupedData:
            """Hash each row to one block of its ``side`` and replicate it for every block of ``other_side``."""
            if self.within:
                with_counts = df.join(
                    broadcast_if_small(key_counts, n_keys), self.within
                )
            else:
                with_counts = df.selectExpr(
                    "*", f"{n_queries}L AS _queries", f"{n_items}L AS _items"
                )
            with_blocks = with_counts.select(
                # Re-alias the columns to avoid ambiguous references in a self-join.
                *(col(name).alias(name) for name in df.columns),
                pmod(xxhash64(*id_cols), expr(f"ceil({side} / {block_rows})")).alias(
                    f"{side}_block"
                ),
                expr(
                    f"explode(sequence(0L, ceil({other_side} / {block_rows}) - 1)) AS {other_side}_block"
                ),
            )
            return with_blocks.repartition(
                n_partitions, *join_key, *block_cols
            ).groupBy(*join_key, *block_cols)

        def match_tile(query_block: pa.Table, item_block: pa.Table) -> pa.Table:
            matches = (
                self.matcher(query_block, item_block)
                if len(query_block) and len(item_block)
                else []
            )
            return pa.Table.from_batches(matches) if matches else pa.table({})

        query_tiles = group_by_tile(queries, self.query_id, "_queries", "_items")
        item_tiles = group_by_tile(items, self.item_id, "_items", "_queries")
        return query_tiles.cogroup(item_tiles).applyInArrow(match_tile, self.schema)
