"""Rank rows with a single distributed sort that tolerates heavily skewed keys."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, isnotnull

from quire.llm.arrays import is_run_start
from quire.llm.frames import save

_ROWS_PER_TASK = 2**40


def rank_ties(df: DataFrame, keys: Sequence[str], id_cols: Sequence[str]) -> DataFrame:
    """Return rows with duplicate numeric ``keys``, replacing the keys with an order-preserving ``rank``.

    Range partitioning includes ``id_cols``, so a hot key is spread across partitions. Each partition is
    ranked independently, and ties that span partitions are reconciled using the first and last row of
    each. Only those boundary rows are collected to the driver.
    """
    sorted_df = df.repartitionByRange(*keys, *id_cols).sortWithinPartitions(*keys)
    schema = f"{df.schema.toNullable().toDDL()}, rank long, repeated boolean"
    ranked = save(sorted_df.mapInArrow(partial(_rank_sorted, keys), schema), "ranks")

    boundary_ranks = defaultdict(set)
    for *key, rank in ranked.filter(isnotnull(keys[0])).select(*keys, "rank").collect():
        boundary_ranks[tuple(key)].add(rank)
    rank_map = {
        rank: min(ranks)
        for ranks in boundary_ranks.values()
        if len(ranks) > 1
        for rank in ranks
    }
    ranked = ranked.drop(*keys)
    if rank_map:
        lookup = df.sparkSession.createDataFrame(
            pa.table({"rank": list(rank_map), "_least": list(rank_map.values())})
        )
        updates = {
            "rank": coalesce("_least", "rank"),
            "repeated": col("repeated") | isnotnull("_least"),
        }
        ranked = (
            ranked.join(broadcast(lookup), "rank", "left")
            .withColumns(updates)
            .drop("_least")
        )
    return ranked.filter("repeated").drop("repeated")


def _rank_sorted(
    keys: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Rank each row by its key's first position. Keys are nulled except in the partition's first and last rows."""

    def build_batch(
        batch: pa.RecordBatch,
        ranks: np.ndarray,
        is_tied: np.ndarray,
        is_boundary: np.ndarray,
    ) -> pa.RecordBatch:
        columns = {name: batch[name] for name in batch.schema.names}
        columns |= {
            name: pa.array(batch[name].to_numpy(), mask=~is_boundary) for name in keys
        }
        return pa.record_batch(columns | {"rank": ranks, "repeated": is_tied}).filter(
            is_tied | is_boundary
        )

    partition_offset = TaskContext.get().partitionId() * _ROWS_PER_TASK
    positions, ranks, is_tied = (
        np.array([partition_offset]),
        np.array([partition_offset]),
        np.array([False]),
    )
    # Carry each batch's last row over to the next batch, which may start with the same key.
    carryover = []
    for batch in batches:
        batch = pa.concat_batches([*carryover, batch])
        is_new_key = is_run_start(*(batch[name].to_numpy() for name in keys))[1:]
        positions = positions[-1] + np.arange(len(batch))
        ranks = np.maximum.accumulate(np.append(ranks[-1], positions[1:] * is_new_key))
        is_tied = np.append(is_tied[-1], ~is_new_key) | np.append(~is_new_key, False)
        yield build_batch(
            batch[:-1], ranks[:-1], is_tied[:-1], positions[:-1] == partition_offset
        )
        carryover = [batch[-1:]]
    for last_row in carryover:
        yield build_batch(last_row, ranks[-1:], is_tied[-1:], np.array([True]))
