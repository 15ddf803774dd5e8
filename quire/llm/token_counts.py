"""Count the tokens per document in flat, unindexed token files.

Files are split into blocks, and tasks scan each block for the end-of-document id. A document can span many
blocks, so a prefix scan over one summary row per block gives each block the number of preceding documents
and the end offset of the last one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from quire.llm import arrays
from quire.llm.files import open_file
from quire.llm.frames import save
from quire.operators.skew import has_hot_key, with_running_aggregate

_BLOCKS_PER_TASK = 16


def count_document_tokens(
    spark: SparkSession,
    path: str | list[str],
    end_id: int,
    dtype: str = "<u2",
    *,
    block_ids: int = 2**22,
) -> DataFrame:
    """Return one row per document in the files at ``path``, which contain raw token ids of NumPy type ``dtype``.

    The output columns are ``file``, ``doc_no`` (zero-based within each file), ``start`` (token offset),
    ``n_tokens`` (excluding ``end_id``) and ``terminated``. Two consecutive end ids delimit an empty document.
    Tokens after a file's last end id form a document with ``terminated`` set to false. Empty files and
    directories produce no rows, and a file that ends with a partial id raises an error. The block size,
    ``block_ids``, does not affect the result.
    """
    files = (
        spark.read.format("binaryFile")
        .load(path)
        .select(col("path").alias("file"), "length")
    )
    return scan_token_files(files, end_id, dtype, block_ids=block_ids)


def scan_token_files(
    files: DataFrame, end_id: int, dtype: str = "<u2", *, block_ids: int = 2**22
) -> DataFrame:
    """Count tokens like :func:`count_document_tokens`, given a DataFrame of ``file`` and ``length`` in bytes.

    Duplicate file entries are counted once. Rows with a null in either column are skipped, and extra
    columns are ignored.
    """
    block_bytes = block_ids * np.dtype(dtype).itemsize
    valid_files = (
        files.select("file", "length")
        .filter("file IS NOT NULL AND length > 0")
        .distinct()
    )
    blocks = valid_files.selectExpr(
        "*", f"explode(sequence(0L, (length - 1) DIV {block_bytes})) AS block"
    )
    n_partitions = max(
        blocks.count() // _BLOCKS_PER_TASK,
        files.sparkSession.sparkContext.defaultParallelism,
    )
    schema = "file string, block long, stops array<long>, n_docs long, last_stop long, unfinished boolean"
    scan = partial(_scan_blocks, end_id, np.dtype(dtype), block_ids)
    scanned = save(
        blocks.repartition(n_partitions, "file", "block").mapInArrow(scan, schema),
        "separators",
    )

    totals = scanned.select("file", "block", "n_docs", "last_stop")
    is_skewed = has_hot_key(totals, ["file"])
    totals = with_running_aggregate(
        totals, "n_docs", F.sum, ["file"], ["block"], hot=is_skewed
    )
    totals = with_running_aggregate(
        totals, "last_stop", F.max, ["file"], ["block"], hot=is_skewed
    )
    previous_totals = totals.selectExpr(
        "file",
        "block + 1 AS block",
        "n_docs AS docs_before",
        "last_stop AS stop_before",
    )
    document_expr = """named_struct(
        'doc_no', coalesce(docs_before, 0) + i,
        'start', coalesce(get(stops, i - 1), stop_before, 0),
        'stop', stop,
        'terminated', NOT (unfinished AND i = n_docs - 1))"""
    return (
        scanned.join(previous_totals, ["file", "block"], "left")
        .selectExpr("file", f"inline(transform(stops, (stop, i) -> {document_expr}))")
        .selectExpr(
            "file",
            "doc_no",
            "start",
            "stop - start - int(terminated) AS n_tokens",
            "terminated",
        )
    )


def _scan_blocks(
    end_id: int, dtype: np.dtype, block_ids: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per block with the exclusive, file-relative end offsets of the documents that end in it."""
    for row in chain.from_iterable(batch.to_pylist() for batch in batches):
        block_start, (n_ids, trailing_bytes) = row["block"] * block_ids, divmod(
            row["length"], dtype.itemsize
        )
        if trailing_bytes:
            raise ValueError(f"{row['file']} ends in the middle of an id")
        count = min(block_ids, n_ids - block_start)
        with open_file(row["file"]) as file:
            ids = np.frombuffer(
                file.read_at(count * dtype.itemsize, block_start * dtype.itemsize),
                dtype,
                count,
            )
        stops = block_start + np.flatnonzero(ids == end_id) + 1
        if is_unterminated := bool(block_start + count == n_ids and ids[-1] != end_id):
            stops = np.append(stops, n_ids)
        block_cols = {
            "file": [row["file"]],
            "block": [row["block"]],
            "stops": arrays.to_lists(stops, [0, len(stops)]),
        }
        summary_cols = {
            "n_docs": [len(stops)],
            "last_stop": [stops.max(initial=0)],
            "unfinished": [is_unterminated],
        }
        yield pa.record_batch(block_cols | summary_cols)
