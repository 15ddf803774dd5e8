"""Bit-packed token files that store each id in the minimum bit width required by the vocabulary.

A dataset is a directory with ``shards/*.bits`` and a Parquet ``manifest`` that lists them in order. Each task
attempt uses a unique file name and the manifest is written last, so readers never see output from failed tasks.

Shard layout (all little-endian):

* blocks of ``block_ids`` ids (the last may be shorter), each id in ``width`` bits, least significant bit first;
* the byte offset of each block, plus the end offset of the last, as int64;
* the token offset of each document, plus the end offset of the last, as int64;
* the document ids as int64, followed by a null mask with one byte per document (1 if the id is null);
* a footer: the magic bytes ``QUIREBIT``, then ``width``, ``block_ids`` and the block and document counts as int64.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from quire.llm import arrays, tokenizing
from quire.llm.files import create_file, open_file
from quire.llm.frames import ROW_ID, save, with_row_ids
from quire.llm.tokenizing import TextEncoder
from quire.operators.skew import has_hot_key, with_running_aggregate
from quire.sources.storage import Location

_MAGIC = b"QUIREBIT"
_FOOTER_FORMAT = "<8s4q"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)
_IDS_PER_READ = 2**20


def pack_ids(ids: np.ndarray, width: int) -> bytes:
    """Pack ``ids`` into ``width`` bits each, least significant bit first, zero-padded to a byte boundary."""
    if not 1 <= width <= 32 or (
        len(ids) and not 0 <= int(ids.min()) <= int(ids.max()) < 2**width
    ):
        raise ValueError(f"the ids do not fit in {width} bits")
    bits = np.unpackbits(ids.astype("<u4").view(np.uint8), bitorder="little").reshape(
        -1, 32
    )
    return np.packbits(bits[:, :width].ravel(), bitorder="little").tobytes()


def unpack_ids(packed: bytes, width: int, count: int, skip_bits: int = 0) -> np.ndarray:
    """Unpack ``count`` ids of ``width`` bits each, skipping the first ``skip_bits`` bits."""
    bit_offsets = skip_bits + np.arange(count) * width
    words = arrays.sliding_uint64(np.frombuffer(packed, np.uint8))[
        bit_offsets >> 3
    ].view(np.int64)
    return (words >> (bit_offsets & 7) & 2**width - 1).astype("<u4")


@dataclass(frozen=True)
class PackedTokenDataset:
    """A bit-packed token dataset stored in ``folder``, which must be accessible from all executors."""

    spark: SparkSession
    folder: str

    def write(
        self,
        docs: DataFrame,
        encoder: TextEncoder,
        end_id: int,
        *,
        block_ids: int = 2**16,
    ) -> None:
        """Encode each text in full, append ``end_id``, and write all documents in ascending ``doc_id`` order.

        Null or empty text is stored as just ``end_id``. Duplicate rows are kept, null ids sort last, and other
        columns are ignored. Empty input produces a dataset with no shards. An existing dataset is never overwritten.
        """
        if Location(self.spark, f"{self.folder}/manifest").exists():
            raise FileExistsError(f"{self.folder} already holds a dataset")
        width = max(*encoder.tokenizer.get_vocab().values(), end_id, 1).bit_length()
        sorted_docs = with_row_ids(docs.selectExpr("bigint(doc_id)", "text")).orderBy(
            ROW_ID
        )
        write_shard = partial(
            _write_shard, self._shard_folder(), encoder, end_id, width, block_ids
        )
        shards = save(
            sorted_docs.mapInArrow(
                write_shard, "shard long, file string, n_docs long, n_tokens long"
            ),
            "shards",
        )
        shards = shards.withColumn("stop", col("n_tokens"))
        manifest = with_running_aggregate(
            shards, "stop", F.sum, [], ["shard"], hot=has_hot_key(shards, [])
        )
        manifest.withColumn("start", expr("stop - n_tokens")).write.parquet(
            f"{self.folder}/manifest"
        )

    def manifest(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/manifest")

    def documents(self) -> DataFrame:
        """Read ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` (little-endian uint32)."""
        schema = "doc_id long, start long, n_tokens long, ids binary"
        shards = self.manifest().select("file", "start")
        repartitioned = shards.repartitionByRange(max(shards.count(), 1), "start")
        return repartitioned.mapInArrow(
            partial(_read_shards, self._shard_folder()), schema
        )

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)``, reading only the required byte ranges."""
        parts = [np.empty(0, "<u4")]
        for row in (
            self.manifest()
            .filter((col("start") < stop) & (col("stop") > start))
            .orderBy("start")
            .collect()
        ):
            with open_file(f"{self._shard_folder()}/{row.file}") as file:
                parts.append(
                    _ShardReader(file).ids(
                        max(start - row.start, 0), min(stop, row.stop) - row.start
                    )
                )
        return np.concatenate(parts)

    def _shard_folder(self) -> str:
        return Location(self.spark, f"{self.folder}/shards").qualified()


def _write_shard(
    folder: str,
    encoder: TextEncoder,
    end_id: int,
    width: int,
    block_ids: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    shard_id = TaskContext.get().partitionId()
    name = f"{shard_id:06}-{uuid.uuid4().hex}.bits"
    doc_ids, lengths, block_sizes, buffered_ids = [], [], [], np.empty(0, np.uint32)
    with create_file(f"{folder}/{name}") as file:
        for batch in chain([first_batch], batches):
            doc_ids += batch["doc_id"].to_pylist()
            for doc_slice in arrays.iter_batch_slices(
                arrays.value_lengths(batch["text"]), tokenizing.BATCH_BYTES
            ):
                ids, counts = encoder.encode(batch["text"][doc_slice], end_id)
                lengths.append(counts)
                buffered_ids = np.concatenate([buffered_ids, ids])
                while len(buffered_ids) > block_ids:
                    block_sizes.append(
                        file.write(pack_ids(buffered_ids[:block_ids], width))
                    )
                    buffered_ids = buffered_ids[block_ids:]
        block_sizes.append(file.write(pack_ids(buffered_ids, width)))
        doc_offsets = arrays.lengths_to_offsets(np.concatenate(lengths))
        for column in (
            arrays.lengths_to_offsets(block_sizes),
            doc_offsets,
            [doc_id or 0 for doc_id in doc_ids],
        ):
            file.write(np.array(column, "<i8").tobytes())
        file.write(bytes(doc_id is None for doc_id in doc_ids))
        file.write(
            struct.pack(
                _FOOTER_FORMAT, _MAGIC, width, block_ids, len(block_sizes), len(doc_ids)
            )
        )
    yield pa.record_batch(
        {
            "shard": [shard_id],
            "file": [name],
            "n_docs": [len(doc_ids)],
            "n_tokens": doc_offsets[-1:],
        }
    )


class _ShardReader:
    """Random-access reader for an open shard file."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        footer_offset = file.size() - _FOOTER_BYTES
        if footer_offset < 0 or not (
            footer := file.read_at(_FOOTER_BYTES, footer_offset)
        ).startswith(_MAGIC):
            raise ValueError("not a complete file of packed tokens")
        _, self._width, self._block_ids, n_blocks, self._n_docs = struct.unpack(
            _FOOTER_FORMAT, footer
        )
        self._docs_at = footer_offset - 17 * self._n_docs - 8
        self._block_offsets = self._read(
            "<i8", n_blocks + 1, self._docs_at - 8 * (n_blocks + 1)
        )

    def _read(self, dtype: str, count: int, offset: int) -> np.ndarray:
        return np.frombuffer(
            self._file.read_at(count * np.dtype(dtype).itemsize, offset), dtype
        )

    def documents(self) -> tuple[pa.Array, np.ndarray]:
        """Return the document ids and their token offsets."""
        n_docs = self._n_docs
        doc_index = self._read("<i8", 2 * n_docs + 1, self._docs_at)
        is_null = self._read("?", n_docs, self._docs_at + doc_index.nbytes)
        return pa.array(doc_index[n_docs + 1 :], mask=is_null), doc_index[: n_docs + 1]

    def ids(self, start: int, stop: int) -> np.ndarray:
        parts = [np.empty(0, "<u4")]
        while start < stop:
            block, offset = divmod(int(start), self._block_ids)
            count = min(int(stop - start), self._block_ids - offset)
            byte, bit = divmod(offset * self._width, 8)
            packed = self._file.read_at(
                (bit + count * self._width + 7) // 8, self._block_offsets[block] + byte
            )
            parts.append(unpack_ids(packed, self._width, count, bit))
            start += count
        return np.concatenate(parts)


def _read_shards(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with open_file(f"{folder}/{entry['file']}") as file:
            reader = _ShardReader(file)
            doc_ids, doc_offsets = reader.documents()
            for doc_slice in arrays.iter_batch_slices(
                np.diff(doc_offsets), _IDS_PER_READ
            ):
                offsets = doc_offsets[doc_slice.start : doc_slice.stop + 1]
                ids = arrays.to_binaries(
                    reader.ids(offsets[0], offsets[-1]), 4 * (offsets - offsets[0])
                )
                starts, counts = entry["start"] + offsets[:-1], np.diff(offsets)
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids[doc_slice],
                        "start": starts,
                        "n_tokens": counts,
                        "ids": ids,
                    }
                )
