"""NumPy helpers shared by the operators. A batch of texts is stored as one flat array delimited by offsets."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Word separator lookup tables, indexed by byte: ASCII whitespace, or any non-alphanumeric ASCII character.
IS_WHITESPACE = np.array([bytes([byte]).isspace() for byte in range(256)])
NOT_ALPHANUMERIC = np.array(
    [byte < 128 and not bytes([byte]).isalnum() for byte in range(256)]
)

# 2**64 divided by the golden ratio: an odd multiplier that distributes values evenly.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_LOW_32_BITS_MASK = np.uint64(2**32 - 1)
_WINNOWING_STEP = 2**16


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + lengths[i])``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first row and every row that differs from the previous one."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return mask


def span_coverage(
    size: int, starts: np.ndarray, stops: np.ndarray, weights: np.ndarray | int = 1
) -> np.ndarray:
    """Sum the weights of the half-open spans covering each of ``size`` positions."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, np.int32(weights))
    np.subtract.at(deltas, stops, np.int32(weights))
    return np.cumsum(deltas[:-1], dtype=np.int32)


def iter_batch_slices(lengths: np.ndarray, target_size: int) -> Iterator[slice]:
    """Yield slices of consecutive rows whose lengths sum to about ``target_size``. Always yields at least one."""
    split_points = (
        np.flatnonzero(np.diff(lengths_to_offsets(lengths)[:-1] // target_size)) + 1
    )
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *split_points.tolist(), len(lengths)])
    )


def value_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each text or the element count of each list; zero for null."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy()


def to_utf8_buffer(
    texts: pa.Array, terminator: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat UTF-8 buffer of all texts, each followed by ``terminator``, and the text offsets."""
    joined = pc.binary_join_element_wise(
        texts.cast(pa.binary()).fill_null(b""), b"", terminator
    )
    offsets = lengths_to_offsets(value_lengths(joined))
    return np.frombuffer(joined.buffers()[2] or b"", np.uint8, offsets[-1]), offsets


def to_binaries(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a flat buffer and offsets. Inverse of :func:`to_utf8_buffer`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_structs(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded past the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective uint64 bit mixer in which every input bit affects every output bit."""
    for _ in range(2):
        values = (values ^ (values >> 32)) * HASH_MULTIPLIER
    return values ^ (values >> 32)


def hash_slices(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Compute a 64-bit polynomial hash of each byte slice. The cost is independent of slice overlap."""
    powers = np.cumprod(np.full(len(data) + 1, HASH_MULTIPLIER))
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(powers[:-1] * ~data, out=prefix_sums[1:])
    # Make hashes position-independent: shift each slice to the end of the data, then back to the start.
    inverse_power = np.uint64(pow(int(powers[-1]), -1, 2**64))
    return mix64(
        (prefix_sums[stops] - prefix_sums[starts])
        * powers[len(data) - starts]
        * inverse_power
    )


class TokenizedTexts(NamedTuple):
    """A batch of texts split into words, stored in ``data`` with one space after each word.

    ``starts`` holds the word offsets in bytes, and ``bounds`` holds the text offsets in words.
    """

    data: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.Array, separators: np.ndarray = IS_WHITESPACE
    ) -> TokenizedTexts:
        data, offsets = to_utf8_buffer(texts, b" ")
        translation_table = (
            np.where(separators, ord(" "), np.arange(256)).astype(np.uint8).tobytes()
        )
        data = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
        keep_mask = data != ord(" ")
        ends = np.flatnonzero(keep_mask[:-1] & ~keep_mask[1:]) + 1
        keep_mask[ends] = True
        data = data[keep_mask]
        return cls(
            data,
            np.concatenate([[0], np.flatnonzero(data == ord(" ")) + 1]),
            np.searchsorted(ends, offsets),
        )

    def hashes(self, length: int = 1) -> np.ndarray:
        """Hash the n-gram of ``length`` words starting at each word. Hashes that run past a text's end are invalid."""
        n_words = self.bounds[-1]
        return hash_slices(
            self.data,
            self.starts[:-1],
            self.starts[np.minimum(np.arange(n_words) + length, n_words)],
        )

    def codes(self) -> np.ndarray:
        """Dictionary-encode the words as zero-based integer codes, one code per distinct word."""
        return (
            to_binaries(self.data, self.starts)
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64)
        )

    def text(self, start: np.ndarray, stop: np.ndarray) -> pa.Array:
        """Return the bytes of each word range ``[start, stop)``, including the space after each word."""
        lengths = self.starts[stop] - self.starts[start]
        return to_binaries(
            self.data[concat_ranges(self.starts[start], lengths)],
            lengths_to_offsets(lengths),
        )


class Anchors(NamedTuple):
    """Sampled positions in ascending order. Windows starting in ``[first, stop)`` selected ``position``."""

    text: np.ndarray
    position: np.ndarray
    first: np.ndarray
    stop: np.ndarray


def winnow(
    hashes: np.ndarray, offsets: np.ndarray, n_candidates: int, window_size: int
) -> Anchors:
    """Select the minimum hash among the first ``n_candidates`` positions of each ``window_size`` window in a text.

    Identical windows select the same relative offset wherever they occur, and adjacent windows usually share an
    anchor, so about one position in ``n_candidates / 2`` is selected (Schleimer, Wilkerson and Aiken, 2003).
    """
    firsts = [np.empty(0, np.int64)]
    positions = [np.empty(0, np.int64)]
    for start in range(0, len(hashes) - n_candidates + 1, _WINNOWING_STEP):
        minima = (
            hashes[start : start + _WINNOWING_STEP + n_candidates - 1]
            & ~_LOW_32_BITS_MASK
        )
        minima |= np.arange(len(minima), dtype=np.uint64)
        n_covered = 1
        while n_covered < n_candidates:
            step = min(n_covered, n_candidates - n_covered)
            minima = np.minimum(minima[:-step], minima[step:])
            n_covered = n_covered + step
        changed = is_run_start(minima)
        changed[
            offsets[(offsets >= start) & (offsets < start + len(minima))] - start
        ] = True
        firsts.append(start + np.flatnonzero(changed))
        positions.append(start + (minima[changed] & _LOW_32_BITS_MASK).astype(np.int64))
    first, position = np.concatenate(firsts), np.concatenate(positions)
    text_idx = np.searchsorted(offsets, first, "right") - 1
    is_new_anchor = is_run_start(text_idx, position)
    text_idx, position, first = (
        text_idx[is_new_anchor],
        position[is_new_anchor],
        first[is_new_anchor],
    )
    stop = np.minimum(
        np.append(first, len(hashes))[1:], offsets[text_idx + 1] - window_size + 1
    )
    return Anchors(
        *(column[first < stop] for column in (text_idx, position, first, stop))
    )
