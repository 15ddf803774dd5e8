"""Vectorized byte-level BPE in NumPy, with the same encode and decode output as the ``tokenizers`` library.

The distinct words in a batch of a few megabytes are stored in one flat symbol array. Each iteration merges
the lowest-ranked pair in every word, looking up ranks by binary search over the sorted pair keys. Very long
words merge at many positions per iteration, so the iteration count does not grow with word length.
"""

from __future__ import annotations

import json
import re
import sys
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Regex, normalizers

from quire.llm import arrays
from quire.llm.frames import batched_udf, with_struct_fields

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
# English contraction suffixes (after the apostrophe) that the byte-level pre-tokenizer splits into separate words.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_NO_MERGE = np.iinfo(np.int32).max
# Larger batches deduplicate more words but use more memory.
_BATCH_BYTES = 2 * 2**20


def encode(docs: DataFrame, tokenizer: BytePairTokenizer) -> DataFrame:
    """Add an ``ids`` column with the token ids of the full text. Null or empty text yields an empty array.

    Rows are encoded independently, so document ids may be null or duplicated. Overwrites any existing ``ids`` column.
    """
    return docs.withColumn(
        "ids", batched_udf(tokenizer.encode, "array<int>", _BATCH_BYTES)("text")
    )


def decode(df: DataFrame, tokenizer: BytePairTokenizer) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column. Null and unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
    return df.withColumn("decoded", batched_udf(tokenizer.decode, "string")("ids"))


def round_trip(docs: DataFrame, tokenizer: BytePairTokenizer) -> DataFrame:
    """Apply :func:`encode` and then :func:`decode` in a single pass."""

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = tokenizer.encode(texts)
        return arrays.to_structs(ids=ids, decoded=tokenizer.decode(ids))

    return with_struct_fields(
        docs,
        batched_udf(encode_and_decode, "ids array<int>, decoded string", _BATCH_BYTES)(
            "text"
        ),
    )


@dataclass(frozen=True)
class BytePairTokenizer:
    """Array-backed BPE tokenizer. ``pair_keys`` is sorted ascending, and ``merged`` maps merge rank to token id."""

    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged: np.ndarray
    token_bytes: pa.Array
    added: dict[bytes, int]
    kinds: np.ndarray

    @classmethod
    def from_file(cls, path: str | Path) -> BytePairTokenizer:
        """Load a ``tokenizers`` JSON file. Raises ``ValueError`` unless it describes plain byte-level BPE."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_byte_level_config(config)
        vocab = config["model"]["vocab"]
        alphabet = _byte_alphabet()
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        ]
        # Append a sentinel larger than any key so the binary search needs no bounds check.
        keys = np.array([*(vocab[a] << 32 | vocab[b] for a, b in merges), 2**62])
        added = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        char_to_byte = {ord(char): byte for byte, char in enumerate(alphabet)}
        tokens = {
            token_id: token.translate(char_to_byte).encode("latin-1")
            for token, token_id in vocab.items()
        }
        tokens |= {token_id: token for token, token_id in added.items()}
        return cls(
            byte_ids=np.array([vocab[char] for char in alphabet], np.int32),
            pair_keys=np.sort(keys),
            pair_ranks=np.argsort(keys).astype(np.int32),
            merged=np.array([vocab[a + b] for a, b in merges], np.int32),
            token_bytes=pa.array(
                [tokens.get(token_id, b"") for token_id in range(max(tokens) + 2)],
                pa.binary(),
            ),
            added=added,
            kinds=_character_classes(),
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        data, offsets = arrays.to_utf8_buffer(texts)
        word_offsets = self._word_bounds(data, offsets)
        words = arrays.to_binaries(data, word_offsets).dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        return arrays.to_lists(
            ids.values, ids.offsets.to_numpy()[np.searchsorted(word_offsets, offsets)]
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        empty_id = len(self.token_bytes) - 1
        tokens = self.token_bytes.take(
            np.where((flat_ids < 0) | (flat_ids > empty_id), empty_id, flat_ids)
        )
        texts = pc.binary_join(
            arrays.to_lists(
                tokens, arrays.lengths_to_offsets(arrays.value_lengths(ids))
            ),
            b"",
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )

    def _word_bounds(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Pre-tokenize the text and return the word boundaries as byte offsets.

        A word is an added token, a contraction, or a run of one character class with an optional leading space.
        """
        text = data.tobytes()
        code_points = np.frombuffer(
            text.decode().encode("utf-32-le") + bytes(12), np.uint32
        )
        char_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
        char_classes = self.kinds[code_points]
        added_spans = np.searchsorted(char_offsets, self._added_spans(text, offsets))
        is_hard_boundary = np.zeros(len(code_points), bool)
        is_hard_boundary[np.searchsorted(char_offsets, offsets)] = is_hard_boundary[
            added_spans
        ] = True

        is_boundary = arrays.is_run_start(char_classes) | is_hard_boundary
        is_last_space = (
            (char_classes[:-1] == _SPACE)
            & (char_classes[1:] != _SPACE)
            & ~is_hard_boundary[1:]
        )
        is_boundary[:-1] |= is_last_space
        is_boundary[1:] &= ~(is_last_space & (code_points[:-1] == ord(" ")))
        apostrophes = np.flatnonzero(is_boundary & (code_points == ord("'")))
        for suffix in _CONTRACTIONS:
            starts = apostrophes
            for offset, letter in enumerate(suffix, 1):
                starts = starts[
                    (code_points[starts + offset] == ord(letter))
                    & ~is_hard_boundary[starts + offset]
                ]
            is_boundary[starts + 1], is_boundary[starts + 1 + len(suffix)] = False, True
        is_boundary[
            arrays.concat_ranges(
                added_spans[:, 0] + 1, added_spans[:, 1] - added_spans[:, 0] - 1
            )
        ] = False
        return char_offsets[is_boundary[: len(char_offsets)]]

    def _added_spans(self, text: bytes, offsets: np.ndarray) -> np.ndarray:
        spans = []
        if present_tokens := sorted(
            (token for token in self.added if token in text), key=len, reverse=True
        ):
            pattern = re.compile(b"|".join(map(re.escape, present_tokens)))
            spans = [
                match.span()
                for start, stop in pairwise(offsets)
                for match in pattern.finditer(text, start, stop)
            ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        added_idx = (
            pc.index_in(words, pa.array(self.added, pa.binary()))
            .fill_null(-1)
            .to_numpy()
        )
        data, offsets = arrays.to_utf8_buffer(words.filter(added_idx < 0))
        symbols = self.byte_ids[data]
        word_ids = np.repeat(np.int32(np.flatnonzero(added_idx < 0)), np.diff(offsets))
        output_ids = [
            np.array(list(self.added.values()), np.int32)[added_idx[added_idx >= 0]]
        ]
        output_word_ids = [np.flatnonzero(added_idx >= 0)]
        ranks = self._ranks(symbols, word_ids, np.arange(len(symbols)))
        max_token_len = arrays.value_lengths(self.token_bytes).max()
        while len(symbols):
            starts = np.flatnonzero(arrays.is_run_start(word_ids))
            lengths = np.diff(starts, append=len(word_ids))
            min_ranks = np.repeat(np.minimum.reduceat(ranks, starts), lengths)
            is_active = min_ranks != _NO_MERGE
            output_ids.append(symbols[~is_active])
            output_word_ids.append(word_ids[~is_active])
            if lengths.max() > 2 * max_token_len:
                min_ranks = _local_min_ranks(ranks, starts, lengths, max_token_len)
            merge_idx = _drop_overlapping_merges(
                np.flatnonzero((ranks == min_ranks) & (min_ranks != _NO_MERGE)), ranks
            )
            symbols[merge_idx], ranks[merge_idx], is_active[merge_idx + 1] = (
                self.merged[ranks[merge_idx]],
                -1,
                False,
            )
            active_idx = np.flatnonzero(is_active)
            symbols = symbols[active_idx]
            word_ids = word_ids[active_idx]
            ranks = ranks[active_idx]
            new_symbol_idx = np.flatnonzero(ranks < 0)
            stale_idx = np.concatenate(
                [new_symbol_idx, np.maximum(new_symbol_idx - 1, 0)]
            )
            ranks[stale_idx] = self._ranks(symbols, word_ids, stale_idx)
        word_ids = np.concatenate(output_word_ids)
        ids = np.concatenate(output_ids)[np.argsort(word_ids, kind="stable")]
        return arrays.to_lists(
            ids, arrays.lengths_to_offsets(np.bincount(word_ids, minlength=len(words)))
        )

    def _ranks(
        self, symbols: np.ndarray, word_ids: np.ndarray, left_idx: np.ndarray
    ) -> np.ndarray:
        """Return the merge rank of the pair starting at each index in ``left_idx``, or ``_NO_MERGE`` if it has none."""
        right_idx = np.minimum(left_idx + 1, len(symbols) - 1)
        keys = symbols[left_idx].astype(np.int64) << 32 | symbols[right_idx]
        slots = np.searchsorted(self.pair_keys, keys)
        is_pair = (
            (self.pair_keys[slots] == keys)
            & (word_ids[left_idx] == word_ids[right_idx])
            & (left_idx < right_idx)
        )
        return np.where(is_pair, self.pair_ranks[slots], np.int32(_NO_MERGE))


def _local_min_ranks(
    ranks: np.ndarray, starts: np.ndarray, lengths: np.ndarray, max_token_len: int
) -> np.ndarray:
    """Return the minimum rank in a window around each pair, clipped to the pair's word.

    The window extends at least ``max_token_len`` symbols to each side, so no token formed outside it can
    reach the pair. A pair with the minimum rank is therefore certain to merge and can be merged immediately.
    """
    block_counts = -(-lengths // max_token_len)
    block_idx = arrays.concat_ranges(np.zeros_like(block_counts), block_counts)
    block_starts = np.repeat(starts, block_counts) + block_idx * max_token_len
    block_mins = np.minimum.reduceat(ranks, block_starts)
    non_first_idx = np.flatnonzero(block_idx)
    window_mins = block_mins.copy()
    window_mins[non_first_idx] = np.minimum(
        block_mins[non_first_idx], block_mins[non_first_idx - 1]
    )
    window_mins[non_first_idx - 1] = np.minimum(
        window_mins[non_first_idx - 1], block_mins[non_first_idx]
    )
    return np.repeat(window_mins, np.diff(block_starts, append=len(ranks)))


def _drop_overlapping_merges(merge_idx: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Keep every other merge in a run of overlapping pairs such as "aaaa", starting with the first.

    A run is deferred if its first pair is not in ``merge_idx``.
    """
    run_starts = np.maximum.accumulate(merge_idx * (np.diff(merge_idx, prepend=-2) > 1))
    return merge_idx[
        ((merge_idx - run_starts) % 2 == 0)
        & (ranks[run_starts - 1] != ranks[run_starts])
    ]


def _validate_byte_level_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")


def _byte_alphabet() -> list[str]:
    """Return the vocabulary character for each byte: itself if visible, otherwise the next unused one from U+0100."""
    substitutes = map(chr, range(256, 512))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    ]


def _character_classes() -> np.ndarray:
    """Classify every code point, using the tables in ``tokenizers`` to avoid a Unicode version mismatch."""
    chars = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    char_classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for char_class, pattern in {
        _LETTER: r"\p{L}\p{N}\s",
        _NUMBER: r"\p{N}\s",
        _SPACE: r"\s",
    }.items():
        chars = normalizers.Replace(Regex(f"[^{pattern}]+"), "").normalize_str(chars)
        char_classes[np.frombuffer(chars.encode("utf-32-le"), np.uint32)] = char_class
    return char_classes
