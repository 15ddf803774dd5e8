"""Deterministic models that run without network access. Matching is lexical, not semantic."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from hashlib import md5

import numpy as np
import pyarrow as pa

from quire.models.base import ModelLimits, ModelRefusalError, Prompt

# Pads short texts to one trigram. A lone surrogate never occurs in valid text and has no UTF-8 encoding.
_PADDING = chr(0xD800)


@dataclass(frozen=True)
class HashingEmbedder:
    """Signed feature hashing (Weinberger et al., 2009) of a text's distinct character trigrams.

    Texts are lowercased, and those shorter than three characters form a single n-gram. The first seven
    hex digits of each n-gram's MD5 determine the bucket, and the eighth determines the sign. The sums are
    not normalised, because floats represent small integers exactly.
    """

    dim: int = 256
    limits: ModelLimits = ModelLimits()

    @property
    def model_id(self) -> str:
        return f"trigram-hash-{self.dim}"

    def load(self) -> Callable[[Sequence[str]], np.ndarray]:
        return self._embed

    def _embed(self, texts: Sequence[str]) -> np.ndarray:
        padded = [text.lower().ljust(3, _PADDING) for text in texts]
        lengths = np.fromiter(map(len, padded), np.int64, len(padded))
        ends = np.cumsum(lengths)
        trigrams, trigram_ids = _index_trigrams("".join(padded), ends)
        digests = b"".join(
            [md5(trigram.encode(errors="ignore")).digest() for trigram in trigrams]
        )
        hash_prefixes = np.frombuffer(digests, ">u4")[::4]
        buckets = (hash_prefixes >> 4) % self.dim
        signs = np.where(hash_prefixes & 8, -1, 1).astype(np.int8)

        for start, end in zip((ends - lengths).tolist(), ends.tolist()):
            trigram_ids[start:end].sort()
        is_new = np.concatenate([[True], trigram_ids[1:] != trigram_ids[:-1]])
        is_new[ends[:-1]] = True
        flat_indices = np.repeat(np.arange(len(texts)) * self.dim, lengths)
        flat_indices += buckets.take(trigram_ids)
        return np.bincount(
            flat_indices, signs.take(trigram_ids) * is_new, len(texts) * self.dim
        ).reshape(len(texts), self.dim)


def _index_trigrams(joined: str, ends: np.ndarray) -> tuple[list[str], np.ndarray]:
    """Return a batch's distinct trigrams and the trigram id at each position, so each trigram is hashed only once."""
    points = np.frombuffer((joined + "  ").encode("utf-32-le", "surrogatepass"), "<u4")
    # A code point takes 21 bits, so three fit in one uint64.
    codes = points[:-2].astype(np.uint64)
    for next_points in (points[1:-1], points[2:]):
        codes <<= 21
        codes |= next_points
    # Trigrams at a text's last two positions would cross into the next text, so repeat its final trigram instead.
    codes[ends - 1] = codes[ends - 2] = codes[ends - 3]
    encoded = pa.array(codes).dictionary_encode()
    triples = encoded.dictionary.to_numpy()[:, None] >> np.uint64([42, 21, 0]) & (
        2**21 - 1
    )
    decoded = triples.astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")
    return [
        decoded[start : start + 3] for start in range(0, len(decoded), 3)
    ], encoded.indices.to_numpy().copy()


@dataclass(frozen=True)
class ExtractiveChat:
    """Answers with the first non-empty line of the context, or null if there is none."""

    max_prompt_chars: int | None = None
    limits: ModelLimits = ModelLimits()

    @property
    def model_id(self) -> str:
        return (
            "first-line"
            if self.max_prompt_chars is None
            else f"first-line-{self.max_prompt_chars}"
        )

    def load(self) -> Callable[[Prompt], str | None]:
        return self._reply

    def _reply(self, prompt: Prompt) -> str | None:
        if (
            self.max_prompt_chars is not None
            and len(prompt.text) > self.max_prompt_chars
        ):
            raise ModelRefusalError("too_long")
        return prompt.context.lstrip("\n").partition("\n")[0] or None
