"""Calling a tokenizer of the ``tokenizers`` library inside tasks."""

from __future__ import annotations

import os
import string
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from quire.llm import arrays

# Larger pieces of text repeat fewer words, and need more memory.
BATCH_BYTES = 24 * 2**20
_WORDS_PER_CALL = 256


def tokenizer_path(name: str, folder: str | None = None) -> Path:
    """The file ``name`` in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


@dataclass
class TextEncoder:
    """Encodes whole texts, with no special tokens added, and nothing truncated or padded.

    Set ``by_word`` only for a tokenizer that drops white space and never looks across it. Each distinct
    word is then encoded once per piece of text, which gives the same ids several times faster. With
    ``plain_specials``, a special token's spelling in a text is ordinary text.
    """

    config: str
    by_word: bool = False
    plain_specials: bool = False

    @classmethod
    def from_file(cls, path: str | Path, **options: bool) -> TextEncoder:
        """Read the file here, so that executors do not need it."""
        return cls(Path(path).read_text(encoding="utf-8"), **options)

    def __reduce__(self) -> tuple:
        return type(self), (self.config, self.by_word, self.plain_specials)

    @cached_property
    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.config)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self.plain_specials
        return tokenizer

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, with ``end_id`` after each, and how many each has. Null counts as empty."""
        texts = texts.fill_null("")
        ids = (
            _encode_by_word(texts, self._encode_spellings)
            if self.by_word
            else self._encode_parts(texts, 1)
        )
        bounds = ids.offsets.to_numpy()
        return np.insert(ids.values.to_numpy(), bounds[1:], end_id), np.diff(bounds) + 1

    @cached_property
    def _folds_spellings(self) -> bool:
        """Whether A to Z count as lower case, and a stop or a comma after letters as a word of its own."""
        spellings = [
            f"{string.ascii_uppercase}. The,",
            f"{string.ascii_lowercase} . the ,",
        ]
        given, folded = self._encode_parts(pa.array(spellings), 1).to_pylist()
        return given == folded

    @cached_property
    def _ends_word(self) -> np.ndarray:
        """For each id, whether its token carries the model's mark for the end of a word."""
        mark = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self.tokenizer.get_vocab()
        ends = np.zeros(max(vocabulary.values()) + 1, bool)
        ends[
            [
                number
                for token, number in vocabulary.items()
                if mark and token.endswith(mark)
            ]
        ] = True
        return ends

    def _encode_spellings(self, words: pa.Array) -> pa.Array:
        """The ids of each word. Where the tokenizer allows it, "Word." and "word" share the work on their letters."""
        if not self._folds_spellings:
            return self._encode_words(words)
        letters = pc.ascii_rtrim(words, ".,")
        lower = pc.ascii_lower(words)
        has_mark = arrays.value_lengths(words) - arrays.value_lengths(letters) == 1
        folded = pc.if_else(
            has_mark, pc.binary_replace_slice(lower, -1, -1, " "), lower
        )
        return _encode_by_word(
            pc.if_else(_is_latin(letters), folded, words), self._encode_words
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """The ids of each word.

        Tracking which word a token came from doubles the library's work. Words of letters alone need none:
        their end marks show it, provided that there are just as many marks as words.
        """
        is_plain = _is_latin(words)
        lines = map(
            " ".join,
            batched(
                words.filter(is_plain).to_numpy(zero_copy_only=False), _WORDS_PER_CALL
            ),
        )
        encoded = (
            self.tokenizer.encode_batch_fast([line], add_special_tokens=False)[0].ids
            for line in lines
        )
        ids = np.fromiter(chain.from_iterable(encoded), np.uint32)
        ends = np.flatnonzero(self._ends_word[ids]) + 1
        if len(ends) != is_plain.sum():
            return self._encode_parts(words, _WORDS_PER_CALL)
        both = [
            arrays.to_lists(ids, np.append(0, ends)),
            self._encode_parts(words.filter(~is_plain), _WORDS_PER_CALL),
        ]
        return pa.concat_arrays(both).take(
            np.argsort(np.argsort(~is_plain, kind="stable"))
        )

    def _encode_parts(self, parts: pa.Array, per_call: int) -> pa.Array:
        ids, counts = [], [np.empty(0, np.int64)]
        for some in batched(parts.to_numpy(zero_copy_only=False), per_call):
            encoding = self.tokenizer.encode(
                some, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(encoding.ids)
            counts.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(some))
            )
        bounds = arrays.lengths_to_offsets(np.concatenate(counts))
        return arrays.to_lists(np.fromiter(chain.from_iterable(ids), np.uint32), bounds)


def _encode_by_word(
    texts: pa.Array, encode: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """The ids of each text, from those of the distinct words between ASCII white space."""
    split = pc.ascii_split_whitespace(texts)
    words = split.flatten().dictionary_encode()
    ids = encode(words.dictionary).take(words.indices)
    return arrays.to_lists(ids.values, ids.offsets.to_numpy()[split.offsets.to_numpy()])


def _is_latin(words: pa.Array) -> np.ndarray:
    """Whether a word has only letters of Latin-1, on which all versions of Unicode agree."""
    return pc.match_substring_regex(words, "^[A-Za-zÀ-ÖØ-öø-ÿ]+$").to_numpy(
        zero_copy_only=False
    )
