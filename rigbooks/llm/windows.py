"""Byte-level and word-level windows over text.

Both treat a text as a sequence of *symbols*, with ``length`` symbols per window. Positions within a
text are measured in symbols.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from rigbooks.llm.batches import flatten_binary_array, sizes_to_offsets

Spans = list[tuple[int, int]]
SpanLocations = Iterable[tuple[int, int, int]]

_IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])


@dataclass(frozen=True)
class ByteWindows:
    """Windows compared byte by byte."""

    length: int
    symbol_bytes = 1

    def symbols(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated bytes of all texts and the text offsets."""
        return flatten_binary_array(texts)

    exact_symbols = symbols

    def excerpts(self, texts: pa.Array, locations: SpanLocations) -> Iterator[bytes]:
        """Yield the bytes at each ``(text index, start, end)`` location."""
        text_list = texts.to_pylist()
        return (
            text_list[text_index][start:end] for text_index, start, end in locations
        )


@dataclass(frozen=True)
class WordWindows:
    """Windows compared word by word, ignoring differences in ASCII whitespace."""

    length: int
    symbol_bytes = 8

    def symbols(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a hash of each word, deterministic across tasks, and the text offsets."""
        words, offsets = _flatten_words(texts)
        return (
            np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)),
            offsets,
        )

    def exact_symbols(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Like :meth:`symbols`, but with dictionary codes that are collision-free within ``texts``."""
        words, offsets = _flatten_words(texts)
        codes = pa.array(words, pa.large_binary()).dictionary_encode().indices
        return codes.to_numpy().astype(np.uint64), offsets

    def excerpts(self, texts: pa.Array, locations: SpanLocations) -> Iterator[bytes]:
        """Yield the words at each location, joined by single spaces."""
        words = [text.split() for text in texts.to_pylist()]
        return (
            b" ".join(words[text_index][start:end])
            for text_index, start, end in locations
        )


Windows = ByteWindows | WordWindows


def _flatten_words(texts: pa.Array) -> tuple[list[bytes], np.ndarray]:
    words = [text.split() for text in texts.to_pylist()]
    return list(chain.from_iterable(words)), sizes_to_offsets(
        np.fromiter(map(len, words), np.int64)
    )


def to_byte_spans(word_spans: Spans, text: bytes) -> Spans:
    """Convert word spans to byte spans within ``text``."""
    if not word_spans:
        return []
    is_in_word = _IS_WORD_BYTE[np.frombuffer(text, np.uint8)]
    boundaries = np.flatnonzero(np.diff(is_in_word, prepend=False, append=False))
    return [
        (int(boundaries[2 * start]), int(boundaries[2 * end - 1]))
        for start, end in word_spans
    ]
