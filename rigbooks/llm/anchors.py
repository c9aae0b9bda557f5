"""Anchor (minimizer) selection, used to route identical text windows to the same task.

A window's *anchor* is its q-gram with the lowest hash, with ties going to the leftmost. Identical
windows have the same anchor, and adjacent windows usually share one. Q-grams that are frequent in
the corpus rank after all others, so that a common line does not skew every window around it onto
one task. For any given set of frequent q-grams, the anchor depends only on the window's bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from rigbooks.llm.batches import segment_positions, run_start_mask
from rigbooks.llm.suffix_buckets import WORD_BYTES, pack_grams

MAX_WINDOW = 1 << 19

_BLOCK_SIZE = 1 << 15
_POSITION_BITS = 20
_MAX_RUN_LENGTH = 4096
_SAMPLE_STEP = 128
_FREQUENT_GRAM_BIT = np.uint64(1 << 63)
_EMPTY_GRAM_FILTER = np.zeros(1, bool)
# Odd multipliers for mixing the bits of a 64-bit word.
_SCATTER = np.uint64(0x9E3779B97F4A7C15)
_SHIFT_IN = np.uint64(0xBF58476D1CE4E5B9)


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows with the same anchor, stored as parallel arrays."""

    text: np.ndarray
    """Index of the text that contains the run."""
    start: np.ndarray
    """Offset of the run's first window within that text."""
    windows: np.ndarray
    """Number of windows in the run."""
    anchor: np.ndarray
    """Hash of the anchor. Negative if the anchor is itself a frequent q-gram."""
    recurs: np.ndarray
    """Whether the anchor may occur more than once, so the run may contain duplicate windows."""


def _default_gram_length(window: int) -> int:
    return min(64, max(1, window // 4))


def fallback_gram_lengths(window: int) -> list[int]:
    """Return anchor lengths to try when too many windows share an anchor, ending at ``window``."""
    return sorted({window - window // 12, window})


def _mix_bits(words: np.ndarray) -> np.ndarray:
    words ^= words >> np.uint64(31)
    words *= _SCATTER
    return words


def _hash_grams(data: np.ndarray, gram: int) -> np.ndarray:
    """Hash the q-gram of length ``gram`` at every position, using prefix doubling."""
    span = min(WORD_BYTES // data.itemsize, gram)
    hashes = _mix_bits(pack_grams(data, span))
    while span < gram:
        step = min(span, gram - span)
        hashes = _mix_bits(hashes[:-step] * _SHIFT_IN + hashes[step:])
        span += step
    return hashes ^ (hashes >> np.uint64(32))


def sample_gram_hashes(data: np.ndarray, window: int) -> np.ndarray:
    """Sample the hashes of about 1 in 128 q-grams, for detecting frequent q-grams."""
    gram = _default_gram_length(window)
    rng = np.random.default_rng(len(data))
    samples = [np.empty(0, np.uint64)]
    for start in range(0, len(data) - gram + 1, _BLOCK_SIZE):
        hashes = _hash_grams(data[start : start + _BLOCK_SIZE + gram - 1], gram)
        positions = np.arange(0, len(hashes) - _SAMPLE_STEP + 1, _SAMPLE_STEP)
        samples.append(
            hashes[positions + rng.integers(_SAMPLE_STEP, size=len(positions))]
        )
    return np.concatenate(samples).view(np.int64)


def build_frequent_gram_filter(hashes: np.ndarray) -> np.ndarray:
    """Build a bitmap indexed by the low bits of the q-gram hashes. False positives are possible."""
    bitmap = np.zeros(1 << (16 * len(hashes)).bit_length(), bool)
    bitmap[hashes & (len(bitmap) - 1)] = True
    return bitmap


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span += step
    return values


def _iter_anchor_changes(
    data: np.ndarray, window: int, frequent_filter: np.ndarray, gram: int
) -> Iterator[np.ndarray]:
    """Yield, per block, the window offsets where the anchor changes, its position and its hash.

    For consecutive changes with the same anchor hash, only the first and last are included.
    """
    positions = np.arange(_BLOCK_SIZE + window, dtype=np.uint64)
    position_mask = np.uint64((1 << _POSITION_BITS) - 1)
    for start in range(0, len(data) - window + 1, _BLOCK_SIZE):
        hashes = (
            _hash_grams(data[start : start + _BLOCK_SIZE + window - 1], gram)
            & ~_FREQUENT_GRAM_BIT
        )
        hashes[
            frequent_filter[hashes.view(np.int64) & (len(frequent_filter) - 1)]
        ] |= _FREQUENT_GRAM_BIT
        minimizers = _sliding_minimum(
            hashes & ~position_mask | positions[: len(hashes)], window - gram + 1
        )
        changes = np.flatnonzero(run_start_mask(minimizers))
        anchor_positions = (minimizers[changes] & position_mask).view(np.int64)
        anchors = hashes[anchor_positions].view(np.int64)
        is_first = run_start_mask(anchors)
        yield np.stack([start + changes, start + anchor_positions, anchors])[
            :, is_first | np.roll(is_first, -1)
        ]


def find_anchor_runs(
    data: np.ndarray,
    offsets: np.ndarray,
    window: int,
    frequent_filter: np.ndarray = _EMPTY_GRAM_FILTER,
    gram: int | None = None,
) -> AnchorRuns:
    """Group all windows of the texts at ``offsets`` into bounded-length runs that share an anchor.

    ``gram`` is the anchor length. Values above the default produce shorter runs.
    """
    gram = gram or _default_gram_length(window)
    blocks = [
        np.empty((3, 0), np.int64),
        *_iter_anchor_changes(data, window, frequent_filter, gram),
    ]
    changes, positions, anchors = np.concatenate(blocks, axis=1)
    is_first = run_start_mask(anchors)
    recurs = positions[is_first] != positions[np.roll(is_first, -1)]
    changes = changes[is_first]
    anchors = anchors[is_first]

    boundaries = np.unique(
        np.concatenate([changes, offsets, np.maximum(offsets - window + 1, 0)])
    )
    text_indices = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    lengths = np.where(
        boundaries[:-1] + window <= offsets[text_indices + 1], np.diff(boundaries), 0
    )
    chunk_counts = -(-lengths // _MAX_RUN_LENGTH)
    run_indices = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
    chunk_offsets = segment_positions(chunk_counts) * _MAX_RUN_LENGTH
    change_indices = np.searchsorted(changes, boundaries[run_indices], "right") - 1
    return AnchorRuns(
        text=text_indices[run_indices],
        start=(
            boundaries[run_indices] + chunk_offsets - offsets[text_indices[run_indices]]
        ).astype(np.int32),
        windows=np.minimum(
            lengths[run_indices] - chunk_offsets, _MAX_RUN_LENGTH
        ).astype(np.int32),
        anchor=anchors[change_indices],
        recurs=recurs[change_indices],
    )
