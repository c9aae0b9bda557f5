"""Byte-pair merging using a segment tree over byte positions.

Each leaf stores the rank of the pair starting at its position, with the position in its low bits,
and each internal node stores the minimum of its children. The root is thus the leftmost pair with
the lowest rank. Live positions form a doubly linked list. A merge updates three leaves: the removed
position, the merged position, and its live left neighbour. A piece of ``n`` bytes therefore takes
O(n log n) steps.

Every tree is wider than its piece, so both ends of the list point to a ``NO_TOKEN`` sentinel.
"""

from __future__ import annotations

from typing import NamedTuple, TypeVar

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from rigbooks.llm.batches import flatten_binary_array, sizes_to_offsets

NO_TOKEN = (1 << 31) - 1

_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_NO_PAIR = NO_TOKEN << _POSITION_BITS
_MAX_LEAVES_PER_BATCH = 1 << 17
# Vectorization only pays off with roughly this many trees or more per batch.
_MIN_VECTORIZED_PIECES = 12

Ids = TypeVar("Ids", int, np.ndarray)


def pair_key(left: Ids, right: Ids) -> Ids:
    """Pack two adjacent token ids into a single integer key."""
    return left << _POSITION_BITS | right


class PairRanks(NamedTuple):
    """Rank lookup tables for single bytes and for the tokens formed by merging adjacent pairs."""

    of_bytes: np.ndarray
    by_key: dict[int, int]
    keys: pd.Index
    ranks: np.ndarray
    """The rank for each of ``keys``, followed by ``NO_TOKEN`` for all other pairs."""

    def of_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the ranks for arrays of token pairs."""
        keys = pair_key(left, right)
        return self.ranks[self.keys.get_indexer(keys.ravel())].reshape(keys.shape)


def _build_trees(tokens: np.ndarray, pair_ranks: PairRanks) -> np.ndarray:
    """Build one segment tree per row, in which node ``n`` has children ``2n`` and ``2n + 1``."""
    num_rows, width = tokens.shape
    trees = np.zeros((num_rows, 2 * width), np.int64)
    ranks = pair_ranks.of_pairs(tokens, np.roll(tokens, -1, axis=1))
    trees[:, width:] = ranks << _POSITION_BITS | np.arange(width)
    while width > 1:
        level = trees[:, width : 2 * width]
        width //= 2
        trees[:, width : 2 * width] = np.minimum(level[:, ::2], level[:, 1::2])
    return trees


def _merge_single(
    tokens: list[int], tree: list[int], pair_ranks: PairRanks
) -> list[int]:
    """Apply all merges to one piece, setting removed positions to ``NO_TOKEN``."""
    width = len(tokens)
    next_pos = [*range(1, width), 0]
    prev_pos = [width - 1, *range(width - 1)]
    while tree[1] < _NO_PAIR:
        pos = tree[1] & _POSITION_MASK
        removed = next_pos[pos]
        tokens[pos], tokens[removed] = tree[1] >> _POSITION_BITS, NO_TOKEN
        next_pos[pos] = next_pos[removed]
        prev_pos[next_pos[removed]] = pos
        for leaf in (prev_pos[pos], pos, removed):
            rank = pair_ranks.by_key.get(
                pair_key(tokens[leaf], tokens[next_pos[leaf]]), NO_TOKEN
            )
            node = width + leaf
            min_value = rank << _POSITION_BITS | leaf
            while node and tree[node] != min_value:
                tree[node] = min_value
                min_value = min(min_value, tree[node ^ 1])
                node >>= 1
    return tokens


def _merge_vectorized(
    tokens: np.ndarray, trees: np.ndarray, pair_ranks: PairRanks
) -> np.ndarray:
    """Vectorized :func:`_merge_single` over all rows, applying one merge per tree per step."""
    num_rows, width = tokens.shape
    tokens, trees = tokens.ravel(), trees.ravel()
    positions = np.arange(num_rows * width).reshape(num_rows, width)
    next_pos = np.roll(positions, -1, axis=1).ravel()
    prev_pos = np.roll(positions, 1, axis=1).ravel()
    row_starts = positions[:, 0]
    while len(row_starts := row_starts[trees[2 * row_starts + 1] < _NO_PAIR]):
        tree_starts = 2 * row_starts
        roots = trees[tree_starts + 1]
        pos = row_starts + (roots & _POSITION_MASK)
        removed = next_pos[pos]
        tokens[pos], tokens[removed] = roots >> _POSITION_BITS, NO_TOKEN
        next_pos[pos] = next_pos[removed]
        prev_pos[next_pos[removed]] = pos
        changed = np.stack([prev_pos[pos], pos, removed])
        ranks = np.full_like(changed, NO_TOKEN)
        ranks[:2] = pair_ranks.of_pairs(
            tokens[changed[:2]], tokens[next_pos[changed[:2]]]
        )
        leaves = changed - row_starts
        nodes = width + leaves
        min_values = ranks << _POSITION_BITS | leaves
        for _ in range(width.bit_length()):
            flat_indices = tree_starts + nodes
            trees[flat_indices] = min_values
            min_values = np.minimum(min_values, trees[flat_indices ^ 1])
            nodes >>= 1
    return tokens.reshape(num_rows, width)


def _merge_same_width(
    pieces: pa.Array, width: int, pair_ranks: PairRanks
) -> pa.ListArray:
    data, offsets = flatten_binary_array(pieces)
    tokens = np.full((len(pieces), width), NO_TOKEN)
    tokens[np.arange(width) < np.diff(offsets)[:, None]] = pair_ranks.of_bytes[data]
    trees = _build_trees(tokens, pair_ranks)
    if len(pieces) >= _MIN_VECTORIZED_PIECES:
        tokens = _merge_vectorized(tokens, trees, pair_ranks)
    else:
        for row, tree in zip(tokens, trees):
            row[:] = _merge_single(row.tolist(), tree.tolist(), pair_ranks)
    is_live = tokens != NO_TOKEN
    ids = tokens[is_live].astype(np.int32)
    return pa.ListArray.from_arrays(sizes_to_offsets(is_live.sum(axis=1)), ids)


def merge_pieces(pieces: pa.Array, pair_ranks: PairRanks) -> pa.ListArray:
    """Return the token ids of each piece after merging until no adjacent pair forms a token."""
    widths = np.int64(1) << np.frexp(pc.binary_length(pieces).to_numpy())[1]
    results = [pa.array([], pa.list_(pa.int32()))]
    inverse_order = np.empty(len(pieces), np.int64)
    inverse_order[np.argsort(widths, kind="stable")] = np.arange(len(pieces))
    for width in np.unique(widths).tolist():
        bucket = pieces.filter(widths == width)
        batch_size = max(1, _MAX_LEAVES_PER_BATCH // width)
        for start in range(0, len(bucket), batch_size):
            results.append(
                _merge_same_width(bucket[start : start + batch_size], width, pair_ranks)
            )
    return pa.concat_arrays(results).take(inverse_order)
