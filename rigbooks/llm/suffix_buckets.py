"""Fixed-depth suffix sorting by bucket-pointer refinement (Schürmann and Stoye, 2007)."""

from __future__ import annotations

import numpy as np

from rigbooks.llm.batches import run_start_mask

WORD_BYTES = 8


def pack_grams(data: np.ndarray, gram: int) -> np.ndarray:
    """Pack the q-gram (up to eight bytes) at each position into an order-preserving integer.

    If the symbols are eight bytes wide, each integer holds a single symbol.
    """
    if data.itemsize == WORD_BYTES:
        return data.astype(np.uint64)
    padded = np.concatenate([data, np.zeros(WORD_BYTES, np.uint8)])
    packed = np.ndarray(max(0, len(data) - gram + 1), ">u8", padded, strides=1).astype(
        np.uint64
    )
    packed >>= np.uint64(8 * (WORD_BYTES - gram))
    return packed


def find_suffixes_with_shared_prefix(
    data: np.ndarray, offsets: np.ndarray, depth: int
) -> np.ndarray:
    """Return suffixes that share their first ``depth`` symbols with another, in suffix-array order.

    Texts start at ``offsets``, and a suffix stops at the end of its text. Suffixes are first sorted
    into buckets by their leading q-gram, and each position stores a pointer to its bucket. A bucket
    with a common prefix of length ``n`` is refined by sorting on the pointers at offsets ``n``,
    ``2n``, ..., as many as fit in a machine word. The pointers are then updated from the refined
    buckets, so each iteration multiplies the compared prefix length. Suffixes in singleton buckets
    are unique and are pruned, as is any suffix whose sort key refers to one of them.
    """
    suffix_lengths = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    prefix_len = min(WORD_BYTES // data.itemsize, depth)
    suffixes = np.flatnonzero(suffix_lengths >= prefix_len)
    keys = pack_grams(data, prefix_len)[suffixes]
    while True:
        order = np.argsort(keys)
        is_bucket_start = run_start_mask(keys[order])
        is_shared = ~(is_bucket_start & np.roll(is_bucket_start, -1))
        suffixes = suffixes[order[is_shared]]
        buckets = np.cumsum(is_bucket_start[is_shared])
        if prefix_len == depth or not len(suffixes):
            return suffixes
        pointers = np.zeros(len(data), np.int64)
        pointers[suffixes] = buckets
        pointer_bits = int(buckets[-1]).bit_length()
        next_prefix_len = min(depth, prefix_len * (63 // pointer_bits))
        is_long_enough = suffix_lengths[suffixes] >= next_prefix_len
        suffixes = suffixes[is_long_enough]
        keys = buckets[is_long_enough]
        for offset in range(prefix_len, next_prefix_len, prefix_len):
            next_buckets = pointers[
                suffixes + min(offset, next_prefix_len - prefix_len)
            ]
            still_shared = next_buckets > 0
            suffixes = suffixes[still_shared]
            keys = (keys << pointer_bits | next_buckets)[still_shared]
        prefix_len = next_prefix_len
