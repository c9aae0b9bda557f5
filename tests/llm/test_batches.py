"""Tests for rebatching Arrow record batches within tasks."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from rigbooks.llm import batches


@given(st.lists(st.integers(0, 4)), st.lists(st.integers(0, 30)))
def test_rebatch_by_key_preserves_rows_and_never_splits_a_key(keys, split_points):
    rows = pa.record_batch({"key": pa.array(sorted(keys), pa.int64())})
    split_points = sorted(min(point, len(keys)) for point in split_points)
    input_batches = (
        rows[start:end] for start, end in pairwise([0, *split_points, len(keys)])
    )
    rebatched_keys = [
        batch["key"].to_pylist()
        for batch in batches.rebatch_by_key(input_batches, "key")
    ]
    assert sum(rebatched_keys, []) == sorted(keys)
    assert all(
        previous[-1] < current[0] for previous, current in pairwise(rebatched_keys)
    )


@given(st.lists(st.integers(0, 25)))
def test_chunk_ranges_cover_all_items_and_exceed_limit_by_at_most_one_item(sizes):
    ranges = list(batches.chunk_ranges_by_size(np.array(sizes, np.int64), 10))
    assert [i for start, end in ranges for i in range(start, end)] == list(
        range(len(sizes))
    )
    assert all(sum(sizes[start : end - 1]) < 10 for start, end in ranges)


@given(st.lists(st.binary(max_size=4)), st.integers(0, 3))
def test_flatten_round_trips_sliced_binary_array(texts, slice_start):
    data, offsets = batches.flatten_binary_array(
        pa.array(texts, pa.binary())[slice_start:]
    )
    assert batches.to_binary_array(data, offsets).to_pylist() == texts[slice_start:]
