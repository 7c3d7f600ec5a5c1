"""Test the array helpers shared by all operators."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from fuelstats.llm import arrays, parcels
from fuelstats.llm.words import Words
from tests.llm.corpus import split_words


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.text("ab é\n\t\x00\x1c", max_size=90) | st.text("a", max_size=70)
    )
)
def test_splits_and_hashes_words_without_collisions(texts):
    words = Words(pa.array(["skipped", *texts], pa.string()).slice(1))
    tokens = [
        bytes(words.data[start:end]).decode()
        for start, end in zip(words.starts, words.ends, strict=True)
    ]
    assert [tokens[start:end] for start, end in pairwise(words.bounds)] == [
        split_words(text) for text in texts
    ]
    hashes = words.hashes().tolist()
    assert (
        len(set(tokens))
        == len(set(hashes))
        == len(set(zip(tokens, hashes, strict=True)))
    )


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(-3, 3))))
def test_computes_sorted_unique_values_and_sum_per_list(lists):
    values, offsets = arrays.flatten_lists(pa.array(lists, pa.list_(pa.int64())))
    unique_lists = arrays.to_list_array(*arrays.sort_unique_lists(values, offsets))
    assert unique_lists.to_pylist() == [sorted(set(items)) for items in lists]
    assert arrays.sum_lists(values, offsets).tolist() == [sum(items) for items in lists]


def test_rebatch_keeps_each_key_in_one_batch():
    batches = [
        pa.record_batch({"key": keys}) for keys in ([1, 1, 2], [2, 2], [2, 3], [3])
    ]
    rebatched_keys = [
        batch["key"].to_pylist() for batch in arrays.rebatch_by_key(batches, "key")
    ]
    assert rebatched_keys == [[1, 1], [2, 2, 2, 2], [3, 3]]


def test_pack_records_groups_by_shard_and_preserves_order():
    dtype = np.dtype([("id", "<i8"), ("pair", "<i4", 2)])
    records = np.array([(-i, (i, 7)) for i in range(50)], dtype)
    shards = np.arange(50) % 3 * 1_000_000
    packed = parcels.pack_records(records, shards)
    assert packed["shard"].to_pylist() == [0, 1_000_000, 2_000_000]
    for row in range(3):
        assert (
            parcels.unpack_records(packed["parcel"][row : row + 1], dtype)
            == records[row::3]
        ).all()
    assert parcels.pack_records(records[:0], shards[:0]).num_rows == 0
