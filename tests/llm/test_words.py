"""The vectorised helpers agree with plain Python."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tunelink.llm.arrays import (
    argsort_hashes,
    concat_ranges,
    factorize_hashes,
    row_sums,
    slice_by_size,
)
from tunelink.llm.shards import (
    FAN_OUT,
    SHARD_RECORDS,
    Sharding,
    partition_by_shard,
    pack,
    unpack,
    unpack_keys,
)
from tunelink.llm.tasks import map_batches, iter_text_chunks
from tunelink.llm.words import TokenizedTexts, between_spaces, letters_and_digits

TEXTS = st.lists(st.text("aAbÉé😀\x00 \n\x0b\xa0", max_size=30), min_size=1, max_size=6)


def assert_same_grouping(hashes, values):
    assert len(hashes) == len(values)
    assert len(set(hashes)) == len(set(values)) == len(set(zip(hashes, values)))


@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    expected = [text.encode().lower().split() for text in texts]
    tokenized = TokenizedTexts(texts, between_spaces)
    assert tokenized.counts.tolist() == [len(words) for words in expected]
    assert_same_grouping(
        tokenized.hashes.tolist(), [word for words in expected for word in words]
    )


@given(TEXTS)
def test_shingles_do_not_cross_text_boundaries(texts):
    words_per_text = [tuple(text.encode().lower().split()) for text in texts]
    expected = [
        [w[i : i + 3] for i in range(max(len(w) - 2, bool(w)))] for w in words_per_text
    ]
    hashes, counts = TokenizedTexts(texts, between_spaces).shingles(3)
    assert counts.tolist() == [len(shingles) for shingles in expected]
    assert_same_grouping(
        hashes.tolist(), [shingle for shingles in expected for shingle in shingles]
    )


def test_spans_are_code_point_offsets_within_each_text():
    texts = ["😀 Über-all, 42!", "", "x"]
    tokenized = TokenizedTexts(texts, letters_and_digits)
    token_indices = np.arange(tokenized.counts.sum())
    expected = [match.span() for text in texts for match in re.finditer(r"\w+", text)]
    assert list(zip(*tokenized.span(token_indices, token_indices))) == expected


def test_ragged_helpers_allow_empty_rows():
    lengths = np.array([0, 2, 0, 1, 0])
    assert concat_ranges(np.array([9, 5, 9, 1, 9]), lengths).tolist() == [5, 6, 1]
    assert row_sums(np.array([1, 2, 4]), lengths).tolist() == [0, 3, 0, 4, 0]
    assert list(slice_by_size(np.array([4, 4, 30, 1]), 10)) == [
        slice(0, 3),
        slice(3, 4),
    ]


@given(st.lists(st.integers(0, 2**64 - 1)), st.integers(1, 9))
def test_sharded_records_round_trip_in_order(numbers, num_shards):
    keys = np.sort(np.array(numbers, np.uint64))
    shard_ids, packed_keys, packed_values = partition_by_shard(
        keys, keys / 3, num_shards
    )
    assert shard_ids == sorted(set(shard_ids) & set(range(num_shards)))
    assert unpack_keys(packed_keys)[0].tolist() == keys.tolist()
    assert [key for shard in packed_keys for key in unpack_keys([shard])[0]] == list(
        keys
    )
    assert unpack(packed_values, np.float64)[0].tolist() == list(keys / 3)
    assert (
        unpack(pack(keys, np.array([len(keys)])), np.uint64)[0].tolist()
        == keys.tolist()
    )


@pytest.mark.parametrize("dtype", [np.uint64, np.int64, np.float64])
def test_row_ranges_are_packed_independently(dtype):
    packed = pack(np.arange(8, dtype=dtype).reshape(4, 2), np.array([1, 0, 3]))
    values, lengths = unpack(packed[::-1], dtype)
    assert values.tolist() == [2, 3, 4, 5, 6, 7, 0, 1] and lengths.tolist() == [6, 0, 2]


@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 9)))
def test_hash_sort_is_stable_even_when_only_low_bits_differ(numbers):
    hashes = np.array(numbers, np.uint64)
    assert argsort_hashes(hashes).tolist() == sorted(
        range(len(numbers)), key=numbers.__getitem__
    )
    unique_hashes, ranks = factorize_hashes(hashes)
    assert (
        unique_hashes.tolist() == sorted(set(numbers))
        and unique_hashes[ranks].tolist() == numbers
    )


def test_fan_out_per_hop_stays_bounded_as_data_grows(spark):
    for num_records in (10**8, 10**11, 10**14):
        hops = np.array([1, *Sharding.for_records(spark, num_records).hops])
        assert (
            hops[-1] * SHARD_RECORDS >= num_records
            and (hops[1:] / hops[:-1]).max() <= FAN_OUT
        )


def test_chunks_keep_texts_intact_regardless_of_batch_size():
    encoded = [b"a" * 400, b"b" * 400, b"c" * 400, b"d" * 5000, b"", b"not UTF-8: \xff"]
    table = pa.table({"text": encoded, "id": range(6)})
    for batch_size in (1, 4, 6):
        chunks = list(iter_text_chunks(table.to_batches(batch_size), 1000))
        assert [ids.to_pylist() for _, ids in chunks] == [[0, 1, 2], [3], [4, 5]]
        assert chunks[-1][0] == ["", "not UTF-8: \ufffd"]


def test_map_batches_limits_batch_size_for_long_texts(spark):
    texts = spark.range(2000, numPartitions=1).selectExpr(
        "repeat(string(id), 3000) AS text"
    )
    sizes = map_batches(
        texts, lambda batches: ([[batch.nbytes]] for batch in batches), "size long"
    )
    assert max(sizes.collect()).size < 2 << 20
