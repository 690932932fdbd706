"""Tests that records round-trip through payload serialization and shuffling."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from heartwood.llm import batches
from heartwood.llm.arrays import Ragged
from heartwood.llm.parcels import PAYLOAD_SCHEMA, Shards, pack, unpack_by_kind, unpack
from heartwood.llm.words import Words
from tests.helpers import get_physical_plan, collect_sorted_tuples
from tests.llm.brute_force import split_words

INTEGERS = st.integers(0, 300) | st.integers(-(2**63), 2**63 - 1)


@given(st.lists(st.lists(INTEGERS, max_size=5), max_size=20))
@settings(deadline=None, database=None)
def test_packing_is_lossless(lists):
    values = np.array([value for sublist in lists for value in sublist], dtype=np.int64)
    records = {
        "flat": values,
        "lists": Ragged(np.array(list(map(len, lists)), dtype=np.int64), values),
    }
    unpacked = unpack([pack(records)] * 2)
    assert (
        unpacked["flat"].tolist()
        == unpacked["lists"].values.tolist()
        == values.tolist() * 2
    )
    assert unpacked["lists"].lengths.tolist() == list(map(len, lists)) * 2


@given(st.lists(st.text("ab \t\n\x0b\x1c\xa0", max_size=12), max_size=8))
@settings(deadline=None, database=None)
def test_words_are_split_on_ascii_whitespace_only(texts):
    words = Words.of(pa.array(["not in the slice", *texts], pa.string())[1:])
    assert words.distinct.take(words.places).to_pylist() == [
        word for text in texts for word in split_words(text)
    ]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]


def test_chunks_are_size_bounded_and_preserve_all_rows(monkeypatch):
    monkeypatch.setattr(batches, "CHUNK_BYTES", 100)
    texts = ["x" * 9] * 50 + [None, "y" * 1000, ""]
    text_chunks = [
        chunk["text"].to_pylist()
        for chunk in batches.chunks([pa.record_batch({"text": texts})])
    ]
    assert sum(text_chunks, []) == texts
    assert max(map(len, text_chunks)) <= 10


@pytest.mark.parametrize(("hops", "piles"), [(3, 1), (2, 3), (1, 8)])
def test_records_are_routed_to_shards_with_one_shuffle_per_hop(spark, hops, piles):
    def unpack_shard(payloads: pa.Table) -> pa.Table:
        ids = unpack_by_kind(payloads, "numbers")["id"]
        return pa.table(
            {"id": ids, "shard": np.full(len(ids), payloads["shard"][0].as_py())}
        )

    df = spark.range(500).selectExpr("id", "id % 23 AS shard")
    shuffled_df = Shards(
        count=23, tasks=2, fan_out=3, hops=hops, piles=piles
    ).deliver_rows("numbers", df)
    assert get_physical_plan(shuffled_df).count("Exchange") == hops
    assert collect_sorted_tuples(
        shuffled_df.groupBy("shard").applyInArrow(
            unpack_shard, "id bigint, shard bigint"
        )
    ) == collect_sorted_tuples(df)


@pytest.mark.parametrize(
    ("text_bytes", "hops"), [(0, 1), (10**9, 1), (100 * 10**9, 1), (100 * 10**12, 2)]
)
def test_all_shards_are_reachable_in_expected_hops(spark, text_bytes, hops):
    shards = Shards.for_text(spark, text_bytes)
    assert shards.hops == hops
    assert shards.piles * shards.fan_out**hops >= shards.count


def test_full_buffer_is_flushed_regardless_of_compression_ratio(spark, monkeypatch):
    monkeypatch.setattr("heartwood.llm.parcels.PILE_VALUES", 8000)
    shards = Shards(count=4, tasks=1, fan_out=2, hops=1, piles=2)

    def generate_payloads(_):
        for _ in range(10):
            yield from shards.parcels(
                "zeros", np.full(1000, 3), {"zero": np.zeros(1000)}
            ).to_batches()

    shuffled_rows = shards.deliver(
        spark.range(1, numPartitions=1).mapInArrow(generate_payloads, PAYLOAD_SCHEMA)
    ).collect()
    assert [
        (row.shard, len(unpack([row.parcel])["zero"])) for row in shuffled_rows
    ] == [(3, 4000), (3, 4000), (3, 2000)]
