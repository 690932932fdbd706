"""Tests that sequence packing preserves all tokens, respects the length limit and is near-optimal."""

import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from heartwood.llm.packing import (
    assemble_sequences,
    split_into_segments,
    assign_segments,
)
from heartwood.llm.packing_plan import PackingPattern, plan_sequences
from heartwood.operators.tables import literal_table
from tests.llm.brute_force import pack_token_ids
from tests.llm.corpus import with_conflicting_columns


@given(
    st.dictionaries(
        st.integers(1, 40), st.integers(1, 5) | st.integers(1, 10**12), max_size=15
    )
)
@settings(deadline=None, database=None)
def test_plan_uses_each_segment_exactly_once(counts):
    packed_counts = Counter()
    for lengths, repeats in plan_sequences(counts, 40):
        assert sum(lengths) <= 40 and repeats > 0
        packed_counts += Counter(
            {length: count * repeats for length, count in Counter(lengths).items()}
        )
    assert packed_counts == counts


def test_plan_fills_gaps_exactly_with_up_to_three_segments():
    plan = plan_sequences(
        {70: 2, 30: 2, 51: 1, 26: 1, 23: 1, 40: 1, 20: 3, 45: 1, 9: 1}, 100
    )
    assert plan == [
        PackingPattern((70, 30), 2),
        PackingPattern((51, 26, 23), 1),
        PackingPattern((40, 20, 20, 20), 1),
        PackingPattern((45, 9), 1),
    ]


@pytest.mark.parametrize(
    ("n_pieces", "typical"), [(300, 400), (200_000, 450), (50_000, 60)]
)
def test_sequence_count_is_near_lower_bound(n_pieces, typical):
    lengths = (
        np.random.default_rng(0).lognormal(math.log(typical), 1, n_pieces).astype(int)
        % 4096
        + 1
    )
    n_sequences = sum(
        repeats for _, repeats in plan_sequences(Counter(lengths.tolist()), 4096)
    )
    assert n_sequences <= math.ceil(lengths.sum() / 4096 * 1.001) + 1


def test_packed_sequences_contain_every_document(spark, as_if_large):
    lengths = [0, 1, 15, 16, 17, 31, 500, *range(2, 14), *[3] * 40]
    tokens_by_doc = {
        doc_id: list(range(1000 * doc_id, 1000 * doc_id + length))
        for doc_id, length in enumerate(lengths)
    }
    rows = [
        *((doc_id, pack_token_ids(tokens)) for doc_id, tokens in tokens_by_doc.items()),
        (None, None),
        (1, pack_token_ids(tokens_by_doc[1])),
    ]
    encoded_df = with_conflicting_columns(
        literal_table(spark, rows, "doc_id bigint, ids binary"), "piece", "length"
    )
    assigned_df = assign_segments(
        with_conflicting_columns(
            split_into_segments(encoded_df, 1, 16), "_rank", "_slot", "offset"
        ),
        16,
    )
    segments = assigned_df.collect()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(assigned_df).collect()
    }

    assert sorted(sequences) == list(range(len(sequences)))
    assert max(len(row.ids) for row in sequences.values()) == 4 * 16
    assert sum(len(row.ids) for row in sequences.values()) == 4 * (
        sum(lengths) + len(lengths) + 3
    )
    assert len({(segment.sequence_id, segment.offset) for segment in segments}) == len(
        segments
    )
    for segment in segments:
        expected = pack_token_ids(
            [*tokens_by_doc.get(segment.doc_id, []), 1][16 * segment.piece :][:16]
        )
        assert (segment.start, segment["_rank"]) == (16 * segment.piece, "extra")
        assert (
            sequences[segment.sequence_id].ids[4 * segment.offset :][
                : 4 * segment.length
            ]
            == segment.ids
            == expected
        )


def test_handles_empty_input_and_rejects_oversized_segments(spark):
    assert (
        assign_segments(
            split_into_segments(
                literal_table(spark, [], "doc_id bigint, ids binary"), 1
            )
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="from 1 to 8"):
        plan_sequences({9: 1}, 8)
