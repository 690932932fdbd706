"""Tests for the permutation index, measuring recall against brute-force nearest neighbour search."""

import math

import numpy as np
import pytest

from heartwood.llm import neighbours
from heartwood.llm.neighbours import PermutationIndex
from heartwood.operators.tables import literal_table
from tests.llm.brute_force import cosine_neighbours
from tests.llm.corpus import with_conflicting_columns

SCHEMA = "vec_id bigint, embedding array<double>"


def test_recall_is_high_on_unclustered_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 25)
    vectors = dict(enumerate(np.random.default_rng(0).normal(size=(12_000, 64))))
    df = literal_table(spark, vectors.items(), SCHEMA)
    actual = (
        PermutationIndex.build(df).search(df.filter("vec_id % 300 = 0"), 5).collect()
    )
    exact = {
        query_id: cosine_neighbours(vectors, query_id)
        for query_id in range(0, 12_000, 300)
    }
    assert len(actual) == 5 * len(exact)
    assert sum(
        row.vec_id in dict(exact[row.query_id][:5]) for row in actual
    ) >= 0.95 * len(actual)
    assert [row.score for row in actual] == pytest.approx(
        [dict(exact[r.query_id])[r.vec_id] for r in actual], abs=1e-14
    )


def test_identical_vectors_are_ranked_by_id_across_shards(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_VECTORS", 100)
    random_vectors = np.random.default_rng(1).normal(size=(100, 7))
    df = literal_table(
        spark, enumerate([*random_vectors, *[np.linspace(0.1, 0.7, 7)] * 200]), SCHEMA
    )
    result_df = PermutationIndex.build(df, pivots=30, prefix=5).search(
        df.filter("vec_id = 102"), 4, min_rerank=1
    )
    assert sorted((row.rank, row.vec_id) for row in result_df.collect()) == [
        (1, 100),
        (2, 101),
        (3, 103),
        (4, 104),
    ]


def test_ignores_invalid_vectors_and_deduplicates_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        (1, [1e300, 0.0]),
        *[(2, [3e-300, 4e-300])] * 2,
        (None, [1.0, 0.0]),
        *enumerate(invalid_vectors, 10),
    ]
    df = with_conflicting_columns(
        literal_table(spark, rows, SCHEMA), "id", "vector", "score", "rank"
    )
    actual = sorted(PermutationIndex.build(df).search(df, 5).collect())
    assert actual == [(1, 1, 2, pytest.approx(0.6)), (2, 1, 1, pytest.approx(0.6))]
    assert PermutationIndex.build(df.filter("false")).search(df, 5).collect() == []
