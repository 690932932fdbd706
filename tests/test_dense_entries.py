"""Tests that dense rows avoid null arrays, because Spark's Arrow writer rescans consecutive null arrays on every row."""

import pyarrow as pa
import pytest

from heartwood.models import forest
from heartwood.models.binned_forest import dense_matrix, grow_forest
from heartwood.models.forest import ForestLearner, feature_vector
from heartwood.models.tree_arrays import mean_shares


@pytest.mark.parametrize("as_vector", [False, True])
def test_dense_rows_have_no_null_arrays_in_training_or_scoring(
    spark, monkeypatch, as_vector
):
    training_dfs, scoring_cols = [], []
    monkeypatch.setattr(forest, "SPARK_ML_ROWS", 0)
    monkeypatch.setattr(
        forest,
        "grow_forest",
        lambda df, *args: training_dfs.append(df) or grow_forest(df, *args),
    )
    monkeypatch.setattr(
        forest,
        "mean_shares",
        lambda *args: scoring_cols.append(args[-1]) or mean_shares(*args),
    )
    df = spark.range(100).selectExpr("id", "id % 2 AS a", "id % 2 AS label")
    inputs = feature_vector(["a"]) if as_vector else None
    model = ForestLearner(trees=3, depth=1).fit(df, "id", "label", ["a"], inputs=inputs)
    assert model.with_probability(df, "p").filter("p = label").count() == 100
    for inputs_df in (
        training_dfs[0].select("inputs"),
        df.select(scoring_cols[0].alias("inputs")),
    ):
        assert inputs_df.select("inputs.indices", "inputs.values").collect() == [
            ([], [n % 2]) for n in range(100)
        ]


@pytest.mark.parametrize(
    ("entries", "expected"),
    [
        ([([], [1, 2, 3]), ([], [4, 0, 6])], [[1, 2], [4, 0]]),
        ([([], []), ([], [])], [[0, 0], [0, 0]]),
        ([([], []), ([], [1, 2, 3])], [[0, 0], [1, 2]]),
        (
            [([1, 2], [5, 6]), ([], [1, 2, 3]), ([], []), (None, [7, 8, 9])],
            [[0, 5], [1, 2], [0, 0], [7, 8]],
        ),
        ([], []),
    ],
)
def test_distinguishes_dense_rows_from_all_zero_sparse_rows(entries, expected):
    entry_type = pa.struct(
        {"indices": pa.list_(pa.int32()), "values": pa.list_(pa.float32())}
    )
    assert dense_matrix(pa.array(entries, entry_type), 2).tolist() == expected
