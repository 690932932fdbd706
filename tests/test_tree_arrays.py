"""Tests for batch scoring, using Spark ML's scores as the reference."""

from dataclasses import replace

import pytest

from heartwood.models import forest, tree_arrays
from heartwood.models.forest import (
    Forest,
    ForestLearner,
    feature_entries,
    feature_vector,
)

EDGE_CASE_VALUES_EXPR = "array(NULL, 1e300, -1e300, 0.1D, -0.0D, double('nan'), double('-inf'))[id % 7] AS odd"


@pytest.mark.parametrize("depth", [0, 3])
def test_scores_match_spark_ml_for_non_finite_values_and_single_leaf_trees(
    spark, tmp_path, depth
):
    df = spark.range(100).selectExpr("id", EDGE_CASE_VALUES_EXPR, "id % 7 % 2 AS label")
    ForestLearner(trees=3, depth=depth).fit(df, "id", "label", ["odd"]).save(
        spark, str(tmp_path)
    )
    loaded_forest = replace(
        Forest.load(spark, str(tmp_path)),
        trees=tree_arrays.read_trees(spark, str(tmp_path / "trees")),
    )
    score = loaded_forest.with_probabilities
    features_col = feature_vector(["odd"])
    assert score(df, "p", features_col, feature_entries(["odd"])).select(
        "p"
    ).collect() == (score(df, "p", features_col).select("p").collect())


def test_fitted_forest_scores_without_loading_spark_ml_model(spark, monkeypatch):
    monkeypatch.setattr(forest, "SPARK_ML_ROWS", 0)
    monkeypatch.setattr(
        forest.RandomForestClassificationModel,
        "load",
        lambda _: pytest.fail("This takes seconds."),
    )
    df = spark.range(100).selectExpr("id", "id % 2 AS a", "id % 2 AS label")
    fitted_forest = ForestLearner(trees=3, depth=1).fit(df, "id", "label", ["a"])
    assert fitted_forest.with_probability(df, "p").filter("p = label").count() == 100
