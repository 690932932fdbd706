"""Tests for random forest training, exported forests and logistic regression."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from heartwood.errors import MissingArtifactError, UntrainableError
from heartwood.functions.formula import INDICATOR_WEIGHTS
from heartwood.models import exported_forest
from heartwood.models.exported_forest import ExportedForest
from heartwood.models.forest import ForestLearner
from heartwood.models.logistic import fit_logistic
from heartwood.operators.tables import literal_table
from heartwood.plans import saved_forest, saved_forest_sql
from heartwood.plans.cohort import risk_formula_fit
from heartwood.screening.columns import MODEL_FEATURES
from heartwood.sources.tables import read_table
from tests.awkward import write_input_folder
from tests.helpers import (
    assert_tables_equal,
    to_indexed_pandas,
    read_input_table,
    run_sql,
    read_summary,
)


class TestTrainedForest:
    def test_fit_is_independent_of_partitioning(self, spark):
        df = spark.range(12_000).selectExpr(
            "id", "id % 2 AS label", "id % 2 + 2 * sin(id) AS a", "1e300 * id AS b"
        )
        first_df, second_df = (
            ForestLearner(trees=5, depth=4)
            .fit(train_df, "id", "label", ["a", "b"])
            .with_probability(df, "p")
            for train_df in (df, df.orderBy("a").repartition(3))
        )
        assert first_df.collect() == second_df.collect()
        assert first_df.corr("p", "label") > 0.3

    def test_detects_minority_class_in_imbalanced_data(self, spark):
        df = spark.range(200_000).selectExpr(
            "id", "int(id % 5000 = 0) AS label", "int(id % 5000 = 0) AS sign"
        )
        scored_df = (
            ForestLearner(trees=5, depth=2)
            .fit(df, "id", "label", ["sign"])
            .with_probability(df, "p")
        )
        assert scored_df.where("p > 0.5").groupBy("label").count().collect() == [
            (1, 40)
        ]

    def test_depth_and_leaf_size_are_configurable(self, spark):
        df = spark.range(300).selectExpr(
            "id", "int(hash(id) > 0) AS label", "sin(id) AS a", "id % 29 AS b"
        )
        deep, shallow = (
            ForestLearner(1, 42, 20, size).fit(df, "id", "label", ["a", "b"]).model
            for size in (1, 100)
        )
        assert deep.trees[0].depth > 8 and shallow.totalNumNodes <= 3
        with pytest.raises(UntrainableError, match="depth"):
            ForestLearner(depth=31)


class TestExportedForest:
    @pytest.mark.parametrize("nodes_per_broadcast", [100, 10**6])
    def test_feature_contributions_match_decision_paths(
        self, spark, awkward_dir, monkeypatch, nodes_per_broadcast
    ):
        def positive_rate(node: dict) -> float:
            return node["positives"] / (node["positives"] + node["negatives"])

        monkeypatch.setattr(exported_forest, "NODES_PER_BROADCAST", nodes_per_broadcast)
        trees = read_input_table(awkward_dir, "saved_trees").nodes
        features = read_input_table(awkward_dir, "feature_rows")
        features = features.set_index("row_id")[list(MODEL_FEATURES)]
        explanations = saved_forest.explain_saved_forest_scores(
            spark, awkward_dir
        ).collect()
        assert len(explanations) == np.isfinite(features).all(axis=1).sum()
        for row_id, probability, base, *contributions, top_feature in explanations:
            values = features.loc[row_id].to_numpy()
            expected = np.zeros(len(MODEL_FEATURES))
            for nodes in trees:
                node = nodes[0]
                while node["feature"] is not None:
                    feature_idx = int(node["feature"])
                    child = nodes[
                        int(
                            node[
                                (
                                    "left_child"
                                    if values[feature_idx] <= node["threshold"]
                                    else "right_child"
                                )
                            ]
                        )
                    ]
                    expected[feature_idx] += (
                        positive_rate(child) - positive_rate(node)
                    ) / len(trees)
                    node = child
            assert contributions == pytest.approx(expected, abs=1e-12)
            assert base + sum(contributions) == pytest.approx(probability, abs=1e-8)
            assert top_feature == MODEL_FEATURES[np.abs(expected).round(9).argmax()]

    def test_forest_exceeding_broadcast_limit_matches_reference_sql(
        self, spark, awkward_dir, monkeypatch
    ):
        monkeypatch.setattr(exported_forest, "NODES_PER_BROADCAST", 50)
        curve_df = saved_forest.saved_forest_size_curve(spark, awkward_dir)
        assert_tables_equal(
            curve_df, run_sql(saved_forest_sql.SAVED_FOREST_SIZE_CURVE, awkward_dir)
        )

    def test_rejects_empty_forest(self, spark, tiny_dir):
        forest = ExportedForest(
            read_table(spark, tiny_dir, "saved_trees").where("false"), MODEL_FEATURES
        )
        with pytest.raises(MissingArtifactError, match="no tree"):
            forest.with_probability(read_table(spark, tiny_dir, "feature_rows"), "p")

    def test_zero_gain_splits_have_zero_importance(self, spark, tiny_dir, tmp_path):
        root = {
            "feature": 3,
            "threshold": 0.0,
            "left_child": 1,
            "right_child": 2,
            "negatives": 12,
            "positives": 28,
        }
        nodes = [
            root,
            {"negatives": 3, "positives": 7},
            {"negatives": 9, "positives": 21},
        ]
        data_dir = write_input_folder(
            tmp_path, {"saved_trees": [{"tree_id": 1, "nodes": nodes}]}, tiny_dir
        )
        ranking = to_indexed_pandas(
            saved_forest.saved_forest_importances(spark, data_dir), "importance_rank"
        )
        assert list(ranking.feature) == sorted(MODEL_FEATURES)
        assert set(ranking.importance) == {0.0}

    def test_evaluation_writes_summary_and_reports(self, spark, awkward_dir, tmp_path):
        summary = saved_forest.evaluate_saved_forest(
            spark, awkward_dir, str(tmp_path)
        ).first()
        assert read_summary(tmp_path) == summary.asDict()
        output_dirs = {file.parent.name for file in tmp_path.glob("*/part-*")}
        assert output_dirs == {
            "class_report.csv",
            "class_report.txt",
            "confusion_matrix.csv",
            "roc_curve",
        }


class TestLogistic:
    @staticmethod
    def fit(spark, cases: list[tuple]):
        df = literal_table(spark, cases, "x double, y double, label int")
        return fit_logistic(df, {"x": col("x"), "y": col("y")}, "label")

    def test_gradient_is_zero_at_fitted_coefficients(self, spark, small_dir, tmp_path):
        fitted = to_indexed_pandas(
            risk_formula_fit(spark, small_dir, str(tmp_path)), "term"
        )
        patients = read_input_table(small_dir, "patients").query(
            "heart_disease in (0, 1)"
        )
        patients = patients[np.isfinite(patients.age) & np.isfinite(patients.weight)]
        terms = {
            "intercept": np.ones(len(patients)),
            "age": patients.age - 45,
            "weight": patients.weight - 75,
        }
        terms |= {
            f"{name}_{category}": patients[name] == category
            for name, category in INDICATOR_WEIGHTS
        }
        x = np.column_stack(list(terms.values()))
        residuals = patients.heart_disease - 1 / (
            1 + np.exp(-x @ fitted.coefficient[list(terms)].to_numpy())
        )
        assert np.abs(residuals @ x).max() < 1e-7
        assert set(fitted.n) == {len(patients)}
        assert read_summary(tmp_path)["converged"]

    def test_saturated_model_recovers_log_odds(self, spark):
        groups = {
            (0.0, 0.0): (3, 1),
            (1.0, 0.0): (1, 500),
            (0.0, 1.0): (2, 2),
            (None, 0.0): (9, 0),
        }
        cases = [
            (*terms, label)
            for terms, counts in groups.items()
            for label in (0, 1)
            for _ in range(counts[label])
        ]
        expected = {"intercept": -math.log(3), "x": math.log(1500), "y": math.log(3)}
        assert self.fit(spark, [*cases, (1.0, 1.0, 9)]).coefficients == pytest.approx(
            expected, abs=1e-10
        )

    MIXED = [(float(x), 0.0, label) for x in range(3) for label in (0, 1)]

    @pytest.mark.parametrize(
        "cases",
        [
            pytest.param([], id="no rows"),
            pytest.param(MIXED, id="a term that is always zero"),
            pytest.param(
                [(x, 2 * x + 1, label) for x, _, label in MIXED], id="collinear terms"
            ),
            pytest.param([*MIXED, (1.0, 1.0, 1)], id="a term that only the ill have"),
            pytest.param(
                [(float(x), float(x % 2), int(x > 3)) for x in range(8)],
                id="separable classes",
            ),
        ],
    )
    def test_coefficients_are_none_without_unique_finite_mle(self, spark, cases):
        fit = self.fit(spark, cases)
        assert not fit.converged
        assert set(fit.coefficients.values()) == {None}
