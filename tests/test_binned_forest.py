"""Tests for the binned random forest used on large tables, against direct counts of each tree's bootstrap sample."""

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier

from heartwood.errors import UntrainableError
from heartwood.models import binned_forest, binned_tree, forest
from heartwood.models.binned_tree import BINS, BinnedRows, BinnedTree, TreeParams, gini
from heartwood.models.forest import Forest, ForestLearner


@pytest.mark.parametrize(("leaf_rows", "pass_counts"), [(1, 2**22), (25, 400)])
def test_each_node_has_exact_class_counts_and_best_split(
    monkeypatch, leaf_rows, pass_counts
):
    monkeypatch.setattr(binned_tree, "PASS_COUNTS", pass_counts)
    rng = np.random.default_rng(0)
    bins = rng.integers(0, [BINS, 2, 5, BINS], (600, 4)).astype(np.uint8)
    rows = BinnedRows(
        rng.integers(2**64, size=600, dtype=np.uint64),
        (bins[:, 0] + bins[:, 3]) // 22,
        bins,
    )
    tree = BinnedTree.root(TreeParams(4, 3, 5, leaf_rows, 42), 0)
    weights = np.array(
        [
            tree.count([row]).sum() // 2
            for row in map(BinnedRows, *(np.split(x, 600) for x in rows))
        ]
    )
    assert (weights.mean(), weights.var()) == pytest.approx((1, 1), abs=0.2)

    def count_classes(mask: np.ndarray) -> np.ndarray:
        return np.bincount(rows.labels[mask], weights[mask], 3)

    def compute_impurity(mask: np.ndarray, feature: int, last_bin: int) -> float:
        right_mask = bins[:, feature] > last_bin
        child_counts = np.array(
            [count_classes(mask & right_mask), count_classes(mask & ~right_mask)]
        )
        child_counts = (
            child_counts
            if child_counts.sum(axis=1).min() >= leaf_rows
            else count_classes(mask)[None]
        )
        return gini(child_counts) @ child_counts.sum(axis=1)

    node_masks = {0: np.ones(600, bool)}
    while len(tree.waiting):
        node_candidates = zip(tree.waiting, tree.tried)
        tree = tree.split(
            tree.count(map(BinnedRows, *(np.split(field, 3) for field in rows)))
        )
        for node, features in node_candidates:
            node_mask, feature, last_bin, left = (
                node_masks[node],
                tree.feature[node],
                tree.last_bin[node],
                tree.left[node],
            )
            min_impurity = min(
                compute_impurity(node_mask, candidate, threshold)
                for candidate in features
                for threshold in range(BINS)
            )
            assert compute_impurity(node_mask, feature, last_bin) == pytest.approx(
                min_impurity
            )
            if left != node:
                node_masks |= {
                    left: node_mask & (bins[:, feature] <= last_bin),
                    left + 1: node_mask & (bins[:, feature] > last_bin),
                }
    assert tree.counts.tolist() == [
        count_classes(node_masks[node]).tolist() for node in range(len(node_masks))
    ]
    assert tree.depth.max() == 5 and tree.counts.sum(axis=1).min() >= leaf_rows


def test_fits_large_table_without_materializing_bootstrap_weights(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(
        RandomForestClassifier,
        "fit",
        lambda *_: pytest.fail("This stores draws per row and tree."),
    )
    df = spark.range(120_000).selectExpr(
        "id", "id % 2 AS label", "id % 2 + 2 * sin(id) AS a", "1e300 * id AS b"
    )
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    baseline_model = ForestLearner(trees=5, depth=3).fit(df, "id", "label", ["a", "b"])
    monkeypatch.setattr(binned_forest, "LOAD_BYTES", 150_000)
    ForestLearner(trees=5, depth=3).fit(
        df.repartition(3, "a"), "id", "label", ["a", "b"]
    ).save(spark, str(tmp_path))
    baseline_df, reloaded_df = (
        model.with_probability(df, "p")
        for model in (baseline_model, Forest.load(spark, str(tmp_path)))
    )
    assert baseline_df.toArrow() == reloaded_df.toArrow()
    assert baseline_df.corr("p", "label") > 0.3
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids
    with pytest.raises(UntrainableError, match="no usable"):
        ForestLearner().fit(df.filter("id < 0"), "id", "label", ["a"], n_rows=120_000)


def test_aggregation_parallelism_scales_with_row_count(spark, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    df = spark.range(1000).selectExpr("id", "id % 2 AS label", "1 AS a")
    monkeypatch.setattr(forest, "SPARK_ML_ROWS", 0)
    monkeypatch.setattr(binned_forest, "LOAD_BYTES", 10_000 // cores)
    repartition_calls = []
    repartition = type(df).repartition
    monkeypatch.setattr(
        type(df),
        "repartition",
        lambda self, *args: repartition_calls.append(args) or repartition(self, *args),
    )
    ForestLearner(trees=3 * cores, depth=1).fit(df, "id", "label", ["a"])
    assert (2 * cores, "tree") in repartition_calls
