"""Array representation of a saved Spark ML forest, for vectorized level-by-level traversal of row batches.

Spark ML follows pointers row by row, which is several times slower. Leaf probabilities are summed in the same order as
in Spark ML, so the results are bit-for-bit identical.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from heartwood.models.binned_forest import LOAD_BYTES, dense_matrix
from heartwood.storage import join_path

_NODE_FIELDS = (
    "treeID",
    "nodeData.id",
    "nodeData.leftChild",
    "nodeData.rightChild",
    "nodeData.impurityStats",
    "nodeData.split.featureIndex",
    "nodeData.split.numCategories > 0 AS is_flag",
    "coalesce(get(nodeData.split.leftCategoriesOrThreshold, 0), 0) AS left_value",
)


class TreeArrays(NamedTuple):
    """A tree as arrays indexed by node. Rows above the threshold go to the second child. Leaves point to themselves."""

    depth: int
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    shares: np.ndarray

    def leaf_shares(self, values: np.ndarray) -> np.ndarray:
        """Return the class probabilities of the leaf that each row reaches."""
        offsets = np.arange(len(values)) * values.shape[1]
        idx = np.zeros(1, np.intp)
        for _ in range(self.depth):
            idx = self.children.take(
                idx
                + idx
                + (
                    values.take(offsets + self.feature.take(idx))
                    > self.threshold.take(idx)
                )
            )
        return self.shares.take(idx, axis=0)


def _build_tree_arrays(nodes: pa.Table) -> TreeArrays:
    names = ("id", "leftChild", "rightChild", "featureIndex", "is_flag", "left_value")
    node_id, left, right, feature, is_flag, left_value = (
        nodes[name].to_numpy() for name in names
    )
    children = np.where(
        left < 0,
        node_id,
        np.where(is_flag & (left_value == 1), [right, left], [left, right]),
    ).T
    counts = (
        nodes["impurityStats"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(nodes), -1)
    )
    depth, level = 0, np.zeros(1, np.intp)
    while len(level := children[level[left[level] >= 0]].ravel()):
        depth += 1
    threshold = np.where(is_flag, 0.5, left_value)
    probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return TreeArrays(
        depth,
        feature.clip(0).astype(np.intp),
        threshold,
        children.astype(np.intp, order="C"),
        probs,
    )


def read_trees(spark: SparkSession, model_dir: str) -> tuple[TreeArrays, ...]:
    """Read the trees of a saved model with numeric and binary features, ordered by tree id."""
    nodes = (
        spark.read.parquet(join_path(model_dir, "data"))
        .selectExpr(*_NODE_FIELDS)
        .toArrow()
    )
    nodes = nodes.sort_by([("treeID", "ascending"), ("id", "ascending")])
    _, offsets, sizes = np.unique(
        nodes["treeID"].to_numpy(), return_index=True, return_counts=True
    )
    return tuple(map(_build_tree_arrays, map(nodes.slice, offsets, sizes)))


def mean_shares(
    trees: Sequence[TreeArrays], n_features: int, entries: Column
) -> Column:
    """Return class probabilities averaged over the trees, for rows given as a struct of ``indices`` and ``values``."""
    n_classes = trees[0].shares.shape[1]
    chunk_size = max(1, LOAD_BYTES // (8 * n_features))

    @arrow_udf("array<double>")
    def predict_probabilities(batch: pa.Array) -> pa.Array:
        votes = np.zeros((len(batch), n_classes))
        for start in range(0, len(batch), chunk_size):
            values = dense_matrix(batch.slice(start, chunk_size), n_features)
            for tree in trees:
                votes[start : start + chunk_size] += tree.leaf_shares(values)
        # Unlike sum, cumsum guarantees left-to-right summation order.
        votes /= votes.cumsum(axis=1)[:, -1:]
        return pa.ListArray.from_arrays(
            np.arange(len(batch) + 1) * n_classes, votes.ravel()
        )

    return predict_probabilities(entries)
