"""Inference for a binary random forest trained externally and exported as a ``(tree_id, nodes)`` table.

``nodes`` is an array of ``(feature, threshold, left_child, right_child, negatives, positives)``, root first. Children
are indices into that array, and leaves have only the two counts. Spark ML can't import such trees, and thousands of
nested ``CASE`` branches are too large for code generation. Instead, the trees are broadcast as arrays and each task
scores its rows in batches. The rows are never shuffled.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, rint, size, try_divide, zip_with

from heartwood.errors import MissingArtifactError
from heartwood.functions.numeric import all_finite, ratio_or_zero
from heartwood.operators.tables import literal_table, require_columns
from heartwood.storage import materialize

# Maximum nodes per broadcast, about 40 MB. A larger forest is applied in several passes.
NODES_PER_BROADCAST = 1_000_000
# Rounding makes a probability independent of the order in which the trees' votes were summed.
PROBABILITY_DECIMALS = 9


def _as_arrays(nodes: pa.StructArray) -> dict:
    """Convert a tree to arrays indexed by node. Leaves point to themselves, so extra traversal steps are no-ops."""

    def get_field(name: str) -> np.ndarray:
        return nodes.field(name).fill_null(0).to_numpy()

    is_leaf = nodes.field("feature").is_null().to_numpy(zero_copy_only=False)
    children = np.column_stack(
        [get_field("left_child"), get_field("right_child")]
    ).astype(np.intp)
    children[is_leaf] = np.flatnonzero(is_leaf)[:, None]
    depth, level = 0, np.zeros(1, np.intp)
    while (level := children[level[~is_leaf[level]]].ravel()).size:
        depth += 1
    return {
        "feature": get_field("feature").astype(np.intp),
        "threshold": get_field("threshold"),
        "children": children.ravel(),
        "depth": depth,
        "vote": get_field("positives")
        / (get_field("negatives") + get_field("positives")),
    }


def _find_leaves(tree: dict, values: np.ndarray) -> np.ndarray:
    """Return each row's leaf index. Indices are always in range, and wrap mode is faster than bounds checking."""
    flat_values = values.ravel()
    row_offsets = np.arange(0, values.size, values.shape[1])
    node = np.zeros(len(values), np.intp)
    for _ in range(tree["depth"]):
        feature_values = flat_values.take(
            row_offsets + tree["feature"].take(node, mode="wrap"), mode="wrap"
        )
        goes_right = feature_values > tree["threshold"].take(node, mode="wrap")
        node = tree["children"].take(node + node + goes_right, mode="wrap")
    return node


def _feature_contributions(tree: dict, n_features: int) -> np.ndarray:
    """Compute each feature's contribution to the vote along the decision path to each node."""
    contributions = np.zeros((len(tree["vote"]), n_features))
    parents = np.zeros(1, np.intp)
    while (
        parents := np.repeat(parents[tree["children"][2 * parents] != parents], 2)
    ).size:
        children = tree["children"][2 * parents + np.arange(len(parents)) % 2]
        contributions[children] = contributions[parents]
        contributions[children, tree["feature"][parents]] += (
            tree["vote"][children] - tree["vote"][parents]
        )
        parents = children
    return contributions


def _contribution_sums(block: Broadcast, features: Sequence[str]) -> Column:
    """Return an array of sums over the block's trees: leaf votes, root votes, then each feature's contributions."""

    @arrow_udf("array<double>")
    def sum_contributions(*columns: pa.Array) -> pa.Array:
        values = np.column_stack([column.to_numpy() for column in columns]).astype(
            np.float64
        )
        sums = np.zeros((len(values), 2 + len(features)))
        for tree in block.value:
            votes = tree["vote"]
            by_node = np.column_stack(
                [
                    votes,
                    np.full(len(votes), votes[0]),
                    _feature_contributions(tree, len(features)),
                ]
            )
            sums += by_node[_find_leaves(tree, values)]
        return pa.ListArray.from_arrays(
            np.arange(0, sums.size + 1, sums.shape[1], dtype=np.int32), sums.ravel()
        )

    return sum_contributions.asNondeterministic()(*features)


def _vote_sums(
    block: Broadcast, tree_counts: Sequence[int], features: Sequence[str]
) -> Column:
    """Return an array with the summed votes of the block's first ``n`` trees, for each ``n`` in ``tree_counts``."""

    @arrow_udf("array<double>")
    def sum_votes(*columns: pa.Array) -> pa.Array:
        values = np.column_stack([column.to_numpy() for column in columns]).astype(
            np.float64
        )
        cutoffs = np.minimum(tree_counts, len(block.value))
        running_sum = np.zeros(len(values))
        sums = np.zeros((len(values), len(tree_counts)))
        for n_trees, tree in enumerate(block.value, start=1):
            running_sum += tree["vote"].take(_find_leaves(tree, values), mode="wrap")
            sums[:, cutoffs == n_trees] = running_sum[:, None]
        return pa.ListArray.from_arrays(
            np.arange(0, sums.size + 1, len(tree_counts), dtype=np.int32), sums.ravel()
        )

    # Marked nondeterministic so the optimizer never inlines the UDF into a later filter, which would evaluate it twice.
    return sum_votes.asNondeterministic()(*features)


@dataclass(frozen=True)
class ExportedForest:
    """A table of exported trees and the feature names that their feature indices refer to."""

    trees: DataFrame
    features: Sequence[str]

    def __post_init__(self) -> None:
        require_columns(self.trees, ["tree_id", "nodes"], "The saved forest")

    @cached_property
    def _blocks(self) -> list[list[int]]:
        """The tree ids in ascending order, grouped into blocks that each fit in one broadcast."""
        blocks, remaining_capacity = [], 0
        for tree_id, n_nodes in sorted(
            self.trees.select("tree_id", size("nodes")).collect()
        ):
            if n_nodes > remaining_capacity:
                blocks.append([])
                remaining_capacity = NODES_PER_BROADCAST
            blocks[-1].append(tree_id)
            remaining_capacity -= n_nodes
        if not blocks:
            raise MissingArtifactError("The saved forest has no tree.")
        return blocks

    @property
    def n_trees(self) -> int:
        """The number of trees. Raises ``MissingArtifactError`` if the forest is empty."""
        return sum(map(len, self._blocks))

    def _broadcast(self, block: list[int]) -> Broadcast:
        table = (
            self.trees.filter(col("tree_id").between(block[0], block[-1]))
            .toArrow()
            .sort_by("tree_id")
        )
        return self.trees.sparkSession.sparkContext.broadcast(
            [_as_arrays(nodes.values) for nodes in table["nodes"]]
        )

    def _with_sums(
        self, rows: DataFrame, sum_block: Callable[[Broadcast, int], Column]
    ) -> DataFrame:
        """Keep rows whose features are all finite and add ``_sums``, an array summed element-wise over all blocks.

        ``sum_block`` receives a broadcast block and its offset, the number of trees in earlier blocks.
        """
        scored_df = require_columns(rows, self.features, "The feature table").filter(
            all_finite(self.features)
        )
        offset = 0
        for block in self._blocks:
            sums = sum_block(self._broadcast(block), offset)
            scored_df = (materialize(scored_df) if offset else scored_df).withColumn(
                "_block", sums
            )
            total = (
                zip_with("_sums", "_block", lambda acc, x: acc + x)
                if offset
                else col("_block")
            )
            scored_df = scored_df.withColumn("_sums", total).drop("_block")
            offset = offset + len(block)
        return scored_df

    def with_probabilities(
        self, rows: DataFrame, tree_counts: dict[str, int]
    ) -> DataFrame:
        """Keep rows whose features are all finite and add the probability of class 1 from the first ``n`` trees.

        ``tree_counts`` maps each output column name to its ``n``. Each tree is traversed once for all columns.
        """

        def sum_block_votes(block: Broadcast, offset: int) -> Column:
            return _vote_sums(
                block,
                [n_trees - offset for n_trees in tree_counts.values()],
                self.features,
            )

        means = {
            name: col("_sums")[i] / n_trees
            for i, (name, n_trees) in enumerate(tree_counts.items())
        }
        rounded = {
            name: F.round(mean, PROBABILITY_DECIMALS) for name, mean in means.items()
        }
        return self._with_sums(rows, sum_block_votes).withColumns(rounded).drop("_sums")

    def with_effects(self, rows: DataFrame) -> DataFrame:
        """Add ``probability`` and its decomposition into ``base`` and one ``<feature>_effect`` per feature.

        The base is the mean root vote. Each change in vote along a decision path is attributed to the split feature.
        Only rows whose features are all finite are kept.
        """
        names = ["probability", "base", *(f"{name}_effect" for name in self.features)]
        means = {name: col("_sums")[i] / self.n_trees for i, name in enumerate(names)}
        means["probability"] = F.round(means["probability"], PROBABILITY_DECIMALS)
        sums_df = self._with_sums(
            rows, lambda block, _: _contribution_sums(block, self.features)
        )
        return sums_df.withColumns(means).drop("_sums")

    def with_probability(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Keep rows whose features are all finite and add the full forest's probability of class 1."""
        return self.with_probabilities(rows, {output_col: self.n_trees})

    def importances(self) -> DataFrame:
        """Return ``(feature, importance)``: the normalized impurity decrease, averaged over trees that reduce impurity.

        A split's decrease in weighted Gini impurity is computed in factored form. Unlike the difference of three
        impurities, this is exactly zero for a split with no gain.
        """
        children = "struct(node.feature AS place, nodes[node.left_child] AS a, nodes[node.right_child] AS b)"
        splits = f"transform(filter(nodes, node -> node.feature IS NOT NULL), node -> {children})"
        size_a, size_b = (
            expr(f"double({child}.negatives) + {child}.positives") for child in "ab"
        )
        contrast = expr(
            "double(a.positives) * b.negatives - double(b.positives) * a.negatives"
        )
        decrease = 2 * contrast * contrast / (size_a * size_b * (size_a + size_b))
        share = try_divide(
            decrease, F.sum(decrease).over(Window.partitionBy("tree_id"))
        )
        shares_df = self.trees.selectExpr("tree_id", f"inline({splits})").select(
            "place", share.alias("share")
        )

        names_df = literal_table(
            self.trees.sparkSession,
            enumerate(self.features),
            "place int, feature string",
        )
        sums_df = names_df.join(
            shares_df.groupBy("place").agg(F.sum("share").alias("share")),
            "place",
            "left",
        )
        n_contributing_trees = rint(F.sum("share").over(Window.partitionBy()))
        return sums_df.select(
            "feature", ratio_or_zero("share", n_contributing_trees).alias("importance")
        )
