"""A decision tree trained on histograms of class counts per node, feature and bin, so rows can stay distributed."""

import math
from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

import numpy as np

BINS = 32
# Maximum number of histogram cells per tree in one pass. Nodes that don't fit are deferred to the next pass.
PASS_COUNTS = 2**22
# Lookup table from a uniform 16-bit draw to a row's Poisson(1) bootstrap weight.
_POISSON_CDF = np.cumsum([1 / math.e / math.factorial(k) for k in range(12)])
_BOOTSTRAP_COUNTS = np.searchsorted(
    _POISSON_CDF, (np.arange(2**16) + 0.5) / 2**16
).astype(np.uint8)


class BinnedRows(NamedTuple):
    """Each row's 64-bit hash, class label and bin index for every feature."""

    hashes: np.ndarray
    labels: np.ndarray
    bins: np.ndarray


@dataclass(frozen=True)
class TreeParams:
    """Parameters shared by all trees in a forest."""

    n_features: int
    n_classes: int
    depth: int
    leaf_rows: int
    seed: int


def gini(counts: np.ndarray) -> np.ndarray:
    """Return the Gini impurity of each row of class counts."""
    proportions = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return (proportions * (1 - proportions)).sum(axis=1)


def gini_gain(left: np.ndarray, right: np.ndarray, axis: int) -> np.ndarray:
    """Return each split's impurity decrease from class counts along ``axis``. Equal proportions give exactly 0."""
    n_left = left.sum(axis, keepdims=True, dtype=float)
    n_right = right.sum(axis, keepdims=True, dtype=float)
    distance = np.square(
        left / np.maximum(n_left, 1) - right / np.maximum(n_right, 1)
    ).sum(axis)
    return distance * (n_left * n_right / np.maximum(n_left + n_right, 1) ** 2).squeeze(
        axis
    )


@dataclass(frozen=True)
class BinnedTree:
    """An array-backed tree. Parents precede children, the right child is ``left + 1``, and leaves point to themselves.

    A row goes right if its bin for ``feature`` exceeds ``last_bin``. ``waiting`` is the queue of leaves that may still
    be split, and ``tried`` holds the candidate features sampled for those that the next pass will evaluate.
    """

    rules: TreeParams
    number: int
    depth: np.ndarray
    feature: np.ndarray
    last_bin: np.ndarray
    left: np.ndarray
    counts: np.ndarray
    waiting: np.ndarray
    tried: np.ndarray | None = None

    @classmethod
    def root(cls, params: TreeParams, tree_id: int) -> "BinnedTree":
        """Create an untrained tree with only a root node."""
        zero = np.zeros(1, np.int64)
        counts = np.zeros((1, params.n_classes), np.int64)
        return cls(
            params, tree_id, zero, zero, np.full(1, BINS, np.uint8), zero, counts, zero
        )._with_tries()

    def state(self) -> dict:
        """Return all fields except ``rules`` as a dict of plain values."""
        return {
            name: value
            for name, value in vars(self).items()
            if name not in ("rules", "_multiplier")
        }

    def _random(self, *stream_ids: int) -> np.random.Generator:
        return np.random.default_rng(
            [self.rules.seed % 2**64, self.number, *stream_ids]
        )

    def _with_tries(self) -> "BinnedTree":
        n_features = self.rules.n_features
        n_candidates = math.isqrt(self.rules.n_features)
        nodes = self.waiting[
            : max(1, PASS_COUNTS // (n_candidates * self.rules.n_classes * BINS))
        ]
        rng = self._random(1, *nodes[:1])
        return replace(
            self,
            tried=np.array(
                [rng.choice(n_features, n_candidates, replace=False) for _ in nodes]
            ),
        )

    @cached_property
    def _multiplier(self) -> np.uint64:
        return self._random(2).integers(2**64, dtype=np.uint64) | np.uint64(1)

    def times_drawn(self, hashes: np.ndarray) -> np.ndarray:
        """Return each row's bootstrap weight: the number of times it appears in this tree's sample."""
        draws = hashes * self._multiplier
        draws >>= 48
        return _BOOTSTRAP_COUNTS.take(draws.view(np.int64), mode="wrap")

    def count(self, chunks: Iterable[BinnedRows]) -> np.ndarray:
        """Build bootstrap-weighted histograms by candidate feature, node, class and bin, additive across chunks."""
        n_nodes, n_candidates = self.tried.shape
        # Rows in any other leaf are counted in a dummy slot, which is cheaper than filtering them out.
        node_to_slot = np.full(len(self.left), n_nodes)
        candidates = np.pad(self.tried, ((0, 1), (0, 0))).T.copy()
        node_to_slot[self.waiting[:n_nodes]] = np.arange(n_nodes)
        counts = np.zeros(
            (n_candidates, n_nodes + 1, self.rules.n_classes, BINS), np.int32
        )
        for hashes, labels, bins in chunks:
            weights = self.times_drawn(hashes)
            rows = np.flatnonzero(weights > 0)
            weights = weights.take(rows).astype(np.int32)
            offsets = rows * bins.shape[1]
            node = np.zeros(1, np.int64)
            for _ in range(self.depth[-1]):
                node = self.left.take(node) + (
                    bins.take(offsets + self.feature.take(node))
                    > self.last_bin.take(node)
                )
            slots = node_to_slot.take(node)
            cells = (slots * self.rules.n_classes + labels.take(rows)) * BINS
            for features, histogram in zip(
                candidates, counts.reshape(n_candidates, -1)
            ):
                np.add.at(
                    histogram,
                    cells + bins.take(offsets + features.take(slots)),
                    weights,
                )
        return counts[:, :n_nodes].ravel()

    def split(self, histograms: np.ndarray) -> "BinnedTree":
        """Return a new tree with each evaluated node's best split applied, if it reduces impurity.

        ``histograms`` must be aggregated over all rows.
        """
        params, (n_nodes, n_candidates) = self.rules, self.tried.shape
        left = (
            histograms.reshape(n_candidates, n_nodes, params.n_classes, BINS)
            .swapaxes(0, 1)
            .cumsum(axis=3)
        )
        right = left[..., -1:] - left
        nodes = self.waiting[:n_nodes]
        is_valid = np.minimum(left.sum(axis=2), right.sum(axis=2)) >= params.leaf_rows
        gains = (gini_gain(left, right, axis=2) * is_valid).reshape(n_nodes, -1)
        slots = np.flatnonzero(
            (gains.max(axis=1) > 0) & (self.depth[nodes] < params.depth)
        )
        best_candidate, best_bin = np.divmod(gains.argmax(axis=1)[slots], BINS)
        counts = np.hstack(
            [c[slots, best_candidate, :, best_bin] for c in (left, right)]
        ).reshape(-1, params.n_classes)
        parents = nodes[slots]
        children = len(self.left) + np.arange(len(counts))
        depth = np.repeat(self.depth[parents] + 1, 2)
        new_tree = replace(
            self,
            depth=np.append(self.depth, depth),
            feature=np.append(self.feature, np.zeros_like(children)),
            last_bin=np.append(self.last_bin, np.full(len(children), BINS, np.uint8)),
            left=np.append(self.left, children),
            counts=np.vstack([self.counts, counts]),
            waiting=np.append(
                self.waiting[n_nodes:],
                children[(depth < params.depth) & (gini(counts) > 0)],
            ),
        )
        new_tree.counts[nodes], new_tree.left[parents] = (
            left[:, 0, :, -1],
            children[::2],
        )
        new_tree.feature[parents], new_tree.last_bin[parents] = (
            self.tried[slots, best_candidate],
            best_bin,
        )
        return new_tree._with_tries()

    def deciding_nodes(self) -> np.ndarray:
        """Return a mask of the nodes whose subtree predicts more than one class. The rest can be pruned to leaves."""
        predicted = self.counts.argmax(axis=1)
        keep_split = np.zeros(len(self.left), bool)
        internal_nodes = np.flatnonzero(self.left != np.arange(len(self.left)))
        for depth in reversed(range(self.depth[-1])):
            nodes = internal_nodes[self.depth[internal_nodes] == depth]
            left = self.left[nodes]
            keep_split[nodes] = (
                keep_split[left]
                | keep_split[left + 1]
                | (predicted[left] != predicted[left + 1])
            )
        return keep_split
