"""A task's rows, encoded once so that split histograms can be computed quickly for many trees.

Tree traversal costs several lookups per row for each level and each candidate feature. Here splits are evaluated on
bitmaps, eight rows per byte, and features with few distinct bin combinations, such as the one-hot flags of a text
column, are bundled and counted as a single code. The counts are identical to those of ``BinnedTree.count``.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from heartwood.models.binned_tree import BINS, BinnedRows, BinnedTree

# A bundle's histogram should fit in the CPU cache and have far fewer entries than there are rows.
MOST_CODES, ROWS_PER_CODE = 512, 128


class _Bundle(NamedTuple):
    """Features dictionary-encoded as one code per row. ``cells`` maps a code to its class, then each feature's bin."""

    features: tuple[int, ...]
    codes: np.ndarray
    cells: np.ndarray

    def joined(self, feature: int, bins: np.ndarray) -> "_Bundle":
        pairs = self.codes.astype(np.intp) * BINS + bins
        is_present = np.bincount(pairs) > 0
        prev_codes, new_bins = np.divmod(np.flatnonzero(is_present), BINS)
        codes = (
            (is_present.cumsum() - 1)
            .astype(np.min_scalar_type(len(new_bins)))
            .take(pairs)
        )
        return _Bundle(
            (*self.features, feature),
            codes,
            np.vstack([self.cells[:, prev_codes], new_bins]),
        )


def _bundles(
    columns: np.ndarray, labels: np.ndarray, n_classes: int, max_codes: int
) -> list[_Bundle]:
    """Greedily add each feature to the previous feature's bundle if it fits, else to one with guaranteed capacity."""
    bundles, index = [
        label_bundle := _Bundle((), labels, np.arange(n_classes)[None])
    ], 0
    for feature, bins in enumerate(columns):
        max_size = max_codes // (int(bins.max()) + 1)
        merged = bundles[index].joined(feature, bins)
        if merged.cells.shape[1] > max_codes:
            index = next(
                (
                    i
                    for i, bundle in enumerate(bundles)
                    if bundle.cells.shape[1] <= max_size
                ),
                len(bundles),
            )
            merged = [*bundles, label_bundle][index].joined(feature, bins)
        bundles[index : index + 1] = [merged]
    return bundles


class BundledRows:
    """Row batches shared by all trees of a forest. Bundling is skipped if there are too few rows per class."""

    def __init__(self, batches: Sequence[BinnedRows], n_classes: int):
        labels = np.concatenate([batch.labels for batch in batches])
        ends = np.cumsum([len(batch.labels) for batch in batches]).tolist()
        self._parts = batches
        self._spans = list(map(slice, [0, *ends], ends))
        self._n_rows = len(labels)
        self._bundles = []
        self._above = {}
        max_codes = min(MOST_CODES, len(labels) // ROWS_PER_CODE)
        if n_classes * BINS <= max_codes:
            self._columns = np.hstack(
                [np.ascontiguousarray(batch.bins.T) for batch in batches]
            )
            self._bundles = _bundles(self._columns, labels, n_classes, max_codes)
            self._bundle_of, self._place_of = np.zeros((2, len(self._columns)), np.intp)
            for bundle_id, (features, _, _) in enumerate(self._bundles):
                self._bundle_of.put(features, bundle_id)
                self._place_of.put(features, 1 + np.arange(len(features)))

    def count(self, tree: BinnedTree) -> np.ndarray:
        """Compute the same histograms as ``tree.count`` over all batches."""
        if not self._bundles or self._is_quicker_to_walk(tree):
            return tree.count(self._parts)
        (n_nodes, n_candidates), node_stride = (
            tree.tried.shape,
            tree.rules.n_classes * BINS,
        )
        counts = np.zeros(n_candidates * n_nodes * node_stride, np.int32)
        bundle_ids = self._bundle_of[tree.tried]
        for bundle_id, code_counts in self._count_codes(
            tree, np.unique(bundle_ids)
        ).items():
            cells, (nodes, candidates) = self._bundles[bundle_id].cells, np.nonzero(
                bundle_ids == bundle_id
            )
            targets = (cells[0] * BINS + cells)[
                self._place_of[tree.tried[nodes, candidates]]
            ]
            targets += ((candidates * n_nodes + nodes) * node_stride)[:, None]
            np.add.at(
                counts, targets.ravel(), code_counts[nodes, : cells.shape[1]].ravel()
            )
        return counts

    def _count_codes(
        self, tree: BinnedTree, bundle_ids: np.ndarray
    ) -> dict[int, np.ndarray]:
        """Count the tree's bootstrap sample by node and code for each of the given bundles."""
        width = max(bundle.cells.shape[1] for bundle in self._bundles)
        slots = self._slots(tree)
        counts = {
            bundle_id: np.zeros((len(tree.tried) + 1) * width, np.int32)
            for bundle_id in bundle_ids
        }
        for batch, span in zip(self._parts, self._spans):
            weights = tree.times_drawn(batch.hashes).astype(np.int32)
            offsets = slots[span].astype(np.intp)
            offsets *= width
            for bundle_id, histogram in counts.items():
                np.add.at(
                    histogram, offsets + self._bundles[bundle_id].codes[span], weights
                )
        return {
            bundle_id: histogram.reshape(-1, width)[1:]
            for bundle_id, histogram in counts.items()
        }

    def _is_quicker_to_walk(self, tree: BinnedTree) -> bool:
        """Return whether plain traversal is cheaper, as with very large trees or many unrelated features.

        Costs are estimated in additions per row.
        """
        sizes = np.array([bundle.cells.shape[1] for bundle in self._bundles])
        bundle_ids = self._bundle_of[tree.tried]
        bundled_cost = (
            len(np.unique(bundle_ids))
            + len(tree.left) / 128
            + 2 * sizes[bundle_ids].sum() / self._n_rows
        )
        return 2.5 * (tree.tried.shape[1] + tree.depth[-1]) < bundled_cost

    def _goes_right(self, feature: int, last_bin: int) -> np.ndarray:
        if (feature, last_bin) not in self._above:
            self._above[feature, last_bin] = np.packbits(
                self._columns[feature] > last_bin
            )
        return self._above[feature, last_bin]

    def _slots(self, tree: BinnedTree) -> np.ndarray:
        """Return the 1-based index of each row's node among the nodes being split, or 0 for any other leaf."""
        n_nodes = len(tree.tried)
        root_mask = np.full((self._n_rows + 7) // 8, 255, np.uint8)
        slot_by_node = {
            node: slot
            for slot, node in enumerate(tree.waiting[:n_nodes].tolist(), start=1)
        }
        left = tree.left.tolist()
        feature = tree.feature.tolist()
        last_bin = tree.last_bin.tolist()
        bit_planes = [np.zeros_like(root_mask) for _ in range(n_nodes.bit_length())]
        stack = [(0, root_mask)]
        while stack:
            node, node_mask = stack.pop()
            if left[node] != node:
                right_mask = node_mask & self._goes_right(feature[node], last_bin[node])
                stack += [
                    (left[node], node_mask ^ right_mask),
                    (left[node] + 1, right_mask),
                ]
            elif slot := slot_by_node.get(node):
                for bit, plane in enumerate(bit_planes):
                    if slot >> bit & 1:
                        plane |= node_mask
        slots = np.zeros(self._n_rows, np.min_scalar_type(n_nodes))
        for plane in reversed(bit_planes):
            slots += slots
            slots += np.unpackbits(plane, count=self._n_rows)
        return slots
