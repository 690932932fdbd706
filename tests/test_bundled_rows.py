"""Tests for BundledRows histograms against those computed by tree traversal."""

import numpy as np
import pytest

from heartwood.models.binned_tree import BINS, BinnedRows, BinnedTree, TreeParams
from heartwood.models.bundled_rows import BundledRows


def make_random_partitions(
    n_rows: int, n_numeric: int, n_classes: int
) -> list[BinnedRows]:
    """Generate three partitions with numeric features, a constant, a low-cardinality code and 12 one-hot columns."""
    rng = np.random.default_rng(0)
    numeric_bins = rng.integers(0, [BINS] * n_numeric + [1, 3], (n_rows, n_numeric + 2))
    bins = np.hstack(
        [numeric_bins, rng.integers(13, size=(n_rows, 1)) == np.arange(12)]
    ).astype(np.uint8)
    labels = (
        (numeric_bins[:, 0] + rng.integers(20, size=n_rows)) * n_classes // (BINS + 20)
    )
    hashes = rng.integers(2**64, size=n_rows, dtype=np.uint64)
    return list(
        map(BinnedRows, *(np.array_split(field, 3) for field in (hashes, labels, bins)))
    )


@pytest.mark.parametrize(
    ("n_rows", "n_numbers", "n_classes", "depth"),
    [(70_003, 4, 3, 13), (20_001, 40, 2, 6), (9000, 2, 40, 4), (5, 2, 2, 3)],
)
def test_counts_match_tree_traversal(n_rows, n_numbers, n_classes, depth):
    partitions = make_random_partitions(n_rows, n_numbers, n_classes)
    rows = BundledRows(partitions, n_classes)
    tree = BinnedTree.root(TreeParams(n_numbers + 14, n_classes, depth, 1, 42), 0)
    while len(tree.waiting):
        counts = rows.count(tree)
        assert np.array_equal(counts, tree.count(partitions))
        tree = tree.split(counts)


def test_counts_large_input_without_tree_traversal(monkeypatch):
    monkeypatch.setattr(
        BinnedTree,
        "count",
        lambda *_: pytest.fail("This looks up every row at every level."),
    )
    rows = BundledRows(make_random_partitions(70_003, 4, 3), 3)
    tree = BinnedTree.root(TreeParams(18, 3, 8, 1, 42), 0)
    while len(tree.waiting):
        tree = tree.split(rows.count(tree))
    assert tree.depth.max() == 8
