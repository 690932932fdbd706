"""Pairwise Pearson correlations, each computed over the rows where both columns have a value.

Spark ML's correlation matrix doesn't support pairwise deletion of missing values, and one ``corr`` per pair makes an
aggregate too wide for efficient code generation. Instead, each task reduces its partition to a small matrix of centred
moments with NumPy, and Spark merges the partial results.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, rint, try_divide, when

from heartwood.functions.columns import literal_array, quoted
from heartwood.functions.numeric import clamp, finite
from heartwood.operators.tables import require_columns


class _Moments(NamedTuple):
    """Pairwise moment matrices. Entry ``[a, b]`` describes column a over the rows where both a and b have a value."""

    n: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray


def _batch_moments(values: np.ndarray) -> _Moments:
    """Compute the moments of a ``(columns, rows)`` array, grouping columns that share a missing-value mask."""
    is_finite = np.isfinite(values)
    columns_by_mask: dict[bytes, list[int]] = {}
    for index, mask in enumerate(is_finite):
        columns_by_mask.setdefault(mask.tobytes(), []).append(index)

    n, mean, squares, products = (
        np.zeros((len(values), len(values))) for _ in _Moments._fields
    )
    for indices in columns_by_mask.values():
        pair_mask = is_finite & is_finite[indices[0]]
        count = pair_mask.sum(axis=1, keepdims=True)
        # Shifting by one of the column's own values keeps the centred moments of a constant column exactly zero.
        origin = np.where(
            count > 0,
            np.take_along_axis(values, pair_mask.argmax(axis=1, keepdims=True), axis=1),
            0.0,
        )
        offsets = np.where(pair_mask, values - origin, 0.0)
        mean_offset = offsets.sum(axis=1, keepdims=True) / np.maximum(count, 1)
        centred = np.where(pair_mask, offsets - mean_offset, 0.0)
        n[:, indices], mean[:, indices] = count, origin + mean_offset
        squares[:, indices] = np.einsum("ar,ar->a", centred, centred)[:, None]
        products[:, indices] = np.einsum("ar,br->ab", centred, centred[indices])
    # Each cross product is computed twice. Keep the more accurate one, whose second column was centred closer to its
    # pairwise mean.
    centring_error = np.abs(mean - np.diag(mean)[:, None]) * np.sqrt(squares.T)
    return _Moments(
        n,
        mean,
        squares,
        np.where(centring_error.T <= centring_error, products, products.T),
    )


def _merge_moments(left: _Moments, right: _Moments) -> _Moments:
    """Merge the moments of two sets of rows (Chan, Golub and LeVeque, 1979)."""
    n = left.n + right.n
    right_weight = right.n / np.maximum(n, 1)
    delta = right.mean - left.mean
    weighted_delta = delta * left.n * right_weight
    return _Moments(
        n,
        left.mean + delta * right_weight,
        left.squares + right.squares + weighted_delta * delta,
        left.products + right.products + weighted_delta * delta.T,
    )


_PARTIAL_SCHEMA = "a long, b long, n long, mean_a double, mean_b double, aa double, bb double, ab double"


def _partition_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    matrices = (
        np.array([col.to_numpy(zero_copy_only=False) for col in batch.columns])
        for batch in batches
    )
    moments = (_batch_moments(values) for values in matrices if values.size)
    with np.errstate(all="ignore"):
        first = next(moments, None)
        if first is None:
            return
        n, mean, squares, products = reduce(_merge_moments, moments, first)
    a, b = np.triu_indices(len(n))
    columns = [
        a,
        b,
        n[a, b].astype(np.int64),
        mean[a, b],
        mean[b, a],
        squares[a, b],
        squares[b, a],
        products[a, b],
    ]
    yield pa.record_batch(
        columns, names=["a", "b", "n", "mean_a", "mean_b", "aa", "bb", "ab"]
    )


def _merge_partials(partials_df: DataFrame) -> DataFrame:
    """Merge partial moments, one row per column pair and partition, into ``(a, b, n, r)``."""
    window = Window.partitionBy("a", "b")
    n = F.col("n")
    mean_cols = ("mean_a", "mean_b")
    # Shift the partial means by their minimum first, so that those of a constant column become exactly zero.
    offsets = {name: F.col(name) - F.min(name).over(window) for name in mean_cols}
    means = {
        name: try_divide(F.sum(n * F.col(name)).over(window), F.sum(n).over(window))
        for name in mean_cols
    }
    centred_df = partials_df.withColumns(offsets).withColumns(
        {name: F.col(name) - means[name] for name in mean_cols}
    )
    products = expr("sum(ab + n * mean_a * mean_b)")
    denominator = expr(
        "sqrt(sum(aa + n * mean_a * mean_a)) * sqrt(sum(bb + n * mean_b * mean_b))"
    )
    r = clamp(finite(try_divide(products, denominator)), -1.0, 1.0)
    on_diagonal = F.col("a") == F.col("b")
    return centred_df.groupBy("a", "b").agg(
        F.sum(n).alias("n"), when(on_diagonal, rint(r)).otherwise(r).alias("r")
    )


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``(column_a, column_b, n, r)`` for every ordered pair of columns in one pass.

    NaN and infinities are treated as missing. ``r`` is null if either column is constant over the pair's ``n`` rows.
    """
    numeric_df = require_columns(df, columns).selectExpr(
        *(
            f"double({quoted(name)}) AS column_{index}"
            for index, name in enumerate(columns)
        )
    )
    all_pairs_df = df.sparkSession.range(len(columns), numPartitions=1).selectExpr(
        "id AS a", f"explode(sequence(id, {len(columns) - 1})) AS b", "0L AS n"
    )
    partials_df = numeric_df.mapInArrow(_partition_moments, _PARTIAL_SCHEMA).filter(
        "n > 0"
    )
    upper_df = _merge_partials(
        partials_df.unionByName(all_pairs_df, allowMissingColumns=True)
    )
    symmetric_df = upper_df.selectExpr(
        "explode(array_distinct(array(array(a, b), array(b, a)))) AS sides", "n", "r"
    )
    name_a, name_b = (
        literal_array(columns, "string")[F.col("sides")[side]] for side in (0, 1)
    )
    return symmetric_df.select(
        name_a.alias("column_a"), name_b.alias("column_b"), "n", "r"
    )
