"""Histograms and Gaussian kernel density estimates of weighted values ``(feature, number, n)``, such as value counts.

Both need each feature's ``Extent`` first, so the input is scanned twice.
"""

import math
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, isnotnull, lit, try_divide, when

from heartwood.functions.columns import map_lookup
from heartwood.functions.numeric import bucket_index
from heartwood.operators.tables import literal_table

# Beyond this many bandwidths the Gaussian kernel underflows to zero in doubles, so skipping those terms is lossless.
KERNEL_CUTOFF = 39.0
# Pooling values at their cell's mean, at this resolution, changes a density curve by well under 1% of its peak.
CELLS_PER_BANDWIDTH = 64


class Extent(NamedTuple):
    """The count, minimum, maximum and mean of a feature."""

    n: int
    lowest: float
    highest: float
    mean: float

    def edges(self, n_bins: int) -> list[float]:
        """Return equal-width bin edges over the range. A constant feature gets a range of width 1 around its value."""
        margin = 0.5 if self.lowest == self.highest else 0.0
        lower = self.lowest - margin
        upper = self.highest + margin
        return [i * ((upper - lower) / n_bins) + lower for i in range(n_bins)] + [upper]


def _weighted_mean() -> Column:
    return expr("sum(n * number) / sum(n)")


def compute_extents(df: DataFrame) -> dict[str, Extent]:
    """Compute the extent of each feature that has non-null values."""
    stats_df = (
        df.filter(isnotnull("number"))
        .groupBy("feature")
        .agg(F.sum("n"), F.min("number"), F.max("number"), _weighted_mean())
    )
    return {feature: Extent(*stats) for feature, *stats in stats_df.collect()}


def histogram(
    df: DataFrame,
    extents: Mapping[str, Extent],
    n_bins: int = 20,
    outer_bins: bool = False,
) -> DataFrame:
    """Return ``(feature, bin_no, lower_edge, upper_edge, n)`` for every bin, including empty ones.

    Each bin includes its lower edge, and the last also includes its upper edge. ``outer_bins`` adds an underflow bin
    (-1) and an overflow bin (``n_bins``), for use when the extents were computed on different data.
    """
    number = col("number")
    bin_no = lit(None).cast("int")
    empty_bins = []
    for feature, extent in extents.items():
        edges = extent.edges(n_bins)
        feature_bin = when(number > edges[-1], n_bins).otherwise(
            bucket_index(number, edges[:-1]) - 1
        )
        bin_no = when(col("feature") == feature, feature_bin).otherwise(bin_no)
        empty_bins += [(feature, i, edges[i], edges[i + 1], 0) for i in range(n_bins)]
        if outer_bins:
            empty_bins += [
                (feature, -1, None, edges[0], 0),
                (feature, n_bins, edges[-1], None, 0),
            ]

    schema = (
        "feature string, bin_no int, lower_edge double, upper_edge double, n bigint"
    )
    valid_df = df.filter(number.isNotNull() & col("feature").isin(*extents))
    binned_df = valid_df.select("feature", bin_no.alias("bin_no"), "n")
    return (
        literal_table(df.sparkSession, empty_bins, schema)
        .unionByName(binned_df, allowMissingColumns=True)
        .groupBy("feature", "bin_no")
        .agg(
            F.max("lower_edge").alias("lower_edge"),
            F.max("upper_edge").alias("upper_edge"),
            F.sum("n").alias("n"),
        )
    )


def scott_bandwidths(df: DataFrame, extents: Mapping[str, Extent]) -> dict[str, float]:
    """Return each non-constant feature's bandwidth by Scott's rule: sample standard deviation times ``n ** (-1/5)``."""
    non_constant = {
        feature: extent
        for feature, extent in extents.items()
        if extent.lowest < extent.highest
    }
    means = {feature: extent.mean for feature, extent in non_constant.items()}
    deviation = col("number") - map_lookup(col("feature"), means, "string", "double")
    sum_squares = dict(
        df.groupBy("feature").agg(F.sum(col("n") * deviation * deviation)).collect()
    )
    return {
        feature: math.sqrt(sum_squares[feature] / (e.n - 1)) * e.n**-0.2
        for feature, e in non_constant.items()
    }


def density_curve(
    df: DataFrame,
    extents: Mapping[str, Extent],
    n_points: int = 200,
    pooled: bool = False,
) -> DataFrame:
    """Return ``(feature, point_no, x, density)`` on an evenly spaced grid over each non-constant feature's range.

    Each value contributes to the grid points within the kernel cutoff, and contributions are summed before the shuffle.
    With ``pooled``, values are pre-aggregated into narrow cells, which bounds that work regardless of cardinality.
    """
    bandwidths = scott_bandwidths(df, extents)
    params = {
        "total": {feature: extents[feature].n for feature in bandwidths},
        "lowest": {feature: extents[feature].lowest for feature in bandwidths},
        "span": {
            feature: extents[feature].highest - extents[feature].lowest
            for feature in bandwidths
        },
        "h": bandwidths,
    }
    param_cols = {
        name: map_lookup(col("feature"), mapping, "string", "double")
        for name, mapping in params.items()
    }
    values_df = df.filter(isnotnull("number") & col("feature").isin(*bandwidths))
    if pooled:
        cell = floor(
            try_divide(col("number") - param_cols["lowest"], param_cols["h"])
            * CELLS_PER_BANDWIDTH
        )
        values_df = values_df.groupBy("feature", cell).agg(
            _weighted_mean().alias("number"), F.sum("n").alias("n")
        )

    last_index = n_points - 1
    start_index = f"greatest(0, try_cast((number - {KERNEL_CUTOFF} * h - lowest) / span * {last_index} AS int))"
    end_index = f"least({last_index}, try_cast((number + {KERNEL_CUTOFF} * h - lowest) / span * {last_index} + 1 AS int))"
    x = f"lowest + point_no * span / {last_index}"
    contributions_df = (
        values_df.withColumns(param_cols)
        .selectExpr("*", f"explode(sequence({start_index}, {end_index})) AS point_no")
        .selectExpr("*", f"try_divide({x} - number, h) AS z")
        .selectExpr(
            "feature",
            "point_no",
            "try_divide(n * exp(-z * z / 2), total * h * sqrt(2 * pi())) AS density",
        )
    )
    grid_df = (
        literal_table(df.sparkSession, zip(bandwidths), "feature string")
        .withColumns(param_cols)
        .selectExpr("*", f"explode(sequence(0, {last_index})) AS point_no")
        .selectExpr("feature", "point_no", f"{x} AS x", "0D AS density")
    )
    grouped = grid_df.unionByName(contributions_df, allowMissingColumns=True).groupBy(
        "feature", "point_no"
    )
    return grouped.agg(F.max("x").alias("x"), F.sum("density").alias("density"))
