"""Exact ranks and running totals that scale to large or skewed groups.

A window function processes each group in a single task. To avoid that, a bounded sample of sort keys provides range
boundaries (fences) that split each large group into contiguous slices. Windows run per slice, and offsets from the
other slices are joined in from a small table with one row per slice. Small groups are not split and use a plain window.

The sort key must be unique within a group, so aggregate ties first. The input is scanned more than once; materialize
it if it is expensive to compute, and pass ``at_most`` if the row count is known.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    collect_list,
    get,
    isnull,
    lead,
    lit,
    min_by,
    row_number,
    sort_array,
    struct,
    substring,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, StringType, StructType

from heartwood.functions.columns import literal_array
from heartwood.operators.tables import with_columns_no_pushdown
from heartwood.session import shuffle_partitions

# Sample one boundary per ROWS_PER_FENCE rows, and split a group only if it gets at least MIN_FENCES boundaries.
ROWS_PER_FENCE = 8192
MIN_FENCES = 8
# Cap the total number of boundaries to bound the size of the broadcast slice table. Larger inputs get larger slices.
BOUNDARIES_PER_PARTITION = 32
MAX_BOUNDARIES = 65_535
# Any value can be sampled as a boundary, so truncate strings to this length to bound the size in bytes as well.
MAX_BOUNDARY_CHARS = 200

SortOrder = Sequence[Column | str]


@dataclass(frozen=True)
class _Slices:
    """Rows with a ``_slice`` index, plus a predicate that is true for groups split into multiple slices."""

    rows: DataFrame
    group: Sequence[str]
    is_cut: Column

    @classmethod
    def cut(
        cls,
        rows: DataFrame,
        group: Sequence[str],
        order: SortOrder,
        at_most: int | None,
    ) -> "_Slices | None":
        """Sample range boundaries and assign each row to a slice. Return None if no group is large enough to split.

        Runs a count unless ``at_most`` gives an upper bound on the row count. The sampling rate decreases as the input
        grows, so the task that collects the sample receives roughly the maximum number of boundaries. Groups are
        identified by hash. A collision only makes two groups share boundaries, which does not affect correctness.
        """
        n_rows = rows.count() if at_most is None else at_most
        if n_rows < ROWS_PER_FENCE * MIN_FENCES:
            return None
        boundary_limit = min(
            MAX_BOUNDARIES,
            BOUNDARIES_PER_PARTITION * shuffle_partitions(rows.sparkSession),
        )
        group_hash = xxhash64(lit(0), *group)
        sort_cols = (F.col(col) if isinstance(col, str) else col for col in order)
        key = struct(
            group_hash.alias("g"),
            *(col.alias(f"k{i}") for i, col in enumerate(sort_cols)),
        )
        keyed = rows.withColumn("_key", key)
        key_hash = xxhash64("_key")
        large_groups = sorted(
            keyed.filter(key_hash % max(ROWS_PER_FENCE, n_rows // boundary_limit) == 0)
            .select(
                _truncate_if_string(F.col("_key"), keyed.schema["_key"].dataType).alias(
                    "_key"
                ),
                key_hash.alias("_draw"),
            )
            .orderBy("_draw")
            .limit(boundary_limit)
            .groupBy("_key.g")
            .agg(
                F.count("*").alias("n"),
                to_json(sort_array(collect_list("_key"))).alias("fences"),
            )
            .filter(F.col("n") >= MIN_FENCES)
            .collect()
        )
        if not large_groups:
            return None
        boundaries = [
            boundary for row in large_groups for boundary in json.loads(row.fences)
        ]
        return cls(
            _assign_range_buckets(keyed, boundaries),
            group,
            group_hash.isin(*(row.g for row in large_groups)),
        )

    def summarise(self, *aggregates: Column) -> DataFrame:
        """Aggregate the groups that were split, returning one row per slice."""
        return (
            self.rows.filter(self.is_cut)
            .groupBy(*self.group, "_slice")
            .agg(*aggregates)
        )

    def attach(
        self, rows: DataFrame, summary_df: DataFrame, values: dict[str, Column]
    ) -> DataFrame:
        """Broadcast join per-slice summary values onto the rows. The values are null for groups that were not split."""
        join_key = struct(*self.group, "_slice")
        lookup_df = summary_df.withColumns(values).select(
            join_key.alias("_slice_key"), *values
        )
        joined = rows.withColumn("_slice_key", join_key).join(
            broadcast(lookup_df), "_slice_key", "left"
        )
        return joined.drop("_slice", "_slice_key")


def _truncate_if_string(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        return struct(
            *(
                _truncate_if_string(value[f.name], f.dataType).alias(f.name)
                for f in data_type
            )
        )
    return (
        substring(value, 1, MAX_BOUNDARY_CHARS)
        if isinstance(data_type, StringType)
        else value
    )


def _assign_range_buckets(df: DataFrame, boundaries: list) -> DataFrame:
    """Replace ``_key`` with ``_slice``, the number of sorted boundaries at or below the key, using binary search."""
    key_type = df.schema["_key"].dataType.simpleString()
    index = F.col("_slice")
    # Cast the key to the exact boundary type up front to avoid a cast in every comparison.
    rows = df.withColumns({"_key": F.col("_key").cast(key_type), "_slice": lit(0)})
    for bit in reversed(range(len(boundaries).bit_length())):
        pivots = literal_array(boundaries[2**bit - 1 :: 2 ** (bit + 1)], key_type)
        rows = rows.withColumn(
            "_slice",
            2 * index + when(get(pivots, index) <= F.col("_key"), 1).otherwise(0),
        )
    # Each step references the previous one twice, so the optimizer must not inline the chain into one expression.
    return with_columns_no_pushdown(rows.drop("_key"), {"_slice": index})


def with_rank(
    rows: DataFrame,
    group: Sequence[str],
    order: SortOrder,
    rank_col: str,
    start: int = 0,
    at_most: int | None = None,
    count: str | None = None,
) -> DataFrame:
    """Number the rows of each group consecutively from ``start``, in ascending order.

    ``count`` optionally names a non-null frequency column. Each row then spans that many ranks and gets the lowest.
    """
    if count is not None:
        min_rank = F.col(f"{count}_through") - F.col(count) + start
        return running_totals(rows, group, order, [count], at_most).select(
            *rows.columns, min_rank.alias(rank_col)
        )

    def row_number_over(*partition_cols: str) -> Column:
        return row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        ).cast("bigint") + (start - 1)

    slices = _Slices.cut(rows, group, order, at_most)
    if slices is None:
        return rows.withColumn(rank_col, row_number_over(*group))
    slice_offset = F.sum("_size").over(
        _preceding_rows_frame(Window.partitionBy(*group).orderBy("_slice"))
    )
    ranked = slices.rows.withColumn(rank_col, row_number_over(*group, "_slice"))
    joined = slices.attach(
        ranked, slices.summarise(F.count("*").alias("_size")), {"_before": slice_offset}
    )
    return joined.withColumn(
        rank_col, F.col(rank_col) + coalesce("_before", lit(0))
    ).drop("_before")


def running_totals(
    rows: DataFrame,
    group: Sequence[str],
    order: SortOrder,
    counts: Sequence[str],
    at_most: int | None = None,
) -> DataFrame:
    """Add per-group running totals, in ascending order, for each non-null count column ``c``.

    ``c_through`` is the cumulative sum including the current row, ``c_total`` is the group total, and ``c_next`` is the
    next row's value, or null. Spark prunes the ones that are unused.
    """
    slices = _Slices.cut(rows, group, order, at_most)
    if slices is None:
        return _window_totals(rows, group, order, counts)

    slice_window = Window.partitionBy(*group).orderBy("_slice")
    aggregates = []
    cross_slice_cols = {}
    adjusted_cols = {}
    for name in counts:
        aggregates += [
            F.sum(name).alias(name),
            min_by(name, struct(*order)).alias(f"_{name}_first"),
        ]
        cross_slice_cols[f"_{name}_through"] = F.sum(name).over(
            _preceding_rows_frame(slice_window)
        )
        cross_slice_cols[f"_{name}_total"] = F.sum(name).over(
            _unbounded_frame(slice_window)
        ) - F.col(name)
        cross_slice_cols[f"_{name}_next"] = lead(f"_{name}_first").over(slice_window)
        for total_col in (f"{name}_through", f"{name}_total"):
            adjusted_cols[total_col] = F.col(total_col) + coalesce(
                f"_{total_col}", lit(0)
            )
        adjusted_cols[f"{name}_next"] = coalesce(f"{name}_next", f"_{name}_next")
    slice_totals = _window_totals(slices.rows, [*group, "_slice"], order, counts)
    joined = slices.attach(
        slice_totals, slices.summarise(*aggregates), cross_slice_cols
    )
    return joined.withColumns(adjusted_cols).drop(*cross_slice_cols)


def median_rows(
    rows: DataFrame,
    group: Sequence[str],
    order: SortOrder,
    count: str,
    at_most: int | None = None,
) -> DataFrame:
    """Return the one or two median rows of each group, weighted by the ``count`` column.

    Slices entirely above or below the median are filtered out first, so most of a large group is never shuffled or sorted.
    """

    def contains_median(offset: Column, size: Column, total: Column) -> Column:
        return (2 * offset <= total) & (2 * (offset + size) >= total)

    size, cumulative, total = (
        F.col(count),
        F.col(f"{count}_through"),
        F.col(f"{count}_total"),
    )
    slices = _Slices.cut(rows, group, order, at_most)
    if slices is None:
        ranked = _window_totals(rows, group, order, [count])
    else:
        slice_window = Window.partitionBy(*group).orderBy("_slice")
        slice_stats = {
            "_before": coalesce(
                F.sum("_size").over(_preceding_rows_frame(slice_window)), lit(0)
            ),
            "_size": F.col("_size"),
            "_total": F.sum("_size").over(_unbounded_frame(slice_window)),
        }
        joined = slices.attach(
            slices.rows, slices.summarise(F.sum(count).alias("_size")), slice_stats
        )
        candidates = joined.filter(
            isnull("_total") | contains_median(*map(F.col, slice_stats))
        )
        ranked = _window_totals(candidates, [*group, "_before"], order, [count])
        cumulative, total = cumulative + coalesce("_before", lit(0)), coalesce(
            "_total", total
        )
    return ranked.filter(contains_median(cumulative - size, size, total)).select(
        rows.columns
    )


def _window_totals(
    rows: DataFrame,
    partition_by: Sequence[str],
    order: SortOrder,
    counts: Sequence[str],
) -> DataFrame:
    window = Window.partitionBy(*partition_by).orderBy(*order)
    totals = {}
    for name in counts:
        totals[f"{name}_through"] = F.sum(name).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        totals[f"{name}_total"] = F.sum(name).over(_unbounded_frame(window))
        totals[f"{name}_next"] = lead(name).over(window)
    return rows.withColumns(totals)


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
