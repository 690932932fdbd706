"""Data profiling: table shape, missing values, class balance, level frequencies and distinct counts."""

from collections.abc import Sequence
from functools import reduce
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    posexplode,
    struct,
    when,
)

from heartwood.functions.columns import array_of, column, literal_array, quoted
from heartwood.functions.numeric import finite, is_finite, sum_or_zero
from heartwood.operators.tables import literal_table, floating_columns, require_columns


def table_shape(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``n_rows`` and ``n_columns`` for the whole table, or per group if ``by`` is given."""
    return df.groupBy(*by).agg(
        count("*").alias("n_rows"), lit(len(df.columns) - len(by)).alias("n_columns")
    )


def missing_value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``(column_no, column_name, cells, nulls, non_finite)`` per column, numbered from 1, in a single pass."""
    require_columns(df, columns)

    def count_non_finite(name: str) -> Column:
        return (
            count_if(~is_finite(column(name)))
            if name in floating_columns(df)
            else lit(0).cast("bigint")
        )

    column_stats = [
        struct(
            lit(c).alias("name"),
            count(quoted(c)).alias("filled"),
            count_non_finite(c).alias("non_finite"),
        )
        for c in columns
    ]
    stats_df = df.agg(count("*").alias("cells"), array(*column_stats).alias("tallies"))
    return stats_df.select("cells", posexplode("tallies")).selectExpr(
        "pos + 1 AS column_no",
        "col.name AS column_name",
        "cells",
        "cells - col.filled AS nulls",
        "col.non_finite",
    )


def _count_where(condition: Column, weight_col: str | None) -> Column:
    """Build an aggregate that counts rows matching the condition, weighted by ``weight_col`` if given."""
    return (
        sum_or_zero(when(condition, column(weight_col)))
        if weight_col
        else count_if(condition)
    )


def class_proportions(
    df: DataFrame, label: str, weight_col: str | None = None
) -> DataFrame:
    """Return each non-null label value with its count ``n`` and its ``share`` of the labelled rows."""
    is_labelled = column(label).isNotNull()
    counts = (
        df.filter(is_labelled)
        .groupBy(column(label))
        .agg(_count_where(is_labelled, weight_col).alias("n"))
    )
    return counts.withColumn("share", col("n") / counts.agg(F.sum("n")).scalar())


def level_counts(
    df: DataFrame,
    columns: Sequence[str],
    levels: Sequence[str],
    weight_col: str | None = None,
) -> DataFrame:
    """Count each given level in each column as ``(column_name, level, level_no, n)``, including zero counts."""
    counts = [
        struct(
            lit(name).alias("column_name"),
            lit(level).alias("level"),
            lit(level_no).alias("level_no"),
            _count_where(column(name).cast("string") == level, weight_col).alias("n"),
        )
        for name in columns
        for level_no, level in enumerate(levels, start=1)
    ]
    return (
        require_columns(df, columns)
        .agg(array(*counts).alias("counts"))
        .select(inline("counts"))
    )


def distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact ``n_values``, ``n_distinct`` and ``top_count`` (frequency of the mode) for columns of any type."""
    require_columns(df, columns)
    columns_by_type: dict[str, list[str]] = {}
    for name in columns:
        columns_by_type.setdefault(df.schema[name].dataType.simpleString(), []).append(
            name
        )

    def count_values(data_type: str, names: list[str]) -> DataFrame:
        value = finite(col("col")) if names[0] in floating_columns(df) else col("col")
        unpivoted = df.select(posexplode(array_of(names, data_type))).filter(
            value.isNotNull()
        )
        column_name = literal_array(names, "string")[col("pos")].alias("column_name")
        return unpivoted.groupBy("pos", "col").count().select(column_name, "count")

    zero_counts = literal_table(
        df.sparkSession, [(name, 0) for name in columns], "column_name string, n bigint"
    )
    all_counts = reduce(
        DataFrame.union, starmap(count_values, columns_by_type.items()), zero_counts
    )
    return all_counts.groupBy("column_name").agg(
        F.sum("n").alias("n_values"),
        count_if(col("n") > 0).alias("n_distinct"),
        F.max("n").alias("top_count"),
    )
