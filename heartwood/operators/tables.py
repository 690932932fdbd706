"""DataFrame helpers for selecting, validating and ordering columns and rows, and for building query plans."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, row_number
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType, StructType

from heartwood.errors import MissingColumnsError
from heartwood.functions.columns import quoted

# Common names for the target column.
TARGET_NAMES = ("target", "output", "heart_disease", "disease", "label")


def require_columns(
    df: DataFrame, columns: Iterable[str], description: str = "The table"
) -> DataFrame:
    """Validate that the required columns exist and return the DataFrame. Does not trigger a Spark job."""
    present = set(df.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise MissingColumnsError(
            f"{description} lacks the required columns: {', '.join(missing)}."
        )
    return df


def align_columns(
    df: DataFrame, columns: Sequence[str], description: str = "The table"
) -> DataFrame:
    """Select exactly the given columns in order, raising if any are missing."""
    return require_columns(df, columns, description).selectExpr(*map(quoted, columns))


def numeric_columns(df: DataFrame, without: Sequence[str] = ()) -> list[str]:
    """Return the names of the numeric columns, in schema order."""
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, NumericType) and f.name not in without
    ]


def floating_columns(df: DataFrame) -> list[str]:
    """Return the names of the floating-point columns, which can contain NaN and infinity."""
    return [
        f.name for f in df.schema if isinstance(f.dataType, (DoubleType, FloatType))
    ]


def string_columns(df: DataFrame, without: Sequence[str] = ()) -> list[str]:
    """Return the names of the string columns, in schema order."""
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, StringType) and f.name not in without
    ]


def detect_target(columns: Sequence[str]) -> str:
    """Return the first column matching ``TARGET_NAMES`` after trimming and lowercasing, or else the first column."""
    return next(
        (name for name in columns if name.strip().lower() in TARGET_NAMES), columns[0]
    )


def split_features_and_target(
    df: DataFrame, key: str, target: str
) -> tuple[DataFrame, DataFrame]:
    """Split into feature and target DataFrames, keeping the join key in both."""
    return df.drop(target), align_columns(df, [key, target])


def preview(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows in key order. Each task keeps only its top ``n``, which avoids a full sort."""
    return df.orderBy(key).limit(n)


def top_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows of each group, or of the whole table, with a 1-based rank in ``rank_col``.

    Spark applies the limit within each task before the shuffle, so even a very large group shuffles few rows per task.
    """
    window = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, row_number().over(window)).where(col(rank_col) <= n)


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, but block predicate pushdown. Use for expensive columns filtered on later.

    The optimizer pushes a filter below a projection by inlining the expressions, which re-evaluates them for every
    predicate. It does not do this for the output of a generator.
    """
    computed = F.struct(*(value.alias(name) for name, value in columns.items()))
    passthrough_cols = [quoted(name) for name in df.columns if name not in columns]
    return df.select(*passthrough_cols, inline(array(computed)))


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which is embedded in the query plan and needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer partitions than the default parallelism, ahead of expensive per-row work.

    A large table already has enough partitions and is returned unchanged, without a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )
