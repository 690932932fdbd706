"""Value counts, and the exact medians and modes derived from them.

Counting comes first because it allows partial aggregation before the shuffle: even a heavily skewed value produces only
one row per task.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    nanvl,
    negative,
    posexplode,
    struct,
    when,
)

from heartwood.functions.columns import column, literal_array
from heartwood.functions.numeric import finite
from heartwood.operators.ordered import median_rows


def value_counts(
    df: DataFrame,
    numeric_cols: Sequence[str] = (),
    texts: Sequence[str] = (),
    by: Sequence[str] = (),
) -> DataFrame:
    """Count each value of each column in one scan, returning ``(*by, feature, number, text, n)``.

    The value is in ``number`` or ``text``, depending on the column type. Both are null in the row that counts missing
    values, which for numeric columns include NaN and infinities.
    """
    padding = [lit(None).cast("string")] * len(numeric_cols)
    exploded = posexplode(
        array(*padding, *(column(name).cast("string") for name in texts))
    ).alias("_place", "_text")
    number = lit(math.nan)
    for index, name in enumerate(numeric_cols):
        number = when(col("_place") == index, finite(column(name))).otherwise(number)
    # Null grouping keys prevent Spark from using its fast hash map, so encode nulls with NaN and a flag while counting.
    keys = {
        "_number": coalesce(number, lit(math.nan)),
        "_filled": coalesce("_text", lit("")),
    }
    unpivoted_df = df.select("*", exploded).withColumns(
        {**keys, "_has_text": isnotnull("_text")}
    )
    counts_df = unpivoted_df.groupBy(*by, "_place", *keys, "_has_text").agg(
        count("*").alias("n")
    )
    return counts_df.select(
        *by,
        literal_array([*numeric_cols, *texts], "string")[col("_place")].alias(
            "feature"
        ),
        nanvl("_number", lit(None)).alias("number"),
        when(col("_has_text"), col("_filled")).alias("text"),
        "n",
    )


def medians(
    counts_df: DataFrame, by: Sequence[str] = (), at_most: int | None = None
) -> DataFrame:
    """Compute the exact ``median`` of each non-empty numeric feature, averaging the middle two for an even count."""
    group_cols = [*by, "feature"]
    middle_df = median_rows(
        counts_df.filter(isnotnull("number")).drop("text"),
        group_cols,
        ["number"],
        "n",
        at_most,
    )
    return middle_df.groupBy(*group_cols).agg(
        (F.min("number") / 2 + F.max("number") / 2).alias("median")
    )


def text_mode() -> Column:
    """Return an aggregate for the mode of ``text`` over value counts. Ties go to the smallest value by code point."""
    return F.min(when(isnotnull("text"), struct(negative("n"), "text")))["text"]
