"""Missing value imputation, using the median for numeric columns and the mode for string columns."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from heartwood.functions.columns import column, map_lookup
from heartwood.functions.numeric import finite, sum_or_zero
from heartwood.operators.frequencies import text_mode, medians, value_counts
from heartwood.operators.tables import literal_table, require_columns
from heartwood.storage import materialize, read_json, write_json


def compute_fill_values(
    counts_df: DataFrame,
    numeric_cols: Sequence[str],
    texts: Sequence[str],
    at_most: int | None = None,
) -> DataFrame:
    """Compute ``(feature, gaps, fill_number, fill_text)`` per feature from value counts of up to ``at_most`` rows."""
    placeholder_rows = [(name, None) for name in (*numeric_cols, *texts)]
    medians_df = literal_table(
        counts_df.sparkSession, placeholder_rows, "feature string, median double"
    )
    medians_df = (
        medians_df.union(medians(counts_df, at_most=at_most))
        if numeric_cols
        else medians_df
    )
    combined_df = counts_df.unionByName(medians_df, allowMissingColumns=True)
    return combined_df.groupBy("feature").agg(
        sum_or_zero(when(isnull("number") & isnull("text"), col("n"))).alias("gaps"),
        F.max("median").alias("fill_number"),
        text_mode().alias("fill_text"),
    )


@dataclass(frozen=True)
class Imputer:
    """A median/mode imputer. A column with no valid values has a fill value of None, so its nulls are left unfilled."""

    medians: dict[str, float | None]
    modes: dict[str, str | None]

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        numeric_cols: Sequence[str] = (),
        texts: Sequence[str] = (),
    ) -> "Imputer":
        """Fit the imputer in one pass over the rows."""
        require_columns(rows, [*numeric_cols, *texts])
        return cls.from_counts(
            materialize(value_counts(rows, numeric_cols, texts)), numeric_cols, texts
        )

    @classmethod
    def from_counts(
        cls,
        counts_df: DataFrame,
        numeric_cols: Sequence[str],
        texts: Sequence[str],
        at_most: int | None = None,
    ) -> "Imputer":
        """Fit the imputer from precomputed value counts."""
        stats = {
            row.feature: row
            for row in compute_fill_values(
                counts_df, numeric_cols, texts, at_most
            ).collect()
        }
        return cls(
            medians={name: stats[name].fill_number for name in numeric_cols},
            modes={name: stats[name].fill_text for name in texts},
        )

    def transform(self, rows: DataFrame) -> DataFrame:
        """Impute nulls, NaN and infinities. Numeric columns are cast to double."""
        require_columns(rows, [*self.medians, *self.modes])
        imputed_cols = {
            name: coalesce(finite(column(name)), lit(median))
            for name, median in self.medians.items()
        }
        imputed_cols |= {
            name: coalesce(column(name), lit(mode)) for name, mode in self.modes.items()
        }
        return rows.withColumns(imputed_cols)

    def fill_text_counts(self, df: DataFrame) -> DataFrame:
        """Impute missing strings directly in a value counts table, to avoid another pass over the imputed rows."""
        return df.withColumn(
            "text",
            coalesce(
                "text", map_lookup(col("feature"), self.modes, "string", "string")
            ),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the fill values to a JSON file."""
        write_json(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Imputer":
        """Load a saved imputer."""
        return cls(**read_json(spark, path, "the saved fills"))
