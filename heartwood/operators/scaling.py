"""Standard scaling of columns using the mean and population standard deviation.

Spark ML's scaler uses the sample standard deviation and works on vectors, so one missing value would invalidate a row.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, lit, stddev_pop, struct, try_divide, when

from heartwood.functions.columns import column
from heartwood.functions.numeric import finite
from heartwood.operators.tables import require_columns
from heartwood.storage import read_json, write_json


def mean_and_scale(col: Column) -> tuple[Column, Column]:
    """Return mean and population standard deviation aggregates. A constant column gets its exact value and scale 1."""
    is_constant = F.min(col) == F.max(col)
    return when(is_constant, F.min(col)).otherwise(avg(col)), when(
        is_constant, 1.0
    ).otherwise(stddev_pop(col))


@dataclass(frozen=True)
class Scaler:
    """A standard scaler holding each column's mean and scale. Both are None for a column with no finite values."""

    means: dict[str, float | None]
    scales: dict[str, float | None]

    @classmethod
    def fit(cls, rows: DataFrame, columns: Sequence[str]) -> "Scaler":
        """Compute the mean and scale of each column's finite values in a single pass."""
        require_columns(rows, columns)
        moments = rows.agg(
            *(struct(*mean_and_scale(finite(column(name)))) for name in columns)
        ).first()
        means, scales = zip(*moments)
        return cls(dict(zip(columns, means)), dict(zip(columns, scales)))

    def scaled_columns(self) -> dict[str, Column]:
        """Return ``(x - mean) / scale`` for each fitted column. Missing and non-finite values become null."""
        return {
            name: try_divide(finite(column(name)) - lit(mean), lit(self.scales[name]))
            for name, mean in self.means.items()
        }

    def transform(self, rows: DataFrame) -> DataFrame:
        """Replace the fitted columns with their scaled values, leaving other columns unchanged."""
        return require_columns(rows, self.means).withColumns(self.scaled_columns())

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the fitted statistics to a JSON file."""
        write_json(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Scaler":
        """Load a saved scaler from a JSON file."""
        return cls(**read_json(spark, path, "the saved scaler"))
