"""Label encoding: replace each string with its rank among the column's distinct values, in code point order.

Free-text columns have unbounded cardinality, so the vocabulary is a DataFrame rather than an in-memory list.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, raise_error

from heartwood.errors import MissingArtifactError
from heartwood.functions.columns import column, map_lookup
from heartwood.operators.frequencies import value_counts
from heartwood.operators.joins import lookup_join
from heartwood.operators.ordered import with_rank
from heartwood.operators.tables import align_columns, literal_table, require_columns
from heartwood.storage import (
    join_path,
    materialize,
    read_json,
    require_path,
    write_json,
    write_table,
)

# Nulls that remain at encoding time are treated as a separate category with this value.
NULL_PLACEHOLDER = "nan"
# Columns with up to this many categories are mapped with an inline expression; larger vocabularies use a join.
INLINE_VALUES = 64

VOCABULARY_SCHEMA = "feature string, category_value string, code bigint, n bigint"


def with_class_codes(
    rows: DataFrame, label_col: str, classes: DataFrame, output_col: str
) -> DataFrame:
    """Add each label's zero-based rank among the distinct ``class_value`` of ``classes``, or -1 if null or unknown."""
    codes_df = with_rank(
        classes.selectExpr("class_value AS _class"), [], ["_class"], "_code"
    )
    encoded_df = lookup_join(
        rows.withColumn("_class", column(label_col)), codes_df, ["_class"]
    )
    return encoded_df.withColumn(output_col, coalesce("_code", lit(-1))).drop(
        "_class", "_code"
    )


@dataclass(frozen=True)
class LabelEncoder:
    """A multi-column label encoder backed by a vocabulary table ``(feature, category_value, code, n)``."""

    columns: tuple[str, ...]
    vocabulary: DataFrame

    @classmethod
    def fit(cls, rows: DataFrame, columns: Sequence[str]) -> "LabelEncoder":
        """Fit the encoder in one pass over the rows."""
        return cls.from_counts(
            materialize(value_counts(require_columns(rows, columns), texts=columns)),
            columns,
        )

    @classmethod
    def from_counts(
        cls, counts: DataFrame, columns: Sequence[str], at_most: int | None = None
    ) -> "LabelEncoder":
        """Fit the encoder from precomputed value counts."""
        categories_df = (
            counts.filter(col("feature").isin(*columns))
            .groupBy(
                "feature",
                coalesce("text", lit(NULL_PLACEHOLDER)).alias("category_value"),
            )
            .agg(F.sum("n").alias("n"))
        )
        ranked_df = with_rank(
            categories_df, ["feature"], ["category_value"], "code", at_most=at_most
        )
        return cls(
            tuple(columns), ranked_df.select("feature", "category_value", "code", "n")
        )

    @classmethod
    def of_words(
        cls, spark: SparkSession, words: Mapping[str, Sequence[str]]
    ) -> "LabelEncoder":
        """Build an encoder from an explicit list of categories for each column."""
        entries = [
            (name, value, code, None)
            for name in words
            for code, value in enumerate(sorted(words[name]))
        ]
        return cls(tuple(words), literal_table(spark, entries, VOCABULARY_SCHEMA))

    def encode(self, rows: DataFrame, strict: bool = False) -> DataFrame:
        """Replace categories with codes. An unseen category becomes null, or fails the job if ``strict`` is set."""
        require_columns(rows, self.columns)
        categories = {
            name: coalesce(column(name).cast("string"), lit(NULL_PLACEHOLDER))
            for name in self.columns
        }
        encoded_df = self._translate(
            rows.withColumns(categories), self.columns, decoding=False
        )
        if not strict:
            return encoded_df
        return encoded_df.withColumns(
            {
                name: coalesce(
                    column(name), raise_error(f"{name} holds an unseen value.")
                )
                for name in self.columns
            }
        )

    def decode(self, rows: DataFrame) -> DataFrame:
        """Replace codes with categories, and unknown codes with null. Columns without an encoding are unchanged."""
        return self._translate(
            rows, [name for name in self.columns if name in rows.columns], decoding=True
        )

    def codes_of(self, words: Mapping[str, Sequence[str]]) -> dict[str, dict[str, int]]:
        """Look up a few categories per column without collecting the whole vocabulary. Unseen ones are omitted."""
        missing_cols = [name for name in words if name not in self.columns]
        if missing_cols:
            raise MissingArtifactError(
                f"There is no saved encoding for: {', '.join(missing_cols)}."
            )
        requested = sorted({value for values in words.values() for value in values})
        codes = self._collect(
            self.vocabulary.filter(col("category_value").isin(*requested))
        )
        return {
            name: {
                value: codes[name][value]
                for value in words[name]
                if value in codes[name]
            }
            for name in words
        }

    def _collect(self, entries_df: DataFrame) -> dict[str, dict[str, int]]:
        """Collect a bounded subset of the vocabulary by column, most frequent first so that lookups match early."""
        codes = {name: {} for name in self.columns}
        for entry in sorted(
            entries_df.collect(), key=lambda entry: (-(entry.n or 0), entry.code)
        ):
            codes[entry.feature][entry.category_value] = entry.code
        return codes

    @cached_property
    def _short_vocabularies(self) -> dict[str, dict[str, int]]:
        first_codes = self._collect(
            self.vocabulary.filter(col("code") <= INLINE_VALUES)
        )
        return {
            name: codes
            for name, codes in first_codes.items()
            if len(codes) <= INLINE_VALUES
        }

    def _translate(
        self, rows: DataFrame, names: Sequence[str], decoding: bool
    ) -> DataFrame:
        source, target = (
            ("code", "category_value") if decoding else ("category_value", "code")
        )
        result_df, inline_exprs = rows, {}
        for name in names:
            codes = self._short_vocabularies.get(name)
            if codes is None:
                lookup_df = (
                    self.vocabulary.filter(col("feature") == name)
                    .select(source, target)
                    .toDF("_from", "_to")
                )
                joined_df = lookup_join(
                    result_df.withColumn("_from", column(name)), lookup_df, ["_from"]
                )
                result_df = joined_df.withColumn(name, col("_to")).drop("_from", "_to")
            elif decoding:
                inline_exprs[name] = map_lookup(
                    column(name), {v: k for k, v in codes.items()}, "bigint", "string"
                )
            else:
                inline_exprs[name] = map_lookup(column(name), codes, "string", "bigint")
        return align_columns(result_df.withColumns(inline_exprs), rows.columns)

    def save(self, path: str) -> "LabelEncoder":
        """Save the encoder to a directory and return an encoder backed by the saved vocabulary."""
        saved_df = write_table(self.vocabulary, join_path(path, "vocabulary"))
        write_json(
            self.vocabulary.sparkSession, join_path(path, "columns.json"), self.columns
        )
        return LabelEncoder(self.columns, saved_df)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LabelEncoder":
        """Load a saved encoder."""
        columns = read_json(
            spark, join_path(path, "columns.json"), "the saved encodings"
        )
        vocabulary_path = require_path(
            spark, join_path(path, "vocabulary"), "the saved encodings"
        )
        return cls(
            tuple(columns),
            spark.read.schema(VOCABULARY_SCHEMA).parquet(vocabulary_path),
        )
