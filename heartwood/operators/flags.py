"""One-hot encoding: one named flag per category of a string column, dropping the first in code point order.

Nulls, the dropped category and unseen categories set no flag. An ID-like column has as many flags as rows, so flags are
stored in a DataFrame. Besides the wide output, there are two sparse formats that never collect it to the driver.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    expr,
    isnotnull,
    posexplode,
    sort_array,
)

from heartwood.concurrency import run_concurrently
from heartwood.functions.columns import array_of, column, literal_array, quoted
from heartwood.operators.joins import LookupTable, lookup_join
from heartwood.operators.ordered import with_rank
from heartwood.operators.tables import require_columns
from heartwood.storage import (
    join_path,
    materialize,
    read_json,
    require_path,
    write_json,
    write_table,
)

ACTIVE_FLAGS_COLUMN = "set_flags"
FLAG_SCHEMA = (
    "flag_no bigint, flag_name string, column_no int, flag_value string, n_set bigint"
)


def index_flags(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Add a one-based ``flag_no`` to distinct ``(*group_cols, column_no, flag_value)``, dropping each column's first."""
    df, keys = materialize(df), [*group_cols, "column_no"]
    n_flags = col("count") - 1
    flag_offset = (
        F.sum(n_flags).over(Window.partitionBy(*group_cols).orderBy("column_no"))
        - n_flags
    )
    ranked_df, offset_lookup = run_concurrently(
        df.sparkSession,
        lambda: with_rank(df, keys, ["flag_value"], "_place"),
        lambda: LookupTable(
            df.groupBy(*keys).count().select(*keys, flag_offset.alias("_offset")), keys
        ),
    )
    flags_df = offset_lookup.join(ranked_df.filter("_place > 0"))
    return flags_df.withColumn("flag_no", expr("_offset + _place")).drop(
        "_offset", "_place"
    )


def deduplicate_names(names: Sequence[str]) -> list[str]:
    """Make column names unique by suffixing duplicates with ``#2``, ``#3``, etc. Case-insensitive, like Spark."""
    seen = set()
    duplicate_counts = Counter()
    result = []
    for name in names:
        candidate = name
        while candidate.upper().lower() in seen:
            duplicate_counts[name] += 1
            candidate = f"{name}#{duplicate_counts[name] + 1}"
        seen.add(candidate.upper().lower())
        result.append(candidate)
    return result


def _unpivot_columns(
    rows: DataFrame, columns: Sequence[str], *id_cols: str
) -> DataFrame:
    values = array_of(columns, "string")
    require_columns(rows, columns)
    exploded_df = rows.select(
        *map(quoted, id_cols), posexplode(values).alias("_place", "flag_value")
    )
    return (
        exploded_df.filter(isnotnull("flag_value"))
        .withColumn("column_no", col("_place") + 1)
        .drop("_place")
    )


@dataclass(frozen=True)
class FlagEncoder:
    """A one-hot encoder for string columns. ``column_no`` in ``flags`` is a one-based index into ``columns``."""

    columns: tuple[str, ...]
    flags: DataFrame

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        columns: Sequence[str],
        aliases: Mapping[str, str] | None = None,
    ) -> "FlagEncoder":
        """Fit the encoder in one pass. Flags are named ``<column>_<value>``, using the column's alias if it has one."""
        counts_df = (
            _unpivot_columns(rows, columns)
            .groupBy("column_no", "flag_value")
            .agg(count("*").alias("n_set"))
        )
        prefixes = literal_array(
            ((aliases or {}).get(name, name) + "_" for name in columns), "string"
        )
        flag_name = concat(element_at(prefixes, col("column_no")), "flag_value").alias(
            "flag_name"
        )
        flags_df = index_flags(counts_df).select(
            "flag_no", flag_name, "column_no", "flag_value", "n_set"
        )
        return cls(tuple(columns), flags_df)

    def set_flags(self, rows: DataFrame, key: str) -> DataFrame:
        """Return each row's active flags in sparse long format: ``(key, flag_no, flag_name)``."""
        flags_df = self.flags.select("column_no", "flag_value", "flag_no", "flag_name")
        joined_df = lookup_join(
            _unpivot_columns(rows, self.columns, key),
            flags_df,
            ["column_no", "flag_value"],
        )
        return joined_df.filter(isnotnull("flag_no")).select(
            quoted(key), "flag_no", "flag_name"
        )

    def transform(
        self,
        rows: DataFrame,
        key: str,
        aliases: Mapping[str, str] | None = None,
        as_array: bool = False,
    ) -> DataFrame:
        """Return the passthrough columns, then a boolean per flag or, with ``as_array``, the active flag numbers."""
        passthrough = [
            name
            for name in require_columns(rows, self.columns).columns
            if name not in self.columns
        ]
        names = [(aliases or {}).get(name, name) for name in passthrough]
        if as_array:
            flag_numbers = sort_array(collect_list("flag_no")).alias("_set")
            joined_df = rows.join(
                self.set_flags(rows, key).groupBy(quoted(key)).agg(flag_numbers),
                key,
                "left",
            )
            encoded_df = joined_df.select(
                *map(quoted, passthrough), coalesce("_set", array())
            )
            return encoded_df.toDF(*deduplicate_names([*names, ACTIVE_FLAGS_COLUMN]))
        flags = sorted(self.flags.collect())
        input_cols = [column(name) for name in self.columns]
        exprs = [
            input_cols[flag.column_no - 1].eqNullSafe(flag.flag_value) for flag in flags
        ]
        return rows.select(*map(quoted, passthrough), *exprs).toDF(
            *deduplicate_names(names + [f.flag_name for f in flags])
        )

    def save(self, path: str) -> "FlagEncoder":
        """Save the flag names and order to a directory and return an encoder backed by the saved table."""
        saved_df = write_table(self.flags, join_path(path, "flags"))
        write_json(
            self.flags.sparkSession, join_path(path, "columns.json"), self.columns
        )
        return FlagEncoder(self.columns, saved_df)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FlagEncoder":
        """Load a saved encoder."""
        columns = read_json(spark, join_path(path, "columns.json"), "the saved flags")
        flags_path = require_path(spark, join_path(path, "flags"), "the saved flags")
        return cls(tuple(columns), spark.read.schema(FLAG_SCHEMA).parquet(flags_path))
