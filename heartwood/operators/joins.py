"""Joins that keep partitions balanced when the join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from heartwood.functions.columns import quoted
from heartwood.session import shuffle_partitions
from heartwood.storage import materialize

# Broadcast threshold. Table size is estimated from the rows cast to strings, plus per-row hash table overhead.
BROADCAST_BYTES = 32 * 1024**2
BYTES_PER_ROW = 64
# A key is hot if it accounts for more than 1 / HOT_SHARE of the rows, so there are fewer than HOT_SHARE hot keys.
HOT_SHARE = 10_000
# Hot keys are split into salt buckets small enough that this many fit in one task.
SALTS_PER_TASK = 64


class LookupTable:
    """A table with one row per key, materialized and sized once, for left joins onto data with skewed keys.

    A small table is broadcast to avoid a shuffle. A large one uses a salted sort-merge join: the rows of a hot key are
    spread across salt buckets and its lookup row is replicated. Only each hot key's hash and salt count are broadcast.
    """

    def __init__(self, lookup_df: DataFrame, join_keys: Sequence[str]):
        self._table = materialize(lookup_df)
        self._keys = list(join_keys)
        size_bytes = self._table.selectExpr(
            f"sum(octet_length(string(struct(*))) + {BYTES_PER_ROW})"
        ).first()[0]
        self._is_small = (size_bytes or 0) <= BROADCAST_BYTES

    def join(self, rows: DataFrame) -> DataFrame:
        """Left-join the lookup table onto ``rows``. The added columns are null for unmatched keys."""
        if self._is_small:
            return rows.join(broadcast(self._table), self._keys, "left")
        return self._join_around_hot_keys(rows)

    def _join_around_hot_keys(self, rows: DataFrame) -> DataFrame:
        keys = self._keys
        key_hash = xxhash64(*self._keys)
        n_salts = coalesce("_salts", lit(1))
        counts_df = rows.groupBy(key_hash.alias("_key_hash")).count()
        shares_df = counts_df.withColumn(
            "share", col("count") / counts_df.agg(F.sum("count")).scalar()
        )
        required_salts = ceil(
            col("share") * SALTS_PER_TASK * shuffle_partitions(rows.sparkSession)
        ).alias("_salts")
        hot_keys_df = materialize(
            shares_df.filter(col("share") > 1 / HOT_SHARE).select(
                "_key_hash", required_salts
            )
        )

        def add_salt(df: DataFrame, salt: Column) -> DataFrame:
            joined_df = df.withColumn("_key_hash", key_hash).join(
                broadcast(hot_keys_df), "_key_hash", "left"
            )
            return joined_df.withColumn("_salt", salt).drop("_key_hash", "_salts")

        lookup_df = self._table.withColumns(
            {name: col(name).cast(rows.schema[name].dataType) for name in keys}
        )
        hashable = [
            quoted(name)
            for name, dtype in rows.dtypes
            if "map<" not in dtype and "variant" not in dtype
        ]
        replicated_df = add_salt(
            lookup_df, explode(sequence(lit(0), n_salts - 1))
        ).hint("merge")
        return (
            add_salt(rows, pmod(xxhash64(*hashable), n_salts))
            .join(replicated_df, [*keys, "_salt"], "left")
            .drop("_salt")
        )


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left-join ``lookup_df`` onto ``rows`` through a single-use ``LookupTable``."""
    return LookupTable(lookup_df, join_keys).join(rows)


def join_on_key(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Full outer join two tables on a unique key. Unmatched keys get nulls in the other table's columns."""
    return left.join(right, key, "full")


def label_stats_by_key(
    labels: DataFrame, key: str, label: str, classes: Sequence[int]
) -> DataFrame:
    """Return the row count and the minimum and maximum valid label for each key."""
    valid_label = when(col(label).isin(*classes), col(label))
    return labels.groupBy(key).agg(
        count("*").alias("n_label_rows"),
        F.min(valid_label).alias("_lowest"),
        F.max(valid_label).alias("_highest"),
    )


def match_labels(
    features: DataFrame,
    labels: DataFrame,
    key: str,
    label: str,
    classes: Sequence[int] = (0, 1),
) -> DataFrame:
    """Return every key in either table with its features, its match ``status`` and, if ``paired``, its label.

    The other statuses are ``no_features``, ``no_label`` and ``conflict``. Labels are aggregated to one row per key
    before the join, so duplicates cause neither fan-out nor skew.
    """
    joined_df = join_on_key(
        features.withColumn("_present", lit(True)),
        label_stats_by_key(labels, key, label, classes),
        key,
    )
    min_label = col("_lowest")
    status = (
        when(isnull("_present"), "no_features")
        .when(min_label.isNull(), "no_label")
        .when(min_label != col("_highest"), "conflict")
        .otherwise("paired")
    )
    output_cols = {
        "status": status,
        label: when(status == "paired", min_label),
        "n_label_rows": coalesce("n_label_rows", lit(0)),
    }
    return joined_df.withColumns(output_cols).drop("_present", "_lowest", "_highest")


def join_valid_labels(
    features: DataFrame,
    labels: DataFrame,
    key: str,
    label: str,
    classes: Sequence[int] = (0, 1),
) -> DataFrame:
    """Join features to deduplicated labels, keeping only keys with exactly one distinct valid label."""
    valid_df = label_stats_by_key(labels, key, label, classes).filter(
        col("_lowest") == col("_highest")
    )
    return features.join(valid_df.select(key, col("_lowest").alias(label)), key)
