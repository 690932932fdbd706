"""Stratified train/test splits with exact sizes.

Each row's key is hashed with the seed, and the rows with the lowest hashes in each class form the training set, so the
split is independent of row order and partitioning. Only the hash cutoff that fills each class's quota is computed;
the full table is neither sorted nor shuffled.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    least,
    lit,
    raise_error,
    sqrt,
    when,
    xxhash64,
)

from heartwood.errors import UntrainableError
from heartwood.functions.columns import column
from heartwood.functions.numeric import sum_or_zero
from heartwood.operators.joins import LookupTable, lookup_join
from heartwood.operators.ordered import running_totals, with_rank
from heartwood.operators.tables import align_columns, require_columns
from heartwood.storage import materialize

SPLIT, FOLD = "split", "fold"
TRAIN, TEST = "train", "test"

# Among n uniform samples, the q-th smallest lies within _CUTOFF_SEARCH_WIDTH / sqrt(n) of q/n, with failure probability
# below 2 * exp(-2 * 5**2) < 1e-21 (Hoeffding's inequality).
_CUTOFF_SEARCH_WIDTH = 5.0


def class_sizes(rows: DataFrame, label: str) -> DataFrame:
    """Compute and materialize the row count ``n`` for each non-null ``class_value``."""
    classes = rows.select(column(label).alias("class_value")).filter(
        isnotnull("class_value")
    )
    return materialize(classes.groupBy("class_value").agg(count("*").alias("n")))


def allocate_class_quotas(
    sizes: DataFrame,
    group: Sequence[str],
    order: str,
    n_rows: Column,
    n_train: Column,
    n_classes: int | None = None,
) -> DataFrame:
    """Add a per-class ``n_train`` quota, allocating a group's ``n_train`` of ``n_rows`` rows by class size ``n``.

    Uses the largest remainder method, with ties going to the class that sorts first by ``order``. Products use decimal
    arithmetic because they overflow 64 bits long before the counts do.
    """
    product = n_train.cast("decimal(18,0)") * col("n").cast("decimal(18,0)")
    base_quotas = sizes.withColumns(
        {
            "_whole": call_function("div", product, n_rows),
            "_shortfall": -(product % n_rows),
            "_place": lit(1),
        }
    )
    ranked = running_totals(
        base_quotas,
        group,
        ["_shortfall", order],
        ["_whole", "_place"],
        at_most=n_classes,
    )
    gets_extra_row = col("_place_through") <= n_train - col("_whole_total")
    return ranked.select(
        *sizes.columns, (col("_whole") + gets_extra_row.cast("bigint")).alias("n_train")
    )


@dataclass(frozen=True)
class StratifiedSplit:
    """A fitted stratified split, holding the train and test sizes and each class's training hash cutoff."""

    key: str
    label: str
    seed: int
    n_train: int
    n_test: int
    cutoffs: LookupTable

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        key: str,
        label: str,
        test_size: float = 0.2,
        seed: int = 42,
        sizes: DataFrame | None = None,
    ) -> "StratifiedSplit":
        """Fit the split on the labelled rows, raising if a class cannot appear in both the train and test sets.

        ``key`` must be a unique integer column. Pass ``sizes`` to reuse precomputed ``class_sizes`` for these rows.
        """
        if not 0 < test_size < 1:
            raise UntrainableError(
                f"The test size must lie between 0 and 1, not at {test_size}."
            )
        require_columns(rows, [key, label])
        sizes = class_sizes(rows, label) if sizes is None else sizes
        n_classes, n_rows, min_class_size = sizes.agg(
            count("*"), sum_or_zero("n"), F.min("n")
        ).first()
        n_test = math.ceil(test_size * n_rows)
        n_train = n_rows - n_test
        if min_class_size == 1:
            raise UntrainableError(
                "A class has a single row, so it can't be on both sides of the split."
            )
        if min(n_train, n_test) < n_classes:
            raise UntrainableError(
                f"{n_train} training and {n_test} test rows can't each hold {n_classes} classes."
            )

        quotas = allocate_class_quotas(
            sizes, [], "class_value", lit(n_rows), lit(n_train), n_classes
        )
        hashed = _with_sampling_hash(rows, key, label, seed).select("_class", "_draw")
        cutoffs = _find_hash_cutoffs(
            hashed, quotas.withColumnRenamed("class_value", "_class")
        )
        return cls(key, label, seed, n_train, n_test, LookupTable(cutoffs, ["_class"]))

    def transform(self, rows: DataFrame, name: str = SPLIT) -> DataFrame:
        """Add a split column (train, test, or null if unlabelled) to any table with the same keys and labels."""
        split = when(col("_draw") <= col("_cutoff"), TRAIN).when(
            isnotnull("_class"), TEST
        )
        assigned = self.cutoffs.join(
            _with_sampling_hash(rows, self.key, self.label, self.seed)
        ).withColumn(name, split)
        return align_columns(assigned, [*rows.columns, name])


def with_folds(
    rows: DataFrame, key: str, label: str, n_folds: int, seed: int = 42
) -> DataFrame:
    """Add a 1-based ``fold`` column. Rows are assigned round-robin in class and hash order, so folds are stratified."""
    if n_folds < 2:
        raise UntrainableError(f"There must be at least two folds, not {n_folds}.")
    ranked = with_rank(
        _with_sampling_hash(rows, key, label, seed), [], ["_class", "_draw"], FOLD
    )
    return align_columns(
        ranked.withColumn(FOLD, (col(FOLD) % n_folds + 1).cast("int")),
        [*rows.columns, FOLD],
    )


def _with_sampling_hash(rows: DataFrame, key: str, label: str, seed: int) -> DataFrame:
    """Add ``_class`` and the sampling hash ``_draw``. For a fixed seed, the hash is collision-free on 64-bit keys."""
    sampling_hash = xxhash64(lit(seed).cast("bigint"), column(key).cast("bigint"))
    return rows.withColumns({"_class": column(label), "_draw": sampling_hash})


def _find_hash_cutoffs(hashed: DataFrame, quotas: DataFrame) -> DataFrame:
    """Find the hash cutoff for each class, such that exactly ``n_train`` of its rows are at or below it.

    Hashes far from the expected cutoff are only counted, so about ``10 * sqrt(n)`` of n rows are shuffled and
    ranked (Meng, "Scalable Simple Random Sampling and Stratified Sampling", 2013).
    """
    size, quota = col("n"), col("n_train")

    def search_bound(sign: int) -> Column:
        fraction = quota / size + sign * _CUTOFF_SEARCH_WIDTH / sqrt(size)
        return ((fraction - 0.5) * 2.0**64).try_cast("bigint")

    bounds = quotas.select(
        "_class",
        "n_train",
        search_bound(-1).alias("_low"),
        search_bound(1).alias("_high"),
    )
    hash_counts = (
        lookup_join(hashed.filter(isnotnull("_class")), bounds, ["_class"])
        .groupBy(
            "_class",
            "n_train",
            least(greatest("_draw", "_low"), "_high").alias("_near"),
        )
        .count()
        .withColumn(
            "_rank", F.sum("count").over(Window.partitionBy("_class").orderBy("_near"))
        )
    )
    cutoff = F.max(when(col("_rank") == quota, col("_near")))
    not_found = when(
        quota > 0, raise_error("The split has no exact cutoff. Is the key unique?")
    )
    return (
        hash_counts.groupBy("_class", "n_train")
        .agg(coalesce(cutoff, not_found).alias("_cutoff"))
        .drop("n_train")
    )
