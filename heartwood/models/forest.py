"""A reproducible random forest, saved as a Spark ML model together with its feature order."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    greatest,
    least,
    lit,
    size,
    struct,
    transform,
    unwrap_udt,
)

from heartwood.errors import UntrainableError
from heartwood.functions.columns import array_of, column, literal_array
from heartwood.functions.numeric import all_finite
from heartwood.models.binned_forest import SPARK_MODEL_CLASS, grow_forest
from heartwood.models.binned_tree import TreeParams
from heartwood.models.tree_arrays import TreeArrays, mean_shares, read_trees
from heartwood.operators.tables import (
    literal_table,
    require_columns,
    with_columns_no_pushdown,
)
from heartwood.storage import (
    join_path,
    materialize,
    read_json,
    require_overwritable,
    require_path,
    write_json,
)

DEFAULT_DEPTH = 8
# Spark ML uses 32-bit integers for node ids.
MAX_SUPPORTED_DEPTH = 30

# Row limit for Spark ML's estimator, which stores three integers per row and tree.
SPARK_ML_ROWS = 100_000
# Batches are scored as dense matrices, so rows with more features than this fall back to Spark ML's sparse vectors.
MAX_BATCH_FEATURES = 1024

# Use small partitions for Spark ML training, to keep a handful of cores busy.
_MOST_PARTITIONS, _PARTITION_ROWS = 8, 5_000
_FLOAT32_MAX = float(np.finfo(np.float32).max)
_INPUTS = "_forest_inputs"
_SHARES = "_forest_shares"
_SAVED_PARTS = ("metadata", "treesMetadata", "data")


def feature_vector(names: Sequence[str]) -> Column:
    """Assemble the columns into a feature vector, mapping nulls to the lowest possible value.

    Casting to single precision removes floating-point noise, such as that from summing a mean in a different order.
    That noise would otherwise decide the branch for values that lie right on a split threshold.
    """
    return array_to_vector(transform(array_of(names, "double"), _clamp_to_float32))


def _clamp_to_float32(value: Column) -> Column:
    return least(greatest(value, lit(-_FLOAT32_MAX)), lit(_FLOAT32_MAX)).cast("float")


def _dense_row_indices() -> Column:
    """Return empty indices for a dense row. Not null: Spark's Arrow writer rescans a run of null arrays on each row."""
    return array().cast("array<int>")


def feature_entries(names: Sequence[str], flags: Column | None = None) -> Column:
    """Return the ``indices`` and ``values`` of ``feature_vector`` without the cost of building a vector per row.

    ``flags`` holds the 0-based indices of the active binary features, which follow the named columns. Nulls and
    non-finite values are handled by ``dense_matrix``, which keeps the generated code short.
    """
    indices = _dense_row_indices()
    values = array_of(names, "double").cast("array<float>")
    if flags is not None:
        indices = concat(
            literal_array(range(len(names)), "int"),
            transform(flags, lambda flag: flag + len(names)),
        )
        values = concat(values, array_repeat(lit(1).cast("float"), size(flags)))
    return struct(indices.alias("indices"), values.alias("values"))


def _num_partitions(n_rows: int) -> int:
    return max(1, min(_MOST_PARTITIONS, math.ceil(n_rows / _PARTITION_ROWS)))


@dataclass(frozen=True)
class ForestLearner:
    """A random forest estimator using Gini impurity, bootstrap samples and ``sqrt(p)`` candidate features per split.

    ``depth`` is the maximum tree depth and ``leaf_rows`` the minimum rows per leaf. Neither depends on the data.
    """

    trees: int = 100
    seed: int = 42
    depth: int = DEFAULT_DEPTH
    leaf_rows: int = 1

    def __post_init__(self) -> None:
        if (
            not 0 <= self.depth <= MAX_SUPPORTED_DEPTH
            or min(self.trees, self.leaf_rows) < 1
        ):
            raise UntrainableError(
                f"trees and leaf_rows must be positive, and depth within 0..{MAX_SUPPORTED_DEPTH}."
            )

    def fit(
        self,
        rows: DataFrame,
        key: str,
        label_col: str,
        features: Sequence[str],
        n_classes: int = 2,
        inputs: Column | None = None,
        n_flags: int = 0,
        n_rows: int | None = None,
        entries: Column | None = None,
    ) -> "Forest":
        """Fit a forest on all rows. Labels must be 0-based class indices.

        ``inputs``, a dense or sparse vector, replaces the feature columns. Its last ``n_flags`` entries are declared
        binary, so that each can be split on however rare it is. The same rows with the same unique ``key`` produce
        the same forest regardless of cluster or file layout. ``n_rows`` is counted if not provided. Above
        ``SPARK_ML_ROWS``, training uses ``grow_forest``, which runs the same algorithm with its own random sampling.
        It reads ``entries`` if provided: the same values as ``inputs``, in ``feature_entries`` format.
        """
        if inputs is None:
            rows = require_columns(rows, features, "The feature table")
            inputs = feature_vector(features)
            entries = feature_entries(features)
        elif entries is None:
            vector = unwrap_udt(inputs)
            entries = vector.withField(
                "indices", coalesce(vector["indices"], _dense_row_indices())
            )
        n_rows = rows.count() if n_rows is None else n_rows
        if n_rows > SPARK_ML_ROWS:
            params = TreeParams(
                len(features), n_classes, self.depth, self.leaf_rows, self.seed
            )
            examples_df = rows.select(column(key), entries, column(label_col)).toDF(
                "key", "inputs", "label"
            )
            folder = grow_forest(examples_df, params, self.trees, n_rows, n_flags)
            return Forest(
                folder,
                tuple(features),
                _load_batch_trees(rows.sparkSession, folder, features),
            )
        # Spark ML samples per partition, so partitioning and row order must depend only on the keys and n_rows.
        sorted_df = rows.repartition(
            _num_partitions(n_rows), column(key)
        ).sortWithinPartitions(column(key))
        train_df = materialize(
            sorted_df.select(inputs.alias("inputs"), column(label_col).alias("label"))
        )
        return Forest(
            self._fit_small(train_df, features, n_classes, n_flags), tuple(features)
        )

    def _fit_small(
        self, train_df: DataFrame, features: Sequence[str], n_classes: int, n_flags: int
    ) -> RandomForestClassificationModel:
        if train_df.isEmpty():
            raise UntrainableError("There are no usable training rows.")
        # The estimator replans its input several times, and would scan it to infer any missing metadata.
        binary_attrs = [
            {"idx": i} for i in range(len(features) - n_flags, len(features))
        ]
        feature_metadata = {
            "num_attrs": len(features),
            **({"attrs": {"binary": binary_attrs}} if binary_attrs else {}),
        }
        examples_df = train_df.select(
            col("inputs").alias(_INPUTS, metadata={"ml_attr": feature_metadata}),
            col("label").alias(
                "label",
                metadata={"ml_attr": {"type": "nominal", "num_vals": n_classes}},
            ),
        )
        classifier = RandomForestClassifier(
            numTrees=self.trees,
            seed=self.seed,
            maxDepth=self.depth,
            minInstancesPerNode=self.leaf_rows,
            featureSubsetStrategy=str(math.isqrt(len(features))),
            cacheNodeIds=True,
            featuresCol=_INPUTS,
            probabilityCol=_SHARES,
        )
        return classifier.fit(examples_df)


@dataclass(frozen=True)
class Forest:
    """A fitted forest and its ordered feature names. Forests trained by ``grow_forest`` also carry their ``trees``."""

    source: RandomForestClassificationModel | str
    features: tuple[str, ...]
    trees: tuple[TreeArrays, ...] = field(default=(), repr=False, compare=False)

    @cached_property
    def model(self) -> RandomForestClassificationModel:
        """The Spark ML model. Loaded lazily if ``source`` is a path, since loading takes seconds."""
        model = (
            RandomForestClassificationModel.load(self.source)
            if isinstance(self.source, str)
            else self.source
        )
        return (
            model.setFeaturesCol(_INPUTS)
            .setProbabilityCol(_SHARES)
            .setRawPredictionCol("")
            .setPredictionCol("")
        )

    def with_probabilities(
        self,
        rows: DataFrame,
        output_col: str,
        inputs: Column,
        entries: Column | None = None,
    ) -> DataFrame:
        """Add an array of class probabilities averaged over the trees. Needs no shuffle and supports streaming.

        Passing ``entries``, the same values in ``feature_entries`` format, allows vectorized batch scoring.
        """
        if self.trees and entries is not None:
            return with_columns_no_pushdown(
                rows, {output_col: mean_shares(self.trees, len(self.features), entries)}
            )
        scored_df = self.model.transform(rows.withColumn(_INPUTS, inputs))
        return with_columns_no_pushdown(
            scored_df, {output_col: vector_to_array(col(_SHARES))}
        ).drop(_INPUTS, _SHARES)

    def with_probability(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Keep rows whose features are all finite and add the probability of class 1."""
        valid_df = require_columns(rows, self.features, "The feature table").filter(
            all_finite(self.features)
        )
        df = self.with_probabilities(
            valid_df,
            output_col,
            feature_vector(self.features),
            feature_entries(self.features),
        )
        return df.withColumn(output_col, col(output_col)[1])

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return ``(feature, importance)``: each feature's normalized impurity decrease."""
        importances = zip(
            self.features, self.model.featureImportances.toArray().tolist()
        )
        return literal_table(spark, importances, "feature string, importance double")

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the forest to a directory, overwriting any existing forest."""
        self.model.write().overwrite().save(
            require_overwritable(spark, join_path(path, "trees"), _SAVED_PARTS)
        )
        write_json(spark, join_path(path, "features.json"), self.features)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Forest":
        """Load a saved forest, raising a descriptive error if any artifact is missing."""
        features = read_json(
            spark, join_path(path, "features.json"), "the saved forest's feature order"
        )
        for artifact in _SAVED_PARTS:
            require_path(spark, join_path(path, "trees", artifact), "the saved forest")
        model = RandomForestClassificationModel.load(folder := join_path(path, "trees"))
        return cls(
            model,
            tuple(features),
            (
                _load_batch_trees(spark, folder, features)
                if model.uid == SPARK_MODEL_CLASS
                else ()
            ),
        )


def _load_batch_trees(
    spark: SparkSession, folder: str, features: Sequence[str]
) -> tuple[TreeArrays, ...]:
    return read_trees(spark, folder) if len(features) <= MAX_BATCH_FEATURES else ()
