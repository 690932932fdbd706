"""Jobs for a model-ready cohort supplied as separate feature and label tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from heartwood.concurrency import run_concurrently
from heartwood.functions.numeric import all_finite
from heartwood.models.folder import FOREST, SCALER
from heartwood.operators.encoding import LabelEncoder
from heartwood.operators.joins import match_labels
from heartwood.operators.scaling import Scaler
from heartwood.operators.splitting import TEST, TRAIN
from heartwood.operators.tables import (
    align_columns,
    require_columns,
    ensure_min_partitions,
)
from heartwood.plans.training import TrainingConfig, predict
from heartwood.screening.columns import (
    CATEGORIES,
    CATEGORY_VALUES,
    LABEL,
    MODEL_FEATURES,
    ROW_ID,
    SCALED_FEATURES,
)
from heartwood.sources.tables import OutputFolder, read_table
from heartwood.storage import materialize

SOURCE_SET = "source_set"


def read_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the model-ready feature rows, including the source split of each row."""
    features = read_table(spark, data_dir, "feature_rows")
    return require_columns(
        features, [ROW_ID, SOURCE_SET, *MODEL_FEATURES], "The feature table"
    )


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, falling back to the first non-id column if the standard label column is missing."""
    labels = require_columns(
        read_table(spark, data_dir, "label_rows"), [ROW_ID], "The label table"
    )
    non_id_cols = [name for name in labels.columns if name != ROW_ID]
    label_col = non_id_cols[0] if non_id_cols and LABEL not in non_id_cols else LABEL
    return align_columns(labels, [ROW_ID, label_col], "The label table").toDF(
        ROW_ID, LABEL
    )


def _read_label_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return match_labels(
        read_features(spark, data_dir), read_labels(spark, data_dir), ROW_ID, LABEL
    )


def decode_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode category codes to their string values and count the unknown codes in each row."""
    non_null_count = expr(" + ".join(f"int({name} IS NOT NULL)" for name in CATEGORIES))
    encoded_df = read_features(spark, data_dir).withColumn("codes", non_null_count)
    decoded_df = LabelEncoder.of_words(spark, CATEGORY_VALUES).decode(encoded_df)
    result_df = decoded_df.withColumn("unknown_codes", col("codes") - non_null_count)
    return align_columns(result_df, [ROW_ID, *MODEL_FEATURES, "unknown_codes"])


def rescale_feature_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refit the scaler on the training set, then scale and write all rows."""
    out = OutputFolder.of(spark, out_dir, "rescale_feature_rows")
    features = read_features(spark, data_dir)
    scaler = Scaler.fit(features.filter(col(SOURCE_SET) == TRAIN), SCALED_FEATURES)
    scaler.save(spark, out.path(SCALER))
    return align_columns(
        out.write("rescaled", scaler.transform(features)),
        [ROW_ID, SOURCE_SET, *SCALED_FEATURES],
    )


def pair_features_and_labels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join features and labels on id, write the matched rows, and report unmatched rows, duplicates and conflicts."""
    out = OutputFolder.of(spark, out_dir, "pair_features_and_labels")
    joined_df = materialize(_read_label_matches(spark, data_dir))
    run_concurrently(
        spark,
        lambda: out.write(
            "paired",
            joined_df.filter("status = 'paired'").drop("status", "n_label_rows"),
        ),
        lambda: out.report(
            **dict(sorted(joined_df.groupBy("status").count().collect()))
        ),
    )
    return align_columns(
        joined_df, [ROW_ID, SOURCE_SET, "status", LABEL, "n_label_rows"]
    )


def train_forest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trees: int = TrainingConfig.trees,
    depth: int = TrainingConfig.depth,
    seed: int = TrainingConfig.seed,
    leaf_rows: int = TrainingConfig.leaf_rows,
) -> DataFrame:
    """Train and save a random forest on the valid training rows, then score the valid test rows."""
    out = OutputFolder.of(spark, out_dir, "train_forest")
    is_complete = all_finite(MODEL_FEATURES)
    split_or_reject_reason = (
        when(col("status") != "paired", col("status"))
        .when(~is_complete.eqNullSafe(True), "feature_gaps")
        .when(col(SOURCE_SET).isin(TRAIN, TEST), col(SOURCE_SET))
        .otherwise("unknown_set")
    )
    df = materialize(
        _read_label_matches(spark, data_dir)
        .withColumn("use", split_or_reject_reason)
        .drop(SOURCE_SET, "status", "n_label_rows")
    )
    counts = dict(sorted(df.groupBy("use").count().collect()))
    out.report(
        training_rows=counts.pop(TRAIN, 0),
        test_rows=counts.pop(TEST, 0),
        set_aside=counts,
    )

    config = TrainingConfig(trees=trees, depth=depth, seed=seed, leaf_rows=leaf_rows)
    forest = config.fit_forest(df.filter(col("use") == TRAIN))
    forest.save(spark, out.path(FOREST))
    return predict(forest, ensure_min_partitions(df.filter(col("use") == TEST)))


JOBS = (
    decode_feature_rows,
    rescale_feature_rows,
    pair_features_and_labels,
    train_forest,
)
