"""Cleaning, encoding, splitting and scaling the raw patient table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from heartwood.concurrency import run_concurrently
from heartwood.models.folder import (
    ENCODINGS,
    FEATURE_ORDER,
    FILLS,
    MODEL,
    SCALER,
    write_model_status,
)
from heartwood.operators.encoding import LabelEncoder
from heartwood.operators.frequencies import value_counts
from heartwood.operators.imputation import Imputer, compute_fill_values
from heartwood.operators.profiling import missing_value_counts, table_shape
from heartwood.operators.splitting import SPLIT, TRAIN, StratifiedSplit
from heartwood.operators.tables import align_columns, split_features_and_target
from heartwood.screening.columns import (
    CATEGORIES,
    LABEL,
    MEASUREMENTS,
    MODEL_FEATURES,
    RAW_FEATURES,
    ROW_ID,
)
from heartwood.screening.patients import (
    PatientCleaner,
    fit_cleaner_and_split,
    filter_labelled,
    select_patient_columns,
    plan_split,
    scale_by_training_rows,
)
from heartwood.sources.tables import OutputFolder, read_table
from heartwood.storage import materialize, write_json

# Table names within an output folder. Tables with a train/test split are partitioned by split.
PROCESSED = "processed"
MODEL_READY = "model_ready"
FEATURES = "features"
LABELS = "labels"


def read_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ID, feature and label columns of the raw patient table."""
    return select_patient_columns(read_table(spark, data_dir, "patients"))


def write_processed(patients: DataFrame, out: OutputFolder) -> DataFrame:
    """Write and return the cleaned table, saving the fitted imputation values and label encodings."""
    cleaner = PatientCleaner.fit(patients)
    model_out = out.subfolder(MODEL)
    write_model_status(out.spark, model_out.folder, complete=False)
    cleaner.imputer.save(out.spark, model_out.path(FILLS))
    processed_df, _ = run_concurrently(
        out.spark,
        lambda: out.write(PROCESSED, cleaner.transform(patients)),
        lambda: cleaner.encoder.save(model_out.path(ENCODINGS)),
    )
    return processed_df


def write_split(
    processed_df: DataFrame, split: StratifiedSplit, out: OutputFolder
) -> DataFrame:
    """Write and return the scaled, labelled train and test rows, saving the scaler and feature order."""
    scaled_df, scaler = scale_by_training_rows(processed_df, split)
    model_out = out.subfolder(MODEL)
    write_model_status(out.spark, model_out.folder, complete=False)
    scaler.save(out.spark, model_out.path(SCALER))
    write_json(out.spark, model_out.path(FEATURE_ORDER), MODEL_FEATURES)
    return out.write(MODEL_READY, scaled_df, partition_by=[SPLIT]).select(
        scaled_df.columns
    )


def preprocess_patients(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Impute missing values, derive BMI and encode categorical features, saving the encodings for scoring."""
    out = OutputFolder.of(spark, out_dir, "preprocess_patients")
    processed_df = write_processed(read_patients(spark, data_dir), out)
    column_stats = missing_value_counts(processed_df, processed_df.columns).collect()
    null_counts = {row.column_name: row.nulls for row in column_stats if row.nulls}
    out.report(
        rows=column_stats[0].cells,
        columns=len(column_stats),
        remaining_gaps=null_counts,
    )
    return processed_df


def separate_features_and_target(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the cleaned patients as separate feature and label tables, and return a per-feature summary."""
    out = OutputFolder.of(spark, out_dir, "separate_features_and_target")
    patients = read_patients(spark, data_dir)
    features, labels = split_features_and_target(
        PatientCleaner.fit(patients).transform(patients), ROW_ID, LABEL
    )
    written_df, n_label_rows = run_concurrently(
        spark,
        lambda: out.write(FEATURES, features),
        lambda: out.write(LABELS, labels).count(),
    )
    summary = missing_value_counts(written_df, MODEL_FEATURES).withColumn(
        "n_label_rows", lit(n_label_rows).cast("bigint")
    )
    return summary.selectExpr(
        "column_no AS feature_no",
        "column_name AS feature",
        "nulls AS gaps",
        "cells AS n_feature_rows",
        "n_label_rows",
    )


def split_and_scale(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    test_size: float = 0.2,
    seed: int = 42,
) -> DataFrame:
    """Apply an exact stratified split to the cleaned patients, and scale them using training statistics only."""
    out = OutputFolder.of(spark, out_dir, "split_and_scale")
    patients = read_patients(spark, data_dir)
    cleaner, split = fit_cleaner_and_split(patients, test_size, seed)
    scaled_df = write_split(cleaner.transform(patients), split, out)
    run_concurrently(
        spark,
        lambda: out.write(FEATURES, scaled_df.drop(LABEL), partition_by=[SPLIT]),
        lambda: out.write(
            LABELS, scaled_df.select(ROW_ID, LABEL, SPLIT), partition_by=[SPLIT]
        ),
    )
    out.report(
        training_rows=split.n_train,
        test_rows=split.n_test,
        features=len(MODEL_FEATURES),
    )
    return scaled_df


def split_shapes(
    spark: SparkSession, data_dir: str, test_size: float = 0.2, seed: int = 42
) -> DataFrame:
    """Count rows and raw features per split and class, to show that class proportions are preserved."""
    patients = filter_labelled(read_patients(spark, data_dir))
    return table_shape(
        plan_split(patients, test_size, seed).transform(patients).drop(ROW_ID),
        [SPLIT, LABEL],
    )


def imputation_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's imputation value (exact median or mode) and missing value count."""
    counts = materialize(
        value_counts(read_patients(spark, data_dir), MEASUREMENTS, CATEGORIES)
    )
    return compute_fill_values(counts, MEASUREMENTS, CATEGORIES)


def label_vocabularies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save label encodings for the nine categorical features, counting missing values as the mode."""
    counts = materialize(value_counts(read_patients(spark, data_dir), texts=CATEGORIES))
    imputed_counts = Imputer.from_counts(counts, [], CATEGORIES).fill_text_counts(
        counts
    )
    out = OutputFolder.of(spark, out_dir, "label_vocabularies")
    return (
        LabelEncoder.from_counts(imputed_counts, CATEGORIES)
        .save(out.path(ENCODINGS))
        .vocabulary
    )


def preprocess_without_leakage(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    test_size: float = 0.2,
    seed: int = 42,
) -> DataFrame:
    """Split the raw patients first, then impute both splits with values fitted on the training set only."""
    patients = filter_labelled(read_patients(spark, data_dir))
    split_df = plan_split(patients, test_size, seed).transform(patients)
    imputer = Imputer.fit(
        split_df.filter(col(SPLIT) == TRAIN), MEASUREMENTS, CATEGORIES
    )
    imputer.save(
        spark, OutputFolder.of(spark, out_dir, "preprocess_without_leakage").path(FILLS)
    )
    return align_columns(
        imputer.transform(split_df), [ROW_ID, SPLIT, *RAW_FEATURES, LABEL]
    )


JOBS = (
    preprocess_patients,
    separate_features_and_target,
    split_and_scale,
    split_shapes,
    imputation_values,
    label_vocabularies,
    preprocess_without_leakage,
)
