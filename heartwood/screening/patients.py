"""Patient preprocessing: imputation, BMI derivation, label encoding, train/test splitting and scaling."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from heartwood.concurrency import run_concurrently
from heartwood.functions.clinical import bmi_feature
from heartwood.functions.columns import all_of
from heartwood.operators.encoding import LabelEncoder
from heartwood.operators.frequencies import value_counts
from heartwood.operators.imputation import Imputer
from heartwood.operators.scaling import Scaler
from heartwood.operators.splitting import SPLIT, TRAIN, StratifiedSplit
from heartwood.operators.tables import align_columns
from heartwood.screening.columns import (
    CATEGORIES,
    LABEL,
    MEASUREMENTS,
    MODEL_FEATURES,
    RAW_FEATURES,
    ROW_ID,
    SCALED_FEATURES,
)
from heartwood.storage import materialize


def select_patient_columns(patients: DataFrame) -> DataFrame:
    """Select the row ID, the twelve raw features and the label, raising an error if any column is missing."""
    return align_columns(patients, [ROW_ID, *RAW_FEATURES, LABEL], "The patient table")


def filter_labelled(patients: DataFrame) -> DataFrame:
    """Return the patients whose label is 0 or 1. Labels are never imputed."""
    return patients.filter(col(LABEL).isin(0, 1))


def complete(df: DataFrame) -> DataFrame:
    """Drop rows with a null in any model feature."""
    return df.filter(all_of(isnotnull(name) for name in MODEL_FEATURES))


def with_bmi(df: DataFrame) -> DataFrame:
    """Add the ``bmi`` feature, derived from height and weight."""
    return df.withColumn("bmi", bmi_feature(col("height"), col("weight")))


@dataclass(frozen=True)
class PatientCleaner:
    """An imputer and a label encoder fitted on a patient table."""

    imputer: Imputer
    encoder: LabelEncoder

    @classmethod
    def fit(cls, patients: DataFrame) -> "PatientCleaner":
        """Compute medians, modes and vocabularies from a single value-count pass."""
        counts = materialize(
            value_counts(select_patient_columns(patients), MEASUREMENTS, CATEGORIES)
        )
        n_counts = counts.count()
        imputer = Imputer.from_counts(counts, MEASUREMENTS, CATEGORIES, n_counts)
        return cls(
            imputer,
            LabelEncoder.from_counts(
                imputer.fill_text_counts(counts), CATEGORIES, n_counts
            ),
        )

    def transform(self, patients: DataFrame) -> DataFrame:
        """Impute missing values, then derive ``bmi`` and label-encode the categorical columns."""
        return self.encoder.encode(
            with_bmi(self.imputer.transform(select_patient_columns(patients)))
        )


def plan_split(patients: DataFrame, test_size: float, seed: int) -> StratifiedSplit:
    """Fit a stratified train/test split on the labelled patients.

    The split uses only IDs, labels and the seed, so it is the same before and after cleaning.
    """
    return StratifiedSplit.fit(
        filter_labelled(patients), ROW_ID, LABEL, test_size, seed
    )


def fit_cleaner_and_split(
    patients: DataFrame, test_size: float, seed: int
) -> tuple[PatientCleaner, StratifiedSplit]:
    """Fit the cleaner and the train/test split concurrently, since they are independent."""
    cleaner, split = run_concurrently(
        patients.sparkSession,
        lambda: PatientCleaner.fit(patients),
        lambda: plan_split(patients, test_size, seed),
    )
    return cleaner, split


def scale_by_training_rows(
    processed_df: DataFrame, split: StratifiedSplit
) -> tuple[DataFrame, Scaler]:
    """Split the labelled rows and standardise them with training set statistics. Return the rows and the scaler."""
    split_df = align_columns(
        split.transform(filter_labelled(processed_df)),
        [ROW_ID, SPLIT, *MODEL_FEATURES, LABEL],
    )
    scaler = Scaler.fit(split_df.filter(col(SPLIT) == TRAIN), SCALED_FEATURES)
    return scaler.transform(split_df), scaler
