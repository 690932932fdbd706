"""The heart-risk model: encodings, scaler, feature order and forest, saved in one self-contained directory."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from heartwood.concurrency import run_concurrently
from heartwood.functions.clinical import bmi_feature, predicted_class, risk_label
from heartwood.functions.columns import map_lookup, quoted
from heartwood.functions.numeric import round_half_even
from heartwood.models.folder import (
    ENCODINGS,
    FEATURE_ORDER,
    FOREST,
    SCALER,
    write_model_status,
    require_complete_model,
)
from heartwood.models.forest import Forest, feature_entries, feature_vector
from heartwood.operators.encoding import LabelEncoder
from heartwood.operators.scaling import Scaler
from heartwood.operators.tables import require_columns
from heartwood.operators.validation import Rules, is_valid
from heartwood.screening.columns import CATEGORY_VALUES, MODEL_FEATURES, RAW_FEATURES
from heartwood.screening.forms import (
    FORM_ID,
    REPORT_COLUMNS,
    form_features,
    with_risk_report,
)
from heartwood.screening.patients import with_bmi
from heartwood.screening.requests import REQUEST_ID
from heartwood.storage import join_path, read_json, write_json

PROBABILITY_DECIMALS = 4


@dataclass(frozen=True)
class FeatureMaker:
    """Converts the twelve features, in canonical form, to model input using the same preprocessing as in training."""

    encoder: LabelEncoder
    scaler: Scaler
    order: tuple[str, ...] = MODEL_FEATURES

    @cached_property
    def _codes(self) -> dict[str, dict[str, int]]:
        return self.encoder.codes_of(CATEGORY_VALUES)

    def rules(self, values: Mapping[str, Column]) -> Rules:
        """Return the feature validation rules: categories must have been seen in training, and BMI must be defined."""
        rules = {
            name: when(values[name].isin(*codes), None).otherwise("unseen_value")
            for name, codes in self._codes.items()
        }
        return rules | {
            "bmi": when(
                bmi_feature(values["height"], values["weight"]).isNull(), "undefined"
            )
        }

    def with_inputs(self, df: DataFrame) -> DataFrame:
        """Keep valid records and add ``bmi`` and an encoded or scaled ``input_<name>`` column for each feature.

        Performs no imputation and no shuffle.
        """
        require_columns(df, RAW_FEATURES)
        valid_df = df.filter(
            is_valid(self.rules({name: col(name) for name in RAW_FEATURES}))
        )
        inputs = {
            name: map_lookup(col(name), codes, "string", "bigint")
            for name, codes in self._codes.items()
        }
        inputs |= self.scaler.scaled_columns()
        return with_bmi(valid_df).withColumns(
            {f"input_{name}": value for name, value in inputs.items()}
        )

    def prepare(self, df: DataFrame, key: str) -> DataFrame:
        """Return each valid record's key, its model inputs in training order, and the unscaled ``plain_bmi``."""
        features = [f"input_{name} AS {name}" for name in self.order]
        return self.with_inputs(df).selectExpr(key, *features, "bmi AS plain_bmi")

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the encodings, scaler and feature order to a model directory."""
        self.encoder.save(join_path(model_dir, ENCODINGS))
        self.scaler.save(spark, join_path(model_dir, SCALER))
        write_json(spark, join_path(model_dir, FEATURE_ORDER), self.order)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "FeatureMaker":
        """Load the encodings, scaler and feature order from a model directory, which need not contain a forest yet."""
        return cls(
            LabelEncoder.load(spark, join_path(model_dir, ENCODINGS)),
            Scaler.load(spark, join_path(model_dir, SCALER)),
            tuple(
                read_json(
                    spark,
                    join_path(model_dir, FEATURE_ORDER),
                    "the saved feature order",
                )
            ),
        )


@dataclass(frozen=True)
class PatientModel:
    """The feature preprocessing and fitted forest needed to score a patient."""

    features: FeatureMaker
    forest: Forest

    def with_probability(self, df: DataFrame, output_col: str) -> DataFrame:
        """Keep valid records and add the unrounded probability of disease, leaving existing columns unchanged."""
        prepared_df = self.features.with_inputs(df)
        inputs = [f"input_{feature}" for feature in self.forest.features]
        scored_df = self.forest.with_probabilities(
            prepared_df, output_col, feature_vector(inputs), feature_entries(inputs)
        )
        return scored_df.selectExpr(
            *map(quoted, df.columns), f"{output_col}[1] AS {output_col}"
        )

    def score_requests(self, requests: DataFrame) -> DataFrame:
        """Return the predicted class, risk label and rounded probability for valid requests in canonical form."""
        probability = col("probability")
        return self.with_probability(requests, "probability").select(
            REQUEST_ID,
            predicted_class(probability).alias("prediction"),
            risk_label(predicted_class(probability)).alias("risk_label"),
            round_half_even(probability, PROBABILITY_DECIMALS).alias(
                "probability_heart_disease"
            ),
        )

    def assess_forms(self, forms: DataFrame) -> DataFrame:
        """Build the full risk report for valid forms. The risk rules start from the model's rounded probability."""
        probability = col("model_probability")
        outputs = {
            "model_class": predicted_class(probability),
            "model_probability": round_half_even(probability, PROBABILITY_DECIMALS),
        }
        scored_df = self.with_probability(
            forms.withColumns(form_features()), "model_probability"
        ).withColumns(outputs)
        return with_risk_report(scored_df).selectExpr(
            FORM_ID, *outputs, *REPORT_COLUMNS
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save all artifacts to a self-contained directory, overwriting any existing ones."""
        write_model_status(spark, model_dir, complete=False)
        run_concurrently(
            spark,
            lambda: self.features.save(spark, model_dir),
            lambda: self.forest.save(spark, join_path(model_dir, FOREST)),
        )
        write_model_status(spark, model_dir, complete=True)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "PatientModel":
        """Load a saved model. If it is incomplete, raise an error that names the missing artifact."""
        require_complete_model(spark, model_dir)
        return cls(
            FeatureMaker.load(spark, model_dir),
            Forest.load(spark, join_path(model_dir, FOREST)),
        )
