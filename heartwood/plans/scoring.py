"""Scoring, export and feature importance jobs for the heart-risk model.

Each job accepts a ``model_dir`` written by training. If it is omitted, the job looks for a trained model in its own
output folder, then falls back to training one on the input patient table. Jobs never modify the model they load.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from heartwood.concurrency import run_concurrently
from heartwood.errors import HeartwoodError
from heartwood.functions.clinical import predicted_class
from heartwood.models.folder import MODEL, OWN_MODEL, get_complete_model_dir
from heartwood.models.patient_model import FeatureMaker, PatientModel
from heartwood.plans.preparation import read_patients
from heartwood.plans.reports import write_feature_ranking
from heartwood.plans.requests import read_requests
from heartwood.plans.training import fit_features, fit_patient_model
from heartwood.screening.forms import (
    FORM_ID,
    LIMITS,
    ALLOWED_VALUES,
    form_features,
    find_invalid_forms,
    filter_valid_forms,
)
from heartwood.screening.requests import REQUEST_ID, ParsedRequests
from heartwood.sources.tables import OutputFolder, read_table
from heartwood.storage import is_same_path

PROBABILITY_TOLERANCE = 1e-12


def load_or_train_model(
    data_dir: str, out: OutputFolder, model_dir: str | None
) -> PatientModel:
    """Load the model from ``model_dir`` or the output folder, falling back to training, saving and reloading one."""
    model_dir = model_dir or get_complete_model_dir(out.spark, out.path(MODEL))
    if model_dir is None:
        model_dir = out.path(OWN_MODEL)
        fit_patient_model(read_patients(out.spark, data_dir)).save(out.spark, model_dir)
    return PatientModel.load(out.spark, model_dir)


def prepare_requests(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Convert valid requests to model input using the encodings, scaler and column order from training."""
    requests = ParsedRequests(read_requests(spark, data_dir)).valid().distinct()
    if model_dir is None:
        _, preprocessor = fit_features(read_patients(spark, data_dir))
    else:
        preprocessor = FeatureMaker.load(spark, model_dir)
    return preprocessor.prepare(requests, REQUEST_ID)


def score_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Normalise and score requests. Invalid requests and those the model can't score are written to ``quarantine``."""
    out = OutputFolder.of(spark, out_dir, "score_requests")
    requests = ParsedRequests(read_requests(spark, data_dir))
    model = load_or_train_model(data_dir, out, model_dir)
    model_rules = model.features.rules(requests.values)
    scores, _ = run_concurrently(
        spark,
        lambda: out.write("scores", model.score_requests(requests.valid().distinct())),
        lambda: out.write("quarantine", requests.invalid(model_rules)),
    )
    return scores


def export_and_reload_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Export a self-contained model to ``<out_dir>/export`` and compare its request scores with the original's."""
    out = OutputFolder.of(spark, out_dir, "export_and_reload_model")
    requests = ParsedRequests(read_requests(spark, data_dir)).valid().distinct()
    export_dir = out.path("export")
    model_dir = model_dir or get_complete_model_dir(spark, out.path(MODEL))
    if model_dir is None:
        original_model = fit_patient_model(read_patients(spark, data_dir))
        original_model.save(spark, out.path(OWN_MODEL))
        saved_model = PatientModel.load(spark, out.path(OWN_MODEL))
    elif is_same_path(spark, model_dir, export_dir):
        raise HeartwoodError(f"The model at {model_dir} can't be exported onto itself.")
    else:
        original_model = saved_model = PatientModel.load(spark, model_dir)
    saved_model.save(spark, export_dir)

    scored_df = original_model.with_probability(requests, "original_probability")
    scored_df = PatientModel.load(spark, export_dir).with_probability(
        scored_df, "copy_probability"
    )
    original_prob = col("original_probability")
    copy_prob = col("copy_probability")
    is_match = (F.abs(original_prob - copy_prob) <= PROBABILITY_TOLERANCE) & (
        predicted_class(original_prob) == predicted_class(copy_prob)
    )
    return scored_df.select(
        REQUEST_ID, original_prob, copy_prob, is_match.alias("same_answer")
    )


def risk_calculator(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Build a risk report for each valid form, combining the model score with the blood pressure and BMI rules."""
    out = OutputFolder.of(spark, out_dir, "risk_calculator")
    forms = read_table(spark, data_dir, "risk_forms")
    valid_forms = filter_valid_forms(forms).select(FORM_ID, *LIMITS, *ALLOWED_VALUES)
    model = load_or_train_model(data_dir, out, model_dir)
    model_rules = model.features.rules(form_features())
    reports, _ = run_concurrently(
        spark,
        lambda: out.write("reports", model.assess_forms(valid_forms.distinct())),
        lambda: out.write("quarantine", find_invalid_forms(forms, model_rules)),
    )
    return reports


def trained_forest_importances(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Rank the heart-risk model's thirteen features by impurity-based importance."""
    out = OutputFolder.of(spark, out_dir, "trained_forest_importances")
    model_dir = model_dir or get_complete_model_dir(spark, out.path(MODEL))
    model = (
        PatientModel.load(spark, model_dir)
        if model_dir
        else fit_patient_model(read_patients(spark, data_dir))
    )
    return write_feature_ranking(
        out, model.forest.importances(spark), len(model.forest.features)
    )


JOBS = (
    prepare_requests,
    score_requests,
    export_and_reload_model,
    risk_calculator,
    trained_forest_importances,
)
