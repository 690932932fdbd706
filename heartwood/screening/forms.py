"""Validation, feature mapping and risk reports for the risk calculator's short form."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    concat_ws,
    isnotnull,
    lit,
    struct,
    when,
)

from heartwood.functions import clinical
from heartwood.functions.columns import literal_array
from heartwood.operators.tables import require_columns
from heartwood.operators.validation import (
    Rules,
    is_valid,
    allowed_values_rule,
    quarantine,
    range_rule,
)
from heartwood.screening.columns import MARKERS

FORM_ID = "form_id"
FORM_SCHEMA = (
    "form_id bigint, clinic_id bigint, person_id bigint, submitted_at timestamp, age bigint, systolic_bp bigint, "
    "diastolic_bp bigint, height double, weight double, gender string, blood_sugar string, smoking_drinking string, "
    "glucose string, cholesterol string"
)
SCORED_FORM_SCHEMA = f"{FORM_SCHEMA}, model_class bigint, model_probability double"

# Valid ranges (inclusive), allowed values and defaults for the form fields.
LIMITS = {
    "age": (1, 120),
    "systolic_bp": (50, 250),
    "diastolic_bp": (30, 150),
    "height": (50, 250),
    "weight": (10, 300),
}
ALLOWED_VALUES = {
    "gender": ("Male", "Female"),
    "smoking_drinking": ("No", "Yes"),
    **dict.fromkeys(MARKERS, ("Normal", "Low", "High")),
}
DEFAULTS = {
    "age": 20,
    "systolic_bp": 120,
    "diastolic_bp": 80,
    "height": 170.0,
    "weight": 60.0,
    **{name: options[0] for name, options in ALLOWED_VALUES.items()},
}
# All valid combinations of the categorical field values.
_OPTION_COMBINATIONS = tuple(product(*ALLOWED_VALUES.values()))

REPORT_COLUMNS = (
    "probability",
    "confidence",
    "bp_status",
    "bp_severity",
    "combined_probability",
    "risk_level",
    "bmi",
    "bmi_status",
    "bmi_scaled",
)


def form_rules(forms: DataFrame) -> Rules:
    """Check that the required columns exist and return the validation rule for each field."""
    require_columns(forms, [FORM_ID, *LIMITS, *ALLOWED_VALUES], "The form table")
    rules = {name: range_rule(col(name), *limits) for name, limits in LIMITS.items()}
    return rules | {
        name: allowed_values_rule(col(name), options)
        for name, options in ALLOWED_VALUES.items()
    }


def filter_valid_forms(forms: DataFrame) -> DataFrame:
    """Return the forms that pass validation. Duplicates are kept."""
    return forms.filter(is_valid(form_rules(forms)))


def find_invalid_forms(forms: DataFrame, extra_rules: Rules | None = None) -> DataFrame:
    """Return the distinct forms that fail the form rules or ``extra_rules``, with their ``faults``."""
    return quarantine(forms, form_rules(forms), extra_rules)


def encode_options(forms: DataFrame) -> DataFrame:
    """Replace the five categorical columns of valid forms with ``options_no``, the index of their combination."""
    combinations = literal_array(map(",".join, _OPTION_COMBINATIONS), "string")
    return forms.withColumn(
        "options_no", array_position(combinations, concat_ws(",", *ALLOWED_VALUES)) - 1
    ).drop(*ALLOWED_VALUES)


def decode_options(forms: DataFrame) -> DataFrame:
    """Decode ``options_no`` back into the categorical columns."""
    column_values = zip(ALLOWED_VALUES, zip(*_OPTION_COMBINATIONS))
    decoded_cols = {
        name: literal_array(values, "string")[col("options_no")]
        for name, values in column_values
    }
    return forms.withColumns(decoded_cols).drop("options_no")


def form_features() -> dict[str, Column]:
    """Map form fields to the twelve raw features.

    ``smoking_drinking`` supplies both ``smoking`` and ``drinking``. The form doesn't collect physical activity, so
    those features are set to "No".
    """
    return {
        **{name: col(name) for name in ("age", "gender", "height", "weight")},
        **{
            name: when(col(name) == "Normal", "Medium").otherwise(col(name))
            for name in MARKERS
        },
        **dict.fromkeys(("smoking", "drinking"), col("smoking_drinking")),
        **dict.fromkeys(("yoga", "exercise", "gym"), lit("No")),
    }


def form_pressure_status() -> Column:
    """Return the form's blood pressure category."""
    return clinical.pressure_status(col("systolic_bp"), col("diastolic_bp"))


def with_body_mass(forms: DataFrame) -> DataFrame:
    """Add ``bmi``, its category ``bmi_status`` and its percentage of the meter's full scale, ``bmi_scaled``."""
    bmi = col("bmi")
    bmi_scaled = clinical.percent_of_scale(bmi, clinical.BMI_METER_FULL_SCALE)
    bmi_df = forms.withColumn(
        "bmi", clinical.reported_bmi(col("height"), col("weight"))
    )
    return bmi_df.withColumns(
        {"bmi_status": clinical.bmi_status(bmi), "bmi_scaled": bmi_scaled}
    )


def has_model_probability() -> Column:
    """Check that ``model_probability`` is in [0, 1]. A form gets a risk level if and only if this holds."""
    return col("model_probability").between(0.0, 1.0)


def with_risk_report(scored_forms: DataFrame) -> DataFrame:
    """Add the ``REPORT_COLUMNS`` to forms that have a ``model_class`` and a ``model_probability``.

    The predicted class is not recomputed after the low-marker adjustment, so its confidence can fall below 0.5.
    """
    required_cols = [
        "model_class",
        "model_probability",
        "systolic_bp",
        "diastolic_bp",
        "height",
        "weight",
        *MARKERS,
    ]
    valid_probability = when(has_model_probability(), col("model_probability"))
    adjusted_probability = clinical.adjust_for_low_markers(
        valid_probability, [col(name) for name in MARKERS]
    )
    probability = col("probability")
    bp_status = col("bp_status")
    derived_cols = {
        "confidence": clinical.prediction_confidence(col("model_class"), probability),
        "bp_severity": clinical.pressure_severity(bp_status),
        "combined_probability": clinical.combined_probability(probability, bp_status),
    }
    return (
        require_columns(scored_forms, required_cols, "The table of scored forms")
        .withColumns(
            {"probability": adjusted_probability, "bp_status": form_pressure_status()}
        )
        .withColumns(derived_cols)
        .withColumn("risk_level", clinical.risk_level(col("combined_probability")))
        .transform(with_body_mass)
    )


def latest_per_person(reports: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each person's latest report that has a risk level.

    The output has ``person_id``, ``submitted_at``, ``form_id`` and the given columns. Timestamp ties are broken by the
    highest ``form_id``. The aggregation is partially computed map-side, which avoids skew when one person submits many
    forms, and it also supports streaming DataFrames.
    """
    require_columns(
        reports,
        ["person_id", "submitted_at", FORM_ID, *columns],
        "The table of scored forms",
    )
    eligible_reports = reports.filter(
        has_model_probability() & isnotnull("person_id") & isnotnull("submitted_at")
    )
    latest = F.max(struct("submitted_at", FORM_ID, *columns))
    return (
        eligible_reports.groupBy("person_id")
        .agg(latest.alias("latest"))
        .select("person_id", "latest.*")
    )
