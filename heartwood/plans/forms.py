"""Validate, expand and summarise the risk calculator's forms.

Redelivered rows are exact duplicates, so each job selects the columns it needs and then deduplicates. Partial
aggregation also removes duplicates before the shuffle, so heavily duplicated forms do not cause skew.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    percentile_approx,
    struct,
)

from heartwood.functions import clinical
from heartwood.functions.columns import all_of
from heartwood.functions.numeric import finite
from heartwood.operators.distributions import density_curve, compute_extents
from heartwood.operators.tables import align_columns
from heartwood.operators.validation import violation_count
from heartwood.screening.columns import RAW_FEATURES
from heartwood.screening.forms import (
    DEFAULTS,
    FORM_ID,
    LIMITS,
    ALLOWED_VALUES,
    decode_options,
    encode_options,
    form_features,
    form_pressure_status,
    form_rules,
    find_invalid_forms,
    filter_valid_forms,
    with_body_mass,
)
from heartwood.sources.tables import read_table
from heartwood.storage import materialize

# At this accuracy, the quantile sketch has a rank error of at most 0.1 percent.
MEDIAN_ACCURACY = 1000


def read_forms(spark: SparkSession, data_dir: str, *also: str) -> DataFrame:
    """Read the form id, the ten form fields and any extra columns named in ``also``."""
    forms = read_table(spark, data_dir, "risk_forms")
    return align_columns(
        forms, [FORM_ID, *also, *LIMITS, *ALLOWED_VALUES], "The form table"
    )


def form_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every form field that violates the calculator's range limits or allowed values."""
    return find_invalid_forms(read_forms(spark, data_dir)).select(
        FORM_ID, inline("faults")
    )


def expand_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each valid form into the twelve features that the model expects."""
    valid_df = filter_valid_forms(read_forms(spark, data_dir)).drop(
        "systolic_bp", "diastolic_bp"
    )
    # Encode the options before deduplicating; as strings they would dominate memory use and shuffle size.
    deduplicated_df = decode_options(encode_options(valid_df).distinct())
    return align_columns(
        deduplicated_df.withColumns(form_features()), [FORM_ID, *RAW_FEATURES]
    )


def blood_pressure_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each form's blood pressure category, severity, risk uplift and advice text."""
    readings = (
        read_forms(spark, data_dir)
        .select(FORM_ID, "systolic_bp", "diastolic_bp")
        .distinct()
    )
    status = col("bp_status")
    return readings.select(
        FORM_ID, form_pressure_status().alias("bp_status")
    ).withColumns(
        {
            "bp_severity": clinical.pressure_severity(status),
            "uplift": clinical.pressure_uplift(status),
            "bp_note": clinical.pressure_note(status),
        }
    )


def bmi_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each form's BMI, BMI category and BMI scaled to 0-100."""
    measurements = (
        read_forms(spark, data_dir).select(FORM_ID, "height", "weight").distinct()
    )
    return with_body_mass(measurements).drop("height", "weight")


def clinic_pressure_by_bmi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate blood pressure and BMI categories for each clinic's valid forms."""
    forms = with_body_mass(
        filter_valid_forms(read_forms(spark, data_dir, "clinic_id", "person_id"))
    )
    categories_df = forms.select(
        FORM_ID,
        "clinic_id",
        "person_id",
        "bmi_status",
        form_pressure_status().alias("bp_status"),
    )
    return (
        categories_df.distinct()
        .groupBy("clinic_id", "bmi_status", "bp_status")
        .agg(count("*").alias("n_forms"), count_distinct("person_id").alias("n_people"))
        .withColumn(
            "share",
            col("n_forms")
            / F.sum("n_forms").over(Window.partitionBy("clinic_id", "bmi_status")),
        )
    )


def clinic_form_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data quality metrics per clinic: duplicates, validation errors and forms with only default values."""
    forms = read_forms(spark, data_dir, "clinic_id")
    has_only_defaults = all_of(
        col(name).eqNullSafe(value) for name, value in DEFAULTS.items()
    )
    form_counts = forms.groupBy(
        FORM_ID,
        "clinic_id",
        violation_count(form_rules(forms)).alias("faults"),
        has_only_defaults.alias("untouched"),
    ).count()
    n_invalid = count_if(col("faults") > 0)
    return form_counts.groupBy("clinic_id").agg(
        F.sum("count").alias("n_rows"),
        count("*").alias("n_forms"),
        n_invalid.alias("n_faulty"),
        F.sum("faults").alias("n_faults"),
        (n_invalid / count("*")).alias("faulty_share"),
        count_if("untouched").alias("n_untouched"),
    )


def approx_clinic_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each measurement's median per clinic, for imputation when exact medians are too expensive."""
    forms = read_forms(spark, data_dir, "clinic_id").drop(*ALLOWED_VALUES).distinct()
    measurements = forms.withColumns({name: finite(col(name)) for name in LIMITS})
    estimates = [
        struct(
            lit(name).alias("feature"),
            count(name).alias("n"),
            percentile_approx(name, 0.5, MEDIAN_ACCURACY).alias("median_estimate"),
        )
        for name in LIMITS
    ]
    medians_df = measurements.groupBy("clinic_id").agg(
        array(*estimates).alias("estimates")
    )
    return medians_df.select("clinic_id", inline("estimates")).filter("n > 0")


def approx_bmi_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the density curve of unrounded BMI over all valid forms."""
    forms = (
        with_body_mass(filter_valid_forms(read_forms(spark, data_dir)))
        .select(FORM_ID, "bmi")
        .distinct()
    )
    values = materialize(forms.select("bmi")).selectExpr(
        "'bmi' AS feature", "bmi AS number", "1L AS n"
    )
    curve = density_curve(values, compute_extents(values), pooled=True)
    return curve.selectExpr("point_no", "x", "density AS density_estimate")


JOBS = (
    form_faults,
    expand_forms,
    blood_pressure_categories,
    bmi_categories,
    clinic_pressure_by_bmi,
    clinic_form_quality,
    approx_clinic_medians,
    approx_bmi_density,
)
