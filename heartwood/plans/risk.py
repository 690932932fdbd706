"""Risk reports and summaries for archived forms that a model has already scored."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    isnotnull,
    lit,
)

from heartwood.functions.clinical import RISK_LEVELS, risk_level
from heartwood.functions.columns import map_lookup
from heartwood.functions.text import format_fixed_point, percent_text
from heartwood.operators.tables import require_columns, top_per_group
from heartwood.screening.forms import (
    FORM_ID,
    REPORT_COLUMNS,
    has_model_probability,
    latest_per_person,
    with_risk_report,
)
from heartwood.sources.tables import read_table

PEOPLE_PER_CLINIC = 15


def _load_risk_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all archived forms and add risk report columns. Each job deduplicates after selecting its columns."""
    forms = read_table(spark, data_dir, "archived_forms")
    return with_risk_report(
        require_columns(forms, [FORM_ID], "The table of scored forms")
    )


def risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the marker, blood-pressure and BMI rules to each scored form."""
    return (
        _load_risk_reports(spark, data_dir)
        .selectExpr(FORM_ID, *REPORT_COLUMNS)
        .distinct()
    )


def format_risk_summaries(reports: DataFrame) -> DataFrame:
    """Format risk reports as short user-facing strings."""
    bmi_text = concat(
        lit("BMI: "),
        format_fixed_point(col("bmi"), 1),
        lit(" ("),
        "bmi_status",
        lit(")"),
    )
    return reports.select(
        FORM_ID,
        percent_text(col("probability")).alias("probability_text"),
        percent_text(col("confidence")).alias("confidence_text"),
        percent_text(col("combined_probability")).alias("combined_text"),
        map_lookup(
            col("risk_level"),
            {level: level.lower() for level in RISK_LEVELS},
            "string",
            "string",
        ).alias("tone"),
        concat(lit("BP category: "), "bp_status").alias("bp_text"),
        bmi_text.alias("bmi_text"),
    )


def risk_summary_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each report that has a risk level as percentages, a display tone, and blood-pressure and BMI text."""
    reports = _load_risk_reports(spark, data_dir).filter(has_model_probability())
    return format_risk_summaries(
        reports.selectExpr(FORM_ID, *REPORT_COLUMNS)
        .drop("bp_severity", "bmi_scaled")
        .distinct()
    )


def risk_levels_by_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the forms and people at each risk level, by blood-pressure category."""
    reports = _load_risk_reports(spark, data_dir).filter(has_model_probability())
    forms = reports.select(
        FORM_ID, "person_id", "bp_status", "combined_probability"
    ).distinct()
    bp_status = coalesce("bp_status", lit("Unknown")).alias("bp_status")
    return (
        forms.groupBy(
            bp_status, risk_level(col("combined_probability")).alias("risk_level")
        )
        .agg(
            count("*").alias("n_forms"),
            count_distinct("person_id").alias("n_people"),
            avg("combined_probability").alias("mean_combined"),
        )
        .withColumn(
            "share",
            col("n_forms") / F.sum("n_forms").over(Window.partitionBy("bp_status")),
        )
    )


def risk_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often the marker and blood-pressure adjustments, in that order, raise the model's risk level."""
    levels = (
        _load_risk_reports(spark, data_dir)
        .filter(has_model_probability())
        .select(
            FORM_ID,
            risk_level(col("model_probability")).alias("model_level"),
            risk_level(col("probability")).alias("marker_level"),
            "risk_level",
            (col("confidence") < 0.5).alias("doubtful"),
        )
    )
    return (
        levels.distinct()
        .groupBy("model_level", "marker_level", "risk_level")
        .agg(count("*").alias("n"), count_if("doubtful").alias("n_doubtful"))
    )


def highest_risk_per_clinic(
    spark: SparkSession, data_dir: str, people: int = PEOPLE_PER_CLINIC
) -> DataFrame:
    """List the highest-risk people per clinic, ranked by the combined probability on their latest form."""
    latest_forms = latest_per_person(
        _load_risk_reports(spark, data_dir), ["clinic_id", "combined_probability"]
    )
    sort_cols = [desc("combined_probability"), col("person_id")]
    ranked_df = top_per_group(
        latest_forms.filter(isnotnull("clinic_id")),
        ["clinic_id"],
        sort_cols,
        people,
        "risk_rank",
    )
    level = risk_level(col("combined_probability")).alias("risk_level")
    return ranked_df.select(
        "clinic_id", "risk_rank", "person_id", FORM_ID, "combined_probability", level
    )


JOBS = (
    risk_report,
    risk_summary_text,
    risk_levels_by_pressure,
    risk_level_shifts,
    highest_risk_per_clinic,
)
