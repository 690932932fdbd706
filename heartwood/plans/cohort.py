"""Jobs for the additive risk formula: generating synthetic patients, scoring patients and refitting coefficients."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from heartwood.concurrency import run_concurrently
from heartwood.functions.formula import formula_terms, illness_probability, linear_score
from heartwood.models.logistic import fit_logistic
from heartwood.operators.tables import align_columns, literal_table
from heartwood.screening.columns import LABEL, ROW_ID
from heartwood.screening.patients import select_patient_columns
from heartwood.screening.synthetic import generate_synthetic_patients
from heartwood.sources.csv_files import write_csv
from heartwood.sources.tables import OutputFolder, read_table


def generate_cohort(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = 42
) -> DataFrame:
    """Generate one reproducible synthetic patient per customer and write the cohort as CSV."""
    out = OutputFolder.of(spark, out_dir, "generate_cohort")
    customers = align_columns(
        read_table(spark, data_dir, "customer"), ["c_custkey"], "The customer table"
    )
    cohort = generate_synthetic_patients(customers, "c_custkey", seed)
    _, class_counts = run_concurrently(
        spark,
        lambda: write_csv(cohort, out.path("cohort.csv")),
        lambda: dict(sorted(cohort.groupBy(LABEL).count().collect())),
    )
    out.report(
        rows=sum(class_counts.values()),
        columns=len(cohort.columns),
        classes=class_counts,
    )
    return cohort


def linear_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every patient with the fixed formula, as a baseline that needs no trained model."""
    patients = select_patient_columns(read_table(spark, data_dir, "patients"))
    scored = patients.select(ROW_ID, F.round(linear_score(), 6).alias("score"))
    return scored.withColumn("probability", illness_probability(col("score")))


def risk_formula_fit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit the formula to labelled patients by logistic regression. Coefficients are null if not identifiable."""
    fit = fit_logistic(
        select_patient_columns(read_table(spark, data_dir, "patients")),
        formula_terms(),
        LABEL,
    )
    out = OutputFolder.of(spark, out_dir, "risk_formula_fit")
    out.report(
        rows=fit.n_rows,
        iterations=fit.iterations,
        converged=fit.converged,
        coefficients=fit.coefficients,
    )
    terms = [
        (term, coefficient, fit.n_rows)
        for term, coefficient in fit.coefficients.items()
    ]
    return literal_table(spark, terms, "term string, coefficient double, n bigint")


JOBS = (generate_cohort, linear_risk_score, risk_formula_fit)
