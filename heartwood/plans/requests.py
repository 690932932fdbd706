"""Reading and validating scoring requests before inference."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    inline,
    map_from_arrays,
    try_divide,
)

from heartwood.functions.columns import array_of, literal_array
from heartwood.functions.text import strip
from heartwood.operators.distributions import histogram
from heartwood.operators.frequencies import value_counts
from heartwood.operators.tables import align_columns, require_columns, top_per_group
from heartwood.operators.validation import require_valid_rows
from heartwood.plans.exploration import (
    BINS,
    CHARTED_NUMERIC_COLUMNS,
    charted_value_counts,
    impute_measurements,
)
from heartwood.plans.preparation import read_patients
from heartwood.screening.columns import RAW_FEATURES
from heartwood.screening.patients import with_bmi
from heartwood.screening.requests import REQUEST_ID, ParsedRequests, canonical_fields
from heartwood.sources.tables import read_table

TOP_SPELLINGS = 5


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw scoring requests, including duplicates."""
    return read_table(spark, data_dir, "scoring_requests")


def _explode_violations(requests: ParsedRequests) -> DataFrame:
    """Explode invalid requests into one row per violation, with ``field_name``, ``fault`` and ``raw_text``."""
    raw_values = map_from_arrays(
        literal_array(RAW_FEATURES, "string"), array_of(RAW_FEATURES, "string")
    )
    return (
        requests.invalid()
        .select("*", inline("faults"))
        .withColumn("raw_text", raw_values[col("field_name")])
    )


def canonical_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize request fields to numbers and canonical category values, with null for unparseable values."""
    requests = align_columns(
        read_requests(spark, data_dir), [REQUEST_ID, *RAW_FEATURES], "The request table"
    )
    return requests.distinct().withColumns(canonical_fields())


def request_faults(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """List each request's validation errors. With ``strict``, any invalid request fails the job."""
    requests = ParsedRequests(
        read_requests(spark, data_dir).drop("clinic_id", "sent_at")
    )
    if strict:
        require_valid_rows(requests.rows, REQUEST_ID, requests.rules)
    return _explode_violations(requests).select(
        REQUEST_ID, "field_name", "fault", "raw_text"
    )


def top_rejected_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent rejected values per field, as candidates for new synonyms or upstream fixes."""
    requests = ParsedRequests(
        require_columns(read_requests(spark, data_dir), ["clinic_id"]).drop("sent_at")
    )
    rejected_counts = (
        _explode_violations(requests)
        .filter("fault != 'missing'")
        .groupBy("field_name", strip(col("raw_text")).alias("spelling"))
        .agg(count("*").alias("n"), count_distinct("clinic_id").alias("n_clinics"))
    )
    ranked_df = top_per_group(
        rejected_counts,
        ["field_name"],
        [desc("n"), col("spelling")],
        TOP_SPELLINGS,
        "spelling_rank",
    )
    return ranked_df.select("field_name", "spelling_rank", "spelling", "n", "n_clinics")


def request_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the age and BMI distributions of valid requests and patients, using the patient histogram bins."""
    patient_counts, ranges = charted_value_counts(
        impute_measurements(read_patients(spark, data_dir))
    )
    requests = with_bmi(ParsedRequests(read_requests(spark, data_dir)).valid())
    request_counts = value_counts(
        requests.select(REQUEST_ID, *CHARTED_NUMERIC_COLUMNS).distinct(),
        CHARTED_NUMERIC_COLUMNS,
    )
    patient_histogram, request_histogram = (
        histogram(counts, ranges, BINS, outer_bins=True).select(
            "feature", "bin_no", col("n").alias(count_col)
        )
        for counts, count_col in (
            (patient_counts, "n_patients"),
            (request_counts, "n_requests"),
        )
    )
    feature_window = Window.partitionBy("feature")
    return patient_histogram.join(request_histogram, ["feature", "bin_no"]).withColumns(
        {
            "patient_share": try_divide(
                "n_patients", F.sum("n_patients").over(feature_window)
            ),
            "request_share": try_divide(
                "n_requests", F.sum("n_requests").over(feature_window)
            ),
        }
    )


JOBS = (canonical_requests, request_faults, top_rejected_values, request_drift)
