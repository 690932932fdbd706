"""Streaming jobs that incrementally update their results as input files arrive.

Each job processes the files added since its last run with the same ``out_dir`` and returns the cumulative result.
If ``every`` is set to a trigger interval such as ``"1 minute"``, it runs until stopped. Results are unaffected by
arrival order, duplicate deliveries and restarts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_from_unix_date,
    floor,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    unix_seconds,
)

from heartwood.concurrency import run_concurrently
from heartwood.functions.numeric import finite
from heartwood.models.folder import OWN_MODEL, get_complete_model_dir
from heartwood.operators import metrics
from heartwood.operators.scaling import mean_and_scale
from heartwood.plans.runs import BY_RUN
from heartwood.plans.scoring import load_or_train_model
from heartwood.screening import forms
from heartwood.screening.columns import MEASUREMENTS, RAW_FEATURES, SCALED_FEATURES
from heartwood.screening.patients import with_bmi
from heartwood.screening.requests import REQUEST_ID, REQUEST_SCHEMA, ParsedRequests
from heartwood.sources.tables import OutputFolder
from heartwood.streaming.runner import (
    read_table_stream,
    first_arrivals,
    has_started,
    reads_batch_repeatedly,
    run_stream,
    updated_arrivals,
)
from heartwood.streaming.tables import AppendTable, KeyedTable

SECONDS_PER_DAY = 86_400

VIOLATIONS_SCHEMA = "faults array<struct<field_name string, fault string>>"
CLEAN_REQUESTS_SCHEMA = (
    "request_id bigint, clinic_id bigint, sent_at timestamp, "
    + ", ".join(
        f"{name} {'double' if name in MEASUREMENTS else 'string'}"
        for name in RAW_FEATURES
    )
)
RISK_REPORTS_SCHEMA = (
    "form_id bigint, model_class bigint, model_probability double, probability double, confidence double, "
    "bp_status string, bp_severity string, combined_probability double, risk_level string, bmi double, "
    "bmi_status string, bmi_scaled double"
)
DAILY_COUNTS_SCHEMA = (
    "form_day date, clinic_id bigint, bp_status string, n bigint, max_systolic bigint"
)
LATEST_RISKS_SCHEMA = (
    "person_id bigint, form_id bigint, clinic_id bigint, submitted_at timestamp, bp_status string, "
    "combined_probability double, risk_level string"
)
TEST_CASES_SCHEMA = "run_id bigint, actual bigint, predicted bigint"
RUN_METRICS_SCHEMA = "run_id bigint, n bigint, correct bigint, accuracy double, n_classes bigint, macro_f1 double"
PATIENT_MEASUREMENTS_SCHEMA = "age bigint, height double, weight double"
SCALER_STATISTICS_SCHEMA = (
    "feature string, n bigint, gaps bigint, mean double, scale double"
)


def stream_request_intake(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Deduplicate requests, writing valid ones to ``clean`` (normalized) and the rest to ``quarantine``.

    Quarantined requests retain their raw values and list their validation errors in ``faults``.
    """
    out = OutputFolder.of(spark, out_dir, "stream_request_intake")
    clean_table = AppendTable(spark, out.path("clean"), CLEAN_REQUESTS_SCHEMA)
    quarantine_table = AppendTable(
        spark, out.path("quarantine"), f"{REQUEST_SCHEMA}, {VIOLATIONS_SCHEMA}"
    )

    @reads_batch_repeatedly
    def route_requests(batch_df: DataFrame, batch_id: int) -> None:
        parsed = ParsedRequests(batch_df)
        run_concurrently(
            batch_df.sparkSession,
            lambda: clean_table.append(parsed.valid("clinic_id", "sent_at"), batch_id),
            lambda: quarantine_table.append(parsed.invalid(), batch_id),
        )

    requests = read_table_stream(spark, data_dir, "scoring_requests", REQUEST_SCHEMA)
    run_stream(
        first_arrivals(requests, REQUEST_ID), "append", out, route_requests, every
    )

    meta_cols = [REQUEST_ID, "clinic_id", "sent_at"]
    accepted = clean_table.read().selectExpr(
        *meta_cols, "true AS accepted", "'' AS faulty_fields"
    )
    return accepted.union(
        quarantine_table.read().selectExpr(
            *meta_cols, "false", "array_join(faults.field_name, ',')"
        )
    )


def risk_calculator_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append a risk report for each valid incoming form and quarantine invalid forms with their validation errors.

    Without ``model_dir`` or a model in the output directory, the first run trains one on the patient table and later
    runs reuse it.
    """
    out = OutputFolder.of(spark, out_dir, "risk_calculator_stream")
    form_stream = read_table_stream(spark, data_dir, "risk_forms", forms.FORM_SCHEMA)
    previous_model_dir = (
        get_complete_model_dir(spark, out.path(OWN_MODEL)) if has_started(out) else None
    )
    model = load_or_train_model(data_dir, out, model_dir or previous_model_dir)
    reports_table = AppendTable(spark, out.path("reports"), RISK_REPORTS_SCHEMA)
    quarantine_table = AppendTable(
        spark, out.path("quarantine"), f"{forms.FORM_SCHEMA}, {VIOLATIONS_SCHEMA}"
    )
    model_rules = model.features.rules(forms.form_features())

    @reads_batch_repeatedly
    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            batch_df.sparkSession,
            lambda: reports_table.append(
                model.assess_forms(forms.filter_valid_forms(batch_df)), batch_id
            ),
            lambda: quarantine_table.append(
                forms.find_invalid_forms(batch_df, model_rules), batch_id
            ),
        )

    run_stream(
        first_arrivals(form_stream, forms.FORM_ID), "append", out, score_batch, every
    )
    return reports_table.read()


def stream_daily_pressure_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Count valid forms by clinic, UTC day and blood pressure category. Late forms update their submission day."""
    out = OutputFolder.of(spark, out_dir, "stream_daily_pressure_counts")
    keys = ["form_day", "clinic_id", "bp_status"]
    table = KeyedTable(
        spark,
        out.path("daily_counts"),
        DAILY_COUNTS_SCHEMA,
        keys,
        merge={"n": F.sum, "max_systolic": F.max},
    )
    utc_day = date_from_unix_date(
        floor(unix_seconds("submitted_at") / SECONDS_PER_DAY).cast("int")
    )
    readings = (
        forms.filter_valid_forms(
            read_table_stream(spark, data_dir, "risk_forms", forms.FORM_SCHEMA)
        )
        .filter(isnotnull("submitted_at"))
        .withColumns({"form_day": utc_day, "bp_status": forms.form_pressure_status()})
        .select(forms.FORM_ID, *keys, "systolic_bp")
    )

    def upsert_counts(batch_df: DataFrame, batch_id: int) -> None:
        counts = batch_df.groupBy(*keys).agg(
            count("*").alias("n"), F.max("systolic_bp").alias("max_systolic")
        )
        table.upsert(counts, batch_id)

    run_stream(updated_arrivals(readings), "update", out, upsert_counts, every)
    return table.read()


def stream_latest_risk(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert each person's risk from their latest scored form. An older form never overwrites a newer one."""
    out = OutputFolder.of(spark, out_dir, "stream_latest_risk")
    table = KeyedTable(
        spark, out.path("latest_risk"), LATEST_RISKS_SCHEMA, ["person_id"]
    )
    reports = forms.with_risk_report(
        read_table_stream(spark, data_dir, "archived_forms", forms.SCORED_FORM_SCHEMA)
    )
    latest = forms.latest_per_person(
        reports, ["clinic_id", "bp_status", "combined_probability", "risk_level"]
    )
    run_stream(latest, "update", out, table.upsert, every)
    return table.read()


def stream_run_accuracy(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update each run's accuracy and macro F1, storing only confusion matrix counts as state."""
    out = OutputFolder.of(spark, out_dir, "stream_run_accuracy")
    cell_keys = [*BY_RUN, "actual", "predicted"]
    counts_table = KeyedTable(
        spark,
        out.path("confusion_counts"),
        f"{TEST_CASES_SCHEMA}, n bigint",
        cell_keys,
        bucket_by=BY_RUN,
    )
    metrics_table = KeyedTable(
        spark, out.path("run_metrics"), RUN_METRICS_SCHEMA, BY_RUN
    )

    @reads_batch_repeatedly
    def upsert_metrics(batch_df: DataFrame, batch_id: int) -> None:
        updated_buckets = counts_table.upsert(batch_df.repartition(*BY_RUN), batch_id)
        run_counts = counts_table.read(updated_buckets).join(
            batch_df.select(*BY_RUN).distinct(), list(BY_RUN), "semi"
        )
        run_metrics = metrics.overall_metrics(
            metrics.per_class_metrics(run_counts, BY_RUN), BY_RUN
        )
        metric_exprs = [
            "n",
            "correct",
            "accuracy",
            "n_classes",
            "macro_f1_score AS macro_f1",
        ]
        metrics_table.upsert(run_metrics.selectExpr(*BY_RUN, *metric_exprs), batch_id)

    predictions = read_table_stream(
        spark, data_dir, "holdout_scores", TEST_CASES_SCHEMA
    )
    run_stream(
        metrics.confusion_counts(predictions, BY_RUN),
        "update",
        out,
        upsert_metrics,
        every,
    )
    return metrics_table.read()


def stream_scaler_statistics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update the scaler's means and standard deviations from new patient records without rescanning old rows."""
    out = OutputFolder.of(spark, out_dir, "stream_scaler_statistics")
    table = KeyedTable(
        spark, out.path("statistics"), SCALER_STATISTICS_SCHEMA, ["feature"]
    )
    patients = read_table_stream(
        spark, data_dir, "patients", PATIENT_MEASUREMENTS_SCHEMA
    )
    measurements = with_bmi(
        patients.withColumns({name: finite(col(name)) for name in MEASUREMENTS})
    )
    feature_stats = [
        struct(
            lit(name), count(name), count_if(isnull(name)), *mean_and_scale(col(name))
        )
        for name in SCALED_FEATURES
    ]

    def upsert_statistics(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(
            batch_df.select(inline("features")).toDF(
                "feature", "n", "gaps", "mean", "scale"
            ),
            batch_id,
        )

    run_stream(
        measurements.agg(array(*feature_stats).alias("features")),
        "complete",
        out,
        upsert_statistics,
        every,
    )
    return table.read()


JOBS = (
    stream_request_intake,
    risk_calculator_stream,
    stream_daily_pressure_counts,
    stream_latest_risk,
    stream_run_accuracy,
    stream_scaler_statistics,
)
