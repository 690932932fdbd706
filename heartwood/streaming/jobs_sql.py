"""DuckDB reference queries for the streaming jobs' results once all input has been processed."""

from heartwood.plans.forms_sql import VALID_FORMS
from heartwood.plans.requests_sql import REQUEST_FAULTS
from heartwood.plans.risk_sql import LATEST_RISKS
from heartwood.plans.runs_sql import CLASS_MEASURES
from heartwood.plans.shared_sql import (
    MEASUREMENTS,
    RAW_FEATURES,
    finite,
    for_each,
    rounded_bmi,
    union_for_each,
)

STREAM_REQUEST_INTAKE = f"""
    SELECT request_id, clinic_id, sent_at, count(field_name) = 0 AS accepted,
           coalesce(string_agg(field_name, ',' ORDER BY list_position({list(RAW_FEATURES)}, field_name)), '')
               AS faulty_fields
    FROM (SELECT DISTINCT request_id, clinic_id, sent_at FROM scoring_requests)
    LEFT JOIN ({REQUEST_FAULTS}) USING (request_id) GROUP BY request_id, clinic_id, sent_at"""

STREAM_DAILY_PRESSURE_COUNTS = f"""
    SELECT make_timestamp(epoch_us(submitted_at))::DATE AS form_day, clinic_id, bp_status, count(*) AS n,
           max(systolic_bp) AS max_systolic
    FROM ({VALID_FORMS}) WHERE submitted_at IS NOT NULL GROUP BY ALL"""

STREAM_LATEST_RISK = LATEST_RISKS

STREAM_RUN_ACCURACY = f"""
    SELECT run_id, sum(support)::BIGINT AS n, sum(correct)::BIGINT AS correct, sum(correct) / sum(support) AS accuracy,
           count(*) AS n_classes, avg(f1_score) AS macro_f1
    FROM ({CLASS_MEASURES}) GROUP BY run_id"""

_FEATURE_STATISTICS_TEMPLATE = """
    SELECT '$' AS feature, count($) AS n, count(*) - count($) AS gaps, avg($) AS mean,
           if(min($) = max($), 1, stddev_pop($)) AS scale
    FROM measured"""

STREAM_SCALER_STATISTICS = f"""
    WITH measured AS (
        SELECT *, {rounded_bmi("height", "weight")} AS bmi
        FROM (SELECT {for_each(finite("$") + " AS $", MEASUREMENTS)} FROM patients))
    {union_for_each(_FEATURE_STATISTICS_TEMPLATE, [*MEASUREMENTS, "bmi"])}"""
