"""DuckDB SQL for the study table's CSV round trip, profiling and one-hot encoding."""

from heartwood.plans.shared_sql import (
    finite,
    for_each,
    pairwise_correlations,
    union_for_each,
    null_if_missing,
)

_TEXT_FEATURES = ["sex", "pain_type", "ecg", "ward", "protocol"]
_NUMERIC_COLUMNS = [
    "age",
    "resting_bp",
    "serum_cholesterol",
    "peak_pulse",
    "st_drop",
    "lead_count",
]
_BOOLEAN_COLUMNS = ["fasting_sugar_high", "effort_angina"]
_FINITE_DOUBLES = for_each(finite("$") + " AS $", ["serum_cholesterol", "st_drop"])

STUDY_PREVIEW = "FROM study_records ORDER BY row_id LIMIT 5"

STUDY_CSV_ROUND_TRIP = f"""
    SELECT * REPLACE ({_FINITE_DOUBLES}, {for_each(null_if_missing("$") + " AS $", [*_TEXT_FEATURES, "disease"])})
    FROM study_records"""

STUDY_CORRELATIONS = pairwise_correlations("study_records", _NUMERIC_COLUMNS)

_DISTINCT_COUNT_TEMPLATE = """
    SELECT '$' AS column_name, coalesce(sum(n), 0)::BIGINT AS n_values, count(*) AS n_distinct,
           coalesce(max(n), 0) AS top_count
    FROM (SELECT count(*) AS n FROM records WHERE $ IS NOT NULL GROUP BY $)"""

STUDY_DISTINCT_COUNTS = f"""
    WITH records AS (SELECT * REPLACE ({_FINITE_DOUBLES}) FROM study_records)
    {union_for_each(_DISTINCT_COUNT_TEMPLATE, [*_TEXT_FEATURES, *_NUMERIC_COLUMNS, *_BOOLEAN_COLUMNS, "disease"])}"""

_UNPIVOT_TEMPLATE = (
    "SELECT row_id, '$' AS name, $ AS value FROM study_records WHERE $ IS NOT NULL"
)

ONE_HOT_STUDY = f"""
    SELECT row_id, dense_rank() OVER (ORDER BY list_position({_TEXT_FEATURES}, name), value) AS flag_no,
           name || '_' || value AS flag_name
    FROM (FROM ({union_for_each(_UNPIVOT_TEMPLATE, _TEXT_FEATURES)})
          QUALIFY value > min(value) OVER (PARTITION BY name))"""
