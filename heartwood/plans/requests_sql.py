"""DuckDB SQL for request normalization, validation and drift."""

from heartwood.plans.exploration_sql import AGE_BMI_HISTOGRAMS
from heartwood.plans.shared_sql import (
    HABITS,
    MARKERS,
    MEASUREMENTS,
    RAW_FEATURES,
    for_each,
    number,
    rounded_bmi,
    stripped,
    union_for_each,
)

_NORMALIZED_TEXT_TEMPLATE = f"translate({stripped('$')}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_GENDER_TEMPLATE = f"CASE WHEN {_NORMALIZED_TEXT_TEMPLATE} IN ('m', 'male') THEN 'Male' WHEN {_NORMALIZED_TEXT_TEMPLATE} IN ('f', 'female') THEN 'Female' END AS $"
_LEVEL_TEMPLATE = f"""CASE WHEN {_NORMALIZED_TEXT_TEMPLATE} = 'low' THEN 'Low' WHEN {_NORMALIZED_TEXT_TEMPLATE} IN ('normal', 'medium', 'med') THEN 'Medium'
                  WHEN {_NORMALIZED_TEXT_TEMPLATE} = 'high' THEN 'High' END AS $"""
_YES_NO_TEMPLATE = f"""CASE WHEN {_NORMALIZED_TEXT_TEMPLATE} IN ('yes', 'y', 'true', '1') THEN 'Yes'
                   WHEN {_NORMALIZED_TEXT_TEMPLATE} IN ('no', 'n', 'false', '0') THEN 'No' END AS $"""

CANONICAL_REQUESTS = f"""
    SELECT DISTINCT * EXCLUDE (clinic_id, sent_at) REPLACE (
        {for_each(number("$") + " AS $", MEASUREMENTS)}, {for_each(_GENDER_TEMPLATE, ["gender"])},
        {for_each(_LEVEL_TEMPLATE, MARKERS)}, {for_each(_YES_NO_TEMPLATE, HABITS)})
    FROM scoring_requests"""

_FIELD_VIOLATION_TEMPLATE = """
    SELECT DISTINCT request_id, '$' AS field_name,
           CASE WHEN sent.$ IS NULL THEN 'missing'
                WHEN canonical.$ IS NULL THEN if(typeof(canonical.$) = 'DOUBLE', 'not_a_number', 'unknown_value')
                WHEN '$' = 'height' AND canonical.height <= 0 THEN 'not_positive' END AS fault,
           sent.$ AS raw_text
    FROM scoring_requests AS sent JOIN canonical USING (request_id) WHERE fault IS NOT NULL"""

REQUEST_FAULTS = f"WITH canonical AS ({CANONICAL_REQUESTS}) {union_for_each(_FIELD_VIOLATION_TEMPLATE, RAW_FEATURES)}"

TOP_REJECTED_VALUES = f"""
    SELECT field_name, (row_number() OVER (PARTITION BY field_name ORDER BY n DESC, spelling))::INT AS spelling_rank,
           spelling, n, n_clinics
    FROM (SELECT field_name, {stripped("raw_text")} AS spelling, count(DISTINCT request_id) AS n,
                 count(DISTINCT clinic_id) AS n_clinics
          FROM ({REQUEST_FAULTS}) JOIN scoring_requests USING (request_id) WHERE fault <> 'missing' GROUP BY ALL)
    QUALIFY spelling_rank <= 5"""

REQUEST_DRIFT = f"""
    WITH bins AS ({AGE_BMI_HISTOGRAMS}),
    faultless AS (
        SELECT age, {rounded_bmi("height", "weight")} AS bmi
        FROM ({CANONICAL_REQUESTS}) ANTI JOIN ({REQUEST_FAULTS}) USING (request_id)),
    incoming AS ({union_for_each("SELECT '$' AS feature, $ AS v FROM faultless", ["age", "bmi"])}),
    placed AS (FROM bins LEFT JOIN incoming USING (feature)),
    counts AS (
        SELECT feature, bin_no, n AS n_patients,
               count(*) FILTER (v >= lower_edge AND (v < upper_edge OR bin_no = 19 AND v = upper_edge)) AS n_requests
        FROM placed GROUP BY ALL
        UNION ALL SELECT feature, -1, 0, count(*) FILTER (v < lower_edge) FROM placed WHERE bin_no = 0 GROUP BY feature
        UNION ALL SELECT feature, 20, 0, count(*) FILTER (v > upper_edge)
        FROM placed WHERE bin_no = 19 GROUP BY feature)
    SELECT *, n_patients / nullif(sum(n_patients) OVER (PARTITION BY feature), 0) AS patient_share,
           n_requests / nullif(sum(n_requests) OVER (PARTITION BY feature), 0) AS request_share
    FROM counts"""
