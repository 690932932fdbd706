"""DuckDB SQL queries for exploratory analysis of the patient table."""

from heartwood.plans.preparation_sql import IMPUTED_PATIENTS, PREPROCESS_PATIENTS
from heartwood.plans.shared_sql import (
    CATEGORIES,
    MEASUREMENTS,
    MODEL_FEATURES,
    RAW_FEATURES,
    finite,
    for_each,
    pairwise_correlations,
    union_for_each,
)

_MISSING_COUNT_TEMPLATE = """
    SELECT '$' AS column_name, count(*) AS cells, count(*) - count($) AS nulls,
           count(*) FILTER (typeof($) = 'DOUBLE' AND NOT isfinite(try_cast($ AS DOUBLE))) AS non_finite
    FROM patients"""

MISSING_COUNTS = f"""
    WITH gaps AS ({union_for_each(_MISSING_COUNT_TEMPLATE, [*RAW_FEATURES, "heart_disease"])})
    SELECT *, (nulls + non_finite) / nullif(cells, 0) AS gap_share
    FROM (FROM gaps
          UNION ALL SELECT 'total', sum(cells)::BIGINT, sum(nulls)::BIGINT, sum(non_finite)::BIGINT FROM gaps)"""

CLASS_DISTRIBUTION = """
    SELECT heart_disease, count(*) AS n, count(*) / sum(count(*)) OVER () AS share
    FROM patients WHERE heart_disease IS NOT NULL GROUP BY heart_disease"""

_MARKER_LEVELS_TEMPLATE = """
    SELECT '$' AS marker, marker_level, level_no, (SELECT count(*) FROM filled WHERE $ = marker_level) AS n
    FROM (VALUES ('Low', 1), ('Medium', 2), ('High', 3)) AS levels (marker_level, level_no)"""

MARKER_LEVEL_COUNTS = f"""
    WITH filled AS ({IMPUTED_PATIENTS}) {union_for_each(_MARKER_LEVELS_TEMPLATE, ["cholesterol", "glucose"])}"""

CORRELATION_MATRIX = f"""
    WITH processed AS ({PREPROCESS_PATIENTS})
    FROM ({pairwise_correlations("processed", [*MODEL_FEATURES, "heart_disease"])})"""

_CHARTED_CTES = f"""
    processed AS ({PREPROCESS_PATIENTS}),
    charted AS ({union_for_each("SELECT '$' AS feature, $ AS v FROM processed WHERE $ IS NOT NULL", ["age", "bmi"])})"""

AGE_BMI_HISTOGRAMS = f"""
    WITH {_CHARTED_CTES},
    ranges AS (
        SELECT feature, if(min(v) = max(v), 0.5, 0) AS margin, min(v) - margin AS lo, max(v) + margin AS hi
        FROM charted GROUP BY feature),
    bins AS (
        SELECT feature, bin_no::INT AS bin_no, bin_no * ((hi - lo) / 20) + lo AS lower_edge,
               if(bin_no = 19, hi, (bin_no + 1) * ((hi - lo) / 20) + lo) AS upper_edge
        FROM (SELECT *, unnest(range(20)) AS bin_no FROM ranges))
    SELECT feature, bin_no, lower_edge, upper_edge,
           count(*) FILTER (v >= lower_edge AND (v < upper_edge OR bin_no = 19)) AS n
    FROM bins JOIN charted USING (feature) GROUP BY ALL"""

AGE_BMI_DENSITY = f"""
    WITH {_CHARTED_CTES},
    ranges AS (
        SELECT feature, min(v) AS lo, max(v) AS hi, stddev_samp(v) * pow(count(*), -0.2) AS h
        FROM charted GROUP BY feature HAVING lo < hi),
    points AS (SELECT *, lo + point_no * (hi - lo) / 199 AS x
               FROM (SELECT *, unnest(range(200)) AS point_no FROM ranges)),
    curves AS (
        SELECT feature, point_no, x, sum(exp(-pow((x - v) / h, 2) / 2) / (h * sqrt(2 * pi())) * (hi - lo) / 20) AS y
        FROM points JOIN charted USING (feature) GROUP BY ALL)
    SELECT feature, point_no::INT AS point_no, x, if(y < 1e-9, 0, y) AS curve FROM curves"""

EXPLORE_COHORT = f"""
    SELECT 'classes' AS chart, 'heart_disease' AS series, heart_disease::VARCHAR AS item, n::DOUBLE AS amount
    FROM ({CLASS_DISTRIBUTION})
    UNION ALL SELECT 'correlation', column_a, column_b, r FROM ({CORRELATION_MATRIX})
    UNION ALL SELECT 'histogram', feature, bin_no::VARCHAR, n FROM ({AGE_BMI_HISTOGRAMS})
    UNION ALL SELECT 'density', feature, point_no::VARCHAR, curve FROM ({AGE_BMI_DENSITY})
    UNION ALL SELECT 'levels', marker, marker_level, n FROM ({MARKER_LEVEL_COUNTS})"""

CLINIC_COHORT_SUMMARY = f"""
    SELECT clinic_id, count(*) AS n,
           count(*) FILTER ({for_each(finite("$") + " IS NULL", MEASUREMENTS, " OR ")}
                            OR {for_each("$ IS NULL", CATEGORIES, " OR ")}) AS n_incomplete,
           count(*) FILTER (heart_disease IN (0, 1)) AS n_labelled,
           avg(heart_disease) FILTER (heart_disease IN (0, 1)) AS disease_rate,
           {for_each(f"median({finite('$')}) AS median_$", MEASUREMENTS)}
    FROM patients GROUP BY clinic_id"""

_CATEGORY_RATES_TEMPLATE = """
    SELECT '$' AS feature, $ AS category_value, count(*) AS n, sum(heart_disease)::BIGINT AS positives,
           avg(heart_disease) AS disease_rate, disease_rate / nullif((SELECT avg(heart_disease) FROM taken), 0) AS lift
    FROM taken GROUP BY $"""

DISEASE_RATE_BY_LEVEL = f"""
    WITH taken AS (FROM patients WHERE heart_disease IN (0, 1)) {union_for_each(_CATEGORY_RATES_TEMPLATE, CATEGORIES)}"""
