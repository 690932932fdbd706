"""DuckDB SQL for imputation values, label vocabularies and patient preprocessing."""

from heartwood.plans.shared_sql import (
    CATEGORIES,
    MEASUREMENTS,
    MODEL_FEATURES,
    RAW_FEATURES,
    finite,
    for_each,
    rounded_bmi,
    union_for_each,
)

_MEDIAN_TEMPLATE = "(SELECT (quantile_disc($, 0.5) - quantile_disc(-$, 0.5)) / 2 FROM patients WHERE isfinite($))"
_MODE_TEMPLATE = "(SELECT $ FROM patients WHERE $ IS NOT NULL GROUP BY $ ORDER BY count(*) DESC, $ LIMIT 1)"

_NUMERIC_IMPUTATION_TEMPLATE = f"""
    SELECT '$' AS feature, count(*) - count({finite("$")}) AS gaps, {_MEDIAN_TEMPLATE} AS fill_number, NULL::VARCHAR AS fill_text
    FROM patients"""
_CATEGORICAL_IMPUTATION_TEMPLATE = (
    f"SELECT '$', count(*) - count($), NULL, {_MODE_TEMPLATE} FROM patients"
)

IMPUTATION_VALUES = f"{union_for_each(_NUMERIC_IMPUTATION_TEMPLATE, MEASUREMENTS)} UNION ALL {union_for_each(_CATEGORICAL_IMPUTATION_TEMPLATE, CATEGORIES)}"

IMPUTED_PATIENTS = f"""
    SELECT row_id, heart_disease,
           {for_each(f"coalesce({finite('$')}, {_MEDIAN_TEMPLATE}) AS $", MEASUREMENTS)},
           {for_each(f"coalesce($, {_MODE_TEMPLATE}, 'nan') AS $", CATEGORIES)}
    FROM patients"""

_VOCABULARY_TEMPLATE = """
    SELECT '$' AS feature, $ AS category_value, row_number() OVER (ORDER BY $) - 1 AS code, count(*) AS n
    FROM filled GROUP BY $"""

LABEL_VOCABULARIES = f"WITH filled AS ({IMPUTED_PATIENTS}) {union_for_each(_VOCABULARY_TEMPLATE, CATEGORIES)}"

PREPROCESS_PATIENTS = f"""
    SELECT * REPLACE ({for_each("dense_rank() OVER (ORDER BY $) - 1 AS $", CATEGORIES)})
    FROM (SELECT row_id, {", ".join(RAW_FEATURES)}, heart_disease, {rounded_bmi("height", "weight")} AS bmi
          FROM ({IMPUTED_PATIENTS}))"""

_FEATURE_SUMMARY_TEMPLATE = f"""
    SELECT list_position({list(MODEL_FEATURES)}, '$')::INT AS feature_no, '$' AS feature, count(*) - count($) AS gaps,
           count(*) AS n_feature_rows, count(*) AS n_label_rows
    FROM processed"""

SEPARATE_FEATURES_AND_TARGET = f"""
    WITH processed AS ({PREPROCESS_PATIENTS}) {union_for_each(_FEATURE_SUMMARY_TEMPLATE, MODEL_FEATURES)}"""

SPLIT_SHAPES = """
    WITH classes AS (
        SELECT heart_disease, count(*) AS size, sum(count(*)) OVER () AS n FROM patients
        WHERE heart_disease IN (0, 1) GROUP BY heart_disease),
    shares AS (SELECT *, n * 4 // 5 AS training, training * size // n AS whole, training * size % n AS rest
               FROM classes),
    quotas AS (
        SELECT *, whole + (row_number() OVER (ORDER BY rest DESC, heart_disease) <= training - sum(whole) OVER ())::INT
                  AS quota
        FROM shares)
    SELECT unnest(['train', 'test']) AS split, heart_disease, unnest([quota, size - quota])::BIGINT AS n_rows,
           12 AS n_columns
    FROM quotas"""
