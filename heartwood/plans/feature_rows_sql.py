"""DuckDB SQL queries for decoding and rescaling model-ready features and joining them to labels."""

from heartwood.plans.shared_sql import HABITS, MARKERS, finite, for_each

DECODE_FEATURE_ROWS = f"""
    SELECT * EXCLUDE (source_set) REPLACE (
               CASE gender WHEN 0 THEN 'Female' WHEN 1 THEN 'Male' END AS gender,
               {for_each("CASE $ WHEN 0 THEN 'High' WHEN 1 THEN 'Low' WHEN 2 THEN 'Medium' END AS $", MARKERS)},
               {for_each("CASE $ WHEN 0 THEN 'No' WHEN 1 THEN 'Yes' END AS $", HABITS)}),
           {for_each("if($ NOT IN (0, 1), 1, 0)", ["gender", *HABITS], " + ")}
           + {for_each("if($ NOT IN (0, 1, 2), 1, 0)", MARKERS, " + ")} AS unknown_codes
    FROM feature_rows"""

_TRAIN_ROWS_TEMPLATE = "FROM feature_rows WHERE source_set = 'train' AND isfinite($)"
_MEAN = f"(SELECT avg($) {_TRAIN_ROWS_TEMPLATE})"
_SCALE = f"(SELECT if(min($) = max($), 1, stddev_pop($)) {_TRAIN_ROWS_TEMPLATE})"
_SCALED_COLUMN_TEMPLATE = f"({finite('$')} - {_MEAN}) / {_SCALE} AS $"

RESCALE_FEATURE_ROWS = f"""
    SELECT row_id, source_set, {for_each(_SCALED_COLUMN_TEMPLATE, ["age", "height", "weight", "bmi"])} FROM feature_rows"""

PAIR_FEATURES_AND_LABELS = """
    SELECT row_id, any_value(source_set) AS source_set,
           CASE WHEN count(feature_rows.row_id) = 0 THEN 'no_features'
                ELSE ['no_label', 'paired', 'conflict'][
                    1 + count(DISTINCT heart_disease) FILTER (heart_disease IN (0, 1))]
                END AS status,
           if(status = 'paired', max(heart_disease) FILTER (heart_disease IN (0, 1)), NULL) AS heart_disease,
           count(label_rows.row_id) AS n_label_rows
    FROM feature_rows FULL JOIN label_rows USING (row_id) GROUP BY row_id"""
