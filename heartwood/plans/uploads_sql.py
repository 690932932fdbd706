"""DuckDB SQL for upload profiling, type inference, target selection, class quotas and dummy encoding."""

from heartwood.plans.shared_sql import (
    fields,
    header_names,
    integer,
    number,
    stripped,
    null_if_missing,
)

_UPLOAD_CTES = f"""
    headers AS (
        SELECT upload_id, target_column, coalesce(test_size, 0.2) AS test_size, coalesce(trees, 200) AS trees,
               coalesce(random_state, 42) AS random_state, {header_names("header_line")} AS names
        FROM uploads),
    records AS (SELECT upload_id, line_no, {fields("line_text")} AS fields FROM upload_lines WHERE line_text <> ''),
    shapes AS (
        SELECT upload_id, if(names IS NULL, 1, min(line_no) FILTER (fields IS NULL OR len(fields) > len(names))) AS bad,
               bad IS NULL AS readable, if(readable, len(names)::INT, NULL) AS n_columns,
               if(readable, count(line_no), NULL) AS n_rows
        FROM headers LEFT JOIN records USING (upload_id) GROUP BY upload_id, names),
    named AS (SELECT upload_id, generate_subscripts(names, 1)::INT AS column_no, unnest(names) AS column_name
              FROM headers),
    cells AS (
        SELECT upload_id, line_no, column_no, column_name, {null_if_missing("fields[column_no]")} AS field_text
        FROM named SEMI JOIN (FROM shapes WHERE readable) USING (upload_id) LEFT JOIN records USING (upload_id)),
    types AS (
        SELECT upload_id, column_no, column_name,
               CASE count(field_text) WHEN 0 THEN 'double' WHEN count({integer("field_text")}) THEN 'bigint'
                    WHEN count({number("field_text")}) THEN 'double'
                    WHEN count(*) FILTER (lower(field_text) IN ('true', 'false')) THEN 'boolean'
                    ELSE 'string' END AS column_type,
               count(line_no) - count(field_text) AS gaps
        FROM cells GROUP BY upload_id, column_no, column_name),
    choices AS (
        SELECT upload_id,
               min(column_no) FILTER (lower({stripped("column_name")})
                                      IN ('target', 'output', 'heart_disease', 'disease', 'label')) AS customary,
               if(target_column IS NULL, coalesce(customary, 1),
                  min(column_no) FILTER (column_name = target_column)) AS target_no,
               CASE WHEN target_column IS NOT NULL THEN 'user' WHEN customary IS NULL THEN 'first'
                    ELSE 'name' END AS chosen_by
        FROM named JOIN headers USING (upload_id) GROUP BY upload_id, target_column),
    classes AS (
        SELECT upload_id, if(column_type = 'bigint', {integer("field_text")}, NULL) AS as_integer,
               if(column_type = 'double', {number("field_text")}, NULL) AS as_number,
               CASE column_type WHEN 'boolean' THEN lower(field_text) WHEN 'string' THEN field_text END AS as_text,
               min(field_text) AS class_text, count(*) AS n
        FROM cells JOIN types USING (upload_id, column_no) JOIN choices USING (upload_id)
        WHERE column_no = target_no AND field_text IS NOT NULL GROUP BY ALL),
    sizes AS (
        SELECT upload_id, coalesce(sum(n), 0)::BIGINT AS labelled, count(n) AS kinds, min(n) AS smallest,
               labelled - try_cast(ceil(test_size * labelled) AS BIGINT) AS training
        FROM headers LEFT JOIN classes USING (upload_id) GROUP BY upload_id, test_size),
    verdicts AS (
        SELECT upload_id, labelled, kinds, training, target_no,
               CASE WHEN NOT readable THEN 'unreadable' WHEN n_rows = 0 THEN 'empty'
                    WHEN test_size NOT BETWEEN 0.1e0 AND 0.4e0 OR trees NOT BETWEEN 50 AND 500
                         OR random_state NOT BETWEEN 0 AND 9999 THEN 'bad_settings'
                    WHEN target_no IS NULL THEN 'no_target' WHEN n_columns = 1 THEN 'no_features'
                    WHEN kinds < 2 THEN 'too_few_classes' WHEN smallest = 1 THEN 'rare_class'
                    WHEN least(training, labelled - training) < kinds THEN 'too_few_rows' ELSE 'ok' END AS status
        FROM headers JOIN shapes USING (upload_id) JOIN sizes USING (upload_id) LEFT JOIN choices USING (upload_id))"""

UPLOAD_SHAPES = f"WITH {_UPLOAD_CTES} SELECT upload_id, readable, bad AS first_bad_line, n_columns, n_rows FROM shapes"

UPLOAD_PREVIEWS = f"""
    WITH {_UPLOAD_CTES} FROM cells WHERE line_no IS NOT NULL
    QUALIFY dense_rank() OVER (PARTITION BY upload_id ORDER BY line_no) <= 5"""

UPLOAD_COLUMN_TYPES = f"WITH {_UPLOAD_CTES} FROM types"

EXACT_DISTINCT_COUNTS = f"""
    WITH {_UPLOAD_CTES}
    SELECT upload_id, column_no, count(field_text) AS n_values, count(DISTINCT field_text) AS n_distinct
    FROM cells GROUP BY upload_id, column_no"""

UPLOAD_TARGETS = f"""
    WITH {_UPLOAD_CTES}
    SELECT upload_id, target_no, names[target_no] AS target_name, chosen_by
    FROM choices JOIN headers USING (upload_id)"""

UPLOAD_TRAINABILITY = f"""
    WITH {_UPLOAD_CTES}
    SELECT upload_id, status, if(counted, labelled, NULL) AS n_labelled, if(counted, kinds, NULL) AS n_classes
    FROM (SELECT *, status IN ('too_few_classes', 'rare_class', 'too_few_rows', 'ok') AS counted FROM verdicts)"""

UPLOAD_CLASS_QUOTAS = f"""
    WITH {_UPLOAD_CTES},
    shares AS (
        SELECT upload_id, class_text, n, training, training * n // labelled AS whole, training * n % labelled AS rest,
               row_number() OVER (PARTITION BY upload_id ORDER BY as_integer, as_number, as_text) - 1 AS class_code
        FROM classes JOIN verdicts USING (upload_id) WHERE status = 'ok')
    SELECT upload_id, class_code, class_text, n,
           whole + (row_number() OVER (PARTITION BY upload_id ORDER BY rest DESC, class_code)
                    <= training - sum(whole) OVER (PARTITION BY upload_id))::INT AS n_train,
           n - n_train AS n_test
    FROM shares"""

UPLOAD_DUMMY_COLUMNS = f"""
    WITH {_UPLOAD_CTES},
    sources AS (FROM types JOIN verdicts USING (upload_id) WHERE status = 'ok' AND column_no <> target_no),
    flags AS (
        SELECT upload_id, column_name || '_' || field_text AS feature, column_no, field_text AS flag_value,
               count(*) AS n_set
        FROM cells SEMI JOIN (FROM sources WHERE column_type = 'string') USING (upload_id, column_no)
        WHERE field_text IS NOT NULL GROUP BY upload_id, column_no, column_name, field_text
        QUALIFY row_number() OVER (PARTITION BY upload_id, column_no ORDER BY field_text) > 1)
    SELECT upload_id,
           row_number() OVER (PARTITION BY upload_id ORDER BY n_set IS NOT NULL, column_no, flag_value) AS feature_no,
           feature, column_no, flag_value, n_set
    FROM (FROM flags
          UNION ALL SELECT upload_id, column_name, column_no, NULL, NULL FROM sources WHERE column_type <> 'string')"""
