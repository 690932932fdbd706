"""DuckDB SQL queries for ingesting and auditing patient files."""

from heartwood.plans.shared_sql import (
    RAW_FEATURES,
    fields,
    for_each,
    header_names,
    integer,
    number,
    null_if_missing,
)

_REQUIRED_COLUMNS = [*RAW_FEATURES, "heart_disease"]
_COLUMN_PARSERS = {
    "age": integer,
    "height": number,
    "weight": number,
    "heart_disease": integer,
}

_PATIENT_FILE_CTES = f"""
    lines AS (SELECT DISTINCT * FROM patient_lines),
    headers AS (SELECT file_id, {header_names("line_text")} AS names FROM lines WHERE line_no = 1),
    files AS (
        SELECT file_id, names,
               list_filter({_REQUIRED_COLUMNS}, lambda n: NOT coalesce(list_contains(names, n), false)) AS missing
        FROM (SELECT DISTINCT file_id FROM lines) LEFT JOIN headers USING (file_id)),
    records AS (SELECT file_id, line_no, {fields("line_text")} AS fields
                FROM lines WHERE line_no <> 1 AND line_text <> ''),
    texts AS (
        SELECT file_id, line_no, {for_each(null_if_missing("fields[list_position(names, '$')]") + " AS $", _REQUIRED_COLUMNS)}
        FROM records JOIN files USING (file_id) WHERE len(missing) = 0 AND len(fields) <= len(names)),
    loaded AS (
        SELECT * REPLACE ({", ".join(f"{parse(name)} AS {name}" for name, parse in _COLUMN_PARSERS.items())})
        FROM texts
        WHERE {" AND ".join(f"({name} IS NULL OR {parse(name)} IS NOT NULL)" for name, parse in _COLUMN_PARSERS.items())})"""

INGEST_PATIENT_FILES = f"""
    WITH {_PATIENT_FILE_CTES} SELECT row_number() OVER (ORDER BY file_id, line_no) - 1 AS row_id, * FROM loaded"""

PATIENT_FILE_AUDIT = f"""
    WITH {_PATIENT_FILE_CTES}
    SELECT file_id, len(names)::INT AS n_columns, coalesce(array_to_string(missing, ','), '') AS missing_columns,
           len(missing) = 0 AS accepted,
           (SELECT count(*) FROM records WHERE records.file_id = files.file_id) AS data_lines,
           (SELECT count(*) FROM loaded WHERE loaded.file_id = files.file_id) AS loaded_lines,
           (SELECT count(*) FROM records ANTI JOIN loaded USING (file_id, line_no)
            WHERE records.file_id = files.file_id) AS rejected_lines
    FROM files"""
