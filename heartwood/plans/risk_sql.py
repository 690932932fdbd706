"""DuckDB SQL for risk reports and their summaries."""

from heartwood.plans.forms_sql import BODY_MASS_COLUMNS, PRESSURE_COLUMNS
from heartwood.plans.shared_sql import MARKERS, for_each, risk_level, format_decimal

_ASSESSED_FORMS = f"""
    SELECT DISTINCT *, {PRESSURE_COLUMNS}, {BODY_MASS_COLUMNS},
           {for_each("if($ = 'Low', 1, 0)", MARKERS, " + ")} AS low_markers,
           if(isfinite(model_probability) AND model_probability BETWEEN 0 AND 1,
              least(1, model_probability + least(0.04e0, 0.02e0 * low_markers)), NULL) AS probability,
           CASE WHEN model_class = 1 THEN probability
                WHEN model_class IS NOT NULL THEN 1 - probability END AS confidence,
           if(probability IS NULL, NULL, least(1, probability + coalesce(uplift, 0))) AS combined_probability,
           {risk_level("combined_probability")} AS risk_level
    FROM archived_forms"""

_FORMS_WITH_RISK_LEVEL = f"FROM ({_ASSESSED_FORMS}) WHERE risk_level IS NOT NULL"

RISK_REPORT = f"""
    SELECT form_id, probability, confidence, bp_status, bp_severity, combined_probability, risk_level,
           bmi, bmi_status, bmi_scaled
    FROM ({_ASSESSED_FORMS})"""

RISK_SUMMARY_TEXT = f"""
    SELECT form_id, {format_decimal("probability * 10000", 2)} || '%' AS probability_text,
           {format_decimal("confidence * 10000", 2)} || '%' AS confidence_text,
           {format_decimal("combined_probability * 10000", 2)} || '%' AS combined_text,
           lower(risk_level) AS tone, 'BP category: ' || bp_status AS bp_text,
           'BMI: ' || {format_decimal("bmi * 10", 1)} || ' (' || bmi_status || ')' AS bmi_text
    {_FORMS_WITH_RISK_LEVEL}"""

RISK_LEVELS_BY_PRESSURE = f"""
    SELECT *, n_forms / sum(n_forms) OVER (PARTITION BY bp_status) AS share
    FROM (SELECT coalesce(bp_status, 'Unknown') AS bp_status, risk_level, count(*) AS n_forms,
                 count(DISTINCT person_id) AS n_people, avg(combined_probability) AS mean_combined
          {_FORMS_WITH_RISK_LEVEL} GROUP BY ALL)"""

RISK_LEVEL_SHIFTS = f"""
    SELECT {risk_level("model_probability")} AS model_level, {risk_level("probability")} AS marker_level, risk_level,
           count(*) AS n, count(*) FILTER (confidence < 0.5) AS n_doubtful
    {_FORMS_WITH_RISK_LEVEL} GROUP BY ALL"""

LATEST_RISKS = f"""
    SELECT person_id, form_id, clinic_id, submitted_at, bp_status, combined_probability, risk_level
    {_FORMS_WITH_RISK_LEVEL} AND person_id IS NOT NULL AND submitted_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY submitted_at DESC, form_id DESC) = 1"""

HIGHEST_RISK_PER_CLINIC = f"""
    SELECT clinic_id,
           (row_number() OVER (PARTITION BY clinic_id ORDER BY combined_probability DESC, person_id))::INT AS risk_rank,
           person_id, form_id, combined_probability, risk_level
    FROM ({LATEST_RISKS}) WHERE clinic_id IS NOT NULL QUALIFY risk_rank <= 15"""
