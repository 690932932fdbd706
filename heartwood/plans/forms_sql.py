"""DuckDB SQL queries for validating, categorising and summarising forms."""

from heartwood.plans.shared_sql import MARKERS, finite, for_each

_LIMITS = {
    "age": (1, 120),
    "systolic_bp": (50, 250),
    "diastolic_bp": (30, 150),
    "height": (50, 250),
    "weight": (10, 300),
}
_ALLOWED_VALUES = {
    "gender": ("Male", "Female"),
    "smoking_drinking": ("No", "Yes"),
    **dict.fromkeys(MARKERS, ("Normal", "Low", "High")),
}
_VIOLATION_EXPRS = (
    {
        name: f"""CASE WHEN {name} IS NULL OR isnan({name}) THEN 'missing'
                   WHEN {name} < {low} THEN 'too_low' WHEN {name} > {high} THEN 'too_high' END"""
        for name, (low, high) in _LIMITS.items()
    }
    | {
        name: f"CASE WHEN {name} IS NULL THEN 'missing' WHEN {name} NOT IN {options} THEN 'not_an_option' END"
        for name, options in _ALLOWED_VALUES.items()
    }
)

FORM_FAULTS = " UNION ".join(
    f"SELECT form_id, '{name}' AS field_name, {expr} AS fault FROM risk_forms WHERE fault IS NOT NULL"
    for name, expr in _VIOLATION_EXPRS.items()
)

PRESSURE_COLUMNS = """
    CASE WHEN systolic_bp IS NULL OR diastolic_bp IS NULL THEN NULL
         WHEN systolic_bp > 180 OR diastolic_bp > 120 THEN 'Hypertensive Crisis'
         WHEN systolic_bp >= 140 OR diastolic_bp >= 90 THEN 'High Blood Pressure (Stage 2)'
         WHEN systolic_bp >= 130 OR diastolic_bp >= 80 THEN 'High Blood Pressure (Stage 1)'
         WHEN systolic_bp >= 120 THEN 'Elevated' ELSE 'Normal' END AS bp_status,
    CASE WHEN bp_status = 'Hypertensive Crisis' THEN 'error' WHEN bp_status LIKE 'High%' THEN 'warning'
         WHEN bp_status = 'Elevated' THEN 'info' WHEN bp_status = 'Normal' THEN 'success' END AS bp_severity,
    CASE bp_status WHEN 'Hypertensive Crisis' THEN 0.30e0 WHEN 'High Blood Pressure (Stage 2)' THEN 0.20e0
         WHEN 'High Blood Pressure (Stage 1)' THEN 0.10e0 WHEN 'Elevated' THEN 0.05e0
         WHEN 'Normal' THEN 0 END AS uplift"""

_HEIGHT_METRES = "greatest(height / 100, 0.01e0)"
BODY_MASS_COLUMNS = f"""
    if(isfinite(height), {finite(f"weight / ({_HEIGHT_METRES} * {_HEIGHT_METRES})")}, NULL) AS bmi,
    CASE WHEN bmi < 18.5 THEN 'Underweight' WHEN bmi < 25 THEN 'Normal' WHEN bmi < 30 THEN 'Overweight'
         WHEN bmi >= 30 THEN 'Obese' END AS bmi_status,
    if(bmi IS NULL, NULL, least(greatest(bmi / 40 * 100, 0), 100)) AS bmi_scaled"""

VALID_FORMS = f"""
    SELECT DISTINCT *, {PRESSURE_COLUMNS}, {BODY_MASS_COLUMNS}
    FROM risk_forms ANTI JOIN ({FORM_FAULTS}) USING (form_id)"""

EXPAND_FORMS = f"""
    SELECT form_id, age, gender, height, weight, {for_each("replace($, 'Normal', 'Medium') AS $", MARKERS)},
           smoking_drinking AS smoking, smoking_drinking AS drinking, 'No' AS yoga, 'No' AS exercise, 'No' AS gym
    FROM ({VALID_FORMS})"""

BLOOD_PRESSURE_CATEGORIES = f"""
    SELECT DISTINCT form_id, {PRESSURE_COLUMNS},
           CASE bp_status WHEN 'Hypertensive Crisis' THEN 'A reading this high needs a doctor right away.'
                WHEN 'High Blood Pressure (Stage 2)' THEN 'Book a visit to discuss treatment.'
                WHEN 'High Blood Pressure (Stage 1)' THEN 'Measure again and tell your doctor.'
                WHEN 'Elevated' THEN 'More movement and less salt can bring this down.'
                WHEN 'Normal' THEN 'This reading calls for no action.' END AS bp_note
    FROM risk_forms"""

BMI_CATEGORIES = f"SELECT DISTINCT form_id, {BODY_MASS_COLUMNS} FROM risk_forms"

CLINIC_PRESSURE_BY_BMI = f"""
    SELECT clinic_id, bmi_status, bp_status, count(*) AS n_forms, count(DISTINCT person_id) AS n_people,
           count(*) / sum(count(*)) OVER (PARTITION BY clinic_id, bmi_status) AS share
    FROM ({VALID_FORMS}) GROUP BY clinic_id, bmi_status, bp_status"""

CLINIC_FORM_QUALITY = f"""
    WITH faults AS (SELECT form_id, count(*) AS faults FROM ({FORM_FAULTS}) GROUP BY form_id),
    forms AS (SELECT *, count(*) AS copies FROM risk_forms GROUP BY ALL)
    SELECT clinic_id, sum(copies)::BIGINT AS n_rows, count(*) AS n_forms, count(faults.faults) AS n_faulty,
           coalesce(sum(faults.faults), 0)::BIGINT AS n_faults, n_faulty / n_forms AS faulty_share,
           count(*) FILTER (age = 20 AND systolic_bp = 120 AND diastolic_bp = 80 AND height = 170 AND weight = 60
                            AND gender = 'Male' AND smoking_drinking = 'No'
                            AND {for_each("$ = 'Normal'", MARKERS, " AND ")}) AS n_untouched
    FROM forms LEFT JOIN faults USING (form_id) GROUP BY clinic_id"""
