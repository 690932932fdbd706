"""Check job output against hand-calculated results for synthetic rows covering boundary values and ties."""

from datetime import UTC, datetime

import pytest

from heartwood.catalog import JOBS
from heartwood.screening.columns import HABITS, MARKERS, MODEL_FEATURES
from tests.awkward import write_input_folder

BASE_PERSON = {
    "gender": "Male",
    **dict.fromkeys(MARKERS, "High"),
    **dict.fromkeys(HABITS, "No"),
}
BASE_REQUEST = {"age": "50", "height": "100", "weight": "25", **BASE_PERSON}
BASE_FORM = {
    "clinic_id": 1,
    "submitted_at": datetime(2025, 1, 2, tzinfo=UTC),
    "age": 20,
    "systolic_bp": 120,
    "diastolic_bp": 80,
    "height": 170.0,
    "weight": 60.0,
    "gender": "Male",
    "smoking_drinking": "No",
    **dict.fromkeys(MARKERS, "Normal"),
}
LOW_RISK_FORM = BASE_FORM | {"systolic_bp": 110, "diastolic_bp": 70, "model_class": 0}


def make_records(key: str, defaults: dict, *overrides: dict) -> list[dict]:
    return [
        {key: index, **defaults, **override} for index, override in enumerate(overrides)
    ]


def cases(*pairs: tuple) -> list[dict]:
    return make_records(
        "case_id",
        {"run_id": 1},
        *({"actual": actual, "score": score} for actual, score in pairs),
    )


@pytest.fixture
def result(spark, tiny_dir, tmp_path):
    """Provide a function that runs a job on the given tables, asserts its rows are unique and returns them as a set."""

    def run_job(job_name: str, **tables: list[dict]) -> set[tuple]:
        rows = JOBS[job_name](
            spark, write_input_folder(tmp_path, tables, tiny_dir)
        ).collect()
        assert len(set(rows)) == len(rows)
        return set(map(tuple, rows))

    return run_job


def test_score_equal_to_threshold_is_negative_and_ties_select_lowest_threshold(result):
    rows = result(
        "threshold_sweep",
        holdout_scores=cases((0, 0.25), (1, 0.5), (1, 0.9), (9, 0.9), (1, None)),
    )
    metrics_by_step = {row[1]: row[2:] for row in rows}
    assert metrics_by_step[4] == (0.2, 2, 1, 0, 0, 2 / 3, 1.0, 0.8, False)
    assert metrics_by_step[5] == (0.25, 2, 0, 0, 1, 1.0, 1.0, 1.0, True)
    assert metrics_by_step[10] == (0.5, 1, 0, 1, 1, 1.0, 0.5, 2 / 3, False)
    assert metrics_by_step[19] == (0.95, 0, 0, 2, 1, 0.0, 0.0, 0.0, False)


def test_risk_band_lower_bounds_are_inclusive(result):
    rows = result(
        "outcome_rate_by_risk_band",
        holdout_scores=cases((1, 0.3), (0, 0.5), (1, 1.0), (1, 1.1), (0, -1.0)),
    )
    assert rows == {
        (1, "Low", 0, 0, None, None),
        (1, "Moderate", 1, 1, 1.0, 0.3),
        (1, "High", 2, 1, 0.5, 0.75),
    }


def test_request_drift_uses_bins_derived_from_patients(result):
    patients = make_records(
        "row_id",
        BASE_PERSON | {"height": 100.0, "weight": 25.0},
        {"age": 20},
        {"age": 60},
    )
    requests = make_records(
        "request_id",
        BASE_REQUEST,
        *({"age": age} for age in ("19.9", "22", "60", "61", "old")),
    )
    rows = result("request_drift", patients=patients, scoring_requests=requests * 2)
    non_empty_bins = {row[1:] for row in rows if row[0] == "age" and row[2] + row[3]}
    assert len(rows) == 44
    assert non_empty_bins == {
        (0, 1, 0, 0.5, 0),
        (19, 1, 1, 0.5, 0.25),
        *((bin_no, 0, 1, 0, 0.25) for bin_no in (-1, 1, 20)),
    }


def test_rejected_values_rank_by_count_then_code_point(result):
    inputs = [
        ("z", 1),
        ("\xa0z ", 1),
        ("z", None),
        ("b", 1),
        ("B", 2),
        ("", 3),
        ("é", 4),
        ("c", 5),
        (None, 6),
    ]
    requests = make_records(
        "request_id",
        BASE_REQUEST,
        *({"gender": value, "clinic_id": clinic} for value, clinic in inputs),
    )
    ranked = [("z", 3, 1), ("", 1, 1), ("B", 1, 1), ("b", 1, 1), ("c", 1, 1)]
    expected = {("gender", rank, *entry) for rank, entry in enumerate(ranked, start=1)}
    assert result("top_rejected_values", scoring_requests=requests * 2) == expected


def test_latest_form_per_person_determines_clinic_and_rank(result):
    forms = make_records(
        "form_id",
        LOW_RISK_FORM,
        {"person_id": 7, "model_probability": 0.9, "clinic_id": 2},
        {"person_id": 7, "model_probability": 0.4},
        {
            "person_id": 7,
            "model_probability": 0.8,
            "submitted_at": datetime(2025, 1, 1, tzinfo=UTC),
        },
        *(
            {"person_id": person_id, "model_probability": 0.1}
            for person_id in range(40, 20, -1)
        ),
    )
    low_risk_rows = {
        (1, rank, 19 + rank, 24 - rank, 0.1, "Low") for rank in range(2, 16)
    }
    assert result("highest_risk_per_clinic", archived_forms=forms) == {
        (1, 1, 7, 1, 0.4, "Moderate"),
        *low_risk_rows,
    }


def test_markers_and_blood_pressure_escalate_risk_levels(result):
    forms = make_records(
        "form_id",
        LOW_RISK_FORM,
        {"model_probability": 0.25, **dict.fromkeys(MARKERS, "Low")},
        {"model_probability": 0.29, "glucose": "Low", "systolic_bp": 140},
        {"model_probability": 0.49, "glucose": "Low"},
        {"model_probability": None},
    )
    expected = {
        ("Low", "Low", "Low", 1, 0),
        ("Low", "Moderate", "High", 1, 0),
        ("Moderate", "High", "High", 1, 1),
    }
    assert result("risk_level_shifts", archived_forms=forms * 2) == expected


def test_form_validation_uses_inclusive_bounds_and_exact_option_matches(result):
    forms = make_records(
        "form_id",
        BASE_FORM,
        {
            "age": 1,
            "systolic_bp": 50,
            "diastolic_bp": 30,
            "height": 50.0,
            "weight": 10.0,
        },
        {
            "age": 120,
            "systolic_bp": 250,
            "diastolic_bp": 150,
            "height": 250.0,
            "weight": 300.0,
        },
        {
            "age": 0,
            "diastolic_bp": 151,
            "height": float("nan"),
            "weight": float("inf"),
            "glucose": "Medium",
        },
    )
    errors = {
        "age": "too_low",
        "diastolic_bp": "too_high",
        "height": "missing",
        "weight": "too_high",
    }
    expected = {
        (2, *error) for error in (*errors.items(), ("glucose", "not_an_option"))
    }
    assert result("form_faults", risk_forms=forms * 2) == expected


def test_form_quality_counts_each_form_once(result):
    forms = make_records(
        "form_id",
        BASE_FORM,
        {},
        {"age": 21},
        {"age": 121, "gender": "male"},
        {"age": 22},
        {"clinic_id": None},
    )
    expected = {(1, 5, 4, 1, 2, 0.25, 1), (None, 1, 1, 0, 0, 0.0, 1)}
    assert result("clinic_form_quality", risk_forms=[*forms, forms[2]]) == expected


def test_blood_pressure_category_shares_are_computed_per_bmi_band(result):
    defaults = LOW_RISK_FORM | {"height": 200.0, "weight": 100.0}
    overrides = [
        {"person_id": 1},
        {"person_id": 1},
        {},
        {"systolic_bp": 120},
        {"weight": 74.0},
        {"age": 0},
    ]
    assert result(
        "clinic_pressure_by_bmi",
        risk_forms=make_records("form_id", defaults, *overrides) * 2,
    ) == {
        (1, "Overweight", "Normal", 3, 1, 0.75),
        (1, "Overweight", "Elevated", 1, 0, 0.25),
        (1, "Normal", "Normal", 1, 0, 1.0),
    }


def test_disease_rates_distinguish_nulls_from_empty_strings(result):
    samples = [("Yes", 1), ("Yes", 0), ("", 0), (None, 0), ("Yes", 9)]
    patients = make_records(
        "row_id",
        BASE_PERSON,
        *({"smoking": value, "heart_disease": label} for value, label in samples),
    )
    smoking_rows = {
        row[1:]
        for row in result("disease_rate_by_level", patients=patients)
        if row[0] == "smoking"
    }
    assert smoking_rows == {
        ("Yes", 2, 1, 0.5, 2.0),
        ("", 1, 0, 0.0, 0.0),
        (None, 1, 0, 0.0, 0.0),
    }


def test_value_equal_to_split_threshold_goes_left_and_tie_predicts_class_zero(result):
    root = {
        "feature": 0,
        "threshold": 1.5,
        "left_child": 1,
        "right_child": 2,
        "negatives": 1,
        "positives": 7,
    }
    nodes = [root, {"negatives": 1, "positives": 3}, {"negatives": 0, "positives": 4}]
    trees = make_records(
        "tree_id", {}, {"nodes": nodes}, {"nodes": [{"negatives": 3, "positives": 1}]}
    )
    rows = make_records(
        "row_id",
        dict.fromkeys(MODEL_FEATURES, 0),
        {"age": 1.5},
        {"age": 1.5000001},
        {"bmi": None},
    )
    expected = {
        (0, 0.5, 0, "No heart disease risk"),
        (1, 0.625, 1, "Heart disease risk"),
    }
    assert (
        result("saved_forest_scores", saved_trees=trees, feature_rows=rows) == expected
    )
