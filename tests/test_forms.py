"""Tests for expanding risk calculator forms. All forms are synthetic."""

import math
from itertools import product

from heartwood.catalog import JOBS
from heartwood.plans.forms_sql import EXPAND_FORMS
from heartwood.screening.forms import DEFAULTS, ALLOWED_VALUES
from tests.awkward import write_input_folder
from tests.helpers import assert_tables_equal, run_sql


def test_returns_one_row_per_option_combination(spark, tiny_dir, tmp_path):
    combinations = enumerate(product(*ALLOWED_VALUES.values()))
    forms = [
        DEFAULTS | dict(zip(ALLOWED_VALUES, values), form_id=form_id)
        for form_id, values in combinations
    ]
    data_dir = write_input_folder(tmp_path, {"risk_forms": forms * 2}, tiny_dir)
    expanded = JOBS["expand_forms"](spark, data_dir).toArrow()
    assert expanded.num_rows == 108
    assert_tables_equal(expanded, run_sql(EXPAND_FORMS, data_dir))


def test_drops_only_invalid_and_duplicate_forms(spark, tiny_dir, tmp_path):
    valid_cases = [
        {"form_id": None},
        {"form_id": 1},
        {"form_id": 1, "gender": "Female"},
    ]
    invalid_cases = [
        {"gender": None},
        {"glucose": ""},
        {"gender": "Male,No", "smoking_drinking": None},
        {"height": math.nan},
    ]
    overrides = [
        *valid_cases,
        *valid_cases,
        {"form_id": 1, "systolic_bp": 130},
        *({"form_id": 2, **fields} for fields in invalid_cases),
    ]
    data_dir = write_input_folder(
        tmp_path,
        {"risk_forms": [DEFAULTS | override for override in overrides]},
        tiny_dir,
    )
    actual = [
        (row.form_id, row.gender)
        for row in JOBS["expand_forms"](spark, data_dir).collect()
    ]
    assert sorted(actual, key=str) == [(1, "Female"), (1, "Male"), (None, "Male")]


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert JOBS["expand_forms"](spark, empty_dir).count() == 0
