"""Edge-case tests for column expressions."""

import csv
import itertools
import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from heartwood.functions import clinical
from heartwood.functions.csv_fields import header_names
from heartwood.functions.numeric import bucket_index, finite
from heartwood.functions.text import (
    canonical_word,
    format_fixed_point,
    parse_integer,
    parse_number,
    percent_text,
    strip,
)
from heartwood.operators.tables import literal_table
from heartwood.screening.forms import with_risk_report
from heartwood.screening.requests import LEVEL_SYNONYMS


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates a column function on inputs of the given types, preserving order."""

    def evaluate(function, types: str, inputs) -> list:
        rows = [args if isinstance(args, tuple) else (args,) for args in inputs]
        df = literal_table(
            spark,
            rows,
            ", ".join(f"c{i} {dtype}" for i, dtype in enumerate(types.split())),
        )
        return [
            value for (value,) in df.select(function(*map(col, df.columns))).collect()
        ]

    return evaluate


@pytest.fixture
def check(apply):
    """Return a helper that asserts a column function maps each key of a dictionary to its value."""

    def assert_cases(function, types: str, cases: dict) -> None:
        assert dict(zip(cases, apply(function, types, cases))) == cases

    return assert_cases


def test_finite_keeps_only_finite_doubles(check):
    check(
        finite,
        "double",
        {
            1.5: 1.5,
            5e-324: 5e-324,
            -1.7e308: -1.7e308,
            math.inf: None,
            math.nan: None,
            None: None,
        },
    )


def test_parse_number_accepts_only_decimal_notation(check):
    accepted = {"54": 54.0, "+5.": 5.0, "-.5": -0.5, "7.25e1": 72.5, "\xa0 1\t　": 1.0}
    rejected = [
        "",
        ".",
        "30d",
        "1f",
        "1,72",
        "inf",
        "NaN",
        "1e999",
        "0x1p3",
        "５",
        "1​",
        "\x1c1",
        "1 2",
        None,
    ]
    check(parse_number, "string", accepted | dict.fromkeys(rejected))


def test_parse_integer_accepts_only_64_bit_integers(check):
    accepted = {
        "+007": 7,
        " -3\n": -3,
        " 5": 5,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    check(
        parse_integer,
        "string",
        accepted | dict.fromkeys([str(2**63), "1.0", "1e2", "-", ""]),
    )


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(check):
    long_text = "a" + " " * 200_000 + "b"
    check(
        strip,
        "string",
        {"\t a b\xa0\r\n": "a b", "​a": "​a", "　": "", long_text + " ": long_text},
    )


def test_canonical_word_ignores_ascii_case_and_padding(check):
    cases = {
        " Normal": "Medium",
        "MED\n": "Medium",
        "High": "High",
        "HİGH": None,
        "lowest": None,
        "": None,
    }
    check(lambda text: canonical_word(text, LEVEL_SYNONYMS), "string", cases)


def test_fixed_point_rounds_half_to_even_without_exponent_or_signed_zero(check):
    cases = {22.25: "22.2", 22.75: "22.8", -0.04: "0.0", -3.0: "-3.0", None: None}
    cases |= {7e8: "700000000.0", 1e20: f"{10**20}.0"}
    check(lambda value: format_fixed_point(value, 1), "double", cases)
    check(
        percent_text,
        "double",
        {0.075: "7.50%", 0.0: "0.00%", 1.0: "100.00%", 1e-9: "0.00%", None: None},
    )


def test_header_names_matches_csv_module_on_all_short_lines(apply):
    def parse_strict(line: str) -> list[str] | None:
        fields = next(csv.reader([line]))
        quoting_variants = (
            ['"' + field.replace('"', '""') + '"']
            + ([] if set(field) & set(',"') else [field])
            for field in fields
        )
        return (
            fields
            if line in map(",".join, itertools.product(*quoting_variants))
            else None
        )

    lines = [
        "".join(chars)
        for length in range(1, 8)
        for chars in itertools.product('a,"', repeat=length)
    ]
    assert apply(header_names, "string", lines) == [
        parse_strict(line) for line in lines
    ]


@pytest.mark.parametrize("strictly", [False, True])
def test_bucket_index_compares_edges_exactly(apply, strictly):
    edges = [step / 20 for step in range(1, 20)]
    values = [
        float(x)
        for edge in edges
        for x in (np.nextafter(edge, 0), edge, np.nextafter(edge, 1))
    ]
    expected = np.searchsorted(
        edges, values, side="left" if strictly else "right"
    ).tolist()
    assert (
        apply(lambda value: bucket_index(value, edges, strictly), "double", values)
        == expected
    )


def test_bmi_feature_rounding_matches_numpy(apply):
    pairs = [
        (height / 10, weight / 10)
        for height in (1600, 1729, 2000)
        for weight in range(400, 1401)
    ]
    expected = [
        float(np.round(weight / ((height / 100) * (height / 100)), 2))
        for height, weight in pairs
    ]
    assert apply(clinical.bmi_feature, "double double", [*pairs, (0.0, 70.0)]) == [
        *expected,
        None,
    ]


def test_bmi_status_uses_unrounded_bmi(check):
    cases = {
        73.9: "Underweight",
        74.0: "Normal",
        99.99: "Normal",
        100.0: "Overweight",
        120.0: "Obese",
        math.nan: None,
    }
    check(
        lambda weight: clinical.bmi_status(clinical.reported_bmi(lit(200.0), weight)),
        "double",
        cases,
    )


def test_blood_pressure_boundaries(check):
    readings = {
        "Normal": [(119, 79), (119.9, 79.9)],
        "Elevated": [(120, 79), (129, 79)],
        "High Blood Pressure (Stage 1)": [(120, 80), (130, 70), (139, 89)],
        "High Blood Pressure (Stage 2)": [
            (140, 70),
            (110, 90),
            (180, 120),
            (180.9, 70),
        ],
        "Hypertensive Crisis": [(181, 70), (110, 121)],
        None: [(None, 130), (200, None), (math.nan, 70)],
    }
    check(
        clinical.pressure_status,
        "double double",
        {pair: status for status in readings for pair in readings[status]},
    )


@pytest.mark.parametrize(
    ("model", "low_markers", "systolic", "expected"),
    [
        ((0, 0.29), 0, 110, (0.29, 0.71, 0.29, "Low")),
        ((0, 0.30), 0, None, (0.30, 0.70, 0.30, "Moderate")),
        ((0, 0.41), 2, 125, (0.45, 0.55, 0.50, "Moderate")),
        ((0, 0.50), 0, 110, (0.50, 0.50, 0.50, "High")),
        ((0, 0.49), 3, 110, (0.53, 0.47, 0.53, "High")),
        ((1, 0.90), 1, 190, (0.92, 0.92, 1.00, "High")),
        ((1, math.nan), 1, 190, (None, None, None, None)),
    ],
)
def test_risk_rules(spark, model, low_markers, systolic, expected):
    markers = ["Low"] * low_markers + ["Normal"] * (3 - low_markers)
    schema = """model_class bigint, model_probability double, systolic_bp bigint, diastolic_bp bigint,
        height double, weight double, cholesterol string, glucose string, blood_sugar string"""
    report_df = with_risk_report(
        literal_table(spark, [(*model, systolic, 70, 170.0, 60.0, *markers)], schema)
    )
    actual = report_df.select(
        "probability", "confidence", "combined_probability", "risk_level"
    ).first()
    assert tuple(actual) == pytest.approx(expected)
