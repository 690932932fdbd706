"""Small input datasets that cover edge cases. All people, records and malformed lines are synthetic test data."""

import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from heartwood.screening.columns import (
    CATEGORIES,
    CATEGORY_VALUES,
    HABITS,
    MARKERS,
    MEASUREMENTS,
    RAW_FEATURES,
    SCALED_FEATURES,
)

MISSING_VALUES = [None, math.nan, math.inf, -math.inf]
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "nan",
    "high",
    "Yes ",
    "É",
    "É",
    "Ｙｅｓ",
    "🌿",
    "a\nb",
    'say "no"',
    "`",
    "x" * 3000,
]
HEADER = ",".join([*RAW_FEATURES, "heart_disease"])
VALID_LINE = "54,Male,170.5,82,High,Medium,High,Yes,No,No,No,No,1"


class _EdgeCaseRandom(random.Random):
    def mostly(self, default, edge_cases: list, edge_case_rate: float = 0.15):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def clinic(self):
        return self.choice([7, 7, 7, -1, 2**62, None])

    def instant(self):
        midnight = self.choice(
            [datetime(2025, 3, 1, tzinfo=UTC), datetime(1970, 1, 1, tzinfo=UTC)]
        )
        return self.mostly(
            midnight + timedelta(microseconds=self.choice([-1, 0, 1, 10**11])), [None]
        )

    def redelivered(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.sample(rows, len(rows) // 10) + [rows[1]] * (len(rows) // 2)
        return self.sample(rows, len(rows))


def _generate_patients(rng: _EdgeCaseRandom) -> list[dict]:
    rows = [
        {
            "row_id": 7 * i - 500,
            "clinic_id": rng.clinic(),
            "age": rng.mostly(rng.randint(20, 80), [None, 0, -4, 300]),
            "height": rng.mostly(
                round(rng.gauss(170, 9), 1),
                [*MISSING_VALUES, 0.0, -0.0, -170.0, 1e-200],
            ),
            "weight": rng.mostly(
                round(rng.gauss(75, 12), 1), [*MISSING_VALUES, 0.0, -3.0, 900.0]
            ),
            **{
                name: rng.mostly(rng.choice(values), EDGE_CASE_STRINGS)
                for name, values in CATEGORY_VALUES.items()
            },
            "glucose": [None, "Medium", "Low"][i % 3],
            "drinking": "No",
            "gym": None,
            "heart_disease": rng.mostly(rng.randint(0, 1), [None, 9, -1]),
        }
        for i in range(240)
    ]
    return [*rows, {"row_id": 2**63 - 1, "clinic_id": 99}]


def _generate_patient_lines(rng: _EdgeCaseRandom) -> list[dict]:
    edge_case_lines = [
        "",
        " ",
        "54,Male",
        VALID_LINE + ",",
        VALID_LINE[:-1] + '"1',
        VALID_LINE.replace("Male", 'Ma"le'),
        VALID_LINE.replace("Male", '"Male" '),
        VALID_LINE.replace("Male", '"M, ""or"" F"'),
        VALID_LINE.replace("Male", '"' + 'x"",' * 5000 + '"'),
        VALID_LINE.replace("High", '"NA"'),
        VALID_LINE.replace("High", " NA"),
        *(
            VALID_LINE.replace("54", age)
            for age in [
                "54.0",
                "+54",
                "\xa054　",
                '"54"',
                "N/A",
                "9" * 19,
                "５４",
                "0x10",
            ]
        ),
        *(
            VALID_LINE.replace("170.5", height)
            for height in ["inf", "1e999", "30d", "+5.", "-.5", "7.25e1", '"1,72"', "."]
        ),
        HEADER,
    ]
    files = {
        -3: [HEADER, VALID_LINE, *edge_case_lines, VALID_LINE],
        1: ['﻿"age"' + HEADER[3:], VALID_LINE],
        2: [
            "heart_disease,note," + HEADER,
            "0,," + VALID_LINE[:-1] + "text",
            VALID_LINE,
        ],
        3: [HEADER.replace("age", "Age").replace(",gym", ", gym"), VALID_LINE],
        4: [HEADER],
        5: ["", VALID_LINE],
        6: ['"' + HEADER, VALID_LINE, ""],
        7: [HEADER] + [VALID_LINE] * 60,
    }
    rows = [
        {"file_id": file_id, "line_no": i * i, "line_text": text}
        for file_id, lines in files.items()
        for i, text in enumerate(lines, start=1)
    ]
    headerless_rows = [
        {"file_id": 8, "line_no": 2, "line_text": VALID_LINE},
        {"file_id": 9, "line_no": 2, "line_text": ""},
    ]
    return rng.redelivered(rows + headerless_rows)


def _generate_feature_rows(rng: _EdgeCaseRandom) -> list[dict]:
    return [
        {
            "row_id": row_id,
            "source_set": rng.mostly(
                rng.choice(["train", "test"]), [None, "Test", "train "]
            ),
            **{
                name: rng.mostly(
                    rng.randrange(2 + (name in MARKERS)), [None, -1, 3], 0.02
                )
                for name in CATEGORIES
            },
            **{
                name: rng.mostly(rng.randint(-4, 4) / 2, MISSING_VALUES, 0.03)
                for name in SCALED_FEATURES
            },
            "height": 0.1,
        }
        for row_id in range(200)
    ]


def _generate_label_rows(rng: _EdgeCaseRandom) -> list[dict]:
    row_ids = [*range(10, 220), *range(10, 220, 9)]
    labels = [rng.mostly(rng.randint(0, 1), [None, 9]) for _ in row_ids]
    return rng.redelivered(
        [
            {"row_id": row_id, "heart_disease": label}
            for row_id, label in zip(row_ids, labels)
        ]
    )


def _generate_tree(rng: _EdgeCaseRandom, depth: int) -> list[dict]:
    nodes = []

    def build_subtree(remaining_depth: int) -> dict:
        node = {
            "place": len(nodes),
            "negatives": rng.randint(0, 9),
            "positives": rng.randint(1, 7),
        }
        nodes.append(node)
        if remaining_depth:
            left = build_subtree(remaining_depth - 1)
            right = build_subtree(rng.randrange(remaining_depth))
            node |= {
                name: left[name] + right[name] for name in ("negatives", "positives")
            }
            node |= {"left_child": left["place"], "right_child": right["place"]}
            node |= {
                "feature": rng.choice([0, 1, 3, 4, 7, 12]),
                "threshold": rng.choice([-1.0, 0.0, 0.5, 1.0]),
            }
        return node

    build_subtree(depth)
    return nodes


def _generate_requests(rng: _EdgeCaseRandom) -> list[dict]:
    invalid_numbers = [
        None,
        "",
        "abc",
        "NaN",
        "Infinity",
        "1e999",
        "30d",
        "1f",
        "0x1p3",
        "1,72",
    ]
    edge_case_numbers = [*invalid_numbers, "-0", "-3", "1e-200", "+5.", ".5e2"]
    spellings = {
        "gender": ["Male", "Female", "m", "F", "FEMALE"],
        **dict.fromkeys(MARKERS, ["Low", "Medium", "High", "normal", "MED", "hIgH"]),
        **dict.fromkeys(HABITS, ["Yes", "No", "y", "TRUE", "0", "1", "False"]),
    }

    def pad(text: str) -> str:
        return (
            rng.mostly("", [" ", "\t", "\xa0", " "])
            + text
            + rng.mostly("", ["\r\n", "　", "\x85 "])
        )

    invalid_values = [*EDGE_CASE_STRINGS, "1.0", "HİGH", "low​", "\x1cno", "ye s"]
    rows = [
        {
            "request_id": request_id,
            "clinic_id": rng.clinic(),
            "sent_at": rng.instant(),
            **{
                name: rng.mostly(pad(str(rng.randint(20, 190))), edge_case_numbers, 0.1)
                for name in MEASUREMENTS
            },
            **{
                name: rng.mostly(pad(rng.choice(values)), invalid_values, 0.06)
                for name, values in spellings.items()
            },
        }
        for request_id in range(300)
    ]
    return rng.redelivered([*rows, {"request_id": -1}])


def _generate_forms(rng: _EdgeCaseRandom) -> list[dict]:
    systolic_values = [50, 119, 120, 129, 130, 139, 140, 180, 181]
    marker_levels = ["Normal", "Low", "High"]
    probabilities = [0.0, 0.29, 0.3, 0.41, 0.49, 0.98, 1.0, 0.07125]
    rows = [
        {
            "form_id": form_id,
            "clinic_id": rng.clinic(),
            "person_id": rng.mostly(rng.randrange(120), [None, 5], 0.4),
            "submitted_at": rng.instant(),
            "age": rng.mostly(rng.choice([1, 20, 20, 120]), [None, 0, 121], 0.05),
            "systolic_bp": rng.mostly(
                rng.choice(systolic_values), [None, 49, 251], 0.05
            ),
            "diastolic_bp": rng.mostly(
                rng.choice([30, 70, 79, 79, 80, 89, 90, 120, 121]),
                [None, 29, 151],
                0.05,
            ),
            "height": rng.mostly(
                rng.choice([170.0, 200.0, 200.0, 50.0]),
                [*MISSING_VALUES, 0.0, -1.0, 1.7, 250.1],
                0.1,
            ),
            "weight": rng.mostly(
                rng.choice([60.0, 73.9, 74.0, 89.0, 100.0, 120.0]),
                [*MISSING_VALUES, -0.01, -9.0, 7e4],
                0.1,
            ),
            "gender": rng.mostly(
                rng.choice(["Male", "Female"]), EDGE_CASE_STRINGS, 0.05
            ),
            "smoking_drinking": rng.mostly(
                rng.choice(["No", "Yes"]), EDGE_CASE_STRINGS, 0.05
            ),
            **{
                name: rng.mostly(
                    rng.choice(marker_levels), [None, "Medium", "low"], 0.04
                )
                for name in MARKERS
            },
            "model_class": rng.mostly(rng.randint(0, 1), [None, 2]),
            "model_probability": rng.mostly(
                rng.choice(probabilities), [*MISSING_VALUES, -0.1, 1.5]
            ),
        }
        for form_id in range(400)
    ]
    valid_form = {
        "age": 20,
        "systolic_bp": 120,
        "diastolic_bp": 80,
        "height": 170.0,
        "weight": 60.0,
        "gender": "Male",
    }
    valid_form |= {
        "form_id": -2,
        "smoking_drinking": "No",
        **dict.fromkeys(MARKERS, "Normal"),
    }
    return rng.redelivered([*rows, valid_form, {"form_id": -1}])


def _generate_holdout_scores(rng: _EdgeCaseRandom) -> list[dict]:
    samplers = {
        1: lambda: (rng.randint(0, 1), rng.randint(0, 1), rng.random()),
        2: lambda: (
            rng.mostly(rng.randint(0, 1), [None, 2]),
            rng.mostly(1, [None, 0]),
            rng.randint(-1, 21) / 20,
        ),
        3: lambda: (rng.choice([-5, 2, 10, -(2**63)]), rng.choice([2, 10, 77]), None),
        4: lambda: (1, 1, rng.random()),
        5: lambda: (rng.randint(0, 1), 0, rng.choice([0.0, -0.0])),
        6: lambda: (None, 1, 0.5),
        7: lambda: (
            rng.randint(0, 1),
            None,
            rng.mostly(0.5 + rng.random() * 1e-12, MISSING_VALUES),
        ),
    }
    cases = [
        (run_id, *sample())
        for run_id, sample in samplers.items()
        for _ in range(301 if run_id == 1 else 61)
    ]
    columns = ("case_id", "run_id", "actual", "predicted", "score")
    return [dict(zip(columns, (case_id, *case))) for case_id, case in enumerate(cases)]


def _generate_study_records(rng: _EdgeCaseRandom) -> list[dict]:
    wards = [
        *EDGE_CASE_STRINGS,
        "North",
        "north",
        "NA",
        "a.b",
        "a,b",
        "a\\",
        '\\"',
        "a\r\nb",
        "\r",
        "#1",
        "﻿",
        '""',
        "\x00",
    ]
    return [
        {
            "row_id": i * 3,
            "age": rng.mostly(rng.randint(20, 80), [None, 2**53 + 1, 2**53]),
            "sex": rng.choice(["F", "M", None]),
            "resting_bp": 120 if i % 2 else rng.randint(90, 180),
            "serum_cholesterol": (
                rng.mostly(rng.random() * 9, [*MISSING_VALUES, 0.0, -0.0, 5e-324])
                if i % 2
                else None
            ),
            "fasting_sugar_high": rng.choice([True, False, None]),
            "ecg": rng.choice(["regular", "irregular"]),
            "disease": rng.mostly(["healthy", "Valve", "rhythm, fast"][i % 3], [None]),
            "peak_pulse": 100 + 30 * (i % 3) + rng.randint(0, 20),
            "effort_angina": None,
            "st_drop": None if i else 1.5,
            "ward": rng.choice(wards),
            "protocol": "treadmill",
            "lead_count": 12,
        }
        for i in range(300)
    ]


def _generate_uploads(rng: _EdgeCaseRandom) -> tuple[list[dict], list[dict]]:
    two_class_lines = [f"{n},{n % 2}" for n in range(20)]
    words = ["a", "A", '"a,b"', "NA"]
    classes = ["1", "1.0", "-0.0", "0", "1e1"]
    mixed_type_lines = [
        f"{rng.choice([n, f' {n}', ''])},{rng.choice(words)},{classes[n % 5]},"
        f"{rng.choice(['TRUE', 'false'])},{'9' * 20 if n == 7 else n},,same,{'x' if n == 3 else n % 4}"
        for n in range(43)
    ]
    boolean_class_lines = [
        f"{n},{rng.choice(['True', 'true', 'FALSE'])}" for n in range(30)
    ]
    text_feature_lines = [
        f"{rng.choice(['b', 'B', 'é', '', '1'])},same" for _ in range(70)
    ]
    files = [
        (
            '﻿n,"n",\xa0LABEL ,flag,big,,one,odd',
            {"trees": 50},
            [*mixed_type_lines, "", "5"],
        ),
        (
            "x,y",
            {"target_column": "y", "test_size": 0.4, "trees": 50},
            boolean_class_lines,
        ),
        ("kind,x", {"test_size": 0.1, "trees": 50}, text_feature_lines),
        ("output,x", {"trees": 50}, [f"{2**53 + n % 2},{n % 2}" for n in range(20)]),
        ("x,target", {}, [*two_class_lines, '1,"', "1,2,3"]),
        ("x,target", {}, [*two_class_lines, "1,2"]),
        ("x,target", {}, two_class_lines[:4]),
        ("x,target", {}, ["1,NA", "2"]),
        ("x,target", {}, ["1,1", "2,+1"]),
        ("x,target", {"test_size": math.nan}, two_class_lines),
        ("x,target", {"random_state": -1}, two_class_lines),
        ("x,target", {"target_column": "Target"}, two_class_lines),
        ("x,target", {"trees": 1}, [""]),
        ("target", {}, ["0", "1"]),
        ('x,"target', {}, two_class_lines),
        ("", {}, two_class_lines),
        (None, {}, []),
    ]
    uploads = [
        {
            "upload_id": upload_id,
            "file_name": f"{upload_id}.csv",
            "header_line": header,
            **settings,
        }
        for upload_id, (header, settings, _) in enumerate(files)
    ]
    lines = [
        {"upload_id": upload_id, "line_no": 2 + 3 * i, "line_text": text}
        for upload_id, texts in [
            *enumerate(texts for _, _, texts in files),
            (999, two_class_lines),
        ]
        for i, text in enumerate(texts)
    ]
    return uploads, rng.sample(lines, len(lines))


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = _EdgeCaseRandom(seed)
    uploads, upload_lines = _generate_uploads(rng)
    return {
        "customer": [{"c_custkey": key} for key in (-(2**63), -1, 0, 2**63 - 1)],
        "patients": _generate_patients(rng),
        "patient_lines": _generate_patient_lines(rng),
        "feature_rows": _generate_feature_rows(rng),
        "label_rows": _generate_label_rows(rng),
        "saved_trees": [
            {"tree_id": 100 - 7 * i, "nodes": _generate_tree(rng, i % 5)}
            for i in range(23)
        ],
        "scoring_requests": _generate_requests(rng),
        "risk_forms": _generate_forms(rng),
        "archived_forms": _generate_forms(rng),
        "holdout_scores": _generate_holdout_scores(rng),
        "study_records": _generate_study_records(rng),
        "uploads": uploads,
        "upload_lines": upload_lines,
    }


def write_rows(
    path: Path, rows: list[dict], table_name: str, reference_dir: str
) -> None:
    """Write rows to Parquet using the table's schema from ``reference_dir``. Missing columns are null."""
    pq.write_table(
        pa.Table.from_pylist(
            rows, pq.read_schema(Path(reference_dir, f"{table_name}.parquet"))
        ),
        path,
    )


def write_input_folder(
    folder: Path, tables: dict[str, list[dict]], reference_dir: str
) -> str:
    """Write each table to a Parquet file in ``folder`` and return the folder's path."""
    folder.mkdir(exist_ok=True)
    for table_name, rows in tables.items():
        write_rows(folder / f"{table_name}.parquet", rows, table_name, reference_dir)
    return str(folder)


def write_uploads(
    folder: Path, files: list[tuple[str | None, dict, list[str]]], reference_dir: str
) -> str:
    """Write the upload tables from ``(header, settings, lines)`` tuples, with upload IDs starting at 0."""
    uploads = [
        {
            "upload_id": upload_id,
            "file_name": f"{upload_id}.csv",
            "header_line": header,
            **settings,
        }
        for upload_id, (header, settings, _) in enumerate(files)
    ]
    lines = [
        {"upload_id": upload_id, "line_no": line_no, "line_text": text}
        for upload_id, (*_, texts) in enumerate(files)
        for line_no, text in enumerate(texts, start=2)
    ]
    return write_input_folder(
        folder, {"uploads": uploads, "upload_lines": lines}, reference_dir
    )
