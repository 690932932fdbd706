"""Tests for physical plan properties that only matter at scale and can't be verified from job results."""

import re

import pytest
from pyspark.sql import SparkSession

from heartwood.catalog import JOBS
from heartwood.errors import LengthMismatchError
from heartwood.plans.ingestion import validate_patient_lines
from heartwood.plans.preparation import read_patients
from heartwood.plans.training import fit_features
from heartwood.screening.deliveries import parse_file_headers
from heartwood.sources.tables import read_table
from tests.helpers import get_physical_plan


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"(?<!Broadcast)Exchange ", plan))


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        ("bmi_categories", {"form_id", "height", "weight"}),
        ("blood_pressure_categories", {"form_id", "systolic_bp", "diastolic_bp"}),
        ("class_distribution", {"heart_disease"}),
        ("marker_level_counts", {"cholesterol", "glucose"}),
        ("classification_reports", {"run_id", "actual", "predicted"}),
    ],
)
def test_unused_columns_are_pruned(spark, tiny_dir, job, columns):
    scans = re.findall(
        r"ReadSchema: struct<(.*)>", get_physical_plan(JOBS[job](spark, tiny_dir))
    )
    assert {
        field.split(":")[0] for scan in scans for field in scan.split(",")
    } == columns


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        ("linear_risk_score", 0),
        ("decode_feature_rows", 0),
        ("canonical_requests", 1),
        ("form_faults", 1),
        ("expand_forms", 1),
        ("risk_report", 1),
        ("approx_roc_auc", 1),
        ("highest_risk_per_clinic", 2),
    ],
)
def test_shuffles_match_expected_count_and_follow_map_side_reduction(
    spark, tiny_dir, job, expected
):
    plan = get_physical_plan(JOBS[job](spark, tiny_dir))
    assert (
        count_shuffles(plan)
        == len(re.findall(r"Exchange .*\n.*(Aggregate|WindowGroupLimit)", plan))
        == expected
    )


def test_expand_forms_does_not_shuffle_string_columns(spark, tiny_dir):
    (exchange,) = re.findall(
        r"Exchange .*", get_physical_plan(JOBS["expand_forms"](spark, tiny_dir))
    )
    assert set(re.findall(r"(\w+)#", exchange)) == {
        "form_id",
        "age",
        "height",
        "weight",
        "options_no",
    }


def test_filters_are_pushed_down(spark, tiny_dir):
    assert "PushedFilters: [IsNotNull(model_probability)" in get_physical_plan(
        JOBS["risk_level_shifts"](spark, tiny_dir)
    )


def test_cleaning_splitting_and_scaling_do_not_shuffle_patients(spark, tiny_dir):
    features_df, _ = fit_features(read_patients(spark, tiny_dir))
    assert count_shuffles(get_physical_plan(features_df)) == 0


def collect_executed_plans(
    spark: SparkSession, job: str, data_dir: str, **options
) -> list[str]:
    """Run a job and return the physical plan of each of its actions from Spark's status store."""

    def get_recent_executions() -> dict[int, str]:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        store = spark._jsparkSession.sharedState().statusStore()
        recent = store.executionsList(max(store.executionsCount() - 200, 0), 200)
        return {
            execution.executionId(): execution
            for execution in map(recent.apply, range(recent.size()))
        }

    last_id = max(get_recent_executions(), default=-1)
    JOBS[job](spark, data_dir, **options).toArrow()
    return [
        execution.physicalPlanDescription()
        for execution_id, execution in get_recent_executions().items()
        if execution_id > last_id
    ]


def get_scanned_columns(plans: list[str], table: str) -> list[str]:
    """Return the read schema of each executed scan of a table. Ignore AQE initial plans, which aren't executed."""
    schemas = []
    for plan in plans:
        final_plan = re.sub(r"== Initial Plan ==\n(.+\n)*", "", plan)
        scan_pattern = rf"\((\d+)\) Scan parquet.*\n(?:.+\n)*?.*/{table}\.parquet\]\n(?:.+\n)*?ReadSchema: (.*)"
        schemas += [
            schema
            for node_id, schema in re.findall(scan_pattern, plan)
            if f"Scan parquet  ({node_id})" in final_plan
        ]
    return schemas


@pytest.mark.parametrize(
    ("job", "at_most"),
    [("split_and_scale", 5), ("explore_cohort", 3), ("imputation_values", 1)],
)
def test_patients_scan_count_is_within_limit(spark, tiny_dir, job, at_most):
    assert (
        1
        <= len(
            get_scanned_columns(
                collect_executed_plans(spark, job, tiny_dir), "patients"
            )
        )
        <= at_most
    )


@pytest.mark.parametrize("job", ["roc_auc", "roc_curves"])
def test_holdout_scores_are_scanned_once(spark, tiny_dir, as_if_large, job):
    schemas = get_scanned_columns(
        collect_executed_plans(spark, job, tiny_dir), "holdout_scores"
    )
    assert schemas == ["struct<run_id:bigint,actual:bigint,score:double>"]


def test_csv_line_validation_does_not_sort(spark, tmp_path):
    (tmp_path / "table.csv").write_text("a,b\n1,x\n")
    (validation_plan,) = (
        plan
        for plan in collect_executed_plans(spark, "import_csv", str(tmp_path))
        if "Scan text" in plan
    )
    assert not re.search(r"\bSort\b", validation_plan)


def test_paired_files_are_validated_once_and_parsed_once(spark, tmp_path):
    (tmp_path / "x.csv").write_text("a,b\n1,x\n")
    (tmp_path / "y.csv").write_text("heart_disease\n0\n")
    plans = collect_executed_plans(
        spark, "pair_csv_files", str(tmp_path / "x.csv"), labels=str(tmp_path / "y.csv")
    )
    non_header_plans = [plan for plan in plans if "CollectLimit" not in plan]
    assert [
        sum(f"Scan {file_format}" in plan for plan in non_header_plans)
        for file_format in ("text", "csv")
    ] == [2, 2]


def test_row_count_mismatch_raises_before_parsing(spark, tmp_path, monkeypatch):
    (tmp_path / "x.csv").write_text("a,b\n1,x\n,\n")
    (tmp_path / "y.csv").write_text("heart_disease\n")
    monkeypatch.setattr(
        "heartwood.plans.files.read_csv",
        lambda *_, **__: pytest.fail("A file was parsed."),
    )
    with pytest.raises(LengthMismatchError, match="2 feature records but 0 label"):
        JOBS["pair_csv_files"](spark, str(tmp_path / "x.csv"), str(tmp_path / "y.csv"))


def test_training_does_not_join_on_row_id(spark, tiny_dir):
    plans = "".join(
        collect_executed_plans(spark, "train_and_evaluate", tiny_dir, trees=2, depth=2)
    )
    join_keys = re.findall("Left keys.*", plans)
    assert join_keys and not any("row_id" in keys for keys in join_keys)


def test_patient_lines_are_shuffled_once_after_map_side_deduplication(spark, tiny_dir):
    lines_df = read_table(spark, tiny_dir, "patient_lines")
    plan = get_physical_plan(
        validate_patient_lines(lines_df, parse_file_headers(lines_df))
    )
    assert (
        count_shuffles(plan)
        == len(re.findall(r"Exchange .*\n.*partial_collect_set", plan))
        == 1
    )
