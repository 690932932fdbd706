"""Compare every job that has a SQL equivalent against DuckDB, using typical, edge-case and empty tables."""

import re
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from heartwood.catalog import JOBS
from tests.helpers import assert_tables_equal, get_physical_plan, run_sql, load_job_sql

JOB_SQL = load_job_sql()

# These jobs rank within groups or join a lookup table, so they use different code paths for very large inputs.
SIZE_DEPENDENT_JOBS = [
    "ingest_patient_files",
    "patient_file_audit",
    "preprocess_patients",
    "label_vocabularies",
    "imputation_values",
    "clinic_cohort_summary",
    "classification_report_text",
    "roc_curves",
    "roc_auc",
    "saved_forest_subgroup_metrics",
]


@pytest.fixture(scope="module")
def outcomes(spark, request) -> dict[tuple[str, str], Future]:
    """Return a (plan, result) future per selected job and folder. Jobs run concurrently, as each uses few cores."""

    def run_job(job: str, data_dir: str) -> tuple[str, pa.Table]:
        result_df = JOBS[job](spark, data_dir)
        return get_physical_plan(result_df), result_df.toArrow()

    selected_cases = [
        test.callspec.params
        for test in request.session.items
        if "outcomes" in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            (case["job"], case["folder"]): pool.submit(
                run_job, case["job"], request.getfixturevalue(case["folder"])
            )
            for case in selected_cases
        }


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("job", JOB_SQL)
def test_job_matches_reference_sql(outcomes, request, job, folder):
    plan, actual = outcomes[job, folder].result()
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    assert_tables_equal(actual, run_sql(JOB_SQL[job], request.getfixturevalue(folder)))


@pytest.mark.parametrize("job", SIZE_DEPENDENT_JOBS)
def test_large_table_code_path_matches_reference_sql(
    spark, awkward_dir, as_if_large, job
):
    assert_tables_equal(
        JOBS[job](spark, awkward_dir), run_sql(JOB_SQL[job], awkward_dir)
    )
