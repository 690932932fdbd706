"""Tests for the outputs of the data preparation jobs and for results that depend on a random split."""

import json

import numpy as np
import pandas as pd
import pytest

from heartwood.catalog import JOBS
from heartwood.errors import InvalidRecordsError, MissingColumnsError
from heartwood.plans import (
    exploration,
    feature_rows,
    forms,
    ingestion,
    preparation,
    requests,
    runs,
)
from heartwood.plans.forms_sql import VALID_FORMS
from heartwood.plans.preparation_sql import PREPROCESS_PATIENTS
from heartwood.screening.columns import (
    CATEGORIES,
    MEASUREMENTS,
    MODEL_FEATURES,
    SCALED_FEATURES,
)
from heartwood.screening.forms import LIMITS
from heartwood.sources.tables import OutputFolder
from tests.helpers import (
    assert_tables_equal,
    read_csv_records,
    to_indexed_pandas,
    read_input_table,
    run_sql,
    read_summary,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def split(spark, awkward_dir, tmp_path_factory):
    out_dir = tmp_path_factory.mktemp("split")
    return preparation.split_and_scale(spark, awkward_dir, str(out_dir)), out_dir


def test_scaler_is_fit_on_training_set_only(split, awkward_dir):
    actual = to_indexed_pandas(split[0], "row_id")
    expected = (
        run_sql(PREPROCESS_PATIENTS, awkward_dir)
        .to_pandas()
        .set_index("row_id")
        .sort_index()
    )
    expected = expected[expected.heart_disease.isin([0, 1])].assign(split=actual.split)
    train_pdf = expected.loc[expected.split == "train", list(SCALED_FEATURES)]
    expected[train_pdf.columns] = (
        expected[train_pdf.columns] - train_pdf.mean()
    ) / train_pdf.std(ddof=0)
    pd.testing.assert_frame_equal(actual, expected[actual.columns], check_dtype=False)
    assert len(train_pdf) == len(actual) * 4 // 5


def test_split_is_written_with_scaler_and_row_counts(spark, split):
    scaled_df, out_dir = split
    features_df, labels_df = (
        spark.read.parquet(str(out_dir / name / "split=test"))
        for name in ("features", "labels")
    )
    assert features_df.columns == ["row_id", *MODEL_FEATURES]
    assert_tables_equal(
        features_df.join(labels_df, "row_id"),
        scaled_df.where("split = 'test'").drop("split"),
    )
    assert read_summary(out_dir)["test_rows"] == labels_df.count()
    assert list(
        json.loads((out_dir / "model" / "scaler.json").read_text())["means"]
    ) == list(SCALED_FEATURES)


def test_leakage_free_imputation_uses_same_training_split(
    spark, split, awkward_dir, tmp_path
):
    actual = to_indexed_pandas(
        preparation.preprocess_without_leakage(spark, awkward_dir, str(tmp_path)),
        "row_id",
    )
    raw_pdf = (
        read_input_table(awkward_dir, "patients")
        .set_index("row_id")
        .replace([np.inf, -np.inf], np.nan)
    )
    expected = raw_pdf.loc[actual.index].assign(
        split=to_indexed_pandas(split[0], "row_id").split
    )
    train_pdf = expected[expected.split == "train"]
    fill_values = {
        **train_pdf[list(MEASUREMENTS)].median(),
        **train_pdf[list(CATEGORIES)].mode().iloc[0].dropna(),
    }
    pd.testing.assert_frame_equal(
        actual, expected.fillna(fill_values)[actual.columns], check_dtype=False
    )
    assert (tmp_path / "fills.json").exists()


def test_joined_features_and_labels_match_processed_table(spark, awkward_dir, tmp_path):
    preparation.separate_features_and_target(spark, awkward_dir, str(tmp_path))
    features_df, labels_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("features", "labels")
    )
    expected = run_sql(PREPROCESS_PATIENTS, awkward_dir)
    assert_tables_equal(
        features_df.join(labels_df, "row_id").select(expected.column_names), expected
    )


def test_charts_are_written_even_without_encodings(spark, awkward_dir, tmp_path):
    processed_df = preparation.preprocess_patients(spark, awkward_dir, str(tmp_path))
    assert read_summary(tmp_path)["remaining_gaps"].keys() == {"heart_disease", "bmi"}
    out = OutputFolder(spark, str(tmp_path / "charts"))
    charts_df = exploration.write_charts(processed_df, str(tmp_path / "nowhere"), out)
    assert {row.amount for row in charts_df.where("chart = 'levels'").collect()} == {
        0.0
    }
    assert {path.name for path in (tmp_path / "charts").iterdir()} == {
        row.chart for row in charts_df.collect()
    }


def test_every_input_line_is_loaded_or_quarantined_with_reason(
    spark, awkward_dir, tmp_path
):
    loaded_df = ingestion.ingest_patient_files(spark, awkward_dir, str(tmp_path))
    rejected_lines, rejected_files = (
        pd.read_parquet(tmp_path / name) for name in ("rejected_lines", "refused_files")
    )
    lines = (
        read_input_table(awkward_dir, "patient_lines")
        .drop_duplicates()
        .query("line_no != 1 and line_text != ''")
    )
    assert loaded_df.count() + len(rejected_lines.merge(lines)) == len(lines)
    assert set(rejected_lines.reason) == {
        "refused_file",
        "malformed",
        "too_many_fields",
        "bad_age",
        "bad_height",
    }
    assert sorted(rejected_files.file_id) == [3, 5, 6, 8, 9]


def test_feature_label_join_writes_matched_rows_and_status_counts(
    spark, awkward_dir, tmp_path
):
    statuses = to_indexed_pandas(
        feature_rows.pair_features_and_labels(spark, awkward_dir, str(tmp_path)),
        "row_id",
    ).status
    paired_pdf = pd.read_parquet(tmp_path / "paired")
    assert read_summary(tmp_path) == statuses.value_counts().to_dict()
    assert sorted(paired_pdf.row_id) == list(statuses.index[statuses == "paired"])
    assert list(paired_pdf.columns) == [
        "row_id",
        "source_set",
        *MODEL_FEATURES,
        "heart_disease",
    ]


def test_writes_one_ordered_text_report_per_run(spark, tiny_dir, awkward_dir, tmp_path):
    runs.classification_report_text(spark, tiny_dir, str(tmp_path))
    lines = to_indexed_pandas(
        runs.classification_report_text(spark, awkward_dir, str(tmp_path)),
        ["run_id", "line_no"],
    ).line_text
    written_reports = [
        (file.parent.name, file.read_text().splitlines())
        for file in tmp_path.glob("class_report.txt/*/part-*")
    ]
    assert sorted(written_reports) == [
        (f"run_id={run_id}", list(run_lines))
        for run_id, run_lines in lines.groupby("run_id")
    ]
    labels = [
        record["label"]
        for record in read_csv_records(tmp_path / "class_report.csv")
        if record["run_id"] == "3"
    ]
    assert labels == [
        str(-(2**63)),
        "-5",
        "2",
        "10",
        "77",
        "accuracy",
        "macro avg",
        "weighted avg",
    ]


def test_strict_validation_raises_on_any_invalid_request(spark, awkward_dir, empty_dir):
    assert (
        collect_sorted_tuples(requests.request_faults(spark, empty_dir, strict=True))
        == []
    )
    with pytest.raises(InvalidRecordsError, match="request_id"):
        requests.request_faults(spark, awkward_dir, strict=True)


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_approx_medians_are_within_one_percent_rank_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    estimates = forms.approx_clinic_medians(spark, data_dir).toArrow().to_pandas()
    values = (
        read_input_table(data_dir, "risk_forms")
        .drop_duplicates("form_id")
        .melt("clinic_id", list(LIMITS), "feature")
    )
    joined_pdf = values[np.isfinite(values.value)].merge(estimates, how="outer")
    groups = joined_pdf.groupby(["clinic_id", "feature"], dropna=False)
    for _, group in groups:
        assert set(group.n) == {group.value.count()}
        assert (
            max(
                (group.value < group.median_estimate).mean(),
                (group.value > group.median_estimate).mean(),
            )
            <= 0.51
        )


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_approx_density_error_is_within_one_percent_of_peak(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    values = run_sql(VALID_FORMS, data_dir)["bmi"].to_numpy()
    grid = np.linspace(values.min(), values.max(), 200)
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    exact = np.exp(-(((grid[:, None] - values) / bandwidth) ** 2) / 2).mean(axis=1) / (
        bandwidth * np.sqrt(2 * np.pi)
    )
    estimate = to_indexed_pandas(
        forms.approx_bmi_density(spark, data_dir), "point_no"
    ).density_estimate
    np.testing.assert_allclose(estimate, exact, rtol=0, atol=0.01 * exact.max())


@pytest.mark.parametrize(
    ("job", "table", "column"),
    [
        ("preprocess_patients", "patients", "yoga"),
        ("separate_features_and_target", "patients", "heart_disease"),
        ("split_and_scale", "patients", "height"),
        ("train_and_evaluate", "patients", "gym"),
        ("request_faults", "scoring_requests", "age"),
        ("prepare_requests", "scoring_requests", "glucose"),
        ("score_requests", "scoring_requests", "gender"),
        ("risk_calculator", "risk_forms", "systolic_bp"),
        ("saved_forest_scores", "feature_rows", "bmi"),
    ],
)
def test_missing_column_fails_fast_with_column_name(
    spark, tiny_dir, tmp_path, job, table, column
):
    read_input_table(tiny_dir, table).drop(columns=column).to_parquet(
        tmp_path / f"{table}.parquet"
    )
    with pytest.raises(MissingColumnsError, match=column):
        JOBS[job](spark, str(tmp_path))


def test_exported_csv_tables_are_row_aligned(spark, awkward_dir, split, tmp_path):
    def read_exported_csv(name: str) -> pd.DataFrame:
        part_files = sorted((tmp_path / f"{name}.csv").glob("part-*"))
        return pd.concat(
            (pd.read_csv(path, float_precision="round_trip") for path in part_files),
            ignore_index=True,
        )

    actual = to_indexed_pandas(
        JOBS["export_prepared_csv"](spark, awkward_dir, str(tmp_path)),
        ["table_name", "record_no"],
    )
    processed_pdf = (
        run_sql(PREPROCESS_PATIENTS, awkward_dir)
        .to_pandas()
        .set_index("row_id")
        .sort_index()
    )
    test_pdf = to_indexed_pandas(split[0], "row_id").query("split == 'test'")
    for features_table, labels_table, expected in [
        ("X_features", "y_target", processed_pdf),
        ("X_test", "y_test", test_pdf),
    ]:
        joined_pdf = read_exported_csv(features_table).join(
            read_exported_csv(labels_table)
        )
        assert list(joined_pdf.columns[-2:]) == ["BMI", "heart_disease"]
        np.testing.assert_allclose(
            joined_pdf, expected[actual.columns], rtol=1e-12, atol=1e-12
        )
    np.testing.assert_array_equal(
        actual.loc["processed"], processed_pdf[actual.columns]
    )
    np.testing.assert_array_equal(
        actual.heart_disease["y_target"], processed_pdf.heart_disease
    )
    assert read_summary(tmp_path)["X_test"] == [len(test_pdf), 13]
