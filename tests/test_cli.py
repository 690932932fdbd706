"""Tests for the command-line interface."""

import pandas as pd

from heartwood.catalog import JOBS
from heartwood.cli import build_parser, main


def test_every_job_is_documented_and_listed_in_help():
    help_text = build_parser().format_help()
    assert all(name in help_text and job.__doc__ for name, job in JOBS.items())


def test_options_are_passed_to_job(spark, tiny_dir, tmp_path, capsys):
    assert (
        main(
            [
                "highest_risk_per_clinic",
                tiny_dir,
                "--people",
                "2",
                "--save-result",
                str(tmp_path / "top"),
            ]
        )
        == 0
    )
    assert pd.read_parquet(tmp_path / "top").risk_rank.max() == 2
    assert "risk_rank" in capsys.readouterr().out


def test_input_error_prints_concise_message(spark, tiny_dir, tmp_path, capsys):
    assert main(["score_requests", tiny_dir, "--model-dir", str(tmp_path)]) == 1
    assert capsys.readouterr().err.startswith("heartwood: Cannot find the saved model")


def test_generated_cohort_is_valid_input_for_downstream_jobs(spark, tiny_dir, tmp_path):
    cohort_path = str(tmp_path / "cohort.csv")
    tables_dir = str(tmp_path / "tables")
    assert (
        main(["generate_cohort", tiny_dir, "--out-dir", str(tmp_path), "--show", "0"])
        == 0
    )
    assert (
        main(["import_csv", cohort_path, "--out-dir", tables_dir, "--show", "0"]) == 0
    )
    assert JOBS["missing_counts"](spark, tables_dir).where(
        "column_name = 'total'"
    ).first()[1:3] == (150 * 13, 0)
    assert JOBS["ingest_csv_files"](spark, cohort_path).count() == 150


def test_auto_train_accepts_arbitrary_csv(spark, tmp_path):
    # Synthetic data in which the size column determines the label.
    (tmp_path / "pets.csv").write_text("size,kind\n" + "1,cat\n99,dog\n" * 20)
    predictions_df = JOBS["auto_train_csv"](
        spark, str(tmp_path / "pets.csv"), target="kind", trees=50
    )
    assert [
        row.actual == row.predicted
        for row in predictions_df.where("split = 'test'").collect()
    ] == [True] * 8


def test_import_renames_invalid_row_id_and_adds_surrogate_key(spark, tmp_path):
    (tmp_path / "visits.csv").write_text("row_id,n\nP0,5\nP0,6\n")
    imported_df = JOBS["import_csv"](spark, str(tmp_path / "visits.csv"))
    assert (imported_df.columns, sorted(imported_df.collect())) == (
        ["row_id", "row_id.1", "n"],
        [(0, "P0", 5), (1, "P0", 6)],
    )


def test_pair_csv_files_joins_by_position_and_rejects_row_count_mismatch(
    spark, tmp_path, capsys
):
    for name, content in {
        "x": "a\n7\n7\nNA\n",
        "y": 'a,b\n1,0\n"",0\n0,0\n',
        "short": "heart_disease\n1\n",
    }.items():
        (tmp_path / name).write_text(content)
    paired_df = JOBS["pair_csv_files"](spark, str(tmp_path / "x"), str(tmp_path / "y"))
    assert paired_df.columns == ["record_no", "a", "a.1"]
    assert sorted(paired_df.collect()) == [(1, 7, 1), (2, 7, None), (3, None, 0)]
    assert main(["pair_csv_files", str(tmp_path / "x"), str(tmp_path / "short")]) == 1
    assert "3 feature records but 1 label" in capsys.readouterr().err
