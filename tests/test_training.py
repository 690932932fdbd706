"""Tests for heart-risk model training and scoring."""

import shutil

import numpy as np
import pandas as pd
import pytest

from heartwood.errors import MissingArtifactError, UntrainableError
from heartwood.functions.formula import linear_score
from heartwood.models.forest import Forest
from heartwood.models.patient_model import FeatureMaker, PatientModel
from heartwood.operators.encoding import LabelEncoder
from heartwood.operators.scaling import Scaler
from heartwood.plans import feature_rows, saved_forest, scoring, training
from heartwood.plans.cross_validation import cross_validate_forest
from heartwood.plans.forms_sql import EXPAND_FORMS
from heartwood.plans.preparation import preprocess_patients, read_patients
from heartwood.plans.preparation_sql import LABEL_VOCABULARIES
from heartwood.plans.requests_sql import CANONICAL_REQUESTS
from heartwood.plans.risk_sql import RISK_REPORT
from heartwood.screening.columns import (
    CATEGORIES,
    CATEGORY_VALUES,
    MODEL_FEATURES,
    RAW_FEATURES,
    SCALED_FEATURES,
)
from heartwood.screening.requests import ParsedRequests
from heartwood.sources.tables import OutputFolder, read_table
from heartwood.storage import fingerprint
from tests.helpers import (
    assert_tables_equal,
    read_csv_records,
    to_indexed_pandas,
    read_input_table,
    pairwise_roc_auc,
    get_physical_plan,
    run_sql,
    read_summary,
    collect_sorted_tuples,
)

FAST_RECIPE = training.TrainingConfig(trees=5, depth=4)


@pytest.fixture(scope="module")
def model(spark, trained) -> PatientModel:
    return PatientModel.load(spark, trained.model_dir)


@pytest.fixture(scope="module")
def awkward_model_dir(spark, awkward_dir, tmp_path_factory) -> str:
    """Return the directory of a model for which alcohol use and High glucose are unseen categories."""
    patients_df = read_patients(spark, awkward_dir)
    model_dir = str(tmp_path_factory.mktemp("awkward_model"))
    training.fit_patient_model(
        patients_df.withColumn("gym", patients_df.yoga), FAST_RECIPE
    ).save(spark, model_dir)
    return model_dir


class TestTrainAndEvaluate:
    def test_scores_only_test_rows_and_meets_auc_threshold(self, trained, small_dir):
        outcomes = to_indexed_pandas(trained.outcomes, "row_id")
        patients_pdf = (
            read_input_table(small_dir, "patients")
            .query("heart_disease in (0, 1)")
            .set_index("row_id")
            .sort_index()
        )
        assert outcomes.actual.to_dict() == patients_pdf.heart_disease.to_dict()
        assert (
            outcomes.probability.notna()
            == ((outcomes.split == "test") & (patients_pdf.height != 0))
        ).all()
        scored_pdf = outcomes.dropna()
        assert (scored_pdf.prediction == (scored_pdf.probability > 0.5)).all()
        assert pairwise_roc_auc(scored_pdf.actual, scored_pdf.probability) >= 0.72

    def test_evaluation_reports_match_predictions(self, trained):
        scored_pdf = to_indexed_pandas(trained.outcomes, "row_id").dropna()
        report_dir = trained.folder / "evaluation"
        summary = read_summary(report_dir)
        roc_curve = pd.read_parquet(report_dir / "roc_curve").sort_values("point_no")
        assert summary["accuracy"] == pytest.approx(
            (scored_pdf.actual == scored_pdf.prediction).mean()
        )
        assert summary["auc"] == pytest.approx(
            pairwise_roc_auc(scored_pdf.actual, scored_pdf.probability)
        )
        assert summary["auc"] == pytest.approx(
            np.trapezoid(roc_curve.tpr, roc_curve.fpr)
        )
        confusion_counts = [
            int(record["n"])
            for record in read_csv_records(report_dir / "confusion_matrix.csv")
        ]
        assert (
            confusion_counts
            == pd.crosstab(scored_pdf.actual, scored_pdf.prediction)
            .to_numpy()
            .ravel()
            .tolist()
        )
        importance_records = read_csv_records(report_dir / "feature_importances.csv")
        ranking = {
            record["feature"]: float(record["importance"])
            for record in importance_records
        }
        assert list(ranking) == sorted(MODEL_FEATURES, key=ranking.get, reverse=True)
        assert (next(iter(ranking)), sum(ranking.values())) == ("age", pytest.approx(1))

    def test_interrupted_run_resumes_and_matches_direct_fit_on_repartitioned_input(
        self, spark, tiny_dir, tmp_path, monkeypatch
    ):
        def simulate_crash(*_):
            raise InterruptedError

        out = OutputFolder(spark, str(tmp_path))
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(Forest, "save", simulate_crash)
            training.TrainingRun(tiny_dir, out, FAST_RECIPE).run()
        assert training.TrainingRun(tiny_dir, out, FAST_RECIPE).run() == [
            "train",
            "evaluate",
        ]
        assert training.TrainingRun(tiny_dir, out, FAST_RECIPE).run() == []

        resumed_model = PatientModel.load(spark, out.path("model"))
        reference_model = training.fit_patient_model(
            read_patients(spark, tiny_dir).repartition(5), FAST_RECIPE
        )
        requests_df = (
            ParsedRequests(read_table(spark, tiny_dir, "scoring_requests"))
            .valid()
            .distinct()
        )
        assert collect_sorted_tuples(
            resumed_model.with_probability(requests_df, "p")
        ) == collect_sorted_tuples(reference_model.with_probability(requests_df, "p"))

        # A different config restarts training. Until it completes, the new encodings can't be used with the old forest.
        monkeypatch.setattr(training, "plan_split", simulate_crash)
        with pytest.raises(InterruptedError):
            training.TrainingRun(tiny_dir, out, training.TrainingConfig(seed=1)).run()
        with pytest.raises(MissingArtifactError, match="incomplete"):
            PatientModel.load(spark, out.path("model"))

    def test_stage_reruns_when_its_outputs_are_modified(
        self, spark, tiny_dir, tmp_path
    ):
        out = OutputFolder(spark, str(tmp_path))
        training.TrainingRun(tiny_dir, out, FAST_RECIPE).run()
        (tmp_path / "evaluation" / "summary.json").write_text("")
        assert training.TrainingRun(tiny_dir, out, FAST_RECIPE).run() == ["evaluate"]
        preprocess_patients(spark, tiny_dir, out.folder)
        assert training.TrainingRun(tiny_dir, out, FAST_RECIPE).run() == [
            "clean",
            "split",
            "train",
            "evaluate",
        ]
        PatientModel.load(spark, out.path("model"))

    def test_training_without_labels_raises(self, spark, empty_dir):
        with pytest.raises(UntrainableError):
            training.train_and_evaluate(spark, empty_dir)


class TestScoring:
    def test_loosely_typed_record_is_converted_to_model_features(self, spark):
        # Synthetic record with numbers and booleans in fields that normally hold strings.
        record = (
            1,
            54,
            " m",
            170,
            82.0,
            "HIGH",
            "normal",
            "High",
            True,
            0,
            "n",
            "No",
            False,
        )
        requests = ParsedRequests(
            spark.createDataFrame([record], ["request_id", *RAW_FEATURES])
        )
        identity_scaler = Scaler(
            dict.fromkeys(SCALED_FEATURES, 0.0), dict.fromkeys(SCALED_FEATURES, 1.0)
        )
        feature_maker = FeatureMaker(
            LabelEncoder.of_words(spark, CATEGORY_VALUES), identity_scaler
        )
        prepared_df = feature_maker.prepare(requests.valid(), "request_id")
        assert collect_sorted_tuples(prepared_df) == [
            (1, 54, 1, 170, 82, 0, 2, 0, 1, 0, 0, 0, 0, 28.37, 28.37)
        ]

    def test_request_preprocessing_matches_training(
        self, spark, awkward_dir, awkward_model_dir
    ):
        scaler = PatientModel.load(spark, awkward_model_dir).features.scaler
        codes = (
            run_sql(LABEL_VOCABULARIES, awkward_dir)
            .to_pandas()
            .set_index(["feature", "category_value"])
            .code
        )
        canonical_pdf = run_sql(CANONICAL_REQUESTS, awkward_dir).to_pandas()
        expected = canonical_pdf.query("height > 0").set_index("request_id")
        expected["bmi"] = expected["plain_bmi"] = (
            expected.weight / (expected.height / 100) ** 2
        ).round(2)
        for name in CATEGORIES:
            expected[name] = expected[name].map(
                codes["yoga" if name == "gym" else name]
            )
        for name in SCALED_FEATURES:
            expected[name] = (expected[name] - scaler.means[name]) / scaler.scales[name]
        expected = expected[np.isfinite(expected).all(axis=1)].sort_index()
        actual = to_indexed_pandas(
            scoring.prepare_requests(spark, awkward_dir, awkward_model_dir),
            "request_id",
        )
        assert len(actual) > 20
        pd.testing.assert_frame_equal(actual, expected, check_dtype=False)

    def test_each_request_is_scored_or_quarantined(
        self, spark, awkward_dir, awkward_model_dir, tmp_path
    ):
        scored_pdf = to_indexed_pandas(
            scoring.score_requests(
                spark, awkward_dir, str(tmp_path), awkward_model_dir
            ),
            "request_id",
        )
        quarantined_pdf = pd.read_parquet(tmp_path / "quarantine")
        input_ids = read_input_table(awkward_dir, "scoring_requests").request_id
        assert sorted([*scored_pdf.index, *quarantined_pdf.request_id]) == sorted(
            set(input_ids)
        )
        reasons = {
            error["fault"] for errors in quarantined_pdf.faults for error in errors
        }
        assert reasons == {
            "missing",
            "not_a_number",
            "not_positive",
            "unknown_value",
            "unseen_value",
            "undefined",
        }
        assert quarantined_pdf.faults.map(len).min() == 1

    @pytest.mark.parametrize(
        "job", [scoring.score_requests, scoring.export_and_reload_model]
    )
    def test_existing_model_in_output_dir_is_not_modified(
        self, spark, tiny_dir, awkward_model_dir, tmp_path, job
    ):
        model_dir = str(shutil.copytree(awkward_model_dir, tmp_path / "model"))
        original_fingerprint = fingerprint(spark, model_dir)
        job(spark, tiny_dir, str(tmp_path))
        assert (
            fingerprint(spark, model_dir) == original_fingerprint
            and not (tmp_path / "own_model").exists()
        )

    def test_risk_calculator_correlates_with_formula(self, spark, small_dir, trained):
        expanded_df = spark.createDataFrame(run_sql(EXPAND_FORMS, small_dir))
        formula_scores_df = expanded_df.select("form_id", linear_score().alias("score"))
        reports_df = scoring.risk_calculator(
            spark, small_dir, model_dir=trained.model_dir
        )
        assert (
            reports_df.join(formula_scores_df, "form_id").corr(
                "model_probability", "score"
            )
            >= 0.8
        )

    def test_scores_correlate_with_formula_and_need_no_shuffle(
        self, spark, small_dir, model
    ):
        requests_df = ParsedRequests(
            read_table(spark, small_dir, "scoring_requests")
        ).valid()
        scored_df = model.score_requests(requests_df)
        plan = get_physical_plan(scored_df.where("prediction = 1"))
        assert "Exchange" not in plan
        assert (
            plan.count("UDF(") == 3
        ), "into a vector, through the forest and out again, once each"
        comparison_df = scored_df.join(
            requests_df.select("request_id", linear_score().alias("score")),
            "request_id",
        )
        assert comparison_df.corr("probability_heart_disease", "score") >= 0.8

    def test_risk_calculator_scores_expanded_forms_then_applies_rules(
        self, spark, awkward_dir, trained, model, tmp_path
    ):
        reports_df = scoring.risk_calculator(
            spark, awkward_dir, str(tmp_path / "out"), trained.model_dir
        )
        expanded_df = spark.createDataFrame(run_sql(EXPAND_FORMS, awkward_dir))
        requests_df = expanded_df.withColumnRenamed("form_id", "request_id")
        predictions_df = (
            model.score_requests(requests_df)
            .drop("risk_label")
            .toDF(*reports_df.columns[:3])
        )
        assert_tables_equal(reports_df.select(predictions_df.columns), predictions_df)

        forms_df = read_table(spark, awkward_dir, "risk_forms")
        forms_df.join(predictions_df, "form_id").write.parquet(
            str(tmp_path / "archived_forms.parquet")
        )
        assert_tables_equal(
            reports_df.drop(*predictions_df.columns[1:]), run_sql(RISK_REPORT, tmp_path)
        )
        assert (
            reports_df.count() + len(pd.read_parquet(tmp_path / "out" / "quarantine"))
            == forms_df.distinct().count()
        )

    def test_export_overwrites_previous_is_self_contained_and_scores_identically(
        self, spark, awkward_dir, awkward_model_dir, trained, tmp_path
    ):
        shutil.copytree(trained.model_dir, tmp_path / "export")
        comparison_df = scoring.export_and_reload_model(
            spark, awkward_dir, str(tmp_path), awkward_model_dir
        )
        comparison_pdf = to_indexed_pandas(comparison_df, "request_id")
        assert comparison_pdf.same_answer.all()
        assert comparison_pdf.copy_probability.nunique() > 5
        exported_model = PatientModel.load(spark, str(tmp_path / "export"))
        assert all(
            str(tmp_path) in file
            for file in exported_model.features.encoder.vocabulary.inputFiles()
        )

    @pytest.mark.parametrize(
        "part", ["scaler.json", "vocabulary", "columns.json", "features.json", "data"]
    )
    def test_incomplete_model_raises_with_missing_artifact_name(
        self, spark, awkward_model_dir, tmp_path, part
    ):
        shutil.copytree(
            awkward_model_dir, tmp_path / "model", ignore=shutil.ignore_patterns(part)
        )
        with pytest.raises(MissingArtifactError, match=part):
            PatientModel.load(spark, str(tmp_path / "model"))

    def test_saved_model_importance_ranking_matches_report(
        self, spark, small_dir, trained
    ):
        importances_df = scoring.trained_forest_importances(
            spark, small_dir, model_dir=trained.model_dir
        )
        ranking = to_indexed_pandas(importances_df, "importance_rank")
        importance_records = read_csv_records(
            trained.folder / "evaluation" / "feature_importances.csv"
        )
        assert list(ranking.feature) == [
            record["feature"] for record in importance_records
        ]


class TestTrainForest:
    def test_saved_forest_metrics_match_holdout_predictions_and_meet_auc_threshold(
        self, spark, small_dir, tmp_path
    ):
        scored_pdf = to_indexed_pandas(
            feature_rows.train_forest(spark, small_dir), "row_id"
        )
        evaluation = to_indexed_pandas(
            saved_forest.evaluate_trained_forest(spark, small_dir, str(tmp_path)),
            ["section", "item"],
        ).amount
        (tn, fp), (fn, tp) = pd.crosstab(
            scored_pdf.actual, scored_pdf.prediction
        ).to_numpy()
        expected = {
            "tn": tn,
            "fp": fp,
            "fn": fn,
            "tp": tp,
            "n": len(scored_pdf),
            "accuracy": (tp + tn) / len(scored_pdf),
        }
        expected |= {
            "precision": tp / (tp + fp),
            "recall": tp / (tp + fn),
            "f1_score": 2 * tp / (2 * tp + fp + fn),
        }
        assert len(evaluation) == 25 and evaluation["metric"][
            list(expected)
        ].to_dict() == pytest.approx(expected)
        assert (
            0.72
            <= evaluation["metric", "auc"]
            == pytest.approx(
                pairwise_roc_auc(scored_pdf.actual, scored_pdf.probability)
            )
        )
        ranking = evaluation["importance"].sort_values(ascending=False)
        assert (
            ranking.sum() == pytest.approx(1)
            and "age" in ranking.index[:3]
            and ranking.cholesterol > ranking.gym
        )
        assert (
            read_summary(tmp_path / "importances")["top_features"]
            == ranking.iloc[:5].to_dict()
        )

    def test_invalid_rows_are_counted_and_saved_forest_reproduces_scores(
        self, spark, awkward_dir, tmp_path
    ):
        scored_df = feature_rows.train_forest(
            spark,
            awkward_dir,
            str(tmp_path),
            trees=FAST_RECIPE.trees,
            depth=FAST_RECIPE.depth,
        )
        features, labels = (
            read_input_table(awkward_dir, table)
            for table in ("feature_rows", "label_rows")
        )
        consistent_labels = (
            labels.query("heart_disease in (0, 1)")
            .drop_duplicates()
            .drop_duplicates("row_id", keep=False)
        )
        valid_pdf = features[
            np.isfinite(features[list(MODEL_FEATURES)]).all(axis=1)
        ].merge(consistent_labels.astype("int64"))
        test_df = spark.createDataFrame(valid_pdf[valid_pdf.source_set == "test"])
        assert_tables_equal(
            scored_df,
            training.predict(Forest.load(spark, str(tmp_path / "forest")), test_df),
        )
        accuracy = saved_forest.saved_model_accuracy(
            spark, awkward_dir, str(tmp_path)
        ).first()
        assert (accuracy.n, accuracy.correct) == (
            scored_df.count(),
            scored_df.where("actual = prediction").count(),
        )
        summary = read_summary(tmp_path)
        assert summary["training_rows"] == (valid_pdf.source_set == "train").sum()
        total_rows = (
            summary["training_rows"]
            + summary["test_rows"]
            + sum(summary["set_aside"].values())
        )
        assert total_rows == len({*features.row_id, *labels.row_id})


def test_cross_validation_stratifies_folds_and_reports_auc_mean_and_std(
    spark, small_dir, tmp_path
):
    scored_pdf = to_indexed_pandas(
        cross_validate_forest(spark, small_dir, str(tmp_path), trees=10, depth=6),
        "row_id",
    )
    fold_sizes = pd.crosstab(scored_pdf.fold, scored_pdf.actual, margins=True).drop(
        "All"
    )
    assert (
        list(fold_sizes.index) == [1, 2, 3, 4, 5]
        and (fold_sizes.max() - fold_sizes.min()).max() <= 1
    )
    fold_aucs = pd.Series(
        [
            pairwise_roc_auc(fold.actual, fold.probability)
            for _, fold in scored_pdf.groupby("fold")
        ]
    )
    assert fold_aucs.between(0.72, 0.88).all()
    summary = read_summary(tmp_path)
    assert (summary["auc_mean"], summary["auc_std"]) == pytest.approx(
        (fold_aucs.mean(), fold_aucs.std())
    )
