"""Training pipeline for the heart-risk model, from the raw patient table to a saved and evaluated model."""

import logging
from dataclasses import asdict, dataclass
from functools import cached_property
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from heartwood.concurrency import run_concurrently
from heartwood.errors import MissingArtifactError, UntrainableError
from heartwood.functions.clinical import predicted_class
from heartwood.functions.numeric import all_finite
from heartwood.models.folder import (
    ENCODINGS,
    FEATURE_ORDER,
    FILLS,
    FOREST,
    MODEL,
    SCALER,
    STATUS,
    write_model_status,
)
from heartwood.models.forest import DEFAULT_DEPTH, Forest, ForestLearner
from heartwood.models.patient_model import FeatureMaker, PatientModel
from heartwood.operators.splitting import SPLIT, TEST, TRAIN, StratifiedSplit
from heartwood.operators.tables import ensure_min_partitions, with_columns_no_pushdown
from heartwood.plans.preparation import (
    MODEL_READY,
    PROCESSED,
    read_patients,
    write_processed,
    write_split,
)
from heartwood.plans.reports import write_binary_evaluation, write_feature_ranking
from heartwood.screening.columns import LABEL, MODEL_FEATURES, ROW_ID
from heartwood.screening.patients import (
    complete,
    fit_cleaner_and_split,
    plan_split,
    scale_by_training_rows,
)
from heartwood.sources.tables import OutputFolder, table_path
from heartwood.storage import join_path, exists, fingerprint, read_json, write_json

log = logging.getLogger(__name__)

PREDICTIONS = "test_predictions"
EVALUATION = "evaluation"
PROGRESS = "progress.json"
# Paths written by each stage, relative to the output folder.
_STAGE_OUTPUTS = {
    "clean": (PROCESSED, join_path(MODEL, FILLS), join_path(MODEL, ENCODINGS)),
    "split": (MODEL_READY, join_path(MODEL, SCALER), join_path(MODEL, FEATURE_ORDER)),
    "train": (join_path(MODEL, FOREST), join_path(MODEL, STATUS), PREDICTIONS),
    "evaluate": (EVALUATION,),
}


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters and train/test split settings for the heart-risk model."""

    test_size: float = 0.2
    trees: int = 100
    depth: int = DEFAULT_DEPTH
    seed: int = 42
    leaf_rows: int = 1

    def fit_forest(self, rows: DataFrame) -> Forest:
        """Fit the forest on labelled, model-ready rows, skipping rows with missing features."""
        learner = ForestLearner(self.trees, self.seed, self.depth, self.leaf_rows)
        # Block predicate pushdown, which would repeat all the cleaning in a method too large to JIT-compile.
        features_df = with_columns_no_pushdown(
            rows, {name: col(name) for name in MODEL_FEATURES}
        )
        return learner.fit(
            complete(features_df), ROW_ID, LABEL, MODEL_FEATURES, n_rows=rows.count()
        )


def fit_features(
    patients: DataFrame, config: TrainingConfig = TrainingConfig()
) -> tuple[DataFrame, FeatureMaker]:
    """Return the model-ready train/test rows and the fitted ``FeatureMaker``, without writing any tables."""
    cleaner, split = fit_cleaner_and_split(patients, config.test_size, config.seed)
    scaled_df, scaler = scale_by_training_rows(cleaner.transform(patients), split)
    return scaled_df, FeatureMaker(cleaner.encoder, scaler)


def fit_patient_model(
    patients: DataFrame, config: TrainingConfig = TrainingConfig()
) -> PatientModel:
    """Fit the same model as a ``TrainingRun``, without writing its tables and reports."""
    scaled_df, preprocessor = fit_features(patients, config)
    return PatientModel(
        preprocessor, config.fit_forest(scaled_df.filter(col(SPLIT) == TRAIN))
    )


class TrainingRun:
    """A staged training pipeline. Each stage reads the previous stage's output, so an interrupted run can resume.

    ``progress.json`` records the completed stages. They are reused only if the input files and config are unchanged,
    and only up to the first stage whose outputs have since been modified or deleted.
    """

    def __init__(
        self,
        data_dir: str,
        out: OutputFolder,
        config: TrainingConfig = TrainingConfig(),
    ):
        self.data_dir = data_dir
        self.out = out
        self.recipe = config
        self._forest_dir = out.subfolder(MODEL).path(FOREST)
        self._planned_split: StratifiedSplit | None = None
        self._forest: Forest | None = None

    def run(self) -> list[str]:
        """Run the pending stages and return their names."""
        stages = {
            "clean": self._clean,
            "split": self._split,
            "train": self._train,
            "evaluate": self._evaluate,
        }
        spark = self.out.spark
        run_signature = {
            "input": fingerprint(spark, table_path(spark, self.data_dir, "patients")),
            **asdict(self.recipe),
        }
        finished_stages = self._finished_stages(run_signature)
        pending_stages = list(stages)[len(finished_stages) :]
        self._record(run_signature, finished_stages)
        for name in pending_stages:
            log.info("Stage %s", name)
            stages[name]()
            finished_stages[name] = self._fingerprints(name)
            self._record(run_signature, finished_stages)
        return pending_stages

    def _fingerprints(self, stage: str) -> list[str | None]:
        spark = self.out.spark
        paths = map(self.out.path, _STAGE_OUTPUTS[stage])
        return [
            fingerprint(spark, path) if exists(spark, path) else None for path in paths
        ]

    def _finished_stages(self, basis: dict) -> dict[str, list]:
        try:
            progress = read_json(
                self.out.spark, self.out.path(PROGRESS), "the progress of training"
            )
        except MissingArtifactError:
            return {}
        saved_fingerprints = (
            progress.get("outputs", {}) if progress["basis"] == basis else {}
        )
        valid_stages = takewhile(
            lambda name: saved_fingerprints.get(name) == self._fingerprints(name),
            _STAGE_OUTPUTS,
        )
        return {name: saved_fingerprints[name] for name in valid_stages}

    def _record(self, basis: dict, finished_stages: dict[str, list]) -> None:
        write_json(
            self.out.spark,
            self.out.path(PROGRESS),
            {"basis": basis, "outputs": finished_stages},
        )

    @cached_property
    def _model_ready(self) -> DataFrame:
        return self.out.read(MODEL_READY)

    def _side(self, side: str) -> DataFrame:
        return self._model_ready.filter(col(SPLIT) == side)

    def _plan_split(self, patients: DataFrame) -> StratifiedSplit:
        return plan_split(patients, self.recipe.test_size, self.recipe.seed)

    def _clean(self) -> None:
        """Clean the data and plan the split concurrently; cleaning preserves the IDs and labels the split uses."""
        patients = read_patients(self.out.spark, self.data_dir)
        _, self._planned_split = run_concurrently(
            self.out.spark,
            lambda: write_processed(patients, self.out),
            lambda: self._plan_split(patients),
        )

    def _split(self) -> None:
        processed_df = self.out.read(PROCESSED)
        split = self._planned_split or self._plan_split(processed_df)
        if not split.n_train:
            raise UntrainableError("No patient has the label 0 or 1.")
        self._model_ready = write_split(processed_df, split, self.out)

    def _train(self) -> None:
        forest = self._forest = self.recipe.fit_forest(self._side(TRAIN))
        run_concurrently(
            self.out.spark,
            lambda: forest.save(self.out.spark, self._forest_dir),
            lambda: self.out.write(
                PREDICTIONS, predict(forest, ensure_min_partitions(self._side(TEST)))
            ),
        )
        write_model_status(self.out.spark, self.out.path(MODEL), complete=True)

    def _evaluate(self) -> None:
        spark = self.out.spark
        report_folder = self.out.subfolder(EVALUATION)
        forest = self._forest or Forest.load(spark, self._forest_dir)
        predictions = self.out.read(PREDICTIONS)
        eval_df = predictions.selectExpr(
            "actual", "prediction AS predicted", "probability AS score"
        )
        run_concurrently(
            spark,
            lambda: write_binary_evaluation(report_folder, eval_df),
            lambda: write_feature_ranking(
                report_folder, forest.importances(spark), len(MODEL_FEATURES)
            ),
        )

    def outcomes(self) -> DataFrame:
        """Return each labelled patient's split assignment, with predictions for test rows that have every feature."""
        is_scored = (col(SPLIT) == TEST) & all_finite(MODEL_FEATURES).eqNullSafe(True)
        unscored_df = self._model_ready.filter(~is_scored).selectExpr(
            ROW_ID, f"{LABEL} AS actual", SPLIT
        )
        return unscored_df.unionByName(
            self.out.read(PREDICTIONS).withColumn(SPLIT, lit(TEST)),
            allowMissingColumns=True,
        )


def predict(forest: Forest, rows: DataFrame) -> DataFrame:
    """Return ``(row_id, actual, probability, prediction)`` for labelled, model-ready rows with no missing features."""
    scored_df = forest.with_probability(rows, "probability").selectExpr(
        ROW_ID, f"{LABEL} AS actual", "probability"
    )
    return scored_df.withColumn("prediction", predicted_class(col("probability")))


def train_and_evaluate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    test_size: float = TrainingConfig.test_size,
    trees: int = TrainingConfig.trees,
    depth: int = TrainingConfig.depth,
    seed: int = TrainingConfig.seed,
    leaf_rows: int = TrainingConfig.leaf_rows,
) -> DataFrame:
    """Clean, split, train and evaluate, saving the model to ``<out_dir>/model`` for the scoring jobs."""
    out = OutputFolder.of(spark, out_dir, "train_and_evaluate")
    training_run = TrainingRun(
        data_dir, out, TrainingConfig(test_size, trees, depth, seed, leaf_rows)
    )
    training_run.run()
    return training_run.outcomes()


JOBS = (train_and_evaluate,)
