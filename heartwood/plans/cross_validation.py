"""K-fold cross-validation of the forest, using out-of-fold predictions to measure how metrics vary across splits."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from heartwood.concurrency import run_concurrently
from heartwood.operators import metrics, roc
from heartwood.operators.splitting import FOLD, with_folds
from heartwood.plans.preparation import read_patients
from heartwood.plans.training import TrainingConfig, predict
from heartwood.screening.columns import LABEL, ROW_ID
from heartwood.screening.patients import PatientCleaner, complete, filter_labelled
from heartwood.sources.tables import OutputFolder
from heartwood.storage import materialize


def _write_fold_metrics(out: OutputFolder, predictions: DataFrame) -> None:
    df = predictions.selectExpr(
        FOLD, "actual", "prediction AS predicted", "probability AS score"
    )
    auc_df = roc.area_under_curve(materialize(roc.score_counts(df, [FOLD])), [FOLD])
    folds_df = out.write(
        "folds",
        metrics.accuracy(df, [FOLD])
        .join(auc_df, FOLD)
        .select(FOLD, "n", "accuracy", "auc"),
    )
    summary_exprs = (
        f"{stat}({metric}) AS {metric}_{stat}"
        for metric in ("accuracy", "auc")
        for stat in ("mean", "std")
    )
    out.report(**folds_df.selectExpr(*summary_exprs).first().asDict())


def cross_validate_forest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    folds: int = 5,
    trees: int = TrainingConfig.trees,
    depth: int = TrainingConfig.depth,
    seed: int = TrainingConfig.seed,
    leaf_rows: int = TrainingConfig.leaf_rows,
) -> DataFrame:
    """Score each fold of labelled patients with a forest trained on the other folds, and report per-fold metrics."""
    out = OutputFolder.of(spark, out_dir, "cross_validate_forest")
    patients = read_patients(spark, data_dir)
    cleaned = complete(
        filter_labelled(PatientCleaner.fit(patients).transform(patients))
    )
    df = materialize(with_folds(cleaned, ROW_ID, LABEL, folds, seed))
    config = TrainingConfig(trees=trees, depth=depth, seed=seed, leaf_rows=leaf_rows)

    def score_fold(fold: int) -> DataFrame:
        is_held_out = col(FOLD) == fold
        scored = predict(
            config.fit_forest(df.filter(~is_held_out)), df.filter(is_held_out)
        )
        return scored.select(
            ROW_ID, "actual", lit(fold).alias(FOLD), "probability", "prediction"
        )

    fold_predictions = run_concurrently(
        spark, *(partial(score_fold, fold) for fold in range(1, folds + 1))
    )
    predictions = out.write(
        "fold_predictions", reduce(DataFrame.union, fold_predictions)
    )
    _write_fold_metrics(out, predictions)
    return predictions


JOBS = (cross_validate_forest,)
