"""Batch evaluation of all previous training runs from their logged holdout predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, inline

from heartwood.functions.clinical import RISK_LEVELS, risk_level
from heartwood.operators import metrics, roc
from heartwood.operators.tables import require_columns
from heartwood.plans.reports import write_class_reports
from heartwood.sources.tables import OutputFolder, read_table
from heartwood.storage import materialize

BY_RUN = ("run_id",)
THRESHOLDS = tuple(step / 20 for step in range(1, 20))


def _read_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = read_table(spark, data_dir, "holdout_scores")
    return require_columns(
        scores, [*BY_RUN, "actual", "predicted", "score"], "The table of test cases"
    )


def _read_probability_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the holdout rows with a label of 0 or 1 and a score that is a valid probability."""
    return _read_holdout_scores(spark, data_dir).filter(
        "actual IN (0, 1) AND score BETWEEN 0 AND 1"
    )


def _confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confusion_counts(_read_holdout_scores(spark, data_dir), BY_RUN)


def _score_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize per-score counts: ranking reads them repeatedly, and aggregation barely reduces near-unique scores."""
    return materialize(roc.score_counts(_read_holdout_scores(spark, data_dir), BY_RUN))


def run_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's accuracy and majority-class baseline."""
    return metrics.accuracy(_read_holdout_scores(spark, data_dir), BY_RUN)


def confusion_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's confusion matrix, including zero-count cells."""
    return metrics.confusion_matrix(_confusion_counts(spark, data_dir), BY_RUN)


def classification_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision, recall, F1 and support for each class of each run, with accuracy and averages."""
    return metrics.classification_report(
        metrics.per_class_metrics(_confusion_counts(spark, data_dir), BY_RUN), BY_RUN
    )


def classification_report_text(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each run's classification report as a fixed-width text file, and all reports as full-precision CSV."""
    out = OutputFolder.of(spark, out_dir, "classification_report_text")
    return write_class_reports(out, _confusion_counts(spark, data_dir), BY_RUN).select(
        *BY_RUN, "line_no", "line_text"
    )


def roc_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC curve for each run that has both classes, dropping redundant intermediate points."""
    return roc.roc_curve(_score_counts(spark, data_dir), BY_RUN)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under each run's ROC curve."""
    return roc.area_under_curve(_score_counts(spark, data_dir), BY_RUN)


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the area under each run's ROC curve to within 0.003, without sorting by score."""
    return roc.approx_auc(_read_probability_cases(spark, data_dir), BY_RUN)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's confusion counts and F1 per decision threshold, and flag the threshold with the best F1."""
    return roc.sweep_thresholds(
        _read_holdout_scores(spark, data_dir), THRESHOLDS, BY_RUN
    )


def outcome_rate_by_risk_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed disease rates in each run's Low, Moderate and High bands, including empty ones."""
    scores = _read_probability_cases(spark, data_dir).withColumn(
        "level", risk_level(col("score"))
    )
    band_exprs = [expr(f"""struct(
                '{level}' AS risk_level,
                count(*) FILTER (WHERE level = '{level}') AS n,
                count(*) FILTER (WHERE level = '{level}' AND actual = 1) AS positives,
                avg(actual) FILTER (WHERE level = '{level}') AS observed_rate,
                avg(score) FILTER (WHERE level = '{level}') AS mean_score
            )""") for level in RISK_LEVELS]
    return (
        scores.groupBy(*BY_RUN)
        .agg(array(*band_exprs).alias("bands"))
        .select(*BY_RUN, inline("bands"))
    )


JOBS = (
    run_accuracy,
    confusion_matrices,
    classification_reports,
    classification_report_text,
    roc_curves,
    roc_auc,
    approx_roc_auc,
    threshold_sweep,
    outcome_rate_by_risk_band,
)
