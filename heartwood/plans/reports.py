"""Writers for model evaluation reports: classification report, confusion matrix, ROC curve and feature ranking."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, isnotnull, row_number

from heartwood.concurrency import run_concurrently
from heartwood.operators import metrics, roc
from heartwood.session import shuffle_partitions
from heartwood.sources.csv_files import RECORDS_PER_FILE, write_csv
from heartwood.sources.tables import OutputFolder
from heartwood.storage import materialize, require_overwritable


def _repartition_by_report(
    df: DataFrame, by: Sequence[str], *sort_cols: str
) -> DataFrame:
    """Repartition by report key and sort within partitions, spreading the many small file writes across all tasks."""
    n_partitions = shuffle_partitions(df.sparkSession) if by else 1
    return df.repartition(n_partitions, *by).sortWithinPartitions(*by, *sort_cols)


def write_class_reports(
    out: OutputFolder, counts: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Write classification reports from confusion counts as text and full-precision CSV, and return their lines."""
    lines = materialize(metrics.report_lines(metrics.per_class_metrics(counts, by), by))
    sorted_lines = _repartition_by_report(lines, by, "line_no")
    text_writer = (
        sorted_lines.select(*by, "line_text").write.mode("overwrite").partitionBy(*by)
    )
    metrics_df = sorted_lines.filter(isnotnull("figures")).select(*by, "figures.*")
    run_concurrently(
        out.spark,
        lambda: text_writer.text(
            require_overwritable(out.spark, out.path("class_report.txt"))
        ),
        lambda: write_csv(metrics_df, out.path("class_report.csv")),
    )
    return lines


def write_confusion_reports(
    out: OutputFolder, counts: DataFrame, n_classes: int = 2
) -> None:
    """Write one model's classification report and confusion matrix from its confusion counts.

    The matrix has one cell per class pair. Large matrices are range-partitioned and written in parallel, preserving
    the sort order across files.
    """
    sort_cols = ("actual", "predicted")
    n_files = 1 + n_classes**2 // RECORDS_PER_FILE
    matrix = (
        metrics.confusion_matrix(counts)
        .repartitionByRange(n_files, *sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    run_concurrently(
        out.spark,
        lambda: write_class_reports(out, counts),
        lambda: write_csv(matrix, out.path("confusion_matrix.csv")),
    )


def write_binary_evaluation(out: OutputFolder, scored_df: DataFrame) -> DataFrame:
    """Write all binary evaluation reports from ``actual``, ``predicted`` and ``score``, and return a one-row summary.

    The input is scanned once and aggregated into per-score counts, from which all reports are derived.
    """
    score_counts = materialize(roc.score_counts(scored_df, ["predicted"]))
    unpivoted_df = score_counts.selectExpr(
        "predicted", "stack(2, 0L, negatives, 1L, positives) AS (actual, n)"
    ).filter("n > 0")
    confusion_counts = materialize(
        unpivoted_df.groupBy("actual", "predicted").agg(F.sum("n").alias("n"))
    )
    totals_by_score = score_counts.groupBy("score").agg(
        *(F.sum(name).alias(name) for name in ("positives", "negatives"))
    )
    summary, _, _ = run_concurrently(
        out.spark,
        lambda: materialize(_binary_summary(confusion_counts, totals_by_score)),
        lambda: write_confusion_reports(out, confusion_counts),
        lambda: out.write("roc_curve", roc.roc_curve(totals_by_score)),
    )
    out.report(**summary.first().asDict())
    return summary


def _binary_summary(
    confusion_counts: DataFrame, totals_by_score: DataFrame
) -> DataFrame:
    class_metric_specs = {
        "tn": (0, "correct"),
        "fp": (0, "support - correct"),
        "fn": (1, "support - correct"),
        "tp": (1, "correct"),
        **{name: (1, name) for name in metrics.METRIC_COLUMNS},
    }
    agg_exprs = [
        expr(
            f"coalesce(max({metric_expr}) FILTER (WHERE class_value = {class_value}), 0) AS {name}"
        )
        for name, (class_value, metric_expr) in class_metric_specs.items()
    ]
    overall_df = metrics.overall_metrics(
        metrics.per_class_metrics(confusion_counts), also=agg_exprs
    )
    avg_f1_exprs = ["macro_f1_score AS macro_f1", "weighted_f1_score AS weighted_f1"]
    summary = overall_df.selectExpr(
        "n", "tn", "fp", "fn", "tp", "accuracy", *metrics.METRIC_COLUMNS, *avg_f1_exprs
    )
    return summary.withColumn(
        "auc", roc.area_under_curve(totals_by_score).select("auc").scalar()
    )


def write_feature_ranking(
    out: OutputFolder, importances: DataFrame, top_n: int
) -> DataFrame:
    """Write the ``top_n`` features to CSV by descending importance, and return them with ``importance_rank``."""
    sort_cols = [desc("importance"), col("feature")]
    top_features = importances.orderBy(*sort_cols).limit(top_n)
    ranking = materialize(
        top_features.withColumn(
            "importance_rank", row_number().over(Window.orderBy(*sort_cols))
        )
    )
    sorted_ranking = _repartition_by_report(ranking, [], "importance_rank")
    write_csv(
        sorted_ranking.select("feature", "importance"),
        out.path("feature_importances.csv"),
    )
    return ranking
