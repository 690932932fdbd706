"""Accuracy, confusion matrices and classification reports for a table with ``actual`` and ``predicted`` columns.

``by`` lists the grouping columns that identify each evaluation, such as a run ID. All metrics derive from counts that
are partially aggregated before the shuffle, so one very large evaluation costs no more than many small ones.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    isnotnull,
    length,
    lit,
    posexplode,
    row_number,
    when,
)

from heartwood.functions.numeric import ratio_or_zero, sum_or_zero
from heartwood.functions.text import align_right, format_fixed_point

METRIC_COLUMNS = ("precision", "recall", "f1_score")
REPORT_COLUMNS = ("label", *METRIC_COLUMNS, "support")

# The layout of the text report.
REPORT_HEADERS = ("precision", "recall", "f1-score", "support")
SUMMARY_LABELS = ("accuracy", "macro avg", "weighted avg")
CELL_WIDTH = 9
DECIMALS = 4


def confusion_counts(predictions_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the samples ``n`` for each observed ``(actual, predicted)`` pair, skipping rows where either is null."""
    valid_df = predictions_df.filter("actual IS NOT NULL AND predicted IS NOT NULL")
    return valid_df.groupBy(*by, "actual", "predicted").agg(count("*").alias("n"))


def accuracy(predictions_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the evaluated, skipped and correct row counts, the accuracy and the majority-class ``baseline``."""
    actual_if_predicted = when(isnotnull("predicted"), col("actual"))
    class_counts_df = predictions_df.groupBy(
        *by, actual_if_predicted.alias("class_value")
    ).agg(
        count("*").alias("rows"),
        count_if(col("actual") == col("predicted")).alias("correct"),
    )
    support = when(isnotnull("class_value"), col("rows"))
    return class_counts_df.groupBy(*by).agg(
        sum_or_zero(support).alias("n"),
        (sum_or_zero("rows") - sum_or_zero(support)).alias("skipped"),
        sum_or_zero("correct").alias("correct"),
        (F.sum("correct") / F.sum(support)).alias("accuracy"),
        (F.max(support) / F.sum(support)).alias("baseline"),
    )


def confusion_matrix(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Zero-fill confusion counts into a dense matrix over all actual and predicted classes."""
    classes_df = counts_df.select(
        *by, explode(array("actual", "predicted")).alias("class_value")
    )
    # The collected set of classes is only as long as one matrix row, so it is always far smaller than the result.
    class_sets_df = classes_df.groupBy(*by).agg(
        collect_set("class_value").alias("classes")
    )
    matrix_rows_df = class_sets_df.withColumn("actual", explode("classes")).repartition(
        *by, "actual"
    )
    zeros_df = matrix_rows_df.select(
        *by, "actual", explode("classes").alias("predicted"), lit(0).alias("n")
    )
    return (
        counts_df.unionByName(zeros_df)
        .groupBy(*by, "actual", "predicted")
        .agg(F.sum("n").alias("n"))
    )


def per_class_metrics(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute support, correct count, precision, recall and F1 for each ``class_value`` from confusion counts."""
    as_actual = "struct(actual AS class_value, n AS support, 0L AS guessed, if(actual = predicted, n, 0) AS correct)"
    as_predicted = (
        "struct(predicted AS class_value, 0L AS support, n AS guessed, 0L AS correct)"
    )
    unpivoted_df = counts_df.selectExpr(
        *by, f"inline(array({as_actual}, {as_predicted}))"
    )
    support = F.sum("support")
    n_predicted = F.sum("guessed")
    n_correct = F.sum("correct")
    return unpivoted_df.groupBy(*by, "class_value").agg(
        support.alias("support"),
        n_correct.alias("correct"),
        ratio_or_zero(n_correct, n_predicted).alias("precision"),
        ratio_or_zero(n_correct, support).alias("recall"),
        ratio_or_zero(2 * n_correct, support + n_predicted).alias("f1_score"),
    )


def overall_metrics(
    metrics_df: DataFrame, by: Sequence[str] = (), also: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate per-class metrics into ``n``, ``correct``, ``accuracy``, ``n_classes`` and macro/weighted averages."""
    support = col("support")
    return metrics_df.groupBy(*by).agg(
        sum_or_zero(support).alias("n"),
        sum_or_zero("correct").alias("correct"),
        ratio_or_zero(F.sum("correct"), F.sum(support)).alias("accuracy"),
        count("*").alias("n_classes"),
        *(
            ratio_or_zero(F.sum(name), count("*")).alias(f"macro_{name}")
            for name in METRIC_COLUMNS
        ),
        *(
            ratio_or_zero(F.sum(col(name) * support), F.sum(support)).alias(
                f"weighted_{name}"
            )
            for name in METRIC_COLUMNS
        ),
        *also,
    )


def _report_rows(metrics_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Build the report rows with their sort keys. ``summary_no`` is 0 for class rows and 1 to 3 for summary rows."""
    sources = (
        ["accuracy"] * 3,
        [f"macro_{name}" for name in METRIC_COLUMNS],
        [f"weighted_{name}" for name in METRIC_COLUMNS],
    )
    stack_args = ", ".join(
        f"{summary_no}, '{label}', {', '.join(metric_cols)}, n"
        for summary_no, (label, metric_cols) in enumerate(
            zip(SUMMARY_LABELS, sources), start=1
        )
    )
    overall_df = overall_metrics(metrics_df, by).filter("n > 0")
    summary_df = overall_df.selectExpr(
        *by, f"stack(3, {stack_args}) AS (summary_no, {', '.join(REPORT_COLUMNS)})"
    )
    report_exprs = ["string(class_value) AS label", *METRIC_COLUMNS, "support"]
    class_rows_df = metrics_df.selectExpr(
        *by, "class_value", "0 AS summary_no", *report_exprs
    )
    return class_rows_df.unionByName(summary_df, allowMissingColumns=True)


def classification_report(metrics_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build a report from per-class metrics: one row per class, plus accuracy, macro average and weighted average."""
    return _report_rows(metrics_df, by).select(*by, *REPORT_COLUMNS)


def report_lines(metrics_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Format the report as fixed-width text: ``line_no``, ``line_text`` and, for lines with metrics, ``figures``.

    Each report is a single file with one line per class, so a window over all its lines costs no more than writing it.
    """
    window = Window.partitionBy(*by)
    row_no = row_number().over(window.orderBy("summary_no", "class_value"))
    report_df = _report_rows(metrics_df, by).withColumns(
        {"place": row_no, "width": F.max(length("label")).over(window)}
    )

    def format_line(label: Column, cells: Sequence[Column]) -> Column:
        padded = [align_right(cell, lit(CELL_WIDTH)) for cell in cells]
        return concat_ws(" ", align_right(label, col("width")), lit(""), *padded)

    is_accuracy = col("summary_no") == 1
    blank = lit("")
    precision, recall, f1_score = (
        format_fixed_point(col(name), DECIMALS) for name in METRIC_COLUMNS
    )
    cells = [
        *(when(is_accuracy, blank).otherwise(cell) for cell in (precision, recall)),
        f1_score,
    ]
    data_line = format_line(col("label"), [*cells, col("support").cast("string")])
    header = format_line(blank, [lit(name) for name in REPORT_HEADERS])

    # Explode each row into its data line plus any header or blank lines that precede it, in reverse order.
    prefix = (
        when(col("place") == 1, array(blank, header))
        .when(is_accuracy, array(blank))
        .otherwise(array())
    )
    lines_df = report_df.select(
        "*", posexplode(concat(array(data_line), prefix)).alias("back", "line_text")
    )
    return lines_df.selectExpr(
        *by,
        "place + if(summary_no = 0, 2, 3) - back AS line_no",
        "line_text",
        f"if(back = 0, struct({', '.join(REPORT_COLUMNS)}), NULL) AS figures",
    )
