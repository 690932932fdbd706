"""Binary classification metrics: ROC curves, AUC and threshold sweeps.

The input has the columns ``actual`` and ``score``. A row is valid if it has class 0 or 1 and a finite score.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    desc,
    isnotnull,
    negative,
    percentile_approx,
    posexplode,
    row_number,
    struct,
    try_divide,
    when,
)

from heartwood.functions.columns import literal_array
from heartwood.functions.numeric import (
    bucket_index,
    is_finite,
    ratio_or_zero,
    sum_or_zero,
)
from heartwood.operators.ordered import running_totals, with_rank
from heartwood.storage import materialize

# An AUC estimated from Q quantiles per class, each with a rank error of at most 1/ACCURACY, is within 1/Q + 2/ACCURACY
# of the exact value: 0.003 with these settings.
SKETCH_QUANTILES = 500
SKETCH_ACCURACY = 2000


def is_valid_case() -> Column:
    """Return whether a row has class 0 or 1 and a finite score."""
    return col("actual").isin(0, 1) & is_finite(col("score"))


def _class_counts() -> list[Column]:
    return [
        count_if(col("actual") == 1).alias("positives"),
        count_if(col("actual") == 0).alias("negatives"),
    ]


def score_counts(
    scored: DataFrame, by: Sequence[str] = (), also: Sequence[Column] = ()
) -> DataFrame:
    """Count ``positives`` and ``negatives`` per distinct score, along with any extra aggregates in ``also``.

    Invalid rows are kept under a null score and count toward neither class, so their group stays in the output.
    """
    masked = scored.withColumns(
        {name: when(is_valid_case(), col(name)) for name in ("actual", "score")}
    )
    return masked.groupBy(*by, "score").agg(*_class_counts(), *also)


def _auc_expr() -> Column:
    """Aggregate AUC over ascending scores: the fraction of concordant positive-negative pairs, ties counting half."""
    negatives_below = col("negatives_through") - col("negatives") / 2
    return try_divide(
        F.sum(col("positives") * negatives_below),
        F.sum("positives").cast("double") * F.sum("negatives"),
    )


def area_under_curve(
    counts: DataFrame, by: Sequence[str] = (), also: Sequence[Column] = ()
) -> DataFrame:
    """Compute ``positives``, ``negatives`` and the exact ``auc`` (null unless both classes occur) from score counts."""
    ranked = running_totals(counts, by, ["score"], ["negatives"])
    totals = [sum_or_zero(name).alias(name) for name in ("positives", "negatives")]
    return ranked.groupBy(*by).agg(*totals, _auc_expr().alias("auc"), *also)


def roc_curve(
    counts: DataFrame, by: Sequence[str] = (), drop_intermediate: bool = True
) -> DataFrame:
    """Compute ROC points ``(point_no, threshold, fpr, tpr)`` from score counts, for each group with both classes.

    Point 0 is the origin. ``drop_intermediate`` drops collinear points whose incoming and outgoing steps are equal.
    """
    score_desc = [negative("score")]
    n_scores = counts.count()
    points = running_totals(
        counts.filter(isnotnull("score")),
        by,
        score_desc,
        ["positives", "negatives"],
        n_scores,
    )
    points = points.filter("positives_total > 0 AND negatives_total > 0").selectExpr(
        *by,
        "score",
        "negatives_through / negatives_total AS fpr",
        "positives_through / positives_total AS tpr",
        "positives = positives_through AND negatives = negatives_through AS is_first",
        "positives <=> positives_next AND negatives <=> negatives_next AS is_intermediate",
    )
    curve = (
        points.filter("is_first OR NOT is_intermediate")
        if drop_intermediate
        else points
    )
    curve = materialize(curve.drop("is_intermediate"))
    origins = curve.filter("is_first").selectExpr(
        *by, "0L AS point_no", "double(NULL) AS threshold", "0D", "0D"
    )
    ranked = with_rank(curve, by, score_desc, "point_no", start=1, at_most=n_scores)
    return ranked.selectExpr(*by, "point_no", "score AS threshold", "fpr", "tpr").union(
        origins
    )


def approx_auc(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``positives``, ``negatives`` and ``auc_estimate`` in a single pass, for each group with both classes.

    The AUC is computed from evenly spaced score quantiles of each class, so only quantile sketches are shuffled.
    The sketch error is bounded in rank, so accuracy does not depend on how tightly the scores are clustered.
    """
    midpoints = literal_array(
        ((i + 0.5) / SKETCH_QUANTILES for i in range(SKETCH_QUANTILES)), "double"
    )

    def estimate_quantiles(label: int) -> Column:
        return percentile_approx(
            when(col("actual") == label, col("score")), midpoints, SKETCH_ACCURACY
        )

    sketches = (
        scored.filter(is_valid_case())
        .groupBy(*by)
        .agg(
            struct(*_class_counts()).alias("exact"),
            concat(estimate_quantiles(0), estimate_quantiles(1)).alias("quantiles"),
        )
    )
    quantiles_df = sketches.select(
        *by, "exact", posexplode("quantiles").alias("place", "score")
    )
    quantiles_df = quantiles_df.withColumn(
        "actual", (col("place") >= SKETCH_QUANTILES).cast("int")
    )
    return (
        quantiles_df.groupBy(*by, "exact", "score")
        .agg(*_class_counts())
        .withColumn(
            "negatives_through",
            F.sum("negatives").over(Window.partitionBy(*by).orderBy("score")),
        )
        .groupBy(*by, "exact")
        .agg(_auc_expr().alias("auc_estimate"))
        .select(*by, "exact.*", "auc_estimate")
    )


def sweep_thresholds(
    scored: DataFrame, thresholds: Sequence[float], by: Sequence[str] = ()
) -> DataFrame:
    """Compute confusion counts, precision, recall and F1 per ascending threshold, predicting positive above it.

    ``step_no`` is the 1-based threshold index. ``is_best`` marks the highest F1, with ties broken by lowest threshold.
    """
    bucket = bucket_index(col("score"), thresholds, strictly=True).alias("exceeded")
    exploded_thresholds = posexplode(literal_array(thresholds, "double")).alias(
        "place", "threshold"
    )
    bins = (
        scored.filter(is_valid_case())
        .groupBy(*by, bucket)
        .agg(*_class_counts())
        .select("*", exploded_thresholds)
    )

    predicted_positive = col("exceeded") > col("place")
    tp, fp = (
        sum_or_zero(when(predicted_positive, col(name)))
        for name in ("positives", "negatives")
    )
    fn = F.sum("positives") - tp
    tn = F.sum("negatives") - fp
    metrics_df = bins.groupBy(
        *by, (col("place") + 1).alias("step_no"), "threshold"
    ).agg(
        tp.alias("tp"),
        fp.alias("fp"),
        fn.alias("fn"),
        tn.alias("tn"),
        ratio_or_zero(tp, tp + fp).alias("precision"),
        ratio_or_zero(tp, tp + fn).alias("recall"),
        ratio_or_zero(2 * tp, 2 * tp + fp + fn).alias("f1_score"),
    )
    f1_window = Window.partitionBy(*by).orderBy(desc("f1_score"), "step_no")
    return metrics_df.withColumn("is_best", row_number().over(f1_window) == 1)
