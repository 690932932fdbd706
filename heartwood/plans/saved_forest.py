"""Scoring, evaluation and explanation jobs for a saved forest.

By default, jobs use the externally trained forest exported to the ``saved_trees`` table. Jobs given a ``model_dir``,
such as the output folder of ``train_forest``, load the forest from there instead, without refitting or modifying it.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    count_if,
    explode,
    expr,
    map_from_arrays,
)

from heartwood.concurrency import run_concurrently
from heartwood.functions.clinical import predicted_class, risk_label
from heartwood.functions.columns import array_of, let, literal_array
from heartwood.functions.numeric import ratio_or_zero, sum_or_zero
from heartwood.models.exported_forest import PROBABILITY_DECIMALS, ExportedForest
from heartwood.models.folder import FOREST
from heartwood.models.forest import Forest
from heartwood.operators import metrics, roc
from heartwood.operators.joins import join_valid_labels
from heartwood.operators.splitting import TEST
from heartwood.operators.tables import (
    align_columns,
    literal_table,
    ensure_min_partitions,
)
from heartwood.plans.feature_rows import (
    SOURCE_SET,
    read_features,
    read_labels,
    train_forest,
)
from heartwood.plans.reports import write_binary_evaluation, write_feature_ranking
from heartwood.plans.training import TrainingConfig
from heartwood.screening.columns import CATEGORIES, LABEL, MODEL_FEATURES, ROW_ID
from heartwood.sources.tables import OutputFolder, read_table
from heartwood.storage import join_path, materialize

TOP_FEATURES = 5
TREE_COUNT_STEP = 10


def _forest(spark: SparkSession, data_dir: str) -> ExportedForest:
    return ExportedForest(read_table(spark, data_dir, "saved_trees"), MODEL_FEATURES)


def _resolve_forest(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> Forest | ExportedForest:
    return (
        Forest.load(spark, join_path(model_dir, FOREST))
        if model_dir
        else _forest(spark, data_dir)
    )


def _read_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the test set features, joining each row to its single valid label as ``actual``."""
    features = read_features(spark, data_dir).filter(col(SOURCE_SET) == TEST)
    labelled_df = join_valid_labels(
        features, read_labels(spark, data_dir), ROW_ID, LABEL
    )
    return labelled_df.selectExpr(f"{LABEL} AS actual", *MODEL_FEATURES)


def _true_positives() -> Column:
    """Return an aggregate expression that computes the number of true positives from score counts."""
    return sum_or_zero(col("positives") * predicted_class(col("score")))


def _accuracy() -> Column:
    """Return an aggregate expression that computes accuracy from score counts."""
    true_negatives = F.sum(col("negatives") * (1 - predicted_class(col("score"))))
    return ratio_or_zero(
        _true_positives() + true_negatives, expr("sum(positives + negatives)")
    )


def saved_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every model-ready row that has no missing values."""
    features = align_columns(
        ensure_min_partitions(read_features(spark, data_dir)), [ROW_ID, *MODEL_FEATURES]
    )
    scored_df = _forest(spark, data_dir).with_probability(features, "probability")
    prediction = predicted_class(col("probability"))
    prediction_cols = {"prediction": prediction, "risk_label": risk_label(prediction)}
    return scored_df.select(ROW_ID, "probability").withColumns(prediction_cols)


def explain_saved_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-feature contributions to each score, and identify the feature with the largest absolute effect."""
    features = align_columns(
        ensure_min_partitions(read_features(spark, data_dir)), [ROW_ID, *MODEL_FEATURES]
    )
    abs_effects = array(
        *(
            F.round(F.abs(f"{name}_effect"), PROBABILITY_DECIMALS)
            for name in MODEL_FEATURES
        )
    )
    top_feature_index = let(
        abs_effects, lambda effects: array_position(effects, array_max(effects)) - 1
    )
    effects_df = _forest(spark, data_dir).with_effects(features).drop(*MODEL_FEATURES)
    return effects_df.withColumn(
        "top_feature", literal_array(MODEL_FEATURES, "string")[top_feature_index]
    )


def _write_evaluation(
    forest: Forest | ExportedForest, data_dir: str, out: OutputFolder
) -> DataFrame:
    scored_df = forest.with_probability(_read_test_rows(out.spark, data_dir), "score")
    return write_binary_evaluation(
        out, scored_df.withColumn("predicted", predicted_class(col("score")))
    )


def _write_importances(forest: Forest | ExportedForest, out: OutputFolder) -> DataFrame:
    importances = (
        forest.importances(out.spark)
        if isinstance(forest, Forest)
        else forest.importances()
    )
    ranking = write_feature_ranking(out, importances, len(forest.features))
    top_rows = ranking.orderBy("importance_rank").take(TOP_FEATURES)
    out.report(top_features={row.feature: row.importance for row in top_rows})
    return ranking


def evaluate_saved_forest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Evaluate the forest on the test set, writing its classification report, confusion matrix and ROC curve."""
    out = OutputFolder.of(spark, out_dir, "evaluate_saved_forest")
    return _write_evaluation(_resolve_forest(spark, data_dir, model_dir), data_dir, out)


def saved_model_accuracy(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute the forest's test accuracy and the majority-class baseline."""
    scored_df = _resolve_forest(spark, data_dir, model_dir).with_probability(
        _read_test_rows(spark, data_dir), "score"
    )
    return metrics.accuracy(
        scored_df.withColumn("predicted", predicted_class(col("score")))
    ).drop("skipped")


def saved_forest_importances(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Rank the forest's features by impurity-based importance."""
    out = OutputFolder.of(spark, out_dir, "saved_forest_importances")
    return _write_importances(_resolve_forest(spark, data_dir, model_dir), out)


def evaluate_trained_forest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trees: int = TrainingConfig.trees,
    depth: int = TrainingConfig.depth,
    seed: int = TrainingConfig.seed,
    leaf_rows: int = TrainingConfig.leaf_rows,
) -> DataFrame:
    """Train and save a forest on the input features and labels, then reload it to compute metrics and importances."""
    out = OutputFolder.of(spark, out_dir, "evaluate_trained_forest")
    train_forest(spark, data_dir, out.folder, trees, depth, seed, leaf_rows)
    forest = Forest.load(spark, out.path(FOREST))
    summary, ranking = run_concurrently(
        spark,
        lambda: _write_evaluation(forest, data_dir, out.subfolder("evaluation")),
        lambda: _write_importances(forest, out.subfolder("importances")),
    )
    metrics_df = summary.unpivot([], None, "item", "amount").selectExpr(
        "'metric' AS section", "item", "amount"
    )
    return metrics_df.union(ranking.selectExpr("'importance'", "feature", "importance"))


def saved_forest_subgroup_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the forest per encoded value of each categorical feature, to find subgroups where it underperforms."""
    scored_df = _forest(spark, data_dir).with_probability(
        _read_test_rows(spark, data_dir), "score"
    )
    group_cols = ["feature", "code"]
    counts = materialize(
        roc.score_counts(
            scored_df.unpivot(["actual", "score"], list(CATEGORIES), *group_cols),
            group_cols,
        )
    )
    agg_exprs = [
        _accuracy().alias("accuracy"),
        ratio_or_zero(_true_positives(), F.sum("positives")).alias("recall"),
    ]
    metrics_df = roc.area_under_curve(counts, group_cols, also=agg_exprs)
    return metrics_df.selectExpr(
        *group_cols,
        "positives + negatives AS n",
        "positives",
        "accuracy",
        "recall",
        "auc",
    )


def saved_forest_size_curve(
    spark: SparkSession, data_dir: str, step: int = TREE_COUNT_STEP
) -> DataFrame:
    """Compute test metrics by tree count, to choose a forest size for scoring. Each tree is traversed only once."""
    forest = _forest(spark, data_dir)
    tree_counts = {
        f"first_{n_trees}": n_trees for n_trees in range(step, forest.n_trees + 1, step)
    }
    scored_df = forest.with_probabilities(
        _read_test_rows(spark, data_dir), {**tree_counts, "final": forest.n_trees}
    )
    scores_by_tree_count = map_from_arrays(
        literal_array(tree_counts.values(), "int"), array_of(tree_counts, "double")
    )
    exploded_df = scored_df.select(
        "actual", "final", explode(scores_by_tree_count).alias("n_trees", "score")
    )
    # Add a placeholder row per tree count so each one appears in the result even if the test set is empty.
    exploded_df = exploded_df.unionByName(
        literal_table(spark, zip(tree_counts.values()), "n_trees int"),
        allowMissingColumns=True,
    )
    n_changed = count_if(predicted_class(col("score")) != predicted_class(col("final")))
    counts = materialize(
        roc.score_counts(exploded_df, ["n_trees"], also=[n_changed.alias("changed")])
    )
    agg_exprs = [_accuracy().alias("accuracy"), F.sum("changed").alias("changed")]
    metrics_df = roc.area_under_curve(counts, ["n_trees"], also=agg_exprs)
    return metrics_df.selectExpr(
        "n_trees", "positives + negatives AS n", "accuracy", "changed", "auc"
    )


JOBS = (
    saved_forest_scores,
    explain_saved_forest_scores,
    evaluate_saved_forest,
    saved_model_accuracy,
    saved_forest_importances,
    saved_forest_subgroup_metrics,
    saved_forest_size_curve,
    evaluate_trained_forest,
)
