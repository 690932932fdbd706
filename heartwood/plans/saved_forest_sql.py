"""DuckDB SQL for scoring and evaluating the exported forest and computing its feature importances."""

from heartwood.plans.feature_rows_sql import PAIR_FEATURES_AND_LABELS
from heartwood.plans.shared_sql import (
    CATEGORIES,
    MODEL_FEATURES,
    rank_sum_auc,
    for_each,
    safe_divide,
    union_for_each,
)

_NODES_CTE = """
    nodes AS (
        SELECT tree_no, generate_subscripts(nodes, 1) - 1 AS place, unnest(nodes, recursive := true)
        FROM (SELECT row_number() OVER (ORDER BY tree_id) AS tree_no, nodes FROM saved_trees))"""


def _tree_vote_ctes(relation: str) -> str:
    """Build CTEs that traverse every tree for each complete row, ending in ``votes (row_id, tree_no, vote)``."""
    return f"""
        RECURSIVE {_NODES_CTE},
        complete AS (
            SELECT row_id, [{for_each("$::DOUBLE", MODEL_FEATURES)}] AS x
            FROM {relation} WHERE {for_each("isfinite($)", MODEL_FEATURES, " AND ")}),
        walk AS (
            SELECT row_id, unnest(range(1, (SELECT count(*) + 1 FROM saved_trees))) AS tree_no, 0 AS place FROM complete
            UNION ALL
            SELECT row_id, tree_no, if(x[feature + 1] <= threshold, left_child, right_child)
            FROM walk JOIN nodes USING (tree_no, place) JOIN complete USING (row_id) WHERE feature IS NOT NULL),
        votes AS (
            SELECT row_id, tree_no, positives / (negatives + positives) AS vote
            FROM walk JOIN nodes USING (tree_no, place) WHERE feature IS NULL)"""


SAVED_FOREST_SCORES = f"""
    WITH {_tree_vote_ctes("feature_rows")}
    SELECT row_id, round(avg(vote), 9) AS probability, (probability > 0.5)::BIGINT AS prediction,
           if(prediction = 1, 'Heart disease risk', 'No heart disease risk') AS risk_label
    FROM votes GROUP BY row_id"""

_TEST_CASE_CTES = f"""
    {_tree_vote_ctes("(FROM feature_rows WHERE source_set = 'test')")},
    labels AS (SELECT row_id, heart_disease AS actual FROM ({PAIR_FEATURES_AND_LABELS}) WHERE status = 'paired'),
    cases AS (
        SELECT row_id, actual, round(avg(vote), 9) AS score, (score > 0.5)::BIGINT AS predicted, 0 AS everyone
        FROM votes JOIN labels USING (row_id) GROUP BY row_id, actual)"""

EVALUATE_SAVED_FOREST = f"""
    WITH {_TEST_CASE_CTES},
    counts AS (
        SELECT count(*) AS n, count(*) FILTER (actual = 0 AND predicted = 0) AS tn,
               count(*) FILTER (actual = 0 AND predicted = 1) AS fp,
               count(*) FILTER (actual = 1 AND predicted = 0) AS fn,
               count(*) FILTER (actual = 1 AND predicted = 1) AS tp,
               {safe_divide("2 * tn", "2 * tn + fp + fn")} AS f0, {safe_divide("2 * tp", "2 * tp + fp + fn")} AS f1
        FROM cases)
    SELECT n, tn, fp, fn, tp, {safe_divide("tn + tp", "n")} AS accuracy, {safe_divide("tp", "tp + fp")} AS precision,
           {safe_divide("tp", "tp + fn")} AS recall, f1 AS f1_score,
           {safe_divide("f0 + f1", "sign(tn + fp + fn) + sign(tp + fp + fn)")} AS macro_f1,
           {safe_divide("f0 * (tn + fp) + f1 * (tp + fn)", "n")} AS weighted_f1,
           (SELECT auc FROM ({rank_sum_auc("cases", "everyone")})) AS auc
    FROM counts"""

SAVED_MODEL_ACCURACY = f"""
    WITH {_TEST_CASE_CTES}
    SELECT count(*) AS n, count(*) FILTER (actual = predicted) AS correct, correct / nullif(n, 0) AS accuracy,
           greatest(avg(actual), 1 - avg(actual)) AS baseline
    FROM cases"""

SAVED_FOREST_IMPORTANCES = f"""
    WITH {_NODES_CTE},
    impure AS (SELECT *, 2 * negatives * positives / (negatives + positives) AS gini FROM nodes),
    splits AS (
        SELECT parent.tree_no, parent.feature, parent.gini - low.gini - high.gini AS decrease
        FROM impure parent
        JOIN impure low ON (low.tree_no, low.place) = (parent.tree_no, parent.left_child)
        JOIN impure high ON (high.tree_no, high.place) = (parent.tree_no, parent.right_child)),
    totals AS (SELECT tree_no, sum(decrease) AS total FROM splits GROUP BY tree_no HAVING total > 1e-12),
    means AS (
        SELECT {list(MODEL_FEATURES)}[feature + 1] AS name,
               sum(decrease / total) / (SELECT count(*) FROM totals) AS mean
        FROM splits JOIN totals USING (tree_no) GROUP BY feature)
    SELECT name AS feature, coalesce(mean, 0) AS importance,
           (row_number() OVER (ORDER BY importance DESC, name))::INT AS importance_rank
    FROM (SELECT unnest({list(MODEL_FEATURES)}) AS name) LEFT JOIN means USING (name)"""

_SUBGROUP_TEMPLATE = "SELECT '$' AS feature, $ AS code, actual, predicted, score FROM cases JOIN feature_rows USING (row_id)"

SAVED_FOREST_SUBGROUP_METRICS = f"""
    WITH {_TEST_CASE_CTES}, members AS (FROM ({union_for_each(_SUBGROUP_TEMPLATE, CATEGORIES)}))
    SELECT feature, code, count(*) AS n, sum(actual)::BIGINT AS positives, avg((actual = predicted)::INT) AS accuracy,
           {safe_divide("sum(actual * predicted)", "sum(actual)")} AS recall, max(auc) AS auc
    FROM members JOIN ({rank_sum_auc("members", "feature, code")}) USING (feature, code) GROUP BY feature, code"""

SAVED_FOREST_SIZE_CURVE = f"""
    WITH {_TEST_CASE_CTES},
    sizes AS (SELECT unnest(range(10, (SELECT count(*) + 1 FROM saved_trees), 10))::INT AS n_trees),
    smaller AS (
        SELECT n_trees, row_id, actual, predicted AS final, round(avg(vote), 9) AS score
        FROM votes JOIN sizes ON tree_no <= n_trees
        JOIN (SELECT * EXCLUDE (score) FROM cases) USING (row_id) GROUP BY ALL)
    SELECT n_trees, count(row_id) AS n, coalesce(avg(((score > 0.5)::INT = actual)::INT), 0) AS accuracy,
           count(*) FILTER ((score > 0.5)::INT <> final) AS changed, max(auc) AS auc
    FROM sizes LEFT JOIN smaller USING (n_trees) LEFT JOIN ({rank_sum_auc("smaller", "n_trees")}) USING (n_trees)
    GROUP BY n_trees"""
