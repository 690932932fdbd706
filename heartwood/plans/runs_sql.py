"""DuckDB SQL for evaluating logged training runs."""

from heartwood.plans.shared_sql import (
    rank_sum_auc,
    for_each,
    safe_divide,
    risk_level,
    format_decimal,
)

_METRIC_COLUMNS = ("precision", "recall", "f1_score")
_CLASSIFIED_CASES_CTE = (
    "cases AS (FROM holdout_scores WHERE actual IS NOT NULL AND predicted IS NOT NULL)"
)
_CLASSES_CTE = "classes AS (SELECT run_id, actual AS class FROM cases UNION SELECT run_id, predicted FROM cases)"
_SCORED_CASES_CTE = (
    "cases AS (FROM holdout_scores WHERE actual IN (0, 1) AND isfinite(score))"
)

RUN_ACCURACY = f"""
    WITH {_CLASSIFIED_CASES_CTE},
    largest AS (SELECT run_id, max(size) AS size
                FROM (SELECT run_id, count(*) AS size FROM cases GROUP BY run_id, actual)
                GROUP BY run_id)
    SELECT run_id, count(actual = predicted) AS n, count(*) - n AS skipped,
           count(*) FILTER (actual = predicted) AS correct,
           correct / nullif(n, 0) AS accuracy, max(size) / nullif(n, 0) AS baseline
    FROM holdout_scores LEFT JOIN largest USING (run_id) GROUP BY run_id"""

CONFUSION_MATRICES = f"""
    WITH {_CLASSIFIED_CASES_CTE}, {_CLASSES_CTE}
    SELECT run_id, actual, predicted, count(case_id) AS n
    FROM (SELECT run_id, a.class AS actual, b.class AS predicted FROM classes a JOIN classes b USING (run_id))
    LEFT JOIN cases USING (run_id, actual, predicted) GROUP BY ALL"""

CLASS_MEASURES = f"""
    WITH {_CLASSIFIED_CASES_CTE}, {_CLASSES_CTE}
    SELECT run_id, class, count(*) FILTER (actual = class) AS support, count(*) FILTER (predicted = class) AS guessed,
           count(*) FILTER (actual = class AND predicted = class) AS correct,
           {safe_divide("correct", "guessed")} AS precision,
           {safe_divide("correct", "support")} AS recall, {safe_divide("2 * correct", "guessed + support")} AS f1_score
    FROM classes JOIN cases USING (run_id) GROUP BY run_id, class"""

CLASSIFICATION_REPORTS = f"""
    WITH measures AS ({CLASS_MEASURES})
    SELECT run_id, class::VARCHAR AS label, precision, recall, f1_score, support FROM measures
    UNION ALL SELECT run_id, 'accuracy', {for_each("sum(correct) / sum(support)", _METRIC_COLUMNS)}, sum(support)::BIGINT
    FROM measures GROUP BY run_id
    UNION ALL SELECT run_id, 'macro avg', {for_each("avg($)", _METRIC_COLUMNS)}, sum(support)::BIGINT
    FROM measures GROUP BY run_id
    UNION ALL SELECT run_id, 'weighted avg', {for_each("sum($ * support) / sum(support)", _METRIC_COLUMNS)},
           sum(support)::BIGINT
    FROM measures GROUP BY run_id"""

CLASSIFICATION_REPORT_TEXT = f"""
    WITH report AS (
        SELECT run_id, label, support, {for_each(format_decimal("$ * 10000", 4) + " AS $", _METRIC_COLUMNS)},
               max(length(label)::INT) OVER (PARTITION BY run_id) AS width, count(*) OVER (PARTITION BY run_id) AS size,
               row_number() OVER (PARTITION BY run_id ORDER BY try_cast(label AS BIGINT) NULLS LAST, label) AS place
        FROM ({CLASSIFICATION_REPORTS}))
    SELECT run_id, (place + if(place > size - 3, 3, 2))::INT AS line_no,
           printf('%s  %9s %9s %9s %9d', lpad(label, width, ' '), if(label = 'accuracy', '', precision),
                  if(label = 'accuracy', '', recall), f1_score, support) AS line_text
    FROM report
    UNION SELECT run_id, 1, repeat(' ', width) || '  precision    recall  f1-score   support' FROM report
    UNION SELECT run_id, unnest([2, size::INT]), '' FROM report"""

ROC_CURVES = f"""
    WITH {_SCORED_CASES_CTE},
    points AS (
        SELECT run_id, score, sum(sum(actual)) OVER down AS tp, sum(sum(1 - actual)) OVER down AS fp,
               sum(sum(actual)) OVER (PARTITION BY run_id) AS p, sum(sum(1 - actual)) OVER (PARTITION BY run_id) AS n
        FROM cases GROUP BY run_id, score WINDOW down AS (PARTITION BY run_id ORDER BY score DESC)),
    kept AS (
        FROM points WHERE p > 0 AND n > 0 WINDOW down AS (PARTITION BY run_id ORDER BY score DESC)
        QUALIFY coalesce({for_each("lead($) OVER down - $ <> $ - lag($) OVER down", ["tp", "fp"], " OR ")}, true))
    SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY score DESC) AS point_no, score AS threshold,
           fp / n AS fpr, tp / p AS tpr
    FROM kept
    UNION SELECT run_id, 0, NULL, 0, 0 FROM kept"""

ROC_AUC = f"""
    WITH {_SCORED_CASES_CTE}
    SELECT run_id, count(*) FILTER (actual = 1 AND isfinite(score)) AS positives,
           count(*) FILTER (actual = 0 AND isfinite(score)) AS negatives, max(auc) AS auc
    FROM holdout_scores LEFT JOIN ({rank_sum_auc("cases", "run_id")}) USING (run_id) GROUP BY run_id"""

THRESHOLD_SWEEP = f"""
    WITH {_SCORED_CASES_CTE},
    swept AS (
        SELECT run_id, step::INT AS step_no, step / 20 AS threshold,
               count(*) FILTER (actual = 1 AND score > step / 20) AS tp,
               count(*) FILTER (actual = 0 AND score > step / 20) AS fp,
               count(*) FILTER (actual = 1 AND score <= step / 20) AS fn,
               count(*) FILTER (actual = 0 AND score <= step / 20) AS tn,
               {safe_divide("tp", "tp + fp")} AS precision, {safe_divide("tp", "tp + fn")} AS recall,
               {safe_divide("2 * tp", "2 * tp + fp + fn")} AS f1_score
        FROM (SELECT *, unnest(range(1, 20)) AS step FROM cases) GROUP BY run_id, step)
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY f1_score DESC, step_no) = 1 AS is_best FROM swept"""

OUTCOME_RATE_BY_RISK_BAND = f"""
    WITH cases AS (
        SELECT *, {risk_level("score")} AS risk_level
        FROM holdout_scores WHERE actual IN (0, 1) AND isfinite(score) AND score BETWEEN 0 AND 1)
    SELECT run_id, risk_level, count(actual) AS n, count(*) FILTER (actual = 1) AS positives,
           avg(actual) AS observed_rate, avg(score) AS mean_score
    FROM (SELECT DISTINCT run_id, unnest(['Low', 'Moderate', 'High']) AS risk_level FROM cases)
    LEFT JOIN cases USING (run_id, risk_level) GROUP BY ALL"""
