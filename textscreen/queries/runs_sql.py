"""DuckDB reference queries for :mod:`textscreen.queries.runs`."""

from textscreen.queries.inputs_sql import (
    ACCURACY,
    CONFUSION_COUNT_AGGS,
    CONFIDENCE,
    F1,
    LOSS,
    PRECISION,
    PREDICTION_RECORD,
    RECALL,
    SCAM_PROBABILITY,
    early_stopping_sql,
)

OUTPUTS = """(
    SELECT DISTINCT run_id, epoch, row_id, label, logged_at,
           if(len(logits) = 2 AND isfinite(logits[1]) AND isfinite(logits[2]),
              logits[2] - logits[1], NULL) AS margin
    FROM eval_logits
)"""
VALID_OUTPUTS = (
    f"(SELECT * FROM {OUTPUTS} WHERE label IN (0, 1) AND margin IS NOT NULL)"
)
CONFUSION_COUNTS = f"(SELECT run_id, epoch, {CONFUSION_COUNT_AGGS} FROM {VALID_OUTPUTS} GROUP BY run_id, epoch)"

LOGIT_VERDICTS = f"""
SELECT run_id, epoch, row_id, (margin > 0)::INT AS prediction, {PREDICTION_RECORD} FROM {OUTPUTS}
"""

CONFUSION_MATRICES = f"""
SELECT run_id, epoch, unnest(['legit', 'scam']) AS actual,
       unnest([tn, fn]) AS predicted_legit, unnest([fp, tp]) AS predicted_scam
FROM {CONFUSION_COUNTS}
"""

CLASSIFICATION_REPORTS = f"""
WITH sides AS (
    SELECT run_id, epoch, 'scam' AS name, tp, fp, fn FROM {CONFUSION_COUNTS}
    UNION ALL
    SELECT run_id, epoch, 'legit', tn, fn, fp FROM {CONFUSION_COUNTS}
),
classes AS (
    SELECT run_id, epoch, name, {PRECISION} AS "precision", {RECALL} AS recall, {F1} AS f1,
           tp + fn AS support
    FROM sides
)
SELECT * FROM classes
UNION ALL
SELECT run_id, epoch, 'macro avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT
FROM classes GROUP BY run_id, epoch
UNION ALL
SELECT run_id, epoch, 'weighted avg', weighted_avg("precision", support),
       weighted_avg(recall, support), weighted_avg(f1, support), sum(support)::BIGINT
FROM classes GROUP BY run_id, epoch
UNION ALL
SELECT run_id, epoch, 'accuracy', NULL, NULL, {ACCURACY}, tn + fp + fn + tp FROM {CONFUSION_COUNTS}
"""

VALIDATION_HISTORY = f"""
WITH logged AS (SELECT run_id, epoch, count(*) AS all_rows FROM {OUTPUTS} GROUP BY run_id, epoch),
measured AS (
    SELECT run_id, epoch, count(*) AS good_rows, {CONFUSION_COUNT_AGGS}, {LOSS} AS loss, {ACCURACY} AS accuracy,
           {F1} AS f1
    FROM {VALID_OUTPUTS} GROUP BY run_id, epoch
)
SELECT run_id, epoch, coalesce(good_rows, 0) AS valid_rows, all_rows - valid_rows AS invalid_rows,
       loss, accuracy, f1
FROM logged LEFT JOIN measured USING (run_id, epoch)
"""

BEST_EPOCHS = f"""
WITH history AS (SELECT run_id, epoch, {F1} AS f1 FROM {CONFUSION_COUNTS})
SELECT * FROM {early_stopping_sql('history')}
"""

EXPECTED_QUALITY = f"""
WITH checks AS (
    SELECT run_id, epoch, unnest(['accuracy', 'f1', 'precision', 'recall']) AS metric,
           unnest([{ACCURACY}, {F1}, {PRECISION}, {RECALL}]) AS measured,
           unnest([0.96, 0.95, 0.94, 0.95]) AS lowest, unnest([0.98, 0.97, 0.97, 0.98]) AS highest
    FROM {CONFUSION_COUNTS}
)
SELECT run_id, epoch, metric, measured,
       CASE WHEN measured < lowest THEN 'below' WHEN measured > highest THEN 'above'
            ELSE 'within' END AS standing,
       bool_and(measured >= lowest) OVER (PARTITION BY run_id, epoch) AS passed
FROM checks
"""

QUALITY_BY_CATEGORY = f"""
WITH counts AS (
    SELECT run_id, epoch, category, count(*) AS examples, {CONFUSION_COUNT_AGGS}
    FROM {VALID_OUTPUTS} LEFT JOIN (SELECT row_id, category FROM corpus) USING (row_id)
    GROUP BY run_id, epoch, category
)
SELECT run_id, epoch, category, examples, {ACCURACY} AS accuracy, {PRECISION} AS "precision",
       {RECALL} AS recall, {F1} AS f1
FROM counts
"""

THRESHOLD_SWEEP = f"""
WITH shifted AS (
    SELECT run_id, epoch, label, threshold_percent,
           {SCAM_PROBABILITY} - threshold_percent / 100 AS margin
    FROM (SELECT *, unnest(range(1, 100))::INT AS threshold_percent FROM {VALID_OUTPUTS})
),
counts AS (SELECT run_id, epoch, threshold_percent, {CONFUSION_COUNT_AGGS} FROM shifted GROUP BY ALL)
SELECT run_id, epoch, threshold_percent, tp AS true_positives, fp AS false_positives,
       {PRECISION} AS "precision", {RECALL} AS recall, {F1} AS f1
FROM counts
"""

RANKING_QUALITY = f"""
WITH ranked AS (
    SELECT run_id, epoch, label,
           (rank() OVER rising + count(*) OVER rising) / 2 AS mean_rank,
           avg(label) OVER (PARTITION BY run_id, epoch ORDER BY margin DESC) AS scam_share
    FROM {VALID_OUTPUTS}
    WINDOW rising AS (PARTITION BY run_id, epoch ORDER BY margin)
)
SELECT run_id, epoch, count(*) FILTER (label = 1) AS scam_rows,
       count(*) FILTER (label = 0) AS legit_rows,
       (sum(mean_rank * label) - scam_rows * (scam_rows + 1) / 2)
           / nullif(scam_rows * legit_rows, 0) AS roc_auc,
       avg(scam_share) FILTER (label = 1) AS average_precision
FROM ranked
GROUP BY run_id, epoch
"""

CONFIDENCE_CALIBRATION = f"""
SELECT run_id, epoch, least(95, 5 * floor(20 * {CONFIDENCE}))::INT AS band_percent,
       count(*) AS examples, avg({CONFIDENCE}) AS mean_confidence,
       avg(((margin > 0) = (label = 1))::INT) AS accuracy
FROM {VALID_OUTPUTS}
GROUP BY ALL
"""

PREDICTION_FLIPS = f"""
WITH judged AS (SELECT run_id, epoch, row_id, (margin > 0) = (label = 1) AS correct FROM {VALID_OUTPUTS}),
steps AS (
    SELECT run_id, epoch, lag(epoch) OVER (PARTITION BY run_id ORDER BY epoch) AS previous_epoch
    FROM (SELECT DISTINCT run_id, epoch FROM judged)
    QUALIFY previous_epoch IS NOT NULL
),
earlier AS (SELECT run_id, epoch AS previous_epoch, row_id, correct AS was_correct FROM judged)
SELECT run_id, epoch, previous_epoch, count(was_correct) AS compared,
       count(*) FILTER (correct AND NOT was_correct) AS repaired,
       count(*) FILTER (was_correct AND NOT correct) AS broken
FROM steps
JOIN judged USING (run_id, epoch)
LEFT JOIN earlier USING (run_id, previous_epoch, row_id)
GROUP BY run_id, epoch, previous_epoch
"""

RUNNING_METRICS = f"""
SELECT run_id, epoch, {CONFUSION_COUNT_AGGS}, {ACCURACY} AS accuracy, {F1} AS f1,
       timezone('UTC', max(logged_at)) AS last_logged_at
FROM {VALID_OUTPUTS}
GROUP BY run_id, epoch
"""
