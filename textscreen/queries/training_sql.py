"""DuckDB SQL equivalents of the closed-form queries in :mod:`textscreen.queries.training`."""

from textscreen.queries.inputs_sql import (
    ACCURACY,
    CONFUSION_COUNT_AGGS,
    EXAMPLES,
    F1,
    LOSS,
    SCAM_PROBABILITY,
    TOKENS,
    WORDS,
    early_stopping_sql,
    score_sql,
    source_rows_sql,
)


def _naive_bayes_sql(relation: str) -> str:
    """Build SQL fitting naive Bayes, smoothed by ``alpha``, for each ``model`` with both labels."""
    return f"""(
        WITH training AS (
            SELECT * FROM {relation} QUALIFY count(DISTINCT label) OVER (PARTITION BY model) = 2
        ),
        counts AS (
            SELECT model, token, sum(1 - label) + alpha AS legit, sum(label) + alpha AS scam
            FROM (SELECT model, alpha, label, unnest({WORDS}) AS token FROM training)
            GROUP BY model, alpha, token
        )
        SELECT model, token,
               ln(legit / sum(legit) OVER (PARTITION BY model)) AS legit_weight,
               ln(scam / sum(scam) OVER (PARTITION BY model)) AS scam_weight
        FROM counts
        UNION ALL
        SELECT model, '[BIAS]', ln(avg(1 - label)), ln(avg(label)) FROM training GROUP BY model
    )"""


def _gradient_step_sql(weights: str) -> str:
    return f"""MATERIALIZED (
        WITH errors AS (
            SELECT text, ({SCAM_PROBABILITY} - label) / count(*) OVER () AS error
            FROM {score_sql(EXAMPLES, weights)}
        ),
        slopes AS (
            SELECT token, sum(error) AS slope
            FROM (SELECT error, unnest({TOKENS}) AS token FROM errors)
            GROUP BY token
        )
        SELECT token,
               legit_weight - 0.5 * (decay * legit_weight - coalesce(slope, 0)) AS legit_weight,
               scam_weight - 0.5 * (decay * scam_weight + coalesce(slope, 0)) AS scam_weight
        FROM (SELECT *, if(token = '[BIAS]', 0, 0.01) AS decay FROM {weights})
        LEFT JOIN slopes USING (token)
    )"""


SINGLE_MODEL_EXAMPLES = f"(SELECT *, 1 AS model, 1 AS alpha FROM {EXAMPLES})"
NAIVE_BAYES_WEIGHTS = f"SELECT token, legit_weight, scam_weight FROM {_naive_bayes_sql(SINGLE_MODEL_EXAMPLES)}"

FINE_TUNED_WEIGHTS = f"""
WITH epoch_1 AS {_gradient_step_sql('saved_model')},
epoch_2 AS {_gradient_step_sql('epoch_1')},
epoch_3 AS {_gradient_step_sql('epoch_2')},
epoch_4 AS {_gradient_step_sql('epoch_3')}
SELECT * FROM epoch_4
"""

LEAVE_ONE_CATEGORY_OUT_QUALITY = f"""
WITH known AS (SELECT * FROM {EXAMPLES} WHERE category IN ('sms', 'email', 'url')),
remaining AS (
    SELECT * FROM (SELECT *, unnest(['sms', 'email', 'url']) AS model, 1 AS alpha FROM known)
    WHERE category <> model
),
sizes AS (
    SELECT model, count(*) AS train_rows FROM remaining
    GROUP BY model HAVING count(DISTINCT label) = 2
),
tested AS (SELECT * FROM {score_sql('known', _naive_bayes_sql('remaining'))} WHERE category = model)
SELECT model AS missing_category, train_rows, {CONFUSION_COUNT_AGGS}, {F1} AS f1
FROM sizes LEFT JOIN tested USING (model)
GROUP BY model, train_rows
"""

QUALITY_BY_SMOOTHING = f"""
WITH trials AS (
    SELECT *, alpha AS model
    FROM (SELECT *, unnest([0.01, 0.1, 1, 10, 100]::DOUBLE[]) AS alpha FROM {EXAMPLES})
),
validation AS (SELECT * FROM {source_rows_sql()} WHERE source <> 'curated'),
fitted AS (SELECT model FROM trials GROUP BY model HAVING count(DISTINCT label) = 2),
measured AS (
    SELECT model AS alpha, {CONFUSION_COUNT_AGGS}, {ACCURACY} AS accuracy, {F1} AS f1
    FROM fitted LEFT JOIN {score_sql('validation', _naive_bayes_sql('trials'))} USING (model)
    GROUP BY model
)
SELECT alpha, accuracy, f1, row_number() OVER (ORDER BY f1 DESC, alpha) = 1 AS best FROM measured
"""

CHECKPOINT_PROMOTION = f"""
WITH history AS (
    SELECT 0 AS run_id, epoch, {CONFUSION_COUNT_AGGS}, {LOSS} AS loss, {ACCURACY} AS accuracy, {F1} AS f1
    FROM (SELECT DISTINCT epoch FROM epoch_checkpoints)
    LEFT JOIN {score_sql(EXAMPLES, 'epoch_checkpoints')} USING (epoch)
    GROUP BY epoch
)
SELECT epoch, loss, accuracy, f1, epoch <= stop_epoch AS reached, epoch = best_epoch AS promoted
FROM history JOIN {early_stopping_sql('history')} USING (run_id)
"""
