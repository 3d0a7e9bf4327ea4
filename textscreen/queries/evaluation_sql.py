"""DuckDB reference queries for :mod:`textscreen.queries.evaluation`."""

from textscreen.queries.inputs_sql import (
    ACCURACY,
    CONFUSION_COUNT_AGGS,
    EXAMPLES,
    F1,
    VERDICT,
    score_sql,
    source_rows_sql,
)

QUALITY_BY_SOURCE = f"""
SELECT source, {CONFUSION_COUNT_AGGS}, {ACCURACY} AS accuracy, {F1} AS f1
FROM (VALUES ('sms'), ('email'), ('url')) AS names(source)
LEFT JOIN {score_sql(source_rows_sql('text'))} USING (source)
GROUP BY source
"""

TOP_MISCLASSIFICATIONS = f"""
WITH mistakes AS (
    SELECT row_id, category, label, abs(margin) AS margin, text
    FROM {score_sql(EXAMPLES)}
    WHERE (margin > 0) <> (label = 1)
)
SELECT row_id, category, label,
       row_number() OVER (PARTITION BY category, label ORDER BY margin DESC, row_id)::INT
           AS mistake_rank,
       margin, text
FROM mistakes
QUALIFY mistake_rank <= 100
"""

CORPUS_PREDICTIONS = f"""
SELECT row_id, legit_logit, scam_logit, (margin > 0)::INT AS prediction,
       {VERDICT} AS prediction_name
FROM {score_sql('corpus')}
"""
