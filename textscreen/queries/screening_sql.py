"""DuckDB SQL equivalents of the queries in :mod:`textscreen.queries.screening`."""

from textscreen.queries.inputs_sql import (
    CONFIDENCE,
    MESSAGES,
    PREDICTION_RECORD,
    SCAM_PROBABILITY,
    VERDICT,
    clean_sql,
    score_sql,
    strip_sql,
)

SCORED_MESSAGES = f"(SELECT * FROM {score_sql(MESSAGES)} WHERE text IS NOT NULL)"
NON_BLANK_MESSAGES = (
    f"(SELECT * FROM {SCORED_MESSAGES} WHERE {strip_sql('text')} <> '')"
)
VERDICT_COUNTS = """
    count(*) FILTER (margin > 0) AS scam_messages, count(*) FILTER (margin <= 0) AS legit_messages
"""

PREDICTIONS = f"SELECT message_id, {PREDICTION_RECORD} FROM {score_sql(MESSAGES)}"

PREDICTIONS_WITHOUT_BLANKS = (
    f"SELECT message_id, {PREDICTION_RECORD} FROM {NON_BLANK_MESSAGES}"
)

URL_PREDICTIONS = f"""
SELECT text AS url, {PREDICTION_RECORD} FROM {score_sql("(SELECT url AS text FROM raw_urls)")}
"""

VERDICT_REPORT = f"""
SELECT message_id, substr(text, 1, 100) || if(length(text) > 100, '...', '') AS preview,
       if(label = 'scam', 'SCAM DETECTED', 'LEGIT') AS verdict,
       printf('%.1f%%', confidence * 100) AS confidence_text,
       printf('%.4f', scam_probability) AS scam_text,
       printf('%.4f', legit_probability) AS legit_text
FROM (SELECT message_id, text, {PREDICTION_RECORD} FROM {SCORED_MESSAGES})
"""

RESCORED_VERDICTS = f"""
WITH newest AS (SELECT * FROM epoch_checkpoints QUALIFY epoch = max(epoch) OVER ()),
stored AS (
    SELECT message_id, {VERDICT} AS previous_label
    FROM {SCORED_MESSAGES}
    WHERE timezone('UTC', received_at)::DATE
        < (SELECT timezone('UTC', max(received_at))::DATE FROM inbox)
)
SELECT message_id, {VERDICT} AS label, round_even({SCAM_PROBABILITY}, 4) AS scam_probability,
       previous_label
FROM {score_sql(MESSAGES, 'newest')} LEFT JOIN stored USING (message_id)
WHERE text IS NOT NULL
"""

DAILY_VERDICT_COUNTS = f"""
SELECT timezone('UTC', sent_at)::DATE AS sent_date, channel, {VERDICT_COUNTS},
       count(*) FILTER (text IS NULL) AS unscored_messages, avg({CONFIDENCE}) AS mean_confidence
FROM {score_sql(MESSAGES)}
GROUP BY ALL
"""

HOURLY_VERDICT_COUNTS = f"""
SELECT date_trunc('hour', timezone('UTC', sent_at)) AS hour_start, channel, {VERDICT_COUNTS}
FROM {SCORED_MESSAGES}
WHERE sent_at IS NOT NULL
GROUP BY ALL
"""

SENDER_SCAM_RATES = f"""
SELECT sender_id, count(*) AS messages, count(*) FILTER (margin > 0) AS scam_messages,
       scam_messages / messages AS scam_share,
       count(DISTINCT text) FILTER (margin > 0) AS distinct_scam_texts,
       timezone('UTC', min(sent_at) FILTER (margin > 0)) AS first_scam_at
FROM {SCORED_MESSAGES}
WHERE sender_id IS NOT NULL
GROUP BY sender_id
"""

CLEANING_EFFECT = f"""
WITH prepared AS (
    SELECT channel, text AS received, margin > 0 AS was_scam,
           {clean_sql("if(channel = 'email', substr(text, 1, 512), text)")} AS text
    FROM {SCORED_MESSAGES}
)
SELECT channel, count(*) AS messages, count(*) FILTER (text <> received) AS texts_changed,
       count(*) FILTER (margin > 0 AND NOT was_scam) AS to_scam,
       count(*) FILTER (margin <= 0 AND was_scam) AS to_legit
FROM {score_sql('prepared')}
GROUP BY channel
"""

SCAM_REGISTER = f"""
SELECT {strip_sql('text')} AS text, round_even(max({SCAM_PROBABILITY}), 4) AS scam_probability,
       count(*) AS messages, timezone('UTC', min(received_at)) AS first_received_at,
       timezone('UTC', max(received_at)) AS last_received_at
FROM {NON_BLANK_MESSAGES}
WHERE margin > 0
GROUP BY 1
"""
