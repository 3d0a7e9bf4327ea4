"""Shared SQL fragments for the DuckDB reference queries, written for clarity over speed."""

# Regex character classes for whitespace to trim and ASCII control characters to remove.
SPACE_CLASS = r"[\t-\r\x1c-\x1f\x{85}\p{Z}]"
CONTROL_CLASS = r"[\x00-\x08\x0b\x0c\x0e-\x1f\x7f]"

WORDS = r"regexp_extract_all(lower(text), '[\p{L}\p{N}]+')[1:254]"
TOKENS = f"list_prepend('[BIAS]', {WORDS})"

EXAMPLES = "(SELECT * FROM corpus WHERE text IS NOT NULL AND label IN (0, 1))"
MESSAGES = "(SELECT DISTINCT * FROM inbox)"

SCAM_PROBABILITY = "(1 / (1 + exp(least(-margin, 700))))"
LEGIT_PROBABILITY = "(1 / (1 + exp(least(margin, 700))))"
CONFIDENCE = "(1 / (1 + exp(-abs(margin))))"
VERDICT = "CASE WHEN margin > 0 THEN 'scam' WHEN margin <= 0 THEN 'legit' END"
PREDICTION_RECORD = f"""
    {VERDICT} AS label,
    round_even({CONFIDENCE}, 4) AS confidence,
    if(margin IS NULL, NULL, round_even({SCAM_PROBABILITY}, 4)) AS scam_probability,
    if(margin IS NULL, NULL, round_even({LEGIT_PROBABILITY}, 4)) AS legit_probability
"""

CONFUSION_COUNT_AGGS = """
    count(*) FILTER (label = 0 AND margin <= 0) AS tn,
    count(*) FILTER (label = 0 AND margin > 0) AS fp,
    count(*) FILTER (label = 1 AND margin <= 0) AS fn,
    count(*) FILTER (label = 1 AND margin > 0) AS tp
"""
LOSS = "avg(greatest(if(label = 1, -margin, margin), 0) + ln(1 + exp(-abs(margin))))"
ACCURACY = "coalesce((tp + tn) / nullif(tn + fp + fn + tp, 0), 0)"
PRECISION = "coalesce(tp / nullif(tp + fp, 0), 0)"
RECALL = "coalesce(tp / nullif(tp + fn, 0), 0)"
F1 = "coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0)"


def strip_sql(text_expr: str) -> str:
    """Build a SQL expression that trims leading and trailing whitespace."""
    return f"regexp_replace({text_expr}, '^{SPACE_CLASS}+|{SPACE_CLASS}+$', '', 'g')"


def clean_sql(text_expr: str) -> str:
    """Build a SQL expression that trims whitespace, then removes control characters."""
    return f"regexp_replace({strip_sql(text_expr)}, '{CONTROL_CLASS}', '', 'g')"


def source_rows_sql(email_text_expr: str = "substr(text, 1, 512)") -> str:
    """Build a subquery that unions all four sources into the common schema."""
    return f"""(
        SELECT 'sms' AS source, sms_id AS source_id, 0 AS source_rank, sms AS text,
               CASE label WHEN 'ham' THEN 0 WHEN 'spam' THEN 1 END AS label, 'sms' AS category
        FROM raw_sms
        UNION ALL
        SELECT 'email', email_id, 1, {email_text_expr}, if(label IN (0, 1), label, NULL), 'email'
        FROM raw_emails
        UNION ALL
        SELECT 'url', url_id, 2, url,
               CASE status WHEN 'legitimate' THEN 0 WHEN 'phishing' THEN 1 END, 'url'
        FROM raw_urls
        UNION ALL
        SELECT 'curated', example_id, 3, text, label, category FROM curated_examples
    )"""


def score_sql(relation: str, weights_table: str = "saved_model") -> str:
    """Build a subquery that scores texts with word weights, adding logits and ``margin``.

    If the weights table has extra columns, each combination of their values is a separate model.
    """
    return f"""(
        WITH texts AS (SELECT * FROM {relation}),
        occurrences AS (
            SELECT text, unnest({TOKENS}) AS token FROM (SELECT DISTINCT text FROM texts)
        ),
        logits AS (
            SELECT * EXCLUDE (token, legit_weight, scam_weight),
                   sum(legit_weight) AS legit_logit, sum(scam_weight) AS scam_logit
            FROM occurrences JOIN {weights_table} USING (token)
            GROUP BY ALL
        )
        SELECT *, scam_logit - legit_logit AS margin FROM texts LEFT JOIN logits USING (text)
    )"""


def early_stopping_sql(history_table: str) -> str:
    """Build a subquery applying early stopping (patience 2) to a ``run_id, epoch, f1`` history."""
    return f"""(
        WITH RECURSIVE steps AS (
            SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY epoch) AS step FROM {history_table}
        ),
        walk AS (
            SELECT run_id, step, epoch AS stop_epoch, epoch AS best_epoch, f1 AS best_f1,
                   0 AS misses
            FROM steps WHERE step = 1
            UNION ALL
            SELECT run_id, steps.step, epoch, if(f1 > best_f1, epoch, best_epoch),
                   greatest(f1, best_f1), if(f1 > best_f1, 0, misses + 1)
            FROM walk JOIN steps USING (run_id)
            WHERE steps.step = walk.step + 1 AND misses < 2
        )
        SELECT run_id, stop_epoch, best_epoch, best_f1 FROM walk
        QUALIFY step = max(step) OVER (PARTITION BY run_id)
    )"""
