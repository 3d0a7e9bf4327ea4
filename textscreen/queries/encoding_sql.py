"""DuckDB reference queries for the word-level results in :mod:`textscreen.queries.encoding`."""

from textscreen.queries.inputs_sql import EXAMPLES, WORDS

WHOLE_WORD_IDS = f"""
WITH framed AS (
    SELECT row_id, label, ['[CLS]'] || {WORDS} || ['[SEP]'] AS tokens
    FROM corpus WHERE text IS NOT NULL
),
placed AS (
    SELECT row_id, label, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place,
           (SELECT token_id FROM token_vocab WHERE token_vocab.token = '[UNK]') AS unknown_id
    FROM framed
)
SELECT row_id, label, list(coalesce(token_id, unknown_id) ORDER BY place) AS input_ids,
       (count(*) - count(token_id))::INT AS unknown_words
FROM placed LEFT JOIN token_vocab USING (token)
GROUP BY row_id, label
"""

DERIVED_VOCABULARY = f"""
WITH words AS (SELECT unnest({WORDS}) AS word FROM {EXAMPLES}),
letters AS (SELECT DISTINCT unnest(regexp_extract_all(word, '.')) AS letter FROM words),
entries(section, token, occurrences) AS (
    VALUES (0, '[PAD]', NULL), (1, '[UNK]', NULL), (2, '[CLS]', NULL), (3, '[SEP]', NULL)
    UNION ALL SELECT 4, letter, NULL FROM letters
    UNION ALL SELECT 5, '##' || letter, NULL FROM letters
    UNION ALL SELECT 6, word, count(*) FROM words WHERE length(word) > 1 GROUP BY word
)
SELECT row_number() OVER (ORDER BY section, occurrences DESC, token) - 1 AS token_id,
       token, occurrences
FROM entries
QUALIFY section < 6 OR token_id < 30522
"""
