"""DuckDB reference queries for :mod:`textscreen.queries.corpus`."""

from textscreen.queries.inputs_sql import EXAMPLES

CORPUS_COUNTS = """
SELECT 'total' AS scope, NULL::VARCHAR AS category, NULL::INT AS label, count(*) AS row_count
FROM corpus
UNION ALL
SELECT 'label', NULL, label, count(row_id)
FROM (VALUES (0), (1)) AS classes(label) LEFT JOIN corpus USING (label)
GROUP BY label
UNION ALL
SELECT 'category', category, label, count(*)
FROM corpus
WHERE category IS NOT NULL AND label IS NOT NULL
GROUP BY category, label
"""

DEDUPLICATED_CORPUS = """
SELECT row_id, text, label, category, count(*) OVER (PARTITION BY text) AS copies
FROM corpus
WHERE text IS NOT NULL
QUALIFY row_id = min(row_id) OVER (PARTITION BY text)
"""

# With two classes, the largest remainder method reduces to rounding the legit quota half up.
SPLIT_SIZES = f"""
WITH sizes AS (
    SELECT count(*) AS n, count(*) FILTER (label = 0) AS legit,
           (n + 4) // 5 AS held, n - held AS train, held // 2 AS val,
           (2 * train * legit + n) // greatest(2 * n, 1) AS train_legit,
           (2 * val * (legit - train_legit) + held) // greatest(2 * held, 1) AS val_legit
    FROM {EXAMPLES}
),
splits AS (
    SELECT unnest(['train', 'val', 'test']) AS split,
           unnest([train_legit, val_legit, legit - train_legit - val_legit]) AS legit_rows,
           unnest([train, val, held - val]) AS total_rows
    FROM sizes
)
SELECT split, legit_rows, total_rows - legit_rows AS scam_rows, total_rows FROM splits
"""

VALID_CSV_ROWS = """
SELECT row_id, text, label, nullif(category, '') AS category
FROM corpus
WHERE text <> '' AND label IS NOT NULL
"""
