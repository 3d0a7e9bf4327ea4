"""DuckDB reference queries for :mod:`textscreen.queries.preparation`."""

from textscreen.queries.inputs_sql import clean_sql, source_rows_sql

SOURCE_NAMES = "(VALUES ('sms'), ('email'), ('url'), ('curated')) AS names(source)"
DEDUP_WINDOW = "PARTITION BY text ORDER BY source_rank, label DESC, source_id"
CLEANED_ROWS = (
    f"(SELECT * REPLACE ({clean_sql('text')} AS text) FROM {source_rows_sql()})"
)
CANDIDATES = (
    f"(SELECT * FROM {CLEANED_ROWS} WHERE label IS NOT NULL AND length(text) > 5)"
)
DEDUPLICATED_ROWS = (
    f"(SELECT * FROM {CANDIDATES} QUALIFY row_number() OVER ({DEDUP_WINDOW}) = 1)"
)

UNIFIED_SOURCES = f"""
SELECT source, source_id, source_rank, text, label,
       CASE label WHEN 0 THEN 'legit' WHEN 1 THEN 'scam' END AS label_name, category
FROM {source_rows_sql()}
"""

SOURCE_CLASS_COUNTS = f"""
SELECT source,
       count(*) FILTER (label = 1) AS scam_rows,
       count(*) FILTER (label = 0) AS legit_rows,
       count(source_id) FILTER (label IS NULL) AS unlabelled_rows,
       if(source = 'curated', scam_rows, least(scam_rows, 2000)) AS scam_drawn,
       if(source = 'curated', legit_rows, least(legit_rows, 2000)) AS legit_drawn
FROM {SOURCE_NAMES} LEFT JOIN {source_rows_sql()} USING (source)
GROUP BY source
"""

CLEANED_TEXTS = f"""
SELECT source, source_id, result AS text, (length(raw) - length(result))::INT AS removed,
       coalesce(length(result) > 5, false) AS long_enough
FROM (SELECT source, source_id, text AS raw, {clean_sql('text')} AS result FROM {source_rows_sql('text')})
WHERE source <> 'curated'
"""

DEDUPLICATED_SOURCES = (
    f"SELECT source, source_id, text, label, category FROM {DEDUPLICATED_ROWS}"
)

MERGED_CORPUS = f"""
SELECT 'corpus' AS source, row_id AS source_id, text, label, category FROM corpus
UNION ALL
SELECT source, source_id, text, label, category FROM {DEDUPLICATED_ROWS} ANTI JOIN corpus USING (text)
"""

PREPARATION_FUNNEL = f"""
WITH fates AS (
    SELECT given.source,
           CASE WHEN given.label IS NULL THEN 'unlabelled'
                WHEN given.text IS NULL OR length(given.text) < 6 THEN 'short'
                WHEN given.source <> winner.source THEN 'across'
                WHEN given.source_id <> winner.source_id THEN 'within'
                ELSE 'kept' END AS fate
    FROM {CLEANED_ROWS} AS given LEFT JOIN {DEDUPLICATED_ROWS} AS winner USING (text)
)
SELECT source, count(fate) AS rows_read,
       count(*) FILTER (fate = 'unlabelled') AS unlabelled,
       count(*) FILTER (fate = 'short') AS too_short,
       count(*) FILTER (fate = 'within') AS duplicate_within,
       count(*) FILTER (fate = 'across') AS duplicate_across,
       count(*) FILTER (fate = 'kept') AS kept
FROM {SOURCE_NAMES} LEFT JOIN fates USING (source)
GROUP BY source
"""

LABEL_CONFLICTS = f"""
WITH conflicts AS (
    SELECT text, count(*) FILTER (label = 1) AS scam_copies,
           count(*) FILTER (label = 0) AS legit_copies,
           list_select(['sms', 'email', 'url', 'curated'],
                       list_sort(list(DISTINCT source_rank + 1))) AS sources
    FROM {CANDIDATES}
    GROUP BY text
    HAVING count(DISTINCT label) = 2
)
SELECT conflicts.*, source AS kept_source, label AS kept_label
FROM conflicts JOIN {DEDUPLICATED_ROWS} USING (text)
"""

EXACT_CORPUS_SIZE = f"""
SELECT coalesce(source, 'all') AS source, count(*) AS candidate_rows,
       count(DISTINCT text) AS distinct_texts
FROM {CANDIDATES}
WHERE source_rank < 3
GROUP BY ROLLUP (source)
"""
