"""Synthetic documents for the operator tests."""

import random

from pyspark.sql.functions import lit

from textscreen.operators.frames import create_literal_df

DOCS_SCHEMA = "doc_id BIGINT, text STRING"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "?!... --",
    "\x00",
    "\U0001f600 \u4e2d\u6587 e\u0301",
    "NULL",
]
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    record salt copy key part count node digest weight tile content original name host verdict
    trust shard slot run curve_index ids matches toxicity lang_pred Score a.b size rows whole kept
""".split()


def make_documents(spark, texts):
    """Create documents with IDs from 0, plus extra columns to expose column name collisions."""
    return with_clashing_columns(
        create_literal_df(spark, enumerate(texts), DOCS_SCHEMA)
    )


def with_clashing_columns(rows):
    return rows.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def generate_text(seed, num_words, alphabet="abcdefghijklmnopqrstuvwxyz"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def collect_by_id(df, id_column="doc_id"):
    return {row[id_column]: row for row in df.collect()}
