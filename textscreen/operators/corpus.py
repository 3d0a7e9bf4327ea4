"""Build a corpus from unified source rows: filtering, cleaning and keep-first deduplication."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, struct, when

from textscreen.functions.text import clean, has_min_length
from textscreen.operators.frames import repartition_if_small
from textscreen.settings import LABELS


def labelled(df: DataFrame) -> DataFrame:
    """Return rows whose label is 0 or 1."""
    return df.where(col("label").isin(*LABELS))


def filter_non_null_text(df: DataFrame) -> DataFrame:
    """Return rows with non-null text."""
    return df.where(col("text").isNotNull())


def filter_valid_examples(df: DataFrame) -> DataFrame:
    """Return rows with a valid label and non-null text, for training or evaluation."""
    return filter_non_null_text(labelled(df))


def with_cleaned_text(df: DataFrame) -> DataFrame:
    """Replace the ``text`` column with its cleaned value."""
    return df.withColumn("text", clean("text"))


def candidates(source_rows: DataFrame) -> DataFrame:
    """Clean the labelled rows and keep those that still meet the minimum text length."""
    # Filter with explode: predicate pushdown on a plain filter would evaluate the cleaning twice.
    filtered_text = explode(when(has_min_length("text"), array("text")))
    return with_cleaned_text(repartition_if_small(labelled(source_rows))).withColumn(
        "text", filtered_text
    )


def first_by_precedence(precedence: Sequence[Column], columns: Sequence[str]) -> Column:
    """Build an aggregate returning a struct with ``columns`` of the first row by ``precedence``."""
    sort_keys = [
        key.alias(f"precedence_{index}") for index, key in enumerate(precedence)
    ]
    return F.min(struct(*sort_keys, *columns))


def source_precedence() -> list[Column]:
    """Return deduplication sort keys: earliest source, then scam before legit, then lowest id."""
    return [col("source_rank"), -col("label"), col("source_id")]


def deduplicate_texts(
    df: DataFrame, precedence: Sequence[Column], within: Sequence[str] = ()
) -> DataFrame:
    """Keep the first row by ``precedence`` for each exact text and add a ``copies`` count.

    Partial aggregation before the shuffle avoids skew from heavily duplicated texts, such as mass
    mailings. ``within`` lists additional columns to include in the deduplication key.
    """
    keys = ["text", *within]
    value_columns = [column for column in df.columns if column not in keys]
    grouped_df = df.groupBy(keys).agg(
        first_by_precedence(precedence, value_columns).alias("kept"),
        count("*").alias("copies"),
    )
    columns = [column if column in keys else f"kept.{column}" for column in df.columns]
    return grouped_df.select(*columns, "copies")


def deduplicate(candidate_rows: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Deduplicate cleaned source rows by text, keeping the first by :func:`source_precedence`."""
    return deduplicate_texts(candidate_rows, source_precedence(), within).drop("copies")


def filter_new_texts(distinct_df: DataFrame, corpus: DataFrame) -> DataFrame:
    """Return rows whose text is not already in the corpus."""
    return distinct_df.join(corpus.select("text").distinct(), "text", "left_anti")
