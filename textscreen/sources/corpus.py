"""Read a stored corpus in any supported format."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64
from pyspark.sql.types import StringType

from textscreen.functions.labels import parse_label
from textscreen.operators.corpus import deduplicate
from textscreen.operators.frames import with_content_id
from textscreen.sources.stored_table import StoredTable
from textscreen.sources.tables import open_table
from textscreen.sources.workspace import materialize


def intake_table(spark: SparkSession, path: str) -> StoredTable:
    """Return a streaming corpus table, deduplicated by cleaned text as in batch preparation."""
    return StoredTable(spark, path, deduplicate)


def source_row_id() -> Column:
    """Derive a ``row_id`` by hashing ``source`` and ``source_id``."""
    return xxhash64("source", "source_id")


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """A corpus as ``row_id BIGINT, text STRING, label INT, category STRING``.

    It may be a table or CSV files with at least ``text`` and ``label``, or a table kept by the
    merge and intake jobs. Rows without a ``row_id`` get one from their origin or else their
    content, so that every job splits the same corpus in the same way.
    """
    df = _open_corpus(spark, path)
    if isinstance(df.schema["label"].dataType, StringType):
        label = parse_label(col("label"))
    else:
        label = col("label").try_cast("int")
    category = col("category") if "category" in df.columns else lit(None)
    content_columns = [
        col("text").cast("string"),
        label.alias("label"),
        category.cast("string").alias("category"),
    ]
    if "row_id" in df.columns:
        return df.select(col("row_id").cast("long"), *content_columns)
    if {"source", "source_id"} <= set(df.columns):
        return df.select(source_row_id().alias("row_id"), *content_columns)
    return materialize(with_content_id(df.select(content_columns), "row_id"))


def _open_corpus(spark: SparkSession, path: str) -> DataFrame:
    table = StoredTable(spark, path)
    if not table.exists():
        return open_table(spark, path, ["text", "label"])
    df = table.read()
    return intake_table(spark, path).read() if "source_rank" in df.columns else df
