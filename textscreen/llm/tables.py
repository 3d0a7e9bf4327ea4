"""Corpus table schemas, and helpers for reading the tables and sanitising their text."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from pyspark.sql.types import StructType

from textscreen.sources.tables import open_table, table_path

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, toxic INT",
    "benchmark": "item_id BIGINT, text STRING",
    "embeddings": "vec_id BIGINT, embedding ARRAY<DOUBLE>",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a data directory and cast it to its declared schema."""
    schema = StructType.fromDDL(SCHEMAS[name])
    df = open_table(spark, table_path(data_dir, name), schema.names)
    return df.select([df[field.name].cast(field.dataType) for field in schema])


def sanitise_text(text: Column | str = "text") -> Column:
    """Convert a column to valid UTF-8 text, replacing nulls with empty strings."""
    text = col(text) if isinstance(text, str) else text
    return coalesce(make_valid_utf8(text.cast("string")), lit(""))
