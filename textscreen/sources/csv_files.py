"""Read and write corpus CSV files with RFC 4180 quoting, preserving text exactly."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_count, regexp_replace, when

from textscreen.functions.labels import parse_label
from textscreen.session import session_defaults
from textscreen.settings import LABELS
from textscreen.sources.files import HadoopPath

CORPUS_COLUMNS = ("text", "label", "category")

WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
READ_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    # The default is NUL, which makes the parser strip NULs from quoted fields.
    "charToEscapeQuoteEscaping": '"',
}

# raw_record is the corrupt record column, populated when a record has too few or too many fields.
RECORD_SCHEMA = "text STRING, label STRING, category STRING, raw_record STRING"
LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a directory of CSV files, overwriting any previous export."""
    HadoopPath(df.sparkSession, path).require_replaceable()
    df.write.options(**WRITE_OPTIONS).csv(path, mode="overwrite")


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV files with a declared schema; empty fields become null.

    Multiline CSV files are not splittable, so each is read by one task. Large corpora
    should be stored as many files, as produced by :func:`write_csv`.
    """
    return spark.read.options(**READ_OPTIONS).csv(path, schema)


def unpack_files(files_df: DataFrame, output_dir: str) -> None:
    """Write non-empty ``csv_text`` values as text files partitioned by ``file_id``."""
    non_empty_df = files_df.where(col("csv_text") != "").select("file_id", "csv_text")
    non_empty_df.write.partitionBy("file_id").text(output_dir)


def read_corpus_records(
    spark: SparkSession, input_dir: str, partition_schema: str = ""
) -> DataFrame:
    """Every record of a folder of ``text,label,category`` files, typed and checked.

    ``problem`` says why a record cannot be trained on, and is null if it can. ``file`` names
    where it came from. ``partitions`` declares the columns that subfolder names carry.
    """
    schema = (
        f"{RECORD_SCHEMA}, {partition_schema}" if partition_schema else RECORD_SCHEMA
    )
    reader = spark.read.options(**READ_OPTIONS, columnNameOfCorruptRecord="raw_record")
    # Cap partition discovery parallelism; Spark would otherwise start one task per subdirectory.
    listing_parallelism = 4 * spark.sparkContext.defaultParallelism
    with session_defaults(spark, {LISTING_TASKS_SETTING: listing_parallelism}):
        parsed_df = reader.csv(input_dir, schema)
    records_df = parsed_df.withColumns(
        {
            "file": col("_metadata.file_path"),
            "raw_label": col("label"),
            "label": parse_label(col("label")),
        }
    )
    validation_error = (
        when(_count_fields(col("raw_record")) > len(CORPUS_COLUMNS), "too many fields")
        .when(col("text").isNull(), "no text")
        .when(col("raw_label").isNull(), "no label")
        .when(
            col("label").isNull() | ~col("label").isin(*LABELS), "label is not 0 or 1"
        )
    )
    return records_df.withColumn("problem", validation_error)


def _count_fields(record: Column) -> Column:
    unquoted = regexp_replace(record, '"[^"]*"', "")
    return regexp_count(unquoted, lit(",")) + 1
