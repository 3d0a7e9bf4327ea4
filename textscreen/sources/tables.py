"""The declared schemas of the tables in a data folder, and checked reads of other locations."""

from collections.abc import Iterable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, schema_of_variant_agg, try_parse_json
from pyspark.sql.types import StringType, StructField, StructType

from textscreen.errors import InputError
from textscreen.sources import csv_files
from textscreen.sources.files import HadoopPath, join_path

SCHEMAS = {
    "raw_sms": "sms_id BIGINT, sms STRING, label STRING",
    "raw_emails": "email_id BIGINT, text STRING, label INT",
    "raw_urls": "url_id BIGINT, url STRING, status STRING",
    "curated_examples": "example_id BIGINT, text STRING, label INT, category STRING",
    "corpus": "row_id BIGINT, text STRING, label INT, category STRING",
    "corpus_files": "file_id BIGINT, csv_text STRING",
    "inbox": (
        "message_id BIGINT, sender_id BIGINT, channel STRING, "
        "sent_at TIMESTAMP, received_at TIMESTAMP, text STRING"
    ),
    "eval_logits": (
        "run_id BIGINT, epoch INT, row_id BIGINT, label INT, "
        "logits ARRAY<DOUBLE>, logged_at TIMESTAMP"
    ),
    "saved_model": "token STRING, legit_weight DOUBLE, scam_weight DOUBLE",
    "epoch_checkpoints": "epoch INT, token STRING, legit_weight DOUBLE, scam_weight DOUBLE",
    "token_vocab": "token_id BIGINT, token STRING, embedding ARRAY<DOUBLE>",
    "head_layers": "layer INT, unit INT, weights ARRAY<DOUBLE>, bias DOUBLE",
}

SPARK_ERRORS = (PySparkException, Py4JJavaError)
FORMAT_BY_SUFFIX = {
    ".csv": "csv",
    ".json": "json",
    ".jsonl": "json",
    ".orc": "orc",
    ".txt": "text",
}
JSON_LINES_CHECKED = 1000


def table_path(data_dir: str, name: str) -> str:
    """Where a data folder keeps the named table."""
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of a data folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def write_table(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Store rows as Parquet in place of an earlier result, and return the stored copy."""
    HadoopPath(rows.sparkSession, path).require_replaceable()
    writer = rows.write.option("partitionOverwriteMode", "static")
    writer.parquet(path, mode="overwrite", partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def file_format(spark: SparkSession, path: str) -> str:
    """The format of a file, or of the files in a folder, by suffix; Parquet by default."""
    name = HadoopPath(spark, path).last_name("[!_.]*") or path
    suffix = "." + name.removesuffix(".gz").rpartition(".")[2]
    return FORMAT_BY_SUFFIX.get(suffix, "parquet")


def open_table(
    spark: SparkSession,
    path: str,
    columns: Iterable[str] = (),
    schema: str | None = None,
) -> DataFrame:
    """Open Parquet, ORC, JSON, CSV or text files and check that they have the given columns.

    No format is scanned to infer types. CSV fields are strings under their header's names, each
    line of a text file is a ``text``, and JSON is read by the declared ``schema``.
    """
    try:
        if not HadoopPath(spark, path).exists():
            raise InputError(f"{path} does not exist.")
        match file_format(spark, path):
            case "csv":
                rows = spark.read.options(**csv_files.READ_OPTIONS).csv(path)
            case "json":
                rows = spark.read.json(path, _resolve_json_schema(spark, path, schema))
            case "text":
                rows = spark.read.text(path).withColumnRenamed("value", "text")
            case kind:
                rows = spark.read.load(path, kind)
    except SPARK_ERRORS as error:
        raise InputError(f"Cannot read {path}: {summarise_error(error)}") from error
    return require_columns(rows, columns, path)


def _resolve_json_schema(
    spark: SparkSession, path: str, declared: str | None
) -> StructType:
    """The declared fields, or else all, that the first lines have.

    A declared schema alone would read a missing column, or a value of another type, as null and
    hide the problem. Fields are therefore read as strings, which callers cast as they do for CSV.
    Only numbers in place of a declared string stay numbers, as a label 1 is not the label '1'.
    """
    lines = spark.read.text(path).limit(JSON_LINES_CHECKED)
    records = lines.select(try_parse_json("value").alias("record"))
    fields = records.lateralJoin(spark.tvf.variant_explode(col("record").outer()))
    kinds = dict(fields.groupBy("key").agg(schema_of_variant_agg("value")).collect())
    if declared is None:
        return StructType([StructField(name, StringType()) for name in sorted(kinds)])
    schema = StructType()
    for field in (
        field for field in StructType.fromDDL(declared) if field.name in kinds
    ):
        if kinds[field.name].startswith(("ARRAY", "OBJECT")):
            raise InputError(f"In {path}, {field.name} does not hold single values.")
        is_number = kinds[field.name].startswith(("BIGINT", "DECIMAL", "DOUBLE"))
        stays_number = is_number and field.dataType == StringType()
        schema.add(field.name, "double" if stays_number else "string")
    return schema


def require_columns(rows: DataFrame, columns: Iterable[str], origin: str) -> DataFrame:
    """The same rows, if they have all the given columns."""
    missing = [column for column in columns if column not in rows.columns]
    if missing:
        raise InputError(f"{origin} has no column {', '.join(missing)}.")
    return rows


def summarise_error(error: Exception) -> str:
    """The first line of what Spark says about a failure."""
    message = str(error.java_exception if isinstance(error, Py4JJavaError) else error)
    return message.strip().partition("\n")[0]
