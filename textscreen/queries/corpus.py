"""Queries for profiling, splitting, importing and exporting the stored corpus."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from textscreen.operators import corpus_reports, splits
from textscreen.operators.corpus import deduplicate_texts, filter_non_null_text
from textscreen.operators.frames import repartition_if_small
from textscreen.operators.ordering import shuffle_rows
from textscreen.plans.prepare import import_csv_files
from textscreen.queries.inputs import examples
from textscreen.sources.csv_files import (
    CORPUS_COLUMNS,
    read_csv,
    unpack_files,
    write_csv,
)
from textscreen.sources.tables import SCHEMAS, read_table, write_table
from textscreen.sources.workspace import new_scratch_path


def corpus_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count corpus rows overall, by label, and by category and label."""
    return corpus_reports.count_corpus_rows(read_table(spark, data_dir, "corpus"))


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the first row regardless of label and counting ``copies``."""
    return deduplicate_texts(
        filter_non_null_text(read_table(spark, data_dir, "corpus")), [col("row_id")]
    )


def shuffle_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each corpus row a position in a reproducible random order."""
    return shuffle_rows(read_table(spark, data_dir, "corpus"), ["row_id"])


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the corpus 80/10/10, stratified by label, and write it partitioned by split."""
    split_df = splits.StratifiedSplit(examples(spark, data_dir)).rows
    stored_df = write_table(
        split_df, new_scratch_path(spark, "splits"), partition_by="split"
    )
    return stored_df.select("row_id", "label", "split")


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the test set of :func:`stratified_split` using only the corpus."""
    return splits.StratifiedSplit(examples(spark, data_dir)).part("test").drop("split")


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return legit and scam row counts for the training, validation and test splits."""
    return splits.split_sizes(examples(spark, data_dir))


def approx_stable_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split roughly 80/10/10, keeping each text's assignment stable as the corpus changes."""
    return splits.with_stable_split(examples(spark, data_dir)).select(
        "row_id", "label", "split"
    )


def corpus_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to CSV and read it back, dropping rows with a null text or label."""
    csv_dir = new_scratch_path(spark, "corpus-csv")
    write_csv(repartition_if_small(read_table(spark, data_dir, "corpus")), csv_dir)
    return read_csv(spark, csv_dir, SCHEMAS["corpus"]).dropna(subset=["text", "label"])


def load_corpus_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load training rows from archived CSV files, quarantining invalid records with a reason."""
    csv_dir = new_scratch_path(spark, "corpus-files")
    unpack_files(
        repartition_if_small(read_table(spark, data_dir, "corpus_files")), csv_dir
    )
    valid_df = import_csv_files(
        spark, csv_dir, new_scratch_path(spark, "records"), "file_id BIGINT"
    )
    return valid_df.select("file_id", *CORPUS_COLUMNS)
