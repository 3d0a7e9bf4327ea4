"""Data directory readers shared by the query modules."""

from pyspark.sql import DataFrame, SparkSession

from textscreen.models.word_model import WordModel
from textscreen.operators.corpus import filter_valid_examples, filter_non_null_text
from textscreen.operators.encoding import Vocabulary
from textscreen.operators.frames import repartition_if_small
from textscreen.sources.tables import read_table


def examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read corpus rows with non-null text and a label of 0 or 1."""
    return filter_valid_examples(read_table(spark, data_dir, "corpus"))


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read inbox rows with non-null text, including redelivered messages."""
    return repartition_if_small(
        filter_non_null_text(read_table(spark, data_dir, "inbox"))
    )


def saved_model(spark: SparkSession, data_dir: str) -> WordModel:
    """Load the production word-weight model."""
    return WordModel(read_table(spark, data_dir, "saved_model"))


def load_vocabulary(spark: SparkSession, data_dir: str) -> Vocabulary:
    """Load the pretrained subword vocabulary."""
    return Vocabulary.from_table(read_table(spark, data_dir, "token_vocab"))
