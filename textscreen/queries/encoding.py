"""Queries for encoding texts as model inputs and measuring truncation and padding overhead."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from textscreen.operators import encoding, padding
from textscreen.operators.corpus import filter_valid_examples, filter_non_null_text
from textscreen.operators.frames import repartition_if_small
from textscreen.operators.traffic import approximate_percentiles, deduplicate_messages
from textscreen.queries.inputs import read_deliveries, examples, load_vocabulary
from textscreen.sources.labelled import URL_SOURCE
from textscreen.sources.tables import read_table, write_table
from textscreen.sources.workspace import new_scratch_path

LENGTH_PERCENTILES = (50, 75, 90, 95, 99)


def _read_corpus_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        filter_non_null_text(read_table(spark, data_dir, "corpus"))
    )


def encode_subwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each corpus text as up to 256 token IDs from the pretrained subword vocabulary."""
    encoded_df = load_vocabulary(spark, data_dir).encode_subwords(
        _read_corpus_texts(spark, data_dir)
    )
    return encoded_df.select("row_id", "label", "input_ids", "truncated")


def encode_whole_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each corpus text as up to 256 token IDs, one per word, for word-level models."""
    encoded_df = load_vocabulary(spark, data_dir).encode_words(
        _read_corpus_texts(spark, data_dir)
    )
    return encoded_df.select("row_id", "label", "input_ids", "unknown_words")


def build_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a vocabulary from the corpus for use when no pretrained one is available."""
    return encoding.build_vocabulary(repartition_if_small(examples(spark, data_dir)))


def pad_to_longest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the labelled URLs, pad them to the longest sequence and add attention masks."""
    urls_df = repartition_if_small(
        filter_valid_examples(
            URL_SOURCE.unify(read_table(spark, data_dir, URL_SOURCE.table), rank=0)
        )
    )
    vocab = load_vocabulary(spark, data_dir)
    encoded_df = vocab.encode_subwords(urls_df.withColumnRenamed("source_id", "url_id"))
    return padding.pad_to_longest(
        encoded_df.select("url_id", "label", "input_ids"), vocab.pad_id
    )


def training_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus in batches of 16 texts, padding each batch to its longest sequence."""
    batches_df = padding.build_training_batches(
        examples(spark, data_dir), load_vocabulary(spark, data_dir)
    )
    return write_table(batches_df, new_scratch_path(spark, "batches"))


def padding_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the padding overhead for batch sizes of 16, 32 and the full corpus."""
    return padding.compute_padding_cost(
        repartition_if_small(examples(spark, data_dir)),
        load_vocabulary(spark, data_dir),
    )


def truncation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unknown subwords and truncation at the 256-token limit, by category and label."""
    examples_df = repartition_if_small(examples(spark, data_dir))
    return encoding.build_truncation_report(
        examples_df, load_vocabulary(spark, data_dir), ["category", "label"]
    )


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate token count percentiles of inbox messages before truncation, by channel."""
    token_counts_df = load_vocabulary(spark, data_dir).count_pieces(
        read_deliveries(spark, data_dir)
    )
    lengths_df = deduplicate_messages(
        token_counts_df, "channel", (col("pieces") + 2).alias("token_count")
    )
    return approximate_percentiles(
        lengths_df, "channel", "token_count", LENGTH_PERCENTILES
    )
