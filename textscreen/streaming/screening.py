"""Streaming message screening jobs: verdicts, hourly counts and a register of scam texts.

Each job loads its model once, before the query starts, and has a function that opens its output
table, used by both the job and downstream readers.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from textscreen.functions.text import is_blank, strip
from textscreen.functions.times import utc_hour
from textscreen.functions.verdicts import (
    round_probability,
    scam_probability,
    verdict_columns,
)
from textscreen.models.base import Model
from textscreen.models.loading import load_model
from textscreen.operators.frames import repartition_if_small
from textscreen.operators.traffic import verdict_count_aggs
from textscreen.sources.stored_table import StoredTable
from textscreen.sources.tables import SCHEMAS
from textscreen.streaming.runner import (
    TriggerConfig,
    deduplicate_stream,
    start_table_updates,
    read_file_stream,
)

Transform = Callable[[DataFrame], DataFrame]


def prediction_table(spark: SparkSession, path: str) -> StoredTable:
    """Open the prediction table, which has one record per message."""
    return StoredTable(spark, path)


def start_predictions(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    output_path: str,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Append a verdict to the :func:`prediction_table` for each new non-blank message."""
    model = load_model(spark, model_path)

    def score_messages(messages_df: DataFrame) -> DataFrame:
        return model.score(messages_df.where(~is_blank("text"))).select(
            "message_id", "margin"
        )

    def build_verdicts(scored_df: DataFrame) -> DataFrame:
        return scored_df.select(
            "message_id", *verdict_columns(col("margin"), model.label_names)
        )

    input_df = _read_input_stream(spark, input_path, pace)
    return _start_screening_query(
        input_df,
        model,
        score_messages,
        build_verdicts,
        prediction_table(spark, output_path),
        pace,
    )


def hourly_table(spark: SparkSession, path: str) -> StoredTable:
    """Open the table of scam and legit message counts by UTC hour sent and channel."""

    def sum_counts(counts_df: DataFrame) -> DataFrame:
        sum_exprs = [
            F.sum(name).alias(name) for name in ("scam_messages", "legit_messages")
        ]
        return counts_df.groupBy("hour_start", "channel").agg(*sum_exprs)

    return StoredTable(spark, path, sum_counts)


def start_hourly_verdicts(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    output_path: str,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Start updating the :func:`hourly_table`. There is no watermark, so late data is counted."""
    model = load_model(spark, model_path)

    def score_messages(messages_df: DataFrame) -> DataFrame:
        scored_df = model.score(messages_df.dropna(subset=["text", "sent_at"]))
        return scored_df.select("message_id", "sent_at", "channel", "margin")

    def count_verdicts(scored_df: DataFrame) -> DataFrame:
        hour_start = utc_hour("sent_at").alias("hour_start")
        return scored_df.groupBy(hour_start, "channel").agg(*verdict_count_aggs())

    input_df = _read_input_stream(spark, input_path, pace)
    return _start_screening_query(
        input_df,
        model,
        score_messages,
        count_verdicts,
        hourly_table(spark, output_path),
        pace,
    )


def scam_register(spark: SparkSession, path: str) -> StoredTable:
    """Open the table of scam probability, count and first/last received time per flagged text."""

    def aggregate_by_text(entries_df: DataFrame) -> DataFrame:
        return entries_df.groupBy("text").agg(
            F.max("scam_probability").alias("scam_probability"),
            F.sum("messages").alias("messages"),
            F.min("first_received_at").alias("first_received_at"),
            F.max("last_received_at").alias("last_received_at"),
        )

    return StoredTable(spark, path, aggregate_by_text)


def start_scam_register(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    output_path: str,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Start updating the :func:`scam_register`, so that a mass mailing needs only one review."""
    model = load_model(spark, model_path)

    def detect_scams(messages_df: DataFrame) -> DataFrame:
        flagged_df = model.score(messages_df.where(~is_blank("text"))).where(
            col("margin") > 0
        )
        return flagged_df.select("message_id", "text", "received_at", "margin")

    def build_entries(flagged_df: DataFrame) -> DataFrame:
        return flagged_df.select(
            strip("text").alias("text"),
            round_probability(scam_probability(col("margin"))).alias(
                "scam_probability"
            ),
            lit(1).alias("messages"),
            col("received_at").alias("first_received_at"),
            col("received_at").alias("last_received_at"),
        )

    input_df = _read_input_stream(spark, input_path, pace)
    return _start_screening_query(
        input_df,
        model,
        detect_scams,
        build_entries,
        scam_register(spark, output_path),
        pace,
    )


def _read_input_stream(
    spark: SparkSession, path: str, pace: TriggerConfig
) -> DataFrame:
    input_df = read_file_stream(spark, path, SCHEMAS["inbox"], pace)
    if pace.interval:
        return input_df
    return repartition_if_small(
        input_df, spark.read.schema(input_df.schema).parquet(path)
    )


def _start_screening_query(
    input_df: DataFrame,
    model: Model,
    score_messages: Transform,
    build_updates: Transform,
    table: StoredTable,
    pace: TriggerConfig,
) -> StreamingQuery:
    """Start a query that scores and deduplicates messages and writes the updates to the table.

    Scoring first greatly reduces the data shuffled for deduplication. Models that require joins
    cannot score the stream directly, so they score each deduplicated micro-batch instead.
    """
    if model.scores_streams:
        return start_table_updates(
            table,
            deduplicate_stream(score_messages(input_df), ["message_id"]),
            build_updates,
            pace,
        )
    deduplicated_df = deduplicate_stream(input_df, ["message_id"])
    return start_table_updates(
        table,
        deduplicated_df,
        lambda batch_df: build_updates(score_messages(batch_df)),
        pace,
        cache_batches=True,
    )
