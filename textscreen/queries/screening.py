"""Queries for batch and streaming inference on the inbox, and for reporting on the verdicts."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from textscreen.functions.times import utc_date
from textscreen.functions.verdicts import scam_probability, verdict
from textscreen.models.network import NetworkModel, SubwordEmbeddings
from textscreen.models.word_model import WordModel
from textscreen.operators import traffic
from textscreen.operators.corpus import filter_non_null_text
from textscreen.operators.frames import repartition_if_small
from textscreen.plans import predict
from textscreen.plans.end_to_end import run_all
from textscreen.queries.inputs import read_deliveries, saved_model
from textscreen.sources.labelled import get_all_sources
from textscreen.sources.tables import read_table, table_path
from textscreen.sources.workspace import new_scratch_path
from textscreen.streaming import screening

PROBABILITY_PERCENTILES = (5, 25, 50, 75, 95)


def _get_inbox_and_model_paths(data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, "inbox"), table_path(data_dir, "saved_model")


def predict_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the saved model's verdict, confidence and probabilities for every message."""
    return predict.predict(
        spark,
        *_get_inbox_and_model_paths(data_dir),
        new_scratch_path(spark, "predictions"),
    )


def screen_plain_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each raw URL with the saved model's verdict, omitting the source ID and label."""
    urls_path = table_path(data_dir, "raw_urls")
    model_path = table_path(data_dir, "saved_model")
    output_path = new_scratch_path(spark, "predictions")
    return predict.predict(
        spark, urls_path, model_path, output_path, text_column="url", copied=["url"]
    )


def verdict_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each message's preview, caption, confidence and class probabilities for display."""
    return predict.build_verdict_report(
        saved_model(spark, data_dir), read_deliveries(spark, data_dir)
    )


def score_with_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the inbox using the stored subword embeddings and classification head."""
    embeddings = SubwordEmbeddings(read_table(spark, data_dir, "token_vocab"))
    model = NetworkModel(embeddings, read_table(spark, data_dir, "head_layers"))
    return predict.predict_scam_probabilities(model, read_deliveries(spark, data_dir))


def sources_to_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare, train, evaluate and predict in one restartable job."""
    inbox_path = table_path(data_dir, "inbox")
    return run_all(
        spark,
        get_all_sources(data_dir),
        inbox_path,
        new_scratch_path(spark, "all-stages"),
    )


def rescore_after_model_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write saved-model verdicts for all but the last day, then upsert the latest checkpoint's."""
    checkpoints_df = read_table(spark, data_dir, "epoch_checkpoints")
    latest_epoch = checkpoints_df.agg(F.max("epoch")).collect()[0][0]
    new_model = WordModel(checkpoints_df.where(col("epoch") == latest_epoch))
    latest_date = (
        read_table(spark, data_dir, "inbox")
        .agg(utc_date(F.max("received_at")))
        .scalar()
    )
    messages_df = read_deliveries(spark, data_dir)
    target_path = new_scratch_path(spark, "verdicts")

    historical_df = messages_df.where(utc_date("received_at") < latest_date)
    predict.upsert_verdicts(
        saved_model(spark, data_dir), "saved", historical_df, target_path
    )
    updated_df = predict.upsert_verdicts(
        new_model, f"epoch {latest_epoch}", messages_df, target_path
    )
    return updated_df.drop("model_version")


def daily_verdict_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scam, legit and unscored message counts and mean confidence by day and channel."""
    inbox_df = repartition_if_small(read_table(spark, data_dir, "inbox"))
    return traffic.count_daily_verdicts(saved_model(spark, data_dir).score(inbox_df))


def sender_scam_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate verdicts by non-null sender ID to identify the sources of flagged messages."""
    messages_df = read_deliveries(spark, data_dir).where(col("sender_id").isNotNull())
    return traffic.sender_scam_rates(saved_model(spark, data_dir).score(messages_df))


def cleaning_effect_on_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count verdicts per channel that would change if inbox texts were truncated and cleaned."""
    variants_df = traffic.with_preprocessed_variants(read_deliveries(spark, data_dir))
    return traffic.measure_cleaning_effect(
        saved_model(spark, data_dir).score(variants_df)
    )


def approx_frequent_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return texts sent in bulk with their estimated message counts and verdicts."""
    frequent_texts_df = traffic.bulk_texts(
        filter_non_null_text(read_table(spark, data_dir, "inbox"))
    )
    scored_df = saved_model(spark, data_dir).score(frequent_texts_df)
    return scored_df.select("text", "messages", verdict(col("margin")).alias("label"))


def approx_probability_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily scam probability percentiles to detect drift without labels."""
    messages_df = traffic.deduplicate_messages(
        saved_model(spark, data_dir).score(read_deliveries(spark, data_dir)),
        utc_date("received_at").alias("received_date"),
        scam_probability(col("margin")).alias("scam_probability"),
    )
    return traffic.approximate_percentiles(
        messages_df, "received_date", "scam_probability", PROBABILITY_PERCENTILES
    )


def _run_stream(
    spark: SparkSession, data_dir: str, start: Callable, table: Callable
) -> DataFrame:
    output_path = new_scratch_path(spark, "stream")
    start(spark, *_get_inbox_and_model_paths(data_dir), output_path).awaitTermination()
    return table(spark, output_path).read()


def stream_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the inbox as a stream, skipping blank texts, and return the stored verdicts."""
    return _run_stream(
        spark, data_dir, screening.start_predictions, screening.prediction_table
    )


def stream_hourly_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the inbox as a stream and return hourly verdict counts by channel."""
    return _run_stream(
        spark, data_dir, screening.start_hourly_verdicts, screening.hourly_table
    )


def stream_scam_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the inbox as a stream and return the table of texts flagged as scams."""
    return _run_stream(
        spark, data_dir, screening.start_scam_register, screening.scam_register
    )
