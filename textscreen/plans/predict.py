"""Run batch inference on raw messages, and upsert stored verdicts when the model changes."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when

from textscreen.functions import verdicts
from textscreen.models.base import Model
from textscreen.models.loading import load_model
from textscreen.operators.corpus import filter_non_null_text
from textscreen.operators.frames import create_literal_df, repartition_if_small
from textscreen.operators.traffic import deduplicate_messages
from textscreen.sources.stored_table import StoredTable
from textscreen.sources.tables import open_table, write_table

log = logging.getLogger(__name__)


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Read ``message_id`` (any type) and ``text`` (cast to string) from a message table."""
    df = open_table(spark, path, ["message_id", "text"])
    return df.select("message_id", col("text").cast("string"))


def predict(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    output_path: str,
    text_column: str = "text",
    copied: Sequence[str] | None = None,
) -> DataFrame:
    """Write and return a table with each text's verdict, confidence and both class probabilities.

    Texts are scored as is, without the cleaning applied to training data. Only ``text_column`` is
    required. Each input row produces one output row with the ``copied`` columns passed through,
    by default all columns that the prediction does not overwrite. If the input has a
    ``message_id``, the default is instead one row per message, with only that ID passed through.

    Raises:
        ModelNotFoundError: If the model does not exist. Raised before any processing starts.
    """
    model = load_model(spark, model_path)
    input_df = open_table(spark, input_path, [text_column, *(copied or ())])
    deduplicate_by_id = copied is None and "message_id" in input_df.columns
    copied = (
        ["message_id"]
        if deduplicate_by_id
        else input_df.columns if copied is None else copied
    )
    # Nest the passthrough columns in a struct to avoid name collisions with the scoring columns.
    passthrough_struct = struct(*(input_df[f"`{name}`"] for name in copied)).alias(
        "own"
    )
    texts_df = input_df.select(
        passthrough_struct, input_df[f"`{text_column}`"].cast("string").alias("text")
    )
    scored_df = model.score(repartition_if_small(texts_df))
    verdict_cols = verdicts.verdict_columns(col("margin"), model.label_names)
    if deduplicate_by_id:
        messages_df = deduplicate_messages(
            scored_df.select("own.*", "margin"), "margin"
        )
        result_df = messages_df.select("message_id", *verdict_cols)
    else:
        verdict_col_names = scored_df.select(verdict_cols).columns
        passthrough_cols = [
            col("own")[name].alias(name)
            for name in copied
            if name.lower() not in verdict_col_names
        ]
        result_df = scored_df.select(*passthrough_cols, *verdict_cols)
    predictions_df = write_table(result_df, output_path)
    log.info("Predictions stored at %s", output_path)
    return predictions_df


def predict_scam_probabilities(model: Model, messages_df: DataFrame) -> DataFrame:
    """Return the unrounded ``scam_probability`` and ``label`` of each message with non-null text."""
    margin = col("margin")
    return deduplicate_messages(
        model.score(filter_non_null_text(messages_df)), margin
    ).select(
        "message_id",
        verdicts.scam_probability(margin).alias("scam_probability"),
        verdicts.verdict(margin, model.label_names).alias("label"),
    )


def build_verdict_report(
    model: Model, messages_df: DataFrame, captions: Sequence[str] = verdicts.CAPTIONS
) -> DataFrame:
    """Return a human-readable result for each message with non-null text."""
    preview = verdicts.preview(col("text")).alias("preview")
    scored_df = deduplicate_messages(
        model.score(filter_non_null_text(messages_df)), preview, "margin"
    )
    report_cols = verdicts.report_columns(col("margin"), captions)
    return scored_df.select("message_id", "preview", *report_cols)


def screen_texts(
    spark: SparkSession, model_path: str, texts: Sequence[str]
) -> DataFrame:
    """Run :func:`build_verdict_report` on a few ad hoc texts, preserving input order."""
    messages_df = create_literal_df(
        spark, enumerate(texts), "message_id BIGINT, text STRING"
    )
    return build_verdict_report(load_model(spark, model_path), messages_df).orderBy(
        "message_id"
    )


def upsert_verdicts(
    model: Model, version: str, messages_df: DataFrame, table_path: str
) -> DataFrame:
    """Upsert the messages' verdicts into a stored table, and return the table.

    Each row records its ``model_version`` and the ``previous_label`` from an earlier version.
    The upsert is atomic and idempotent.
    """
    updates_df = predict_scam_probabilities(model, messages_df).select(
        "message_id",
        "label",
        verdicts.round_probability(col("scam_probability")).alias("scam_probability"),
        lit(version).alias("model_version"),
    )
    table = StoredTable(messages_df.sparkSession, table_path)
    if table.exists():
        table.replace(_merge_verdicts(table.read(), updates_df))
    else:
        table.replace(updates_df.withColumn("previous_label", lit(None).cast("string")))
    return table.read()


def _merge_verdicts(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    merged_cols = [
        coalesce(updates_df[name], existing_df[name]).alias(name)
        for name in updates_df.columns[1:]
    ]
    version_changed = existing_df["model_version"] != updates_df["model_version"]
    previous_label = when(version_changed, existing_df["label"]).otherwise(
        existing_df["previous_label"]
    )
    joined_df = existing_df.join(updates_df, "message_id", "full")
    return joined_df.select(
        "message_id", *merged_cols, previous_label.alias("previous_label")
    )
