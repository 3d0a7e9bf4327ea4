"""Streaming validation metrics, updated incrementally as training runs log their outputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from textscreen.functions.confusion import CELLS, cell_counts, metric_columns
from textscreen.operators.runs import EVALUATION_KEY, OUTPUT_KEY, valid
from textscreen.sources.stored_table import StoredTable
from textscreen.sources.tables import SCHEMAS
from textscreen.streaming.runner import (
    TriggerConfig,
    deduplicate_stream,
    start_table_updates,
    read_file_stream,
)


def metrics_table(spark: SparkSession, path: str) -> StoredTable:
    """Open the table of running confusion matrix counts, accuracy and F1 per run and epoch."""

    def aggregate_metrics(counts_df: DataFrame) -> DataFrame:
        totals_df = counts_df.groupBy(*EVALUATION_KEY).agg(
            *(F.sum(cell).alias(cell) for cell in CELLS),
            F.max("last_logged_at").alias("last_logged_at"),
        )
        metrics = metric_columns("accuracy", "f1")
        return totals_df.select(*EVALUATION_KEY, *CELLS, *metrics, "last_logged_at")

    return StoredTable(spark, path, aggregate_metrics)


def start_validation_metrics(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    trigger_config: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Start updating the :func:`metrics_table`, counting late outputs and dropping duplicates."""

    def compute_confusion_counts(batch_df: DataFrame) -> DataFrame:
        last_logged_at = F.max("logged_at").alias("last_logged_at")
        return batch_df.groupBy(*EVALUATION_KEY).agg(*cell_counts(), last_logged_at)

    logits_df = read_file_stream(
        spark, input_path, SCHEMAS["eval_logits"], trigger_config
    )
    deduplicated_df = deduplicate_stream(valid(logits_df), OUTPUT_KEY)
    return start_table_updates(
        metrics_table(spark, output_path),
        deduplicated_df,
        compute_confusion_counts,
        trigger_config,
    )
