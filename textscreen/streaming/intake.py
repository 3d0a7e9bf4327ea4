"""Streaming ingestion of labelled rows into a cleaned, deduplicated corpus."""

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from textscreen.operators.corpus import candidates
from textscreen.operators.frames import union_all
from textscreen.sources.corpus import intake_table
from textscreen.sources.labelled import Source
from textscreen.streaming.runner import (
    TriggerConfig,
    start_table_updates,
    read_file_stream,
)


def start_corpus_ingestion(
    spark: SparkSession,
    sources: Sequence[Source],
    output_path: str,
    trigger_config: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Start a query that upserts new rows from each source into the :func:`intake_table`.

    Static sources, such as the curated examples, are ingested in the first micro-batch.
    Duplicate texts are resolved by source, label and id, never by arrival order, so the query
    is stateless: an incoming row replaces a stored row only if it has higher priority.
    """
    stream_df = union_all(
        source.unify(
            read_file_stream(spark, source.path, source.schema, trigger_config), rank
        )
        for rank, source in enumerate(sources)
    )
    return start_table_updates(
        intake_table(spark, output_path), stream_df, candidates, trigger_config
    )
