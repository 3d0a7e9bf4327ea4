"""Helpers for file streams, streaming deduplication and exactly-once micro-batch writes."""

import json
import posixpath
from collections.abc import Callable, Iterator, Sequence
from contextlib import nullcontext
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from textscreen.errors import ConfigurationError, InputError
from textscreen.operators.frames import cached
from textscreen.session import get_local_settings, session_defaults
from textscreen.sources.files import HadoopPath, join_path
from textscreen.sources.stored_table import StoredTable

BATCH_BYTES_PER_CORE = 256 << 20
# By default, Spark ignores incoming files that are more than a week older than the newest file.
MAX_FILE_AGE = "10000d"

# Deduplication state outgrows the heap, so use RocksDB unless the session overrides it.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval and micro-batch size limit for a file stream.

    Attributes:
        interval: Processing-time trigger interval, such as '30 seconds'. If unset, the query
            processes all available files and stops.
        files_per_batch: Maximum number of files per micro-batch. By default, batches have a byte
            limit proportional to the number of cores.
    """

    interval: str | None = None
    files_per_batch: int | None = None


def read_file_stream(
    spark: SparkSession, path: str, schema: str, trigger_config: TriggerConfig
) -> DataFrame:
    """Read a folder of Parquet files, or a single Parquet file, as a streaming DataFrame."""
    reader = spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE)
    if trigger_config.files_per_batch:
        reader.option("maxFilesPerTrigger", trigger_config.files_per_batch)
    else:
        num_cores = spark.sparkContext.defaultParallelism
        reader.option("maxBytesPerTrigger", num_cores * BATCH_BYTES_PER_CORE)
    source_path = HadoopPath(spark, path)
    if not source_path.exists():
        raise InputError(f"There is no folder {path} to watch.")
    if source_path.is_file():
        # The streaming file source requires a folder or a glob pattern.
        folder, filename = posixpath.split(path)
        path = join_path(folder, f"{{{filename}}}")
    return reader.parquet(path)


def deduplicate_stream(stream_df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Deduplicate a stream on ``key_columns``, regardless of how late duplicates arrive.

    Redeliveries can be arbitrarily late, so state must not be expired by a watermark. Spark's
    stateful operator does no map-side combine before its shuffle, so each Arrow batch is
    deduplicated first to keep a hot key from overloading a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(
                ~batch.select(key_columns).to_pandas().duplicated().to_numpy()
            )

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        list(key_columns)
    )


def start_table_updates(
    table: StoredTable,
    stream_df: DataFrame,
    build_updates: Callable[[DataFrame], DataFrame],
    trigger_config: TriggerConfig,
    cache_batches: bool = False,
) -> StreamingQuery:
    """Start a query that writes the output of ``build_updates`` for each micro-batch to a table.

    Each commit records the query id and batch id, so writes are idempotent when Spark replays a
    batch after a failure. The checkpoint is stored in the table's folder; if it is lost, writes
    from the new query are rejected. Set ``cache_batches`` if ``build_updates`` reads a batch
    more than once.
    """
    spark = stream_df.sparkSession
    checkpoint_path = join_path(table.path, "_stream")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = json.loads(
            HadoopPath(spark, join_path(checkpoint_path, "metadata")).read_bytes()
        )["id"]
        if table.stream_id not in (None, stream_id) or batch_id < table.last_batch:
            raise ConfigurationError(
                f"{table.path} has lost the progress of its stream."
            )
        if batch_id == table.last_batch:
            # An already committed batch must still run so that its keys reach the state store.
            batch_df.write.format("noop").mode("append").save()
            return
        with cached(batch_df) if cache_batches else nullcontext():
            table.add(build_updates(batch_df), batch_id, stream_id)

    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(write_batch).trigger(**trigger)
    # A streaming query copies the session configuration when it starts.
    with session_defaults(spark, STATE_SETTINGS | get_local_settings(spark)):
        return writer.start(checkpointLocation=checkpoint_path)
