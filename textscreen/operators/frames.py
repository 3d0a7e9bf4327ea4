"""General DataFrame helpers: unions, small literal tables, size checks and parallelism."""

import functools
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    octet_length,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from textscreen.sources.files import HadoopPath

BROADCAST_LIMIT_SETTING = "spark.textscreen.maxBroadcastBytes"
DEFAULT_BROADCAST_LIMIT = 128 << 20
# Memory overhead per string in a Python dictionary, excluding character data.
STRING_OVERHEAD_BYTES = 100
# Memory overhead per string in an Arrow array, which is just its offset.
ARROW_STRING_BYTES = 4
# Memory per numeric id in the hash table of a broadcast join.
BROADCAST_ID_BYTES = 64
SMALL_INPUT_BYTES = 1 << 30
COPIES_PER_BLOCK = 10_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching by name."""
    return functools.reduce(DataFrame.unionByName, dfs)


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Flatten a struct into top-level columns, replacing existing columns with the same names."""
    name = unique_column_name(rows, "record")
    rows = rows.withColumn(name, struct_col)
    fields = {field: col(name)[field] for field in rows.schema[name].dataType.names}
    return rows.withColumns(fields).drop(name)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def fill_missing_groups(counts_df: DataFrame, key: str, values: Sequence) -> DataFrame:
    """Return counts for each expected value of ``key``, filling missing groups with 0."""
    key_type = counts_df.schema[key].dataType.simpleString()
    expected_df = create_literal_df(
        counts_df.sparkSession, zip(values), f"{key} {key_type}"
    )
    return expected_df.join(counts_df, key, "left").fillna(0)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within the context. Lineage is kept, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the per-task memory limit for a broadcast lookup table, in bytes."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def collect_if_small(
    rows: DataFrame, max_bytes: int, string_overhead: int = STRING_OVERHEAD_BYTES
) -> pa.Table | None:
    """Estimate a DataFrame's size on the cluster and collect it only if within ``max_bytes``."""
    row_bytes = sum(
        _estimate_value_bytes(field, string_overhead) for field in rows.schema
    )
    total_bytes = rows.agg(F.sum(row_bytes)).collect()[0][0]
    return rows.toArrow() if (total_bytes or 0) <= max_bytes else None


def _estimate_value_bytes(field: StructField, string_overhead: int) -> Column:
    if isinstance(field.dataType, StringType):
        return string_overhead + coalesce(octet_length(field.name), lit(0))
    if isinstance(field.dataType, ArrayType):
        return 8 + 8 * coalesce(array_size(field.name), lit(0))
    return lit(8)


def repartition_if_small(
    rows: DataFrame, scan_df: DataFrame | None = None
) -> DataFrame:
    """Repartition a small input evenly across all cores before an expensive transformation.

    Each Parquet row group is read by one task, so an input with few row groups leaves most cores
    idle. Inputs that are large or have enough row groups are returned unchanged. For a streaming
    DataFrame, pass a batch read of the same files as ``scan_df``.
    """
    spark, scan_df = rows.sparkSession, scan_df or rows
    cores = spark.sparkContext.defaultParallelism
    if (
        scan_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        > SMALL_INPUT_BYTES
    ):
        return rows
    row_groups = sum(
        HadoopPath(spark, unquote(uri)).row_groups()
        for uri in scan_df.inputFiles()[:cores]
    )
    return rows.repartition(cores) if row_groups < cores else rows


def get_task_count(spark: SparkSession) -> int:
    """Return the larger of the session's shuffle partition count and default parallelism."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def with_content_id(rows: DataFrame, name: str) -> DataFrame:
    """Prepend a deterministic id hashed from each row's content and its index among duplicates.

    Duplicates are counted and then regenerated in blocks to avoid skew, so a heavily duplicated
    row is spread across tasks.
    """
    block_start = col("first_copy")
    copies = col("copies")
    block_end = least(block_start + COPIES_PER_BLOCK, copies) - 1
    counts_df = rows.groupBy(rows.columns).agg(count("*").alias("copies"))
    blocks_df = counts_df.withColumn(
        "first_copy", explode(sequence(lit(0), copies - 1, lit(COPIES_PER_BLOCK)))
    )
    return (
        blocks_df.repartition(*rows.columns, "first_copy")
        .withColumn("copy", explode(sequence(block_start, block_end)))
        .select(xxhash64(*rows.columns, "copy").alias(name), *rows.columns)
    )
