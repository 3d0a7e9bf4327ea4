"""Row numbers, running totals and top-k counts without moving all rows to a single partition.

Rows are range-partitioned into buckets by the sort key. Each bucket is ranked independently, then
offset by the totals of the preceding buckets, taken from a table with one row per bucket.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    desc,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    zeroifnull,
)

from textscreen.functions.randomness import key_bucket, random_key
from textscreen.operators.frames import get_task_count
from textscreen.settings import SEED
from textscreen.sources.workspace import materialize

# Many buckets per task balance the load; the cap limits the size of the broadcast offsets table.
BUCKETS_PER_TASK = 256
MAX_BUCKETS = 1 << 19
PRECEDING_ROWS_FRAME = (Window.unboundedPreceding, -1)


def shuffle_rows(df: DataFrame, id_cols: Sequence[str], seed: int = SEED) -> DataFrame:
    """Add ``shuffle_position``, a contiguous zero-based index in reproducible random order.

    ``id_cols`` must uniquely identify a row. Random keys are uniformly distributed, so the bucket
    boundaries are known in advance and the rows need only one shuffle.
    """
    key = random_key(seed, "shuffle", *id_cols)
    num_buckets = min(BUCKETS_PER_TASK * get_task_count(df.sparkSession), MAX_BUCKETS)
    bucketed = df.withColumn("bucket", key_bucket(key, num_buckets))
    offsets = _offsets(bucketed.groupBy("bucket").count(), ["count"])
    local_index = (
        row_number().over(Window.partitionBy("bucket").orderBy(key, *id_cols)) - 1
    )
    return (
        bucketed.withColumn("place", local_index)
        .join(broadcast(offsets), "bucket", "left")
        .select(
            *df.columns,
            (F.col("count_before") + F.col("place")).alias("shuffle_position"),
        )
    )


def with_row_index(df: DataFrame, order_col: str, output_col: str) -> DataFrame:
    """Add a contiguous zero-based row index ordered by ``order_col``, which must be unique."""
    bucketed = _sort_into_buckets(df, [order_col])
    bucket_stats = bucketed.groupBy("bucket").agg(
        count("*").alias("count"), F.min("serial").alias("first")
    )
    row_index = F.col("count_before") + F.col("serial") - F.col("first")
    joined = bucketed.join(broadcast(_offsets(bucket_stats, ["count"])), "bucket")
    return joined.select(*df.columns, row_index.alias(output_col))


def with_running_totals(
    df: DataFrame, groups: Sequence[str], order_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Add ``running_<col>`` for each value column: its inclusive cumulative sum within the group.

    ``order_col`` must be unique within a group, and the group columns must not be null.
    """
    bucketed = _sort_into_buckets(df, [*groups, order_col])
    keys = [*groups, "bucket"]
    totals = bucketed.groupBy(keys).agg(*(F.sum(col).alias(col) for col in value_cols))
    window = (
        Window.partitionBy(keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running = [
        (F.col(f"{col}_before") + F.sum(col).over(window)).alias(f"running_{col}")
        for col in value_cols
    ]
    return bucketed.join(_offsets(totals, value_cols, groups), keys).select(
        *df.columns, *running
    )


def top_k_by_count(counts: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` rows with the highest ``count``, breaking ties by ``token``.

    A plain top-k sends ``limit`` rows from every partition to one task. Computing the minimum
    qualifying count first, from the few distinct counts, filters out nearly all of those rows.
    """
    num_higher = F.sum("tokens").over(
        Window.orderBy(desc("count")).rowsBetween(*PRECEDING_ROWS_FRAME)
    )
    min_count = (
        counts.groupBy("count")
        .agg(count("*").alias("tokens"))
        .withColumn("higher", zeroifnull(num_higher))
        .where(F.col("higher") < limit)
        .agg(F.min("count"))
    )
    candidates = counts.where(F.col("count") >= min_count.scalar())
    return candidates.orderBy(desc("count"), "token").limit(limit)


def _sort_into_buckets(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Sort rows and add ``bucket`` (the partition id) and ``serial`` (consecutive within it).

    Spark resamples range boundaries on every sort, so the result is materialized before reuse.
    """
    position_cols = {
        "bucket": spark_partition_id(),
        "serial": monotonically_increasing_id(),
    }
    return materialize(df.orderBy(*order_cols).withColumns(position_cols))


def _offsets(
    totals: DataFrame, value_cols: Sequence[str], groups: Sequence[str] = ()
) -> DataFrame:
    """Replace each value column with ``<col>_before``, its sum over the preceding buckets."""
    window = (
        Window.partitionBy(*groups).orderBy("bucket").rowsBetween(*PRECEDING_ROWS_FRAME)
    )
    offset_cols = {
        f"{col}_before": zeroifnull(F.sum(col).over(window)) for col in value_cols
    }
    return totals.withColumns(offset_cols).drop(*value_cols)
