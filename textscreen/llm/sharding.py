"""Hilbert-curve sharding, so that a filter on any clustering column can skip most files.

Each dimension is quantised by exact rank, and the resulting cells are indexed along the curve.
Rows in curve order are split into shards of equal row count, then into runs of equal size, one per
file. Boundaries are computed from a narrow projection, so full rows are shuffled only once.
"""

import functools
import math
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    call_function,
    col,
    count,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
    xxhash64,
    zeroifnull,
)

from textscreen.errors import ConfigurationError
from textscreen.llm.ragged import struct_array
from textscreen.operators.frames import (
    get_task_count,
    unique_column_name,
    with_struct_fields,
)
from textscreen.operators.ordering import with_running_totals
from textscreen.operators.skew import split_hot_keys
from textscreen.session import run_concurrently
from textscreen.sources.files import join_path
from textscreen.sources.workspace import materialize

MANIFEST_FOLDER = "manifest"
ROWS_FOLDER = "rows"
MAX_BITS = 16
SORT_KEY = np.dtype([("curve_index", np.int64), ("tie", np.int64)])

BoundingBox = Mapping[str, tuple]


def hilbert_index(cells: Sequence[np.ndarray], bits: int) -> np.ndarray:
    """Return each point's Hilbert index, given one coordinate array per axis (Skilling, 2004)."""
    axes = [axis.astype(np.int64) for axis in cells]
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level & 1).astype(bool)
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axis ^= swap_mask
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
    index = np.zeros_like(axes[0])
    for level in reversed(range(bits)):
        for axis in axes:
            # The interleaved bits form a Gray code: XOR each with the previous decoded bit.
            index = index << 1 | (index ^ axis >> level) & 1
    return index


def assign_shards(
    rows: DataFrame,
    dimensions: Sequence[str],
    n_shards: int,
    id_column: str = "doc_id",
    bits: int = 8,
    size: Column | str | None = None,
    file_size: int = 100_000,
) -> DataFrame:
    """Add ``curve_index``, ``shard``, ``slot`` (0-based index in the shard) and ``run`` (file id).

    Shard row counts differ by at most one. A run exceeds ``file_size`` by at most one row, where
    each row counts as its ``size``, or as 1 if ``size`` is below 1, null or omitted.

    Dimensions can have any orderable atomic type, and nulls sort first. Rows within a cell are
    ordered by a hash of their id, so a skewed cell can be split like any other range. Rows with
    duplicate or null ids are distinguished by input position: each gets a unique slot, and the
    shard and run size guarantees hold regardless of how many there are.
    """
    if (
        n_shards < 1
        or not dimensions
        or not 1 <= bits <= min(MAX_BITS, 63 // len(dimensions))
    ):
        raise ConfigurationError(
            "Give a shard, a dimension, and bits that fit a 63-bit index."
        )
    size = greatest(lit(1) if size is None else size, lit(1)).cast("long")
    tie_column = unique_column_name(rows, "tie")
    (total, total_size), tie_broken = run_concurrently(
        rows.sparkSession,
        rows.agg(count("*"), zeroifnull(F.sum(size))).first,
        functools.partial(_with_tie_break, rows, id_column, tie_column),
    )
    run_size = max(
        1, min(file_size, math.ceil(total_size / get_task_count(rows.sparkSession)))
    )
    keyed = tie_broken.withColumn(
        "curve_index", _curve_index(rows, dimensions, bits, total)
    )
    key = struct("curve_index", col(tie_column).alias("tie"))
    keys = keyed.select(key.alias("key"), size.alias("size"))
    boundaries, starts = _compute_run_boundaries(keys, total, n_shards, run_size)
    first_runs = (
        np.searchsorted(starts, np.arange(n_shards) * total // n_shards, "right") - 1
    )

    @arrow_udf("run INT, shard INT, slot BIGINT")
    def find_run(curve_index: pa.Array, tie_breakers: pa.Array) -> pa.Array:
        run = (
            np.searchsorted(
                boundaries, _sort_keys(curve_index, tie_breakers), "right"
            ).astype(np.int32)
            - 1
        )
        shard = np.searchsorted(first_runs, run, "right").astype(np.int32) - 1
        return struct_array(
            run=run, shard=shard, slot=starts[run] - starts[first_runs[shard]]
        )

    run_window = Window.partitionBy("shard", "run").orderBy("curve_index", tie_column)
    return (
        with_struct_fields(keyed, find_run("curve_index", tie_column))
        .repartitionById(max(len(boundaries), 1), "run")
        .withColumn("slot", col("slot") + row_number().over(run_window) - 1)
        .drop(tie_column)
    )


def write_shards(sharded: DataFrame, path: str, dimensions: Sequence[str]) -> None:
    """Write the output of :func:`assign_shards` to a new directory, one Parquet file per run.

    A manifest with per-file min/max statistics for each dimension is written last.
    """
    spark = sharded.sparkSession
    rows_path = join_path(path, ROWS_FOLDER)
    sharded.write.partitionBy("shard", "run").parquet(rows_path)
    stored = spark.read.schema(sharded.schema).parquet(rows_path)
    if not stored.inputFiles():
        sharded.limit(0).write.mode("append").parquet(rows_path)
    min_values, max_values = (
        struct(*(agg_fn(name).alias(name) for name in dimensions))
        for agg_fn in (F.min, F.max)
    )
    manifest = stored.groupBy("shard", "run").agg(
        count("*").alias("rows"),
        min_values.alias("lowest"),
        max_values.alias("highest"),
    )
    manifest.write.parquet(join_path(path, MANIFEST_FOLDER))


def find_overlapping_runs(
    spark: SparkSession, path: str, box: BoundingBox
) -> list[int]:
    """Return the runs whose min/max ranges overlap the per-dimension bounds in ``box``."""
    manifest = spark.read.parquet(join_path(path, MANIFEST_FOLDER))
    for name, (low, high) in box.items():
        manifest = manifest.where(
            (col("highest")[name] >= low) & (col("lowest")[name] <= high)
        )
    return sorted(manifest.select("run").toArrow()["run"].to_pylist())


def read_shards(
    spark: SparkSession, path: str, box: BoundingBox | None = None
) -> DataFrame:
    """Read all rows, or only those in an inclusive bounding box, skipping files outside it."""
    rows = spark.read.parquet(join_path(path, ROWS_FOLDER))
    if box:
        rows = rows.where(col("run").isin(find_overlapping_runs(spark, path, box)))
        for name, bounds in box.items():
            rows = rows.where(col(name).between(*bounds))
    return rows


def _with_tie_break(rows: DataFrame, id_column: str, name: str) -> DataFrame:
    """Add a unique per-row hash to use as a tie-breaker.

    Rows without a unique id get a generated one and are materialised to keep retries deterministic.
    """
    duplicate_rows, unique_rows = split_hot_keys(rows, [id_column], 1)
    unique_rows = unique_rows.withColumn(name, xxhash64(id_column))
    if duplicate_rows is None:
        return unique_rows
    row_hash = xxhash64(xxhash64(id_column), monotonically_increasing_id())
    return unique_rows.union(materialize(duplicate_rows.withColumn(name, row_hash)))


def _curve_index(
    rows: DataFrame, dimensions: Sequence[str], bits: int, total: int
) -> Column:
    jobs = [
        functools.partial(_quantise, rows, name, 1 << bits, total)
        for name in dimensions
    ]
    dimension_bins = run_concurrently(rows.sparkSession, *jobs)

    @arrow_udf("BIGINT")
    def encode_points(points: pa.Array) -> pa.Array:
        axes = []
        for values, (lower_bounds, cells) in zip(points.flatten(), dimension_bins):
            axis = np.zeros(len(values), np.int64)
            non_null = values.drop_null().to_numpy(zero_copy_only=False)
            cell_ids = cells[np.searchsorted(lower_bounds, non_null, "right") - 1]
            axis[values.is_valid().to_numpy(zero_copy_only=False)] = cell_ids
            axes.append(axis)
        return pa.array(hilbert_index(axes, bits))

    return encode_points(struct(*dimensions))


def _quantise(
    rows: DataFrame, name: str, cells: int, total: int
) -> tuple[np.ndarray, np.ndarray]:
    """Bin a column's values by midrank and return each non-empty cell's lower bound and id."""
    counts = rows.groupBy(col(name).alias("value")).count()
    midrank = col("running_count") - col("count") / 2
    bins = (
        with_running_totals(counts, [], "value", ["count"])
        .where(col("value").isNotNull())
        .groupBy(floor(midrank * cells / max(total, 1)).alias("cell"))
        .agg(F.min("value").alias("lowest"))
        .toArrow()
        .sort_by("cell")
    )
    return bins["lowest"].to_numpy(), bins["cell"].to_numpy()


def _compute_run_boundaries(
    keys: DataFrame, total: int, n_shards: int, run_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first sort key and the global row offset of each run."""

    def spans_boundary(measure: str, length: int, n_splits: int) -> Column:
        """Check for a boundary in a key's cumulative range, given ``n_splits`` per ``length``."""
        end = col(f"running_{measure}")
        splits_before, splits_after = (
            call_function("div", offset * n_splits + length - 1, lit(length))
            for offset in (end - col(measure), end)
        )
        return splits_before < splits_after

    key_totals = keys.groupBy("key").agg(
        count("*").alias("count"), F.sum("size").alias("size")
    )
    boundaries = (
        with_running_totals(key_totals, [], "key", ["count", "size"])
        .where(
            spans_boundary("count", max(total, 1), n_shards)
            | spans_boundary("size", run_size, 1)
        )
        .select("key.*", (col("running_count") - col("count")).alias("start"))
        .toArrow()
        .sort_by("start")
    )
    return (
        _sort_keys(boundaries["curve_index"], boundaries["tie"]),
        boundaries["start"].to_numpy(),
    )


def _sort_keys(curve_index: pa.Array, tie_breakers: pa.Array) -> np.ndarray:
    return np.rec.fromarrays(
        [curve_index.to_numpy(), tie_breakers.to_numpy()], dtype=SORT_KEY
    )
