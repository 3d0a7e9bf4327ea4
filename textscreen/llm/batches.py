"""Apply vectorised functions to a text column in batches of bounded byte size."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from textscreen.llm.ragged import lengths_to_offsets, run_starts
from textscreen.llm.tables import sanitise_text

# Intermediate arrays use tens of times as much memory as the input text.
SLICE_BYTES = 1 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Cap the session's Arrow batches at ``SLICE_BYTES``, not just 10,000 rows, unless set."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, SLICE_BYTES)


def slice_bounds(texts: pa.Array) -> list[slice]:
    """Split a batch into slices of whole texts, exceeding ``SLICE_BYTES`` by at most one text."""
    starts = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    return [
        slice(*bounds)
        for bounds in pairwise([*run_starts(starts // SLICE_BYTES), len(texts)])
    ]


def map_texts(
    func: Callable[[pa.StringArray], pa.Array],
    return_type: str,
    text: Column | str = "text",
) -> Column:
    """Apply ``func`` to batches of sanitised text as an Arrow UDF and return the result column."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for bounds in slice_bounds(texts):
                yield func(texts[bounds].cast(pa.string()))

    # Mark the UDF nondeterministic, or Spark inlines it into downstream filters and runs it twice.
    return arrow_udf(process_batches, return_type).asNondeterministic()(
        sanitise_text(text)
    )
