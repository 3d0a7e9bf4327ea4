"""Pad token id sequences to a common length, per table or per batch."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_repeat,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    least,
    lit,
    map_from_arrays,
    sort_array,
    struct,
    transform,
)

from textscreen.operators.encoding import Vocabulary
from textscreen.operators.frames import fill_missing_groups
from textscreen.operators.ordering import with_row_index
from textscreen.settings import SCORE_BATCH_SIZE, TRAIN_BATCH_SIZE
from textscreen.sources.workspace import materialize


def _pad_ids(ids: Column, width: Column, pad_id: int) -> Column:
    return concat(ids, array_repeat(lit(pad_id).cast("long"), width - F.size(ids)))


def _attention_mask(ids: Column, width: Column) -> Column:
    length = F.size(ids)
    return concat(array_repeat(lit(1), length), array_repeat(lit(0), width - length))


def _batch_id(batch_size: int) -> Column:
    return floor(col("position") / batch_size)


def pad_to_longest(encoded: DataFrame, pad_id: int) -> DataFrame:
    """Pad ``input_ids`` to the longest sequence in the table and add ``attention_mask``."""
    materialized = materialize(encoded)
    ids = col("input_ids")
    width = lit(materialized.agg(F.max(F.size(ids))).collect()[0][0] or 0)
    return materialized.withColumns(
        {
            "input_ids": _pad_ids(ids, width, pad_id),
            "attention_mask": _attention_mask(ids, width),
        }
    )


def build_training_batches(
    examples: DataFrame, vocabulary: Vocabulary, batch_size: int = TRAIN_BATCH_SIZE
) -> DataFrame:
    """Batch examples in ``row_id`` order, one row per batch, each padded to its longest sequence.

    Rows are indexed before encoding because texts are cheaper to shuffle than their token ids.
    """
    indexed = with_row_index(
        examples.select("row_id", "label", "text"), "row_id", "position"
    )
    batch_examples = sort_array(collect_list(struct("row_id", "label", "input_ids")))
    sequences = col("members.input_ids")
    width = col("width")
    padded = transform(sequences, lambda ids: _pad_ids(ids, width, vocabulary.pad_id))
    return (
        vocabulary.encode_subwords(indexed)
        .groupBy(_batch_id(batch_size).alias("batch_id"))
        .agg(batch_examples.alias("members"))
        .withColumn("width", array_max(transform(sequences, F.size)))
        .select(
            "batch_id",
            width,
            col("members.row_id").alias("row_ids"),
            col("members.label").alias("labels"),
            padded.alias("input_ids"),
            transform(sequences, lambda ids: _attention_mask(ids, width)).alias(
                "attention_mask"
            ),
        )
    )


def compute_padding_cost(
    examples: DataFrame,
    vocabulary: Vocabulary,
    batch_sizes: Sequence[int] = (TRAIN_BATCH_SIZE, SCORE_BATCH_SIZE),
) -> DataFrame:
    """Count real and padding ids per padding ``scheme``: each batch size and the whole table."""
    length = least("pieces", lit(vocabulary.max_tokens)) + 2
    lengths = vocabulary.count_pieces(examples).select("row_id", length.alias("length"))
    schemes = {f"batch_{size}": _batch_id(size) for size in batch_sizes}
    schemes["whole_table"] = lit(0)
    batch_by_scheme = map_from_arrays(lit(list(schemes)), array(*schemes.values()))
    totals = (
        with_row_index(materialize(lengths), "row_id", "position")
        .select("length", explode(batch_by_scheme).alias("scheme", "batch_id"))
        .groupBy("scheme", "batch_id")
        .agg(
            F.sum("length").alias("real"), (F.max("length") * count("*")).alias("slots")
        )
        .groupBy("scheme")
        .agg(
            F.sum("real").alias("real_ids"),
            F.sum(col("slots") - col("real")).alias("padding_ids"),
        )
    )
    return fill_missing_groups(totals, "scheme", list(schemes))
