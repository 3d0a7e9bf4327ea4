"""Apply a per-word weight table of any size to texts.

A table within the broadcast limit is applied map-side, with no shuffle. A larger table is joined
to blocks of texts. Both strategies tokenize in Spark and sum the weights with the same array code,
so their results are bitwise identical.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    col,
    concat,
    lit,
    spark_partition_id,
    substring,
)
from pyspark.sql.types import IntegralType

from textscreen.errors import InputError
from textscreen.functions.text import digest, words
from textscreen.operators.frames import (
    ARROW_STRING_BYTES,
    get_broadcast_limit,
    collect_if_small,
    unique_column_name,
)
from textscreen.operators.id_lists import IdLists
from textscreen.operators.skew import SaltedRows
from textscreen.operators.token_blocks import (
    TokenBlocks,
    compute_block_count,
    partition_into_blocks,
)
from textscreen.settings import MAX_TOKENS

BIAS_TOKEN = "[BIAS]"
# At this digest length, the collision probability across a trillion texts is about 1e-15.
KEY_BYTES = 16
# The number of distinct weights that a uint16 dictionary index can address.
MAX_WEIGHT_CODES = 1 << 16


@dataclass(frozen=True)
class WordEncoding:
    """Tokenization settings for a word model, which uses [BIAS] and the first ``max_words`` words."""

    max_words: int = MAX_TOKENS
    count_repeats: bool = True

    def tokens(self) -> Column:
        """Return the tokens of the ``text`` column, or null if the text is null."""
        tokens = concat(array(lit(BIAS_TOKEN)), words("text", self.max_words))
        return tokens if self.count_repeats else array_distinct(tokens)


def _sum_weights(
    token_ids: IdLists, weights: pa.Table, weight_cols: list[str]
) -> list[np.ndarray]:
    return [
        token_ids.sums(weights[name].fill_null(0).to_numpy().astype(float))
        for name in weight_cols
    ]


def _double_struct_schema(field_names: list[str]) -> str:
    return f"STRUCT<{', '.join(f'{name}: DOUBLE' for name in field_names)}>"


def _search_sorted(tokens: pa.Array, vocabulary: pa.Array) -> pa.Array:
    """Return each token's first index in a sorted, non-empty vocabulary, or null if not found.

    Uses binary search because Arrow's built-in lookup would build a hash table several times the
    size of the vocabulary on every call.
    """
    low = np.zeros(len(tokens), np.int64)
    span = len(vocabulary)
    while half := span // 2:
        low += half * np.asarray(pc.less(vocabulary.take(low + half - 1), tokens))
        span -= half
    return pa.array(low, mask=np.asarray(pc.not_equal(vocabulary.take(low), tokens)))


def _dictionary_encode(weights: pa.Array) -> pa.Array:
    """Dictionary-encode the weights with uint16 indices if their cardinality is low enough.

    Naive Bayes assigns equal weights to words with equal counts, and most words are rare.
    """
    if len(weights.unique()) > min(MAX_WEIGHT_CODES, len(weights) // 2):
        return weights
    return weights.dictionary_encode().cast(pa.dictionary(pa.uint16(), weights.type))


class BroadcastLookup:
    """Broadcasts the weights so that each task can look up a batch's tokens in memory."""

    def __init__(self, spark: SparkSession, weights: pa.Table, encoding: WordEncoding):
        self._names = weights.column_names[1:]
        self._encoding = encoding
        sorted_weights = weights.sort_by("token").slice(
            0, len(weights) - weights["token"].null_count
        )
        (batch,) = sorted_weights.combine_chunks().to_batches()
        columns = [batch["token"], *map(_dictionary_encode, batch.columns[1:])]
        self._schema = pa.schema(field.with_nullable(True) for field in batch.schema)
        self._weights = spark.sparkContext.broadcast(
            pa.record_batch(columns, batch.schema.names)
        )

    def with_sums(self, df: DataFrame) -> DataFrame:
        """Add ``sums``: a struct of each weight column summed over the text's tokens."""
        broadcast_weights = self._weights
        weight_cols = self._names
        decoded_schema = self._schema

        @arrow_udf(_double_struct_schema(weight_cols))
        def sum_weights(tokens: pa.Array) -> pa.Array:
            token_ids, distinct_tokens = IdLists.numbered(tokens)
            matched = broadcast_weights.value.take(
                _search_sorted(distinct_tokens, broadcast_weights.value["token"])
            )
            sums = _sum_weights(
                token_ids, pa.table(matched).cast(decoded_schema), weight_cols
            )
            return pa.StructArray.from_arrays(sums, weight_cols, mask=tokens.is_null())

        # Mark the UDF nondeterministic so Spark does not inline it into filters and score twice.
        return df.withColumn(
            "sums", sum_weights.asNondeterministic()(self._encoding.tokens())
        )


def _duplicate_row_key(df: DataFrame) -> Column:
    """Hash the partition ID and integer columns to salt duplicate texts, stably across retries."""
    integer_cols = [
        field.name for field in df.schema if isinstance(field.dataType, IntegralType)
    ]
    return F.hash(
        spark_partition_id(), *(f"`{name.replace('`', '``')}`" for name in integer_cols)
    )


class JoinLookup:
    """Joins weights that are too large to broadcast to the distinct tokens of each text block."""

    def __init__(self, weights: DataFrame, encoding: WordEncoding):
        self._weights, self._encoding = weights, encoding

    def with_sums(self, df: DataFrame) -> DataFrame:
        """Add ``sums``: a struct of each weight column summed over the text's tokens.

        The texts are shuffled once. Each distinct text is scored once, and the result is joined
        back on the text's digest. The input is scanned several times, but nothing is persisted.
        """
        join_key = unique_column_name(df, "digest")
        weight_cols = self._weights.columns[1:]

        def sum_weights(
            block: pa.Table, token_ids: IdLists, weights: pa.Table
        ) -> pa.Table:
            sums = pa.StructArray.from_arrays(
                _sum_weights(token_ids, weights, weight_cols), weight_cols
            )
            return pa.table({join_key: block[join_key], "sums": sums})

        text_digest = substring(digest("text"), 1, KEY_BYTES)
        keyed_df = df.withColumn(join_key, text_digest)
        salted = SaltedRows(keyed_df, join_key, _duplicate_row_key(df))
        # Deduplicate frequent texts, such as mass mailings, first to avoid skewed blocks.
        frequent_df = keyed_df.where(salted.is_frequent).select("text").distinct()
        texts_df = (
            keyed_df.where(~salted.is_frequent)
            .select("text")
            .union(frequent_df)
            .dropna()
        )
        num_blocks = compute_block_count(df.count())
        partitioned_df = (
            partition_into_blocks(texts_df, "text", num_blocks)
            .distinct()
            .withColumn(join_key, text_digest)
        )
        blocks = TokenBlocks(partitioned_df, self._encoding.tokens(), num_blocks)
        sums_df = blocks.apply(
            self._weights,
            sum_weights,
            f"{join_key} BINARY, sums {_double_struct_schema(weight_cols)}",
        )
        return salted.join(sums_df, "left").drop(join_key)


WordLookup = BroadcastLookup | JoinLookup


def create_word_lookup(weights: DataFrame, encoding: WordEncoding) -> WordLookup:
    """Choose a broadcast or join lookup for a table of ``token`` and weight columns by its size."""
    spark = weights.sparkSession
    local_weights = collect_if_small(
        weights, get_broadcast_limit(spark), ARROW_STRING_BYTES
    )
    if (
        local_weights is None
        and not weights.where(col("token") == BIAS_TOKEN).isEmpty()
    ):
        return JoinLookup(weights, encoding)
    if (
        local_weights is not None
        and local_weights["token"].index(BIAS_TOKEN).as_py() >= 0
    ):
        return BroadcastLookup(spark, local_weights, encoding)
    raise InputError(f"The word weights have no {BIAS_TOKEN} row.")
