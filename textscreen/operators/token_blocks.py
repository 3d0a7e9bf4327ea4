"""Join per-token weights to texts when the weight table is too large for a single machine.

Texts are partitioned into blocks, and each block receives only the weights for its own tokens.
Token lookups are deduplicated per block, so frequent words do not cause skew.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, explode_outer, lit, pmod, split

from textscreen.operators.frames import cached
from textscreen.operators.id_lists import TOKEN_SEPARATOR, IdLists

MIN_BLOCKS = 8
ROWS_PER_BLOCK = 100_000


def compute_block_count(num_rows: int) -> int:
    """Return a block count large enough for each block to fit in a task's memory."""
    return max(MIN_BLOCKS, math.ceil(num_rows / ROWS_PER_BLOCK))


def partition_into_blocks(df: DataFrame, id_col: str, num_blocks: int) -> DataFrame:
    """Hash ``id_col``, which must not be skewed, into ``block``, with one partition per block."""
    with_block = df.withColumn("block", pmod(F.hash(id_col), lit(num_blocks)))
    return with_block.repartitionById(num_blocks, "block")


class TokenBlocks:
    """Rows from :func:`partition_into_blocks`, with ``text`` replaced by ``tokens``.

    Texts are tokenized after the shuffle, since a token array is several times larger than its text.
    A task holds a whole block, so tokens are stored as space-delimited strings and split again in
    small batches. Every non-null text must have a token, and tokens must not contain spaces.
    """

    def __init__(self, df: DataFrame, tokens: Column, num_blocks: int):
        self._blocks = num_blocks
        self.rows = df.withColumn("tokens", array_join(tokens, TOKEN_SEPARATOR)).drop(
            "text"
        )
        self.tokens = split("tokens", TOKEN_SEPARATOR)
        # With a plain explode, Spark would infer a filter that splits every text two more times.
        token = explode_outer(self.tokens).alias("token")
        block_tokens = self.rows.select(col("block").alias("owner"), token).distinct()
        # Partition by the join key so that, once cached, this side is not reshuffled on each pass.
        self._wanted = block_tokens.repartition(num_blocks, "token")

    @contextmanager
    def cached(self) -> Iterator["TokenBlocks"]:
        """Cache the blocks so texts are tokenized and shuffled only once across training passes."""
        with cached(self.rows), cached(self._wanted):
            yield self

    def apply(
        self,
        weights: DataFrame,
        func: Callable[[pa.Table, IdLists, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each block's rows, token ids and weights.

        Token ids index into the block's weights, which are 0 for tokens missing from ``weights``.
        """

        def process_block(rows: pa.Table, block_weights: pa.Table) -> pa.Table:
            token_ids = IdLists.look_up_joined(rows["tokens"], block_weights["token"])
            # NumPy cannot reuse memory freed by Arrow until Arrow's pool releases it to the OS.
            pa.default_memory_pool().release_unused()
            return func(rows, token_ids, block_weights)

        token_weights = self._wanted.join(weights, "token", "left").fillna(
            0.0, weights.columns[1:]
        )
        by_block = token_weights.repartitionById(self._blocks, "owner").groupBy("owner")
        return (
            self.rows.groupBy("block")
            .cogroup(by_block)
            .applyInArrow(process_block, schema)
        )
