"""Compute margins, log loss and gradients without collecting word weights to the driver.

Weights are a table of ``token`` and ``weight``, the token's contribution to the margin.
"""

from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textscreen.operators.id_lists import IdLists
from textscreen.operators.token_blocks import (
    TokenBlocks,
    compute_block_count,
    partition_into_blocks,
)
from textscreen.operators.word_lookup import WordEncoding


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert margins to scam probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def cache_token_blocks(
    examples: DataFrame, n_rows: int, encoding: WordEncoding
) -> AbstractContextManager[TokenBlocks]:
    """Tokenise the ``n_rows`` examples once and cache them in blocks for the duration of a fit."""
    n_blocks = compute_block_count(n_rows)
    partitioned_df = partition_into_blocks(
        examples.select("row_id", "label", "text"), "row_id", n_blocks
    )
    return TokenBlocks(partitioned_df, encoding.tokens(), n_blocks).cached()


def loss_gradient(blocks: TokenBlocks, weights: DataFrame, n_rows: int) -> DataFrame:
    """Compute the ``gradient`` of the mean loss for each ``token`` in the ``n_rows`` examples.

    ``loss`` covers only the blocks containing the token, so the [BIAS] row has the full mean loss.
    """

    def aggregate_block(
        examples: pa.Table, token_ids: IdLists, vocab: pa.Table
    ) -> pa.Table:
        margins = token_ids.sums(vocab["weight"].to_numpy())
        labels = examples["label"].to_numpy()
        gradient = token_ids.totals(sigmoid(margins) - labels, len(vocab))
        loss = np.full(len(vocab), np.sum(np.logaddexp(0, margins) - labels * margins))
        return pa.table({"token": vocab["token"], "gradient": gradient, "loss": loss})

    weights = weights.select("token", "weight")
    return (
        blocks.apply(
            weights, aggregate_block, "token STRING, gradient DOUBLE, loss DOUBLE"
        )
        .groupBy("token")
        .agg(
            *(
                (F.sum(name) / max(n_rows, 1)).alias(name)
                for name in ("gradient", "loss")
            )
        )
    )
