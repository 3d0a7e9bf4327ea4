"""The default classifier: one weight per training word, fit by data-parallel gradient descent.

In each epoch, every shard runs mini-batch gradient descent from the same initial weights and the
results are averaged (McDonald et al., 2010). Weights stay in a DataFrame throughout: each shard
receives and returns only the weights for its own words. Shard assignment and row order depend only
on the seed and row ids, so training is deterministic across task retries, resumed jobs and cluster
sizes.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg

from textscreen.models.epochs import TrainingSchedule
from textscreen.models.gradients import sigmoid
from textscreen.operators.id_lists import IdLists
from textscreen.operators.token_blocks import (
    TokenBlocks,
    compute_block_count,
    partition_into_blocks,
)
from textscreen.operators.word_lookup import WordEncoding
from textscreen.settings import WEIGHT_DECAY

WEIGHT_SCHEMA = "token STRING, weight DOUBLE"


@dataclass(frozen=True)
class AdaGrad:
    """Per-shard optimiser that takes smaller steps for frequent words (Duchi et al., 2011)."""

    learning_rate: float = 0.5
    batch_size: int = 64
    weight_decay: float = WEIGHT_DECAY

    def descend(
        self, weights: np.ndarray, texts: IdLists, labels: np.ndarray, lr_scale: float
    ) -> None:
        gradient = np.zeros_like(weights)
        grad_sq_sum = np.ones_like(weights)
        for start in range(0, len(texts), self.batch_size):
            batch = texts.slice(start, start + self.batch_size)
            ids = batch.ids.astype(np.intp)
            errors = (
                sigmoid(batch.sums(weights)) - labels[start : start + self.batch_size]
            )
            # Indexed assignment updates a repeated id only once; np.add.at is needed to accumulate.
            gradient[ids] = self.weight_decay * weights[ids]
            np.add.at(gradient, ids, errors[batch.owners])
            batch_grad = gradient[ids]
            grad_sq_sum[ids] += batch_grad * batch_grad
            weights[ids] -= (
                lr_scale * self.learning_rate * batch_grad / np.sqrt(grad_sq_sum[ids])
            )


@dataclass(frozen=True)
class WordRecipe:
    """Training configuration: the optimiser and the number of ``shards`` (one task per shard).

    Defaults to the fewest shards that each fit in memory. Increase it to use a larger cluster.
    """

    optimiser: AdaGrad = AdaGrad()
    shards: int | None = None

    def for_rows(self, row_count: int) -> "WordRecipe":
        """Return a copy with the shard count resolved, as recorded by a training run."""
        return replace(self, shards=self.shards or compute_block_count(row_count))

    def deal(self, df: DataFrame) -> TokenBlocks:
        """Partition examples into shards. The input must have a ``split`` column."""
        sharded_df = partition_into_blocks(
            df.select("row_id", "split", "label", "text"), "row_id", self.shards
        )
        return TokenBlocks(sharded_df, WordEncoding().tokens(), self.shards)

    def run_epoch(
        self,
        shards: TokenBlocks,
        weights: DataFrame,
        epoch: int,
        schedule: TrainingSchedule,
    ) -> DataFrame:
        """Train for one epoch on the 'train' rows in a new random order and return the weights.

        Each weight is averaged only over the shards that contain its word, so rare words are not
        diluted by shards that never updated them.
        """
        optimiser = self.optimiser
        lr_scale = schedule.pace(epoch)
        seed = schedule.seed % 2**64

        def train_shard(
            shard: pa.Table, texts: IdLists, shard_weights: pa.Table
        ) -> pa.Table:
            indices = np.flatnonzero(pc.equal(shard["split"], "train"))
            indices = indices[np.argsort(shard["row_id"].to_numpy()[indices])]
            np.random.default_rng([seed, epoch]).shuffle(indices)
            new_weights = shard_weights["weight"].to_numpy().copy()
            texts = texts.take(indices)
            optimiser.descend(
                new_weights, texts, shard["label"].to_numpy()[indices], lr_scale
            )
            seen = np.zeros(len(shard_weights), bool)
            seen[texts.ids] = True
            return pa.table(
                {"token": shard_weights["token"], "weight": new_weights}
            ).filter(seen)

        new_weights_df = shards.apply(weights, train_shard, WEIGHT_SCHEMA)
        return new_weights_df.groupBy("token").agg(avg("weight").alias("weight"))


def compute_shard_margins(shards: TokenBlocks, weights: DataFrame) -> DataFrame:
    """Return the ``split``, ``label`` and ``margin`` of every row in the shards."""

    def score_shard(
        shard: pa.Table, texts: IdLists, shard_weights: pa.Table
    ) -> pa.Table:
        margins = texts.sums(shard_weights["weight"].to_numpy())
        return pa.table(
            {"split": shard["split"], "label": shard["label"], "margin": margins}
        )

    return shards.apply(weights, score_shard, "split STRING, label INT, margin DOUBLE")
