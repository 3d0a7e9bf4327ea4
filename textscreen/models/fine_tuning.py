"""Fine-tune an existing word model using full-batch gradient descent with weight decay."""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, zeroifnull

from textscreen.models.gradients import cache_token_blocks, loss_gradient
from textscreen.models.word_model import WordModel
from textscreen.operators.word_lookup import BIAS_TOKEN
from textscreen.settings import EPOCHS, WEIGHT_DECAY
from textscreen.sources.workspace import materialize


@dataclass(frozen=True)
class FineTuningConfig:
    """Settings for one gradient step per epoch, with a fixed vocabulary and no decay on biases."""

    epochs: int = EPOCHS
    learning_rate: float = 0.5
    weight_decay: float = WEIGHT_DECAY

    def run(self, model: WordModel, examples: DataFrame) -> Iterator[WordModel]:
        """Yield the updated model after each epoch."""
        decay_factor = 1 - self.learning_rate * self.weight_decay * (
            col("token") != BIAS_TOKEN
        ).cast("int")
        step = self.learning_rate * zeroifnull("gradient")
        updated_cols = [
            (decay_factor * col("legit_weight") + step).alias("legit_weight"),
            (decay_factor * col("scam_weight") - step).alias("scam_weight"),
        ]
        n_rows = examples.count()
        with cache_token_blocks(examples, n_rows, model.encoding) as blocks:
            for _ in range(self.epochs):
                gradient = loss_gradient(blocks, model.margin_weights(), n_rows)
                weights = model.weights.join(gradient, "token", "left").select(
                    "token", *updated_cols
                )
                model = WordModel(
                    materialize(weights), model.encoding, model.label_names
                )
                yield model
