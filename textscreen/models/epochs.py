"""Per-epoch evaluation metrics and early stopping."""

import math
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from textscreen.operators.metrics import quality
from textscreen.settings import EPOCHS, EARLY_STOPPING_PATIENCE, SEED, SPLITS


class Quality(NamedTuple):
    """A model's evaluation metrics on a dataset; ``loss`` is NaN if the dataset is empty."""

    loss: float
    accuracy: float
    f1: float

    @classmethod
    def per_split(cls, scored_df: DataFrame) -> dict[str, "Quality"]:
        """Compute metrics for every split from the ``split``, ``label`` and ``margin`` columns."""
        rows = quality(scored_df, ["split"]).collect()
        metrics_by_split = {
            row.split: cls(row.loss, row.accuracy, row.f1) for row in rows
        }
        return dict.fromkeys(SPLITS, cls(math.nan, 0.0, 0.0)) | metrics_by_split

    def __str__(self) -> str:
        return f"loss {self.loss:.4f}, accuracy {self.accuracy:.4f}, F1 {self.f1:.4f}"


@dataclass(frozen=True)
class TrainingSchedule:
    """Limits training to ``epochs``, stopping after ``patience`` epochs without improvement."""

    epochs: int = EPOCHS
    patience: int = EARLY_STOPPING_PATIENCE
    seed: int = SEED

    def __post_init__(self):
        if min(self.epochs, self.patience) < 1:
            raise ValueError("Epochs and patience must be at least 1.")

    def finished(self, history: list[Quality]) -> bool:
        return len(history) >= min(self.epochs, best_epoch(history) + self.patience)

    def pace(self, epoch: int) -> float:
        """Return the learning rate multiplier for an epoch, decaying linearly from 1."""
        return 1 - (epoch - 1) / self.epochs


def best_epoch(history: list[Quality]) -> int:
    """Return the earliest 1-based epoch with the highest validation F1; 0 if history is empty."""
    return max(
        range(1, len(history) + 1), key=lambda epoch: history[epoch - 1].f1, default=0
    )
