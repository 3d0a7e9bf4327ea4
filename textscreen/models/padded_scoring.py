"""Runtime-agnostic batch inference for networks that take padded token id sequences."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from textscreen.models.base import score_partitions
from textscreen.operators.encoding import Vocabulary
from textscreen.settings import SCORE_BATCH_SIZE

Network = Callable[[np.ndarray, np.ndarray], np.ndarray]


def score_padded(
    df: DataFrame,
    vocabulary: Vocabulary,
    load_network: Callable[[], Network],
    batch_size: int = SCORE_BATCH_SIZE,
) -> DataFrame:
    """Score the ``text`` column with a network, adding the logits and ``margin``.

    Args:
        load_network: Called once per task. Returns a callable that takes an input id matrix and
            its attention mask (one row per text) and returns each row's (legit, scam) logits.
    """
    encode = vocabulary.sequencer()
    token_ids = vocabulary.token_ids
    pad_id = vocabulary.pad_id

    def create_predictor() -> Callable[[pa.Array], np.ndarray]:
        network = load_network()

        def predict_logits(texts: pa.Array) -> np.ndarray:
            sequences = encode(texts).relabel(token_ids)
            logits = np.zeros((len(texts), 2))
            for batch in sequences.similar_lengths(batch_size):
                logits[batch] = network(*sequences.take(batch).padded(pad_id))
            return logits

        return predict_logits

    return score_partitions(df, create_predictor)
