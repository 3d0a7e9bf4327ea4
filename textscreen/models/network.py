"""A small neural classifier: dense layers over mean-pooled subword embeddings."""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from textscreen.errors import TextScreenError
from textscreen.models.base import ModelStore, score_partitions
from textscreen.operators.encoding import Vocabulary, collect_model_table
from textscreen.operators.frames import create_literal_df
from textscreen.settings import LABEL_NAMES, LEGIT, MAX_TOKENS, SCAM
from textscreen.sources.tables import SCHEMAS
from textscreen.sources.workspace import materialize

HEAD_RIDGE = 1e-3
MAX_HEAD_ITERATIONS = 1000


class SubwordEmbeddings:
    """A table of ``token_id, token, embedding``, broadcast to the executors."""

    def __init__(self, table: DataFrame, max_tokens: int = MAX_TOKENS):
        self.table = table.select("token_id", "token", "embedding")
        self.max_tokens = max_tokens
        collected = collect_model_table(self.table, "table of subword vectors")
        vectors = (
            collected["embedding"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(collected), -1)
        )
        self.width = vectors.shape[1]
        spark = table.sparkSession
        self._vocabulary = Vocabulary(
            spark, collected["token"].to_pylist(), max_tokens=max_tokens
        )
        self._dimensions = spark.sparkContext.broadcast(np.ascontiguousarray(vectors.T))

    def pooler(self) -> Callable[[pa.Array], np.ndarray]:
        """Return an executor-side function that mean-pools each text's token embeddings."""
        encode = self._vocabulary.sequencer()
        dimensions = self._dimensions

        def mean_pool(texts: pa.Array) -> np.ndarray:
            sequences = encode(texts)
            sums = np.column_stack(
                [sequences.sums(values) for values in dimensions.value]
            )
            return sums / sequences.lengths[:, None]

        return mean_pool


class NetworkModel:
    """Subword embeddings and a head of ``layer, unit, weights, bias``, with ReLU between layers."""

    KIND = "network"
    label_names = LABEL_NAMES
    scores_streams = True

    def __init__(self, embeddings: SubwordEmbeddings, head: DataFrame):
        self.vectors = embeddings
        self.head = head.select("layer", "unit", "weights", "bias")
        units = collect_model_table(self.head, "classification head").to_pandas()
        layers = [
            (np.stack(layer["weights"].to_list()), layer["bias"].to_numpy())
            for _, layer in units.sort_values("unit").groupby("layer")
        ]
        self._layers = head.sparkSession.sparkContext.broadcast(layers)

    @classmethod
    def from_folder(cls, folder: ModelStore) -> "NetworkModel":
        embeddings = SubwordEmbeddings(
            folder.table("vocabulary"), **folder.description["encoding"]
        )
        return cls(embeddings, folder.table("head"))

    def save(self, path: str) -> None:
        encoding = {"max_tokens": self.vectors.max_tokens}
        tables = {"vocabulary": self.vectors.table, "head": self.head}
        ModelStore(self.head.sparkSession, path).publish(self.KIND, encoding, tables)

    def score(self, df: DataFrame) -> DataFrame:
        pool, layers = self.vectors.pooler(), self._layers

        def predict_logits(texts: pa.Array) -> np.ndarray:
            outputs = pool(texts)
            for layer_index, (weights, biases) in enumerate(layers.value):
                inputs = np.maximum(outputs, 0) if layer_index else outputs
                # Unlike BLAS matmul, einsum gives bit-identical results regardless of row position.
                outputs = np.einsum("ti,ui->tu", inputs, weights) + biases
            return outputs

        return score_partitions(df, lambda: predict_logits)


def train_head(
    examples: DataFrame, class_counts: list[int], embeddings: SubwordEmbeddings
) -> NetworkModel:
    """Fit a logistic head on frozen embeddings, given the (legit, scam) counts of the examples.

    Training runs to convergence. If either class is missing there is nothing to separate, so the
    head predicts the smoothed prior.
    """
    pool, dim = embeddings.pooler(), embeddings.width

    @arrow_udf("ARRAY<DOUBLE>")
    def mean_pool_udf(texts: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * dim, pool(texts).ravel()
        )

    if all(class_counts):
        pooled_df = materialize(
            examples.select(mean_pool_udf("text").alias("features"), "label")
        )
        train_df = pooled_df.withColumn("features", array_to_vector("features"))
        model = LogisticRegression(
            regParam=HEAD_RIDGE, maxIter=MAX_HEAD_ITERATIONS
        ).fit(train_df)
        if model.summary.totalIterations >= MAX_HEAD_ITERATIONS:
            raise TextScreenError(
                f"The head did not converge in {MAX_HEAD_ITERATIONS} iterations."
            )
        weights = model.coefficients.toArray().tolist()
        bias = model.intercept
    else:
        weights = [0.0] * dim
        bias = math.log((class_counts[SCAM] + 1) / (class_counts[LEGIT] + 1))
    units = [(1, LEGIT, [0.0] * dim, 0.0), (1, SCAM, weights, bias)]
    head = create_literal_df(examples.sparkSession, units, SCHEMAS["head_layers"])
    return NetworkModel(embeddings, head)
