"""The common model interface and shared storage format."""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from textscreen.session import run_concurrently
from textscreen.settings import LABEL_NAMES
from textscreen.sources.commits import CommitLog


class Model(Protocol):
    """A classifier that maps each text to two logits. Downstream code is model-agnostic.

    Attributes:
        label_names: The model's names for the (legit, scam) classes.
        scores_streams: Whether :meth:`score` also accepts a streaming DataFrame.
    """

    label_names: Sequence[str]
    scores_streams: bool

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``legit_logit``, ``scam_logit`` and their ``margin``; all null for a null text."""

    def save(self, path: str) -> None:
        """Save a self-contained copy of the model to ``path``, replacing any existing model."""


def with_logits(df: DataFrame, legit: Column, scam: Column) -> DataFrame:
    """Add the three output columns required by :meth:`Model.score`."""
    return df.withColumns(
        {"legit_logit": legit, "scam_logit": scam, "margin": scam - legit}
    )


def score_partitions(
    df: DataFrame, make_predict_fn: Callable[[], Callable[[pa.Array], np.ndarray]]
) -> DataFrame:
    """Score rows with a predict function, created once per task, that returns two logits per text.

    Texts are deduplicated within each batch, so repeats such as mass mailings are scored only once.
    """

    @arrow_udf("legit DOUBLE, scam DOUBLE")
    def logits_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        predict_fn = make_predict_fn()
        for texts in batches:
            encoded = texts.fill_null("").dictionary_encode()
            logits = predict_fn(encoded.dictionary)[encoded.indices.to_numpy()]
            yield pa.StructArray.from_arrays(
                logits.T, LABEL_NAMES, mask=texts.is_null()
            )

    # Mark the UDF nondeterministic so Spark does not inline it into later filters and score twice.
    scored_df = df.withColumn(
        "outputs", logits_udf.asNondeterministic()(make_valid_utf8("text"))
    )
    return with_logits(scored_df, col("outputs.legit"), col("outputs.scam")).drop(
        "outputs"
    )


class ModelStore:
    """Stores a model's tables, text encoding and label names in a single commit.

    The previous model remains loadable until its replacement is fully committed.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._log = CommitLog(spark, path)

    @property
    def description(self) -> dict:
        """The current model's ``kind``, ``encoding`` and ``label_names``; empty if none exists."""
        return self._log.current

    def publish(
        self,
        kind: str,
        encoding: dict,
        tables: dict[str, DataFrame],
        label_names: Sequence[str] = LABEL_NAMES,
    ) -> None:
        write_jobs = [partial(self._log.write, df, name) for name, df in tables.items()]
        table_entries = {
            name: {"folder": folder, "schema": tables[name].schema.jsonValue()}
            for name, folder in zip(tables, run_concurrently(self._spark, *write_jobs))
        }
        metadata = {"kind": kind, "encoding": encoding, "label_names": label_names}
        self._log.commit({**metadata, "tables": table_entries})

    def table(self, name: str) -> DataFrame:
        entry = self.description["tables"][name]
        return self._log.read([entry["folder"]], entry["schema"])
