"""Evaluate a saved model on its held-out test split."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from textscreen.functions.confusion import CELLS, metric_columns
from textscreen.models.loading import load_model
from textscreen.operators.corpus import filter_valid_examples
from textscreen.operators.frames import cached, create_literal_df
from textscreen.operators.metrics import (
    classification_report,
    compute_confusion_counts,
    confusion_matrix,
)
from textscreen.operators.splits import StratifiedSplit
from textscreen.plans.reporting import log_table
from textscreen.plans.train import load_test_rows
from textscreen.session import run_concurrently
from textscreen.settings import SEED
from textscreen.sources.corpus import read_corpus
from textscreen.sources.files import join_path
from textscreen.sources.tables import write_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class EvaluationResult:
    """The classification report, confusion matrix and scam-class F1 for the test split."""

    report: DataFrame
    confusion_matrix: DataFrame
    f1: float


def evaluate(
    spark: SparkSession,
    corpus_path: str,
    model_path: str,
    output_path: str,
    seed: int = SEED,
) -> EvaluationResult:
    """Score the test split, then write and log the classification report and confusion matrix.

    Models trained by this package store their test row keys, so later corpus changes cannot leak
    training rows into the test set. For any other model, or an unrelated corpus, the split is
    rebuilt from ``seed``.

    Raises:
        ModelNotFoundError: If the model does not exist. Raised before any processing starts.
    """
    model = load_model(spark, model_path)
    examples_df = filter_valid_examples(read_corpus(spark, corpus_path))
    test_df = load_test_rows(examples_df, model_path)
    if test_df is not None and test_df.isEmpty():
        log.warning(
            "The corpus has none of the model's test rows; others may have been seen."
        )
        test_df = None
    if test_df is None:
        test_df = StratifiedSplit(examples_df, seed).part("test")
    # A large model scans its input several times, and selecting test rows shuffles the whole corpus.
    with cached(test_df.select("text", "label")) as cached_test_df:
        metrics_df = compute_confusion_counts(model.score(cached_test_df)).select(
            *CELLS, *metric_columns("f1")
        )
        *cell_counts, f1 = metrics_df.collect()[0]
    counts_df = create_literal_df(
        spark, [cell_counts], ", ".join(f"{cell} BIGINT" for cell in CELLS)
    )

    def write_report(
        name: str, build_report: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        stored_df = write_table(build_report(counts_df), join_path(output_path, name))
        log_table(log, f"Stored {join_path(output_path, name)}", stored_df)
        return stored_df

    report_df, matrix_df = run_concurrently(
        spark,
        lambda: write_report("report", classification_report),
        lambda: write_report("confusion_matrix", confusion_matrix),
    )
    return EvaluationResult(report_df, matrix_df, f1)
