"""Select the best model by validating all candidates in a single pass over the texts."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, row_number

from textscreen.models.naive_bayes import fit_smoothing_candidates
from textscreen.models.word_model import WordModelSet
from textscreen.operators.frames import create_literal_df
from textscreen.operators.metrics import quality
from textscreen.operators.runs import with_early_stopping
from textscreen.settings import EARLY_STOPPING_PATIENCE

log = logging.getLogger(__name__)

SMOOTHING_GRID = (0.01, 0.1, 1.0, 10.0, 100.0)


def promote_best_checkpoint(
    checkpoints_df: DataFrame,
    validation_df: DataFrame,
    model_path: str,
    patience: int = EARLY_STOPPING_PATIENCE,
) -> DataFrame:
    """Validate each ``epoch`` in a word weight table, and save the one early stopping selects."""
    models = WordModelSet.from_table(checkpoints_df, "epoch")
    history_df = _validate(models, validation_df, "epoch", "INT")
    results_df = with_early_stopping(history_df, patience=patience)
    return _save_best_model(models, results_df, "epoch", "promoted", model_path)


def tune_smoothing(
    train_df: DataFrame,
    validation_df: DataFrame,
    model_path: str,
    alphas: Sequence[float] = SMOOTHING_GRID,
) -> DataFrame:
    """Grid-search the naive Bayes ``alpha`` and save the best model by F1 (smallest alpha on ties)."""
    models = fit_smoothing_candidates(train_df, alphas)
    is_best = row_number().over(Window.orderBy(desc("f1"), "alpha")) == 1
    results_df = _validate(models, validation_df, "alpha", "DOUBLE").withColumn(
        "best", is_best
    )
    return _save_best_model(
        models, results_df.drop("loss"), "alpha", "best", model_path
    )


def _validate(
    models: WordModelSet, validation_df: DataFrame, key_col: str, key_type: str
) -> DataFrame:
    """Return one row of metrics per model, even if the validation set is empty."""
    metrics_df = quality(
        models.score_each(validation_df, key_col, models.names), [key_col]
    )
    candidates_df = create_literal_df(
        validation_df.sparkSession, zip(models.names), f"{key_col} {key_type}"
    )
    return (
        candidates_df.join(metrics_df, key_col, "left")
        .select(key_col, "loss", "accuracy", "f1")
        .fillna(0.0, ["accuracy", "f1"])
    )


def _save_best_model(
    models: WordModelSet,
    results_df: DataFrame,
    key_col: str,
    flag_col: str,
    model_path: str,
) -> DataFrame:
    results_table = results_df.toArrow()
    for best_key in results_table.filter(results_table[flag_col])[key_col].to_pylist():
        models[best_key].save(model_path)
        log.info("Saved the model with %s %s at %s", key_col, best_key, model_path)
    return results_df.sparkSession.createDataFrame(results_table, results_df.schema)
