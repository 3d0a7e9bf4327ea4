"""Analysis of validation outputs from training runs: validity, early stopping, prediction flips."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_if,
    desc,
    lag,
    row_number,
    when,
)

from textscreen.functions.verdicts import logit_margin, prediction
from textscreen.operators.corpus import labelled
from textscreen.settings import LABELS, EARLY_STOPPING_PATIENCE

EVALUATION_KEY = ("run_id", "epoch")
OUTPUT_KEY = (*EVALUATION_KEY, "row_id")


def with_margin(outputs: DataFrame) -> DataFrame:
    """Replace ``logits`` with ``margin``, which is null if the logits or the label are invalid."""
    margin = when(col("label").isin(*LABELS), logit_margin(col("logits")))
    return outputs.withColumn("margin", margin).drop("logits")


def valid(outputs: DataFrame) -> DataFrame:
    """Return the outputs with a known label and two finite logits, including duplicates."""
    return with_margin(labelled(outputs)).where(col("margin").isNotNull())


def deduplicate_outputs(outputs: DataFrame) -> DataFrame:
    """Keep one output per run, epoch and example."""
    return outputs.dropDuplicates(list(OUTPUT_KEY))


def with_early_stopping(
    history: DataFrame,
    run_cols: Sequence[str] = (),
    patience: int = EARLY_STOPPING_PATIENCE,
) -> DataFrame:
    """Flag the epochs each run ``reached`` under early stopping, and the best as ``promoted``.

    ``history`` has one ``f1`` per run and ``epoch``. A run stops after ``patience`` consecutive
    evaluations without a strict improvement on its best F1. Ties go to the earliest epoch.
    """
    epoch_window = Window.partitionBy(*run_cols).orderBy("epoch")
    preceding_window = epoch_window.rowsBetween(Window.unboundedPreceding, -1)
    rank_window = Window.partitionBy(*run_cols).orderBy(
        desc("reached"), desc("f1"), "epoch"
    )
    recent_stale_count = count_if("stale").over(epoch_window.rowsBetween(-patience, -1))
    return (
        history.withColumn("stale", col("f1") <= F.max("f1").over(preceding_window))
        .withColumn("allowed", recent_stale_count < patience)
        .withColumn("reached", bool_and("allowed").over(epoch_window))
        .withColumn("promoted", row_number().over(rank_window) == 1)
        .drop("stale", "allowed")
    )


def select_best_epochs(
    history: DataFrame, run_cols: Sequence[str], patience: int = EARLY_STOPPING_PATIENCE
) -> DataFrame:
    """Return the stopping epoch, best epoch and best F1 for each run."""

    def max_if(flag_col: str, value_col: str) -> Column:
        return F.max(when(col(flag_col), col(value_col)))

    return (
        with_early_stopping(history, run_cols, patience)
        .groupBy(*run_cols)
        .agg(
            max_if("reached", "epoch").alias("stop_epoch"),
            max_if("promoted", "epoch").alias("best_epoch"),
            max_if("promoted", "f1").alias("best_f1"),
        )
    )


def count_prediction_flips(outputs: DataFrame) -> DataFrame:
    """Count predictions that became correct (``repaired``) or incorrect (``broken``) per epoch.

    ``outputs`` must be valid and deduplicated. Each is compared with the example's previous output
    only if that came from the run's previous evaluated epoch. A run's first epoch is omitted.
    """
    window = Window.partitionBy("run_id", "row_id").orderBy("epoch")
    is_correct = col("right")
    was_correct = col("was_right")
    transitions = (
        outputs.select(
            *OUTPUT_KEY, (prediction(col("margin")) == col("label")).alias("right")
        )
        .withColumns(
            {
                "since": lag("epoch").over(window),
                "was_right": lag(is_correct).over(window),
            }
        )
        .groupBy(*EVALUATION_KEY, "since")
        .agg(
            count("*").alias("compared"),
            count_if(is_correct & ~was_correct).alias("repaired"),
            count_if(~is_correct & was_correct).alias("broken"),
        )
    )
    preceding_window = (
        Window.partitionBy("run_id")
        .orderBy("epoch")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    is_consecutive = col("since") == col("previous_epoch")
    totals = [
        F.sum(when(is_consecutive, col(name)).otherwise(0)).alias(name)
        for name in ("compared", "repaired", "broken")
    ]
    return (
        transitions.withColumn("previous_epoch", F.max("epoch").over(preceding_window))
        .where(col("previous_epoch").isNotNull())
        .groupBy(*EVALUATION_KEY, "previous_epoch")
        .agg(*totals)
    )
