"""Retrain on newly labelled rows, and promote the new model only if it beats the served one."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from textscreen.functions.verdicts import scam_probability
from textscreen.models.base import Model
from textscreen.models.epochs import Quality, TrainingSchedule
from textscreen.models.loading import load_model
from textscreen.models.word_recipe import WordRecipe
from textscreen.operators.corpus import filter_valid_examples
from textscreen.operators.frames import repartition_if_small
from textscreen.plans.prepare import SOURCE_KEY, MergeResult, merge_sources
from textscreen.plans.train import TrainingResult, train
from textscreen.sources.corpus import source_row_id
from textscreen.sources.files import join_path
from textscreen.sources.labelled import Source

log = logging.getLogger(__name__)

CANDIDATE_FOLDER = "_candidate"


@dataclass(frozen=True)
class RefreshResult:
    """Merge and training results of :func:`refresh_model`, and whether the model was replaced."""

    merge: MergeResult
    training: TrainingResult
    old_model: Model
    replaced: bool

    def row_report(self) -> DataFrame:
        """Return each valid row of the merged corpus with its split and both models' probabilities."""
        df = filter_valid_examples(self.merge.corpus).withColumn(
            "row_id", source_row_id()
        )
        df = repartition_if_small(self.training.split.apply(df))
        models = {
            "old_probability": self.old_model,
            "new_probability": self.training.model,
        }
        for probability_col, model in models.items():
            df = model.score(df).withColumn(
                probability_col, scam_probability(col("margin"))
            )
        replaced = lit(self.replaced).alias("replaced")
        return df.select(*SOURCE_KEY, "label", "split", *models, replaced)


def refresh_model(
    spark: SparkSession,
    sources: Sequence[Source],
    table_path: str,
    served_path: str,
    recipe: WordRecipe = WordRecipe(),
    schedule: TrainingSchedule = TrainingSchedule(),
) -> RefreshResult:
    """Merge the sources into a corpus table, retrain, and promote the new model if it is better.

    Promotion requires a strictly higher scam-class F1 on the validation split; test metrics are
    only reported. The candidate is trained in a separate directory and promoted in one atomic
    commit, so a complete model is served even if the job is interrupted.

    Raises:
        ModelNotFoundError: If there is no served model. Raised before any processing starts.
    """
    old_model = load_model(spark, served_path)
    merge_result = merge_sources(spark, sources, table_path)
    training_result = train(
        spark, table_path, join_path(served_path, CANDIDATE_FOLDER), recipe, schedule
    )
    holdout_df = repartition_if_small(
        training_result.split.rows.where(col("split") != "train")
    )
    old_metrics = Quality.per_split(old_model.score(holdout_df))
    new_metrics = training_result.quality
    for split in ("val", "test"):
        log.info(
            "On the %s rows. In service: %s. Retrained: %s",
            split,
            old_metrics[split],
            new_metrics[split],
        )
    should_promote = new_metrics["val"].f1 > old_metrics["val"].f1
    if should_promote:
        training_result.save(served_path)
    log.info(
        "The model at %s %s",
        served_path,
        "was replaced" if should_promote else "stays in service",
    )
    return RefreshResult(merge_result, training_result, old_model, should_promote)
