"""Run the prepare, train, evaluate and predict stages as one resumable pipeline."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from textscreen.models.epochs import TrainingSchedule
from textscreen.models.loading import load_model
from textscreen.models.word_recipe import WordRecipe
from textscreen.operators.frames import repartition_if_small
from textscreen.plans.evaluate import evaluate
from textscreen.plans.predict import read_messages, predict_scam_probabilities
from textscreen.plans.prepare import prepare
from textscreen.plans.train import train
from textscreen.sources.commits import CommitLog
from textscreen.sources.files import join_path, compute_data_fingerprint
from textscreen.sources.labelled import Source
from textscreen.sources.tables import write_table

log = logging.getLogger(__name__)


class StageRunner:
    """Runs stages in order, skipping those that a previous run completed with the same inputs.

    Running a stage forces all downstream stages to run as well.
    """

    def __init__(self, spark: SparkSession, work_path: str):
        self._log = CommitLog(spark, work_path)
        self._finished: dict[str, dict] = {}

    def run(self, name: str, inputs: object, stage_fn: Callable[[], object]) -> object:
        """Run ``stage_fn`` or reuse its committed result, which must be small and JSON-serializable."""
        entry = self._log.current.get(name)
        if entry and entry["inputs"] == repr(inputs):
            log.info("Skipping the finished stage '%s'", name)
        else:
            if entry:
                log.warning(
                    "The inputs of stage '%s' changed; it and all later ones rerun.",
                    name,
                )
            if self._log.current != self._finished:
                # Invalidate this stage and all downstream stages before their outputs change.
                self._log.commit(self._finished)
            entry = {"inputs": repr(inputs), "result": stage_fn()}
            self._log.commit({**self._finished, name: entry})
        self._finished[name] = entry
        return entry["result"]


def run_all(
    spark: SparkSession,
    sources: Sequence[Source],
    inbox_path: str,
    work_path: str,
    cap: int | None = None,
    recipe: WordRecipe = WordRecipe(),
    schedule: TrainingSchedule = TrainingSchedule(),
) -> DataFrame:
    """Run the full pipeline, from labelled sources to predictions for messages with non-null text.

    Stages share data only through ``corpus``, ``model``, ``evaluation`` and ``predictions`` under
    ``work_path``, so an interrupted job can safely be rerun.

    Returns:
        The stored predictions, with columns for the corpus row count and the model's test F1.
    """
    corpus_path, model_path, evaluation_path, predictions_path = (
        join_path(work_path, name)
        for name in ("corpus", "model", "evaluation", "predictions")
    )

    def build_corpus() -> int:
        return prepare(
            spark, sources, corpus_path, cap, "parquet", schedule.seed
        ).corpus.count()

    def train_model() -> int:
        return train(spark, corpus_path, model_path, recipe, schedule).best_epoch

    def evaluate_model() -> float:
        return evaluate(
            spark, corpus_path, model_path, evaluation_path, schedule.seed
        ).f1

    def score_inbox() -> None:
        messages_df = repartition_if_small(read_messages(spark, inbox_path))
        write_table(
            predict_scam_probabilities(load_model(spark, model_path), messages_df),
            predictions_path,
        )

    source_fingerprints = [
        (source, compute_data_fingerprint(spark, source.path)) for source in sources
    ]
    runner = StageRunner(spark, work_path)
    corpus_row_count = runner.run(
        "prepare", (source_fingerprints, cap, schedule.seed), build_corpus
    )
    runner.run("train", (recipe, schedule), train_model)
    test_f1 = runner.run("evaluate", (), evaluate_model)
    runner.run(
        "predict",
        (inbox_path, compute_data_fingerprint(spark, inbox_path)),
        score_inbox,
    )
    return spark.read.parquet(predictions_path).withColumns(
        {"corpus_rows": lit(corpus_row_count).cast("long"), "test_f1": lit(test_f1)}
    )
