"""Jobs that train a classifier from scratch or fine-tune an existing one."""

import logging
from dataclasses import dataclass
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from textscreen.functions.verdicts import probability_columns
from textscreen.models.base import Model, ModelStore
from textscreen.models.epochs import Quality, TrainingSchedule, best_epoch
from textscreen.models.fine_tuning import FineTuningConfig
from textscreen.models.loading import load_model
from textscreen.models.word_model import WordModel
from textscreen.models.word_recipe import (
    WEIGHT_SCHEMA,
    WordRecipe,
    compute_shard_margins,
)
from textscreen.operators.corpus import filter_valid_examples
from textscreen.operators.frames import create_literal_df, repartition_if_small
from textscreen.operators.splits import StratifiedSplit
from textscreen.operators.word_lookup import BIAS_TOKEN
from textscreen.session import run_concurrently
from textscreen.settings import SPLITS
from textscreen.sources.commits import CommitLog
from textscreen.sources.corpus import read_corpus
from textscreen.sources.files import join_path, compute_data_fingerprint

log = logging.getLogger(__name__)

CHECKPOINTS_FOLDER = "_checkpoints"
TEST_ROWS_TABLE = "test_rows"
HISTORY_SCHEMA = (
    "epoch INT, train_rows BIGINT, val_rows BIGINT, train_loss DOUBLE, val_loss DOUBLE, "
    "val_accuracy DOUBLE, val_f1 DOUBLE, reached BOOLEAN, kept BOOLEAN"
)


@dataclass(frozen=True)
class TrainingResult:
    """The result of :func:`train`.

    Attributes:
        history: Validation metrics for each epoch.
        train_history: Training metrics for each epoch. A widening gap from the validation metrics
            indicates overfitting.
        model: The model from the best epoch.
        test: That model's metrics on the test split.
    """

    split: StratifiedSplit
    history: list[Quality]
    train_history: list[Quality]
    model: WordModel
    test: Quality

    @property
    def best_epoch(self) -> int:
        return best_epoch(self.history)

    @property
    def quality(self) -> dict[str, Quality]:
        """The best model's metrics on each split."""
        best_index = self.best_epoch - 1
        return dict(
            zip(
                SPLITS,
                (self.train_history[best_index], self.history[best_index], self.test),
            )
        )

    def save(self, path: str) -> None:
        """Save the best model and its test row keys to an additional location."""
        _save_with_test_rows(self.model, self.split, path)

    def history_report(self, num_epochs: int) -> DataFrame:
        """Return one row for each of the first ``num_epochs`` epochs.

        Metrics are null if the epoch did not run or the split is empty.
        """
        rows = []
        split_sizes = (self.split.size("train"), self.split.size("val"))
        for epoch, train_metrics, val_metrics in zip_longest(
            range(1, num_epochs + 1), self.train_history, self.history
        ):
            train_loss = (
                train_metrics.loss if train_metrics and split_sizes[0] else None
            )
            val_fields = (
                val_metrics if val_metrics and split_sizes[1] else (None, None, None)
            )
            rows.append(
                (
                    epoch,
                    *split_sizes,
                    train_loss,
                    *val_fields,
                    bool(val_metrics),
                    epoch == self.best_epoch,
                )
            )
        return create_literal_df(
            self.split.rows.sparkSession, rows[:num_epochs], HISTORY_SCHEMA
        )


def checkpoint_path(model_path: str, epoch: int) -> str:
    """Return the path of an epoch's checkpoint, which can be loaded like any other model."""
    return join_path(model_path, CHECKPOINTS_FOLDER, f"epoch-{epoch}")


def load_test_rows(examples_df: DataFrame, model_path: str) -> DataFrame | None:
    """Return the examples in a model's test split, or None if it has no saved test row keys."""
    store = ModelStore(examples_df.sparkSession, model_path)
    if TEST_ROWS_TABLE not in store.description.get("tables", {}):
        return None
    return _with_row_key(examples_df).join(
        store.table(TEST_ROWS_TABLE), "row_key", "semi"
    )


def _save_with_test_rows(model: WordModel, split: StratifiedSplit, path: str) -> None:
    model.save(
        path, **{TEST_ROWS_TABLE: _with_row_key(split.part("test")).select("row_key")}
    )


def _with_row_key(examples_df: DataFrame) -> DataFrame:
    """Add ``row_key``, a hash of ID and text, as an ID may map to another text after a corpus edit."""
    return examples_df.withColumn("row_key", xxhash64("row_id", "text"))


class EpochTrainer:
    """Trains a model one epoch at a time, resuming from the last completed epoch.

    An epoch is complete once its checkpoint is saved and its validation metrics are committed, so
    a partially written checkpoint is recomputed. If the data files or settings have changed,
    previous progress is discarded with a warning.
    """

    def __init__(
        self,
        spark: SparkSession,
        corpus_path: str,
        model_path: str,
        recipe: WordRecipe = WordRecipe(),
        schedule: TrainingSchedule = TrainingSchedule(),
    ):
        self._spark = spark
        self._model_path = model_path
        self._schedule = schedule
        self.split, fingerprint = run_concurrently(
            spark,
            lambda: StratifiedSplit(
                filter_valid_examples(read_corpus(spark, corpus_path)), schedule.seed
            ),
            lambda: compute_data_fingerprint(spark, corpus_path),
        )
        log.info(
            "Rows: %s", ", ".join(f"{name} {self.split.size(name)}" for name in SPLITS)
        )
        self._recipe = recipe.for_rows(self.split.size("train"))

        job_config = {
            "corpus": fingerprint,
            "recipe": repr(self._recipe),
            "schedule": repr(schedule),
        }
        self._progress = CommitLog(spark, join_path(model_path, CHECKPOINTS_FOLDER))
        previous_config = self._progress.current.get("job", {})
        if changed_keys := [
            key for key in job_config if previous_config.get(key) != job_config[key]
        ]:
            if previous_config:
                log.warning(
                    "The %s changed; training starts again.",
                    " and the ".join(changed_keys),
                )
            self._progress.commit({"job": job_config, "history": []})

    @property
    def history(self) -> list[Quality]:
        """Validation metrics for each completed epoch."""
        return self._recorded("val")

    def run_epochs(self, until: int | None = None) -> None:
        """Train until the schedule ends, or pause after epoch ``until``."""

        def should_stop() -> bool:
            paused = until is not None and len(self.history) >= until
            return paused or self._schedule.finished(self.history)

        if should_stop():
            return
        if self.history:
            log.info("Resuming after epoch %d", len(self.history))
            weights = self._checkpoint(len(self.history)).margin_weights()
        else:
            weights = create_literal_df(self._spark, [(BIAS_TOKEN, 0.0)], WEIGHT_SCHEMA)
        examples_df = repartition_if_small(
            self.split.rows.where(col("split") != "test")
        )
        with self._recipe.deal(examples_df).cached() as shards:
            while not should_stop():
                epoch = len(self.history) + 1
                if self.split.size("train"):
                    weights = self._recipe.run_epoch(
                        shards, weights, epoch, self._schedule
                    )
                path = checkpoint_path(self._model_path, epoch)
                WordModel.from_margin_weights(weights).save(path)
                weights = self._checkpoint(epoch).margin_weights()
                self._record(
                    epoch, Quality.per_split(compute_shard_margins(shards, weights))
                )

    def finish(self) -> TrainingResult:
        """Run the remaining epochs, then save the best checkpoint and evaluate it on the test split."""
        self.run_epochs()
        selected_epoch = best_epoch(self.history)
        model = self._checkpoint(selected_epoch)
        _, metrics = run_concurrently(
            self._spark,
            lambda: _save_with_test_rows(model, self.split, self._model_path),
            lambda: Quality.per_split(
                model.score(repartition_if_small(self.split.part("test")))
            ),
        )
        log.info(
            "Saved epoch %d at %s. Test: %s",
            selected_epoch,
            self._model_path,
            metrics["test"],
        )
        return TrainingResult(
            self.split, self.history, self._recorded("train"), model, metrics["test"]
        )

    def _record(self, epoch: int, measured: dict[str, Quality]) -> None:
        entry = {split: measured[split]._asdict() for split in ("train", "val")}
        state = self._progress.current
        self._progress.commit(state | {"history": [*state["history"], entry]})
        train_loss = measured["train"].loss
        val_metrics = measured["val"]
        log.info(
            "Epoch %d. Training loss %.4f. Validation: %s",
            epoch,
            train_loss,
            val_metrics,
        )

    def _recorded(self, split: str) -> list[Quality]:
        return [Quality(**entry[split]) for entry in self._progress.current["history"]]

    def _checkpoint(self, epoch: int) -> WordModel:
        return load_model(self._spark, checkpoint_path(self._model_path, epoch))


def train(
    spark: SparkSession,
    corpus_path: str,
    model_path: str,
    recipe: WordRecipe = WordRecipe(),
    schedule: TrainingSchedule = TrainingSchedule(),
) -> TrainingResult:
    """Split a corpus, train with early stopping, save the best model and report its test metrics.

    Rerunning after an interruption resumes from the last completed epoch.
    """
    return EpochTrainer(spark, corpus_path, model_path, recipe, schedule).finish()


def predict_splits(model: Model, split: StratifiedSplit) -> DataFrame:
    """Return each row's label and split, with the model's scam probability and prediction."""
    scored_df = model.score(repartition_if_small(split.rows))
    return scored_df.select(
        "row_id", "label", "split", *probability_columns(scored_df["margin"])
    )


def fine_tune(
    model: WordModel,
    examples_df: DataFrame,
    model_path: str,
    config: FineTuningConfig = FineTuningConfig(),
) -> WordModel:
    """Fine-tune a word model, write a checkpoint per epoch, and save the final model."""
    tuned_model = model
    for epoch, tuned_model in enumerate(config.run(model, examples_df), start=1):
        tuned_model.save(checkpoint_path(model_path, epoch))
        log.info("Stored the checkpoint of epoch %d", epoch)
    tuned_model.save(model_path)
    return load_model(examples_df.sparkSession, model_path)
