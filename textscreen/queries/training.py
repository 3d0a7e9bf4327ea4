"""Model training, tuning and selection queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from textscreen.functions.verdicts import scam_probability
from textscreen.models import logistic, naive_bayes
from textscreen.models.loading import load_model
from textscreen.models.network import SubwordEmbeddings, train_head
from textscreen.operators.corpus import filter_valid_examples
from textscreen.operators.frames import create_literal_df, repartition_if_small
from textscreen.operators.splits import StratifiedSplit
from textscreen.plans import selection, studies
from textscreen.plans.prepare import create_corpus_table
from textscreen.plans.refresh import refresh_model
from textscreen.plans.train import (
    EpochTrainer,
    TrainingResult,
    fine_tune,
    predict_splits,
    train,
)
from textscreen.queries.inputs import examples, saved_model
from textscreen.session import run_concurrently
from textscreen.settings import EPOCHS
from textscreen.sources.labelled import (
    get_all_sources,
    get_uncapped_source_names,
    get_raw_sources,
    read_sources,
)
from textscreen.sources.tables import SCHEMAS, read_table, table_path
from textscreen.sources.workspace import new_scratch_path


def train_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with early stopping, save the best epoch's model and score every example with it."""
    result = train(
        spark, table_path(data_dir, "corpus"), new_scratch_path(spark, "model")
    )
    predictions_df = predict_splits(result.model, result.split)
    return predictions_df.withColumn("best_epoch", lit(result.best_epoch))


def training_loss_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model and return its training loss and validation loss, accuracy and F1 per epoch."""
    result = train(
        spark, table_path(data_dir, "corpus"), new_scratch_path(spark, "model")
    )
    return result.history_report(EPOCHS)


def refresh_served_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge sources, retrain and serve the better model; return both models' per-example scores."""
    corpus_path = new_scratch_path(spark, "merged-corpus")
    served_model_path = new_scratch_path(spark, "served-model")
    create_corpus_table(read_table(spark, data_dir, "corpus"), corpus_path)
    saved_model(spark, data_dir).save(served_model_path)
    return refresh_model(
        spark, get_all_sources(data_dir), corpus_path, served_model_path
    ).row_report()


def resume_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare scores from an uninterrupted training run and one resumed after epoch 2."""
    corpus_path = table_path(data_dir, "corpus")

    def train_with_restart() -> TrainingResult:
        model_path = new_scratch_path(spark, "resumed-model")
        EpochTrainer(spark, corpus_path, model_path).run_epochs(until=2)
        return train(spark, corpus_path, model_path)

    uninterrupted, resumed = run_concurrently(
        spark,
        lambda: train(spark, corpus_path, new_scratch_path(spark, "model")),
        train_with_restart,
    )
    df = repartition_if_small(resumed.split.rows)
    models = {
        "straight_probability": uninterrupted.model,
        "resumed_probability": resumed.model,
    }
    for column_name, model in models.items():
        df = model.score(df).withColumn(column_name, scam_probability(col("margin")))
    return df.select("row_id", "label", "split", *models)


def fit_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a naive Bayes baseline; return its weights (empty if a class is missing)."""
    model = naive_bayes.fit_naive_bayes(repartition_if_small(examples(spark, data_dir)))
    if model is None:
        return create_literal_df(spark, [], SCHEMAS["saved_model"])
    model_path = new_scratch_path(spark, "model")
    model.save(model_path)
    return load_model(spark, model_path).weights


def fit_logistic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a ridge logistic model; return its weights (empty if a class is missing)."""
    weights_df = logistic.fit_logistic(repartition_if_small(examples(spark, data_dir)))
    if weights_df is None:
        return create_literal_df(
            spark, [], "token STRING, row_count BIGINT, weight DOUBLE"
        )
    logistic.build_logistic_model(weights_df).save(new_scratch_path(spark, "model"))
    return weights_df


def fine_tune_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved model's weights after four more epochs on the corpus with weight decay."""
    examples_df = repartition_if_small(examples(spark, data_dir))
    return fine_tune(
        saved_model(spark, data_dir), examples_df, new_scratch_path(spark, "model")
    ).weights


def train_network_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a classifier head on frozen subword embeddings, then score every example."""
    split = StratifiedSplit(examples(spark, data_dir))
    embeddings = SubwordEmbeddings(read_table(spark, data_dir, "token_vocab"))
    model = train_head(
        repartition_if_small(split.part("train")), split.quotas["train"], embeddings
    )
    model.save(new_scratch_path(spark, "model"))
    return predict_splits(model, split)


def train_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save SMS, e-mail and URL models, then score each text with its category's model."""
    return studies.train_per_category(
        examples(spark, data_dir), new_scratch_path(spark, "models")
    )


def cross_validate_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each example's out-of-fold score from five-fold cross-validation."""
    return studies.cross_validate(examples(spark, data_dir))


def missing_category_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each category using a model trained with that category held out."""
    return studies.evaluate_leave_one_category_out(examples(spark, data_dir))


def cap_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with several class caps and evaluate each model on the corpus."""
    sources = get_all_sources(data_dir)
    return studies.cap_learning_curve(
        read_sources(spark, sources),
        examples(spark, data_dir),
        get_uncapped_source_names(sources),
    )


def tune_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit naive Bayes with five smoothing values, validate on the raw sources and save the best."""
    validation_df = filter_valid_examples(
        read_sources(spark, get_raw_sources(data_dir))
    )
    return selection.tune_smoothing(
        repartition_if_small(examples(spark, data_dir)),
        repartition_if_small(validation_df),
        new_scratch_path(spark, "model"),
    )


def promote_best_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each epoch's checkpoint on the corpus and save the one early stopping selects."""
    return selection.promote_best_checkpoint(
        read_table(spark, data_dir, "epoch_checkpoints"),
        repartition_if_small(examples(spark, data_dir)),
        new_scratch_path(spark, "model"),
    )
