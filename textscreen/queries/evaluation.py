"""Queries for model evaluation and error analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from textscreen.functions.confusion import metric_columns
from textscreen.functions.verdicts import prediction, verdict
from textscreen.models.loading import load_model
from textscreen.operators import curves
from textscreen.operators.corpus import filter_valid_examples
from textscreen.operators.frames import (
    create_literal_df,
    repartition_if_small,
    fill_missing_groups,
)
from textscreen.operators.metrics import CLASS_METRICS, compute_confusion_counts
from textscreen.plans.evaluate import evaluate
from textscreen.plans.train import train
from textscreen.queries.inputs import examples, saved_model
from textscreen.sources.labelled import get_raw_sources, read_sources
from textscreen.sources.tables import read_table, table_path
from textscreen.sources.workspace import new_scratch_path


def evaluate_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classification report and confusion counts for the recomputed test split."""
    corpus_path = table_path(data_dir, "corpus")
    model_path = table_path(data_dir, "saved_model")
    report_df = evaluate(
        spark, corpus_path, model_path, new_scratch_path(spark, "evaluation")
    ).report
    return report_df.where(col("name") != "accuracy").select(
        "name",
        "support",
        "predicted_legit",
        "predicted_scam",
        *CLASS_METRICS,
        "accuracy"
    )


def holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model and report loss, accuracy and F1 per split to detect overfitting."""
    result = train(
        spark, table_path(data_dir, "corpus"), new_scratch_path(spark, "model")
    )
    rows = [
        (name, result.split.size(name), *metrics)
        for name, metrics in result.quality.items()
    ]
    schema = "split STRING, examples BIGINT, loss DOUBLE, accuracy DOUBLE, f1 DOUBLE"
    return create_literal_df(spark, rows, schema).where(col("examples") > 0)


def evaluate_on_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the model on each raw source's untruncated, uncleaned texts, as in production."""
    sources = [source.uncut() for source in get_raw_sources(data_dir)]
    scored_df = saved_model(spark, data_dir).score(
        repartition_if_small(filter_valid_examples(read_sources(spark, sources)))
    )
    counts_df = compute_confusion_counts(scored_df, ["source"])
    per_source_df = fill_missing_groups(
        counts_df, "source", [source.name for source in sources]
    )
    return per_source_df.select("*", *metric_columns("accuracy", "f1"))


def worst_mistakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most confident misclassifications for each category and label."""
    scored_df = saved_model(spark, data_dir).score(
        repartition_if_small(examples(spark, data_dir))
    )
    misclassified_df = curves.find_top_misclassifications(
        scored_df, ["category", "label"]
    )
    return misclassified_df.select(
        "row_id", "category", "label", "mistake_rank", "margin", "text"
    )


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the model, reload it using only the saved files and classify the corpus with it."""
    model_path = new_scratch_path(spark, "model")
    saved_model(spark, data_dir).save(model_path)
    model = load_model(spark, model_path)
    margin = col("margin")
    return model.score(
        repartition_if_small(read_table(spark, data_dir, "corpus"))
    ).select(
        "row_id",
        "legit_logit",
        "scam_logit",
        prediction(margin).alias("prediction"),
        verdict(margin, model.label_names).alias("prediction_name"),
    )
