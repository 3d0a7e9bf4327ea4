"""Experiments that train multiple naive Bayes models on different subsets of the data.

Each experiment shares one word count pass and one scoring pass across all of its models.
"""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, explode, lit

from textscreen.functions.confusion import CELLS, metric_columns
from textscreen.functions.verdicts import probability_columns
from textscreen.models.naive_bayes import WordCounts
from textscreen.operators.corpus import candidates, deduplicate, labelled
from textscreen.operators.frames import (
    create_literal_df,
    repartition_if_small,
    fill_missing_groups,
)
from textscreen.operators.metrics import compute_confusion_counts, quality
from textscreen.operators.sampling import with_cap_tier
from textscreen.operators.splits import NUM_FOLDS, StratifiedSplit, with_folds
from textscreen.plans.reporting import log_table
from textscreen.session import run_concurrently
from textscreen.settings import CATEGORIES, CLASS_CAP, SEED
from textscreen.sources.files import join_path
from textscreen.sources.workspace import materialize

log = logging.getLogger(__name__)

CAPS = (20, 200, CLASS_CAP)
NO_CAP = 0


def cross_validate(
    examples_df: DataFrame, num_folds: int = NUM_FOLDS, seed: int = SEED
) -> DataFrame:
    """Return an out-of-fold prediction for each example, and log per-fold metrics."""
    folds_df = repartition_if_small(
        with_folds(examples_df.select("row_id", "text", "label"), num_folds, seed)
    )
    word_counts = WordCounts(
        folds_df, {fold: col("fold") != fold for fold in range(num_folds)}
    )
    scored_df = word_counts.model_per_subset().score_by(folds_df, "fold")
    # A fold has no model if its training folds lack a label, so fall back to their class prior.
    prior = lit([word_counts.prior_margin(fold) for fold in range(num_folds)])[
        col("fold")
    ]
    scored_df = materialize(
        scored_df.withColumn("margin", coalesce("margin", prior)).drop("text")
    )
    fold_metrics_df = quality(scored_df, ["fold"]).select("fold", "accuracy", "f1")
    log_table(log, "Cross-validation", fold_metrics_df, sort=True)
    return scored_df.select(
        "row_id", "label", "fold", *probability_columns(col("margin"))
    )


def train_per_category(
    examples_df: DataFrame,
    models_path: str,
    categories: Sequence[str] = CATEGORIES,
    seed: int = SEED,
) -> DataFrame:
    """Save a model per category under ``models_path``, and score rows with their category's model.

    If a category's training rows lack either label, it gets no model and its rows are not scored.
    """
    category = col("category")
    split_df = repartition_if_small(
        StratifiedSplit(examples_df, seed).rows.where(category.isin(*categories))
    )
    subset_filters = {name: category == name for name in categories}
    models = WordCounts(
        split_df.where(col("split") == "train"), subset_filters
    ).model_per_subset()
    save_tasks = [
        partial(models[name].save, join_path(models_path, name))
        for name in models.names
    ]
    run_concurrently(examples_df.sparkSession, *save_tasks)
    return models.score_by(split_df, "category").select(
        "row_id", "category", "label", "split", *probability_columns(col("margin"))
    )


def evaluate_leave_one_category_out(
    examples_df: DataFrame, categories: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Hold out each category in turn and use it to evaluate a model trained on the others."""
    category = col("category")
    filtered_df = repartition_if_small(examples_df.where(category.isin(*categories)))
    word_counts = WordCounts(
        filtered_df, {name: category != name for name in categories}
    )
    models = word_counts.model_per_subset()
    train_sizes_df = create_literal_df(
        examples_df.sparkSession,
        [(name, word_counts.rows(name)) for name in models.names],
        "category STRING, train_rows BIGINT",
    )
    confusion_df = compute_confusion_counts(
        models.score_by(filtered_df, "category"), ["category"]
    )
    return (
        train_sizes_df.join(confusion_df, "category", "left")
        .fillna(0)
        .select(
            category.alias("missing_category"),
            "train_rows",
            *CELLS,
            *metric_columns("f1"),
        )
    )


def cap_learning_curve(
    source_df: DataFrame,
    test_df: DataFrame,
    uncapped_sources: Sequence[str] = (),
    caps: Sequence[int] = CAPS,
    seed: int = SEED,
) -> DataFrame:
    """Prepare a corpus, train and evaluate at each of the ascending ``caps``, and uncapped (cap 0).

    ``drawn_rows`` is the number of rows sampled under each cap, excluding ``uncapped_sources``.
    """
    cap_values = [*caps, NO_CAP]
    eligible_caps = F.slice(lit(cap_values), col("tier") + 1, lit(len(cap_values)))
    tiered_df = with_cap_tier(labelled(source_df), caps, uncapped_sources, seed)
    sampled_df = tiered_df.withColumn("cap", explode(eligible_caps)).drop("tier")
    corpora_df = deduplicate(candidates(sampled_df), within=["cap"])
    models = WordCounts(
        corpora_df, {cap: col("cap") == cap for cap in cap_values}
    ).model_per_subset()

    # A corpus that lacks either label has no model, so use a zero margin, which flags nothing.
    scored_df = models.score_each(
        repartition_if_small(test_df), "cap", cap_values
    ).fillna({"margin": 0.0})
    sample_sizes_df = sampled_df.groupBy("cap").agg(
        count_if(~col("source").isin(list(uncapped_sources))).alias("drawn_rows")
    )
    metrics_df = sample_sizes_df.join(
        compute_confusion_counts(scored_df, ["cap"]), "cap", "full"
    )
    return fill_missing_groups(metrics_df, "cap", cap_values).select(
        "cap",
        "drawn_rows",
        (col("tp") + col("fn")).alias("scam_rows"),
        (col("tn") + col("fp")).alias("legit_rows"),
        "tp",
        "fp",
        *metric_columns("f1"),
    )
