"""Tests for training jobs: holdout metrics, optimality, restarts and degenerate corpora."""

import logging
import math
import os
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer

from tests import by_hand
from tests.helpers import (
    to_sorted_tuples,
    assert_same_rows,
    load_distinct_messages,
    compute_f1,
    run_sql,
    load_valid_records,
)
from tests.odd_tables import MODEL_TABLES, write_data_dir, write_rows
from tests.test_metrics import HISTORIES
from textscreen.errors import TextScreenError
from textscreen.functions.text import words
from textscreen.models import network
from textscreen.models.epochs import Quality, TrainingSchedule, best_epoch
from textscreen.models.loading import load_model
from textscreen.models.logistic import fit_logistic, build_logistic_model
from textscreen.models.naive_bayes import fit_naive_bayes, fit_smoothing_candidates
from textscreen.models.word_model import WordModel
from textscreen.models.word_recipe import AdaGrad, WordRecipe
from textscreen.operators.frames import create_literal_df
from textscreen.plans import end_to_end, studies
from textscreen.plans.evaluate import evaluate
from textscreen.plans.prepare import create_corpus_table
from textscreen.plans.refresh import refresh_model
from textscreen.plans.train import EpochTrainer, checkpoint_path, train
from textscreen.queries import corpus, evaluation, screening, training
from textscreen.queries.inputs import examples
from textscreen.queries.preparation_sql import MERGED_CORPUS
from textscreen.sources.labelled import get_all_sources
from textscreen.sources.tables import SCHEMAS, table_path

PER_EXAMPLE_QUERIES = [
    training.train_classifier,
    training.train_network_head,
    training.cross_validate_classifier,
]


def held_out(rows):
    return [row for row in rows if row["split"] == "test"]


@pytest.mark.parametrize(
    ("query", "folder", "f1", "accuracy"),
    [
        (training.train_classifier, "sample_dir", 0.88, 0.0),
        (training.train_classifier, "large_dir", 0.95, 0.96),
        (training.train_network_head, "sample_dir", 0.88, 0.0),
        (training.train_network_head, "large_dir", 0.93, 0.0),
    ],
)
def test_holdout_metrics_meet_thresholds(spark, request, query, folder, f1, accuracy):
    data_dir = request.getfixturevalue(folder)
    result = query(spark, data_dir).toArrow()
    split_df = corpus.stratified_split(spark, data_dir)
    assert to_sorted_tuples(result.select(split_df.columns)) == to_sorted_tuples(
        split_df
    )
    rows = held_out(result.to_pylist())
    assert compute_f1(rows) >= f1
    assert np.mean([row["label"] == row["prediction"] for row in rows]) >= accuracy


def test_cross_validation_f1_meets_threshold(spark, sample_dir):
    assert (
        compute_f1(training.cross_validate_classifier(spark, sample_dir).collect())
        >= 0.92
    )


def test_fold_is_scored_by_model_trained_on_other_folds(spark, odd_dir):
    df = examples(spark, odd_dir)
    scores_df = (
        studies.cross_validate(df)
        .where("fold = 3")
        .select("row_id", "scam_probability")
    )
    model = fit_naive_bayes(df.join(scores_df, "row_id", "left_anti"))
    expected = model.score(df.join(scores_df, "row_id", "left_semi")).collect()
    assert_same_rows(
        scores_df, [(row.row_id, by_hand.sigmoid(row.margin)) for row in expected]
    )


def test_category_models_meet_f1_threshold_and_are_saved(spark, large_dir, tmp_path):
    df = examples(spark, large_dir)
    test_rows = held_out(studies.train_per_category(df, str(tmp_path)).collect())
    for category in ("sms", "email", "url"):
        category_rows = [row for row in test_rows if row.category == category]
        assert compute_f1(category_rows) >= 0.90
        sample_df = df.where(df["row_id"] == category_rows[0].row_id)
        margin = (
            load_model(spark, str(tmp_path / category))
            .score(sample_df)
            .collect()[0]
            .margin
        )
        assert by_hand.sigmoid(margin) == pytest.approx(
            category_rows[0].scam_probability
        )


def test_learning_curve(spark, data_dir, sample_dir):
    source_rows = by_hand.load_labelled_source_rows(data_dir).items()
    sizes = Counter((key[0], row[1]) for key, row in source_rows if key[0] != "curated")
    label_counts = Counter(row["label"] for row in load_valid_records(data_dir))
    curve = training.cap_learning_curve(spark, data_dir).collect()
    assert sorted(row.cap for row in curve) == [0, 20, 200, 2000]
    for row in curve:
        assert row.drawn_rows == sum(
            min(size, row.cap or size) for size in sizes.values()
        )
        assert (row.legit_rows, row.scam_rows) == (label_counts[0], label_counts[1])
        assert row.f1 == pytest.approx(
            2 * row.tp / max(row.tp + row.fp + row.scam_rows, 1)
        )
        assert row.f1 >= 0.90 or row.drawn_rows < 5000


@pytest.mark.parametrize("query", [*PER_EXAMPLE_QUERIES, training.train_per_category])
@pytest.mark.parametrize("size", [0, 1, 7])
def test_training_handles_tiny_single_class_corpora(spark, tmp_path, query, size):
    rows = [(row_id, "win a prize", 1, "sms") for row_id in range(size)]
    result = query(
        spark, write_data_dir(tmp_path, {**MODEL_TABLES, "corpus": rows})
    ).collect()
    assert len(result) == size
    if query in PER_EXAMPLE_QUERIES:
        assert all(0 <= row.scam_probability <= 1 for row in result)
    else:
        assert all(
            row.scam_probability is None and row.prediction is None for row in result
        )


def test_holdout_rows_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (row_id, f"own{row_id} own{row_id}", row_id % 2, "sms") for row_id in range(50)
    ]
    corpus_path = write_rows(tmp_path / "corpus.parquet", "corpus", rows)
    result = train(
        spark, corpus_path, str(tmp_path / "model"), schedule=TrainingSchedule(epochs=1)
    )
    train_tokens = {f"own{row.row_id}" for row in result.split.part("train").collect()}
    assert {row.token for row in result.model.weights.collect()} == {
        "[BIAS]",
        *train_tokens,
    }
    # Each row has a unique token, so the model can only overfit. The metrics must reflect that.
    assert result.quality["train"].accuracy == 1 > result.test.accuracy
    assert result.quality["train"].loss < 0.75 * result.test.loss


@pytest.mark.parametrize(
    ("rows", "text"),
    [
        # Each of the 300,000 words occurs under a single label, in about three texts.
        (
            100_000,
            "array_join(transform(sequence(1, 9), k -> "
            "2 * pmod(hash(id, k), 150000) + id % 2), ' ')",
        ),
        (400, "repeat(IF(id % 2 = 0, '\u4e2d', '\u6587'), 70)"),
    ],
    ids=["many words", "long words"],
)
def test_model_learns_full_vocabulary(spark, tmp_path, rows, text):
    corpus_df = spark.range(rows).selectExpr(
        "id AS row_id", f"{text} AS text", "id % 2 AS label"
    )
    corpus_df.write.parquet(str(tmp_path / "corpus"))
    paths = str(tmp_path / "corpus"), str(tmp_path / "model")
    result = train(spark, *paths, WordRecipe(shards=12), TrainingSchedule(epochs=1))
    n_words = (
        result.split.part("train")
        .selectExpr("explode(split(text, ' '))")
        .distinct()
        .count()
    )
    assert result.model.weights.count() == n_words + 1 and (
        n_words == 2 or n_words > 1 << 18
    )
    assert result.test.accuracy > 0.95


def test_holdout_metrics_and_loss_history_match_trained_model(spark, odd_dir):
    scored = training.train_classifier(spark, odd_dir).collect()
    expected = {}
    for split in ("train", "val", "test"):
        rows = [row for row in scored if row.split == split]
        loss = np.mean(
            [-math.log(abs(1 - row.label - row.scam_probability)) for row in rows]
        )
        accuracy = np.mean([row.label == row.prediction for row in rows])
        expected[split] = (
            split,
            len(rows),
            float(loss),
            float(accuracy),
            compute_f1(rows),
        )
    assert_same_rows(
        evaluation.holdout_metrics(spark, odd_dir), expected.values(), 1e-6
    )

    history = training.training_loss_history(spark, odd_dir).collect()
    assert [row.epoch for row in history] == [1, 2, 3, 4]
    assert all(
        row.reached == (row.epoch <= scored[0].best_epoch + 2) for row in history
    )
    assert all(row.reached == (row.train_loss is not None) for row in history)
    (_, train_rows, train_loss, *_), (_, val_rows, *metrics) = (
        expected["train"],
        expected["val"],
    )
    expected_best = (
        scored[0].best_epoch,
        train_rows,
        val_rows,
        train_loss,
        *metrics,
        True,
        True,
    )
    assert_same_rows([row for row in history if row.kept], [expected_best], 1e-6)


def test_loss_history_has_null_metrics_for_empty_corpus(spark, empty_dir):
    assert to_sorted_tuples(training.training_loss_history(spark, empty_dir)) == [
        (epoch, 0, 0, None, None, None, None, epoch < 4, epoch == 1)
        for epoch in (1, 2, 3, 4)
    ]


def test_refresh_scores_merged_corpus_with_both_models(spark, sample_dir):
    rows = training.refresh_served_model(spark, sample_dir).toArrow().to_pylist()
    merged = {
        (row["source"], row["source_id"]): row
        for row in run_sql(MERGED_CORPUS, sample_dir).to_pylist()
        if row["text"] is not None and row["label"] in (0, 1)
    }
    margin_fn = by_hand.load_margin_function(sample_dir)
    old_scores = {
        key: by_hand.sigmoid(margin_fn(row["text"])) for key, row in merged.items()
    }
    assert_same_rows(
        [
            (row["source"], row["source_id"], row["label"], row["old_probability"])
            for row in rows
        ],
        [(*key, row["label"], old_scores[key]) for key, row in merged.items()],
    )

    def f1(column, split):
        return compute_f1(
            [r | {"prediction": r[column] > 0.5} for r in rows if r["split"] == split]
        )

    improved = f1("new_probability", "val") > f1("old_probability", "val")
    assert {row["replaced"] for row in rows} == {improved}
    assert f1("new_probability", "test") >= 0.88


def test_refresh_promotes_only_strictly_better_model(spark, odd_dir, tmp_path):
    table = str(tmp_path / "corpus")
    model_path = str(tmp_path / "served")
    rows = [
        (n, ("lunch at noon", "win a prize")[n % 2], n % 2, "sms") for n in range(60)
    ]
    create_corpus_table(create_literal_df(spark, rows, SCHEMAS["corpus"]), table)
    WordModel(
        create_literal_df(spark, [("[BIAS]", 1.0, 0.0)], SCHEMAS["saved_model"])
    ).save(model_path)

    def refresh():
        sources = get_all_sources(odd_dir)[-1:]
        return refresh_model(
            spark, sources, table, model_path, schedule=TrainingSchedule(epochs=1)
        )

    first_run = refresh()
    assert first_run.replaced and not refresh().replaced
    assert_same_rows(
        load_model(spark, model_path).weights, first_run.training.model.weights
    )


@pytest.mark.parametrize(("scores", "stop", "best"), HISTORIES)
def test_schedule_stops_early(scores, stop, best):
    schedule = TrainingSchedule(epochs=len(scores))
    history = []
    while not schedule.finished(history):
        history.append(Quality(0.0, 0.0, scores[len(history)]))
    assert (len(history), best_epoch(history)) == (stop, best)


def test_resumed_training_matches_uninterrupted_run(spark, sample_dir):
    rows = training.resume_training(spark, sample_dir).toArrow().to_pylist()
    assert (
        max(
            abs(row["straight_probability"] - row["resumed_probability"])
            for row in rows
        )
        < 1e-9
    )
    predictions = [
        row | {"prediction": row["resumed_probability"] > 0.5} for row in rows
    ]
    assert compute_f1(held_out(predictions)) >= 0.88


def test_restart_resumes_after_last_committed_epoch(
    spark, sample_dir, tmp_path, caplog
):
    corpus_path = table_path(sample_dir, "corpus")
    model_path = str(tmp_path / "stopped")
    baseline = train(spark, corpus_path, str(tmp_path / "straight"))
    EpochTrainer(spark, corpus_path, model_path).run_epochs(until=2)
    # Simulate a crash after writing incorrect weights for epoch 3 but before committing it.
    load_model(spark, checkpoint_path(model_path, 1)).save(
        checkpoint_path(model_path, 3)
    )
    caplog.clear()
    with caplog.at_level(logging.INFO, "textscreen"):
        resumed = train(spark, corpus_path, model_path)
    assert "Epoch 2." not in caplog.text and "Epoch 3." in caplog.text
    np.testing.assert_allclose(resumed.history, baseline.history)
    assert_same_rows(resumed.model.weights, baseline.model.weights)


def test_mid_epoch_task_retries_do_not_change_weights(spark, sample_dir, tmp_path):
    class FlakyAdaGrad(AdaGrad):
        def descend(self, weights, texts, labels, pace):
            super().descend(weights, texts, labels, pace)
            task = TaskContext.get()
            if task.attemptNumber() == 0 and task.partitionId() < 3:
                raise RuntimeError("lost for the test")

    corpus_path = table_path(sample_dir, "corpus")
    schedule = TrainingSchedule(epochs=2)
    baseline = train(
        spark, corpus_path, str(tmp_path / "steady"), WordRecipe(), schedule
    )
    retried = train(
        spark,
        corpus_path,
        str(tmp_path / "shaken"),
        WordRecipe(FlakyAdaGrad()),
        schedule,
    )
    assert_same_rows(retried.model.weights, baseline.model.weights)


def test_training_restarts_when_corpus_changes(spark, tmp_path, caplog):
    def train_and_get_vocabulary(text, size):
        rows = [(row_id, text, row_id % 2, "sms") for row_id in range(size)]
        corpus_path = write_rows(tmp_path / "corpus.parquet", "corpus", rows)
        result = train(
            spark,
            corpus_path,
            str(tmp_path / "model"),
            schedule=TrainingSchedule(epochs=1),
        )
        return {row.token for row in result.model.weights.collect()}

    assert "before" in train_and_get_vocabulary("before", 20)
    assert "starts again" not in caplog.text
    assert "afterwards" in train_and_get_vocabulary("afterwards", 20)
    assert "The corpus changed; training starts again" in caplog.text


def test_touching_or_moving_corpus_directory_preserves_progress(spark, tmp_path):
    corpus_dir = tmp_path / "corpus"
    model_path = str(tmp_path / "model")
    write_rows(
        corpus_dir / "part.parquet",
        "corpus",
        [(n, "text", n % 2, "sms") for n in range(20)],
    )
    EpochTrainer(spark, str(corpus_dir), model_path).run_epochs(until=1)
    os.utime(corpus_dir, (0, 0))
    moved_dir = str(corpus_dir.rename(tmp_path / "moved"))
    assert len(EpochTrainer(spark, moved_dir, model_path).history) == 1
    assert not EpochTrainer(spark, moved_dir, model_path, WordRecipe(shards=16)).history


def test_evaluation_reuses_test_split_from_training(spark, odd_dir, tmp_path, caplog):
    corpus_path = table_path(odd_dir, "corpus")
    model_path = str(tmp_path / "model")
    trained = train(spark, corpus_path, model_path, schedule=TrainingSchedule(epochs=1))
    old_rows = [tuple(row.values()) for row in load_valid_records(odd_dir)]
    new_rows = [(-row_id, "another text", row_id % 2, "sms") for row_id in range(1, 99)]

    def run_eval(rows, seed):
        path = write_rows(tmp_path / "corpus.parquet", "corpus", rows)
        result = evaluate(spark, path, model_path, str(tmp_path / "report"), seed)
        return result.f1, result.report.where("name = 'accuracy'").first().support

    assert run_eval(old_rows + new_rows, seed=7) == (
        trained.test.f1,
        trained.split.size("test"),
    )
    assert "may have been seen" not in caplog.text
    assert run_eval(new_rows, seed=7)[1] == 10
    assert "may have been seen" in caplog.text


class RidgeProblem:
    """L2-regularised logistic objective over dense features, minimised by Newton's method."""

    def __init__(self, data_dir):
        rows = load_valid_records(data_dir)
        token_sets = [{"[BIAS]", *by_hand.words(row["text"])} for row in rows]
        counts = Counter(token for tokens in token_sets for token in tokens)
        self.counts = {token: count for token, count in counts.items() if count >= 3}
        presence = [[token in tokens for token in self.counts] for tokens in token_sets]
        self.features = np.array(presence, float)
        self.labels = np.array([row["label"] for row in rows])
        self.penalty = np.array([0.01 * (token != "[BIAS]") for token in self.counts])

    def objective(self, weights):
        margins = self.features @ weights
        loss = np.mean(np.logaddexp(0, margins) - self.labels * margins)
        return loss + self.penalty @ weights**2 / 2

    def minimum(self):
        features = self.features
        weights = np.zeros(len(self.counts))
        for _ in range(8):
            probs = 1 / (1 + np.exp(-features @ weights))
            gradient = (probs - self.labels) @ features / len(
                probs
            ) + self.penalty * weights
            hessian = features.T * (probs * (1 - probs)) @ features / len(probs)
            weights -= np.linalg.solve(hessian + np.diag(self.penalty), gradient)
        return self.objective(weights)

    def assert_solved_by(self, result_df):
        rows = {row.token: row for row in result_df.collect()}
        assert {token: row.row_count for token, row in rows.items()} == self.counts
        weights = np.array([rows[token].weight for token in self.counts])
        assert self.objective(weights) <= self.minimum() * 1.001 and weights.all()
        return weights


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_logistic_fit_is_optimal_and_saved_model_margins_match(
    spark, request, tmp_path, folder
):
    data_dir = request.getfixturevalue(folder)
    problem = RidgeProblem(data_dir)
    result_df = training.fit_logistic_model(spark, data_dir)
    weights = problem.assert_solved_by(result_df)
    build_logistic_model(result_df).save(str(tmp_path))
    margins_df = (
        load_model(spark, str(tmp_path))
        .score(examples(spark, data_dir))
        .select("margin")
    )
    assert_same_rows(margins_df, zip(problem.features @ weights))


def test_network_head_training_raises_if_not_converged(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(network, "MAX_HEAD_ITERATIONS", 3)
    with pytest.raises(TextScreenError, match="did not converge"):
        training.train_network_head(spark, sample_dir)


def test_logistic_fit_requires_both_labels(spark, odd_dir, empty_dir):
    assert fit_logistic(examples(spark, odd_dir).where("label = 1")) is None
    assert training.fit_logistic_model(spark, empty_dir).isEmpty()


@pytest.mark.parametrize("filler", range(3))
def test_naive_bayes_ties_resolve_to_legit_despite_rounding_error(spark, filler):
    # Both classes have equal word totals. Smoothed scam-to-legit odds are a=2, b=3 and c=1/6.
    rows = [
        ("a b b b b b b b b", 1),
        ("b b c c c c c e e", 0),
        *[("e", 0), ("e", 1)] * filler,
    ]
    models = fit_smoothing_candidates(
        create_literal_df(spark, rows, "text STRING, label INT"), [1.0]
    )
    texts = [
        " ".join(order * repeats)
        for order in permutations("abc")
        for repeats in (1, 7, 80)
    ]
    scored_df = models.score_each(
        create_literal_df(spark, zip(texts), "text STRING"), "alpha", [1.0]
    )
    assert {row.margin for row in scored_df.collect()} == {0.0}


def test_naive_bayes_matches_mllib(spark, odd_dir):
    df = examples(spark, odd_dir).withColumn("words", words("text"))
    features_df = (
        CountVectorizer(inputCol="words", outputCol="features").fit(df).transform(df)
    )
    mllib_model = NaiveBayes().fit(features_df)
    model = fit_naive_bayes(df)
    # MLlib also smooths the class priors, whereas our model uses unsmoothed class frequencies.
    shift = (
        np.log(np.bincount(df.toArrow()["label"]) / df.count())
        - mllib_model.pi.toArray()
    )
    raw = mllib_model.transform(features_df).select("row_id", "rawPrediction").collect()
    scored_df = model.score(df).select("row_id", "legit_logit", "scam_logit")
    assert_same_rows(
        scored_df, [(row_id, *logits.toArray() + shift) for row_id, logits in raw]
    )


def test_end_to_end_predictions_agree_with_saved_model(spark, sample_dir):
    rows = screening.sources_to_verdicts(spark, sample_dir).collect()
    margin_fn = by_hand.load_margin_function(sample_dir)
    messages = load_distinct_messages(sample_dir)
    flagged = {row["message_id"]: margin_fn(row["text"]) > 0 for row in messages}
    assert sorted(row.message_id for row in rows) == sorted(flagged)
    assert (
        np.mean([(row.label == "scam") == flagged[row.message_id] for row in rows])
        >= 0.93
    )
    assert rows[0].corpus_rows >= 5000 and rows[0].test_f1 >= 0.85


def test_restarted_job_skips_completed_stages(spark, odd_dir, tmp_path, monkeypatch):
    def run_pipeline(cap=None):
        inbox = table_path(odd_dir, "inbox")
        schedule = TrainingSchedule(epochs=1)
        sources = get_all_sources(odd_dir)
        return end_to_end.run_all(
            spark, sources, inbox, str(tmp_path), cap, schedule=schedule
        )

    def crash(*_):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(end_to_end, "evaluate", crash)
        run_pipeline()
    monkeypatch.setattr(end_to_end, "prepare", crash)
    monkeypatch.setattr(end_to_end, "train", crash)
    assert run_pipeline().count() == len(load_distinct_messages(odd_dir))
    with pytest.raises(RuntimeError):
        run_pipeline(cap=5)
