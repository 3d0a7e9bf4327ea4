"""Tests for classification reports, early stopping and confidence intervals against known values."""

import logging

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests import by_hand
from tests.helpers import to_sorted_tuples, assert_same_rows, run_sql
from textscreen.errors import ModelNotFoundError
from textscreen.operators import curves, metrics
from textscreen.operators.frames import create_literal_df
from textscreen.operators.runs import select_best_epochs
from textscreen.plans.evaluate import evaluate
from textscreen.queries import corpus, evaluation, runs, runs_sql
from textscreen.queries.inputs import saved_model
from textscreen.sources.tables import table_path

# Each entry is (F1 per epoch, expected stopping epoch, expected best epoch).
HISTORIES = [
    ([0.70, 0.80, 0.85, 0.90], 4, 4),
    ([0.90, 0.80, 0.85, 0.99], 3, 1),
    ([0.80, 0.80, 0.80, 0.90], 3, 1),
    ([0.80, 0.70, 0.90, 0.85], 4, 3),
    ([0.90, 0.10, 0.10, 0.95, 0.96, 0.97], 3, 1),
    ([0.0], 1, 1),
]


def counts(spark, *confusion_counts):
    return create_literal_df(
        spark, [confusion_counts], "tn BIGINT, fp BIGINT, fn BIGINT, tp BIGINT"
    )


def test_classification_report_matches_known_values(spark):
    report_df = metrics.classification_report(counts(spark, 5, 1, 2, 2))
    expected = [
        ("legit", 0.7143, 0.8333, 0.7692, 6),
        ("scam", 0.6667, 0.5, 0.5714, 4),
        ("accuracy", None, None, 0.7, 10),
        ("macro avg", 0.6905, 0.6667, 0.6703, 10),
        ("weighted avg", 0.6952, 0.7, 0.6901, 10),
    ]
    assert_same_rows(report_df.select(report_df.columns[:5]), expected, tolerance=5e-5)


def test_scam_metrics_are_zero_without_positive_predictions(spark):
    report_df = metrics.classification_report(counts(spark, 6, 0, 4, 0))
    assert ("scam", 0.0, 0.0, 0.0, 4) in to_sorted_tuples(
        report_df.select(report_df.columns[:5])
    )


@pytest.mark.parametrize(
    ("hits", "standing"),
    [(9599, "below"), (9600, "within"), (9800, "within"), (9801, "above")],
)
def test_expected_range_bounds_are_inclusive(spark, hits, standing):
    checks = metrics.check_expected_quality(
        counts(spark, hits, 10_000 - hits, 0, 0)
    ).collect()
    assert {row.metric: row.standing for row in checks}["accuracy"] == standing
    assert not any(row.passed for row in checks)


def test_early_stopping(spark):
    rows = [
        (run, epoch, f1)
        for run, (scores, _, _) in enumerate(HISTORIES)
        for epoch, f1 in enumerate(scores, start=1)
    ]
    actual_df = select_best_epochs(
        create_literal_df(spark, rows, "run INT, epoch INT, f1 DOUBLE"), ["run"]
    )
    assert to_sorted_tuples(actual_df) == [
        (run, stop, best, scores[best - 1])
        for run, (scores, stop, best) in enumerate(HISTORIES)
    ]


def test_fifty_percent_threshold_flags_near_zero_margin_only_if_positive(spark):
    scored_df = create_literal_df(
        spark, [(1, 1e-300), (0, 0.0), (0, -1e-300)], "label INT, margin DOUBLE"
    )
    flagged_counts = {
        row[0]: row[1:3]
        for row in to_sorted_tuples(curves.sweep_thresholds(scored_df, []))
    }
    assert (flagged_counts[49], flagged_counts[50], flagged_counts[51]) == (
        (1, 2),
        (1, 0),
        (0, 0),
    )


def test_roc_auc_matches_pairwise_comparison(spark):
    rng = np.random.default_rng(3)
    labels = rng.integers(0, 2, 600)
    margins = rng.integers(-150, 150, 600) / 4
    margins[:200], margins[200:203] = 0.0, (np.inf, -np.inf, -0.0)
    scam_margins = margins[labels == 1][:, None]
    legit_margins = margins[labels == 0]
    scored_df = create_literal_df(
        spark, zip(labels, margins), "label INT, margin DOUBLE"
    )
    auc = curves.compute_ranking_metrics(scored_df, []).collect()[0].roc_auc
    assert auc == pytest.approx(
        np.mean((scam_margins > legit_margins) + (scam_margins == legit_margins) / 2)
    )


def test_confidence_intervals_match_row_level_bootstrap(spark, data_dir):
    valid_pdf = run_sql(f"SELECT * FROM {runs_sql.VALID_OUTPUTS}", data_dir).to_pandas()
    result = to_sorted_tuples(runs.metric_intervals(spark, data_dir))
    assert to_sorted_tuples(runs.metric_intervals(spark, data_dir)) == result
    intervals = {row[:3]: row[3:] for row in result}
    rng = np.random.default_rng(0)
    for key, rows in valid_pdf.sort_values("row_id").groupby(["run_id", "epoch"]):
        indices = np.vstack(
            [range(len(rows)), rng.integers(0, len(rows), (4000, len(rows)))]
        )
        y_true = rows["label"].to_numpy()[indices] == 1
        y_pred = rows["margin"].to_numpy()[indices] > 0
        bootstrap_metrics = {
            "accuracy": (y_true == y_pred).mean(1),
            "f1": 2
            * (y_true & y_pred).sum(1)
            / np.maximum(y_true.sum(1) + y_pred.sum(1), 1),
        }
        for metric, values in bootstrap_metrics.items():
            estimate, lower, upper = intervals.pop((*key, metric))
            bounds = np.percentile(values, [0.5, 6, 94, 99.5], method="inverted_cdf")
            assert estimate == pytest.approx(values[0])
            assert bounds[0] <= lower <= bounds[1] and bounds[2] <= upper <= bounds[3]
    assert not intervals


def test_evaluation_covers_exactly_the_holdout_rows(spark, data_dir):
    margin_fn = by_hand.load_margin_function(data_dir)
    confusion = np.zeros((2, 2), int)
    losses = []
    for row in corpus.holdout_split(spark, data_dir).collect():
        margin = margin_fn(row.text)
        confusion[row.label, int(margin > 0)] += 1
        losses.append(np.logaddexp(0, margin) - row.label * margin)
    report = {
        row.name: row
        for row in evaluation.evaluate_saved_model(spark, data_dir).collect()
    }
    assert set(report) == {"legit", "scam", "macro avg", "weighted avg"}
    for name, predicted_counts in zip(
        report, [*confusion, confusion.sum(0), confusion.sum(0)]
    ):
        assert report[name][1:4] == (predicted_counts.sum(), *predicted_counts)
        assert report[name].accuracy == pytest.approx(
            confusion.trace() / max(confusion.sum(), 1)
        )

    scored_df = saved_model(spark, data_dir).score(
        corpus.holdout_split(spark, data_dir)
    )
    metrics_df = metrics.quality(scored_df.withColumn("split", lit("test")), ["split"])
    scam_row = report["scam"]
    expected = (
        [("test", len(losses), np.mean(losses), scam_row.accuracy, scam_row.f1)]
        if losses
        else []
    )
    assert_same_rows(
        metrics_df.select("split", "valid_rows", "loss", "accuracy", "f1"), expected
    )
    holdout_metrics_df = evaluation.holdout_metrics(spark, data_dir).where(
        "split = 'test'"
    )
    assert to_sorted_tuples(holdout_metrics_df.select("split", "examples")) == [
        row[:2] for row in expected
    ]


def test_evaluation_is_stored_and_logged(spark, sample_dir, tmp_path, caplog):
    input_paths = table_path(sample_dir, "corpus"), table_path(
        sample_dir, "saved_model"
    )
    with caplog.at_level(logging.INFO, "textscreen"):
        result = evaluate(spark, *input_paths, str(tmp_path))
    assert f" {result.f1:.4f} " in caplog.text
    for name in ("report", "confusion_matrix"):
        assert_same_rows(
            spark.read.parquet(str(tmp_path / name)), getattr(result, name)
        )


def test_evaluation_raises_when_model_is_missing(spark, sample_dir, tmp_path):
    with pytest.raises(ModelNotFoundError, match="train one first"):
        evaluate(
            spark,
            table_path(sample_dir, "corpus"),
            str(tmp_path / "none"),
            str(tmp_path),
        )
