"""Tests for GRU gradients and for language identification on synthetic and sample texts."""

import base64
import random

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import get_physical_plan, records
from tests.llm.helpers import (
    collect_by_id,
    make_documents,
    generate_text,
    with_clashing_columns,
)
from textscreen.llm import queries
from textscreen.llm.byte_gru import PADDING, ByteGru
from textscreen.llm.language import (
    TrainingConfig,
    fit_language,
    identify_language,
    language_spans,
)
from textscreen.operators.frames import create_literal_df

ALPHABETS = {
    "front": "abcdefghi",
    "back": "ghirstuvw",
    "greek": "\u03b1\u03b2\u03b3\u03b4",
}
LABELLED_SCHEMA = "lang STRING, text STRING"


@pytest.fixture
def network():
    rng = np.random.default_rng(0)
    initial_weights = ByteGru.initial(3, 2, rng).arrays()
    return ByteGru(
        *(weights + rng.normal(0, 0.3, weights.shape) for weights in initial_weights)
    )


def test_gradients_match_finite_differences(network):
    windows = np.array([[0, 1, 2, 1, 0, 255], [2, 2, 1, PADDING, PADDING, PADDING]]).T
    labels = np.array([[0, 0, 0, 1, 1, 1], [1] * 6]).T
    loss, gradient = network.loss_and_gradient(windows, labels)
    for weights, grads in zip(network.arrays(), gradient.arrays()):
        for i in {
            *np.flatnonzero(grads),
            *range(0, weights.size, 1 + weights.size // 200),
        }:
            weights.flat[i] += 1e-7
            perturbed_loss, _ = network.loss_and_gradient(windows, labels)
            weights.flat[i] -= 1e-7
            assert (perturbed_loss - loss) / 1e-7 == pytest.approx(
                grads.flat[i], abs=1e-5
            )


def test_gru_is_bidirectional_and_ignores_padding(network):
    def score_second_byte(*window):
        return network.probabilities(np.array(window)[:, None])[:, 1, 0]

    assert score_second_byte(1, 2, 3, PADDING, PADDING) == pytest.approx(
        score_second_byte(1, 2, 3)
    )
    assert (
        score_second_byte(9, 2, 3)
        != pytest.approx(score_second_byte(1, 2, 3))
        != score_second_byte(1, 2, 9)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generate_text(n, 60, alphabet))
        for lang, alphabet in ALPHABETS.items()
        for n in range(30)
    ]
    rows += [rows[0]] * 50 + [(None, "unlabelled"), ("front", None), ("digits", "123")]
    labelled_df = with_clashing_columns(create_literal_df(spark, rows, LABELLED_SCHEMA))
    return fit_language(labelled_df, TrainingConfig(max_windows=300, steps=80))


def test_pools_scores_over_full_text_and_marks_letterless_text_undetermined(
    spark, model
):
    unseen = {
        lang: generate_text(99, 12, alphabet) for lang, alphabet in ALPHABETS.items()
    }
    mostly_back = generate_text(1, 30_000, ALPHABETS["front"]) + generate_text(
        2, 170_000, ALPHABETS["back"]
    )
    texts = [
        *unseen.values(),
        *unseen.values(),
        mostly_back,
        None,
        "",
        "12 ?! \U0001f600",
    ]
    result = identify_language(make_documents(spark, texts), model)
    rows = [row for _, row in sorted(collect_by_id(result).items())]
    assert [row.lang_pred for row in rows] == [
        *unseen,
        *unseen,
        "back",
        "und",
        "und",
        "und",
    ]
    assert (
        rows[6].lang_score == pytest.approx(0.85, abs=0.05) and rows[-1].lang_score == 0
    )
    assert sum(rows[0].lang_scores.values()) == pytest.approx(1, abs=1e-4)
    assert rows[0].lang_scores == rows[3].lang_scores
    assert "Exchange" not in get_physical_plan(result)
    assert identify_language(make_documents(spark, []), model).isEmpty()


def test_coverage_distinguishes_unknown_from_mixed_languages(model):
    mixed_text = " ".join(
        generate_text(7, 20, alphabet) for alphabet in ALPHABETS.values()
    )
    unknown_texts = [
        generate_text(8, 40, "\u0430\u0434\u0436\u043b\u0444\u044f"),
        generate_text(9, 40, "\u4e2d\u6587\u5b57\u8bcd"),
        base64.b64encode(random.Random(0).randbytes(300)).decode(),
    ]
    known, *unknown = model.predict(
        pa.array([mixed_text, *unknown_texts, "123", ""])
    ).to_pylist()
    assert known["lang_score"] < 0.6 and known["lang_coverage"] > 0.95
    assert all(row["lang_coverage"] < 0.2 for row in unknown)
    assert all(row["lang_pred"] in ALPHABETS for row in unknown[: len(unknown_texts)])


def test_spans_follow_language_boundaries(spark, model):
    greek_text = generate_text(3, 50, ALPHABETS["greek"])
    front_text = generate_text(4, 50, ALPHABETS["front"])
    rows = collect_by_id(
        language_spans(
            make_documents(spark, [None, greek_text + front_text, ""]), model
        )
    )
    predicted = [
        span.lang for span in rows[1].lang_spans for _ in range(span.start, span.end)
    ]
    expected = ["greek"] * len(greek_text) + ["front"] * len(front_text)
    assert (
        np.mean(
            [pred == label for pred, label in zip(predicted, expected, strict=True)]
        )
        > 0.95
    )
    assert rows[0].lang_spans == rows[2].lang_spans == []


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0)), ([("xx", "text")], ("xx", 1))]
)
def test_handles_fewer_than_two_languages(spark, rows, expected):
    model = fit_language(create_literal_df(spark, rows, LABELLED_SCHEMA))
    (prediction,) = model.predict(pa.array(["words"])).to_pylist()
    assert (prediction["lang_pred"], prediction["lang_score"]) == expected
    (spans,) = model.spans(pa.array(["ab"])).to_pylist()
    assert spans == [{"lang": expected[0], "start": 0, "end": 2}]


def test_identifies_language_of_held_out_sample_documents(spark, sample_dir):
    rows = collect_by_id(queries.document_languages(spark, sample_dir))
    docs = records(sample_dir, "documents")
    held_out = [doc for doc in docs if rows[doc["doc_id"]].held_out]
    assert len(rows) == len(docs) and 0.2 < len(held_out) / len(docs) < 0.3
    assert (
        np.mean([rows[doc["doc_id"]].lang_pred == doc["lang"] for doc in held_out])
        >= 0.98
    )
