"""Tests for k-nearest-neighbour toxicity scoring. All insults are synthetic."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.helpers import get_physical_plan, records
from tests.llm.helpers import EDGE_CASE_TEXTS, collect_by_id, make_documents
from textscreen.llm import queries
from textscreen.llm.block_max import BLOCK_ROWS, BlockMaxIndex, SparseRows
from textscreen.llm.toxicity import fit_toxicity, platt_scaling, score_toxicity
from textscreen.operators.frames import create_literal_df

INSULTS = ["grobnik", "snarfle", "bl\xf6rp"]
LABELS_SCHEMA = "doc_id BIGINT, toxic INT"


def to_sparse_rows(matrix):
    rows, terms = np.nonzero(matrix)
    return SparseRows(
        np.searchsorted(rows, np.arange(len(matrix) + 1)), terms, matrix[rows, terms]
    )


@pytest.mark.parametrize("k", [1, 7, 5000])
def test_block_max_search_matches_brute_force_with_ties(k):
    rng = np.random.default_rng(k)
    matrix = rng.integers(1, 4, (2000, 30)) * (rng.random((2000, 30)) < 0.1) / 4
    index = BlockMaxIndex(to_sparse_rows(matrix), 30)
    for query in matrix[:60]:
        scores = matrix @ query
        top_k = np.argsort(-scores, kind="stable")[: min(k, np.count_nonzero(scores))]
        result = index.search(np.flatnonzero(query), query[query > 0], k)
        assert (list(result.rows), list(result.scores)) == (
            list(top_k),
            list(scores[top_k]),
        )


def test_block_max_search_prunes_low_scoring_blocks():
    matrix = np.linspace(0.1, 1, 200 * BLOCK_ROWS)[:, None]
    result = BlockMaxIndex(to_sparse_rows(matrix), 1).search(
        np.array([0]), np.ones(1), 3
    )
    assert list(len(matrix) - result.rows) == [1, 2, 3] and result.blocks_opened <= 8


def test_platt_scaling_recovers_known_coefficients():
    rng = np.random.default_rng(0)
    votes = rng.random(50_000)
    labels = (rng.random(50_000) < 1 / (1 + np.exp(3 - 5 * votes))).astype(int)
    features = np.column_stack([np.ones_like(votes), votes])
    assert platt_scaling(features, labels) == pytest.approx((-3, 5), abs=0.15)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    common_words = [f"w{i}" for i in range(60)]
    word_lists = [
        rng.choices(common_words, k=40) + rng.choices(INSULTS, k=3 * (i % 5 == 0))
        for i in range(400)
    ]
    # Duplicates of one toxic text are a third of the corpus; its other words must stay non-toxic.
    return [" ".join(words) for words in word_lists] + [
        "a lovely sunny garden party grobnik"
    ] * 200


@pytest.fixture(scope="module")
def model(spark, texts):
    labels = [
        (doc_id, int(any(word in text for word in INSULTS)))
        for doc_id, text in enumerate(texts)
    ]
    edge_case_labels = [
        (None, 1),
        (1, None),
        (2, 7),
        (10**9, 1),
        *labels[:9],
        (600, 0),
        (601, 0),
    ]
    docs_df = make_documents(spark, texts + EDGE_CASE_TEXTS)
    return fit_toxicity(
        docs_df, create_literal_df(spark, labels + edge_case_labels, LABELS_SCHEMA)
    )


def test_vocabulary_contains_only_insults(model):
    assert set(model.space.words.to_pylist()) == set(INSULTS)


def test_common_words_are_excluded_with_large_training_set(spark):
    # "the" is in 4/5 of clean texts and 8/9 of toxic ones: a significant but small effect.
    docs_df = spark.range(20_000).selectExpr(
        "id AS doc_id",
        "int(id % 10 = 0) AS toxic",
        "concat_ws(' ', id, IF(id div 10 % IF(toxic = 1, 9, 5) > 0, 'the', NULL),"
        " IF(toxic = 1, 'grobnik', NULL)) AS text",
    )
    assert fit_toxicity(docs_df, docs_df).space.words.to_pylist() == ["grobnik"]


def test_neighbours_are_top_k_by_cosine_similarity(spark, texts, model):
    weights = dict(zip(model.space.words.to_pylist(), model.space.weights))

    def vectorise(text):
        counts = Counter(text.split())
        vector = [
            counts[word] and (1 + math.log(counts[word])) * weights[word]
            for word in weights
        ]
        return np.array(vector) / np.linalg.norm(vector)

    query = "w1 snarfle snarfle snarfle snarfle grobnik"
    row = score_toxicity(make_documents(spark, [query]), model).first()
    similarities = {
        doc_id: vectorise(texts[doc_id]) @ vectorise(query)
        for doc_id in model.example_ids
    }
    actual = [neighbour.similarity for neighbour in row.neighbours]
    assert actual == pytest.approx(
        sorted(similarities.values(), reverse=True)[: model.k]
    )
    assert actual == pytest.approx(
        [similarities[neighbour.example_id] for neighbour in row.neighbours]
    )
    assert row.toxic_words == ["grobnik", "snarfle"]


def test_scores_edge_case_long_and_duplicate_texts(spark, model):
    clean_texts = [*EDGE_CASE_TEXTS, "a lovely sunny garden party"]
    toxic_texts = ["w1 " * 600_000 + "\u201cBL\xd6RP\u201d!", "snarfle", "snarfle"]
    scored_df = score_toxicity(make_documents(spark, clean_texts + toxic_texts), model)
    scores = [row.toxicity for _, row in sorted(collect_by_id(scored_df).items())]
    assert len(set(scores[: len(clean_texts)])) == 1 and scores[0] < 0.05
    assert min(scores[len(clean_texts) :]) > 0.9 and scores[-1] == scores[-2]
    assert (
        "Exchange" not in get_physical_plan(scored_df)
        and scored_df.first().record == "extra"
    )
    assert score_toxicity(make_documents(spark, []), model).isEmpty()


def test_scores_text_with_invalid_utf8(spark, model):
    malformed_df = spark.range(1).select(
        lit(b"\xff\xc3 grobnik\xe2").cast("string").alias("text")
    )
    assert score_toxicity(malformed_df, model).select("toxicity").first().toxicity > 0.9


@pytest.mark.parametrize(("labels", "expected"), [([], 0.5), ([(0, 0), (1, 0)], 0.25)])
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, labels, expected):
    docs_df = make_documents(spark, ["one", "two", None])
    model = fit_toxicity(docs_df, create_literal_df(spark, labels, LABELS_SCHEMA))
    scores = [row.toxicity for row in score_toxicity(docs_df, model).collect()]
    assert scores == pytest.approx([expected] * 3)


def test_holdout_scores_meet_f1_and_calibration_thresholds(spark, large_dir):
    rows_by_id = collect_by_id(queries.toxicity_scores(spark, large_dir))
    assert len(rows_by_id) == len(records(large_dir, "documents"))
    neighbour_ids = {
        neighbour.example_id
        for row in rows_by_id.values()
        for neighbour in row.neighbours
    }
    assert not any(rows_by_id[doc_id].held_out for doc_id in neighbour_ids)
    labelled_rows = [
        (row["toxic"], rows_by_id[row["doc_id"]])
        for row in records(large_dir, "labels")
    ]
    y_true, y_score, y_pred = np.transpose(
        [
            (toxic, row.score, row.predicted)
            for toxic, row in labelled_rows
            if row.held_out
        ]
    )
    assert 2 * (y_true @ y_pred) / (y_true.sum() + y_pred.sum()) >= 0.92
    assert (
        np.mean((y_score - y_true) ** 2) < 0.015
        and abs(y_score.mean() - y_true.mean()) < 0.02
    )
