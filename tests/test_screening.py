"""Tests for screening with no SQL equivalent: network scoring, sketches and verdict upserts."""

import math
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from tests import by_hand
from tests.helpers import (
    to_sorted_tuples,
    assert_same_rows,
    load_distinct_messages,
    records,
)
from tests.odd_tables import TEXTS, WORD_WEIGHTS
from textscreen.errors import InputError, ModelNotFoundError
from textscreen.models.padded_scoring import score_padded
from textscreen.models.word_model import WordModel
from textscreen.operators.frames import BROADCAST_LIMIT_SETTING, create_literal_df
from textscreen.operators.traffic import bulk_texts
from textscreen.operators.word_lookup import (
    BroadcastLookup,
    JoinLookup,
    WordEncoding,
    create_word_lookup,
)
from textscreen.plans.predict import predict, upsert_verdicts
from textscreen.queries import encoding, screening
from textscreen.queries.inputs import saved_model, load_vocabulary
from textscreen.sources.tables import SCHEMAS, table_path


def test_network_scores(spark, data_dir):
    encoder = by_hand.ReferenceSubwordEncoder(data_dir)
    units = sorted(records(data_dir, "head_layers"), key=lambda unit: unit["unit"])

    def apply_layer(layer_number, inputs):
        layer_units = [unit for unit in units if unit["layer"] == layer_number]
        return [inputs @ unit["weights"] + unit["bias"] for unit in layer_units]

    expected = []
    for message in load_distinct_messages(data_dir):
        legit_logit, scam_logit = apply_layer(
            2, np.maximum(apply_layer(1, encoder.mean_vector(message["text"])), 0)
        )
        label = "scam" if scam_logit > legit_logit else "legit"
        expected.append(
            (message["message_id"], by_hand.sigmoid(scam_logit - legit_logit), label)
        )
    assert_same_rows(screening.score_with_network(spark, data_dir), expected)


def test_custom_network_receives_padded_token_id_batches(spark, odd_dir):
    encoder = by_hand.ReferenceSubwordEncoder(odd_dir)
    pad_id = encoder.pad_id

    def stub_network(ids, mask):
        if len(ids) > 4 or (ids[~mask] != pad_id).any():
            raise ValueError("not a padded batch of four at most")
        return np.column_stack([mask.sum(1), (ids * mask).sum(1)])

    texts_df = create_literal_df(spark, zip(TEXTS[1:]), "text STRING").coalesce(2)
    scored_df = score_padded(
        texts_df, load_vocabulary(spark, odd_dir), lambda: stub_network, batch_size=4
    )
    ids_by_text = {text: encoder.input_ids(text) for text in TEXTS[1:]}
    expected = [
        (text, float(len(ids)), float(sum(ids))) for text, ids in ids_by_text.items()
    ]
    assert to_sorted_tuples(scored_df.drop("margin")) == to_sorted_tuples(expected)


def test_invalid_utf8_is_scored_without_error(spark, odd_dir):
    # Synthetic texts with deliberately invalid UTF-8.
    invalid_utf8 = [b"win\xff prize", b"\xce\xa3 win \xe2\x82 prize\xc3"]
    texts_df = create_literal_df(spark, zip(invalid_utf8), "text BINARY").select(
        col("text").cast("string")
    )
    scored_df = saved_model(spark, odd_dir).score(texts_df).select("margin")
    assert (
        to_sorted_tuples(scored_df)
        == [(by_hand.load_margin_function(odd_dir)("win prize"),)] * 2
    )


def assert_percentiles(result, values_by_group, rank_error):
    rows = to_sorted_tuples(result)
    assert Counter(row[0] for row in rows) == dict.fromkeys(values_by_group, 5)
    for group, percentile, message_count, estimate in rows:
        values = sorted(values_by_group[group])
        assert message_count == len(values)
        rank = message_count * percentile / 100
        tolerance = message_count * rank_error + 1
        candidates = values[
            max(math.ceil(rank - tolerance), 1) - 1 : math.floor(rank + tolerance)
        ]
        assert any(math.isclose(estimate, value, abs_tol=1e-12) for value in candidates)


def test_length_percentiles(spark, data_dir):
    encoder = by_hand.ReferenceSubwordEncoder(data_dir)
    lengths = defaultdict(list)
    for message in load_distinct_messages(data_dir):
        lengths[message["channel"]].append(len(encoder.pieces(message["text"])) + 2)
    assert_percentiles(
        encoding.approx_length_quantiles(spark, data_dir), lengths, 0.002
    )


def test_probability_percentiles(spark, data_dir):
    compute_margin = by_hand.load_margin_function(data_dir)
    probabilities = defaultdict(list)
    for message in load_distinct_messages(data_dir):
        probability = by_hand.sigmoid(compute_margin(message["text"]))
        probabilities[message["received_at"].date()].append(probability)
    result = screening.approx_probability_quantiles(spark, data_dir)
    assert_percentiles(result, probabilities, 0.005)


@pytest.mark.parametrize("folder", ["large_dir", "odd_dir", "empty_dir"])
def test_frequent_texts(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    compute_margin = by_hand.load_margin_function(data_dir)
    counts = Counter(message["text"] for message in load_distinct_messages(data_dir))
    total = counts.total()
    frequent_rows = screening.approx_frequent_texts(spark, data_dir).collect()
    texts = {row.text for row in frequent_rows}
    assert len(texts) == len(frequent_rows)
    assert texts >= {text for text, count in counts.items() if count >= total / 1000}
    for text, message_count, label in frequent_rows:
        assert counts[text] >= total / 2000 >= abs(message_count - counts[text])
        assert label == ("scam" if compute_margin(text) > 0 else "legit")


def test_bulk_texts_includes_text_exactly_at_frequency_threshold(spark):
    text_expr = "CASE WHEN id % 1000 = 0 THEN 'edge' WHEN id % 3 = 0 THEN 'flood' ELSE string(id) END"
    messages_df = spark.range(300_000, numPartitions=12).select(
        col("id").alias("message_id"), expr(text_expr).alias("text")
    )
    assert [row[0] for row in to_sorted_tuples(bulk_texts(messages_df))] == [
        "edge",
        "flood",
    ]


@pytest.mark.parametrize(
    "encoding", [WordEncoding(), WordEncoding(3, count_repeats=False)]
)
def test_join_lookup_matches_broadcast_lookup(spark, setting, encoding):
    weights_df = create_literal_df(spark, WORD_WEIGHTS, SCHEMAS["saved_model"])
    # Recently added Unicode letters, which Java and Python may classify differently.
    recent_unicode_texts = ["win\u0870", "\U00031350prize"]
    texts_df = create_literal_df(
        spark, zip(TEXTS * 2 + recent_unicode_texts), "text STRING"
    )
    broadcast_lookup = create_word_lookup(weights_df, encoding)
    join_lookup = JoinLookup(weights_df, encoding)
    assert isinstance(broadcast_lookup, BroadcastLookup)
    assert_same_rows(
        join_lookup.with_sums(texts_df), broadcast_lookup.with_sums(texts_df)
    )
    setting(BROADCAST_LIMIT_SETTING, "100")
    assert isinstance(create_word_lookup(weights_df, encoding), JoinLookup)


def test_lookup_preserves_row_alignment_across_combined_batches(spark, setting):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    token_expr = "IF(id = 0, '[BIAS]', concat('w', id)) AS token"
    lookup = create_word_lookup(
        spark.range(50).selectExpr(token_expr, "double(id) AS weight"), WordEncoding()
    )
    texts_df = spark.range(0, 1000, 1, 1).selectExpr(
        "id", "concat('w', nullif(id % 50, 0)) AS text"
    )
    sums_df = lookup.with_sums(texts_df).select("id", "sums.weight")
    assert_same_rows(sums_df, [(n, float(n % 50) or None) for n in range(1000)])


def test_upsert_merges_verdicts_and_is_idempotent(spark, tmp_path):
    def upsert(version, bias, ids):
        model = WordModel(
            create_literal_df(spark, [("[BIAS]", 0.0, bias)], SCHEMAS["saved_model"])
        )
        messages_df = create_literal_df(
            spark, product(ids, [""]), "message_id BIGINT, text STRING"
        )
        verdicts_df = upsert_verdicts(model, version, messages_df, str(tmp_path))
        return to_sorted_tuples(
            verdicts_df.select("message_id", "label", "previous_label")
        )

    upsert("old", -1.0, [1, 2])
    expected = [(1, "legit", None), (2, "scam", "legit"), (3, "scam", None)]
    assert upsert("new", 1.0, [2, 3, 3]) == expected
    assert upsert("new", 1.0, [2, 3, 3]) == expected


def test_prediction_requires_model_and_text_column(spark, odd_dir, tmp_path):
    output_path = str(tmp_path / "out")
    with pytest.raises(ModelNotFoundError):
        predict(spark, table_path(odd_dir, "inbox"), str(tmp_path), output_path)
    with pytest.raises(InputError, match="no column text"):
        predict(
            spark,
            table_path(odd_dir, "raw_sms"),
            table_path(odd_dir, "saved_model"),
            output_path,
        )


@pytest.mark.parametrize(
    ("name", "content", "column", "expected"),
    [
        (
            "urls.txt",
            "a.example/win\na.example/win\n",
            "text",
            [("a.example/win", "scam")] * 2,
        ),
        ("urls.csv", "url\nb.example/lunch\n", "url", [("b.example/lunch", "legit")]),
        ("ids.csv", "margin,sms,label\n007,win,ham\n", "sms", [("007", "win", "scam")]),
        (
            "inbox.json",
            '{"message_id": "m-1", "text": "win"}\n' * 2,
            "text",
            [("m-1", "scam")],
        ),
    ],
)
def test_prediction_does_not_require_numeric_ids(
    spark, odd_dir, tmp_path, name, content, column, expected
):
    (tmp_path / name).write_text(content)
    paths = (
        str(tmp_path / name),
        table_path(odd_dir, "saved_model"),
        str(tmp_path / "out"),
    )
    result = predict(spark, *paths, text_column=column)
    assert to_sorted_tuples(result.select(result.columns[:-3])) == expected
