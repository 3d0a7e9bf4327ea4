"""Tests for column expressions against Python's built-in string and number handling."""

import sys

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests import by_hand
from tests.odd_tables import TEXTS, TOKENS
from textscreen.functions import labels, text, verdicts
from textscreen.operators.frames import create_literal_df
from textscreen.operators.id_lists import IdLists
from textscreen.operators.tokenizing import WordPieceTokenizer

# Dotted capital I and capital sigma are the two letters without a one-to-one lowercase mapping.
EDGE_CASE_CHARACTERS = (
    "aZ9 _-'\t\n\r\x00\x0b\x1c\x7f\x85\xa0\xb2\xdf\xe9\U0001f600\U00010400"
    "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}\N{GREEK CAPITAL LETTER SIGMA}"
    "\N{COMBINING ACUTE ACCENT}\N{ZERO WIDTH SPACE}\N{IDEOGRAPHIC SPACE}"
)
text_lists = st.lists(
    st.text(EDGE_CASE_CHARACTERS, max_size=12), min_size=50, max_size=200
)


def apply(spark, values, value_type, *columns):
    df = create_literal_df(spark, zip(values), f"value {value_type}")
    return [
        row[0] if len(columns) == 1 else tuple(row)
        for row in df.select(*columns).collect()
    ]


def test_whitespace_matches_python_isspace():
    assert set(text.WHITE_SPACE) == set(
        filter(str.isspace, map(chr, range(sys.maxunicode)))
    )


@settings(max_examples=15, deadline=None)
@given(text_lists)
def test_cleaning_matches_python(spark, texts):
    texts = texts + TEXTS
    assert apply(spark, texts, "STRING", text.clean("value")) == list(
        map(by_hand.clean, texts)
    )


def test_length_filter_counts_code_points_after_cleaning(spark):
    texts = ["abcdef", "ab\x07cde", "\U0001f600" * 5, "\U0001f600" * 6, " abcde ", None]
    actual = apply(spark, texts, "STRING", text.has_min_length(text.clean("value")))
    assert actual == [True, False, False, True, False, False]


@settings(max_examples=15, deadline=None)
@given(text_lists)
def test_word_splitting_and_id_lookup_match_reference(spark, texts):
    texts = texts + TEXTS[1:]
    expected = list(map(by_hand.words, texts))
    assert apply(spark, texts, "STRING", text.words("value")) == expected

    vocab = sorted({word for words in expected for word in words})
    tokens = pa.array(vocab)
    batch = pa.array([["left", "out"], *expected]).slice(1)
    per_row_chunks = [
        IdLists.look_up(batch.slice(i, 1), tokens) for i in range(len(batch))
    ]
    for chunks in (per_row_chunks, [IdLists.look_up(batch, tokens)]):
        actual = [
            ids for chunk in chunks for ids in chunk.head(254).to_arrow().to_pylist()
        ]
        assert actual == [list(map(vocab.index, words)) for words in expected]


@settings(max_examples=30, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from([*EDGE_CASE_CHARACTERS, *TOKENS[4:9], "PAY", "#"])
        ).map("".join)
    )
)
def test_wordpiece_tokenizer_matches_reference(spark, odd_dir, texts):
    reference = by_hand.ReferenceSubwordEncoder(odd_dir)
    tokenizer = WordPieceTokenizer(spark, TOKENS, "[UNK]")
    actual = tokenizer(pa.array(texts, pa.string())).to_arrow().to_pylist()
    assert actual == [list(map(TOKENS.index, reference.pieces(text))) for text in texts]


def test_label_mapping_requires_exact_match(spark):
    values = ["ham", "spam", "Spam", "ham ", "1", "", None]
    label_ids = apply(
        spark, values, "STRING", labels.label_id(col("value"), ("ham", "spam"))
    )
    assert label_ids == [0, 1, None, None, None, None, None]


def test_parse_label_truncates_decimals_and_nulls_invalid_values(spark):
    expected = {
        "1": 1,
        "1.0": 1,
        "1.5": 1,
        "0.9": 0,
        "-0.5": 0,
        ".5": 0,
        "2": 2,
        "1e0": 1,
    }
    expected |= dict.fromkeys(
        ["spam", "", "1d", "0x1p0", "NaN", "Infinity", "1e30", None]
    )
    parsed = apply(spark, expected, "STRING", labels.parse_label(col("value")))
    assert dict(zip(expected, parsed)) == expected


@pytest.mark.parametrize(
    ("logits", "record"),
    [
        ([0.0, 0.0], ("legit", 0.5, 0.5, 0.5)),
        ([0.0, 0.0001], ("scam", 0.5, 0.5, 0.5)),
        ([-1.0, 2.0], ("scam", 0.9526, 0.9526, 0.0474)),
        ([2.0, 0.0], ("legit", 0.8808, 0.1192, 0.8808)),
        ([1000.0, -1000.0], ("legit", 1.0, 0.0, 1.0)),
        ([-1.7e308, 1.7e308], ("scam", 1.0, 1.0, 0.0)),
        ([0.0, float("nan")], (None, None, None, None)),
        ([0.0], (None, None, None, None)),
    ],
)
def test_prediction_record(spark, logits, record):
    columns = verdicts.verdict_columns(verdicts.logit_margin(col("value")))
    assert apply(spark, [logits], "ARRAY<DOUBLE>", *columns) == [record]


def test_loss_is_not_clipped(spark):
    losses = apply(
        spark, [2000.0, -2000.0], "DOUBLE", verdicts.log_loss(col("value"), lit(0))
    )
    assert losses == [2000.0, 0.0]


def test_report_formatting_matches_python_for_every_confidence(spark):
    margins = [step / 4096 for step in range(45_000)]
    confidences = [round(by_hand.sigmoid(margin), 4) for margin in margins]
    assert len(set(confidences)) == 5001
    formatted = apply(
        spark, margins, "DOUBLE", *verdicts.report_columns(col("value"))[1:3]
    )
    assert formatted == [
        (f"{value * 100:.1f}%", f"{value:.4f}") for value in confidences
    ]


def test_report_accepts_custom_captions(spark):
    caption = verdicts.report_columns(col("value"), ("fine", "danger"))[0]
    assert apply(spark, [-1.0, 1.0], "DOUBLE", caption) == ["fine", "danger"]
