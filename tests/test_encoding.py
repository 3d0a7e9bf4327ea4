"""Tests for subword encoding, padding and batching against a reference tokenizer."""

from collections import defaultdict
from itertools import batched

import pytest

from tests.by_hand import ReferenceSubwordEncoder
from tests.helpers import to_sorted_tuples, records, load_valid_records
from textscreen.errors import InputError
from textscreen.operators.encoding import SPECIAL_TOKENS, Vocabulary, build_vocabulary
from textscreen.operators.frames import create_literal_df
from textscreen.queries import encoding


def padded(sequences, pad_id):
    max_length = max(map(len, sequences), default=0)
    ids = [sequence + [pad_id] * (max_length - len(sequence)) for sequence in sequences]
    masks = [
        [1] * len(sequence) + [0] * (max_length - len(sequence))
        for sequence in sequences
    ]
    return ids, masks


def load_sorted_records(data_dir):
    return sorted(load_valid_records(data_dir), key=lambda row: row["row_id"])


def test_known_encodings(spark):
    tokens = [*SPECIAL_TOKENS, "pay", "##ment", "now", "!", "cafe"]
    expected = [
        ("Payment NOW!", [2, 4, 5, 6, 7, 3], False),
        ("Caf\xe9 zzz", [2, 8, 1, 3], False),
        ("", [2, 3], False),
        ("payx", [2, 1, 3], False),
        ("pay\x0bment", [2, 4, 5, 3], False),
        ("pay pay pay pay pay now", [2, 4, 4, 4, 4, 3], True),
    ]
    texts_df = create_literal_df(spark, [row[:1] for row in expected], "text STRING")
    encoded_df = Vocabulary(spark, tokens, max_tokens=4).encode_subwords(texts_df)
    assert to_sorted_tuples(encoded_df) == to_sorted_tuples(expected)


def test_vocabulary_requires_special_tokens(spark):
    with pytest.raises(InputError, match=r"lacks \[UNK\], \[SEP\]"):
        Vocabulary(spark, ["[PAD]", "[CLS]"])


def test_subword_ids(spark, data_dir):
    encoder = ReferenceSubwordEncoder(data_dir)
    expected = [
        (
            row["row_id"],
            row["label"],
            encoder.input_ids(text),
            len(encoder.pieces(text)) > 254,
        )
        for row in records(data_dir, "corpus")
        if (text := row["text"]) is not None
    ]
    assert to_sorted_tuples(
        encoding.encode_subwords(spark, data_dir)
    ) == to_sorted_tuples(expected)


def test_pads_to_longest_url(spark, data_dir):
    encoder = ReferenceSubwordEncoder(data_dir)
    label_ids = {"legitimate": 0, "phishing": 1}
    url_rows = [
        row
        for row in records(data_dir, "raw_urls")
        if row["url"] is not None and row["status"] in label_ids
    ]
    ids, masks = padded(
        [encoder.input_ids(row["url"]) for row in url_rows], encoder.pad_id
    )
    expected = [
        (row["url_id"], label_ids[row["status"]], *arrays)
        for row, *arrays in zip(url_rows, ids, masks)
    ]
    assert to_sorted_tuples(
        encoding.pad_to_longest(spark, data_dir)
    ) == to_sorted_tuples(expected)


def test_training_batches(spark, data_dir):
    encoder = ReferenceSubwordEncoder(data_dir)
    expected = []
    for batch_id, rows in enumerate(batched(load_sorted_records(data_dir), 16)):
        ids, masks = padded(
            [encoder.input_ids(row["text"]) for row in rows], encoder.pad_id
        )
        row_ids, labels = (
            [row[column] for row in rows] for column in ("row_id", "label")
        )
        expected.append((batch_id, len(ids[0]), row_ids, labels, ids, masks))
    assert to_sorted_tuples(
        encoding.training_batches(spark, data_dir)
    ) == to_sorted_tuples(expected)


def test_padding_cost(spark, data_dir):
    encoder = ReferenceSubwordEncoder(data_dir)
    lengths = [
        len(encoder.input_ids(row["text"])) for row in load_sorted_records(data_dir)
    ]
    batch_sizes = {"batch_16": 16, "batch_32": 32, "whole_table": len(lengths) + 1}
    expected = [
        (
            scheme,
            sum(lengths),
            sum(max(b) * len(b) - sum(b) for b in batched(lengths, size)),
        )
        for scheme, size in batch_sizes.items()
    ]
    assert to_sorted_tuples(encoding.padding_cost(spark, data_dir)) == expected


def test_truncation_report(spark, data_dir):
    encoder = ReferenceSubwordEncoder(data_dir)
    groups = defaultdict(list)
    expected = []
    for row in load_valid_records(data_dir):
        groups[row["category"], row["label"]].append(encoder.pieces(row["text"]))
    for key, sequences in groups.items():
        lengths = list(map(len, sequences))
        unk_count = sum(pieces.count("[UNK]") for pieces in sequences)
        overflows = [length - 254 for length in lengths if length > 254]
        expected.append(
            (
                *key,
                len(sequences),
                sum(lengths),
                unk_count,
                max(lengths),
                len(overflows),
                sum(overflows),
            )
        )
    assert to_sorted_tuples(
        encoding.truncation_report(spark, data_dir)
    ) == to_sorted_tuples(expected)


@pytest.mark.parametrize(
    ("size", "words"), [(3, []), (9, ["ba"]), (99, ["ba", "aa", "ab"])]
)
def test_vocabulary_size_limit_drops_words_but_keeps_characters(spark, size, words):
    texts_df = create_literal_df(spark, [("ab BA, ba a",), ("aa",)], "text STRING")
    vocab_df = build_vocabulary(texts_df, size)
    tokens = [row.token for row in vocab_df.orderBy("token_id").collect()]
    assert tokens == [*SPECIAL_TOKENS, "a", "b", "##a", "##b", *words]
    piece_counts_df = Vocabulary.from_table(vocab_df).count_pieces(texts_df)
    assert all(
        row.unknown_pieces == row.text.count(",") for row in piece_counts_df.collect()
    )
