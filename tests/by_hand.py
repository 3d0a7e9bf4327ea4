"""Naive reference implementations of the text processing rules, used to verify the Spark jobs."""

import math
import string
import unicodedata
from itertools import groupby

import numpy as np

from tests.helpers import records

SOURCE_SPECS = {
    "sms": ("raw_sms", "sms_id", "sms", "label", {"ham": 0, "spam": 1}),
    "email": ("raw_emails", "email_id", "text", "label", {0: 0, 1: 1}),
    "url": ("raw_urls", "url_id", "url", "status", {"legitimate": 0, "phishing": 1}),
    "curated": ("curated_examples", "example_id", "text", "label", {0: 0, 1: 1}),
}


def load_labelled_source_rows(data_dir):
    """Map (source, id) to (text, label) for every source row with a known label."""
    rows = {}
    for source, (
        table,
        id_column,
        text_column,
        label_column,
        label_map,
    ) in SOURCE_SPECS.items():
        for row in records(data_dir, table):
            text = row[text_column]
            if row[label_column] in label_map:
                truncated = text[:512] if text and source == "email" else text
                rows[source, row[id_column]] = (truncated, label_map[row[label_column]])
    return rows


def clean(text):
    if text is None:
        return None
    return "".join(
        c for c in text.strip() if c in "\t\n\r" or (c >= " " and c != "\x7f")
    )


def words(text):
    runs = groupby(
        text.lower(), lambda character: unicodedata.category(character)[0] in "LN"
    )
    return ["".join(run) for is_word, run in runs if is_word][:254]


def sigmoid(margin):
    return 1 / (1 + math.exp(min(-margin, 700)))


def load_margin_function(data_dir):
    """Return a function that computes the saved model's margin for a text."""
    rows = records(data_dir, "saved_model")
    weights = {row["token"]: row["scam_weight"] - row["legit_weight"] for row in rows}
    return lambda text: sum(weights.get(token, 0) for token in ["[BIAS]", *words(text)])


class ReferenceSubwordEncoder:
    """Greedy longest-match subword encoder that uses a data directory's vocabulary."""

    def __init__(self, data_dir):
        self.entries = {row["token"]: row for row in records(data_dir, "token_vocab")}
        self.pad_id = self.entries["[PAD]"]["token_id"]

    def pieces(self, text):
        cleaned = "".join(filter(_is_allowed_character, text))
        unaccented = [
            c
            for c in unicodedata.normalize("NFD", cleaned)
            if unicodedata.category(c) != "Mn"
        ]
        spaced = "".join(
            f" {c} " if _is_punctuation_or_cjk(c) else c.lower() for c in unaccented
        )
        return [piece for word in spaced.split() for piece in self._cover(word)]

    def sequence(self, text):
        return ["[CLS]", *self.pieces(text)[:254], "[SEP]"]

    def input_ids(self, text):
        return [self.entries[token]["token_id"] for token in self.sequence(text)]

    def mean_vector(self, text):
        return np.mean(
            [self.entries[token]["embedding"] for token in self.sequence(text)], 0
        )

    def _cover(self, word):
        pieces, remaining = [], word
        while remaining and len(word) <= 100:
            prefix = "##" if pieces else ""
            ends = [
                end
                for end in range(1, len(remaining) + 1)
                if prefix + remaining[:end] in self.entries
            ]
            if not ends:
                break
            pieces.append(prefix + remaining[: ends[-1]])
            remaining = remaining[ends[-1] :]
        return ["[UNK]"] if remaining else pieces


def _is_allowed_character(character):
    is_excluded = (
        unicodedata.category(character) in ("Cc", "Cf", "Co")
        or ord(character) == 0xFFFD
    )
    return character in "\t\n\r" or not is_excluded


def _is_punctuation_or_cjk(character):
    return (
        character in string.punctuation
        or unicodedata.category(character).startswith("P")
        or unicodedata.name(character, "").startswith("CJK UNIFIED")
    )
