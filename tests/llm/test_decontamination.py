"""Tests for pigeonhole matching against the full edit distance matrix, using synthetic data."""

import random
import re

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.helpers import get_physical_plan, records
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_text,
)
from textscreen.llm import decontamination, queries
from textscreen.llm.decontamination import ItemMatcher, find_contamination
from textscreen.llm.edit_distance import find_best_match_end
from textscreen.llm.tables import SCHEMAS
from textscreen.operators.frames import create_literal_df

QUESTION = "Which river runs through the caf\xe9 district of Zembla, and why?"


def edit_distance_last_row(pattern, text):
    """Return the pattern's minimum edit distance to a substring ending at each text position."""
    row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_char != text_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row


def apply_random_edits(text, num_edits, rng, alphabet):
    for _ in range(num_edits):
        pos = rng.randrange(len(text) + 1)
        text = text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randrange(2) :]
    return text


@given(
    st.text("ab\U0001f600", min_size=1, max_size=150),
    st.text("abc\U0001f600", max_size=150),
)
def test_myers_matches_reference_edit_distance(pattern, text):
    row = edit_distance_last_row(pattern, text)
    assert find_best_match_end(pattern, text) == (min(row), row.index(min(row)))


@pytest.mark.parametrize("letters", ["ab", "abcdefgh\u4e2d\xe9"])
@pytest.mark.parametrize("error_rate", [0, 0.02, 0.1, 0.3])
def test_finds_all_and_only_matches_within_error_rate(monkeypatch, letters, error_rate):
    monkeypatch.setattr(decontamination, "HITS_AT_ONCE", 500)
    rng = random.Random(6)

    def make_text(length):
        return "".join(rng.choices(letters, k=length))

    items = [make_text(length) for length in (20, 63, 64, 65, 130)]
    texts = [
        make_text(edits % 3 * 9)
        + apply_random_edits(item, edits, rng, letters)
        + make_text(edits % 2 * 9)
        for item in items
        for edits in rng.choices(range(3 + int(2.5 * error_rate * len(item))), k=8)
    ]
    matcher = ItemMatcher(
        pa.table({"item_id": range(len(items)), "text": items}), error_rate, 1
    )
    for text, matches in zip(texts, matcher.matches(pa.array(texts)).to_pylist()):
        distances = {
            n: min(edit_distance_last_row(item, text)) for n, item in enumerate(items)
        }
        expected = {
            n: d for n, d in distances.items() if d <= error_rate * len(items[n])
        }
        assert {match["item_id"]: match["edits"] for match in matches} == expected
        for match in matches:
            span = text[match["start"] : match["end"]]
            assert (
                edit_distance_last_row(items[match["item_id"]], span)[-1]
                == match["edits"]
            )


@pytest.mark.parametrize("item_bytes_per_scan", [100, 10**6])
def test_match_offsets_refer_to_original_text(spark, item_bytes_per_scan):
    variant = "WHICH  river runs through\nthe CAF\xc9 district \u2014 of Zambla and why"
    contaminated = [
        f"\U0001f600 ... {variant}!?",
        f"{generate_text(1, 300_000)} {QUESTION}",
        QUESTION,
        QUESTION,
    ]
    clean_texts = [QUESTION[:30], QUESTION[30:], "yes"]
    items = [
        (1, QUESTION),
        (1, QUESTION),
        (None, QUESTION),
        (2, None),
        (3, ""),
        (4, "yes"),
    ]
    result = find_contamination(
        make_documents(spark, contaminated + clean_texts + EDGE_CASE_TEXTS),
        create_literal_df(spark, items, SCHEMAS["benchmark"]),
        item_bytes_per_scan=item_bytes_per_scan,
    )
    rows = collect_by_id(result)
    assert {doc_id for doc_id, row in rows.items() if row.contaminated} == set(
        range(len(contaminated))
    )
    assert [(match.item_id, match.edits) for match in rows[0].matches] == [
        (None, 1),
        (1, 1),
    ]
    first_matches = [rows[doc_id].matches[0] for doc_id in range(len(contaminated))]
    spans = [
        text[match.start : match.end]
        for text, match in zip(contaminated, first_matches)
    ]
    assert spans == [variant, *[QUESTION[:-1]] * 3]
    assert "Exchange" not in get_physical_plan(result)


def test_handles_empty_tables(spark):
    benchmark_df = create_literal_df(spark, [(1, QUESTION)], SCHEMAS["benchmark"])
    assert find_contamination(make_documents(spark, []), benchmark_df).isEmpty()
    assert (
        find_contamination(make_documents(spark, [QUESTION]), benchmark_df.limit(0))
        .first()
        .matches
        == []
    )


def test_flags_sample_documents_containing_benchmark_items(spark, sample_dir):
    def normalise_text(row):
        return " ".join(re.findall(r"[^\W_]+", (row["text"] or "").lower()))

    items = list(map(normalise_text, records(sample_dir, "benchmark")))
    docs = {
        row["doc_id"]: normalise_text(row) for row in records(sample_dir, "documents")
    }
    rows = collect_by_id(queries.benchmark_matches(spark, sample_dir))
    exact_match_ids = {
        n for n, row in rows.items() if any(not match.edits for match in row.matches)
    }
    assert exact_match_ids == {
        n for n, text in docs.items() if any(item in text for item in items)
    }
    assert exact_match_ids and rows.keys() == docs.keys()
