"""Tests of signatures, union-find and near-duplicate groups against brute force (synthetic data)."""

import random
import re
import string
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.helpers import to_sorted_tuples, records
from tests.llm.helpers import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_clashing_columns,
)
from textscreen.llm import near_duplicates, queries, superminhash
from textscreen.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from textscreen.llm.ragged import lengths_to_offsets
from textscreen.llm.union_find import LINK_SCHEMA, connected_components, spanning_stars
from textscreen.llm.words import shingle_sets
from textscreen.operators.frames import BROADCAST_LIMIT_SETTING, create_literal_df

LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER_CASE))
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return {tuple(words[start : start + width]) for start in starts}


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components |= dict.fromkeys(components[dst], components[src])
    return {node: min(component) for node, component in components.items()}


def brute_force_groups(texts, width):
    doc_shingles = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(doc_shingles.items(), 2)
        if 4 * len(left) <= 5 * len(right) > 0 and 5 * len(left) >= 4 * len(right)
        if 9 * len(left & right) >= 4 * (len(left) + len(right))
    ]
    roots = reference_components(doc_shingles, edges)
    return to_sorted_tuples(
        [(n, len(doc_shingles[n]), roots[n], roots[n] == n) for n in doc_shingles]
    )


def replace_random_words(text, probability, rng):
    return " ".join(
        f"x{rng.random()}" if rng.random() < probability else w for w in text.split()
    )


@given(
    st.lists(st.text("aAb\xc9\xe9 \t\x0b\x1c\xa0", max_size=14), min_size=1),
    st.integers(1, 5),
)
def test_shingle_hashing_preserves_set_sizes_and_overlap(texts, width):
    offsets, hashes = shingle_sets(pa.array(texts), width)
    hashed = list(map(list, np.split(hashes, offsets[1:-1])))
    expected = [shingles(text, width) for text in texts]
    assert list(map(len, hashed)) == list(map(len, expected))
    assert [len(set(hashed[0]) & set(s)) for s in hashed] == [
        len(expected[0] & s) for s in expected
    ]


def test_early_stopping_matches_full_permutation_signatures(monkeypatch):
    monkeypatch.setattr(superminhash, "ELEMENTS_AT_ONCE", 64)
    sizes, slots = [0, 1, 2, 150, 9, 0, 40], 12
    elements = np.random.default_rng(0).integers(
        2**64, size=sum(sizes), dtype=np.uint64
    )
    expected = np.full((len(sizes), slots), superminhash.UNSET)
    for set_index, element in zip(
        np.repeat(range(len(sizes)), sizes), elements[:, None]
    ):
        order = list(range(slots))
        for rank in range(slots):
            (candidate,), (swap_index,) = superminhash.draw_candidates(
                element, rank, slots
            )
            order[rank], order[swap_index] = order[swap_index], order[rank]
            expected[set_index, order[rank]] = min(
                expected[set_index, order[rank]], candidate
            )
    assert (
        superminhash.signatures(lengths_to_offsets(sizes), elements, slots) == expected
    ).all()


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    trials, slots = 1500, 128
    unions = np.random.default_rng(1).integers(
        2**64, size=(trials, 60), dtype=np.uint64
    )
    left_signatures, right_signatures = (
        superminhash.signatures(np.arange(trials + 1) * 45, subsets.ravel(), slots)
        for subsets in (unions[:, :45], unions[:, 15:])
    )
    estimates = (left_signatures == right_signatures).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.6 * 0.25 / slots


@given(st.lists(st.tuples(st.integers(-9, 30), st.integers(-9, 30))))
def test_local_union_find_matches_reference(edges):
    stars = spanning_stars(*np.array(edges, np.int64).reshape(-1, 2).T).to_pydict()
    roots = reference_components({node for edge in edges for node in edge}, edges)
    assert dict(zip(*stars.values())) == {
        node: root for node, root in roots.items() if root < node
    }


def test_distributed_union_find_handles_long_paths_and_high_degree_nodes(
    spark, setting
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    shuffled_nodes = random.Random(2).sample(range(1000, 1100), 100)
    edges = [
        *zip(range(99), range(1, 100)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((2000, leaf) for leaf in range(2001, 3000)),
        *((9000, leaf) for leaf in range(8000, 9001)),
    ]
    roots = reference_components({node for edge in edges for node in edge}, edges)
    result = connected_components(create_literal_df(spark, edges * 2, LINK_SCHEMA))
    assert to_sorted_tuples(result) == to_sorted_tuples(
        pair for pair in roots.items() if pair[0] != pair[1]
    )


def test_groups_match_brute_force_across_multiple_tiles(spark):
    rng = random.Random(4)
    base = generate_text(1, 120)
    passage = generate_text(2, 60)
    sliding_text = generate_text(3, 400)
    texts = [
        *(replace_random_words(base, 0.12 * rng.random(), rng) for _ in range(220)),
        *(
            f"{passage} {generate_text(seed, rng.randint(5, 25))}"
            for seed in range(10, 90)
        ),
        *(
            " ".join(sliding_text.split()[start : start + 100])
            for start in range(0, 300, 9)
        ),
        *[generate_text(5, 60_000), generate_text(5, 60_000).upper() + " more"],
        *["a b c d e f", "a b c d e", "a b c d", "word", " WORD\n", "\xc9", "\xe9"],
        *EDGE_CASE_TEXTS * 2,
        *[base] * 300,
    ]
    rng.shuffle(texts)
    result = near_duplicate_groups(
        make_documents(spark, texts), SimilarityConfig(2, block_texts=8)
    )
    assert to_sorted_tuples(result) == brute_force_groups(dict(enumerate(texts)), 2)


@pytest.fixture
def seats(monkeypatch):
    """Record the number of texts assigned to tiles in each verification pass."""
    counts = []
    original_verify = near_duplicates._verified

    def count_and_verify(tiles_df, config):
        counts.append(tiles_df.count())
        return original_verify(tiles_df, config)

    monkeypatch.setattr(near_duplicates, "_verified", count_and_verify)
    return counts


def test_verification_is_linear_for_texts_sharing_only_a_passage(spark, seats):
    passage = generate_text(7, 75)
    texts = [f"{passage} {generate_text(seed, 25)}" for seed in range(100, 2100)]
    texts += [f"{text} again" for text in texts[:20]]
    result = near_duplicate_groups(
        make_documents(spark, texts), SimilarityConfig(2, block_texts=32)
    )
    duplicates_df = result.where("NOT kept").select("doc_id", "component_id")
    assert to_sorted_tuples(duplicates_df) == to_sorted_tuples(
        (2000 + n, n) for n in range(20)
    )
    assert sum(seats) < 3 * len(texts)


def test_verification_is_linear_for_near_duplicates_in_one_bucket(spark, seats):
    base = generate_text(8, 2000)
    docs = make_documents(spark, [f"{base} copy{n}" for n in range(600)])
    result = near_duplicate_groups(
        docs, SimilarityConfig(bands=3, band_slots=2, block_texts=16)
    )
    assert result.where("kept").count() == 1 and sum(seats) < 3 * 600


def test_verification_is_linear_for_large_near_duplicate_group(spark, seats, setting):
    setting(BROADCAST_LIMIT_SETTING, "1000")
    base = generate_text(6, 150)
    rows = [(n, f"{base} copy{n}") for n in range(3000)]
    rows += [
        (0, f"{base} copy0"),
        (None, base),
        (None, base),
        (5000, None),
        (5001, None),
    ]
    docs = with_clashing_columns(create_literal_df(spark, rows, DOCS_SCHEMA))
    deduplicated_df = drop_near_duplicates(docs, SimilarityConfig(block_texts=32))
    assert deduplicated_df.columns == docs.columns and sum(seats) < 3 * len(rows)
    assert to_sorted_tuples(deduplicated_df.select("doc_id")) == to_sorted_tuples(
        zip([0, 5000, 5001, None, None])
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(make_documents(spark, [])).isEmpty()


def test_sample_document_groups_match_brute_force(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in records(sample_dir, "documents")}
    assert to_sorted_tuples(
        queries.near_duplicates(spark, sample_dir)
    ) == brute_force_groups(texts, 2)
