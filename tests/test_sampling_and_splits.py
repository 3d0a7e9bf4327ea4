"""Tests for class caps, shuffles, splits and folds: exact sizes, bias and partition independence."""

import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc

from tests import by_hand
from tests.helpers import to_sorted_tuples, records, load_valid_records
from textscreen.functions.randomness import random_key
from textscreen.operators.dealing import RandomOrder
from textscreen.operators.frames import create_literal_df, with_content_id
from textscreen.operators.ordering import with_row_index, shuffle_rows
from textscreen.operators.sampling import cap_classes, with_cap_tier
from textscreen.operators.splits import (
    StratifiedSplit,
    compute_split_quotas,
    with_folds,
    with_stable_split,
)
from textscreen.queries import corpus, preparation


def make_examples(spark, count=3000):
    return spark.range(count).selectExpr(
        "id AS row_id",
        "id AS source_id",
        "IF(id < 100, 'few', 'many') AS source",
        "CAST(id % 3 = 0 AS INT) AS label",
        "concat('text ', id % 2000) AS text",
    )


RANDOM_STEPS = {
    "cap": lambda df, seed: cap_classes(df, 50, seed=seed),
    "shuffle": lambda df, seed: shuffle_rows(df, ["row_id"], seed),
    "split": lambda df, seed: StratifiedSplit(df, seed).rows,
    "stable split": with_stable_split,
    "folds": lambda df, seed: with_folds(df, seed=seed),
}


@pytest.mark.parametrize("step", RANDOM_STEPS.values(), ids=RANDOM_STEPS)
def test_random_step_depends_on_seed_but_not_partitioning(spark, setting, step):
    df = make_examples(spark)
    baseline = to_sorted_tuples(step(df, 42))
    assert to_sorted_tuples(step(df, 43)) != baseline
    setting("spark.sql.shuffle.partitions", "37")
    assert (
        to_sorted_tuples(step(df.orderBy(desc("row_id")).repartition(5), 42))
        == baseline
    )


@pytest.mark.parametrize("quotas", [[0, 1, 0, 998, 1], [1000], [5000], [333, 333], []])
def test_quota_assignment_matches_slicing_sorted_keys(spark, quotas):
    df = make_examples(spark)
    key = random_key(1, "test", "row_id")
    part_col = RandomOrder(df, col("label"), key).parts({0: quotas, 1: quotas})
    assignments = to_sorted_tuples(
        df.select("label", key.alias("key"), part_col.alias("part"))
    )
    for label in (0, 1):
        parts = [row[2] for row in sorted(assignments) if row[0] == label]
        assert parts == list(
            np.searchsorted(np.cumsum(quotas), range(len(parts)), "right")
        )


@pytest.mark.parametrize(
    ("sizes", "expected"),
    [
        ([70, 30], [[56, 24], [7, 3], [7, 3]]),
        ([12, 17], [[10, 13], [1, 2], [1, 2]]),
        ([142, 76], [[113, 61], [15, 7], [14, 8]]),
        ([299, 234], [[239, 187], [30, 23], [30, 24]]),
        ([0, 1], [[0, 0], [0, 0], [0, 1]]),
    ],
)
def test_split_quotas_match_known_values(sizes, expected):
    assert list(compute_split_quotas(sizes).values()) == expected


@given(st.integers(0, 10**13), st.integers(0, 10**13))
def test_split_quotas_sum_to_class_sizes(legit, scam):
    quotas = np.array(list(compute_split_quotas([legit, scam]).values()))
    assert quotas.min() >= 0
    assert list(quotas.sum(0)) == [legit, scam]


def test_stored_split_matches_reported_sizes(spark, data_dir):
    split_rows = to_sorted_tuples(corpus.stratified_split(spark, data_dir))
    expected_rows = [
        (row["row_id"], row["label"]) for row in load_valid_records(data_dir)
    ]
    assert sorted(row[:2] for row in split_rows) == sorted(expected_rows)
    counts = Counter(row[1:] for row in split_rows)
    for name, legit, scam, _ in corpus.split_sizes(spark, data_dir).collect():
        assert (counts[0, name], counts[1, name]) == (legit, scam)
    holdout_ids = {
        row.row_id for row in corpus.holdout_split(spark, data_dir).collect()
    }
    assert holdout_ids == {row_id for row_id, _, name in split_rows if name == "test"}


def test_splits_are_uncorrelated_with_row_ids(spark):
    means_df = (
        StratifiedSplit(make_examples(spark, 30_000))
        .rows.groupBy("split")
        .avg("row_id")
    )
    assert all(abs(mean - 15_000) < 800 for _, mean in means_df.collect())


def test_fold_sizes_differ_by_at_most_one(spark):
    counts = Counter(
        to_sorted_tuples(with_folds(make_examples(spark, 1003)).select("label", "fold"))
    )
    for label in (0, 1):
        sizes = [counts[label, fold] for fold in range(5)]
        assert max(sizes) - min(sizes) <= 1
    assert len(counts) == 10


def test_stable_split_depends_only_on_text(spark, large_dir):
    text_by_id = {row["row_id"]: row["text"] for row in load_valid_records(large_dir)}
    result = corpus.approx_stable_split(spark, large_dir).collect()
    assert len(result) == len(text_by_id)
    assignments = {(text_by_id[row.row_id], row.split) for row in result}
    assert len(assignments) == len(set(text_by_id.values()))
    counts = Counter(split for _, split in assignments)
    for split, fraction in {"train": 0.8, "val": 0.1, "test": 0.1}.items():
        stddev = math.sqrt(len(assignments) * fraction * (1 - fraction))
        assert abs(counts[split] - len(assignments) * fraction) <= 1 + 5 * stddev


@pytest.mark.parametrize("folder", ["large_dir", "odd_dir", "empty_dir"])
def test_capped_sample_has_exact_class_counts(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    source_rows = by_hand.load_labelled_source_rows(data_dir)
    class_sizes = Counter(
        (key[0], row[1]) for key, row in source_rows.items() if key[0] != "curated"
    )
    sampled_rows = preparation.class_capped_sample(spark, data_dir).collect()
    assert len({(row.source, row.source_id) for row in sampled_rows}) == len(
        sampled_rows
    )
    counts = Counter((row.source, row.label) for row in sampled_rows)
    assert counts == {group: min(size, 2000) for group, size in class_sizes.items()}
    for row in sampled_rows:
        assert (row.text, row.label) == source_rows[row.source, row.source_id]
        assert row.class_rows == class_sizes[row.source, row.label]


def test_exempt_sources_are_not_capped(spark):
    sampled_df = cap_classes(make_examples(spark), 10, exempt=["few"])
    assert to_sorted_tuples(sampled_df.groupBy("source").count()) == [
        ("few", 100),
        ("many", 20),
    ]


def test_cap_tiers_match_capped_samples(spark):
    df, caps = make_examples(spark), [0, 20, 200]
    tiered_df = with_cap_tier(df, caps)
    for tier, cap in enumerate(caps):
        expected = to_sorted_tuples(cap_classes(df, cap).select("row_id"))
        assert (
            to_sorted_tuples(tiered_df.where(col("tier") <= tier).select("row_id"))
            == expected
        )


def test_shuffle_positions_are_a_random_permutation(spark, data_dir):
    shuffled = corpus.shuffle_corpus(spark, data_dir).toArrow()
    expected = [row.values() for row in records(data_dir, "corpus")]
    assert to_sorted_tuples(
        shuffled.drop_columns("shuffle_position")
    ) == to_sorted_tuples(expected)
    positions = shuffled.sort_by("row_id")["shuffle_position"].to_pylist()
    assert sorted(positions) == list(range(len(expected)))
    if positions:
        correlation = np.corrcoef(positions, range(len(positions)))[0, 1]
        assert abs(correlation) < 4 / math.sqrt(len(positions))


def test_row_index_handles_clustered_and_extreme_ids(spark):
    ids = [-(2**63), *range(-5, 900), *range(2**62, 2**62 + 3000), 2**63 - 1]
    df = create_literal_df(spark, zip(ids), "row_id BIGINT").repartition(4)
    indexed_df = with_row_index(df, "row_id", "position")
    assert sorted(to_sorted_tuples(indexed_df)) == [
        (row_id, index) for index, row_id in enumerate(ids)
    ]


def test_content_ids_are_unique_for_duplicate_rows(spark):
    df = create_literal_df(spark, zip([None, "a", *["b"] * 25_001]), "text STRING")
    with_ids_df = with_content_id(df, "row_id")
    counts_df = with_ids_df.groupBy("text").agg(F.count("*"), count_distinct("row_id"))
    assert set(to_sorted_tuples(counts_df)) == {
        (None, 1, 1),
        ("a", 1, 1),
        ("b", 25_001, 25_001),
    }
