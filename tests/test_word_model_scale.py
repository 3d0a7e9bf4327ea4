"""Tests for shuffle size and task memory usage in word model training and scoring."""

import pickle
import tracemalloc
from inspect import isgeneratorfunction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    expr,
    format_string,
    lit,
    octet_length,
    pmod,
    regexp_count,
    try_mod,
    when,
    xxhash64,
)

from tests.helpers import assert_same_rows, get_physical_plan, measure_shuffle_bytes
from textscreen.models.naive_bayes import WordCounts
from textscreen.models.word_model import WordModel, WordModelSet
from textscreen.models.word_recipe import (
    WEIGHT_SCHEMA,
    WordRecipe,
    compute_shard_margins,
)
from textscreen.operators.frames import BROADCAST_LIMIT_SETTING, create_literal_df
from textscreen.operators.id_lists import IdLists
from textscreen.operators.word_lookup import (
    BIAS_TOKEN,
    BroadcastLookup,
    JoinLookup,
    WordEncoding,
    create_word_lookup,
)
from textscreen.plans import evaluate
from textscreen.plans.train import TEST_ROWS_TABLE


@pytest.fixture(autouse=True)
def no_broadcast_joins(setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def examples(spark):
    """Generate synthetic 60-word texts from a 500-word vocabulary."""
    words = [concat(lit("w"), pmod(F.hash("id", lit(pos)), 500)) for pos in range(60)]
    return spark.range(20_000, numPartitions=4).select(
        col("id").alias("row_id"),
        lit("train").alias("split"),
        (col("id") % 2).cast("int").alias("label"),
        concat_ws(" ", *words).alias("text"),
    )


@pytest.fixture
def weights(spark):
    return create_literal_df(spark, [(BIAS_TOKEN, 0.5), ("w1", 1.0)], WEIGHT_SCHEMA)


def total_shuffle_bytes(df):
    return sum(map(sum, measure_shuffle_bytes(df)))


def test_sharding_shuffle_size_is_bounded_by_input_size(examples):
    shards = WordRecipe(shards=8).deal(examples)
    assert total_shuffle_bytes(shards.rows) < 1.1 * total_shuffle_bytes(
        examples.repartition(8, "row_id")
    )


def test_scoring_cached_shards_shuffles_only_weights(examples, weights):
    with WordRecipe(shards=8).deal(examples).cached() as shards:
        compute_shard_margins(shards, weights).count()
        # One shuffle joins the weights on token, and the other repartitions them by shard.
        assert len(measure_shuffle_bytes(compute_shard_margins(shards, weights))) == 2


def test_large_model_evaluation_selects_test_rows_once(
    spark, weights, setting, tmp_path, monkeypatch
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    corpus_df = spark.range(1000).selectExpr(
        "id AS row_id", "concat('w', id) AS text", "1 AS label"
    )
    keys_df = corpus_df.where("row_id < 100").select(
        xxhash64("row_id", "text").alias("row_key")
    )
    model_path = str(tmp_path / "model")
    WordModel.from_margin_weights(weights).save(
        model_path, **{TEST_ROWS_TABLE: keys_df}
    )
    instrumented_df = corpus_df.mapInArrow(count_rows, corpus_df.schema)
    monkeypatch.setattr(evaluate, "read_corpus", lambda *_: instrumented_df)
    setting(BROADCAST_LIMIT_SETTING, "0")
    assert (
        evaluate.evaluate(spark, "corpus", model_path, str(tmp_path / "out")).f1 == 1.0
    )
    # One scan checks that test rows exist, and the other selects them.
    assert rows_read.value == 2 * 1000


@pytest.mark.parametrize("mailed", [0, 2000])
def test_join_lookup_shuffles_texts_once(examples, weights, mailed):
    df = examples.withColumn("text", expr(f"IF(row_id < {mailed}, 'w1 w1', text)"))
    scored_df = JoinLookup(weights, WordEncoding()).with_sums(df)
    baseline_bytes = total_shuffle_bytes(df.select("text").repartition(8, "text"))
    result_df = scored_df.select("label", "sums")
    *other_bytes, text_bytes, reused_bytes = sorted(
        map(sum, measure_shuffle_bytes(result_df))
    )
    assert reused_bytes == text_bytes and "ReusedExchange [text" in get_physical_plan(
        result_df
    )
    assert text_bytes + sum(other_bytes) < 1.5 * baseline_bytes
    expected = 0.5 + regexp_count("text", lit(r"\bw1\b"))
    assert scored_df.where(col("sums.weight") == expected).count() == df.count()


@pytest.fixture
def many_weights(spark):
    token_expr = "IF(id = 0, '[BIAS]', concat('w', id)) AS token"
    return spark.range(200_000).selectExpr(token_expr, "double(id) AS weight")


@pytest.fixture
def lookup_bytes(monkeypatch):
    """Return a callable measuring the Arrow bytes each captured UDF allocates on a short text."""
    captured_funcs, arrow_udf = [], F.arrow_udf

    def capture_udf(schema):
        return lambda func: captured_funcs.append(func) or arrow_udf(func, schema)

    def measure_allocated_bytes(func):
        pool = pa.default_memory_pool()
        tokens = pa.array([[BIAS_TOKEN, "w7", "unknown"]])
        bytes_before = pool.total_bytes_allocated()
        list(func([tokens] if isgeneratorfunction(func) else tokens))
        return pool.total_bytes_allocated() - bytes_before

    monkeypatch.setattr(F, "arrow_udf", capture_udf)
    return lambda: [measure_allocated_bytes(func) for func in captured_funcs]


def test_scoring_does_not_copy_vocabulary(spark, many_weights, lookup_bytes):
    texts_df = create_literal_df(
        spark, [("w7 unknown w199999",), (None,)], "text STRING"
    )
    scored_df = WordModel.from_margin_weights(many_weights).score(texts_df)
    assert_same_rows(scored_df.select("margin"), [(200_006.0,), (None,)])
    assert max(lookup_bytes()) < 100_000


@pytest.mark.parametrize("words", [0, 1, 2, 7])
def test_lookup_finds_tokens_at_any_sort_position(spark, words):
    tokens = ["zz", "1", "\u4e2d", "a", "ab", "\xe9", "b"][:words]
    token_weights = {token: float(pos) for pos, token in enumerate(tokens, start=1)}
    # Duplicate tokens keep their first weight, and null tokens never match.
    rows = [(None, 9.0), *token_weights.items(), (BIAS_TOKEN, 0.5), (BIAS_TOKEN, 9.0)]
    lookup = create_word_lookup(
        create_literal_df(spark, rows, WEIGHT_SCHEMA), WordEncoding()
    )
    texts = [*tokens, "", "0", "aa", "\u9fa5"]
    scored_df = lookup.with_sums(create_literal_df(spark, zip(texts), "text STRING"))
    expected = [(text, 0.5 + token_weights.get(text, 0)) for text in texts]
    assert_same_rows(scored_df.select("text", "sums.weight"), expected)


def test_broadcast_limit_uses_in_memory_size_of_weights(many_weights, setting):
    size_bytes = sum(4 + len(row.token) + 8 for row in many_weights.collect())
    for limit, expected_type in (
        (size_bytes, BroadcastLookup),
        (size_bytes - 1, JoinLookup),
    ):
        setting(BROADCAST_LIMIT_SETTING, str(limit))
        assert isinstance(
            create_word_lookup(many_weights, WordEncoding()), expected_type
        )


def test_shard_reordering_and_scoring_copy_ids_once():
    rng = np.random.default_rng(0)
    lengths = rng.integers(0, 50, 100_000)
    order = rng.permutation(100_000)
    id_lists = IdLists.of_lengths(rng.integers(0, 500, lengths.sum()), lengths)
    values = rng.normal(size=500)
    tracemalloc.start()
    try:
        sums = id_lists.take(order).sums(values)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 1.5 * id_lists.ids.nbytes
    assert np.array_equal(
        sums, np.bincount(id_lists.owners, values[id_lists.ids], len(id_lists))[order]
    )


def test_per_category_scoring_does_not_copy_vocabulary(
    spark, many_weights, lookup_bytes
):
    weight = col("weight")
    by_category = {
        "sms": (lit(0.0), weight),
        "url": (when(weight < 10, weight), lit(0.0)),
    }
    rows = [(category, "w7 w199999") for category in ("sms", "url", "email")]
    texts_df = create_literal_df(spark, rows, "category STRING, text STRING")
    scored_df = WordModelSet(many_weights, by_category).score_by(texts_df, "category")
    expected = [("sms", 200_006.0), ("url", -7.0), ("email", None)]
    assert_same_rows(scored_df.select("category", "margin"), expected)
    assert max(lookup_bytes()) < 100_000


def test_scoring_with_two_models_does_not_copy_vocabularies(
    spark, many_weights, lookup_bytes
):
    df = create_literal_df(spark, [("w7 w199999",)], "text STRING")
    for name, table in {
        "first": many_weights,
        "second": many_weights.where("weight < 10"),
    }.items():
        df = (
            WordModel.from_margin_weights(table)
            .score(df)
            .withColumn(name, col("margin"))
        )
    assert_same_rows(df.select("first", "second"), [(200_006.0, 7.0)])
    assert 0 < sum(lookup_bytes()) < 200_000


def test_broadcast_deduplicates_weights_per_category(spark, setting, monkeypatch):
    broadcast_sizes = []
    broadcast = spark.sparkContext.broadcast

    def record_broadcast(value):
        broadcast_sizes.append(len(pickle.dumps(value)))
        return broadcast(value)

    monkeypatch.setattr(spark.sparkContext, "broadcast", record_broadcast)
    categories = ("sms", "email", "url")
    n_words = 30_000
    df = spark.range(n_words).select(
        lit(list(categories))[col("id") % 3].alias("category"),
        (col("id") % 2).alias("label"),
        format_string("w%05d w%05d", "id", col("id") % 7).alias("text"),
    )
    counts = WordCounts(df, {name: col("category") == name for name in categories})
    broadcast_df = counts.model_per_subset().score_by(df, "category")
    # Each word takes 10 bytes including its offset. Its three weights would take 24 uncompressed.
    assert max(broadcast_sizes) < 18 * n_words
    setting(BROADCAST_LIMIT_SETTING, "0")
    joined_df = counts.model_per_subset().score_by(df, "category")
    assert sorted(broadcast_df.collect()) == sorted(joined_df.collect())


@pytest.mark.parametrize("distinct", [0, 1, 65_536, 65_537])
def test_weights_are_exact_at_any_cardinality(spark, many_weights, distinct):
    weights_df = many_weights.withColumn("weight", try_mod("weight", lit(distinct)) / 7)
    word_ids = [1, 32_768, 65_535, 65_536, 199_999]
    texts_df = create_literal_df(
        spark, [(f"w{i} unknown",) for i in word_ids], "text STRING"
    )
    scored_df = create_word_lookup(weights_df, WordEncoding()).with_sums(texts_df)
    expected = [i % distinct / 7 if distinct else 0.0 for i in word_ids]
    assert [row.sums.weight for row in scored_df.collect()] == expected


def test_shard_memory_is_text_size_plus_four_bytes_per_token(examples, weights):
    def measure_shard(rows, id_lists, shard_weights):
        size = rows["tokens"].nbytes + id_lists.ids.nbytes
        return pa.table({"size": [size], "tokens": [len(id_lists.ids)]})

    shards = WordRecipe(shards=2).deal(examples)
    size, n_tokens = (
        shards.apply(weights, measure_shard, "size LONG, tokens LONG")
        .groupBy()
        .sum()
        .first()
    )
    (text_bytes,) = examples.agg(F.sum(octet_length("text"))).first()
    assert n_tokens == 61 * examples.count()
    assert size < 1.1 * text_bytes + 4 * n_tokens


def test_shard_lookup_and_aggregation_avoid_second_copy_of_ids():
    rng = np.random.default_rng(0)
    lengths = rng.integers(0, 50, 100_000)
    values = rng.normal(size=100_000)
    expected = IdLists.of_lengths(rng.integers(0, 500, lengths.sum()), lengths)
    vocabulary = pa.array([f"w{i}" for i in range(500)])
    words = vocabulary.take(expected.ids)
    is_empty = pa.array(lengths == 0)
    joined = pc.binary_join(
        pa.ListArray.from_arrays(expected.offsets, words, mask=is_empty), " "
    )
    chunks = pa.chunked_array([joined[:10_000], joined[10_000:]])
    tracemalloc.start()
    try:
        id_lists = IdLists.look_up_joined(chunks, pa.chunked_array([vocabulary]))
        totals = id_lists.totals(values, len(vocabulary))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 6 * len(words)
    assert np.array_equal(id_lists.ids, expected.ids)
    assert np.array_equal(id_lists.offsets, expected.offsets)
    assert np.array_equal(totals, np.bincount(expected.ids, values[expected.owners]))
