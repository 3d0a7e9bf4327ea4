"""Tests for scaling issues that small results hide: physical plans, data skew and cache leaks."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, spark_partition_id

from tests.helpers import (
    assert_no_shuffle_skew,
    assert_same_rows,
    get_physical_plan,
    measure_shuffle_bytes,
)
from textscreen.operators import corpus_reports, frames, runs, traffic
from textscreen.operators.corpus import deduplicate, filter_new_texts
from textscreen.operators.curves import find_top_misclassifications
from textscreen.operators.ordering import shuffle_rows
from textscreen.operators.skew import (
    SaltedRows,
    split_by_ids,
    split_hot_keys,
    with_group_totals,
)
from textscreen.operators.word_lookup import JoinLookup, WordEncoding
from textscreen.plans import prepare
from textscreen.queries import corpus, evaluation, preparation, screening, training

ROWS = 120_000


@pytest.fixture(autouse=True)
def as_if_large(monkeypatch):
    """Disable small-input repartitioning so that query plans match those for large inputs."""
    monkeypatch.setattr(frames, "SMALL_INPUT_BYTES", -1)


@pytest.mark.parametrize(
    "query",
    [
        preparation.clean_texts,
        preparation.class_capped_sample,
        corpus.holdout_split,
        corpus.approx_stable_split,
        evaluation.model_roundtrip,
    ],
)
def test_query_plan_has_no_shuffle(spark, large_dir, query):
    assert "Exchange" not in get_physical_plan(query(spark, large_dir))


@pytest.mark.parametrize(
    "query",
    [
        evaluation.worst_mistakes,
        screening.sender_scam_rates,
        screening.cleaning_effect_on_verdicts,
    ],
)
def test_texts_are_read_and_scored_once(spark, sample_dir, query):
    plan = get_physical_plan(query(spark, sample_dir))
    assert (plan.count("FileScan"), plan.count("ArrowEvalPython")) == (1, 1)


def test_preparation_cleans_once_without_python_udfs(spark, sample_dir):
    plan = get_physical_plan(preparation.label_conflicts(spark, sample_dir))
    assert plan.count("regexp_replace") <= plan.count("FileScan")
    assert "Python" not in plan


def test_uncapped_preparation_deduplicates_once_and_pushes_down_filters(
    spark, odd_dir, monkeypatch
):
    plans = []

    def capture_plan(write_fn):
        return lambda rows, *args: plans.append(get_physical_plan(rows)) or write_fn(
            rows, *args
        )

    for name in ("materialize", "write_table"):
        monkeypatch.setattr(prepare, name, capture_plan(getattr(prepare, name)))
    preparation.prepare_corpus_uncapped(spark, odd_dir)
    plan = "\n".join(plans)
    assert len(re.findall(r"Aggregate\(keys?=\[text#\d+\], functions=\[min", plan)) == 1
    assert len(re.findall(r"PushedFilters: \[In\((?:label|status)", plan)) == 4


def test_class_counts_prune_text_columns(spark, sample_dir):
    plan = get_physical_plan(preparation.source_class_counts(spark, sample_dir))
    assert set(re.findall(r"ReadSchema: struct<(\w+):\w+>", plan)) == {
        "label",
        "status",
    }
    assert "text" not in plan


def scored_by_join(rows):
    """Score texts with a join lookup after appending the same unusually long token to each."""
    long_word = "\u4e2d" * 70
    schema = "token STRING, weight DOUBLE"
    weights_df = frames.create_literal_df(
        rows.sparkSession, [("[BIAS]", 0.0), (long_word, 1.0)], schema
    )
    texts_df = rows.select(
        "row_id", concat_ws(" ", "text", lit(long_word)).alias("text")
    )
    return JoinLookup(weights_df, WordEncoding()).with_sums(texts_df)


def joined_by_sender(rows):
    senders_df = (
        rows.sparkSession.range(10).toDF("sender_id").withColumn("known", lit(True))
    )
    return SaltedRows(rows, "sender_id", "row_id").join(senders_df, "left")


HOT_KEY_STEPS = {
    "deduplicate": deduplicate,
    "funnel": lambda rows: corpus_reports.build_preparation_funnel(rows, ["sms"]),
    "conflicts": lambda rows: corpus_reports.find_label_conflicts(rows, ["sms"]),
    "merge": lambda rows: filter_new_texts(deduplicate(rows), rows),
    "shuffle": lambda rows: shuffle_rows(rows.select("row_id", "text"), ["row_id"]),
    "content ids": lambda rows: frames.with_content_id(rows.select("text"), "row_id"),
    "senders": traffic.sender_scam_rates,
    "bulk texts": traffic.bulk_texts,
    "flips": lambda rows: runs.count_prediction_flips(runs.deduplicate_outputs(rows)),
    "salted join": joined_by_sender,
    "group totals": lambda rows: with_group_totals(
        rows, "sender_id", "row_id", n=(F.sum, "label")
    ),
    "large model": scored_by_join,
}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with hot text, sender, run and message keys, each in at least a third of rows."""
    return spark.range(ROWS, numPartitions=8).selectExpr(
        "7 * id AS row_id",
        "7 * id AS source_id",
        "'sms' AS source",
        "0 AS source_rank",
        "CAST(id % 2 AS INT) AS label",
        "md5(string(IF(id % 3 = 2, id, 0))) AS text",
        "IF(id % 3 = 0, 0, id) AS message_id",
        "IF(id % 6 = 1, id, 0) AS sender_id",
        "IF(id % 6 = 1, 1, 0) AS run_id",
        "1 AS epoch",
        "timestamp_seconds(0) AS sent_at",
        "1.5D AS margin",
    )


@pytest.mark.parametrize("step", HOT_KEY_STEPS.values(), ids=HOT_KEY_STEPS)
def test_hot_key_does_not_cause_shuffle_skew(skewed, setting, step):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert_no_shuffle_skew(step(skewed))


def test_salting_preserves_results(skewed):
    df = skewed.where("row_id < 21000").select("row_id", "sender_id")
    min_id_df = df.withColumn(
        "lowest", F.min("row_id").over(Window.partitionBy("sender_id"))
    )
    assert_same_rows(
        with_group_totals(df, "sender_id", "row_id", lowest=(F.min, "row_id")),
        min_id_df.select("sender_id", "row_id", "lowest"),
    )
    senders_df = min_id_df.drop("row_id").distinct().where("lowest % 2 = 0")
    for how in ("inner", "left"):
        salted_df = SaltedRows(df, "sender_id", "row_id").join(senders_df, how)
        assert_same_rows(salted_df, df.join(senders_df, "sender_id", how))


def test_small_input_with_hot_key_is_repartitioned_evenly(
    spark, skewed, tmp_path, monkeypatch
):
    monkeypatch.undo()
    skewed.select("message_id", "text").coalesce(1).write.parquet(
        str(tmp_path / "inbox")
    )
    df = frames.repartition_if_small(spark.read.parquet(str(tmp_path / "inbox")))
    sizes = [row[1] for row in df.groupBy(spark_partition_id()).count().collect()]
    assert (
        len(sizes) == spark.sparkContext.defaultParallelism
        and max(sizes) - min(sizes) <= 1
    )


def test_top_misclassifications_are_limited_before_shuffle(skewed):
    misclassified_df = find_top_misclassifications(
        skewed.withColumn("margin", col("row_id") + 0.5), ["run_id"]
    )
    assert sum(map(sum, measure_shuffle_bytes(misclassified_df))) < ROWS


@pytest.mark.parametrize(
    "query",
    [
        training.train_classifier,
        training.fine_tune_saved_model,
        training.fit_logistic_model,
    ],
)
def test_training_leaves_no_cached_dataframes(spark, odd_dir, query):
    query(spark, odd_dir)
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


@pytest.mark.parametrize(("count", "is_broadcast"), [(100, True), (101, False)])
def test_ids_are_broadcast_only_within_the_limit(spark, setting, count, is_broadcast):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting(frames.BROADCAST_LIMIT_SETTING, str(100 * frames.BROADCAST_ID_BYTES))
    matched_df, unmatched_df = split_by_ids(spark.range(1000), spark.range(count))
    assert ("BroadcastExchange" in get_physical_plan(matched_df)) == is_broadcast
    assert (matched_df.count(), unmatched_df.count()) == (count, 1000 - count)


@pytest.mark.parametrize("limit", ["0", "1000000"])
def test_hot_keys_are_isolated_at_any_broadcast_limit(spark, setting, limit):
    setting(frames.BROADCAST_LIMIT_SETTING, limit)
    key_expr = "CASE WHEN id < 1000 THEN 'hot' WHEN id >= 2000 THEN string(id div 2) END AS key_hash"
    df = spark.range(3000).selectExpr("id AS `a.b`", key_expr)
    hot_df, remaining_df = split_hot_keys(df, ["key_hash"], 2)
    assert_same_rows(hot_df, df.where("`a.b` < 2000"))
    assert_same_rows(remaining_df, df.where("`a.b` >= 2000"))
    assert split_hot_keys(df, ["key_hash"], 1000)[0] is None
