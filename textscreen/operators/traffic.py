"""Reports on screened traffic: by day, by sender, by text, and on the effect of cleaning.

Messages can be delivered more than once. They are scored map-side and deduplicated afterwards,
so only a few numeric values per message are shuffled, never the text.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    posexplode,
    when,
    xxhash64,
)
from pyspark.sql.types import DoubleType

from textscreen.functions.text import clean, digest, truncate
from textscreen.functions.times import utc_date
from textscreen.functions.verdicts import confidence
from textscreen.settings import MAX_EMAIL_LENGTH

BULK_THRESHOLD_DIVISOR = 1000


def deduplicate_messages(deliveries: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``message_id`` and the given columns, keeping one row per message.

    Redeliveries are identical, so any column can be part of the deduplication key. Including them
    keeps Spark on hash aggregation. Scores (doubles) are excluded as their last bit may differ.
    """
    selected = deliveries.select("message_id", *columns)
    keys = [
        field.name
        for field in selected.schema
        if not isinstance(field.dataType, DoubleType)
    ]
    return selected.dropDuplicates(keys)


def verdict_count_aggs() -> list[Column]:
    """Return aggregates that count scored rows as ``scam_messages`` and ``legit_messages``."""
    return [
        count_if(col("margin") > 0).alias("scam_messages"),
        count_if(col("margin") <= 0).alias("legit_messages"),
    ]


def count_daily_verdicts(scored: DataFrame) -> DataFrame:
    """Compute verdict counts and mean confidence per UTC send date and channel."""
    return (
        deduplicate_messages(
            scored, utc_date("sent_at").alias("sent_date"), "channel", "margin"
        )
        .groupBy("sent_date", "channel")
        .agg(
            *verdict_count_aggs(),
            count_if(col("margin").isNull()).alias("unscored_messages"),
            avg(confidence(col("margin"))).alias("mean_confidence"),
        )
    )


def sender_scam_rates(scored: DataFrame) -> DataFrame:
    """Compute each sender's scam count, scam rate, distinct scam text count and first scam time.

    The distinct count shuffles by sender and text, which avoids skew from a high-volume gateway.
    """
    is_scam = col("margin") > 0
    scam_text = when(is_scam, digest("text")).alias("scam_text")
    scam_at = when(is_scam, col("sent_at")).alias("scam_at")
    return (
        deduplicate_messages(scored, "sender_id", scam_text, scam_at)
        .groupBy("sender_id")
        .agg(
            count("*").alias("messages"),
            count("scam_text").alias("scam_messages"),
            (count("scam_text") / count("*")).alias("scam_share"),
            count_distinct("scam_text").alias("distinct_scam_texts"),
            F.min("scam_at").alias("first_scam_at"),
        )
    )


def with_preprocessed_variants(messages: DataFrame) -> DataFrame:
    """Return each raw message, plus a row flagged ``prepared`` if preprocessing alters its text."""
    text = col("text")
    truncated = when(
        col("channel") == "email", truncate(text, MAX_EMAIL_LENGTH)
    ).otherwise(text)
    variants = when(col("altered") == text, array(text)).otherwise(
        array(text, "altered")
    )
    return (
        messages.withColumn("altered", truncated)
        .withColumn("altered", clean("altered"))
        .select("message_id", "channel", posexplode(variants).alias("prepared", "text"))
        .withColumn("prepared", col("prepared") == 1)
    )


def measure_cleaning_effect(scored_variants: DataFrame) -> DataFrame:
    """Count text and verdict changes per channel in scored :func:`with_preprocessed_variants` rows."""
    is_scam = col("margin") > 0
    is_preprocessed = col("prepared")
    before, after = col("before"), col("after")
    return (
        scored_variants.groupBy("message_id", "channel")
        .agg(
            F.max(when(~is_preprocessed, is_scam)).alias("before"),
            F.max(when(is_preprocessed, is_scam)).alias("after"),
        )
        .groupBy("channel")
        .agg(
            count("*").alias("messages"),
            count(after).alias("texts_changed"),
            count_if(after & ~before).alias("to_scam"),
            count_if(before & ~after).alias("to_legit"),
        )
    )


def approximate_percentiles(
    messages: DataFrame, group_col: str, value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate each ``percentile`` of ``value_col`` per group, with an exact ``messages`` count.

    The rank error is at most 0.01% of the group size.
    """
    quantiles = [percentile / 100 for percentile in percentiles]
    stats = messages.groupBy(group_col).agg(
        count("*").alias("messages"),
        percentile_approx(value_col, quantiles).alias("estimates"),
    )
    by_percentile = map_from_arrays(lit(list(percentiles)), "estimates")
    exploded = stats.select(
        group_col, "messages", explode(by_percentile).alias("percentile", value_col)
    )
    return exploded.select(group_col, "percentile", "messages", value_col)


def bulk_texts(messages: DataFrame, one_in: int = BULK_THRESHOLD_DIVISOR) -> DataFrame:
    """Find texts sent in at least one in ``one_in`` messages, with an estimated ``messages`` count.

    A frequent-items sketch over text hashes overcounts by less than half the threshold and never
    undercounts, so there are no false negatives. A second scan retrieves the matching texts.
    """
    hashes = deduplicate_messages(messages, xxhash64("text").alias("hash"))
    sketch = call_function(
        "approx_top_k", col("hash"), lit(2 * one_in), lit(10 * one_in)
    )
    frequent_hashes = (
        hashes.agg(count("*").alias("total"), sketch.alias("top"))
        .select("total", inline("top").alias("hash", "messages"))
        .where(col("messages") * one_in >= col("total"))
    )
    matches = messages.join(broadcast(frequent_hashes), xxhash64("text") == col("hash"))
    return matches.select("text", "messages").distinct()
