"""Data quality reports for the sources and corpus: row counts, dropped rows and drop reasons."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    bool_or,
    col,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    length,
    lit,
    posexplode,
    transform,
    when,
    xxhash64,
)

from textscreen.functions.text import digest, has_min_length
from textscreen.operators.corpus import (
    with_cleaned_text,
    first_by_precedence,
    source_precedence,
)
from textscreen.operators.frames import (
    create_literal_df,
    repartition_if_small,
    fill_missing_groups,
)
from textscreen.settings import CLASS_CAP, LABELS, LEGIT, SCAM

# 2^15 registers give a standard error of 0.6%.
SKETCH_PRECISION = 15


def _label_counts(suffix: str) -> list[Column]:
    return [
        count_if(col("label") == SCAM).alias(f"scam_{suffix}"),
        count_if(col("label") == LEGIT).alias(f"legit_{suffix}"),
    ]


def count_labels_by_source(df: DataFrame, sources: Sequence[str]) -> DataFrame:
    """Count ``scam_rows``, ``legit_rows`` and ``unlabelled_rows`` for each given source."""
    unlabelled_count = count_if(col("label").isNull()).alias("unlabelled_rows")
    counts_df = df.groupBy("source").agg(*_label_counts("rows"), unlabelled_count)
    return fill_missing_groups(counts_df, "source", sources)


def with_sampled_counts(
    counts_df: DataFrame, cap: int = CLASS_CAP, exempt: Sequence[str] = ()
) -> DataFrame:
    """Add per-class sample sizes after capping to the output of :func:`count_labels_by_source`."""
    limit = when(~col("source").isin(list(exempt)), cap)
    return counts_df.withColumns(
        {
            f"{name}_drawn": least(col(f"{name}_rows"), limit)
            for name in ("scam", "legit")
        }
    )


def build_cleaning_report(df: DataFrame) -> DataFrame:
    """Report each row's cleaned text, number of code points removed and minimum length check."""
    return (
        with_cleaned_text(
            repartition_if_small(df).withColumn("raw_length", length("text"))
        )
        .withColumn("removed", col("raw_length") - length("text"))
        .select(
            "source",
            "source_id",
            "text",
            "removed",
            has_min_length("text").alias("long_enough"),
        )
    )


def count_corpus_rows(corpus: DataFrame) -> DataFrame:
    """Count rows at each ``scope``: 'total', per 'label', and per 'category' and label."""
    category = col("category")
    label = col("label")
    scope = col("scope")
    scopes = array(
        lit("total"),
        when(label.isin(*LABELS), "label"),
        when(category.isNotNull() & label.isNotNull(), "category"),
    )
    counts_df = (
        corpus.groupBy(category, label)
        .count()
        .withColumn("scope", explode(array_compact(scopes)))
        .select(
            scope,
            when(scope == "category", category).alias("category"),
            when(scope != "total", label).alias("label"),
            "count",
        )
    )
    zero_counts_df = create_literal_df(
        corpus.sparkSession,
        [("total", None, None, 0), *(("label", None, value, 0) for value in LABELS)],
        "scope STRING, category STRING, label INT, count BIGINT",
    )
    return (
        counts_df.unionByName(zero_counts_df)
        .groupBy(scope, category, label)
        .agg(F.sum("count").alias("row_count"))
    )


def build_preparation_funnel(
    source_rows: DataFrame, sources: Sequence[str]
) -> DataFrame:
    """Count the rows dropped or kept per source at each preparation step, ignoring class caps.

    ``sources`` must be in rank order. Texts are shuffled once, as digests, with one counter per
    source. The retained row is attributed to the first source that contains the text.
    """
    drop_reason = when(col("label").isNull(), "unlabelled").when(
        ~has_min_length("text"), "too_short"
    )
    per_text_df = (
        with_cleaned_text(repartition_if_small(source_rows))
        .withColumn("dropped", drop_reason)
        .groupBy("dropped", when(col("dropped").isNull(), digest("text")))
        .agg(
            array(*(count_if(col("source") == name) for name in sources)).alias(
                "counts"
            )
        )
    )
    source_has_text = transform("counts", lambda count: count > 0)
    per_source_df = per_text_df.select(
        "dropped",
        (array_position(source_has_text, True) - 1).alias("keeper"),
        posexplode("counts").alias("rank", "copies"),
    ).where(col("copies") > 0)

    copies = col("copies")
    is_valid = col("dropped").isNull()
    is_first_source = col("rank") == col("keeper")
    outcomes = {
        "rows_read": copies,
        "unlabelled": when(col("dropped") == "unlabelled", copies),
        "too_short": when(col("dropped") == "too_short", copies),
        "duplicate_within": when(is_valid & is_first_source, copies - 1),
        "duplicate_across": when(is_valid & ~is_first_source, copies),
        "kept": when(is_valid & is_first_source, 1),
    }
    totals_df = per_source_df.groupBy(
        lit(list(sources))[col("rank")].alias("source")
    ).agg(*(F.sum(row_count).alias(outcome) for outcome, row_count in outcomes.items()))
    return fill_missing_groups(totals_df, "source", sources)


def find_label_conflicts(
    candidate_rows: DataFrame, sources: Sequence[str]
) -> DataFrame:
    """Find texts that have both labels, with the source and label retained by deduplication."""
    matching_sources = [when(bool_or(col("source") == name), name) for name in sources]
    first_row = first_by_precedence(source_precedence(), ["source", "label"])
    return (
        candidate_rows.groupBy("text")
        .agg(
            *_label_counts("copies"),
            array_compact(array(*matching_sources)).alias("sources"),
            first_row["source"].alias("kept_source"),
            first_row["label"].alias("kept_label"),
        )
        .where((col("scam_copies") > 0) & (col("legit_copies") > 0))
    )


def estimate_distinct_texts(
    candidate_rows: DataFrame, sources: Sequence[str]
) -> DataFrame:
    """Return exact row counts and approximate distinct text counts, per source and for 'all'.

    Only fixed-size HyperLogLog sketches are shuffled; merging them gives the overall estimate.
    """
    sketches_df = candidate_rows.groupBy("source").agg(
        F.count("*").alias("rows"),
        hll_sketch_agg(xxhash64("text"), SKETCH_PRECISION).alias("sketch"),
    )
    estimates_df = (
        sketches_df.withColumn("source", explode(array("source", lit("all"))))
        .groupBy("source")
        .agg(
            F.sum("rows").alias("candidate_rows"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_texts"),
        )
    )
    return fill_missing_groups(estimates_df, "source", [*sources, "all"])
