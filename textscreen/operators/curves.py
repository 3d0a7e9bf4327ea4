"""Threshold, ranking and calibration metrics computed from ``label`` and ``margin`` columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    rint,
    row_number,
    sequence,
    try_divide,
    when,
)

from textscreen.functions.confusion import Confusion
from textscreen.functions.verdicts import confidence, prediction, scam_probability
from textscreen.operators.metrics import CLASS_METRICS
from textscreen.operators.ordering import with_running_totals
from textscreen.settings import LEGIT, SCAM

CALIBRATION_BIN_PERCENT = 5


def _count_labels(scored_df: DataFrame, *keys: Column | str) -> DataFrame:
    return scored_df.groupBy(*keys).agg(
        count_if(col("label") == SCAM).alias("scam"),
        count_if(col("label") == LEGIT).alias("legit"),
    )


def _count_thresholds_exceeded(margin: Column) -> Column:
    """Count the thresholds from 1% to 99% that the scam probability strictly exceeds."""
    probability = scam_probability(margin)
    nearest_percent = rint(probability * 100).cast("int")
    exceeded_count = nearest_percent - (probability <= nearest_percent / 100).cast(
        "int"
    )
    # A tiny positive margin exceeds the 50% threshold even if its probability rounds to 0.5.
    return greatest(exceeded_count, 50 * prediction(margin))


def sweep_thresholds(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute TP, FP, precision, recall and F1 per group at every threshold from 1% to 99%.

    Rows are pre-aggregated into at most 100 bins per group, so only bins are exploded by threshold.
    """
    bins_df = _count_labels(
        scored_df,
        *group_cols,
        _count_thresholds_exceeded(col("margin")).alias("passed"),
    )
    is_flagged = col("passed") >= col("threshold_percent")

    def sum_if(count_col: str, condition: Column) -> Column:
        return F.sum(when(condition, col(count_col)).otherwise(0))

    confusion = Confusion(
        tn=sum_if("legit", ~is_flagged),
        fp=sum_if("legit", is_flagged),
        fn=sum_if("scam", ~is_flagged),
        tp=sum_if("scam", is_flagged),
    )
    return (
        bins_df.withColumn("threshold_percent", explode(sequence(lit(1), lit(99))))
        .groupBy(*group_cols, "threshold_percent")
        .agg(
            confusion.tp.alias("true_positives"),
            confusion.fp.alias("false_positives"),
            *(confusion.metric(name).alias(name) for name in CLASS_METRICS),
        )
    )


def compute_ranking_metrics(
    scored_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute exact ROC AUC and average precision per group.

    Label counts are grouped by score to handle ties, then accumulated in descending score order.
    The running totals are distributed, so a very large group is split across many tasks.
    """
    counts_df = _count_labels(scored_df, *group_cols, (-col("margin")).alias("descent"))
    cumulative_df = with_running_totals(
        counts_df, group_cols, "descent", ["scam", "legit"]
    )
    scam, legit = col("scam"), col("legit")
    running_scam = col("running_scam")
    running_legit = col("running_legit")
    concordant_pairs = F.sum(legit * (running_scam - scam / 2))
    precision_sum = F.sum(scam * (running_scam / (running_scam + running_legit)))
    return cumulative_df.groupBy(*group_cols).agg(
        F.sum(scam).alias("scam_rows"),
        F.sum(legit).alias("legit_rows"),
        try_divide(concordant_pairs, F.sum(scam).cast("double") * F.sum(legit)).alias(
            "roc_auc"
        ),
        try_divide(precision_sum, F.sum(scam)).alias("average_precision"),
    )


def compute_calibration(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute mean confidence and accuracy in confidence bins five percentage points wide."""
    margin = col("margin")
    bin_start = (
        floor(confidence(margin) * (100 // CALIBRATION_BIN_PERCENT)).cast("int")
        * CALIBRATION_BIN_PERCENT
    )
    bin_start = least(bin_start, lit(100 - CALIBRATION_BIN_PERCENT))
    return scored_df.groupBy(*group_cols, bin_start.alias("band_percent")).agg(
        count("*").alias("examples"),
        avg(confidence(margin)).alias("mean_confidence"),
        avg((prediction(margin) == col("label")).cast("int")).alias("accuracy"),
    )


def find_top_misclassifications(
    scored_df: DataFrame, group_cols: Sequence[str], top_k: int = 100
) -> DataFrame:
    """Return the ``top_k`` most confident misclassifications per group, with absolute ``margin``.

    Spark applies a rank limit of up to 1000 within each task, before the shuffle.
    """
    confidence_window = Window.partitionBy(*group_cols).orderBy(
        desc("margin"), "row_id"
    )
    return (
        scored_df.where(prediction(col("margin")) != col("label"))
        .withColumn("margin", F.abs("margin"))
        .withColumn("mistake_rank", row_number().over(confidence_window))
        .where(col("mistake_rank") <= top_k)
    )
