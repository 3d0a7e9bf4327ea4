"""Classification metrics for *scored* rows, which have a true ``label`` and a model ``margin``.

A single aggregation reduces the rows to four confusion counts per group. All reports in this
module are derived from those counts.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    pandas_udf,
    struct,
    when,
)

from textscreen.functions.confusion import (
    CELLS,
    Confusion,
    cell_counts,
    metric_columns,
    safe_divide,
)
from textscreen.functions.verdicts import log_loss
from textscreen.settings import LABEL_NAMES, SEED

CLASS_METRICS = ("precision", "recall", "f1")

# Expected metric ranges for a release-ready model, in percent. Bounds are inclusive.
EXPECTED_RANGES = {
    "accuracy": (96, 98),
    "f1": (95, 97),
    "precision": (94, 97),
    "recall": (95, 98),
}
BOOTSTRAP_RESAMPLES = 5000


def compute_confusion_counts(
    scored: DataFrame, groups: Sequence[str] = ()
) -> DataFrame:
    """Count ``tn, fp, fn, tp`` per group, or in a single row if no groups are given."""
    return scored.groupBy(*groups).agg(*cell_counts())


def quality(scored: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Compute confusion counts, mean ``loss``, ``accuracy`` and scam ``f1`` per group.

    Rows with a null margin are excluded from the metrics and counted as ``invalid_rows``.
    """
    margin = col("margin")
    return (
        scored.groupBy(*groups)
        .agg(
            *cell_counts(),
            count(margin).alias("valid_rows"),
            count_if(margin.isNull()).alias("invalid_rows"),
            avg(log_loss(margin, col("label"))).alias("loss"),
        )
        .select("*", *metric_columns("accuracy", "f1"))
    )


def _record(**fields: object) -> Column:
    return struct(*(lit(value).alias(name) for name, value in fields.items()))


def confusion_matrix(counts: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Return two rows per group, with the prediction counts for each ``actual`` class."""
    cells = Confusion.from_columns()
    matrix_rows = [
        _record(actual=name, predicted_legit=as_legit, predicted_scam=as_scam)
        for name, as_legit, as_scam in zip(
            LABEL_NAMES, (cells.tn, cells.fn), (cells.fp, cells.tp)
        )
    ]
    return counts.select(*groups, inline(array(*matrix_rows)))


def classification_report(counts: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Return five rows per group, keyed by ``name``: both classes, 'accuracy' and two averages.

    The 'accuracy' row reports its value in ``f1``. Every row also includes ``predicted_legit``
    and ``predicted_scam`` counts for the examples it covers, and the group's ``accuracy``.
    """
    scam = Confusion.from_columns()
    legit = scam.mirrored()
    metrics_df = counts.withColumns(
        {
            "accuracy": scam.metric("accuracy"),
            **{f"legit_{metric}": legit.metric(metric) for metric in CLASS_METRICS},
            **{f"scam_{metric}": scam.metric(metric) for metric in CLASS_METRICS},
        }
    )
    pairs = [
        (col(f"legit_{metric}"), col(f"scam_{metric}")) for metric in CLASS_METRICS
    ]
    legit_metrics, scam_metrics = zip(*pairs)
    macro_avg = [(first + second) / 2 for first, second in pairs]
    weighted_avg = [
        safe_divide(first * legit.support + second * scam.support, scam.total)
        for first, second in pairs
    ]
    prediction_totals = (scam.tn + scam.fn, scam.fp + scam.tp)

    def build_row(
        name: str, values: Sequence, as_legit: Column, as_scam: Column
    ) -> Column:
        return _record(
            name=name,
            **dict(zip(CLASS_METRICS, values)),
            support=as_legit + as_scam,
            predicted_legit=as_legit,
            predicted_scam=as_scam,
        )

    report_rows = array(
        build_row("legit", legit_metrics, scam.tn, scam.fp),
        build_row("scam", scam_metrics, scam.fn, scam.tp),
        build_row("accuracy", (None, None, col("accuracy")), *prediction_totals),
        build_row("macro avg", macro_avg, *prediction_totals),
        build_row("weighted avg", weighted_avg, *prediction_totals),
    )
    return metrics_df.select(*groups, inline(report_rows), "accuracy")


def check_expected_quality(
    counts: DataFrame,
    groups: Sequence[str] = (),
    ranges: Mapping[str, tuple[int, int]] = EXPECTED_RANGES,
) -> DataFrame:
    """Compare each metric with its expected range; a group passes if none is below its range.

    Comparisons use integer arithmetic to avoid floating-point errors at the bounds.
    """
    cells = Confusion.from_columns()
    checks = []
    for metric, (lower_bound, upper_bound) in ranges.items():
        numerator, denominator = cells.fraction(metric)
        denominator = greatest(denominator, lit(1))
        status = (
            when(100 * numerator < lower_bound * denominator, "below")
            .when(100 * numerator > upper_bound * denominator, "above")
            .otherwise("within")
        )
        checks.append(
            _record(metric=metric, measured=numerator / denominator, standing=status)
        )
    passed = ~array_contains("checks.standing", "below")
    return counts.withColumn("checks", array(*checks)).select(
        *groups, inline("checks"), passed.alias("passed")
    )


def compute_bootstrap_intervals(
    counts: DataFrame, groups: Sequence[str] = (), level: float = 0.95, seed: int = SEED
) -> DataFrame:
    """Compute percentile bootstrap confidence intervals for each group's accuracy and scam F1.

    Resampling n rows with replacement only changes the four confusion counts, which follow a
    multinomial distribution. Sampling it directly makes the cost independent of the row count.
    """
    quantiles = [(1 - level) / 2, (1 + level) / 2]

    def compute_intervals(cells: np.ndarray) -> list[np.ndarray]:
        total = cells.sum()
        tn, fp, fn, tp = (
            np.random.default_rng(seed)
            .multinomial(total, cells / total, BOOTSTRAP_RESAMPLES)
            .T
        )
        resampled = (tn + tp) / total, 2 * tp / np.maximum(2 * tp + fp + fn, 1)
        return [
            np.quantile(values, quantiles, method="inverted_cdf")
            for values in resampled
        ]

    @pandas_udf("accuracy ARRAY<DOUBLE>, f1 ARRAY<DOUBLE>")
    def bounds_udf(matrices: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(
            map(compute_intervals, matrices.to_numpy()), columns=["accuracy", "f1"]
        )

    interval_rows = [
        _record(
            metric=metric,
            measured=Confusion.from_columns().metric(metric),
            lower_bound=col("bounds")[metric][0],
            upper_bound=col("bounds")[metric][1],
        )
        for metric in ("accuracy", "f1")
    ]
    bounds_df = counts.withColumn("bounds", bounds_udf(struct(*CELLS)))
    return bounds_df.select(*groups, inline(array(*interval_rows)))
