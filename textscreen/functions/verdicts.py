"""Column expressions that convert a model's two logits to probabilities, verdicts and reports.

All outputs are derived from the *margin*, the scam logit minus the legit logit. Using the margin
is numerically stable for extreme logits, and a null margin propagates to null results.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    exp,
    format_number,
    get,
    greatest,
    lit,
    log1p,
    rint,
    size,
    when,
)

from textscreen.functions.labels import label_name
from textscreen.functions.text import truncate
from textscreen.settings import LABEL_NAMES, LEGIT, SCAM

# Display settings: decimal places, preview length and the (legit, scam) captions.
PLACES = 4
PREVIEW_LENGTH = 100
CAPTIONS = ("LEGIT", "SCAM DETECTED")


def logit_margin(logits: Column) -> Column:
    """Return the margin of a (legit, scam) array; null unless it has exactly two finite values."""
    legit = get(logits, LEGIT)
    scam = get(logits, SCAM)
    # Spark orders NaN above infinity, so this check rejects both.
    is_finite = (F.abs(legit) < float("inf")) & (F.abs(scam) < float("inf"))
    return when((size(logits) == 2) & is_finite, scam - legit)


def scam_probability(margin: Column) -> Column:
    """Return the softmax probability of the scam class."""
    return 1 / (1 + exp(-margin))


def legit_probability(margin: Column) -> Column:
    """Return the softmax probability of the legit class."""
    return 1 / (1 + exp(margin))


def confidence(margin: Column) -> Column:
    """Return the larger of the two class probabilities."""
    return scam_probability(F.abs(margin))


def prediction(margin: Column) -> Column:
    """Return 1 if the scam logit is larger, otherwise 0. Ties are classified as legit."""
    return (margin > 0).cast("int")


def verdict(margin: Column, names: Sequence[str] = LABEL_NAMES) -> Column:
    """Return the name of the predicted class."""
    return label_name(prediction(margin), names)


def log_loss(margin: Column, label: Column) -> Column:
    """Return the negative log-likelihood of the true label, without clipping or overflow."""
    error_margin = when(label == SCAM, -margin).otherwise(margin)
    return greatest(error_margin, lit(0.0)) + log1p(exp(-F.abs(margin)))


def round_probability(probability: Column) -> Column:
    """Round a probability to four decimal places for display, with ties to even."""
    # Avoid bround, which allocates a BigDecimal for every row.
    return rint(probability * 10**PLACES) / 10**PLACES


def verdict_columns(margin: Column, names: Sequence[str] = LABEL_NAMES) -> list[Column]:
    """Return the prediction columns: label, confidence and both class probabilities.

    The label uses the unrounded margin, so a row can show 0.5 and still be classified as a scam.
    """
    scam = round_probability(scam_probability(margin))
    legit = round_probability(legit_probability(margin))
    return [
        verdict(margin, names).alias("label"),
        greatest(scam, legit).alias("confidence"),
        scam.alias("scam_probability"),
        legit.alias("legit_probability"),
    ]


def probability_columns(margin: Column) -> list[Column]:
    """Return the unrounded scam probability and the prediction at a threshold of 0.5."""
    probability = scam_probability(margin)
    return [
        probability.alias("scam_probability"),
        (probability > 0.5).cast("int").alias("prediction"),
    ]


def preview(text: Column, length: int = PREVIEW_LENGTH) -> Column:
    """Truncate text for display, appending '...' if it exceeds ``length``."""
    truncated = concat(truncate(text, length), lit("..."))
    return when(F.length(text) > length, truncated).otherwise(text)


def report_columns(margin: Column, captions: Sequence[str] = CAPTIONS) -> list[Column]:
    """Return human-readable columns: caption, confidence percentage and class probabilities."""
    scam = round_probability(scam_probability(margin))
    legit = round_probability(legit_probability(margin))
    # format_number rounds a double's exact value half-even; format_string does not.
    percentage = format_number(greatest(scam, legit) * 100, 1)
    return [
        verdict(margin, captions).alias("verdict"),
        concat(percentage, lit("%")).alias("confidence_text"),
        format_number(scam, PLACES).alias("scam_text"),
        format_number(legit, PLACES).alias("legit_text"),
    ]
