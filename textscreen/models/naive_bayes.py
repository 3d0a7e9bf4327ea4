"""Multinomial naive Bayes, fitted from word counts.

Candidate models with different training subsets or smoothing values share one aggregation pass.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    lit,
    log,
    struct,
    when,
    zeroifnull,
)

from textscreen.models.word_model import WordModel, WordModelSet
from textscreen.operators.word_lookup import BIAS_TOKEN, WordEncoding
from textscreen.settings import LABELS
from textscreen.sources.workspace import materialize

LAPLACE_SMOOTHING = 1.0
ALL_ROWS_SUBSET = "all rows"
# Allows for floating-point error when summing logarithms that should cancel exactly.
TIE_TOLERANCE = 1e-12


class WordCounts:
    """Per-label token counts for each of several subsets of the examples.

    Every text contains [BIAS] exactly once, so its counts equal the row counts.

    Args:
        examples: Rows with a ``text`` and a ``label`` of 0 or 1.
        subsets: Mapping from subset name to filter condition. Subsets may overlap.
    """

    def __init__(self, examples: DataFrame, subsets: Mapping[object, Column]):
        self._columns = {
            name: [f"count_{index}_{label}" for label in LABELS]
            for index, name in enumerate(subsets)
        }
        indicators = {
            column: (condition & (col("label") == label)).cast("int")
            for name, condition in subsets.items()
            for label, column in zip(LABELS, self._columns[name])
        }
        self._table = materialize(
            examples.withColumns(indicators)
            .select(explode(WordEncoding().tokens()).alias("token"), *indicators)
            .groupBy("token")
            .agg(*(F.sum(column).alias(column) for column in indicators))
        )
        totals = self._table.agg(
            *map(self._totals_of, self._columns.values())
        ).collect()[0]
        self._totals = dict(zip(subsets, totals))

    @staticmethod
    def _totals_of(columns: Sequence[str]) -> Column:
        counts = [col(column) for column in columns]
        is_word = col("token") != BIAS_TOKEN

        def sum_by_label(condition: Column) -> Column:
            return array(
                *(zeroifnull(F.sum(when(condition, count))) for count in counts)
            )

        return struct(
            sum_by_label(~is_word).alias("rows"),
            sum_by_label(is_word).alias("words"),
            count_if(is_word & (sum(counts) > 0)).alias("distinct_words"),
        )

    def rows(self, subset: object) -> int:
        """Return the number of examples in a subset."""
        return sum(self._totals[subset].rows)

    def prior_margin(self, subset: object) -> float:
        """Return a subset's smoothed prior log odds of scam, defined even if a class is missing."""
        n_legit, n_scam = self._totals[subset].rows
        return math.log((n_scam + LAPLACE_SMOOTHING) / (n_legit + LAPLACE_SMOOTHING))

    def models(self, candidates: Mapping[object, tuple[object, float]]) -> WordModelSet:
        """Build a model per named (subset, smoothing) pair, skipping subsets that lack a class."""
        weights = {
            name: self._weights(subset, smoothing)
            for name, (subset, smoothing) in candidates.items()
            if all(self._totals[subset].rows)
        }
        return WordModelSet(self._table, weights, TIE_TOLERANCE)

    def model_per_subset(self, smoothing: float = LAPLACE_SMOOTHING) -> WordModelSet:
        """Build a model for each subset that contains both classes, keyed by subset name."""
        return self.models({name: (name, smoothing) for name in self._columns})

    def _weights(self, subset: object, smoothing: float) -> list[Column]:
        totals = self._totals[subset]
        counts = [col(column) for column in self._columns[subset]]
        probabilities = [
            when(col("token") == BIAS_TOKEN, count / self.rows(subset)).when(
                sum(counts) > 0,
                (count + smoothing) / (n_words + smoothing * totals.distinct_words),
            )
            for count, n_words in zip(counts, totals.words)
        ]
        return [log(probability) for probability in probabilities]


def fit_smoothing_candidates(
    examples: DataFrame, smoothings: Sequence[float]
) -> WordModelSet:
    """Fit a model per smoothing value, keyed by value; the set is empty if a class is missing."""
    counts = WordCounts(examples, {ALL_ROWS_SUBSET: lit(True)})
    return counts.models(
        {smoothing: (ALL_ROWS_SUBSET, smoothing) for smoothing in smoothings}
    )


def fit_naive_bayes(
    examples: DataFrame, smoothing: float = LAPLACE_SMOOTHING
) -> WordModel | None:
    """Fit a model on all examples, or return None if a class is missing."""
    candidates = fit_smoothing_candidates(examples, [smoothing])
    return candidates[smoothing] if candidates.names else None
