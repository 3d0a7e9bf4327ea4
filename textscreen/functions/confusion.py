"""Confusion matrix counts and derived metrics, with scam as the positive class."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, count_if, lit, try_divide

from textscreen.settings import LEGIT, SCAM

CELLS = ("tn", "fp", "fn", "tp")


def cell_counts() -> list[Column]:
    """Return aggregates for the four confusion matrix counts from ``label`` and ``margin``."""
    is_legit = col("label") == LEGIT
    is_scam = col("label") == SCAM
    flagged = col("margin") > 0
    conditions = (
        is_legit & ~flagged,
        is_legit & flagged,
        is_scam & ~flagged,
        is_scam & flagged,
    )
    return [
        count_if(condition).alias(cell) for cell, condition in zip(CELLS, conditions)
    ]


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 for a zero denominator or null input."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


class Confusion(NamedTuple):
    """Confusion matrix counts as column expressions."""

    tn: Column
    fp: Column
    fn: Column
    tp: Column

    @classmethod
    def from_columns(cls) -> "Confusion":
        """Build a confusion matrix from the columns produced by :func:`cell_counts`."""
        return cls(*map(col, CELLS))

    def mirrored(self) -> "Confusion":
        """Return the confusion matrix with legit as the positive class."""
        return Confusion(tn=self.tp, fp=self.fn, fn=self.fp, tp=self.tn)

    @property
    def support(self) -> Column:
        """Number of rows in the positive class."""
        return self.tp + self.fn

    @property
    def total(self) -> Column:
        """Total number of rows."""
        return self.tn + self.fp + self.support

    def fraction(self, metric: str) -> tuple[Column, Column]:
        """Return the integer numerator and denominator of a metric."""
        match metric:
            case "accuracy":
                return self.tp + self.tn, self.total
            case "precision":
                return self.tp, self.tp + self.fp
            case "recall":
                return self.tp, self.support
            case "f1":
                return 2 * self.tp, self.tp + self.fp + self.support
        raise ValueError(f"Unknown metric {metric!r}")

    def metric(self, name: str) -> Column:
        """Compute 'accuracy', 'precision', 'recall' or 'f1', returning 0 if undefined."""
        return safe_divide(*self.fraction(name))


def metric_columns(*names: str) -> list[Column]:
    """Return the named metrics, computed from the four confusion matrix columns."""
    confusion = Confusion.from_columns()
    return [confusion.metric(name).alias(name) for name in names]
