"""Conversions between label IDs and label names."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import when

from textscreen.settings import LABEL_NAMES, LEGIT, SCAM

DECIMAL_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def label_id(value: Column, values: Sequence = LABEL_NAMES) -> Column:
    """Map exact matches of the (legit, scam) ``values`` to 0 or 1, and anything else to null."""
    return when(value == values[LEGIT], LEGIT).when(value == values[SCAM], SCAM)


def label_name(label: Column, names: Sequence[str] = LABEL_NAMES) -> Column:
    """Map label 0 or 1 to its name, and anything else to null."""
    return when(label == LEGIT, names[LEGIT]).when(label == SCAM, names[SCAM])


def parse_label(raw_label: Column) -> Column:
    """Parse a numeric string such as '1.0' as an int, truncating toward zero; null if invalid."""
    return when(
        raw_label.rlike(DECIMAL_PATTERN), raw_label.try_cast("double").try_cast("int")
    )
