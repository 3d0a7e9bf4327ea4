"""Format small result tables as text for logging."""

import logging

from pyspark.sql import DataFrame

from textscreen.functions.verdicts import PLACES

MAX_LINES = 1000


def log_table(
    log: logging.Logger, title: str, summary_df: DataFrame, sort: bool = False
) -> None:
    """Log a small DataFrame as aligned columns, with floats formatted to four decimal places."""
    rows = [[_format(value) for value in row] for row in summary_df.take(MAX_LINES)]
    title += f" (the first {MAX_LINES} lines)" if len(rows) == MAX_LINES else ""
    lines = [summary_df.columns, *(sorted(rows) if sort else rows)]
    widths = [max(map(len, column)) for column in zip(*lines)]
    log.info(
        "%s:\n%s",
        title,
        "\n".join("  ".join(map(str.rjust, line, widths)) for line in lines),
    )


def _format(value: object) -> str:
    if isinstance(value, float):
        return f"{value:.{PLACES}f}"
    return "" if value is None else str(value)
