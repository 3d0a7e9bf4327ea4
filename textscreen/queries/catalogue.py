"""Look up predefined queries by name for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from textscreen.queries import (
    corpus,
    encoding,
    evaluation,
    preparation,
    runs,
    screening,
    training,
)

QUERY_MODULES = (preparation, corpus, encoding, training, evaluation, runs, screening)


def build_catalogue() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules, keyed by name in pipeline order."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
    }
