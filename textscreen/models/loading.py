"""Load any supported model type from a path."""

from pyspark.sql import SparkSession

from textscreen.errors import InputError, ModelNotFoundError
from textscreen.models.base import Model, ModelStore
from textscreen.models.network import NetworkModel
from textscreen.models.word_model import WEIGHT_COLUMNS, WordModel
from textscreen.sources.tables import open_table


def load_model(spark: SparkSession, path: str) -> Model:
    """Load a model saved by this package, or a plain table of word weights.

    Raises:
        ModelNotFoundError: If ``path`` contains no complete model or weights table.
    """
    store = ModelStore(spark, path)
    kind = store.description.get("kind")
    if kind == WordModel.KIND:
        return WordModel.from_folder(store)
    if kind == NetworkModel.KIND:
        return NetworkModel.from_folder(store)
    try:
        return WordModel(open_table(spark, path, ["token", *WEIGHT_COLUMNS]))
    except InputError as error:
        raise ModelNotFoundError(
            f"There is no model at {path}; train one first."
        ) from error
