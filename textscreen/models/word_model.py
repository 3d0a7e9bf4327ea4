"""Word-weight models: each token adds a weight to the legit logit and one to the scam logit.

Naive Bayes, logistic regression and the epoch-trained classifier all take this form.
"""

from collections.abc import Mapping, Sequence
from dataclasses import asdict
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, when

from textscreen.models.base import ModelStore, with_logits
from textscreen.operators.word_lookup import (
    BroadcastLookup,
    WordEncoding,
    WordLookup,
    create_word_lookup,
)
from textscreen.settings import LABEL_NAMES

WEIGHT_COLUMNS = ("legit_weight", "scam_weight")


class WordModel:
    """A linear model stored as ``token, legit_weight, scam_weight`` rows, including [BIAS]."""

    KIND = "word_weights"

    def __init__(
        self,
        weights: DataFrame,
        encoding: WordEncoding = WordEncoding(),
        label_names: Sequence[str] = LABEL_NAMES,
    ):
        self.weights = weights.select("token", *WEIGHT_COLUMNS)
        self.encoding = encoding
        self.label_names = tuple(label_names)

    @classmethod
    def from_margin_weights(
        cls, weights: DataFrame, encoding: WordEncoding = WordEncoding()
    ) -> "WordModel":
        """Build a model by splitting each token's margin ``weight`` evenly between the logits."""
        half = col("weight") / 2
        return cls(
            weights.withColumns({"legit_weight": -half, "scam_weight": half}), encoding
        )

    @classmethod
    def from_folder(cls, store: ModelStore) -> "WordModel":
        encoding = WordEncoding(**store.description["encoding"])
        return cls(store.table("weights"), encoding, store.description["label_names"])

    def save(self, path: str, **extra_tables: DataFrame) -> None:
        """Save the model and any extra tables in a single commit."""
        store = ModelStore(self.weights.sparkSession, path)
        tables = {"weights": self.weights}
        store.publish(
            self.KIND, asdict(self.encoding), tables | extra_tables, self.label_names
        )

    def margin_weights(self) -> DataFrame:
        """Return each ``token`` with its contribution to the margin as ``weight``."""
        return self.weights.selectExpr("token", "scam_weight - legit_weight AS weight")

    @cached_property
    def _lookup(self) -> WordLookup:
        return create_word_lookup(self.weights, self.encoding)

    @property
    def scores_streams(self) -> bool:
        return isinstance(self._lookup, BroadcastLookup)

    def score(self, df: DataFrame) -> DataFrame:
        logits = [col("sums")[name] for name in WEIGHT_COLUMNS]
        return with_logits(self._lookup.with_sums(df), *logits).drop("sums")


class WordModelSet:
    """Multiple word models scored together, so texts are read and tokenized only once.

    Args:
        table: One row per ``token`` in the union of the models' vocabularies.
        weights: Maps each model name to its (legit, scam) weight expressions over ``table``.
            Weights are null for tokens missing from that model.
        tie_tolerance: Margins with an absolute value below this are set to 0.
    """

    def __init__(
        self,
        table: DataFrame,
        weights: Mapping[object, Sequence[Column]],
        tie_tolerance: float = 0.0,
    ):
        self._table = table
        self._weights = weights
        self._tie_tolerance = tie_tolerance
        self._columns = {name: f"model_{index}" for index, name in enumerate(weights)}

    @classmethod
    def from_table(cls, weights: DataFrame, model_col: str) -> "WordModelSet":
        """Build a set from a weights table with a small number of models keyed by ``model_col``."""
        names = sorted(
            row[model_col] for row in weights.select(model_col).distinct().collect()
        )
        pairs = [
            [
                F.max(when(col(model_col) == name, col(column)))
                for column in WEIGHT_COLUMNS
            ]
            for name in names
        ]
        table = weights.groupBy("token").agg(array(*map(array, pairs)).alias("pairs"))
        pairs_by_name = {name: col("pairs")[index] for index, name in enumerate(names)}
        return cls(
            table, {name: (pair[0], pair[1]) for name, pair in pairs_by_name.items()}
        )

    @property
    def names(self) -> list:
        return list(self._columns)

    def __getitem__(self, name: object) -> WordModel:
        weights = self._table.select("token", *self._weights[name])
        return WordModel(weights.toDF("token", *WEIGHT_COLUMNS).dropna())

    def score_by(self, df: DataFrame, model_col: str) -> DataFrame:
        """Add the ``margin`` from the model named in ``model_col``, or null if none matches."""
        return self._with_margin(self._with_sums(df), model_col)

    def score_each(self, df: DataFrame, model_col: str, names: Sequence) -> DataFrame:
        """Explode ``names`` into ``model_col`` and add each model's ``margin`` for every row."""
        exploded_df = self._with_sums(df).withColumn(
            model_col, explode(lit(list(names)))
        )
        return self._with_margin(exploded_df, model_col)

    def _with_sums(self, df: DataFrame) -> DataFrame:
        margins = [scam - legit for legit, scam in self._weights.values()]
        table = self._table.select("token", *margins).toDF(
            "token", *self._columns.values()
        )
        return (
            create_word_lookup(table, WordEncoding()).with_sums(df) if margins else df
        )

    def _with_margin(self, df: DataFrame, model_col: str) -> DataFrame:
        margin = lit(None).cast("double")
        for name, field in self._columns.items():
            margin = when(col(model_col) == name, col("sums")[field]).otherwise(margin)
        thresholded = when(F.abs("margin") < self._tie_tolerance, 0.0).otherwise(
            col("margin")
        )
        return (
            df.withColumn("margin", margin)
            .withColumn("margin", thresholded)
            .drop("sums")
        )
