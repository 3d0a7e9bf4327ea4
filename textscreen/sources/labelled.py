"""Load labelled sources and normalise them to a common schema.

The common schema is ``source_id, source, source_rank, text, label, category``. The rank is the
source's position in the list and determines which row is kept when texts are deduplicated.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StringType

from textscreen.errors import InputError
from textscreen.functions.labels import label_id, parse_label
from textscreen.functions.text import truncate
from textscreen.operators.frames import union_all, with_content_id
from textscreen.settings import LABELS, MAX_EMAIL_LENGTH
from textscreen.sources.tables import (
    SCHEMAS,
    SPARK_ERRORS,
    summarise_error,
    open_table,
    require_columns,
    table_path,
)
from textscreen.sources.workspace import materialize

log = logging.getLogger(__name__)

CONTENT_ERROR_CONDITIONS = ("FAILED_READ_FILE", "CAST_INVALID_INPUT")


@dataclass(frozen=True)
class Source:
    """The location and column mapping of a labelled source.

    Attributes:
        name: Source name used in reports; also the category if ``category_column`` is unset.
        table: Key of the source's schema in ``SCHEMAS``.
        id_column: Unique numeric row ID column. If absent, IDs are derived from row content.
        label_names: String labels for (legit, scam). Numeric labels always mean 0 legit, 1 scam.
        max_length: Texts are truncated to this many code points.
        capped: Whether the class cap applies; curated examples are exempt.
    """

    name: str
    table: str
    id_column: str
    text_column: str = "text"
    label_column: str = "label"
    label_names: tuple[str, str] | None = None
    category_column: str | None = None
    max_length: int | None = None
    capped: bool = True
    path: str = ""

    def at(self, path: str) -> "Source":
        """Return a copy of this source with a different path."""
        return replace(self, path=path)

    def uncut(self) -> "Source":
        """Return a copy of this source with text truncation disabled."""
        return replace(self, max_length=None)

    @property
    def schema(self) -> str:
        return SCHEMAS[self.table]

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the files at ``path``. Override this to read from a catalog or a database."""
        return open_table(spark, self.path, schema=self.schema)

    def open(self, spark: SparkSession) -> DataFrame:
        """Read the source, validate its required columns and select them with the ID column."""
        required_columns = [
            self.text_column,
            self.label_column,
            *filter(None, [self.category_column]),
        ]
        df = require_columns(self.read(spark), required_columns, self.path or self.name)
        if self.id_column in df.columns:
            return df.select(self.id_column, *required_columns)
        return materialize(with_content_id(df.select(required_columns), self.id_column))

    def unify(self, df: DataFrame, rank: int) -> DataFrame:
        """Normalise source rows to the common schema; unknown labels become null."""
        text = col(self.text_column).cast("string")
        category = col(self.category_column) if self.category_column else lit(self.name)
        return df.select(
            col(self.id_column).cast("long").alias("source_id"),
            lit(self.name).alias("source"),
            lit(rank).alias("source_rank"),
            (truncate(text, self.max_length) if self.max_length else text).alias(
                "text"
            ),
            label_id(*self._raw_label(df)).alias("label"),
            category.alias("category"),
        )

    def labelled(self, df: DataFrame) -> DataFrame:
        """Keep source rows with a valid label, using a filter that allows predicate pushdown."""
        raw_label, valid_labels = self._raw_label(df)
        return df.where(raw_label.isin(*valid_labels))

    def _raw_label(self, df: DataFrame) -> tuple[Column, Sequence]:
        """Return the source's label expression and its values for (legit, scam)."""
        label = col(self.label_column)
        if not isinstance(df.schema[self.label_column].dataType, StringType):
            return label.try_cast("int"), LABELS
        return (
            (label, self.label_names)
            if self.label_names
            else (parse_label(label), LABELS)
        )


SMS = Source("sms", "raw_sms", "sms_id", text_column="sms", label_names=("ham", "spam"))
EMAIL_SOURCE = Source("email", "raw_emails", "email_id", max_length=MAX_EMAIL_LENGTH)
URL_SOURCE = Source(
    "url",
    "raw_urls",
    "url_id",
    text_column="url",
    label_column="status",
    label_names=("legitimate", "phishing"),
)
CURATED_SOURCE = Source(
    "curated",
    "curated_examples",
    "example_id",
    category_column="category",
    capped=False,
)


def get_raw_sources(data_dir: str) -> list[Source]:
    """Return the SMS, e-mail and URL sources in ``data_dir``."""
    return [
        source.at(table_path(data_dir, source.table))
        for source in (SMS, EMAIL_SOURCE, URL_SOURCE)
    ]


def get_all_sources(data_dir: str) -> list[Source]:
    """Return the raw sources in ``data_dir``, followed by the curated source."""
    return [
        *get_raw_sources(data_dir),
        CURATED_SOURCE.at(table_path(data_dir, CURATED_SOURCE.table)),
    ]


def get_uncapped_source_names(sources: Sequence[Source]) -> list[str]:
    """Return the names of the sources that are exempt from the class cap."""
    return [source.name for source in sources if not source.capped]


def read_sources(spark: SparkSession, sources: Sequence[Source]) -> DataFrame:
    """Read, normalise and union Parquet sources, assuming they match their declared schemas."""
    return union_all(
        source.unify(spark.read.schema(source.schema).parquet(source.path), rank)
        for rank, source in enumerate(sources)
    )


def load_sources(
    spark: SparkSession, sources: Sequence[Source], full_scan: bool = False
) -> tuple[DataFrame, dict[str, str]]:
    """Return labelled rows from readable sources, and errors keyed by source name for the rest.

    By default, only paths and columns are validated. Set ``full_scan`` to also detect corrupt
    data inside the files.

    Raises:
        InputError: If no source can be loaded.
    """
    source_dfs, failures = [], {}
    for rank, source in enumerate(sources):
        try:
            df = source.unify(source.labelled(source.open(spark)), rank)
            if full_scan:
                df.write.format("noop").mode("append").save()
            source_dfs.append(df)
        except (InputError, *SPARK_ERRORS) as error:
            if not is_input_failure(error):
                raise
            failures[source.name] = summarise_error(error)
            log.warning("Skipping source %s: %s", source.name, failures[source.name])
    if not source_dfs:
        raise InputError(" ".join(["No source could be loaded.", *failures.values()]))
    return union_all(source_dfs), failures


def is_input_failure(error: Exception) -> bool:
    """Return whether an error was caused by the input files rather than the cluster."""
    is_content_error = any(
        condition in str(error) for condition in CONTENT_ERROR_CONDITIONS
    )
    return is_content_error or isinstance(error, InputError | AnalysisException)
