"""Build the training corpus from labelled sources, and merge in new data incrementally."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from textscreen.operators.corpus import (
    candidates,
    with_cleaned_text,
    deduplicate,
    filter_new_texts,
)
from textscreen.operators.corpus_reports import (
    count_corpus_rows,
    count_labels_by_source,
)
from textscreen.operators.frames import create_literal_df
from textscreen.operators.ordering import shuffle_rows
from textscreen.operators.sampling import cap_classes
from textscreen.plans.reporting import log_table
from textscreen.settings import CLASS_CAP, SEED
from textscreen.sources.csv_files import CORPUS_COLUMNS, read_corpus_records, write_csv
from textscreen.sources.labelled import (
    Source,
    get_uncapped_source_names,
    is_input_failure,
    load_sources,
)
from textscreen.sources.stored_table import StoredTable
from textscreen.sources.tables import SPARK_ERRORS, write_table
from textscreen.sources.workspace import materialize

log = logging.getLogger(__name__)

SOURCE_KEY = ("source", "source_id")
CORPUS_FORMATS = ("csv", "parquet")


@dataclass(frozen=True)
class PreparationResult:
    """The result of :func:`prepare`.

    Attributes:
        names: The names of all input sources, in order.
        failures: Error messages for skipped sources, keyed by source name.
        drawn: The labelled rows sampled under the class cap, before cleaning.
        corpus: The final rows with their source key and ``shuffle_position``.
    """

    names: list[str]
    failures: dict[str, str]
    drawn: DataFrame
    corpus: DataFrame

    def row_report(self) -> DataFrame:
        """Return each sampled row, cleaned, with its ``shuffle_position`` (null if dropped)."""
        positions_df = self.corpus.select(*SOURCE_KEY, "shuffle_position")
        cleaned_df = with_cleaned_text(self.drawn).select(*SOURCE_KEY, *CORPUS_COLUMNS)
        return cleaned_df.join(positions_df, list(SOURCE_KEY), "left")

    def source_report(self) -> DataFrame:
        """Return each source's load status and its row count per class in the corpus."""
        status_df = create_literal_df(
            self.corpus.sparkSession,
            [
                (name, name not in self.failures, self.failures.get(name))
                for name in self.names
            ],
            "source STRING, loaded BOOLEAN, error_message STRING",
        )
        counts_df = count_labels_by_source(self.corpus, self.names)
        return status_df.join(counts_df.drop("unlabelled_rows"), "source")


@dataclass(frozen=True)
class MergeResult:
    """The corpus after :func:`merge_sources`, and errors for skipped sources, keyed by name."""

    corpus: DataFrame
    failures: dict[str, str]


def prepare(
    spark: SparkSession,
    sources: Sequence[Source],
    output_path: str,
    cap: int | None = CLASS_CAP,
    file_format: str = "csv",
    seed: int = SEED,
) -> PreparationResult:
    """Cap the rows per source and class, then clean, deduplicate, shuffle and write them.

    A source that fails to load is reported and skipped. The job fails only if no source loads.

    Args:
        sources: The input sources, in order of precedence for duplicate texts.
        output_path: The corpus directory, which is overwritten.
        cap: The maximum number of rows sampled per source and label, or None for no limit.
        file_format: 'csv' writes ``text,label,category`` in shuffled order. 'parquet' also keeps
            each row's source key and position, and is recommended for a large corpus.
    """
    if file_format not in CORPUS_FORMATS:
        raise ValueError(f"The corpus format must be one of {CORPUS_FORMATS}.")
    source_names = [source.name for source in sources]

    def build_corpus(full_scan: bool) -> PreparationResult:
        sampled_df, failures = load_sources(spark, sources, full_scan)
        if cap is not None:
            capped_df = cap_classes(
                sampled_df, cap, get_uncapped_source_names(sources), seed
            )
            sampled_df = materialize(capped_df.drop("class_rows"))
        # Materialize because shuffling scans the rows twice (the first pass reads only IDs).
        deduplicated_df = materialize(
            deduplicate(candidates(sampled_df)).select(*SOURCE_KEY, *CORPUS_COLUMNS)
        )
        corpus = _write_corpus(
            shuffle_rows(deduplicated_df, SOURCE_KEY, seed), output_path, file_format
        )
        return PreparationResult(source_names, failures, sampled_df, corpus)

    try:
        result = build_corpus(full_scan=False)
    except SPARK_ERRORS as error:
        if not is_input_failure(error):
            raise
        # Corrupt files are rare, so run the extra scan to find the bad source only after a failure.
        result = build_corpus(full_scan=True)
    log_table(
        log, "Rows drawn", result.drawn.groupBy("source", "label").count(), sort=True
    )
    log_table(
        log,
        f"Corpus stored at {output_path}",
        count_corpus_rows(result.corpus),
        sort=True,
    )
    return result


def _write_corpus(corpus: DataFrame, path: str, file_format: str) -> DataFrame:
    if file_format == "parquet":
        return write_table(corpus, path)
    materialized_df = materialize(corpus)
    write_csv(materialized_df.orderBy("shuffle_position").select(*CORPUS_COLUMNS), path)
    return materialized_df


def create_corpus_table(corpus: DataFrame, table_path: str) -> None:
    """Write a corpus as a table that :func:`merge_sources` can append to."""
    df = corpus.selectExpr("'corpus' AS source", "row_id AS source_id", *CORPUS_COLUMNS)
    StoredTable(corpus.sparkSession, table_path).replace(df)


def merge_sources(
    spark: SparkSession, sources: Sequence[Source], table_path: str
) -> MergeResult:
    """Append cleaned texts not yet in the corpus table, skipping sources that fail to load.

    The merge is atomic and idempotent, and does not rewrite existing rows.
    """
    table = StoredTable(spark, table_path)
    source_df, failures = load_sources(spark, sources)
    new_texts_df = filter_new_texts(deduplicate(candidates(source_df)), table.read())
    table.add(new_texts_df.select(*SOURCE_KEY, *CORPUS_COLUMNS))
    return MergeResult(table.read(), failures)


def import_csv_files(
    spark: SparkSession, folder: str, output_path: str, partitions: str = ""
) -> DataFrame:
    """Parse a directory of corpus CSV files once, and return the records valid for training.

    All records are written: valid ones to the ``status=accepted`` partition, and invalid ones,
    with their ``file`` and ``problem``, to ``status=rejected``.
    """
    records_df = read_corpus_records(spark, folder, partitions)
    with_status_df = records_df.selectExpr(
        "*", "IF(problem IS NULL, 'accepted', 'rejected') AS status"
    )
    return write_table(with_status_df, output_path, partition_by="status").where(
        "status = 'accepted'"
    )
