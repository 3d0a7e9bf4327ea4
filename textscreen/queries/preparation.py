"""Queries for building a corpus from the labelled sources."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from textscreen.functions.labels import label_name
from textscreen.operators import corpus_reports
from textscreen.operators.corpus import candidates, deduplicate, labelled
from textscreen.operators.sampling import cap_classes
from textscreen.plans.prepare import (
    SOURCE_KEY,
    merge_sources,
    prepare,
    create_corpus_table,
)
from textscreen.sources.corpus import intake_table
from textscreen.sources.csv_files import CORPUS_COLUMNS
from textscreen.sources.labelled import (
    Source,
    get_all_sources,
    get_uncapped_source_names,
    get_raw_sources,
    read_sources,
)
from textscreen.sources.tables import read_table
from textscreen.sources.workspace import new_scratch_path
from textscreen.streaming.intake import start_corpus_ingestion


def _names(sources: Sequence[Source]) -> list[str]:
    return [source.name for source in sources]


def unify_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all sources into one schema, mapping unknown labels to null without dropping rows."""
    unified_df = read_sources(spark, get_all_sources(data_dir))
    label_name_col = label_name(col("label")).alias("label_name")
    return unified_df.select(
        "source",
        "source_id",
        "source_rank",
        "text",
        "label",
        label_name_col,
        "category",
    )


def source_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scam, legit and unlabelled rows per source, with sample sizes after the class cap."""
    sources = get_all_sources(data_dir)
    counts_df = corpus_reports.count_labels_by_source(
        read_sources(spark, sources), _names(sources)
    )
    return corpus_reports.with_sampled_counts(
        counts_df, exempt=get_uncapped_source_names(sources)
    )


def class_capped_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible sample of up to 2000 uncleaned rows per raw source and class."""
    sampled_df = cap_classes(labelled(read_sources(spark, get_raw_sources(data_dir))))
    return sampled_df.select("source", "source_id", "label", "text", "class_rows")


def clean_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each untruncated raw text and flag whether it meets the minimum training length."""
    sources = [source.uncut() for source in get_raw_sources(data_dir)]
    return corpus_reports.build_cleaning_report(read_sources(spark, sources))


def prepared_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count examples by category and label in the class-capped corpus without writing it."""
    sources = get_all_sources(data_dir)
    sampled_df = cap_classes(
        labelled(read_sources(spark, sources)),
        exempt=get_uncapped_source_names(sources),
    )
    deduplicated_df = deduplicate(candidates(sampled_df.drop("class_rows")))
    return deduplicated_df.groupBy("category", "label").agg(
        count("*").alias("examples")
    )


def prepare_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the class-capped corpus as CSV; return each sampled row with its position, if any."""
    return prepare(
        spark, get_all_sources(data_dir), new_scratch_path(spark, "corpus")
    ).row_report()


def prepare_corpus_uncapped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the corpus from all labelled source rows, write it as Parquet and return it."""
    output_path = new_scratch_path(spark, "corpus")
    return prepare(
        spark, get_all_sources(data_dir), output_path, cap=None, file_format="parquet"
    ).corpus


def merge_into_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new source texts into a stored copy of the corpus and return the result."""
    target_path = new_scratch_path(spark, "merged-corpus")
    create_corpus_table(read_table(spark, data_dir, "corpus"), target_path)
    return merge_sources(spark, get_all_sources(data_dir), target_path).corpus


def stream_corpus_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw sources as streams and return the deduplicated corpus."""
    output_path = new_scratch_path(spark, "corpus-intake")
    start_corpus_ingestion(
        spark, get_all_sources(data_dir), output_path
    ).awaitTermination()
    return intake_table(spark, output_path).read().select(*SOURCE_KEY, *CORPUS_COLUMNS)


def preparation_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per source that are retained or dropped as unlabelled, too short or duplicate."""
    sources = get_all_sources(data_dir)
    return corpus_reports.build_preparation_funnel(
        read_sources(spark, sources), _names(sources)
    )


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find texts labelled both scam and legit, along with the label that deduplication keeps."""
    sources = get_all_sources(data_dir)
    candidates_df = candidates(read_sources(spark, sources))
    return corpus_reports.find_label_conflicts(candidates_df, _names(sources))


def approx_corpus_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct text counts per raw source and overall in a single scan."""
    sources = get_raw_sources(data_dir)
    candidates_df = candidates(read_sources(spark, sources))
    return corpus_reports.estimate_distinct_texts(candidates_df, _names(sources))
