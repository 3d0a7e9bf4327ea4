"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage takes ``(spark, docs, sf_dir)``. Its output is written as Parquet to the shared directory
and read back as the next stage's ``docs``. ``sf_dir`` contains the ``documents``, ``labels`` and
``benchmark`` tables.

Every stage processes untruncated texts, allows nulls in other columns, drops extra columns and
returns empty output for empty input. Duplicate rows are kept or dropped together until the
near-duplicate stage reduces them to a single row.
"""

import argparse
import functools
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, size

from textscreen.llm.batches import use_small_batches
from textscreen.llm.decontamination import find_contamination
from textscreen.llm.language import fit_language, identify_language
from textscreen.llm.near_duplicates import drop_near_duplicates
from textscreen.llm.pieces import PieceModel, encode_pieces
from textscreen.llm.tables import read_table
from textscreen.llm.toxicity import fit_toxicity, score_toxicity
from textscreen.operators.frames import repartition_if_small
from textscreen.session import get_local_settings, session_defaults, start_session
from textscreen.sources.files import HadoopPath
from textscreen.sources.workspace import CheckpointChain, materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
MAX_TOXICITY = 0.7
MIN_LANGUAGE_COVERAGE = 0.5

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _wrap_stage(function: Stage) -> Stage:
    """Wrap a stage to select only the document columns and size batches for small executors."""

    @functools.wraps(function)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        use_small_batches(spark)
        return function(spark, docs.select(*DOCUMENT_COLUMNS), sf_dir)

    return wrapper


@_wrap_stage
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.7 or more. Null and empty texts score as non-toxic.

    Nothing is dropped if the labels yield no toxic words, e.g. when they contain only one class.
    """
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    if len(model.space.words):
        docs = score_toxicity(docs, model).where(col("toxicity") < MAX_TOXICITY)
    return docs.select(*DOCUMENT_COLUMNS)


@_wrap_stage
def drop_unreadable(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are not mainly in the corpus's languages or contain no letters.

    Unknown scripts and encoded data are dropped; very short texts and texts that mix known
    languages are kept. Languages are learned from ``lang``; if it is never set, nothing is dropped.
    """
    model = fit_language(docs)
    if model.languages:
        docs = identify_language(docs, model).where(
            col("lang_coverage") >= MIN_LANGUAGE_COVERAGE
        )
    return docs.select(*DOCUMENT_COLUMNS)


@_wrap_stage
def drop_repeated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-ID row of each near-duplicate group. Texts with no words are all kept."""
    return drop_near_duplicates(docs)


@_wrap_stage
def drop_leaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts never match."""
    flagged_df = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return flagged_df.where(~col("contaminated")).select(*DOCUMENT_COLUMNS)


@_wrap_stage
def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each text into ``ids`` (empty for null text) and flag whether it round-trips."""
    return encode_pieces(docs, PieceModel.load(), decode=True).select(
        "doc_id",
        "lang",
        "source",
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        (col("decoded") == coalesce("text", lit(""))).alias("lossless"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unreadable),
    ("near_duplicates", drop_repeated),
    ("decontamination", drop_leaked),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents and return the final stage's materialized output.

    Each intermediate checkpoint is deleted as soon as the next stage finishes.
    """
    docs = repartition_if_small(read_table(spark, sf_dir, "documents"))
    checkpoints = CheckpointChain()
    for _, stage in STAGES:
        with checkpoints.step():
            docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line, directly or via ``spark-submit``."""
    parser = argparse.ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument(
        "--data", required=True, metavar="PATH", help="the folder of the tables"
    )
    parser.add_argument(
        "--output", required=True, metavar="PATH", help="a new Parquet folder"
    )
    args = parser.parse_args(argv)
    spark = start_session()
    if HadoopPath(spark, args.output).exists():
        parser.error(f"{args.output} exists already")
    with session_defaults(spark, get_local_settings(spark)):
        run(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
