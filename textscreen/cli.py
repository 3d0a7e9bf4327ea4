"""Command-line interface. Run with ``python -m textscreen <job> ...`` or ``spark-submit``."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from textscreen.errors import InputError, TextScreenError
from textscreen.models.epochs import TrainingSchedule
from textscreen.models.word_recipe import WordRecipe
from textscreen.plans.end_to_end import run_all
from textscreen.plans.evaluate import evaluate
from textscreen.plans.predict import predict, screen_texts
from textscreen.plans.prepare import (
    CORPUS_FORMATS,
    import_csv_files,
    merge_sources,
    prepare,
    create_corpus_table,
)
from textscreen.plans.refresh import refresh_model
from textscreen.plans.train import train
from textscreen.queries.catalogue import build_catalogue
from textscreen.session import get_local_settings, session_defaults, start_session
from textscreen.settings import CLASS_CAP, EPOCHS, EARLY_STOPPING_PATIENCE, SEED
from textscreen.sources.corpus import read_corpus
from textscreen.sources.labelled import (
    CURATED_SOURCE,
    EMAIL_SOURCE,
    SMS,
    URL_SOURCE,
    Source,
)
from textscreen.sources.stored_table import StoredTable
from textscreen.sources.tables import write_table
from textscreen.streaming import screening
from textscreen.streaming.intake import start_corpus_ingestion
from textscreen.streaming.runner import TriggerConfig

SOURCES = (SMS, EMAIL_SOURCE, URL_SOURCE, CURATED_SOURCE)
STREAMS = {
    "predictions": screening.start_predictions,
    "hourly": screening.start_hourly_verdicts,
    "scam-texts": screening.start_scam_register,
}


def _resolve_sources(args: argparse.Namespace) -> list[Source]:
    sources = [
        source.at(path) for source in SOURCES if (path := getattr(args, source.name))
    ]
    if not sources:
        raise InputError("Name at least one source.")
    return sources


def _schedule(args: argparse.Namespace) -> TrainingSchedule:
    return TrainingSchedule(args.epochs, args.patience, args.seed)


def _resolve_corpus_table(spark: SparkSession, args: argparse.Namespace) -> str:
    if args.start_from and not StoredTable(spark, args.table).exists():
        create_corpus_table(read_corpus(spark, args.start_from), args.table)
    return args.table


def _prepare(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build a corpus from labelled sources."""
    prepare(
        spark,
        _resolve_sources(args),
        args.output,
        args.cap or None,
        args.format,
        args.seed,
    )


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge new texts from the sources into a corpus table."""
    merge_sources(spark, _resolve_sources(args), _resolve_corpus_table(spark, args))


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge sources, retrain, and replace the served model if the validation score improves."""
    table = _resolve_corpus_table(spark, args)
    recipe = WordRecipe(shards=args.shards)
    refresh_model(
        spark, _resolve_sources(args), table, args.model, recipe, _schedule(args)
    )


def _intake(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally ingest labelled files from the source directories into a corpus table."""
    start_corpus_ingestion(
        spark, _resolve_sources(args), args.table, TriggerConfig(args.every)
    ).awaitTermination()


def _import_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    """Import a directory of corpus CSV files, separating accepted and rejected records."""
    import_csv_files(spark, args.input, args.output)


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train a model on a corpus, or resume training from the last checkpoint."""
    train(
        spark, args.corpus, args.model, WordRecipe(shards=args.shards), _schedule(args)
    )


def _evaluate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Evaluate a model on the corpus's test split."""
    evaluate(spark, args.corpus, args.model, args.output, args.seed)


def _predict(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a prediction for each message in a table or each line in a text file."""
    predict(spark, args.input, args.model, args.output, args.text_column)


def _check(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print predictions for texts passed as arguments."""
    for row in screen_texts(spark, args.model, args.texts).collect():
        probabilities = f"scam {row.scam_text}, legit {row.legit_text}"
        print(f"{row.verdict} ({row.confidence_text}; {probabilities}): {row.preview}")


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming query that scores message files as they arrive in a directory."""
    start = STREAMS[args.keep]
    start(
        spark, args.input, args.model, args.output, TriggerConfig(args.every)
    ).awaitTermination()


def _run_all(spark: SparkSession, args: argparse.Namespace) -> None:
    """Prepare, train, evaluate and predict, skipping stages completed by a previous run."""
    cap = args.cap or None
    recipe = WordRecipe(shards=args.shards)
    run_all(
        spark,
        _resolve_sources(args),
        args.input,
        args.output,
        cap,
        recipe,
        _schedule(args),
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query against a data directory."""
    result_df = build_catalogue()[args.name](spark, args.data)
    if args.output:
        write_table(result_df, args.output)
    else:
        result_df.show(truncate=60)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "textscreen", description="Screen texts for scams with Spark."
    )
    parser.add_argument(
        "--master", help="Spark master, unless spark-submit provides one"
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_command(
        name: str, handler: Callable, *path_options: str
    ) -> argparse.ArgumentParser:
        cmd = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        cmd.set_defaults(run=handler)
        for option in path_options:
            cmd.add_argument(f"--{option}", required=True, metavar="PATH")
        return cmd

    prepare_cmd = add_command("prepare", _prepare, "output")
    merge_cmd = add_command("merge", _merge, "table")
    intake_cmd = add_command("intake", _intake, "table")
    add_command("import-csv", _import_csv, "input", "output")
    train_cmd = add_command("train", _train, "corpus", "model")
    evaluate_cmd = add_command("evaluate", _evaluate, "corpus", "model", "output")
    refresh_cmd = add_command("refresh", _refresh, "table", "model")
    predict_cmd = add_command("predict", _predict, "input", "model", "output")
    check_cmd = add_command("check", _check, "model")
    stream_cmd = add_command("stream", _stream, "input", "model", "output")
    run_all_cmd = add_command("run-all", _run_all, "input", "output")
    query_cmd = add_command("query", _query, "data")

    for cmd in (prepare_cmd, merge_cmd, intake_cmd, refresh_cmd, run_all_cmd):
        for source in SOURCES:
            cmd.add_argument(
                f"--{source.name}", metavar="PATH", help=f"the {source.name} source"
            )
    for cmd, cap in {prepare_cmd: CLASS_CAP, run_all_cmd: 0}.items():
        cmd.add_argument(
            "--cap",
            type=int,
            default=cap,
            help="rows per source and class; 0 takes all",
        )
    for cmd in (train_cmd, refresh_cmd, run_all_cmd):
        cmd.add_argument(
            "--shards", type=int, help="the tasks that descend side by side"
        )
        cmd.add_argument("--epochs", type=int, default=EPOCHS)
        cmd.add_argument("--patience", type=int, default=EARLY_STOPPING_PATIENCE)
    for cmd in (prepare_cmd, train_cmd, evaluate_cmd, refresh_cmd, run_all_cmd):
        cmd.add_argument("--seed", type=int, default=SEED)
    for cmd in (stream_cmd, intake_cmd):
        cmd.add_argument(
            "--every", help="keep running at this interval, such as '30 seconds'"
        )
    for cmd in (merge_cmd, refresh_cmd):
        cmd.add_argument(
            "--start-from", metavar="PATH", help="the corpus that a new table copies"
        )
    predict_cmd.add_argument("--text-column", default="text", metavar="NAME")
    prepare_cmd.add_argument("--format", choices=CORPUS_FORMATS, default="csv")
    check_cmd.add_argument("texts", nargs="+", metavar="TEXT")
    stream_cmd.add_argument(
        "--keep", choices=STREAMS, default="predictions", help="what to store"
    )
    query_cmd.add_argument(
        "--output", metavar="PATH", help="store the result instead of showing it"
    )
    query_subparsers = query_cmd.add_subparsers(
        required=True, dest="name", metavar="name"
    )
    for name, query in build_catalogue().items():
        query_subparsers.add_parser(name, help=query.__doc__.replace("%", "%%"))
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run the requested job and return the process exit code."""
    args = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("textscreen").setLevel(logging.INFO)
    spark = start_session(args.master)
    try:
        with session_defaults(spark, get_local_settings(spark)):
            args.run(spark, args)
    except TextScreenError as error:
        print(f"textscreen: {error}", file=sys.stderr)
        return 1
    return 0
