"""The command line, from sources to verdicts. The checked messages are made up for the test."""

import pytest

from tests.helpers import to_sorted_tuples, run_sql
from textscreen.cli import main
from textscreen.queries.preparation_sql import DEDUPLICATED_SOURCES, MERGED_CORPUS
from textscreen.sources.corpus import read_corpus
from textscreen.sources.labelled import get_all_sources
from textscreen.sources.tables import table_path
from textscreen.streaming.screening import prediction_table


def source_options(data_dir):
    return [f"--{source.name}={source.path}" for source in get_all_sources(data_dir)]


def test_each_job_reads_upstream_output(spark, sample_dir, tmp_path, capsys):
    corpus_path = tmp_path / "corpus"
    model_arg = f"--model={tmp_path / 'model'}"
    input_arg = f"--input={table_path(sample_dir, 'inbox')}"
    texts = [
        "Reply with your card number and passcode to claim the payout",
        "did you feed the dog?",
    ]
    commands = [
        [
            "prepare",
            *source_options(sample_dir),
            "--cap=500",
            f"--output={corpus_path}",
        ],
        ["train", f"--corpus={corpus_path}", model_arg, "--epochs=2"],
        [
            "evaluate",
            f"--corpus={corpus_path}",
            model_arg,
            f"--output={tmp_path / 'evaluation'}",
        ],
        ["predict", input_arg, model_arg, f"--output={tmp_path / 'batch'}"],
        ["stream", input_arg, model_arg, f"--output={tmp_path / 'stream'}"],
        ["check", model_arg, *texts],
    ]
    assert list(map(main, commands)) == [0] * len(commands)

    scam_line, legit_line = capsys.readouterr().out.splitlines()
    assert scam_line.startswith("SCAM DETECTED") and legit_line.startswith("LEGIT")
    assert (
        spark.read.parquet(str(tmp_path / "evaluation" / "report")).first().accuracy
        > 0.9
    )
    streamed_rows = set(
        to_sorted_tuples(prediction_table(spark, str(tmp_path / "stream")).read())
    )
    assert (
        set()
        < streamed_rows
        < set(to_sorted_tuples(spark.read.parquet(str(tmp_path / "batch"))))
    )


def test_run_all_writes_predictions(spark, odd_dir, tmp_path):
    input_arg = f"--input={table_path(odd_dir, 'inbox')}"
    options = [
        *source_options(odd_dir),
        input_arg,
        f"--output={tmp_path}",
        "--epochs=1",
    ]
    assert main(["run-all", *options]) == 0
    assert not spark.read.parquet(str(tmp_path / "predictions")).isEmpty()


def test_merge_and_intake_write_expected_corpus_tables(spark, odd_dir, tmp_path):
    merged_path = str(tmp_path / "merged")
    streamed_path = str(tmp_path / "streamed")
    start_from_arg = f"--start-from={table_path(odd_dir, 'corpus')}"
    assert (
        main(
            [
                "merge",
                *source_options(odd_dir),
                f"--table={merged_path}",
                start_from_arg,
            ]
        )
        == 0
    )
    assert main(["intake", *source_options(odd_dir), f"--table={streamed_path}"]) == 0
    for path, query in {
        merged_path: MERGED_CORPUS,
        streamed_path: DEDUPLICATED_SOURCES,
    }.items():
        expected = run_sql(query, odd_dir).select(["text", "label", "category"])
        assert to_sorted_tuples(
            read_corpus(spark, path).drop("row_id")
        ) == to_sorted_tuples(expected)


def test_import_csv_writes_accepted_records_as_corpus(spark, tmp_path):
    (tmp_path / "in.csv").write_text(
        "text,label,category\ngood,1.0,sms\nbad,spam,sms\n"
    )
    assert (
        main(["import-csv", f"--input={tmp_path}/in.csv", f"--output={tmp_path}/out"])
        == 0
    )
    accepted_df = read_corpus(spark, f"{tmp_path}/out/status=accepted")
    assert to_sorted_tuples(accepted_df.drop("row_id")) == [("good", 1, "sms")]


def test_query_command_lists_queries_and_prints_or_writes_results(
    spark, odd_dir, tmp_path, capsys
):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert "95% intervals" in capsys.readouterr().out
    assert main(["query", f"--data={odd_dir}", "split_sizes"]) == 0
    assert "legit_rows" in capsys.readouterr().out
    assert (
        main(["query", f"--data={odd_dir}", f"--output={tmp_path}", "split_sizes"]) == 0
    )
    assert spark.read.parquet(str(tmp_path)).count() == 3


def test_missing_model_exits_with_error_message(spark, tmp_path, capsys):
    assert main(["check", f"--model={tmp_path / 'none'}", "hello"]) == 1
    assert "train one first" in capsys.readouterr().err
