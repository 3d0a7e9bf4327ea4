"""End-to-end pipeline tests on a synthetic corpus with documents for each filter stage to drop."""

import random

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import arrow_udf

import corpus_pipeline
from tests.llm.helpers import collect_by_id, generate_text, with_clashing_columns
from textscreen.llm.tables import SCHEMAS
from textscreen.operators.frames import create_literal_df
from textscreen.sources.tables import table_path

ALPHABETS = {"front": "abcdefghi", "back": "ghirstuvw"}


def write_data_dir(spark, data_dir, **tables):
    for name in ("documents", "labels", "benchmark"):
        rows = create_literal_df(spark, tables.get(name, []), SCHEMAS[name])
        rows.write.parquet(table_path(str(data_dir), name))
    return str(data_dir)


def with_dying_tasks(rows):
    """Wrap the ``text`` column in a UDF that fails on each task's first attempt."""

    @arrow_udf("STRING")
    def fail_first_attempt(texts: pa.Array) -> pa.Array:
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("A failure made up for the test.")
        return texts

    return rows.withColumn("text", fail_first_attempt("text"))


@pytest.mark.parametrize("disturb", [with_clashing_columns, with_dying_tasks])
def test_each_stage_drops_only_expected_documents(
    spark, tmp_path, monkeypatch, disturb
):
    rng = random.Random(8)
    item = generate_text(-1, 30, ALPHABETS["front"])
    languages = rng.choices(list(ALPHABETS), k=200)
    texts = [
        generate_text(1000 + n, 80, ALPHABETS[lang]) for n, lang in enumerate(languages)
    ]
    texts[:40] = [f"{text} grobnik" for text in texts[:40]]
    texts[40:43] = [None, "", "1234 !!"]
    texts[43], languages[43] = (
        generate_text(43, 80, "\u0430\u0434\u0436\u043b\u0444\u044f"),
        None,
    )
    texts[44] = " ".join(
        generate_text(44, 40, alphabet) for alphabet in ALPHABETS.values()
    )
    texts[51:53], languages[51:53] = [texts[50], f"{texts[50]} hi"], [
        languages[50],
        None,
    ]
    texts[60] += f" {item[:50]}X{item[52:]}"
    texts[70] = generate_text(70, 100_000, ALPHABETS[languages[70]])
    docs = [
        (n, text, lang, None, None)
        for n, (text, lang) in enumerate(zip(texts, languages))
    ]
    docs += [
        docs[80],
        (None, generate_text(81, 80, ALPHABETS["back"]), None, None, None),
    ]
    labels = [(n, int(n < 40)) for n in range(0, 200, 2)]
    data_dir = write_data_dir(
        spark, tmp_path, documents=docs, labels=labels, benchmark=[(1, item)]
    )

    input_doc_ids = []

    def record_inputs(stage):
        def wrapper(session, rows, sf_dir):
            assert tuple(rows.columns) == corpus_pipeline.DOCUMENT_COLUMNS
            input_doc_ids.append(set(collect_by_id(rows.select("doc_id"))))
            return stage(session, disturb(rows), sf_dir)

        return wrapper

    stages = [(name, record_inputs(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    encoded = corpus_pipeline.run(spark, data_dir).collect()
    dropped_ids = [
        before - after for before, after in zip(input_doc_ids, input_doc_ids[1:])
    ]
    assert dropped_ids == [set(range(40)), {40, 41, 42, 43}, {51, 52}, {60}]
    assert (
        len(encoded) == len(input_doc_ids[-1])
        and {row.doc_id for row in encoded} == input_doc_ids[-1]
    )
    assert all(row.lossless and row.n_tokens == len(row.ids) > 0 for row in encoded)


def test_empty_tables_pass_through_every_stage(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_data_dir(spark, tmp_path)).isEmpty()


def test_toxicity_filter_keeps_all_documents_with_single_class_labels(spark, tmp_path):
    docs = [(n, generate_text(n, 20), None, None, None) for n in range(9)]
    data_dir = write_data_dir(spark, tmp_path, labels=[(n, 1) for n in range(5)])
    docs_df = create_literal_df(spark, docs, SCHEMAS["documents"])
    assert corpus_pipeline.drop_toxic(spark, docs_df, data_dir).count() == 9


def test_cli_writes_token_ids_and_rejects_existing_output_dir(spark, tmp_path):
    data_dir = write_data_dir(
        spark, tmp_path, documents=[(1, "Hello there", "en", "web", 11)]
    )
    argv = ["--data", data_dir, "--output", str(tmp_path / "ids")]
    corpus_pipeline.main(argv)
    with pytest.raises(SystemExit):
        corpus_pipeline.main(argv)
    assert spark.read.parquet(argv[-1]).first().n_tokens == 2
