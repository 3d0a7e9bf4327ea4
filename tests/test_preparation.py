"""Tests for preparing, storing, merging and importing corpora. All texts are synthetic."""

import csv
import io
import logging
import re
from collections import Counter
from decimal import Decimal
from pathlib import Path

import pytest

from tests import by_hand
from tests.helpers import to_sorted_tuples, assert_matches_sql, records, run_sql
from tests.odd_tables import CSV_FILES, write_rows
from textscreen.errors import ConfigurationError, InputError
from textscreen.plans.prepare import (
    import_csv_files,
    merge_sources,
    prepare,
    create_corpus_table,
)
from textscreen.queries import corpus, preparation, preparation_sql
from textscreen.sources.corpus import read_corpus
from textscreen.sources.labelled import (
    CURATED_SOURCE,
    EMAIL_SOURCE,
    SMS,
    URL_SOURCE,
    get_all_sources,
)
from textscreen.sources.tables import read_table

csv.field_size_limit(10**7)


def read_csv_rows(folder):
    rows = []
    for file in sorted(Path(folder).glob("*.csv")):
        with file.open(newline="", encoding="utf-8") as csv_file:
            header, *body = csv.reader(csv_file)
        assert header == ["text", "label", "category"]
        rows += body
    return rows


@pytest.mark.parametrize("folder", ["large_dir", "odd_dir", "empty_dir"])
def test_capped_preparation_accounts_for_every_sampled_row(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    source_rows = by_hand.load_labelled_source_rows(data_dir)
    rows = preparation.prepare_corpus(spark, data_dir).collect()

    class_sizes = Counter(
        (source, label) for (source, _), (_, label) in source_rows.items()
    )
    assert Counter((row.source, row.label) for row in rows) == {
        group: min(size, 2000) for group, size in class_sizes.items()
    }
    source_order = list(by_hand.SOURCE_SPECS)
    seen_texts = set()
    for row in sorted(
        rows,
        key=lambda row: (source_order.index(row.source), -row.label, row.source_id),
    ):
        text, label = source_rows[row.source, row.source_id]
        assert (row.text, row.label) == (by_hand.clean(text), label)
        is_retained = len(row.text or "") > 5 and row.text not in seen_texts
        assert (row.shuffle_position is not None) == is_retained
        seen_texts.add(row.text)
    corpus_rows = [row for row in rows if row.shuffle_position is not None]
    assert sorted(row.shuffle_position for row in corpus_rows) == list(
        range(len(corpus_rows))
    )

    summary = preparation.prepared_category_counts(spark, data_dir).collect()
    expected = Counter((row.category, row.label) for row in corpus_rows)
    assert {(row.category, row.label): row.examples for row in summary} == expected


def test_uncapped_preparation_keeps_first_occurrence_of_each_text(spark, data_dir):
    corpus_df = preparation.prepare_corpus_uncapped(spark, data_dir)
    statement = preparation_sql.DEDUPLICATED_SOURCES
    assert_matches_sql(corpus_df.drop("shuffle_position"), statement, data_dir)
    positions = corpus_df.toArrow()["shuffle_position"].to_pylist()
    assert sorted(positions) == list(range(len(positions)))


def test_csv_is_in_shuffled_order_and_overwrites_previous_output(
    spark, odd_dir, tmp_path, caplog
):
    output_path = str(tmp_path / "corpus")
    prepare(spark, get_all_sources(odd_dir), output_path, cap=None)
    with caplog.at_level(logging.INFO, "textscreen"):
        corpus_df = prepare(spark, get_all_sources(odd_dir), output_path, cap=3).corpus
    ordered_rows = (
        corpus_df.orderBy("shuffle_position")
        .select("text", "label", "category")
        .collect()
    )
    assert read_csv_rows(output_path) == [list(map(str, row)) for row in ordered_rows]
    assert to_sorted_tuples(
        read_corpus(spark, output_path).drop("row_id")
    ) == to_sorted_tuples(ordered_rows)
    assert re.search(r"sms +0 +3\s+sms +1 +3", caplog.text)
    assert re.search(rf"total +{len(ordered_rows)}", caplog.text)


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_folder_with_unrelated_files_is_not_overwritten(
    spark, odd_dir, tmp_path, file_format
):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(ConfigurationError, match="not overwriting"):
        prepare(spark, get_all_sources(odd_dir)[-1:], str(tmp_path), None, file_format)
    assert (tmp_path / "notes.txt").exists()


def test_invalid_sources_are_reported_and_skipped(spark, tmp_path):
    (tmp_path / "sms.parquet").write_text("deliberately not a Parquet file")
    spark.range(3).selectExpr("id AS email_id", "'no label' AS text").write.parquet(
        str(tmp_path / "emails")
    )
    sources = [
        SMS.at(str(tmp_path / "sms.parquet")),
        EMAIL_SOURCE.at(str(tmp_path / "emails")),
        URL_SOURCE.at(
            write_rows(
                tmp_path / "urls.parquet", "raw_urls", [(1, "example.com", "parked")]
            )
        ),
        CURATED_SOURCE.at(
            write_rows(
                tmp_path / "curated.parquet",
                "curated_examples",
                [(1, "win big", 1, "sms")],
            )
        ),
    ]
    report = prepare(spark, sources, str(tmp_path / "corpus")).source_report()
    assert to_sorted_tuples(report.drop("error_message")) == [
        ("curated", True, 1, 0),
        ("email", False, 0, 0),
        ("sms", False, 0, 0),
        ("url", True, 0, 0),
    ]
    assert all((row.error_message is None) == row.loaded for row in report.collect())
    assert read_csv_rows(tmp_path / "corpus") == [["win big", "1", "sms"]]


def test_source_with_corrupt_file_after_valid_file_is_skipped(spark, odd_dir, tmp_path):
    write_rows(
        tmp_path / "sms" / "1.parquet", "raw_sms", [(1, "a sound message", "ham")]
    )
    (tmp_path / "sms" / "2.parquet").write_text("deliberately not a Parquet file")
    sources = [SMS.at(str(tmp_path / "sms")), get_all_sources(odd_dir)[-1]]
    result = prepare(
        spark, sources, str(tmp_path / "corpus"), cap=None, file_format="parquet"
    )
    assert "2.parquet" in result.failures["sms"]
    assert {row.source for row in result.corpus.collect()} == {"curated"}


def test_sources_with_invalid_column_types_are_skipped(spark, odd_dir, tmp_path):
    (tmp_path / "sms.json").write_text(
        '{"sms_id": 1, "sms": "listed label", "label": ["spam"]}'
    )
    (tmp_path / "emails.csv").write_text(
        "email_id,text,label\nfirst,no number for an id,1\n"
    )
    invalid_sources = [
        SMS.at(str(tmp_path / "sms.json")),
        EMAIL_SOURCE.at(str(tmp_path / "emails.csv")),
    ]
    result = prepare(
        spark,
        [*invalid_sources, get_all_sources(odd_dir)[-1]],
        str(tmp_path / "corpus"),
    )
    assert set(result.failures) == {"sms", "email"}


def test_preparation_fails_when_no_source_loads(spark, tmp_path):
    with pytest.raises(InputError, match="No source could be loaded"):
        prepare(spark, [SMS.at(str(tmp_path / "absent"))], str(tmp_path / "corpus"))


def test_accepts_csv_and_json_sources_without_ids(spark, tmp_path):
    (tmp_path / "sms.jsonl").write_text('{"sms": "numeric label", "label": 1}\n')
    (tmp_path / "emails.csv").write_text(
        'text,label\n"two\nlines",1.0\ncopied,0\ncopied,0\n'
    )
    sources = [
        SMS.at(str(tmp_path / "sms.jsonl")),
        EMAIL_SOURCE.at(str(tmp_path / "emails.csv")),
    ]
    result = prepare(spark, sources, str(tmp_path / "corpus"))
    assert result.row_report().count() == 4
    assert sorted(read_csv_rows(tmp_path / "corpus")) == [
        ["copied", "0", "email"],
        ["numeric label", "1", "sms"],
        ["two\nlines", "1", "email"],
    ]


def test_merge_is_idempotent(spark, odd_dir, tmp_path):
    create_corpus_table(read_table(spark, odd_dir, "corpus"), str(tmp_path))
    merged_rows = to_sorted_tuples(
        merge_sources(spark, get_all_sources(odd_dir), str(tmp_path)).corpus
    )
    second_merge = merge_sources(
        spark, [*get_all_sources(odd_dir), SMS.at("absent")], str(tmp_path)
    )
    assert to_sorted_tuples(second_merge.corpus) == merged_rows and list(
        second_merge.failures
    ) == ["sms"]
    assert read_corpus(spark, str(tmp_path)).select("row_id").distinct().count() == len(
        merged_rows
    )


def test_approx_corpus_size_is_within_tolerance(spark, data_dir):
    sql_result = run_sql(preparation_sql.EXACT_CORPUS_SIZE, data_dir)
    exact_counts = {row[0]: row[1:] for row in to_sorted_tuples(sql_result)}
    estimates = to_sorted_tuples(preparation.approx_corpus_size(spark, data_dir))
    assert [row[0] for row in estimates] == ["all", "email", "sms", "url"]
    for source, candidate_rows, estimate in estimates:
        row_count, distinct_count = exact_counts.get(source, (0, 0))
        assert candidate_rows == row_count
        assert abs(estimate - distinct_count) <= 0.03 * distinct_count


def reference_parse_csv(content):
    """Parse CSV content and return the valid records and the number of invalid records."""
    valid_records, invalid_count = [], 0
    for fields in filter(
        None, list(csv.reader(io.StringIO(content or "", newline="")))[1:]
    ):
        text, label, category = (*fields, "", "")[:3]
        parsed_label = (
            int(Decimal(label)) if re.fullmatch(r"[-+.e\d]+", label) else None
        )
        if len(fields) <= 3 and text and parsed_label in (0, 1):
            valid_records.append((text, parsed_label, category or None))
        else:
            invalid_count += 1
    return valid_records, invalid_count


def test_csv_loading_matches_python_csv_reader(spark, data_dir):
    expected = [
        (file["file_id"], *record)
        for file in records(data_dir, "corpus_files")
        for record in reference_parse_csv(file["csv_text"])[0]
    ]
    assert to_sorted_tuples(
        corpus.load_corpus_files(spark, data_dir)
    ) == to_sorted_tuples(expected)


def test_fields_are_counted_in_records_exceeding_parser_buffer(spark, tmp_path):
    text = 'long, "quoted"\n' * 100_000
    with (tmp_path / "long.csv").open("w", newline="") as file:
        csv_rows = [
            ("text", "label", "category"),
            (text, 1),
            (text, 0, "sms", ""),
            (text, 0, "url"),
        ]
        csv.writer(file, lineterminator="\n").writerows(csv_rows)
    accepted_df = import_csv_files(
        spark, str(tmp_path / "long.csv"), str(tmp_path / "out")
    )
    actual = to_sorted_tuples(
        accepted_df.select("label", "category", accepted_df["text"] == text)
    )
    assert actual == [(0, "url", True), (1, None, True)]


def test_rejected_records_are_stored_with_file_and_reason(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for index, content in enumerate(CSV_FILES):
        (tmp_path / "in" / f"{index}.csv").write_bytes((content or "").encode())
    import_csv_files(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    rejected_rows = spark.read.parquet(
        str(tmp_path / "out" / "status=rejected")
    ).collect()
    expected = {
        f"{index}.csv": reference_parse_csv(text)[1]
        for index, text in enumerate(CSV_FILES)
    }
    assert Counter(Path(row.file).name for row in rejected_rows) == Counter(expected)
    reasons = {"too many fields", "no text", "no label", "label is not 0 or 1"}
    assert {row.problem for row in rejected_rows} == reasons
