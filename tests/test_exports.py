"""Tests for raw file ingestion, checked against a character-by-character reference parser."""

import csv
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from labelmend.core.frames import create_small_df
from labelmend.plans.ingest import ingest_files
from labelmend.queries import inputs
from labelmend.queries.streams import stream_prepare_sets
from labelmend.sources import raw_records
from labelmend.sources.batch_folder import BatchFolder
from labelmend.sources.raw_records import read_files, parse_file_records
from tests import brute_force, samples
from tests.comparison import assert_rows_equal, collect_rows

FILE_SCHEMA = "file_name string, body binary"


@pytest.fixture
def files(folder):
    return brute_force.table(folder, "export_files")


def test_stream_prepare_sets_matches_reference(spark, folder, files):
    expected = []
    for row in brute_force.parse_accepted_records(files):
        is_candidate = brute_force.is_candidate(row)
        set_name, key = (
            ("candidate", brute_force.key_of(row))
            if is_candidate
            else ("training", None)
        )
        text = brute_force.text_of(row)
        expected.append(
            (row["file_name"], set_name, text, row["category"], row["segment"], key)
        )
    assert_rows_equal(stream_prepare_sets(spark, folder), expected)


def test_incremental_ingest_loads_only_new_files(spark, tmp_path):
    input_dir = samples.write_files(tmp_path / "in", samples.EXPORT_FILES)
    output_dir = str(tmp_path / "out")
    source_files = [
        {"file_name": name, "body": body} for name, body in samples.EXPORT_FILES.items()
    ]
    expected = [
        row.values() for row in brute_force.parse_accepted_records(source_files)
    ]
    assert_rows_equal(ingest_files(read_files(spark, input_dir), output_dir), expected)
    assert_rows_equal(ingest_files(read_files(spark, input_dir), output_dir), expected)

    samples.write_files(
        tmp_path / "in", {"later.csv": samples.EXPORT_FILES["reordered.csv"]}
    )
    assert (
        ingest_files(read_files(spark, input_dir), output_dir).count()
        == len(expected) + 2
    )
    reason_counts_df = (
        BatchFolder(spark, f"{output_dir}/quarantine").read().groupBy("reason").count()
    )
    assert dict(collect_rows(reason_counts_df)) == {
        "unreadable": 3,
        "empty": 2,
        "bad_header": 1,
        "wrong_field_count": 6,
        "bad_value": 16,
    }


def test_retrying_failed_ingest_creates_no_duplicates(spark, tmp_path, monkeypatch):
    files_df = create_small_df(spark, samples.EXPORT_FILES.items(), FILE_SCHEMA)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("labelmend.plans.ingest.validation_report", lambda _: 1 / 0)
        ingest_files(files_df, str(tmp_path))
    assert ingest_files(files_df, str(tmp_path)).count() == 12


def test_large_file_is_fully_parsed_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = [[str(i), f"two\nlines {i}"] for i in range(50_000)]
    rows[7][1] = 'a "quoted"; line\n' * 30_000
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=";").writerows([["item", "note"], *rows])
    files_df = create_small_df(
        spark, [("large.csv", buffer.getvalue().encode())], FILE_SCHEMA
    )
    records_df = parse_file_records(files_df, ";").filter("record_no > 0")
    actual = collect_rows(
        records_df.select("record_no", "fields", F.spark_partition_id())
    )
    assert [fields for _, fields, _ in sorted(actual)] == rows
    assert len({partition for _, _, partition in actual}) > 2


@settings(max_examples=10, deadline=None, database=None)
@given(
    records=st.lists(
        st.lists(st.text('a;"\\\r\n é'), min_size=2, max_size=4), min_size=1
    ),
    line_ending=st.sampled_from(["\n", "\r\n"]),
    block_size=st.integers(1, 40),
)
def test_records_round_trip_for_any_block_size(spark, records, line_ending, block_size):
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=";", lineterminator=line_ending).writerows(
        [["h"], *records]
    )
    files_df = create_small_df(
        spark, [("any.csv", buffer.getvalue().encode())], FILE_SCHEMA
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(raw_records, "_BLOCK_CHARACTERS", block_size)
        result_df = (
            parse_file_records(files_df, ";")
            .filter("record_no > 0")
            .select("record_no", "fields")
        )
    expected = [[value or None for value in record] for record in records]
    assert_rows_equal(result_df, enumerate(expected, start=1))


def test_empty_and_hidden_files_are_quarantined(spark, tmp_path):
    valid_csv = samples.EXPORT_FILES["reordered.csv"]
    files = {
        "a.csv": valid_csv,
        "_late.csv": valid_csv,
        ".b.csv": valid_csv,
        "zero.csv": b"",
        "_SUCCESS": b"",
    }
    input_dir = samples.write_files(tmp_path / "in", files)
    output_dir = str(tmp_path / "out")
    assert ingest_files(read_files(spark, input_dir), output_dir).count() == 2
    assert_rows_equal(
        BatchFolder(spark, f"{output_dir}/quarantine")
        .read()
        .select("file_name", "reason"),
        [
            ("_late.csv", "hidden_name"),
            (".b.csv", "hidden_name"),
            ("zero.csv", "empty"),
        ],
    )


def test_files_over_body_size_limit_are_streamed(
    spark, tmp_path, monkeypatch, configure
):
    monkeypatch.setattr(raw_records, "LARGEST_BODY_BYTES", 100)
    configure("spark.sql.sources.binaryFile.maxLength", 100)
    input_dir = samples.write_files(tmp_path / "in box", samples.EXPORT_FILES)
    in_memory_df = create_small_df(spark, samples.EXPORT_FILES.items(), FILE_SCHEMA)
    assert_rows_equal(
        parse_file_records(read_files(spark, input_dir), ";"),
        parse_file_records(in_memory_df, ";"),
    )


def test_multi_megabyte_mounted_files_are_not_fully_loaded_into_memory(
    spark, tmp_path, configure
):
    configure("spark.sql.sources.binaryFile.maxLength", 4 << 20)
    text = "made up\n" * 1000
    lines = "".join(f'{i};"{text}"\n' for i in range(1, 601))
    (tmp_path / "plain.csv").write_text(f"number;text\n{lines}")
    records_df = parse_file_records(read_files(spark, str(tmp_path)), ";").filter(
        "record_no > 0"
    )
    actual = sorted(records_df.select("record_no", "fields").collect())
    assert actual == [(i, [str(i), text]) for i in range(1, 601)]


def test_streamed_file_name_may_contain_non_ascii_characters(spark, tmp_path):
    (tmp_path / "été 1.csv").write_text("a;b\n1;2\n")
    file_rows = [("été 1.csv", None, f"{tmp_path.as_uri()}/été%201.csv")]
    files_df = create_small_df(
        spark, file_rows, "file_name string, body binary, uri string"
    )
    assert parse_file_records(files_df, ";").filter("record_no = 1").first().fields == [
        "1",
        "2",
    ]
