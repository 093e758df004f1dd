"""Tests for writing DataFrames to CSV and reading them back."""

import csv
import gzip
import itertools

import pytest
from pyspark.sql import functions as F

from labelmend.core.frames import create_small_df
from labelmend.roles import Roles
from labelmend.sources.delimited import (
    write_and_read_csv_file,
    read_csv,
    read_source,
    write_csv,
    write_csv_file,
)
from tests import samples
from tests.comparison import assert_rows_equal, collect_rows

SPECIAL_CHARS = ['"', "\\", ";", ",", "\r", "\n", " ", "\t", "#", "a", "\x00", "\ufeff"]
EDGE_CASE_VALUES = [
    None,
    "NA",
    "null",
    "007",
    "é🙂",
    "long " * 100_000,
    *(
        "".join(chars)
        for length in (4, 5, 6)
        for chars in itertools.product('"a;', repeat=length)
    ),
    *(
        "".join(chars)
        for length in range(4)
        for chars in itertools.product(SPECIAL_CHARS, repeat=length)
    ),
]


@pytest.mark.parametrize("separator", [";", ","])
def test_special_character_sequences_round_trip(spark, tmp_path, separator):
    rows = [(value, i, value, value) for i, value in enumerate(EDGE_CASE_VALUES)]
    df = create_small_df(
        spark, rows, "first string, number int, middle string, last string"
    )
    assert_rows_equal(write_csv(df, str(tmp_path), "table", separator), rows)


def test_null_and_blank_rows_round_trip(spark, tmp_path):
    rows = [(None, None), ("", ""), (" ", None), (None, " ")]
    assert_rows_equal(
        write_csv(
            create_small_df(spark, rows, "a string, b string"), str(tmp_path), "t"
        ),
        rows,
    )


def test_extreme_doubles_and_timestamps_round_trip(spark, tmp_path):
    numbers = [float("nan"), float("inf"), -float("inf"), 5e-324, 0.1 + 0.2, None]
    timestamps = [
        samples.NOON + samples.MICROSECOND,
        samples.NOON.replace(year=1500),
        None,
    ]
    rows = list(itertools.product(numbers, timestamps))
    df = create_small_df(spark, rows, "number double, time timestamp")
    assert_rows_equal(write_csv(df, str(tmp_path), "table", gzip=True), rows)


@pytest.mark.parametrize("name", ["table.csv", "table.csv.gz"])
def test_single_file_has_one_header_and_overwrites_existing_file(spark, tmp_path, name):
    def make_df(num_rows):
        return spark.range(num_rows, numPartitions=5).select(
            "id", F.lit('a;"b"\nc').alias("odd;name")
        )

    def read_written_rows():
        opener = gzip.open if name.endswith(".gz") else open
        with opener(tmp_path / name, "rt", encoding="utf-8", newline="") as file:
            return list(csv.reader(file, delimiter=";"))

    for num_rows in (100, 3, 0):
        write_csv_file(make_df(num_rows), str(tmp_path), name)
        assert read_written_rows() == [
            ["id", "odd;name"],
            *([str(i), 'a;"b"\nc'] for i in range(num_rows)),
        ]
        assert [path.name for path in tmp_path.iterdir()] == [name]


@pytest.mark.parametrize("name", ["table.csv", "table.csv.gz"])
def test_single_file_round_trips_across_multiple_partitions(spark, tmp_path, name):
    rows = [(value, i, value) for i, value in enumerate(EDGE_CASE_VALUES)]
    df = create_small_df(
        spark, rows, "first string, number int, last string"
    ).repartition(4)
    result_df = write_and_read_csv_file(df, str(tmp_path), name)
    assert_rows_equal(result_df, rows)
    assert result_df.select(F.spark_partition_id()).distinct().count() > 1
    assert [path.name for path in tmp_path.iterdir()] == [name]
    sparse_df = spark.range(100, numPartitions=4).filter("id >= 98")
    assert_rows_equal(
        write_and_read_csv_file(sparse_df, str(tmp_path), name), [(98,), (99,)]
    )


def test_failed_write_preserves_existing_file(spark, tmp_path):
    write_csv_file(spark.range(2), str(tmp_path), "table.csv")
    failing_df = spark.range(100).select(
        F.expr("if(id < 99, 'x', raise_error('stop'))")
    )
    with pytest.raises(Exception, match="stop"):
        write_csv_file(failing_df, str(tmp_path), "table.csv")
    assert (tmp_path / "table.csv").read_text() == "id\n0\n1\n"


def test_schema_inference_is_opt_in(spark, tmp_path):
    path = tmp_path / "codes.csv"
    path.write_text("code;price;ok\n007;1.5;true\n")
    assert collect_rows(read_csv(spark, str(path))) == [("007", "1.5", "true")]
    assert collect_rows(read_csv(spark, str(path), infer_types=True)) == [
        (7, 1.5, True)
    ]


def test_header_schema_mismatch_raises(spark, tmp_path):
    (tmp_path / "swapped.csv").write_text("b;a\n1;2\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), "a string, b string").collect()


def test_source_without_order_column_gets_row_ids_in_file_order(spark, tmp_path):
    path = tmp_path / "source.csv.gz"
    lines = ["sku;name;kind;region", *(f"{i:03d};n;k;r" for i in range(200))]
    path.write_bytes(gzip.compress(("\ufeff" + "\r\n".join(lines)).encode()))
    roles = Roles(("sku",), ("name",), "kind", None, "region")
    source_df = read_source(spark, str(path), roles).select("row_id", "sku", "region")
    assert_rows_equal(source_df, [(i, f"{i:03d}", "r") for i in range(200)])


def test_large_partition_is_split_into_part_files_for_parallel_reads(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", 1 << 20)
    df = spark.range(250_000, numPartitions=1).selectExpr(
        "id", "concat('a\\nb', id) AS text"
    )
    written_df = write_csv(df, str(tmp_path), "large")
    partition_counts_df = (
        written_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert sorted(size for _, size in partition_counts_df.collect()) == [
        50_000,
        100_000,
        100_000,
    ]
    assert written_df.exceptAll(df).isEmpty()
