"""Tests for writing to a non-local Hadoop file system, using a ViewFs mount of a temp directory."""

import gzip
import uuid

import pytest

from labelmend.model.store import ModelStore
from labelmend.plans.audit import audit_source
from labelmend.sources.delimited import write_csv_file
from labelmend.sources.prediction_files import parse_valid_predictions, read_folder
from labelmend.sources.segment_folder import SegmentFolder
from tests import samples
from tests.comparison import assert_rows_equal


@pytest.fixture
def mounted(spark, tmp_path):
    mount_table = uuid.uuid4().hex
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set(f"fs.viewfs.mounttable.{mount_table}.link./data", tmp_path.as_uri())
    return f"viewfs://{mount_table}/data/run"


def test_publish_overwrites_latest_model(spark, mounted):
    store = ModelStore(spark, mounted)
    for version in ("v1", "v2"):
        store.publish(samples.MODELS[version], version)
        assert store.load().words == samples.MODELS[version].words
    assert store.names() == ["latest", "v1", "v2"]


def test_part_files_are_merged_into_single_file_by_copying(spark, mounted, tmp_path):
    for num_rows in (9, 4):
        write_csv_file(spark.range(num_rows, numPartitions=3), mounted, "ids.csv.gz")
    assert (
        gzip.decompress((tmp_path / "run/ids.csv.gz").read_bytes())
        == b"id\n0\n1\n2\n3\n"
    )


def test_audit_can_be_rerun_and_predictions_discovered_by_name(spark, mounted):
    source_df = samples.create_listings_df(spark)
    for version in ("v1", "v2"):
        assert (
            audit_source(source_df, samples.MODELS[version], mounted).count()
            == source_df.count()
        )
    parsed_df = parse_valid_predictions(read_folder(spark, f"{mounted}/predictions"))
    written_df = SegmentFolder(spark, f"{mounted}/predictions").read()
    # The prediction file parser reads an empty field as null, even if it is quoted.
    assert_rows_equal(parsed_df.drop("file_name"), written_df.replace("", None))
