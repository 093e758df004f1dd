"""Tests for keyed tables, batch output directories and scratch storage."""

import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from labelmend.core.frames import create_small_df
from labelmend.core.scratch import materialize, get_scratch_root, working_table
from labelmend.plans.revisions import CurrentAudit, CurrentListings
from labelmend.queries.revisions import MERGE_REVISIONS_SQL
from labelmend.sources.batch_folder import BatchFolder
from labelmend.sources.keyed_table import KeyedTable
from tests import samples
from tests.comparison import assert_matches_sql, assert_rows_equal

SCHEMA = "key string, value int"


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_small_df(spark, pairs, SCHEMA)


@pytest.mark.parametrize("max_changes", [2, 16])
def test_merge_matches_dict_with_and_without_compaction(
    spark, tmp_path, rows, max_changes
):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], max_changes)
    expected = {"a": 1, "b": 2, None: 3}
    table.load(rows(*expected.items()))
    initial_df = table.read()
    merges = [({"a": 4, "c": 5}, ["b"]), ({None: 6}, ["c", "x"]), ({"b": None}, [None])]
    for upserts, deletes in merges:
        table.merge(rows(*upserts.items()), rows(*((key, 0) for key in deletes)))
        expected = {
            key: value
            for key, value in (expected | upserts).items()
            if key not in deletes
        }
        assert_rows_equal(table.read(), expected.items())
    assert_rows_equal(initial_df, [("a", 1), ("b", 2), (None, 3)])


def test_compacts_small_changes_without_rewriting_large_snapshot(spark, tmp_path, rows):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], max_changes=2)
    table.load(spark.range(20_000).selectExpr("string(id) AS key", "int(id) AS value"))
    table.merge(rows(("1", -1)), deletes=rows(("2", 0)))
    table.merge(rows(("1", -2), ("3", -3)))
    table.merge(rows(("3", -4)))
    assert_rows_equal(
        table.read().filter("value < 5"), [("0", 0), ("1", -2), ("3", -4), ("4", 4)]
    )
    unused_dirs = table.unused_folders()
    assert len(unused_dirs) == 4 and all("/changes-" in path for path in unused_dirs)


def test_small_batch_reads_and_shuffles_only_its_bucket(
    spark, tmp_path, rows, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.load(spark.range(20_000).selectExpr("string(id) AS key", "int(id) AS value"))
    table.merge(rows(("1", -1)))
    lookup_df = table.rows_for(rows(("1", 0)))
    full_df = table.read()
    assert lookup_df.collect() == [("1", -1)] and len(full_df.collect()) == 20_000
    assert len({Path(file).parent.name for file in lookup_df.inputFiles()}) == 1
    for df in (lookup_df, full_df):
        assert (
            0
            < count_shuffled_rows(df._jdf.queryExecution().executedPlan())
            < 20_000 / 6
        )


def count_shuffled_rows(plan):
    metric = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    child_total = sum(
        count_shuffled_rows(children.apply(i)) for i in range(children.size())
    )
    return child_total + (metric.get().value() if metric.isDefined() else 0)


def test_compaction_rewrites_only_changed_buckets(spark, tmp_path, rows):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], max_changes=1)
    table.load(rows(*((str(i), i) for i in range(100))))
    files_before = set(table.read().inputFiles())
    table.merge(rows(("1", -1)))
    assert len(files_before - set(table.read().inputFiles())) == 1
    assert_rows_equal(table.read(), [(str(n), -1 if n == 1 else n) for n in range(100)])
    assert len(table.unused_folders()) == 2


def test_failed_merge_leaves_table_and_batch_id_unchanged(spark, tmp_path, rows):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.merge(rows(("a", 1)), batch=0)
    failing_df = spark.range(1).selectExpr(
        "'a' AS key", "int(raise_error('stop')) AS value"
    )
    with pytest.raises(Exception, match="stop"):
        table.merge(failing_df, batch=1)
    assert_rows_equal(table.read(), [("a", 1)])
    assert table.has_batch(0) and not table.has_batch(1)


def test_retried_batch_is_overwritten_and_uncommitted_batch_is_ignored(
    spark, tmp_path, rows
):
    batch_folder = BatchFolder(spark, str(tmp_path))
    batch_folder.append(rows(("a", 1)), 0, partition_by=["key"])
    batch_folder.append(rows(("first try", 2)), 1, partition_by=["key"])
    batch_folder.append(rows(("007", 3)), 1, partition_by=["key"])
    rows(("unfinished", 4)).write.parquet(str(tmp_path / "batch=2"), partitionBy="key")
    assert_rows_equal(batch_folder.read(), [("a", 1), ("007", 3)])


def test_materialize_writes_to_configured_checkpoint_dir(spark, rows):
    (file,) = materialize(rows(("a", 1)), "test").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_working_table_is_deleted_on_context_exit(rows):
    with working_table(rows(("a", 1))) as df:
        file = Path(urlparse(df.inputFiles()[0]).path)
        assert file.exists()
    assert not file.parent.parent.exists()


def test_materialized_tables_are_deleted_on_application_exit(tmp_path):
    script = f"""
from labelmend import build_session
from labelmend.core.scratch import materialize
spark = build_session("local[1]", {{"spark.checkpoint.dir": "{tmp_path}"}})
assert materialize(spark.range(3), "test").count() == 3
"""
    repo_root = Path(__file__).parents[1]
    subprocess.run(
        [sys.executable, "-c", script], cwd=repo_root, check=True, capture_output=True
    )
    assert not list(tmp_path.rglob("*.parquet"))


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=spark_context))


@pytest.mark.parametrize("direction", [1, -1])
def test_revision_merge_is_independent_of_order_and_batching(
    spark, tmp_path, odd_tables, direction
):
    current_listings = CurrentListings(spark, str(tmp_path))
    current_listings.load(samples.create_listings_df(spark))
    for offset in range(3)[::direction]:
        current_listings.apply(
            samples.create_revisions_df(spark, samples.REVISIONS[offset::3])
        )
    assert current_listings.apply(samples.create_revisions_df(spark)).isEmpty()
    assert_matches_sql(current_listings.read(), MERGE_REVISIONS_SQL, odd_tables)
    null_key_df = current_listings.keyless.read().select("origin", "origin_id")
    assert_rows_equal(null_key_df, [("listing", 8), ("listing", 14), ("revision", 8)])


def test_audit_rewrites_only_keys_with_superseding_revision(spark, tmp_path):
    audit = CurrentAudit(spark, str(tmp_path), samples.make_keyword_model())
    audit.load(samples.create_listings_df(spark))
    applied_df = audit.apply(samples.create_revisions_df(spark))
    assert {row.origin_id for row in applied_df.collect()} == {1, 3, 7, 9, 10, 11, 12}
    assert audit.apply(samples.create_revisions_df(spark)).isEmpty()
