"""Tests for sharding against a reference that recursively splits oversized hash buckets."""

import re
from collections import defaultdict

from pyspark.sql import functions as F

from labelmend.llm import tables
from labelmend.llm.sharding import build_directory, locate, write_shards
from tests.llm.corpus import (
    collect_multiset,
    documents,
    make_edge_case_documents,
    generate_text,
)


def split_shards_recursively(rows, max_bytes, depth=0, prefix=0):
    total_bytes = sum(row_bytes for _, row_bytes in rows)
    if total_bytes <= max_bytes or len({key_hash for key_hash, _ in rows}) == 1:
        return [(depth, prefix, len(rows), total_bytes)] if rows else []
    bit = 1 << 63 - depth
    low_rows, high_rows = (
        [row for row in rows if row[0] & bit == bit_value] for bit_value in (0, bit)
    )
    low_shards = split_shards_recursively(low_rows, max_bytes, depth + 1, prefix)
    return low_shards + split_shards_recursively(
        high_rows, max_bytes, depth + 1, prefix | bit
    )


def test_splits_only_oversized_buckets(spark):
    corpus_df = documents(
        spark,
        [(i, generate_text(i, i % 40)) for i in range(600)]
        + make_edge_case_documents(),
    )
    hashed_rows = corpus_df.select(F.xxhash64(tables.document_key()), "text").collect()
    rows = [
        (key_hash, len((text or "").encode()) + 8) for key_hash, text in hashed_rows
    ]
    directory = build_directory(corpus_df, 700).collect()
    actual = [
        (row.depth, row.prefix % 2**64, row.n_rows, row.n_bytes) for row in directory
    ]
    assert collect_multiset(actual) == collect_multiset(
        split_shards_recursively(rows, 700)
    )
    assert max(depth for depth, *_ in actual) > 8


def test_writes_each_row_once_within_size_limit_without_python_udfs(
    spark, tmp_path, written_plans
):
    rows = (
        [(i, generate_text(i, 20)) for i in range(200)]
        + [(7, generate_text("hot", 20))] * 100
        + make_edge_case_documents()
    )
    corpus_df = documents(spark, rows)
    output_dir = tmp_path / "corpus"
    max_bytes = 6000
    written_rows = write_shards(corpus_df, str(output_dir), max_bytes).collect()
    assert collect_multiset(
        [(row.doc_id, row.text) for row in written_rows]
    ) == collect_multiset(rows)
    assert all(row.hash == "hash" and row["a.b"] == "a.b" for row in written_rows)
    sizes_by_shard = defaultdict(list)
    for row in written_rows:
        sizes_by_shard[row.shard].append(row.n_bytes)
    assert all(
        sum(row_sizes) <= max_bytes or len(row_sizes) == 1
        for row_sizes in sizes_by_shard.values()
    )
    assert len(list(output_dir.glob("shards/*/part-*"))) == len(sizes_by_shard)
    assert not re.search("Python|Pandas|Arrow", "".join(written_plans))

    buckets = [(row.doc_id, "-".join(row.shard.split("-")[:2])) for row in written_rows]
    assert collect_multiset(
        locate(spark, str(output_dir), corpus_df), "*"
    ) == collect_multiset(buckets)


def test_empty_input_returns_no_shards(spark, tmp_path):
    assert write_shards(documents(spark, []), str(tmp_path / "corpus")).count() == 0
