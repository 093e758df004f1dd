"""Tests that duplicate rows are split into chunks of bounded size without losing any rows."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from labelmend.llm.lots import chunk_duplicates
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    collect_multiset,
    documents,
    make_edge_case_documents,
)

DUPLICATE_ROWS = (
    [(None, None)] * 24 + [(7, "ka")] * 20 + [(7, "lo")] * 3 + [(8, "mi")] * 10
)


@pytest.mark.parametrize(
    "rows", [[], make_edge_case_documents() + DUPLICATE_ROWS], ids=len
)
def test_duplicates_fill_chunks_sequentially(spark, rows):
    input_df = documents(spark, rows).withColumn("lot", F.lit("earlier"))
    chunked_df = chunk_duplicates(input_df, F.col("doc_id"), size=10)
    expected = [
        (*row, *CONFLICTING_COLUMNS, duplicate_index // 10)
        for row, count in Counter(rows).items()
        for duplicate_index in range(count)
    ]
    assert collect_multiset(chunked_df, "*") == collect_multiset(expected)
