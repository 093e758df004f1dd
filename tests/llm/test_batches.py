"""Tests that Python workers release memory needed by later stages."""

from labelmend.llm import batches
from labelmend.llm.packing import split_into_pieces
from labelmend.llm.queries import load_packing_vocabulary


def test_each_tokenization_task_releases_memory(spark, monkeypatch):
    release_count = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(batches, "release_memory", lambda: release_count.add(1))
    documents_df = spark.range(6, numPartitions=2).selectExpr(
        "id AS doc_id", "'some words' AS text"
    )
    assert (
        len(split_into_pieces(documents_df, load_packing_vocabulary()).collect()) == 6
    )
    assert release_count.value == 2


def test_release_memory_reduces_rss_with_fragmented_heap():
    def get_rss_kb():
        with open("/proc/self/status") as status:
            return next(
                int(line.split()[1]) for line in status if line.startswith("RssAnon")
            )

    blocks = [b"x" * 50_000 + bytes(size) for size in range(2000)]
    blocks = blocks[::-100]
    rss_before = get_rss_kb()
    batches.release_memory()
    assert rss_before - get_rss_kb() > 50_000
    assert all(block.count(b"x") == 50_000 for block in blocks)
