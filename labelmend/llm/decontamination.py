"""Detect benchmark contamination in training documents using a positional index."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelmend.functions.columns import with_optimization_barrier
from labelmend.llm import tables
from labelmend.llm.positional_index import PositionalIndex, term_of, words

WINDOW_WORDS = 10


def build_benchmark_windows(
    benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return the ``item_id`` and ``terms`` of each sliding window of ``window_words`` words.

    An item shorter than the window yields a single window, and an item with no words yields none.
    """
    terms = with_optimization_barrier(F.transform(words(tables.text()), term_of))
    items = benchmark.select("item_id", terms.alias("all_terms")).filter(
        "size(all_terms) > 0"
    )
    last_start = F.greatest(F.size("all_terms") - window_words + 1, F.lit(1))
    starts = items.withColumn("first", F.explode(F.sequence(F.lit(1), last_start)))
    return starts.select(
        "item_id", F.slice("all_terms", "first", window_words).alias("terms")
    )


def find_benchmark_hits(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Return the ``document`` key, ``hit_positions`` and ``item_ids`` of each matching document."""
    spark = documents.sparkSession
    with tables.working_folder(spark) as folder, tables.workspace(spark) as materialize:
        windows = materialize(
            build_benchmark_windows(benchmark, window_words).distinct()
        )
        distinct_windows = windows.select("terms").distinct()
        phrases = materialize(
            distinct_windows.withColumn("phrase_id", F.monotonically_increasing_id())
        )
        matches = PositionalIndex.build(documents, f"{folder}/index").search(
            phrases, slop
        )

        phrase_lengths = phrases.select("phrase_id", F.size("terms").alias("size"))
        position = F.explode(F.sequence("start", F.col("start") + F.col("size") - 1))
        positions = matches.join(phrase_lengths, "phrase_id").select(
            "document", position.alias("position")
        )
        phrase_items = windows.join(phrases, "terms").drop("terms")
        items = (
            matches.select("document", "phrase_id")
            .distinct()
            .join(phrase_items, "phrase_id")
        )
        hits = positions.unionByName(items, allowMissingColumns=True).groupBy(
            "document"
        )
        summary = hits.agg(
            F.sort_array(F.collect_set("position")).alias("hit_positions"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
        return tables.materialize_result(summary, "benchmark-hits")


def mark_contamination(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Add or replace the ``n_words``, ``hit_positions`` and ``item_ids`` columns on every row.

    ``hit_positions`` holds the zero-based positions of words covered by a matching window, and
    ``item_ids`` the benchmark items those windows come from. Both are sorted. Null text has no
    words. Items with a null ID contribute positions but are not listed, and duplicate IDs are
    listed once. Duplicate rows get identical results. An empty benchmark produces no hits.
    """
    join_key = tables.unique_column_name(documents, "document")
    hits = find_benchmark_hits(documents, benchmark, window_words).withColumnRenamed(
        "document", join_key
    )
    keyed_documents = documents.drop("hit_positions", "item_ids").withColumns(
        {
            join_key: tables.document_key(),
            "n_words": F.size(words(tables.text())).cast("long"),
        }
    )
    non_null_arrays = {
        name: F.coalesce(name, F.array()) for name in ("hit_positions", "item_ids")
    }
    return (
        keyed_documents.join(hits, join_key, "left")
        .drop(join_key)
        .withColumns(non_null_arrays)
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Drop rows that contain a benchmark window. Set ``slop`` to also match edited passages."""
    join_key = tables.unique_column_name(documents, "document")
    hits = find_benchmark_hits(documents, benchmark, window_words, slop)
    hit_keys = tables.broadcast_if_small(hits.select(F.col("document").alias(join_key)))
    return (
        documents.withColumn(join_key, tables.document_key())
        .join(hit_keys, join_key, "anti")
        .drop(join_key)
    )
