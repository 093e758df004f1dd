"""Tests that each pipeline stage removes exactly the test data it targets."""

from pathlib import Path

import corpus_pipeline
from labelmend.core.frames import create_small_df
from tests.llm.corpus import (
    collect_multiset,
    documents,
    make_edge_case_documents,
    generate_text,
)

SHARED_PASSAGE = generate_text("passage", 80)
ORIGINAL_TEXT = generate_text("original", 3000)
CLEAN_DOCS = [(i, generate_text(i, 50)) for i in range(200)]
# The insult is synthetic test data.
TOXIC_DOCS = [
    (i, f"{generate_text(i, 25)} blockhead {generate_text(-i, 25)} blockhead")
    for i in range(200, 240)
]
NEAR_DUPLICATE_DOCS = [(301, ORIGINAL_TEXT), (302, f"{ORIGINAL_TEXT} more")]
SHARED_PASSAGE_DOCS = [
    (310, f"A{SHARED_PASSAGE}B"),
    (311, f"C{SHARED_PASSAGE}D{generate_text(311, 200)}"),
]
CONTAMINATED_DOCS = [(320, f"{generate_text(320, 30)} {generate_text('item', 12)}")]


def write_tables(spark, tables_dir, rows):
    corpus_df = documents(spark, rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    labels = [(i, int(i >= 200)) for i, _ in rows if i in range(240)]
    tables = {
        "documents": corpus_df,
        "labels": create_small_df(spark, labels, "doc_id long, toxic int"),
        "benchmark": create_small_df(
            spark, [(1, generate_text("item", 20))], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(f"{tables_dir}/{name}.parquet")
    return corpus_df


def test_each_stage_produces_expected_output(spark, tmp_path):
    rows = (
        CLEAN_DOCS
        + TOXIC_DOCS
        + [(300, ORIGINAL_TEXT)]
        + NEAR_DUPLICATE_DOCS
        + SHARED_PASSAGE_DOCS
        + CONTAMINATED_DOCS
        + make_edge_case_documents()
    )
    corpus_df = write_tables(spark, tmp_path, rows)
    pieces_df = corpus_pipeline.run(spark, str(tmp_path))
    output_dir = Path(pieces_df.inputFiles()[0].removeprefix("file:")).parents[1]

    blank_docs = [(901, ""), (902, " \n\t"), (None, None)]
    changes_by_stage = {
        "toxicity": (TOXIC_DOCS, []),
        "simhash_near_dedup": (
            [*NEAR_DUPLICATE_DOCS, *blank_docs, (903, generate_text("twice", 90))],
            [],
        ),
        "suffix_array_dedup": (
            SHARED_PASSAGE_DOCS,
            [(310, "AB"), (311, f"CD{generate_text(311, 200)}")],
        ),
        "benchmark_decontamination": (CONTAMINATED_DOCS, []),
    }
    expected = collect_multiset(rows)
    for stage, (removed, added) in changes_by_stage.items():
        stage_df = spark.read.parquet(str(output_dir / stage))
        expected = expected - collect_multiset(removed) + collect_multiset(added)
        assert stage_df.dtypes == corpus_df.dtypes
        assert collect_multiset(stage_df, "doc_id", "text") == expected
        assert stage_df.filter(
            "NOT n_chars <=> length(text) OR spans != 'spans'"
        ).isEmpty()
    assert collect_multiset(
        pieces_df.filter("start = 0"), "doc_id"
    ) == collect_multiset(stage_df, "doc_id")


def test_removes_duplicate_passages_over_fifty_words_regardless_of_byte_length(spark):
    over_limit, at_limit = (
        " ".join(f"{c}{i}" for i in range(n)) for c, n in [("é", 51), ("x", 50)]
    )
    assert len(over_limit.encode()) < 400
    unchanged_docs = [
        (4, f"A {at_limit} B"),
        (5, f"C {at_limit} D"),
        (6, None),
        (7, ""),
    ]
    rows = [
        (1, f"A {over_limit} B"),
        (2, f"C\n{over_limit}\nD"),
        (3, over_limit),
        *unchanged_docs,
        *SHARED_PASSAGE_DOCS,
    ]
    corpus_df = documents(spark, rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    deduplicated_df = corpus_pipeline.cut_repeated_passages(spark, corpus_df, "")
    trimmed_docs = [
        (1, "A  B"),
        (2, "C\n\nD"),
        (310, "AB"),
        (311, f"CD{generate_text(311, 200)}"),
    ]
    assert collect_multiset(deduplicated_df, "doc_id", "text") == collect_multiset(
        unchanged_docs + trimmed_docs
    )
    assert deduplicated_df.filter("NOT n_chars <=> length(text)").isEmpty()


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
