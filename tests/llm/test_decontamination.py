"""Tests comparing the positional index and benchmark search with brute-force implementations."""

import re
from random import Random

import pytest

from labelmend.core.frames import create_small_df
from labelmend.llm import tables
from labelmend.llm.decontamination import mark_contamination
from labelmend.llm.positional_index import PositionalIndex
from tests.llm.corpus import (
    collect_multiset,
    documents,
    make_edge_case_documents,
    generate_text,
)

BENCHMARK_ITEMS = [
    (1, generate_text("item", 30)),
    (2, generate_text("item", 12)),
    (2, "Only Three É"),
    (3, "la la la la la la la la la la la"),
    (4, generate_text("twice", 15)),
    (5, generate_text("no id", 10)),
    (6, " ".join(generate_text("long", 40_000).split()[-10:])),
    (None, "an item without id"),
    (7, None),
    (8, " ... "),
    (9, "never occurs"),
]


def words(text):
    lowercase_text = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_text)


def brute_force_matches(text, items):
    doc_words = words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in items:
        item_words = words(item_text)
        ngram_size = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[i : i + ngram_size])
            for i in range(len(item_words) - ngram_size + 1)
            if item_words
        }
        for start in range(len(doc_words)):
            if tuple(doc_words[start : start + ngram_size]) in ngrams:
                hit_positions.update(range(start, start + ngram_size))
                item_ids.add(item_id)
    return (
        len(doc_words),
        tuple(sorted(hit_positions)),
        tuple(sorted(item_ids - {None})),
    )


def assert_matches_brute_force(spark, rows, items):
    benchmark_df = create_small_df(spark, items, "item_id long, text string")
    marked_rows = mark_contamination(documents(spark, rows), benchmark_df).collect()
    actual = [
        (r.doc_id, r.n_words, tuple(r.hit_positions), tuple(r.item_ids))
        for r in marked_rows
    ]
    assert collect_multiset(actual) == collect_multiset(
        [(doc_id, *brute_force_matches(text, items)) for doc_id, text in rows]
    )
    assert all(row.document == "document" for row in marked_rows)


def test_hits_match_brute_force_without_python_udfs(spark, written_plans):
    item_words = generate_text("item", 30).split()
    rows = [
        (1, f"... {generate_text(1, 20)} {', '.join(item_words[3:17]).title()}!"),
        (2, " ".join(item_words[:9])),
        (3, " ".join([*item_words[:5], "gap", *item_words[5:10]])),
        (4, " ".join(item_words[:10] * 2)),
        (5, "ONLY_three-É, only three é, an item without id"),
        (6, "la " * 9 + "di " + "la " * 13),
    ]
    assert_matches_brute_force(
        spark, rows + make_edge_case_documents(), BENCHMARK_ITEMS
    )
    assert not re.search("Python|Pandas|Arrow", "".join(written_plans))


@pytest.mark.parametrize(
    "rows, items", [([], BENCHMARK_ITEMS), ([(1, "some text")], [])]
)
def test_empty_corpus_or_benchmark_returns_no_hits(spark, rows, items):
    assert_matches_brute_force(spark, rows, items)


def test_proximity_search_is_exact_without_broadcast_joins(
    spark, tmp_path, monkeypatch, configure
):
    monkeypatch.setattr(tables, "MAX_BROADCAST_BYTES", 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    rng = Random(0)
    tokenized_docs = [rng.choices("abcdefg", k=60) for _ in range(20)]
    phrases = [rng.choices("abcdefg", k=size) for size in (0, 1, 2, 3, 4, 5)]
    corpus_df = documents(spark, enumerate(map(" ".join, tokenized_docs)))
    index = PositionalIndex.build(corpus_df, str(tmp_path / "index"))
    phrases_df = create_small_df(
        spark, enumerate(phrases), "phrase_id long, terms array<string>"
    )
    expected = [
        (phrase_id, doc_id, start)
        for phrase_id, phrase in enumerate(phrases)
        for doc_id, tokens in enumerate(tokenized_docs)
        for start, word in enumerate(tokens)
        if [word] == phrase[:1]
        and all(
            term in tokens[pos - 1 : pos + 2]
            for pos, term in enumerate(phrase[1:], start + 1)
        )
    ]
    matches_df = index.search(phrases_df, slop=1)
    assert collect_multiset(
        matches_df, "phrase_id", "document.doc_id", "start"
    ) == collect_multiset(expected)
