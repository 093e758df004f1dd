"""Tests for the predefined corpus queries on the provided tables."""

import re
from hashlib import sha256
from html import unescape
from zlib import crc32

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from labelmend.llm import queries
from labelmend.llm.tokens import Vocabulary
from tests.llm import test_decontamination, test_neighbours, test_repeats, test_simhash
from tests.llm.corpus import collect_multiset, documents


def read(data_dir, table_name, *columns):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]


def encode_texts(vocabulary_name, end_id, texts):
    tokenizer = Tokenizer.from_str(Vocabulary.load(vocabulary_name, end_id).definition)
    return [
        np.uint32([*tokenizer.encode(t, add_special_tokens=False).ids, end_id])
        for t in texts
    ]


@pytest.fixture(scope="module")
def small(tables):
    return tables.replace("sf0.01", "sf0.001")


@pytest.fixture(scope="module")
def texts(small):
    return dict(sorted(read(small, "documents", "doc_id", "text")))


def test_packed_pieces(spark, small, texts):
    expected = [
        (doc_id, start, len(piece := ids[start : start + 2048]), crc32(piece), len(ids))
        for doc_id, ids in zip(
            texts, encode_texts("word_bpe_49k.json", 1, texts.values())
        )
        for start in range(0, len(ids), 2048)
    ]
    actual = queries.packed_pieces(spark, small).collect()
    assert collect_multiset([row[:5] for row in actual]) == collect_multiset(expected)
    assert sum(row.length for row in actual) > 0.97 * 2048 * len(
        {row.sequence_id for row in actual}
    )


def test_coded_tokens(spark, small, texts):
    ids = encode_texts("byte_bpe_50k.json", 2, texts.values())
    expected = zip(
        texts, np.cumsum([0, *map(len, ids)]), map(len, ids), map(crc32, ids)
    )
    assert collect_multiset(
        queries.coded_tokens(spark, small), "*"
    ) == collect_multiset(list(expected))


def test_repeated_passages(spark, small, texts):
    expected = [
        (
            i,
            size := len(texts[i].encode()),
            size - len(kept_bytes),
            num_spans,
            sha256(kept_bytes).hexdigest(),
        )
        for i, num_spans, kept_bytes, _ in test_repeats.brute_force_remove_repeats(
            texts.items(), 400
        )
    ]
    ngram_masks = test_repeats.mask_repeated_word_ngrams(
        [text.encode() for text in texts.values()], 51
    )
    expected = [
        (*row, mask.sum()) for row, mask in zip(expected, ngram_masks, strict=True)
    ]
    assert collect_multiset(
        queries.repeated_passages(spark, small), "*"
    ) == collect_multiset(expected)


def test_repeated_passages_too_short_to_remove_are_reported(spark, tmp_path):
    passage = " ".join(f"é{i}" for i in range(51))
    overlapping_rows = [(1, f"A {passage} B"), (None, f"C {passage} D")]
    other_rows = [(1, "the same id"), (2, None), (3, "twice"), (3, "twice")]
    documents(spark, overlapping_rows + other_rows).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = [
        (
            i,
            len(content := (text or "").encode()),
            0,
            0,
            sha256(content).hexdigest(),
            repeated_bytes,
        )
        for rows, repeated_bytes in [
            (overlapping_rows, len(passage.encode())),
            (other_rows, 0),
        ]
        for i, text in rows
    ]
    assert collect_multiset(
        queries.repeated_passages(spark, str(tmp_path)), "*"
    ) == collect_multiset(expected)


def test_hashed_shards(spark, small, texts):
    expected = [(doc_id, crc32(text.encode())) for doc_id, text in texts.items()]
    assert collect_multiset(
        queries.hashed_shards(spark, small), "doc_id", "text_crc32"
    ) == collect_multiset(expected)


def test_simhash_groups(spark, small, texts):
    fingerprints = {
        doc_id: test_simhash.reference_simhash(text) for doc_id, text in texts.items()
    }
    components = test_simhash.reference_connected_components(fingerprints.values(), 2)
    expected = [
        (
            doc_id,
            f"{value:016x}",
            min(i for i in fingerprints if fingerprints[i] in components[value]),
        )
        for doc_id, value in fingerprints.items()
    ]
    assert collect_multiset(
        queries.simhash_groups(spark, small), "*"
    ) == collect_multiset(expected)


def test_benchmark_overlap(spark, small, texts):
    items = read(small, "benchmark", "item_id", "text")
    expected = []
    for doc_id, text in texts.items():
        num_words, matches, item_ids = test_decontamination.brute_force_matches(
            text, items
        )
        digest = sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest()
        expected.append(
            (doc_id, num_words, len(matches), len(item_ids), digest, bool(matches))
        )
    assert collect_multiset(
        queries.benchmark_overlap(spark, small), "*"
    ) == collect_multiset(expected)


def test_benchmark_overlap_matches_reference_sql(spark, tables):
    with duckdb.connect() as connection:
        for table_name in ("documents", "benchmark"):
            connection.read_parquet(f"{tables}/{table_name}.parquet").create_view(
                table_name
            )
        expected = connection.sql(queries.BENCHMARK_OVERLAP_SQL).fetchall()
    assert collect_multiset(
        queries.benchmark_overlap(spark, tables), "*"
    ) == collect_multiset(expected)


def test_toxicity_scores_on_held_out_labels(spark, tables):
    labels = dict(read(tables, "labels", "doc_id", "toxic"))
    actual = queries.toxicity_scores(spark, tables).collect()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0) for row in actual
    )
    held_out = [row for row in actual if row.held_out and row.doc_id in labels]
    for label, min_recall in ((0, 0.97), (1, 0.7)):
        predictions = [row.predicted for row in held_out if labels[row.doc_id] == label]
        assert predictions.count(label) >= min_recall * len(predictions)


def test_nearest_neighbours_recall(spark, tables):
    data_dir = tables.replace("sf0.01", "sf0.1")
    rows = sorted(read(data_dir, "embeddings", "vec_id", "embedding"))
    vectors = np.array([vector for _, vector in rows])
    query_ids = range(0, len(vectors), 50)
    expected = collect_multiset(
        [
            (q, i)
            for q in query_ids
            for i in test_neighbours.brute_force_neighbours(vectors, q)[0]
        ]
    )
    actual = collect_multiset(
        queries.nearest_neighbours(spark, data_dir), "query_id", "vec_id"
    )
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


def test_page_texts_extracts_article_content(spark, tables):
    data_dir = tables.replace("sf0.01", "sf0.1")
    expected = []
    for page_id, url, html in read(data_dir, "pages", "page_id", "url", "html"):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        lines = (
            " ".join(unescape(re.sub("<[^>]*>", "", block)).split()) for block in blocks
        )
        text = "\n".join(filter(None, lines))
        expected.append((page_id, url, text, len(text)))
    assert len(
        collect_multiset(queries.page_texts(spark, data_dir), "*")
        & collect_multiset(expected)
    ) >= 0.998 * len(expected)
