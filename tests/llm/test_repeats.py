"""Tests for suffix sorting and substring deduplication against brute-force implementations."""

import re
import string
from collections import Counter
from itertools import compress, groupby, pairwise
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from labelmend.llm.repeats import remove_repeats
from labelmend.llm.suffix_sort import HASH_BASE, Suffixes
from tests.llm.corpus import (
    collect_multiset,
    documents,
    make_edge_case_documents,
    generate_text,
)


def mask_repeated_word_ngrams(contents, ngram_size):
    """Yield a mask per document marking the bytes in word n-grams that occur more than once."""

    def iter_ngrams(content):
        matches = list(re.finditer(rb"\S+", content))
        words = [match[0] for match in matches]
        for i in range(len(matches) - ngram_size + 1):
            yield b" ".join(words[i : i + ngram_size]), matches[i].start(), matches[
                i + ngram_size - 1
            ].end()

    counts = Counter(
        ngram for content in contents for ngram, _, _ in iter_ngrams(content)
    )
    for content in contents:
        mask = np.zeros(len(content), bool)
        for ngram, start, stop in iter_ngrams(content):
            if counts[ngram] > 1:
                mask[start:stop] = True
        yield mask


def brute_force_remove_repeats(rows, window, ngram_size=None):
    contents = [(text or "").encode() for _, text in rows]
    counts = Counter(
        c[i : i + window] for c in contents for i in range(len(c) - window + 1)
    )
    ngram_masks = mask_repeated_word_ngrams(contents, ngram_size)
    for (doc_id, text), content in zip(rows, contents):
        keep_mask = ~next(ngram_masks) if ngram_size else np.ones(len(content), bool)
        for i in range(len(content) - window + 1):
            if counts[content[i : i + window]] > 1:
                keep_mask[i : i + window] = False
        grouped = groupby(zip(keep_mask, content), lambda pair: pair[0])
        runs = [(is_kept, bytes(b for _, b in run)) for is_kept, run in grouped]
        kept_text = "".join(
            run.decode(errors="ignore") for is_kept, run in runs if is_kept
        )
        num_spans = sum(not is_kept for is_kept, _ in runs)
        yield doc_id, num_spans, bytes(compress(content, keep_mask)), text and kept_text


def assert_matches_brute_force(spark, rows, window, **options):
    deduplicated = remove_repeats(documents(spark, rows), window, **options).collect()
    actual = [
        (row.doc_id, len(row.spans), row.kept_bytes, row.kept_text)
        for row in deduplicated
    ]
    assert collect_multiset(actual) == collect_multiset(
        list(brute_force_remove_repeats(rows, window, options.get("words")))
    )
    assert all(
        row.document == "document" and row["a.b"] == "a.b" for row in deduplicated
    )


# Force hash collisions: all anagrams collide with base 1, and all inputs collide with base 0.
@pytest.mark.parametrize("base", [HASH_BASE, 1, 0])
@settings(max_examples=60, deadline=None, database=None)
@given(
    text=st.lists(st.integers(0, 2), min_size=1, max_size=70).map(bytes),
    depth=st.integers(0, 9),
    group_size=st.integers(1, 70),
)
def test_suffixes_are_sorted_even_if_hashes_collide(base, text, depth, group_size):
    starts = np.arange(len(text))
    suffixes = Suffixes(
        np.frombuffer(text, np.uint8), starts, np.full(len(text), len(text)), depth
    )
    order, lcp = suffixes.sort(starts // group_size, base)
    actual = [(start // group_size, text[start : start + depth]) for start in order]
    assert sorted(order) == list(starts) and actual == sorted(actual)
    expected = [
        len(commonprefix([a, b])) if g == h else -1
        for (g, a), (h, b) in pairwise(actual)
    ]
    assert lcp.tolist() == [-1, *expected]


def test_removes_window_length_repeats_and_keeps_shorter_ones(spark):
    passage = generate_text("passage", 200).encode("ascii", "ignore").decode()
    rows = [
        (1, f"A{passage[:400]}B"),
        (2, f"C{passage[:400]}D"),
        (3, f"E{passage[500:899]}F"),
        (4, f"G{passage[500:899]}H"),
        (5, f"{generate_text(5, 70)} and again {generate_text(5, 70)}"),
        (6, "x" * 401),
        (7, "y" * 400),
        (8, f"é{generate_text(8, 70)}é"),
        (9, f"©{generate_text(8, 70)}è"),
        (10, generate_text("long", 40_000)[14_000:34_000]),
    ]
    assert_matches_brute_force(spark, rows + make_edge_case_documents(), 400)


def test_finds_all_repeats_when_hot_anchors_exceed_group_limit(spark):
    rng = Random(0)

    def random_text():
        return "".join(rng.choices("ab", k=rng.randint(0, 25)))

    rows = [
        (i, f"{random_text()} a common passage {random_text()}") for i in range(120)
    ]
    rows += [(None, "one row that is repeated many times")] * 40
    assert_matches_brute_force(spark, rows, 24, group_limit=16)


def test_finds_duplicates_across_splits_of_hot_anchor(spark):
    rng = Random(1)

    def random_text():
        return "".join(rng.choices(string.ascii_letters, k=6))

    texts = [f"{random_text()} common anchor {random_text()}" for _ in range(150)]
    assert_matches_brute_force(
        spark, list(enumerate(texts + texts[:100])), 24, group_limit=8
    )


def test_periodic_substrings_have_exact_span_boundaries(spark):
    rng = Random(2)

    def random_periodic_text():
        period = "".join(rng.choices("abc", k=rng.randint(1, 9)))
        return (period * 60)[: rng.randint(1, 60)] + rng.choice("abcdef")

    rows = [(i, "".join(random_periodic_text() for _ in range(4))) for i in range(60)]
    assert_matches_brute_force(spark, [*rows, (60, f"<{'-' * 300_000}>")], 24)


def test_removes_repeated_word_ngrams_regardless_of_whitespace(spark):
    words = [f"à{i}" for i in range(160)]
    # Short documents repeat parts of this one at both ends and across its chunk boundaries.
    long_doc_words = [f"{i:04}" for i in range(8000)]
    rows = [
        (1, " ".join(["A", *words[:51], "B"])),
        (2, "\r\n".join(["", *words[:51], ""])),
        (3, " ".join(["C", *words[51:101], "D"])),
        (4, " ".join(["CC", *words[51:101], "DD"])),
        (5, " ".join([*words[101:], "and again", *words[101:]])),
        (6, "a " * 52),
        (7, "b " * 51),
        (8, " " * 399 + "c"),
        (9, " ".join(long_doc_words)),
        *((10, " ".join(long_doc_words[i : i + 51])) for i in (0, 3276, 6554, 7949)),
    ]
    assert_matches_brute_force(spark, rows + make_edge_case_documents(), 400, words=51)


def test_finds_all_frequent_and_periodic_word_ngrams(spark):
    rng = Random(3)

    def join_with_whitespace(words):
        return "".join(word + rng.choice([" ", "\n", "\t", "  "]) for word in words)

    def random_words(max_words):
        return rng.choices(["a", "b", "ab"], k=rng.randint(0, max_words))

    common_words = "one very common run of just nine words here".split()
    rows = [
        (
            i,
            join_with_whitespace(
                [*random_words(6), *common_words[: 7 + i % 3], *random_words(6)]
            ),
        )
        for i in range(120)
    ]
    rows += [
        (
            i,
            join_with_whitespace(
                [*random_words(9), *random_words(4) * 9, *random_words(9)]
            ),
        )
        for i in range(120, 160)
    ]
    rows += [
        (None, join_with_whitespace(["x" * 300 + str(i) for i in range(9)]))
        for _ in range(9)
    ]
    assert_matches_brute_force(spark, rows, 400, words=8, group_limit=16)


def test_empty_input_returns_no_rows(spark):
    assert_matches_brute_force(spark, [], 400)
