"""Tests for SimHash fingerprints, near-duplicate edges and components against brute force."""

import re
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64

from labelmend.core.frames import create_small_df
from labelmend.llm import simhash
from labelmend.llm.components import connected_components
from labelmend.llm.tables import workspace
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    collect_multiset,
    documents,
    make_edge_case_documents,
    generate_text,
)


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1)) if words
    ]
    hashes = [xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(fingerprints, radius):
    components = []
    for value in set(fingerprints):
        adjacent = [
            c
            for c in components
            if any(((value ^ v) % 2**64).bit_count() <= radius for v in c)
        ]
        components = [c for c in components if c not in adjacent] + [
            {value}.union(*adjacent)
        ]
    return {value: component for component in components for value in component}


def generate_random_walks(seed, count, bits=64):
    """Yield signed 64-bit values, most within a small Hamming distance of the previous one."""
    rng, value = Random(seed), 0
    for _ in range(count):
        for _ in range(rng.choice((1, 1, 1, 2, 2, 2, 2, 3, 30))):
            value ^= 1 << rng.randrange(bits)
        yield value - (value >> 63 << 64)


@settings(deadline=None, database=None)
@given(st.text("aBÉ \t\n\x0b\x0c\r\x1c\x85\xa0"))
def test_fingerprint_matches_reference(text):
    assert simhash.fingerprint(text.encode()) == reference_simhash(text)


def test_bit_counts_do_not_overflow_on_long_text():
    assert simhash.fingerprint(b"a " * 70_000) == reference_simhash("a a a")


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_tile_pruning_misses_no_close_pairs(radius):
    fingerprints = np.array(list(generate_random_walks(1, 300))).view(np.uint64)
    tile_results = list(
        simhash.find_close_pairs(fingerprints, np.zeros(300, np.int64), radius, tile=10)
    )
    actual = {frozenset(pair) for a, b in tile_results for pair in zip(a, b)}
    is_close = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius
    assert actual == set(map(frozenset, np.argwhere(is_close)))
    assert len(tile_results) < 30 * 31 / 2


def test_components_are_exact_with_sliced_buckets_and_long_chains(spark):
    fingerprints = {
        *generate_random_walks(2, 300),
        *generate_random_walks(3, 200, bits=21),
    }
    distinct_df = create_small_df(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    with workspace(spark) as materialize:
        edges_df = simhash.find_near_duplicate_links(
            distinct_df, materialize, radius=2, slice_size=40
        )
        actual = dict(connected_components(edges_df, materialize).collect())
    components = reference_connected_components(fingerprints, 2)
    assert actual == {
        value: min(component)
        for value, component in components.items()
        if value != min(component)
    }


def test_groups_near_duplicates_and_keeps_one_row_per_component(spark):
    words = generate_text("base", 900).split()
    rows = [(i, " ".join(["new"] * i + words[i:])) for i in range(12)]
    rows += [(i, generate_text(i % 15, 40)) for i in range(20, 60)]
    rows += [(None, generate_text(3, 40)), *make_edge_case_documents()]
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    components = reference_connected_components([value for _, value in fingerprints], 2)
    min_doc_ids = {
        value: min(
            (i for i, other in fingerprints if other in component and i is not None),
            default=None,
        )
        for value, component in components.items()
    }
    grouped = simhash.group_near_duplicates(documents(spark, rows)).collect()
    actual = [
        (row.document.doc_id, row.fingerprint % 2**64, row.component_id)
        for row in grouped
    ]
    assert collect_multiset(actual) == collect_multiset(
        [(i, value, min_doc_ids[value]) for i, value in fingerprints]
    )

    deduplicated = simhash.drop_near_duplicates(documents(spark, rows)).collect()
    expected_ids = [
        (min_doc_ids[value],) for value in set(map(min, components.values()))
    ]
    assert collect_multiset(
        [(row.doc_id,) for row in deduplicated]
    ) == collect_multiset(expected_ids)
    assert all(
        row[:2] in rows and list(row[2:]) == CONFLICTING_COLUMNS for row in deduplicated
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).count() == 0
