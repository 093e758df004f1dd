"""Tests that packing assigns every token to exactly one sequence with little padding."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from labelmend.core.frames import create_small_df
from labelmend.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
    shortest_pack_first,
)
from labelmend.llm.queries import load_packing_vocabulary
from tests.llm.corpus import (
    collect_multiset,
    documents,
    make_edge_case_documents,
    generate_text,
)


def pack_sequentially(lengths, capacity):
    packs = []
    for length in sorted(lengths, reverse=True):
        packs.sort()
        if packs and packs[0] + length <= capacity:
            packs[0] += length
        else:
            packs.append(length)
    return sorted(packs)


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 32), st.integers(1, 40)))
def test_shortest_pack_first_matches_sequential_packing(histogram):
    packs = [
        pattern.lengths
        for pattern in shortest_pack_first(histogram, 32)
        for _ in range(pattern.count)
    ]
    assert Counter(length for pack in packs for length in pack) == histogram
    assert sorted(map(sum, packs)) == pack_sequentially(
        Counter(histogram).elements(), 32
    )


def test_sequences_contain_every_token_exactly_once(spark):
    rows = [(i, generate_text(i, i)) for i in range(150)] + [
        (i, "ka lo") for i in range(200, 300)
    ]
    rows += make_edge_case_documents()
    vocabulary = load_packing_vocabulary()
    capacity = 128
    packed_df = pack_pieces(
        split_into_pieces(documents(spark, rows), vocabulary, capacity), capacity
    )

    tokenizer = Tokenizer.from_str(vocabulary.definition)
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        starts = range(0, len(ids), capacity)
        expected += [
            (doc_id, start, len(ids), ids[start : start + capacity].tobytes())
            for start in starts
        ]
    pieces = sorted(packed_df.collect(), key=lambda piece: piece.offset)
    assert collect_multiset(
        [(p.doc_id, p.start, p.doc_tokens, p.ids) for p in pieces]
    ) == collect_multiset(expected)

    buffers = defaultdict(bytes)
    for piece in pieces:
        assert piece.offset * 4 == len(buffers[piece.sequence_id])
        assert piece.length * 4 == len(piece.ids)
        buffers[piece.sequence_id] += piece.ids
    assert sorted(buffers) == list(range(len(buffers)))
    assert sum(map(len, buffers.values())) > 0.99 * len(buffers) * capacity * 4
    sequences = dict(
        assemble_sequences(packed_df, capacity).select("sequence_id", "ids").collect()
    )
    assert sequences == {
        sequence_id: ids.ljust(capacity * 4, b"\0")
        for sequence_id, ids in buffers.items()
    }


def test_packing_is_independent_of_partitioning_and_preserves_extra_columns(spark):
    rows = [(1 + i % 7, i, "salt", -1) for i in range(200)]
    pieces_df = create_small_df(
        spark, rows, "length int, piece int, salt string, offset int"
    )
    first_df, second_df = (
        pack_pieces(pieces_df.repartition(num_partitions), 16)
        for num_partitions in (1, 5)
    )
    assert first_df.columns == ["length", "piece", "salt", "sequence_id", "offset"]
    assert collect_multiset(first_df, "*") == collect_multiset(second_df, "*")


def test_duplicate_pieces_are_spread_across_partitions_and_get_unique_positions(
    spark, configure
):
    configure("spark.sql.adaptive.enabled", False)
    pieces_df = create_small_df(
        spark, [(4, None)] * 120_000, "length long, doc_id long"
    )
    packed_df = pack_pieces(pieces_df, 16)
    actual = packed_df.select("sequence_id", "offset", F.spark_partition_id()).collect()
    assert sorted(row[:2] for row in actual) == [
        (i // 4, i % 4 * 4) for i in range(120_000)
    ]
    assert max(Counter(partition_id for _, _, partition_id in actual).values()) < 70_000


@pytest.mark.parametrize("length", [None, 17])
def test_rejects_invalid_lengths(spark, length):
    with pytest.raises(ValueError, match="length from 1 to 16"):
        pack_pieces(create_small_df(spark, [(length,)], "length long"), 16)


def test_empty_input_returns_no_pieces(spark):
    assert (
        pack_pieces(
            split_into_pieces(documents(spark, []), load_packing_vocabulary())
        ).count()
        == 0
    )
