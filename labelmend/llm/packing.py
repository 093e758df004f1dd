"""Packs tokenized documents into fixed-length sequences by shortest-pack-first histogram packing.

Follows Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021).
The packing plan is computed from the length histogram alone, so its size depends on the sequence
length rather than the corpus size.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from heapq import heappop, heappush
from itertools import groupby
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labelmend.core.frames import collect_at_most, create_small_df
from labelmend.functions.columns import array_literal, named
from labelmend.llm import tables
from labelmend.llm.batches import to_binary_array, map_batches, owners, concat_ranges
from labelmend.llm.lots import chunk_duplicates
from labelmend.llm.tokens import ID_TYPE, Vocabulary, make_batch_encoder

SEQUENCE_LENGTH = 2048

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_RUNS_SCHEMA = "length long, run_first long, run_stop long, first_sequence long, at long, copies long"


class PackingPattern(NamedTuple):
    """A layout of piece ``lengths`` totalling ``used`` tokens, shared by ``count`` sequences."""

    used: int
    lengths: tuple[int, ...]
    count: int


def split_into_pieces(
    documents: DataFrame, vocabulary: Vocabulary, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize documents and split each into pieces of ``capacity`` tokens plus any remainder.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` (little-endian 32-bit). A
    null or empty text yields only the end-of-text token. Every row produces its own pieces, even if
    its id is null or it is a duplicate. Other columns are ignored.
    """
    encode = make_batch_encoder(documents.sparkSession, vocabulary)

    def tokenize_and_split(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, token_ids, doc_offsets in encode(batches):
            doc_lengths = np.diff(doc_offsets)
            piece_counts = -(-doc_lengths // capacity)
            doc_indices = owners(piece_counts)
            starts = concat_ranges(0, piece_counts) * capacity
            piece_offsets = np.append(doc_offsets[doc_indices] + starts, len(token_ids))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": starts,
                    "length": np.diff(piece_offsets),
                    "doc_tokens": doc_lengths[doc_indices],
                    "ids": to_binary_array(token_ids, piece_offsets * ID_TYPE.itemsize),
                }
            )

    return map_batches(
        documents.select(tables.doc_id(), tables.text()),
        tokenize_and_split,
        _PIECES_SCHEMA,
    )


def shortest_pack_first(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Assign lengths in descending order to the shortest packs, opening new packs when none fit.

    Identical packs are tracked as one pattern with a count. Each length adds at most three patterns.
    """
    packs: list[PackingPattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and packs and packs[0].used + length <= capacity:
            shortest = heappop(packs)
            num_assigned = min(shortest.count, remaining)
            heappush(
                packs,
                PackingPattern(
                    shortest.used + length, (*shortest.lengths, length), num_assigned
                ),
            )
            if num_assigned < shortest.count:
                heappush(packs, shortest._replace(count=shortest.count - num_assigned))
            remaining -= num_assigned
        per_pack = capacity // length
        for copies, count in (
            (per_pack, remaining // per_pack),
            (remaining % per_pack, 1),
        ):
            if copies and count:
                heappush(
                    packs, PackingPattern(copies * length, (length,) * copies, count)
                )
    return sorted(packs, reverse=True)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` in that sequence based on its ``length``.

    Sequences are numbered from 0 and filled without gaps. Other columns are passed through and
    break ties between pieces of equal length, so the result does not depend on partitioning.
    Duplicate rows get distinct positions. Existing ``sequence_id`` and ``offset`` columns are
    replaced. A length that is null or outside 1 to ``capacity`` raises an error. Empty input gives
    empty output. Salting spreads skewed lengths and duplicate rows across tasks.
    """
    piece = F.struct(*map(named, pieces.drop("sequence_id", "offset").columns))
    columns = (
        F.col("length").cast("long"),
        F.xxhash64(piece).alias("hash"),
        piece.alias("piece"),
    )
    materialized = tables.materialize_result(pieces.select(*columns), "pieces")
    histogram = _compute_length_histogram(materialized, capacity)
    rank_ranges = create_small_df(
        pieces.sparkSession,
        _iter_rank_ranges(shortest_pack_first(histogram, capacity)),
        _RUNS_SCHEMA,
    )
    salted = _add_salt(materialized, histogram)

    rank_in_bucket = (
        F.row_number().over(Window.partitionBy("length", "salt").orderBy("piece")) - 1
    )
    rank = F.col("part_first") + F.col("within_part")
    # The window already partitions and sorts pieces for a merge join, so only the ranges shuffle.
    assigned = (
        salted.withColumn("within_part", rank_in_bucket)
        .join(
            _rank_ranges_by_salt(salted, rank_ranges).hint("merge"), ["length", "salt"]
        )
        .filter((rank >= F.col("run_first")) & (rank < F.col("run_stop")))
        .withColumn("place", rank - F.col("run_first"))
    )
    return assigned.select(
        "piece.*",
        F.expr("first_sequence + place div copies").alias("sequence_id"),
        (F.col("at") + F.col("place") % F.col("copies") * F.col("length")).alias(
            "offset"
        ),
    )


def assemble_sequences(
    packed: DataFrame, capacity: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, its padded ``ids``, and the ``doc_ids`` and
    ``lengths`` of its pieces in order, from which a trainer builds the attention mask.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padding = F.lit(np.array(pad_id, ID_TYPE).tobytes())
    return sequences.select(
        "sequence_id",
        F.rpad(concatenated_ids, capacity * ID_TYPE.itemsize, padding).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
    )


def _compute_length_histogram(pieces: DataFrame, capacity: int) -> dict[int, int]:
    error_message = f"Every piece must have a length from 1 to {capacity}"
    histogram = dict(
        collect_at_most(pieces.groupBy("length").count(), capacity, error_message)
    )
    if any(length is None or not 1 <= length <= capacity for length in histogram):
        raise ValueError(error_message)
    return histogram


def _add_salt(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add a ``salt`` column identifying the bucket in which each piece is ranked.

    One task ranks each bucket, and one sums the bucket sizes for each length. Splitting ``n``
    pieces into ``sqrt(n)`` buckets keeps both small: 100,000 rows each for ten billion pieces of
    one length.
    """
    lengths = range(max(histogram, default=0) + 1)
    num_buckets = array_literal([isqrt(histogram.get(n, 1)) for n in lengths], "bigint")
    salt = F.pmod(
        F.xxhash64("hash", "lot"), F.get(num_buckets, F.col("length").cast("int"))
    )
    return chunk_duplicates(pieces, F.col("hash")).select(
        "length", salt.alias("salt"), "piece"
    )


def _iter_rank_ranges(patterns: Iterable[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """For each length in each pattern, yield its range of ranks among pieces of that length."""
    next_rank: Counter[int] = Counter()
    first_sequence = 0
    for _, lengths, count in patterns:
        offset = 0
        for length, group in groupby(lengths):
            copies = len(list(group))
            first_rank = next_rank[length]
            next_rank[length] += copies * count
            yield length, first_rank, next_rank[length], first_sequence, offset, copies
            offset += copies * length
        first_sequence += count


def _rank_ranges_by_salt(pieces: DataFrame, rank_ranges: DataFrame) -> DataFrame:
    """Return the first rank of each (length, salt) bucket, joined to the rank ranges it overlaps.

    The broadcast is bounded: at most 3 * capacity patterns, each with at most sqrt(2 * capacity)
    ranges.
    """
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("salt"))
    buckets = pieces.groupBy("length", "salt").count()
    buckets = buckets.withColumns(
        {"part_stop": running_total, "part_first": running_total - F.col("count")}
    )
    overlap = "run_first < part_stop AND part_first < run_stop"
    return buckets.join(F.broadcast(rank_ranges), "length").filter(overlap)
