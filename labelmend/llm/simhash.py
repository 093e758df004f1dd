"""Detect near-duplicate documents using SimHash and an exact, tiled Hamming distance search.

Fingerprints within ``radius`` bits match on at least one of ``radius + 1`` bit bands (Manku et al.,
2007), so partitioning by band value misses no links. Each task sorts its fingerprints by population
count, splits them into tiles, and compares the tiles pairwise using XOR and popcount. Tile pairs
whose population counts differ by more than the radius are skipped.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from labelmend.core.joins import lookup_join
from labelmend.core.ranking import top_n_per_group
from labelmend.functions.columns import named
from labelmend.llm import tables
from labelmend.llm.batches import map_batches, rebatch_by_group
from labelmend.llm.components import connected_components

SHINGLE_WORDS = 3
HAMMING_RADIUS = 2
SEED = 42
SLICE_SIZE = 16_384

_TILE_SIZE = 256
_VOTES_PER_BATCH = 1 << 15


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash: the bits set in the XXH64 hashes of more than half the text's shingles.

    The text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a text with no words returns zero.
    """
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted_words, strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _VOTES_PER_BATCH].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)), "little")


def compute_fingerprints(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return the ``document`` key and ``fingerprint`` (as a signed long) for each row."""

    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = (
                fingerprint(text.as_py(), shingle_words) for text in batch["text"]
            )
            signed = np.fromiter(fingerprints, np.uint64).view(np.int64)
            yield pa.record_batch(
                {"document": batch["document"], "fingerprint": signed}
            )

    keyed_df = documents.select(
        tables.document_key().alias("document"),
        tables.text().cast("binary").alias("text"),
    )
    return map_batches(
        keyed_df,
        fingerprint_batches,
        f"document {tables.DOCUMENT_KEY_TYPE}, fingerprint long",
    )


def find_near_duplicate_links(
    distinct_df: DataFrame,
    materialize: tables.Materializer,
    radius: int = HAMMING_RADIUS,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Return edges ``a``, ``b`` with the same connected components as all pairs within ``radius``.

    Distinct ``fingerprint`` values that share a band value form a bucket. A bucket larger than
    ``slice_size`` is split into slices, and each pair of slices becomes a work unit.
    """
    if not 0 <= radius < 64:
        raise ValueError("The radius must be from 0 to 63 bits")
    band_bounds = [64 * band // (radius + 1) for band in range(radius + 2)]
    bucket_keys = F.array(*(_bucket(low, high) for low, high in pairwise(band_bounds)))
    banded_df = distinct_df.select(
        "fingerprint", F.explode(bucket_keys).alias("bucket")
    )
    bucket_sizes_df = materialize(
        banded_df.groupBy("bucket").count().filter("count > 1")
    )
    num_slices = F.ceil(F.col("count") / slice_size)
    slice_id = F.pmod(F.xxhash64("fingerprint"), num_slices)
    other_slice_ids = F.when(
        num_slices > 1, F.array_remove(F.sequence(F.lit(0), num_slices - 1), slice_id)
    )
    slice_pairs_df = lookup_join(
        banded_df, bucket_sizes_df, "bucket", "inner"
    ).withColumn("other", F.explode_outer(other_slice_ids))
    unit_id = F.least(slice_id, "other") * num_slices + F.greatest(slice_id, "other")
    units_df = slice_pairs_df.select("bucket", unit_id.alias("unit"), "fingerprint")
    partitioned_df = units_df.repartition("bucket", "unit").sortWithinPartitions(
        "bucket", "unit"
    )
    return map_batches(partitioned_df, partial(_link_units, radius), "a long, b long")


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Return the ``document`` key, ``fingerprint``, ``component_id`` and ``is_first`` for each row.

    A component is a set of documents transitively linked by close fingerprints. Its id is its
    smallest ``doc_id``, or null if all its ids are null, and ``is_first`` flags that document; ties
    are broken by text hash. Null texts and texts without words have fingerprint zero and are linked
    as usual. Duplicate rows are all returned, and rows sharing an id are linked only by their
    texts. Other columns are ignored.
    """
    with tables.workspace(documents.sparkSession) as materialize:
        fingerprints_df = materialize(compute_fingerprints(documents, shingle_words))
        nulls_last_key = F.struct(
            F.col("document.doc_id").isNull().alias("lacks_id"), "document"
        )
        distinct_df = materialize(
            fingerprints_df.groupBy("fingerprint").agg(
                F.min(nulls_last_key).alias("first")
            )
        )
        roots_df = connected_components(
            find_near_duplicate_links(distinct_df, materialize, radius, slice_size),
            materialize,
        )
        with_root_df = distinct_df.join(
            roots_df, F.col("fingerprint") == F.col("node"), "left"
        ).drop("node")
        with_root_df = materialize(
            with_root_df.withColumn("root", F.coalesce("root", "fingerprint"))
        )
        canonical_df = materialize(
            with_root_df.groupBy("root").agg(F.min("first")["document"].alias("first"))
        )
        groups_df = materialize(
            lookup_join(with_root_df.drop("first"), canonical_df, "root").drop("root")
        )
        result_df = lookup_join(fingerprints_df, groups_df, "fingerprint").select(
            "document",
            "fingerprint",
            F.col("first.doc_id").alias("component_id"),
            (F.col("document") == F.col("first")).alias("is_first"),
        )
        return tables.materialize_result(result_df, "near-duplicates")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
) -> DataFrame:
    """Return the row with the smallest ``doc_id`` in each near-duplicate group, unchanged.

    Ties between rows with the same id and text are broken by a hash of the other columns.
    """
    key_col, rank_col = (
        tables.unique_column_name(documents, name) for name in ("document", "rank")
    )
    canonical_df = group_near_duplicates(documents, shingle_words, radius).filter(
        "is_first"
    )
    tiebreaker = F.xxhash64(
        F.to_json(F.struct(*map(named, documents.drop("text").columns)))
    )
    deduplicated_df = top_n_per_group(
        documents.withColumn(key_col, tables.document_key()),
        [key_col],
        [tiebreaker],
        1,
        rank_col,
    )
    canonical_keys_df = canonical_df.select(F.col("document").alias(key_col)).distinct()
    return deduplicated_df.join(canonical_keys_df, key_col, "semi").drop(
        key_col, rank_col
    )


def _bucket(low: int, high: int) -> Column:
    """Hash the fingerprint bits in ``[low, high)`` and the band's position into a bucket key."""
    band_bits = F.shiftrightunsigned(
        F.shiftleft("fingerprint", 64 - high), 64 - high + low
    )
    return F.xxhash64(band_bits, F.lit(low))


def _link_units(
    radius: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield at most one edge per fingerprint and batch, to the smallest one connected to it."""
    for batch, unit_ids in rebatch_by_group(batches, ("bucket", "unit")):
        fingerprints = batch["fingerprint"].to_numpy()
        distinct, node_ids = np.unique(fingerprints, return_inverse=True)
        roots = np.arange(len(distinct))
        for a, b in find_close_pairs(fingerprints.view(np.uint64), unit_ids, radius):
            roots = _union_roots(roots, node_ids[a], node_ids[b])
        edges = pa.record_batch({"a": distinct, "b": distinct[roots]})
        yield edges.filter(roots != np.arange(len(roots)))


def find_close_pairs(
    fingerprints: np.ndarray, unit_ids: np.ndarray, radius: int, tile: int = _TILE_SIZE
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of fingerprint pairs within ``radius`` bits, one tile pair at a time.

    All such pairs within a work unit are found. Small units share a tile, which may add pairs
    across units but never false positives.
    """
    sort_keys = unit_ids * 128 + np.bitwise_count(fingerprints)
    order = np.argsort(sort_keys)
    fingerprints = fingerprints[order]
    sort_keys = sort_keys[order]
    for row_start in range(0, len(fingerprints), tile):
        row_tile = fingerprints[row_start : row_start + tile, None]
        search_stop = sort_keys.searchsorted(
            sort_keys[row_start + len(row_tile) - 1] + radius, "right"
        )
        for col_start in range(row_start, search_stop, tile):
            col_tile = fingerprints[col_start : min(col_start + tile, search_stop)]
            is_close = np.bitwise_count(row_tile ^ col_tile) <= radius
            a, b = np.divmod(np.flatnonzero(is_close), len(col_tile))
            yield order[row_start + a], order[col_start + b]


def _union_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return each node's union-find root after merging every pair ``a[i]``, ``b[i]``."""
    while (roots_differ := roots[a] != roots[b]).any():
        a = roots[a[roots_differ]]
        b = roots[b[roots_differ]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
