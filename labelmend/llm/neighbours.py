"""Approximate nearest neighbour search by cosine similarity, using a random-projection forest.

The forest is fitted to a bounded sample and broadcast. Every row is assigned to one leaf per tree.
Each query probes its best leaves from the forest's priority queue, Spark co-partitions queries and
rows by forest region, and the candidates in those leaves are reranked by exact cosine similarity.

The number of probes a query needs depends on the data, so it is calibrated when the index is built:
a brute-force search finds the exact neighbours of sample rows, and the probe count is increased
until it reaches the target recall.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelmend.core.joins import lookup_join
from labelmend.core.ranking import top_n_per_group
from labelmend.llm import tables
from labelmend.llm.batches import (
    owners,
    concat_ranges,
    find_run_starts,
    rebatch_by_group,
)
from labelmend.llm.projection_forest import ProjectionForest
from labelmend.llm.sampling import hash_sample

_MATCH_SCHEMA = "query_id long, vec_id long, score double"
_VISITS_SCHEMA = "visits array<struct<region: long, leaves: array<short>>>"
_CELL_KEY = ("region", "rows_block", "queries_block")
_QUERIES_PER_BATCH = 64
_PAIRS_PER_BATCH = 4096
_PARTS_PER_MERGE = 512
_ROUNDING_TOLERANCE = 1e-12
_EXPANSION_FACTOR = 8


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building and searching the index.

    ``sample_rows`` caps the sample used to fit the splits; ``test_rows`` of those measure recall.
    A search shuffles each row once per group of ``grove_trees`` trees. Smaller groups shuffle more
    data, but reach the same recall with fewer probes. A task holds about ``block_rows`` rows and as
    many queries from one region; larger regions are split into blocks.
    """

    neighbours: int = 5
    recall: float = 0.97
    trees: int = 8
    grove_trees: int = 4
    leaf_rows: int = 128
    sample_rows: int = 8192
    test_rows: int = 200
    block_rows: int = 8192


class _ScoredPairs(NamedTuple):
    query_id: np.ndarray = np.empty(0, np.int64)
    vec_id: np.ndarray = np.empty(0, np.int64)
    score: np.ndarray = np.empty(0)


class _Vectors(NamedTuple):
    ids: np.ndarray
    values: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, ids: pa.Array, values: np.ndarray) -> _Vectors:
        matrix = values.reshape(len(ids), -1).astype(np.float64)
        return cls(ids.to_numpy(), matrix, np.sqrt((matrix * matrix).sum(axis=1)))

    @classmethod
    def of_rows(cls, batch: pa.RecordBatch) -> _Vectors:
        return cls.of(batch["vec_id"], batch["embedding"].flatten().to_numpy())

    def units(self) -> np.ndarray:
        return self.values / self.norms[:, None]

    def some(self, indices: np.ndarray | slice) -> _Vectors:
        return _Vectors(self.ids[indices], self.values[indices], self.norms[indices])


@dataclass(frozen=True)
class NeighbourIndex:
    """Indexed ``rows`` with their leaves; ``recall`` was measured at ``probes`` leaves per query."""

    rows: DataFrame
    forest: ProjectionForest
    probes: int
    recall: float
    settings: IndexSettings

    @classmethod
    def build(
        cls, embeddings: DataFrame, settings: IndexSettings | None = None
    ) -> NeighbourIndex:
        """Index every valid ``vec_id`` and ``embedding``. Other columns are ignored.

        Rows are dropped if the id or vector is null, if the vector is zero or has a null or
        non-finite component, or if its dimension is not the most common one. Any number of rows may
        have the same vector.
        """
        settings = settings or IndexSettings()
        valid_df = _filter_valid_embeddings(embeddings)
        dimension_counts = valid_df.groupBy(F.size("embedding").alias("length")).count()
        dimensions, _ = dimension_counts.orderBy(F.desc("count"), "length").first() or (
            1,
            0,
        )
        same_dimension_df = valid_df.filter(F.size("embedding") == dimensions)
        with tables.workspace(embeddings.sparkSession) as materialize:
            rows = materialize(
                _collapse_duplicate_vectors(
                    same_dimension_df, settings.neighbours, materialize
                )
            )
            sample = _Vectors.of(pa.array([0]), np.ones(1))
            if row_count := rows.count():
                sample_df = hash_sample(
                    rows, F.xxhash64(*rows.columns), settings.sample_rows, row_count
                )
                sample = _Vectors.of_rows(
                    pa.concat_batches(sample_df.toArrow().to_batches())
                )
            depth = max(1, (row_count // settings.leaf_rows).bit_length())
            forest = ProjectionForest.fit(
                sample.units(), settings.trees, depth, settings.grove_trees
            )
            indexed_df = tables.materialize_result(
                rows.mapInArrow(
                    partial(_assign_leaves, forest), _schema_with_visits(rows)
                ),
                "forest",
            )
        test_queries = sample.some(slice(settings.test_rows))
        return cls(
            indexed_df,
            forest,
            *_calibrate_probes(forest, indexed_df, test_queries, settings),
            settings,
        )

    def search(self, queries: DataFrame) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and cosine ``score`` of the nearest rows found.

        Queries with too few candidates are retried with more probes, up to every leaf. Ties go to
        the smaller id. Matches are deduplicated by id, keeping the best score, and a query never
        matches its own id. Invalid queries or an empty index produce no results.
        """
        num_trees, depth, dimensions = self.forest.directions.shape
        pending = _filter_valid_embeddings(queries).filter(
            F.size("embedding") == dimensions
        )
        with tables.workspace(queries.sparkSession) as materialize:
            probes = self.probes
            matches = materialize(self._visit(pending, probes, materialize))
            while probes < num_trees << depth:
                completed = matches.filter(F.col("rank") == self.settings.neighbours)
                pending = pending.join(
                    completed.selectExpr("query_id AS vec_id"), "vec_id", "anti"
                )
                if pending.isEmpty():
                    break
                probes *= _EXPANSION_FACTOR
                new_matches = self._visit(pending, probes, materialize)
                matches = materialize(
                    _rank_neighbours(
                        matches.union(new_matches), self.settings.neighbours
                    )
                )
            return tables.materialize_result(matches, "neighbours")

    def _visit(
        self, queries: DataFrame, probes: int, materialize: tables.Materializer
    ) -> DataFrame:
        probed = materialize(
            queries.mapInArrow(
                partial(_probe_leaves, self.forest, probes),
                _schema_with_visits(queries),
            )
        )
        block_size = self.settings.block_rows
        block_counts = _blocks(self.rows, "rows", block_size).join(
            _blocks(probed, "queries", block_size), "region"
        )
        block_counts = materialize(block_counts)
        row_cells = _assign_cells(self.rows, block_counts, "rows", "queries")
        cells = row_cells.union(_assign_cells(probed, block_counts, "queries", "rows"))
        grouped = cells.repartition(*_CELL_KEY).sortWithinPartitions(*_CELL_KEY)
        matches = grouped.mapInArrow(
            partial(_rerank, self.settings.neighbours), _MATCH_SCHEMA
        )
        return _rank_neighbours(matches, self.settings.neighbours)


def _schema_with_visits(df: DataFrame) -> str:
    return f"{df.schema.toDDL()}, {_VISITS_SCHEMA}"


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    squared_norm = F.aggregate(
        "embedding", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    rows = embeddings.select(F.col("vec_id").cast("long"), "embedding").dropna(
        subset="vec_id"
    )
    return rows.filter(F.abs(F.log(squared_norm)) < float("inf"))


def _collapse_duplicate_vectors(
    rows: DataFrame, neighbours: int, materialize: tables.Materializer
) -> DataFrame:
    """Keep only the smallest ids of each heavily duplicated vector; search results are unaffected.

    Duplicates tie for every query and ties go to the smaller id, so only the first ``neighbours``
    can be returned, or one more if the query is among them. Infrequent vectors are not shuffled.
    """
    hashed = rows.withColumn("hash", F.xxhash64("embedding"))
    hot_hashes = materialize(
        hashed.groupBy("hash").count().filter(F.col("count") > neighbours + 1)
    )
    with_counts = lookup_join(hashed, hot_hashes, "hash", row_id="vec_id")
    duplicates = with_counts.filter("count IS NOT NULL").select(rows.columns).distinct()
    representatives = top_n_per_group(
        duplicates, ["embedding"], ["vec_id"], neighbours + 1, "copy"
    ).drop("copy")
    return (
        with_counts.filter("count IS NULL")
        .select(rows.columns)
        .unionByName(representatives)
    )


def _with_visits(
    batch: pa.RecordBatch, forest: ProjectionForest, leaves: np.ndarray
) -> pa.RecordBatch:
    """Append a ``visits`` column holding each vector's row of ``leaves``, grouped by region."""
    regions, local_ids = forest.locate(leaves)
    order = np.lexsort((local_ids, regions))
    regions, local_ids = (
        np.take_along_axis(array, order, 1).ravel() for array in (regions, local_ids)
    )
    vector_indices = np.arange(leaves.size) // leaves.shape[1]
    run_starts = find_run_starts(vector_indices, regions)
    leaf_lists = pa.ListArray.from_arrays(
        np.append(run_starts, leaves.size), local_ids.astype(np.int16)
    )
    visits = pa.StructArray.from_arrays(
        [regions[run_starts], leaf_lists], ["region", "leaves"]
    )
    offsets = vector_indices[run_starts].searchsorted(np.arange(len(batch) + 1))
    return batch.append_column("visits", pa.ListArray.from_arrays(offsets, visits))


def _assign_leaves(
    forest: ProjectionForest, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield _with_visits(
            batch, forest, forest.leaves(_Vectors.of_rows(batch).units())
        )


def _probe_leaves(
    forest: ProjectionForest, probes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _QUERIES_PER_BATCH):
            query_batch = batch.slice(start, _QUERIES_PER_BATCH)
            probe_sequences = map(forest.search, _Vectors.of_rows(query_batch).units())
            leaves = np.array(
                [list(islice(sequence, probes)) for sequence in probe_sequences]
            )
            yield _with_visits(query_batch, forest, leaves)


def _calibrate_probes(
    forest: ProjectionForest,
    rows: DataFrame,
    test_queries: _Vectors,
    settings: IndexSettings,
) -> tuple[int, float]:
    """Return the smallest probe count (at least one per tree) that reaches the target recall on the
    test queries, and the recall it achieves."""
    neighbour_leaves = _find_exact_neighbours(
        forest, rows, test_queries, settings.neighbours
    )
    max_probes = settings.trees
    while neighbour_leaves:
        probe_counts = [
            count
            for query_id, vector in zip(
                test_queries.ids.tolist(), test_queries.units(), strict=True
            )
            for count in _count_required_probes(
                islice(forest.search(vector), max_probes), neighbour_leaves[query_id]
            )
        ]
        required_probes = np.quantile(
            probe_counts, settings.recall, method="inverted_cdf"
        )
        if required_probes <= max_probes:
            probes = max(int(required_probes), settings.trees)
            return probes, float(np.mean(np.less_equal(probe_counts, probes)))
        max_probes *= _EXPANSION_FACTOR
    return max_probes, 1.0


def _find_exact_neighbours(
    forest: ProjectionForest, rows: DataFrame, test_queries: _Vectors, neighbours: int
) -> dict[int, list[set[int]]]:
    """Map each test query id to the leaf sets of its exact nearest neighbours."""

    def brute_force_search(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        top_k = _ScoredPairs()
        for batch in batches:
            top_k = _merge_top_k(
                [
                    top_k,
                    *_find_nearest_pairs(
                        test_queries, _Vectors.of_rows(batch), neighbours
                    ),
                ],
                neighbours,
            )
        yield pa.record_batch(top_k._asdict())

    ground_truth = F.broadcast(
        _rank_neighbours(
            rows.drop("visits").mapInArrow(brute_force_search, _MATCH_SCHEMA),
            neighbours,
        )
    )
    neighbour_embeddings = (
        rows.join(ground_truth, "vec_id")
        .groupBy("query_id", "vec_id")
        .agg(F.min("embedding"))
    )
    neighbour_leaves = defaultdict(list)
    for query_id, vec_id, embedding in neighbour_embeddings.collect():
        neighbour = _Vectors.of(pa.array([vec_id]), np.array(embedding))
        neighbour_leaves[query_id].append(
            set(forest.leaves(neighbour.units())[0].tolist())
        )
    return neighbour_leaves


def _count_required_probes(
    probe_sequence: Iterable[int], leaf_sets: list[set[int]]
) -> list[float]:
    """Return the number of probes needed to hit each leaf set, or infinity if it is never hit."""
    probe_counts: list[float] = []
    for count, leaf in enumerate(probe_sequence, start=1):
        probe_counts += [count for leaf_set in leaf_sets if leaf in leaf_set]
        if not (
            leaf_sets := [leaf_set for leaf_set in leaf_sets if leaf not in leaf_set]
        ):
            break
    return probe_counts + [np.inf] * len(leaf_sets)


def _blocks(df: DataFrame, output_col: str, block_size: int) -> DataFrame:
    """Count the blocks of ``block_size`` vectors needed per region for one side of the join."""
    regions = df.select(F.explode("visits.region").alias("region"))
    return regions.groupBy("region").agg(
        F.ceil(F.count("*") / block_size).alias(output_col)
    )


def _assign_cells(
    df: DataFrame, block_counts: DataFrame, side: str, other_side: str
) -> DataFrame:
    """Hash each vector to one block per region and replicate it across the other side's blocks."""
    visits = df.select("vec_id", "embedding", F.inline("visits"))
    with_counts = lookup_join(visits, block_counts, "region", "inner", "vec_id")
    assigned = with_counts.withColumn(
        f"{side}_block", F.pmod(F.xxhash64("vec_id", "embedding"), side)
    )
    assigned = assigned.withColumn(
        f"{other_side}_block", F.explode(F.sequence(F.lit(0), F.col(other_side) - 1))
    )
    is_query = F.lit(side == "queries").alias("is_query")
    return assigned.select(*_CELL_KEY, is_query, "vec_id", "embedding", "leaves")


def _rerank(
    neighbours: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, cell_ids in rebatch_by_group(batches, _CELL_KEY):
        candidates = (
            pairs
            for group in _group_by_leaf(batch, cell_ids)
            for pairs in _find_nearest_pairs(*group, neighbours)
        )
        top_k = _ScoredPairs()
        for parts in batched(candidates, _PARTS_PER_MERGE):
            top_k = _merge_top_k([top_k, *parts], neighbours)
        yield pa.record_batch(top_k._asdict())


def _group_by_leaf(
    batch: pa.RecordBatch, cell_ids: np.ndarray
) -> Iterator[tuple[_Vectors, _Vectors]]:
    """Yield the queries and the indexed rows for each probed leaf in each cell."""
    vectors = _Vectors.of_rows(batch)
    is_query = batch["is_query"].to_numpy(zero_copy_only=False)
    vector_indices = owners(batch["leaves"].value_lengths().to_numpy())
    leaf_ids = batch["leaves"].flatten().to_numpy()
    order = np.lexsort((leaf_ids, cell_ids[vector_indices]))
    vector_indices = vector_indices[order]
    leaf_ids = leaf_ids[order]
    for members in np.split(
        vector_indices, find_run_starts(cell_ids[vector_indices], leaf_ids)[1:]
    ):
        if (query_mask := is_query[members]).any():
            yield vectors.some(members[query_mask]), vectors.some(members[~query_mask])


def _find_nearest_pairs(
    queries: _Vectors, rows: _Vectors, neighbours: int
) -> Iterator[_ScoredPairs]:
    """Yield scored candidate pairs that include each query's nearest rows.

    A matrix product selects the candidates. Their scores are then recomputed pair by pair, so that
    identical vectors get exactly equal scores regardless of batching.
    """
    num_candidates = min(
        len(rows.ids), neighbours + len(rows.ids) - len(np.unique(rows.ids))
    )
    for query_start in range(
        0, len(queries.ids) if num_candidates else 0, _QUERIES_PER_BATCH
    ):
        query_batch = queries.some(slice(query_start, query_start + _QUERIES_PER_BATCH))
        approx_scores = query_batch.units() @ rows.values.T / rows.norms
        approx_scores[query_batch.ids[:, None] == rows.ids] = -np.inf
        thresholds = np.partition(approx_scores, -num_candidates, axis=1)[
            :, -num_candidates, None
        ]
        pairs = np.argwhere(approx_scores > thresholds - _ROUNDING_TOLERANCE)
        parts = []
        for pair_start in range(0, len(pairs), _PAIRS_PER_BATCH):
            query_indices, row_indices = pairs[
                pair_start : pair_start + _PAIRS_PER_BATCH
            ].T
            a = query_batch.some(query_indices)
            b = rows.some(row_indices)
            dot_products = (a.values * b.values).sum(axis=1)
            parts.append(_ScoredPairs(a.ids, b.ids, dot_products / (a.norms * b.norms)))
        yield parts[0] if len(parts) == 1 else _merge_top_k(parts, neighbours)


def _merge_top_k(parts: list[_ScoredPairs], neighbours: int) -> _ScoredPairs:
    """Merge partial results, keeping the top ``neighbours`` distinct rows per query."""
    query_ids, vec_ids, scores = map(
        np.concatenate, zip(_ScoredPairs(), *parts, strict=True)
    )
    order = np.lexsort((-scores, vec_ids, query_ids))
    order = order[find_run_starts(query_ids[order], vec_ids[order])]
    order = order[np.lexsort((-scores[order], query_ids[order]))]
    order = order[
        concat_ranges(0, np.diff(find_run_starts(query_ids[order]), append=len(order)))
        < neighbours
    ]
    return _ScoredPairs(query_ids[order], vec_ids[order], scores[order])


def _rank_neighbours(matches: DataFrame, neighbours: int) -> DataFrame:
    pairs = matches.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    top_k = top_n_per_group(
        pairs, ["query_id"], [F.desc("score"), "vec_id"], neighbours, "rank"
    )
    return top_k.select("query_id", "rank", "vec_id", "score")
