"""Tests for projection forest search order and index recall against brute-force search."""

from itertools import islice

import numpy as np
import pytest

from labelmend.core.frames import create_small_df
from labelmend.llm.neighbours import IndexSettings, NeighbourIndex
from labelmend.llm.projection_forest import ProjectionForest

SCHEMA = "vec_id long, embedding array<float>, leaves string, score string"


def embeddings(spark, rows):
    return create_small_df(spark, [(*row, "leaves", "score") for row in rows], SCHEMA)


def brute_force_neighbours(vectors, query_id, k=5):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scores = (unit_vectors * unit_vectors[query_id]).sum(axis=1)
    return [i for i in np.argsort(-scores, kind="stable") if i != query_id][:k], scores


@pytest.mark.parametrize("dimensions, depth", [(8, 3), (2, 7)])
def test_search_visits_query_leaves_first_and_each_leaf_once(dimensions, depth):
    sample = np.random.default_rng(0).normal(size=(200, dimensions))
    forest = ProjectionForest.fit(sample, trees=3, depth=depth)
    for vector, query_leaves in zip(sample[:20], forest.leaves(sample)):
        visited = list(forest.search(vector))
        assert sorted(visited[:3]) == query_leaves.tolist()
        assert sorted(visited) == list(range(3 << depth))


@pytest.mark.parametrize("dimensions, depth", [(16, 3), (16, 11), (3, 11)])
def test_vector_maps_to_one_region_per_tree_group(dimensions, depth):
    sample = np.random.default_rng(0).normal(size=(500, dimensions))
    forest = ProjectionForest.fit(sample, trees=6, depth=depth, grove_trees=3)
    regions, _ = forest.locate(forest.leaves(sample))
    assert {len(set(vector_regions)) for vector_regions in regions.tolist()} == {2}
    assert len(set(zip(*forest.locate(np.arange(6 << depth))))) == 6 << depth


@pytest.mark.parametrize("block_rows", [50, 8192])
def test_search_returns_nearest_rows_in_probed_leaves(spark, block_rows):
    vectors = (
        np.random.default_rng(2).normal(size=(900, 12)).astype(np.float32).astype(float)
    )
    df = embeddings(spark, list(enumerate(vectors.tolist())))
    settings = IndexSettings(recall=0.8, leaf_rows=4, block_rows=block_rows)
    index = NeighbourIndex.build(df, settings)
    actual = (
        index.search(df.filter("vec_id < 120")).orderBy("query_id", "rank").collect()
    )

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = []
    leaf_ids = index.forest.leaves(unit_vectors)
    for query_id in range(120):
        visited = list(
            islice(index.forest.search(unit_vectors[query_id]), index.probes)
        )
        is_candidate = np.isin(leaf_ids, visited).any(axis=1)
        ranked_ids, _ = brute_force_neighbours(vectors, query_id, len(vectors))
        expected += [
            (query_id, vec_id) for vec_id in ranked_ids if is_candidate[vec_id]
        ][:5]
    assert [(row.query_id, row.vec_id) for row in actual] == expected


def test_index_keeps_only_duplicate_vectors_that_can_reach_top_k(spark):
    rows = [(i // 2, [1.0, 2.0]) for i in range(400)] + [(150, [2.0, 1.0])]
    index = NeighbourIndex.build(embeddings(spark, rows))
    queries_df = embeddings(
        spark, [(2, [1.0, 2.0]), (199, [1.0, 2.0]), (500, [2.0, 1.0])]
    )
    actual = index.search(queries_df).orderBy("query_id", "rank").collect()
    assert [row.vec_id for row in actual] == [0, 1, 3, 4, 5] + [0, 1, 2, 3, 4] + [
        150,
        0,
        1,
        2,
        3,
    ]
    assert index.rows.count() == 7


def test_recall_scores_and_tie_breaking_with_skew_and_invalid_rows(spark):
    vectors = (
        np.random.default_rng(1)
        .normal(size=(1500, 16))
        .astype(np.float32)
        .astype(float)
    )
    vectors[1000:] = vectors[1000]
    valid = vectors[0].tolist()
    corrupted = ([bad_value, *valid[1:]] for bad_value in (None, np.nan, np.inf))
    invalid = [None, [0.0] * 16, [], valid[:3], *corrupted]
    rows = [*enumerate(vectors.tolist()), (1001, vectors[1000].tolist()), (None, valid)]
    df = embeddings(
        spark, rows + [(2000 + 10 * i, vector) for i, vector in enumerate(invalid)]
    )
    settings = IndexSettings(leaf_rows=16, sample_rows=500, block_rows=128)
    index = NeighbourIndex.build(df, settings)
    actual = (
        index.search(df.filter("vec_id % 10 = 0")).orderBy("query_id", "rank").collect()
    )

    assert index.probes < 0.25 * (8 << 7)
    assert [row[:2] for row in actual] == [
        (q, n) for q in range(0, 1500, 10) for n in range(1, 6)
    ]
    recalls = []
    for query_id in range(0, 1500, 10):
        neighbours = [row for row in actual if row.query_id == query_id]
        expected_ids, scores = brute_force_neighbours(vectors, query_id)
        assert all(abs(row.score - scores[row.vec_id]) < 1e-12 for row in neighbours)
        assert neighbours == sorted(
            neighbours, key=lambda row: (-row.score, row.vec_id)
        )
        recalls.append(len({row.vec_id for row in neighbours} & set(expected_ids)) / 5)
    assert np.mean(recalls[:100]) >= 0.9 and min(recalls[100:]) == 1


@pytest.mark.parametrize("count, answers", [(0, 0), (3, 6)])
def test_returns_all_other_rows_when_fewer_than_k(spark, count, answers):
    df = embeddings(
        spark, list(enumerate([[1.0, 0.0], [-1.0, 0.0], [0.0, 1.0]]))[:count]
    )
    assert NeighbourIndex.build(df).search(df).count() == answers


def test_distant_query_keeps_probing_until_k_neighbours_are_found(spark):
    df = embeddings(spark, [(i, [1.0, 2.0, 3.0]) for i in range(1, 40)])
    index = NeighbourIndex.build(df, IndexSettings(leaf_rows=8))
    actual = index.search(embeddings(spark, [(0, [-1.0, -2.0, -3.0])])).collect()
    assert sorted((row.rank, row.vec_id) for row in actual) == [
        (i, i) for i in range(1, 6)
    ]
