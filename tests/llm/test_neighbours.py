"""Tests for vantage-point nearest neighbour search against a brute-force reference."""

import numpy as np
import pytest

from caselake.llm import jobs, neighbours
from caselake.llm.neighbours import build_index, nearest_neighbours, recall
from tests.builders import make_df
from tests.llm.samples import add_conflicting_columns


def make_vectors_df(spark, rows):
    return make_df(spark, "vec_id long, embedding array<double>", list(rows))


def brute_force_knn(points, query_ids, k=5):
    norms = np.sqrt((points * points).sum(axis=1))
    for query_id in query_ids:
        scores = (points * points[query_id]).sum(axis=1) / (norms * norms[query_id])
        nearest = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:k]
        for rank, neighbour_id in enumerate(nearest, 1):
            yield query_id, rank, neighbour_id, pytest.approx(
                scores[neighbour_id], abs=1e-14
            )


def found(df):
    return sorted(map(tuple, df.collect()))


def test_relaxation_of_one_is_exact_and_large_relaxation_lowers_recall(spark):
    points = np.random.default_rng(0).normal(size=(6000, 6))
    points[::3] = points[0]
    vectors = make_vectors_df(spark, enumerate(points.tolist()))
    index = build_index(vectors, shard_size=2500)
    queries = vectors.filter("vec_id % 20 = 0")
    exact = nearest_neighbours(index, queries, relaxation=1, block_size=128)
    assert found(exact) == list(brute_force_knn(points, range(0, 6000, 20)))
    assert recall(nearest_neighbours(index, queries), exact) > 0.97
    assert recall(nearest_neighbours(index, queries, relaxation=50), exact) < 0.9


def test_exact_search_prunes_distant_regions_and_deduplicates_queries(
    spark, monkeypatch
):
    def cells_spy(index, routed_queries, blocks):
        probe_counts.append(routed_queries.count())
        return original_cells(index, routed_queries, blocks)

    original_cells = neighbours._cells
    probe_counts = []
    monkeypatch.setattr(neighbours, "_cells", cells_spy)
    rng = np.random.default_rng(1)
    points = rng.normal(size=(50, 32))[rng.integers(50, size=9000)]
    points += rng.normal(scale=0.01, size=points.shape)
    points[::3] = points[0]
    low_dim_rows = [(9000, [1.0, 0.0]), (9001, [0.0, 1.0])]
    vectors = make_vectors_df(spark, [*enumerate(points.tolist()), *low_dim_rows])
    index = build_index(vectors, shard_size=150, sample_size=3000)
    result = nearest_neighbours(index, vectors.filter("vec_id % 10 = 0"), relaxation=1)
    assert found(result) == [
        *brute_force_knn(points, range(0, 9000, 10)),
        (9000, 1, 9001, 0.0),
    ]

    shard_sizes = [
        row["count"] for row in index.rows.groupBy("region", "shard").count().collect()
    ]
    assert sum(shard_sizes) == 9002 and max(shard_sizes) < 2 * 150
    assert probe_counts[0] == 602 and sum(probe_counts) < 602 * len(shard_sizes) / 5


def test_handles_invalid_vectors_duplicates_ties_and_mixed_dimensions(spark):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, np.nan], [np.inf, 1.0]]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (3, [0.0, 2.0]),
        (2, [0.0, -1.0]),
        (None, [1.0, 0.0]),
    ]
    rows += [(4, [1.0] * 5000), *enumerate(invalid_vectors, 10)]
    vectors = add_conflicting_columns(make_vectors_df(spark, rows))
    result = nearest_neighbours(
        build_index(vectors, 4), vectors.filter("vec_id NOT IN (2, 3)")
    )
    assert found(result) == [(1, 1, 2, 0.0), (1, 2, 3, 0.0)]


def test_empty_index_or_queries_return_no_rows(spark):
    empty_df = make_vectors_df(spark, [])
    single_row_df = make_vectors_df(spark, [(1, [1.0])])
    assert found(nearest_neighbours(build_index(empty_df), single_row_df)) == []
    assert found(nearest_neighbours(build_index(single_row_df), empty_df)) == []


def test_job_meets_recall_target_on_sample_embeddings(spark, sample_dir):
    rows = jobs.read(spark, sample_dir, "embeddings").orderBy("vec_id").collect()
    assert [row.vec_id for row in rows] == list(range(len(rows)))
    exact = brute_force_knn(
        np.array([row.embedding for row in rows]), range(0, len(rows), 50)
    )
    expected = {(query_id, neighbour_id) for query_id, _, neighbour_id, _ in exact}
    result = jobs.embedding_neighbours(spark, sample_dir)
    assert dict(result.dtypes)["rank"] == "int"
    pairs = [(query_id, neighbour_id) for query_id, _, neighbour_id, _ in found(result)]
    assert len(pairs) == len(expected) and len(
        expected.intersection(pairs)
    ) >= 0.9 * len(expected)
