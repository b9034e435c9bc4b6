"""Tests that the learned index achieves high recall against brute-force search and returns exact scores."""

import math

import numpy as np
import pytest

from cartwake.llm import queries
from cartwake.llm.inner_products import top_k_inner_products
from cartwake.llm.neighbours import VectorIndex, find_nearest_neighbours
from cartwake.llm.router import Router, partition_graph
from tests.helpers import create_df
from tests.llm.corpora import table, with_clashing_columns

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def generate_clustered_vectors(count, seed=0):
    """Generate vectors with varying norms, clustered around 40 centres."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(40, 16))
    points = centres[rng.integers(40, size=count)] + rng.normal(0, 0.4, (count, 16))
    return points * rng.uniform(1, 1.3, (count, 1))


def brute_force_knn(vectors_by_id, query_ids, k):
    ids = np.array(list(vectors_by_id))
    vectors = np.array(list(vectors_by_id.values()), np.float64)
    neighbours = []
    for query_id in sorted(query_ids):
        scores = np.cumsum(vectors * vectors_by_id[query_id], axis=1)[:, -1]
        top_k = [
            row for row in np.lexsort((ids, -scores))[: k + 1] if ids[row] != query_id
        ][:k]
        neighbours += [
            (query_id, rank, int(ids[row]), scores[row])
            for rank, row in enumerate(top_k, 1)
        ]
    return neighbours


def recall(actual, expected):
    return len(
        {(row[0], *row[2:]) for row in actual}
        & {(row[0], *row[2:]) for row in expected}
    ) / len(expected)


def test_graph_partition_and_router_are_balanced_and_colocate_neighbours():
    points = generate_clustered_vectors(2000)
    ids = np.arange(2000)
    edges = np.column_stack(
        top_k_inner_products(ids, points, np.full(2000, -np.inf), ids, points, 10)[:2]
    )
    labels = partition_graph(points, edges, 10)
    assert (
        np.bincount(labels).max() <= 210
        and (labels[edges[:, 0]] == labels[edges[:, 1]]).mean() > 0.8
    )
    cells = Router.fit(points, edges, 10).route(points, 1)[:, 0]
    assert (
        np.bincount(cells).max() < 300
        and (cells[edges[:, 0]] == cells[edges[:, 1]]).mean() > 0.8
    )


def test_few_probes_reach_target_recall_on_out_of_sample_clustered_vectors(spark, out):
    vectors_by_id = dict(enumerate(generate_clustered_vectors(12_000).tolist()))
    vectors_df = create_df(spark, VECTORS_SCHEMA, vectors_by_id.items())
    VectorIndex.build(vectors_df, cells=60, sample_size=3000).save(out)
    index = VectorIndex.load(spark, out)
    query_df = vectors_df.filter("vec_id % 20 = 0")
    assert sum(index.cell_sizes.values()) == 12_000
    probes = int(np.argmax(index.recall_by_probes(query_df, 10) >= 0.95)) + 1
    assert probes <= 12
    assert (
        recall(
            index.search(query_df, 10, probes).collect(),
            brute_force_knn(vectors_by_id, range(0, 12_000, 20), 10),
        )
        >= 0.9
    )


@pytest.mark.usefixtures("as_if_huge")
def test_probing_all_cells_is_exact_with_small_tiles_and_duplicate_vectors(spark):
    points = generate_clustered_vectors(900)
    points[::3] = points[0]
    vectors_by_id = dict(enumerate(points.tolist()))
    vectors_df = create_df(spark, VECTORS_SCHEMA, vectors_by_id.items())
    neighbours_df = VectorIndex.build(vectors_df, cells=9, tile_side=40).search(
        vectors_df.filter("vec_id % 2 = 0"), 5, probes=9
    )
    assert sorted(neighbours_df.collect()) == brute_force_knn(
        vectors_by_id, range(0, 900, 2), 5
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (0, [1.0, 2.0]),
        (1, [-1.0, -1.0]),
        (1, [-1.0, -1.0]),
        (2, [3.0]),
        (3, [1.0, 1.0, 9.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        *valid_rows,
        *enumerate(invalid_vectors, 10),
        (None, [5.0, 5.0]),
        valid_rows[0],
    ]
    vectors_df = with_clashing_columns(
        create_df(spark, VECTORS_SCHEMA, rows), "cell", "score", "query_id"
    )
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 0 OR vec_id >= 10"), 20
    )
    assert sorted(neighbours_df.collect()) == [
        (0, 1, 2, 3.0),
        (0, 2, 3, 3.0),
        (0, 3, 1, -3.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    vectors_df = create_df(spark, VECTORS_SCHEMA, rows)
    assert find_nearest_neighbours(vectors_df, vectors_df, 3).collect() == []


def test_query_reaches_target_recall_on_sample_data(spark, large_dir):
    vectors_by_id = {
        row["vec_id"]: row["embedding"] for row in table(large_dir, "embeddings")
    }
    expected = brute_force_knn(
        vectors_by_id, [vec_id for vec_id in vectors_by_id if vec_id % 20 == 0], 20
    )
    actual = sorted(queries.embedding_neighbours(spark, large_dir).collect())
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert recall(actual, expected) >= 0.9
