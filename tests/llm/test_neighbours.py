"""Tests for quantised nearest-neighbour search against exact brute-force distances."""

import numpy as np
import pytest

from ridecast.llm import neighbours
from ridecast.llm.neighbours import QuantisedTile, nearest_neighbours
from tests.llm.support import table
from tests.support import INF, NAN, collect_sorted_tuples

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"


@pytest.mark.parametrize("length", [1, 8, 2000])
def test_exact_distances_are_within_bounds(length):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(40, length)) * 10.0 ** rng.integers(
        -20, 20, size=(40, 1)
    )
    tile = QuantisedTile.of(np.arange(40), vectors)
    lower, upper = tile.distance_bounds(tile)
    distances = np.linalg.norm(vectors[:, None] - vectors, axis=2)
    assert (
        tile.codes.dtype == np.int8
        and (lower <= distances).all()
        and (distances <= upper).all()
    )


def test_full_recall_with_duplicates_and_differences_below_quantisation_step(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "_CANDIDATE_TILE", 16)
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(400, 12)).astype(np.float32)
    vectors[::3] = vectors[0]
    vectors[1::6] = vectors[1] + rng.normal(size=(67, 12)) * 1e-4
    candidates = table(spark, VECTORS_SCHEMA, list(enumerate(vectors.tolist())))
    actual = collect_sorted_tuples(
        nearest_neighbours(
            candidates.filter("vec_id % 5 = 0"), candidates, block_rows=60
        )
    )

    expected = []
    for query_id in range(0, 400, 5):
        distances = np.linalg.norm(vectors.astype(float) - vectors[query_id], axis=1)
        nearest = sorted(
            set(range(400)) - {query_id}, key=lambda vec_id: (distances[vec_id], vec_id)
        )[:10]
        expected += [
            (query_id, rank, vec_id, pytest.approx(distances[vec_id]))
            for rank, vec_id in enumerate(nearest, 1)
        ]
    assert actual == expected


def test_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [NAN, 1.0],
        [1.0, -INF],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        *enumerate([[1.0, 1.0], [4.0, 5.0], *invalid_vectors]),
        (0, [1.0, 1.0]),
        (None, [1.0, 2.0]),
    ]
    vectors = table(spark, VECTORS_SCHEMA, rows)
    assert collect_sorted_tuples(nearest_neighbours(vectors, vectors)) == [
        (0, 1, 1, 5.0),
        (1, 1, 0, 5.0),
    ]
    empty_df = table(spark, VECTORS_SCHEMA, [])
    assert (
        nearest_neighbours(vectors, empty_df).count()
        == nearest_neighbours(empty_df, vectors).count()
        == 0
    )
