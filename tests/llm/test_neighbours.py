"""Test the block matrix nearest-neighbour join against a brute-force search."""

import math

import numpy as np
import pytest

from filmloom.llm.neighbours import find_nearest_neighbours
from tests.llm.support import with_conflicting_columns
from tests.support import create_df, to_sorted_tuples

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(
    vectors: dict[int, list], query_ids: list[int], k: int
) -> list[tuple]:
    def normalize(vector: list) -> list:
        return [x / math.hypot(*vector) for x in vector]

    neighbours = []
    for query_id in query_ids:
        candidate_ids = [
            i
            for i in vectors
            if i != query_id and len(vectors[i]) == len(vectors[query_id])
        ]
        ranked = sorted(
            (-math.sumprod(normalize(vectors[query_id]), normalize(vectors[i])), i)
            for i in candidate_ids
        )
        neighbours += [
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(ranked[:k], start=1)
        ]
    return neighbours


@pytest.mark.parametrize("block_values", [500, 2**19])
def test_neighbours_are_exact_with_duplicates_near_ties_and_edge_cases(
    spark, block_values
):
    rng = np.random.default_rng(0)
    int8_near_ties = rng.normal(size=12) + 1e-4 * rng.normal(size=(60, 12))
    duplicates = [rng.normal(size=12)] * 70
    extremes = rng.normal(size=(2, 12)) * [[1e300], [1e-300]]
    valid_vectors = np.concatenate(
        [rng.normal(size=(80, 12)), int8_near_ties, duplicates, extremes]
    )
    vectors = dict(
        enumerate([*valid_vectors.tolist(), [1.0, 2.0], [2.0, 1.0], [-1.0, 0.0]])
    )
    invalid_vectors = [
        None,
        [],
        [0.0] * 12,
        *([1.0] * 11 + [x] for x in (None, math.nan, -math.inf)),
    ]
    rows = [
        *vectors.items(),
        (3, vectors[3]),
        (None, vectors[0]),
        *enumerate(invalid_vectors, start=300),
    ]
    df = with_conflicting_columns(create_df(spark, VECTOR_SCHEMA, rows))

    actual = to_sorted_tuples(
        find_nearest_neighbours(df.filter("vec_id % 3 = 0"), df, 5, block_values)
    )
    expected = brute_force_neighbours(vectors, [i for i in vectors if i % 3 == 0], 5)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], abs=1e-14
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 1.0])]])
def test_empty_or_single_vector_input_returns_no_neighbours(spark, rows):
    df = create_df(spark, VECTOR_SCHEMA, rows)
    assert find_nearest_neighbours(df, df).count() == 0
