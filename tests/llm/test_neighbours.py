import math
from itertools import islice

import numpy as np
import pytest

from tests.llm.support import with_conflicting_columns
from tests.support import collect_sorted_rows, table
from wardhouse.llm.forest import RandomProjectionForest
from wardhouse.llm.neighbours import ForestIndex

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"


def generate_clustered_vectors(count, seed):
    """Generate vectors around 30 centroids, with varying norms so inner product differs from cosine similarity."""
    rng = np.random.default_rng(seed)
    points = rng.normal(size=(30, 16))[rng.integers(30, size=count)] + 0.3 * rng.normal(
        size=(count, 16)
    )
    return (
        (points * rng.uniform(0.7, 1.3, (count, 1)))
        .astype(np.float32)
        .astype(np.float64)
    )


def test_priority_queue_yields_each_leaf_once_and_best_leaves_early():
    vectors = generate_clustered_vectors(4000, 1)
    forest = RandomProjectionForest.from_bytes(
        RandomProjectionForest.grow(np.arange(4000), vectors, 8, 16, 0).to_bytes()
    )
    assert (
        np.bincount(
            np.concatenate([np.unique(leaf) for leaf in forest.leaves(vectors[:1])])
        )
        == 8
    ).all()
    hits = 0
    for query, leaf_members in zip(
        vectors, np.hstack(list(islice(forest.leaves(vectors[:50]), 50)))
    ):
        candidates = np.unique(leaf_members)
        assert len(candidates) < 800
        hits += np.isin(np.argsort(-forest.vectors @ query)[:10], candidates).sum()
    assert hits >= 0.9 * 500


@pytest.mark.parametrize("factor", [1.0, 1 + 2.0**-40, 1e200])
def test_forest_serialization_is_lossless_and_downcasts_when_possible(factor):
    forest = RandomProjectionForest.grow(
        np.arange(2000), generate_clustered_vectors(2000, 3) * factor, 4, 32, 0
    )
    serialized = forest.to_bytes()
    assert np.array_equal(
        RandomProjectionForest.from_bytes(serialized).vectors, forest.vectors
    )
    assert (len(serialized) < forest.vectors.nbytes) == (factor == 1)


def test_ranks_double_precision_vectors_without_precision_loss(spark):
    vectors_df = table(
        spark,
        "vec_id bigint, embedding array<double>",
        [(n, [1 + n * 2.0**-40, 0.0]) for n in range(5)],
    )
    neighbours_df = ForestIndex.build(vectors_df).search(
        vectors_df.filter("vec_id = 0"), 2
    )
    assert collect_sorted_rows(neighbours_df) == [
        (0, 1, 4, 1 + 4 * 2.0**-40),
        (0, 2, 3, 1 + 3 * 2.0**-40),
    ]


def test_recall_and_exact_scores_against_brute_force_across_query_blocks(
    spark, monkeypatch
):
    vectors = generate_clustered_vectors(3000, 2)
    vectors_df = table(spark, VECTORS_SCHEMA, enumerate(vectors.tolist()))
    index = ForestIndex.build(vectors_df, trees=8, leaf_size=8)
    monkeypatch.setattr("wardhouse.llm.neighbours.VALUES_PER_TASK", 1500)
    results = collect_sorted_rows(
        index.search(vectors_df.filter("vec_id % 20 = 0"), 10, sample_queries=40)
    )
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    assert [row[:2] for row in results] == [
        (query_id, rank) for query_id in range(0, 3000, 20) for rank in range(1, 11)
    ]
    assert [score for *_, score in results] == pytest.approx(
        [scores[query_id, vec_id] for query_id, _, vec_id, _ in results], rel=1e-12
    )
    assert all(a[3] >= b[3] for a, b in zip(results, results[1:]) if a[0] == b[0])
    assert (
        np.mean(
            [
                vec_id in np.argsort(-scores[query_id])[:10]
                for query_id, _, vec_id, _ in results
            ]
        )
        >= 0.9
    )


def test_breaks_ties_between_duplicate_vectors_by_smallest_id(spark):
    vectors_df = table(
        spark,
        VECTORS_SCHEMA,
        [(n, [3.0, 0.1] if n % 2 else [0.5, n / 1000]) for n in range(900)],
    )
    neighbours_df = ForestIndex.build(vectors_df, leaf_size=4).search(
        vectors_df.filter("vec_id IN (0, 3)"), 3
    )
    assert collect_sorted_rows(neighbours_df, "query_id", "rank", "vec_id") == [
        (0, 1, 1),
        (0, 2, 3),
        (0, 3, 5),
        (3, 1, 1),
        (3, 2, 5),
        (3, 3, 7),
    ]


def test_ignores_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (0, [1, 0]),
        (1, [2, 1]),
        (1, [2, 1]),
        (2, [-1, 3]),
        (2, [-2, 0]),
        (3, [1, 1, 1]),
    ]
    invalid_rows = [
        (4, None),
        (5, []),
        (6, [0, -0.0]),
        (7, [1, None]),
        (8, [math.nan, 1]),
        (9, [-math.inf, 1]),
        (None, [9, 9]),
    ]
    vectors_df = with_conflicting_columns(
        table(spark, VECTORS_SCHEMA, valid_rows + invalid_rows)
    )
    assert collect_sorted_rows(
        ForestIndex.build(vectors_df).search(vectors_df, 20)
    ) == [
        (0, 1, 1, 2.0),
        (0, 2, 2, -1.0),
        (1, 1, 0, 2.0),
        (1, 2, 2, 1.0),
        (2, 1, 1, 1.0),
        (2, 2, 0, -1.0),
    ]
