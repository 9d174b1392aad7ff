from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.comparing import assert_rows, collect_rows
from tests.llm.corpus import with_conflicting_columns
from wardscore.llm.components import Forest, with_components
from wardscore.llm.embeddings import find_near_duplicate_vectors


def brute_force_components(adjacency: np.ndarray) -> np.ndarray:
    labels = np.arange(len(adjacency))
    while not np.array_equal(
        new_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1), labels
    ):
        labels = new_labels
    return labels


def brute_force_near_duplicates(matrix: np.ndarray, min_cosine: float) -> list[tuple]:
    norms = np.linalg.norm(matrix, axis=1)
    adjacency = (matrix @ matrix.T / np.outer(norms, norms) >= min_cosine) | np.eye(
        len(matrix), dtype=bool
    )
    roots = brute_force_components(adjacency).tolist()
    return [
        (row, int(adjacency[row].sum()) - 1, root, row == root)
        for row, root in enumerate(roots)
    ]


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>")


@pytest.mark.parametrize(
    "dimensions, min_cosine, block_rows",
    [(3, 0.995, 7), (6, 0.95, 20), (64, 0.95, 16_384)],
)
def test_near_duplicates_match_brute_force(spark, dimensions, min_cosine, block_rows):
    rng = np.random.default_rng(dimensions)
    base_vectors = rng.normal(size=(400, dimensions))
    cluster = base_vectors[0] + rng.normal(size=(200, dimensions)) * rng.uniform(
        0, 0.4, (200, 1)
    )
    matrix = rng.permutation(
        np.vstack([base_vectors, cluster, base_vectors[:30], 3 * base_vectors[20:40]])
    )
    result = find_near_duplicate_vectors(
        vectors(spark, list(enumerate(matrix.tolist()))),
        min_cosine,
        block_rows=block_rows,
    )
    assert_rows(result, brute_force_near_duplicates(matrix, min_cosine))


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ] * 2
    valid_rows = [
        (20, [1.0, 0.0]),
        (20, [1.0, -0.0]),
        (None, [1e300, 1e298]),
        (21, [1e-300, 0.0]),
        (22, [1.0, 0.0, 0.0]),
    ]
    result = find_near_duplicate_vectors(
        with_conflicting_columns(
            vectors(spark, [*enumerate(invalid_vectors), *valid_rows]), "kept", "vector"
        )
    )
    singletons = [
        (vec_id, 0, vec_id, True) for vec_id in [*range(len(invalid_vectors)), 22]
    ]
    assert_rows(
        result,
        [
            *singletons,
            (20, 3, 20, True),
            (20, 3, 20, True),
            (None, 3, 20, False),
            (21, 3, 20, False),
        ],
    )


def test_cosine_threshold_is_inclusive(spark):
    rows = [
        (1, [1.0, 0.0, 0.0, 0.0, 0.0]),
        (2, [19.0, 6.0, 1.0, 1.0, 1.0]),
        (3, [19 - 1e-9, -6.0, -1.0, -1.0, -1.0]),
    ]
    assert_rows(
        find_near_duplicate_vectors(vectors(spark, rows)),
        [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)],
    )


def test_empty_input(spark):
    assert collect_rows(find_near_duplicate_vectors(vectors(spark, []))) == []


@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30)), max_size=60))
def test_forest_matches_brute_force_connected_components(pairs):
    edges = np.array(pairs, np.int64).reshape(-1, 2)
    forest = Forest().add(*edges[::2].T).add(*edges[1::2].T)
    adjacency = np.eye(31, dtype=bool)
    adjacency[edges[:, 0], edges[:, 1]] = adjacency[edges[:, 1], edges[:, 0]] = True
    expected = {
        node: root
        for node, root in enumerate(brute_force_components(adjacency))
        if node != root
    }
    assert dict(zip(forest.nodes, forest.roots)) == expected


def test_chain_merges_into_one_component_across_tasks(spark):
    nodes = spark.range(120).selectExpr("id AS node", "500 - id AS first_id")
    edges = spark.range(99, numPartitions=6).selectExpr("id AS node", "id + 1 AS root")
    component_sizes = Counter(
        collect_rows(with_components(nodes, edges, links_per_task=10), "component_id")
    )
    assert component_sizes == {(401,): 100} | {
        (first_id,): 1 for first_id in range(381, 401)
    }
