"""Tests for vector deduplication and nearest-neighbour search against a brute-force all-pairs comparison."""

from collections import defaultdict

import numpy as np
import pytest

from brookmill.llm import neighbours, queries
from brookmill.llm.cross_polytope import CrossPolytopeHash, hadamard_transform
from brookmill.llm.neighbours import exact_neighbours, nearest_neighbours
from brookmill.llm.projections import CollisionSearch, near_duplicate_vectors
from brookmill.llm.vectors import normalize_rows
from tests.llm.support import connected_components
from tests.support import assert_rows, create_df, collect_sorted_rows, run_sql

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>, label int"
INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, float("nan")],
    [1.0, float("-inf")],
]


def embeddings(spark, matrix, labels=None):
    return create_df(
        spark,
        zip(range(len(matrix)), matrix.tolist(), labels or [0] * len(matrix)),
        EMBEDDING_SCHEMA,
    )


def brute_force_clusters(matrix, labels):
    unit_vectors = normalize_rows(matrix)
    labels = np.array(labels)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(matrix), dtype=bool)
    )
    roots = connected_components(range(len(matrix)), np.argwhere(adjacency).tolist())
    return [
        (vec_id, int(adjacency[vec_id].sum()), root, vec_id == root)
        for vec_id, root in roots.items()
    ]


def compute_recall(result_df, matrix, query_ids):
    """Validate ranks, ordering and distances, then return recall@10."""
    results = defaultdict(list)
    for query_id, rank, vec_id, score in sorted(collect_sorted_rows(result_df)):
        assert rank == len(results[query_id]) + 1 and score == pytest.approx(
            np.linalg.norm(matrix[query_id] - matrix[vec_id])
        )
        results[query_id].append((score, vec_id))
    assert sorted(results) == list(query_ids) and all(
        len(set(top_k)) == 10 and top_k == sorted(top_k) for top_k in results.values()
    )
    hits = 0
    for query_id, top_k in results.items():
        order = np.argsort(
            np.linalg.norm(matrix - matrix[query_id], axis=1), kind="stable"
        )
        hits += len(
            {vec_id for _, vec_id in top_k} & set(order[order != query_id][:10])
        )
    return hits / (10 * len(results))


def test_collision_search_meets_target_recall_at_threshold_with_few_false_positives():
    rng = np.random.default_rng(1)
    search = CollisionSearch(recall=0.98)
    unit_vectors = normalize_rows(rng.normal(size=(2000, 64)))
    noise = rng.normal(size=(2000, 64))
    orthogonal = normalize_rows(
        noise - (noise * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    near_duplicates = 0.98 * unit_vectors + np.sqrt(1 - 0.98**2) * orthogonal
    is_candidate = (
        search.collisions(unit_vectors, near_duplicates) >= search.required_collisions
    )
    shares_cell = (
        search.cells(unit_vectors, 12) == search.cells(near_duplicates, 12)
    ).any(axis=1)
    assert (
        is_candidate.diagonal() & shares_cell
    ).mean() >= 0.98 and is_candidate.sum() - is_candidate.trace() < 40


@pytest.mark.usefixtures("no_broadcast")
def test_handles_skewed_clusters_and_identical_vectors_with_small_cells(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(150, 24))
    matrix = centres[np.append(np.zeros(200, int), rng.integers(150, size=300))]
    matrix = (matrix + rng.normal(size=matrix.shape) * 0.15) * rng.uniform(
        0.1, 9, (500, 1)
    )
    matrix = rng.permutation(np.vstack([matrix, matrix[[0] * 60 + [400] * 9]]))
    labels = rng.choice([1, 1, 1, 2], len(matrix)).tolist()
    search = CollisionSearch(recall=1 - 1e-7, cell_rows=40)
    result_df = near_duplicate_vectors(
        embeddings(spark, matrix, labels), label_column="label", search=search
    )
    assert_rows(result_df, brute_force_clusters(matrix, labels))


def test_invalid_and_mismatched_vectors_form_singleton_clusters(spark):
    singletons = (
        [(vector, 1) for vector in INVALID_VECTORS * 2]
        + [([1.0, 1.0], None)] * 2
        + [([1.0] * 3, 1), ([1.0, 1.0], 2)]
    )
    cluster_rows = [
        (-3, [1e-200, 1e-200], 1),
        (-2, [1e200, 1e200], 1),
        (-1, [1.0, 1.0], 1),
    ]
    rows = [
        *cluster_rows,
        cluster_rows[2],
        (None, [1.0, 1.0], 1),
        *((i, *row) for i, row in enumerate(singletons)),
    ]
    df = create_df(spark, rows, EMBEDDING_SCHEMA).selectExpr(
        "*", "1 AS id", "2 AS kept", "3 AS vector"
    )
    expected = [(vec_id, 2, -3, vec_id == -3) for vec_id, *_ in cluster_rows] + [
        (i, 0, i, True) for i in range(len(singletons))
    ]
    assert_rows(near_duplicate_vectors(df, label_column="label"), expected)


def test_fast_hadamard_transform_matches_explicit_matrix():
    matrix = (
        np.array(
            [
                [(-1) ** (row & column).bit_count() for column in range(16)]
                for row in range(16)
            ]
        )
        / 4
    )
    assert np.allclose(hadamard_transform(np.eye(16)), matrix)


def test_probe_sequence_starts_at_own_bucket_and_covers_all_buckets():
    hasher = CrossPolytopeHash(np.zeros(5), 1.0, bits=9)
    unit_vectors = hasher.to_sphere(np.random.default_rng(3).normal(size=(30, 5)))
    probes = hasher.probes(unit_vectors, 2, 512)
    assert (probes[:, 0] == hasher.buckets(unit_vectors, 2)).all() and (
        np.sort(probes) == np.arange(512)
    ).all()
    assert (hasher.probes(unit_vectors, 2, 20) == probes[:, :20]).all()


@pytest.mark.usefixtures("no_broadcast")
def test_recall_with_varying_norms_nonzero_mean_and_duplicates(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_COMPONENTS", 20 * 400)
    rng = np.random.default_rng(4)
    matrix = rng.normal(size=(3000, 20)) * rng.lognormal(0, 0.5, (3000, 1)) + 7
    matrix[::3] = matrix[0]
    df = embeddings(spark, matrix)
    queries_df = df.filter("vec_id % 20 = 0")
    assert (
        compute_recall(
            nearest_neighbours(df, queries_df, tuning_queries=40),
            matrix,
            range(0, 3000, 20),
        )
        >= 0.9
    )
    assert (
        compute_recall(exact_neighbours(df, queries_df), matrix, range(0, 3000, 20))
        == 1
    )


def test_tuning_in_small_chunks_returns_same_neighbours(spark, monkeypatch):
    df = embeddings(spark, np.random.default_rng(5).normal(size=(4000, 40)))
    options = {"queries": df.filter("vec_id % 200 = 0"), "tables": 1}
    expected = collect_sorted_rows(nearest_neighbours(df, **options))
    monkeypatch.setattr(neighbours, "_PIECE_PROBES", 200)
    assert_rows(nearest_neighbours(df, **options), expected)


@pytest.mark.parametrize(
    "options",
    [{"recall": 1.1}, {"recall": 0}, {"tables": 0}, {"tuning_queries": 0}, {"k": 0}],
)
def test_rejects_invalid_search_options(spark, options):
    df = embeddings(spark, np.eye(3))
    with pytest.raises(ValueError, match="at least 1"):
        nearest_neighbours(df, df, **options)


def test_handles_fewer_than_k_candidates_ties_and_invalid_vectors(spark):
    rows = [
        (0, [1.0, 0.0], 0),
        (7, [1.0, 2.0], None),
        (5, [-1.0, 0.0], 0),
        (6, [1.0, 0.0], 0),
        (8, [1.0] * 3, 0),
    ]
    rows += [
        rows[1],
        (None, [1.0, 0.0], 0),
        *((10 + i, vector, 0) for i, vector in enumerate(INVALID_VECTORS)),
    ]
    df = create_df(spark, rows, EMBEDDING_SCHEMA).selectExpr(
        "*", "1 AS id", "2 AS score", "3 AS query_id"
    )
    result_df = nearest_neighbours(df, df.filter("vec_id = 0 OR vec_id >= 8"))
    assert_rows(result_df, [(0, 1, 6, 0.0), (0, 2, 5, 2.0), (0, 3, 7, 2.0)])


def test_float_and_double_embeddings_give_same_results(spark):
    rng = np.random.default_rng(6)
    matrix = (
        np.repeat(rng.normal(size=(40, 16)), 5, axis=0)
        + rng.normal(size=(200, 16)) * 0.14
    )
    # In single precision, the squares of the last two vectors overflow and underflow, respectively.
    vectors = [*matrix.tolist(), *INVALID_VECTORS, [1e30] * 16, [1e-30] * 16]
    df = create_df(
        spark, [(i, vector, 0) for i, vector in enumerate(vectors)], EMBEDDING_SCHEMA
    )
    float_df = df.selectExpr("vec_id", "CAST(embedding AS array<float>)")
    double_df = float_df.selectExpr("vec_id", "CAST(embedding AS array<double>)")
    assert_rows(
        nearest_neighbours(float_df, float_df),
        collect_sorted_rows(nearest_neighbours(double_df, double_df)),
    )
    assert_rows(
        near_duplicate_vectors(float_df),
        collect_sorted_rows(near_duplicate_vectors(double_df)),
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = create_df(spark, [], EMBEDDING_SCHEMA)
    assert_rows(near_duplicate_vectors(empty_df), [])
    assert_rows(nearest_neighbours(empty_df, empty_df), [])


def test_embedding_queries_on_sample_data(spark, large_sample_dir):
    table = run_sql("FROM embeddings ORDER BY vec_id", large_sample_dir)
    matrix = np.array(table["embedding"].to_pylist())
    result_df = queries.embedding_neighbours(spark, large_sample_dir)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert compute_recall(result_df, matrix, range(0, len(matrix), 100)) >= 0.9
    expected = brute_force_clusters(matrix, table["label"].to_pylist())
    assert_rows(queries.near_duplicate_embeddings(spark, large_sample_dir), expected)
