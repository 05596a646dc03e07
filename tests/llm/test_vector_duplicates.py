"""Tests that compare near-duplicate vector clusters with a brute-force all-pairs reference."""

import numpy as np

from hashmark.llm import queries
from hashmark.llm.neighbour_graph import NNDescentConfig
from hashmark.llm.vector_duplicates import vector_duplicate_groups
from hashmark.llm.vectors import cosine_range_join
from tests.builders import make_df, values

COLUMNS = (
    "vec_id long, embedding array<double>, node string, vector string, kept string"
)
RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def make_embeddings_df(spark, rows):
    return make_df(
        spark,
        [(vec_id, None if vector is None else list(vector)) for vec_id, vector in rows],
        COLUMNS,
    )


def reference_adjacency_matrix(vectors: np.ndarray) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(unit_vectors), dtype=bool
    )


def reference_clusters(vectors: np.ndarray) -> list[tuple]:
    adjacency, labels, previous_labels = (
        reference_adjacency_matrix(vectors),
        np.arange(len(vectors)),
        None,
    )
    while not np.array_equal(labels, previous_labels):
        labels, previous_labels = (
            np.where(adjacency, labels, labels[:, None]).min(axis=1),
            labels,
        )
    return [
        (vec_id, adjacency[vec_id].sum(), label, label == vec_id)
        for vec_id, label in enumerate(labels)
    ]


def test_clusters_larger_than_neighbour_list_keep_all_edges(spark):
    rng = np.random.default_rng(0)

    def make_cluster(angle: float, count: int, noise: float) -> np.ndarray:
        return np.pad([np.cos(angle), np.sin(angle)], (0, 14)) + rng.normal(
            0, noise, (count, 16)
        )

    # The first two clusters are connected, but each fills its neighbour lists with its own members.
    clusters = [
        make_cluster(0, 90, 0.005),
        make_cluster(0.35, 70, 0.005),
        make_cluster(0.78, 12, 0.02),
        make_cluster(3, 1, 0).repeat(50, axis=0),
    ]
    vectors = rng.permutation(
        np.vstack([*clusters, make_cluster(3.1, 2, 0.01), rng.normal(size=(100, 16))])
    )
    result_df = vector_duplicate_groups(
        make_embeddings_df(spark, enumerate(vectors)),
        NNDescentConfig(neighbours=4),
        block_nodes=40,
    )
    assert values(result_df, *RESULT_COLUMNS) == reference_clusters(vectors)


def test_nn_descent_and_recall_audit_recover_from_poor_initialisation(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(60, 24)).repeat(12, axis=0) + rng.normal(
        0, 0.25, (720, 24)
    )
    config = NNDescentConfig(neighbours=4, trees=2, leaf_size=32, tolerance=0.02)
    result_pdf = (
        vector_duplicate_groups(make_embeddings_df(spark, enumerate(vectors)), config)
        .toPandas()
        .sort_values("vec_id")
    )
    true_degrees = reference_adjacency_matrix(vectors).sum(axis=1)
    assert (result_pdf["n_links"] <= true_degrees).all() and result_pdf[
        "n_links"
    ].sum() >= 0.98 * true_degrees.sum()
    assert result_pdf["audited_recall"].min() >= config.target_recall


def test_invalid_vectors_have_no_edges(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [np.inf, 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1e200, 0.0]),
        (21, [1e-200, 0.0]),
        (21, [1e-200, 0.0]),
        (22, [1.0, 0.0, 0.0]),
    ]
    rows += [
        (None, [1.0, 0.0]),
        (23, [1.0, 0, 0, 0]),
        (24, [9.0, 3, 3, 1]),
        (25, [9.0, -3, -3, -1.0001]),
    ]
    assert values(
        vector_duplicate_groups(make_embeddings_df(spark, rows)), *RESULT_COLUMNS
    ) == [
        (None, 0, None, True),
        *((vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))),
        *[(20, 2, 20, True), (21, 2, 20, False), (21, 2, 20, False), (22, 0, 22, True)],
        *[(23, 1, 23, True), (24, 1, 23, False), (25, 0, 25, True)],
    ]


def test_empty_input_returns_no_rows(spark):
    assert values(vector_duplicate_groups(make_embeddings_df(spark, []))) == []


def test_cosine_range_join_is_exact_across_blocks(spark):
    vectors = np.random.default_rng(2).normal(size=(40, 3))
    nodes_df = make_embeddings_df(spark, enumerate(vectors)).selectExpr(
        "vec_id AS node", "embedding AS vector"
    )
    pairs_df = cosine_range_join(
        nodes_df.selectExpr("node AS query", "vector", "0.9D AS min_cosine"),
        nodes_df,
        block_values=90,
    )
    assert values(pairs_df.where("query <> node")) == list(
        zip(*np.nonzero(reference_adjacency_matrix(vectors)))
    )


def test_job_matches_brute_force_reference(spark, small_data):
    embeddings = values(
        spark.read.parquet(f"{small_data}/embeddings.parquet"), "vec_id", "embedding"
    )
    result_df = queries.embedding_duplicates(spark, small_data)
    assert values(result_df, *RESULT_COLUMNS) == reference_clusters(
        np.array([vector for _, vector in embeddings])
    )
