import numpy as np
import pytest

from aerogrid.llm import embeddings, subspaces
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    find_connected_components,
    create_dataframe,
    with_conflicting_columns,
)

SCHEMA = "vec_id bigint, embedding array<double>"


@pytest.mark.parametrize(
    ("length", "block_width", "threshold", "offset"),
    [(64, 16, 0.9, 0), (10, 3, 0.9, 1), (3, 16, 0.99, 0)],
)
def test_links_and_components_match_brute_force(
    spark, monkeypatch, length, block_width, threshold, offset
):
    monkeypatch.setattr(embeddings, "CHUNK_VALUES", 60 * length)
    monkeypatch.setattr(subspaces, "_BOX_VECTORS", 8)
    rng = np.random.default_rng(length)
    # A third of the vectors form one cluster, and the noise puts many pairs near the threshold.
    centres = rng.normal(offset, size=(150, length))[
        np.maximum(rng.integers(-75, 150, 700), 0)
    ]
    noise = rng.choice([0, 0.01, 0.3, 0.35], (700, 1)) * rng.normal(size=centres.shape)
    vectors = (centres + noise) * rng.choice([1, 3], (700, 1))
    ids = rng.permutation(700).tolist()

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    is_similar = (unit_vectors @ unit_vectors.T >= threshold).tolist()
    components = find_connected_components(ids, lambda a, b: is_similar[a][b])
    df = create_dataframe(spark, list(zip(ids, vectors.tolist())), SCHEMA)
    assert_same_rows(
        embeddings.cluster_embeddings(df, threshold, block_width, sample_rows=101),
        [
            (vec_id, n_links, min_id, vec_id == min_id)
            for vec_id, (min_id, n_links) in zip(ids, components)
        ],
    )


def test_handles_edge_case_rows(spark, either_size):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    cases = [
        (vec_id, vector, 0, vec_id, True)
        for vec_id, vector in enumerate(invalid_vectors * 2)
    ]
    cases += [
        (20, [1.0, 0.0], 4, 20, True),
        (20, [1.0, 0.0], 4, 20, True),
        (21, [1e300, 1e299], 4, 20, False),
        (22, [1e-300, -0.0], 4, 20, False),
        (None, [5.0, 0.1], 4, 20, False),
        (None, [0.0, -1.0], 0, None, True),
        (23, [1.0, 0.0, 0.0], 0, 23, True),
        (24, [0.0, 0.0] + [1.0] * 50_000, 1, 24, True),
        (25, [0.0, 0.0] + [2.0] * 50_000, 1, 24, False),
        (26, [7.0], 0, 26, True),
    ]
    df = with_conflicting_columns(
        create_dataframe(spark, [case[:2] for case in cases], SCHEMA)
    )
    result_df = embeddings.cluster_embeddings(df)
    assert result_df.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert_same_rows(result_df, [(case[0], *case[2:]) for case in cases])


def test_cosine_threshold_is_inclusive(spark):
    vectors = [[1.0, 0.0, 0.0, 0.0], [9.0, 3.0, 3.0, 1.0], [9.0, -3.0, -3.0, -1.000001]]
    result_df = embeddings.cluster_embeddings(
        create_dataframe(spark, list(enumerate(vectors)), SCHEMA)
    )
    assert_same_rows(result_df, [(0, 1, 0, True), (1, 1, 0, False), (2, 0, 2, True)])


def test_handles_empty_input(spark):
    assert (
        embeddings.cluster_embeddings(create_dataframe(spark, [], SCHEMA)).collect()
        == []
    )
