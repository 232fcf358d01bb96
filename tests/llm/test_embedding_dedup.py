import math

import numpy as np
import pytest

from rankfactor.llm import embedding_dedup
from rankfactor.llm.embedding_dedup import SignHashing, embedding_components
from rankfactor.sources.tables import small_table
from tests.llm.corpus import connected_components, rows_by, with_conflicting_columns

SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT"


@pytest.mark.usefixtures("tiny_tasks")
def test_matches_brute_force_when_a_group_spans_many_tiles(spark):
    rng = np.random.default_rng(10)
    centroids = rng.normal(size=(12, 16))[
        np.r_[np.zeros(60, int), rng.integers(12, size=100)]
    ]
    vectors = centroids + rng.normal(size=centroids.shape) * rng.choice(
        [0, 0.1, 0.3], (160, 1)
    )
    labels = rng.integers(2, size=160)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(160, dtype=bool)
    )
    component_ids = connected_components(range(160), np.argwhere(adjacency).tolist())

    df = small_table(
        spark, list(zip(range(160), vectors.tolist(), labels.tolist())), SCHEMA
    )
    actual = embedding_components(
        with_conflicting_columns(df, "id", "group", "kept", "digest")
    )
    assert rows_by(actual, "vec_id") == {
        i: {
            "n_links": adjacency[i].sum(),
            "component_id": component_ids[i],
            "kept": component_ids[i] == i,
        }
        for i in range(160)
    }


def test_large_near_duplicate_cluster_avoids_pairwise_comparison(spark, monkeypatch):
    vectors = np.random.default_rng(19).normal(size=(6000, 32))
    vectors[:4000] = 1 + vectors[:4000] / 20
    replication_factors = []
    original_tiled = embedding_dedup._tiled

    def tiled_spy(bucketed_df):
        replication_factors.append(
            original_tiled(bucketed_df).count() / bucketed_df.count()
        )
        return original_tiled(bucketed_df)

    monkeypatch.setattr(embedding_dedup, "_tiled", tiled_spy)
    df = small_table(
        spark, [(i, vector, 0) for i, vector in enumerate(vectors)], SCHEMA
    )
    actual = (
        embedding_components(df).orderBy("vec_id").select("n_links", "component_id")
    )
    assert actual.collect() == [(3999, 0)] * 4000 + [(0, i) for i in range(4000, 6000)]
    assert max(replication_factors) < 1.5


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    singletons = [(i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    singletons += [
        (20, [1.0, 1.0], None),
        (21, [1.0, 1.0], None),
        (22, [1.0, 1.0, 0.0], 1),
    ]
    cluster = [
        (30, [1.0, 1.0], 1),
        (30, [1.0, 1.0], 1),
        (31, [1e300] * 2, 1),
        (32, [1e-300] * 2, 1),
    ]
    actual = embedding_components(
        small_table(spark, [*singletons, *cluster, (None, [1.0] * 2, 1)], SCHEMA)
    )
    assert [tuple(row) for row in actual.orderBy("vec_id").collect()] == [
        (None, 0, None, True),
        *((i, 0, i, True) for i, *_ in singletons),
        *((i, 2, 30, i == 30) for i, *_ in cluster),
    ]


def test_lsh_tables_maintain_recall_as_signature_length_grows():
    rng = np.random.default_rng(11)
    bases = np.linalg.qr(rng.normal(size=(2000, 32, 2)))[0]
    left = bases[..., 0]
    right = bases @ [0.93, math.sqrt(1 - 0.93**2)]
    for n_vectors in (100, 10**6, 10**9):
        lsh = SignHashing.sized(n_vectors, 0.93, 0.01, seed=0)
        collisions = lsh.signatures(left, lsh.tables) == lsh.signatures(
            right, lsh.tables
        )
        assert collisions.any(axis=1).mean() > 0.98
