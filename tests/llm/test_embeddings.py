import numpy as np
import pytest

from tallyloom import runtime
from tallyloom.llm import embeddings, queries
from tallyloom.llm.embeddings import link_similar_vectors
from tallyloom.llm.lattice import ROOTS, LatticeHash, nearest_point
from tests.llm.plain import find_connected_components, read_sample_rows
from tests.support import data_folder, rows

VECTORS_SCHEMA = "vec_id bigint, label int, embedding array<double>"


def brute_force(vectors: list[tuple]) -> list[tuple]:
    ids, labels, values = map(np.array, zip(*vectors))
    unit_vectors = values / np.linalg.norm(values, axis=1, keepdims=True)
    edges = ids[
        np.argwhere(
            np.triu(
                (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels), 1
            )
        )
    ]
    components = find_connected_components(ids.tolist(), edges.tolist())
    return [
        (vec_id, degree, component_id, vec_id == component_id)
        for vec_id, (degree, component_id) in sorted(components.items())
    ]


def rotate_vectors(rng, vectors: np.ndarray, cosine: float) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal -= unit_vectors * (unit_vectors * orthogonal).sum(axis=1, keepdims=True)
    return cosine * unit_vectors + (
        1 - cosine**2
    ) ** 0.5 * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)


def test_nearest_point_returns_lattice_point_with_no_closer_neighbour():
    points = np.random.default_rng(0).normal(0, 3, (2_000, 8))
    decoded = nearest_point(points)
    assert (
        len(ROOTS) == 240
        and (decoded.sum(axis=1) % 2 == 0).all()
        and (decoded % 1 == decoded[:, :1] % 1).all()
    )
    assert ((points - decoded) @ ROOTS.T).max() <= 1 + 1e-12


def test_links_pairs_just_above_threshold_and_none_below(table):
    rng = np.random.default_rng(1)
    base_vectors = rng.normal(size=(1_500, 64))
    values = np.concatenate(
        [
            base_vectors,
            rotate_vectors(rng, base_vectors[:1_000], 0.980001),
            rotate_vectors(rng, base_vectors[1_000:], 0.979999),
        ]
    )
    result_df = link_similar_vectors(
        table(
            VECTORS_SCHEMA,
            *((index, 0, row) for index, row in enumerate(values.tolist())),
        )
    )
    duplicates = rows(result_df.filter("not kept"), "vec_id", "n_links", "component_id")
    assert len(duplicates) >= 990 and set(duplicates) <= {
        (1_500 + index, 1, index) for index in range(1_000)
    }


def test_skewed_cell_counts_each_link_once(table, monkeypatch, salting):
    monkeypatch.setattr(embeddings, "STRIPE_VECTORS", 16)
    rng = np.random.default_rng(2)
    near_duplicates = rotate_vectors(rng, np.tile(rng.normal(size=16), (120, 1)), 0.999)
    values = np.concatenate(
        [
            near_duplicates,
            near_duplicates[:10],
            3 * near_duplicates[:5],
            np.tile(near_duplicates[0], (30, 1)),
            rng.normal(size=(50, 16)),
        ]
    )
    ids = (rng.permutation(999) - 500).tolist()
    vectors = [(vec_id, vec_id % 2, row) for vec_id, row in zip(ids, values.tolist())]
    assert rows(link_similar_vectors(table(VECTORS_SCHEMA, *vectors))) == brute_force(
        vectors
    )


def test_clique_with_less_similar_neighbours_matches_brute_force(table, monkeypatch):
    monkeypatch.setattr(embeddings, "STRIPE_VECTORS", 16)
    rng = np.random.default_rng(3)
    centre = np.tile(rng.normal(size=16), (60, 1))
    values = np.concatenate(
        [
            rotate_vectors(rng, centre, cosine)
            for cosine in (0.9999, 0.9951, 0.9949, 0.99)
        ]
    )
    vectors = [
        (vec_id, 0, row)
        for vec_id, row in enumerate([*values.tolist(), *values[::7].tolist()])
    ]
    # Use enough hash tables that no pair is missed.
    assert rows(
        link_similar_vectors(
            table(VECTORS_SCHEMA, *vectors), hashing=LatticeHash(tables=24)
        )
    ) == brute_force(vectors)


def test_near_duplicates_are_linked_without_generating_tiles(table, monkeypatch):
    monkeypatch.setattr(embeddings, "STRIPE_VECTORS", 1)
    tile_dfs, original_tiles = [], embeddings._tiles
    monkeypatch.setattr(
        embeddings,
        "_tiles",
        lambda *args: tile_dfs.append(original_tiles(*args)) or tile_dfs[0],
    )
    rng = np.random.default_rng(4)
    values = rotate_vectors(rng, np.tile(rng.normal(size=16), (300, 1)), 0.998)
    vectors = [(vec_id, 0, row) for vec_id, row in enumerate(values.tolist())]
    assert rows(link_similar_vectors(table(VECTORS_SCHEMA, *vectors))) == brute_force(
        vectors
    )
    assert tile_dfs[0].count() == 0


def test_intermediate_tables_do_not_store_vectors(table, monkeypatch):
    written_dtypes = []
    original_write = runtime._written
    monkeypatch.setattr(
        runtime,
        "_written",
        lambda df, folder: written_dtypes.extend(df.dtypes)
        or original_write(df, folder),
    )
    vectors = [
        (1, 0, [1.0, 2.0]),
        (2, 0, [1.0, 2.0]),
        (3, 0, [1.0, 2.01]),
        (4, 1, [1.0, 2.0]),
        (5, 0, [2.0, 1.0]),
    ]
    assert rows(link_similar_vectors(table(VECTORS_SCHEMA, *vectors))) == brute_force(
        vectors
    )
    assert written_dtypes and not any(
        "double" in data_type for _, data_type in written_dtypes
    )


def test_embedding_dedup_query_matches_brute_force(spark):
    vectors = [
        (row["vec_id"], row["label"], row["embedding"])
        for row in read_sample_rows("embeddings")
    ]
    assert rows(queries.embedding_dedup(spark, data_folder("sf0.001"))) == brute_force(
        vectors
    )


def test_invalid_vectors_are_not_linked(table):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ] * 2
    unlinked_rows = [
        *((0, vector) for vector in invalid_vectors),
        (None, [1.0, 1.0]),
        (None, [1.0, 1.0]),
        (0, [1.0, 1.0, 0.0]),
    ]
    linked_rows = [
        (100, 0, [1.0, 1.0]),
        (100, 0, [1.0, 1.0]),
        (101, 0, [1e300, 1e300]),
        (102, 0, [1e-300, 1e-300]),
    ]
    vectors_df = table(
        VECTORS_SCHEMA,
        *((index, *row) for index, row in enumerate(unlinked_rows)),
        *linked_rows,
        (None, 0, [1.0, 1.0]),
    )
    assert rows(
        link_similar_vectors(vectors_df.selectExpr("*", "0 id", "0 cells", "0 kept"))
    ) == [
        *((index, 0, index, True) for index in range(len(unlinked_rows))),
        *((vec_id, 2, 100, vec_id == 100) for vec_id in (100, 101, 102)),
        (None, 0, None, True),
    ]
    assert link_similar_vectors(table(VECTORS_SCHEMA)).count() == 0
    with pytest.raises(ValueError):
        link_similar_vectors(vectors_df, threshold=0)
