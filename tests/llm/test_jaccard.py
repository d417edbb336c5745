import random
from itertools import combinations

import numpy as np
import pytest

from tallyloom.llm import jaccard, queries
from tallyloom.llm.components import connected_components
from tallyloom.llm.jaccard import link_similar_documents
from tallyloom.llm.set_relations import BlockIndex, SetCollection
from tests.llm.plain import EDGE_CASE_TEXTS, find_connected_components, words
from tests.support import data_folder, rows


def brute_force(texts: dict, width: int = 5, percent: int = 80) -> list[tuple]:
    def extract_shingles(text):
        tokens = words((text or "").encode().lower().decode())
        return {
            tuple(tokens[start : start + width])
            for start in range(max(len(tokens) - width + 1, bool(tokens)))
        }

    shingle_sets = {doc_id: extract_shingles(text) for doc_id, text in texts.items()}
    pairs = combinations([item for item in shingle_sets.items() if item[1]], 2)
    edges = [
        (a, b)
        for (a, x), (b, y) in pairs
        if 100 * (overlap := len(x & y)) >= percent * (len(x) + len(y) - overlap)
    ]
    components = sorted(find_connected_components(shingle_sets, edges).items())
    return [
        (doc_id, len(shingle_sets[doc_id]), component_id, degree)
        for doc_id, (degree, component_id) in components
    ]


@pytest.mark.parametrize("width, percent", [(5, 80), (1, 50)])
def test_synthetic_near_duplicate_clusters_match_brute_force(
    documents, monkeypatch, salting, width, percent
):
    monkeypatch.setattr(jaccard, "STRIPE_SETS", 12)
    rng = random.Random(width)

    def generate_words(count):
        return [f"w{rng.randrange(10**9)}" for _ in range(count)]

    passages = [generate_words(rng.randrange(5, 80)) for _ in range(8)]
    texts = [
        sum(rng.sample(passages, rng.randint(1, 3)), generate_words(rng.randrange(12)))
        for _ in range(120)
    ]
    for _ in range(300):
        text = list(rng.choice([texts[0], texts[-1], rng.choice(texts)]))
        position = rng.randrange(60)
        text[position : position + rng.randrange(3)] = generate_words(rng.randrange(3))
        texts.append(text)
    chain_words = generate_words(400)
    boundary_words = generate_words(14)
    texts += [chain_words[start : start + 100] for start in range(0, 300, 9)] + [
        boundary_words,
        boundary_words[:12],
        boundary_words[3:],
    ]
    texts += [rng.choices("abcdefghijkl", k=rng.randrange(9)) for _ in range(100)]
    texts = [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "É",
        "é",
        "a b",
        "A\n\tB",
        "ab",
    ]
    texts = dict(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))
    result_df = link_similar_documents(
        documents(*texts.items()), shingle_words=width, percent=percent
    )
    assert rows(result_df) == brute_force(texts, width, percent)


def make_near_duplicates(lengths: list[int], edit_counts: list[int]) -> dict[int, str]:
    """Generate variants of one synthetic text, each with the given length and number of replaced words."""
    rng, texts = random.Random(0), {}
    for doc_id, (length, edit_count) in enumerate(zip(lengths, edit_counts)):
        edited_positions = rng.sample(range(length), edit_count)
        texts[doc_id] = " ".join(
            f"x{rng.randrange(9)}" if position in edited_positions else f"w{position}"
            for position in range(length)
        )
    return texts


def test_clique_with_less_similar_neighbours_matches_brute_force(
    documents, monkeypatch
):
    monkeypatch.setattr(jaccard, "STRIPE_SETS", 12)
    rng = random.Random(1)
    texts = make_near_duplicates(
        rng.choices(range(124, 140), k=400), rng.choices([0, 1, 1, 1, 2, 3], k=400)
    )
    assert rows(link_similar_documents(documents(*texts.items()))) == brute_force(texts)


def test_near_duplicates_are_linked_without_generating_tiles(documents, monkeypatch):
    monkeypatch.setattr(jaccard, "STRIPE_SETS", 12)
    tile_dfs, original_tiles = [], jaccard._tiles
    monkeypatch.setattr(
        jaccard,
        "_tiles",
        lambda *args: tile_dfs.append(original_tiles(*args)) or tile_dfs[0],
    )
    texts = make_near_duplicates([200] * 300, [1] * 300)
    assert rows(link_similar_documents(documents(*texts.items()))) == brute_force(texts)
    assert tile_dfs[0].count() == 0


def test_jaccard_join_query_matches_brute_force(spark, sample_texts):
    assert rows(queries.jaccard_join(spark, data_folder("sf0.001"))) == brute_force(
        sample_texts
    )


def test_block_index_prunes_candidates_by_size_and_position():
    sizes = np.array([7, 10, 10, 10, 12, 13])
    reaches = np.array([12, 9, 12, 10, 15, 16])
    index = BlockIndex(
        SetCollection(sizes, np.arange(7), np.zeros(6, np.int64), reaches, np.ones(1)),
        np.ones(6, bool),
    )
    assert index.probe(np.array([0]), np.array([12]), size=10, smallest=8).tolist() == [
        2,
        3,
        4,
    ]


def test_handles_long_texts_duplicate_and_null_ids_and_empty_input(documents):
    text = " ".join(map(str, range(100_004)))
    docs_df = documents(
        (1, text), (1, text), (2, f"{text} more"), (2, None), (None, text)
    )
    assert rows(link_similar_documents(docs_df)) == [
        (1, 100_000, 1, 1),
        (2, 100_001, 1, 1),
        (None, 100_000, None, 0),
    ]
    assert link_similar_documents(documents()).count() == 0


def test_connected_components_on_path_and_star_graphs(table):
    shuffled_ids = random.Random(0).sample(range(100, 200), 100)
    edges = [
        *zip(range(40), range(1, 41)),
        *zip(shuffled_ids, shuffled_ids[1:]),
        *((999, leaf) for leaf in range(900, 950)),
    ]
    components = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    result_df = connected_components(
        table("a bigint, b bigint", *edges, (7, 7), (1, 0))
    )
    assert rows(result_df) == sorted(
        (node, component_id)
        for node, (_, component_id) in components.items()
        if node != component_id
    )
