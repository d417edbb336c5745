import math
import random
from collections import Counter

import pytest

from tallyloom.llm import queries
from tallyloom.llm.mixing import apply_mix, plan_mix
from tests.llm.plain import EDGE_CASE_TEXTS, read_sample_rows, words
from tests.support import data_folder, get_physical_plan, rows

DOCS_SCHEMA = "doc_id bigint, source string, text string, size string, taken string"
SETTINGS = {"budget": 1.5, "max_epochs": 2, "block_words": 16, "shard_blocks": 50}


def water_filling_targets(sizes: Counter) -> dict:
    """Compute per-source targets for weights 3, 1, 2 by repeatedly capping and redistributing the excess."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: (3, 1, 2)[index % 3] for index, source in enumerate(sources)
    }, {}
    while True:
        level = (1.5 * sizes.total() - sum(targets.values())) / sum(weights.values())
        capped = {
            source: 2 * sizes[source]
            for source in weights
            if level * weights[source] > 2 * sizes[source]
        }
        if not capped:
            return {
                source: (
                    targets[source] if source in targets else level * weights[source]
                )
                for source in sources
            }
        targets |= capped
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }


def sum_by_key(pairs) -> Counter:
    counter = Counter()
    for key, value in pairs:
        counter[key] += value
    return counter


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(0)
    texts = [*EDGE_CASE_TEXTS, *(" w\n" * rng.randrange(60) for _ in range(400))]
    sources = rng.choices(
        ["hot", "hot", "hot", "Z", "a", "é", "😀", "￿", "", None], k=len(texts)
    )
    return [
        (index, *row, "x", "x")
        for index, row in enumerate(
            [("empty", ""), ("tiny", "a b"), *zip(sources, texts)]
        )
    ]


@pytest.fixture(scope="module")
def mix(table, corpus):
    return plan_mix(table(DOCS_SCHEMA, *corpus), (3, 1, 2), **SETTINGS)


def test_quotas_match_sequential_sainte_lague_apportionment(corpus, mix):
    targets = water_filling_targets(
        sum_by_key((source, len(words(text))) for _, source, text, *_ in corpus)
    )
    actual_targets = dict(rows(mix.documents, "source", "target"))
    assert actual_targets == pytest.approx(targets)
    block_counts, quotas = Counter(), Counter()
    for block_index in range(math.ceil(round(sum(targets.values()), 6) / 16)):
        next_source = max(
            targets,
            key=lambda source: actual_targets[source] / (2 * block_counts[source] + 1),
        )
        block_counts[next_source] += 1
        quotas[block_index // 50, next_source] += 1
    assert {
        (shard, source): blocks for shard, source, blocks in mix.quotas.collect()
    } == quotas
    sampled_counts, sizes = (
        sum_by_key(rows(mix.documents, "source", name)) for name in ("taken", "size")
    )
    assert sampled_counts == Counter(
        {
            source: min(16 * block_counts[source], 2 * sizes[source])
            for source in targets
        }
    )


def test_blocks_are_full_and_sampled_without_replacement_per_epoch(mix):
    segments = mix.pieces.collect()
    word_keys = [
        (row.doc_id, row.epoch, row.first_word + offset)
        for row in segments
        for offset in range(row.words)
    ]
    assert len(set(word_keys)) == len(word_keys)
    partial_sizes = [
        size
        for size in sum_by_key((row.seat, row.words) for row in segments).values()
        if size != 16
    ]
    assert (
        len(partial_sizes)
        <= mix.documents.where("target = 2 * source_size")
        .select("source")
        .distinct()
        .count()
    )


def test_apply_mix_outputs_sampled_words(table, corpus, mix):
    mixed = rows(apply_mix(table(DOCS_SCHEMA, *corpus), mix), "doc_id", "text")
    assert all(corpus[doc_id][2].startswith(text) for doc_id, text in mixed)
    sampled_counts = sum_by_key(rows(mix.documents, "doc_id", "taken"))
    assert (
        sum_by_key((doc_id, len(words(text))) for doc_id, text in mixed)
        == sampled_counts
    )


def test_sampling_is_deterministic_per_seed_and_uses_no_python_udfs(table, corpus, mix):
    shuffled_df = table(DOCS_SCHEMA, *reversed(corpus)).repartition(3)
    assert rows(plan_mix(shuffled_df, (3, 1, 2), **SETTINGS).documents) == rows(
        mix.documents
    )
    assert rows(plan_mix(shuffled_df, (3, 1, 2), **SETTINGS, seed=1).documents) != rows(
        mix.documents
    )
    assert not any(
        node in get_physical_plan(mix.documents)
        for node in ("Python", "Arrow", "Pandas", "Cartesian")
    )


def test_source_mix_query_meets_targets_within_one_block(spark):
    sample = read_sample_rows("documents", "sf0.01")
    actual = queries.source_mix(spark, data_folder("sf0.01")).collect()
    targets = water_filling_targets(
        sum_by_key((row["source"], len(words(row["text"]))) for row in sample)
    )
    assert {row.doc_id: row.size for row in actual} == {
        row["doc_id"]: len(words(row["text"])) for row in sample
    }
    assert {row.source: row.target for row in actual} == pytest.approx(targets)
    assert dict(sum_by_key((row.source, row.taken) for row in actual)) == pytest.approx(
        targets, abs=256
    )
    assert all(0 <= row.taken <= 2 * row.size for row in actual)


@pytest.mark.parametrize("budget, web, unknown", [(0.4, 90, 30), (1.0, 100, 100)])
def test_named_weights_exclude_unlisted_sources(table, budget, web, unknown):
    docs_df = table(
        DOCS_SCHEMA,
        *(
            (index, source, "w " * 10, "", "")
            for index, source in enumerate(["web", "spam", None] * 10)
        )
    )
    mix = plan_mix(
        docs_df, {"web": 3, None: 1, "absent": 5}, budget=budget, block_words=5
    )
    assert sum_by_key(rows(mix.documents, "source", "taken")) == Counter(
        {"web": web, None: unknown}
    )
    assert dict(rows(mix.quotas, "source", "blocks")) == {
        "web": web // 5,
        None: unknown // 5,
    }


def test_handles_duplicate_rows_null_ids_and_input_without_words(table):
    duplicates_df = table(
        DOCS_SCHEMA, *[(1, "a", "x y", "", "")] * 2, (None, None, "x y z w", "", "")
    )
    assert rows(
        plan_mix(duplicates_df, [1], block_words=2).documents, "doc_id", "taken"
    ) == [(1, 2), (1, 2), (None, 4)]
    assert rows(
        plan_mix(table(DOCS_SCHEMA, (1, "a", None, "", "")), [1]).documents
    ) == [(1, "a", 0, 0, 0.0, 0)]
    assert plan_mix(table(DOCS_SCHEMA), [1]).documents.count() == 0
