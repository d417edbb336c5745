import os
from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tallyloom.llm.corpus import DOCUMENTS
from tallyloom.llm.queries import VOCABULARY_FILE, quality_rules
from tests.llm import test_jaccard, test_lines
from tests.llm.plain import EDGE_CASE_TEXTS, words
from tests.support import data_folder, rows

STAGES = dict(corpus_pipeline.STAGES)


def test_each_stage_consumes_previous_stage_output(spark, table, sample_texts):
    data_dir = data_folder("sf0.001")
    docs_df = DOCUMENTS.read(spark, data_dir)
    results = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = stage(spark, docs_df, data_dir)
        assert output_df.dtypes == docs_df.dtypes
        results.append(rows(output_df))
        docs_df = table(DOCUMENTS.schema, *results[-1])
    filtered, line_deduped, doc_deduped, _ = (
        {row[0]: row[1] for row in result} for result in results
    )

    assert filtered == {
        row.doc_id: sample_texts[row.doc_id]
        for row in quality_rules(spark, data_dir).collect()
        if row.kept
    }
    assert line_deduped == {
        doc_id: text
        for doc_id, text, _ in test_lines.brute_force(filtered, 2, 100, 2)
        if words(text)
    }
    canonical_ids = [
        doc_id
        for doc_id, _, min_id, _ in test_jaccard.brute_force(line_deduped)
        if doc_id == min_id
    ]
    assert doc_deduped == {doc_id: line_deduped[doc_id] for doc_id in canonical_ids}
    mixed = results[-1]
    assert all(
        doc_deduped[doc_id].startswith(text) and len(text) == n_chars
        for doc_id, text, *_, n_chars in mixed
    )
    assert max(Counter(row[0] for row in mixed).values()) == 2
    total_words = sum(len(words(text)) for text in doc_deduped.values())
    assert sum(len(words(row[1])) for row in mixed) == pytest.approx(
        1.5 * total_words, rel=0.02
    )

    reference_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )
    expected = sorted(
        (row[0], reference_tokenizer.encode(row[1]).ids, True) for row in mixed
    )
    assert (
        rows(corpus_pipeline.run(spark, data_dir), "doc_id", "tokens", "round_trip")
        == expected
    )


@pytest.mark.parametrize(
    "name, expected",
    [
        ("quality_rules", {100: 2, 101: 1, None: 1}),
        ("line_dedup", {0: 1, 100: 1, 101: 1, None: 2}),
        ("jaccard_join", {0: 1, 100: 1, None: 2}),
        ("source_mix", {100: 2, 101: 2}),
        ("bpe", {0: 1, 100: 2, 101: 1, None: 2}),
    ],
)
def test_each_stage_handles_edge_cases_and_empty_input(spark, table, name, expected):
    # Synthetic text, long enough to pass the quality rules.
    prose = " ".join(
        a + b + c
        for a in ("ka", "lo", "mi", "su")
        for b in ("re", "ta", "no", "vi")
        for c in "nrstl"
    )
    input_rows = [
        *(
            (index, text, None, None, None)
            for index, text in enumerate(EDGE_CASE_TEXTS)
        ),
        *[(100, prose, "en", "a", 1)] * 2,
        (101, f"{prose} more", "en", "a", 1),
        (None, prose, "en", "a", 1),
        (None,) * 5,
    ]
    colliding_columns = [
        f"'x' {column}"
        for column in ("key", "kept", "size", "taken", "tokens", "component_id")
    ]
    docs_df = table(DOCUMENTS.schema, *input_rows).selectExpr("*", *colliding_columns)
    row_counts = Counter(
        row.doc_id for row in STAGES[name](spark, docs_df, "").collect()
    )
    assert {
        doc_id: row_counts[doc_id]
        for doc_id in (0, 100, 101, None)
        if row_counts[doc_id]
    } == expected
    assert STAGES[name](spark, table(DOCUMENTS.schema), "").count() == 0
