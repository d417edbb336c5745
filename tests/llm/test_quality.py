from collections import Counter

import numpy as np
import pytest

from tallyloom.llm import queries
from tallyloom.llm.quality import (
    AGAINST,
    FOR,
    RULES,
    Rule,
    assess_quality,
    fit_label_model,
)
from tests.llm.plain import EDGE_CASE_TEXTS, read_sample_rows, words
from tests.support import data_folder, rows

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def brute_force(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    n_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols, failed = sum(map((text or "").count, "#*$%&|<>")), len(
        tokens
    ) < 20 or 100 * n_repeated > 30 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


@pytest.fixture(scope="module")
def clean_texts(sample_texts):
    good_texts = [
        sample_texts[label["doc_id"]]
        for label in read_sample_rows("labels")
        if label["quality"]
    ]
    return [text for text in good_texts if not brute_force(text)[-1]]


def test_base_statistics_match_brute_force(documents, sample_texts):
    sample = list(sample_texts.values())
    texts = [
        *EDGE_CASE_TEXTS,
        "a\n \na\na \n \n<a>\r\n<a>",
        "\n".join(sample * 2),
        *sample,
    ]
    result_df = assess_quality(documents(*enumerate(texts)))
    assert rows(result_df, "doc_id", *BASE_COLUMNS) == [
        (index, *brute_force(text)) for index, text in enumerate(texts)
    ]
    assert (
        result_df.filter("kept and base_failed or p_good not between 0 and 1").count()
        == 0
    )


def test_predictions_agree_with_held_out_labels(spark):
    ground_truth = {
        label["doc_id"]: bool(label["quality"])
        for label in read_sample_rows("labels", "sf0.01")
    }
    predictions = [
        row
        for row in queries.quality_rules(spark, data_folder("sf0.01")).collect()
        if not row.base_failed
    ]
    for is_good in (True, False):
        assert (
            np.mean(
                [
                    row.kept == is_good
                    for row in predictions
                    if ground_truth.get(row.doc_id) is is_good
                ]
            )
            >= 0.98
        )


def test_label_model_recovers_known_accuracies_from_votes():
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.99, 0.97, 0.95, 0.92, 0.98])
    accuracy_on_bad = np.array([0.85, 0.6, 0.75, 0.4, 0.5])
    is_good = rng.random((200_000, 1)) < 0.7
    is_correct = rng.random((len(is_good), 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, FOR, AGAINST) * (
        rng.random(is_correct.shape) < 0.8
    )
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    estimates = [model.good_share, *model.accuracy_on_good, *model.accuracy_on_bad]
    assert estimates == pytest.approx(
        [0.7, *accuracy_on_good, *accuracy_on_bad], abs=0.01
    )


def test_noisy_rule_does_not_reject_good_documents(
    documents, sample_texts, clean_texts
):
    rules = {**RULES, "whim": Rule("false", "n_words % 9 = 0")}
    actual = assess_quality(
        documents(*sample_texts.items()), rules=rules, carry=["text"]
    ).collect()
    kept_flags = [
        row.kept
        for row in actual
        if row.text in clean_texts and row.votes[-1] == AGAINST
    ]
    assert kept_flags and all(kept_flags)


def test_keeps_all_documents_in_clean_corpus(documents, clean_texts):
    assert (
        assess_quality(documents(*enumerate(clean_texts * 20)))
        .filter("not kept")
        .count()
        == 0
    )


def test_handles_duplicate_rows_null_ids_and_empty_input(documents, clean_texts):
    docs_df = documents(
        (1, clean_texts[0]), (1, clean_texts[0]), (None, clean_texts[1]), (None, None)
    )
    result_df = assess_quality(docs_df, carry=["doc_id", "kept", "n_words"])
    assert rows(result_df, "doc_id", "kept") == [
        (1, True),
        (1, True),
        (None, False),
        (None, True),
    ]
    assert assess_quality(documents()).count() == 0
