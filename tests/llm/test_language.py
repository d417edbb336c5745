import zlib

import numpy as np
import pytest

from tallyloom.llm import queries
from tallyloom.llm.byte_network import ByteNetwork
from tallyloom.llm.corpus import DOCUMENTS
from tallyloom.llm.language import fit_language_model, identify_language
from tests.llm.plain import EDGE_CASE_TEXTS, read_sample_rows
from tests.support import data_folder, rows


@pytest.fixture(scope="module")
def labelled(spark):
    return DOCUMENTS.read(spark, data_folder("sf0.001"))


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled, steps=100)


def test_predicts_language_of_held_out_documents(spark):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_sample_rows("documents", "sf0.01")
    }
    predictions = queries.language_id(spark, data_folder("sf0.01")).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(true_labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        and 0 <= row.score <= 1
        for row in predictions
    )
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        >= 0.97
    )


def test_prediction_uses_full_text_not_just_prefix(documents, model):
    sample_rows = read_sample_rows("documents")
    text_by_lang = {
        lang: " ".join(row["text"] for row in sample_rows if row["lang"] == lang)
        for lang in model.languages
    }
    mixed_df = documents(
        (1, text_by_lang["en"][:5_000] + text_by_lang["de"] * 20),
        (2, text_by_lang["de"][:5_000] + text_by_lang["en"]),
    )
    assert rows(identify_language(mixed_df, model), "doc_id", "lang_pred") == [
        (1, "de"),
        (2, "en"),
    ]


def test_texts_without_letters_are_undetermined(documents, model):
    input_rows = [*enumerate(EDGE_CASE_TEXTS), (4, "one"), (None, "one")]
    predictions = identify_language(
        documents(*input_rows), model, carry=["text", "score"]
    ).collect()
    assert len(predictions) == len(input_rows)
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            row.lang_pred in model.languages,
            row.score > 0,
            row.lang_pred != "und",
        ) == (has_letter,) * 3
    assert identify_language(documents(), model).count() == 0


def test_model_is_independent_of_ids_duplicates_and_partitioning(labelled):
    shuffled_df = labelled.union(labelled).drop("doc_id", "source").repartition(5)
    baseline_model, shuffled_model = (
        fit_language_model(df, sample_rows=60, steps=5)
        for df in (labelled, shuffled_df)
    )
    assert baseline_model.languages == ["de", "en", "es", "fr"]
    assert all(
        map(
            np.array_equal,
            baseline_model.network.weights,
            shuffled_model.network.weights,
        )
    )


def test_model_without_valid_training_rows_predicts_undetermined(table, documents):
    model = fit_language_model(
        table("text string, lang string", ("words", None), (None, "en"), ("123", "en"))
    )
    assert rows(identify_language(documents((1, "words")), model)) == [(1, "und", 0.0)]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_network = ByteNetwork.untrained(3, rng)
    embedding, *filters, output, bias = (
        weights.astype(float) for weights in initial_network.weights
    )
    network = ByteNetwork(embedding, filters, output, bias)
    windows = rng.integers(9, size=(6, 20))
    labels = [0, 1, 2] * 2

    def compute_loss():
        return -network.log_probabilities(windows)[np.arange(6), labels].mean()

    for weights, gradient in zip(network.weights, network.gradients(windows, labels)):
        loss_before = compute_loss()
        perturbation = 1e-7 * rng.normal(size=weights.shape)
        weights += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )
