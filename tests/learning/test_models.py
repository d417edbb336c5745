import random

import numpy as np
import pytest

from tallyloom.learning.ridge import fit_tag_model
from tallyloom.learning.segments import assign_segments
from tallyloom.learning.text import classify_texts
from tests.support import collect_column, rows

TEXTS_SCHEMA = "id bigint, text string, label int"


def test_bigrams_capture_negation_without_leaking_test_labels(table):
    phrases = [("so good", 0), ("not bad", 0), ("so bad", 1), ("not good", 1)]
    train_rows = [(5 * index + 1, *phrases[index % 4]) for index in range(40)]
    mislabelled_test_rows = [
        (-5 * index, text, 1 - label)
        for index, (text, label) in enumerate(phrases * 50)
    ]
    incomplete_rows = [(2, "NOT good!", None), (3, "", None), (4, None, 1)]
    result = classify_texts(
        table(TEXTS_SCHEMA, *train_rows, *mislabelled_test_rows, *incomplete_rows),
        "text",
        "label",
        "id",
        yes_no=(1, 0),
    )

    assert (result.test_rows, result.accuracy) == (200, 0.0)
    assert result.predictions.filter(
        "split_name = 'train' AND predicted != label"
    ).isEmpty()
    negated_row, empty_text_row = rows(
        result.predictions.filter("split_name = 'unlabelled'"),
        "id",
        "predicted",
        "probability",
    )
    assert (
        negated_row[1] == 1
        and negated_row[2] > 0.8
        and empty_text_row[2] == pytest.approx(0.5)
    )


@pytest.mark.parametrize(
    ("label", "expected"), [(None, (0, 0.5)), (0, (0, 0.0)), (1, (1, 1.0))]
)
def test_classifier_handles_zero_or_one_class(table, label, expected):
    result = classify_texts(
        table(TEXTS_SCHEMA, (1, "a", label), (2, "b", None)),
        "text",
        "label",
        "id",
        yes_no=(1, 0),
    )
    assert rows(result.predictions, "predicted", "probability") == [expected] * 2
    assert result.accuracy is None


def test_classifier_predicts_rarest_of_thousands_of_labels(table):
    train_rows = [
        (5 * index + 1, f"about word{label}", label)
        for index, label in enumerate([*range(2_048)] * 3 + [2_048])
    ]
    predictions_df = classify_texts(
        table(TEXTS_SCHEMA, *train_rows, (2, "word2048", None)), "text", "label", "id"
    ).predictions
    assert (
        predictions_df.filter("predicted = coalesce(label, 2048)").count()
        == len(train_rows) + 1
    )


def test_exact_and_iterative_ridge_solvers_agree(table, monkeypatch):
    rng = random.Random(5)
    data = [
        (rng.gauss(5, 3), rng.random(), rng.sample("abcdef", index % 4))
        for index in range(60)
    ]
    df = table("y double, x double, tags array<string>", *data).coalesce(1)
    exact_model = fit_tag_model(df, "y", "x", "tags")
    monkeypatch.setattr("tallyloom.learning.ridge.EXACT_COEFFICIENTS", 0)
    iterative_model = fit_tag_model(df, "y", "x", "tags")
    assert (iterative_model.base, iterative_model.slope) == pytest.approx(
        (exact_model.base, exact_model.slope), abs=1e-5
    )
    assert iterative_model.tag_effects == pytest.approx(
        exact_model.tag_effects, abs=1e-5
    )


@pytest.mark.parametrize("always", [[], ["everywhere"]])
def test_ridge_matches_closed_form_solution(table, always):
    rng = random.Random(3)
    tags = ["", "a", "b", "c", *always]
    data = [
        (rng.gauss(5, 3), rng.random(), rng.sample(tags[:4], index % 4) + always)
        for index in range(60)
    ]
    design_matrix = np.array(
        [[1, x, *[tag in row_tags for tag in tags]] for _, x, row_tags in data]
    )
    penalty = np.diag([0] + [1] * (1 + len(tags)))
    expected = np.linalg.solve(
        design_matrix.T @ design_matrix + penalty,
        design_matrix.T @ [y for y, _, _ in data],
    )

    model = fit_tag_model(
        table("y double, x double, tags array<string>", *data), "y", "x", "tags"
    )
    assert [
        model.base,
        model.slope,
        *map(model.tag_effects.get, tags),
    ] == pytest.approx(expected, abs=1e-9)


def test_ridge_on_single_row_fits_intercept_only(table):
    model = fit_tag_model(
        table("y double, x double, tags array<string>", (2.0, 1.0, ["a"])),
        "y",
        "x",
        "tags",
    )
    assert (model.rows, model.base, model.slope, model.tag_effects) == (
        1,
        2.0,
        0.0,
        {"a": 0.0},
    )


def test_five_distinct_points_yield_five_segments_despite_skew(table):
    points = [(0.0, 7.0)] * 2_000 + [(x, 7.0) for x in (0.001, 0.002, 5.0, 900.0)]
    segmented_df = assign_segments(
        table("x double, constant double", *points), ["x", "constant"], 5
    )
    assert sorted(collect_column(segmented_df.distinct(), "segment")) == [1, 2, 3, 4, 5]


@pytest.mark.parametrize("values", [[], [1.0, 1.0], [1.0, 2.0]])
def test_fewer_points_than_segments(table, values):
    segmented_df = assign_segments(table("x double", *zip(values)), ["x"], 5)
    assert set(collect_column(segmented_df, "segment")) == set(
        range(1, len(set(values)) + 1)
    )


def test_assign_segments_raises_when_clustering_does_not_converge(table, monkeypatch):
    monkeypatch.setattr("tallyloom.learning.segments.MOST_ITERATIONS", 1)
    monkeypatch.setattr("tallyloom.learning.segments.MOST_STARTS", 2)
    with pytest.raises(RuntimeError, match="settled"):
        assign_segments(table("x double", *zip(map(float, range(50)))), ["x"], 5)
