"""Validate approximate queries and models on the sample tables against exact results and held-out data."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from tallyloom.plans.catalog import queries as catalog
from tallyloom.plans.catalog.sql import WITH_GAMES
from tallyloom.plans.feedback import queries as feedback
from tallyloom.plans.recipes import expressions
from tallyloom.plans.reviews import queries as reviews
from tallyloom.plans.reviews.sql import EXACT_GENRE_AUDIENCES
from tallyloom.plans.roster import queries as roster
from tallyloom.plans.roster.sql import WITH_ROSTER
from tests.support import assert_within_rank_error, data_folder, rows, run_sql


@pytest.fixture
def folder():
    return data_folder("sf0.01")


@pytest.mark.parametrize(
    ("query", "given", "predicted", "lowest"),
    [
        (
            feedback.post_sentiment_labelling,
            "given_sentiment",
            "predicted_sentiment",
            0.78,
        ),
        (feedback.post_type_labelling, "given_type", "predicted_type", 0.60),
        (reviews.review_vote_model, "voted_up", "predicted_up", 0.78),
    ],
)
def test_held_out_accuracy_meets_threshold(
    spark, folder, query, given, predicted, lowest
):
    result = query(spark, folder)
    is_correct = (col(given) == col(predicted)).cast("int")
    assert (
        result.filter("split_name = 'test'").agg(avg(is_correct)).first()[0] >= lowest
    )
    assert result.filter(col(predicted).isNull()).isEmpty()


def test_saved_model_accuracy_on_manual_labels_meets_threshold(spark, folder):
    is_correct = (col("given_sentiment") == col("predicted_sentiment")).cast("int")
    assert (
        feedback.stored_model_labelling(spark, folder).agg(avg(is_correct)).first()[0]
        >= 0.78
    )


def test_random_column_is_deterministic(spark, folder):
    first, second = (rows(expressions.random_column(spark, folder)) for _ in range(2))
    assert first == second and len({row[-1] for row in first}) == len(first)


def test_approx_roster_quartiles_are_within_rank_error(spark, folder):
    estimates = rows(roster.roster_quartiles_approx(spark, folder))
    assert len(estimates) == 21
    for name, pct, count, estimate in estimates:
        values = [
            row[0]
            for row in run_sql(f"{WITH_ROSTER} SELECT {name} FROM applicants", folder)[
                1
            ]
        ]
        values = [value for value in values if value is not None]
        assert count == len(values)
        assert_within_rank_error(estimate, values, pct, 0.001)


def test_approx_playtime_quantiles_are_within_rank_error(spark, folder):
    playtimes = defaultdict(list)
    sql = "SELECT genre_name, avg_playtime FROM games JOIN listed_genres USING (appid) WHERE avg_playtime IS NOT NULL"
    for genre, playtime in run_sql(WITH_GAMES + sql, folder)[1]:
        playtimes[genre].append(playtime)
    estimates = rows(catalog.genre_playtime_quantiles_approx(spark, folder))
    assert len(estimates) == 3 * len(playtimes)
    for genre, pct, game_count, estimate in estimates:
        assert game_count == len(playtimes[genre])
        assert_within_rank_error(estimate, playtimes[genre], pct, 0.005)


def test_approx_genre_reviewer_counts_are_within_tolerance(spark, folder):
    exact = sorted(run_sql(EXACT_GENRE_AUDIENCES, folder)[1])
    estimates = rows(reviews.genre_reviewers_approx(spark, folder))
    for estimate, (genre, game_count, author_count) in zip(
        estimates, exact, strict=True
    ):
        assert estimate == (
            genre,
            game_count,
            pytest.approx(author_count, rel=0.05, abs=2),
        )


def test_playtime_effects_match_closed_form_ridge_solution(spark, folder):
    training_sql = """
    SELECT ln(avg_playtime), ln(price + 1), (SELECT list(genre_name) FROM listed_genres l WHERE l.appid = g.appid)
    FROM games g WHERE avg_playtime > 0 AND price >= 0"""
    games = run_sql(WITH_GAMES + training_sql, folder)[1]
    genres = sorted(
        {genre for _, _, game_genres in games for genre in game_genres or []}
    )
    design = np.array(
        [
            [1, *[genre in (game_genres or []) for genre in genres], x]
            for _, x, game_genres in games
        ]
    )
    penalty = np.diag([0] + [1] * (len(genres) + 1))
    coefficients = np.linalg.solve(
        design.T @ design + penalty, design.T @ [y for y, _, _ in games]
    )

    _, names, counts, factors = zip(
        *rows(catalog.genre_playtime_effects(spark, folder))
    )
    assert list(names) == ["", *genres, ""]
    assert list(counts) == [*design.sum(axis=0)[:-1], len(games)]
    assert list(factors) == pytest.approx(np.exp(coefficients).tolist(), rel=1e-9)


def test_game_segments_converge_with_low_within_cluster_variance(spark, folder):
    result = np.array(rows(catalog.game_segments(spark, folder)))
    points = result[:, 1:4] / result[:, 1:4].std(axis=0)
    segments = result[:, 4].astype(int) - 1
    assert set(segments) == set(range(5))
    centroids = np.array(
        [points[segments == segment_id].mean(axis=0) for segment_id in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.97
    assert ((points - centroids[segments]) ** 2).sum() <= 0.5 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()
