"""Check the physical plan properties that determine whether the jobs scale."""

import re

import pytest

from tests.plans.listing import QUERIES
from tests.support import data_folder, get_physical_plan


@pytest.fixture
def plan(spark, configure):
    """Return a function that gets a query's physical plan, with auto-broadcast disabled to simulate large inputs."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.maxMetadataStringLength", 1_000)
    return lambda name: get_physical_plan(QUERIES[name](spark, data_folder("sf0.1")))


@pytest.mark.parametrize(
    "name",
    [
        "stacked_series",
        "roster_condition_filters",
        "roster_fill_missing",
        "roster_correction_run",
        "top_k",
    ],
)
def test_row_level_queries_avoid_shuffles_and_python_udfs(plan, name):
    assert not re.search(r"\bExchange|Python|Arrow", plan(name))


@pytest.mark.parametrize(
    "name",
    [
        "feedback_star",
        "roster_rekey_sorted",
        "roster_attach_grades",
        "long_series",
        "roster_slice_positions",
    ],
)
def test_global_row_numbering_avoids_single_partition(plan, name):
    assert "SinglePartition" not in plan(name)


@pytest.mark.parametrize(
    "name",
    [
        "school_share_labels",
        "scatter_points",
        "feedback_subtotals",
        "feed_join_suffixed",
    ],
)
def test_totals_and_null_keys_avoid_cross_joins(plan, name):
    assert not re.search("Cartesian|NestedLoop", plan(name))


def test_genre_ranking_shuffles_each_feed_once_and_prunes_columns(plan):
    plan_text = plan("genre_playtime_top15")
    assert plan_text.count("Exchange hashpartitioning(appid") == 2
    assert "struct<row_no:bigint,appid:bigint,genres:string>" in plan_text
    assert "struct<row_no:bigint,appid:bigint,average_forever:bigint>" in plan_text


def test_filters_are_pushed_down_to_scan(plan):
    assert "GreaterThanOrEqual(height,185)" in plan("filter_rows")
    assert "EqualTo(source_label,공식포럼)" in plan("market_sentiment")
    assert "IsNotNull(school)" in plan("roster_drop_missing_rows")
    assert "LessThanOrEqual(row_no," in plan("roster_slice_by_label")


def test_top_games_per_genre_applies_window_group_limit_before_shuffle(plan):
    assert re.search(r"WindowGroupLimit .* 20, Partial", plan("genre_best_value_games"))


@pytest.mark.parametrize(
    "name",
    ["flatten_reviews", "review_vs_feed_rating", "genre_review_trend", "expand_by_key"],
)
def test_json_payloads_are_parsed_once(plan, name):
    assert plan(name).count("from_json(") == 1
