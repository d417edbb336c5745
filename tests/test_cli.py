import pytest

from tallyloom.cli import main
from tallyloom.operators.constraints import require_keys
from tallyloom.plans.feedback.star import STAR_TABLES
from tallyloom.sources.catalog_tables import get_table_keys
from tests.support import data_folder, rows


@pytest.fixture
def run(warehouse):
    def run_command(*args, with_data=True):
        main(
            [
                *args,
                "--target",
                warehouse.location,
                *["--data", data_folder("sf0.001")] * with_data,
            ]
        )

    return run_command


def test_feedback_commands(run, warehouse, spark):
    run("feedback-load", "--clean", "--label")
    run("feedback-report", "--period", "no such period", with_data=False)
    assert (
        warehouse.read("negative_type_breakdown").isEmpty()
        and not warehouse.read("post_volume_trend").isEmpty()
    )
    query = "SELECT sum(posts) - (SELECT count(period_id) FROM fact_user_feedback) AS gap FROM vw_period_summary"
    run("feedback-sql", "--sql", query, "--into", "answer", with_data=False)
    assert rows(warehouse.read("answer")) == [(0,)]

    run("feedback-declare", "--database", "community", with_data=False)
    tables = {name: spark.table(f"community.{name}") for name in STAR_TABLES}
    assert not any(df.isEmpty() for df in tables.values())
    require_keys(
        tables, {name: get_table_keys(spark, f"community.{name}") for name in tables}
    )


def test_catalog_commands(run, warehouse, spark, capsys):
    run("catalog-load", "--database", "shop")
    initial_count = spark.table("shop.dim_game").count()
    run("catalog-append", "--database", "shop", "--load-no", "2")
    assert spark.table("shop.dim_game").count() > initial_count
    run("catalog-report", "--index", "7", with_data=False)
    assert "game_value_top20" in capsys.readouterr().out
    assert rows(
        spark.sql(
            "SELECT DISTINCT market_opportunity_index FROM shop.view_market_opportunity"
        )
    ) == [(7.0,)]
    run("catalog-reset", "--database", "shop", with_data=False)
    assert spark.table("shop.dim_game").isEmpty()


def test_review_and_roster_commands(run, warehouse, tmp_path):
    for command in (
        "review-store",
        "review-merge",
        "review-export",
        "roster-store",
        "roster-merge",
        "roster-correct",
    ):
        run(command)
    run("roster-export", "--format", "tsv")
    run("stream", "roster-edits")
    assert not any(
        warehouse.read(name).isEmpty()
        for name in ("reviews", "latest_reviews", "roster", "roster_results")
    )
    assert list(tmp_path.glob("*/review_workbooks/*.xlsx")) and list(
        tmp_path.glob("*/tsv/part-*")
    )
