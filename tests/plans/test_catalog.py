import re

import pytest
from pyspark.sql.functions import col, exp, sqrt

from tallyloom.operators.constraints import KeyViolationError
from tallyloom.plans.catalog import loading, queries, reports, views
from tallyloom.plans.catalog.feeds import (
    CATALOG,
    USAGE,
    ingest_feed_workbooks,
    join_feeds,
)
from tallyloom.plans.catalog.schema import TABLES, GameStar
from tallyloom.sources.warehouse import Warehouse
from tests.plans.listing import SQL
from tests.samples import NAN, make_catalog_row, make_usage_row, make_workbook
from tests.support import (
    assert_matches_sql,
    collect_column,
    data_folder,
    rows,
    count_scanned_rows,
)


@pytest.fixture
def star(spark, tmp_path):
    return GameStar(spark, str(tmp_path / "game's star"))


@pytest.fixture
def usage(table):
    return table(
        USAGE.schema,
        *[make_usage_row(appid, appid) for appid in (1, 2, 3, 4)],
        make_usage_row(9, 1, playtime=99),
    )


@pytest.fixture
def catalog(table):
    return table(
        CATALOG.schema,
        make_catalog_row(5, 1, "late"),
        make_catalog_row(1, 1, "M; M"),
        make_catalog_row(2, 2, None, NAN),
        make_catalog_row(3, None),
    )


@pytest.fixture
def additions(table):
    return table(
        CATALOG.schema,
        make_catalog_row(1, 1, "changed"),
        make_catalog_row(2, 3, "Z;M;A"),
        make_catalog_row(3, 77, "unplayed"),
    )


def collect_tables(star):
    return {name: rows(star.spark.table(star.table_name(name))) for name in TABLES}


def test_reset_empties_only_star_schema_tables(star, catalog, spark, table):
    star.warehouse.replace_all({"dim_game": catalog, "bystander": catalog})
    for _ in range(2):
        star.reset()
        assert collect_tables(star) == dict.fromkeys(TABLES, [])
        spark.sql(f"INSERT INTO {star.table_name('dim_game')} (appid) VALUES (1)")
        spark.sql(
            f"INSERT INTO {star.table_name('dim_game')} (appid, price) VALUES (2, NULL)"
        )
        star.append(
            {
                "dim_game": table(
                    "name string, release_date string, appid int", ("a", None, 3)
                )
            },
            "by-hand",
        )
        assert rows(star.warehouse.read("dim_game"), "appid", "price") == [
            (1, 0.0),
            (2, None),
            (3, 0.0),
        ]
    assert star.warehouse.read("bystander").count() == 4
    assert star.keys() == {name: definition.keys for name, definition in TABLES.items()}


def test_reset_does_not_drop_managed_table_with_same_name(spark, tmp_path):
    spark.sql("CREATE DATABASE someone_elses")
    spark.range(3).write.saveAsTable("someone_elses.dim_game")
    with pytest.raises(ValueError, match="managed"):
        GameStar(spark, str(tmp_path), "someone_elses").reset()
    assert spark.table("someone_elses.dim_game").count() == 3


def test_load_reports_row_counts_and_quarantines_rejected_rows(star, catalog, usage):
    report = loading.load_star(catalog, usage, star)
    assert report.matched_games == 2
    assert report.table_rows == dict.fromkeys(TABLES, 2) | {"dim_genre": 1}
    assert rows(
        loading.read_games_with_genres(star),
        "appid",
        "price",
        "avg_playtime",
        "genre_names",
    ) == [
        (1, 1.0, 10, "M;M"),
        (2, None, 10, None),
    ]
    assert rows(
        star.warehouse.read(loading.get_rejects_table_name(1)),
        "feed",
        "row_no",
        "reason",
    ) == [
        ("catalog", 3, "null_key"),
        ("catalog", 5, "repeated_key"),
        ("usage", 9, "repeated_key"),
    ]


@pytest.mark.parametrize("stopped_at", ["dim_game", "dim_genre", "bridge_game_genre"])
def test_interrupted_append_resumes_idempotently(
    spark, star, catalog, additions, usage, stop_before_append, stopped_at
):
    loading.load_star(catalog, usage, star)
    stop_before_append(stopped_at)
    with pytest.raises(InterruptedError):
        loading.append_delivery(additions, usage, star, load_no=2)

    restarted = GameStar(spark, star.warehouse.location, f"restarted_at_{stopped_at}")
    report = loading.append_delivery(additions, usage, restarted, load_no=2)
    snapshot = collect_tables(restarted)
    assert snapshot["dim_genre"] == [(1, "M"), (2, "A"), (3, "Z")]
    assert rows(
        loading.read_games_with_genres(restarted), "appid", "load_no", "genre_ids"
    ) == [
        (1, 1, "1;1"),
        (2, 1, None),
        (3, 2, "1;2;3"),
    ]
    assert ("catalog", 1, "already_stored") in rows(
        star.warehouse.read("rejected_load_2"), "feed", "appid", "reason"
    )
    assert loading.append_delivery(additions, usage, restarted, load_no=2) == report
    assert collect_tables(restarted) == snapshot


def test_append_skips_loaded_rows_and_fails_on_reused_load_no_or_key_violation(
    spark, star, catalog, additions, usage
):
    loading.load_star(catalog, usage, star)
    snapshot = collect_tables(star)
    assert loading.append_delivery(catalog, usage, star, load_no=2).matched_games == 0
    with pytest.raises(ValueError, match="another delivery"):
        loading.append_delivery(additions, usage, star, load_no=2)
    assert collect_tables(star) == snapshot

    spark.sql(f"INSERT INTO {star.table_name('fact_review')} (appid) VALUES (3)")
    snapshot = collect_tables(star)
    with pytest.raises(KeyViolationError, match="fact_review.appid: repeated_key 3"):
        loading.append_delivery(additions, usage, star, load_no=3)
    assert collect_tables(star) == snapshot


def test_append_key_validation_avoids_full_table_scan(
    spark, star, additions, usage, configure, monkeypatch
):
    configure("spark.sql.adaptive.enabled", False)
    star.reset()
    history = spark.range(10, 500_000).selectExpr(
        "id appid", "'x' name", "'' release_date"
    )
    star.append({"dim_game": history}, "history")
    scanned_rows, name = [], "dim_game"
    monkeypatch.setattr(
        loading,
        "require_keys",
        lambda tables, _: scanned_rows.append(count_scanned_rows(tables[name], name)),
    )
    assert loading.append_delivery(additions, usage, star, load_no=2).matched_games == 2
    assert scanned_rows[0] <= 25_000


def test_workbook_load_converts_excel_serial_numbers_to_dates(spark):
    games = queries.catalog_uploads_to_star(spark, data_folder("sf0.01")).collect()
    dates = [game.release_date or "" for game in games]
    assert len({game.appid for game in games}) == len(games) > 500
    assert (
        sum(
            bool(re.fullmatch(r"(19|20)\d\d-\d\d-\d\d( \d\d:\d\d:\d\d)?", date))
            for date in dates
        )
        > len(dates) / 2
    )
    assert not any(re.fullmatch(r"\d{5}(\.\d+)?|190\d-.*", date) for date in dates)


def test_written_reports_match_reference_sql(spark, star):
    folder = data_folder("sf0.001")
    manifest = reports.run_analysis(
        CATALOG.read(spark, folder), USAGE.read(spark, folder), star
    )
    assert rows(reports.write_reports(star)) == rows(manifest)
    for name in collect_column(manifest, "output_name"):
        is_view = name.startswith("view_")
        output = (
            spark.newSession().table(star.table_name(name))
            if is_view
            else star.warehouse.read(name)
        )
        assert_matches_sql(output, SQL[name.removeprefix("view_")], folder)


def test_opportunity_index_uses_custom_expression_and_nulls_non_finite_values(
    catalog, usage
):
    games = join_feeds(catalog, usage)
    doubled = views.build_market_opportunity(games, col("price") * 2)
    assert rows(doubled, "appid", "market_opportunity_index") == [(1, 2.0), (2, None)]
    for non_finite in (exp(col("avg_playtime") * 1000), sqrt(-col("avg_playtime"))):
        assert collect_column(
            views.build_market_opportunity(games, non_finite),
            "market_opportunity_index",
        ) == [None, None]


def test_best_value_ranking_handles_few_rows_with_tied_and_null_scores(table):
    schema = "appid int, name string, price double, avg_playtime int"
    games = table(schema, (3, "c", 1, 5), (2, None, 1, 5), (1, "a", -1, 9))
    assert rows(
        reports.get_best_value_games(games),
        "rank_no",
        "rank_label",
        "scaled_score",
        "score_text",
    ) == [
        (1, None, None, "2"),
        (2, "2위 | c", None, "2"),
        (3, "3위 | a", None, None),
    ]


def test_ingests_feed_workbooks_in_file_order(spark, tmp_path, tmp_path_factory):
    header = ["genres", "name", "unused", "appid", "price", "release_date"]
    (tmp_path / "b.xlsx").write_bytes(
        make_workbook(header, ("A", "late", "x", 7), ("A", "odd", "x", 9, "free"))
    )
    (tmp_path / "a.xlsx").write_bytes(
        make_workbook(header[::-1], ("soon", 5, 8), (None, None, 7, None, "early", "B"))
    )
    (tmp_path / "_empty.XLSX").write_bytes(b"")
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("feeds")))
    feed = ingest_feed_workbooks(str(tmp_path), CATALOG, warehouse)
    rejected = rows(
        warehouse.read("rejected_game_catalog"), "file_name", "sheet_row", "reason"
    )
    assert rejected[0][:2] == ("_empty.XLSX", None) and rejected[1:] == [
        ("b.xlsx", 3, "price is not a number")
    ]
    assert feed.dtypes == spark.createDataFrame([], CATALOG.schema).dtypes
    assert rows(feed) == [
        (1, 8, None, "soon", 5.0, None),
        (2, 7, "early", None, None, "B"),
        (3, 7, "late", None, None, "A"),
    ]
