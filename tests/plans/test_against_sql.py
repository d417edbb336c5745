from concurrent.futures import ThreadPoolExecutor

import pandas as pd
import pytest

from tallyloom.operators import numbering, skew
from tallyloom.plans.roster import sql as roster_sql
from tests import hostile
from tests.plans.listing import QUERIES, SQL
from tests.support import assert_matches_sql, assert_same_rows, data_folder

ORDERED_QUERIES = {
    "sort_single",
    "sort_multi",
    "sort_by_key",
    "sort_by_period",
    "head_rows",
    "tail_rows",
}
QUERIES_BY_DATASET = {
    "samples": list(SQL),
    "awkward": list(QUERIES),
    "empty": list(QUERIES),
}


@pytest.fixture(scope="module")
def comparisons(spark, request, tmp_path_factory):
    """Return a future per selected test case. Cases run concurrently because each one leaves most cores idle."""
    folders = {
        "samples": data_folder("sf0.01"),
        "awkward": hostile.write_tables(
            tmp_path_factory.mktemp("awkward"), rows=150, nulls=0.12
        ),
        "empty": hostile.write_tables(
            tmp_path_factory.mktemp("empty"), rows=0, nulls=0
        ),
    }

    def run_case(tables, name):
        result = QUERIES[name](spark, folders[tables])
        if name in SQL:
            assert_matches_sql(
                result, SQL[name], folders[tables], ordered=name in ORDERED_QUERIES
            )
        else:
            result.collect()

    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=5) as pool:
        return {
            (case["tables"], case["name"]): pool.submit(run_case, **case)
            for case in cases
        }


@pytest.mark.parametrize(
    ("tables", "name"),
    [(tables, name) for tables, names in QUERIES_BY_DATASET.items() for name in names],
)
def test_query_runs_and_matches_reference_sql_if_defined(comparisons, tables, name):
    comparisons[tables, name].result()


@pytest.mark.parametrize(
    ("name", "across", "value", "function"),
    [
        ("pivot_strict", ["grade"], "row_no", "count"),
        ("pivot_mean_multi", ["court_position", "grade"], "height", "mean"),
    ],
)
def test_pivot_has_one_column_per_observed_value(
    spark, tmp_path, name, across, value, function
):
    folder = hostile.write_tables(tmp_path, rows=300, nulls=0.1)
    roster = pd.read_parquet(f"{folder}/roster.parquet")
    expected = (
        roster.groupby(["school", *across])[value]
        .agg(function)
        .unstack(across)
        .sort_index(axis=1)
        .fillna(0)
    )
    assert_same_rows(
        QUERIES[name](spark, folder).collect(), list(expected.itertuples())
    )


@pytest.mark.parametrize(
    ("name", "open_column", "sql"),
    [
        ("roster_school_workbooks", "first_path", roster_sql.SCHOOL_CONTROL_TOTALS),
        ("scatter_points", "random_size", roster_sql.SIZED_POINTS),
    ],
    ids=["roster_school_workbooks", "scatter_points"],
)
def test_query_matches_sql_except_for_one_unique_column(spark, name, open_column, sql):
    folder = data_folder("sf0.001")
    result = QUERIES[name](spark, folder)
    assert_matches_sql(result.drop(open_column), sql, folder)
    assert result.select(open_column).dropna().distinct().count() == result.count()


@pytest.mark.parametrize(
    "name",
    [
        "feedback_star",
        "game_genre_stats",
        "roster_lookup_by_label",
        "roster_drop_low_scorers",
        "roster_describe",
    ],
)
def test_large_data_code_paths_match_reference_sql(
    spark, tmp_path, monkeypatch, configure, name
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    for threshold, value in {
        "BROADCAST_BYTES": 0,
        "HOT_KEY_PROBE": 1.0,
        "HOT_KEY_ROWS": 4,
    }.items():
        monkeypatch.setattr(skew, threshold, value)
    monkeypatch.setattr(numbering, "SMALLEST_RANGE_ROWS", 3)
    folder = hostile.write_tables(tmp_path, rows=120, nulls=0.1, seed=1)
    assert_matches_sql(QUERIES[name](spark, folder), SQL[name], folder)
