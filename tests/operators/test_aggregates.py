import random

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyloom.operators import aggregates, charts, pivots, statistics
from tests.samples import NAN
from tests.support import assert_same_rows, assert_within_rank_error, rows


@pytest.fixture
def pupils(table):
    return table(
        "id int, school string, grade int, blocks double",
        (4, "b", 1, NAN),
        (3, "a", 2, 3.0),
        (1, "b", 1, None),
        (2, "a", None, 1.0),
        (5, None, 3, 9.0),
        (6, "a", 1, NAN),
        (7, "a", 2, 2.0),
    ).repartition(3)


def test_group_aggregates_skip_missing_keys_and_values(pupils):
    assert rows(aggregates.group_mean(pupils, "school", "blocks")) == [
        ("a", 2.0),
        ("b", None),
    ]
    assert rows(aggregates.group_sum(pupils.drop("id"), "school")) == [
        ("a", 5, 6.0),
        ("b", 2, 0.0),
    ]
    assert rows(aggregates.group_count(pupils, "school", ["grade", "blocks"])) == [
        ("a", 3, 3),
        ("b", 2, 0),
    ]
    assert rows(aggregates.group_size(pupils, ["school", "grade"])) == [
        ("a", 1, 1),
        ("a", 2, 2),
        ("b", 1, 2),
    ]


def test_global_aggregates(pupils):
    assert rows(aggregates.column_aggregates(pupils, "blocks")) == [
        (1.0, 9.0, 3.75, 15.0, 4)
    ]
    assert rows(aggregates.column_aggregates(pupils.limit(0), "grade")) == [
        (None, None, None, 0, 0)
    ]
    assert rows(aggregates.count_distinct(pupils, "blocks")) == [(4,)]
    assert rows(statistics.get_table_shape(pupils)) == [(7, 4)]


def test_value_counts_rank_by_descending_frequency(pupils):
    counts_df = aggregates.group_value_counts(pupils, "school", "grade")
    assert rows(counts_df) == [
        ("a", 1, 1, 1 / 3, 2),
        ("a", 2, 2, 2 / 3, 1),
        ("b", 1, 2, 1.0, 1),
    ]


def test_distinct_values_and_category_codes_follow_first_occurrence_order(pupils):
    assert rows(aggregates.distinct_values(pupils, "school", "id")) == [
        (1, "b"),
        (2, "a"),
        (3, None),
    ]
    encoded_df = aggregates.encode_categories(pupils, "school", "id")
    assert [code for _, code in rows(encoded_df, "id", "category_no")] == [
        1,
        2,
        2,
        1,
        None,
        2,
        2,
    ]


def test_deduplication_keeps_entire_row(pupils):
    assert rows(aggregates.keep_first(pupils, "school", "id")) == [
        (1, "b", 1, None),
        (2, "a", None, 1.0),
        (5, None, 3, 9.0),
    ]
    last_df = aggregates.keep_last(
        pupils.drop("blocks"), "school", ["grade", "id"], F.count("*").alias("copies")
    )
    assert rows(last_df) == [(4, "b", 1, 2), (5, None, 3, 1), (7, "a", 2, 4)]


def test_profile_columns(pupils):
    assert rows(statistics.profile_columns(pupils)) == [
        ("blocks", 3, "double", 4, 4, 7, 4),
        ("grade", 2, "int", 6, 3, 7, 4),
        ("id", 0, "int", 7, 7, 7, 4),
        ("school", 1, "string", 6, 2, 7, 4),
    ]
    assert rows(statistics.profile_columns(pupils.select("id").limit(0))) == [
        ("id", 0, "int", 0, 0, 0, 1)
    ]


def test_describe_interpolates_quantiles_and_handles_sparse_columns(table):
    df = table(
        "a int, b double, c int",
        (1, 7.0, None),
        (2, NAN, None),
        (4, None, None),
        (9, None, None),
    )
    assert_same_rows(
        statistics.describe_numeric(df).collect(),
        [
            ("a", 4, 16.0, 4.0, (38 / 3) ** 0.5, 1.0, 1.75, 3.0, 5.25, 9.0),
            ("b", 1, 7.0, 7.0, None, 7.0, 7.0, 7.0, 7.0, 7.0),
            ("c", 0, 0.0, *[None] * 7),
        ],
    )


def test_describe_is_exact_across_many_range_buckets(table):
    rng = random.Random(1)
    data = [
        (rng.gauss(1e6, 1), float(rng.choice([0, 0, rng.randrange(9_000)])))
        for _ in range(15_002)
    ]
    expected = [
        (
            name,
            len(v),
            v.sum(),
            v.mean(),
            v.std(ddof=1),
            *np.quantile(v, [0, 0.25, 0.5, 0.75, 1]),
        )
        for name, v in zip("ab", np.array(data).T)
    ]
    assert_same_rows(
        statistics.describe_numeric(table("a double, b double", *data)).collect(),
        expected,
    )


def test_approximate_quantiles_are_within_rank_error(table):
    rng = random.Random(2)
    values = [rng.lognormvariate(0, 2) for _ in range(30_000)]
    df = table(
        "x double, empty double", *[(value, NAN) for value in values]
    ).repartition(8)
    result_df = statistics.approximate_quantiles(
        df, ["x", "empty"], [25, 99], rank_error=0.002
    )
    assert rows(result_df.filter("column_name = 'empty'")) == [
        ("empty", 25, 0, None),
        ("empty", 99, 0, None),
    ]
    for _, pct, count, estimate in rows(result_df.filter("column_name = 'x'")):
        assert count == len(values)
        assert_within_rank_error(estimate, values, pct, 0.002)


def test_correlation_uses_complete_pairs_and_is_null_for_zero_variance(table):
    points = [
        ("line", 1, 6.0),
        ("line", 2, 4.0),
        ("line", 3, 2.0),
        ("line", 9, None),
        ("one", 1, 1.0),
    ]
    points += [
        ("flat", 1, 0.1),
        ("flat", 2, 0.1),
        ("flat", 3, 0.1),
        ("flat", None, 5.0),
    ]
    result_df = (
        table("g string, x int, y double", *points)
        .groupBy("g")
        .agg(statistics.pearson_correlation("x", "y"))
    )
    assert_same_rows(
        result_df.collect(), [("flat", None), ("line", -1.0), ("one", None)]
    )


@pytest.fixture
def cells(table):
    schema = "p string, region string, mood string, v double"
    return table(
        schema,
        ("1월", "국내", "긍정", 1.0),
        ("1월", "국내", "부정", 3.0),
        ("2월", "해외", "긍정", 5.0),
    )


def test_pivot_strict_fills_missing_cells_and_rejects_duplicates(cells):
    wide_df = pivots.pivot_strict(cells, "p", "mood", "v")
    assert wide_df.columns == ["p", "긍정", "부정"] and rows(wide_df) == [
        ("1월", 1.0, 3.0),
        ("2월", 5.0, 0.0),
    ]
    with pytest.raises(PySparkException, match="repeated cell"):
        pivots.pivot_strict(cells, "p", "region", "v").collect()


def test_pivot_mean_averages_values_and_flattens_column_levels(cells):
    assert rows(pivots.pivot_mean(cells, "p", "region", "v", {"국내": "home"})) == [
        ("1월", 2.0),
        ("2월", 0.0),
    ]
    assert pivots.pivot_mean(cells, "p", ["region", "mood"], "v").columns == [
        "p",
        "국내_긍정",
        "국내_부정",
        "해외_긍정",
    ]


def test_pivot_rejects_name_collisions_and_too_many_columns(table, cells, configure):
    ambiguous_df = table(
        "p int, a string, b string, v int", (1, "x_y", "z", 1), (1, "x", "y_z", 2)
    )
    with pytest.raises(ValueError, match="collide"):
        pivots.pivot_mean(ambiguous_df, "p", ["a", "b"], "v")
    configure("spark.sql.pivotMaxValues", 1)
    with pytest.raises(ValueError, match="more than 1"):
        pivots.pivot_mean(cells, "p", "mood", "v")


@pytest.fixture
def scores(table):
    return table(
        "id int, a bigint, b bigint, c double", (9, 5, None, 2.5), (3, 70, 11, 1.0)
    )


def test_stacked_series_offsets_are_cumulative(scores):
    stacked = rows(
        charts.stacked_series(scores, "id", ["a", "b", "c"]),
        "id",
        "series_no",
        "bar_bottom",
        "bar_top",
    )
    assert [row[2:] for row in stacked] == [
        (0, 70),
        (70, 81),
        (81, 82),
        (0, 5),
        (5, None),
        (None, None),
    ]


def test_grouped_bars_are_centered_on_x_position(scores):
    bars_df = charts.grouped_series(scores, "id", "id", ["a", "b"], bar_width=0.5)
    assert rows(bars_df, "bar_x", "amount") == [
        (-0.25, 70),
        (0.25, 11),
        (0.75, 5),
        (1.25, None),
    ]


def test_long_series_preserves_nulls(scores):
    points_df = charts.long_series(scores, "id", "id", ["b", "c"])
    assert rows(points_df.filter("pos = 1")) == [
        (1, 9, "b", None, None),
        (1, 9, "c", 2.5, "2"),
    ]


def test_small_pie_wedges_have_empty_labels(table):
    shares_df = charts.add_share_labels(
        charts.share_of_total(table("n int", (625,), (176,), (100,), (99,)), "n")
    )
    assert rows(shares_df, "n", "share_text", "wedge_text") == [
        (99, "10%", ""),
        (100, "10%", " 10%"),
        (176, "18%", " 18%"),
        (625, "62%", " 62%"),
    ]


def test_scatter_colors_are_scaled_over_all_input_rows(table):
    df = table(
        "id int, a int, b int, g int",
        (1, 1, 1, 1),
        (2, 1, 1, 2),
        (3, None, 1, 3),
        (4, 1, 1, None),
    )
    points_df = charts.scatter_points(df, "id", "a", "b", "g")
    assert rows(points_df, "id", "marker_size", "colour_value") == [
        (1, 500, 0.0),
        (2, 1000, 0.5),
        (4, None, None),
    ]
    assert rows(
        charts.min_max_scale(df, "b", "scaled").select("scaled").distinct()
    ) == [(None,)]
