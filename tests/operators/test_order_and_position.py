import math
from itertools import accumulate
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    spark_partition_id,
    when,
    xxhash64,
)

from tallyloom.operators import numbering, ordering, slicing
from tallyloom.operators.ordering import SortKey, descending
from tests.samples import NAN
from tests.support import collect_column, get_physical_plan, rows

TEXTS = st.sampled_from([None, "", " ", "a", "B", "10번", "2번", '"', "￮", "😀"])
NUMBERS = st.sampled_from([None, NAN, -1.5, 0.0, 2.0, 1e300])


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.tuples(TEXTS, NUMBERS), max_size=60),
    st.booleans(),
    st.booleans(),
    st.integers(1, 5),
)
def test_row_numbers_match_python_sort_order(
    table, pairs, text_desc, number_desc, num_partitions
):
    expected = list(range(len(pairs)))
    for key_idx, reverse in ((1, number_desc), (0, text_desc)):
        non_missing = [
            i
            for i in expected
            if pairs[i][key_idx] is not None and pairs[i][key_idx] == pairs[i][key_idx]
        ]
        ranked = sorted(non_missing, key=lambda i: pairs[i][key_idx], reverse=reverse)
        expected = ranked + [i for i in expected if i not in non_missing]

    df = table(
        "id int, t string, x double", *[(i, *pair) for i, pair in enumerate(pairs)]
    ).repartition(num_partitions)
    with patch.object(numbering, "SMALLEST_RANGE_ROWS", 3):
        numbered = numbering.number_rows(
            df, [SortKey("t", text_desc), SortKey("x", number_desc), "id"], "n"
        )
    assert rows(numbered, "n", "id") == list(enumerate(expected))


def test_hot_key_is_split_across_range_partitions(spark):
    df = spark.range(90_000).withColumn(
        "school", when(col("id") % 3 == 0, 7).otherwise(col("id"))
    )
    numbered = numbering.number_rows(df, ["school", descending("id")], "n", start=3000)
    assert "SinglePartition" not in get_physical_plan(numbered)
    assert rows(numbered.agg(F.min("n"), F.max("n"), count_distinct("n"))) == [
        (3000, 92_999, 90_000)
    ]
    assert (
        max(collect_column(numbered.groupBy(spark_partition_id()).count(), "count"))
        < 20_000
    )


def test_row_numbers_are_stable_under_downstream_projection_and_filter(spark):
    df = spark.range(20_000).withColumn("mixed", xxhash64("id"))
    numbered = numbering.number_rows(df, "mixed", "n")
    row_number_by_id = dict(rows(numbered, "id", "n"))
    assert rows(numbered.filter("id < 50"), "id", "n") == [
        (i, row_number_by_id[i]) for i in range(50)
    ]


def test_running_total(spark):
    df = spark.range(12_000).withColumn("count", col("id") % 7)
    totals = [
        total
        for _, total in rows(
            numbering.running_total(df, "id", "count", "total"), "id", "total"
        )
    ]
    assert totals == list(accumulate(i % 7 for i in range(12_000)))


@pytest.fixture
def scores(table):
    return table(
        "id int, x double", (1, 5.0), (2, None), (3, 9.0), (4, NAN), (5, 5.0), (6, 1.0)
    )


def test_missing_values_sort_last_in_both_directions(scores):
    assert collect_column(ordering.sort_rows(scores, ["x", "id"]), "id") == [
        6,
        1,
        5,
        3,
        2,
        4,
    ]
    assert collect_column(
        ordering.sort_rows(scores, [descending("x"), "id"]), "id"
    ) == [3, 1, 5, 6, 2, 4]
    assert collect_column(ordering.head_rows(scores, ["x", "id"], 2), "id") == [6, 1]
    assert collect_column(ordering.tail_rows(scores, ["x", "id"], 3), "id") == [3, 2, 4]


def test_rankings_break_ties_and_allow_k_above_row_count(scores):
    assert rows(ordering.top_k(scores, "x", 2, ties="id"), "rank_no", "id") == [
        (1, 3),
        (2, 1),
    ]
    assert rows(ordering.bottom_k(scores, "x", 2, ties="id"), "rank_no", "id") == [
        (1, 6),
        (2, 1),
    ]
    assert ordering.top_k(scores, "x", 20, ties="id").count() == 6


def test_period_labels_sort_chronologically(table):
    labels = [
        "상시",
        "9월 18일",
        "9월4일~9월18일",
        "9월18일~10월2일",
        "10월2일~10월16일",
    ]
    assert (
        collect_column(
            ordering.sort_by_period(table("p string", *zip(sorted(labels))), "p"), "p"
        )
        == labels
    )


@pytest.fixture
def labelled(table):
    labels = ["1번", "10번", None, "2번", "5번", "1번", "3번"]
    return table(
        "row_no int, label string", *[(10 * i, label) for i, label in enumerate(labels)]
    ).repartition(3)


@pytest.mark.parametrize("shallow", [0, 4, math.inf])
@pytest.mark.parametrize(
    "places",
    [slice(2), slice(3, None), slice(-3, -1), slice(None, None, -2), slice(9, 20)],
)
def test_take_positions_matches_python_list_slicing(
    labelled, monkeypatch, shallow, places
):
    monkeypatch.setattr(slicing, "SHALLOW_ROWS", shallow)
    expected = sorted((i, 10 * i) for i in range(7)[places])
    assert (
        rows(slicing.take_positions(labelled, "row_no", places), "pos", "row_no")
        == expected
    )


def test_out_of_range_positions_are_ignored(labelled):
    assert rows(slicing.take_positions(labelled, "row_no", [0, -1, 7, -8]), "pos") == [
        (0,),
        (6,),
    ]
    tagged = slicing.tag_positions(
        labelled, "row_no", {"one": 4, "none": [70], "end": slice(6, None)}, "tag"
    )
    assert rows(tagged, "tag", "pos") == [("end", 6), ("one", 4)]


def test_head_and_tail_positions_avoid_shuffle(spark):
    result = slicing.take_positions(
        spark.range(50_000).selectExpr("-id AS id"), "id", [0, 2, -1]
    )
    assert "Exchange" not in get_physical_plan(result) and rows(result) == [
        (0, -49_999),
        (2, -49_997),
        (49_999, 0),
    ]


def test_slice_by_key_follows_row_order(labelled):
    def slice_row_nos(first, last):
        return sorted(
            collect_column(
                slicing.slice_by_key(labelled, "label", first, last, order="row_no"),
                "row_no",
            )
        )

    assert slice_row_nos("1번", "5번") == [0, 10, 20, 30, 40]
    assert slice_row_nos("5번", "1번") == slice_row_nos("1번", "absent") == []


def test_lookup_returns_rows_in_request_order(labelled):
    matches = slicing.lookup_by_key(labelled, "label", ["5번", "9번", "1번", "5번"])
    assert rows(matches, "request_no", "row_no") == [(0, 40), (2, 0), (2, 50), (3, 40)]
    assert collect_column(matches, "request_no") == [0, 2, 2, 3]
    with pytest.raises(KeyError, match="9번"):
        slicing.lookup_by_key(labelled, "label", ["5번", "9번"], strict=True)
