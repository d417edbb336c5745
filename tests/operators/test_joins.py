import random

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from tallyloom.operators import chains, joins, skew
from tests.support import assert_same_rows, collect_column, get_physical_plan, rows


@pytest.mark.parametrize("match_nulls", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_anti", "left_semi"])
def test_salting_preserves_join_results(table, monkeypatch, how, match_nulls):
    monkeypatch.setattr(skew, "HOT_KEY_PROBE", 1.0)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 3)
    left_keys = (
        ["both"] * 12
        + ["left"] * 15
        + ["right", "copies", "cold", "lost"]
        + ["alone"] * 9
        + [None] * 8
    )
    right_keys = ["both"] * 10 + ["left", "cold", "spare"] + ["right"] * 14 + [None] * 7
    left_rows = [(key, index) for index, key in enumerate(left_keys)]
    right_rows = [(key, index) for index, key in enumerate(right_keys)] + [
        ("copies", 0)
    ] * 20

    expected = []
    for key, a in left_rows:
        matches = [
            b
            for right_key, b in right_rows
            if right_key == key and (match_nulls or key is not None)
        ]
        if how in ("inner", "left"):
            expected += [(key, a, b) for b in matches or [None] * (how == "left")]
        elif bool(matches) == (how == "left_semi"):
            expected.append((key, a))
    joined_df = skew.salted_join(
        table("k string, a int", *left_rows),
        table("k string, b int", *right_rows),
        "k",
        how,
        match_nulls=match_nulls,
    )
    assert "__left" in get_physical_plan(joined_df)
    assert_same_rows(joined_df.collect(), expected)


def test_hot_key_is_salted_when_lookup_is_too_large_to_broadcast(
    spark, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 100)
    facts_df = spark.range(200_000).withColumn(
        "k", when(col("id") % 10 > 0, 0).otherwise(col("id"))
    )
    joined_df = skew.lookup_join(
        facts_df, spark.range(1_000).selectExpr("id AS k", "id AS v"), "k"
    )
    partition_sizes = collect_column(
        joined_df.groupBy(spark_partition_id()).count(), "count"
    )
    assert sum(partition_sizes) == 200_000 and max(partition_sizes) < 100_000


def test_many_to_many_key_is_salted_even_for_small_inputs(spark):
    left_df, right_df = (
        spark.range(3_000, numPartitions=1).selectExpr("7 AS k", f"id AS {name}")
        for name in "ab"
    )
    partition_sizes = collect_column(
        skew.salted_join(left_df, right_df, "k").groupBy(spark_partition_id()).count(),
        "count",
    )
    assert sum(partition_sizes) == 9_000_000 and max(partition_sizes) < 3_000_000


def test_broadcast_depends_on_lookup_size_in_bytes(table, configure, monkeypatch):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 1_000)
    facts_df = table("k int", (1,), (2,))
    assert "Broadcast" in get_physical_plan(
        skew.lookup_join(facts_df, table("k int, v string", (1, "short")), "k")
    )
    assert "Broadcast" not in get_physical_plan(
        skew.lookup_join(facts_df, table("k int, v string", (1, "long" * 300)), "k")
    )


def test_join_suffixes_only_colliding_columns_and_supports_null_safe_keys(table):
    left_df = table(
        "name string, k int, a int", ("x", 1, 0), ("y", None, 0), ("z", 2, 0)
    )
    right_df = table("k int, Name string", (1, "p"), (1, "q"), (None, "r"))
    joined_df = joins.join_with_suffixes(left_df, right_df, "k", match_nulls=True)
    assert joined_df.columns == ["k", "name_x", "a", "Name_y"]
    assert rows(joined_df) == [(1, "x", 0, "p"), (1, "x", 0, "q"), (None, "y", 0, "r")]
    sql_semantics_df = joins.join_with_suffixes(left_df, right_df, "k", "left")
    assert rows(sql_semantics_df, "name_x", "Name_y") == [
        ("x", "p"),
        ("x", "q"),
        ("y", None),
        ("z", None),
    ]


def test_join_rejects_duplicate_column_names_after_suffixing(table):
    with pytest.raises(ValueError, match="repeated"):
        joins.join_with_suffixes(
            table("k int, v int, v_y int"), table("k int, v int"), "k"
        )


def test_reindex_flags_unmatched_keys_or_raises_when_strict(table):
    df = table("k string, v int", ("a", 1), ("a", None))
    keys_df = table("n int, k string", (0, "b"), (1, "a"))
    assert rows(joins.reindex_by_keys(df, keys_df, "k")) == [
        (0, "b", False, None),
        (1, "a", True, 1),
        (1, "a", True, None),
    ]
    with pytest.raises(KeyError, match="'b'"):
        joins.reindex_by_keys(df, keys_df, "k", strict=True)


def test_attach_by_position_reports_length_mismatch(table):
    df = table("row_no int", (30,), (10,), (20,))
    values_df = table("row_no int, grade int", (8, 2), (7, None))
    with pytest.warns(joins.LengthMismatchWarning, match="2 values"):
        result_df = joins.attach_by_position(df, "row_no", values_df, "row_no", "grade")
    assert rows(result_df) == [(0, 10, None), (1, 20, 2), (2, 30, None)]
    with pytest.warns(joins.LengthMismatchWarning):
        assert (
            joins.attach_by_position(
                df.filter("row_no = 30"), "row_no", values_df, "row_no", "grade"
            ).count()
            == 1
        )
    with pytest.raises(ValueError, match="3 rows"):
        joins.attach_by_position(
            df, "row_no", values_df, "row_no", "grade", strict=True
        )


def follow_renames(name, renames):
    seen = []
    while renames.get(name, name) != name:
        if name in seen:
            return None, None, True
        seen.append(name)
        name = renames[name]
    return name, len(seen), False


@pytest.mark.parametrize("longest", [0, 1, 7, 8, 9, 64, 150])
def test_transitive_replacement_matches_sequential_traversal(table, longest):
    rng = random.Random(longest)
    renames = {f"c{index}": f"c{index + 1}" for index in range(longest)}
    if longest:
        renames |= {
            "same": "same",
            "to same": "same",
            "x": "y",
            "y": "x",
            "to swap": "x",
        }
        renames |= {f"r{index}": f"r{rng.randrange(8)}" for index in range(6)}
    names = [*renames, "unlisted", None]
    replacements_df = table("a string, b string", *renames.items())
    resolved_df = chains.replace_transitively(
        table("s string", *zip(names)), "s", replacements_df, "f"
    )
    assert_same_rows(
        resolved_df.collect(),
        [(name, *follow_renames(name, renames)) for name in names],
    )
