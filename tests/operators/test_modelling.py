import pytest
from pyspark.sql.functions import col, count, count_if, format_string, when

from tallyloom.operators import constraints, dimensions, skew
from tallyloom.operators.constraints import TableConstraints, KeyViolationError
from tests.support import rows


def test_dimension_assigns_ids_in_lexicographic_order(table):
    labels = table("x string", ("9월",), ("10월",), (None,), ("",), ("9월",))
    assert rows(dimensions.build_dimension(labels, "x", "period")) == [
        (1, ""),
        (2, "10월"),
        (3, "9월"),
    ]


def test_new_dimension_ids_continue_from_existing_max(table):
    existing_dim = table("genre_id bigint, genre_name string", (1, "M"), (5, "Z"))
    games = table("genres string", ("Z; B",), ("A;A",), (None,))
    assert rows(
        dimensions.build_token_dimension(games, "genres", "genre", existing_dim)
    ) == [(6, "A"), (7, "B")]


def test_bridge_table_has_one_row_per_token(table):
    games = table("id int, genres string", (1, "B;\tA;A"), (2, ""), (3, None))
    genres = dimensions.build_token_dimension(games, "genres", "genre")
    assert rows(dimensions.build_bridge(games, "id", "genres", genres)) == [
        (1, 2),
        (1, 2),
        (1, 3),
        (2, 1),
    ]


def test_dimension_lookup_handles_hot_key_above_broadcast_threshold(spark, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 1_000)
    skewed_key = when(col("id") < 20_000, col("id")).otherwise(0)
    facts = spark.range(60_000).select(
        skewed_key.alias("n"), format_string("%05d", skewed_key).alias("label")
    )
    keyed = dimensions.lookup_dimension_id(
        facts, "label", dimensions.build_dimension(facts, "label", "thing")
    )
    assert rows(keyed.agg(count("*"), count_if(col("thing_id") == col("n") + 1))) == [
        (60_000, 60_000)
    ]


def test_splits_text_columns_into_separate_table(table):
    base_df, text_df = dimensions.split_text_table(
        table("id int, n int, title string", (1, 2, None)), "id", "title"
    )
    assert (rows(base_df), rows(text_df)) == ([(1, 2)], [(1, "")])


@pytest.fixture
def feed(table):
    return table("row_no int, k int", (5, 1), (2, 1), (3, None), (4, 2), (1, None))


def test_unique_key_check_reports_null_and_duplicate_keys(feed):
    violations = constraints.check_unique_key(feed, "k", "row_no")
    assert rows(violations) == [("null_key", None, 2, 1), ("repeated_key", 1, 2, 2)]


def test_deduplication_keeps_or_rejects_every_row(feed):
    assert rows(constraints.deduplicate_by_key(feed, "k", "row_no")) == [(2, 1), (4, 2)]
    rejected = constraints.get_rejected_rows(feed, "k", "row_no")
    assert rows(rejected) == [
        (1, None, "null_key"),
        (3, None, "null_key"),
        (5, 1, "repeated_key"),
    ]


def test_foreign_key_check_ignores_nulls_in_child_and_parent(feed, table):
    assert rows(
        constraints.check_foreign_key(feed, table("k int", (2,), (2,), (None,)), "k")
    ) == [(1, 2)]


def test_require_keys_enforces_primary_unique_and_foreign_keys(table):
    keys = {
        "parent": TableConstraints("k", unique=("name",)),
        "child": TableConstraints(foreign={"k": "parent"}),
    }

    def validate(parents, children):
        tables = {
            "parent": table("k int, name string", *parents),
            "child": table("k int", *zip(children)),
        }
        constraints.require_keys(tables, keys)

    validate([(1, None), (2, None), (3, "a")], [1, 1, None])
    for parents, children, message in [
        ([(1, "a"), (1, "b")], [], "parent.k: repeated_key 1"),
        ([(None, "a")], [], "parent.k: null_key"),
        ([(1, "a"), (2, "a")], [], "parent.name: repeated_key a"),
        ([(1, "a")], [7], "child.k: not_in_parent 7"),
    ]:
        with pytest.raises(KeyViolationError, match=message):
            validate(parents, children)
