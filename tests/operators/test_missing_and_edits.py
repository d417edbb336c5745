import pytest
from pyspark.sql.functions import col, upper

from tallyloom.operators import edits, filters, missing
from tests.samples import NAN
from tests.support import rows


@pytest.fixture
def gappy(table):
    schema = "id int, name string, height bigint, blocks double, remark string"
    return table(
        schema,
        (1, "a", 190, 4.0, None),
        (2, "", 0, NAN, None),
        (3, None, None, None, None),
    )


def test_string_fill_value_casts_numeric_columns_to_string(gappy):
    filled_df = missing.fill_missing_all(gappy, "?", key="id")
    assert rows(filled_df) == [
        (1, "a", "190", "4.0", "?"),
        (2, "", "0", "?", "?"),
        (3, "?", "?", "?", "?"),
    ]


def test_numeric_fill_value_preserves_column_types(gappy):
    filled_df = missing.fill_missing(gappy, {"height": -1, "blocks": 0})
    assert filled_df.dtypes == gappy.dtypes
    assert rows(filled_df, "id", "height", "blocks") == [
        (1, 190, 4.0),
        (2, 0, 0.0),
        (3, -1, 0.0),
    ]


def test_fill_from_column_treats_nan_as_missing(gappy):
    assert rows(
        missing.fill_from_column(gappy, "blocks", "height"), "id", "blocks"
    ) == [(1, 4.0), (2, 0.0), (3, None)]


def test_drop_missing_rows(gappy):
    assert rows(missing.drop_missing_rows(gappy, ["name", "height"]), "id") == [
        (1,),
        (2,),
    ]
    assert rows(missing.drop_missing_rows(gappy, ["name", "blocks"]), "id") == [(1,)]
    assert rows(
        missing.drop_missing_rows(gappy, ["name", "blocks"], how="all"), "id"
    ) == [(1,), (2,)]
    assert missing.drop_missing_rows(gappy).isEmpty()


def test_drop_missing_columns(gappy):
    assert missing.drop_missing_columns(gappy.filter("id < 3")).columns == [
        "id",
        "name",
        "height",
    ]
    assert missing.drop_missing_columns(gappy, how="all").columns == [
        "id",
        "name",
        "height",
        "blocks",
    ]
    assert missing.drop_missing_columns(gappy, key="name").columns == ["id", "name"]


def test_filter_and_complement_cover_all_rows(gappy):
    matched_df, unmatched_df = filters.split_rows(gappy, col("blocks") > 1)
    assert (rows(matched_df, "id"), rows(unmatched_df, "id")) == ([(1,)], [(2,), (3,)])
    flagged_df = filters.with_predicate_column(gappy, "many", col("blocks") > 1)
    assert rows(flagged_df, "id", "many") == [(1, True), (2, False), (3, False)]


def test_tag_matches_emits_one_row_per_matching_condition(gappy):
    tagged_df = filters.tag_matches(
        gappy, {"named": col("name").isNotNull(), "tall": col("height") > 1}, "tag"
    )
    assert rows(tagged_df, "tag", "id") == [("named", 1), ("named", 2), ("tall", 1)]


def test_replace_keeps_unmapped_values_and_recode_sets_them_to_null(table):
    df = table("id int, x string", (1, "a"), (2, "b"), (3, "c"), (4, None))
    assert rows(edits.replace_values(df, "x", {"a": "b", "b": None})) == [
        (1, "b"),
        (2, None),
        (3, "c"),
        (4, None),
    ]
    assert rows(edits.recode_values(df, "x", {"a": 0, "b": 1})) == [
        (1, 0),
        (2, 1),
        (3, None),
        (4, None),
    ]


def test_replace_from_table_is_not_transitive(table):
    df = table("id int, x string", (1, "a"), (2, "b"), (3, "z"), (4, None))
    mapping_df = table("old string, new string", ("a", "b"), ("b", "c"))
    assert rows(edits.replace_from_table(df, "x", mapping_df)) == [
        (1, "b"),
        (2, "c"),
        (3, "z"),
        (4, None),
    ]


def test_update_where_evaluates_condition_on_original_values(gappy):
    updated_df = edits.update_where(
        gappy, col("height") > 100, {"height": 1, "name": upper("name")}
    )
    assert rows(updated_df, "id", "name", "height") == [
        (1, "A", 1),
        (2, "", 0),
        (3, None, None),
    ]


def test_update_by_key_skips_nulls_and_does_not_insert_rows(gappy, table):
    updates_df = table(
        "id int, name string, blocks double",
        (1, None, 8.0),
        (3, "c", NAN),
        (9, "z", 1.0),
    )
    result_df = edits.update_by_key(gappy.filter("id != 2"), updates_df, "id")
    assert rows(result_df, "id", "name", "blocks") == [(1, "a", 8.0), (3, "c", None)]
    with pytest.raises(ValueError, match="repeat the label"):
        edits.update_by_key(gappy, updates_df.union(updates_df), "id")


def test_upsert_replaces_all_rows_with_matching_key(table):
    target_df = table("id int, x string", (1, "a"), (1, "b"), (2, "c"))
    source_df = table("x string, id int", ("new", 1), ("added", 3))
    assert rows(edits.upsert_rows(target_df, source_df, "id")) == [
        (1, "new"),
        (2, "c"),
        (3, "added"),
    ]
