import pytest

from tallyloom.operators import columns
from tests.support import rows


@pytest.fixture
def sheet(table):
    return table(
        "id int, `비율(%)` double, `a.b` string, `보관 기간` string, `조사 기간` string",
        (1, 0.5, "x", "y", "z"),
    )


def test_special_characters_in_column_names_are_treated_literally(sheet):
    assert rows(columns.select_columns(sheet, ["a.b", "비율(%)"])) == [("x", 0.5)]


def test_column_positions_exclude_key_column(sheet):
    assert columns.select_column_positions(sheet, -1, key="id").columns == [
        "id",
        "조사 기간",
    ]
    assert columns.select_column_positions(sheet, [1, 0], key="id").columns == [
        "id",
        "a.b",
        "비율(%)",
    ]
    assert columns.select_column_positions(sheet, slice(1, 3)).columns == [
        "비율(%)",
        "a.b",
    ]


def test_column_range_is_inclusive(sheet):
    assert columns.select_column_range(sheet, "a.b", "보관 기간", key="id").columns == [
        "id",
        "a.b",
        "보관 기간",
    ]
    assert columns.select_column_range(sheet, "보관 기간", "a.b", key="id").columns == [
        "id"
    ]


def test_select_by_keyword_returns_first_column_matching_any_keyword(sheet):
    assert rows(
        columns.select_by_keyword(sheet, {"period": ["조사", "기간"], "rate": "비율"})
    ) == [("y", 0.5)]
    with pytest.raises(KeyError, match="지역"):
        columns.select_by_keyword(sheet, {"region": "지역"})


@pytest.mark.parametrize(
    "operator", [columns.drop_columns, columns.select_columns, columns.reorder_columns]
)
def test_unknown_column_raises_key_error(sheet, operator):
    with pytest.raises(KeyError, match="typo"):
        operator(sheet, ["id", "typo"])


def test_rename_supports_swapped_and_positional_names(table):
    df = table("a int, b int", (1, 2))
    assert columns.rename_columns(df, {"a": "b", "b": "a"}).first().asDict() == {
        "b": 1,
        "a": 2,
    }
    assert columns.rename_columns(df, ["x", "y"]).columns == ["x", "y"]
    assert columns.set_key(df, "b", name="label").columns == ["label", "a"]
    with pytest.raises(ValueError):
        columns.rename_columns(df, ["x"])


def test_setting_column_to_null_preserves_type(sheet):
    result_df = columns.with_constant_column(sheet, "비율(%)", None)
    assert result_df.dtypes == sheet.dtypes and result_df.first()["비율(%)"] is None
