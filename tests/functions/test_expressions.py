import unicodedata
from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from tallyloom.functions import arithmetic, formats, periods, predicates, text
from tests.support import collect_column


@pytest.fixture
def evaluate(table):
    """Return a helper that evaluates an expression for each value of a column `x`."""
    return lambda data_type, values, expression: collect_column(
        table(f"x {data_type}", *zip(values)).select(expression.alias("y")), "y"
    )


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(evaluate):
    values = ["\t a b\u3000", "\xa0\r\n", "", None, "\u200bx", "\u2003한\u2028"]
    assert evaluate("string", values, text.strip("x")) == [
        "a b",
        "",
        "",
        None,
        "\u200bx",
        "한",
    ]


def test_normalize_nfc_composes_characters(evaluate):
    composed = ["팬카페", "Café", "😀", "", "ﬁ"]
    decomposed = [unicodedata.normalize("NFD", value) for value in composed]
    assert evaluate("string", [*decomposed, None], text.normalize_nfc("x")) == [
        *composed,
        None,
    ]


def test_capitalize_uppercases_first_character_and_lowercases_rest(evaluate):
    values = ["point GUARD", " C", "élan SF", "", None]
    assert evaluate("string", values, text.capitalize("x")) == [
        "Point guard",
        " c",
        "Élan sf",
        "",
        None,
    ]


def test_concat_propagates_nulls(evaluate):
    assert evaluate("bigint", [1, None], text.concat(col("x"), "위 | ", "a")) == [
        "1위 | a",
        None,
    ]
    assert evaluate("bigint", [181, None], formats.format_with_unit("x", "cm")) == [
        "181cm",
        None,
    ]


def test_tokens_preserves_empty_and_duplicate_items(evaluate):
    values = ["A; B", "A;;A;", "", None]
    assert evaluate("string", values, text.tokens("x")) == [
        ["A", "B"],
        ["A", "", "A", ""],
        [""],
        None,
    ]
    assert evaluate("string", ["a|b.c"], text.tokens("x", "|")) == [["a", "b.c"]]


def test_extracts_words_and_bigrams(evaluate):
    values = ["Not GOOD, 정말!", "one", "?!"]
    assert evaluate("string", values, text.words("x")) == [
        ["not", "good", "정말"],
        ["one"],
        [],
    ]
    assert evaluate("string", values, text.word_bigrams(text.words("x"))) == [
        ["not good", "good 정말"],
        [],
        [],
    ]


def test_is_true_and_is_not_true_treat_null_as_false(evaluate):
    assert evaluate("int", [1, 2, None], predicates.is_true(col("x") > 1)) == [
        False,
        True,
        False,
    ]
    assert evaluate("int", [1, 2, None], predicates.is_not_true(col("x") > 1)) == [
        True,
        False,
        True,
    ]


def test_text_predicates(evaluate):
    values = ["PF", "pf", "a.b"]
    assert evaluate(
        "string", values, predicates.is_in("x", ["Pf"], ignore_case=True)
    ) == [True, True, False]
    assert evaluate("string", values, predicates.is_in("x", ["PF"])) == [
        True,
        False,
        False,
    ]
    assert evaluate("string", values, predicates.starts_with("x", "a.")) == [
        False,
        False,
        True,
    ]
    assert evaluate("string", values, predicates.contains("x", ".")) == [
        True,
        True,
        True,
    ]
    assert evaluate("string", values, predicates.contains("x", ".", regex=False)) == [
        False,
        False,
        True,
    ]


def test_formatting_rounds_half_to_even(evaluate):
    values = [62.5, 37.5, -0.3, -2.5, 1e19, None]
    assert evaluate("double", values, formats.format_fixed("x")) == [
        "62",
        "38",
        "0",
        "-2",
        "1" + "0" * 19,
        None,
    ]
    percentages = [6.25, 18.75, 0.35, 100.0, None]
    assert evaluate("double", percentages, formats.format_percent("x", 1)) == [
        "6.2%",
        "18.8%",
        "0.4%",
        "100.0%",
        None,
    ]


def test_format_plain_decimal_never_uses_scientific_notation(evaluate):
    expected = [
        "4.0",
        "-0.5",
        "10000000.0",
        "12345678.25",
        "0.0001",
        "-0.000012345",
        "1000000000000000000000.0",
    ]
    expected += [
        "200000000000000000000000.0",
        "-8410000000000000000000.0",
        f"0.{'0' * 323}5",
    ]
    assert evaluate(
        "double", [*map(float, expected), None], formats.format_plain_decimal("x")
    ) == [*expected, None]


def test_rates_and_ratios(table):
    pairs_df = table(
        "a bigint, b bigint",
        (3, 1),
        (0, 0),
        (None, 1),
        (0, None),
        (2, -2),
        (4, -1),
        (2**62, 2**62),
    )
    result_df = pairs_df.select(
        arithmetic.safe_rate("a", "b").alias("rate"),
        arithmetic.smoothed_ratio("a", "b").alias("ratio"),
        arithmetic.row_sum("a", "b").alias("total"),
        arithmetic.linear_transform("a", times=500).alias("size"),
    )
    assert collect_column(result_df, "rate") == [0.75, 0.0, None, None, 2.0, 4 / 3, 0.5]
    assert collect_column(result_df, "ratio") == [1.5, 0.0, None, None, -2.0, None, 1.0]
    assert collect_column(result_df, "total") == [4, 0, None, None, 0, 3, None]
    assert collect_column(result_df, "size") == [1500, 0, None, 0, 1000, 2000, None]


def test_row_sum_is_exact_for_integers_and_avoids_overflow_with_doubles(evaluate):
    assert evaluate("bigint", [2**53], arithmetic.row_sum("x", lit(1))) == [2**53 + 1]
    assert evaluate("bigint", [2**62], arithmetic.row_sum("x", "x", lit(0.0))) == [
        2.0**63
    ]


def test_uniform_by_key_is_uniform_and_independent_of_partitioning(spark):
    uniform_col = arithmetic.uniform_by_key("id", scale=1000).alias("y")
    samples = collect_column(
        spark.range(0, 10_000, numPartitions=1).select(uniform_col), "y"
    )
    assert samples == collect_column(
        spark.range(0, 10_000, numPartitions=7).select(uniform_col), "y"
    )
    assert 0 <= min(samples) and max(samples) < 1000
    assert all(
        880 < sum(value // 100 == bucket for value in samples) < 1120
        for bucket in range(10)
    )


def test_stable_sort_key_ignores_floating_point_error(evaluate):
    sum_key, literal_key, larger_key, null_key = evaluate(
        "double", [0.1 + 0.2, 0.3, 0.3 + 1e-11, None], arithmetic.stable_sort_key("x")
    )
    assert sum_key == literal_key < larger_key and null_key is None


def test_extracts_month_and_day_from_period_labels(evaluate):
    labels = [
        "9월18일~10월2일",
        "9월 18일",
        "5월말~6월12일",
        "2025년 03월6일",
        "13월40일",
        "9" * 20 + "월1일",
        "상시",
        None,
    ]
    month, day = periods.extract_month_day("x")
    assert evaluate("string", labels, periods.extract_month("x")) == [
        9,
        9,
        5,
        3,
        13,
        0,
        0,
        0,
    ]
    assert evaluate("string", labels, month) == [9, 0, 6, 3, 13, 0, 0, 0]
    assert evaluate("string", labels, day) == [18, 0, 12, 6, 40, 1, 0, 0]


def test_to_utc_date_ignores_session_time_zone(evaluate):
    expected = [date(1969, 12, 31), date(1970, 1, 1), date(1970, 1, 2), None]
    assert (
        evaluate("bigint", [-1, 86_399, 86_400, None], periods.to_utc_date("x"))
        == expected
    )
