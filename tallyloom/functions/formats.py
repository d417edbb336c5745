"""Number formatting for labels. Rounding is half-even, and nulls propagate."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    format_string,
    get,
    greatest,
    length,
    lit,
    overlay,
    printf,
    repeat,
    rint,
    sequence,
    substring_index,
    transform,
    translate,
    when,
)

from tallyloom.functions.names import ColumnLike, col
from tallyloom.functions.text import concat


def format_fixed(value: ColumnLike, digits: int = 0) -> Column:
    """Format a number in fixed-point notation with exactly `digits` decimal places."""
    number = col(value).cast("double")
    text = when(
        number.isNotNull(), format_string(f"%.{digits}f", bround(number, digits))
    )
    if digits:
        return text
    return coalesce(rint(number).try_cast("bigint").cast("string"), text)


def format_percent(share_pct: ColumnLike, digits: int = 0) -> Column:
    """Format a percentage, e.g. `62%` or `12.5%`."""
    return concat(format_fixed(share_pct, digits), "%")


def format_plain_decimal(value: ColumnLike) -> Column:
    """Format a double without an exponent, using as many decimals as needed and at least one: `4.0`, `0.0001`."""
    number = col(value)
    text = col(value).cast("string")
    # Java may print more digits than necessary, so search for the shortest representation that round-trips.
    candidates = transform(
        sequence(lit(0), lit(17)),
        lambda places: printf(concat("%.", places, "e"), number),
    )

    def expand_exponent(scientific: Column) -> Column:
        digits = translate(substring_index(scientific, "e", 1), "-.", "")
        point = substring_index(scientific, "e", -1).cast("int") + 1
        padded = concat(
            repeat(lit("0"), 1 - point),
            digits,
            repeat(lit("0"), point + 1 - length(digits)),
        )
        sign = when(number < 0, "-").otherwise("")
        return concat(sign, overlay(padded, lit("."), greatest(point, lit(1)) + 1, 0))

    exact = F.filter(candidates, lambda candidate: candidate.cast("double") == number)
    return when(
        text.contains("E"), get(transform(F.slice(exact, 1, 1), expand_exponent), 0)
    ).otherwise(text)


def format_with_unit(value: ColumnLike, unit: str) -> Column:
    """Append a unit to a number, e.g. `181cm`."""
    return concat(col(value), unit)
