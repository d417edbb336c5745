"""Column predicates. A predicate on a null value counts as false, so it and its complement cover every row."""

from __future__ import annotations

from collections.abc import Iterable
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower

from tallyloom.functions.names import ColumnLike, col


def is_true(condition: Column) -> Column:
    """Coalesce a null `condition` to false. Plain filters don't need this, and omitting it allows pushdown."""
    return coalesce(condition, lit(False))


def is_not_true(condition: Column) -> Column:
    """Return the complement of `is_true`: true where `condition` is false or null."""
    return ~is_true(condition)


def is_in(
    value: ColumnLike, members: Iterable[Any], *, ignore_case: bool = False
) -> Column:
    """Check whether the value is one of `members`."""
    if ignore_case:
        return lower(col(value)).isin([member.lower() for member in members])
    return col(value).isin(list(members))


def starts_with(text: ColumnLike, prefix: str) -> Column:
    """Check whether the text starts with the literal `prefix`."""
    return col(text).startswith(prefix)


def contains(text: ColumnLike, pattern: str, *, regex: bool = True) -> Column:
    """Check whether `pattern` occurs anywhere in the text (case-sensitive)."""
    return col(text).rlike(pattern) if regex else col(text).contains(pattern)
