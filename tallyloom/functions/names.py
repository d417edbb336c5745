"""Helpers for spreadsheet-style column names, which may contain dots, brackets, spaces and percent signs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str
ColumnNames = str | Sequence[str]


def quote_identifier(name: str) -> str:
    """Escape and backtick-quote `name` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def col(column: ColumnLike) -> Column:
    """Reference a column by its exact name, treating dots literally. Column expressions are returned unchanged."""
    return F.col(quote_identifier(column)) if isinstance(column, str) else column


def as_name_list(names: ColumnNames) -> list[str]:
    """Normalize one or more column names to a list."""
    return [names] if isinstance(names, str) else list(names)


def as_columns(names: ColumnNames) -> list[Column]:
    """Convert one or more column names to a list of columns."""
    return [col(name) for name in as_name_list(names)]


def find_header_by_keywords(
    headers: Iterable[str], keywords: ColumnNames
) -> str | None:
    """Return the first header that contains any of the keywords (case-sensitive), or None."""
    for header in headers:
        if any(keyword in header for keyword in as_name_list(keywords)):
            return header
    return None
