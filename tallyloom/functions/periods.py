"""Date parsing for Korean period labels such as `9월18일~10월2일`, and for epoch seconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    floor,
    lit,
    regexp_extract,
)

from tallyloom.functions.names import ColumnLike, col

# Patterns for a month (월), and for a month followed by a day (일).
MONTH_PATTERN = "([0-9]+)월"
MONTH_DAY_PATTERN = "([0-9]+)월([0-9]+)일"

SECONDS_PER_DAY = 86_400


def _extract_number(label: ColumnLike, pattern: str, group: int) -> Column:
    return coalesce(
        regexp_extract(col(label), pattern, group).try_cast("bigint"), lit(0)
    )


def extract_month(label: ColumnLike) -> Column:
    """Extract the first month in the label, or 0 if there is none. The value is not range-checked."""
    return _extract_number(label, MONTH_PATTERN, 1)


def extract_month_day(label: ColumnLike) -> tuple[Column, Column]:
    """Extract the month and day of the label's first full date. Both are 0 if there is none."""
    return _extract_number(label, MONTH_DAY_PATTERN, 1), _extract_number(
        label, MONTH_DAY_PATTERN, 2
    )


def calendar_sort_keys(
    label: ColumnLike, *, full_dates_only: bool = False
) -> list[Column]:
    """Return sort keys that put labels in calendar order, with undated labels first. Years are ignored.

    A month-only label sorts within that month, or as undated if `full_dates_only` is set.
    """
    month, day = extract_month_day(label)
    return [month if full_dates_only else extract_month(label), day, col(label)]


def to_utc_date(epoch_seconds: ColumnLike) -> Column:
    """Convert epoch seconds to a UTC date, regardless of the session time zone."""
    return date_from_unix_date(
        floor(col(epoch_seconds) / SECONDS_PER_DAY).try_cast("int")
    )
