"""Merge-on-read tables that support upserts without a full rewrite for each change."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyloom.functions.names import ColumnNames, as_columns, as_name_list
from tallyloom.operators.joins import key_range_filter
from tallyloom.operators.skew import lookup_join
from tallyloom.sources.warehouse import COMPACT_AFTER, COMPACT_SHARE, Warehouse


@dataclass(frozen=True)
class MergedTable:
    """A merge-on-read table whose rows are reduced per key by `combine`, e.g. last-write-wins or sum.

    A merge only appends rows, so its cost scales with the change and a failure cannot corrupt existing data.
    Changed keys are merged at read time. The table is compacted once there are `compact_after` merges and they
    account for `compact_share` of its files, so larger tables are rewritten proportionally less often.
    `combine` must give the same result regardless of row order or batching, and keys must not be null.

    Files are sorted by the integer key columns in `sorted_by`, so lookups scan only the ranges near their keys.
    """

    warehouse: Warehouse
    name: str
    key: ColumnNames
    combine: Callable[[DataFrame], DataFrame]
    sorted_by: tuple[str, ...] = ()
    compact_after: int = COMPACT_AFTER
    compact_share: float = COMPACT_SHARE

    def merge(self, df: DataFrame, tag: str | None = None) -> None:
        """Merge `df` into the table. Pass a `tag` to make retries idempotent."""
        tag = tag or uuid.uuid4().hex
        if self.warehouse.has_append(self.name, tag):
            return
        if self.warehouse.is_fragmented(
            self.name, self.compact_after, self.compact_share
        ):
            self.compact()
        df = self.combine(df)
        self.warehouse.append(
            self.name,
            df.sortWithinPartitions(*self.sorted_by) if self.sorted_by else df,
            tag,
        )

    def read(self) -> DataFrame:
        """Return the current table state, merging appended changes into the base data."""
        base_df, changes_df = self.warehouse.read_base_and_appends(self.name)
        if changes_df is None:
            return base_df
        key_columns = as_name_list(self.key)
        changed_keys = changes_df.select(*as_columns(key_columns))
        merged_df = self.combine(
            base_df.join(changed_keys, key_columns, "left_semi").unionByName(changes_df)
        )
        return base_df.join(changed_keys, key_columns, "left_anti").unionByName(
            merged_df
        )

    def read_keys(self, keys: DataFrame) -> DataFrame:
        """Return the current rows for the given keys. `keys` is evaluated multiple times."""
        stored_df = self.warehouse.read(self.name)
        for column in self.sorted_by:
            stored_df = stored_df.filter(key_range_filter(keys, column))
        return self.combine(
            lookup_join(
                stored_df, keys.select(*as_columns(self.key)), self.key, "left_semi"
            )
        )

    def compact(self) -> None:
        """Write the merged table as a new version that can be read without a join. Idempotency tags are preserved."""
        df = self.read()
        if self.sorted_by:
            df = df.repartitionByRange(*self.sorted_by).sortWithinPartitions(
                *self.sorted_by
            )
        self.warehouse.compact(self.name, df)
