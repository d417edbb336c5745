"""Streaming load for roster edits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyloom.plans.roster.edit_log import (
    merge_edits,
    rejected_edits,
    get_roster_table,
)
from tallyloom.sources.warehouse import Warehouse
from tallyloom.streaming.batches import start_foreach_batch


def start_edits(
    edits: DataFrame, warehouse: Warehouse, *, every: str | None = None
) -> StreamingQuery:
    """Merge edits into the roster table. Each cell stores its write timestamp, so edits can arrive out of order."""

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        merge_edits(batch_df, warehouse, tag)

    tables = [get_roster_table(warehouse).name, rejected_edits(warehouse).name]
    return start_foreach_batch(
        edits, write_batch, warehouse, "edits", merged=tables, every=every
    )
