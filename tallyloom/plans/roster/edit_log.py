"""Incrementally update the stored roster from an edit log.

`put` overwrites all data columns, `set` updates only those for which it has a non-null value, and `drop` nulls
them all and soft-deletes the row. Replaying a label's edits in order is therefore equivalent to last-write-wins
per column, with the latest edit determining whether the row exists. The table stores each value's version
(edit time and ID) in `stamps`, so a merge is a plain aggregation. This handles late edits, duplicates and
millions of edits for a single label without replaying the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, max_by, struct, when

from tallyloom.functions.predicates import is_not_true, is_in
from tallyloom.operators.constraints import deduplicate_by_key, get_rejected_rows
from tallyloom.operators.missing import nan_to_null
from tallyloom.plans.roster.tables import DATA_COLUMNS, LABEL, ORDER
from tallyloom.sources.merged import MergedTable
from tallyloom.sources.warehouse import Warehouse

EDIT_KINDS = ("put", "set", "drop")
REJECTED_ROWS = "rejected_roster_rows"

_ROW_COLUMNS = (LABEL, *DATA_COLUMNS)
_VERSIONED_COLUMNS = (*DATA_COLUMNS, "present")
_VERSION_TYPE = "struct<edited_at: timestamp_ntz, edit_id: bigint>"


def get_roster_table(warehouse: Warehouse) -> MergedTable:
    """Return the roster table, including versions and soft-deleted rows. Consumers should use `read_current_roster`."""
    return MergedTable(warehouse, "roster", LABEL, _resolve_latest_updates)


def rejected_edits(warehouse: Warehouse) -> MergedTable:
    """Return the table of edits rejected for a null label or an unknown kind, each with its `reason`."""
    return MergedTable(warehouse, "rejected_edits", "edit_id", DataFrame.distinct)


def initialize_roster(roster: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite the stored roster with the first row per label. Write all other rows to `rejected_roster_rows`."""
    initial_metadata = [
        lit(True).alias("present"),
        lit(None).cast(f"array<{_VERSION_TYPE}>").alias("stamps"),
    ]
    warehouse.replace_all(
        {
            get_roster_table(warehouse)
            .name: deduplicate_by_key(nan_to_null(roster), LABEL, ORDER)
            .select(*_ROW_COLUMNS, *initial_metadata),
            REJECTED_ROWS: get_rejected_rows(roster, LABEL, ORDER),
        }
    )


def merge_edits(edits: DataFrame, warehouse: Warehouse, tag: str | None = None) -> None:
    """Merge valid edits into the stored roster and quarantine the rest. The merge is idempotent."""
    reason = when(col(LABEL).isNull(), "null_label").when(
        is_not_true(is_in("edit_kind", EDIT_KINDS)), "unknown_kind"
    )
    rejected_edits(warehouse).merge(
        edits.withColumn("reason", reason).filter(reason.isNotNull()), tag
    )
    get_roster_table(warehouse).merge(
        _build_versioned_updates(edits.filter(reason.isNull())), tag
    )


def read_current_roster(warehouse: Warehouse) -> DataFrame:
    """Read the label and data columns of the current roster, excluding soft-deleted rows."""
    return get_roster_table(warehouse).read().filter("present").select(*_ROW_COLUMNS)


def _build_versioned_updates(edits: DataFrame) -> DataFrame:
    """Return each edit's values and a `stamps` array holding its version at the index of each column it writes."""
    kind = col("edit_kind")
    version = struct("edited_at", "edit_id").cast(_VERSION_TYPE)
    values = {name: when(kind != "drop", col(name)) for name in DATA_COLUMNS} | {
        "present": kind != "drop"
    }
    versions = array(
        *[
            when((kind != "set") | values[name].isNotNull(), version)
            for name in _VERSIONED_COLUMNS
        ]
    )
    return nan_to_null(edits).select(
        LABEL,
        *[values[name].alias(name) for name in _VERSIONED_COLUMNS],
        versions.alias("stamps"),
    )


def _resolve_latest_updates(updates: DataFrame) -> DataFrame:
    # Unedited rows have null `stamps`. Default their version to a struct of two nulls, which sorts before any edit's.
    initial_version = struct(lit(None), lit(None)).cast(_VERSION_TYPE)
    versions = [
        when(col("stamps").isNull(), initial_version).otherwise(col("stamps")[i])
        for i in range(len(_VERSIONED_COLUMNS))
    ]
    return updates.groupBy(LABEL).agg(
        *[
            max_by(name, version).alias(name)
            for name, version in zip(_VERSIONED_COLUMNS, versions)
        ],
        array(*map(F.max, versions)).alias("stamps"),
    )
