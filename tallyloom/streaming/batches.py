"""Write a stream to a warehouse in micro-batches using `foreachBatch`."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyloom.sources.folders import HadoopFileSystem
from tallyloom.sources.warehouse import Warehouse


class StreamMismatchError(RuntimeError):
    """Raised when a stream's checkpoint does not match its target tables, so resuming would lose or duplicate rows."""


def start_foreach_batch(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, str], None],
    warehouse: Warehouse,
    name: str,
    *,
    merged: Sequence[str] = (),
    appended: Sequence[str] = (),
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch to `write_batch` with an idempotency tag, stable across replays.

    By default the query processes all available data and stops. With a trigger interval in `every` (such as
    "1 minute") it keeps running. The checkpoint is stored in the warehouse, so a restart resumes from it.

    `merged` and `appended` list the tables that `write_batch` merges into and appends to. The `appended` tables are
    compacted here as needed. Tags are only valid within one checkpoint, so every target table records the query ID,
    and the query refuses to start if the checkpoint or a table was lost or replaced.
    """
    fs = HadoopFileSystem(warehouse.spark, warehouse.location)
    checkpoint_dir = f"{warehouse.location}/_streams/{name}"
    marker_prefixes = {
        table: f"{warehouse.location}/{table}/_stream-{name}="
        for table in [*merged, *appended]
    }

    def read_query_id() -> str | None:
        metadata_path = f"{checkpoint_dir}/metadata"
        return (
            json.loads(fs.read_text(metadata_path))["id"]
            if fs.exists(metadata_path)
            else None
        )

    for table, marker_prefix in marker_prefixes.items():
        writer_ids = [
            path.rpartition("=")[2] for path in fs.matching(f"{marker_prefix}*")
        ]
        if writer_ids != [read_query_id()] and (
            writer_ids or fs.matching(f"{checkpoint_dir}/commits/[0-9]*")
        ):
            raise StreamMismatchError(
                f"{table} was not written under {checkpoint_dir}; restore both or use a new target"
            )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        for table, marker_prefix in marker_prefixes.items():
            if warehouse.has_append(table, f"{name}-{batch_id + 1}"):
                raise StreamMismatchError(
                    f"{table} is ahead of {checkpoint_dir}; restore both or use a new target"
                )
            if not fs.matching(f"{marker_prefix}*"):
                fs.write_text(f"{marker_prefix}{read_query_id()}", "")
        for table in filter(warehouse.is_fragmented, appended):
            warehouse.compact(table)
        write_batch(batch_df, f"{name}-{batch_id}")

    writer = stream_df.writeStream.outputMode(output_mode)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return (
        writer.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(process_batch)
        .start()
    )
