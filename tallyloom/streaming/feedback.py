"""Streaming loads for community posts: an incremental star schema and running negative sentiment rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyloom.functions.arithmetic import percent
from tallyloom.operators.aggregates import group_aggregate, keep_last
from tallyloom.operators.dimensions import build_dimensions, lookup_dimension_ids
from tallyloom.plans.feedback.complaints import sentiment_count_aggregates
from tallyloom.plans.feedback.posts import sentiment_id
from tallyloom.plans.feedback.star import FACT, LABEL_COLUMNS, build_sentiment_dimension
from tallyloom.plans.feedback.views import build_counts_from_posts
from tallyloom.runtime import with_settings
from tallyloom.sources.merged import MergedTable
from tallyloom.sources.warehouse import Warehouse
from tallyloom.streaming.batches import start_foreach_batch

FACT_COLUMNS = ("row_no", *[f"{dim}_id" for dim in LABEL_COLUMNS], "sentiment_id")
RATE_KEY = ("period_label", "region_label")
RATE_STATE_PARTITIONS = 8


def start_star_load(
    posts: DataFrame, warehouse: Warehouse, *, every: str | None = None
) -> StreamingQuery:
    """Append one fact row per post, keyed by `row_no`. New labels extend the dimensions; surrogate keys never change.

    Each micro-batch writes its dimension rows before its fact rows to preserve referential integrity.
    """
    warehouse.ensure(FACT, ", ".join(f"{name} bigint" for name in FACT_COLUMNS))
    for dim in LABEL_COLUMNS:
        warehouse.ensure(f"d_{dim}", f"{dim}_id bigint, {dim}_name string")
    if not warehouse.exists("d_sentiment"):
        warehouse.replace("d_sentiment", build_sentiment_dimension(warehouse.spark))

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        existing_dims = {dim: warehouse.read(f"d_{dim}") for dim in LABEL_COLUMNS}
        new_dim_rows = build_dimensions(batch_df, LABEL_COLUMNS, existing_dims)
        warehouse.append_all(
            {f"d_{dim}": df for dim, df in new_dim_rows.items() if not df.isEmpty()},
            tag,
        )
        dimensions = {
            column: warehouse.read(f"d_{dim}") for dim, column in LABEL_COLUMNS.items()
        }
        warehouse.append(FACT, lookup_dimension_ids(batch_df, dimensions), tag)

    labelled_df = posts.select(
        "row_no", *LABEL_COLUMNS.values(), sentiment_id().alias("sentiment_id")
    )
    tables = [FACT, *[f"d_{dim}" for dim in LABEL_COLUMNS]]
    return start_foreach_batch(
        labelled_df, write_batch, warehouse, "star", appended=tables, every=every
    )


def _rate_counts_table(warehouse: Warehouse) -> MergedTable:
    # Counts increase monotonically, so the latest row for a key is the one with the highest post count.
    return MergedTable(
        warehouse,
        "negative_rates",
        RATE_KEY,
        lambda df: keep_last(df, RATE_KEY, "posts"),
    )


def start_negative_rates(
    posts: DataFrame, warehouse: Warehouse, *, every: str | None = None
) -> StreamingQuery:
    """Maintain post counts per period and region. Spark's state store holds three running totals per key."""
    totals_df = group_aggregate(
        build_counts_from_posts(posts), RATE_KEY, *sentiment_count_aggregates()
    )
    table = _rate_counts_table(warehouse)
    warehouse.ensure(table.name, totals_df.schema)
    # The shuffle partition count is fixed when the query first starts, and every micro-batch commits one state store
    # per partition.
    totals_df = with_settings(
        totals_df, {"spark.sql.shuffle.partitions": str(RATE_STATE_PARTITIONS)}
    )
    return start_foreach_batch(
        totals_df,
        table.merge,
        warehouse,
        table.name,
        merged=[table.name],
        every=every,
        output_mode="update",
    )


def negative_rates(warehouse: Warehouse) -> DataFrame:
    """Return the current counts, with the percentage of labelled posts that are negative."""
    return (
        _rate_counts_table(warehouse)
        .read()
        .withColumn("negative_pct", percent("negative_posts", "labelled_posts"))
    )
