"""Review ingestion: store flattened reviews, upsert their latest versions, export them and fetch pages by game."""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    length,
    lit,
    when,
)

from tallyloom.operators.aggregates import keep_last
from tallyloom.operators.apply import expand_by_key
from tallyloom.plans.reviews.documents import (
    REVIEW_FIELDS,
    REVIEW_KEY,
    explode_reviews,
    flatten_reviews,
    last_copies,
    deduplicate_fetches,
    parse_documents,
    parse_for_storage,
)
from tallyloom.runtime import scan_position, staged
from tallyloom.sources.merged import MergedTable
from tallyloom.sources.warehouse import Warehouse
from tallyloom.sources.workbooks import read_workbooks, write_workbooks

REVIEWS = "reviews"
REJECTED_PAYLOADS = "rejected_payloads"
REVIEW_SCHEMA = (
    "review_text string, voted_up boolean, playtime bigint, timestamp_created bigint"
)
REVIEW_COLUMNS = ("fetch_id", "review_no", "appid", *REVIEW_FIELDS)
PAGE_SIZE = 200

# Target enough workbooks to write an export in parallel. Reviews are at most 8,000 characters, so even the
# largest sheet stays well below the format's limit.
TARGET_WORKBOOK_COUNT = 64
SHORTEST_SHEET, LONGEST_SHEET = 1_000, 100_000


def build_review_tables(documents: DataFrame) -> dict[str, DataFrame]:
    """Split parsed documents into flattened reviews and invalid fetches, keyed by table name."""
    return {
        REVIEWS: explode_reviews(documents).select(*REVIEW_COLUMNS),
        REJECTED_PAYLOADS: documents.filter(~col("valid")).drop("valid", "reviews"),
    }


def store_reviews(payloads: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite `reviews` with the reviews from all fetches, and `rejected_payloads` with the invalid fetches.

    Payloads are parsed once, and each row is routed directly to its target table.
    """
    target_table = when(col("valid"), REVIEWS).otherwise(REJECTED_PAYLOADS)
    columns_by_table = {REVIEWS: REVIEW_COLUMNS, REJECTED_PAYLOADS: payloads.columns}
    with scan_position(payloads) as position:
        documents = parse_for_storage(
            deduplicate_fetches(payloads, position)
        ).withColumnRenamed("payload", "rejected")
        rows = explode_reviews(documents, keep_empty=True).filter(
            ~col("valid") | col("review_no").isNotNull()
        )
        return warehouse.replace_routed(
            rows.withColumnRenamed("rejected", "payload"),
            target_table,
            columns_by_table,
        )[REVIEWS]


def latest_reviews(warehouse: Warehouse) -> MergedTable:
    """Return the table that holds the latest version of each review."""
    return MergedTable(warehouse, "latest_reviews", REVIEW_KEY, last_copies)


def get_rejected_reviews_table(warehouse: Warehouse) -> MergedTable:
    """Return the table of `merge_delivery` rejects: invalid payloads and reviews without an id, with the `reason`."""
    return MergedTable(warehouse, "unmerged_reviews", "fetch_id", DataFrame.distinct)


def merge_delivery(payloads: DataFrame, warehouse: Warehouse) -> None:
    """Upsert a batch of fetches into `latest_reviews`. The merge is idempotent and independent of batch order."""
    fields = ["review_id", *REVIEW_FIELDS]
    is_missing_id = col("review_no").isNotNull() & col("review_id").isNull()
    reason = when(~col("valid"), "invalid_payload").when(is_missing_id, "no_review_id")
    with staged(
        explode_reviews(parse_documents(payloads, fields), fields, keep_empty=True)
    ) as rows:
        get_rejected_reviews_table(warehouse).merge(
            rows.withColumn("reason", reason).dropna(subset="reason").drop("valid")
        )
        latest_reviews(warehouse).merge(rows.drop("valid"))


def export_reviews(
    payloads: DataFrame, folder: str, *, rows_per_sheet: int | None = None
) -> DataFrame:
    """Overwrite `folder` with workbooks of all fetched reviews, and return their manifest.

    Reviews are sorted by game and split into equal-sized sheets, so a popular game spans many workbooks and many
    small games share one.
    """
    sort_columns = ["appid", "fetch_id", "review_no"]
    columns = ["appid", *REVIEW_FIELDS]
    with staged(
        flatten_reviews(deduplicate_fetches(payloads)).select(*REVIEW_COLUMNS)
    ) as reviews:
        if rows_per_sheet is None:
            rows_per_sheet = min(
                max(math.ceil(reviews.count() / TARGET_WORKBOOK_COUNT), SHORTEST_SHEET),
                LONGEST_SHEET,
            )
        return write_workbooks(
            reviews,
            folder,
            order=sort_columns,
            columns=columns,
            rows_per_sheet=rows_per_sheet,
        )


def compute_export_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute control totals per game by reading back the exported workbooks."""
    totals = {
        "reviews": count("*"),
        "up_votes": count_if("voted_up"),
        "playtime_sum": coalesce(F.sum("playtime"), lit(0)),
        "text_chars": coalesce(F.sum(length("review_text")), lit(0)),
        "last_created": F.max("timestamp_created"),
        "workbooks": count_distinct("file_path"),
    }
    rows = read_workbooks(spark, folder, f"appid bigint, {REVIEW_SCHEMA}")
    return rows.groupBy("appid").agg(
        *[total.alias(name) for name, total in totals.items()]
    )


def page_from_payload(
    appid: int, page_size: int, payload: str | None
) -> Iterator[tuple[Any, ...]]:
    """Yield a page of reviews from a landed payload. Used as an offline fetch function for `expand_by_key`."""
    for element in (json.loads(payload or "{}").get("reviews") or [])[:page_size]:
        review = element or {}
        text = review.get("review")
        yield (
            text and text.encode(errors="replace").decode(),
            review.get("voted_up"),
            (review.get("author") or {}).get("playtime_forever", 0),
            review.get("timestamp_created"),
        )


def fetch_latest_review_pages(
    games: DataFrame, payloads: DataFrame, *, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Fetch one page of reviews per game from its latest valid payload."""
    valid_payloads = (
        parse_documents(payloads, ["review_id"])
        .filter("valid")
        .select(*payloads.columns)
    )
    latest_payloads = keep_last(
        valid_payloads, "appid", ["fetched_at", "fetch_id"]
    ).select("appid", "payload")
    requests = games.select("appid").distinct().join(latest_payloads, "appid", "left")
    return expand_by_key(
        requests,
        "appid",
        page_from_payload,
        REVIEW_SCHEMA,
        page_size=page_size,
        position="review_no",
    )
