"""Streaming loads for review fetches: exactly-once ingestion, and daily vote counts that reflect updated votes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, size, when
from pyspark.sql.streaming import StreamingQuery

from tallyloom.functions.periods import to_utc_date
from tallyloom.operators.skew import lookup_join
from tallyloom.plans.reviews.collection import (
    REJECTED_PAYLOADS,
    REVIEWS,
    build_review_tables,
)
from tallyloom.plans.reviews.documents import (
    REVIEW_KEY,
    flatten_reviews,
    last_copies,
    deduplicate_fetches,
    parse_for_storage,
)
from tallyloom.runtime import staged
from tallyloom.sources.merged import MergedTable
from tallyloom.sources.warehouse import Warehouse
from tallyloom.streaming.batches import start_foreach_batch

FETCH_LOG_TABLE = "fetch_log"
VOTE_KEY = ("appid", "review_day")
VOTE_COUNT_COLUMNS = ("reviews", "up_votes", "down_votes")


def start_ingest(
    payloads: DataFrame, warehouse: Warehouse, *, every: str | None = None
) -> StreamingQuery:
    """Append each new fetch's reviews to `reviews` and its status to `fetch_log`, quarantining invalid payloads.

    Fetches are deduplicated against the log, no matter how late a duplicate arrives. The log is written last, so a
    replayed micro-batch treats the same fetches as new and completes any remaining table writes.
    """
    parsed_df = parse_for_storage(payloads)
    for name, df in (
        build_review_tables(parsed_df)
        | {FETCH_LOG_TABLE: _build_log_entries(parsed_df)}
    ).items():
        warehouse.ensure(name, df.schema)
    fetch_log = MergedTable(
        warehouse,
        FETCH_LOG_TABLE,
        "fetch_id",
        DataFrame.distinct,
        sorted_by=("fetch_id",),
    )

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        # Every action on a micro-batch rescans it in full, so materialize just the IDs for the lookup.
        with staged(batch_df.select("fetch_id")) as ids, staged(
            fetch_log.read_keys(ids).select("fetch_id")
        ) as seen_ids:
            new_fetches = lookup_join(
                deduplicate_fetches(batch_df), seen_ids, "fetch_id", "left_anti"
            )
            with staged(parse_for_storage(new_fetches)) as documents:
                warehouse.append_all(build_review_tables(documents), tag)
                fetch_log.merge(_build_log_entries(documents), tag)

    tables = [REVIEWS, REJECTED_PAYLOADS]
    return start_foreach_batch(
        payloads,
        write_batch,
        warehouse,
        "ingest",
        merged=[FETCH_LOG_TABLE],
        appended=tables,
        every=every,
    )


def _build_log_entries(documents: DataFrame) -> DataFrame:
    status = (
        when(~col("valid"), "invalid")
        .when(size("reviews") > 0, "ok")
        .otherwise("empty")
    )
    return documents.select("fetch_id", "appid", status.alias("status"))


def read_ingested_fetches(warehouse: Warehouse) -> DataFrame:
    """Return the fetch log joined with per-fetch review and up-vote counts from the reviews table."""
    aggregates = [
        count("*").alias("stored_reviews"),
        count_if("voted_up").alias("up_votes"),
    ]
    counts_df = warehouse.read(REVIEWS).groupBy("fetch_id").agg(*aggregates)
    return (
        warehouse.read(FETCH_LOG_TABLE)
        .join(counts_df, "fetch_id", "left")
        .fillna(0, ["stored_reviews", "up_votes"])
    )


def daily_votes(warehouse: Warehouse) -> MergedTable:
    """Return the table of review, up-vote and down-vote counts per game and UTC day."""
    return MergedTable(warehouse, "daily_votes", VOTE_KEY, _sum_vote_deltas)


def start_daily_votes(
    payloads: DataFrame, warehouse: Warehouse, *, every: str | None = None
) -> StreamingQuery:
    """Incrementally maintain `daily_votes`, counting only the latest version of each review.

    `counted_reviews` stores that version. Each micro-batch looks up only the affected reviews, retracts their previous
    versions from the counts and adds the latest ones. The counts must be written first, because a replay can only
    recompute the same deltas while `counted_reviews` still holds the previous versions.
    """
    reviews = flatten_reviews(payloads, ["review_id", "voted_up", "timestamp_created"])
    counts = daily_votes(warehouse)
    state = MergedTable(
        warehouse, "counted_reviews", REVIEW_KEY, last_copies, sorted_by=REVIEW_KEY
    )
    warehouse.ensure(counts.name, _compute_vote_deltas(reviews, 1).schema)
    warehouse.ensure(state.name, reviews.schema)

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        with staged(last_copies(batch_df)) as updates_df:
            previous_df = state.read_keys(updates_df)
            latest_df = last_copies(previous_df.unionByName(updates_df))
            counts.merge(
                _compute_vote_deltas(latest_df, 1).union(
                    _compute_vote_deltas(previous_df, -1)
                ),
                tag,
            )
            state.merge(updates_df, tag)

    return start_foreach_batch(
        reviews,
        write_batch,
        warehouse,
        counts.name,
        merged=[counts.name, state.name],
        every=every,
    )


def _compute_vote_deltas(reviews: DataFrame, sign: int) -> DataFrame:
    weight = lit(sign).cast("bigint")
    is_up_vote = col("voted_up")
    deltas = [
        weight,
        when(is_up_vote, weight).otherwise(0),
        when(~is_up_vote, weight).otherwise(0),
    ]
    deltas_df = reviews.select("appid", to_utc_date("timestamp_created"), *deltas).toDF(
        *VOTE_KEY, *VOTE_COUNT_COLUMNS
    )
    return deltas_df.filter(col("review_day").isNotNull())


def _sum_vote_deltas(deltas_df: DataFrame) -> DataFrame:
    totals_df = deltas_df.groupBy(*VOTE_KEY).agg(
        *[F.sum(name).alias(name) for name in VOTE_COUNT_COLUMNS]
    )
    return totals_df.filter(greatest(*[F.abs(name) for name in VOTE_COUNT_COLUMNS]) > 0)
