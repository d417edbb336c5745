"""Review jobs that run on a folder of input tables. Jobs that persist tables write them to the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyloom.plans.catalog.feeds import CATALOG, USAGE
from tallyloom.plans.reviews import collection, documents, insights
from tallyloom.plans.reviews.documents import PAYLOADS
from tallyloom.runtime import new_scratch_path, spread
from tallyloom.sources.warehouse import Warehouse
from tallyloom.streaming import reviews as streams


def _read_payloads(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spread(PAYLOADS.read(spark, sf_dir))


def payload_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the fetches to a landing folder as JSON Lines, and read them back with an explicit schema."""
    folder = new_scratch_path(spark, "review-payloads")
    documents.write_landing_payloads(PAYLOADS.read(spark, sf_dir), folder)
    return documents.read_landing_payloads(spark, folder)


def flatten_reviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flatten the payloads to one row per review, without deduplicating or persisting them."""
    return documents.flatten_reviews(_read_payloads(spark, sf_dir)).select(
        *collection.REVIEW_COLUMNS
    )


def review_flatten(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store one typed row per review of each landed fetch, and read the table back."""
    return collection.store_reviews(
        payload_scan(spark, sf_dir), Warehouse.scratch(spark, "reviews")
    )


def review_workbook_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export all reviews as workbooks, and compute control totals per game from the files."""
    folder = new_scratch_path(spark, "review-workbooks")
    collection.export_reviews(PAYLOADS.read(spark, sf_dir), folder)
    return collection.compute_export_totals(spark, folder)


def review_expand_by_game(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one page of reviews per catalog game, using a fetch function backed by landed payloads."""
    return collection.fetch_latest_review_pages(
        CATALOG.read(spark, sf_dir), _read_payloads(spark, sf_dir)
    )


def review_vs_feed_rating(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each game's rating in the usage feed with the up-vote rate of its reviews."""
    return insights.compute_rating_gaps(
        _read_payloads(spark, sf_dir), USAGE.read(spark, sf_dir)
    )


def genre_review_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the monthly review count and up-vote rate per genre."""
    return insights.compute_monthly_genre_trend(
        _read_payloads(spark, sf_dir), CATALOG.read(spark, sf_dir)
    )


def genre_vote_by_playtime(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the up-vote rate per genre and reviewer playtime decile."""
    return insights.compute_votes_by_playtime(
        _read_payloads(spark, sf_dir), CATALOG.read(spark, sf_dir)
    )


def genre_reviewers_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the number of distinct reviewers per genre."""
    return insights.estimate_reviewers_per_genre(
        _read_payloads(spark, sf_dir), CATALOG.read(spark, sf_dir)
    )


def review_vote_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each review's vote from its text, and store the model and its accuracy."""
    result = insights.predict_votes(_read_payloads(spark, sf_dir))
    result.store(Warehouse.scratch(spark, "reviews"), "vote")
    return result.predictions.select(
        "appid",
        "review_id",
        "split_name",
        "voted_up",
        col("predicted").alias("predicted_up"),
        col("probability").alias("up_probability"),
    )


def review_stream_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the fetches as a stream, and read back each fetch's status and stored reviews."""
    warehouse = Warehouse.scratch(spark, "reviews")
    streams.start_ingest(PAYLOADS.stream(spark, sf_dir), warehouse).awaitTermination()
    return streams.read_ingested_fetches(warehouse)


def review_stream_daily_votes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count reviews and votes per game and day in a streaming query, and read the counts back."""
    warehouse = Warehouse.scratch(spark, "reviews")
    streams.start_daily_votes(
        PAYLOADS.stream(spark, sf_dir), warehouse
    ).awaitTermination()
    return streams.daily_votes(warehouse).read()
