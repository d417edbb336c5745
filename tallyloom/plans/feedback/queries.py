"""Feedback job entry points. Each reads a directory of input tables; any output tables go to the shared directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyloom.plans.feedback import (
    bars,
    complaints,
    labelling,
    reports,
    star,
    themes,
    views,
)
from tallyloom.plans.feedback.posts import POSTS, UPLOADED_WORKBOOKS, clean_posts
from tallyloom.runtime import new_scratch_path, clone_session, spread, stage, staged
from tallyloom.sources.files import land_uploads
from tallyloom.sources.warehouse import Warehouse
from tallyloom.streaming import feedback as streams


def _read_post_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return views.build_counts_from_posts(POSTS.read(spark, sf_dir))


def unpack_uploaded_workbooks(spark: SparkSession, sf_dir: str) -> str:
    """Unpack the uploaded workbooks into a new scratch directory and return its path."""
    landing_dir = new_scratch_path(spark, "post-workbooks")
    land_uploads(UPLOADED_WORKBOOKS.read(spark, sf_dir), "file_bytes", landing_dir)
    return landing_dir


def _create_and_load_star(spark: SparkSession, sf_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark, "feedback")
    star.load_star(POSTS.read(spark, sf_dir), warehouse)
    return warehouse


def feedback_workbook_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the posts from all valid uploaded workbooks, with each post's source file and sheet row."""
    warehouse = Warehouse.scratch(spark, "feedback")
    return star.ingest_workbooks(
        unpack_uploaded_workbooks(spark, sf_dir), warehouse
    ).drop("file_name", "file_path")


def feedback_workbooks_to_star(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the star schema from the uploaded workbooks and return each post's IDs and text."""
    warehouse = Warehouse.scratch(spark, "feedback")
    star.load_star_from_workbooks(unpack_uploaded_workbooks(spark, sf_dir), warehouse)
    return star.join_post_text(warehouse.read(star.FACT), warehouse)


def feedback_cleaning(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the posts with text normalized and duplicates removed."""
    return clean_posts(spread(POSTS.read(spark, sf_dir)))


def feedback_star(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the fact table without writing to the warehouse."""
    posts_df, _ = star.assign_surrogate_keys(POSTS.read(spark, sf_dir))
    return posts_df.drop("title", "url")


def feedback_star_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the star schema from the posts sheet and return each post's IDs, dimension names and text."""
    warehouse = _create_and_load_star(spark, sf_dir)
    return star.join_dimension_names(
        star.join_post_text(warehouse.read(star.FACT), warehouse), warehouse
    )


def feedback_report_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the star schema, write the seven reports, and return the union of the six views in long format."""
    return views.union_views(
        reports.run_analysis(
            POSTS.read(spark, sf_dir), Warehouse.scratch(spark, "feedback")
        )
    )


def feedback_stored_views(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the six stored views from a new session after the initial load and after a reload with cleaned posts."""
    warehouse = _create_and_load_star(spark, sf_dir)

    def snapshot_views(load_no: int) -> DataFrame:
        stored_views = views.read_stored_views(
            clone_session(spark, {}), warehouse.location
        )
        return stage(
            views.union_views(stored_views).select(lit(load_no).alias("load_no"), "*")
        )

    first_snapshot_df = snapshot_views(1)
    with staged(feedback_cleaning(spark, sf_dir)) as cleaned_df:
        star.load_star(cleaned_df, warehouse)
    return first_snapshot_df.union(snapshot_views(2))


def period_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the post count per period."""
    return views.build_period_summary(_read_post_counts(spark, sf_dir))


def region_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each region's share of posts per period."""
    return views.build_region_summary(_read_post_counts(spark, sf_dir))


def sentiment_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each sentiment's share of labelled posts per period."""
    return views.build_sentiment_summary(_read_post_counts(spark, sf_dir))


def source_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each source's share of posts per period."""
    return views.build_source_summary(_read_post_counts(spark, sf_dir))


def market_sentiment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return sentiment shares per period and region on the official forum."""
    return views.market_sentiment(_read_post_counts(spark, sf_dir))


def negative_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each type's share of negative posts in the focus period."""
    return views.build_negative_type_summary(_read_post_counts(spark, sf_dir))


def post_volume_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the post count per period, with periods numbered in calendar order."""
    return reports.volume_trend(period_summary(spark, sf_dir))


def region_mix_by_period(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return domestic, overseas and other shares, pivoted to one row per period."""
    return reports.region_mix(region_summary(spark, sf_dir))


def sentiment_mix_by_period(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return positive and negative shares, pivoted to one row per period."""
    return reports.sentiment_mix(sentiment_summary(spark, sf_dir))


def source_average_share(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank sources by their mean share of posts per period."""
    return reports.source_ranking(source_summary(spark, sf_dir))


def negative_rate_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the share of negative posts per update period."""
    return reports.negative_trend(sentiment_summary(spark, sf_dir))


def market_sentiment_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return domestic and overseas sentiment shares on the official forum, pivoted to one row per period."""
    return reports.market_matrix(market_sentiment(spark, sf_dir))


def feedback_report_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return bar chart data for the stacked region mix and the official forum's sentiment by region."""
    return bars.build_market_bars(
        region_summary(spark, sf_dir), market_sentiment(spark, sf_dir)
    )


def negative_type_breakdown(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the complaint types in the focus period and add formatted percentage labels."""
    return reports.type_breakdown(negative_type(spark, sf_dir))


def negative_posts_sql(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the star schema and query it with SQL for the negative posts in the focus period."""
    return complaints.query_negative_posts(_create_and_load_star(spark, sf_dir))


def region_negative_gap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare domestic and overseas negative rates per period."""
    return complaints.compute_region_gap(_read_post_counts(spark, sf_dir))


def complaint_type_leaders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top three complaint types per period, with their shares in the previous period."""
    return complaints.get_top_complaint_types(_read_post_counts(spark, sf_dir))


def feedback_subtotals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return post counts and negative rates for every grouping set of period, region and source."""
    return complaints.compute_subtotals(_read_post_counts(spark, sf_dir))


def complaint_topic_discovery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Discover topics in negative posts that no manual type label covers, then rank and track them by period."""
    return themes.discover_themes(POSTS.read(spark, sf_dir))


def post_sentiment_labelling(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on manually labelled titles and predict every titled post's sentiment. Saves the model and its accuracy."""
    result = labelling.predict_sentiment(POSTS.read(spark, sf_dir))
    result.store(Warehouse.scratch(spark, "feedback"), "sentiment")
    return result.predictions.select(
        "row_no",
        "split_name",
        "given_sentiment",
        col("predicted").alias("predicted_sentiment"),
        col("probability").alias("negative_probability"),
    )


def post_type_labelling(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict every titled post's type. Saves the model and its accuracy."""
    result = labelling.predict_types(POSTS.read(spark, sf_dir))
    result.store(Warehouse.scratch(spark, "feedback"), "type")
    return result.predictions.select(
        "row_no", "split_name", "given_type", col("predicted").alias("predicted_type")
    )


def stored_model_labelling(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and save a sentiment model on the posts sheet, then label the uploaded workbooks using only that model."""
    model_store = Warehouse.scratch(spark, "models")
    labelling.train_and_save_sentiment_model(POSTS.read(spark, sf_dir), model_store)
    posts_df = labelling.label_workbooks(
        model_store,
        unpack_uploaded_workbooks(spark, sf_dir),
        Warehouse.scratch(spark, "feedback"),
    )
    sentiment_cols = [
        "given_sentiment",
        "predicted_sentiment",
        "negative_probability",
        "sentiment_id",
    ]
    return posts_df.select("file_id", "sheet_row", *sentiment_cols)


def labelled_region_gap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean the posts, fill missing sentiment with predictions, and compare domestic and overseas negative rates."""
    labelled_df = labelling.fill_missing_sentiment(
        stage(feedback_cleaning(spark, sf_dir))
    )
    return complaints.compute_region_gap(views.build_counts_from_posts(labelled_df))


def feedback_stream_star(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the posts into the star schema and return each post's IDs and dimension names."""
    warehouse = Warehouse.scratch(spark, "feedback")
    streams.start_star_load(POSTS.stream(spark, sf_dir), warehouse).awaitTermination()
    return star.join_dimension_names(warehouse.read(star.FACT), warehouse).drop(
        "sentiment_name"
    )


def feedback_stream_negative_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run a streaming aggregation over the posts and return the negative rate per period and region."""
    warehouse = Warehouse.scratch(spark, "feedback")
    streams.start_negative_rates(
        POSTS.stream(spark, sf_dir), warehouse
    ).awaitTermination()
    return streams.negative_rates(warehouse)
