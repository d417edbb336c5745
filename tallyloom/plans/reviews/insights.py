"""Review analytics by game and genre.

Reviews are heavily skewed towards a few games, so they are always aggregated per game before joining to the feeds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    count_if,
    expr,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    month,
    trunc,
    try_divide,
    when,
    year,
)

from tallyloom.functions.periods import to_utc_date
from tallyloom.learning.text import ClassificationResult, classify_texts
from tallyloom.operators.aggregates import group_aggregate
from tallyloom.operators.numbering import running_total
from tallyloom.operators.skew import lookup_join
from tallyloom.plans.catalog.feeds import (
    explode_genres,
    deduplicate_catalog,
    deduplicate_usage,
)
from tallyloom.plans.reviews.documents import get_latest_reviews, flatten_reviews
from tallyloom.runtime import checkpoint, staged

# 2^15 HyperLogLog registers give a standard error of 0.6%.
SKETCH_LG_CONFIG_K = 15


def _join_genres(per_game: DataFrame, catalog: DataFrame) -> DataFrame:
    return explode_genres(
        per_game.join(deduplicate_catalog(catalog).select("appid", "genres"), "appid"),
        distinct=True,
    )


def compute_rating_gaps(payloads: DataFrame, usage: DataFrame) -> DataFrame:
    """Compare each game's up-vote rate in its latest reviews with the positive rate in the usage feed."""
    votes = (
        get_latest_reviews(payloads, ["voted_up"])
        .filter(col("voted_up").isNotNull())
        .groupBy("appid")
        .agg(
            count("*").alias("voted_reviews"),
            avg(col("voted_up").cast("int")).alias("review_rate"),
        )
    )
    joined = votes.join(
        deduplicate_usage(usage).select("appid", "positive_rate"), "appid"
    )
    return joined.withColumn("rate_gap", col("review_rate") - col("positive_rate"))


def compute_monthly_genre_trend(payloads: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute the count and up-vote rate of latest reviews per genre and UTC month, with the previous month's rate."""
    reviews = get_latest_reviews(payloads, ["voted_up", "timestamp_created"])
    per_game = group_aggregate(
        reviews.withColumn("month", trunc(to_utc_date("timestamp_created"), "month")),
        ["appid", "month"],
        count("*").alias("reviews"),
        count("voted_up").alias("votes"),
        count_if("voted_up").alias("up_votes"),
    )
    genre_window = Window.partitionBy("genre_name").orderBy("month")
    is_consecutive_month = add_months(lag("month").over(genre_window), 1) == col(
        "month"
    )
    return (
        _join_genres(per_game, catalog)
        .groupBy("genre_name", "month")
        .agg(
            F.sum("reviews").alias("reviews"),
            try_divide(F.sum("up_votes"), F.sum("votes")).alias("up_rate"),
        )
        .select(
            "genre_name",
            format_string("%04d-%02d", year("month"), month("month")).alias(
                "review_month"
            ),
            "reviews",
            "up_rate",
            when(is_consecutive_month, lag("up_rate").over(genre_window)).alias(
                "previous_up_rate"
            ),
        )
    )


def compute_votes_by_playtime(payloads: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute the count and up-vote rate of latest reviews per genre and playtime decile. Ties share a decile.

    Deciles are derived from a running total over a playtime histogram, which avoids sorting a genre in a single task.
    """
    votes = get_latest_reviews(payloads, ["voted_up", "playtime"]).filter(
        col("voted_up").isNotNull()
    )
    count_exprs = [count("*").alias("reviews"), count_if("voted_up").alias("up_votes")]
    sum_exprs = [F.sum(name).alias(name) for name in ("reviews", "up_votes")]
    with staged(
        group_aggregate(votes, ["appid", "playtime"], *count_exprs)
    ) as per_game:
        with_genres = lookup_join(
            per_game,
            checkpoint(deduplicate_catalog(catalog).select("appid", "genres")),
            "appid",
            "inner",
        )
        histogram = checkpoint(
            explode_genres(with_genres, distinct=True)
            .groupBy("genre_name", "playtime")
            .agg(*sum_exprs)
        )
    genre_counts = checkpoint(
        histogram.groupBy("genre_name").agg(F.sum("reviews").alias("genre_reviews"))
    )
    genre_offsets = running_total(
        genre_counts, "genre_name", "genre_reviews", "genre_end"
    )
    decile = expr(
        "1 + 10 * (reached - reviews - (genre_end - genre_reviews)) div genre_reviews"
    ).cast("int")
    return (
        lookup_join(
            running_total(histogram, ["genre_name", "playtime"], "reviews", "reached"),
            genre_offsets,
            "genre_name",
        )
        .groupBy("genre_name", decile.alias("decile"))
        .agg(
            sum_exprs[0],
            F.min("playtime").alias("min_playtime"),
            F.max("playtime").alias("max_playtime"),
            sum_exprs[1],
        )
        .withColumn("up_rate", col("up_votes") / col("reviews"))
    )


def estimate_reviewers_per_genre(payloads: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count reviewed games and estimate distinct reviewers per genre by merging per-game HyperLogLog sketches."""
    authors = flatten_reviews(payloads, ["author_id"]).filter(
        col("author_id").isNotNull()
    )
    per_game = authors.groupBy("appid").agg(
        hll_sketch_agg("author_id", SKETCH_LG_CONFIG_K).alias("authors")
    )
    estimate = hll_sketch_estimate(hll_union_agg("authors")).alias("reviewers")
    return (
        _join_genres(per_game, catalog)
        .groupBy("genre_name")
        .agg(count("*").alias("games"), estimate)
    )


def predict_votes(payloads: DataFrame) -> ClassificationResult:
    """Train a text classifier on the latest reviews and predict `voted_up`, with the `probability` of an up-vote."""
    fields = ["review_text", "voted_up"]
    reviews = get_latest_reviews(payloads, fields).select("appid", "review_id", *fields)
    return classify_texts(
        reviews,
        "review_text",
        "voted_up",
        "review_id",
        yes_no=(True, False),
        pairs=False,
    )
