"""Discover themes in negative posts that the manually assigned types miss, and track them across periods.

Titles are too short for topic modelling, so a theme is a unigram or bigram that meets two criteria:

- Context diversity: no single adjacent word precedes or follows most of its occurrences. This separates the
  name of a boss, map or feature from greetings and stock phrases in any language. Only English function words,
  which occur in any context, need a stop word list.
- Low type coverage: no single type accounts for most of the negative posts that contain it.

Themes are ranked by how far their negative rate exceeds the overall rate, so a term that is equally common in
positive posts ranks below a rarer one that appears mostly in negative posts.
"""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    coalesce,
    col,
    concat,
    create_map,
    exists,
    explode,
    get,
    greatest,
    least,
    lit,
    posexplode,
    size,
    split,
    sqrt,
    try_divide,
    when,
)

from tallyloom.functions.arithmetic import percent
from tallyloom.functions.text import word_bigrams, words
from tallyloom.operators.aggregates import group_size
from tallyloom.operators.numbering import number_summary
from tallyloom.operators.ordering import descending
from tallyloom.operators.skew import lookup_join
from tallyloom.plans.feedback.complaints import previous_period_share
from tallyloom.plans.feedback.posts import NEGATIVE, sentiment_id
from tallyloom.plans.feedback.reports import add_period_number
from tallyloom.runtime import spread, stage, staged

MAX_SHARE_PCT = 50


def discover_themes(posts: DataFrame) -> DataFrame:
    """Return themes ranked by `rank_no`, with one row per theme and period in which it appears in negative posts.

    `negative_lift` is the negative rate of the theme's labelled posts divided by that of all labelled posts.
    `negative_score` is the z-score of the theme's negative rate; it ranks the themes, with `largest_rise` breaking ties.
    `main_type_pct` is the percentage of the theme's negative posts in its most frequent manually assigned type.
    `share_pct` is the percentage of the period's titled negative posts that contain the theme, and `change_points`
    is its difference from `previous_share_pct` in percentage points.
    """
    labelled = posts.select(
        "period_label",
        "type_label",
        "post_title",
        (sentiment_id() == NEGATIVE).alias("negative"),
    )
    tokenized = spread(labelled.dropna(subset=["post_title", "negative"])).withColumn(
        "words", words("post_title")
    )
    with staged(
        tokenized.withColumn("terms", concat("words", word_bigrams("words"))).drop(
            "post_title"
        )
    ) as titles:
        themes = stage(_score_themes(titles))
        negative_titles = titles.filter("negative")
        mentions = negative_titles.select(
            "period_label", explode(array_distinct("terms")).alias("theme")
        )
        period_totals = add_period_number(
            group_size(negative_titles, "period_label", name="period_posts")
        )
        theme_counts = group_size(
            mentions, ["theme", "period_label"], name="posts"
        ).join(themes, "theme", "left_semi")
        history = stage(
            lookup_join(theme_counts, period_totals, "period_label")
            .withColumn("share_pct", percent("posts", "period_posts"))
            .withColumn("previous_share_pct", previous_period_share("theme"))
            .select(
                "theme",
                "period_label",
                "period_no",
                "posts",
                "share_pct",
                "previous_share_pct",
            )
            .withColumn("change_points", col("share_pct") - col("previous_share_pct"))
        )
    max_increases = history.groupBy("theme").agg(
        F.max("change_points").alias("largest_rise")
    )
    rank_order = [descending("negative_score"), descending("largest_rise"), "theme"]
    return number_summary(
        themes.join(max_increases, "theme", "left"), rank_order, "rank_no"
    ).join(history, "theme", "left")


def _score_themes(titles: DataFrame) -> DataFrame:
    stop_words = StopWordsRemover.loadDefaultStopWords("english")
    has_content_word = exists(split("theme", " "), lambda word: ~word.isin(stop_words))
    within_share_limit = (
        greatest("main_neighbour_pct", "main_type_pct") <= MAX_SHARE_PCT
    )
    # A single expression prevents predicate pushdown, so the stop word check runs per aggregated term, not per occurrence.
    themes = (
        _compute_term_stats(titles.filter("negative"))
        .filter(least(within_share_limit, has_content_word))
        .drop("main_neighbour_pct")
    )

    mentions = titles.select(explode(array_distinct("terms")).alias("theme"))
    base_rate = titles.agg(avg(col("negative").cast("int"))).first()[0] or 0.0
    expected = col("labelled_posts") * base_rate
    z_score = coalesce(
        try_divide(col("theme_posts") - expected, sqrt(expected * (1 - base_rate))),
        lit(0.0),
    )
    return themes.join(
        group_size(mentions, "theme", name="labelled_posts"), "theme"
    ).withColumns(
        {
            "negative_lift": try_divide("theme_posts", expected),
            "negative_score": z_score,
        }
    )


def _compute_term_stats(titles: DataFrame) -> DataFrame:
    """Compute each term's post count, its top neighbour's share of occurrences, and its top type's share of posts."""
    term_index = col("place")
    word_count = size("words")
    is_bigram = term_index >= word_count
    start_index = when(is_bigram, term_index - word_count).otherwise(term_index)
    neighbours = create_map(
        lit("before"),
        get("words", start_index - 1),
        lit("after"),
        get("words", start_index + 1 + is_bigram.cast("int")),
    )
    occurrences = titles.select("words", posexplode("terms").alias("place", "theme"))
    term_types = titles.select(
        explode(array_distinct("terms")), lit("type"), "type_label"
    )

    key_col, count_col = col("key"), col("count")
    occurrence_count, post_count = (
        F.sum(when(key_col == key, count_col)) for key in ("before", "type")
    )
    top_neighbour_count = F.max(when(key_col != "type", count_col))
    top_type_count = F.max(
        when((key_col == "type") & col("value").isNotNull(), count_col).otherwise(0)
    )
    return (
        occurrences.select("theme", explode(neighbours))
        .union(term_types)
        .groupBy("theme", "key", "value")
        .count()
        .groupBy("theme")
        .agg(
            post_count.alias("theme_posts"),
            percent(top_neighbour_count, occurrence_count).alias("main_neighbour_pct"),
            percent(top_type_count, post_count).alias("main_type_pct"),
        )
    )
