"""Predict missing sentiment and type labels from post titles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from tallyloom.learning.text import (
    ClassificationResult,
    compute_accuracy,
    classify_texts,
    fit_text_classifier,
    predict_labels,
)
from tallyloom.operators.edits import recode
from tallyloom.plans.feedback.posts import (
    NEGATIVE,
    POSITIVE,
    SENTIMENT_NAMES,
    sentiment_id,
)
from tallyloom.plans.feedback.star import ingest_workbooks
from tallyloom.runtime import spread
from tallyloom.sources.warehouse import Warehouse

SENTIMENT_MODEL = "sentiment_model"
LABELLED_POSTS = "labelled_posts"
LABELLING_ACCURACY = "labelling_accuracy"


def predict_sentiment(posts_df: DataFrame) -> ClassificationResult:
    """Predict the sentiment of every post with a title, along with the `probability` that it is negative."""
    titles_df = posts_df.select(
        "row_no", "post_title", sentiment_id().cast("int").alias("given_sentiment")
    )
    return classify_texts(
        spread(titles_df),
        "post_title",
        "given_sentiment",
        "row_no",
        yes_no=(NEGATIVE, POSITIVE),
    )


def predict_types(posts_df: DataFrame) -> ClassificationResult:
    """Predict the type of every post with a title. Unigrams are enough to identify a topic, so bigrams are skipped."""
    titles_df = posts_df.select(
        "row_no", "post_title", col("type_label").alias("given_type")
    )
    return classify_texts(
        spread(titles_df), "post_title", "given_type", "row_no", pairs=False
    )


def fill_missing_sentiment(posts_df: DataFrame) -> DataFrame:
    """Fill `negative_flag` of unlabelled posts with the predicted sentiment, marking them with `flag_predicted`.

    Manual labels and posts without a title are unchanged. The result can be loaded like any other posts sheet.
    """
    predictions_df = predict_sentiment(posts_df).predictions.filter(
        col("split_name") == "unlabelled"
    )
    predicted_label = recode("predicted", SENTIMENT_NAMES)
    filled_df = posts_df.join(
        predictions_df.select("row_no", "predicted"), "row_no", "left"
    ).withColumns(
        {
            "negative_flag": coalesce(predicted_label, "negative_flag"),
            "flag_predicted": predicted_label.isNotNull(),
        }
    )
    return filled_df.drop("predicted")


def train_and_save_sentiment_model(posts_df: DataFrame, model_store: Warehouse) -> None:
    """Train a sentiment classifier on the titles of all manually labelled posts and overwrite the stored model."""
    titles_df = posts_df.select(
        "post_title", sentiment_id().cast("int").alias("given_sentiment")
    )
    model_store.replace(
        SENTIMENT_MODEL,
        fit_text_classifier(spread(titles_df), "post_title", "given_sentiment"),
    )


def label_workbooks(
    model_store: Warehouse, input_dir: str, target: Warehouse
) -> DataFrame:
    """Label the posts in a directory of workbooks with the stored model and return them.

    Posts are written to `labelled_posts`, where `negative_flag` is the manual label or else the prediction, so the
    table can be loaded into the star schema. `labelling_accuracy` compares predictions with manual labels, and
    invalid files are recorded in `rejected_workbooks`. A rerun overwrites all three tables.
    """
    posts_df = ingest_workbooks(input_dir, target).withColumn(
        "given_sentiment", sentiment_id().cast("int")
    )
    labelled_df = (
        predict_labels(
            posts_df,
            "post_title",
            model_store.read(SENTIMENT_MODEL),
            yes_no=(NEGATIVE, POSITIVE),
        )
        .withColumnsRenamed(
            {"predicted": "predicted_sentiment", "probability": "negative_probability"}
        )
        .withColumn("sentiment_id", coalesce("given_sentiment", "predicted_sentiment"))
        .withColumn("negative_flag", recode("sentiment_id", SENTIMENT_NAMES))
    )
    accuracy_df = compute_accuracy(
        labelled_df, "given_sentiment", "predicted_sentiment"
    )
    return target.replace_all(
        {LABELLED_POSTS: labelled_df, LABELLING_ACCURACY: accuracy_df}
    )[LABELLED_POSTS]
