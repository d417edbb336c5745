"""Language-independent classification of short texts.

The model is naive Bayes over words and, optionally, bigrams, which capture negation. It is a plain table with one
row per selected `term` and `label` it occurs with, so it scales to any number of terms and labels and is saved like
any other table. A text's score for a label is the label's `prior` plus the `weight` of each term in the text.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    avg,
    coalesce,
    concat,
    count,
    desc,
    exp,
    explode,
    lit,
    ln,
    log1p,
    monotonically_increasing_id,
    rint,
    size,
    struct,
    when,
)

from tallyloom.functions.names import ColumnLike, col
from tallyloom.functions.text import word_bigrams, words
from tallyloom.operators.skew import lookup_join
from tallyloom.runtime import checkpoint, stage, staged
from tallyloom.sources.tables import table_from_values
from tallyloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

BinaryLabels = tuple[Any, Any]

HOLDOUT_INTERVAL = 5
# Chi-squared critical value for one degree of freedom at p = 0.01.
G_TEST_CRITICAL_VALUE = 6.635
# Jelinek-Mercer smoothing: the weight of the corpus-wide term distribution in each label's distribution.
SMOOTHING = 0.1

# Scores are fixed-point integers in this unit, so their sums don't depend on the order in which tasks add them.
_SCORE_UNIT = 1e-9
# Sentinel term added to every text, so the two most frequent labels are scored even if no other term matches.
_PRIOR_TERM = ""


@dataclass(frozen=True)
class ClassificationResult:
    """The model, its predictions for all rows, and its test accuracy (None if the test set is empty)."""

    model: DataFrame
    predictions: DataFrame
    test_rows: int
    accuracy: float | None

    def store(self, warehouse: Warehouse, name: str) -> None:
        """Overwrite the `<name>_model` and `<name>_accuracy` tables."""
        metrics = table_from_values(
            warehouse.spark,
            [(self.test_rows, self.accuracy)],
            "rows bigint, accuracy double",
        )
        warehouse.replace_all(
            {f"{name}_model": self.model, f"{name}_accuracy": metrics}
        )


def assign_split(label: ColumnLike, row_id: ColumnLike) -> Column:
    """Return `unlabelled` for a null label, otherwise `test` for every fifth id and `train` for the rest."""
    is_holdout = col(row_id) % HOLDOUT_INTERVAL == 0
    return (
        when(col(label).isNull(), "unlabelled")
        .when(is_holdout, "test")
        .otherwise("train")
    )


def fit_text_classifier(
    df: DataFrame, text: str, label: str, *, pairs: bool = True
) -> DataFrame:
    """Fit a model on all rows with a non-null text and label."""
    with staged(
        _with_terms(df.select(col(text), col(label)).dropna(), text, pairs).drop(text)
    ) as tokenized_df:
        return _fit(tokenized_df, label)


def predict_labels(
    df: DataFrame,
    text: str,
    model: DataFrame,
    *,
    yes_no: BinaryLabels | None = None,
    pairs: bool = True,
) -> DataFrame:
    """Add the `predicted` label, which is null where the text is null.

    For binary classification, pass the (positive, negative) labels as `yes_no`. This also adds the `probability` of
    the positive label, which is predicted when that probability exceeds 0.5.
    """
    with staged(_with_terms(df, text, pairs)) as tokenized_df:
        return _predict(tokenized_df, model, yes_no)


def compute_accuracy(
    predictions: DataFrame, label: str, predicted: str = "predicted"
) -> DataFrame:
    """Return one row with the number of `rows` that have both a label and a prediction, and their `accuracy`."""
    is_correct = (col(predicted) == col(label)).cast("int")
    return predictions.agg(
        count(is_correct).alias("rows"), avg(is_correct).alias("accuracy")
    )


def classify_texts(
    df: DataFrame,
    text: str,
    label: str,
    row_id: str,
    *,
    yes_no: BinaryLabels | None = None,
    pairs: bool = True,
) -> ClassificationResult:
    """Fit on the train split, predict every row with non-null text, and evaluate on the test split.

    The text column is dropped from the predictions. See `predict_labels` for the added columns.
    """
    texts_df = df.filter(col(text).isNotNull()).withColumn(
        "split_name", assign_split(label, row_id)
    )
    with staged(_with_terms(texts_df, text, pairs).drop(text)) as tokenized_df:
        model = _fit(tokenized_df.filter(F.col("split_name") == "train"), label)
        predictions = _predict(tokenized_df, model, yes_no)
    test_rows, accuracy = compute_accuracy(
        predictions.filter(F.col("split_name") == "test"), label
    ).first()
    log.info(
        "%s from %s: accuracy %s on %d test rows", label, text, accuracy, test_rows
    )
    return ClassificationResult(model, predictions, test_rows, accuracy)


def _with_terms(df: DataFrame, text: str, pairs: bool) -> DataFrame:
    """Add each row's distinct `__terms` and a `__row` id, which is stable only once the result is materialized."""
    terms = array_distinct(
        concat("__words", word_bigrams("__words")) if pairs else "__words"
    )
    words_df = df.withColumn("__words", words(text))
    return words_df.withColumns(
        {"__terms": terms, "__row": monotonically_increasing_id()}
    ).drop("__words")


def _fit(tokenized_df: DataFrame, label: str) -> DataFrame:
    """Fit the model on terms significantly over- or under-represented in some label (one-vs-rest G-test).

    Without feature selection, noise from names and stop words would outweigh the few informative terms in a long text.
    """
    train_df = tokenized_df.select(col(label).alias("label"), "__terms")
    label_aggs = [count("*").alias("texts"), F.sum(size("__terms")).alias("label_uses")]
    label_stats = checkpoint(train_df.groupBy("label").agg(*label_aggs))
    grand_total = label_stats.agg(F.sum("label_uses")).first()[0] or 1

    observed = F.col("count")
    term_total = F.col("term_uses")
    expected = term_total * (F.col("label_uses") / grand_total)
    g_statistic = 2 * (
        _g_test_term(observed, expected)
        + _g_test_term(term_total - observed, term_total - expected)
    )
    weight = _to_fixed_point(
        log1p((1 - SMOOTHING) / SMOOTHING * observed / expected)
    ).alias("weight")
    prior = _to_fixed_point(ln("texts")).alias("prior")
    top_labels = (
        label_stats.sort(desc("texts"), "label")
        .limit(2)
        .select(lit(_PRIOR_TERM), "label", lit(0), prior)
    )

    with staged(
        train_df.select("label", explode("__terms").alias("term"))
        .groupBy("term", "label")
        .count()
    ) as counts:
        totals = counts.groupBy("term").agg(F.sum(observed).alias("term_uses"))
        cells = lookup_join(counts, label_stats, "label").join(totals, "term")
        selected_df = cells.join(
            cells.filter(g_statistic > G_TEST_CRITICAL_VALUE).select("term"),
            "term",
            "left_semi",
        )
        return stage(
            selected_df.select("term", "label", weight, prior).union(top_labels)
        )


def _g_test_term(observed: Column, expected: Column) -> Column:
    return when(observed > 0, observed * ln(observed / expected)).otherwise(0)


def _to_fixed_point(log_value: Column) -> Column:
    return rint(log_value / _SCORE_UNIT).cast("bigint")


def _predict(
    tokenized_df: DataFrame, model: DataFrame, yes_no: BinaryLabels | None
) -> DataFrame:
    """Score only the labels that share a term with the text, since no other can outscore the most frequent label."""
    terms_df = tokenized_df.select(
        "__row", explode(array_append("__terms", _PRIOR_TERM)).alias("term")
    )
    score = (F.sum("weight") + F.max("prior")).alias("score")
    scores = (
        lookup_join(terms_df, model, "term", "inner")
        .groupBy("__row", "label")
        .agg(score)
        .groupBy("__row")
    )
    if not yes_no:
        best_labels = scores.agg(
            F.min(struct(-F.col("score"), "label"))["label"].alias("predicted")
        )
        return stage(
            tokenized_df.join(best_labels, "__row", "left").drop("__row", "__terms")
        )

    pos_score, neg_score = (
        F.max(when(F.col("label") == value, F.col("score"))) for value in yes_no
    )
    pos_prob = coalesce(
        1 / (1 + exp((neg_score - pos_score) * _SCORE_UNIT)),
        pos_score.isNotNull().cast("double"),
    )
    texts_df = tokenized_df.withColumn(
        "__unknown", when(F.col("__terms").isNotNull(), 0.5)
    ).drop("__terms")
    scored_df = texts_df.join(scores.agg(pos_prob.alias("__chance")), "__row", "left")
    probability = coalesce("__chance", "__unknown")
    predicted = when(probability > 0.5, yes_no[0]).when(probability <= 0.5, yes_no[1])
    output_cols = {
        "probability": probability,
        "predicted": predicted.cast(model.schema["label"].dataType),
    }
    return stage(
        scored_df.withColumns(output_cols).drop("__row", "__unknown", "__chance")
    )
