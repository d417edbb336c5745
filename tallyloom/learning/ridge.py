"""Ridge regression on one numeric feature and a multi-hot encoded set of tags."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, explode, stddev_pop, when

from tallyloom.functions.names import col

MAX_TAGS = 1_000_000
EXACT_COEFFICIENTS = 4_096


@dataclass(frozen=True)
class TagModel:
    """The fitted model `y = base + slope * x + sum(effects of the row's tags)` and its training row counts."""

    rows: int
    base: float
    slope: float
    tag_rows: dict[str, int]
    tag_effects: dict[str, float]


def fit_tag_model(
    df: DataFrame,
    label_col: str,
    numeric_col: str,
    tags_col: str,
    *,
    penalty: float = 1.0,
) -> TagModel:
    """Minimize the sum of squared errors plus `penalty` times the squared coefficients, excluding the intercept.

    `tags_col` must be an array of distinct strings. Only the model, one value per tag, is collected to the driver.
    Up to 4,096 coefficients, Spark solves the normal equations in one aggregation; beyond that it uses L-BFGS.
    `df` is scanned three times.
    """
    y, x = col(label_col), col(numeric_col)
    row_count, mean, stddev, numeric_varies = df.agg(
        F.count("*"),
        avg(y),
        when(F.min(y) < F.max(y), stddev_pop(y)),
        F.min(x) < F.max(x),
    ).first()
    tag_counts = dict(
        sorted(
            df.select(explode(col(tags_col)).alias("tag"))
            .groupBy("tag")
            .count()
            .take(MAX_TAGS + 1)
        )
    )
    if len(tag_counts) > MAX_TAGS:
        raise ValueError(
            f"{tags_col} has more than {MAX_TAGS} different tags, too many for one model"
        )

    # Constant features are collinear with the intercept. Keeping them would make Spark abandon its exact solver.
    vocabulary = [tag for tag, count in tag_counts.items() if count < row_count]
    feature_cols = [numeric_col] * bool(numeric_varies) + ["__tags"] * bool(vocabulary)
    effects = dict.fromkeys(tag_counts, 0.0)
    if not stddev or not feature_cols:
        return TagModel(row_count, mean or 0.0, 0.0, tag_counts, effects)

    if vocabulary:
        df = CountVectorizerModel.from_vocabulary(
            vocabulary, tags_col, "__tags"
        ).transform(df)
    # Spark averages the loss and applies the penalty to the standardized label; scaling regParam below undoes both.
    # The exact solver standardizes by the population standard deviation, and L-BFGS by the sample one.
    use_exact_solver = len(vocabulary) + bool(numeric_varies) <= EXACT_COEFFICIENTS
    stddev *= 1 if use_exact_solver else (row_count / (row_count - 1)) ** 0.5
    regression = LinearRegression(
        featuresCol="__features",
        labelCol=label_col,
        regParam=penalty * stddev / row_count,
        standardization=False,
        solver="normal" if use_exact_solver else "l-bfgs",
        tol=1e-14,
        maxIter=1_000,
    )
    model = regression.fit(
        VectorAssembler(inputCols=feature_cols, outputCol="__features").transform(df)
    )
    coefficients = model.coefficients.toArray().tolist()
    slope = coefficients.pop(0) if numeric_varies else 0.0
    return TagModel(
        row_count,
        model.intercept,
        slope,
        tag_counts,
        effects | dict(zip(vocabulary, coefficients)),
    )
