"""Run user-defined Python functions on the executors in Arrow batches.

Prefer `tallyloom.functions` when a native expression is enough. Tasks can be retried, so functions must be
deterministic.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, chain, islice, starmap
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, IntegerType, StructField, StructType

from tallyloom.functions.names import ColumnLike, col
from tallyloom.operators.columns import reorder_columns

Rows = Iterable[Sequence[Any]]

OUTPUT_BATCH_ROWS = 5_000


def apply_scalar(
    column: ColumnLike, function: Callable[[Any], Any], result_type: str
) -> Column:
    """Apply `function` to the values of a column. Missing values are passed as None, and integers stay integers.

    For non-nested types it runs once per distinct value in a batch, which is much cheaper on low-cardinality columns.
    """
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(values: pa.Array) -> pa.Array:
        if pa.types.is_nested(values.type):
            return pa.array([function(item) for item in values.to_pylist()], arrow_type)
        encoded = values.dictionary_encode(null_encoding="encode")
        results = pa.array(
            [function(item) for item in encoded.dictionary.to_pylist()], arrow_type
        )
        return results.take(encoded.indices)

    return arrow_udf(apply, spark_type)(col(column))


def apply_multi_output(
    df: DataFrame,
    column: str,
    function: Callable[[Any], tuple[Any, ...]],
    result_schema: str,
) -> DataFrame:
    """Unpack the tuple returned by `function` into new columns, declared as a DDL string such as `month int, day int`."""
    result_df = df.withColumn(
        "__results", apply_scalar(column, function, result_schema)
    )
    return result_df.select("*", "__results.*").drop("__results")


def map_rows(
    df: DataFrame, function: Callable[[Rows], Rows], schema: StructType
) -> DataFrame:
    """Stream each partition's rows through `function` as tuples, keeping only one batch in memory at a time."""
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*[column.to_pylist() for column in batch.columns])
        )
        for chunk in batched(function(rows), OUTPUT_BATCH_ROWS):
            yield pa.record_batch(
                [list(values) for values in zip(*chunk, strict=True)],
                schema=arrow_schema,
            )

    return df.toDF(
        *[f"argument{index}" for index in range(len(df.columns))]
    ).mapInArrow(process_partition, schema)


def expand_rows(
    df: DataFrame, function: Callable[..., Rows], schema: StructType
) -> DataFrame:
    """Flat-map `function` over the rows, passing each row's values as positional arguments."""
    return map_rows(
        df, lambda rows: chain.from_iterable(starmap(function, rows)), schema
    )


def expand_by_key(
    keys_df: DataFrame,
    key: str,
    fetch: Callable[..., Rows],
    row_schema: str,
    *,
    page_size: int,
    position: str = "item_no",
) -> DataFrame:
    """Call `fetch(key, page_size, *other columns)` once per distinct non-null key and concatenate the returned rows.

    Each row is tagged with its key and its `position` in the page. Spark keeps the output of exactly one
    task attempt, so retries do not produce duplicate rows.
    """

    def fetch_page(key_value: Any, *extra_args: Any) -> Iterator[tuple[Any, ...]]:
        for index, row in enumerate(
            islice(fetch(key_value, page_size, *extra_args), page_size)
        ):
            yield key_value, index, *row

    schema = StructType(
        [
            keys_df.schema[key],
            StructField(position, IntegerType()),
            *DataType.fromDDL(row_schema),
        ]
    )
    distinct_keys_df = reorder_columns(
        keys_df.where(col(key).isNotNull()).dropDuplicates([key]), key
    )
    return expand_rows(distinct_keys_df, fetch_page, schema)
