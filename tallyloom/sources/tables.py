"""Input tables with explicit schemas, and helpers for building small DataFrames from Python values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from tallyloom.operators.missing import nan_to_null


@dataclass(frozen=True)
class InputTable:
    """A Parquet file or directory named `<name>.parquet` in a data directory. NaN values are read as null."""

    name: str
    schema: str

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the full table as a batch DataFrame."""
        return nan_to_null(
            spark.read.schema(self.schema).parquet(f"{data_dir}/{self.name}.parquet")
        )

    def stream(
        self, spark: SparkSession, data_dir: str, *, batch_bytes: int = 64 << 30
    ) -> DataFrame:
        """Read the table as a file stream, with roughly `batch_bytes` of input per micro-batch."""
        reader = spark.readStream.schema(self.schema).option(
            "maxBytesPerTrigger", batch_bytes
        )
        # The file stream source requires a directory or a glob. Using a glob lets the path be a single file too.
        return nan_to_null(reader.parquet(f"{data_dir}/{{{self.name}.parquet}}"))


def table_from_values(
    spark: SparkSession,
    values: Mapping[str, Sequence[Any]] | Sequence[Any],
    schema: str,
) -> DataFrame:
    """Create a small DataFrame, such as a lookup table or edit set, from Python values.

    `values` is a mapping of columns, or a list of tuples or dicts. The schema determines the columns and their order.
    """
    struct = DataType.fromDDL(schema)
    if isinstance(values, Mapping):
        table = pa.Table.from_pydict(values, to_arrow_schema(struct))
    else:
        records = [
            (
                row
                if isinstance(row, Mapping)
                else dict(zip(struct.names, row, strict=True))
            )
            for row in values
        ]
        table = pa.Table.from_pylist(records, to_arrow_schema(struct))
    return spark.createDataFrame(table, struct)


def range_source(
    spark: SparkSession, start: int, stop: int, *, name: str = "pos"
) -> DataFrame:
    """Generate the integers from `start` (inclusive) to `stop` (exclusive) in parallel."""
    return spark.range(start, stop).toDF(name)
