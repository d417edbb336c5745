"""Read and write spreadsheet-style CSV and TSV files, with a header row and quotes escaped by doubling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import get, size, when
from pyspark.sql.types import IntegerType, IntegralType, StructField, StructType

from tallyloom.functions.names import col
from tallyloom.functions.text import empty_to_null
from tallyloom.operators.columns import with_columns_no_inline, rename_columns, set_key
from tallyloom.operators.missing import nan_to_null
from tallyloom.sources.folders import HadoopFileSystem
from tallyloom.sources.lines import (
    SkipRows,
    read_first_records,
    read_lines,
    skip_lines,
    split_fields,
)

BYTE_ORDER_MARK = "\ufeff"


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    *,
    separator: str = ",",
    key: str | None = None,
    line_breaks_in_fields: bool = False,
) -> DataFrame:
    """Read delimited files that share a header, placing the `key` column first. Empty fields become null.

    A malformed record fails the job; use `read_delimited_part` for irregular files.
    If no schema is given, inference costs an extra scan. Files with `line_breaks_in_fields` are not splittable
    and must use LF record terminators, as `write_delimited` does.
    """
    reader = spark.read.options(header=True, sep=separator, escape='"', mode="FAILFAST")
    if line_breaks_in_fields:
        reader = reader.options(multiLine=True, lineSep="\n")
    if schema is not None:
        df = reader.csv(path, schema=schema)
    else:
        df = reader.csv(path, inferSchema=True)
        int_columns = [
            field.name for field in df.schema if isinstance(field.dataType, IntegerType)
        ]
        df = df.withColumns({name: col(name).cast("bigint") for name in int_columns})
    return nan_to_null(df if key is None else set_key(df, key))


def read_delimited_part(
    spark: SparkSession,
    folder: str,
    schema: str,
    *,
    separator: str = ",",
    pattern: str = "*",
    skip: SkipRows = 0,
    records: int | None = None,
    optional_columns: int = 0,
) -> DataFrame:
    """Read files into a typed DataFrame with `file_path` and `line_no`, with per-file line skipping and record limits.

    `skip` is a count of leading lines or a list of zero-based line numbers. The first remaining non-empty line is the
    header, and at most `records` non-empty lines after it are read. Fields map to the schema by position. A file may
    omit up to `optional_columns` leading columns; a file with any other header width yields no rows. Missing, empty
    or unparseable fields become null, and extra fields are ignored.
    """
    if records is None:
        lines = skip_lines(read_lines(spark, folder, pattern), skip)
    else:
        lines = read_first_records(spark, folder, pattern, records, skip=skip)
    target_schema = StructType.fromDDL(schema)
    num_omitted = len(target_schema) - size(split_fields("first_line", separator))

    def parse_field(index: int, field: StructField) -> Column:
        text = empty_to_null(get("fields", index - F.col("left_out")))
        if isinstance(field.dataType, IntegralType):
            text = when(text.rlike(r"\A *[+-]?[0-9]+ *\z"), text)
        return text.try_cast(field.dataType).alias(field.name)

    return nan_to_null(
        with_columns_no_inline(
            lines, fields=split_fields("line", separator), left_out=num_omitted
        )
        .filter(F.col("left_out").between(0, optional_columns))
        .select(
            "file_path",
            "line_no",
            *[parse_field(index, field) for index, field in enumerate(target_schema)],
        )
    )


def write_delimited(
    df: DataFrame,
    folder: str,
    *,
    separator: str = ",",
    byte_order_mark: bool = False,
    rows_per_file: int = 1_000_000,
) -> None:
    """Overwrite `folder` with UTF-8 files, each with a header and small enough to open in a spreadsheet.

    Missing values and empty strings are written as empty fields; all other text is preserved. Spreadsheet programs
    need `byte_order_mark` to detect UTF-8. Spark cannot write a BOM, so it is prepended to the first column name.
    """
    df = nan_to_null(df)
    if byte_order_mark:
        first_column = df.columns[0]
        if set(first_column) & {separator, '"', "\r", "\n"}:
            raise ValueError(
                f"the byte-order mark would end up inside the quotes around {first_column!r}"
            )
        df = rename_columns(df, {first_column: BYTE_ORDER_MARK + first_column})
    with HadoopFileSystem(df.sparkSession, folder).publishing(folder) as staging_path:
        df.write.options(
            header=True,
            sep=separator,
            lineSep="\n",
            escape='"',
            emptyValue="",
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
            maxRecordsPerFile=rows_per_file,
        ).csv(staging_path)
