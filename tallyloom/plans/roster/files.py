"""Roster file I/O: ingest uploaded text files, and export delimited text and workbooks."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    get,
    lit,
    max_by,
    min_by,
    raise_error,
    size,
    when,
)

from tallyloom.functions.text import empty_to_null
from tallyloom.operators.columns import with_columns_no_inline
from tallyloom.operators.missing import drop_missing_rows
from tallyloom.plans.roster.tables import (
    DATA_COLUMN_TYPES,
    DATA_COLUMNS,
    LABEL,
    MEASURE_COLUMNS,
    ORDER,
)
from tallyloom.sources.delimited import (
    read_delimited,
    read_delimited_part,
    write_delimited,
)
from tallyloom.sources.files import (
    ORIGIN_COLUMNS,
    extract_file_id,
    with_file_id,
    with_origin_columns,
)
from tallyloom.sources.lines import (
    SkipRows,
    read_lines,
    filter_data_lines,
    split_fields,
)
from tallyloom.sources.warehouse import Warehouse
from tallyloom.sources.workbooks import (
    DATA_ROWS_PER_SHEET,
    read_workbooks,
    write_workbooks,
)

# The columns of an uploaded file, in order. Some files omit the leading label column.
FILE_COLUMNS = (LABEL, *[name for name in DATA_COLUMNS if name != "grade"])
INGESTED = "uploaded_roster"
REJECTED_LINES = "rejected_lines"


@dataclass(frozen=True)
class TextFormat:
    """Options for a delimited text export format."""

    separator: str
    byte_order_mark: bool
    columns: tuple[str, ...]


TEXT_FORMATS = {
    "csv": TextFormat(",", True, (ORDER, LABEL, *DATA_COLUMNS)),
    "csv_no_label": TextFormat(",", True, (ORDER, *DATA_COLUMNS)),
    "tsv": TextFormat("\t", False, (ORDER, LABEL, *DATA_COLUMNS)),
}


def read_records(
    spark: SparkSession,
    folder: str,
    *,
    pattern: str = "*.{csv,txt}",
    skip: Sequence[int] = (),
) -> DataFrame:
    """Read roster files as string columns, skipping the line numbers in `skip`. `.txt` files are tab-separated.

    Each record also has its source file and line number, the raw `line`, and the field counts `header_fields`
    and `line_fields`.
    """

    def split_line(line_col: str) -> Column:
        return when(
            col("file_path").endswith(".txt"), split_fields(line_col, "\t")
        ).otherwise(split_fields(line_col, ","))

    file_metadata = {
        "file_id": extract_file_id(),
        "header_fields": size(split_line("first_line")),
    }
    records = filter_data_lines(
        read_lines(spark, folder, pattern, per_file=file_metadata), skip=skip
    )
    num_omitted_columns = len(FILE_COLUMNS) - col("header_fields")
    return with_columns_no_inline(records, fields=split_line("line")).select(
        "file_id",
        "file_path",
        "line_no",
        *[
            empty_to_null(get("fields", i - num_omitted_columns)).alias(name)
            for i, name in enumerate(FILE_COLUMNS)
        ],
        "line",
        "header_fields",
        size("fields").alias("line_fields"),
    )


def read_partial_files(
    spark: SparkSession, folder: str, *, skip: SkipRows = 0, records: int | None = None
) -> DataFrame:
    """Read part of each roster file into a typed DataFrame with `file_id` and `line_no`; see `read_delimited_part`."""
    schema = ", ".join(
        f"{name} {'bigint' if name in MEASURE_COLUMNS else 'string'}"
        for name in FILE_COLUMNS
    )
    read = partial(
        read_delimited_part,
        spark,
        folder,
        schema,
        skip=skip,
        records=records,
        optional_columns=1,
    )
    return with_file_id(
        read(pattern="*.csv").union(read(pattern="*.txt", separator="\t"))
    ).drop("file_path")


def has_roster_header() -> Column:
    """Return a predicate that checks whether a file's header has the roster's field count, with or without the label."""
    return col("header_fields").isin(len(FILE_COLUMNS), len(FILE_COLUMNS) - 1)


def ingest_files(folder: str, warehouse: Warehouse) -> DataFrame:
    """Ingest the valid records from a folder of roster files into one typed table, and return it.

    Lines with an unknown header, the wrong field count or a non-integer measure are written to `rejected_lines`
    with their source file, line number and rejection reason.
    """
    parsed_measures = {
        name: when(col(name).rlike(r"\A[+-]?[0-9]+\z"), col(name).try_cast("bigint"))
        for name in MEASURE_COLUMNS
    }
    reason = when(~has_roster_header(), "unknown header")
    reason = reason.when(
        col("line_fields") != col("header_fields"), "wrong number of fields"
    )
    for name, parsed_value in parsed_measures.items():
        reason = reason.when(
            col(name).isNotNull() & parsed_value.isNull(),
            f"{name} is not a whole number",
        )

    records = with_columns_no_inline(
        with_origin_columns(read_records(warehouse.spark, folder), folder),
        reason=reason,
    )
    lineage_columns = [*ORIGIN_COLUMNS, "line_no"]
    is_valid = col("reason").isNull()
    typed_columns = [
        col(name).try_cast("bigint" if name in MEASURE_COLUMNS else "string")
        for name in FILE_COLUMNS
    ]
    tables = {
        INGESTED: records.filter(is_valid).select(*lineage_columns, *typed_columns),
        REJECTED_LINES: records.filter(~is_valid).select(
            *lineage_columns, "reason", "line"
        ),
    }
    return warehouse.replace_all(tables)[INGESTED]


def export_text(roster: DataFrame, location: str, file_format: str) -> None:
    """Write the roster in one of the `TEXT_FORMATS`, overwriting the folder `<location>/<file_format>`."""
    text_format = TEXT_FORMATS[file_format]
    export_df = roster.select(*text_format.columns)
    write_delimited(
        export_df,
        f"{location}/{file_format}",
        separator=text_format.separator,
        byte_order_mark=text_format.byte_order_mark,
    )


def read_text_export(spark: SparkSession, location: str, file_format: str) -> DataFrame:
    """Read the output of `export_text` using the roster's column types."""
    text_format = TEXT_FORMATS[file_format]
    column_types = {ORDER: "bigint", LABEL: "string", **DATA_COLUMN_TYPES}
    schema = ", ".join(f"{name} {column_types[name]}" for name in text_format.columns)
    folder = f"{location}/{file_format}"
    return read_delimited(
        spark,
        folder,
        schema,
        separator=text_format.separator,
        line_breaks_in_fields=True,
    )


def export_school_workbooks(
    roster: DataFrame, folder: str, *, rows_per_sheet: int = DATA_ROWS_PER_SHEET
) -> DataFrame:
    """Overwrite `folder` with one workbook per school, and return the manifest.

    A school with more than `rows_per_sheet` applicants is split across as few workbooks as possible.
    """
    enrolled_df = drop_missing_rows(roster, "school")
    return write_workbooks(
        enrolled_df, folder, by="school", order=ORDER, rows_per_sheet=rows_per_sheet
    )


def validate_school_workbooks(manifest: DataFrame, folder: str) -> DataFrame:
    """Compute control totals per school from its workbooks. The job fails if the files do not match the manifest."""
    file_totals_df = (
        read_workbooks(
            manifest.sparkSession,
            folder,
            "row_no bigint, school string, points bigint, blocks double",
        )
        .groupBy("file_path", "school")
        .agg(
            count("*").alias("rows_read"),
            F.sum("points").alias("points_sum"),
            count("blocks").alias("with_blocks"),
            min_by(ORDER, "sheet_row").alias("first_row_no"),
            max_by(ORDER, "sheet_row").alias("last_row_no"),
        )
    )
    mismatch_error = raise_error(
        concat(col("file_path"), lit(" differs from the manifest"))
    )
    validated_row_count = when(
        col("rows_read") == col("row_count"), col("rows_read")
    ).otherwise(mismatch_error)
    return (
        file_totals_df.join(manifest, ["file_path", "school"], "full")
        .groupBy("school")
        .agg(
            count("*").alias("workbooks"),
            F.sum(validated_row_count).alias("applicants"),
            coalesce(F.sum("points_sum"), lit(0)).alias("points_sum"),
            F.sum("with_blocks").alias("with_blocks"),
            min_by("first_row_no", "workbook_no").alias("first_row_no"),
            max_by("last_row_no", "workbook_no").alias("last_row_no"),
            min_by("file_path", "workbook_no").alias("first_path"),
        )
    )
