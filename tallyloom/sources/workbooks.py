"""Read and write directories of xlsx workbooks. Workbooks are not splittable, so work is parallelized by file."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Mapping
from itertools import chain, groupby, islice
from operator import itemgetter
from typing import Any

from pyarrow import NativeFile
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    count,
    every,
    floor,
    format_string,
    left,
    lit,
    row_number,
    sha2,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import LongType, StringType, StructType

from tallyloom.functions.names import (
    ColumnNames,
    col,
    as_columns,
    find_header_by_keywords,
    as_name_list,
)
from tallyloom.functions.text import concat
from tallyloom.operators.apply import Rows, map_rows
from tallyloom.operators.missing import nan_to_null
from tallyloom.operators.numbering import number_rows, running_total
from tallyloom.operators.skew import lookup_join
from tallyloom.runtime import checkpoint, stage
from tallyloom.sources.files import DraftWriter, FileListing, sanitize_file_name
from tallyloom.sources.folders import HadoopFileSystem
from tallyloom.sources.xlsx import (
    SHEET_ROWS,
    UNREADABLE,
    FirstSheetReader,
    header_xml,
    row_xml,
    write_sheet,
)

FieldSpec = Mapping[str, ColumnNames] | list[str]

DATA_ROWS_PER_SHEET = SHEET_ROWS - 1
DECODED_BYTES_PER_TASK = 16 << 20
WRITTEN_ROWS_PER_TASK = 100_000
HELD_ROWS = 50_000

_TYPE_FORMS = {
    "boolean": "true|false",
    "bigint": "0|-?[1-9][0-9]{0,17}",
    "double": r"-?(0|[1-9][0-9]{0,15})(\.[0-9]+)?([Ee][+-]?[0-9]+)?",
}


class _MissingHeaderError(Exception):
    """Raised when a sheet has no matching header for one or more requested fields."""


def scan_workbooks(
    spark: SparkSession,
    folder: str,
    fields: FieldSpec,
    *,
    pattern: str = "*",
    strict: bool = False,
) -> DataFrame:
    """Read the first sheet of each file in `folder` into `file_path`, `sheet_row`, `problem` and string `fields`.

    Row 1 is the header row, and fields are resolved against it per file. A list specifies exact header names; a
    mapping specifies keywords per field and selects the leftmost header containing one. A file that is unreadable or
    is missing a field produces a single row with the error in `problem`, or fails the job in `strict` mode.
    """

    def resolve_column(headers: dict[str, str], field: str) -> str | None:
        target = (
            find_header_by_keywords(headers.values(), fields[field])
            if isinstance(fields, Mapping)
            else field
        )
        return next(
            (letters for letters, header in headers.items() if header == target), None
        )

    def parse_rows(content: bytes) -> Rows:
        sheet = FirstSheetReader(content)
        rows = sheet.rows()
        row_no, cells = next(rows, (0, {}))
        headers = {
            letters: sheet.text(cell) or ""
            for letters, cell in cells.items()
            if row_no == 1
        }
        col_refs = [resolve_column(headers, field) for field in fields]
        if None in col_refs:
            raise _MissingHeaderError(
                ", ".join(name for name, ref in zip(fields, col_refs) if ref is None)
            )
        return (
            (row_no, None, *[sheet.text(cells.get(ref)) for ref in col_refs])
            for row_no, cells in rows
        )

    def decode_file(path: str, file: NativeFile) -> Rows:
        content = file.read()
        try:
            rows = parse_rows(content)
            if not strict:
                # A file that fails midway must not emit partial results. If a sheet is too large to buffer, parse it
                # to the end to validate it, then stream it in a second pass.
                buffered_rows = list(islice(rows, HELD_ROWS))
                rows = parse_rows(content) if deque(rows, maxlen=1) else buffered_rows
            yield from ((path, *row) for row in rows)
            return
        except _MissingHeaderError as error:
            error_message = f"no header for {error}"
        except UNREADABLE as error:
            error_message = f"unreadable: {type(error).__name__}: {error}"
        if strict:
            raise ValueError(f"{path}: {error_message}")
        yield path, None, error_message, *[None] * len(fields)

    schema = StructType.fromDDL("file_path string, sheet_row bigint, problem string")
    for field in fields:
        schema.add(field, StringType())
    return FileListing(spark, folder, pattern).read(
        decode_file, schema, task_bytes=DECODED_BYTES_PER_TASK
    )


def read_workbooks(
    spark: SparkSession,
    folder: str,
    schema: str | None = None,
    *,
    pattern: str = "*.xlsx",
) -> DataFrame:
    """Read workbooks into a typed DataFrame with `file_path` and `sheet_row`, matching headers to the schema by name.

    Without a schema, column names come from the first file's header row and each column is inferred as the narrowest
    type that fits all its values, which requires materializing the data once. A malformed file fails the job; use
    `scan_workbooks` to report such files instead.
    """
    declared_schema = None if schema is None else StructType.fromDDL(schema)
    names = (
        _read_first_header(spark, folder, pattern)
        if declared_schema is None
        else declared_schema.names
    )
    raw_df = scan_workbooks(spark, folder, names, pattern=pattern, strict=True)
    if declared_schema is None:
        raw_df = stage(raw_df)
        dtypes = raw_df.agg(*map(_infer_column_type, as_columns(names))).first()
    else:
        dtypes = [field.dataType for field in declared_schema]
    return raw_df.select(
        "file_path",
        "sheet_row",
        *[col(name).cast(dtype) for name, dtype in zip(names, dtypes)],
    )


def _read_first_header(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    def parse(_: str, file: NativeFile) -> Rows:
        sheet = FirstSheetReader(file.read())
        _, cells = next(sheet.rows(), (0, {}))
        return zip(filter(None, map(sheet.text, cells.values())))

    listing = FileListing(spark, folder, pattern)
    schema = StructType.fromDDL("name string")
    first = listing.files.sort("path").limit(1)
    names = [
        name
        for (name,) in listing.read(
            parse, schema, task_bytes=DECODED_BYTES_PER_TASK, only=first
        ).collect()
    ]
    if not names:
        raise ValueError(
            f"no header row to take the columns from in the first file of {folder}"
        )
    return list(dict.fromkeys(names))


def _infer_column_type(text: Column) -> Column:
    """Return an aggregate expression for the name of the first type whose pattern matches every value in the column."""
    candidates = [
        when(every(text.rlike(rf"\A({regex})\z")), dtype)
        for dtype, regex in _TYPE_FORMS.items()
    ]
    return coalesce(*candidates, lit("string"))


def write_workbooks(
    df: DataFrame,
    folder: str,
    *,
    order: ColumnNames,
    by: str | None = None,
    columns: ColumnNames | None = None,
    rows_per_sheet: int = DATA_ROWS_PER_SHEET,
) -> DataFrame:
    """Overwrite `folder` with workbooks containing the selected `columns`, and return the manifest.

    Each `by` group (or the whole DataFrame if `by` is omitted) is written to as few workbooks as fit its rows. Rows
    are sorted by `order`, whose columns must form a non-null, unique key. Each task streams one sheet at a time, so
    large groups are spread across tasks. The manifest (`by`, `workbook_no`, `file_path`, `row_count`) is also
    written to the folder as the Parquet table `_manifest`.
    """
    if not 0 < rows_per_sheet <= DATA_ROWS_PER_SHEET:
        raise ValueError(f"a sheet holds 1 to {DATA_ROWS_PER_SHEET} data rows")
    spark = df.sparkSession
    order = as_name_list(order)
    group_cols = as_name_list(by or ())
    fs = HadoopFileSystem(spark, folder)
    row_count = df.count()
    if by is None:
        indexed_df = number_rows(df, order, "__place", rows=row_count)
        stem = lit("rows")
    else:
        indexed_df = _add_group_row_index(df, by, order, rows_per_sheet)
        # The hash prevents file name collisions caused by sanitization or a case-insensitive file system.
        digest = left(sha2(to_json(array(col(by))), 256), lit(24))
        stem = sanitize_file_name(
            concat_ws(" ", lit("rows"), left(col(by).cast("string"), lit(16)), digest)
        )
    # The key duplicates the group value, so add it as a column only after the shuffle.
    sheet_key = concat_ws(":", *as_columns(group_cols), "__no")
    sheets_df = (
        nan_to_null(indexed_df)
        .withColumn("__no", floor(F.col("__place") / rows_per_sheet) + 1)
        .repartition(
            max(
                spark.sparkContext.defaultParallelism,
                row_count // WRITTEN_ROWS_PER_TASK,
            ),
            sheet_key,
        )
        .withColumn("__sheet", sheet_key)
    )
    file_name = format_string("%s-%06d.xlsx", stem, "__no").alias("file_name")
    entry = struct(
        *as_columns(group_cols), F.col("__no").alias("workbook_no"), file_name
    )
    with fs.publishing(folder) as staging_dir:
        files_df = _write_sheets(
            sheets_df,
            order,
            as_name_list(columns or df.columns),
            entry,
            DraftWriter(staging_dir),
        )
        file_path = concat(fs.qualified(folder), "/", F.col("file_name")).alias(
            "file_path"
        )
        manifest_df = files_df.select(
            *as_columns(group_cols), "workbook_no", file_path, "row_count"
        )
        manifest_df.write.parquet(f"{staging_dir}/_manifest")
    return spark.read.schema(manifest_df.schema).parquet(
        f"{folder}/_manifest/*.parquet"
    )


def _add_group_row_index(
    df: DataFrame, by: str, order: list[str], rows_per_sheet: int
) -> DataFrame:
    """Add each row's index within its group as `__place`. Groups that fit on one sheet skip numbering and get 0."""
    group_sizes = df.groupBy(col(by)).agg(count("*").alias("__rows"))
    oversized_groups = checkpoint(group_sizes.filter(F.col("__rows") > rows_per_sheet))
    if oversized_groups.isEmpty():
        return df.withColumn("__place", lit(0))
    start_offset = (F.col("__end") - F.col("__rows")).alias("__start")
    offsets_df = running_total(oversized_groups, by, "__rows", "__end").select(
        col(by), start_offset
    )
    joined_df = lookup_join(df, offsets_df, by, match_nulls=True)
    large_df = number_rows(
        joined_df.filter(F.col("__start").isNotNull()), [by, *order], "__place"
    )
    small_df = joined_df.filter(F.col("__start").isNull()).withColumn("__place", lit(0))
    return small_df.unionByName(
        large_df.withColumn("__place", F.col("__place") - F.col("__start"))
    ).drop("__start")


def _write_sheets(
    rows: DataFrame,
    order: list[str],
    header: list[str],
    entry: Column,
    writer: DraftWriter,
) -> DataFrame:
    """Write one workbook per `__sheet`, named by `entry.file_name`. Return the manifest entries with `row_count`."""
    sheet_window = Window.partitionBy("__sheet").orderBy(*as_columns(order))
    is_first_row = F.col("__row") == 1
    header_row = when(is_first_row, header_xml(header))
    data_row = row_xml(
        F.col("__row") + 1, [(col(name), rows.schema[name].dataType) for name in header]
    )
    xml_df = (
        rows.withColumn("__row", row_number().over(sheet_window))
        .sortWithinPartitions("__sheet", *as_columns(order))
        .select(
            "__sheet", concat_ws("", header_row, data_row), when(is_first_row, entry)
        )
    )

    def write_partition(sorted_rows: Rows) -> Iterator[tuple[Any, ...]]:
        for _, sheet_rows in groupby(sorted_rows, itemgetter(0)):
            _, first_row_xml, entry_fields = next(sheet_rows)
            with writer.open(entry_fields["file_name"]) as file:
                row_count = write_sheet(
                    chain([first_row_xml], map(itemgetter(1), sheet_rows)), file
                )
            yield *entry_fields.values(), row_count

    return map_rows(
        xml_df,
        write_partition,
        rows.select(entry).schema[0].dataType.toNullable().add("row_count", LongType()),
    )
