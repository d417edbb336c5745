"""Line-based reading of delimited files, for features that Spark's CSV reader lacks: line numbers, line skipping
and per-file headers. Multiline records are not supported.
"""

from __future__ import annotations

import io
from collections.abc import Iterator, Mapping, Sequence
from itertools import islice

from pyarrow import NativeFile
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    first,
    get,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    replace,
    substring,
    transform,
    when,
)
from pyspark.sql.types import StructType

from tallyloom.functions.names import ColumnLike, col
from tallyloom.functions.text import concat, empty_to_null, split
from tallyloom.operators.apply import Rows
from tallyloom.operators.skew import lookup_join
from tallyloom.runtime import checkpoint, new_scratch_path, clone_session
from tallyloom.sources.files import FileListing

# A count of leading lines, or a list of line numbers.
SkipRows = int | Sequence[int]

OPENED_BYTES_PER_TASK = 1 << 30
# Spark's default open cost of 4 MB per file creates far too many tasks for a directory of small uploads.
FILE_OPEN_COST_BYTES = 4 << 10

_QUOTED_FIELD = '"[^"]*+(?:""[^"]*+)*+"'


def read_lines(
    spark: SparkSession,
    folder: str,
    pattern: str = "*",
    *,
    per_file: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Read the matching files as rows of `file_path`, zero-based `line_no`, `line` and the file's `first_line`.

    Lines may end in LF or CRLF, and a leading BOM is stripped. Large files are still read in parallel: the scan
    assigns increasing IDs in read order and is materialized once, and each line number is the line's offset within
    its split plus the line counts of the file's preceding splits. `per_file` adds columns that depend only on
    `file_path` and `first_line`, without evaluating them for every line.
    """
    lines = _read_lines_with_metadata(spark, folder, pattern)
    per_file = dict(per_file or {})
    running_window = Window.partitionBy("file_path").orderBy("split")
    split_offsets = (
        lines.groupBy("file_path", "split")
        .agg(
            count("*").alias("lines"),
            F.min("stamp").alias("start"),
            min_by("line", "stamp").alias("top"),
        )
        .select(
            "file_path",
            "split",
            (
                F.sum("lines").over(running_window) - F.col("lines") - F.col("start")
            ).alias("shift"),
            first("top").over(running_window).alias("first_line"),
        )
        .withColumns(per_file)
    )
    return lookup_join(lines, checkpoint(split_offsets), ["file_path", "split"]).select(
        "file_path",
        (F.col("stamp") + F.col("shift")).alias("line_no"),
        "line",
        "first_line",
        *per_file,
    )


def _read_lines_with_metadata(
    spark: SparkSession, folder: str, pattern: str
) -> DataFrame:
    reader = clone_session(
        spark, {"spark.sql.files.openCostInBytes": str(FILE_OPEN_COST_BYTES)}
    ).read
    text = F.col("value")
    scratch_path = new_scratch_path(spark, "lines")
    lines_with_ids = reader.text(
        folder, lineSep="\n", pathGlobFilter=pattern, recursiveFileLookup=True
    ).select(
        "_metadata.file_path",
        F.col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("stamp"),
        when(text.endswith("\r"), left(text, length(text) - 1))
        .otherwise(text)
        .alias("line"),
    )
    lines_with_ids.write.parquet(scratch_path)
    lines = spark.read.schema(lines_with_ids.schema).parquet(scratch_path)
    listing = FileListing(spark, folder, pattern)
    if (hidden_files := listing.hidden_from_spark()).isEmpty():
        return lines

    def read_as_single_split(path: str, file: NativeFile) -> Rows:
        return ((path, 0, *line) for line in _enumerate_lines(file))

    return lines.union(
        listing.read(
            read_as_single_split,
            lines.schema,
            task_bytes=OPENED_BYTES_PER_TASK,
            only=hidden_files,
        )
    )


def _enumerate_lines(file: NativeFile) -> Iterator[tuple[int, str]]:
    text_stream = io.TextIOWrapper(
        file, encoding="utf-8-sig", errors="replace", newline="\n"
    )
    return enumerate(line.removesuffix("\n").removesuffix("\r") for line in text_stream)


def split_fields(line: ColumnLike, separator: str) -> Column:
    """Split a line into an array of untrimmed fields. Quotes that do not enclose an entire field are literal."""
    escaped_sep = rf"\x{{{ord(separator):x}}}"
    pattern = rf"{escaped_sep}({_QUOTED_FIELD}(?={escaped_sep}|\z)|[^{escaped_sep}]*)"

    def unquote(field: Column) -> Column:
        unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return when(field.rlike(rf"\A{_QUOTED_FIELD}\z"), unescaped).otherwise(field)

    parsed_fields = transform(
        regexp_extract_all(concat(separator, col(line)), lit(pattern)), unquote
    )
    return when(col(line).contains('"'), parsed_fields).otherwise(
        split(line, separator)
    )


def filter_data_lines(lines: DataFrame, *, skip: Sequence[int] = ()) -> DataFrame:
    """Return the non-empty lines after each file's header, excluding the line numbers in `skip`."""
    return lines.filter((F.col("line") != "") & ~F.col("line_no").isin([0, *skip]))


def skip_lines(lines: DataFrame, skip: SkipRows) -> DataFrame:
    """Drop the lines specified by `skip` from every file, which may include the original header.

    The first remaining non-empty line becomes the file's `first_line` regardless of its content, and the non-empty
    lines after it are returned.
    """
    is_skipped = (
        F.col("line_no") < skip
        if isinstance(skip, int)
        else F.col("line_no").isin(list(skip))
    )
    remaining = lines.filter(~is_skipped & (F.col("line") != "")).drop("first_line")
    headers = remaining.groupBy("file_path").agg(
        F.min("line_no").alias("header_no"),
        min_by("line", "line_no").alias("first_line"),
    )
    lines_with_header = lookup_join(
        remaining, checkpoint(headers), "file_path", "inner"
    )
    return lines_with_header.filter(F.col("line_no") > F.col("header_no")).drop(
        "header_no"
    )


def read_first_records(
    spark: SparkSession, folder: str, pattern: str, records: int, *, skip: SkipRows = 0
) -> DataFrame:
    """Read the first `records` records of each file, skipping lines as in `skip_lines` and adding a zero-based `record_no`.

    Tasks stop reading a file once the limit is reached, so the cost does not depend on file size.
    """
    skipped_line_nos = range(skip) if isinstance(skip, int) else frozenset(skip)

    def read_head(path: str, file: NativeFile) -> Rows:
        remaining = (
            (line_no, line)
            for line_no, line in _enumerate_lines(file)
            if line and line_no not in skipped_line_nos
        )
        _, header = next(remaining, (None, None))
        return (
            (path, *record, header, record_no)
            for record_no, record in enumerate(islice(remaining, records))
        )

    schema = StructType.fromDDL(
        "file_path string, line_no bigint, line string, first_line string, record_no int"
    )
    return FileListing(spark, folder, pattern).read(
        read_head, schema, task_bytes=OPENED_BYTES_PER_TASK
    )


def cells(records: DataFrame, separator: str = ",") -> DataFrame:
    """Explode records into one row per record and header field, to support files with different headers.

    `field_no` is zero-based. Empty and missing cells are null, and cells beyond the header width are ignored.
    """
    return (
        records.filter(F.col("first_line") != "")
        .withColumn("fields", split_fields("line", separator))
        .select(
            "*",
            posexplode(split_fields("first_line", separator)).alias(
                "field_no", "header_text"
            ),
        )
        .withColumn("header_text", empty_to_null("header_text"))
        .withColumn("cell_text", empty_to_null(get("fields", "field_no")))
        .drop("line", "first_line", "fields")
    )
