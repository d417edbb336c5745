"""Recipes for reading and writing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, floor, greatest, least, lit

from tallyloom.operators.aggregates import group_size
from tallyloom.operators.skew import lookup_join
from tallyloom.plans.catalog.feeds import ADDITIONS, CATALOG, USAGE
from tallyloom.plans.feedback.posts import HEADER_KEYWORDS
from tallyloom.plans.feedback.queries import unpack_uploaded_workbooks
from tallyloom.plans.roster.queries import unpack_uploaded_files
from tallyloom.plans.roster.tables import ORDER, ROSTER
from tallyloom.runtime import new_scratch_path
from tallyloom.sources import delimited, lines, tables, workbooks
from tallyloom.sources.files import with_file_id
from tallyloom.sources.warehouse import Warehouse

BIN_CM, BINS = 5, 50


def table_from_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Look up each applicant's role in a table built from literal values."""
    values = {
        "court_position": ["PG", "SG", "SF", "PF", "C"],
        "role": ["guard", "guard", "wing", "big", "big"],
    }
    roles = tables.table_from_values(
        spark, values, "court_position string, role string"
    )
    return lookup_join(
        ROSTER.read(spark, sf_dir).select(ORDER, "court_position"),
        roles,
        "court_position",
    )


def range_source(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a height histogram, joining to a range to include empty bins. The first and last bins are open-ended."""
    heights = ROSTER.read(spark, sf_dir).dropna(subset="height")
    bin_no = least(greatest(floor(col("height") / BIN_CM), lit(0)), lit(BINS - 1))
    counts = group_size(
        heights.withColumn("bin_no", bin_no), "bin_no", name="applicants"
    )
    histogram = tables.range_source(spark, 0, BINS, name="bin_no").join(
        counts, "bin_no", "left"
    )
    return histogram.select(
        (col("bin_no") * BIN_CM).alias("from_cm"), "applicants"
    ).fillna(0)


def csv_skip_leading(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the cells of the uploaded CSV files, using each file's second line as its header."""
    records = lines.skip_lines(
        lines.read_lines(spark, unpack_uploaded_files(spark, sf_dir), "*.csv"), 1
    )
    return with_file_id(lines.cells(records)).drop("file_path")


def csv_skip_listed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the cells of the uploaded CSV files, using each file's own header and skipping lines 1, 3 and 5."""
    records = lines.filter_data_lines(
        lines.read_lines(spark, unpack_uploaded_files(spark, sf_dir), "*.csv"),
        skip=[1, 3, 5],
    )
    return with_file_id(lines.cells(records)).drop("file_path")


def csv_scan_limit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the cells of the first four records of each uploaded CSV file."""
    records = lines.read_first_records(
        spark, unpack_uploaded_files(spark, sf_dir), "*.csv", 4
    )
    return with_file_id(lines.cells(records)).drop("file_path", "line_no")


def workbook_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scan the uploaded workbooks and report each file's post count or read error."""
    scanned = with_file_id(
        workbooks.scan_workbooks(
            spark, unpack_uploaded_workbooks(spark, sf_dir), HEADER_KEYWORDS
        )
    )
    return scanned.groupBy("file_id", "problem").agg(count("sheet_row").alias("posts"))


def sql_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the usage feed and query it with SQL for the row count and positive votes per owner range."""
    warehouse = Warehouse.scratch(spark, "usage")
    warehouse.replace("stored_usage", USAGE.read(spark, sf_dir))
    query = "SELECT owners, count(*) AS row_count, sum(positive) AS positive FROM stored_usage GROUP BY owners"
    return warehouse.sql(query, ["stored_usage"])


def csv_sink(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the catalog as CSV for spreadsheets, and read the files back."""
    folder = new_scratch_path(spark, "catalog-csv")
    delimited.write_delimited(CATALOG.read(spark, sf_dir), folder, byte_order_mark=True)
    return delimited.read_delimited(
        spark, folder, CATALOG.schema, line_breaks_in_fields=True
    )


def delimited_sink(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the catalog as tab-separated text, and read the files back."""
    folder = new_scratch_path(spark, "catalog-tsv")
    delimited.write_delimited(CATALOG.read(spark, sf_dir), folder, separator="\t")
    return delimited.read_delimited(
        spark, folder, CATALOG.schema, separator="\t", line_breaks_in_fields=True
    )


def workbook_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the usage feed as one workbook per owner range, and read the rows back."""
    folder = new_scratch_path(spark, "usage-workbooks")
    usage = USAGE.read(spark, sf_dir)
    workbooks.write_workbooks(usage, folder, by="owners", order="row_no")
    return workbooks.read_workbooks(spark, folder, USAGE.schema).select(*usage.columns)


def table_overwrite(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Overwrite a table with each catalog batch, so only the latest batch remains."""
    warehouse = Warehouse.scratch(spark, "deliveries")
    for source in (CATALOG, ADDITIONS):
        warehouse.replace("latest_delivery", source.read(spark, sf_dir))
    return warehouse.read("latest_delivery")


def table_append(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append all catalog batches to one table."""
    warehouse = Warehouse.scratch(spark, "deliveries")
    for source in (CATALOG, ADDITIONS):
        warehouse.append("all_deliveries", source.read(spark, sf_dir), tag=source.name)
    return warehouse.read("all_deliveries")
