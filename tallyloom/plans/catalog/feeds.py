"""Definitions, ingestion, deduplication and joining of the catalog and usage feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, trim, when
from pyspark.sql.types import StructType

from tallyloom.functions.arithmetic import safe_rate
from tallyloom.operators.constraints import deduplicate_by_key
from tallyloom.operators.dimensions import explode_tokens
from tallyloom.operators.missing import nan_to_null
from tallyloom.operators.numbering import number_rows
from tallyloom.sources.files import ORIGIN_COLUMNS, with_origin_columns
from tallyloom.sources.tables import InputTable
from tallyloom.sources.warehouse import Warehouse
from tallyloom.sources.workbooks import scan_workbooks

CATALOG = InputTable(
    "game_catalog",
    "row_no bigint, appid bigint, game_name string, release_date string, price double, genres string",
)
ADDITIONS = InputTable("catalog_additions", CATALOG.schema)
USAGE = InputTable(
    "game_usage",
    "row_no bigint, appid bigint, game_name string, price double, average_forever bigint, median_forever bigint, "
    "owners string, positive bigint, negative bigint",
)
CATALOG_UPLOADS = InputTable(
    "catalog_workbooks", "file_id bigint, file_name string, file_bytes binary"
)
USAGE_UPLOADS = InputTable("usage_workbooks", CATALOG_UPLOADS.schema)

# Suffixes (catalog, usage) that disambiguate column names present in both feeds.
FEED_SUFFIXES = ("_kg", "_spy")


def get_catalog_columns(prefix: str = "") -> list[Column]:
    """Return the catalog columns used by the star schema: `name`, `release_date`, `price` and `genres`."""
    column_mapping = {
        "game_name": "name",
        "release_date": "release_date",
        "price": "price",
        "genres": "genres",
    }
    return [
        col(prefix + source).alias(target) for source, target in column_mapping.items()
    ]


def get_usage_columns(prefix: str = "") -> list[Column]:
    """Return the usage columns aliased to their star schema names, plus the derived `positive_rate`."""
    column_mapping = {
        "average_forever": "avg_playtime",
        "median_forever": "median_playtime",
        "owners": "owners_text",
        "positive": "positive_cnt",
        "negative": "negative_cnt",
    }
    positive_rate = safe_rate(col(f"{prefix}positive"), col(f"{prefix}negative")).alias(
        "positive_rate"
    )
    return [
        *[
            col(prefix + source).alias(target)
            for source, target in column_mapping.items()
        ],
        positive_rate,
    ]


def deduplicate_catalog(catalog: DataFrame) -> DataFrame:
    """Deduplicate the catalog feed by appid, keeping the row with the lowest `row_no`."""
    return deduplicate_by_key(nan_to_null(catalog), "appid", "row_no").select(
        "appid", *get_catalog_columns()
    )


def deduplicate_usage(usage: DataFrame) -> DataFrame:
    """Deduplicate the usage feed by appid, keeping the row with the lowest `row_no`."""
    return deduplicate_by_key(usage, "appid", "row_no").select(
        "appid", *get_usage_columns()
    )


def join_feeds(catalog: DataFrame, usage: DataFrame) -> DataFrame:
    """Deduplicate both feeds and inner join them on appid.

    Each feed is shuffled only once, because the join reuses the partitioning from deduplication.
    """
    return deduplicate_catalog(catalog).join(deduplicate_usage(usage), "appid")


def explode_genres(games: DataFrame, *, distinct: bool = False) -> DataFrame:
    """Explode `genres` into one row per game and `genre_name`, keeping duplicates unless `distinct` is set."""
    return explode_tokens(games, "genres", "genre_name", distinct=distinct)


def ingest_feed_workbooks(
    folder: str, feed: InputTable, warehouse: Warehouse
) -> DataFrame:
    """Ingest a feed's workbooks into the warehouse and return its rows, with `row_no` in file and sheet order.

    Sheets contain the feed's remaining columns in any order, with `name` as the header for `game_name`. Invalid files
    and rows with non-numeric values in numeric columns are written to `rejected_<feed>` with their origin and reason.
    """
    sheet_schema = StructType.fromDDL(feed.schema)[1:]
    headers = [name.removeprefix("game_") for name in sheet_schema.names]
    raw_df = with_origin_columns(
        scan_workbooks(warehouse.spark, folder, headers), folder
    )
    casts = {
        header: col(header).try_cast(field.dataType)
        for header, field in zip(headers, sheet_schema)
    }
    errors = [
        when((trim(name) != "") & value.isNull(), f"{name} is not a number")
        for name, value in casts.items()
    ]
    validated_df = raw_df.withColumn("reason", coalesce("problem", *errors))

    rejects_table = f"rejected_{feed.name}"
    columns = [*ORIGIN_COLUMNS, "sheet_row", *headers]
    target_table = when(col("reason").isNull(), feed.name).otherwise(rejects_table)
    valid_df = warehouse.replace_routed(
        validated_df,
        target_table,
        {feed.name: columns, rejects_table: [*columns, "reason"]},
    )[feed.name]
    numbered_df = number_rows(
        valid_df, ["file_id", "file_path", "sheet_row"], "row_no", start=1
    )
    return nan_to_null(
        numbered_df.select("row_no", *casts.values()).toDF(
            "row_no", *sheet_schema.names
        )
    )
