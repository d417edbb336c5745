"""Pre-load data quality checks on the feeds: reconciliation, key violations and orphan keys."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from tallyloom.functions.predicates import is_true
from tallyloom.operators.constraints import check_foreign_key, deduplicate_by_key
from tallyloom.operators.filters import tag_matches
from tallyloom.operators.missing import nan_to_null
from tallyloom.plans.catalog.feeds import ADDITIONS, CATALOG, USAGE


def reconcile_feeds(catalog: DataFrame, usage: DataFrame) -> DataFrame:
    """Return one row per game in either feed, with its presence, coalesced name and price, and mismatch flags."""

    def deduplicate_feed(feed: DataFrame, alias: str) -> DataFrame:
        return deduplicate_by_key(nan_to_null(feed), "appid", "row_no").alias(alias)

    presence = (
        when(col("usage.row_no").isNull(), "catalog_only")
        .when(col("catalog.row_no").isNull(), "usage_only")
        .otherwise("both")
    )
    joined = deduplicate_feed(catalog, "catalog").join(
        deduplicate_feed(usage, "usage"), "appid", "full"
    )
    return joined.select(
        "appid",
        presence.alias("presence"),
        coalesce("catalog.game_name", "usage.game_name").alias("name"),
        coalesce("catalog.price", "usage.price").alias("price"),
        is_true(col("catalog.game_name") != col("usage.game_name")).alias(
            "name_differs"
        ),
        is_true(col("catalog.price") != col("usage.price")).alias("price_differs"),
    )


def find_key_violations(
    catalog: DataFrame, additions: DataFrame, usage: DataFrame
) -> DataFrame:
    """Find null and duplicate appids in each feed, and additions `already_listed` in the catalog, in one shuffle."""
    feeds = {CATALOG.name: catalog, ADDITIONS.name: additions, USAGE.name: usage}
    table, appid = col("table_name"), col("appid")

    def aggregate_feed(name: str) -> Column:
        first_row_no = F.min(when(table == name, col("row_no"))).alias("first_row_no")
        return struct(
            lit(name).alias("table_name"),
            count_if(table == name).alias("row_count"),
            first_row_no,
        )

    per_game = (
        _union_with_label(feeds, "table_name", "row_no")
        .groupBy(appid)
        .agg(
            bool_or(table == CATALOG.name).alias("in_catalog"),
            array(*map(aggregate_feed, feeds)).alias("tallies"),
        )
    )
    checks = {
        "null_key": appid.isNull(),
        "repeated_key": appid.isNotNull() & (col("row_count") > 1),
        "already_listed": appid.isNotNull()
        & (table == ADDITIONS.name)
        & col("in_catalog"),
    }
    counts = per_game.select(appid, "in_catalog", inline("tallies")).filter(
        col("row_count") > 0
    )
    return tag_matches(counts, checks, "problem").select(
        table, "problem", appid, "row_count", "first_row_no"
    )


def find_orphan_keys(
    catalog: DataFrame, child_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the appids in each child table that are missing from the catalog, with their row counts."""
    return check_foreign_key(
        _union_with_label(child_tables, "child_table"),
        catalog,
        "appid",
        by="child_table",
    )


def _union_with_label(
    tables: Mapping[str, DataFrame], label_col: str, *columns: str
) -> DataFrame:
    labeled_dfs = [
        df.select(lit(name).alias(label_col), "appid", *columns)
        for name, df in tables.items()
    ]
    return reduce(DataFrame.union, labeled_dfs)
