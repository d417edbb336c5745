"""Full and incremental loads of the game star schema, and readers for the loaded games."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    lit,
    min_by,
    sort_array,
    struct,
    to_json,
    when,
)

from tallyloom.functions.names import as_columns
from tallyloom.operators.constraints import require_keys
from tallyloom.operators.dimensions import build_bridge, build_token_dimension
from tallyloom.operators.joins import key_range_filter
from tallyloom.operators.missing import nan_to_null
from tallyloom.operators.skew import can_broadcast, lookup_join
from tallyloom.plans.catalog.feeds import get_catalog_columns, get_usage_columns
from tallyloom.plans.catalog.schema import TABLES, GameStar, count_table_rows
from tallyloom.runtime import checkpoint, run_concurrently, staged
from tallyloom.sources.tables import table_from_values
from tallyloom.sources.warehouse import append_tag

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """The number of new games matched in a load, and each table's row count after the load."""

    matched_games: int
    table_rows: dict[str, int]


def get_rejects_table_name(load_no: int) -> str:
    """Return the name of the table that holds a load's rejected feed rows."""
    return f"rejected_load_{load_no}"


def load_star(catalog: DataFrame, usage: DataFrame, star: GameStar) -> LoadReport:
    """Truncate the star schema and load the games present in both feeds as load 1."""
    star.clear()
    empty_tables = {
        name: table_from_values(star.spark, [], table.columns).limit(0)
        for name, table in TABLES.items()
    }
    return _load_delivery(catalog, usage, star, 1, empty_tables)


def append_delivery(
    catalog: DataFrame, usage: DataFrame, star: GameStar, *, load_no: int
) -> LoadReport:
    """Append the games of a catalog delivery that are in the usage feed but not yet in the star schema.

    New genres continue the id sequence, and existing rows are never updated. All key constraints are validated
    across existing and new rows before anything is written. Feed rows with a null, duplicate or already loaded
    appid go to the table named by `get_rejects_table_name`. The load is idempotent: each table accepts a `load_no`
    only once, so repeating the call completes an interrupted load and is safe after that.

    Existing tables and the usage feed are first filtered to the delivery's appids, so cost scales with delivery size.
    """
    appids = checkpoint(catalog.select("appid").distinct())
    range_filter = key_range_filter(appids, "appid")
    broadcastable = can_broadcast(appids)

    def filter_to_delivery(df: DataFrame) -> DataFrame:
        return lookup_join(
            df.filter(range_filter), appids, "appid", "left_semi", small=broadcastable
        )

    # Genres written by an interrupted attempt keep their ids. Its other rows are excluded and recomputed.
    read = star.warehouse.read
    existing = {
        name: filter_to_delivery(read(name, without=str(load_no)))
        for name in TABLES
        if name != "dim_genre"
    }
    return _load_delivery(
        catalog,
        filter_to_delivery(usage),
        star,
        load_no,
        existing | {"dim_genre": read("dim_genre")},
    )


def _load_delivery(
    catalog: DataFrame,
    usage: DataFrame,
    star: GameStar,
    load_no: int,
    existing: Mapping[str, DataFrame],
) -> LoadReport:
    tag = str(load_no)
    feeds = {"catalog": nan_to_null(catalog), "usage": usage}
    with staged(_get_first_rows_by_appid(feeds, existing["dim_game"])) as first_rows:
        matched = first_rows.filter(
            "catalog.row_no IS NOT NULL AND usage.row_no IS NOT NULL AND stored IS NULL"
        )
        games = matched.select(
            "appid", *get_catalog_columns("catalog."), *get_usage_columns("usage.")
        )
        if star.warehouse.has_append("dim_game", tag) and not _all_games_stored(
            games, star
        ):
            raise ValueError(
                f"load {load_no} was another delivery; give this one a new number"
            )
        new_rows = build_star_rows(games, existing["dim_genre"])
        constraints = {name: definition.keys for name, definition in TABLES.items()}
        require_keys(
            {name: existing[name].unionByName(df) for name, df in new_rows.items()},
            constraints,
        )

        run_concurrently(
            star.spark,
            lambda: star.warehouse.replace(
                get_rejects_table_name(load_no), _find_rejected_rows(feeds, first_rows)
            ),
            lambda: star.append(new_rows, tag),
        )
        counts = dict(
            count_table_rows(
                {name: star.warehouse.read(name) for name in TABLES}
                | {"matched": games}
            ).collect()
        )
    report = LoadReport(counts.pop("matched"), counts)
    log.info("load %d: %s", load_no, report)
    return report


def _get_first_rows_by_appid(
    feeds: Mapping[str, DataFrame], existing_games: DataFrame
) -> DataFrame:
    """Return each feed's first row and row count per appid, plus a `stored` flag. Shuffles each feed once."""
    catalog, usage = (
        df.filter(col("appid").isNotNull())
        .groupBy("appid")
        .agg(
            min_by(struct(*as_columns(df.columns)), "row_no").alias(feed),
            count("*").alias(f"{feed}_rows"),
        )
        for feed, df in feeds.items()
    )
    existing_keys = existing_games.select("appid", lit(True).alias("stored"))
    return catalog.join(existing_keys, "appid", "left").join(usage, "appid", "full")


def build_star_rows(
    games: DataFrame, existing_genres: DataFrame
) -> dict[str, DataFrame]:
    """Build the rows to append to each of the five tables from the matched games."""
    rows = {
        name: games.select(*TABLES[name].schema.names)
        for name in ("dim_game", "fact_playtime", "fact_review")
    }
    rows["dim_genre"] = checkpoint(
        build_token_dimension(games, "genres", "genre", existing_genres)
    )
    rows["bridge_game_genre"] = build_bridge(
        games, "appid", "genres", existing_genres.unionByName(rows["dim_genre"])
    )
    return rows


def _all_games_stored(games: DataFrame, star: GameStar) -> bool:
    return games.join(star.warehouse.read("dim_game"), "appid", "left_anti").isEmpty()


def _find_rejected_rows(
    feeds: Mapping[str, DataFrame], first_rows: DataFrame
) -> DataFrame:
    """Return the rejected feed rows. Joining on the few duplicated appids avoids a second deduplication."""

    def format_rejects(feed: str, df: DataFrame, reason: Column) -> DataFrame:
        row_json = to_json(struct(*as_columns(feeds[feed].columns))).alias("feed_row")
        return df.select(
            lit(feed).alias("feed"), "row_no", "appid", reason.alias("reason"), row_json
        )

    def find_invalid_key_rows(feed: str) -> DataFrame:
        duplicates = first_rows.filter(f"{feed}_rows > 1").select(
            "appid", col(feed)["row_no"].alias("first_row_no")
        )
        invalid_df = lookup_join(feeds[feed], duplicates, "appid").filter(
            "appid IS NULL OR row_no != first_row_no"
        )
        return format_rejects(
            feed,
            invalid_df,
            when(col("appid").isNull(), "null_key").otherwise("repeated_key"),
        )

    already_stored = format_rejects(
        "catalog",
        first_rows.filter("stored").select("catalog.*"),
        lit("already_stored"),
    )
    return reduce(DataFrame.union, map(find_invalid_key_rows, feeds), already_stored)


def read_games(star: GameStar) -> DataFrame:
    """Return one row per game with its playtime and review facts and the `load_no` that inserted it."""
    read = star.warehouse.read
    games = read("dim_game").withColumn("load_no", append_tag().try_cast("int"))
    return games.join(read("fact_playtime"), "appid", "left").join(
        read("fact_review"), "appid", "left"
    )


def read_genre_links(star: GameStar) -> DataFrame:
    """Return `appid`, `genre_id` and `genre_name` for each row of the bridge table."""
    return lookup_join(
        star.warehouse.read("bridge_game_genre"),
        star.warehouse.read("dim_genre"),
        "genre_id",
        "inner",
    )


def read_games_with_genres(star: GameStar) -> DataFrame:
    """Return `read_games` with semicolon-delimited `genre_ids` and `genre_names`, ordered by genre id.

    Each list has only as many entries as the game's `genres` value in the feed.
    """

    def concat_field(field: str) -> Column:
        return array_join(col("genres")[field].cast("array<string>"), ";").alias(
            f"{field}s"
        )

    genres = sort_array(collect_list(struct("genre_id", "genre_name"))).alias("genres")
    genre_lists = (
        read_genre_links(star)
        .groupBy("appid")
        .agg(genres)
        .select("appid", concat_field("genre_id"), concat_field("genre_name"))
    )
    return read_games(star).join(genre_lists, "appid", "left")
