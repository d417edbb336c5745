"""Definitions and management of the game star schema's five tables and four views."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tallyloom.operators.constraints import TableConstraints
from tallyloom.runtime import map_concurrently
from tallyloom.sources.catalog_tables import (
    TableDefinition,
    get_database_name,
    publish,
    qualified_name,
    get_table_keys,
)
from tallyloom.sources.tables import table_from_values
from tallyloom.sources.warehouse import Warehouse

TABLES = {
    "dim_game": TableDefinition(
        "appid bigint, name string, release_date string, price double",
        TableConstraints("appid"),
        defaults={"price": "0"},
    ),
    "dim_genre": TableDefinition(
        "genre_id bigint, genre_name string",
        TableConstraints("genre_id", unique=("genre_name",)),
    ),
    "bridge_game_genre": TableDefinition(
        "appid bigint, genre_id bigint",
        TableConstraints(foreign={"appid": "dim_game", "genre_id": "dim_genre"}),
    ),
    "fact_playtime": TableDefinition(
        "appid bigint, avg_playtime bigint, median_playtime bigint, owners_text string",
        TableConstraints("appid", foreign={"appid": "dim_game"}),
    ),
    "fact_review": TableDefinition(
        "appid bigint, positive_cnt bigint, negative_cnt bigint, positive_rate double",
        TableConstraints("appid", foreign={"appid": "dim_game"}),
    ),
}

# Example opportunity index: minutes played per dollar, weighted by the positive review rate.
DEFAULT_OPPORTUNITY_INDEX = "try_divide(avg_playtime, price + 1) * positive_rate"


def build_view_definitions(
    index_expr: str = DEFAULT_OPPORTUNITY_INDEX,
) -> dict[str, str]:
    """Return SQL definitions over the star schema for the four views in the `views` module.

    `index_expr` is the opportunity index, as a SQL expression over price, avg_playtime and positive_rate.
    """
    dimension_joins = (
        "bridge_game_genre JOIN dim_genre USING (genre_id) JOIN dim_game USING (appid)"
    )
    fact_joins = (
        "LEFT JOIN fact_playtime USING (appid) LEFT JOIN fact_review USING (appid)"
    )
    return {
        "view_genre_summary": f"""
            SELECT genre_name, links, avg_playtime, avg_price, avg_positive_rate
            FROM (SELECT genre_id, count(*) AS links, avg(avg_playtime) AS avg_playtime, avg(price) AS avg_price,
                      avg(positive_rate) AS avg_positive_rate
                  FROM bridge_game_genre JOIN dim_game USING (appid) {fact_joins} GROUP BY genre_id)
            JOIN dim_genre USING (genre_id)""",
        "view_playtime_stats": f"""
            SELECT appid, genre_id, genre_name, name, price, avg_playtime, median_playtime
            FROM {dimension_joins} JOIN fact_playtime USING (appid)""",
        "view_review_stats": f"""
            SELECT appid, genre_id, genre_name, name, positive_cnt, negative_cnt, positive_rate
            FROM {dimension_joins} JOIN fact_review USING (appid)""",
        "view_market_opportunity": f"""
            SELECT appid, price, avg_playtime, positive_rate,
                if(abs(score) < double('infinity'), score, NULL) AS market_opportunity_index
            FROM (SELECT *, double({index_expr}) AS score FROM dim_game {fact_joins})""",
    }


class GameStar:
    """The game star schema, stored under `location` and exposed to SQL as tables and views in `database`.

    An explicit database name persists across later loads; otherwise the name is derived from the location.
    """

    def __init__(
        self, spark: SparkSession, location: str, database: str | None = None
    ) -> None:
        self.spark = spark
        self.warehouse = Warehouse(spark, location)
        self._chosen_name = database

    @property
    def database(self) -> str:
        """The star schema's database name in the Spark catalog."""
        return self._chosen_name or get_database_name(self.warehouse)

    def table_name(self, name: str) -> str:
        """Return the qualified SQL name of a table or view."""
        return qualified_name(self.database, name)

    def clear(self) -> None:
        """Atomically recreate the five tables empty with their schemas, leaving other tables untouched."""
        self.warehouse.create_all(
            {name: definition.schema for name, definition in TABLES.items()}
        )

    def reset(self) -> None:
        """Drop and recreate the five tables, and register their key constraints."""
        self.clear()
        self.declare()

    def declare(self, index_expr: str | None = None) -> None:
        """Sync the Spark catalog with the stored tables. Passing `index_expr` redefines the opportunity view."""
        views = build_view_definitions(index_expr or DEFAULT_OPPORTUNITY_INDEX)
        publish(
            self.warehouse,
            TABLES,
            views,
            database=self._chosen_name,
            redefine=index_expr is not None,
        )

    def views(self, index_expr: str | None = None) -> dict[str, DataFrame]:
        """Return the four stored views keyed by name; see `declare`."""
        self.declare(index_expr)
        return {
            name: self.spark.table(self.table_name(name))
            for name in build_view_definitions()
        }

    def keys(self) -> dict[str, TableConstraints]:
        """Return the key constraints registered for each table."""
        self.declare()
        return map_concurrently(
            self.spark,
            lambda name: get_table_keys(self.spark, self.table_name(name)),
            TABLES,
        )

    def append(self, new_rows: Mapping[str, DataFrame], tag: str) -> None:
        """Append rows by column name to each table that doesn't have `tag` yet, then update the Spark catalog.

        Parent tables are written first, so readers never see a row that references a missing game or genre.
        """
        for is_child in (False, True):
            names = [
                name for name in new_rows if bool(TABLES[name].keys.foreign) == is_child
            ]
            self.warehouse.append_all(
                {name: TABLES[name].with_defaults(new_rows[name]) for name in names},
                tag,
            )
        self.declare()

    def describe(self) -> DataFrame:
        """Return Spark catalog metadata for the five tables, one row per column, with each table's row count."""
        tables = {name: self.spark.table(self.table_name(name)) for name in TABLES}
        columns = [
            (
                name,
                position,
                field.name,
                field.dataType.simpleString(),
                "CURRENT_DEFAULT" in field.metadata,
            )
            for name, table in tables.items()
            for position, field in enumerate(table.schema, 1)
        ]
        schema = "table_name string, column_no int, column_name string, data_type string, has_default boolean"
        row_counts = count_table_rows(tables).toDF("table_name", "table_rows")
        return table_from_values(self.spark, columns, schema).join(
            row_counts, "table_name"
        )


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with its `output_name` and `row_count`."""
    counts = [
        df.agg(lit(name).alias("output_name"), count("*").alias("row_count"))
        for name, df in tables.items()
    ]
    return reduce(DataFrame.union, counts)
