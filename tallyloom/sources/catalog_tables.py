"""Register warehouse tables and views in the Spark catalog so SQL users can query them and inspect their key constraints.

Definitions are stored alongside the data, so other applications need only the location, with or without a metastore.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import DataType, StructType

from tallyloom.functions.names import quote_identifier
from tallyloom.operators.constraints import TableConstraints
from tallyloom.runtime import map_concurrently
from tallyloom.sources.folders import HadoopFileSystem
from tallyloom.sources.warehouse import Warehouse

KEYS_PROPERTY = "tallyloom.keys"


@dataclass(frozen=True)
class TableDefinition:
    """A table's DDL schema, key constraints and column defaults (as SQL expressions)."""

    columns: str
    keys: TableConstraints = TableConstraints()
    defaults: Mapping[str, str] = field(default_factory=dict)

    @property
    def schema(self) -> StructType:
        """The columns as a Spark schema."""
        return DataType.fromDDL(self.columns)

    def with_defaults(self, df: DataFrame) -> DataFrame:
        """Add any missing columns that have a default value. Explicit nulls are preserved."""
        missing_columns = [name for name in self.defaults if name not in df.columns]
        return df.withColumns(
            {name: expr(self.defaults[name]) for name in missing_columns}
        )


def qualified_name(database: str, table: str) -> str:
    """Return the quoted, database-qualified table name."""
    return f"{quote_identifier(database)}.{quote_identifier(table)}"


def get_database_name(warehouse: Warehouse) -> str:
    """Return the warehouse's published database name, falling back to one derived from its location."""
    return (
        _load_definitions(warehouse)["database"]
        or f"star_{_short_hash(warehouse.location)}"
    )


def publish(
    warehouse: Warehouse,
    tables: Mapping[str, TableDefinition],
    views: Mapping[str, str],
    *,
    database: str | None = None,
    redefine: bool = False,
) -> str:
    """Persist table and view definitions, sync the catalog and return the database name.

    Each view is a SELECT over unqualified table names. Existing views are replaced only if `redefine` is set.
    """
    current = _load_definitions(warehouse)
    updated = {
        "database": database or current["database"],
        "tables": current["tables"]
        | {
            name: _build_table_clauses(definition)
            for name, definition in tables.items()
        },
        "views": (
            {**current["views"], **views} if redefine else {**views, **current["views"]}
        ),
    }
    if updated != current:
        fs = HadoopFileSystem(warehouse.spark, warehouse.location)
        version = len(fs.matching(f"{warehouse.location}/_catalog/v*")) + 1
        with fs.publishing(
            f"{warehouse.location}/_catalog/v{version:08d}"
        ) as staging_path:
            fs.write_text(staging_path, json.dumps(updated, indent=1))
    return open_database(warehouse.spark, warehouse.location)


def open_database(spark: SparkSession, location: str) -> str:
    """Sync the catalog with the latest state published at `location` and return the database name.

    Views read from catalog entries suffixed with a snapshot ID that covers all tables. Each view therefore switches
    from one load to the next atomically, and no session can mix stale cached tables with newer ones.
    """
    warehouse = Warehouse(spark, location)
    definitions = _load_definitions(warehouse)
    database = get_database_name(warehouse)
    tables = definitions["tables"]
    views = definitions["views"]
    if not tables:
        raise KeyError(f"nothing is published under {location}")
    table_paths = warehouse.folders(tables)
    snapshot_id = _short_hash(
        json.dumps(
            [definitions, table_paths, list(map(warehouse.count_appends, tables))]
        )
    )
    snapshot_tables = {f"{name}_{snapshot_id}": name for name in tables}

    create_database(spark, database, warehouse.location)
    existing = {
        row.tableName
        for row in spark.sql(f"SHOW TABLES IN {quote_identifier(database)}").collect()
        if row.namespace
    }
    stale = {
        entry
        for entry in existing - set(snapshot_tables)
        if re.sub("_[0-9a-f]{12}$", "", entry) in tables
    }
    if stale == set(tables) and existing >= {*snapshot_tables, *views}:
        map_concurrently(
            spark,
            lambda name: spark.catalog.refreshTable(qualified_name(database, name)),
            tables,
        )
        return database

    def create_entry(entry: str) -> None:
        name = snapshot_tables.get(entry, entry)
        _create_table(
            spark, qualified_name(database, entry), tables[name], table_paths[name]
        )

    def create_view(view: str) -> None:
        referenced = [
            entry for entry, name in snapshot_tables.items() if name in views[view]
        ]
        ctes = ", ".join(
            f"{quote_identifier(snapshot_tables[entry])} AS (TABLE {qualified_name(database, entry)})"
            for entry in referenced
        )
        spark.sql(
            f"CREATE OR REPLACE VIEW {qualified_name(database, view)} AS WITH {ctes} {views[view]}"
        )

    def drop_entry(entry: str) -> None:
        _drop_table(spark, qualified_name(database, entry))

    # Drop all unsuffixed tables before recreating any, so a failure may leave some missing but never mixes old and new.
    map_concurrently(spark, drop_entry, stale & set(tables))
    map_concurrently(spark, create_entry, set(snapshot_tables) - existing)
    map_concurrently(spark, create_view, views)
    map_concurrently(spark, drop_entry, stale - set(tables))
    map_concurrently(spark, create_entry, tables)
    return database


def create_database(spark: SparkSession, database: str, location: str) -> None:
    """Create the database if it does not exist."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)} LOCATION {quote_literal(location)}"
    )


def register_table(
    spark: SparkSession, table: str, definition: TableDefinition, location: str
) -> None:
    """Register `table` as an external table over the Parquet files at `location`, replacing any existing entry."""
    if spark.catalog.tableExists(table):
        _drop_table(spark, table)
    _create_table(spark, table, _build_table_clauses(definition), location)


def get_table_keys(spark: SparkSession, table: str) -> TableConstraints:
    """Return the key constraints that `register_table` stored in the table properties."""
    constraints = json.loads(
        spark.sql(f"SHOW TBLPROPERTIES {table} ('{KEYS_PROPERTY}')").first()["value"]
    )
    return TableConstraints(
        constraints["primary"], tuple(constraints["unique"]), constraints["foreign"]
    )


def _load_definitions(warehouse: Warehouse) -> dict:
    fs = HadoopFileSystem(warehouse.spark, warehouse.location)
    version_paths = fs.matching(f"{warehouse.location}/_catalog/v*")
    return (
        json.loads(fs.read_text(version_paths[-1]))
        if version_paths
        else {"database": None, "tables": {}, "views": {}}
    )


def _build_table_clauses(definition: TableDefinition) -> str:
    defaults = {
        name: f" DEFAULT {value}" for name, value in definition.defaults.items()
    }
    columns = [
        f"{quote_identifier(column.name)} {column.dataType.simpleString()}{defaults.get(column.name, '')}"
        for column in definition.schema
    ]
    return (
        f"({', '.join(columns)}) USING parquet OPTIONS (recursiveFileLookup 'true') "
        f"TBLPROPERTIES ('{KEYS_PROPERTY}' = {quote_literal(json.dumps(asdict(definition.keys)))})"
    )


def _create_table(spark: SparkSession, table: str, clauses: str, location: str) -> None:
    spark.sql(f"CREATE TABLE {table} {clauses} LOCATION {quote_literal(location)}")


def _drop_table(spark: SparkSession, table: str) -> None:
    if spark.catalog.getTable(table).tableType == "MANAGED":
        raise ValueError(
            f"{table} is a managed table, and dropping it would delete its files"
        )
    spark.sql(f"DROP TABLE {table}")


def _short_hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:12]


def quote_literal(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
