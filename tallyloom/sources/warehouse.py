"""Versioned Parquet tables under a shared root directory, with crash-safe writes.

    <location>/<table>/v00000003/base/          rows written by the last `replace`
    <location>/<table>/v00000003/add-<tag>/     rows written by one subsequent `append`
    <location>/_commits/_commit-<id>            marker that atomically commits all versions of one `replace_all`

Reads resolve to a table's latest committed version. Files are never overwritten or deleted, so a job can replace a
table it is reading without affecting running queries. Each table supports only one writer at a time.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract
from pyspark.sql.types import StructType

from tallyloom.functions.names import as_columns
from tallyloom.runtime import map_concurrently, new_scratch_path
from tallyloom.sources.folders import HadoopFileSystem

# Compaction thresholds: the minimum number of appends, and the minimum fraction of the table's files they account for.
COMPACT_AFTER, COMPACT_SHARE = 64, 0.2


def append_tag() -> Column:
    """Return the append tag of each row in a DataFrame from `Warehouse.read`, or an empty string for base rows."""
    return regexp_extract("_metadata.file_path", "/add-([^/]+)/[^/]+$", 1)


class Warehouse:
    """Reads and writes the versioned tables under `location`."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self._folders = HadoopFileSystem(spark, location)
        self.location = self._folders.qualified(location)

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str) -> Warehouse:
        """Create an empty warehouse in the cluster's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, purpose))

    def versions(self, name: str) -> list[str]:
        """List the table's committed version directories, oldest first. All but the latest may be expired."""
        return list(self._committed(name))[::-1]

    def folder(self, name: str) -> str:
        """Return the directory of the table's current version."""
        if version_dir := next(self._committed(name), None):
            return version_dir
        raise KeyError(f"no table {name} under {self.location}")

    def folders(self, names: Iterable[str]) -> dict[str, str]:
        """Return a consistent snapshot of the tables' current version directories, even during a concurrent replace."""
        snapshot = {name: self.folder(name) for name in names}
        return (
            snapshot
            if all(self.folder(name) == snapshot[name] for name in snapshot)
            else self.folders(snapshot)
        )

    def exists(self, name: str) -> bool:
        """Return whether the table has a committed version."""
        return any(self._committed(name))

    def has_append(self, name: str, tag: str) -> bool:
        """Return whether the table contains an append with this tag, including one that has been compacted."""
        if not self.exists(name):
            return False
        version_dir = self.folder(name)
        return self._folders.exists(
            f"{version_dir}/add-{tag}"
        ) or tag in self._compacted_tags(version_dir)

    def count_appends(self, name: str) -> int:
        """Count the appends in the table's current version."""
        return len(self._appended_tags(self.folder(name)))

    def is_fragmented(
        self,
        name: str,
        min_appends: int = COMPACT_AFTER,
        min_ratio: float = COMPACT_SHARE,
    ) -> bool:
        """Return whether the table needs compaction. `min_ratio` makes larger tables compact less frequently."""
        if not self.exists(name) or self.count_appends(name) < min_appends:
            return False
        path = self.folder(name)
        return (
            1
            - self._folders.count_files(f"{path}/base")
            / self._folders.count_files(path)
            >= min_ratio
        )

    def read(self, name: str, *, without: str | None = None) -> DataFrame:
        """Read a snapshot of the table, optionally excluding the append tagged `without`. Later writes are not seen."""
        df = self._scan(self.folder(name))
        return (
            df.filter(append_tag() != without)
            if without and self.has_append(name, without)
            else df
        )

    def read_base_and_appends(self, name: str) -> tuple[DataFrame, DataFrame | None]:
        """Return the rows from the last `replace` and the rows appended since (None if there are no appends)."""
        version_dir = self.folder(name)
        return self._scan(version_dir, "base"), (
            self._scan(version_dir, "add-*") if self.count_appends(name) else None
        )

    def sql(
        self, text: str, tables: Iterable[str], args: Mapping[str, Any] | None = None
    ) -> DataFrame:
        """Register `tables` as temp views and run a SQL query, binding `args` to its `:name` parameters."""
        for name, version_dir in self.folders(tables).items():
            self._scan(version_dir).createOrReplaceTempView(name)
        return self.spark.sql(text, dict(args or {}))

    def create(self, name: str, schema: StructType | str) -> None:
        """Create an empty table with the given schema, replacing any existing table."""
        self.create_all({name: _struct(schema)})

    def create_all(self, schemas: Mapping[str, StructType]) -> None:
        """Atomically create several empty tables, replacing any existing ones."""
        with self._new_versions(schemas) as version_dirs:
            for version_dir in version_dirs.values():
                self._folders.make(f"{version_dir}/base")

    def ensure(self, name: str, schema: StructType | str) -> None:
        """Create the table if it does not exist. Raise ValueError if it exists with different column names."""
        if not self.exists(name):
            self.create(name, schema)
        actual_cols = self._schema(self.folder(name)).names
        expected_cols = _struct(schema).names
        if sorted(actual_cols) != sorted(expected_cols):
            raise ValueError(
                f"{name} has the columns {actual_cols}, not {expected_cols}"
            )

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Replace the table's data and schema with `df`, and return a DataFrame that reads the new version."""
        return self.replace_all({name: df})[name]

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Replace several tables concurrently, committing them atomically once all writes finish."""
        with self._new_versions(
            {name: df.schema for name, df in tables.items()}
        ) as version_dirs:
            map_concurrently(
                self.spark,
                lambda name: tables[name].write.parquet(f"{version_dirs[name]}/base"),
                tables,
            )
        return {
            name: self._scan(version_dir) for name, version_dir in version_dirs.items()
        }

    def replace_routed(
        self,
        df: DataFrame,
        target_table: Column,
        columns_by_table: Mapping[str, Sequence[str]],
    ) -> dict[str, DataFrame]:
        """Like `replace_all`, but write every table in a single pass over a DataFrame that is expensive to compute.

        `target_table` evaluates to each row's destination table, and `columns_by_table` lists each table's columns.
        """
        schemas = {
            name: df.select(*as_columns(columns)).schema
            for name, columns in columns_by_table.items()
        }
        with self._new_versions(schemas) as version_dirs, self._folders.temporary(
            f"{self.location}/_draft"
        ) as tmp_dir:
            df.withColumn("__table", target_table).write.partitionBy("__table").parquet(
                f"{tmp_dir}/rows"
            )
            for name, version_dir in version_dirs.items():
                self._folders.make(f"{tmp_dir}/rows/__table={name}")
                self._folders.move(
                    f"{tmp_dir}/rows/__table={name}", f"{version_dir}/base"
                )
        return {
            name: self._scan(version_dir) for name, version_dir in version_dirs.items()
        }

    def append(self, name: str, df: DataFrame, tag: str) -> None:
        """Atomically append rows, matching columns by name and creating the table if needed.

        The tag identifies the delivery or batch. An append with an existing tag is skipped, so retries are idempotent.
        """
        if not re.fullmatch("[A-Za-z0-9_-]+", tag):
            raise ValueError(
                f"a tag consists of letters, digits, dashes and underscores, unlike {tag!r}"
            )
        self.ensure(name, df.schema)
        if self.has_append(name, tag):
            return
        version_dir = self.folder(name)
        with self._folders.publishing(f"{version_dir}/add-{tag}") as staging_dir:
            df.to(self._schema(version_dir)).write.parquet(staging_dir)

    def append_all(self, tables: Mapping[str, DataFrame], tag: str) -> None:
        """Append to several tables concurrently. After a failure, retrying the call completes the remaining appends."""
        map_concurrently(
            self.spark, lambda name: self.append(name, tables[name], tag), tables
        )

    def compact(self, name: str, df: DataFrame | None = None) -> None:
        """Rewrite the table as a single new version, preserving its append tags. If given, `df` supplies the rows."""
        previous_dir = self.folder(name)
        df = self.read(name) if df is None else df
        with self._new_versions({name: df.schema}) as version_dirs:
            tags = self._compacted_tags(previous_dir) + self._appended_tags(
                previous_dir
            )
            self._folders.write_text(f"{version_dirs[name]}/_tags", "\n".join(tags))
            df.write.parquet(f"{version_dirs[name]}/base")

    def _appended_tags(self, path: str) -> list[str]:
        return [
            append_dir.rpartition("/add-")[2]
            for append_dir in self._folders.matching(f"{path}/add-*")
        ]

    def _compacted_tags(self, path: str) -> list[str]:
        return (
            self._folders.read_text(f"{path}/_tags").split()
            if self._folders.exists(f"{path}/_tags")
            else []
        )

    @contextmanager
    def _new_versions(
        self, schemas: Mapping[str, StructType]
    ) -> Iterator[dict[str, str]]:
        """Yield a new version directory per table, then commit them all with one marker file if the block succeeds."""
        commit_marker = f"_commit-{uuid.uuid4().hex}"
        version_dirs = {}
        for name, schema in schemas.items():
            existing_dirs = self._folders.matching(f"{self.location}/{name}/v[0-9]*")
            next_version = (
                int(existing_dirs[-1].rpartition("/v")[2]) + 1 if existing_dirs else 1
            )
            version_dirs[name] = f"{self.location}/{name}/v{next_version:08d}"
            self._folders.write_text(
                f"{version_dirs[name]}/_schema.json", schema.toNullable().json()
            )
            self._folders.write_text(f"{version_dirs[name]}/{commit_marker}", "")
        yield version_dirs
        self._folders.write_text(f"{self.location}/_commits/{commit_marker}", "")
        # The _READY markers duplicate the commit marker so that a table directory can be copied on its own.
        for version_dir in version_dirs.values():
            self._folders.write_text(f"{version_dir}/_READY", "")

    def _committed(self, name: str) -> Iterator[str]:
        """Yield the table's committed version directories, newest first."""
        for version_dir in reversed(
            self._folders.matching(f"{self.location}/{name}/v[0-9]*")
        ):
            if self._folders.exists(f"{version_dir}/_READY") or any(
                self._folders.exists(
                    f"{self.location}/_commits/{marker_path.rpartition('/')[2]}"
                )
                for marker_path in self._folders.matching(f"{version_dir}/_commit-*")
            ):
                yield version_dir

    def _schema(self, version_dir: str) -> StructType:
        return StructType.fromJson(
            json.loads(self._folders.read_text(f"{version_dir}/_schema.json"))
        )

    def _scan(self, version_dir: str, subdir: str = "") -> DataFrame:
        reader = self.spark.read.schema(self._schema(version_dir)).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(f"{version_dir}/{subdir}")


def _struct(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema
