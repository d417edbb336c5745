"""Read and write whole files on executors, and write uploaded files to a landing directory."""

from __future__ import annotations

import fnmatch
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cached_property, reduce
from itertools import product
from urllib.parse import quote

from pyarrow import NativeFile
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    lit,
    regexp_extract,
    regexp_replace,
    right,
    substr,
    substring_index,
)
from pyspark.sql.types import DataType, StructType

from tallyloom.functions.names import ColumnLike, col
from tallyloom.functions.text import concat
from tallyloom.operators.apply import Rows, expand_rows
from tallyloom.operators.skew import lookup_join
from tallyloom.runtime import stage
from tallyloom.sources.folders import HadoopFileSystem

Decoder = Callable[[str, NativeFile], Rows]

MAX_NAME_LENGTH = 48
ORIGIN_COLUMNS = ("file_id", "file_name", "file_path")

# Metadata written by Spark and this library. Any other name is treated as data, regardless of its prefix.
_METADATA_FILE_PATTERN = re.compile(
    r"_SUCCESS|\..*\.crc|_temporary|_manifest|_uploads|_replaced|_draft-[0-9a-f]+"
)
_UPLOADS_SCHEMA = "file_id bigint, file_name string"


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(folder, safe="/:@"))


def _expand_braces(pattern: str) -> list[str]:
    """Expand a brace pattern such as `*.{csv,txt}` into plain glob patterns."""
    parts = re.split(r"\{([^}]*)}", pattern)
    return list(
        map(
            "".join,
            product(
                *[part.split(",") if i % 2 else [part] for i, part in enumerate(parts)]
            ),
        )
    )


class _TaskFileSystem:
    """Lists and opens paths under a root directory on executors, connecting once per task."""

    def __init__(self, root: str) -> None:
        self._root = root

    @cached_property
    def _target(self) -> tuple[FileSystem, str]:
        return _resolve_filesystem(self._root)

    def entries(self, path: str) -> Iterator[tuple[str, int | None]]:
        """Yield (path, size) for each directory entry, or for a single file. The size is None for directories."""
        fs = self._target[0]
        fs_path = self._target[1] + path.removeprefix(self._root)
        file_info = fs.get_file_info(fs_path)
        for entry in (
            [file_info]
            if file_info.is_file
            else fs.get_file_info(FileSelector(fs_path))
        ):
            if not _METADATA_FILE_PATTERN.fullmatch(entry.base_name):
                yield path + entry.path.removeprefix(fs_path), entry.size

    def open(self, path: str) -> NativeFile:
        """Open a file for reading."""
        return self._target[0].open_input_file(
            self._target[1] + path.removeprefix(self._root)
        )


class FileListing:
    """A recursive listing of files whose names match a glob pattern. `files` is a DataFrame of `path` and `size`.

    The directory tree is listed breadth-first on executors. Unlike Spark's readers, the listing includes empty files
    and files whose names start with an underscore or a dot.
    """

    def __init__(self, spark: SparkSession, folder: str, pattern: str) -> None:
        self._root = root = HadoopFileSystem(spark, folder).qualified(folder)
        self._tree = task_fs = _TaskFileSystem(root)
        name_regex = re.compile(
            "|".join(map(fnmatch.translate, _expand_braces(pattern)))
        )

        def list_matching_entries(path: str) -> Rows:
            entries = task_fs.entries(path)
            return (
                (entry_path, size)
                for entry_path, size in entries
                if size is None or name_regex.match(entry_path.rpartition("/")[2])
            )

        levels = []
        pending_dirs = spark.range(1, numPartitions=1).select(lit(root))
        num_pending = 1
        self._bytes = 0
        while num_pending:
            levels.append(
                stage(
                    expand_rows(
                        pending_dirs,
                        list_matching_entries,
                        DataType.fromDDL("path string, size bigint"),
                    )
                )
            )
            num_pending, level_bytes = (
                levels[-1].agg(count("*") - count("size"), F.sum("size")).first()
            )
            self._bytes += level_bytes or 0
            pending_dirs = (
                levels[-1]
                .filter("size IS NULL")
                .select("path")
                .repartition(spark.sparkContext.defaultParallelism)
            )
        self.files = reduce(DataFrame.union, levels).filter("size IS NOT NULL")

    def hidden_from_spark(self) -> DataFrame:
        """Return the files that Spark's readers skip because the file or a parent directory has a hidden name."""
        return self.files.filter(
            substr("path", lit(len(self._root) + 1)).rlike(r"/(_[^/=]*|\.[^/]*)(/|\z)")
        )

    def read(
        self,
        decode: Decoder,
        schema: StructType,
        *,
        task_bytes: int,
        only: DataFrame | None = None,
    ) -> DataFrame:
        """Return the rows produced by `decode(path, file)` for all `files`, or for the subset given in `only`.

        Only paths are shuffled, never file contents. Each task is assigned about `task_bytes` of input.
        """
        task_fs = self._tree
        paths = (self.files if only is None else only).select("path")
        num_partitions = max(
            paths.sparkSession.sparkContext.defaultParallelism,
            self._bytes // task_bytes,
        )

        def decode_file(path: str) -> Rows:
            with task_fs.open(path) as file:
                yield from decode(path, file)

        return expand_rows(
            paths.repartition(num_partitions, "path"), decode_file, schema
        )


class DraftWriter:
    """Writes files from executors to a staging path provided by `HadoopFileSystem.publishing`.

    Each file is written to a temporary path next to the staging directory and then moved in, so failed or retried
    tasks leave no partial or duplicate files.
    """

    def __init__(self, staging_path: str) -> None:
        self._draft = staging_path

    @cached_property
    def _target(self) -> tuple[FileSystem, str]:
        fs, folder = _resolve_filesystem(self._draft)
        fs.create_dir(folder)
        return fs, folder

    @contextmanager
    def open(self, name: str) -> Iterator[NativeFile]:
        """Yield an output stream and commit its contents as `name` on success."""
        fs, folder = self._target
        attempt_path = f"{folder}-attempt-{uuid.uuid4().hex}"
        with fs.open_output_stream(
            attempt_path, compression=None, buffer_size=1 << 16
        ) as stream:
            yield stream
        fs.move(attempt_path, f"{folder}/{name}")


def sanitize_file_name(text: ColumnLike) -> Column:
    """Build a short, locale-safe file name by replacing all but ASCII letters, digits and dots with hyphens."""
    return right(regexp_replace(col(text), "[^A-Za-z0-9.]+", "-"), lit(MAX_NAME_LENGTH))


def land_uploads(uploads: DataFrame, content_column: str, folder: str) -> None:
    """Write each row of `uploads` (`file_id`, `file_name` and `content_column`) as a file in `folder`.

    Uploaded names may be duplicated or malicious, so each file is named `<file_id>_<sanitized name>`. The original
    names are stored in the `_uploads` Parquet table in the same directory.
    """
    landed_name = concat(F.col("file_id"), "_", sanitize_file_name("file_name"))
    files_df = uploads.select(
        "file_id", "file_name", landed_name, col(content_column).cast("binary")
    )
    with HadoopFileSystem(uploads.sparkSession, folder).publishing(
        folder
    ) as staging_path:
        writer = DraftWriter(staging_path)

        def write_file(
            file_id: int, file_name: str, target_name: str, data: bytes
        ) -> Rows:
            with writer.open(target_name) as stream:
                stream.write(data)
            yield file_id, file_name

        expand_rows(
            files_df, write_file, DataType.fromDDL(_UPLOADS_SCHEMA)
        ).write.parquet(f"{staging_path}/_uploads")


def extract_file_id() -> Column:
    """Extract the `file_id` prefix that `land_uploads` adds to the file name in `file_path`, or null if absent."""
    return regexp_extract(
        substring_index("file_path", "/", -1), "^(-?[0-9]+)_", 1
    ).try_cast("bigint")


def with_file_id(df: DataFrame) -> DataFrame:
    """Prepend a `file_id` column extracted from `file_path`."""
    return df.select(extract_file_id().alias("file_id"), "*")


def with_origin_columns(df: DataFrame, folder: str) -> DataFrame:
    """Add `file_id` and `file_name` to rows read from `folder`, preferring the uploaded name to the file's base name."""
    df = df.withColumn("file_id", extract_file_id())
    base_name = substring_index("file_path", "/", -1)
    if not HadoopFileSystem(df.sparkSession, folder).exists(f"{folder}/_uploads"):
        return df.withColumn("file_name", base_name)
    uploads = df.sparkSession.read.schema(_UPLOADS_SCHEMA).parquet(
        f"{folder}/_uploads/*.parquet"
    )
    return lookup_join(df, uploads, "file_id").withColumn(
        "file_name", coalesce("file_name", base_name)
    )
