"""Corpus input tables, the word pattern, and helpers for materialising an operator's intermediate results."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, struct, to_json

from tallyloom.functions.names import as_columns
from tallyloom.runtime import session_setting, stage, staged
from tallyloom.sources.tables import InputTable

DOCUMENTS = InputTable(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
CONVERSATIONS = InputTable(
    "conversations", "conv_id bigint, turn bigint, role string, text string"
)

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store(df: DataFrame) -> DataFrame:
    """Materialise `df` in shared storage so it survives executor loss, and let Spark clean up its shuffle files."""
    with session_setting(df.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return stage(df)


@contextmanager
def stored(df: DataFrame) -> Iterator[DataFrame]:
    """Materialise `df` like `store`, but only for the duration of the `with` block."""
    with ExitStack() as stack:
        with session_setting(df.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
            staged_df = stack.enter_context(staged(df))
        yield staged_df


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for a narrow table joined to the texts. It grows with the corpus, so never broadcast."""
    return df.hint("shuffle_hash")


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Deduplicate by `id_col`, keeping the row whose `content_col` sorts last. Rows with a null id are all kept.

    The ids are checked for duplicates first, so full rows are never shuffled when the ids are unique.
    """
    non_null_df = df.filter(col(id_col).isNotNull())
    if not non_null_df.groupBy(id_col).count().filter("count > 1").count():
        return df
    # Break ties on the whole row so that the result is deterministic across task retries.
    row = struct(*as_columns(df.columns))
    deduplicated_df = non_null_df.groupBy(id_col).agg(
        max_by(row, struct(content_col, to_json(row))).alias("row")
    )
    return deduplicated_df.select("row.*").union(df.filter(col(id_col).isNull()))
