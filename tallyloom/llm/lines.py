"""Line-level deduplication using winnowing (Schleimer, Wilkerson and Aiken, 2003).

Each window of lines that meets the length threshold selects its minimum line hash as a fingerprint, so two copies of
a run are guaranteed to share one. Occurrences of duplicate fingerprints are joined and extended in both directions to
the bounds of the windows that selected them. Occurrences with identical extensions are grouped, and only the first in
each group is kept; overlapping matches together cover the whole run. Grouping instead of comparing pairs keeps the
cost linear, no matter how often a line repeats.

Headers and footers are often single lines too short to form a window. These lines are counted across all documents,
and each one shared between documents is treated as its own window.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    count_distinct,
    explode,
    inline,
    lead,
    lit,
    md5,
    octet_length,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
)

from tallyloom.llm.corpus import deduplicate_by_id, hint_shuffle_join, store, stored
from tallyloom.operators.skew import salted_join

_WHITE_SPACE = " \t\n\x0b\x0c\r"


def remove_repeated_lines(
    docs: DataFrame, *, min_lines: int = 2, min_bytes: int = 100, min_documents: int = 2
) -> DataFrame:
    """Remove duplicate runs of at least `min_lines` lines or `min_bytes` bytes, keeping the first occurrence.

    Shorter lines are also deduplicated if they appear in at least `min_documents` documents. With the defaults, the
    only duplicates retained are isolated short lines that appear in a single document.

    Occurrences are ordered by `doc_id`, then by line number. Lines are trimmed and compared by 128-bit hash. Blank
    lines are never removed and don't interrupt a run. The result has all columns of `docs`, with `text` deduplicated,
    plus `removed_lines`, the zero-based numbers of the removed lines.

    Null text stays null. Rows are deduplicated by id, keeping the text that sorts last. Rows with a null id are not
    compared and keep their text. Empty input returns an empty DataFrame.
    """
    if min(min_lines, min_bytes, min_documents) < 1:
        raise ValueError("min_lines, min_bytes and min_documents must be positive")
    docs = deduplicate_by_id(docs.drop("removed_lines"))
    with (
        stored(select_fingerprints(docs, min_lines, min_bytes)) as fingerprints,
        stored(
            _hash_lines(docs).filter(col("bytes") < min_bytes).drop("bytes")
        ) as short_lines,
    ):
        duplicates = _find_duplicate_runs(fingerprints).union(
            _find_duplicate_common_lines(short_lines, min_documents)
        )
        lines_by_doc = duplicates.groupBy("owner").agg(
            sort_array(collect_set("no")).alias("removed_lines")
        )
        removals = hint_shuffle_join(store(lines_by_doc))

    kept_line_numbers = array_except(
        sequence(lit(0), size("__lines") - 1), "removed_lines"
    )
    deduped_text = array_join(
        transform(kept_line_numbers, lambda line_no: col("__lines")[line_no]), "\n"
    )
    return (
        docs.join(removals, docs["doc_id"] == removals["owner"], "left")
        .drop(removals["owner"])
        .withColumn(
            "__lines", when(col("removed_lines").isNotNull(), split("text", "\n"))
        )
        .withColumn("text", coalesce(deduped_text, "text"))
        .withColumn(
            "removed_lines", coalesce("removed_lines", array().cast("array<int>"))
        )
        .drop("__lines")
    )


def select_fingerprints(docs: DataFrame, min_lines: int, min_bytes: int) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `extensions` for each line whose hash is the rightmost minimum of a window.

    Each extension describes one such window: the hashes `before` and `after` the fingerprint, and the line numbers
    in `lines`.
    """
    lines = _hash_lines(docs)
    doc_window = Window.partitionBy("doc_id").orderBy("no")
    offsets = range(1 - min_lines, min_lines)
    neighbours = [
        lead(struct("no", "hash", "bytes"), offset)
        .over(doc_window)
        .alias(f"at {offset}")
        for offset in offsets
    ]

    def get_fields(name: str, window: range) -> list[Column]:
        return [col(f"at {offset}")[name] for offset in window]

    def meets_min_length(window: range) -> Column:
        return lit(len(window) == min_lines) | (
            sum(get_fields("bytes", window), lit(0)) >= min_bytes
        )

    def build_extension(window: range) -> Column:
        before = get_fields("hash", range(window.start, 0))
        after = get_fields("hash", range(1, window.stop))
        line_hash = col("at 0")["hash"]
        is_min = reduce(
            operator.and_,
            [line_hash <= h for h in before] + [line_hash < h for h in after],
            lit(True),
        )
        # A window is redundant if it still qualifies with either end line dropped: those two sub-windows cover it.
        is_needed = meets_min_length(window) & ~(
            meets_min_length(window[1:]) & meets_min_length(window[:-1])
        )
        context = [
            concat(lit(b""), *hashes).alias(name)
            for name, hashes in (("before", before), ("after", after))
        ]
        return when(
            is_min & is_needed,
            struct(*context, array(*get_fields("no", window)).alias("lines")),
        )

    windows = [
        range(first, last + 1)
        for first in offsets
        for last in offsets
        if first <= 0 <= last < first + min_lines
    ]
    extensions = array_compact(array(*map(build_extension, windows)))
    return (
        lines.select("doc_id", *neighbours)
        .select(
            "doc_id",
            col("at 0")["hash"].alias("fingerprint"),
            extensions.alias("extensions"),
        )
        .filter(size("extensions") > 0)
    )


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line: `doc_id`, line number `no`, and the trimmed line's `hash` and `bytes`."""
    trimmed = btrim("line", lit(_WHITE_SPACE))
    return (
        docs.filter(col("doc_id").isNotNull())
        .select("doc_id", posexplode(split("text", "\n")).alias("no", "line"))
        .select(
            "doc_id",
            "no",
            unhex(md5(trimmed)).alias("hash"),
            octet_length(trimmed).alias("bytes"),
        )
        .filter("bytes > 0")
    )


def _find_duplicate_runs(fingerprints: DataFrame) -> DataFrame:
    """Return the document id (`owner`) and line number (`no`) of each line in a window that also occurs earlier."""
    duplicate_keys = store(
        fingerprints.groupBy("fingerprint")
        .count()
        .filter("count > 1")
        .select("fingerprint")
    )
    matches = salted_join(fingerprints, duplicate_keys, "fingerprint").select(
        "fingerprint", col("doc_id").alias("owner"), inline("extensions")
    )
    first_matches = matches.groupBy("fingerprint", "before", "after").agg(
        F.min(struct("owner", "lines")).alias("first")
    )
    duplicates = matches.join(
        first_matches.select("first.*"), ["owner", "lines"], "left_anti"
    )
    return duplicates.select("owner", explode("lines").alias("no"))


def _find_duplicate_common_lines(lines: DataFrame, min_documents: int) -> DataFrame:
    """Return `owner` and `no` for all but the first occurrence of each line in at least `min_documents` documents."""
    position = struct("doc_id", "no")
    line_stats = lines.groupBy("hash").agg(
        count_distinct("doc_id").alias("documents"), F.min(position).alias("first")
    )
    common_lines = store(
        line_stats.filter(col("documents") >= min_documents).select("hash", "first")
    )
    duplicates = salted_join(lines, common_lines, "hash").filter(
        position != col("first")
    )
    return duplicates.select(col("doc_id").alias("owner"), "no")
