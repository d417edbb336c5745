"""Exact substring deduplication using suffix arrays.

A window is a substring of `length` bytes. Its anchor (minimizer) is the minimum hash of its n-grams, so equal windows
have equal anchors, and adjacent windows usually share one. The anchors partition the corpus's suffix array:

1. A run of windows whose anchor occurs nowhere else is unique text. This covers most of a corpus.
2. Every other run is extracted as a fragment, unless its whole document duplicates an earlier one. Fragments are
   deduplicated to their earliest occurrence before the shuffle.
3. Fragments are partitioned by anchor, and a suffix array over them finds the first occurrence of each window. The
   fragments of a skewed anchor are split into individual windows, which are partitioned by their own hash instead.
4. Windows not identified as first occurrences in step 1 or step 3 have their bytes removed from each document.

Anchors only determine where bytes are compared, so a hash collision cannot change the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    explode,
    flatten,
    lit,
    sequence,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from tallyloom.llm.batches import (
    TextBuffer,
    run_start_mask,
    range_mask,
    to_list_array,
    map_batches,
    lengths_to_offsets,
    concat_ranges,
    slice_by_bytes,
    rebatch_by_key,
)
from tallyloom.llm.corpus import deduplicate_by_id, hint_shuffle_join, store, stored
from tallyloom.llm.hashing import GOLDEN_GAMMA, uint64_windows, mix64
from tallyloom.llm.suffix_array import Q, equals_previous, sort_suffixes
from tallyloom.operators.skew import lookup_join
from tallyloom.runtime import get_parallelism

# Skew threshold: an anchor with more distinct fragments than this is too large for one task.
CROWDED_FRAGMENTS = 2_000

_LONGEST_RUN = 128
_SORTED_FRAGMENTS = 2_000
_HASHED_BYTES = 1 << 16
_RESULT = "doc_id bigint, n_bytes bigint, n_removed bigint, spans array<struct<start: int, end: int>>, kept_bytes binary"


def remove_repeated_substrings(docs: DataFrame, *, length: int = 100) -> DataFrame:
    """Remove every byte covered by a substring of `length` UTF-8 bytes that also occurs earlier.

    Occurrences are ordered by `doc_id`, then by byte offset. Matches may overlap, never cross documents, and are
    evaluated against the original input. Returns `doc_id`, `n_bytes`, `n_removed`, the maximal removed `spans` as
    [start, end), and `kept_bytes`, which is binary because a span boundary may split a multi-byte character.

    Null text is treated as empty. Rows are deduplicated by id, keeping the text that sorts last. Rows with a null id
    are not compared and keep their text. Empty input returns an empty DataFrame.
    """
    if length < Q:
        raise ValueError(f"length must be at least {Q} bytes")
    texts = deduplicate_by_id(docs.select(col("doc_id").cast("bigint"), "text"))
    with stored(_find_unique_anchor_runs(texts, length)) as unique_runs:
        texts_with_runs = texts.join(
            hint_shuffle_join(_first_id_per_text(texts)), "doc_id", "left_semi"
        ).join(unique_runs, "doc_id", "left")
        with stored(_distinct_fragments(texts_with_runs, length)) as fragments:
            first_occurrences = _find_first_occurrences(fragments, length)
            first_runs = first_occurrences.groupBy("doc_id").agg(
                collect_list("run").alias("first")
            )
            merged_runs = flatten(array_compact(array("runs", "first"))).alias("runs")
            runs_to_keep = store(
                unique_runs.join(first_runs, "doc_id", "full").select(
                    "doc_id", merged_runs
                )
            )
    return map_batches(
        texts.join(runs_to_keep, "doc_id", "left"),
        partial(_remove_duplicate_spans, length=length),
        _RESULT,
    )


def _find_unique_anchor_runs(texts: DataFrame, length: int) -> DataFrame:
    """Return each document's `runs` whose anchor occurs exactly once in the corpus."""

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in slice_by_bytes(batches, "text"):
            runs = _anchor_runs(TextBuffer.of(batch["text"]), length)
            yield [
                runs.anchors,
                batch["doc_id"].take(runs.owners),
                _pack(runs.starts, runs.sizes),
                runs.occurrences,
            ]

    texts_with_id = texts.filter(col("doc_id").isNotNull())
    return (
        map_batches(
            texts_with_id,
            extract_anchors,
            "anchor bigint, doc_id bigint, run bigint, occurrences bigint",
        )
        .groupBy("anchor")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.min("doc_id").alias("doc_id"),
            F.min("run").alias("run"),
        )
        .filter("occurrences = 1")
        .groupBy("doc_id")
        .agg(collect_list("run").alias("runs"))
    )


def _first_id_per_text(texts: DataFrame) -> DataFrame:
    """Return the minimum `doc_id` for each distinct text."""
    digests = texts.select("doc_id", unhex(sha2("text", 256)).alias("digest"))
    return digests.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))


def _distinct_fragments(texts_with_runs: DataFrame, length: int) -> DataFrame:
    """Return the distinct fragments of runs with non-unique anchors, each with its anchor and earliest position."""

    def extract_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in slice_by_bytes(batches, "text"):
            texts = TextBuffer.of(batch["text"])
            runs = _anchor_runs(texts, length)
            positions = texts.offsets[runs.owners] + runs.starts
            candidates = np.flatnonzero(
                ~_window_start_mask(texts, batch["runs"])[positions]
            )
            for chunk in np.array_split(
                candidates, 1 + len(candidates) // _SORTED_FRAGMENTS
            ):
                fragments = texts.cut(
                    positions[chunk], runs.sizes[chunk] + length - 1
                ).to_arrow()
                yield [
                    runs.anchors[chunk],
                    fragments,
                    batch["doc_id"].take(runs.owners[chunk]),
                    runs.starts[chunk],
                ]

    return (
        map_batches(
            texts_with_runs,
            extract_fragments,
            "anchor bigint, fragment binary, doc_id bigint, start bigint",
        )
        .groupBy("anchor", "fragment")
        .agg(F.min(struct("doc_id", "start")).alias("place"))
        .select("anchor", "fragment", "place.*")
    )


def _find_first_occurrences(fragments: DataFrame, length: int) -> DataFrame:
    """Return the `doc_id` and packed `run` for each run of windows with no earlier occurrence."""
    skewed_anchors = store(
        fragments.groupBy("anchor").count().filter(col("count") > CROWDED_FRAGMENTS)
    )
    flagged_fragments = lookup_join(fragments, skewed_anchors, "anchor")
    skewed_windows = (
        flagged_fragments.filter("count is not null")
        .withColumn("step", explode(sequence(lit(0), F.length("fragment") - length)))
        .groupBy(substring("fragment", col("step") + 1, length).alias("fragment"))
        .agg(
            F.min(struct("doc_id", (col("start") + col("step")).alias("start"))).alias(
                "place"
            )
        )
        .select(xxhash64("fragment").alias("anchor"), "fragment", "place.*")
    )
    partitioned = (
        flagged_fragments.filter("count is null")
        .drop("count")
        .unionByName(skewed_windows)
        .repartition(get_parallelism(fragments.sparkSession), "anchor")
        .sortWithinPartitions("anchor")
    )
    return map_batches(
        partitioned,
        partial(_search_fragments, length=length),
        "doc_id bigint, run bigint",
    )


def _search_fragments(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[list]:
    for batch in rebatch_by_key(batches, "anchor", _SORTED_FRAGMENTS):
        batch = batch.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        texts = TextBuffer.of(batch["fragment"])
        is_window = range_mask(
            len(texts.data), texts.offsets[:-1], texts.offsets[1:] - length + 1
        )
        suffixes = sort_suffixes(texts.data, length)
        windows = suffixes[is_window[suffixes]]
        # Equal windows are adjacent in the suffix array, and the fragments are sorted in corpus order.
        is_first = np.zeros(len(texts.data), bool)
        is_first[
            np.minimum.reduceat(
                windows, np.flatnonzero(~equals_previous(texts.data, windows, length))
            )
        ] = True
        starts, ends = texts.runs(is_first)
        row_indices = texts.owner(starts)
        doc_offsets = (
            batch["start"].to_numpy()[row_indices] + starts - texts.offsets[row_indices]
        )
        yield [batch["doc_id"].take(row_indices), _pack(doc_offsets, ends - starts)]


def _remove_duplicate_spans(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[list]:
    for batch in slice_by_bytes(batches, "text"):
        texts = TextBuffer.of(batch["text"])
        eligible_rows = np.flatnonzero(
            np.asarray(batch["doc_id"].is_valid()) & (texts.lengths >= length)
        )
        is_window = range_mask(
            len(texts.data),
            texts.offsets[eligible_rows],
            texts.offsets[eligible_rows + 1] - length + 1,
        )
        starts, ends = texts.runs(is_window & ~_window_start_mask(texts, batch["runs"]))
        is_removed = range_mask(len(texts.data), starts, ends + length - 1)

        starts, ends = texts.runs(is_removed)
        span_counts = texts.count(starts)
        doc_starts = texts.offsets[texts.owner(starts)]
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        cumulative_removed = lengths_to_offsets(ends - starts)[
            lengths_to_offsets(span_counts)
        ]
        deduped = TextBuffer(
            texts.data[~is_removed], texts.offsets - cumulative_removed
        )
        yield [
            batch["doc_id"],
            texts.lengths,
            np.diff(cumulative_removed),
            to_list_array(spans, span_counts),
            deduped.to_arrow(),
        ]


class _Runs(NamedTuple):
    """Runs of consecutive windows sharing an anchor. `occurrences` exceeds 1 if the anchor repeats within the run."""

    owners: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    anchors: np.ndarray
    occurrences: np.ndarray


def _anchor_runs(texts: TextBuffer, length: int) -> _Runs:
    """Group windows into same-anchor runs of at most _LONGEST_RUN. Each text's runs depend only on that text."""
    empty = np.empty(0, np.int64)
    change_points = [empty]
    anchor_values = [empty]
    repeat_points = [empty]
    for chunk_start in range(0, len(texts.data) - length + 1, _HASHED_BYTES):
        # Overlap the previous chunk by one window to detect an anchor change at the boundary.
        overlap = min(chunk_start, 1)
        gram_hashes, min_hashes = _window_anchors(
            texts.data[
                chunk_start - overlap : chunk_start + _HASHED_BYTES + length - 1
            ],
            length,
        )
        changed = run_start_mask(min_hashes)
        change_points.append(chunk_start + np.flatnonzero(changed[overlap:]))
        anchor_values.append(
            min_hashes[change_points[-1] - chunk_start + overlap].view(np.int64)
        )
        repeat_points.append(
            chunk_start
            - overlap
            + 1
            + np.flatnonzero(
                (gram_hashes[: len(min_hashes) - 1] == min_hashes[:-1]) & ~changed[1:]
            )
        )
    change_points, anchor_values, repeat_points = map(
        np.concatenate, (change_points, anchor_values, repeat_points)
    )

    boundaries = np.union1d(change_points, texts.offsets[:-1][texts.lengths >= length])
    sizes = (
        np.minimum(
            np.append(boundaries[1:], len(texts.data)),
            texts.offsets[texts.owner(boundaries) + 1] - length + 1,
        )
        - boundaries
    )
    run_counts = -(-np.maximum(sizes, 0) // _LONGEST_RUN)
    starts = np.repeat(boundaries, run_counts) + _LONGEST_RUN * concat_ranges(
        np.zeros_like(run_counts), run_counts
    )
    ends = np.minimum(starts + _LONGEST_RUN, np.repeat(boundaries + sizes, run_counts))
    row_indices = texts.owner(starts)
    anchors = anchor_values[np.searchsorted(change_points, starts, side="right") - 1]
    occurrences = (
        1
        + np.searchsorted(repeat_points, ends)
        - np.searchsorted(repeat_points, starts, side="right")
    )
    return _Runs(
        row_indices,
        starts - texts.offsets[row_indices],
        ends - starts,
        anchors,
        occurrences,
    )


def _window_anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hash at each position and the minimum hash in each window, both computed by doubling."""
    gram_hashes = mix64(uint64_windows(data)[: len(data) - 7] + GOLDEN_GAMMA)
    width = 8
    while 4 * width <= length:
        gram_hashes = (
            gram_hashes[:-width] * (GOLDEN_GAMMA + np.uint64(2 * width))
            + gram_hashes[width:]
        )
        width = 2 * width
    min_hashes, span = gram_hashes, 1
    while step := min(span, length - width + 1 - span):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        span = span + step
    return gram_hashes, min_hashes


def _pack(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Pack each run's start and size into a single integer."""
    return starts * _LONGEST_RUN + sizes - 1


def _window_start_mask(texts: TextBuffer, runs: pa.Array) -> np.ndarray:
    """Return a mask of the window start positions covered by each text's packed runs."""
    starts, last_offsets = np.divmod(runs.flatten().to_numpy(), _LONGEST_RUN)
    starts += np.repeat(texts.offsets[:-1], runs.value_lengths().fill_null(0))
    return range_mask(len(texts.data), starts, starts + last_offsets + 1)
