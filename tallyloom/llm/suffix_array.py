"""Suffix sorting by bucket-pointer refinement (Schürmann and Stoye, 2007), for a bounded amount of data per task."""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from tallyloom.llm.batches import run_start_mask
from tallyloom.llm.hashing import uint64_windows

Q = 8

_SLAB_SUFFIXES = 1 << 14


def sort_suffixes(data: np.ndarray, depth: int) -> np.ndarray:
    """Return suffix start offsets, sorted by at least the first `depth` bytes. The data is treated as zero-padded.

    Suffixes are first bucketed by their leading Q bytes, and each gets a pointer to its bucket. A bucket whose
    suffixes match up to some offset is refined by sorting on the bucket pointers at that offset. Buckets are refined
    in chunks and their pointers updated immediately, so later buckets sort on the refined pointers.
    """
    grams = uint64_windows(data).byteswap()
    suffixes = np.argsort(grams)
    # The extra pointer is a sentinel for all positions past the end, and sorts first.
    bucket_pointers = np.zeros(len(data) + 1, np.int32)

    def split_buckets(positions: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Create a bucket for each run of equal keys, and return the positions in buckets with multiple suffixes."""
        is_start = run_start_mask(keys)
        bucket_pointers[suffixes[positions]] = 1 + np.maximum.accumulate(
            positions * is_start
        )
        return positions[~(is_start & np.append(is_start[1:], True))]

    def refine_buckets(positions: np.ndarray, offset: int) -> np.ndarray:
        suffix_starts = suffixes[positions]
        keys = bucket_pointers[suffix_starts].astype(
            np.int64
        ) << 32 | bucket_pointers.take(suffix_starts + offset, mode="clip")
        order = np.argsort(keys, kind="stable")
        suffixes[positions] = suffix_starts[order]
        return split_buckets(positions, keys[order])

    tied, offset = split_buckets(np.arange(len(data)), grams[suffixes]), Q
    while len(tied) and offset < depth:
        chunk_starts = np.unique(
            np.searchsorted(tied, bucket_pointers[suffixes[tied[::_SLAB_SUFFIXES]]] - 1)
        )
        tied = np.concatenate(
            [
                refine_buckets(tied[start:end], offset)
                for start, end in pairwise([*chunk_starts, len(tied)])
            ]
        )
        offset *= 2
    return suffixes


def equals_previous(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Return whether the `length` bytes at each start equal those at the previous start. Requires `length` >= Q."""
    grams = uint64_windows(data)
    is_equal = np.zeros(len(starts), bool)
    is_equal[1:] = True
    for offset in [*range(0, length - Q, Q), length - Q]:
        is_equal &= ~run_start_mask(grams[starts + offset])
    return is_equal
