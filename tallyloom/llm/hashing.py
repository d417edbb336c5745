"""64-bit hashes of words and word n-grams, deterministic across tasks."""

from __future__ import annotations

import numpy as np

from tallyloom.llm.batches import TextBuffer, lengths_to_offsets, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a uint64 bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * _MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded past the end of the data."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def between(data: np.ndarray, low: str, high: str) -> np.ndarray:
    """Return a mask of the bytes within an inclusive range of ASCII characters."""
    return (data >= ord(low)) & (data <= ord(high))


def ascii_lower(data: np.ndarray) -> np.ndarray:
    """Lowercase A-Z, leaving all other bytes unchanged."""
    return data + between(data, "A", "Z").view(np.uint8) * np.uint8(32)


def word_spans(texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of the words, splitting on ASCII whitespace."""
    return texts.runs((texts.data != ord(" ")) & ~between(texts.data, "\t", "\r"))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the bytes of each span. Spans must be non-empty."""
    lengths = ends - starts
    chunk_counts = (lengths + 7) >> 3
    chunk_offsets = 8 * concat_ranges(np.zeros_like(starts), chunk_counts)
    remaining = np.repeat(lengths, chunk_counts) - chunk_offsets
    values = (
        uint64_windows(data)[np.repeat(starts, chunk_counts) + chunk_offsets]
        & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    )
    return np.add.reduceat(
        mix64(values + remaining.view(np.uint64) * GOLDEN_GAMMA),
        lengths_to_offsets(chunk_counts)[:-1],
    )


def ngram_hashes(
    word_hashes: np.ndarray, word_counts: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and starting word index of each n-gram, given the word count of each text."""
    rolling_hashes = np.zeros(max(len(word_hashes) - n + 1, 0), np.uint64)
    for offset in range(n):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += word_hashes[offset : offset + len(rolling_hashes)]
    ngram_starts = concat_ranges(
        lengths_to_offsets(word_counts)[:-1], np.maximum(word_counts - n + 1, 0)
    )
    return rolling_hashes[ngram_starts], ngram_starts
