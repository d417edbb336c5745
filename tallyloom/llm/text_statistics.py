"""Per-document text statistics used by quality rules."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyloom.llm.batches import TextBuffer, run_start_mask, range_mask, map_texts
from tallyloom.llm.hashing import (
    GOLDEN_GAMMA,
    between,
    ngram_hashes,
    span_hashes,
    word_spans,
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW_WORDS = 8

STATISTICS = {
    "n_words": "runs of anything but ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among SYMBOLS",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in a window of REPEAT_WINDOW_WORDS that the text holds twice or more",
    "n_lines": "lines with a word",
    "n_letter_words": "words with an ASCII letter or a character beyond ASCII",
    "n_echo_words": "words equal to the word before",
    "n_distinct_words": "different words",
    "n_upper": "characters A-Z",
    "n_lower": "characters a-z",
    "n_exclamations": "exclamation marks",
}


def compute_text_statistics(
    docs: DataFrame, *, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the `carry` columns and the STATISTICS for each row. All statistics are 0 for null text."""
    return map_texts(
        docs,
        col("text"),
        _compute_statistics,
        ", ".join(f"{name} bigint" for name in STATISTICS),
        carry,
    )


def _compute_statistics(texts: TextBuffer) -> list[np.ndarray]:
    data = texts.data
    starts, ends = word_spans(texts)
    word_hashes = span_hashes(data, starts, ends)
    word_counts = texts.count(starts)
    doc_indices = np.repeat(np.arange(len(texts), dtype=np.uint64), word_counts)
    is_upper = between(data, "A", "Z")
    is_lower = between(data, "a", "z")
    lines_per_doc = [
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    ]

    def count_per_doc(mask: np.ndarray) -> np.ndarray:
        return texts.count(np.flatnonzero(mask))

    stats = {
        "n_words": word_counts,
        "word_chars": texts.lengths
        - count_per_doc(
            (data == ord(" ")) | between(data, "\t", "\r") | (data & 0xC0 == 0x80)
        ),
        "n_symbols": count_per_doc(
            np.logical_or.reduce([data == symbol for symbol in SYMBOLS])
        ),
        "n_dup_lines": np.array(
            [len(lines) - len(set(lines)) for lines in lines_per_doc]
        ),
        "n_repeat_words": texts.count(
            starts[_repeated_window_mask(word_hashes, word_counts, doc_indices)]
        ),
        "n_lines": np.array([len(lines) for lines in lines_per_doc]),
        "n_letter_words": texts.count(
            starts[np.logical_or.reduceat(is_upper | is_lower | (data > 0x7F), starts)]
        ),
        "n_echo_words": texts.count(
            starts[~run_start_mask(word_hashes) & ~run_start_mask(doc_indices)]
        ),
        "n_distinct_words": np.array(
            [
                run_start_mask(np.sort(hashes)).sum()
                for hashes in np.split(word_hashes, word_counts.cumsum()[:-1])
            ]
        ),
        "n_upper": count_per_doc(is_upper),
        "n_lower": texts.lengths - count_per_doc(~is_lower),
        "n_exclamations": count_per_doc(data == ord("!")),
    }
    return [stats[name] for name in STATISTICS]


def _repeated_window_mask(
    word_hashes: np.ndarray, word_counts: np.ndarray, doc_indices: np.ndarray
) -> np.ndarray:
    window_hashes, window_starts = ngram_hashes(
        word_hashes, word_counts, REPEAT_WINDOW_WORDS
    )
    keys = window_hashes * GOLDEN_GAMMA + doc_indices[window_starts]
    order = np.argsort(keys)
    is_duplicate = ~run_start_mask(keys[order])
    repeated_starts = window_starts[order[is_duplicate | np.roll(is_duplicate, -1)]]
    return range_mask(
        len(word_hashes), repeated_starts, repeated_starts + REPEAT_WINDOW_WORDS
    )
