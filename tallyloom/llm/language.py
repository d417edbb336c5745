"""Language identification with a byte-level convolutional network.

The network is trained on a bounded sample of labelled windows. At inference, tasks split each text into
fixed-length windows, score them in batches and average the probabilities, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    greatest,
    lit,
    octet_length,
    pmod,
    substring,
    when,
    xxhash64,
)

from tallyloom.llm.batches import TextBuffer, map_texts, concat_ranges
from tallyloom.llm.byte_network import PADDING, ByteNetwork, train_network
from tallyloom.llm.corpus import stored
from tallyloom.operators.skew import lookup_join

UNDETERMINED = "und"
WINDOW_BYTES = 128

_WINDOWS_PER_BATCH = 32


@dataclass(frozen=True)
class LanguageModel:
    """The sorted language labels and the trained network, which is None if there was no training data."""

    languages: list[str]
    network: ByteNetwork | None


def fit_language_model(
    labelled: DataFrame, *, sample_rows: int = 20_000, steps: int = 600, seed: int = 0
) -> LanguageModel:
    """Train on the `text` and `lang` of at most `sample_rows` rows, roughly balanced across languages.

    Each sampled row contributes one window at a pseudorandom offset. Rows with a null language or no letters are
    skipped. Sampling hashes only the text, so ids and partitioning don't affect the model, and duplicates count once.
    """
    valid_rows = labelled.select("lang", "text").filter(
        col("lang").isNotNull() & _has_letter()
    )
    text_hash = xxhash64(lit(seed), "text")
    start = (
        pmod(
            xxhash64(text_hash),
            greatest(octet_length("text") - WINDOW_BYTES + 1, lit(1)),
        )
        + 1
    )
    window = substring(col("text").cast("binary"), start.cast("int"), WINDOW_BYTES)
    with stored(
        valid_rows.select("lang", text_hash.alias("draw"), window.alias("window"))
    ) as candidates:
        language_counts = candidates.groupBy("lang").agg(
            approx_count_distinct("draw").alias("texts")
        )
        rows_per_language = sample_rows / max(language_counts.count(), 1)
        # Approximate the row's rank in a random ordering of its language's rows.
        approx_rank = pmod("draw", lit(1 << 53)) / (1 << 53) * col("texts")
        sample = (
            lookup_join(candidates, language_counts, "lang")
            .select(approx_rank.alias("place"), "lang", "window")
            .filter(col("place") < rows_per_language)
            .distinct()
            .orderBy("place", "lang")
            .limit(sample_rows)
            .toArrow()
        )
    if not sample.num_rows:
        return LanguageModel([], None)
    languages, labels = np.unique(
        np.array(sample["lang"].to_pylist(), object), return_inverse=True
    )
    texts = TextBuffer.of(sample["window"].combine_chunks())
    windows = _extract_windows(texts.data, texts.offsets[:-1], texts.lengths)
    return LanguageModel(
        languages.tolist(), train_network(windows, labels, steps=steps, seed=seed)
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, *, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's `carry` columns, `lang_pred` and `score` (that language's mean probability across windows).

    Null texts and texts without letters get `und` with score 0, as do all texts if the model has no languages. Ties
    go to the language that sorts first, and duplicate rows are each scored. Empty input produces empty output.
    """
    labels = np.array([UNDETERMINED, *model.languages], object)

    def predict(texts: TextBuffer) -> list[np.ndarray]:
        probabilities = np.zeros((len(texts), len(labels)))
        if model.network and len(texts.data):
            probabilities[:, 1:] = _language_probabilities(texts, model.network)
        return [
            labels[probabilities.argmax(axis=1)],
            probabilities.max(axis=1).clip(0, 1),
        ]

    return map_texts(
        docs,
        when(_has_letter(), col("text")),
        predict,
        "lang_pred string, score double",
        carry,
    )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _language_probabilities(texts: TextBuffer, network: ByteNetwork) -> np.ndarray:
    """Average each text's window probabilities. The last window is end-aligned and weighted by its new bytes only."""
    window_counts = -(-texts.lengths // WINDOW_BYTES)
    text_ids = np.repeat(np.arange(len(texts)), window_counts)
    text_lengths = texts.lengths[text_ids]
    window_offsets = WINDOW_BYTES * concat_ranges(
        np.zeros_like(window_counts), window_counts
    )
    lengths = np.minimum(text_lengths, WINDOW_BYTES)
    starts = texts.offsets[text_ids] + np.minimum(
        window_offsets, text_lengths - lengths
    )
    batches = [
        slice(start, start + _WINDOWS_PER_BATCH)
        for start in range(0, len(starts), _WINDOWS_PER_BATCH)
    ]
    log_probs = [
        network.log_probabilities(
            _extract_windows(texts.data, starts[batch], lengths[batch])
        )
        for batch in batches
    ]
    weights = np.minimum(text_lengths - window_offsets, WINDOW_BYTES) / text_lengths
    probabilities = np.zeros((len(texts), len(network.bias)))
    np.add.at(
        probabilities, text_ids, np.exp(np.concatenate(log_probs)) * weights[:, None]
    )
    return probabilities


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    steps = np.arange(WINDOW_BYTES)
    values = data.take(starts[:, None] + steps, mode="clip").astype(np.intp)
    return np.where(steps < lengths[:, None], values, PADDING)
