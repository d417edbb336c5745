"""Detect each file's licence from its text, falling back to the nearest licence file up the directory tree.

Each line, paragraph and whole file becomes a sparse TF-IDF vector and is compared with the templates by cosine
similarity, in one pass with no shuffle. Licence inheritance is then resolved by joining on folder paths only.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    max_by,
    sequence,
    size,
    sort_array,
    split,
    struct,
    try_element_at,
    when,
)

from tallyloom.functions.names import as_columns
from tallyloom.llm.batches import (
    TextBuffer,
    run_start_mask,
    map_texts,
    lengths_to_offsets,
    concat_ranges,
)
from tallyloom.llm.corpus import store
from tallyloom.llm.hashing import ascii_lower, between, span_hashes, word_spans
from tallyloom.llm.license_templates import PROPRIETARY, TEMPLATES
from tallyloom.operators.skew import salted_join

UNRECOGNISED = "NOASSERTION"
# Matches LICENSE, COPYING.txt, LICENSE-MIT and similar, but not source files such as license.py.
LICENSE_FILE_PATTERN = (
    r"(?i)^((un)?licen[cs]e|copying)([-_][a-z]+[-\d.]*)?(\.(txt|md|rst|lesser))?$"
)
MIN_SHARED_TERMS = 3

_PASSAGES_PER_BATCH = 2_048


class TemplateIndex:
    """An inverted index over the templates' TF-IDF vectors.

    IDF is computed from the templates alone, so a file's result doesn't depend on the rest of the corpus.
    Out-of-vocabulary terms get the highest weight and lower the similarity.
    """

    def __init__(self, templates: Sequence[tuple[str, str]]) -> None:
        licenses, template_texts = zip(*sorted(templates))
        texts = TextBuffer.of(pa.array(template_texts))
        starts, terms, vocabulary = _tokenize(texts)
        template_ids, terms, frequencies = _term_frequencies(texts.owner(starts), terms)
        order = np.argsort(terms, kind="stable")

        self.licenses = np.array(licenses, object)
        self._vocabulary = pd.Index(vocabulary)
        self._lengths = np.bincount(terms)
        # The last entry is the IDF for out-of-vocabulary terms.
        self._idf = 1 + np.log((1 + len(texts)) / (1 + np.append(self._lengths, 0)))
        self._holders, self._weights = (
            template_ids[order],
            (frequencies * self._idf[terms])[order],
        )
        self._norms = np.sqrt(np.bincount(self._holders, self._weights**2, len(texts)))

    def best_matches(self, texts: TextBuffer, threshold: float) -> list[pa.Array]:
        """Return each text's best-matching licence and its cosine similarity.

        A file states its own licence before those of bundled code, so passages overlapping the first match take
        priority. Among those, the one that covers the most template text wins. Open-source licences often begin with
        "All rights reserved", so a proprietary match is used only when nothing else matches.
        """
        starts, terms, hashes = _tokenize(texts)
        vocab_ids = self._vocabulary.get_indexer(hashes)
        matches = [(*np.empty((3, 0), np.int64), np.empty(0))]
        for bounds in _passage_starts(texts, starts):
            passages = np.repeat(
                np.arange(len(bounds)),
                np.diff(np.searchsorted(starts, bounds), append=len(starts)),
            )
            passages, passage_terms, frequencies = _term_frequencies(passages, terms)
            for matched, template_ids, cosines in self._matches(
                passages, vocab_ids[passage_terms], frequencies, threshold
            ):
                matches.append(
                    (bounds[matched], bounds[matched + 1], template_ids, cosines)
                )
        match_starts, match_ends, template_ids, cosines = map(
            np.concatenate, zip(*matches)
        )
        text_ids = texts.owner(match_starts)
        is_proprietary = self.licenses[template_ids] == PROPRIETARY
        first_match_ends = texts.offsets[1:].copy()
        np.minimum.at(
            first_match_ends, text_ids[~is_proprietary], match_ends[~is_proprietary]
        )
        is_later = match_starts >= first_match_ends[text_ids]
        # A passage extending past the first match also counts as later if its template scores higher in a later one.
        max_later_cosines = (
            pd.Series(cosines * is_later)
            .groupby([text_ids, template_ids])
            .transform("max")
            .to_numpy()
        )
        is_later |= (match_ends > first_match_ends[text_ids]) & (
            cosines < max_later_cosines
        )
        order = np.lexsort(
            (
                template_ids,
                -(cosines * self._norms[template_ids]).round(9),
                is_later,
                is_proprietary,
                text_ids,
            )
        )
        best = order[run_start_mask(text_ids[order])]
        licenses = np.full(len(texts), None)
        similarities = np.full(len(texts), None)
        licenses[text_ids[best]], similarities[text_ids[best]] = (
            self.licenses[template_ids[best]],
            cosines[best],
        )
        return [pa.array(licenses, pa.string()), pa.array(similarities, pa.float64())]

    def _matches(
        self,
        passages: np.ndarray,
        terms: np.ndarray,
        frequencies: np.ndarray,
        threshold: float,
    ):
        """Yield batches of passages that meet the threshold, with their best templates and cosine similarities."""
        weights = frequencies * self._idf[terms]
        in_vocab = terms >= 0
        norms = np.sqrt(np.bincount(passages, weights**2))
        passages = passages[in_vocab]
        terms = terms[in_vocab]
        weights = weights[in_vocab]
        # Prune by upper bound: cosine similarity cannot exceed a passage's in-vocabulary norm over its full norm.
        candidates = np.flatnonzero(
            np.sqrt(np.bincount(passages, weights**2, len(norms)))
            > 0.999 * threshold * norms
        )
        for batch in np.array_split(
            candidates, 1 + len(candidates) // _PASSAGES_PER_BATCH
        ):
            starts = np.searchsorted(passages, batch)
            counts = np.searchsorted(passages, batch, side="right") - starts
            entries, shape = concat_ranges(starts, counts), (
                len(batch),
                len(self.licenses),
            )
            lengths = self._lengths[terms[entries]]
            postings = concat_ranges(
                lengths_to_offsets(self._lengths)[terms[entries]], lengths
            )
            flat_indices = (
                np.repeat(np.repeat(np.arange(len(batch)), counts), lengths) * shape[1]
                + self._holders[postings]
            )
            products = np.repeat(weights[entries], lengths) * self._weights[postings]
            dots, shared_counts = (
                np.bincount(flat_indices, values, np.prod(shape)).reshape(shape)
                for values in (products, None)
            )
            cosines = np.where(
                shared_counts >= MIN_SHARED_TERMS,
                dots / np.outer(norms[batch], self._norms),
                0,
            ).round(12)
            is_match = cosines.max(axis=1) >= threshold
            yield batch[is_match], cosines[is_match].argmax(axis=1), cosines[
                is_match
            ].max(axis=1)


def scan_licenses(
    files: DataFrame,
    *,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.75,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Detect the licence of each file from its `path` and `text`.

    Returns the `carry` columns, `path`, `license`, `similarity` and `inherited_from`. `templates` holds (licence id,
    text) pairs. A file whose own text matches a template gets the first licence it states. Other files inherit from
    the nearest enclosing folder that has licence files, with the first of those paths in `inherited_from`. Multiple
    licences in that folder are joined with AND. An unrecognised licence file is NOASSERTION and overrides licence
    files in parent folders.

    `license` is null if none applies. A null text matches nothing, and a null path inherits nothing. Ties go to the
    licence that sorts first, and duplicate rows are preserved. Empty input produces empty output.
    """
    index = TemplateIndex(templates)
    carry = [
        name
        for name in carry
        if name.lower() not in ("path", "license", "similarity", "inherited_from")
    ]
    segments = F.filter(split("path", "/"), lambda segment: ~segment.isin("", "."))
    is_license_file = try_element_at(segments, lit(-1)).rlike(LICENSE_FILE_PATTERN)
    scanned = store(
        map_texts(
            files,
            col("text"),
            lambda texts: index.best_matches(texts, threshold),
            "license string, similarity double",
            [*carry, "path"],
        )
        .withColumn("license", coalesce("license", when(is_license_file, UNRECOGNISED)))
        .withColumn(
            "__folder", F.slice(segments, 1, greatest(size(segments) - 1, lit(0)))
        )
    )
    folder_licenses = store(
        _resolve_inherited_licenses(
            scanned.select("__folder").distinct(), scanned.where(is_license_file)
        )
    )
    declared_license = struct(
        "license", "similarity", lit(None).cast("string").alias("inherited_from")
    )
    return (
        salted_join(scanned, folder_licenses.hint("shuffle_hash"), "__folder", "left")
        .withColumn(
            "__terms",
            when(col("license").isNotNull(), declared_license).otherwise(
                col("__terms")
            ),
        )
        .select(*as_columns(carry), "path", "__terms.*")
    )


def _resolve_inherited_licenses(
    folders: DataFrame, license_files: DataFrame
) -> DataFrame:
    """Resolve each folder's licence from its nearest ancestor with licence files, including the folder itself."""
    license_info = struct(
        array_join(sort_array(collect_set("license")), " AND ").alias("license"),
        F.min("similarity").alias("similarity"),
        F.min("path").alias("inherited_from"),
    )
    licensed_folders = license_files.groupBy(col("__folder").alias("ancestor")).agg(
        license_info.alias("terms")
    )
    depths = folders.withColumn(
        "depth", explode(sequence(lit(0), array_size("__folder")))
    )
    ancestors = depths.withColumn("ancestor", F.slice("__folder", 1, col("depth")))
    nearest_license = max_by("terms", "depth").alias("__terms")
    return (
        salted_join(ancestors, licensed_folders, "ancestor")
        .groupBy("__folder")
        .agg(nearest_license)
    )


def _tokenize(texts: TextBuffer) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split texts into alphanumeric tokens, returning their start offsets, term ids and the distinct term hashes."""
    data = ascii_lower(texts.data)
    starts, ends = texts.runs(
        between(data, "a", "z") | between(data, "0", "9") | (data > 0x7F)
    )
    return starts, *pd.factorize(span_hashes(data, starts, ends))


def _term_frequencies(
    passages: np.ndarray, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (passage, term) pairs, sorted by passage, with their sublinear TF, 1 + log(count)."""
    pairs, counts = np.unique(passages << 32 | terms, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, 1 + np.log(counts)


def _passage_starts(texts: TextBuffer, term_starts: np.ndarray) -> list[np.ndarray]:
    """Return the start offsets of lines, paragraphs and whole texts, each array ending with the final end offset.

    Paragraphs are split in two ways: on blank lines, and on lines with no terms, such as a bare `#` in a comment.
    """
    text_bounds = np.unique(texts.offsets)
    line_bounds = np.union1d(text_bounds, np.flatnonzero(texts.data == ord("\n")) + 1)
    paragraph_breaks = [
        line_bounds[:-1][TextBuffer(texts.data, line_bounds).count(starts) == 0]
        for starts in (word_spans(texts)[0], term_starts)
    ]
    return [
        line_bounds,
        *(np.union1d(text_bounds, breaks) for breaks in paragraph_breaks),
        text_bounds,
    ]
