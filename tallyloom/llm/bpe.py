"""Byte-level BPE encoding and decoding, in a single pass without a shuffle.

Each word is represented as an array of token ids and a contiguous array of merge ranks for adjacent pairs. A merge
step finds the lowest rank, merges that pair and updates the two neighbouring ranks. Merging is vectorised: the
distinct words in a batch of texts are processed together as rows of one matrix.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from pyspark.sql.types import StructType
from tokenizers import Regex, normalizers

from tallyloom.functions.names import as_columns
from tallyloom.llm.batches import (
    TextBuffer,
    run_start_mask,
    to_list_array,
    map_batches,
    map_texts,
    lengths_to_offsets,
    concat_ranges,
    slice_by_rows,
)

# Scanning for the lowest rank is quadratic in word length, so longer words use a heap instead.
SHORT_WORD_BYTES = 64

_SLICE_BYTES = 1 << 20
_DECODE_BATCH_ROWS = 256
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
# Contraction suffixes, which form a single word with the preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


@dataclass(frozen=True)
class Vocabulary:
    """Lookup tables for a byte-level BPE tokenizer."""

    tokens: pa.Array
    byte_ids: np.ndarray
    pairs: pd.Index
    merged_ids: np.ndarray
    added: dict[bytes, int]
    classes: np.ndarray

    @classmethod
    def load(cls, name: str, directory: str | None = None) -> Vocabulary:
        """Load a tokenizer.json file from `directory`, which defaults to the TOKENIZER_DIR environment variable."""
        with open(
            os.path.join(directory or os.environ["TOKENIZER_DIR"], name),
            encoding="utf-8",
        ) as file:
            config = json.load(file)
        _require_plain_byte_level(config)
        token_to_id = config["model"]["vocab"]
        byte_chars = _bytes_to_unicode()
        char_to_byte = {char: byte for byte, char in enumerate(byte_chars)}
        added = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        id_to_bytes = {index: content for content, index in added.items()}
        id_to_bytes |= {
            index: bytes(map(char_to_byte.get, token))
            for token, index in token_to_id.items()
            if index not in id_to_bytes
        }
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        return cls(
            tokens=pa.array(
                [id_to_bytes.get(index, b"") for index in range(max(id_to_bytes) + 1)],
                pa.large_binary(),
            ),
            byte_ids=np.array([token_to_id[char] for char in byte_chars], np.int32),
            pairs=pd.Index(
                [
                    token_to_id[left] << 32 | token_to_id[right]
                    for left, right in merges
                ],
                np.int64,
            ),
            merged_ids=np.array(
                [token_to_id[left + right] for left, right in merges], np.int32
            ),
            added=added,
            classes=_character_classes(),
        )

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair of token ids. Pairs without a merge rule rank last."""
        indices = self.pairs.get_indexer((left.astype(np.int64) << 32 | right).ravel())
        return (
            np.where(indices < 0, len(self.pairs), indices)
            .astype(np.int32)
            .reshape(left.shape)
        )


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    packed: bool = False,
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the `carry` columns and each text's `tokens`, without adding special tokens, truncating or padding.

    `tokens` is an array of ids or, if `packed`, the ids as little-endian unsigned 32-bit integers. An added token
    that appears literally in a text, such as `<|endoftext|>`, is encoded as its id. Null or empty texts produce no
    tokens, duplicate rows are each encoded, and empty input produces empty output.
    """

    def encode(texts: TextBuffer) -> list[pa.Array]:
        ids, counts = _encode(texts, vocabulary)
        if packed:
            return [
                TextBuffer(
                    ids.astype("<u4").view(np.uint8), lengths_to_offsets(4 * counts)
                ).to_arrow()
            ]
        return [to_list_array(ids, counts)]

    schema = "tokens binary" if packed else "tokens array<int>"
    return map_texts(docs, make_valid_utf8("text"), encode, schema, carry, _SLICE_BYTES)


def decode_tokens(
    encoded: DataFrame, vocabulary: Vocabulary, tokens_col: str = "tokens"
) -> DataFrame:
    """Decode a column of packed or unpacked token ids into a `decoded` text column.

    Null decodes to an empty string. Null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    input_df = encoded.select(
        *as_columns([name for name in encoded.columns if name.lower() != "decoded"])
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in slice_by_rows(batches, _DECODE_BATCH_ROWS):
            yield [*batch.columns, _decode(batch[tokens_col], vocabulary)]

    return map_batches(
        input_df, decode, StructType([*input_df.schema.fields]).add("decoded", "string")
    )


def _decode(column: pa.Array, vocabulary: Vocabulary) -> list[str]:
    if pa.types.is_list(column.type):
        ids, offsets = column.flatten().fill_null(-1).to_numpy(), lengths_to_offsets(
            column.value_lengths().fill_null(0)
        )
    else:
        packed = TextBuffer.of(column)
        ids, offsets = packed.data.view("<u4"), packed.offsets // 4
    is_unknown = (ids < 0) | (ids >= len(vocabulary.tokens))
    token_bytes = TextBuffer.of(vocabulary.tokens.take(pa.array(ids, mask=is_unknown)))
    return [
        text.decode(errors="replace")
        for text in TextBuffer(token_bytes.data, token_bytes.offsets[offsets])
    ]


def _encode(texts: TextBuffer, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all texts and the token count of each text."""
    starts = _word_starts(texts, vocabulary)
    words = (
        TextBuffer(texts.data, np.append(starts, len(texts.data)))
        .to_arrow()
        .dictionary_encode()
    )
    unique_words = TextBuffer.of(words.dictionary)

    # A word never has more tokens than bytes, so its ids can be stored at its byte offsets.
    token_buffer = np.full(len(unique_words.data), -1, np.int32)
    lengths = unique_words.lengths
    for content, token_id in vocabulary.added.items():
        if (word_index := words.dictionary.index(content).as_py()) >= 0:
            token_buffer[unique_words.offsets[word_index]], lengths[word_index] = (
                token_id,
                0,
            )
    byte_ids = vocabulary.byte_ids[unique_words.data]
    _merge_short_words(
        byte_ids, unique_words.offsets[:-1], lengths, vocabulary, token_buffer
    )
    for word_index in np.flatnonzero(lengths > SHORT_WORD_BYTES):
        span = slice(*unique_words.offsets[word_index : word_index + 2])
        token_buffer[span] = _merge_long_word(byte_ids[span].tolist(), vocabulary)

    token_positions = np.flatnonzero(token_buffer >= 0)
    counts = unique_words.count(token_positions)
    word_indices = words.indices.to_numpy()
    ids = token_buffer[token_positions][
        concat_ranges(lengths_to_offsets(counts)[word_indices], counts[word_indices])
    ]
    return ids, np.diff(
        lengths_to_offsets(counts[word_indices])[np.searchsorted(starts, texts.offsets)]
    )


def _merge_short_words(
    byte_ids: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    vocabulary: Vocabulary,
    token_buffer: np.ndarray,
) -> None:
    """Apply BPE merges to the short words and write their token ids to `token_buffer` in place.

    Each step shortens every row by one token, so a word is added once the matrix has shrunk to the word's length.
    Rows are padded at both ends with a sentinel id that never merges, so every token has two neighbours.
    """
    max_width = int(min(lengths.max(initial=0), SHORT_WORD_BYTES))
    offsets = np.empty(0, np.int64)
    tokens = np.empty((0, max_width + 2), np.int32)
    ranks = np.empty((0, max_width + 1), np.int32)
    for width in range(max_width, 0, -1):
        new_offsets = starts[lengths == width]
        new_tokens = np.full(
            (len(new_offsets), width + 2), len(vocabulary.tokens), np.int32
        )
        new_tokens[:, 1:-1] = byte_ids[new_offsets[:, None] + np.arange(width)]
        offsets = np.concatenate([offsets, new_offsets])
        tokens = np.concatenate([tokens, new_tokens])
        ranks = np.concatenate(
            [ranks, vocabulary.ranks(new_tokens[:, :-1], new_tokens[:, 1:])]
        )

        merge_pos = ranks.argmin(axis=1)
        min_ranks = ranks[np.arange(len(merge_pos)), merge_pos]
        can_merge = min_ranks < len(vocabulary.pairs)
        token_buffer[offsets[~can_merge, None] + np.arange(width)] = tokens[
            ~can_merge, 1:-1
        ]

        offsets = offsets[can_merge]
        tokens = tokens[can_merge]
        ranks = ranks[can_merge]
        merge_pos = merge_pos[can_merge]
        before_merge = np.arange(width + 1) < merge_pos[:, None]
        tokens = np.where(before_merge, tokens[:, :-1], tokens[:, 1:])
        ranks = np.where(before_merge[:, :-1], ranks[:, :-1], ranks[:, 1:])
        rows = np.arange(len(merge_pos))
        merged_ids = vocabulary.merged_ids[min_ranks[can_merge]]
        tokens[rows, merge_pos] = merged_ids
        ranks[rows, merge_pos - 1] = vocabulary.ranks(
            tokens[rows, merge_pos - 1], merged_ids
        )
        ranks[rows, merge_pos] = vocabulary.ranks(
            merged_ids, tokens[rows, merge_pos + 1]
        )


def _merge_long_word(tokens: list[int], vocabulary: Vocabulary) -> list[int]:
    """Apply BPE merges using a heap and return the word's token ids, with -1 at positions removed by a merge."""
    size, heap = len(tokens), []
    prev_index = list(range(-1, size))
    next_index = list(range(1, size + 1))

    def push_pair(left: int, right: int) -> None:
        if (
            left >= 0
            and right < size
            and (pair := tokens[left] << 32 | tokens[right]) in vocabulary.pairs
        ):
            heapq.heappush(heap, (vocabulary.pairs.get_loc(pair), left, right, pair))

    for left in range(size - 1):
        push_pair(left, left + 1)
    while heap:
        rank, left, right, pair = heapq.heappop(heap)
        if tokens[left] << 32 | tokens[right] == pair:
            tokens[left], tokens[right] = int(vocabulary.merged_ids[rank]), -1
            next_index[left], prev_index[next_index[right]] = next_index[right], left
            push_pair(prev_index[left], left)
            push_pair(left, next_index[left])
    return tokens


def _word_starts(texts: TextBuffer, vocabulary: Vocabulary) -> np.ndarray:
    """Pre-tokenize the texts and return the byte offset at which each word starts.

    Each added token is one word. The text between added tokens is split into matches of
    `'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+`.
    """
    byte_offsets = np.flatnonzero(texts.data & 0xC0 != 0x80)
    code_points = np.frombuffer(
        texts.data.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    added_spans = np.searchsorted(byte_offsets, _added_token_spans(texts, vocabulary))
    is_boundary = np.zeros(len(code_points) + 1, bool)
    is_boundary[np.searchsorted(byte_offsets, texts.offsets)] = is_boundary[
        added_spans
    ] = True

    classes = vocabulary.classes[code_points]
    is_start = np.append(run_start_mask(classes), True)
    # Split off the last whitespace character before a word. If it is a plain space, it becomes the word's prefix.
    last_space = np.flatnonzero(
        (classes[:-1] == _SPACE) & is_start[1:-1] & ~is_boundary[1:-1]
    )
    is_start[last_space] = True
    is_start[last_space[code_points[last_space] == ord(" ")] + 1] = False
    is_start |= is_boundary

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, char in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(char)]
        is_start[matches + 1], is_start[matches + len(suffix) + 1] = False, True
    is_start[
        concat_ranges(added_spans[:, 0] + 1, added_spans[:, 1] - added_spans[:, 0] - 1)
    ] = False
    return byte_offsets[is_start[:-1]]


def _added_token_spans(texts: TextBuffer, vocabulary: Vocabulary) -> np.ndarray:
    pattern = re.compile(
        b"|".join(map(re.escape, sorted(vocabulary.added, key=len, reverse=True)))
        or b"(?!)"
    )
    data = texts.data.tobytes()
    offsets = texts.offsets.tolist()
    spans = [
        match.span()
        for start, end in zip(offsets, offsets[1:])
        for match in pattern.finditer(data, start, end)
    ]
    return np.array(spans, np.int64).reshape(-1, 2)


@cache
def _character_classes() -> np.ndarray:
    """Classify every code point using the Unicode version of `tokenizers`, which the vocabulary files target."""
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\P{L}+"),
        (_NUMBER, r"\P{N}+"),
        (_SPACE, r"\S+"),
    ):
        classes[
            list(
                map(
                    ord,
                    normalizers.Replace(Regex(pattern), "").normalize_str(all_chars),
                )
            )
        ] = char_class
    return classes


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its character in a vocabulary file: itself if visible, else a code point from U+0100 up."""
    substitutes = iter(range(0x100, 0x200))
    return [
        chr(byte if chr(byte).isprintable() and byte != ord(" ") else next(substitutes))
        for byte in range(256)
    ]


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "only plain byte-level BPE is supported: no normalizer, prefix space, affixes or dropout"
        )
