import hashlib
import os
import random
import sys

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyloom.llm import queries
from tallyloom.llm.bpe import Vocabulary, decode_tokens, encode_texts
from tests.llm.plain import EDGE_CASE_TEXTS
from tests.support import data_folder, get_physical_plan, rows


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(queries.VOCABULARY_FILE)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE)
    )


def test_edge_case_texts_match_reference_tokenizer_and_round_trip(
    documents, vocabulary, library
):
    rng = random.Random(0)
    fragments = [
        "'",
        "'s",
        "'ll",
        "'r",
        "e",
        "S",
        "t",
        " ",
        "  ",
        "\n",
        " ",
        "1",
        "é",
        "!",
        "<|endoftext|>",
        "<|",
    ]
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x32400, 3),
        *range(0x32400, sys.maxunicode, 997),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(3_000)),
        *(
            "".join(rng.choices("aeinrst", k=length))
            for length in (63, 64, 65, 66, 20_000)
        ),
        "".join(f"{chr(code_point)}'s" for code_point in code_points),
    ]
    actual = rows(
        decode_tokens(
            encode_texts(documents(*enumerate(texts)), vocabulary), vocabulary
        )
    )
    expected = library.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    assert actual == [
        (index, encoding.ids, texts[index] or "")
        for index, encoding in enumerate(expected)
    ]


def test_round_trip_query_digests_match_reference_tokenizer(
    spark, sample_texts, library
):
    def compute_digests(text):
        token_ids = library.encode(text, add_special_tokens=False).ids
        decoded = library.decode(token_ids, skip_special_tokens=False).encode()
        return (
            len(token_ids),
            hashlib.sha256(np.array(token_ids, "<u4")).hexdigest(),
            hashlib.sha256(decoded).hexdigest(),
        )

    actual = rows(queries.bpe_round_trip(spark, data_folder("sf0.001")))
    assert actual == [
        (doc_id, *compute_digests(text))
        for doc_id, text in sorted(sample_texts.items())
    ]


def test_decoding_invalid_utf8_and_unknown_ids_matches_reference_tokenizer(
    table, vocabulary, library
):
    sequences = [[127], [64, 158, 222, 65], [50256, 99_999, 64], []]
    encoded_df = table(
        "doc_id bigint, tokens array<int>",
        *enumerate([*sequences, None, [None, -1, 64]]),
    )
    expected = [
        library.decode(token_ids, skip_special_tokens=False) for token_ids in sequences
    ]
    assert rows(decode_tokens(encoded_df, vocabulary), "doc_id", "decoded") == list(
        enumerate([*expected, "", "a"])
    )


def test_encoding_avoids_shuffle_and_handles_duplicates_null_ids_and_empty_input(
    documents, vocabulary
):
    encoded_df = encode_texts(
        documents((1, "a"), (1, "a"), (None, "b")),
        vocabulary,
        carry=["doc_id", "tokens"],
    )
    assert rows(encoded_df) == [
        (1, [64]),
        (1, [64]),
        (None, [65]),
    ] and "Exchange" not in get_physical_plan(encoded_df)
    assert (
        decode_tokens(
            encode_texts(documents(), vocabulary, packed=True), vocabulary
        ).count()
        == 0
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load("word_bpe_49k.json")
