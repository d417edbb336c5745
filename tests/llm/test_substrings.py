import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyloom.llm import queries, substrings, suffix_array
from tallyloom.llm.substrings import remove_repeated_substrings
from tests.llm.plain import EDGE_CASE_TEXTS
from tests.support import data_folder, rows


def brute_force(texts: dict, length: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                mask[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        spans = [match.span() for match in re.finditer(b"\1+", mask)]
        results.append(
            (
                doc_id,
                len(data),
                sum(mask),
                spans,
                bytes(b for b, removed in zip(data, mask) if not removed),
            )
        )
    return results


@settings(deadline=None)
@given(
    st.text("ab", min_size=1, max_size=9),
    st.lists(st.text("ab", max_size=3), max_size=60),
)
def test_suffixes_are_sorted_to_requested_depth(filler, parts):
    data = (filler * 4).join(parts).encode() + b"a"
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(suffix_array, "_SLAB_SUFFIXES", 16)
        order = suffix_array.sort_suffixes(np.frombuffer(data, np.uint8), 100)
    assert [data[start : start + 100] for start in order] == sorted(
        data[i : i + 100] for i in range(len(data))
    )


@pytest.mark.parametrize("length", [8, 21, 100])
def test_synthetic_duplicates_match_brute_force(documents, monkeypatch, length):
    monkeypatch.setattr(substrings, "CROWDED_FRAGMENTS", 20)
    rng = random.Random(length)

    def random_text(size, alphabet="abcdefgh é"):
        return "".join(rng.choices(alphabet, k=size))

    passages = [
        random_text(size, "ijklmnop")
        for size in (length - 1, length, length + 1, 60, 700)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            random_text(rng.randrange(150))
            + rng.choice(passages)
            + random_text(rng.randrange(150))
            for _ in range(300)
        ),
        *(random_text(period) * (2 + 150 // period) for period in range(1, 130)),
        *(letter * (length + extra) for extra, letter in enumerate("ABC")),
        passages[4][:50],
        passages[4][50:100],
        random_text(5_000, "01"),
        random_text(600_000) + passages[4],
    ]
    texts = dict(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))
    assert rows(
        remove_repeated_substrings(documents(*texts.items()), length=length)
    ) == brute_force(texts, length)


def test_substring_dedup_query_matches_brute_force(spark, sample_texts):
    expected = [
        (doc_id, n_bytes, n_removed, len(spans), hashlib.sha256(kept_bytes).hexdigest())
        for doc_id, n_bytes, n_removed, spans, kept_bytes in brute_force(
            sample_texts, 100
        )
    ]
    assert rows(queries.substring_dedup(spark, data_folder("sf0.001"))) == expected


def test_handles_duplicate_and_null_ids_and_empty_input(documents):
    docs_df = documents(
        (1, "abcdefgh"),
        (1, "abcdefgh"),
        (2, "a"),
        (2, "abcdefgh!"),
        (2, None),
        (None, "abcdefgh"),
    )
    actual = rows(remove_repeated_substrings(docs_df, length=8), "doc_id", "kept_bytes")
    assert actual == [(1, b"abcdefgh"), (2, b"!"), (None, b"abcdefgh")]
    assert remove_repeated_substrings(documents()).count() == 0
