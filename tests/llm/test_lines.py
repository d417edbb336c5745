import random
from collections import Counter

import pytest

from tallyloom.llm import queries
from tallyloom.llm.lines import remove_repeated_lines, select_fingerprints
from tests.llm.plain import EDGE_CASE_TEXTS
from tests.support import data_folder, rows


def brute_force(
    texts: dict, min_lines: int, min_bytes: int, min_documents: int
) -> list[tuple]:
    """Deduplicate lines by tracking every run of consecutive non-blank lines, of any length."""
    seen, results = set(), []
    doc_freq = Counter()
    for text in filter(None, texts.values()):
        doc_freq.update({(line.encode().strip(),) for line in text.split("\n")})
    for doc_id, text in sorted(texts.items()):
        lines, removed = (text or "").split("\n"), set()
        nonblank_indices = [
            index for index, line in enumerate(lines) if line.encode().strip()
        ]
        for start in range(len(nonblank_indices)):
            for end in range(start + 1, len(nonblank_indices) + 1):
                run = tuple(
                    lines[index].encode().strip()
                    for index in nonblank_indices[start:end]
                )
                long_enough = len(run) >= min_lines or sum(map(len, run)) >= min_bytes
                if run in seen and (long_enough or doc_freq[run] >= min_documents):
                    removed.update(nonblank_indices[start:end])
                seen.add(run)
        deduped_text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed
        )
        results.append((doc_id, text and deduped_text, sorted(removed)))
    return results


@pytest.mark.parametrize(
    "min_lines, min_bytes", [(1, 100), (2, 100), (3, 12), (5, 1_000)]
)
def test_synthetic_runs_match_brute_force(documents, salting, min_lines, min_bytes):
    rng = random.Random(min_lines)
    lines = [
        "",
        "  ",
        "a",
        " a\r",
        "b",
        "cc",
        "ééé",
        "seven b",
        "a line of some length",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "x\n" * 40,
        *("\n".join(rng.choices(lines, k=rng.randrange(14))) for _ in range(150)),
    ]
    texts = dict(zip(rng.sample(range(-999, 999), len(texts)), texts))
    # min_documents exceeds the corpus size, so winnowing alone must detect every duplicate run.
    thresholds = {
        "min_lines": min_lines,
        "min_bytes": min_bytes,
        "min_documents": len(texts) + 1,
    }
    result_df = remove_repeated_lines(documents(*texts.items()), **thresholds)
    assert rows(result_df, "doc_id", "text", "removed_lines") == brute_force(
        texts, **thresholds
    )
    assert "owner" in result_df.columns


@pytest.mark.parametrize("min_documents", [2, 4])
def test_synthetic_short_lines_match_brute_force(documents, salting, min_documents):
    rng = random.Random(min_documents)
    lines = [
        *["", "a", " a\r", "ééé", "eleven byte", "twelve bytes"] * 30,
        *map(str, range(300)),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("\n".join(rng.choices(lines, k=rng.randrange(14))) for _ in range(150)),
    ]
    texts = dict(zip(rng.sample(range(-999, 999), len(texts)), texts))
    result_df = remove_repeated_lines(
        documents(*texts.items()), min_bytes=12, min_documents=min_documents
    )
    assert rows(result_df, "doc_id", "text", "removed_lines") == brute_force(
        texts, 2, 12, min_documents
    )


@pytest.mark.parametrize("copies", [2, 50])
def test_keeps_short_footer_only_in_first_document(documents, copies):
    # The pages and footer are synthetic.
    pages = [
        (doc_id, f"Page {doc_id}\nThanks for reading.") for doc_id in range(copies)
    ]
    actual = rows(remove_repeated_lines(documents(*pages)), "doc_id", "text")
    assert actual == [
        pages[0],
        *((doc_id, f"Page {doc_id}") for doc_id in range(1, copies)),
    ]


def test_removes_duplicate_pair_but_keeps_single_short_line_within_document(documents):
    docs_df = documents((1, "a\nb\nc\na\nb\nd\nc"), (None, "c"))
    assert rows(remove_repeated_lines(docs_df), "doc_id", "text") == [
        (1, "a\nb\nc\nd\nc"),
        (None, "c"),
    ]


def test_line_dedup_query_matches_brute_force(spark, sample_texts):
    actual = rows(
        queries.line_dedup(spark, data_folder("sf0.001")),
        "doc_id",
        "text",
        "removed_lines",
    )
    assert actual == brute_force(sample_texts, 2, 100, 2)


def test_winnowing_density_is_one_third_for_window_size_five(documents):
    text = "\n".join(map(str, range(6_000)))
    assert select_fingerprints(documents((1, text)), 5, 1_000).count() == pytest.approx(
        2_000, rel=0.1
    )


def test_handles_long_texts_duplicate_and_null_ids_and_empty_input(documents):
    text = "\n".join(map(str, range(30_000)))
    docs_df = documents(
        (1, text), (1, text), (2, f"new\n{text}\nend"), (2, None), (None, text)
    )
    assert rows(remove_repeated_lines(docs_df), "doc_id", "text") == [
        (1, text),
        (2, "new\nend"),
        (None, text),
    ]
    assert remove_repeated_lines(documents()).count() == 0
