import pytest

from tallyloom.operators import skew
from tests.llm.plain import read_sample_rows


@pytest.fixture(scope="session")
def documents(table):
    """Return a DataFrame factory for (id, text) pairs that adds columns whose names collide with the operators' own."""
    conflicting_names = (
        "size",
        "id",
        "count",
        "tokens",
        "score",
        "kept",
        "n_words",
        "runs",
        "owner",
        "removed_lines",
        "__text",
    )
    extra_columns = [f"'x' {name}" for name in conflicting_names]
    return lambda *rows: table("doc_id bigint, text string", *rows).selectExpr(
        "*", *extra_columns
    )


@pytest.fixture(scope="session")
def sample_texts():
    """Return the texts of the small sample dataset, keyed by document id."""
    return {row["doc_id"]: row["text"] for row in read_sample_rows("documents")}


@pytest.fixture
def salting(monkeypatch):
    """Force salted joins by disabling broadcast and treating any key with a few rows as a hot key."""
    for threshold, value in {
        "BROADCAST_BYTES": 0,
        "HOT_KEY_PROBE": 1.0,
        "HOT_KEY_ROWS": 2,
    }.items():
        monkeypatch.setattr(skew, threshold, value)
