from pyspark import TaskContext

from tallyloom.operators import apply
from tests.support import collect_column, rows


def test_apply_scalar_passes_none_and_exact_integers(table):
    df = table("x bigint", (2**62 + 1,), (None,), (4,), (4,)).coalesce(1)
    result_df = df.select(apply.apply_scalar("x", repr, "string").alias("y"))
    assert collect_column(result_df, "y") == [str(2**62 + 1), "None", "4", "4"]


def test_apply_scalar_accepts_array_columns(table):
    df = table("x array<int>", ([1, 2],), ([],))
    assert collect_column(
        df.select(apply.apply_scalar("x", sum, "int").alias("y")), "y"
    ) == [3, 0]


def test_apply_multi_output_unpacks_tuple_into_columns(table):
    result_df = apply.apply_multi_output(
        table("x int", (7,), (None,)), "x", lambda x: x and divmod(x, 2), "q int, r int"
    )
    assert result_df.columns == ["x", "q", "r"] and rows(result_df) == [
        (7, 3, 1),
        (None, None, None),
    ]


def test_expand_by_key_returns_one_page_per_key_despite_task_retries(
    table, monkeypatch
):
    monkeypatch.setattr(apply, "OUTPUT_BATCH_ROWS", 1)

    def flaky_fetch(key, page_size):
        for index in range(key):
            if index == 1 and TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("made-up outage")
            yield (f"{key}/{page_size}",)

    keys_df = table("k int", (0,), (2,), (2,), (9,), (None,))
    pages_df = apply.expand_by_key(
        keys_df, "k", flaky_fetch, "text string", page_size=3
    )
    assert rows(pages_df) == [
        (2, 0, "2/3"),
        (2, 1, "2/3"),
        (9, 0, "9/3"),
        (9, 1, "9/3"),
        (9, 2, "9/3"),
    ]
