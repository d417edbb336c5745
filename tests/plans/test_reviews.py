from datetime import datetime
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException

from tallyloom.operators import skew
from tallyloom.plans.catalog.feeds import CATALOG
from tallyloom.plans.reviews import collection, documents, insights
from tallyloom.plans.reviews.documents import PAYLOADS
from tests.samples import make_fetch, make_catalog_row, make_timestamp, make_review
from tests.support import collect_column, get_physical_plan, rows

VALID_PAYLOAD = '{"reviews":[{"review":"a"}]}'

# Intentionally malformed payloads.
INVALID_PAYLOADS = [
    None,
    "",
    "null",
    "7",
    '"text"',
    "<html><body>busy</body></html>",
    *[VALID_PAYLOAD[:length] for length in range(1, len(VALID_PAYLOAD))],
    *[
        VALID_PAYLOAD + suffix
        for suffix in (" x", "}", "]", "]}", ",", ",{}", VALID_PAYLOAD, '],"more":[{}')
    ],
    VALID_PAYLOAD + ',{"end_of_payload":true}]}<html>',
    '{}],"documents":[' + VALID_PAYLOAD,
    f"[{VALID_PAYLOAD}]",
    VALID_PAYLOAD.replace('"', "'"),
    VALID_PAYLOAD.replace("a", "line\nbreak"),
    '{"score":NaN,"reviews":[{}]}',
]


@pytest.fixture
def landed(spark, table, tmp_path):
    """Return a helper that writes fetches to landing files and reads them back as a DataFrame."""

    def write_and_read(*fetches, files=3):
        documents.write_landing_payloads(
            table(PAYLOADS.schema, *fetches).coalesce(files), str(tmp_path / "landed")
        )
        return documents.read_landing_payloads(spark, str(tmp_path / "landed"))

    return write_and_read


def test_valid_payload_must_be_single_complete_json_object(table, warehouse):
    valid_payloads = [
        VALID_PAYLOAD,
        f"\n {VALID_PAYLOAD} ",
        "{}",
        '{"reviews":null}',
        '{"reviews":[]}',
        '{"broken":1,"documents":2}',
    ]
    fetches = [
        (fetch_id, 1, make_timestamp(0), payload)
        for fetch_id, payload in enumerate([*valid_payloads, *INVALID_PAYLOADS])
    ]
    for _ in range(2):
        stored_df = collection.store_reviews(
            table(PAYLOADS.schema, *fetches, *fetches), warehouse
        )
    assert rows(stored_df, "fetch_id", "review_text") == [(0, "a"), (1, "a")]
    assert (
        rows(warehouse.read(collection.REJECTED_PAYLOADS))
        == fetches[len(valid_payloads) :]
    )


def test_deduplication_shuffles_only_duplicate_fetches(table):
    payloads_df = table(
        PAYLOADS.schema, make_fetch(1, 7, 0), make_fetch(2, 7, 0), make_fetch(2, 7, 0)
    )
    unique_plan, _, duplicates_plan = get_physical_plan(
        documents.deduplicate_fetches(payloads_df)
    ).partition("Aggregate")
    assert "LeftAnti" in unique_plan and "Exchange hash" not in unique_plan
    assert duplicates_plan.index("Exchange hash") < duplicates_plan.index("LeftSemi")


def test_landed_payloads_are_stored_with_one_scan_and_no_shuffle(
    landed, warehouse, monkeypatch
):
    monkeypatch.setattr(
        warehouse, "replace_routed", spy := Mock(wraps=warehouse.replace_routed)
    )
    collection.store_reviews(
        landed(make_fetch(1, 7, 0), make_fetch(2, 7, 0), make_fetch(2, 7, 0)), warehouse
    )
    plan = get_physical_plan(spy.call_args.args[0])
    assert plan.count("FileScan json") == 1 and "Exchange hash" not in plan


@pytest.mark.parametrize(
    "broadcast_bytes", [skew.BROADCAST_BYTES, 0], ids=["broadcast", "shuffled"]
)
def test_landed_fetches_are_deduplicated_unless_id_is_null(
    landed, warehouse, monkeypatch, configure, broadcast_bytes
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    configure("spark.sql.files.maxPartitionBytes", 2_000)
    hot_key, nonadjacent, unique, null_id = (
        make_fetch(fetch_id, 7, 0, make_review(1), make_review(2))
        for fetch_id in (1, 2, 3, None)
    )
    null_payload = (4, None, None, None)
    no_reviews = make_fetch(5, 7, 0)
    payloads_df = landed(
        nonadjacent,
        null_id,
        null_payload,
        null_payload,
        *[hot_key] * 30,
        no_reviews,
        unique,
        no_reviews,
        null_id,
        nonadjacent,
    )
    stored_rows = rows(
        collection.store_reviews(payloads_df, warehouse), "fetch_id", "review_no"
    )
    assert stored_rows == [
        (1, 0),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, 0),
        (3, 1),
        (None, 0),
        (None, 0),
        (None, 1),
        (None, 1),
    ]
    assert rows(warehouse.read(collection.REJECTED_PAYLOADS)) == [null_payload]
    assert rows(collection.store_reviews(landed(), warehouse)) == []
    assert rows(warehouse.read(collection.REJECTED_PAYLOADS)) == []


def test_row_position_change_between_scans_fails_without_modifying_table(
    landed, warehouse, monkeypatch, configure
):
    collection.store_reviews(landed(make_fetch(99, 7, 0, make_review(1))), warehouse)
    replace_routed = warehouse.replace_routed

    def replace_with_smaller_splits(*args):
        configure("spark.sql.files.maxPartitionBytes", 2_000)
        return replace_routed(*args)

    monkeypatch.setattr(warehouse, "replace_routed", replace_with_smaller_splits)
    payloads_df = landed(
        *[make_fetch(i // 2, 7, 0, make_review(1)) for i in range(20)], files=1
    )
    with pytest.raises(PySparkException, match="changed their positions"):
        collection.store_reviews(payloads_df, warehouse)
    assert collect_column(warehouse.read(collection.REVIEWS), "fetch_id") == [99]


def test_playtime_defaults_to_zero_when_absent(table):
    authors = ["", '"author":null', '"author":{}', '"author":{"playtime_forever":null}']
    elements = [
        *[f"{{{author}}}" for author in authors],
        '{"author":{"playtime_forever":7,"nick":"x"}}',
        "null",
    ]
    payload = f'{{"reviews":[{",".join(elements)}]}}'
    flattened_df = documents.flatten_reviews(
        table(PAYLOADS.schema, (1, 1, make_timestamp(0), payload))
    )
    assert collect_column(flattened_df, "playtime") == [0, 0, 0, None, 7, 0]
    assert [row[2] for row in collection.page_from_payload(1, 200, payload)] == [
        0,
        0,
        0,
        None,
        7,
        0,
    ]


def test_landing_preserves_microseconds_and_malformed_payloads(spark, table, tmp_path):
    fetches = [
        (fetch_id, 2**40, datetime(2025, 3, 9, 2, 30, 0, 123456), payload)
        for fetch_id, payload in enumerate(INVALID_PAYLOADS)
    ]
    documents.write_landing_payloads(
        table(PAYLOADS.schema, *fetches), str(tmp_path / "landed")
    )
    assert (
        rows(documents.read_landing_payloads(spark, str(tmp_path / "landed")))
        == fetches
    )


def test_merge_keeps_latest_review_regardless_of_delivery_order(
    table, warehouse, stop_before_append
):
    newer_df = table(
        PAYLOADS.schema,
        make_fetch(
            1, 7, 5, make_review(1, text="draft"), make_review(1, up=None, text="final")
        ),
    )
    older_df = table(
        PAYLOADS.schema,
        make_fetch(2, 7, 1, make_review(1), make_review(2), make_review(None)),
        (3, 7, make_timestamp(9), "{"),
    )
    latest_table = collection.latest_reviews(warehouse)

    collection.merge_delivery(newer_df, warehouse)
    stop_before_append(latest_table.name)
    with pytest.raises(InterruptedError):
        collection.merge_delivery(older_df, warehouse)
    assert latest_table.read().count() == 1
    for delivery_df in (older_df, older_df, newer_df):
        collection.merge_delivery(delivery_df, warehouse)

    assert rows(latest_table.read(), "review_id", "review_text", "voted_up") == [
        (1, "final", None),
        (2, "fine", True),
    ]
    rejected_df = collection.get_rejected_reviews_table(warehouse).read()
    assert rows(rejected_df, "fetch_id", "reason") == [
        (2, "no_review_id"),
        (3, "invalid_payload"),
    ]


def test_export_splits_popular_game_across_workbooks(spark, table, tmp_path):
    popular_fetch = make_fetch(
        1, 7, 0, *[make_review(review_id, text="=😀\r\n ") for review_id in range(5)]
    )
    payloads_df = table(
        PAYLOADS.schema,
        popular_fetch,
        popular_fetch,
        make_fetch(2, 8, 0, make_review(1, None, None, None, None)),
    )
    manifest_df = collection.export_reviews(
        payloads_df, str(tmp_path / "out"), rows_per_sheet=2
    )
    assert rows(manifest_df, "workbook_no", "row_count") == [(1, 2), (2, 2), (3, 2)]
    assert rows(collection.compute_export_totals(spark, str(tmp_path / "out"))) == [
        (7, 5, 5, 25, 25, 0, 3),
        (8, 1, 0, 0, 0, None, 1),
    ]


def test_review_page_uses_latest_valid_payload(table):
    payloads_df = table(
        PAYLOADS.schema,
        make_fetch(
            1,
            7,
            1,
            make_review(1, text="a"),
            make_review(2, text="b"),
            make_review(3, text="c"),
        ),
        (2, 7, make_timestamp(2), "{"),
        make_fetch(3, 8, 1, make_review(1)),
        make_fetch(4, 8, 2),
        make_fetch(5, 99, 0, make_review(1)),
    )
    games_df = table("appid bigint", (7,), (7,), (8,), (9,), (None,))
    pages_df = collection.fetch_latest_review_pages(games_df, payloads_df, page_size=2)
    assert rows(pages_df, "appid", "review_no", "review_text") == [
        (7, 0, "a"),
        (7, 1, "b"),
    ]


def test_previous_rate_uses_preceding_calendar_month(table):
    seconds_per_day = 86_400
    reviews = [
        make_review(1, created=-1),
        make_review(2, up=False, created=0),
        make_review(3, up=None, created=60 * seconds_per_day),
    ]
    payloads_df = table(PAYLOADS.schema, make_fetch(1, 7, 0, *reviews))
    catalog_df = table(CATALOG.schema, make_catalog_row(1, 7, "A;A"))
    assert rows(insights.compute_monthly_genre_trend(payloads_df, catalog_df)) == [
        ("A", "1969-12", 1, 1.0, None),
        ("A", "1970-01", 1, 0.0, 1.0),
        ("A", "1970-03", 1, None, None),
    ]
