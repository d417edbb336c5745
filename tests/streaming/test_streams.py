"""Test streaming jobs with incremental input, mid-batch failures and restarts."""

import shutil
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallyloom.plans.feedback import queries, star
from tallyloom.plans.feedback.posts import POSTS
from tallyloom.plans.reviews.documents import PAYLOADS
from tallyloom.plans.roster import edit_log
from tallyloom.plans.roster.tables import EDITS, ROSTER
from tallyloom.sources.warehouse import Warehouse
from tallyloom.streaming import feedback, reviews, roster
from tallyloom.streaming.batches import StreamMismatchError
from tests import replay
from tests.samples import make_fetch, make_timestamp, make_post, make_review
from tests.support import data_folder, rows


@pytest.fixture
def deliver(spark, table, warehouse, tmp_path, stop_before_append):
    """Return a function that appends rows to a source table and runs a stream to completion.

    If `stop_at` names a table, the stream fails just before appending to it and is then restarted.
    """

    def append_and_process(source, start_stream, *new_rows, stop_at=None):
        def run_stream():
            start_stream(
                source.stream(spark, str(tmp_path)), warehouse
            ).awaitTermination()

        table(source.schema, *new_rows).write.mode("append").parquet(
            str(tmp_path / f"{source.name}.parquet")
        )
        if stop_at:
            stop_before_append(stop_at)
            with pytest.raises(StreamingQueryException, match="stopped before"):
                run_stream()
        run_stream()

    return append_and_process


@pytest.mark.parametrize("stop_at", ["d_period", star.FACT])
def test_incremental_star_load_preserves_surrogate_keys(deliver, warehouse, stop_at):
    deliver(
        POSTS,
        feedback.start_star_load,
        make_post(1, "9월"),
        make_post(2, None, flag="?"),
    )
    deliver(
        POSTS,
        feedback.start_star_load,
        make_post(3, "10월", region="해외"),
        make_post(4, "9월", flag="긍정"),
        stop_at=stop_at,
    )
    assert rows(warehouse.read("d_period")) == [(1, "9월"), (2, "10월")]
    assert rows(
        warehouse.read(star.FACT), "row_no", "period_id", "region_id", "sentiment_id"
    ) == [
        (1, 1, 1, 1),
        (2, None, 1, None),
        (3, 2, 2, 1),
        (4, 1, 1, 0),
    ]


def test_stream_rejects_batch_loaded_star_schema(deliver, warehouse, table):
    star.load_star(table(POSTS.schema, make_post(1, "9월")), warehouse)
    with pytest.raises(ValueError, match="has the columns"):
        deliver(POSTS, feedback.start_star_load, make_post(2, "10월"))
    assert rows(warehouse.read("d_period")) == [(1, "9월")]


def test_streamed_star_schema_matches_source_posts(spark):
    data_dir = data_folder("sf0.01")
    loaded_df = queries.feedback_stream_star(spark, data_dir)
    name_columns = [f"{role}_name" for role in star.LABEL_COLUMNS]
    assert rows(loaded_df, "row_no", *name_columns) == rows(
        POSTS.read(spark, data_dir), "row_no", *star.LABEL_COLUMNS.values()
    )


def test_late_posts_are_counted_exactly_once(deliver, warehouse):
    start_stream = feedback.start_negative_rates
    deliver(
        POSTS,
        start_stream,
        make_post(1, "1월"),
        make_post(2, "9월", flag=None),
        make_post(3, region=None),
    )
    assert rows(feedback.negative_rates(warehouse), "negative_pct") == [
        (100.0,),
        (None,),
    ]
    deliver(
        POSTS, start_stream, make_post(4, "1월", flag="0"), stop_at="negative_rates"
    )
    assert rows(feedback.negative_rates(warehouse)) == [
        ("1월", "국내", 2, 2, 1, 50.0),
        ("9월", "국내", 1, 0, 0, None),
    ]


@pytest.mark.parametrize("stop_at", ["reviews", "fetch_log"])
def test_each_fetch_is_ingested_exactly_once(deliver, warehouse, stop_at):
    valid_fetch = make_fetch(1, 7, 0, make_review(1), make_review(2, up=False))
    malformed_fetch = (2, 7, make_timestamp(0), "<html>")
    deliver(PAYLOADS, reviews.start_ingest, valid_fetch, valid_fetch, malformed_fetch)
    deliver(
        PAYLOADS,
        reviews.start_ingest,
        valid_fetch,
        malformed_fetch,
        make_fetch(3, 8, 1),
        make_fetch(4, 7, 2, make_review(1)),
        stop_at=stop_at,
    )
    assert rows(reviews.read_ingested_fetches(warehouse)) == [
        (1, 7, "ok", 2, 1),
        (2, 7, "invalid", 0, 0),
        (3, 8, "empty", 0, 0),
        (4, 7, "ok", 1, 1),
    ]
    assert rows(warehouse.read("rejected_payloads")) == [malformed_fetch]


@pytest.mark.parametrize("lost", ["_streams", "fetch_log"])
def test_stream_rejects_partially_restored_warehouse(
    spark, deliver, warehouse, tmp_path, lost
):
    deliver(PAYLOADS, reviews.start_ingest, make_fetch(1, 7, 0, make_review(1)))
    restored_dir = tmp_path / "restored"
    shutil.copytree(
        Path(warehouse.location.removeprefix("file:")),
        restored_dir,
        ignore=shutil.ignore_patterns(lost),
    )
    with pytest.raises(StreamMismatchError):
        reviews.start_ingest(
            PAYLOADS.stream(spark, str(tmp_path)), Warehouse(spark, str(restored_dir))
        )


def test_compaction_does_not_drop_or_duplicate_rows(deliver, warehouse, monkeypatch):
    monkeypatch.setattr(
        Warehouse, "is_fragmented", lambda self, name, *_: self.count_appends(name) > 0
    )
    deliver(PAYLOADS, reviews.start_ingest, make_fetch(1, 7, 0, make_review(1)))
    deliver(
        PAYLOADS,
        reviews.start_ingest,
        make_fetch(1, 7, 0, make_review(1)),
        make_fetch(2, 7, 1, make_review(2)),
        stop_at="fetch_log",
    )
    assert rows(
        reviews.read_ingested_fetches(warehouse), "fetch_id", "stored_reviews"
    ) == [(1, 1), (2, 1)]
    assert (
        warehouse.count_appends("reviews") + warehouse.count_appends("fetch_log") == 1
    )


@pytest.mark.parametrize("stop_at", ["daily_votes", "counted_reviews"])
def test_daily_counts_reflect_updated_votes_and_dates(deliver, warehouse, stop_at):
    day_seconds = 86_400
    start_stream = reviews.start_daily_votes
    deliver(
        PAYLOADS,
        start_stream,
        make_fetch(
            1,
            7,
            5,
            make_review(1),
            make_review(2, created=day_seconds),
            make_review(3),
            make_review(4, up=None),
        ),
    )
    updated_fetch = make_fetch(
        2,
        7,
        6,
        make_review(1, up=False),
        make_review(2, created=2 * day_seconds),
        make_review(3, created=None),
        make_review(None),
    )
    deliver(PAYLOADS, start_stream, updated_fetch, updated_fetch, stop_at=stop_at)
    deliver(
        PAYLOADS,
        start_stream,
        make_fetch(
            3, 7, 1, make_review(1), make_review(2, created=day_seconds), make_review(5)
        ),
    )
    counts = rows(reviews.daily_votes(warehouse).read())
    assert counts == [(7, date(1970, 1, 1), 3, 1, 1), (7, date(1970, 1, 3), 1, 1, 0)]


def test_out_of_order_edits_match_sequential_replay(deliver, table, warehouse):
    edits = replay.generate_random_edits(seed=6)
    edit_log.initialize_roster(table(ROSTER.schema, *replay.ROSTER_ROWS), warehouse)
    for offset, stop_at in ((0, None), (70, "roster"), (140, "rejected_edits")):
        deliver(
            EDITS, roster.start_edits, *edits[offset : offset + 70], stop_at=stop_at
        )
        assert rows(
            edit_log.read_current_roster(warehouse), *replay.COLUMNS
        ) == replay.replay_edits(edits[: offset + 70])
    assert rows(
        edit_log.rejected_edits(warehouse).read(), "edit_id"
    ) == replay.find_invalid_edits(edits)
