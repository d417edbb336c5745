"""The stored jobs as commands. `--data` is a folder of input tables, and `--target` is where results are kept."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from contextlib import ExitStack

from pyspark.sql import SparkSession

from tallyloom.plans.catalog import loading
from tallyloom.plans.catalog import reports as catalog_reports
from tallyloom.plans.catalog.feeds import (
    ADDITIONS,
    CATALOG,
    USAGE,
    ingest_feed_workbooks,
)
from tallyloom.plans.catalog.schema import GameStar
from tallyloom.plans.feedback import labelling, star
from tallyloom.plans.feedback import reports as feedback_reports
from tallyloom.plans.feedback.posts import (
    FOCUS_PERIOD,
    OFFICIAL_FORUM,
    POSTS,
    clean_posts,
)
from tallyloom.plans.reviews import collection
from tallyloom.plans.reviews.documents import PAYLOADS
from tallyloom.plans.roster import corrections, edit_log, files
from tallyloom.plans.roster.tables import EDITS, ROSTER, SCHOOL_RENAMES
from tallyloom.runtime import build_session, clone_session, staged
from tallyloom.sources.catalog_tables import open_database
from tallyloom.sources.warehouse import Warehouse
from tallyloom.streaming.feedback import start_negative_rates, start_star_load
from tallyloom.streaming.reviews import start_daily_votes, start_ingest
from tallyloom.streaming.roster import start_edits

STREAMS = {
    "feedback-star": (POSTS, start_star_load),
    "negative-rates": (POSTS, start_negative_rates),
    "review-ingest": (PAYLOADS, start_ingest),
    "daily-votes": (PAYLOADS, start_daily_votes),
    "roster-edits": (EDITS, start_edits),
}


def feedback_load(spark: SparkSession, args: Namespace) -> None:
    """Load the feedback star from the sheet of posts."""
    posts = POSTS.read(spark, args.data)
    with ExitStack() as working_files:
        if args.clean:
            posts = working_files.enter_context(staged(clean_posts(posts)))
        if args.label:
            posts = working_files.enter_context(
                staged(labelling.fill_missing_sentiment(posts))
            )
        star.load_star(posts, Warehouse(spark, args.target))


def feedback_learn(spark: SparkSession, args: Namespace) -> None:
    """Learn sentiment from the hand-labelled posts and store the model."""
    labelling.train_and_save_sentiment_model(
        POSTS.read(spark, args.data), Warehouse(spark, args.target)
    )


def feedback_label(spark: SparkSession, args: Namespace) -> None:
    """Label the posts of a folder of workbooks with a stored model."""
    labelling.label_workbooks(
        Warehouse(spark, args.model), args.folder, Warehouse(spark, args.target)
    )


def feedback_workbooks(spark: SparkSession, args: Namespace) -> None:
    """Load the feedback star from a folder of workbooks."""
    star.load_star_from_workbooks(args.folder, Warehouse(spark, args.target))


def feedback_declare(spark: SparkSession, args: Namespace) -> None:
    """Choose the database in which a loaded feedback star and its views appear."""
    star.register_star(Warehouse(spark, args.target), args.database)


def feedback_report(spark: SparkSession, args: Namespace) -> None:
    """Write the seven reports of a loaded feedback star."""
    feedback_reports.write_reports(
        Warehouse(spark, args.target), source=args.source, period=args.period
    )


def feedback_sql(spark: SparkSession, args: Namespace) -> None:
    """Store the answer to SQL over the feedback star and its views as a table."""
    reader = clone_session(spark, {})
    reader.catalog.setCurrentDatabase(open_database(reader, args.target))
    Warehouse(reader, args.target).replace(args.into, reader.sql(args.sql)).show(
        truncate=False
    )


def catalog_reset(spark: SparkSession, args: Namespace) -> None:
    """Start the five tables of the game star afresh."""
    GameStar(spark, args.target, args.database).reset()


def catalog_load(spark: SparkSession, args: Namespace) -> None:
    """Load the game star from the catalog and usage feeds."""
    feeds = CATALOG.read(spark, args.data), USAGE.read(spark, args.data)
    loading.load_star(*feeds, GameStar(spark, args.target, args.database))


def catalog_workbooks(spark: SparkSession, args: Namespace) -> None:
    """Load the game star from two folders of workbooks."""
    games = GameStar(spark, args.target, args.database)
    catalog = ingest_feed_workbooks(args.catalog, CATALOG, games.warehouse)
    loading.load_star(
        catalog, ingest_feed_workbooks(args.usage, USAGE, games.warehouse), games
    )


def catalog_append(spark: SparkSession, args: Namespace) -> None:
    """Append a later catalog delivery to the game star."""
    feeds = ADDITIONS.read(spark, args.data), USAGE.read(spark, args.data)
    loading.append_delivery(
        *feeds, GameStar(spark, args.target, args.database), load_no=args.load_no
    )


def catalog_report(spark: SparkSession, args: Namespace) -> None:
    """Write the six reports of a loaded game star."""
    catalog_reports.write_reports(GameStar(spark, args.target), args.index).show(
        truncate=False
    )


def review_store(spark: SparkSession, args: Namespace) -> None:
    """Store one row per fetched review."""
    collection.store_reviews(
        PAYLOADS.read(spark, args.data), Warehouse(spark, args.target)
    )


def review_merge(spark: SparkSession, args: Namespace) -> None:
    """Merge a delivery of fetches into the table of latest reviews."""
    collection.merge_delivery(
        PAYLOADS.read(spark, args.data), Warehouse(spark, args.target)
    )


def review_export(spark: SparkSession, args: Namespace) -> None:
    """Export all fetched reviews as workbooks."""
    collection.export_reviews(
        PAYLOADS.read(spark, args.data), f"{args.target}/review_workbooks"
    )


def roster_ingest(spark: SparkSession, args: Namespace) -> None:
    """Read a folder of roster text files into one table."""
    files.ingest_files(args.folder, Warehouse(spark, args.target))


def roster_store(spark: SparkSession, args: Namespace) -> None:
    """Store the roster, ready for edits."""
    edit_log.initialize_roster(
        ROSTER.read(spark, args.data), Warehouse(spark, args.target)
    )


def roster_merge(spark: SparkSession, args: Namespace) -> None:
    """Merge a log of edits into the stored roster."""
    edit_log.merge_edits(EDITS.read(spark, args.data), Warehouse(spark, args.target))


def roster_correct(spark: SparkSession, args: Namespace) -> None:
    """Store the corrected roster with totals and outcomes."""
    results = corrections.correct_roster(
        ROSTER.read(spark, args.data), SCHOOL_RENAMES.read(spark, args.data)
    )
    Warehouse(spark, args.target).replace("roster_results", results)


def roster_export(spark: SparkSession, args: Namespace) -> None:
    """Export the roster as text, or as a workbook per school."""
    if args.format == "xlsx":
        files.export_school_workbooks(
            ROSTER.read(spark, args.data), f"{args.target}/xlsx"
        )
    else:
        files.export_text(ROSTER.read(spark, args.data), args.target, args.format)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run one of the streams, resuming where it stopped."""
    source, start = STREAMS[args.name]
    start(
        source.stream(spark, args.data), Warehouse(spark, args.target), every=args.every
    ).awaitTermination()


def build_parser() -> ArgumentParser:
    """The command line; each command's function is in the parsed `job`."""
    parser = ArgumentParser(prog="tallyloom", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        job: Callable[[SparkSession, Namespace], None], *inputs: str
    ) -> ArgumentParser:
        added = commands.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        for option in (*inputs, "--target"):
            added.add_argument(option, required=True)
        added.set_defaults(job=job)
        return added

    posts = command(feedback_load, "--data")
    posts.add_argument(
        "--clean",
        action="store_true",
        help="tidy the text and drop repeated posts first",
    )
    posts.add_argument(
        "--label",
        action="store_true",
        help="predict the sentiment of unlabelled posts first",
    )
    command(feedback_learn, "--data")
    command(feedback_label, "--model", "--folder")
    command(feedback_sql, "--sql", "--into")
    command(feedback_workbooks, "--folder")
    command(feedback_declare, "--database")
    report = command(feedback_report)
    report.add_argument(
        "--source", default=OFFICIAL_FORUM, help="the site of the market matrix"
    )
    report.add_argument(
        "--period", default=FOCUS_PERIOD, help="the period of the complaint breakdown"
    )

    reset = command(catalog_reset)
    load = command(catalog_load, "--data")
    append = command(catalog_append, "--data")
    for loader in (
        reset,
        load,
        append,
        command(catalog_workbooks, "--catalog", "--usage"),
    ):
        loader.add_argument(
            "--database", help="where the tables appear in Spark's catalog"
        )
    append.add_argument(
        "--load-no", type=int, required=True, help="the delivery's number, from 2"
    )
    command(catalog_report).add_argument(
        "--index", help="SQL over price, avg_playtime and positive_rate"
    )

    for job in (
        review_store,
        review_merge,
        review_export,
        roster_store,
        roster_merge,
        roster_correct,
    ):
        command(job, "--data")
    command(roster_ingest, "--folder")
    command(roster_export, "--data").add_argument(
        "--format", choices=[*files.TEXT_FORMATS, "xlsx"], default="csv"
    )

    streaming = command(stream, "--data")
    streaming.add_argument("name", choices=STREAMS)
    streaming.add_argument(
        "--every", help='keep running at an interval such as "1 minute"'
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("tallyloom").setLevel(logging.INFO)
    args.job(SparkSession.getActiveSession() or build_session(), args)
