import io
import random
import unicodedata
import zipfile
from itertools import count
from string import ascii_uppercase
from xml.dom import minidom

import pytest

from tallyloom.plans.feedback import complaints, queries, reports, star, views
from tallyloom.plans.feedback.labelling import (
    fill_missing_sentiment,
    label_workbooks,
    train_and_save_sentiment_model,
)
from tallyloom.plans.feedback.posts import (
    HEADER_KEYWORDS,
    POSTS,
    SENTIMENT_CODES,
    UPLOADED_WORKBOOKS,
    clean_posts,
)
from tallyloom.plans.feedback.themes import discover_themes
from tallyloom.plans.recipes.storage import workbook_ingest
from tallyloom.sources.catalog_tables import get_database_name
from tallyloom.sources.files import land_uploads
from tallyloom.sources.warehouse import Warehouse
from tests.plans.listing import SQL
from tests.samples import HEADERS, NAN, make_post, make_workbook
from tests.support import (
    assert_matches_sql,
    collect_column,
    data_folder,
    rows,
    count_scanned_rows,
    get_shuffled_columns,
)


def test_clean_posts_deduplicates_by_url_and_is_idempotent(table):
    posts = table(
        POSTS.schema,
        make_post(5, title="later", url="u "),
        make_post(
            2, source=unicodedata.normalize("NFD", " 팬카페"), title="\u3000", url="\tu"
        ),
        make_post(3, url=" "),
        make_post(4),
    )
    cleaned = clean_posts(posts)
    assert rows(
        cleaned, "row_no", "source_label", "post_title", "post_url", "copies"
    ) == [
        (2, "팬카페", None, "u", 2),
        (3, "공식포럼", "t", None, 1),
        (4, "공식포럼", "t", None, 1),
    ]
    assert rows(clean_posts(cleaned.drop("copies")).drop("copies")) == rows(
        cleaned.drop("copies")
    )


def test_clean_posts_shuffles_once_without_per_column_row_numbers(table, configure):
    configure("spark.sql.adaptive.enabled", False)
    (shuffled,) = get_shuffled_columns(
        clean_posts(table(POSTS.schema, make_post(1, url="u"), make_post(2, url="v")))
    )
    # Expect four bigints: row number, ordering key, fallback key for posts without a URL, and duplicate count.
    assert sum(dtype.count("bigint") for _, dtype in shuffled) == 4


def test_clean_posts_keeps_first_row_intact_with_nulls_and_duplicates(table):
    null_fields = (None,) * 6
    posts = table(
        POSTS.schema,
        *[make_post(row_no, url="hot") for row_no in range(50, 10, -1)],
        (1, *null_fields, "hot"),
        *[make_post(2), make_post(3, url="twice")] * 2,
        make_post(None, title="unnumbered", url="mixed"),
        make_post(4, url="mixed"),
        make_post(None, url="alone"),
    )
    cleaned = clean_posts(posts.repartition(3))
    assert cleaned.dtypes == [*posts.dtypes, ("copies", "bigint")]
    assert rows(cleaned) == [
        (1, *null_fields, "hot", 41),
        (*make_post(2), 2),
        (*make_post(3, url="twice"), 2),
        (*make_post(4, url="mixed"), 2),
        (None, *null_fields, "alone", 1),
    ]
    assert rows(clean_posts(table(POSTS.schema))) == []


def test_load_star_accepts_source_headers_and_types_and_is_idempotent(table, warehouse):
    schema = "row_no int, " + ", ".join(
        f"`{name}` {'double' if '부정' in name else 'string'}" for name in HEADERS
    )
    sheet = table(
        schema,
        make_post(7, "9월", flag=1.0, kind=None),
        make_post(3, "10월", flag=NAN, title=None),
    )
    snapshots = []
    for _ in range(2):
        star.load_star(sheet, warehouse)
        snapshots.append(
            {name: rows(warehouse.read(name)) for name in star.STAR_TABLES}
        )
    assert snapshots[0] == snapshots[1]
    assert snapshots[0]["fact_user_feedback"] == [
        (1, 3000, 1, 1, 1, None, 1),
        (2, 3001, 2, 1, 1, 1, None),
    ]
    assert snapshots[0]["raw_post"] == [(3000, "", ""), (3001, "t", "")]
    assert snapshots[0]["d_sentiment"] == [(0, "긍정"), (1, "부정")]
    with pytest.raises(KeyError, match="region_label"):
        star.load_star(sheet.drop("지역"), warehouse)


def test_loads_workbooks_in_file_order_and_quarantines_invalid_files(
    warehouse, tmp_path
):
    folder = tmp_path / "uploads"
    folder.mkdir()
    first_file_rows = [
        ("1월", "국내", "a", "", True, "one", None, None),
        (None,) * 8,
        (None,) * 7 + ("only a note",),
    ]
    (folder / "9_first.xlsx").write_bytes(
        make_workbook([*HEADERS, "보관 기간"], *first_file_rows)
    )
    (folder / "10_second.xlsx").write_bytes(
        make_workbook(["title url", "부정", "분류", "출처 지역", "동향"], ("two", 0))
    )
    (folder / "11_no_url.xlsx").write_bytes(make_workbook(HEADERS[:-1], ("1월",)))
    (folder / "12_empty.xlsx").write_bytes(b"")
    (folder / "13_header_only.xlsx").write_bytes(make_workbook(HEADERS))
    for _ in range(2):
        star.load_star_from_workbooks(str(folder), warehouse)

    assert rows(
        warehouse.read(star.INGESTED),
        "file_id",
        "sheet_row",
        "type_label",
        "negative_flag",
    ) == [
        (9, 2, None, "true"),
        (9, 4, None, None),
        (10, 2, None, "0"),
    ]
    assert rows(warehouse.read("raw_post")) == [
        (3000, "one", ""),
        (3001, "", ""),
        (3002, "two", "two"),
    ]
    rejected = dict(rows(warehouse.read(star.REJECTED_FILES), "file_id", "reason"))
    assert rejected.keys() == {11, 12} and rejected[11] == "no header for post_url"


def parse_workbook_posts(content: bytes) -> list[tuple]:
    """Return the sheet row number and seven fields of each post in a simple workbook, parsed without tallyloom."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return []
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(member, tag):
        exists = f"xl/{member}" in archive.namelist()
        return (
            minidom.parseString(archive.read(f"xl/{member}")).getElementsByTagName(tag)
            if exists
            else []
        )

    def get_text(node):
        return getattr(node, "data", None) or "".join(map(get_text, node.childNodes))

    def get_cell_value(cell):
        lookup = {"s": shared_strings, "b": ["false", "true"]}.get(
            cell.getAttribute("t")
        )
        return lookup[int(get_text(cell))] if lookup else get_text(cell)

    shared_strings = [
        get_text(item) for item in find_elements("sharedStrings.xml", "si")
    ]
    rels = {
        rel.getAttribute("Id"): rel
        for rel in find_elements("_rels/workbook.xml.rels", "Relationship")
    }
    sheet_path = rels[
        find_elements("workbook.xml", "sheet")[0].getAttribute("r:id")
    ].getAttribute("Target")
    cells = {
        cell.getAttribute("r"): get_cell_value(cell)
        for cell in find_elements(sheet_path, "c")
    }
    matched_cols = [
        [
            col
            for col in ascii_uppercase
            if any(keyword in cells.get(f"{col}1", "") for keyword in keywords)
        ]
        for keywords in HEADER_KEYWORDS.values()
    ]
    row_nos = (
        sorted({int(cell_ref[1:]) for cell_ref in cells} - {1})
        if all(matched_cols)
        else []
    )
    return [
        (row_no, *[cells.get(f"{cols[0]}{row_no}") or None for cols in matched_cols])
        for row_no in row_nos
    ]


def test_sample_workbooks_load_into_star_schema_without_data_loss(spark):
    folder = data_folder("sf0.1")
    uploads = rows(UPLOADED_WORKBOOKS.read(spark, folder))
    posts = [
        (file_id, *fields)
        for file_id, _, content in uploads
        for fields in parse_workbook_posts(content)
    ]
    assert posts and rows(queries.feedback_workbook_ingest(spark, folder)) == posts
    assert sum(collect_column(workbook_ingest(spark, folder), "posts")) == len(posts)

    def to_ids(labels):
        return map(
            {label: i for i, label in enumerate(sorted(set(labels) - {None}), 1)}.get,
            labels,
        )

    _, _, periods, regions, sources, post_types, flags, titles, urls = zip(*posts)
    keys = (
        to_ids(periods),
        to_ids(regions),
        to_ids(sources),
        map(SENTIMENT_CODES.get, flags),
        to_ids(post_types),
    )
    texts = [[text or "" for text in field] for field in (titles, urls)]
    assert rows(queries.feedback_workbooks_to_star(spark, folder)) == list(
        zip(count(1), count(3000), *keys, *texts)
    )


def test_written_reports_match_reference_sql(spark, table, warehouse):
    folder = data_folder("sf0.001")
    reports.run_analysis(table(POSTS.schema, make_post(1, "an earlier run")), warehouse)
    reports.run_analysis(POSTS.read(spark, folder), warehouse)
    other_session = spark.newSession()
    database = get_database_name(warehouse)
    for name, (_, view) in reports.REPORTS.items():
        assert_matches_sql(warehouse.read(name), SQL[name], folder)
        assert_matches_sql(
            other_session.sql(f"SELECT * FROM {database}.{view}"),
            SQL[view.removeprefix("vw_")],
            folder,
        )


def test_reloads_are_visible_across_sessions_and_views_reopen_from_location(
    spark, table, warehouse
):
    other_session = spark.newSession()
    star.load_star(table(POSTS.schema, make_post(1, "9월")), warehouse)
    star.register_star(warehouse, "reloaded")
    assert rows(other_session.table("reloaded.vw_period_summary")) == [("9월", 1)]
    star.load_star(
        table(
            POSTS.schema,
            make_post(1, "9월"),
            make_post(2, "10월"),
            make_post(3, "10월"),
        ),
        warehouse,
    )
    assert rows(other_session.table("reloaded.vw_period_summary")) == [
        ("10월", 2),
        ("9월", 1),
    ]
    assert spark.newSession().table("reloaded.fact_user_feedback").count() == 3

    for entry in spark.catalog.listTables("reloaded"):
        if not entry.isTemporary:
            spark.sql(
                f"DROP {'VIEW' if entry.tableType == 'VIEW' else 'TABLE'} reloaded.{entry.name}"
            )
    reopened = views.read_stored_views(spark.newSession(), warehouse.location)
    assert rows(reopened["vw_period_summary"]) == [("10월", 2), ("9월", 1)]


def test_period_filter_prunes_fact_table_scan(spark, warehouse, configure, monkeypatch):
    configure("spark.sql.adaptive.enabled", False)
    monkeypatch.setattr("tallyloom.operators.numbering.SMALLEST_RANGE_ROWS", 100_000)
    other_cols = [
        f"'1' {field}" for field in HEADER_KEYWORDS if field != "period_label"
    ]
    star.load_star(
        spark.range(200_000).selectExpr(
            "id row_no", "string(id % 10) period_label", *other_cols
        ),
        warehouse,
    )
    count_df = complaints.query_negative_posts(warehouse, "0").groupBy().count()
    assert count_scanned_rows(count_df, star.FACT) <= 50_000 and rows(count_df) == [
        (20_000,)
    ]


def test_previous_share_is_zero_when_top_type_is_absent_from_prior_period(table):
    types_by_period = {"9월1일": "aab", "10월1일": "b", "11월1일": "ab"}
    posts = [
        make_post(0, period, kind=label)
        for period, labels in types_by_period.items()
        for label in labels
    ]
    top_types = complaints.get_top_complaint_types(
        views.build_counts_from_posts(table(POSTS.schema, *posts)), leaders=1
    )
    assert rows(top_types, "period_no", "type_label", "previous_share_pct") == [
        (1, "a", None),
        (2, "b", 100 / 3),
        (3, "a", 0.0),
    ]


def test_discovers_injected_theme_and_tracks_it_across_periods(table):
    rng = random.Random(4)
    openings = ["hello all", "dear team", "quick note", "once again"]
    closings = ["please fix", "so bad", "very sad", "not fun"]
    posts = []
    for row_no in range(900):
        month = row_no % 3 + 1
        post_type = rng.choice(["crash", "price", "lag", "story"])
        subject = "ice cave" if month > 1 and row_no % 2 == 0 else f"thing{row_no}"
        title = f"{rng.choice(openings)} {subject} {post_type} {rng.choice(closings)}"
        posts += [
            make_post(row_no, f"{month}월", kind=post_type, title=title),
            make_post(-row_no, flag="0", title="ice cave"),
        ]
    themes = discover_themes(table(POSTS.schema, *posts))
    assert rows(
        themes, "theme", "period_no", "posts", "share_pct", "previous_share_pct"
    ) == [
        ("ice cave", 2, 150, 50.0, 0.0),
        ("ice cave", 3, 150, 50.0, 50.0),
    ]


def test_rare_negative_term_outranks_frequent_neutral_term(table):
    mentions = (
        [("hero", "0"), ("hero", "1")] * 100
        + [("lag", "1")] * 18
        + [("lag", "0"), ("art", "0")] * 2
    )
    mentions += [(f"item{i}", flag) for i in range(30) for flag in "0011"]
    posts = [
        make_post(i, kind=None, flag=flag, title=f"a{i} {term} b{i}")
        for i, (term, flag) in enumerate(mentions)
    ]
    ranked = rows(discover_themes(table(POSTS.schema, *posts)), "rank_no", "theme")
    assert (
        ranked[0] == (1, "lag")
        and len(ranked) == 32
        and "hero" in dict(ranked).values()
    )


def test_all_sample_themes_are_ranked_by_negative_score(spark):
    themes = queries.complaint_topic_discovery(spark, data_folder("sf0.01"))
    ranks, scores = zip(*rows(themes.select("rank_no", "negative_score").distinct()))
    assert (
        len(ranks) > 100
        and ranks == tuple(range(1, len(ranks) + 1))
        and list(scores) == sorted(scores)[::-1]
    )


def test_saved_model_labels_uploads_idempotently_for_star_load(
    spark, table, warehouse, tmp_path
):
    training_posts = [
        make_post(i, flag=str(i % 2), title=["great fun", "so broken"][i % 2])
        for i in range(40)
    ]
    train_and_save_sentiment_model(
        table(POSTS.schema, *training_posts), Warehouse(spark, str(tmp_path / "models"))
    )
    sheet = [
        make_post(0, flag=flag, title=title)[1:]
        for flag, title in [(None, "broken"), ("0", "broken"), ("?", None)]
    ]
    uploads = table(
        UPLOADED_WORKBOOKS.schema,
        (1, "새 글.xlsx", make_workbook(HEADERS, *sheet)),
        (2, "빈 파일.xlsx", b""),
    )
    land_uploads(uploads, "file_bytes", str(tmp_path / "uploads"))
    for _ in range(2):
        labelled = label_workbooks(
            Warehouse(spark, str(tmp_path / "models")),
            str(tmp_path / "uploads"),
            warehouse,
        )
    assert rows(labelled, "sheet_row", "predicted_sentiment", "sentiment_id") == [
        (2, 1, 1),
        (3, 1, 0),
        (4, None, None),
    ]
    assert rows(warehouse.read("labelling_accuracy")) == [(1, 0.0)]
    assert rows(warehouse.read(star.REJECTED_FILES), "file_id", "file_name") == [
        (2, "빈 파일.xlsx")
    ]
    star.load_star(labelled, warehouse, order=["file_id", "sheet_row"])
    assert rows(warehouse.read(star.FACT), "feedback_id", "sentiment_id") == [
        (1, 1),
        (2, 0),
        (3, None),
    ]


def test_imputes_sentiment_only_for_unlabelled_posts_with_title(table):
    training_posts = [
        make_post(5 * i + 1, flag=str(i % 2), title=["great fun", "so broken"][i % 2])
        for i in range(40)
    ]
    test_posts = [
        make_post(2, flag="?", title="broken"),
        make_post(3, flag=None, title=None),
        make_post(4, flag="0", title="broken"),
    ]
    imputed = fill_missing_sentiment(table(POSTS.schema, *training_posts, *test_posts))
    assert imputed.count() == 43
    assert rows(
        imputed.filter("row_no BETWEEN 2 AND 4"),
        "row_no",
        "negative_flag",
        "flag_predicted",
    ) == [
        (2, "부정", True),
        (3, None, False),
        (4, "0", False),
    ]


def test_labelled_region_gap_counts_all_cleaned_posts_with_flag_or_title(spark):
    folder = data_folder("sf0.001")
    expected_sql = f"""
    SELECT period_label, count(*) FILTER (region_label = '국내') AS domestic_posts,
        count(*) FILTER (region_label = '해외') AS overseas_posts
    FROM ({SQL["feedback_cleaning"]})
    WHERE period_label IS NOT NULL AND region_label IN ('국내', '해외')
        AND (post_title IS NOT NULL OR negative_flag IN ('0', '1', 'false', 'true', '긍정', '부정'))
    GROUP BY 1"""
    counts = queries.labelled_region_gap(spark, folder).select(
        "period_label", "domestic_posts", "overseas_posts"
    )
    assert_matches_sql(counts, expected_sql, folder)
