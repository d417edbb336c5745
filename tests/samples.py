"""Test data factories. All posts, games, reviews and applicants in the tests are synthetic."""

from __future__ import annotations

import io
import json
from datetime import datetime, timedelta
from xml.sax.saxutils import escape

from tallyloom.sources.xlsx import write_sheet

NAN = float("nan")
FOCUS_PERIOD = "9월18일~10월2일"
HEADERS = ["조사 기간", "지역", "출처", "유형", "부정여부", "제목", "링크"]


def make_timestamp(hours: float) -> datetime:
    return datetime(2025, 1, 1) + timedelta(hours=hours)


def make_post(
    row_no,
    period=FOCUS_PERIOD,
    region="국내",
    source="공식포럼",
    kind="버그",
    flag="1",
    title="t",
    url=None,
):
    return row_no, period, region, source, kind, flag, title, url


def make_catalog_row(row_no, appid, genres="A", price=1.0, name="game"):
    return row_no, appid, name, "2020-01-01", price, genres


def make_usage_row(
    row_no, appid, playtime=10, positive=1, negative=1, name="game", price=1.0
):
    return (
        row_no,
        appid,
        name,
        price,
        playtime,
        playtime,
        "0 .. 10,000",
        positive,
        negative,
    )


def make_review(review_id, up=True, text="fine", created=0, playtime=5, author=1):
    author = {"author_id": author, "playtime_forever": playtime}
    return {
        "review_id": review_id,
        "review": text,
        "voted_up": up,
        "timestamp_created": created,
        "author": author,
    }


def make_fetch(fetch_id, appid, hours, *reviews):
    return (
        fetch_id,
        appid,
        make_timestamp(hours),
        json.dumps({"success": 1, "reviews": reviews}),
    )


def make_applicant(row_no, applicant_no, **fields):
    return {"row_no": row_no, "applicant_no": applicant_no, **fields}


def make_edit(edit_id, hours, kind, applicant_no, **fields):
    return {
        "edit_id": edit_id,
        "edited_at": make_timestamp(hours),
        "edit_kind": kind,
        "applicant_no": applicant_no,
        **fields,
    }


def make_workbook(*sheet_rows) -> bytes:
    """Build an XLSX workbook from the given rows, omitting cell references such as ``r="A1"``."""

    def render_cell(value) -> str:
        if isinstance(value, str):
            return f'<c t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        return (
            "<c/>"
            if value is None
            else f'<c t="{"b" if isinstance(value, bool) else "n"}"><v>{value:d}</v></c>'
        )

    buffer = io.BytesIO()
    write_sheet(
        (f"<row>{''.join(map(render_cell, values))}</row>" for values in sheet_rows),
        buffer,
    )
    return buffer.getvalue()
