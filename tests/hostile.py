"""Generate synthetic input tables filled with schema-valid edge cases."""

from __future__ import annotations

import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyloom.plans.catalog.feeds import (
    ADDITIONS,
    CATALOG,
    CATALOG_UPLOADS,
    USAGE,
    USAGE_UPLOADS,
)
from tallyloom.plans.feedback.posts import POSTS, UPLOADED_WORKBOOKS
from tallyloom.plans.reviews.documents import PAYLOADS
from tallyloom.plans.roster.tables import (
    EDITS,
    GRADE_LIST,
    ROSTER,
    SCHOOL_RENAMES,
    UPLOADED_FILES,
)
from tests.samples import FOCUS_PERIOD, HEADERS, NAN, make_timestamp, make_workbook

UPLOAD_TABLES = (UPLOADED_WORKBOOKS, CATALOG_UPLOADS, USAGE_UPLOADS, UPLOADED_FILES)
TABLES = (
    POSTS,
    CATALOG,
    ADDITIONS,
    USAGE,
    PAYLOADS,
    ROSTER,
    GRADE_LIST,
    EDITS,
    *UPLOAD_TABLES,
)
ARROW_TYPES = {"bigint": "int64", "timestamp_ntz": "timestamp[us]"}
NON_NULL_COLUMNS = {"file_name", "file_bytes", "file_text", "fetched_at", "edited_at"}

TEXTS = [
    "",
    " ",
    "a",
    "A",
    "a,b",
    'q"',
    "\\",
    "x\ty",
    "l\r\nm",
    "=1",
    "\x01",
    "_x0041_",
    "<&>",
    "￮",
    "😀",
    "é",
]
SCHOOLS = [*TEXTS, "별골앞고", "물터늬고", "../up", "100%", "long" * 200]
VALUES_BY_COLUMN = {
    "period_label": [
        FOCUS_PERIOD,
        FOCUS_PERIOD,
        "10월2일",
        "9월 18일",
        "5월말~6월12일",
        "007월1일",
        "9" * 25 + "월1일",
        "９월",
        "",
        "상시",
    ],
    "region_label": ["국내", "해외", "국내 ", ""],
    "source_label": ["공식포럼", "공식포럼", "\u3000공식포럼", "wiki", ""],
    "negative_flag": ["0", "1", "true", "false", "긍정", "부정", "TRUE", "1.0", ""],
    "appid": [-5, 0, 2**63 - 1, *range(2**53, 2**53 + 25)],
    "genres": [
        "",
        ";",
        "A",
        "a;A",
        "A; A;\xa0A",
        "B;;C\u3000",
        "￮;😀",
        "C;\tB",
        "D\x85;E",
    ],
    "price": [NAN, -1.0, -0.0, 0.0, -3.5, 0.1, 19.99, 1e6],
    "blocks": [NAN, 0.0, -0.25, 0.5, 2.5, 0.0001, 12345678.0],
    "applicant_no": [
        "1번",
        "2번",
        "5번",
        "10번",
        "7번",
        " 7번",
        "",
        *[f"{number}번" for number in range(20, 40)],
    ],
    "applicant_name": [*TEXTS, "송태", "태"],
    "court_position": ["PG", "pg", "C", "pf", " C", "élan SF", ""],
    "school": SCHOOLS,
    "grade": [1, 2, 3, -1],
    "file_name": [
        "a.csv",
        "a.csv",
        "_b.txt",
        ".csv",
        "c.CSV",
        "d.csv.gz",
        "e/f.txt",
        "csv",
    ],
}
NUMBERS = [0, 0, -1, 1, 7, 49, 50, 185, 186, 3_000_000_000]


def write_tables(output_dir: Path, rows: int, *, nulls: float, seed: int = 0) -> str:
    """Write every input table with `rows` generated rows, setting nullable values to null with probability `nulls`."""
    rng = random.Random(seed)

    def drop_or_nullify_fields(fields: dict) -> dict:
        retained_names = [name for name in fields if rng.random() > 0.1]
        return {
            name: fields[name] if rng.random() > 0.1 else None
            for name in retained_names
        }

    def generate_review() -> dict | None:
        fields = {
            "review_id": rng.choice([-5, 2**62 + 1, *range(6)]),
            "author": drop_or_nullify_fields(
                {"author_id": rng.randrange(9), "playtime_forever": rng.choice(NUMBERS)}
            ),
            "review": rng.choice(TEXTS),
            "timestamp_created": rng.choice(
                [-1, 0, 1735689599, 1735689600, 1740000000, 4102444800]
            ),
            "voted_up": rng.random() < 0.5,
        }
        return drop_or_nullify_fields(fields) if rng.random() > 0.05 else None

    def generate_payload() -> str:
        reviews = [generate_review() for _ in range(rng.choice([0, 1, 3, 3, 5, 203]))]
        text = json.dumps(
            drop_or_nullify_fields({"success": 1, "reviews": reviews}),
            ensure_ascii=rng.random() < 0.5,
        )
        return rng.choice([text] * 8 + [text[:-1], text + "}", f"[{text}]", "null"])

    def generate_delimited_text() -> str:
        field_values = ["1", "2", "3", "-4", "007", ""] * 6 + [
            '"5"',
            '""',
            "x",
            " 6",
            '"a,""b"""',
            str(2**63),
        ]
        delimiter = rng.choice(",,\t")
        num_columns = rng.choice([9, 10, 10, 3])
        field_counts = rng.choices([num_columns] * 8 + [0, 2, 11], k=rng.randrange(10))
        lines = [
            delimiter.join(rng.choices(field_values, k=count)) for count in field_counts
        ]
        return rng.choice(["", "\ufeff"]) + rng.choice(["\n", "\r\n"]).join(lines)

    generators = {
        "payload": generate_payload,
        "file_text": generate_delimited_text,
        "file_bytes": lambda: rng.choice(
            [
                b"",
                b"PK",
                make_workbook(HEADERS),
                make_workbook(HEADERS, ("1월", 5, True)),
            ]
        ),
        "timestamp_ntz": lambda: make_timestamp(rng.randrange(5) / 3.6e9),
        "bigint": lambda: rng.choice(NUMBERS),
        "string": lambda: rng.choice(TEXTS),
    }

    def generate_value(table, name: str, data_type: str):
        if (
            name not in NON_NULL_COLUMNS
            and (table, name) != (PAYLOADS, "appid")
            and rng.random() < nulls
        ):
            return None
        return (
            rng.choice(VALUES_BY_COLUMN[name])
            if name in VALUES_BY_COLUMN
            else (generators.get(name) or generators[data_type])()
        )

    def write_parquet(table, records: list) -> None:
        columns = [column.split() for column in table.schema.split(",")]
        schema = pa.schema(
            [
                (name, ARROW_TYPES.get(data_type, data_type))
                for name, data_type in columns
            ]
        )
        arrow_table = pa.Table.from_pylist(
            [dict(zip(schema.names, record)) for record in records], schema
        )
        pq.write_table(arrow_table, output_dir / f"{table.name}.parquet")

    for table in TABLES:
        value_columns = [column.split() for column in table.schema.split(",")][1:]
        ids = [rng.choice([-(2**62), 0, 2**62]) + 3 * index for index in range(rows)]
        records = [
            (row_id, *[generate_value(table, *column) for column in value_columns])
            for row_id in ids
        ]
        write_parquet(table, records + records[::4] * (table in (PAYLOADS, EDITS)))
    write_parquet(
        SCHOOL_RENAMES,
        [
            (old_name, rng.choice(SCHOOLS))
            for old_name in rng.sample(SCHOOLS, min(rows, 14))
        ],
    )
    return str(output_dir)
