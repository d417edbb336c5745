import io
import zipfile
from contextlib import contextmanager
from unittest.mock import Mock
from xml.etree import ElementTree

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from tallyloom.sources import workbooks, xlsx
from tests.samples import NAN, make_workbook
from tests.support import (
    assert_same_rows,
    collect_column,
    get_physical_plan,
    rows,
    get_shuffled_columns,
)

MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def make_raw_workbook(
    rows_xml: str, shared_strings_xml: str, styles_xml: str = "", settings_xml: str = ""
) -> bytes:
    """Build an XLSX workbook from raw XML fragments, with its first sheet stored as sheet2.xml."""

    def render_relationships(*relationships):
        items = [
            f'<Relationship Id="{rel_id}" Type="{RELATIONSHIPS_NAMESPACE}/{rel_type}" Target="{target}"/>'
            for rel_id, rel_type, target in relationships
        ]
        return f"<Relationships>{''.join(items)}</Relationships>"

    sheets_xml = '<sheet name="posts" sheetId="2" r:id="b"/><sheet name="notes" sheetId="1" r:id="a"/>'
    members = {
        "_rels/.rels": render_relationships(("w", "officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook {MAIN_XMLNS} xmlns:r="{RELATIONSHIPS_NAMESPACE}">{settings_xml}<sheets>{sheets_xml}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": render_relationships(
            ("a", "worksheet", "worksheets/sheet1.xml"),
            ("b", "worksheet", "/xl/worksheets/sheet2.xml"),
            ("s", "sharedStrings", "sharedStrings.xml"),
            ("t", "styles", "styles.xml"),
        ),
        "xl/worksheets/sheet1.xml": f"<worksheet {MAIN_XMLNS}><sheetData><row><c><v>9</v></c></row></sheetData></worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet {MAIN_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>",
        "xl/sharedStrings.xml": f"<sst {MAIN_XMLNS}>{shared_strings_xml}</sst>",
        "xl/styles.xml": f"<styleSheet {MAIN_XMLNS}>{styles_xml}</styleSheet>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in members.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def test_reads_all_cell_types_from_first_sheet():
    content = make_raw_workbook(
        '<row r="1"><c r="A1" t="s"><v>1</v></c><c r="AB1" t="inlineStr"><is><t> a </t></is></c></row>'
        '<row r="2"><c r="A2" s="3"/></row>'
        '<row r="5"><c t="b"><v>1</v></c><c><v>1.0</v></c><c><v>2.5</v></c><c><v>9007199254740993</v></c></row>'
        '<row><c r="Z6" t="str"><f>A1</f><v>sum</v></c><c t="s"><v>0</v></c></row>',
        "<si><t/></si><si><r><t>ri</t></r><r><t>ch</t></r><rPh><t>reading aid</t></rPh></si>",
    )
    sheet = xlsx.FirstSheetReader(content)
    assert [
        (row_no, {column: sheet.text(cell) for column, cell in cells.items()})
        for row_no, cells in sheet.rows()
    ] == [
        (1, {"A": "rich", "AB": " a "}),
        (5, {"A": "true", "B": "1", "C": "2.5", "D": "9007199254740993"}),
        (6, {"Z": "sum", "AA": ""}),
    ]


@pytest.mark.parametrize(
    ("settings", "day"),
    [("", "2020-01-01"), ('<workbookPr date1904="1"/>', "2024-01-02")],
)
def test_date_cells_read_as_dates(settings, day):
    number_formats = '<numFmt numFmtId="164" formatCode="d.m.yy"/><numFmt numFmtId="165" formatCode="[Red]0&quot;d&quot;"/>'
    cell_formats = "".join(
        f'<xf numFmtId="{format_id}"/>' for format_id in (0, 14, 164, 165)
    )
    numeric_cells = "".join(
        f'<c s="{style}"><v>{value}</v></c>'
        for style, value in enumerate([43831, 43831, 43831.75, 43831])
    )
    date_and_error_cells = (
        '<c t="d"><v>2020-03-04T00:00:00Z</v></c><c t="e"><v>#N/A</v></c>'
    )
    styles = f"<numFmts>{number_formats}</numFmts><cellXfs>{cell_formats}</cellXfs>"
    sheet = xlsx.FirstSheetReader(
        make_raw_workbook(
            f"<row>{numeric_cells}{date_and_error_cells}</row>", "", styles, settings
        )
    )
    texts = [sheet.text(cell) for _, row in sheet.rows() for cell in row.values()]
    assert texts == ["43831", day, f"{day} 18:00:00", "43831", "2020-03-04", None]


def test_reads_hidden_and_nested_files_without_shuffling_content(spark, tmp_path):
    for name in (
        "_x.xlsx",
        ".hidden.xlsx",
        "_old/deep/100% [a].xlsx",
        "_replaced/gone.xlsx",
    ):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(make_workbook(["name"], (name,)))
    result_df = workbooks.read_workbooks(spark, str(tmp_path), "name string")
    assert rows(result_df, "name") == [
        (".hidden.xlsx",),
        ("_old/deep/100% [a].xlsx",),
        ("_x.xlsx",),
    ]
    assert "content" not in get_physical_plan(result_df)


def test_large_sheet_is_streamed_and_yields_no_partial_rows_if_corrupt(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(workbooks, "HELD_ROWS", 2)
    monkeypatch.setattr(xlsx, "PLAIN_ZIP_BYTES", 50)
    (tmp_path / "long.xlsx").write_bytes(make_workbook([0], *zip(range(9))))
    # Intentionally corrupt: the last cell references a shared string that does not exist.
    corrupt_rows_xml = (
        "<row><c><v>0</v></c></row>" * 9 + '<row><c t="s"><v>5</v></c></row>'
    )
    (tmp_path / "broken.xlsx").write_bytes(make_raw_workbook(corrupt_rows_xml, ""))
    assert rows(workbooks.scan_workbooks(spark, str(tmp_path), ["0"]), "0") == [
        *zip("012345678"),
        (None,),
    ]


def test_out_of_range_row_number_makes_file_unreadable():
    with pytest.raises(xlsx.UNREADABLE):
        list(
            xlsx.FirstSheetReader(
                make_raw_workbook(f'<row r="{2**64}"><c><v>1</v></c></row>', "")
            ).rows()
        )


def test_written_cells_are_typed_and_never_formulas(table, tmp_path):
    df = table(
        "`a<` string, b int, c string, d double, e boolean",
        ("=1+1", 2, None, 0.5, False),
    )
    workbooks.write_workbooks(df, str(tmp_path / "out"), order="b")
    archive = zipfile.ZipFile(
        io.BytesIO((tmp_path / "out" / "rows-000001.xlsx").read_bytes())
    )
    members = {
        name: ElementTree.fromstring(archive.read(name)) for name in archive.namelist()
    }
    assert "[Content_Types].xml" in members and archive.testzip() is None
    cells = members["xl/worksheets/sheet1.xml"].findall(".//{*}row[@r='2']/{*}c")
    assert [
        (cell.get("r"), cell.get("t"), "".join(cell.itertext())) for cell in cells
    ] == [
        ("A2", "inlineStr", "=1+1"),
        ("B2", None, "2"),
        ("D2", None, "0.5"),
        ("E2", "b", "0"),
    ]


def test_edge_case_strings_and_numbers_round_trip(spark, table, tmp_path):
    texts = [
        "a\r\nb\r",
        " padded\t",
        "😀",
        "=SUM(A1)",
        "<&>]]>",
        "\x00\x1b",
        "_x0041_",
        "_x005F_x0041_",
        "",
        None,
    ]
    schema = "id bigint, text string, x double, ok boolean"
    records = [
        (2**62 + i, text, i * 1e-7 or None, i % 2 == 0) for i, text in enumerate(texts)
    ]
    workbooks.write_workbooks(
        table(schema, *records, (0, "nan", NAN, None)),
        str(tmp_path / "out"),
        order="id",
    )
    result_df = workbooks.read_workbooks(spark, str(tmp_path / "out"), schema)
    assert rows(result_df, "id", "text", "x", "ok") == [
        (0, "nan", None, None),
        *records,
    ]


def test_infers_schema(spark, tmp_path):
    header = ["키", "rate", "ok", "code", "unused"]
    (tmp_path / "a b.xlsx").write_bytes(make_workbook(header, (197, 1, True, "007")))
    (tmp_path / "b.xlsx").write_bytes(
        make_workbook(["extra", *header], ("x", None, "2.5", False, 8))
    )
    df = workbooks.read_workbooks(spark, str(tmp_path)).drop("file_path", "sheet_row")
    assert df.dtypes == list(
        zip(header, ["bigint", "double", "boolean", "string", "string"])
    )
    assert rows(df) == [(197, 1.0, True, "007", None), (None, 2.5, False, "8", None)]
    assert (
        workbooks.read_workbooks(spark, str(tmp_path / "b.xlsx")).columns[2] == "extra"
    )


def test_large_groups_are_split_into_fewest_workbooks(spark, table, tmp_path):
    groups = ["big"] * 7 + ["full"] * 3 + ["BIG", "../b/g", "", "." * 300] + [None] * 4
    df = table("id int, g string", *enumerate(groups)).repartition(4)
    folder = tmp_path / "with space" / "out"
    workbooks.write_workbooks(df, str(folder), by="g", order="id", rows_per_sheet=1)
    manifest_df = workbooks.write_workbooks(
        df, str(folder), by="g", order="id", rows_per_sheet=3
    )

    assert rows(
        manifest_df.filter("g IN ('big', 'full') OR g IS NULL"),
        "g",
        "workbook_no",
        "row_count",
    ) == [
        ("big", 1, 3),
        ("big", 2, 3),
        ("big", 3, 1),
        ("full", 1, 3),
        (None, 1, 3),
        (None, 2, 1),
    ]
    paths = collect_column(manifest_df, "file_path")
    assert sorted(paths) == sorted(
        f"file:{path}" for path in folder.iterdir() if path.is_file()
    )
    assert len({path.lower() for path in paths}) == 10
    result_df = workbooks.read_workbooks(spark, str(folder), "id int").join(
        manifest_df, "file_path"
    )
    assert [
        row[-1]
        for row in rows(result_df.filter("g = 'big'"), "workbook_no", "sheet_row", "id")
    ] == list(range(7))
    assert result_df.count() == len(groups)


@pytest.mark.parametrize(
    ("by", "rows_per_sheet"), [("g", 9), ("g", 2), ("x", 9), ("x", 2), (None, 2)]
)
def test_export_uses_single_shuffle_without_sheet_key_column(
    table, tmp_path, monkeypatch, configure, by, rows_per_sheet
):
    configure("spark.sql.adaptive.enabled", False)
    monkeypatch.setattr(workbooks, "map_rows", spy := Mock(wraps=workbooks.map_rows))
    df = table(
        "id int, g string, x double",
        (1, "a", 0.5),
        (2, "a", 0.5),
        (3, "a", 0.5),
        (4, None, NAN),
    )
    workbooks.write_workbooks(
        df, str(tmp_path / "out"), by=by, order="id", rows_per_sheet=rows_per_sheet
    )
    sheet_rows_df = spy.call_args.args[0]
    assert get_physical_plan(sheet_rows_df).count("Exchange hashpartitioning") == 1
    assert {name for name, _ in get_shuffled_columns(sheet_rows_df)[0]} - {
        "__no"
    } == set(df.columns)


def test_export_handles_null_groups_duplicate_rows_and_empty_input(
    spark, table, tmp_path
):
    groups = [None, "", "1", ":1", "a", "a:1"]
    records = [(row_no, group) for group in groups for row_no in (None, 1, 1)]
    df = table("id int, g string", *records).withColumn("filled", lit(True))
    folder = str(tmp_path / "out")
    for rows_per_sheet, counts in ((3, [3]), (2, [2, 1])):
        manifest_df = workbooks.write_workbooks(
            df, folder, by="g", order="id", rows_per_sheet=rows_per_sheet
        )
        expected = [
            (group, workbook_no, count)
            for group in groups
            for workbook_no, count in enumerate(counts, 1)
        ]
        assert_same_rows(rows(manifest_df, "g", "workbook_no", "row_count"), expected)
        assert_same_rows(
            rows(
                workbooks.read_workbooks(spark, folder, "id int, g string"), "id", "g"
            ),
            records,
        )
    assert (
        workbooks.write_workbooks(df.limit(0), folder, by="g", order="id").count() == 0
    )


def test_task_retry_after_write_leaves_no_duplicate_files(spark, tmp_path, monkeypatch):
    class FlakyWriter(workbooks.DraftWriter):
        @contextmanager
        def open(self, name):
            with super().open(name) as file:
                yield file
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("made-up loss of an executor")

    monkeypatch.setattr(workbooks, "DraftWriter", FlakyWriter)
    manifest_df = workbooks.write_workbooks(
        spark.range(50), str(tmp_path / "out"), order="id", rows_per_sheet=2
    )
    assert (
        manifest_df.count()
        == len([path for path in tmp_path.glob("*/*") if path.is_file()])
        == 25
    )
    assert rows(
        workbooks.read_workbooks(spark, str(tmp_path / "out"), "id int"), "id"
    ) == list(zip(range(50)))


def test_rejects_rows_per_sheet_above_xlsx_limit(table, tmp_path):
    with pytest.raises(ValueError, match="1048575"):
        workbooks.write_workbooks(
            table("id int"), str(tmp_path / "out"), order="id", rows_per_sheet=1_048_576
        )


def test_invalid_files_are_reported_by_scan_and_raise_on_read(spark, tmp_path):
    valid_workbook = make_workbook(
        ["x", "my title", "title"], (1, "left", "right"), (2, None, None)
    )
    # The corrupt files are synthetic test data.
    contents = {
        "good": valid_workbook,
        "cut": valid_workbook[:200],
        "empty": b"",
        "foreign": b"%PDF",
        "other": make_workbook(["y"]),
    }
    for name, content in contents.items():
        (tmp_path / f"{name}.xlsx").write_bytes(content)
    scanned_df = workbooks.scan_workbooks(spark, str(tmp_path), {"title": ["title"]})
    assert rows(scanned_df.filter("problem IS NULL"), "sheet_row", "title") == [
        (2, "left"),
        (3, None),
    ]
    problems = [
        problem.split(":")[0]
        for _, problem in rows(
            scanned_df.dropna(subset="problem"), "file_path", "problem"
        )
    ]
    assert problems == ["unreadable", "unreadable", "unreadable", "no header for title"]
    with pytest.raises(PySparkException, match="xlsx: "):
        workbooks.read_workbooks(spark, str(tmp_path), "x int").filter(
            "x > 1"
        ).collect()
