"""Minimal xlsx support for `sources.workbooks`: read and write the cell values of a single sheet.

Rows are serialised to XML with Spark expressions. Python only writes the zip archive and parses sheets on read.
"""

from __future__ import annotations

import io
import math
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Sequence
from datetime import datetime, time, timedelta
from decimal import Decimal
from itertools import batched, chain
from typing import BinaryIO
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat_ws,
    format_string,
    lit,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import BooleanType, DataType, NumericType, StringType

from tallyloom.functions.text import concat

SHEET_ROWS = 1_048_576
PLAIN_ZIP_BYTES = 32 << 20

# Exceptions raised while unzipping and parsing corrupt, encrypted or non-xlsx files.
UNREADABLE = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    OSError,
    LookupError,
    ValueError,
    ArithmeticError,
    RuntimeError,
)

_SCHEMAS = "http://schemas.openxmlformats.org"
_MAIN = f"{_SCHEMAS}/spreadsheetml/2006/main"
_LINKS = f"{_SCHEMAS}/officeDocument/2006/relationships"
_MEDIA = "application/vnd.openxmlformats"
_PROLOG = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
_ONE_LINK = (
    f'<Relationships xmlns="{_SCHEMAS}/package/2006/relationships">'
    f'<Relationship Id="rId1" Type="{_LINKS}/{{}}" Target="{{}}"/></Relationships>'
)
# Zip members required in every single-sheet workbook, in addition to the worksheet (ECMA-376).
_FIXED_MEMBERS = {
    "[Content_Types].xml": (
        f'<Types xmlns="{_SCHEMAS}/package/2006/content-types">'
        f'<Default Extension="rels" ContentType="{_MEDIA}-package.relationships+xml"/>'
        '<Default Extension="xml" ContentType="application/xml"/>'
        '<Override PartName="/xl/workbook.xml" '
        f'ContentType="{_MEDIA}-officedocument.spreadsheetml.sheet.main+xml"/>'
        '<Override PartName="/xl/worksheets/sheet1.xml" '
        f'ContentType="{_MEDIA}-officedocument.spreadsheetml.worksheet+xml"/></Types>'
    ),
    "_rels/.rels": _ONE_LINK.format("officeDocument", "xl/workbook.xml"),
    "xl/_rels/workbook.xml.rels": _ONE_LINK.format(
        "worksheet", "worksheets/sheet1.xml"
    ),
    "xl/workbook.xml": (
        f'<workbook xmlns="{_MAIN}" xmlns:r="{_LINKS}">'
        '<sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>'
    ),
}

# Characters that are illegal in XML are escaped as _xHHHH_, as is any underscore that could be misread as an escape.
_NOT_IN_XML = r"[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]"
_LOOKS_SPELLED = "_(?=x[0-9A-Fa-f]{4})"
_SPELLED = re.compile("_x(?![Dd][89A-Fa-f])([0-9A-Fa-f]{4})_")
_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;"}

# Built-in date/time number format IDs (ECMA-376), and a pattern for the literal text in custom format codes.
_DATE_FORMATS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
_FORMAT_TEXT = re.compile(r'"[^"]*"|\[[^]]*]|[\\_*].')
_LAST_SERIAL_DAY = 2_957_003


def header_xml(names: Sequence[str]) -> Column:
    """Build the XML for a sheet's header row."""
    cell_prefixes = lit(
        [
            f'<c r="{_column_letters(column_no)}1'
            for column_no in range(1, len(names) + 1)
        ]
    )
    cells = zip_with(
        cell_prefixes,
        lit(list(names)),
        lambda prefix, name: concat(prefix, _cell_body_xml(name, StringType())),
    )
    return concat('<row r="1">', array_join(cells, ""), "</row>")


def row_xml(number: Column, values: Sequence[tuple[Column, DataType]]) -> Column:
    """Build the XML for row `number`. Numbers and booleans keep their types, and null cells are omitted."""
    cells = [
        concat(
            f'<c r="{_column_letters(column_no)}',
            number,
            _cell_body_xml(value, data_type),
        )
        for column_no, (value, data_type) in enumerate(values, 1)
    ]
    return concat('<row r="', number, '">', concat_ws("", *cells), "</row>")


def _cell_body_xml(value: Column, kind: DataType) -> Column:
    if isinstance(kind, BooleanType):
        return concat('" t="b"><v>', value.cast("int"), "</v></c>")
    if isinstance(kind, NumericType):
        cell_type = when(
            F.abs(value.cast("double")) == math.inf, '" t="str"><v>'
        ).otherwise('"><v>')
        return concat(cell_type, value, "</v></c>")
    return concat(
        '" t="inlineStr"><is><t xml:space="preserve">',
        _escape_xml(value.cast("string")),
        "</t></is></c>",
    )


def _escape_xml(text: Column) -> Column:
    escaped = regexp_replace(text, _LOOKS_SPELLED, "_x005F_")
    for character, entity in _ENTITIES.items():
        escaped = replace(escaped, lit(character), lit(entity))

    def escape_illegal_char(segment: Column) -> Column:
        rest = substr(segment, lit(2))
        return when(
            segment.rlike(_NOT_IN_XML),
            format_string("_x%04X_%s", F.ascii(segment), rest),
        ).otherwise(segment)

    segments = transform(split(escaped, f"(?={_NOT_IN_XML})"), escape_illegal_char)
    return when(
        text.rlike(f"[&<>\r_{_NOT_IN_XML}]"), array_join(segments, "")
    ).otherwise(text)


def _column_letters(number: int) -> str:
    quotient, remainder = divmod(number - 1, 26)
    return (_column_letters(quotient) if quotient else "") + chr(ord("A") + remainder)


def write_sheet(rows: Iterable[str], target: BinaryIO) -> int:
    """Stream the XML rows to `target` as a single-sheet workbook and return the row count.

    ZIP64 must be enabled up front for a zip member that may exceed 2 GB. Not every reader supports it, so it is
    used only when the rows exceed PLAIN_ZIP_BYTES.
    """
    encoded_rows = (row.encode() for row in rows)
    buffered_rows = []
    buffered_bytes = 0
    while (
        buffered_bytes <= PLAIN_ZIP_BYTES
        and (row := next(encoded_rows, None)) is not None
    ):
        buffered_rows.append(row)
        buffered_bytes += len(row)
    row_count = 0
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as archive:
        for name, xml in _FIXED_MEMBERS.items():
            archive.writestr(zipfile.ZipInfo(name), _PROLOG + xml, zipfile.ZIP_DEFLATED)
        with archive.open(
            "xl/worksheets/sheet1.xml",
            "w",
            force_zip64=buffered_bytes > PLAIN_ZIP_BYTES,
        ) as sheet:
            sheet.write(f'{_PROLOG}<worksheet xmlns="{_MAIN}"><sheetData>'.encode())
            for chunk in batched(chain(buffered_rows, encoded_rows), 256):
                sheet.write(b"".join(chunk))
                row_count += len(chunk)
            sheet.write(b"</sheetData></worksheet>")
    return row_count


class FirstSheetReader:
    """Streaming reader for a workbook's first sheet. Cells are decoded lazily by `text`."""

    def __init__(self, content: bytes) -> None:
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        workbook_member = self._links("")["officeDocument"]
        workbook = ElementTree.fromstring(self._archive.read(workbook_member))
        rels = self._links(workbook_member)
        sheet_attrs = {
            name.rpartition("}")[2]: value
            for name, value in workbook.findall("{*}sheets/*")[0].items()
        }
        self._member = rels[sheet_attrs["id"]]
        self._tag = {
            name: workbook.tag.removesuffix("workbook") + name
            for name in ("row", "v", "is", "si", "r", "t")
        }
        string_items = (
            self._elements(rels["sharedStrings"], "si")
            if "sharedStrings" in rels
            else []
        )
        self._shared = [self._string(item) for item in string_items]
        self._date_styles = (
            _date_styles(self._archive.read(rels["styles"]))
            if "styles" in rels
            else set()
        )
        self._from_1904 = any(
            props.get("date1904") in ("1", "true")
            for props in workbook.findall("{*}workbookPr")
        )

    def rows(self) -> Iterator[tuple[int, dict[str, Element]]]:
        """Yield (row number, cells) for each non-empty row, with cells keyed by column letters from left to right."""
        row_no = 0
        for row in self._elements(self._member, "row"):
            row_no = int(row.get("r", row_no + 1))
            letters = ""
            cells = {}
            if not 0 < row_no <= SHEET_ROWS:
                raise ValueError(f"no sheet has a row {row_no}")
            for cell in row:
                letters = cell.get("r", "").rstrip(
                    "0123456789"
                ) or _next_column_letters(letters)
                cells[letters] = cell
            if any(self.text(cell) is not None for cell in row):
                yield row_no, cells

    def text(self, cell: Element | None) -> str | None:
        """Return a cell's value as a string, or None for a blank or error cell.

        Whole numbers have no decimal part, booleans are `true` or `false`, and dates are formatted as `2020-01-31`,
        followed by the time unless it is midnight.
        """
        if cell is None:
            return None
        if (inline_string := cell.find(self._tag["is"])) is not None:
            return self._string(inline_string)
        if not (value := cell.findtext(self._tag["v"])):
            return None
        match cell.get("t", "n"):
            case "s":
                return self._shared[int(value)]
            case "b":
                return "true" if value in ("1", "true") else "false"
            case "e":
                return None
            case "d" if value[4:5] == "-":
                return _format_datetime(datetime.fromisoformat(value))
            case "n" if (
                cell.get("s", "0") in self._date_styles
                and 0 <= float(value) < _LAST_SERIAL_DAY
            ):
                return _format_datetime(self._moment(float(value)))
            case "n" if not value.isdigit() and float(value).is_integer():
                return str(int(Decimal(value)))
        return value

    def _moment(self, serial: float) -> datetime:
        # Excel's 1900 date system includes the nonexistent leap day 29 February 1900 (serial 60).
        epoch = (
            datetime(1904, 1, 1)
            if self._from_1904
            else datetime(1899, 12, 31 if serial < 60 else 30)
        )
        return epoch + timedelta(seconds=round(serial * 86_400))

    def _links(self, member: str) -> dict[str, str]:
        """Return the target paths of `member`'s relationships, keyed by both relationship ID and type."""
        directory, filename = posixpath.split(member)
        rels = {}
        for rel in ElementTree.fromstring(
            self._archive.read(posixpath.join(directory, "_rels", f"{filename}.rels"))
        ):
            target = posixpath.normpath(
                posixpath.join(directory, rel.attrib["Target"])
            ).lstrip("/")
            rels[rel.attrib["Id"]] = rels[posixpath.basename(rel.attrib["Type"])] = (
                target
            )
        return rels

    def _elements(self, member: str, name: str) -> Iterator[Element]:
        qualified_tag = self._tag[name]
        with self._archive.open(member) as stream:
            for _, element in ElementTree.iterparse(stream):
                if element.tag == qualified_tag:
                    yield element
                    element.clear()

    def _string(self, item: Element) -> str:
        text = item.findtext(self._tag["t"], "")
        for run in item.findall(self._tag["r"]):
            text += run.findtext(self._tag["t"], "")
        return (
            _SPELLED.sub(lambda match: chr(int(match[1], 16)), text)
            if "_x" in text
            else text
        )


def _date_styles(styles_xml: bytes) -> set[str]:
    """Return the indices of the cell styles that use a date or time format."""
    styles = ElementTree.fromstring(styles_xml)
    is_date_format = dict.fromkeys(_DATE_FORMATS, True) | {
        int(num_fmt.attrib["numFmtId"]): re.search(
            "(?i)[dmyhs]", _FORMAT_TEXT.sub("", num_fmt.attrib["formatCode"])
        )
        for num_fmt in styles.findall("{*}numFmts/*")
    }
    format_ids = [
        int(style.get("numFmtId", 0)) for style in styles.findall("{*}cellXfs/*")
    ]
    return {
        str(style_index)
        for style_index, format_id in enumerate(format_ids)
        if is_date_format.get(format_id)
    }


def _format_datetime(dt: datetime) -> str:
    return (
        str(dt.date())
        if dt.time() == time.min
        else dt.replace(tzinfo=None).isoformat(" ", "seconds")
    )


def _next_column_letters(letters: str) -> str:
    """Return the next column's letters, for cells without an explicit cell reference."""
    if letters.endswith("Z"):
        return _next_column_letters(letters[:-1]) + "A"
    return letters[:-1] + chr(ord(letters[-1]) + 1) if letters else "A"
