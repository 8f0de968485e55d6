"""Parse one worksheet of an ``.xlsx`` archive into rows of strings. All further processing is done in Spark."""

import io
import posixpath
import re
import zlib
from collections.abc import Callable, Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from functools import partial
from itertools import chain
from xml.etree.ElementTree import Element, ParseError, XMLPullParser, fromstring
from zipfile import BadZipFile, ZipFile

# Built-in date and time number format IDs, and a pattern matching the literal parts of a custom format.
DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')

LAST_ROW, LAST_COLUMN = 2**31, 16_384
CHUNK_BYTES = 2**17
ROW_START = re.compile(rb'\s*<row r="(\d+)"[^>]*(?<!/)>')

# Exceptions that reading a corrupt archive can raise.
CORRUPT_FILE_ERRORS = (
    BadZipFile,
    ParseError,
    zlib.error,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)


class SheetNotFoundError(Exception):
    """The workbook is valid but has no sheet at the requested position."""


class Worksheet:
    """Reader for the sheet at a zero-based position in tab order, regardless of which archive member stores it."""

    def __init__(self, content: bytes, position: int):
        self._archive = ZipFile(io.BytesIO(content))
        if self._archive.testzip():
            raise BadZipFile("a member fails its checksum")
        workbook_member = dict(self._related("").values())["officeDocument"]
        workbook = fromstring(self._archive.read(workbook_member))
        rels = self._related(workbook_member)
        rel_ids = [
            value
            for sheet in workbook.iterfind("{*}sheets/*")
            for key, value in sheet.items()
            if key.endswith("}id")
        ]
        sheet_members = [
            member
            for rel_type, member in map(rels.__getitem__, rel_ids)
            if rel_type == "worksheet"
        ]
        if position >= len(sheet_members):
            raise SheetNotFoundError
        parts = dict(rels.values())
        self._member = sheet_members[position]
        self._namespace = workbook.tag.removesuffix("workbook")
        self._is_1904 = any(
            props.get("date1904") in ("1", "true")
            for props in workbook.iterfind("{*}workbookPr")
        )
        self._date_styles = (
            self._read_date_styles(parts["styles"]) if "styles" in parts else set()
        )
        shared_strings = (
            self._elements(self._chunks(parts["sharedStrings"]), "si")
            if "sharedStrings" in parts
            else ()
        )
        self._strings = [self._rich_text(item) for item in shared_strings]

    def rows(
        self, row_filter: Callable[[int], bool]
    ) -> Iterator[tuple[int, list[str | None]]]:
        """Yield the row number and cells, from column A, of each non-empty row whose number passes ``row_filter``."""
        row_num = 0
        for row in self._elements(
            (
                _clear_unwanted_rows(chunk, row_filter)
                for chunk in self._chunks(self._member)
            ),
            "row",
        ):
            row_num = int(row.get("r", row_num + 1))
            col_num, cells = 0, {}
            for cell in row if row_filter(row_num) else ():
                col_num = _column_number(cell.get("r", "")) or col_num + 1
                if text := self._cell_text(cell):
                    cells[col_num] = text
            if not 0 < row_num <= LAST_ROW or max(cells, default=0) > LAST_COLUMN:
                raise ValueError(f"row {row_num} lies outside the grid")
            if cells:
                yield row_num, list(map(cells.get, range(1, max(cells) + 1)))

    def _related(self, member: str) -> dict[str, tuple[str, str]]:
        """Map each of a member's relationship IDs to its type and target archive member."""
        folder, name = posixpath.split(member)
        return {
            rel.attrib["Id"]: (
                posixpath.basename(rel.attrib["Type"]),
                posixpath.normpath(posixpath.join(folder, rel.attrib["Target"])).lstrip(
                    "/"
                ),
            )
            for rel in fromstring(
                self._archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
            )
        }

    def _chunks(self, member: str) -> Iterator[bytes]:
        return iter(partial(self._archive.open(member).read, CHUNK_BYTES), b"")

    def _elements(self, chunks: Iterator[bytes], local_name: str) -> Iterator[Element]:
        parser = XMLPullParser()
        tag = self._namespace + local_name
        for chunk in chain(chunks, [None]):
            if chunk:
                parser.feed(chunk)
            else:
                parser.close()
            for _, element in parser.read_events():
                if element.tag == tag:
                    yield element
                    element.clear()

    def _read_date_styles(self, member: str) -> set[str]:
        styles = fromstring(self._archive.read(member))
        is_date_format = dict.fromkeys(DATE_FORMAT_IDS, True)
        for custom_format in styles.iterfind("{*}numFmts/*"):
            pattern = FORMAT_LITERALS.sub("", custom_format.attrib["formatCode"])
            is_date_format[int(custom_format.attrib["numFmtId"])] = bool(
                re.search("[dmyhs]", pattern, re.IGNORECASE)
            )
        format_ids = [
            int(style.get("numFmtId", 0)) for style in styles.iterfind("{*}cellXfs/*")
        ]
        return {
            str(index)
            for index, format_id in enumerate(format_ids)
            if is_date_format.get(format_id)
        }

    def _rich_text(self, item: Element) -> str:
        runs = [item, *item.findall(self._namespace + "r")]
        return "".join([run.findtext(self._namespace + "t", "") for run in runs])

    def _cell_text(self, cell: Element) -> str | None:
        cell_type = cell.get("t", "n")
        raw_value = cell.findtext(self._namespace + "v")
        if cell_type == "inlineStr":
            return "".join(map(self._rich_text, cell.findall(self._namespace + "is")))
        if not raw_value or cell_type == "e":
            return None
        if cell_type == "s":
            return self._strings[int(raw_value)]
        if cell_type == "b":
            return str(raw_value in ("1", "true"))
        if cell_type == "d":
            return (
                datetime.fromisoformat(raw_value)
                .replace(tzinfo=None)
                .isoformat(timespec="seconds")
            )
        if cell_type != "n":
            return raw_value
        is_date = cell.get("s", "0") in self._date_styles
        return (
            _format_serial_date(float(raw_value), self._is_1904)
            if is_date
            else _format_number(raw_value)
        )


def _clear_unwanted_rows(chunk: bytes, row_filter: Callable[[int], bool]) -> bytes:
    """Strip the cells of filtered-out rows fully contained in an XML chunk, which is far cheaper than parsing them."""
    *rows, remainder = chunk.split(b"</row>")
    pruned = [
        (
            match[0]
            if (match := ROW_START.match(row)) and not row_filter(int(match[1]))
            else row
        )
        for row in rows
    ]
    return b"</row>".join([*pruned, remainder])


def _column_number(cell_ref: str) -> int:
    col_num = 0
    for letter in cell_ref.rstrip("0123456789"):
        col_num = col_num * 26 + ord(letter) - ord("A") + 1
    return col_num


def _format_number(raw_value: str) -> str:
    """Format a raw number as the shortest plain decimal, without an exponent, trailing zeros or a signed zero."""
    if raw_value.lstrip("-").isdigit():
        return str(int(raw_value))
    return format(Decimal(repr(float(raw_value) + 0.0)).normalize(), "f")


def _format_serial_date(days: float, is_1904: bool) -> str | None:
    """Convert an Excel serial date to an ISO timestamp, or ``None`` if it is out of range.

    The 1900 date system counts a nonexistent 29 February 1900, so its first 59 days use a different epoch.
    """
    epoch = (
        datetime(1904, 1, 1)
        if is_1904
        else datetime(1899, 12, 31 if 1 <= days < 60 else 30)
    )
    try:
        return (epoch + timedelta(seconds=round(days * 86_400))).isoformat()
    except OverflowError:
        return None
