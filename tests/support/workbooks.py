"""A builder for small XLSX workbooks and a naive reference reader for testing the production reader."""

import io
import re
from collections import Counter, defaultdict
from collections.abc import Callable
from datetime import datetime, timedelta
from html import escape, unescape
from typing import NamedTuple
from zipfile import ZIP_DEFLATED, BadZipFile, ZipFile

from stageflow.schemas import TICKET_COLUMNS
from stageflow.sources.workbooks import NULL_VALUES

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
PACKAGE_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/package/2006/relationships"
)
DOCUMENT_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)

# Cell styles 1 to 3 are date formats. Style 4 is numeric, although it has date format characters in a quoted literal.
STYLES_XML = f"""<styleSheet xmlns="{SPREADSHEET_NS}"><numFmts>
<numFmt numFmtId="164" formatCode="dd\\-mmm\\-yy"/><numFmt numFmtId="165" formatCode="[Red]0&quot; days&quot;"/>
</numFmts><cellXfs>{"".join(f'<xf numFmtId="{number}"/>' for number in (0, 15, 164, 22, 165))}</cellXfs></styleSheet>"""


class RawCell(NamedTuple):
    """A cell defined by its raw XML attributes and content."""

    attributes: str
    content: str


def _to_column_letters(column: int) -> str:
    return (_to_column_letters(column // 26 - 1) if column >= 26 else "") + chr(
        ord("A") + column % 26
    )


def _build_relationships_xml(*targets: tuple[str, str]) -> str:
    relationships = [
        f'<Relationship Id="rId{i}" Type="{DOCUMENT_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for i, (rel_type, target) in enumerate(targets, 1)
    ]
    return f'<Relationships xmlns="{PACKAGE_RELATIONSHIPS_NS}">{"".join(relationships)}</Relationships>'


def build_workbook_bytes(
    rows: list[list],
    shared_strings: bool = False,
    is_1904: bool = False,
    tabs: int = 2,
    respell: Callable[[str], str] = str,
) -> bytes:
    """Build a workbook with rows of strings, numbers and raw cells in its second sheet, stored as ``sheet1.xml``."""
    string_table = []

    def to_raw_cell(value) -> RawCell:
        if not isinstance(value, str):
            return (
                value if isinstance(value, RawCell) else RawCell("", f"<v>{value}</v>")
            )
        text = f'<t xml:space="preserve">{escape(value).replace("\r", "&#13;")}</t>'
        if not shared_strings:
            return RawCell('t="inlineStr"', f"<is>{text}</is>")
        string_table.append(f"<si>{text}</si>")
        return RawCell('t="s"', f"<v>{len(string_table) - 1}</v>")

    def build_row_xml(row_number: int, values: list) -> str:
        cells = {
            f"{_to_column_letters(column)}{row_number}": to_raw_cell(value)
            for column, value in enumerate(values)
            if value is not None
        }
        cells_xml = "".join(
            f'<c r="{address}" {cell.attributes}>{cell.content}</c>'
            for address, cell in cells.items()
        )
        return f'<row r="{row_number}">{cells_xml}</row>'

    rows_xml = "".join(
        build_row_xml(row_number, values)
        for row_number, values in enumerate(rows, start=1)
    )
    sheets_xml = "".join(
        f'<sheet name="Tab{i}" sheetId="{9 - i}" r:id="rId{i}"/>'
        for i in range(1, tabs + 1)
    )
    workbook_xml = (
        f'<workbookPr date1904="{int(is_1904)}"/><sheets>{sheets_xml}</sheets>'
    )
    members = {
        "_rels/.rels": _build_relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{DOCUMENT_RELATIONSHIPS_NS}">{workbook_xml}</workbook>',
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(
            ("worksheet", "worksheets/sheet2.xml"),
            ("worksheet", "/xl/worksheets/sheet1.xml"),
            ("styles", "styles.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": respell(
            f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
        ),
        "xl/worksheets/sheet2.xml": f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData/></worksheet>',
        "xl/styles.xml": STYLES_XML,
        "xl/sharedStrings.xml": f'<sst xmlns="{SPREADSHEET_NS}">{"".join(string_table)}</sst>',
    }
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED) as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def naive_read_cells(content: bytes) -> dict[tuple[int, int], str] | str:
    """Return the second sheet's cell text keyed by (row, column), or an error code if it cannot be read.

    Skips column A and supports only the styles in ``STYLES_XML``.
    """
    try:
        archive = ZipFile(io.BytesIO(content))
    except BadZipFile:
        return "unreadable"
    members = {
        name.rpartition("/")[2]: archive.read(name).decode()
        for name in archive.namelist()
    }
    sheet_rel_ids = re.findall(r'r:id="(\w+)"', members["workbook.xml"])
    if len(sheet_rel_ids) < 2:
        return "no_second_sheet"
    sheet_xml = members[
        re.search(
            rf'Id="{sheet_rel_ids[1]}"[^>]*/(sheet\d\.xml)',
            members["workbook.xml.rels"],
        )[1]
    ]
    string_table = re.findall(
        "<si>(.*?)</si>", members.get("sharedStrings.xml", ""), re.DOTALL
    )
    epoch = (
        datetime(1904, 1, 1)
        if 'date1904="1"' in members["workbook.xml"]
        else datetime(1899, 12, 30)
    )
    column_numbers = {_to_column_letters(i): i + 1 for i in range(100)}
    cells = {}
    for letters, row, attributes, body in re.findall(
        r'<c r="([A-Z]+)(\d+)"([^>/]*)>(.*?)</c>', sheet_xml, re.DOTALL
    ):
        raw_value = "".join(re.findall("<v>(.*?)</v>", body))
        if 't="' in attributes:
            rich_text_xml = (
                string_table[int(raw_value)] if 't="s"' in attributes else body
            )
            text = unescape(
                "".join(re.findall("<t[^>]*>(.*?)</t>", rich_text_xml, re.DOTALL))
            )
        elif re.search('s="[123]"', attributes):
            text = (epoch + timedelta(days=float(raw_value))).isoformat(
                timespec="seconds"
            )
        else:
            text = raw_value.removesuffix(".0")
        if text and letters != "A":
            cells[int(row), column_numbers[letters]] = text
    return cells


def naive_normalize_header(header: str) -> str:
    return "_".join(re.findall(r"[^\W_]+", header.lower()))


def naive_parse_sheet(workbook: dict) -> tuple[tuple, list[dict]]:
    """Return a workbook's validation result and its raw rows, omitting columns absent from the sheet.

    The validation result is (status, offending column names, missing column count, row count).
    """
    cells = naive_read_cells(workbook["content"])
    if isinstance(cells, str):
        return (cells, None, None, None), []
    headers = {
        column: naive_normalize_header(text)
        for (row, column), text in cells.items()
        if row == 1
    }
    rows = defaultdict(dict)
    for (row, column), text in cells.items():
        if row > 1 and column in headers and text not in NULL_VALUES:
            rows[row][headers[column]] = text
    header_counts = Counter(headers.values())
    counts = (len(set(TICKET_COLUMNS) - set(header_counts)), len(rows))
    schema_errors = {
        "duplicate_column": [name for name in header_counts if header_counts[name] > 1],
        "missing_required": {"ticket_id", "ticket_status"} - set(header_counts),
        "unknown_column": set(header_counts) - set(TICKET_COLUMNS),
    }
    for error_code, offending_columns in schema_errors.items():
        if offending_columns:
            return (error_code, ",".join(sorted(offending_columns)), *counts), []
    base_row = dict.fromkeys(header_counts) | {
        "source_file": workbook["source_file"],
        "exported_at": workbook["modified_at"],
    }
    return ("ok", None, *counts), [
        base_row | {"sheet_row": row_number} | row for row_number, row in rows.items()
    ]
