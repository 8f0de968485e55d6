"""Tests for workbook decoding, validation and import."""

import os
import random
import re
from collections import defaultdict
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import DataFrame

from stageflow.audits.inputs import workbook_header_drift
from stageflow.operators.cleaning import clean_rows
from stageflow.plans.intake import (
    QUARANTINED_FILES,
    import_workbooks,
    read_workbook_sheet,
    validate_workbooks,
)
from stageflow.schemas import TICKET_COLUMNS, WORKBOOKS
from stageflow.sources import workbooks
from stageflow.sources.warehouse import read_table
from stageflow.sources.workbooks import (
    NULL_VALUES,
    decode_workbooks,
    summarize_file_validation,
    read_workbook_folder,
    get_rejected_files,
    extract_sheet_cells,
    extract_sheet_headers,
    extract_sheet_rows,
)
from tests.support.sql_warehouse import SqlWarehouse
from tests.support.tables import (
    assert_matches_sql,
    assert_same_rows,
    read_rows,
    collect_sorted_rows,
    create_table_df,
)
from tests.support.workbooks import (
    RawCell,
    naive_read_cells,
    naive_normalize_header,
    naive_parse_sheet,
    build_workbook_bytes,
)

MODIFIED_AT = datetime(2025, 3, 9, 2, 30)
HEADERS = ["No", "Ticket ID", "Ticket Status"]


def decode_workbook_files(spark, **files: bytes) -> DataFrame:
    rows = [
        {"source_file": name, "modified_at": MODIFIED_AT, "content": content}
        for name, content in files.items()
    ]
    return decode_workbooks(create_table_df(spark, WORKBOOKS, rows))


def test_decodes_all_cell_types_as_text(spark):
    cases = [
        (" padded & <kept>\r\n", " padded & <kept>\r\n"),
        (
            RawCell(
                't="inlineStr"',
                "<is><r><t>Ac</t></r><r><t>me</t></r><rPh><t>hint</t></rPh></is>",
            ),
            "Acme",
        ),
        (RawCell('t="str"', '<f>"a"&amp;"b"</f><v>ab</v>'), "ab"),
        (RawCell("", "<f>2+3</f><v>5</v>"), "5"),
        (RawCell('t="b"', "<v>1</v>"), "True"),
        (RawCell('t="b"', "<v>0</v>"), "False"),
        (RawCell("", "<v>12.0</v>"), "12"),
        (RawCell("", "<v>-3.7000000000000002</v>"), "-3.7"),
        (RawCell("", "<v>1.5E+20</v>"), "150000000000000000000"),
        (RawCell("", "<v>1E-7</v>"), "0.0000001"),
        (RawCell('s="1"', "<v>45296</v>"), "2024-01-05T00:00:00"),
        (RawCell('s="2"', "<v>45296.9999999</v>"), "2024-01-06T00:00:00"),
        (RawCell('s="3"', "<v>59.5625</v>"), "1900-02-28T13:30:00"),
        (RawCell('t="d"', "<v>2024-01-05T13:30:00Z</v>"), "2024-01-05T13:30:00"),
        (RawCell('s="4"', "<v>45296</v>"), "45296"),
        (RawCell('s="1"', "<v>9E+9</v>"), None),
        (RawCell('t="e"', "<v>#DIV/0!</v>"), None),
        (RawCell("", "<f>A1</f>"), None),
        ("", None),
        ("N/A", None),
        (" N/A", " N/A"),
    ]
    content = build_workbook_bytes(
        [["No", "Value"], *[["dropped", cell] for cell, _ in cases]]
    )
    expected = [
        (row, 2, "value", text) for row, (_, text) in enumerate(cases, start=2) if text
    ]
    assert (
        collect_sorted_rows(
            extract_sheet_cells(decode_workbook_files(spark, book=content)).drop(
                "source_file"
            )
        )
        == expected
    )


def test_uses_workbook_date_system_and_keeps_cells_without_headers(spark):
    content = build_workbook_bytes(
        [[], [], [None, None, RawCell('s="1"', "<v>43834</v>")]], is_1904=True
    )
    assert collect_sorted_rows(
        extract_sheet_cells(decode_workbook_files(spark, book=content))
    ) == [("book", 3, 3, None, "2024-01-05T00:00:00")]


def test_validation_reports_first_failed_check_per_file(spark):
    # The corrupt files are synthetic test data.
    blocks_df = decode_workbook_files(
        spark,
        a_empty=b"",
        b_cut_short=build_workbook_bytes([HEADERS])[:-40],
        c_bad_xml=build_workbook_bytes([HEADERS, [1, "T1"], [2, RawCell("", "<v>1")]]),
        d_bad_string=build_workbook_bytes(
            [HEADERS, [1, RawCell('t="s"', "<v>99</v>")]]
        ),
        d_off_the_grid=build_workbook_bytes(
            [HEADERS], respell=lambda xml: xml.replace('"C1"', '"ZZZZZZ1"')
        ),
        e_one_tab=build_workbook_bytes([HEADERS], tabs=1),
        f_twice=build_workbook_bytes([["No", "Zip", "zip ", "City", "CITY", "city"]]),
        g_no_key=build_workbook_bytes([["Ticket ID", "Extra"], [1, "x"]]),
        h_unknown=build_workbook_bytes([[*HEADERS, "Été", "Extra"]]),
        i_no_rows=build_workbook_bytes([HEADERS, [1, "N/A", None, "no header"]]),
    )
    assert [
        row[1:] for row in collect_sorted_rows(summarize_file_validation(blocks_df))
    ] == [
        *[("unreadable", None, None, None)] * 5,
        ("no_second_sheet", None, None, None),
        ("duplicate_column", "city,zip", 62, 0),
        ("missing_required", "ticket_id,ticket_status", 63, 1),
        ("unknown_column", "extra,été", 61, 0),
        ("ok", None, 61, 0),
    ]
    assert extract_sheet_cells(blocks_df).filter("source_file < 'f'").isEmpty()


def test_workbook_split_across_tasks_is_accepted_or_rejected_atomically(
    spark, monkeypatch
):
    monkeypatch.setattr(workbooks, "SHARE_BYTES", 5_000)
    expected = [(row_number, f"T{row_number}") for row_number in range(2, 4_000)]
    rows = [HEADERS, *expected]
    # The corrupt files are synthetic test data.
    blocks_df = decode_workbook_files(
        spark,
        whole=build_workbook_bytes(rows),
        one_bad_cell=build_workbook_bytes([*rows, [1, RawCell("", "<v>x</v>")]]),
        cut_short=build_workbook_bytes(rows)[:-40],
    )
    assert min(collect_sorted_rows(blocks_df, "shares")) > (1,)
    assert (
        collect_sorted_rows(extract_sheet_rows(blocks_df), "sheet_row", "ticket_id")
        == expected
    )
    assert collect_sorted_rows(
        summarize_file_validation(blocks_df), "verdict", "data_rows"
    ) == [("ok", 3_998), *[("unreadable", None)] * 2]
    assert (
        get_rejected_files(blocks_df).count()
        == extract_sheet_headers(blocks_df).count()
        == 2
    )


@pytest.mark.parametrize(
    "respell",
    [
        lambda xml: re.sub(r' r="\w+"', "", xml),
        lambda xml: re.sub("<(/?)", r"<\1x:", xml).replace("xmlns=", "xmlns:x="),
        lambda xml: xml.replace('<row r="4"></row>', '<row r="4"/>').replace(
            "<row", "\n  <row"
        ),
    ],
    ids=["no addresses", "prefixed tags", "indented with an empty row"],
)
def test_equivalent_sheet_xml_yields_same_rows_when_split(spark, monkeypatch, respell):
    monkeypatch.setattr(workbooks, "SHARE_BYTES", 700)
    rows = [
        HEADERS,
        *[
            [] if row_number == 4 else [row_number, f"T{row_number}"]
            for row_number in range(2, 12)
        ],
    ]
    actual_df = extract_sheet_rows(
        decode_workbook_files(spark, book=build_workbook_bytes(rows, respell=respell))
    )
    assert collect_sorted_rows(actual_df, "sheet_row", "ticket_id") == [
        tuple(row) for row in rows[1:] if row
    ]


def test_columns_missing_from_file_are_not_filled_with_defaults(spark):
    content = build_workbook_bytes(
        [
            [*HEADERS, "Uploaded Date (U)", "Start Dt (S)", "No. of Products (S)"],
            [1, "T1", None, "5-Jan-24"],
        ]
    )
    (row,) = clean_rows(
        extract_sheet_rows(decode_workbook_files(spark, book=content))
    ).collect()
    assert (row.start_dt_s, row.ticket_status, row.no_of_products_s) == (
        date(2024, 1, 5),
        "In-progress",
        0,
    )
    assert (row.start_dt_c, row.status_c, row.no_of_products_c) == (None, None, None)


def test_reads_workbook_folder_recursively(spark, tmp_path, unhelpful_session):
    path = tmp_path / "old desk" / "Tracker #1.xlsx"
    path.parent.mkdir()
    path.write_bytes(build_workbook_bytes([HEADERS, [1, "T1"]]))
    os.utime(path, (MODIFIED_AT.replace(tzinfo=UTC).timestamp(),) * 2)
    (tmp_path / "notes.txt").write_text("not a workbook")
    rows_df = extract_sheet_rows(
        decode_workbooks(read_workbook_folder(spark, str(tmp_path)))
    )
    assert collect_sorted_rows(rows_df, "source_file", "exported_at", "ticket_id") == [
        ("old desk/Tracker #1.xlsx", MODIFIED_AT, "T1")
    ]


def test_every_workbook_in_a_folder_is_loaded_or_quarantined(spark, tmp_path):
    file_names = [".hidden.xlsx", "_c.xlsx", "_north/b.xlsx", "a.xlsx"]
    (tmp_path / "_north").mkdir()
    (tmp_path / "empty.xlsx").touch()
    for name in file_names:
        (tmp_path / name).write_bytes(build_workbook_bytes([HEADERS, [1, "T1"]]))
    blocks_df = decode_workbooks(read_workbook_folder(spark, str(tmp_path)))
    assert collect_sorted_rows(extract_sheet_rows(blocks_df), "source_file") == [
        (name,) for name in file_names
    ]
    assert collect_sorted_rows(
        get_rejected_files(blocks_df), "source_file", "verdict"
    ) == [("empty.xlsx", "unreadable")]


def test_many_similarly_sized_workbooks_are_not_split(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(workbooks, "SHARE_BYTES", 1_000)
    rng = random.Random(1)
    for file_index in range(4 * spark.sparkContext.defaultParallelism):
        rows = [[row, rng.randbytes(40).hex()] for row in range(100)]
        (tmp_path / f"{file_index}.xlsx").write_bytes(
            build_workbook_bytes([HEADERS, *rows])
        )
    assert set(
        collect_sorted_rows(
            decode_workbooks(read_workbook_folder(spark, str(tmp_path))), "shares"
        )
    ) == {(1,)}


def test_cells_and_headers_match_naive_reader(spark, data_dir):
    expected_cells = []
    mtimes_by_header = defaultdict(dict)
    for file in read_rows(data_dir, WORKBOOKS):
        cell_texts = naive_read_cells(file["content"])
        for (row, column), text in (
            {} if isinstance(cell_texts, str) else cell_texts
        ).items():
            if row == 1:
                mtimes_by_header[text][file["source_file"]] = file["modified_at"]
            elif text not in NULL_VALUES:
                header = cell_texts.get((1, column))
                expected_cells.append(
                    (
                        file["source_file"],
                        row,
                        column,
                        header and naive_normalize_header(header),
                        text,
                    )
                )
    expected_headers = [
        (
            text,
            naive_normalize_header(text),
            naive_normalize_header(text) in TICKET_COLUMNS,
            len(mtimes),
            min(mtimes.values()),
            max(mtimes.values()),
        )
        for text, mtimes in mtimes_by_header.items()
    ]
    assert_same_rows(
        collect_sorted_rows(read_workbook_sheet(spark, data_dir)), expected_cells
    )
    assert_same_rows(
        collect_sorted_rows(workbook_header_drift(spark, data_dir)), expected_headers
    )


def test_validation_matches_naive_reader_and_quarantines_rejected_files(
    spark, data_dir, tmp_path
):
    expected_results = [
        (file["source_file"], *naive_parse_sheet(file)[0])
        for file in read_rows(data_dir, WORKBOOKS)
    ]
    assert_same_rows(
        collect_sorted_rows(validate_workbooks(spark, data_dir, tmp_path)),
        expected_results,
    )
    quarantined_df = read_table(spark, tmp_path, QUARANTINED_FILES).drop("modified_at")
    assert_same_rows(
        collect_sorted_rows(quarantined_df),
        [result[:3] for result in expected_results if result[1] != "ok"],
    )


def test_imported_rows_match_naive_reader(spark, data_dir):
    reference_warehouse = SqlWarehouse(data_dir)
    reference_warehouse.take_sheet_from_workbooks()
    imported_df = import_workbooks(spark, data_dir)
    assert_matches_sql(
        imported_df,
        reference_warehouse.connection,
        f"SELECT {', '.join(imported_df.columns)} FROM cleaned",
    )
