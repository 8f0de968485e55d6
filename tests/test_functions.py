"""Unit tests for column expressions."""

from collections.abc import Callable, Iterable
from datetime import date, datetime, timedelta
from functools import partial

import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F

from stageflow.functions.cells import is_bad_count, parse_count, parse_date
from stageflow.functions.dates import calendar_attributes, stage_duration, week_label
from stageflow.functions.object_names import (
    parse_checker_and_uploader,
    file_vendor,
    file_version_id,
    folder_status,
    normalize_person_name,
)
from stageflow.functions.statuses import associate_key, route
from stageflow.functions.text import normalize_header, strip_white_space, title_case
from stageflow.schemas import (
    DATE,
    TEXT,
    TIMESTAMP,
    WORK_COMPLETED,
    WORK_IN_PROGRESS,
    build_schema,
)
from stageflow.sources.literals import create_literal_table


def evaluate(
    spark, expression: Callable[[Column], Column], values: Iterable, data_type=TEXT
) -> dict:
    df = create_literal_table(
        spark, build_schema(value=data_type), [(value,) for value in values]
    )
    return dict(df.select("value", expression(F.col("value"))).collect())


TEXT_CASES = {
    parse_date: {
        "5-JAN-24": date(2024, 1, 5),
        "05-jan-68": date(2068, 1, 5),
        "05-Jan-69": date(1969, 1, 5),
        "29-Feb-00": date(2000, 2, 29),
        "29-Feb-72": date(1972, 2, 29),
        "2024-01-05T23:59:59": date(2024, 1, 5),
        **dict.fromkeys(
            [
                None,
                "",
                "31-Feb-24",
                "05-Jan-2024",
                "5-January-24",
                " 5-Jan-24",
                "5-Jan-24\n",
            ]
        ),
        **dict.fromkeys(
            [
                "2024-01-05",
                "2024-13-01T00:00:00",
                "2024-01-05T24:00:00",
                "0000-01-01T00:00:00",
            ]
        ),
    },
    parse_count: {
        None: 0,
        "": 0,
        "3.7": 3,
        "-3.7": -3,
        "-0.9": 0,
        "007": 7,
        "999999999.99999999999": 999_999_999,
    },
    is_bad_count: {
        None: False,
        "": False,
        "-1.5": False,
        **dict.fromkeys([" ", "3\n", "+3", ".5", "1234567890", "٣"], True),
    },
    strip_white_space: {
        None: None,
        "\xa0 T 1\t\r\n": "T 1",
        "\N{IDEOGRAPHIC SPACE}": "",
        "à": "à",
    },
    title_case: {
        None: None,
        "": "",
        "In-progress": "In-Progress",
        "ON HOLD ": "On Hold ",
        "re-done (2ND pass)": "Re-Done (2nd Pass)",
        "n'a été_fait😀x": "N'A Été_Fait😀X",
    },
    normalize_header: {
        " No. of Products (S) ": "no_of_products_s",
        "E-mail\nAddress": "e_mail_address",
        "a__b_": "a_b",
        "#": "",
    },
    normalize_person_name: {
        "Ann (2)": "Ann",
        "A (x) B (y(z))": "A B)",
        "(a\nb)": "(a\nb)",
        "\xa0(x)": "",
    },
    file_vendor: {
        "x/V (2)$#$Ann.xlsx": "V (2)",
        "V.xlsx.xlsx": "V",
        "V$#.xlsx$Ann.xlsx": "V",
        "x/.xlsx": "",
    },
    folder_status: {
        "p/Success_1_b/a.xlsx": "Success",
        "Pending/a.xlsx": "Pending",
        "a.xlsx": "Unknown",
        "p//a.xlsx": "",
    },
    associate_key: {
        None: "Unassigned",
        "  ": "Unassigned",
        " Bob ": "Bob",
        "Bob\xa0": "Bob\xa0",
    },
    route: {
        "Completed": WORK_COMPLETED,
        **dict.fromkeys([None, "completed", "Rejected"], WORK_IN_PROGRESS),
    },
}


@pytest.mark.parametrize(
    "expression", TEXT_CASES, ids=lambda expression: expression.__name__
)
def test_text_expression(spark, expression):
    assert evaluate(spark, expression, TEXT_CASES[expression]) == TEXT_CASES[expression]


def test_parses_checker_and_uploader_from_two_or_three_part_filenames(spark):
    cases = {
        "x/V$#$Ann (2)$#$ Bob.xlsx": ["Ann", "Bob"],
        "V$#$Ann.xlsx": ["Ann", "Backend"],
        "V$#$Ann$#$.xlsx": ["Ann", ""],
        "V.xlsx": ["Backend", "Backend"],
        "V$#$a$#$b$#$c.xlsx": ["Backend", "Backend"],
    }
    assert (
        evaluate(
            spark,
            lambda path: F.array(*parse_checker_and_uploader(path).values()),
            cases,
        )
        == cases
    )


def test_version_id_truncates_to_seconds_and_ignores_session_timezone(
    spark, unhelpful_session
):
    cases = {
        datetime(2025, 3, 9, 2, 30, 0, 900_000): "V_2025-03-09 02:30:00",
        datetime(2024, 1, 5): "V_2024-01-05 00:00:00",
    }
    assert (
        evaluate(spark, partial(file_version_id, F.lit("V.xlsx")), cases, TIMESTAMP)
        == cases
    )


def test_calendar_attributes_use_iso_week_and_calendar_year(spark):
    new_year = date(2023, 1, 1)
    (attributes,) = evaluate(
        spark,
        lambda day: F.struct(*calendar_attributes(day).values()),
        [new_year],
        DATE,
    ).values()
    assert tuple(attributes) == (1, 1, 2023, "2023-01", "Q1", 52, "Sunday")
    assert evaluate(spark, week_label, [new_year], DATE) == {new_year: "2022-W52"}


def test_stage_duration_allows_negative_values_and_is_null_on_overflow(spark):
    start = date(2024, 1, 3)
    cases = {
        None: None,
        date(2024, 1, 2): -24,
        start + timedelta(41_666): 999_984,
        start + timedelta(41_667): None,
    }
    assert evaluate(spark, partial(stage_duration, F.lit(start)), cases, DATE) == cases
