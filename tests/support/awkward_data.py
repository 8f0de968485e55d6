"""Generate small random tables with many nulls, ties, padded strings, boundary dates and duplicate keys.

All names, contact details and malformed strings are synthetic test data.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from stageflow.schemas import (
    ASSOCIATES,
    CLIENTS,
    COUNT_COLUMNS,
    FACTS,
    WATERMARKS,
    MILESTONE_COLUMNS,
    OBJECTS,
    PERSON_COLUMNS,
    REQUIRED_COLUMNS,
    ROSTER,
    SHEET,
    STATUS_COLUMNS,
    TEAMS,
    TICKET_COLUMNS,
    TRACKER,
    WORK_COMPLETED,
    WORK_IN_PROGRESS,
    WORKBOOKS,
)
from stageflow.workflow import STAGES
from tests.support.tables import make_sheet_export
from tests.support.workbooks import build_workbook_bytes

TEXTS = [
    None,
    None,
    "",
    " ",
    "plain",
    ' a, "b" ',
    "two\nlines",
    "cr\r\nlf",
    "back\\slash\\",
    "007",
    "é😀",
    "NULL",
]
CLIENT_NAMES = [
    None,
    "",
    "Pelandu Mart",
    "pelandu mart",
    " Pelandu Mart",
    "Købrin Café, Inc.",
    'Say "Hi"',
    "New Client",
]
PERSON_NAMES = [
    None,
    "",
    " ",
    "-",
    "42",
    "Ann",
    " Ann",
    "ANN\xa0",
    " Bob ",
    "Zoëlin Márvek",
    "Unassigned",
    "Иван",
    "Cy",
    "Dee",
]
VENDORS = [
    None,
    "",
    "Acme",
    "Acme",
    "Acme",
    "acme",
    "Acme ",
    "Bolt_Co (2)",
    "Élan",
    "Zed",
    "😀",
    "\N{FULLWIDTH TILDE}",
]
TEAM_NAMES = [None, "Team Alder", "Team Alder", "Team Birch", "Team New"]
TICKET_STATES = [
    None,
    "",
    "Completed",
    "Completed",
    "Completed",
    "completed",
    "In-progress",
    "On Hold",
    "Rejected",
    "Odd",
]
STAGE_STATES = [
    None,
    "",
    "Completed",
    "Completed",
    "Completed",
    " COMPLETED ",
    "In-progress",
    "re-done (2nd pass)",
    "n'a été",
]
FILE_STATES = [None, "", "Success", "Success", "Failed", "success", "Pending"]
DATE_CELLS = [
    None,
    "",
    "5-Jan-24",
    "05-JAN-24",
    "29-feb-24",
    "29-Feb-23",
    "01-Jan-69",
    "31-Dec-68",
    "0-Jan-24",
    "5-Foo-24",
    "05-Jan-24 ",
    "05-Jan-24\n",
    "05-Jan-2024",
    "2024-01-05",
    "2024-03-10T02:30:00",
    "2024-02-30T00:00:00",
    "2024-01-05T25:00:00",
]
VALID_COUNT_CELLS = [None, "", "0", "7", "007", "3.7", "-3.7", "-0.5", "999999999"]
INVALID_COUNT_CELLS = ["many", " 3", "3\n", "1e3", "1,000", "3.", "1234567890", "٣"]
DAYS = [
    None,
    date(1905, 7, 16),
    date(2022, 4, 30),
    date(2022, 5, 1),
    date(2023, 1, 1),
    date(2024, 12, 30),
    date(2025, 3, 4),
    date(2025, 5, 3),
    date(2025, 5, 25),
    date(2025, 5, 26),
    date(2025, 6, 2),
    date(2025, 6, 30),
    date(2030, 12, 31),
    date(2031, 1, 1),
]
COUNTS = [None, 0, -4, 1, 30, 2_147_483_647]
HOURS_TAKEN = [
    None,
    *map(Decimal, ("0.00", "-24.00", "24.00", "48.00", "0.01", "999999.99")),
]

EXPORT_TIMES = [datetime(2025, 3, day, 2) for day in (2, 9, 16, 23)]
# This timestamp falls in New York's daylight saving time gap.
FILE_WATERMARK = datetime(2025, 3, 9, 2, 30)
UPDATE_TIMES = [
    *(
        FILE_WATERMARK + timedelta(minutes=minutes)
        for minutes in (-30, 0, 29, 30, 59, 89)
    ),
    *(FILE_WATERMARK + timedelta(seconds=seconds) for seconds in (0.25, 0.75)),
    *(EXPORT_TIMES[1] + timedelta(days=days) for days in (-14, 2, 2.01, 9)),
]

VALUE_POOLS = {
    "client": CLIENT_NAMES,
    "vendor_name": VENDORS,
    "e_mail_address": [None] * 40
    + ["-", *(f" Mail{number}@Test.example" for number in range(40))],
    "contact_number": [None] * 40
    + ["12-34", *(f"+00 555 01{number:02d}" for number in range(40))],
    "gst_details": [None] * 60 + ["none", *(f"tax{number} " for number in range(40))],
    "reupload_master_products_count": [
        None,
        "",
        " 12 ",
        "3",
        "3.5",
        "1234567890",
        "few",
    ],
    **dict.fromkeys(PERSON_COLUMNS, PERSON_NAMES),
    **dict.fromkeys(STATUS_COLUMNS, STAGE_STATES),
    "ticket_status": TICKET_STATES,
}


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate random rows for every table, enforcing only the key constraints."""
    rng = random.Random(seed)
    choice = rng.choice
    ticket_ids = [f"T{number}" for number in range(90)] + [
        "t1",
        "😀",
        "\N{FULLWIDTH TILDE}",
    ]

    def make_ticket(ticket_id: str | None, dates: list, counts: list) -> dict:
        pools = (
            VALUE_POOLS
            | dict.fromkeys(MILESTONE_COLUMNS, dates)
            | dict.fromkeys(COUNT_COLUMNS, counts)
        )
        row = {name: choice(pools.get(name, TEXTS)) for name in TICKET_COLUMNS} | {
            "ticket_id": ticket_id
        }
        return row | (
            {stage.status: "Completed" for stage in STAGES}
            if rng.random() < 0.7
            else {}
        )

    def make_sheet_row() -> dict:
        raw_id = choice(
            [
                None,
                "",
                "\xa0",
                "T0",
                "T0",
                f"\t{choice(ticket_ids)}\xa0",
                *rng.sample(ticket_ids, 10),
            ]
        )
        return make_ticket(
            raw_id, DATE_CELLS, VALID_COUNT_CELLS * 40 + INVALID_COUNT_CELLS
        )

    def make_stored_tickets() -> list[dict]:
        return [
            make_ticket(ticket_id, DAYS, COUNTS)
            | {"insert_date": choice(EXPORT_TIMES[:3])}
            for ticket_id in rng.sample(ticket_ids, 55)
        ]

    def make_bucket_object() -> dict:
        prefix = choice(
            [
                "",
                "/",
                "Success/",
                "c/Success_1/",
                "c/Failed_1/",
                "d/Failed_2_b/",
                "c/Pending/",
                "c/_x/",
            ]
        )
        people = rng.choices(
            ["Ann", " Bob (2) ", "", "A (x) B (y(z))", "Cy\xa0(a\nb)"],
            k=choice([0, 1, 2, 2, 3]),
        )
        name = (
            prefix
            + "$#$".join([choice(VENDORS[1:]), *people])
            + choice([".xlsx"] * 6 + [".xlsx.xlsx", ".XLSX", "/"])
        )
        return {
            "name": name,
            "time_created": choice(UPDATE_TIMES),
            "updated": choice(UPDATE_TIMES),
        }

    def make_tracker_row(file_id: str) -> dict:
        people = {
            "qc_done_by": choice(PERSON_NAMES),
            "uploaded_by": choice(PERSON_NAMES),
        }
        dates = {
            "create_date": choice(DAYS),
            "modified_date": choice(DAYS),
            "insert_date": EXPORT_TIMES[0],
        }
        filename = choice([*VENDORS, "Acne", "Zedd"])
        return (
            {"file_id": file_id, "filename": filename, "status": choice(FILE_STATES)}
            | people
            | dates
        )

    def make_fact_row(fact_id: int, ticket_id: str, stage_order: int) -> dict:
        return {
            "fact_id": fact_id,
            "ticket_id": ticket_id,
            "stage_order": stage_order,
            "vendor_name": choice(VENDORS),
            "client_id": choice([None, 0, 1, 2, 2, 2, 3, 5, 6, 9_000]),
            "associate_id": choice([None, 1, 1, 1, 2, 3, 4, 5, 9_000]),
            "stage_status": choice(STAGE_STATES),
            "ticstatus_id": choice([None, 0, 1, 1, 2, 3, 5, 9, 11]),
            "start_date": choice(DAYS),
            "closed_date": choice(DAYS),
            "no_of_products": choice(COUNTS),
            "no_of_categories": choice(COUNTS),
            "duration_hrs": choice(HOURS_TAKEN),
            "last_updated_at": EXPORT_TIMES[0],
        }

    def make_workbook(number: int) -> dict:
        columns = list(
            dict.fromkeys([*rng.sample(TICKET_COLUMNS, 50), *REQUIRED_COLUMNS])
        )
        rows = [
            [1, *map(make_sheet_row().get, columns)] for _ in range(choice([0, 5, 12]))
        ]
        headers = [
            "No",
            *(f" {name.replace('_', ' ').title()}." for name in columns),
            choice([None] * 5 + ["Extra", "TICKET ID"]),
        ]
        content = build_workbook_bytes(
            [headers, *rows], shared_strings=choice([True, False])
        )
        return {
            "source_file": f"desk/{number}.xlsx",
            "modified_at": choice(EXPORT_TIMES),
            "content": content[: choice([None] * 8 + [900])],
        }

    objects = [make_bucket_object() for _ in range(200)]
    listing_rows = [
        row | {"listed_at": listed_at}
        for listed_at in EXPORT_TIMES[1:]
        for row in rng.sample(objects, 90)
    ]
    unique_listing_rows = list(
        {(row["listed_at"], row["name"]): row for row in listing_rows}.values()
    )
    fact_keys = rng.sample(
        [
            (ticket_id, stage_order)
            for ticket_id in ticket_ids
            for stage_order in (1, 2, 3, 4, 7)
        ],
        330,
    )
    file_ids = sorted(
        {
            f"{choice(VENDORS[1:])}_{choice(UPDATE_TIMES):%Y-%m-%d %H:%M:%S}"
            for _ in range(40)
        }
    )
    watermarks = {
        WORK_COMPLETED: EXPORT_TIMES[1],
        WORK_IN_PROGRESS: EXPORT_TIMES[0],
        TRACKER: FILE_WATERMARK,
    }
    associate_names = ["Ann", " Bob ", "Zoëlin Márvek", "Unassigned", "Cy", "Idle"]
    return {
        SHEET: [
            row
            for exported_at in EXPORT_TIMES
            for row in make_sheet_export(
                exported_at, *(make_sheet_row() for _ in range(90))
            )
        ],
        WORKBOOKS: [make_workbook(number) for number in range(20)],
        OBJECTS: unique_listing_rows + unique_listing_rows[:20],
        ROSTER: [
            {
                "line_no": line_no,
                "associate_name": name,
                "team_name": choice(TEAM_NAMES),
                "team_lead": choice(PERSON_NAMES),
            }
            for line_no, name in zip(
                rng.sample(range(100), 31),
                [*PERSON_NAMES, *PERSON_NAMES, "Idle", "Idle", "Nobody"],
                strict=True,
            )
        ],
        WORK_COMPLETED: make_stored_tickets(),
        WORK_IN_PROGRESS: make_stored_tickets(),
        TRACKER: list(map(make_tracker_row, file_ids)),
        FACTS: [
            make_fact_row(3 * number - 5, *fact_key)
            for number, fact_key in enumerate(fact_keys)
        ],
        CLIENTS: [
            {"client_id": client_id, "client_name": name}
            for client_id, name in enumerate(CLIENT_NAMES[:-1])
        ],
        ASSOCIATES: [
            {"associate_id": associate_id, "associate_name": name}
            for associate_id, name in enumerate(associate_names, start=1)
        ],
        TEAMS: [
            {"team_id": 1, "team_name": "Team Alder", "team_lead": "Ann"},
            {"team_id": 4, "team_name": "Team Birch"},
        ],
        WATERMARKS: [
            {"table_name": name, "last_loaded_at": watermark}
            for name, watermark in watermarks.items()
        ],
    }
