"""Ticket workflow definitions: stages, statuses, defaults and the reporting calendar."""

from datetime import date, datetime
from typing import NamedTuple


class Stage(NamedTuple):
    """A workflow stage and the names of the ticket columns that describe it."""

    order: int
    code: str
    name: str
    color: str
    person: str
    status: str
    start: str
    closed: str
    products: str
    categories: str


class TicketStatus(NamedTuple):
    """A known ticket status. ``is_final`` marks terminal statuses."""

    id: int
    name: str
    is_final: bool


# The four stages in workflow order. Scraping is attributed to the ticket's owner. The quality
# check has no count columns of its own, so it reuses those of the upload stage.
STAGES = (
    Stage(
        order=1,
        code="S",
        name="Scrapped",
        color="green",
        person="catalogue_associate",
        status="status_s",
        start="start_dt_s",
        closed="closed_dt_s",
        products="no_of_products_s",
        categories="no_of_categories_s",
    ),
    Stage(
        order=2,
        code="C",
        name="Cleaned",
        color="black",
        person="assignee_c",
        status="status_c",
        start="start_dt_c",
        closed="closed_dt_c",
        products="no_of_products_c",
        categories="no_of_categories_c",
    ),
    Stage(
        order=3,
        code="QC",
        name="Quality-Check",
        color="blue",
        person="assignee_qc",
        status="status_qc",
        start="start_dt_qc",
        closed="closed_date_qc",
        products="no_of_products_u",
        categories="no_of_categories_u",
    ),
    Stage(
        order=4,
        code="U",
        name="Upload",
        color="purple",
        person="assignee_u",
        status="status_u",
        start="start_dt_u",
        closed="uploaded_date_u",
        products="no_of_products_u",
        categories="no_of_categories_u",
    ),
)
FIRST_STAGE, UPLOAD_STAGE = STAGES[0], STAGES[-1]

# Known ticket statuses. Fact tables store these ids, so they must never change.
TICKET_STATUSES = (
    TicketStatus(1, "In-progress", False),
    TicketStatus(2, "On Hold", False),
    TicketStatus(3, "Rejected", True),
    TicketStatus(4, "Repeated", True),
    TicketStatus(5, "Completed", True),
    TicketStatus(6, "To Do", False),
    TicketStatus(7, "Website Not Found", True),
    TicketStatus(8, "To Do (Services)", False),
    TicketStatus(9, "To Do (Mapping)", False),
    TicketStatus(10, "Products details not found", True),
)
COMPLETED = "Completed"
COMPLETED_ID = next(status.id for status in TICKET_STATUSES if status.name == COMPLETED)
OPEN_STATUS_IDS = tuple(status.id for status in TICKET_STATUSES if not status.is_final)
LOST_STATUSES = tuple(
    status.name
    for status in TICKET_STATUSES
    if status.is_final and status.name != COMPLETED
)

# Defaults for a status or assignee missing from the sheet.
DEFAULT_STATUS = "In-progress"
UNASSIGNED = "Unassigned"

# Upload outcomes, matching the folder names in the bucket.
FILE_SUCCESS = "Success"
FILE_FAILED = "Failed"

# The first and last day of the reporting calendar.
CALENDAR_START = date(2022, 5, 1)
CALENDAR_END = date(2030, 12, 31)

# The high-water mark of a source that has never been loaded.
INITIAL_WATERMARK = datetime(1900, 1, 1)

# Defaults for the current time and date. Jobs never read the system clock, so runs are reproducible.
DEFAULT_RUN_TIME = datetime(2025, 7, 1)
REPORT_DATE = date(2025, 6, 2)
