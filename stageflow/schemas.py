"""Names, schemas and keys of the input and warehouse tables. Timestamps are timezone-naive and represent UTC."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

SHEET = "ticket_sheet"
WORKBOOKS = "ticket_workbooks"
OBJECTS = "bucket_objects"
ROSTER = "team_roster"

WORK_COMPLETED = "work_completed"
WORK_IN_PROGRESS = "work_in_progress"
TRACKER = "file_tracker"
FACTS = "fact_catalog_activity"
CLIENTS = "dim_clients"
ASSOCIATES = "dim_catalog_associates"
TEAMS = "dim_teams"
TEAM_MAP = "associate_team_map"
STAGE_LOOKUP = "dim_stages"
STATUS_LOOKUP = "dim_ticket_status"
CALENDAR = "dim_dates"
WATERMARKS = "etl_metadata"
KPI = "kpi_table"
KPI_CHANGES = "kpi_changes"

# In load order: if a ticket appears in both tables, the later table takes precedence.
TICKET_TABLES = (WORK_COMPLETED, WORK_IN_PROGRESS)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
HOURS = DecimalType(8, 2)

# Ticket columns in sheet order. The date columns appear in workflow order.
TICKET_TYPES = {
    "lead_generation_dt": DATE,
    "source": TEXT,
    "client": TEXT,
    "vendor_type": TEXT,
    "ticket_id": TEXT,
    "vendor_name": TEXT,
    "category": TEXT,
    "nature_of_business": TEXT,
    "address_details": TEXT,
    "city": TEXT,
    "region": TEXT,
    "zip_code": TEXT,
    "name_of_poc": TEXT,
    "website": TEXT,
    "e_mail_address": TEXT,
    "contact_number": TEXT,
    "gst_details": TEXT,
    "documents": TEXT,
    "status_bd": TEXT,
    "status_crm": TEXT,
    "comments_bd": TEXT,
    "remarks_bd": TEXT,
    "raw_qc_status": TEXT,
    "raw_qc_remarks": TEXT,
    "ticket_status": TEXT,
    "ticket_comments": TEXT,
    "ticket_assigned_dt": DATE,
    "catalogue_associate": TEXT,
    "prod_type_s": TEXT,
    "status_s": TEXT,
    "assignee_s": TEXT,
    "assigned_dt_s": DATE,
    "start_dt_s": DATE,
    "closed_dt_s": DATE,
    "no_of_products_s": INT,
    "no_of_categories_s": INT,
    "remarks_s": TEXT,
    "prod_type_c": TEXT,
    "status_c": TEXT,
    "assignee_c": TEXT,
    "assigned_dt_c": DATE,
    "start_dt_c": DATE,
    "closed_dt_c": DATE,
    "no_of_products_c": INT,
    "no_of_categories_c": INT,
    "remarks_c": TEXT,
    "prod_type_qc": TEXT,
    "status_qc": TEXT,
    "assignee_qc": TEXT,
    "assigned_dt_qc": DATE,
    "start_dt_qc": DATE,
    "closed_date_qc": DATE,
    "prod_type_u": TEXT,
    "status_u": TEXT,
    "assignee_u": TEXT,
    "assigned_dt_u": DATE,
    "start_dt_u": DATE,
    "uploaded_date_u": DATE,
    "no_of_products_u": INT,
    "no_of_categories_u": INT,
    "reupload_master_products_count": TEXT,
    "reupload_mapping_count": TEXT,
    "remarks_qc_u": TEXT,
}
TICKET_COLUMNS = tuple(TICKET_TYPES)
TICKET_DETAIL_COLUMNS = tuple(name for name in TICKET_COLUMNS if name != "ticket_id")
MILESTONE_COLUMNS = tuple(
    name for name, data_type in TICKET_TYPES.items() if data_type == DATE
)
COUNT_COLUMNS = tuple(
    name for name, data_type in TICKET_TYPES.items() if data_type == INT
)
STATUS_COLUMNS = ("ticket_status", "status_s", "status_c", "status_qc", "status_u")
PERSON_COLUMNS = (
    "catalogue_associate",
    "assignee_s",
    "assignee_c",
    "assignee_qc",
    "assignee_u",
)
REQUIRED_COLUMNS = ("ticket_id", "ticket_status")

# Sort key for sheet rows. Deduplication keeps the last row per ticket.
SHEET_ORDER = ("exported_at", "source_file", "sheet_row")

# Optional raw sheet column listing the ticket columns missing from the row's source file.
ABSENT_COLUMNS = "absent"


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


TICKET_SCHEMA = build_schema(**TICKET_TYPES)
STORED_TICKET_SCHEMA = build_schema(
    **{"ticket_id": TEXT} | TICKET_TYPES, insert_date=TIMESTAMP
)

SCHEMAS = {
    SHEET: build_schema(
        source_file=TEXT,
        sheet_row=BIGINT,
        exported_at=TIMESTAMP,
        **dict.fromkeys(TICKET_COLUMNS, TEXT)
    ),
    WORKBOOKS: build_schema(
        source_file=TEXT, modified_at=TIMESTAMP, content=BinaryType()
    ),
    OBJECTS: build_schema(
        name=TEXT, time_created=TIMESTAMP, updated=TIMESTAMP, listed_at=TIMESTAMP
    ),
    ROSTER: build_schema(
        line_no=BIGINT, associate_name=TEXT, team_name=TEXT, team_lead=TEXT
    ),
    WORK_COMPLETED: STORED_TICKET_SCHEMA,
    WORK_IN_PROGRESS: STORED_TICKET_SCHEMA,
    TRACKER: build_schema(
        file_id=TEXT,
        filename=TEXT,
        qc_done_by=TEXT,
        uploaded_by=TEXT,
        create_date=DATE,
        modified_date=DATE,
        status=TEXT,
        insert_date=TIMESTAMP,
    ),
    FACTS: build_schema(
        fact_id=BIGINT,
        ticket_id=TEXT,
        vendor_name=TEXT,
        client_id=BIGINT,
        associate_id=BIGINT,
        stage_order=INT,
        stage_status=TEXT,
        ticstatus_id=INT,
        start_date=DATE,
        closed_date=DATE,
        no_of_products=INT,
        no_of_categories=INT,
        duration_hrs=HOURS,
        last_updated_at=TIMESTAMP,
    ),
    CLIENTS: build_schema(client_id=BIGINT, client_name=TEXT),
    ASSOCIATES: build_schema(associate_id=BIGINT, associate_name=TEXT),
    TEAMS: build_schema(team_id=BIGINT, team_name=TEXT, team_lead=TEXT),
    TEAM_MAP: build_schema(associate_name=TEXT, team_name=TEXT),
    STAGE_LOOKUP: build_schema(
        stage=TEXT, stage_name=TEXT, stage_order=INT, stage_color=TEXT
    ),
    STATUS_LOOKUP: build_schema(
        ticket_status_id=INT, ticket_status=TEXT, is_final=BOOLEAN
    ),
    CALENDAR: build_schema(
        date_id=DATE,
        day=INT,
        month=INT,
        year=INT,
        month_year=TEXT,
        quarter=TEXT,
        week=INT,
        day_of_week=TEXT,
    ),
    WATERMARKS: build_schema(table_name=TEXT, last_loaded_at=TIMESTAMP),
    KPI: build_schema(
        fact_id=BIGINT,
        ticket_id=TEXT,
        client_id=BIGINT,
        client_name=TEXT,
        associate_id=BIGINT,
        associate_name=TEXT,
        team_id=BIGINT,
        team_name=TEXT,
        team_lead=TEXT,
        stage=TEXT,
        stage_name=TEXT,
        stage_order=INT,
        stage_status=TEXT,
        ticket_status_id=INT,
        ticket_status=TEXT,
        is_final=BOOLEAN,
        closed_date_id=DATE,
        day=INT,
        month=INT,
        year=INT,
        month_year=TEXT,
        quarter=TEXT,
        week=INT,
        day_of_week=TEXT,
        no_of_products=INT,
        no_of_categories=INT,
        duration_hrs=HOURS,
        start_date=DATE,
        closed_date_actual=DATE,
        last_updated_at=TIMESTAMP,
    ),
}

PRIMARY_KEYS = {
    WORK_COMPLETED: "ticket_id",
    WORK_IN_PROGRESS: "ticket_id",
    TRACKER: "file_id",
    FACTS: "fact_id",
    CLIENTS: "client_id",
    ASSOCIATES: "associate_id",
    TEAMS: "team_id",
    TEAM_MAP: "associate_name",
    STAGE_LOOKUP: "stage_order",
    STATUS_LOOKUP: "ticket_status_id",
    CALENDAR: "date_id",
    WATERMARKS: "table_name",
    KPI: "fact_id",
}

# Unique constraints in addition to the primary key. Rows with a null key column never count as duplicates.
NATURAL_KEYS = {
    FACTS: ("ticket_id", "stage_order"),
    CLIENTS: ("client_name",),
    ASSOCIATES: ("associate_name",),
    TEAMS: ("team_name",),
    STAGE_LOOKUP: ("stage",),
    STATUS_LOOKUP: ("ticket_status",),
}
