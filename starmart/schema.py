"""Column names and types for the payroll export, the cleaned records and the star schema."""

from dataclasses import dataclass

MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(38,2)"

UNKNOWN = "Unknown"

# Maps each export column to its header in the source files.
HEADERS = {
    "fiscal_year": "Fiscal Year",
    "last_name": "Last Name",
    "first_name": "First Name",
    "mid_init": "Mid Init",
    "agency_start_date": "Agency Start Date",
    "agency_name": "Agency Name",
    "borough": "Work Location Borough",
    "title_description": "Title Description",
    "leave_status": "Leave Status as of June 30",
    "base_salary": "Base Salary",
    "pay_basis": "Pay Basis",
    "regular_hours": "Regular Hours",
    "regular_gross_paid": "Regular Gross Paid",
    "ot_hours": "OT Hours",
    "total_ot_paid": "Total OT Paid",
    "total_other_pay": "Total Other Pay",
}
RAW_COLUMNS = tuple(HEADERS)
OPTIONAL_COLUMNS = ("mid_init",)
MONEY_COLUMNS = (
    "base_salary",
    "regular_gross_paid",
    "total_ot_paid",
    "total_other_pay",
)
HOUR_COLUMNS = ("regular_hours", "ot_hours")
FILLED_TEXT_COLUMNS = ("last_name", "first_name", "borough", "title_description")
TEXT_COLUMNS = (*FILLED_TEXT_COLUMNS, "agency_name", "pay_basis", "leave_status")

MEMBER_COLUMNS = (
    "fiscal_year",
    "last_name",
    "first_name",
    "agency_start_date",
    "agency_name",
    "borough",
    "title_description",
)
MEASURES = (
    "base_salary",
    "regular_hours",
    "regular_gross_paid",
    "ot_hours",
    "total_ot_paid",
    "total_other_pay",
)
FACT_VALUES = (*MEASURES, "pay_basis", "leave_status")
DERIVED_COLUMNS = ("total_compensation", "has_overtime")

RECORD_COLUMNS = (*MEMBER_COLUMNS, *FACT_VALUES)
CLEANED_COLUMNS = (*RECORD_COLUMNS, *DERIVED_COLUMNS)


@dataclass(frozen=True)
class Dimension:
    """A dimension of the star schema.

    `keys` are the natural key columns, and `label` is the grouping column used in reports.
    """

    name: str
    keys: tuple[str, ...]
    label: str | None = None

    @property
    def id(self) -> str:
        return f"{self.name}_id"

    @property
    def table(self) -> str:
        return f"dim_{self.name}"

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.id, *self.keys)


EMPLOYEE = Dimension("employee", ("last_name", "first_name", "agency_start_date"))
AGENCY = Dimension("agency", ("agency_name",), "cleaned_agency")
TITLE = Dimension("title", ("title_description",), "cleaned_title")
LOCATION = Dimension("location", ("borough",), "cleaned_borough")
TIME = Dimension("time", ("fiscal_year",), "fiscal_year")

SINGLE_KEY_DIMENSIONS = (AGENCY, TITLE, LOCATION, TIME)
DIMENSIONS = (EMPLOYEE, *SINGLE_KEY_DIMENSIONS)

STAGING_TABLE = "staging_payroll"
FACT_TABLE = "fact_payroll"
FACT_KEYS = tuple(dimension.id for dimension in DIMENSIONS)
FACT_BASE_COLUMNS = ("payroll_id", *FACT_KEYS, *FACT_VALUES)
FACT_COLUMNS = (*FACT_BASE_COLUMNS, *DERIVED_COLUMNS)
STAR_TABLES = {
    **{dimension.table: dimension.columns for dimension in DIMENSIONS},
    FACT_TABLE: FACT_COLUMNS,
}

COLUMN_TYPES = {
    **dict.fromkeys(("payroll_id", *FACT_KEYS), "bigint"),
    **dict.fromkeys(TEXT_COLUMNS, "string"),
    **dict.fromkeys(MONEY_COLUMNS, MONEY_TYPE),
    **dict.fromkeys(HOUR_COLUMNS, "double"),
    "fiscal_year": "int",
    "agency_start_date": "date",
    "total_compensation": "decimal(20,2)",
    "has_overtime": "boolean",
}

# Declared maximum length, in characters, of each length-limited string column.
LENGTH_LIMITS = {
    AGENCY.table: {"agency_name": 255},
    TITLE.table: {"title_description": 255},
    LOCATION.table: {"borough": 100},
    EMPLOYEE.table: {"last_name": 100, "first_name": 100},
    FACT_TABLE: {"pay_basis": 50, "leave_status": 100},
}


def to_ddl(columns: tuple[str, ...]) -> str:
    """Return the DDL schema string for the given cleaned or warehouse columns."""
    return ", ".join(f"{column} {COLUMN_TYPES[column]}" for column in columns)


RAW_SCHEMA = ", ".join(f"{column} string" for column in RAW_COLUMNS)

# Timestamps are in UTC and are read as timestamp_ntz, so results do not depend on the session time zone.
FEED_SCHEMA = f"delivery_id bigint, received_at timestamp_ntz, issued_at timestamp_ntz, {RAW_SCHEMA}"
CHANGES_SCHEMA = f"change_id bigint, changed_at timestamp_ntz, change_type string, {to_ddl(FACT_BASE_COLUMNS)}"
LINE_ARCHIVE_SCHEMA = "file_id bigint, line_no bigint, line_text string"
