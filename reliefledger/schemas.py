"""Declarative schemas for the warehouse tables and feed records, used to configure the operators."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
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

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
INT = IntegerType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(38, 2)
TEXT = StringType()
TIMESTAMP = TimestampNTZType()

# Sentinel column default that resolves to the timestamp of the run inserting the row.
RUN_TIME = object()

# Storage-only column that some tables include for data skipping on lookups.
DAY_COLUMN = "_day"


@dataclass(frozen=True)
class Field:
    """A column definition. ``width`` is the maximum length in code points; ``feed_name`` is the source field name."""

    name: str
    type: DataType
    width: int | None = None
    feed_name: str | None = None
    required: bool = False
    default: object = None


@dataclass(frozen=True)
class Table:
    """A table's schema, keys and file layout.

    ``key`` is the natural key and ``serial`` the surrogate key. Files are range-partitioned on the ``cluster_by``
    expressions, and rows within each file are sorted by ``sort_by``. Both enable data skipping via Parquet statistics.
    Spark cannot skip on TIMESTAMP_NTZ columns, so files also store the day of the ``day_of`` column as ``DAY_COLUMN``.
    """

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    serial: str | None = None
    sort_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    day_of: str | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    @property
    def widths(self) -> dict[str, int]:
        return {field.name: field.width for field in self.fields if field.width}

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]

    def columns_of(self, data_type: DataType) -> list[str]:
        return [field.name for field in self.fields if field.type == data_type]


PROJECT_KEY = ("disaster_number", "pw_number")
# County codes are only unique within a state.
COUNTY_KEY = ("state_abbreviation", "county_code")
# Grouping key for projects with comparable costs.
WORK_CATEGORY_KEY = ("incident_type", "damage_category_code")

# The 25 fields of a feed record: warehouse column name, type, width and source field name.
RECORD = Table(
    "record",
    (
        Field("disaster_number", BIGINT, None, "disasterNumber", required=True),
        Field("declaration_date", TIMESTAMP, None, "declarationDate"),
        Field("incident_type", TEXT, 100, "incidentType"),
        Field("pw_number", TEXT, 50, "pwNumber", required=True),
        Field("application_title", TEXT, 500, "applicationTitle"),
        Field("applicant_id", TEXT, 50, "applicantId"),
        Field("damage_category_code", TEXT, 10, "damageCategoryCode"),
        Field("damage_category_descrip", TEXT, 255, "damageCategoryDescrip"),
        Field("project_status", TEXT, 50, "projectStatus"),
        Field("project_process_step", TEXT, 100, "projectProcessStep"),
        Field("project_size", TEXT, 50, "projectSize"),
        Field("county", TEXT, 100, "county"),
        Field("county_code", TEXT, 10, "countyCode"),
        Field("state_abbreviation", TEXT, 10, "stateAbbreviation"),
        Field("state_number_code", TEXT, 10, "stateNumberCode"),
        Field("project_amount", MONEY, None, "projectAmount"),
        Field("federal_share_obligated", MONEY, None, "federalShareObligated"),
        Field("total_obligated", MONEY, None, "totalObligated"),
        Field("last_obligation_date", TIMESTAMP, None, "lastObligationDate"),
        Field("first_obligation_date", TIMESTAMP, None, "firstObligationDate"),
        Field("mitigation_amount", MONEY, None, "mitigationAmount"),
        Field("gm_project_id", TEXT, 50, "gmProjectId"),
        Field("gm_applicant_id", TEXT, 50, "gmApplicantId"),
        Field("last_refresh", TIMESTAMP, None, "lastRefresh"),
        Field("hash_value", TEXT, 64, "hash"),
    ),
    key=PROJECT_KEY,
)

STORED_NAMES = {field.feed_name: field.name for field in RECORD.fields}

AUDIT_COLUMNS = ("created_at", "updated_at")

# Optional batch column listing the fields absent from each record's source page or file, by warehouse column name.
ABSENT_FIELDS = "_absent_fields"

# Year and state have low cardinality, so each file of a large table covers a narrow range of all three lookup keys.
PROJECTS = Table(
    "public_assistance_projects",
    (
        *RECORD.fields,
        *(Field(name, TIMESTAMP, default=RUN_TIME) for name in AUDIT_COLUMNS),
    ),
    key=PROJECT_KEY,
    cluster_by=("year(declaration_date)", "state_abbreviation", *PROJECT_KEY),
    day_of="declaration_date",
)

FACT_DISASTER_METRICS = Table(
    "fact_disaster_metrics",
    (
        Field("fact_key", BIGINT, required=True),
        Field("disaster_number", BIGINT),
        Field("state_abbreviation", TEXT, 10),
        Field("declaration_date", TIMESTAMP),
        Field("total_projects", BIGINT),
        Field("total_funding", MONEY),
        Field("avg_project_amount", MONEY),
        Field("max_project_amount", MONEY),
        Field("small_projects", BIGINT),
        Field("medium_projects", BIGINT),
        Field("large_projects", BIGINT),
        Field("last_updated", TIMESTAMP, default=RUN_TIME),
    ),
    key=("disaster_number", "state_abbreviation"),
    serial="fact_key",
    sort_by=("disaster_number", "state_abbreviation"),
)

FACT_PROJECT_SAMPLES = Table(
    "fact_project_samples",
    (
        Field("project_id", BIGINT, required=True),
        Field("disaster_number", BIGINT),
        Field("state_abbreviation", TEXT, 10),
        Field("declaration_date", TIMESTAMP),
        Field("project_amount", MONEY),
        Field("damage_category", TEXT, 100),
        Field("project_size", TEXT, 50),
        Field("is_large_project", BOOLEAN),
        Field("amount_category", TEXT, 20),
        Field("last_updated", TIMESTAMP, default=RUN_TIME),
    ),
    serial="project_id",
    sort_by=("project_amount",),
)

DIM_LOCATION = Table(
    "dim_location",
    (
        Field("location_key", BIGINT, required=True),
        Field("state", TEXT, 20, required=True),
        Field("country_name", TEXT, 100, required=True),
        Field("region", TEXT, 50),
        Field("division", TEXT, 50),
    ),
    key=("state", "country_name"),
    serial="location_key",
)

DIM_DATE = Table(
    "dim_date",
    (
        Field("date_key", INT, required=True),
        Field("full_date", DATE, required=True),
        Field("year", INT),
        Field("month", INT),
        Field("month_name", TEXT, 20),
        Field("day", INT),
        Field("quarter", INT),
        Field("day_of_week", INT),
        Field("day_name", TEXT, 20),
        Field("is_weekend", BOOLEAN),
        Field("week_of_year", INT),
    ),
    key=("date_key",),
)

ETL_CONTROL = Table(
    "etl_control",
    (
        Field("control_id", BIGINT, required=True),
        Field("process_name", TEXT, 100),
        Field("last_run_timestamp", TIMESTAMP),
        Field("last_offset", BIGINT, default=0),
        Field("records_processed", BIGINT, default=0),
        Field("status", TEXT, 50, default="IDLE"),
    ),
    key=("process_name",),
    serial="control_id",
)

WAREHOUSE_TABLES = (
    PROJECTS,
    FACT_DISASTER_METRICS,
    FACT_PROJECT_SAMPLES,
    DIM_LOCATION,
    DIM_DATE,
    ETL_CONTROL,
)
