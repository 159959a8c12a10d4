"""Table schemas, star schema dimensions and placeholders for missing values."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

UNKNOWN = "Unknown"
NO_MANAGER = "No Manager"
NOT_TERMINATED = "Not Terminated"

# Default as-of dates: the roster snapshot date, and the day after the change feed ends.
# No job reads the system clock, so reruns are reproducible.
ROSTER_DATE = date(2025, 1, 1)
FEED_END_DATE = date(2025, 7, 1)

# The Parquet layers in a refresh's output directory, and the main table of each.
LANDING_LAYER = "landing"
RAW_TABLE = "raw_employees"
WAREHOUSE_LAYER = "warehouse"
FACT_TABLE = "fact_employee_clean"

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
FLAG = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
NUMBER = DecimalType(20, 6)


def make_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The 36 fields of a roster record, in the column order of the source CSV files.
RAW_ROSTER_SCHEMA = make_schema(
    employee_name=TEXT,
    empid=TEXT,
    marriedid=INT,
    maritalstatusid=INT,
    genderid=INT,
    empstatusid=INT,
    deptid=INT,
    perfscoreid=INT,
    fromdiversityjobfairid=INT,
    salary=TEXT,
    termd=INT,
    positionid=INT,
    position=TEXT,
    state=TEXT,
    zip=TEXT,
    dob=TEXT,
    sex=TEXT,
    maritaldesc=TEXT,
    citizendesc=TEXT,
    hispaniclatino=TEXT,
    racedesc=TEXT,
    dateofhire=TEXT,
    dateoftermination=TEXT,
    termreason=TEXT,
    employmentstatus=TEXT,
    department=TEXT,
    managername=TEXT,
    managerid=TEXT,
    recruitmentsource=TEXT,
    performancescore=TEXT,
    engagementsurvey=TEXT,
    empsatisfaction=TEXT,
    specialprojectscount=INT,
    lastperformancereview_date=TEXT,
    dayslatelast30=INT,
    absences=INT,
)

ROSTER_UPDATES_SCHEMA = StructType(
    make_schema(
        update_id=LONG,
        change_type=TEXT,
        changed_at=TIMESTAMP_NTZ,
        sent_at=TIMESTAMP_NTZ,
    ).fields
    + RAW_ROSTER_SCHEMA.fields
)

ROSTER_LINES_SCHEMA = make_schema(
    line_id=LONG, file_name=TEXT, line_no=INT, line_text=TEXT
)

CODED_EXIT_NOTES_SCHEMA = make_schema(note_id=LONG, note_text=TEXT, coded_theme=TEXT)

QUARANTINE_SCHEMA = make_schema(file_name=TEXT, line_text=TEXT, fault=TEXT)

EMPLOYEE_FACT_SCHEMA = make_schema(
    surrogate_id=LONG,
    employee_name=TEXT,
    employee_id=TEXT,
    racedesc=TEXT,
    gender=TEXT,
    salary=NUMBER,
    position=TEXT,
    department=TEXT,
    manager_name=TEXT,
    date_of_birth=DATE,
    date_of_hire=DATE,
    date_of_termination=DATE,
    termination_reason=TEXT,
    recruitment_source=TEXT,
    engagement_survey=NUMBER,
    emp_satisfaction=NUMBER,
    special_projects_count=INT,
    days_late_last_30=INT,
    absences=INT,
    performance_category=TEXT,
    attrition_flag=FLAG,
    tenure_days=INT,
    tenure_years=DoubleType(),
    age_at_hire=INT,
    performancescore_raw=TEXT,
    dateofhire_raw=TEXT,
    dateoftermination_raw=TEXT,
    id=LONG,
)

# Wide table layout: fact columns, then dimension columns, then event features.
WIDE_COLUMNS = (
    *EMPLOYEE_FACT_SCHEMA.names,
    "department_name",
    "department_id",
    "position_title",
    "position_id",
    "manager_id",
    "race_name",
    "race_id",
    "event_date",
    "event_year",
    "event_month",
    "tenure_bucket",
    "is_terminated",
)


@dataclass(frozen=True)
class Dimension:
    """A star schema dimension and the name of its label column in each layer."""

    name: str
    fact_label: str
    stored_label: str
    published_label: str
    dataset: str

    @property
    def table(self) -> str:
        """Name of the dimension's hash-keyed warehouse table."""
        return f"dim_{self.name}"

    @property
    def key_column(self) -> str:
        return f"{self.name}_key"

    @property
    def id_column(self) -> str:
        return f"{self.name}_id"

    @property
    def table_schema(self) -> StructType:
        return make_schema(**{self.key_column: TEXT, self.stored_label: TEXT})


DEPARTMENT = Dimension(
    "department", "department", "department", "department_name", "dim_departments"
)
POSITION = Dimension(
    "position", "position", "position", "position_title", "dim_positions"
)
MANAGER = Dimension(
    "manager", "manager_name", "manager_name", "manager_name", "dim_managers"
)
RACE = Dimension("race", "racedesc", "race_name", "race_name", "dim_race")
DIMENSIONS = (DEPARTMENT, POSITION, MANAGER, RACE)
