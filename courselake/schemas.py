"""Schemas, keys and shared column name constants for the catalogue's input tables.

Raw columns are strings, so a missing value ("") stays distinct from NULL until a job reads it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ACCESSED_AT = "_accessed_at"
REF = "course_reference_number"
RUN = "course_run_id"
TRAINER = "trainer_uuid"
UEN = "training_partner_uen"
PROVIDER_NAME = "training_partner_name"
AREA = "area_of_training_id"
AREA_TEXT = "area_of_training_text"
ROLE = "job_role"
LANGUAGE = "language_of_instruction"
TAG = "initiatives_tag"
MODE = "mode_of_training_description"

TITLE = "course_title"
FUNDING = "course_funding_method"
FEE = "course_fees"
RATING = "quality_rating_out_of_5"
RESPONDENTS = "quality_count_respondents"
HOURS = "training_duration_hours"
ATTENDEES = "count_attendees"
DESCRIPTION = (TITLE, "course_objective", "course_content")

RUN_START = "course_run_start_date"
RUN_END = "course_run_end_date"
REGISTRATION_START = "registration_start_date"
REGISTRATION_END = "registration_end_date"
RUN_DATES = (RUN_START, RUN_END, REGISTRATION_START, REGISTRATION_END)
RUN_MODE = "course_run_training_mode"
INTAKE = "course_intake_size"
POSTAL_CODE = "address_postal_code"
ADDRESS = (
    "address_block",
    "address_street",
    "address_floor",
    "address_unit",
    "address_building",
    POSTAL_CODE,
    "address_room",
)

ID_NUMBER = "trainer_id_number"
TRAINER_NAME = "trainer_name"

# Number of courses per listing page.
PAGE_SIZE = 24

# Placeholder name that providers enter when a run has no trainer assigned yet.
PLACEHOLDER_TRAINER = "To Be Advised"


@dataclass(frozen=True, eq=False)
class Table:
    """An input table definition. Rows with the same ``key`` are versions or duplicates of one record."""

    layer: str
    name: str
    schema: StructType
    key: tuple[str, ...]
    # The key column that most value columns describe. Only set when it is not the first key column.
    subject: str | None = None

    @property
    def full_name(self) -> str:
        """The layer-qualified table name used in the warehouse."""
        return f"{self.layer}.{self.name}"

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def value_columns(self) -> list[str]:
        """All columns except the key and the access timestamp, in schema order."""
        return [
            column for column in self.columns if column not in (*self.key, ACCESSED_AT)
        ]

    @property
    def sort_key(self) -> list[str]:
        """The key columns with ``subject`` first. This order clusters similar rows for better compression."""
        return sorted(self.key, key=lambda column: column != self.subject)


def _build_schema(*columns: str | tuple[str, DataType]) -> StructType:
    typed_columns = [
        (column, StringType()) if isinstance(column, str) else column
        for column in columns
    ]
    return StructType(
        [StructField(name, data_type) for name, data_type in typed_columns]
    )


def _define_landing_table(
    name: str, *request_columns: str | tuple[str, DataType]
) -> Table:
    response_columns = (
        ("status", IntegerType()),
        "body",
        "error_message",
        (ACCESSED_AT, TimestampType()),
    )
    return Table(
        "landing",
        name,
        _build_schema(("response_id", LongType()), *request_columns, *response_columns),
        ("response_id",),
    )


def _raw_table(
    name: str, columns: list[str], key: list[str], subject: str | None = None
) -> Table:
    return Table(
        "raw",
        name,
        _build_schema(*columns, (ACCESSED_AT, TimestampType())),
        tuple(key),
        subject,
    )


LISTING_PAGES = _define_landing_table(
    "listing_pages", ("crawl_id", LongType()), ("page_offset", LongType())
)
DETAIL_RESPONSES = _define_landing_table("detail_responses", "request_key")

COURSES = _raw_table(
    "courses",
    [
        "course_uuid",
        REF,
        "course_created_date",
        "course_nearest_start_date",
        FUNDING,
        RESPONDENTS,
        RATING,
        TITLE,
        "course_duration",
        FEE,
        PROVIDER_NAME,
        UEN,
        "training_partner_course_reference",
    ],
    key=[REF],
)
TRAINING_AREAS = _raw_table("training_areas", [REF, AREA, AREA_TEXT], key=[REF, AREA])
COURSE_LANGUAGES = _raw_table("course_languages", [REF, LANGUAGE], key=[REF, LANGUAGE])
INITIATIVE_TAGS = _raw_table(
    "initiative_tags", [REF, "tag_source", TAG], key=[REF, "tag_source", TAG]
)

COURSE_DETAILS = _raw_table(
    "course_details",
    [
        REF,
        *DESCRIPTION,
        "entry_requirement",
        "training_days",
        HOURS,
        ATTENDEES,
        "qualification_attained_id",
        "qualification_attained_name",
    ],
    key=[REF],
)
JOB_ROLES = _raw_table("job_roles", [REF, ROLE], key=[REF, ROLE])
MODE_OF_TRAININGS = _raw_table("mode_of_trainings", [REF, MODE], key=[REF, MODE])
COURSE_RUNS = _raw_table(
    "course_runs", [REF, RUN, *RUN_DATES, RUN_MODE, INTAKE, *ADDRESS], key=[RUN]
)
TRAINERS = _raw_table(
    "trainers",
    [
        REF,
        RUN,
        "trainer_id",
        ID_NUMBER,
        "trainer_id_type_code",
        TRAINER,
        TRAINER_NAME,
        "trainer_email",
        "trainer_practice_area",
        "trainer_qualification_level",
        "trainer_experience",
    ],
    key=[RUN, ID_NUMBER, TRAINER],
    subject=TRAINER,
)

# Some geocoder exports misspell the latitude column, so both spellings are declared.
ADDRESSES = Table(
    "lookup",
    "addresses",
    _build_schema(
        "postal_code",
        "block_number",
        "road_name",
        ("latitude", DoubleType()),
        ("latitutde", DoubleType()),
        ("longitude", DoubleType()),
    ),
    key=(),
)

LANDING_TABLES = (LISTING_PAGES, DETAIL_RESPONSES)
LISTING_TABLES = (COURSES, TRAINING_AREAS, COURSE_LANGUAGES, INITIATIVE_TAGS)
DETAIL_TABLES = (COURSE_DETAILS, JOB_ROLES, MODE_OF_TRAININGS, COURSE_RUNS, TRAINERS)
RAW_TABLES = LISTING_TABLES + DETAIL_TABLES
INPUT_TABLES = (*LANDING_TABLES, *RAW_TABLES, ADDRESSES)
