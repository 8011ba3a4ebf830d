"""Flatten course documents into details, training modes, job roles, runs and trainers.

Every row includes the course reference from the document, which may differ from the requested one.
``origin`` lists the response columns to pass through to each row for lineage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courselake.functions.payloads import (
    array_schema,
    is_json_string,
    json_text,
    object_schema,
    text_columns,
)
from courselake.functions.text import split_and_strip
from courselake.normalise.responses import (
    DATA_PATH,
    is_accepted,
    parse_documents,
    payload,
    explode_with_index,
)
from courselake.schemas import (
    COURSE_DETAILS,
    COURSE_RUNS,
    DETAIL_RESPONSES,
    JOB_ROLES,
    MODE_OF_TRAININGS,
    REF,
    ROLE,
    RUN,
    ACCESSED_AT,
    TRAINERS,
    Table,
)
from courselake.sources.catalogue import Catalogue

# Mappings from output column to JSON field name in the detail endpoint's course document.
REF_MEMBER = "courseReferenceNumber"
COURSE_MEMBERS = {
    "course_title": "courseTitle",
    "course_objective": "courseObjective",
    "course_content": "courseContent",
    "entry_requirement": "entryRequirement",
    "training_days": "numberOfTrainingDay",
    "training_duration_hours": "totalTrainingDurationHour",
    "count_attendees": "courseAttendeeCount",
}
QUALIFICATION_MEMBERS = {
    "qualification_attained_id": "qualificationAttainedCode",
    "qualification_attained_name": "description",
}
MODE_MEMBERS = {"mode_of_training_description": "description"}
RUN_MEMBERS = {
    "course_run_id": "courseRunId",
    "course_run_start_date": "courseStartDate",
    "course_run_end_date": "courseEndDate",
    "registration_start_date": "registrationOpeningDate",
    "registration_end_date": "registrationClosingDate",
    "course_run_training_mode": "modeOfTraining",
    "course_intake_size": "intakeSize",
    "address_block": "block",
    "address_street": "street",
    "address_floor": "floor",
    "address_unit": "unit",
    "address_building": "building",
    "address_postal_code": "postalCode",
    "address_room": "room",
}
TRAINER_MEMBERS = {
    "trainer_id": "trainerId",
    "trainer_id_number": "idNumber",
    "trainer_id_type_code": "idTypeCode",
    "trainer_uuid": "uuid",
    "trainer_name": "name",
    "trainer_email": "email",
    "trainer_practice_area": "domainAreaOfPractice",
    "trainer_qualification_level": "qualificationLevel",
    "trainer_experience": "experience",
}

_RESPONSE = ("response_id",)


def flatten_details(
    documents: DataFrame, origin: Sequence[str] = _RESPONSE
) -> DataFrame:
    """Return exactly one row per accepted document, with empty strings if its data is not an object."""
    schema = object_schema(
        *COURSE_MEMBERS.values(),
        qualificationAttained=object_schema(*QUALIFICATION_MEMBERS.values()),
    )
    return _part(documents, origin, DATA_PATH, schema).select(
        *origin,
        REF,
        *text_columns("part", COURSE_MEMBERS),
        *text_columns("part.qualificationAttained", QUALIFICATION_MEMBERS),
        ACCESSED_AT,
    )


def flatten_modes(documents: DataFrame, origin: Sequence[str] = _RESPONSE) -> DataFrame:
    """Return one row per training mode. Non-object elements produce an empty description."""
    schema = array_schema(object_schema(*MODE_MEMBERS.values()))
    modes = explode_with_index(
        _part(documents, origin, f"{DATA_PATH}.modeOfTrainings", schema),
        "part",
        "mode_index",
        "mode",
    )
    return modes.select(
        *origin, "mode_index", REF, *text_columns("mode", MODE_MEMBERS), ACCESSED_AT
    )


def parse_job_roles(
    documents: DataFrame, origin: Sequence[str] = _RESPONSE
) -> DataFrame:
    """Parse each document's ``job_roles`` into an array, or NULL if the source value is not a string."""
    roles_text = F.when(is_json_string(F.col("part")), F.col("part").cast("string"))
    roles = _part(documents, origin, f"{DATA_PATH}.relevantJobRoles", "variant")
    return roles.select(
        *origin, REF, split_and_strip(roles_text).alias("job_roles"), ACCESSED_AT
    )


def flatten_roles(documents: DataFrame, origin: Sequence[str] = _RESPONSE) -> DataFrame:
    """Return one row per job role, including duplicates."""
    roles = explode_with_index(
        parse_job_roles(documents, origin), "job_roles", "role_index", ROLE
    )
    return roles.select(*origin, "role_index", REF, ROLE, ACCESSED_AT)


def flatten_runs(documents: DataFrame, origin: Sequence[str] = _RESPONSE) -> DataFrame:
    """Return one row per run. Non-object elements are skipped but still count towards ``run_index``."""
    runs = _explode_runs(documents, origin, object_schema(*RUN_MEMBERS.values()))
    return runs.select(
        *origin, "run_index", REF, *text_columns("run", RUN_MEMBERS), ACCESSED_AT
    )


def flatten_trainers(
    documents: DataFrame, origin: Sequence[str] = _RESPONSE
) -> DataFrame:
    """Return one row per run-trainer link. A link without a trainer produces empty strings."""
    links_schema = array_schema(
        object_schema(trainer=object_schema(*TRAINER_MEMBERS.values()))
    )
    runs = _explode_runs(
        documents,
        origin,
        object_schema(RUN_MEMBERS[RUN], linkCourseRunTrainer=links_schema),
    )
    run_id = json_text(f"run.{RUN_MEMBERS[RUN]}")
    runs_with_links = runs.withColumns(
        {RUN: run_id, "links": F.col("run.linkCourseRunTrainer")}
    ).drop("run")
    return (
        explode_with_index(runs_with_links, "links", "link_index", "link")
        .filter(F.col("link").isNotNull())
        .select(
            *origin,
            "run_index",
            "link_index",
            REF,
            RUN,
            *text_columns("link.trainer", TRAINER_MEMBERS),
            ACCESSED_AT,
        )
    )


def detail_tables(
    documents: DataFrame, origin: Sequence[str] = ()
) -> dict[Table, DataFrame]:
    """Build the rows to add to each detail table from parsed documents."""
    flatteners = {
        COURSE_DETAILS: flatten_details,
        MODE_OF_TRAININGS: flatten_modes,
        JOB_ROLES: flatten_roles,
        COURSE_RUNS: flatten_runs,
        TRAINERS: flatten_trainers,
    }
    return {
        table: flatten(documents, origin).select(*table.columns, *origin)
        for table, flatten in flatteners.items()
    }


def _part(
    documents: DataFrame, origin: Sequence[str], path: str, schema: str
) -> DataFrame:
    course_ref = payload(f"{DATA_PATH}.{REF_MEMBER}", "variant").alias(REF)
    extracted = documents.filter(is_accepted()).select(
        *origin, course_ref, payload(path, schema).alias("part"), ACCESSED_AT
    )
    return extracted.withColumn(REF, json_text(REF))


def _explode_runs(
    documents: DataFrame, origin: Sequence[str], run_schema: str
) -> DataFrame:
    run_arrays = _part(
        documents, origin, f"{DATA_PATH}.courseRuns", array_schema(run_schema)
    )
    return explode_with_index(run_arrays, "part", "run_index", "run").filter(
        F.col("run").isNotNull()
    )


def read_landed_documents(catalogue: Catalogue) -> DataFrame:
    """Read and parse the deduplicated detail responses from the landing zone."""
    return parse_documents(catalogue.responses(DETAIL_RESPONSES))


def detail_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract raw course details from the landed course documents.

    Returns exactly one row per accepted response, with both the request key and the document's course reference.
    """
    return flatten_details(
        read_landed_documents(Catalogue(spark, data_dir)),
        ("response_id", "request_key"),
    )


def detail_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract training modes from the landed course documents.

    Returns one row per array element, with its index.
    """
    return flatten_modes(read_landed_documents(Catalogue(spark, data_dir)))


def detail_job_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract job roles from the landed course documents.

    Returns one row per value in the comma-separated list. Empty values are dropped before indexing.
    """
    return flatten_roles(read_landed_documents(Catalogue(spark, data_dir)))


def detail_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract scheduled runs from the landed course documents.

    Returns one row per run and response, so a run present in two documents appears twice.
    """
    return flatten_runs(read_landed_documents(Catalogue(spark, data_dir)))


def detail_trainers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each run's trainers from the landed course documents.

    Returns one row per response, run and trainer link, with the course and run keys.
    """
    return flatten_trainers(read_landed_documents(Catalogue(spark, data_dir)))
