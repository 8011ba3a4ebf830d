"""Steps that parse response bodies into raw table rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courselake.functions.payloads import json_type, object_schema, text_columns
from courselake.normalise.details import (
    flatten_runs,
    read_landed_documents,
    parse_job_roles,
)
from courselake.normalise.listings import (
    COURSE_MEMBERS,
    extract_area_pairs,
    flatten_tags,
    read_landed_pages,
    explode_result_groups,
)
from courselake.normalise.responses import DATA_PATH, is_accepted, payload
from courselake.operators.joins import union_all
from courselake.schemas import COURSE_RUNS, RATING, REF, RESPONDENTS, ACCESSED_AT
from courselake.sources.catalogue import Catalogue

# Document fields that are skipped when they have the wrong JSON type.
_GUARDED_MEMBERS = {
    "qualification_type": "qualificationAttained",
    "job_roles_type": "relevantJobRoles",
    "modes_type": "modeOfTrainings",
    "runs_type": "courseRuns",
}


def accepted_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the responses from both endpoints that pass validation."""
    catalogue = Catalogue(spark, data_dir)
    return union_all(
        parsed_df.filter(is_accepted()).select(
            "endpoint", "response_id", "request_key", ACCESSED_AT
        )
        for parsed_df in (
            read_landed_pages(catalogue),
            read_landed_documents(catalogue),
        )
    )


def page_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result groups of accepted pages, flagging whether each has a first document."""
    groups_df = explode_result_groups(read_landed_pages(Catalogue(spark, data_dir)))
    return groups_df.withColumn("has_document", F.col("course").isNotNull()).drop(
        "course"
    )


def featured_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract featured initiative tags from the landed pages."""
    return _tags_from(Catalogue(spark, data_dir), "featured")


def programme_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract programme initiative tags from the landed pages."""
    return _tags_from(Catalogue(spark, data_dir), "programme")


def _tags_from(catalogue: Catalogue, source: str) -> DataFrame:
    return flatten_tags(read_landed_pages(catalogue), [source]).drop("tag_source")


def paired_area_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the (area ID, area name) pairs for each listed course."""
    pairs_df = extract_area_pairs(read_landed_pages(Catalogue(spark, data_dir)))
    return pairs_df.select(
        "response_id",
        "group_index",
        REF,
        F.zeroifnull(F.array_size("areas")).alias("count_pairs"),
    )


def rating_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed course's respondent count and rating as raw strings, with their source JSON types."""
    field_mapping = {column: COURSE_MEMBERS[column] for column in (RESPONDENTS, RATING)}
    groups_df = explode_result_groups(
        read_landed_pages(Catalogue(spark, data_dir)), *field_mapping.values()
    )
    type_columns = [
        json_type(F.col("course")[field]).alias(f"{column}_type")
        for column, field in field_mapping.items()
    ]
    return groups_df.select(
        "response_id",
        "group_index",
        *text_columns("course", field_mapping),
        *type_columns,
    )


def document_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON type of each nested document field, to help diagnose why some produce no rows."""
    data = payload(DATA_PATH, object_schema(*_GUARDED_MEMBERS.values()))
    documents_df = (
        read_landed_documents(Catalogue(spark, data_dir))
        .filter(is_accepted())
        .select("response_id", data.alias("data"))
    )
    return documents_df.select(
        "response_id",
        *[
            json_type(F.col("data")[field]).alias(name)
            for name, field in _GUARDED_MEMBERS.items()
        ],
    )


def job_role_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's job roles, split and trimmed but not yet exploded into rows."""
    return parse_job_roles(read_landed_documents(Catalogue(spark, data_dir)))


def run_field_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, empty and populated values for each field of the landed runs. Missing fields count as empty."""
    runs_df = flatten_runs(read_landed_documents(Catalogue(spark, data_dir)))
    value = F.col("value")
    return (
        runs_df.unpivot(
            [], [*COURSE_RUNS.key, *COURSE_RUNS.value_columns], "column_name", "value"
        )
        .groupBy("column_name")
        .agg(
            F.count_if(value.isNull()).alias("count_null"),
            F.count_if(value == "").alias("count_empty"),
            F.count_if(value != "").alias("count_filled"),
        )
    )
