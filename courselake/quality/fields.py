"""Profile source fields for parse failures and schema drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courselake.functions.dates import utc_date
from courselake.functions.payloads import array_schema, json_type, object_schema
from courselake.functions.readers import COLUMN_PARSERS
from courselake.normalise.details import read_landed_documents
from courselake.normalise.listings import read_landed_pages
from courselake.normalise.responses import DATA_PATH, GROUPS_PATH, is_accepted, payload
from courselake.operators.joins import union_all
from courselake.schemas import COURSE_DETAILS, COURSE_RUNS, COURSES, ACCESSED_AT
from courselake.sources.catalogue import Catalogue

_JSON_OBJECT_SCHEMA = "map<string, variant>"


def count_parse_outcomes(raw_df: DataFrame) -> DataFrame:
    """Count NULL, empty, parseable and unparseable values per typed column and load date."""

    def build_counts_struct(name: str) -> Column:
        raw_col = F.col(name)
        empty_count = F.count_if(raw_col == "")
        parsed_count = F.count(COLUMN_PARSERS[name](raw_col))
        return F.struct(
            F.count("*").alias("count_rows"),
            F.count_if(raw_col.isNull()).alias("count_null"),
            empty_count.alias("count_empty"),
            parsed_count.alias("count_readable"),
            (F.count(raw_col) - empty_count - parsed_count).alias("count_unreadable"),
        ).alias(name)

    typed_columns = [name for name in raw_df.columns if name in COLUMN_PARSERS]
    return (
        raw_df.groupBy(utc_date(ACCESSED_AT).alias("load_date"))
        .agg(*map(build_counts_struct, typed_columns))
        .unpivot("load_date", typed_columns, "column_name", "counts")
        .select("column_name", "load_date", "counts.*")
    )


def typed_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per load date how many raw numbers and dates are missing or would silently parse to NULL.

    One row per table, column and UTC date. All log rows are counted, including superseded and duplicate rows.
    """
    catalogue = Catalogue(spark, data_dir)
    return union_all(
        count_parse_outcomes(catalogue.read(table)).select(
            F.lit(table.name).alias("table_name"), "*"
        )
        for table in (COURSES, COURSE_DETAILS, COURSE_RUNS)
    )


def count_payload_members(pages: DataFrame, documents: DataFrame) -> DataFrame:
    """Count the top-level fields of listed courses, documents, runs and trainers by name and JSON type."""
    groups = payload(
        GROUPS_PATH,
        array_schema(
            object_schema(doclist=object_schema(docs=array_schema(_JSON_OBJECT_SCHEMA)))
        ),
    )
    trainer_links_schema = array_schema(object_schema(trainer=_JSON_OBJECT_SCHEMA))
    course_runs = payload(
        f"{DATA_PATH}.courseRuns",
        array_schema(object_schema(linkCourseRunTrainer=trainer_links_schema)),
    )
    page_objects = {
        "listing_course": F.transform(
            groups, lambda group: F.get(group["doclist"]["docs"], 0)
        )
    }
    document_objects = {
        "detail_course": F.array(payload(DATA_PATH, _JSON_OBJECT_SCHEMA)),
        "run": payload(f"{DATA_PATH}.courseRuns", array_schema(_JSON_OBJECT_SCHEMA)),
        "trainer": F.flatten(F.array_compact(course_runs["linkCourseRunTrainer"]))[
            "trainer"
        ],
    }
    return (
        union_all(
            [
                _explode_objects(pages, page_objects),
                _explode_objects(documents, document_objects),
            ]
        )
        .select(
            "object_kind",
            ACCESSED_AT,
            F.explode("object").alias("member_name", "value"),
        )
        .groupBy(
            "object_kind", "member_name", json_type(F.col("value")).alias("json_type")
        )
        .agg(
            F.count("*").alias("count_occurrences"),
            F.min(ACCESSED_AT).alias("first_seen_at"),
            F.max(ACCESSED_AT).alias("last_seen_at"),
        )
    )


def _explode_objects(
    parsed_df: DataFrame, objects_by_kind: dict[str, Column]
) -> DataFrame:
    structs = [
        F.struct(F.lit(kind).alias("object_kind"), objects.alias("objects"))
        for kind, objects in objects_by_kind.items()
    ]
    arrays_df = parsed_df.filter(is_accepted()).select(
        ACCESSED_AT, F.inline(F.array(*structs))
    )
    return arrays_df.select(
        "object_kind", ACCESSED_AT, F.explode("objects").alias("object")
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the field names and JSON types observed in source payloads, to detect new fields and type changes.

    One row per object kind, field name and type, with first-seen and last-seen timestamps.
    """
    catalogue = Catalogue(spark, data_dir)
    return count_payload_members(
        read_landed_pages(catalogue), read_landed_documents(catalogue)
    )
