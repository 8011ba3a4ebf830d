"""The run table: each run with its venue key, provider, area, trainers and registration intervals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courselake.functions.dates import days_between
from courselake.functions.geo import venue_key
from courselake.functions.readers import read_date
from courselake.models.context import with_course_context
from courselake.schemas import (
    ADDRESS,
    AREA,
    AREA_TEXT,
    COURSE_RUNS,
    COURSES,
    INTAKE,
    PROVIDER_NAME,
    REF,
    REGISTRATION_END,
    REGISTRATION_START,
    RUN,
    RUN_DATES,
    RUN_MODE,
    RUN_START,
    ACCESSED_AT,
    TRAINER,
    TRAINERS,
    UEN,
)
from courselake.sources.catalogue import Catalogue
from courselake.sources.warehouse import Warehouse

TABLE = "model.course_runs"


def select_typed_runs(runs: DataFrame) -> DataFrame:
    """Parse the run dates and replace the address columns with the venue key."""
    parsed_df = runs.withColumns(
        {column: read_date(F.col(column)) for column in RUN_DATES}
    )
    return parsed_df.select("*", venue_key()).drop(*ADDRESS, ACCESSED_AT)


def registration_gaps() -> list[Column]:
    """Return signed day counts from registration end to run start, and from registration start to end."""
    return [
        days_between(REGISTRATION_END, RUN_START).alias(
            "days_registration_end_2_course_start"
        ),
        days_between(REGISTRATION_START, REGISTRATION_END).alias(
            "days_registration_start2end"
        ),
    ]


def build_rosters(trainers: DataFrame) -> DataFrame:
    """Collect and count the distinct trainer UUIDs for each run.

    A NULL UUID is listed as "" but not counted, while an empty UUID is both listed and counted. Run
    and UUID are part of the log's key, so the log does not need compacting first. Partial aggregation
    deduplicates each run's UUIDs within each task, and only one shuffle is needed.
    """
    non_null_uuids = F.collect_set(TRAINER)
    all_uuids = F.when(
        F.bool_or(F.isnull(TRAINER)), F.array_union(non_null_uuids, F.array(F.lit("")))
    ).otherwise(non_null_uuids)
    return trainers.groupBy(RUN).agg(
        F.sort_array(all_uuids).alias("trainer_uuids"),
        F.size(non_null_uuids).cast("long").alias("count_trainers_with_info"),
    )


def with_rosters(runs: DataFrame, trainers: DataFrame) -> DataFrame:
    """Add each run's trainer roster. A run without trainers has a NULL list and a count of 0."""
    return runs.join(build_rosters(trainers), RUN, "left").fillna(
        {"count_trainers_with_info": 0}
    )


def build_run_table(
    runs: DataFrame, providers_df: DataFrame, areas_df: DataFrame, trainers: DataFrame
) -> DataFrame:
    """Return one enriched row per current run row, including those with blank run ids."""
    return with_course_context(
        with_rosters(select_typed_runs(runs), trainers), providers_df, areas_df
    ).select(
        RUN,
        REF,
        AREA,
        AREA_TEXT,
        *RUN_DATES,
        RUN_MODE,
        INTAKE,
        "address_room_uuid",
        UEN,
        PROVIDER_NAME,
        "trainer_uuids",
        "count_trainers_with_info",
        *registration_gaps(),
    )


def sort_for_publishing(runs: DataFrame) -> DataFrame:
    return runs.orderBy(F.desc(REF), RUN)


def records(catalogue: Catalogue) -> DataFrame:
    return build_run_table(
        catalogue.current(COURSE_RUNS),
        catalogue.current(COURSES, REF, UEN, PROVIDER_NAME),
        catalogue.areas(AREA_TEXT),
        catalogue.read(TRAINERS),
    )


def build(catalogue: Catalogue) -> DataFrame:
    return sort_for_publishing(records(catalogue))


def model_course_runs(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the run table and read it back.

    Returns one row per run id. Unparseable dates become NULL; training mode and intake size remain strings.
    """
    return Warehouse(spark, warehouse_dir).replace(
        TABLE, build(Catalogue(spark, data_dir))
    )
