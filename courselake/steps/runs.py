"""Intermediate steps for building the course run and venue tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courselake.functions.geo import venue_key
from courselake.functions.readers import read_date, cast_raw_columns
from courselake.models.context import with_course_context
from courselake.models.locations import (
    filter_complete_addresses,
    geocode_venues,
    aggregate_venue_usage,
    join_address_lookup,
)
from courselake.models.runs import (
    sort_for_publishing,
    registration_gaps,
    build_rosters,
    with_rosters,
)
from courselake.schemas import (
    ADDRESS,
    AREA_TEXT,
    COURSE_RUNS,
    COURSES,
    POSTAL_CODE,
    PROVIDER_NAME,
    REF,
    RUN,
    RUN_DATES,
    TRAINERS,
    UEN,
)
from courselake.sources.catalogue import Catalogue


def parsed_run_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's four raw date columns with their parsed values."""
    raw_df = Catalogue(spark, data_dir).current(COURSE_RUNS, RUN, *RUN_DATES)
    return raw_df.withColumns(
        {f"{column}_read": read_date(F.col(column)) for column in RUN_DATES}
    )


def run_registration_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's registration lead time and duration in days. Values can be negative."""
    dates_df = cast_raw_columns(
        Catalogue(spark, data_dir).current(COURSE_RUNS, RUN, *RUN_DATES)
    )
    return dates_df.select(RUN, *registration_gaps())


def run_venue_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's address and the venue key derived from it."""
    return (
        Catalogue(spark, data_dir)
        .current(COURSE_RUNS, RUN, *ADDRESS)
        .select("*", venue_key())
    )


def run_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trainer roster for every run ID in the trainer log, including IDs missing from the run table."""
    return build_rosters(Catalogue(spark, data_dir).read(TRAINERS))


def enriched_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each run with its trainer roster, training area and provider."""
    catalogue = Catalogue(spark, data_dir)
    runs_df = with_rosters(
        catalogue.current(COURSE_RUNS, RUN, REF), catalogue.read(TRAINERS)
    )
    return with_course_context(
        runs_df,
        catalogue.current(COURSES, REF, UEN, PROVIDER_NAME),
        catalogue.areas(AREA_TEXT),
    )


def runs_by_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runs in the sort order of the published run table."""
    return sort_for_publishing(
        Catalogue(spark, data_dir).current(COURSE_RUNS, REF, RUN)
    )


def runs_with_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runs whose address is complete enough for venue aggregation."""
    return filter_complete_addresses(
        Catalogue(spark, data_dir).current(COURSE_RUNS, RUN, REF, *ADDRESS)
    )


def venue_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate courses and runs by exact address, before geocoding."""
    return aggregate_venue_usage(Catalogue(spark, data_dir).current(COURSE_RUNS))


def venue_lookup_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join venues to the address lookup on postal code, showing where join fan-out duplicates a venue."""
    return join_address_lookup(
        venue_usage(spark, data_dir), Catalogue(spark, data_dir).addresses()
    )


def venue_street_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each venue's published block and street: the lookup values, falling back to the venue's own."""
    venues_df = geocode_venues(
        venue_usage(spark, data_dir), Catalogue(spark, data_dir).addresses()
    )
    return venues_df.select(
        "address_room_uuid", POSTAL_CODE, "address_block", "address_street"
    )
