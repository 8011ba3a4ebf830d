"""The venue table: usage counts and coordinates for each room."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courselake.functions.geo import venue_key
from courselake.operators.joins import skew_join
from courselake.schemas import ADDRESS, COURSE_RUNS, POSTAL_CODE, REF, RUN
from courselake.sources.catalogue import Catalogue
from courselake.sources.warehouse import Warehouse

TABLE = "model.training_locations"


def filter_complete_addresses(runs: DataFrame) -> DataFrame:
    """Keep runs whose seven address fields are all non-NULL. Empty strings are allowed."""
    return runs.dropna(subset=list(ADDRESS))


def aggregate_venue_usage(runs: DataFrame) -> DataFrame:
    """Count courses and runs per exact address. Expects one row per run."""
    return (
        filter_complete_addresses(runs)
        .groupBy(*ADDRESS)
        .agg(
            F.count_distinct(REF).alias("count_courses"),
            F.count(RUN).alias("count_course_runs"),
        )
    )


def join_address_lookup(venues_df: DataFrame, addresses: DataFrame) -> DataFrame:
    """Left join venues to the address lookup on postal code. Multiple matches produce multiple rows."""
    return skew_join(
        venues_df,
        addresses.withColumnRenamed("postal_code", POSTAL_CODE),
        POSTAL_CODE,
        "left",
    )


def geocode_venues(venues_df: DataFrame, addresses: DataFrame) -> DataFrame:
    """Add coordinates to each venue, preferring the lookup's block and road over the venue's own.

    The venue key is derived from the venue's original fields so that it matches the run table's key.
    """
    return join_address_lookup(venues_df, addresses).select(
        venue_key(),
        POSTAL_CODE,
        F.coalesce("block_number", "address_block").alias("address_block"),
        F.coalesce("road_name", "address_street").alias("address_street"),
        "address_building",
        "address_floor",
        "address_unit",
        "address_room",
        "latitude",
        "longitude",
        "count_courses",
        "count_course_runs",
    )


def records(catalogue: Catalogue) -> DataFrame:
    return geocode_venues(
        aggregate_venue_usage(catalogue.current(COURSE_RUNS)), catalogue.addresses()
    )


def build(catalogue: Catalogue) -> DataFrame:
    return records(catalogue).orderBy(POSTAL_CODE, "address_room", "address_room_uuid")


def model_locations(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the venue table and read it back.

    Returns one row per exact address and matching postal code lookup row. An unmatched address gets
    one row with NULL coordinates.
    """
    return Warehouse(spark, warehouse_dir).replace(
        TABLE, build(Catalogue(spark, data_dir))
    )
