"""Deduplication of training rooms whose address variants are separate rows in the venue table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courselake.functions.measures import count_distinct_non_empty
from courselake.functions.text import fold_spelling, null_to_empty
from courselake.operators.joins import skew_join
from courselake.operators.latest import get_first_per_key
from courselake.schemas import ADDRESS, REF
from courselake.sources.catalogue import Catalogue
from courselake.sources.scratch import scratch_space
from courselake.sources.warehouse import Warehouse

ROOMS_TABLE = "mart.rooms"
MAPPING_TABLE = "mart.room_addresses"

ROOM_KEY = ("clean_postal_code", "clean_floor", "clean_unit", "clean_room")
POSTAL_DIGITS = 6


def with_room_key(df: DataFrame) -> DataFrame:
    """Add the four normalised room key columns, dropping rows with a blank or all-zero postal code."""
    normalised_df = df.withColumns(
        {
            name: fold_spelling(null_to_empty(name.replace("clean", "address")))
            for name in ROOM_KEY
        }
    )
    postal_code = F.col("clean_postal_code")
    # Restore the leading zeros that spreadsheets strip from postal codes.
    padded_code = F.when(
        postal_code.rlike(rf"\A[0-9]{{1,{POSTAL_DIGITS}}}\z"),
        F.lpad(postal_code, POSTAL_DIGITS, "0"),
    ).otherwise(postal_code)
    return normalised_df.withColumn("clean_postal_code", padded_code).filter(
        ~postal_code.isin("", "0" * POSTAL_DIGITS)
    )


def summarise_address_variants(run_counts: DataFrame) -> DataFrame:
    """Aggregate the run ``count`` per address and course to one row per raw address, with its room key."""
    return run_counts.groupBy(*ADDRESS, *ROOM_KEY).agg(
        F.sum("count").alias("count_course_runs")
    )


def rooms(run_counts: DataFrame) -> DataFrame:
    """Return each room's totals and ``canonical`` address (most runs, with ties broken by ascending address)."""
    addresses = summarise_address_variants(run_counts)
    top_addresses = get_first_per_key(
        addresses, ROOM_KEY, [F.desc("count_course_runs"), *ADDRESS]
    )
    totals = addresses.groupBy(*ROOM_KEY).agg(
        F.count("*").alias("room_addresses"),
        F.sum("count_course_runs").alias("room_runs"),
    )
    course_counts = run_counts.groupBy(*ROOM_KEY).agg(
        count_distinct_non_empty(REF).alias("room_courses")
    )
    canonical_addresses = top_addresses.select(
        *ROOM_KEY, F.struct(*ADDRESS).alias("canonical")
    )
    return canonical_addresses.join(totals, list(ROOM_KEY)).join(
        course_counts, list(ROOM_KEY)
    )


def resolve_venues(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the rooms table and the address-to-room mapping; return the mapping with room totals.

    Addresses are matched on postal code, floor, unit and room, ignoring case, whitespace and
    leading zeros in the postal code. Block, street and building are not compared.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    with scratch_space(spark) as materialise:
        run_counts = materialise(
            with_room_key(
                Catalogue(spark, data_dir)
                .runs(REF, *ADDRESS)
                .groupBy(REF, *ADDRESS)
                .count()
            )
        )
        staged_rooms = warehouse.stage(ROOMS_TABLE, rooms(run_counts), replace=True)
        addresses = summarise_address_variants(run_counts)
        mapping = skew_join(
            addresses, warehouse.read_staged(staged_rooms), ROOM_KEY
        ).select(
            *addresses.columns,
            (F.struct(*ADDRESS) == F.col("canonical")).alias("is_canonical"),
            "room_addresses",
            "room_runs",
            "room_courses",
        )
        warehouse.commit(
            [staged_rooms, warehouse.stage(MAPPING_TABLE, mapping, replace=True)]
        )
    return warehouse.read(MAPPING_TABLE)
