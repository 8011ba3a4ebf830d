"""Geospatial reports on training venues and coverage gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courselake.functions.measures import count_distinct_non_empty
from courselake.functions.text import empty_to_null, is_non_empty
from courselake.models.context import with_course_context
from courselake.operators.joins import skew_join
from courselake.operators.latest import get_first_per_key
from courselake.operators.spatial import cluster_by_distance, find_nearest_sites
from courselake.schemas import AREA, POSTAL_CODE, REF, UEN
from courselake.sources.catalogue import Catalogue
from courselake.sources.scratch import checkpoint

POSTAL_CODE_DIGITS = 6


def count_runs_by_postal_code(catalogue: Catalogue) -> DataFrame:
    """Count ``runs`` per non-blank ``postal_code`` and course reference."""
    return (
        catalogue.runs(REF, POSTAL_CODE)
        .filter(is_non_empty(POSTAL_CODE))
        .groupBy(F.col(POSTAL_CODE).alias("postal_code"), REF)
        .agg(F.count("*").alias("runs"))
    )


def find_ungeocoded_postal_codes(
    run_counts: DataFrame, addresses: DataFrame, positions: DataFrame
) -> DataFrame:
    """Return postal codes in use that lack coordinates, suggesting the zero-padded code if it is geocoded."""
    postal_code = F.col("postal_code")
    padded_code = F.when(
        postal_code.rlike(rf"\A\d{{1,{POSTAL_CODE_DIGITS - 1}}}\z"),
        F.lpad(postal_code, POSTAL_CODE_DIGITS, "0"),
    )
    lookup_codes = addresses.select(
        "postal_code", F.lit("no_coordinates").alias("reason")
    ).distinct()
    suggestions = positions.select(
        postal_code.alias("padded"), postal_code.alias("suggested_postal_code")
    )
    ungeocoded_df = (
        run_counts.groupBy("postal_code")
        .agg(
            F.sum("runs").alias("count_course_runs"),
            F.count(empty_to_null(REF)).alias("count_courses"),
        )
        .join(positions, "postal_code", "anti")
        .join(lookup_codes, "postal_code", "left")
        .fillna({"reason": "not_in_lookup"})
    )
    return skew_join(
        ungeocoded_df.withColumn("padded", padded_code), suggestions, "padded", "left"
    ).select(
        "postal_code",
        "reason",
        "count_course_runs",
        "count_courses",
        "suggested_postal_code",
    )


def geocode_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the postal codes in use that the address lookup cannot geocode, with counts of affected runs.

    One row per postal code, with a ``reason`` of either "not_in_lookup" or "no_coordinates".
    """
    catalogue = Catalogue(spark, data_dir)
    return find_ungeocoded_postal_codes(
        count_runs_by_postal_code(catalogue),
        catalogue.addresses(),
        catalogue.positions(),
    )


def build_map_grid(
    run_counts: DataFrame,
    positions: DataFrame,
    courses: DataFrame,
    areas: DataFrame,
    cells_per_degree: int,
) -> DataFrame:
    """Count runs, courses and providers per latitude-longitude grid cell, and find its top area by runs."""
    cell_axes = {"cell_row": "latitude", "cell_column": "longitude"}
    cells = positions.select(
        "postal_code",
        *[
            F.floor(F.col(axis) * cells_per_degree).alias(name)
            for name, axis in cell_axes.items()
        ],
    )
    course_totals = (
        skew_join(run_counts, cells, "postal_code")
        .groupBy(*cell_axes, REF)
        .agg(F.sum("runs").alias("runs"))
    )
    provider_area_totals = checkpoint(
        with_course_context(course_totals, courses, areas)
        .groupBy(*cell_axes, UEN, AREA)
        .agg(F.sum("runs").alias("runs"), F.count(empty_to_null(REF)).alias("courses"))
    )
    cell_totals = provider_area_totals.groupBy(*cell_axes).agg(
        F.sum("runs").alias("count_course_runs"),
        F.sum("courses").alias("count_courses"),
        count_distinct_non_empty(UEN).alias("count_providers"),
    )
    area_totals = (
        provider_area_totals.filter(is_non_empty(AREA))
        .groupBy(*cell_axes, AREA)
        .agg(F.sum("runs").alias("runs"))
    )
    top_areas = get_first_per_key(area_totals, list(cell_axes), [F.desc("runs"), AREA])
    return cell_totals.join(
        top_areas.select(*cell_axes, F.col(AREA).alias("top_area_id")),
        list(cell_axes),
        "left",
    )


def course_map_grid(
    spark: SparkSession, data_dir: str, *, cells_per_degree: int = 100
) -> DataFrame:
    """Return run, course and provider counts and the top training area for each map grid cell.

    One row per cell with at least one run. The default cell size is 0.01 degrees, or about one
    kilometre.
    """
    catalogue = Catalogue(spark, data_dir)
    run_counts = count_runs_by_postal_code(catalogue)
    return build_map_grid(
        run_counts,
        catalogue.positions(),
        catalogue.courses(UEN),
        catalogue.areas(),
        cells_per_degree,
    )


def find_nearest_venues(
    run_counts: DataFrame, positions: DataFrame, areas: DataFrame
) -> DataFrame:
    """Find the nearest venue and count the runs within 2 km for each geocoded postal code and training area."""
    locations = _to_position_structs(positions)
    venues = checkpoint(
        skew_join(run_counts, areas.filter(is_non_empty(AREA)), REF)
        .groupBy("postal_code", AREA)
        .agg(F.sum("runs").alias("weight"))
        .transform(skew_join, locations, "postal_code")
        .withColumnsRenamed({"postal_code": "site", AREA: "kind"})
    )
    # The output needs every (postal code, area) pair, so this cross product adds no unnecessary rows.
    queries = (
        locations.withColumnRenamed("postal_code", "origin")
        .withColumn("kinds", venues.agg(F.collect_set("kind")).scalar())
        .select("origin", "position", F.explode_outer("kinds").alias("kind"))
    )
    return find_nearest_sites(queries, venues, radius_m=2000).toDF(
        "postal_code", AREA, "nearest_postal_code", "distance_m", "runs_within_2km"
    )


def nearest_venue_per_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest venue for each training area, to identify underserved neighbourhoods.

    One row per geocoded postal code and area with at least one venue. Distances are great-circle
    distances in metres.
    """
    catalogue = Catalogue(spark, data_dir)
    return find_nearest_venues(
        count_runs_by_postal_code(catalogue), catalogue.positions(), catalogue.areas()
    )


def cluster_venues(
    run_counts: DataFrame, positions: DataFrame, max_distance_m: float
) -> DataFrame:
    """Assign venues to districts by transitively linking those at most ``max_distance_m`` metres apart."""
    run_counts = checkpoint(run_counts)
    venues = run_counts.groupBy("postal_code").agg(
        F.sum("runs").alias("count_course_runs")
    )
    venues = cluster_by_distance(
        venues.join(_to_position_structs(positions), "postal_code"), max_distance_m
    )
    totals = venues.groupBy("cluster").agg(
        F.min("postal_code").alias("district_id"),
        F.count("*").alias("district_venues"),
        F.sum("count_course_runs").alias("district_runs"),
    )
    venue_courses = skew_join(run_counts, venues, "postal_code")
    course_counts = venue_courses.groupBy("cluster").agg(
        count_distinct_non_empty(REF).alias("district_courses")
    )
    return skew_join(venues, totals.join(course_counts, "cluster"), "cluster").drop(
        "position", "cluster"
    )


def venue_districts(
    spark: SparkSession, data_dir: str, *, walk_m: float = 500.0
) -> DataFrame:
    """Cluster training venues into districts using the ``walk_m`` distance threshold, and total their runs.

    One row per geocoded postal code with a run. ``district_id`` is the district's smallest postal code.
    An isolated venue forms its own district.
    """
    catalogue = Catalogue(spark, data_dir)
    return cluster_venues(
        count_runs_by_postal_code(catalogue), catalogue.positions(), walk_m
    )


def _to_position_structs(positions: DataFrame) -> DataFrame:
    return positions.select(
        "postal_code", F.struct("latitude", "longitude").alias("position")
    )
