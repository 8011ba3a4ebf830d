"""Venue keys and geospatial distance helpers."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from courselake.schemas import ADDRESS

EARTH_RADIUS_M = 6_371_000.0


def venue_key() -> Column:
    """Return the MD5 of the seven concatenated address fields, or NULL if any field is NULL.

    No separator is used, so floor 1, unit 23 collides with floor 12, unit 3. Published tables
    depend on these values; ``quality.keys.address_key_collisions`` reports the collisions.
    """
    return F.md5(F.concat(*ADDRESS)).alias("address_room_uuid")


def to_cartesian(position: Column) -> dict[str, Column]:
    """Convert a position to Earth-centred x, y, z in metres, avoiding edge cases at the poles and antimeridian."""
    latitude = F.radians(position["latitude"])
    longitude = F.radians(position["longitude"])
    return {
        "x": EARTH_RADIUS_M * F.cos(latitude) * F.cos(longitude),
        "y": EARTH_RADIUS_M * F.cos(latitude) * F.sin(longitude),
        "z": EARTH_RADIUS_M * F.sin(latitude),
    }


def arc_to_chord_m(arc_m: float) -> float:
    """Convert a great-circle distance to a straight-line chord length, in metres."""
    return 2 * EARTH_RADIUS_M * math.sin(min(arc_m / EARTH_RADIUS_M, math.pi) / 2)


def chord_to_arc_m(chord_m: Column) -> Column:
    """Convert a straight-line chord length to a great-circle distance, in metres."""
    return (
        2 * EARTH_RADIUS_M * F.asin(F.least(chord_m / (2 * EARTH_RADIUS_M), F.lit(1.0)))
    )
