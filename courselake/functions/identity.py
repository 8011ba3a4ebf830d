"""Derive birth year and age from national identity numbers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# IDs have nine characters. "S" IDs encode birth years from 1968, and "T" IDs from 2000.
ID_LENGTH = 9
LAST_UNENCODED_YEAR = 1967
_BORN_1968_TO_1999 = r"\A[Ss](6[89]|[7-9]\d)"
_BORN_FROM_2000 = r"\A[Tt]\d\d"
_BORN_BEFORE_1968 = r"\AS([0-5]\d|6[0-7])"


def birth_year(id_number: Column) -> Column:
    """Return the birth year encoded in an ID, or NULL if there is none."""
    century = F.when(id_number.rlike(_BORN_1968_TO_1999), 1900).when(
        id_number.rlike(_BORN_FROM_2000), 2000
    )
    return F.when(
        F.length(id_number) == ID_LENGTH,
        century + F.substring(id_number, 2, 2).try_cast("int"),
    )


def predates_encoded_years(id_number: Column) -> Column:
    """Check whether the ID is from the legacy series, which only indicates a birth year before 1968."""
    return id_number.rlike(_BORN_BEFORE_1968)


def age_label(id_number: Column, as_of: date) -> Column:
    """Return the age reached in the year of ``as_of``, a lower bound such as "58 or older", or "Unknown"."""
    return F.coalesce(
        (as_of.year - birth_year(id_number)).cast("string"),
        F.when(
            predates_encoded_years(id_number),
            f"{as_of.year - LAST_UNENCODED_YEAR} or older",
        ),
        F.lit("Unknown"),
    )


def age_band(id_number: Column, as_of: date) -> Column:
    """Return an age band coarse enough to publish. Future birth years map to "unknown"."""
    age = as_of.year - birth_year(id_number)
    return (
        F.when(age < 0, "unknown")
        .when(age < 30, "under 30")
        .when(age < 40, "30 to 39")
        .when(age < 50, "40 to 49")
        .when(age.isNotNull() | predates_encoded_years(id_number), "50 and over")
        .otherwise("unknown")
    )
