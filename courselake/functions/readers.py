"""Parse raw text into numbers, integers and dates.

Spark's casts accept values that are invalid for this source ("NaN", "1d", "2025") and raise on other
malformed input. Each parser here enforces a strict format and returns NULL for anything else.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courselake.schemas import (
    ATTENDEES,
    FEE,
    HOURS,
    INTAKE,
    RATING,
    RESPONDENTS,
    RUN_DATES,
)

_NUMBER = r"\A *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *\z"
_INTEGER = r"\A *[+-]?\d+(\.0)? *\z"
_DATE = r"\A *(?!0000)\d{4}(?:\d{4} *\z|-\d\d-\d\d(?:[T ]|\z))"


def read_number(text: Column) -> Column:
    """Parse a finite number with an optional sign, decimal point and exponent as a double."""
    number = text.try_cast("double")
    return F.when(text.rlike(_NUMBER) & (F.abs(number) < float("inf")), number)


def read_integer(text: Column) -> Column:
    """Parse a 64-bit integer, allowing a trailing ".0" from an upstream float conversion."""
    return F.when(
        text.rlike(_INTEGER), F.substring_index(text, ".", 1).try_cast("long")
    )


def read_date(text: Column) -> Column:
    """Parse a valid yyyyMMdd or yyyy-MM-dd date, ignoring any time and time zone after the latter."""
    digits = F.replace(F.trim(text), F.lit("-"))
    iso_date = F.concat_ws(
        "-", digits.substr(1, 4), digits.substr(5, 2), digits.substr(7, 2)
    )
    return F.when(text.rlike(_DATE), iso_date.try_cast("date"))


# Parser for each raw column that holds numbers or dates.
COLUMN_PARSERS: dict[str, Callable[[Column], Column]] = {
    **dict.fromkeys((FEE, RATING, HOURS), read_number),
    **dict.fromkeys((RESPONDENTS, ATTENDEES, INTAKE), read_integer),
    **dict.fromkeys(
        ("course_created_date", "course_nearest_start_date", *RUN_DATES), read_date
    ),
}


def cast_raw_columns(df: DataFrame) -> DataFrame:
    """Parse all raw number, integer and date columns, preserving column names and order."""
    return df.select(
        *[
            (
                COLUMN_PARSERS[name](F.col(name)).alias(name)
                if name in COLUMN_PARSERS
                else name
            )
            for name in df.columns
        ]
    )
