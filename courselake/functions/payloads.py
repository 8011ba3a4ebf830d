"""Helpers for parsing semi-structured JSON payloads.

The raw tables distinguish between missing, null and populated fields. ``from_json`` conflates the
first two, so payloads are parsed as VARIANT and cast once to a declared schema whose leaf fields
remain VARIANT. After the cast, missing fields and parents of the wrong type are SQL NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Enough decimal places to format any double without scientific notation.
_PLAIN_DECIMAL = "0." + "#" * 340

# Only numbers in scientific notation are stored as doubles. Other numbers keep their exact digits.
_RAW_TEXT = """
    CASE WHEN {leaf} IS NULL THEN ''
         WHEN schema_of_variant({leaf}) = 'DOUBLE' THEN format_number(CAST({leaf} AS DOUBLE), '{plain_decimal}')
         ELSE CAST({leaf} AS STRING) END
"""


def object_schema(*leaf_fields: str, **nested_schemas: str) -> str:
    """Build the DDL schema for a JSON object with the given VARIANT leaf fields and nested schemas."""
    fields = {**dict.fromkeys(leaf_fields, "variant"), **nested_schemas}
    return (
        "struct<"
        + ", ".join(f"`{name}`: {data_type}" for name, data_type in fields.items())
        + ">"
    )


def array_schema(element_type: str = "variant") -> str:
    """Build the DDL schema for a JSON array."""
    return f"array<{element_type}>"


def parse_json_with_checksum(body: Column) -> Column:
    """Parse a body wrapped as ``[body, checksum]``, returning NULL if the result is not valid JSON.

    Spark's parser stops after the first value and would accept ``{} <html>``. Inside the array,
    trailing text either causes a syntax error or displaces the checksum, which fails ``is_valid_payload``.
    """
    checksum = F.xxhash64(body).cast("string")
    return F.try_parse_json(
        F.concat(F.lit("["), body, F.lit(","), checksum, F.lit("]"))
    )


def is_valid_payload(parsed: Column, body: Column) -> Column:
    """Check that the body is exactly one JSON value with no duplicate keys in any object."""
    return F.try_variant_get(parsed, "$[1]", "long").eqNullSafe(F.xxhash64(body))


def extract_payload(parsed: Column, path: str, schema: str) -> Column:
    """Extract the value at a dotted ``path`` from a ``parse_json_with_checksum`` result, cast to ``schema``."""
    return F.try_variant_get(parsed, f"$[0].{path}", schema)


def json_text(field: str) -> Column:
    """Convert a field to raw text: "" if missing, NULL if null, plain decimals for numbers, otherwise text or JSON."""
    return F.expr(_RAW_TEXT.format(leaf=field, plain_decimal=_PLAIN_DECIMAL))


def text_columns(struct_name: str, field_mapping: dict[str, str]) -> list[Column]:
    """Extract one raw text column from the named struct for each ``column: field`` pair."""
    return [
        json_text(f"{struct_name}.{field}").alias(column)
        for column, field in field_mapping.items()
    ]


def is_json_string(value: Column) -> Column:
    """Check whether a VARIANT value is a JSON string, rather than just castable to one."""
    return F.schema_of_variant(value) == "STRING"


def json_type(value: Column) -> Column:
    """Return a value's JSON type (object, array, null, string, boolean or number), or NULL if it is missing."""
    variant_type = F.schema_of_variant(value)
    return (
        F.when(value.try_cast(object_schema()).isNotNull(), "object")
        .when(value.try_cast(array_schema(object_schema())).isNotNull(), "array")
        .when(F.is_variant_null(value), "null")
        .when(
            variant_type.isin("STRING", "BOOLEAN"),
            F.when(variant_type == "STRING", "string").otherwise("boolean"),
        )
        .when(value.isNotNull(), "number")
    )
