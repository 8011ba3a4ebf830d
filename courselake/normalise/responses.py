"""Parse landed responses once and classify them as accepted or rejected."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courselake.functions.payloads import (
    array_schema,
    is_valid_payload,
    object_schema,
    parse_json_with_checksum,
    extract_payload,
)
from courselake.schemas import ACCESSED_AT
from courselake.sources.scratch import persisted

# JSON path to the payload in each endpoint's response.
GROUPS_PATH = "grouped.GroupID.groups"
DATA_PATH = "data"


def without_copies(responses: DataFrame) -> DataFrame:
    """Deduplicate by ``response_id``. Rows with the same ID are redeliveries, so any one can be kept."""
    return responses.dropDuplicates(["response_id"])


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse listing pages, adding ``document``, the rejection ``reason`` and ``count_groups``.

    ``reason`` is NULL for accepted pages, and ``count_groups`` is NULL for rejected pages.
    """
    groups = payload(GROUPS_PATH, array_schema(object_schema()))
    request_cols = {
        "endpoint": F.lit("listing"),
        "request_key": F.col("page_offset").cast("string"),
    }
    parsed = _parse(pages, groups.isNotNull())
    return parsed.withColumns(
        {
            **request_cols,
            "count_groups": F.when(is_accepted(), F.size(groups).cast("long")),
        }
    )


def parse_documents(responses: DataFrame) -> DataFrame:
    """Parse detail responses, adding ``document`` and the rejection ``reason`` (NULL if accepted).

    Any ``data`` value is accepted, including JSON null. The object check runs first because it does
    not copy the payload.
    """
    has_data = (
        payload(DATA_PATH, object_schema()).isNotNull()
        | payload(DATA_PATH, "variant").isNotNull()
    )
    return _parse(responses, has_data).withColumn("endpoint", F.lit("detail"))


def persist_parsed_responses(parsed: DataFrame) -> AbstractContextManager[DataFrame]:
    """Persist parsed responses for reuse across table writes. Only rejected responses keep their ``body``."""
    return persisted(parsed.withColumn("body", F.when(~is_accepted(), F.col("body"))))


def payload(path: str, schema: str) -> Column:
    """Extract ``path`` from a parsed response as ``schema``. Fields outside the schema are never decoded."""
    return extract_payload(F.col("document"), path, schema)


def is_accepted() -> Column:
    """Match accepted responses. The status check is redundant but, unlike ``reason``, allows predicate pushdown."""
    return (F.col("status") == 200) & F.col("reason").isNull()


def get_rejected_responses(parsed: DataFrame) -> DataFrame:
    """Return rejected responses with the columns needed for debugging."""
    return parsed.filter(~is_accepted()).select(
        "endpoint",
        "response_id",
        "request_key",
        "status",
        "reason",
        "body",
        "error_message",
        ACCESSED_AT,
    )


def explode_with_index(
    df: DataFrame, array_col: str, index_col: str, element_col: str
) -> DataFrame:
    """Explode an array column into one row per element, with the element's index.

    For an inner explode, Spark adds a size filter and pushes it down, which decodes the array a
    second time. An outer explode followed by a filter avoids this.
    """
    other_cols = [column for column in df.columns if column != array_col]
    return df.select(
        *other_cols, F.posexplode_outer(array_col).alias(index_col, element_col)
    ).filter(F.col(index_col).isNotNull())


def _parse(responses: DataFrame, has_payload: Column) -> DataFrame:
    status, body = F.col("status"), F.col("body")
    # The generator blocks predicate pushdown, so downstream filters do not re-parse the JSON.
    document = F.explode(F.array(F.when(status == 200, parse_json_with_checksum(body))))
    rejection_reason = (
        F.when(status.isNull(), "no_response")
        .when(status != 200, "bad_status")
        .when(~is_valid_payload(F.col("document"), body), "invalid_json")
        .when(~has_payload, "missing_payload")
    )
    return responses.withColumn("document", document).withColumn(
        "reason", rejection_reason
    )
