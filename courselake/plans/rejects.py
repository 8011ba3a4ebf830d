"""Quarantine invalid responses with their rejection reasons for later inspection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courselake.normalise.responses import (
    parse_documents,
    parse_pages,
    get_rejected_responses,
)
from courselake.schemas import DETAIL_RESPONSES, LISTING_PAGES
from courselake.sources.catalogue import Catalogue
from courselake.sources.warehouse import Warehouse

REJECTS_TABLE = "quarantine.responses"

_REJECT_KEY = ["endpoint", "response_id"]


def filter_new_rejects(rejected_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Deduplicate rejects and drop those already quarantined, so that repeated loads are idempotent."""
    rejected_df = rejected_df.dropDuplicates(_REJECT_KEY)
    return (
        rejected_df.join(warehouse.read(REJECTS_TABLE), _REJECT_KEY, "anti")
        if warehouse.exists(REJECTS_TABLE)
        else rejected_df
    )


def rejected_responses(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid responses from both endpoints and return them with their rejection reasons.

    Responses are validated map-side, so only the rejected ones are shuffled.
    """
    catalogue = Catalogue(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    rejected_pages = get_rejected_responses(parse_pages(catalogue.read(LISTING_PAGES)))
    rejected_documents = get_rejected_responses(
        parse_documents(catalogue.read(DETAIL_RESPONSES))
    )
    warehouse.append(
        REJECTS_TABLE,
        filter_new_rejects(rejected_pages.unionByName(rejected_documents), warehouse),
    )
    return warehouse.read(REJECTS_TABLE).drop("body", "error_message")
