"""Detect data that a load silently skips or attributes to the wrong course."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courselake.functions.text import is_non_empty
from courselake.normalise.details import flatten_details
from courselake.normalise.responses import parse_documents, parse_pages, without_copies
from courselake.operators.joins import skew_join
from courselake.schemas import (
    COURSES,
    DETAIL_RESPONSES,
    LISTING_PAGES,
    PAGE_SIZE,
    REF,
    ACCESSED_AT,
)
from courselake.sources.catalogue import Catalogue
from courselake.sources.scratch import checkpoint


def compute_crawl_coverage(pages: DataFrame) -> DataFrame:
    """Return each crawl's load stop offset and reason, with counts of loaded and skipped groups.

    A crawl that reached the end of the catalogue stops at an "empty" page. ``count_gaps`` counts
    the missing pages before the stop offset, which the load silently ignores.
    """
    offset = F.col("page_offset")
    group_count = F.col("count_groups")
    pages = checkpoint(
        without_copies(
            pages.select("response_id", "crawl_id", offset, "reason", group_count)
        )
    )
    stop_reason = F.coalesce("reason", F.when(group_count == 0, "empty"))
    stop_struct = F.struct(
        offset.alias("stop_offset"), stop_reason.alias("stop_reason")
    )
    stops_df = (
        pages.filter(stop_reason.isNotNull())
        .groupBy("crawl_id")
        .agg(F.min(stop_struct).alias("stop"))
    )

    is_loaded = F.coalesce(offset < F.col("stop_offset"), F.lit(True))
    page_number = F.floor(offset / PAGE_SIZE)
    visited_page = F.when(is_loaded | (offset == F.col("stop_offset")), page_number)
    return (
        skew_join(pages, stops_df.select("crawl_id", "stop.*"), "crawl_id", "left")
        .groupBy("crawl_id", "stop_offset", "stop_reason")
        .agg(
            F.count("*").alias("count_pages"),
            (
                F.max(visited_page)
                - F.min(visited_page)
                + 1
                - F.count_distinct(visited_page)
            ).alias("count_gaps"),
            F.zeroifnull(F.sum(F.when(is_loaded, group_count))).alias("groups_loaded"),
            F.zeroifnull(F.sum(F.when(~is_loaded, group_count))).alias(
                "groups_cut_off"
            ),
        )
    )


def crawl_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which listing crawls load only partially, and how many landed courses are skipped."""
    return compute_crawl_coverage(
        parse_pages(Catalogue(spark, data_dir).read(LISTING_PAGES))
    )


def find_reference_mismatches(documents: DataFrame, courses: DataFrame) -> DataFrame:
    """Return the accepted documents whose course reference differs from the request key."""
    document_refs = flatten_details(documents, ["response_id", "request_key"]).select(
        "response_id", "request_key", REF, ACCESSED_AT
    )
    mismatched_df = without_copies(
        document_refs.filter(~F.col(REF).eqNullSafe(F.col("request_key")))
    )
    known_refs = courses.select(REF, F.lit(True).alias("known")).distinct()
    mismatch_type = (
        F.when(~is_non_empty(REF), "blank")
        .when(F.col("known"), "other_course")
        .otherwise("unknown_course")
    )
    return skew_join(mismatched_df, known_refs, REF, "left").select(
        *document_refs.columns, mismatch_type.alias("filed_under")
    )


def misdirected_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """List mismatched responses, which leave the requested course without details and may overwrite another's."""
    catalogue = Catalogue(spark, data_dir)
    return find_reference_mismatches(
        parse_documents(catalogue.read(DETAIL_RESPONSES)), catalogue.read(COURSES)
    )
