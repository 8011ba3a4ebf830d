"""End-to-end listing and detail extraction, from requests to compacted raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courselake.normalise.listings import listing_tables, explode_result_groups
from courselake.normalise.responses import (
    is_accepted,
    parse_documents,
    parse_pages,
    persist_parsed_responses,
    get_rejected_responses,
)
from courselake.operators.bloom import bloom_join
from courselake.operators.joins import skew_join
from courselake.plans.compaction import compact_tables
from courselake.plans.fetch import (
    crawl_details,
    fetch_listing_pages,
    build_detail_replay_transport,
)
from courselake.plans.ingest import (
    DETAIL_CHILDREN,
    LISTING_CHILDREN,
    load_details,
    stage_load,
    with_row_counts,
)
from courselake.plans.paging import CRAWLED_PAGES, INITIAL_WAVE_SIZE
from courselake.plans.worklists import BATCH_SIZE, get_course_keys
from courselake.schemas import (
    COURSE_DETAILS,
    COURSES,
    DETAIL_RESPONSES,
    DETAIL_TABLES,
    FEE,
    LISTING_PAGES,
    LISTING_TABLES,
    PAGE_SIZE,
    REF,
    ACCESSED_AT,
    TITLE,
)
from courselake.sources.catalogue import Catalogue
from courselake.sources.scratch import scratch_space
from courselake.sources.transports import Transport
from courselake.sources.warehouse import Warehouse

# Course references listed by each loaded crawl. ``first_response`` distinguishes crawls that reuse an id.
CRAWLED_COURSES = "audit.crawled_courses"


def extract_listings(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    transport: Transport | None = None,
    start_row: int | None = None,
    page_size: int = PAGE_SIZE,
    first_wave: int = INITIAL_WAVE_SIZE,
    refetch: bool = False,
) -> DataFrame:
    """Crawl the listing endpoints, load the pages before each stop page and compact the listing tables.

    Crawls run through ``fetch_listing_pages``, with one commit per wave. An interrupted run resumes
    automatically without requesting or loading anything twice; ``refetch`` starts from scratch. All rows
    of a crawl share ``loaded_at``, its latest fetch time up to the stop page. Row counts before and after
    compaction are written to ``audit.compactions``. Returns one row per crawl and listed course
    reference, with that course's current attributes and child row counts.
    """
    source = Catalogue(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    source.seed(warehouse, LISTING_TABLES)
    paging_options = {
        "start_row": start_row,
        "page_size": page_size,
        "first_wave": first_wave,
        "refetch": refetch,
    }
    fetch_listing_pages(
        spark, data_dir, warehouse.root, transport=transport, **paging_options
    )
    Catalogue(spark, warehouse.root).seed(warehouse, [LISTING_PAGES])

    pages = warehouse.read(CRAWLED_PAGES).dropna(subset="response_id")
    first_response = F.min("response_id").alias("first_response")
    loaded_at = F.max(ACCESSED_AT).alias("loaded_at")
    crawls = pages.groupBy("crawl_id").agg(first_response, loaded_at)
    _load_crawls(warehouse, pages, crawls)
    compact_tables(warehouse, LISTING_TABLES)

    listed_courses = skew_join(
        warehouse.read(CRAWLED_COURSES),
        crawls.select("first_response"),
        "first_response",
        "semi",
    )
    courses = warehouse.read(COURSES.full_name).select(
        REF, F.col(ACCESSED_AT).alias("listed_at"), TITLE, FEE
    )
    child_dfs = {
        name: warehouse.read(table.full_name)
        for name, table in LISTING_CHILDREN.items()
    }
    return with_row_counts(
        skew_join(listed_courses.drop("first_response"), courses, REF, "left"),
        child_dfs,
        REF,
    )


def _load_crawls(warehouse: Warehouse, pages: DataFrame, crawls: DataFrame) -> None:
    """Load the crawls that are not yet loaded. A stop page has no result groups, so it adds at most a reject."""
    if warehouse.exists(CRAWLED_COURSES):
        loaded_crawls = (
            warehouse.read(CRAWLED_COURSES).select("first_response").distinct()
        )
        crawls = crawls.join(loaded_crawls, "first_response", "anti")
    with scratch_space(warehouse.spark) as materialise:
        pending = materialise(
            skew_join(pages.select("response_id", "crawl_id"), crawls, "crawl_id").drop(
                "crawl_id"
            )
        )
        responses = bloom_join(
            warehouse.read(LISTING_PAGES.full_name), pending, "response_id"
        )
        with persist_parsed_responses(parse_pages(responses)) as parsed:
            tables = listing_tables(parsed.withColumn(ACCESSED_AT, F.col("loaded_at")))
            warehouse.commit(
                stage_load(
                    warehouse,
                    tables,
                    get_rejected_responses(parsed),
                    **{CRAWLED_COURSES: _summarise_listed_courses(parsed)},
                )
            )


def _summarise_listed_courses(parsed: DataFrame) -> DataFrame:
    pages = parsed.select(
        "response_id", "first_response", "crawl_id", "page_offset", "loaded_at"
    )
    groups = (
        explode_result_groups(parsed)
        .select("response_id", REF)
        .join(pages, "response_id")
    )
    return groups.groupBy("first_response", "crawl_id", REF).agg(
        F.min("page_offset").alias("first_offset"),
        F.count("*").alias("count_groups"),
        F.max("loaded_at").alias("loaded_at"),
    )


def extract_details(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    transport: Transport | None = None,
    resume_key: str | None = None,
    batch_size: int = BATCH_SIZE,
    refetch: bool = False,
) -> DataFrame:
    """Fetch every known course's document in committed batches, load them and compact the detail tables.

    A restart skips committed keys; ``refetch`` starts a new crawl. If a batch fails, earlier batches
    are still loaded before the error is raised. Row counts before and after compaction are written to
    ``audit.compactions``. Returns one row per requested key, with the response outcome and that
    course's current detail timestamp and child row counts.
    """
    source = Catalogue(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    source.require_rows(COURSES)
    source.seed(warehouse, (COURSES, *DETAIL_TABLES))
    Catalogue(spark, warehouse.root).seed(warehouse, [DETAIL_RESPONSES])
    keys = get_course_keys(source.read(COURSES), resume_key)
    transport = transport or build_detail_replay_transport(source)
    try:
        responses = crawl_details(
            keys, transport, warehouse, batch_size=batch_size, refetch=refetch
        )
    finally:
        load_details(Catalogue(spark, warehouse.root), warehouse)

    outcomes = parse_documents(responses).select(
        F.col("request_key").alias(REF),
        "batch_id",
        "status",
        "fetched_at",
        is_accepted().alias("accepted"),
    )
    detail_timestamps = warehouse.read(COURSE_DETAILS.full_name).select(
        REF, F.col(ACCESSED_AT).alias("detailed_at")
    )
    requested_courses = outcomes.join(keys.toDF(REF), REF, "semi").join(
        detail_timestamps, REF, "left"
    )
    child_dfs = {
        name: warehouse.read(table.full_name) for name, table in DETAIL_CHILDREN.items()
    }
    return with_row_counts(requested_courses, child_dfs, REF).withColumnRenamed(
        REF, "request_key"
    )
