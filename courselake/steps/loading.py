"""Ingestion steps, from fetching endpoint responses to compacting the raw tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courselake.functions.dates import load_timestamp
from courselake.normalise.details import (
    flatten_modes,
    flatten_roles,
    read_landed_documents,
)
from courselake.normalise.listings import read_landed_pages
from courselake.normalise.responses import is_accepted, parse_documents
from courselake.operators.joins import union_all
from courselake.plans.compaction import compact_table, create_compacted_copy
from courselake.plans.fetch import fetch_course_details, fetch_listing_pages
from courselake.plans.ingest import filter_loadable_pages
from courselake.plans.refresh import count_table_rows
from courselake.plans.worklists import BATCH_SIZE, get_course_keys, assign_batches
from courselake.schemas import (
    COURSE_RUNS,
    COURSES,
    DETAIL_RESPONSES,
    DETAIL_TABLES,
    INPUT_TABLES,
    JOB_ROLES,
    LISTING_PAGES,
    MODE_OF_TRAININGS,
    RAW_TABLES,
    ACCESSED_AT,
)
from courselake.sources.catalogue import FILES_PER_BATCH, Catalogue
from courselake.sources.warehouse import Warehouse, empty_frame
from courselake.streaming.ingest import stream_ingest_details


def input_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each input table exists and is non-empty."""
    catalogue = Catalogue(spark, data_dir)
    tables = {
        table.full_name: (
            catalogue.read(table)
            if catalogue.exists(table)
            else empty_frame(spark, table.schema)
        )
        for table in INPUT_TABLES
    }
    return count_table_rows(tables).withColumn("passed", F.col("row_count") > 0)


def crawled_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each recorded crawl and return the page bodies it would pass to the listing load."""
    warehouse = Warehouse(spark)
    loaded_df = fetch_listing_pages(spark, data_dir, warehouse.root).filter(
        F.col("outcome") == "loaded"
    )
    pages_df = warehouse.read(LISTING_PAGES.full_name).select(
        "crawl_id", "page_offset", "body"
    )
    return pages_df.join(loaded_df, ["crawl_id", "page_offset"], "semi")


def crawl_stamps(
    spark: SparkSession, data_dir: str, *, loaded_at: datetime | None = None
) -> DataFrame:
    """Return the landed pages within their crawl's cut-off, with crawl and load timestamps.

    All pages share one load timestamp, with second precision: ``loaded_at``, or the current time by default.
    """
    pages_df = filter_loadable_pages(read_landed_pages(Catalogue(spark, data_dir)))
    return pages_df.select(
        "response_id",
        "crawl_id",
        "page_offset",
        ACCESSED_AT,
        load_timestamp(loaded_at).alias("loaded_at"),
    )


def detail_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the course references to fetch details for, sorted by request key."""
    return get_course_keys(Catalogue(spark, data_dir).read(COURSES)).orderBy(
        "request_key"
    )


def remaining_worklist(
    spark: SparkSession, data_dir: str, *, resume_key: str | None = None
) -> DataFrame:
    """Return the course references left to process when resuming from ``resume_key`` (inclusive)."""
    return get_course_keys(Catalogue(spark, data_dir).read(COURSES), resume_key)


def worklist_batches(
    spark: SparkSession, data_dir: str, *, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Assign each course reference to the batch in which its details are committed."""
    return assign_batches(
        get_course_keys(Catalogue(spark, data_dir).read(COURSES)),
        "request_key",
        batch_size,
    )


def fetched_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the detail fetch and return the valid documents it would pass to the detail load."""
    warehouse = Warehouse(spark)
    fetch_course_details(spark, data_dir, warehouse.root)
    documents_df = parse_documents(warehouse.read(DETAIL_RESPONSES.full_name))
    return documents_df.filter(is_accepted()).select("request_key", "body")


def course_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full history of course snapshots as raw strings."""
    return Catalogue(spark, data_dir).read(COURSES)


def combined_job_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the job role log with the landed rows. Only the landed rows have a response ID."""
    catalogue = Catalogue(spark, data_dir)
    return union_all(
        [catalogue.read(JOB_ROLES), flatten_roles(read_landed_documents(catalogue))]
    )


def appended_modes(
    spark: SparkSession, data_dir: str, *, loaded_at: datetime | None = None
) -> DataFrame:
    """Return a temporary copy of the training mode log with the landed modes appended under one load timestamp."""
    catalogue = Catalogue(spark, data_dir)
    warehouse = Warehouse(spark)
    catalogue.seed(warehouse, [MODE_OF_TRAININGS])
    modes_df = flatten_modes(read_landed_documents(catalogue)).withColumn(
        ACCESSED_AT, load_timestamp(loaded_at)
    )
    warehouse.append(
        MODE_OF_TRAININGS.full_name, modes_df.select(*MODE_OF_TRAININGS.columns)
    )
    return warehouse.read(MODE_OF_TRAININGS.full_name)


def compaction_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each raw table's row count before and after compaction, without rewriting any data."""
    catalogue = Catalogue(spark, data_dir)
    return union_all(
        catalogue.read(table)
        .groupBy(*table.key)
        .count()
        .agg(
            F.lit(table.name).alias("table_name"),
            F.zeroifnull(F.sum("count")).alias("rows_before"),
            F.count("*").alias("rows_after"),
        )
        for table in RAW_TABLES
    )


def compacted_runs(
    spark: SparkSession, data_dir: str, *, buckets: int = 8
) -> DataFrame:
    """Return the compacted course runs, read from a temporary copy that is hash-bucketed by key."""
    return create_compacted_copy(
        Catalogue(spark, data_dir), [COURSE_RUNS], buckets
    ).read(COURSE_RUNS)


def compacted_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a temporary copy of the course log and return the result."""
    warehouse = Warehouse(spark)
    Catalogue(spark, data_dir).seed(warehouse, [COURSES])
    return compact_table(warehouse, COURSES)


def streamed_table_sizes(
    spark: SparkSession, data_dir: str, *, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the landed documents into a temporary warehouse and return each detail table's row count."""
    warehouse = Warehouse(spark)
    stream_ingest_details(
        spark, data_dir, warehouse.root, files_per_batch=files_per_batch
    )
    target_catalogue = Catalogue(spark, warehouse.root)
    return count_table_rows(
        {
            table.full_name: target_catalogue.current(table, *table.key)
            for table in DETAIL_TABLES
        }
    )
