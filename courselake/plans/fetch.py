"""Crawl the listing and detail endpoints into the landing tables.

Responses are written before any downstream processing. Spark recomputes a DataFrame for each action,
which would otherwise send the requests again.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courselake.normalise.responses import is_accepted, parse_documents
from courselake.operators.latest import get_first_per_key
from courselake.plans.paging import INITIAL_WAVE_SIZE, crawl_listings
from courselake.plans.worklists import BATCH_SIZE, get_course_keys, assign_batches
from courselake.schemas import (
    COURSES,
    DETAIL_RESPONSES,
    LISTING_PAGES,
    PAGE_SIZE,
    ACCESSED_AT,
)
from courselake.sources.catalogue import Catalogue
from courselake.sources.files import HadoopPath
from courselake.sources.scratch import scratch_space, stored
from courselake.sources.transports import (
    BatchTransport,
    Transport,
    replay_transport,
    with_default_timestamp,
)
from courselake.sources.warehouse import Change, Contents, Warehouse

log = logging.getLogger(__name__)

# State of the current detail crawl: each key's batch and response id, and the responses received so far.
DETAIL_PLAN = "state.detail_plan"
DETAIL_CRAWL = "state.detail_crawl"

# Replaying recorded responses calls no endpoint, so it needs no throttling.
REPLAY_BATCHES_PER_JOB = 1000

_OPEN_FOLDER_MARKER = "crawl.details"
_PLAN_SCHEMA = (
    StructType()
    .add("request_key", "string")
    .add("batch_id", "long")
    .add("response_id", "long")
)
_CRAWL_SCHEMA = (
    StructType([*DETAIL_RESPONSES.schema])
    .add("batch_id", "long")
    .add("fetched_at", "timestamp")
)
# The v2 committer publishes each task's file as soon as the task ends, so the file survives a job failure.
_TASK_COMMIT_OPTIONS = {
    "mapreduce.fileoutputcommitter.algorithm.version": "2",
    "maxRecordsPerFile": "0",
}


def fetch_listing_pages(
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
    """Rerun every recorded crawl, land its pages and return their outcomes through the stop page.

    Each crawl starts at its recorded offset unless ``start_row`` is given, and replays its recorded
    pages unless a ``transport`` is given. With a transport and no recorded crawls, a single crawl runs
    with id 1. Reruns in the same warehouse request only missing pages, unless ``refetch`` is set.
    """
    catalogue = Catalogue(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    if transport and (
        not catalogue.exists(LISTING_PAGES) or catalogue.read(LISTING_PAGES).isEmpty()
    ):
        start_offsets = spark.range(1, 2).select(
            F.col("id").alias("crawl_id"), F.lit(start_row or 0).alias("start_row")
        )
    else:
        recorded = catalogue.read(LISTING_PAGES)
        start_col = F.col("page_offset") if start_row is None else F.lit(start_row)
        start_offsets = recorded.select("crawl_id", start_col.alias("start_row"))
        transport = transport or replay_transport(recorded)
    return crawl_listings(
        start_offsets,
        transport,
        warehouse,
        page_size=page_size,
        first_wave=first_wave,
        refetch=refetch,
    )


def crawl_details(
    keys: DataFrame,
    transport: Transport,
    warehouse: Warehouse,
    *,
    batch_size: int = BATCH_SIZE,
    refetch: bool = False,
) -> DataFrame:
    """Fetch the keys missing from the warehouse's current crawl and return all of that crawl's responses.

    Keys are assigned to batches in ascending order, and assignments are stable across restarts. Many
    batches share a Spark job, and each task writes its batch as one file in the run's folder, so a crash
    loses only in-flight batches. The folder is added to the landing table in one commit when the run
    ends or, if it was killed, when the next run starts. ``refetch`` starts a new crawl. In addition to the
    landing columns, each response has a ``batch_id`` and ``fetched_at``, the transport's timestamp.
    """
    _close_folder(warehouse)
    if refetch or not warehouse.exists(DETAIL_PLAN):
        warehouse.commit(
            [
                warehouse.emptied(DETAIL_PLAN, _PLAN_SCHEMA),
                warehouse.emptied(DETAIL_CRAWL, _CRAWL_SCHEMA),
            ]
        )
    _plan_batches(keys, warehouse, batch_size)
    unfetched = warehouse.read(DETAIL_PLAN).join(
        warehouse.read(DETAIL_CRAWL), "request_key", "anti"
    )
    segment_dir = warehouse.new_segment(DETAIL_CRAWL)
    warehouse.commit([], {_OPEN_FOLDER_MARKER: segment_dir})
    try:
        with scratch_space(warehouse.spark) as materialise:
            pending = materialise(
                unfetched.join(keys, "request_key", "semi").orderBy("batch_id")
            )
            _land_batches(pending, BatchTransport.of(transport), segment_dir)
    finally:
        _close_folder(warehouse)
    return warehouse.read(DETAIL_CRAWL)


def _plan_batches(keys: DataFrame, warehouse: Warehouse, batch_size: int) -> None:
    plan = warehouse.read(DETAIL_PLAN)
    next_batch_id, next_response_id = plan.agg(
        *[F.zeroifnull(F.max(name) + 1) for name in ("batch_id", "response_id")]
    ).first()
    next_response_id = max(
        next_response_id, warehouse.next_id(DETAIL_RESPONSES.full_name, "response_id")
    )
    assignments = assign_batches(
        keys.join(plan, "request_key", "anti"), "request_key", batch_size
    ).select(
        "request_key",
        (F.col("batch_id") + next_batch_id).alias("batch_id"),
        (F.col("fetch_order") + next_response_id).alias("response_id"),
    )
    warehouse.append(DETAIL_PLAN, assignments)


def _land_batches(
    pending: DataFrame, transport: BatchTransport, segment_dir: str
) -> None:
    first_batch, end_batch = pending.agg(
        F.zeroifnull(F.min("batch_id")), F.zeroifnull(F.max("batch_id") + 1)
    ).first()
    for start in range(first_batch, end_batch, transport.batches_at_once):
        num_batches = min(transport.batches_at_once, end_batch - start)
        raw_responses = transport.answer_batches(
            pending.filter(F.col("batch_id").between(start, start + num_batches - 1)),
            num_batches,
        )
        responses = with_default_timestamp(
            raw_responses.to(_CRAWL_SCHEMA).withColumn("fetched_at", F.col(ACCESSED_AT))
        )
        responses.write.options(**_TASK_COMMIT_OPTIONS).parquet(
            segment_dir, mode="append"
        )
        log.info(
            "Landed %d of %d batches of the detail crawl",
            start + num_batches,
            end_batch,
        )


def _close_folder(warehouse: Warehouse) -> None:
    """Commit the open folder, if any, to the crawl and landing tables and clear its marker.

    Both tables share the same files; the landing schema omits ``batch_id`` and ``fetched_at``.
    """
    if segment_dir := warehouse.mark(_OPEN_FOLDER_MARKER):
        segments = (
            (segment_dir,) if HadoopPath(warehouse.spark, segment_dir).exists() else ()
        )
        schemas = {
            DETAIL_CRAWL: _CRAWL_SCHEMA,
            DETAIL_RESPONSES.full_name: DETAIL_RESPONSES.schema,
        }
        changes = [
            Change(table, Contents(schema, segments))
            for table, schema in schemas.items()
        ]
        warehouse.commit(changes, {_OPEN_FOLDER_MARKER: None})


def build_detail_replay_transport(catalogue: Catalogue) -> Transport:
    """Build a transport that replays the catalogue's landed documents, with status 404 for missing keys.

    The latest responses are sorted by key once, so each job reads only its own key range.
    """
    latest_responses = get_first_per_key(
        catalogue.read(DETAIL_RESPONSES),
        ["request_key"],
        [F.desc(ACCESSED_AT), F.desc("response_id")],
    )
    recorded = stored(latest_responses.orderBy("request_key"))

    def transport(requests: DataFrame) -> DataFrame:
        in_range = F.col("request_key").between(
            *requests.agg(F.min("request_key"), F.max("request_key")).first()
        )
        return replay_transport(recorded.filter(in_range), missing_status=404)(requests)

    return BatchTransport(transport, REPLAY_BATCHES_PER_JOB)


def fetch_course_details(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    transport: Transport | None = None,
    resume_key: str | None = None,
    batch_size: int = BATCH_SIZE,
    refetch: bool = False,
) -> DataFrame:
    """Fetch every known course's document, land all responses and report which pass validation.

    Reruns in the same warehouse request only unfetched courses, unless ``refetch`` is set.
    Without a ``transport``, the recorded responses are replayed.
    """
    catalogue = Catalogue(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    catalogue.require_rows(COURSES)
    keys = get_course_keys(catalogue.read(COURSES), resume_key)
    transport = transport or build_detail_replay_transport(catalogue)
    responses = crawl_details(
        keys, transport, warehouse, batch_size=batch_size, refetch=refetch
    )
    outcomes = parse_documents(responses).select(
        "request_key",
        "status",
        F.length("body").cast("long").alias("body_length"),
        is_accepted().alias("accepted"),
    )
    return outcomes.join(keys, "request_key", "semi")
