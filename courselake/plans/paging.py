"""Paginate listing endpoints in waves (batches of pages), committing each so interrupted crawls can resume."""

from __future__ import annotations

import logging
from uuid import uuid4

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courselake.normalise.responses import is_accepted, parse_pages
from courselake.operators.joins import skew_join
from courselake.operators.ranking import with_global_row_number
from courselake.schemas import LISTING_PAGES, PAGE_SIZE, ACCESSED_AT
from courselake.sources.pages import run_pagination_stream
from courselake.sources.transports import Transport, with_default_timestamp
from courselake.sources.upkeep import compact_recent_segments
from courselake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Crawl state: the committed pages through each crawl's stop page, and the crawls still in progress.
CRAWLED_PAGES = "state.crawled_pages"
OPEN_CRAWLS = "state.open_crawls"

# Initial and maximum number of pages requested from an endpoint per wave.
INITIAL_WAVE_SIZE = 32
MAX_WAVE_SIZE = 1024

_PROGRESS_MARKER = "crawl.listings"
_PAGE_KEY = ["crawl_id", "page_offset"]
_CRAWLED_PAGES_SCHEMA = f"crawl_id long, page_offset long, outcome string, count_groups long, response_id long, {ACCESSED_AT} timestamp"
_OPEN_CRAWLS_SCHEMA = "crawl_id long, first_offset long, number long"


def crawl_listings(
    start_offsets: DataFrame,
    transport: Transport,
    warehouse: Warehouse,
    *,
    page_size: int = PAGE_SIZE,
    first_wave: int = INITIAL_WAVE_SIZE,
    largest_wave: int = MAX_WAVE_SIZE,
    refetch: bool = False,
) -> DataFrame:
    """Paginate each ``crawl_id`` from its ``start_row`` to its stop page: the first empty, failed or unanswered one.

    All crawls advance together, one wave of pages at a time, with one commit per wave. A rerun first
    finishes in-progress crawls with their original settings, then starts any that are new to the
    warehouse; no committed page is requested twice. ``refetch`` resets all crawl state. Pages fetched
    beyond a stop page are landed but not reported. Returns each page's ``outcome`` up to and
    including the stop page.
    """
    if min(page_size, first_wave, largest_wave) < 1:
        raise ValueError("page_size, first_wave and largest_wave must be at least 1")
    if refetch or not warehouse.exists(OPEN_CRAWLS):
        schemas = {
            CRAWLED_PAGES: _CRAWLED_PAGES_SCHEMA,
            OPEN_CRAWLS: _OPEN_CRAWLS_SCHEMA,
        }
        warehouse.commit(
            [
                warehouse.emptied(table, StructType.fromDDL(schema))
                for table, schema in schemas.items()
            ]
        )
    _finish_open_crawls(transport, warehouse, first_wave, largest_wave)

    first_offset = F.col("start_row").cast("long") - F.pmod(
        "start_row", F.lit(page_size)
    )
    crawls = start_offsets.groupBy(F.col("crawl_id").cast("long")).agg(
        F.min(first_offset).alias("first_offset")
    )
    _start_crawls(
        _drop_stopped_crawls(crawls, warehouse.read(CRAWLED_PAGES)),
        warehouse,
        page_size,
    )
    _finish_open_crawls(transport, warehouse, first_wave, largest_wave)
    return skew_join(warehouse.read(CRAWLED_PAGES), crawls, "crawl_id", "semi").drop(
        "response_id", ACCESSED_AT
    )


def get_next_crawl_id(warehouse: Warehouse) -> int:
    """Return the id of an unfinished crawl, or an unused id if there is none."""
    open_crawl = (
        warehouse.read(OPEN_CRAWLS).first() if warehouse.exists(OPEN_CRAWLS) else None
    )
    if open_crawl:
        return open_crawl.crawl_id
    return max(
        warehouse.next_id(table, "crawl_id")
        for table in (LISTING_PAGES.full_name, CRAWLED_PAGES)
    )


def _start_crawls(crawls: DataFrame, warehouse: Warehouse, page_size: int) -> None:
    staged_open_crawls = warehouse.stage(
        OPEN_CRAWLS,
        with_global_row_number(crawls, ["crawl_id"], "number"),
        replace=True,
    )
    progress = {
        "stream": f"pages-{uuid4().hex}",
        "crawls": warehouse.read_staged(staged_open_crawls).count(),
        "first_id": warehouse.next_id(LISTING_PAGES.full_name, "response_id"),
        "page_size": page_size,
        "next_page": 0,
        "waves": 0,
    }
    warehouse.commit([staged_open_crawls], {_PROGRESS_MARKER: progress})


def _finish_open_crawls(
    transport: Transport, warehouse: Warehouse, first_wave: int, largest_wave: int
) -> None:
    def has_open_crawls() -> bool:
        return not warehouse.read(OPEN_CRAWLS).isEmpty()

    def fetch_wave(pages: range) -> bool:
        # Skip committed pages: Spark replays a wave if it was killed between the warehouse commit and its own.
        if uncommitted_pages := range(
            warehouse.mark(_PROGRESS_MARKER)["next_page"], pages.stop
        ):
            _land_wave(uncommitted_pages, transport, warehouse)
        return has_open_crawls()

    if has_open_crawls():
        progress = warehouse.mark(_PROGRESS_MARKER)
        wave_options = {
            "next_page": progress["next_page"],
            "first_wave": first_wave,
            "largest_wave": largest_wave,
        }
        run_pagination_stream(
            warehouse.spark,
            f"{warehouse.root}/_streams/{progress['stream']}",
            fetch_wave,
            **wave_options,
        )


def _land_wave(pages: range, transport: Transport, warehouse: Warehouse) -> None:
    """Fetch and commit one wave of pages for every open crawl.

    Response ids are derived from the page and crawl numbers, so they are deterministic across restarts.
    """
    progress = warehouse.mark(_PROGRESS_MARKER)
    crawls = warehouse.read(OPEN_CRAWLS)
    page = F.col("page").cast("long")
    requests = crawls.withColumn(
        "page", F.explode(F.sequence(F.lit(pages[0]), F.lit(pages[-1])))
    ).select(
        "crawl_id",
        (F.col("first_offset") + page * progress["page_size"]).alias("page_offset"),
        (progress["first_id"] + page * progress["crawls"] + F.col("number")).alias(
            "response_id"
        ),
    )
    raw_responses = transport(
        requests.select(*_PAGE_KEY, F.lit(progress["page_size"]).alias("page_size"))
    )
    # Keep the responses on the left so they cannot be broadcast; Spark estimates them to be as small as the requests.
    responses = with_default_timestamp(
        raw_responses.join(requests, _PAGE_KEY, "left").to(LISTING_PAGES.schema)
    )
    staged_responses = warehouse.stage(LISTING_PAGES.full_name, responses)
    staged_outcomes = warehouse.stage(
        CRAWLED_PAGES,
        _filter_pages_through_stop(
            requests.select(*_PAGE_KEY), warehouse.read_staged(staged_responses)
        ),
    )
    staged_open_crawls = warehouse.stage(
        OPEN_CRAWLS,
        _drop_stopped_crawls(crawls, warehouse.read_staged(staged_outcomes)),
        replace=True,
    )

    progress |= {"next_page": pages.stop, "waves": progress["waves"] + 1}
    warehouse.commit(
        [staged_responses, staged_outcomes, staged_open_crawls],
        {_PROGRESS_MARKER: progress},
    )
    log.info("Landed the first %d pages of each listing crawl", pages.stop)
    compact_recent_segments(
        warehouse, [staged_responses.table, staged_outcomes.table], progress["waves"]
    )


def _drop_stopped_crawls(crawls: DataFrame, pages: DataFrame) -> DataFrame:
    return crawls.join(pages.filter(F.col("outcome") != "loaded"), "crawl_id", "anti")


def _filter_pages_through_stop(requests: DataFrame, responses: DataFrame) -> DataFrame:
    outcome = (
        F.when(~is_accepted(), "failed")
        .when(F.col("count_groups") == 0, "empty")
        .otherwise("loaded")
    )
    page_outcomes = parse_pages(responses).select(
        *_PAGE_KEY, outcome.alias("outcome"), "count_groups", "response_id", ACCESSED_AT
    )
    preceding_window = (
        Window.partitionBy("crawl_id")
        .orderBy("page_offset")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    pages = requests.join(page_outcomes, _PAGE_KEY, "left").fillna(
        {"outcome": "unanswered"}
    )
    prior_stop_count = F.count_if(F.col("outcome") != "loaded").over(preceding_window)
    return (
        pages.withColumn("stops_before", prior_stop_count)
        .filter(F.col("stops_before") == 0)
        .drop("stops_before")
    )
