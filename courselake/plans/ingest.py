"""Load landed responses into the raw tables: validate, flatten, append, compact.

Each body is parsed once for all its target tables, and a load's appends are committed atomically.
Loads are idempotent: duplicate or late-arriving older responses leave the compacted tables unchanged.
Incremental loads find pending responses from the metadata columns and read bodies only from the files that contain them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courselake.normalise.details import detail_tables
from courselake.normalise.listings import read_landed_pages, listing_tables
from courselake.normalise.responses import (
    is_accepted,
    parse_documents,
    parse_pages,
    persist_parsed_responses,
    get_rejected_responses,
)
from courselake.operators.joins import skew_join, union_all
from courselake.plans.compaction import compact_tables
from courselake.plans.rejects import REJECTS_TABLE, filter_new_rejects
from courselake.plans.worklists import get_course_keys
from courselake.schemas import (
    COURSE_DETAILS,
    COURSE_LANGUAGES,
    COURSE_RUNS,
    COURSES,
    DETAIL_RESPONSES,
    DETAIL_TABLES,
    INITIATIVE_TAGS,
    JOB_ROLES,
    LISTING_PAGES,
    LISTING_TABLES,
    MODE_OF_TRAININGS,
    PAGE_SIZE,
    REF,
    ACCESSED_AT,
    TRAINERS,
    TRAINING_AREAS,
    Table,
)
from courselake.sources.catalogue import Catalogue
from courselake.sources.scratch import stored
from courselake.sources.warehouse import Change, Warehouse

LOADED_CRAWLS = "state.loaded_crawls"
# Every detail response parsed so far. ``waiting`` flags those deferred until their course is listed.
PROCESSED_RESPONSES = "state.judged_responses"

# Composite key, because ``response_id`` is unique only within one landing table.
_DELIVERY_COLUMNS = ["response_id", "request_key", ACCESSED_AT]

LISTING_CHILDREN = {
    "count_areas": TRAINING_AREAS,
    "count_languages": COURSE_LANGUAGES,
    "count_tags": INITIATIVE_TAGS,
}
DETAIL_CHILDREN = {
    "count_modes": MODE_OF_TRAININGS,
    "count_job_roles": JOB_ROLES,
    "count_runs": COURSE_RUNS,
    "count_trainer_rows": TRAINERS,
}


def filter_loadable_pages(pages: DataFrame, start_row: int | None = None) -> DataFrame:
    """Return the parsed pages before each crawl's first rejected or empty page, with the crawl's timestamp.

    A crawl is one snapshot of the catalogue, so all its rows share its latest page timestamp.
    Pages before the one containing ``start_row`` are not loaded and cannot end the crawl.
    """
    return _filter_pages_before_stop(
        pages, stored(_summarise_crawls(pages, start_row)), start_row
    )


def _in_range(start_row: int | None) -> Column:
    return (
        F.lit(True)
        if start_row is None
        else F.col("page_offset") >= start_row - start_row % PAGE_SIZE
    )


def _crawl_fingerprint(start_row: int | None) -> Column:
    """Return an aggregate hash of a crawl's pages, which must be deduplicated.

    The hash changes when a new page lands, signalling that the stop offset or timestamp may have changed.
    """
    return F.bit_xor(
        F.xxhash64("response_id", ACCESSED_AT, _in_range(start_row))
    ).alias("fingerprint")


def _summarise_crawls(pages: DataFrame, start_row: int | None) -> DataFrame:
    ends_crawl = _in_range(start_row) & (~is_accepted() | (F.col("count_groups") == 0))
    stop_offset = F.min(F.when(ends_crawl, F.col("page_offset"))).alias("stop")
    return pages.groupBy("crawl_id").agg(
        stop_offset,
        F.max(ACCESSED_AT).alias(ACCESSED_AT),
        _crawl_fingerprint(start_row),
    )


def _filter_pages_before_stop(
    pages: DataFrame, crawls: DataFrame, start_row: int | None
) -> DataFrame:
    is_before_stop = F.col("stop").isNull() | (F.col("page_offset") < F.col("stop"))
    return skew_join(
        pages.filter(_in_range(start_row)).drop(ACCESSED_AT),
        crawls,
        "crawl_id",
        condition=is_before_stop,
    )


def load_listings(
    source: Catalogue, warehouse: Warehouse, start_row: int | None = None
) -> None:
    """Load new crawls and crawls with new pages into the four listing tables, then compact the tables."""
    source.seed(warehouse, LISTING_TABLES)
    with persist_parsed_responses(
        _get_pending_pages(source, warehouse, start_row)
    ) as parsed:
        staged_crawls = warehouse.stage(
            LOADED_CRAWLS, _summarise_crawls(parsed, start_row)
        )
        loadable_pages = _filter_pages_before_stop(
            parsed, warehouse.read_staged(staged_crawls), start_row
        )
        warehouse.commit(
            [
                staged_crawls,
                *stage_load(
                    warehouse,
                    listing_tables(loadable_pages),
                    get_rejected_responses(parsed),
                ),
            ]
        )
    compact_tables(warehouse, LISTING_TABLES)


def _get_pending_pages(
    source: Catalogue, warehouse: Warehouse, start_row: int | None
) -> DataFrame:
    if not warehouse.exists(LOADED_CRAWLS):
        return read_landed_pages(source)
    deliveries = source.deliveries(
        LISTING_PAGES, "crawl_id", "page_offset", ACCESSED_AT
    )
    crawls = deliveries.groupBy("crawl_id").agg(_crawl_fingerprint(start_row))
    changed_crawls = crawls.join(warehouse.read(LOADED_CRAWLS), crawls.columns, "anti")
    pending = skew_join(deliveries, changed_crawls, "crawl_id", "semi").select(
        "response_id", "first"
    )
    return parse_pages(source.responses(LISTING_PAGES, pending, "inner"))


def get_worklist_response_ids(responses: DataFrame, worklist: DataFrame) -> DataFrame:
    """Return the distinct response ids for the worklist's keys, with the worklist's other columns.

    Joining ids instead of full rows avoids shuffling the response bodies by request key.
    """
    return skew_join(
        responses.select("response_id", "request_key").distinct(),
        worklist,
        "request_key",
    ).drop("request_key")


def load_details(
    source: Catalogue, warehouse: Warehouse, resume_key: str | None = None
) -> None:
    """Load the landed documents for the warehouse's courses into the five detail tables, then compact the tables.

    Compaction runs even if the load fails, to cover rows that earlier loads left uncompacted.
    """
    source.seed(warehouse, (COURSES, *DETAIL_TABLES))
    target = Catalogue(warehouse.spark, warehouse.root)
    target.require_rows(COURSES)
    try:
        worklist = get_course_keys(target.read(COURSES), resume_key)
        with persist_parsed_responses(
            _get_pending_documents(source, warehouse, worklist)
        ) as parsed:
            tables = detail_tables(parsed.filter(~F.col("waiting")))
            state_tables = {
                PROCESSED_RESPONSES: parsed.select(*_DELIVERY_COLUMNS, "waiting")
            }
            warehouse.commit(
                stage_load(
                    warehouse, tables, get_rejected_responses(parsed), **state_tables
                )
            )
    finally:
        compact_tables(warehouse, DETAIL_TABLES)


def _get_pending_documents(
    source: Catalogue, warehouse: Warehouse, worklist: DataFrame
) -> DataFrame:
    """Parse the unprocessed responses and any ``waiting`` responses whose keys are now on the worklist.

    Responses are selected from metadata alone, and a single id lookup table is joined to the bodies in place.
    The initial load takes nearly everything, so its lookup lists the exceptions; later ones list the pending ids.
    An accepted response whose key is not on the worklist is flagged ``waiting`` and its document is set to NULL.
    """
    deliveries = source.deliveries(DETAIL_RESPONSES, "request_key", ACCESSED_AT)
    deliveries = skew_join(
        deliveries, worklist.withColumn("wanted", F.lit(True)), "request_key", "left"
    )
    deliveries = deliveries.withColumn("unwanted", F.isnull("wanted"))
    if warehouse.exists(PROCESSED_RESPONSES):
        processed = warehouse.read(PROCESSED_RESPONSES)
        should_skip = ~F.col("waiting") | F.col("unwanted")
        lookup = skew_join(
            deliveries,
            processed,
            _DELIVERY_COLUMNS,
            "anti",
            nulls_match=True,
            condition=should_skip,
        )
        join_type = "inner"
    else:
        lookup = deliveries.filter(F.col("unwanted") | (F.col("copies") > 1))
        join_type = "left"
    parsed = parse_documents(
        source.responses(
            DETAIL_RESPONSES,
            lookup.select("response_id", "first", "unwanted"),
            join_type,
        )
    )
    is_deferred = F.col("unwanted").eqNullSafe(True) & is_accepted()
    return parsed.withColumns(
        {"waiting": is_deferred, "document": F.when(~is_deferred, F.col("document"))}
    ).drop("unwanted")


def stage_load(
    warehouse: Warehouse,
    tables: Mapping[Table, DataFrame],
    rejected: DataFrame,
    **extra_tables: DataFrame,
) -> list[Change]:
    """Stage a load's appends to the raw tables, the rejects table and any ``extra_tables``."""
    raw_dfs = {table.full_name: df for table, df in tables.items()}
    return warehouse.stage_all(
        {
            **raw_dfs,
            **extra_tables,
            REJECTS_TABLE: filter_new_rejects(rejected, warehouse),
        }
    )


def with_row_counts(
    parents: DataFrame, child_dfs: Mapping[str, DataFrame], key: str
) -> DataFrame:
    """Add one named column per child table with the number of rows matching the parent's key."""
    counts = union_all(
        df.select(key, F.lit(name).alias("_child")) for name, df in child_dfs.items()
    )
    counts = counts.groupBy(key).agg(
        *[F.count_if(F.col("_child") == name).alias(name) for name in child_dfs]
    )
    return (
        parents.join(counts, key, "left")
        .fillna(0, list(child_dfs))
        .select(*parents.columns, *child_dfs)
    )


def ingest_listings(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    start_row: int | None = None,
) -> DataFrame:
    """Load the landed listing pages and return the courses with their area, language and tag counts."""
    warehouse = Warehouse(spark, warehouse_dir)
    load_listings(Catalogue(spark, data_dir), warehouse, start_row)
    return _summarise_load(warehouse, COURSES, LISTING_CHILDREN)


def ingest_details(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    resume_key: str | None = None,
) -> DataFrame:
    """Load the landed documents for known courses and return the details with their child row counts."""
    warehouse = Warehouse(spark, warehouse_dir)
    load_details(Catalogue(spark, data_dir), warehouse, resume_key)
    return _summarise_load(warehouse, COURSE_DETAILS, DETAIL_CHILDREN)


def _summarise_load(
    warehouse: Warehouse, parent: Table, children: Mapping[str, Table]
) -> DataFrame:
    child_dfs = {
        name: warehouse.read(table.full_name) for name, table in children.items()
    }
    return with_row_counts(warehouse.read(parent.full_name), child_dfs, REF)
