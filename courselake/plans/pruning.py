"""Prune the landing table by archiving documents that are not the source of any current row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courselake.normalise.details import detail_tables, read_landed_documents
from courselake.normalise.responses import is_accepted, persist_parsed_responses
from courselake.operators.joins import union_all
from courselake.operators.latest import get_latest_per_key
from courselake.schemas import DETAIL_RESPONSES, ACCESSED_AT
from courselake.sources.catalogue import Catalogue
from courselake.sources.scratch import scratch_space
from courselake.sources.warehouse import Change, Contents, Warehouse

ARCHIVE_TABLE = "archive.detail_responses"


def trace_response_lineage(documents: DataFrame) -> DataFrame:
    """Return each parsed response's ``outcome`` and the number of current detail rows derived from it.

    If several responses produce an identical row, it is attributed to the one with the smallest id.
    """
    tables = detail_tables(documents, ["response_id"])
    source_ids = union_all(
        get_latest_per_key(df, table.key).select("response_id")
        for table, df in tables.items()
    )
    outcome = (
        F.when(~is_accepted(), "rejected")
        .when(F.col("count") > 0, "kept")
        .otherwise("superseded")
    )
    return documents.join(
        source_ids.groupBy("response_id").count(), "response_id", "left"
    ).select(
        "response_id",
        outcome.alias("outcome"),
        F.zeroifnull("count").alias("count_current_rows"),
    )


def prune_detail_responses(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Prune the warehouse's landing table to the documents needed for a rebuild and archive the rest.

    An old document is retained while it is the only source of a run, trainer link, role or mode. Both
    tables are updated atomically and store complete, deduplicated responses. Returns one row per
    response, with an ``outcome`` of "kept", "superseded" or "rejected".
    """
    source = Catalogue(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    source.seed(warehouse, filter(source.exists, [DETAIL_RESPONSES]))
    target = Catalogue(spark, warehouse.root)
    is_retained = F.col("outcome") == "kept"
    with scratch_space(spark) as materialise:
        with persist_parsed_responses(read_landed_documents(target)) as documents:
            with_lineage = target.responses(DETAIL_RESPONSES).join(
                materialise(trace_response_lineage(documents)), "response_id"
            )
        to_archive = with_lineage.filter(~is_retained)
        if warehouse.exists(ARCHIVE_TABLE):
            to_archive = to_archive.join(
                warehouse.read(ARCHIVE_TABLE), "response_id", "anti"
            )
        tables = {
            DETAIL_RESPONSES.full_name: with_lineage.filter(is_retained),
            ARCHIVE_TABLE: to_archive,
        }
        staged_landing, staged_archive = warehouse.stage_all(tables)
    # The landing table reuses the staged files, omitting the two lineage columns.
    pruned_contents = Contents(DETAIL_RESPONSES.schema, staged_landing.added.segments)
    previous_contents = target.contents(DETAIL_RESPONSES)
    warehouse.commit(
        [
            Change(
                staged_landing.table,
                pruned_contents,
                previous_contents.segments,
                is_rewrite=True,
            ),
            staged_archive,
        ]
    )
    responses = warehouse.read_staged(staged_landing).unionByName(
        warehouse.read(ARCHIVE_TABLE)
    )
    return responses.select(
        "response_id", "request_key", ACCESSED_AT, "outcome", "count_current_rows"
    )
