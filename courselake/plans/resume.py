"""Batched course detail load that can resume from the last committed batch."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courselake.normalise.details import detail_tables
from courselake.normalise.responses import (
    parse_documents,
    persist_parsed_responses,
    get_rejected_responses,
    without_copies,
)
from courselake.parallel import map_with_prefetch
from courselake.plans.ingest import (
    DETAIL_CHILDREN,
    get_worklist_response_ids,
    with_row_counts,
)
from courselake.plans.rejects import REJECTS_TABLE, filter_new_rejects
from courselake.plans.worklists import BATCH_SIZE, get_course_keys, assign_batches
from courselake.schemas import COURSE_DETAILS, COURSES, DETAIL_RESPONSES
from courselake.sources.catalogue import Catalogue
from courselake.sources.scratch import scratch_space
from courselake.sources.upkeep import compact_recent_segments
from courselake.sources.warehouse import Change, Contents, Warehouse

log = logging.getLogger(__name__)

DEFAULT_LEDGER = "audit.detail_batches"

# A single small batch would underutilise the cluster, so the next few commits are staged concurrently.
MAX_IN_FLIGHT_COMMITS = 4
# Each commit costs several Spark jobs and files regardless of size, so by default a run makes at most this many.
COMMITS_PER_RUN = 12

_ROW_COUNT_TABLES = {"count_documents": COURSE_DETAILS, **DETAIL_CHILDREN}


def load_in_batches(
    keys: DataFrame,
    responses: DataFrame,
    warehouse: Warehouse,
    *,
    batch_size: int = BATCH_SIZE,
    batches_per_commit: int | None = None,
    max_batches: int | None = None,
    ledger: str = DEFAULT_LEDGER,
) -> DataFrame:
    """Append the documents for ``keys`` to the detail tables in batches, and return the ledger.

    A batch's rows and its ledger entry commit atomically, and batches commit in key order, so a restart
    resumes right after the ledger's last key. ``max_batches`` limits the batches loaded in this run.
    A separate load over the same keys needs its own ``ledger``.

    In a long load, consecutive batches are written by the same Spark jobs and committed together;
    ``batches_per_commit`` sets the group size. If a batch fails, all earlier batches are committed
    before the error is raised. A killed run loses only its in-flight batches.
    """
    if batches_per_commit is not None and batches_per_commit < 1:
        raise ValueError("batches_per_commit must be at least 1")
    num_committed, last_key = 0, None
    if warehouse.exists(ledger):
        num_committed, last_key = (
            warehouse.read(ledger).agg(F.count("*"), F.max("last_key")).first()
        )
    if last_key is not None:
        keys = keys.filter(F.col("request_key") > last_key)

    pending_keys = assign_batches(keys, "request_key", batch_size)
    if max_batches is not None:
        pending_keys = pending_keys.filter(F.col("batch_id") < max_batches)
    num_batches = (pending_keys.agg(F.max("batch_id")).first()[0] or 0) + 1
    group_size = batches_per_commit or math.ceil(num_batches / COMMITS_PER_RUN)
    commit_groups = [
        range(num_committed, num_committed + num_batches)[start : start + group_size]
        for start in range(0, num_batches, group_size)
    ]
    pending_keys = pending_keys.select(
        "request_key",
        (F.col("batch_id") + num_committed).alias("batch_id"),
        F.floor(F.col("batch_id") / group_size).alias("commit"),
    )

    pending_responses = without_copies(responses).join(
        get_worklist_response_ids(responses, pending_keys), "response_id"
    )

    def stage_group(batch_ids: range) -> list[Change]:
        in_commit = F.col("commit") == (batch_ids[0] - num_committed) // group_size
        batch_filter = in_commit & F.col("batch_id").between(
            batch_ids[0], batch_ids[-1]
        )
        return _stage_batches(
            pending_keys.filter(batch_filter),
            pending_responses.filter(batch_filter),
            warehouse,
            ledger,
        )

    with scratch_space(warehouse.spark) as store:
        if len(commit_groups) > 1:
            # Partition by commit so the responses are scanned once overall instead of once per commit.
            pending_keys, pending_responses = store(pending_keys), store(
                pending_responses.hint("rebalance", "commit"), "commit"
            )
        with closing(
            map_with_prefetch(
                warehouse.spark, stage_group, commit_groups, MAX_IN_FLIGHT_COMMITS
            )
        ) as staged:
            for commit_number, batch_ids in enumerate(commit_groups, 1):
                try:
                    changes = next(staged)
                except Exception:
                    _commit_up_to_failure(batch_ids, stage_group, warehouse)
                    raise
                warehouse.commit(changes)
                compact_recent_segments(
                    warehouse, [change.table for change in changes], commit_number
                )
                log.info(
                    "Committed part %d of %d of the detail load",
                    commit_number,
                    len(commit_groups),
                )
    return warehouse.read(ledger)


def _commit_up_to_failure(
    batch_ids: range, stage_fn: Callable[[range], list[Change]], warehouse: Warehouse
) -> None:
    """Bisect a failed commit group to find the first failing batch, and commit the batches before it."""
    while len(batch_ids) > 1:
        first_half = batch_ids[: len(batch_ids) // 2]
        try:
            changes = stage_fn(first_half)
        except Exception as error:
            log.warning(
                "Could not write batches %d to %d: %s",
                first_half[0],
                first_half[-1],
                error,
            )
            batch_ids = first_half
        else:
            warehouse.commit(changes)
            batch_ids = batch_ids[len(first_half) :]


def _stage_batches(
    keys: DataFrame, responses: DataFrame, warehouse: Warehouse, ledger: str
) -> list[Change]:
    with persist_parsed_responses(parse_documents(responses)) as documents:
        table_dfs = {
            table.full_name: df
            for table, df in detail_tables(documents, ["batch_id"]).items()
        }
        table_dfs[REJECTS_TABLE] = filter_new_rejects(
            get_rejected_responses(documents), warehouse
        )
        staged = {change.table: change for change in warehouse.stage_all(table_dfs)}

    batch_stats = keys.groupBy("batch_id").agg(
        F.min("request_key").alias("first_key"),
        F.max("request_key").alias("last_key"),
        F.count("*").alias("count_keys"),
    )
    staged_dfs = {
        name: warehouse.read_staged(staged[table.full_name])
        for name, table in _ROW_COUNT_TABLES.items()
    }
    ledger_change = warehouse.stage(
        ledger, with_row_counts(batch_stats, staged_dfs, "batch_id")
    )
    # The files include batch_id so the ledger can count the rows actually written; the table schemas omit it.
    detail_changes = [
        Change(
            table.full_name,
            Contents(table.schema, staged[table.full_name].added.segments),
        )
        for table in _ROW_COUNT_TABLES.values()
    ]
    return [*detail_changes, staged[REJECTS_TABLE], ledger_change]


def resume_detail_ingest(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    resume_key: str | None = None,
    batch_size: int = BATCH_SIZE,
    batches_per_commit: int | None = None,
    max_batches: int | None = None,
    ledger: str = DEFAULT_LEDGER,
) -> DataFrame:
    """Load course detail documents starting at ``resume_key``, and return the committed batches.

    Returns one row per batch, with its key range and the number of rows appended to each table. The
    tables are left uncompacted.
    """
    catalogue = Catalogue(spark, data_dir)
    return load_in_batches(
        get_course_keys(catalogue.read(COURSES), resume_key),
        catalogue.read(DETAIL_RESPONSES),
        Warehouse(spark, warehouse_dir),
        batch_size=batch_size,
        batches_per_commit=batches_per_commit,
        max_batches=max_batches,
        ledger=ledger,
    )
