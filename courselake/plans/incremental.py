"""Incrementally merge newly landed course runs into existing tables, without a full rebuild."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courselake.models.locations import filter_complete_addresses, aggregate_venue_usage
from courselake.normalise.details import flatten_runs, read_landed_documents
from courselake.operators.joins import skew_join, union_all
from courselake.operators.latest import current_rows, upsert_rows
from courselake.plans.compaction import compact_table
from courselake.schemas import ADDRESS, COURSE_RUNS, RUN, Table
from courselake.sources.catalogue import Catalogue
from courselake.sources.ledger import FileDiscovery
from courselake.sources.scratch import stored
from courselake.sources.warehouse import Change, Contents, Warehouse

MERGE_REPORT = "audit.course_run_merge"
VENUE_USAGE = "mart.venue_usage"
# Snapshot of the runs at the last venue usage refresh. Other loads may have updated ``raw.course_runs`` since.
COUNTED_RUNS = "state.venue_usage_runs"

_COUNT_COLUMNS = {"courses": "count_courses", "runs": "count_course_runs"}


def upsert_latest(target: DataFrame, source: DataFrame, table: Table) -> DataFrame:
    """Upsert ``source`` into ``target`` and add a ``merge_action`` column. Both must have unique keys.

    The latest row is kept, as in compaction. The action is "inserted", "kept", "refreshed" (only the
    timestamp changed) or "updated". Unmatched target rows pass through unchanged, without a shuffle
    when the source is small.
    """
    matched = skew_join(
        target, source.select(*table.key), table.key, "semi", nulls_match=True
    )
    upserted = upsert_rows(matched, source, table).drop("count_loaded")
    unmatched = skew_join(
        target, source.select(*table.key), table.key, "anti", nulls_match=True
    )
    return unmatched.withColumn("merge_action", F.lit("kept")).unionByName(upserted)


def get_latest_landed_runs(catalogue: Catalogue, *extra_dfs: DataFrame) -> DataFrame:
    """Return the latest row for each run across the landed documents and ``extra_dfs``."""
    return stored(
        current_rows(
            union_all([flatten_runs(read_landed_documents(catalogue)), *extra_dfs]),
            COURSE_RUNS,
        )
    )


def upsert_course_runs(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the landed runs into the compacted run table and report each run's merge action.

    Returns one row per run id on either side, including NULL. Nothing is deleted, and late-arriving
    older rows do not overwrite newer ones.
    """
    catalogue = Catalogue(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    catalogue.seed(warehouse, [COURSE_RUNS])
    compact_table(warehouse, COURSE_RUNS)
    target = Catalogue(spark, warehouse.root)
    merged_runs = upsert_latest(
        target.current(COURSE_RUNS), get_latest_landed_runs(catalogue), COURSE_RUNS
    )
    staged_report = warehouse.stage(MERGE_REPORT, merged_runs, replace=True)
    # The run table is the report without ``merge_action``, so both share the same files.
    merged_contents = Contents(
        COURSE_RUNS.schema, staged_report.added.segments, compact_base=1
    )
    warehouse.commit(
        [
            Change(
                COURSE_RUNS.full_name,
                merged_contents,
                target.contents(COURSE_RUNS).segments,
            ),
            staged_report,
        ]
    )
    return warehouse.read(MERGE_REPORT)


def recount_venues(
    usage: DataFrame, previous_runs: DataFrame, merged_runs: DataFrame
) -> DataFrame:
    """Return the before and after counts for the old and new venues of inserted or updated runs.

    Distinct counts are not additive, so they are recomputed for the affected venues only.
    ``in_use`` indicates whether any run still uses the venue.
    """
    changed_runs = merged_runs.filter(F.col("merge_action").isin("inserted", "updated"))
    superseded_runs = skew_join(
        previous_runs, changed_runs.select(RUN), RUN, "semi", nulls_match=True
    )
    affected_venues = stored(
        filter_complete_addresses(union_all([changed_runs, superseded_runs]))
        .select(*ADDRESS)
        .distinct()
    )
    usage_by_state = {
        "before": usage.join(affected_venues, list(ADDRESS), "semi"),
        "after": aggregate_venue_usage(
            skew_join(merged_runs, affected_venues, ADDRESS, "semi")
        ),
    }
    count_exprs = [
        F.sum(F.when(F.col("state") == state, F.col(column)).otherwise(0)).alias(
            f"{name}_{state}"
        )
        for name, column in _COUNT_COLUMNS.items()
        for state in usage_by_state
    ]
    combined_usage = union_all(
        df.withColumn("state", F.lit(state)) for state, df in usage_by_state.items()
    )
    return combined_usage.groupBy(*ADDRESS).agg(
        *count_exprs, F.bool_or(F.col("state") == "after").alias("in_use")
    )


def apply_recount(usage: DataFrame, recount: DataFrame) -> DataFrame:
    """Upsert the recounted venues into the usage table and drop those no longer in use."""
    count_exprs = [
        F.col(f"{name}_after").alias(column) for name, column in _COUNT_COLUMNS.items()
    ]
    return usage.join(recount, list(ADDRESS), "anti").unionByName(
        recount.filter("in_use").select(*ADDRESS, *count_exprs)
    )


def incremental_venue_refresh(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Refresh the stored venue usage from the landed runs and return the venues that changed.

    Returns one row per exact address whose course or run count changed, with the before and after counts.
    The first refresh in a warehouse builds the usage table from the run log; later refreshes also
    process rows added to the log since.
    """
    catalogue = Catalogue(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    is_initial_load = not warehouse.exists(VENUE_USAGE)
    run_log = (
        catalogue.contents(COURSE_RUNS)
        if is_initial_load or catalogue.exists(COURSE_RUNS)
        else Contents(COURSE_RUNS.schema)
    )
    if is_initial_load:
        discovery = FileDiscovery(warehouse, {COUNTED_RUNS: run_log})
        staged_runs = warehouse.stage(
            COUNTED_RUNS,
            current_rows(discovery.new_rows(COUNTED_RUNS).read(spark), COURSE_RUNS),
        )
        discovery.commit(
            [
                staged_runs,
                warehouse.stage(
                    VENUE_USAGE,
                    aggregate_venue_usage(warehouse.read_staged(staged_runs)),
                ),
            ],
            [COUNTED_RUNS],
        )
    usage = warehouse.read(VENUE_USAGE)
    previous_runs = warehouse.read(COUNTED_RUNS).select(*COURSE_RUNS.columns)

    discovery = FileDiscovery(warehouse, {COUNTED_RUNS: run_log})
    incoming_runs = get_latest_landed_runs(
        catalogue, discovery.new_rows(COUNTED_RUNS).read(spark)
    )
    staged_merge = warehouse.stage(
        COUNTED_RUNS,
        upsert_latest(previous_runs, incoming_runs, COURSE_RUNS),
        replace=True,
    )
    recount = stored(
        recount_venues(usage, previous_runs, warehouse.read_staged(staged_merge))
    )
    discovery.commit(
        [
            staged_merge,
            warehouse.stage(VENUE_USAGE, apply_recount(usage, recount), replace=True),
        ],
        [COUNTED_RUNS],
    )

    is_unchanged = (F.col("courses_before") == F.col("courses_after")) & (
        F.col("runs_before") == F.col("runs_after")
    )
    return recount.filter(~is_unchanged).drop("in_use")
