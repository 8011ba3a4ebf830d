"""End-to-end refresh from landed responses to nine compacted raw tables and five models."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courselake.functions.dates import date_or_today
from courselake.models import courses, locations, providers, runs, trainers
from courselake.operators.joins import skew_join, union_all
from courselake.parallel import map_concurrently
from courselake.plans.compaction import compact_tables
from courselake.plans.ingest import load_details, load_listings
from courselake.plans.reach import VENUE
from courselake.plans.updates import RUN_CHANGES_TABLE, update_models
from courselake.schemas import (
    ADDRESSES,
    ATTENDEES,
    LANDING_TABLES,
    RAW_TABLES,
    REF,
    RUN,
    ACCESSED_AT,
    TRAINER,
    Table,
)
from courselake.sources.buckets import set_bucket_count
from courselake.sources.catalogue import Catalogue
from courselake.sources.files import literal
from courselake.sources.warehouse import Warehouse

STAGES = ("extract", "model", "all")
LOADS = ("listings", "details")

_LOAD_IN_PROGRESS_MARKER = "refresh.load_under_way"


class InputCheckError(RuntimeError):
    """Raised when the refresh inputs fail validation, before anything is written."""


def validate_inputs(
    source: Catalogue, published: Catalogue, stage: str
) -> dict[str, DataFrame]:
    """Return a stage's input tables, or raise ``InputCheckError`` listing all validation errors.

    A raw table is read from the warehouse if it exists there. All raw tables may be missing before the
    first extract, but it is an error if only some are missing.
    """
    catalogues = {
        table: published if published.exists(table) else source for table in RAW_TABLES
    }
    if stage != "model" and not any(
        catalogue.exists(table) for table, catalogue in catalogues.items()
    ):
        catalogues = {}
    if stage != "model":
        catalogues.update(dict.fromkeys(LANDING_TABLES, source))
    if stage != "extract":
        catalogues[ADDRESSES] = source

    def validate_table(table: Table) -> str | None:
        if not catalogues[table].exists(table):
            return f"{table.name} is missing"
        if table is ADDRESSES:
            return None
        if not table.key:
            return f"{table.name} has no key"
        # An explicit schema reads a missing column as NULL, which would make compaction merge all rows.
        paths = list(
            map(
                literal,
                (source if source.exists(table) else published)
                .contents(table)
                .segments,
            )
        )
        missing_columns = (
            {*table.key, ACCESSED_AT} - set(source.spark.read.parquet(*paths).columns)
            if paths
            else None
        )
        return (
            f"{table.name} lacks {', '.join(sorted(missing_columns))}"
            if missing_columns
            else None
        )

    errors = [
        error
        for error in map_concurrently(source.spark, validate_table, catalogues)
        if error
    ]
    if errors:
        raise InputCheckError("; ".join(errors))
    return {
        table.full_name: catalogue.read(table)
        for table, catalogue in catalogues.items()
    }


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``row_count`` of each ``layer.table_name``, including empty tables."""

    def count_rows(full_name: str, df: DataFrame) -> DataFrame:
        layer, table_name = full_name.split(".")
        return df.agg(
            F.lit(layer).alias("layer"),
            F.lit(table_name).alias("table_name"),
            F.count("*").alias("row_count"),
        )

    return union_all(count_rows(name, df) for name, df in tables.items())


def refresh_catalogue(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    stage: str = "all",
    check_only: bool = False,
    start_row: int | None = None,
    resume_key: str | None = None,
    as_of: date | None = None,
    buckets: int | None = None,
    rebuild: bool = False,
) -> DataFrame:
    """Run the "extract" stage, the "model" stage or "all", and return row counts for the published tables.

    Listings load first so that a newly listed course gets its details in the same refresh. A failed
    step stops the later ones and leaves every table readable; a rerun completes the work. Existing
    models are updated incrementally, rebuilding only the records affected by new rows, unless
    ``rebuild`` is set. With ``check_only``, nothing is written and input row counts are returned instead.
    """
    if stage not in STAGES:
        raise ValueError(f"stage must be one of {', '.join(STAGES)}")
    source = Catalogue(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    inputs = validate_inputs(source, Catalogue(spark, warehouse.root), stage)
    if check_only:
        return count_table_rows(inputs)

    set_bucket_count(warehouse, buckets)
    source.seed(warehouse, RAW_TABLES)
    source.share(warehouse, ADDRESSES)
    published_tables = []
    if stage != "model":
        load_listings(source, warehouse, start_row)
        load_details(source, warehouse, resume_key)
        published_tables += [table.full_name for table in RAW_TABLES]
    if stage != "extract":
        published_tables += update_models(warehouse, as_of, rebuild=rebuild)
    return count_table_rows({name: warehouse.read(name) for name in published_tables})


def incremental_model_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    as_of: date | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Publish the five models from the stored logs, then update them after each of the listing and detail loads.

    Each update rebuilds only the records its load can affect and records the counts in ``audit.model_updates``.
    A failed update leaves the previous models in place, and a rerun completes it. Returns one row per
    course run; see ``get_runs_with_lineage``.
    """
    source = Catalogue(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    as_of = date_or_today(as_of)
    validate_inputs(source, Catalogue(spark, warehouse.root), "all")
    if interrupted_load := warehouse.mark(_LOAD_IN_PROGRESS_MARKER):
        update_models(warehouse, as_of, load=interrupted_load)
        warehouse.commit([], {_LOAD_IN_PROGRESS_MARKER: None})

    set_bucket_count(warehouse, buckets)
    source.share(warehouse, ADDRESSES)
    if seeded_tables := source.seed(warehouse, RAW_TABLES):
        compact_tables(warehouse, seeded_tables)
    update_models(warehouse, as_of, load="logs")
    for load_name, load_fn in zip(LOADS, (load_listings, load_details)):
        warehouse.commit([], {_LOAD_IN_PROGRESS_MARKER: load_name})
        load_fn(source, warehouse)
        update_models(warehouse, as_of, load=load_name)
    warehouse.commit([], {_LOAD_IN_PROGRESS_MARKER: None})
    return get_runs_with_lineage(warehouse)


def get_runs_with_lineage(warehouse: Warehouse) -> DataFrame:
    """Return the run model with all loads that added or changed each run, plus one metric from each other model.

    The metrics are the course fee, the provider's attendee count, the venue's run count and the sum of
    the trainers' partner counts; each is NULL if unmatched. They are joined to narrow projections and
    aggregated by run id first, so the wide rows are shuffled only once.
    """
    runs_df = warehouse.read(runs.TABLE)
    run_trainers = runs_df.select(RUN, F.explode("trainer_uuids").alias(TRAINER))
    partner_counts = skew_join(
        run_trainers,
        warehouse.read(trainers.TABLE).select(TRAINER, "count_training_partners"),
        TRAINER,
    )
    metric_dfs = [
        warehouse.read(courses.TABLE).select(REF, "course_fees_sgd"),
        warehouse.read(providers.TABLE).select(
            *providers.PROVIDER_COLUMNS, F.col(ATTENDEES).alias("provider_attendees")
        ),
        warehouse.read(locations.TABLE)
        .groupBy(VENUE)
        .agg(F.max("count_course_runs").alias("venue_runs")),
    ]
    joined_dfs = [
        skew_join(runs_df.select(RUN, *df.columns[:-1]), df, df.columns[:-1])
        for df in metric_dfs
    ]
    ordered_loads = F.array(
        *[F.when(F.bool_or(F.col("load") == load), load) for load in LOADS]
    )
    combined_df = union_all(
        [warehouse.read(RUN_CHANGES_TABLE), *joined_dfs, partner_counts]
    )
    lineage_df = combined_df.groupBy(RUN).agg(
        F.array_compact(ordered_loads).alias("changed_by"),
        *[F.max(df.columns[-1]).alias(df.columns[-1]) for df in metric_dfs],
        F.sum("count_training_partners").alias("trainer_partners"),
    )
    enriched_df = skew_join(runs_df, lineage_df, RUN, "left", nulls_match=True)
    return enriched_df.withColumn("changed_by", F.coalesce("changed_by", F.array()))
