"""Key integrity checks: orphan keys, stale child rows, snapshot conflicts and key collisions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courselake.functions.geo import venue_key
from courselake.functions.text import is_non_empty, true_condition_names
from courselake.models.locations import filter_complete_addresses
from courselake.operators.joins import skew_join, union_all
from courselake.operators.latest import get_latest_per_key
from courselake.schemas import (
    ADDRESS,
    COURSE_DETAILS,
    COURSE_LANGUAGES,
    COURSE_RUNS,
    COURSES,
    INITIATIVE_TAGS,
    JOB_ROLES,
    MODE_OF_TRAININGS,
    RAW_TABLES,
    REF,
    RUN,
    ACCESSED_AT,
    TRAINERS,
    TRAINING_AREAS,
    Table,
)
from courselake.sources.catalogue import Catalogue

# Child logs that are loaded together with each parent table. A child's last key column holds its value.
CHILD_LOGS = {
    COURSES: (TRAINING_AREAS, COURSE_LANGUAGES, INITIATIVE_TAGS),
    COURSE_DETAILS: (JOB_ROLES, MODE_OF_TRAININGS),
}


def audit_foreign_keys(
    child_dfs: Mapping[str, DataFrame], parent_df: DataFrame, key: str
) -> DataFrame:
    """Count rows, blank keys and orphan keys for each child table, including empty tables."""
    row_count = F.col("rows")
    child_keys = union_all(
        df.select(F.lit(name).alias("child_table"), key)
        for name, df in child_dfs.items()
    )
    parent_keys = parent_df.select(key, F.lit(True).alias("known")).distinct()
    key_counts = (
        child_keys.groupBy("child_table", key)
        .agg(F.count("*").alias("rows"))
        .join(parent_keys, key, "left")
    )
    child_table_names = parent_df.sparkSession.tvf.explode(F.lit(list(child_dfs))).toDF(
        "child_table"
    )
    is_orphan = is_non_empty(key) & F.col("known").isNull()

    def count_rows_where(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, row_count)))

    return (
        union_all([key_counts, child_table_names])
        .groupBy("child_table")
        .agg(
            count_rows_where(F.lit(True)).alias("count_rows"),
            count_rows_where(~is_non_empty(key)).alias("count_blank_keys"),
            count_rows_where(is_orphan).alias("count_orphan_rows"),
            F.count_if(is_orphan).alias("count_orphan_keys"),
        )
    )


def orphan_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count blank and orphan foreign keys in the raw tables, which cause unmatched rows in the models.

    One row per relationship: from each other log to courses, and from trainers to runs. Only
    current rows are counted.
    """
    catalogue = Catalogue(spark, data_dir)
    # Reuse one DataFrame for both trainer foreign keys so that Spark compacts the log only once.
    trainer_dfs = {TRAINERS.name: catalogue.current(TRAINERS, REF, RUN)}
    other_dfs = {
        table.name: catalogue.current(table, REF)
        for table in RAW_TABLES
        if table not in (COURSES, TRAINERS)
    }
    audits = {
        COURSES.name: audit_foreign_keys(
            {**other_dfs, **trainer_dfs}, catalogue.read(COURSES), REF
        ),
        COURSE_RUNS.name: audit_foreign_keys(
            trainer_dfs, catalogue.read(COURSE_RUNS), RUN
        ),
    }
    return union_all(
        audit.select(
            "child_table", F.lit(parent_name).alias("parent_table"), *audit.columns[1:]
        )
        for parent_name, audit in audits.items()
    )


def find_stale_child_values(
    child_dfs: Mapping[Table, DataFrame], parent_df: DataFrame
) -> DataFrame:
    """Return the child values that are missing from their course's latest load."""
    child_values = union_all(
        df.select(
            F.lit(table.name).alias("table_name"),
            REF,
            F.col(table.key[-1]).alias("child_value"),
            ACCESSED_AT,
        )
        for table, df in child_dfs.items()
    )
    return (
        child_values.filter(is_non_empty(REF))
        .groupBy("table_name", REF, "child_value")
        .agg(F.max(ACCESSED_AT).alias("last_seen_at"))
        .transform(
            skew_join,
            parent_df.groupBy(REF).agg(F.max(ACCESSED_AT).alias("parent_seen_at")),
            REF,
        )
        .filter(F.col("last_seen_at") < F.col("parent_seen_at"))
    )


def stale_child_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the areas, languages, tags, roles and modes deleted at the source but retained by compaction.

    One row per table, course reference and value that was last seen before the course's latest load.
    """
    catalogue = Catalogue(spark, data_dir)
    return union_all(
        find_stale_child_values(
            {child: catalogue.read(child) for child in children}, catalogue.read(parent)
        )
        for parent, children in CHILD_LOGS.items()
    )


def find_snapshot_conflicts(log_df: DataFrame, table: Table) -> DataFrame:
    """Return the keys with conflicting rows in their latest load. Requires a single-column key.

    A first pass reads only the key and timestamp to find the few keys with multiple latest rows.
    Only those are compared column by column.
    """
    (key,) = table.key
    load_counts = log_df.filter(is_non_empty(key)).groupBy(key, ACCESSED_AT).count()
    duplicate_keys = get_latest_per_key(load_counts, [key]).filter(F.col("count") > 1)

    def has_conflict(column: str) -> Column:
        return (F.min(column) != F.max(column)) | F.count(column).between(
            1, F.count("*") - 1
        )

    return (
        skew_join(log_df, duplicate_keys, [key, ACCESSED_AT], "semi")
        .distinct()
        .groupBy(
            F.lit(table.name).alias("table_name"),
            F.col(key).alias("record_key"),
            ACCESSED_AT,
        )
        .agg(
            F.count("*").alias("count_versions"),
            true_condition_names(
                {column: has_conflict(column) for column in table.value_columns}
            ).alias("conflicting_columns"),
        )
        .filter(F.col("count_versions") > 1)
    )


def snapshot_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the courses, details and runs for which compaction must break a tie on the latest timestamp.

    One row per record, with its conflicting columns. Exact duplicates and older loads are ignored.
    """
    catalogue = Catalogue(spark, data_dir)
    return union_all(
        find_snapshot_conflicts(catalogue.read(table), table)
        for table in (COURSES, COURSE_DETAILS, COURSE_RUNS)
    )


def find_colliding_addresses(runs: DataFrame) -> DataFrame:
    """Return the addresses that share a venue key with another address, with their run counts."""
    addresses = (
        filter_complete_addresses(runs)
        .groupBy(*ADDRESS)
        .agg(F.count("*").alias("count_course_runs"))
        .select(venue_key(), "*")
    )
    key_counts = addresses.groupBy("address_room_uuid").agg(
        F.count("*").alias("count_addresses")
    )
    return skew_join(
        addresses, key_counts.filter(F.col("count_addresses") > 1), "address_room_uuid"
    ).select("address_room_uuid", *ADDRESS, "count_addresses", "count_course_runs")


def address_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find venue key collisions that would cause fan-out when runs are joined to locations.

    One row per colliding address, with the number of addresses that share its key.
    """
    return find_colliding_addresses(Catalogue(spark, data_dir).runs(*ADDRESS))
