"""A change data feed of each refresh's inserts, updates and deletes, so that consumers can avoid full reloads."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courselake.functions.dates import date_or_today
from courselake.functions.measures import row_digest
from courselake.functions.text import true_condition_names
from courselake.operators.bloom import bloom_split_by_keys
from courselake.operators.joins import union_all
from courselake.parallel import map_concurrently
from courselake.plans.compaction import compact_tables
from courselake.plans.refresh import validate_inputs, refresh_catalogue
from courselake.plans.updates import SHARED_LOGS, get_unsorted_model_builders
from courselake.schemas import PROVIDER_NAME, RAW_TABLES, REF, RUN, TRAINER, UEN
from courselake.sources.catalogue import Catalogue
from courselake.sources.scratch import Store, scratch_space
from courselake.sources.warehouse import Change, Warehouse

RECORD_KEYS = {
    "courses": [REF],
    "course_runs": [RUN],
    "training_providers": [UEN, PROVIDER_NAME],
    "trainers": [TRAINER],
}

# Floating-point sums depend on summation order, so these columns are compared with a relative tolerance.
AVERAGE_COLUMNS = ("average_rating_out_of_5", "average_course_fees_sgd")
TOLERANCE = 1e-9

_LAST_REFRESH_MARKER = "feed.last_refresh"


def diff_records(
    before: DataFrame,
    after: DataFrame,
    keys: Sequence[str],
    approx_columns: Collection[str] = (),
) -> DataFrame:
    """Return changed records with their keys, ``change_kind``, ``changed_columns`` and full ``old`` and ``new`` rows.

    Each side must have one row per key. All comparisons are null-safe, including those on join keys.
    """
    old, new = F.col("old"), F.col("new")

    def has_changed(column: str) -> Column:
        is_equal = old[column].eqNullSafe(new[column])
        if column in approx_columns:
            max_difference = TOLERANCE * F.greatest(
                F.abs(old[column]), F.abs(new[column])
            )
            is_equal |= (F.abs(old[column] - new[column]) <= max_difference).eqNullSafe(
                True
            )
        return ~is_equal

    joined = before.select(F.struct("*").alias("old")).join(
        after.select(F.struct("*").alias("new")),
        [old[key].eqNullSafe(new[key]) for key in keys],
        "full",
    )
    change_kind = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .otherwise("updated")
    )
    changed_columns = true_condition_names(
        {
            column: (change_kind == "updated") & has_changed(column)
            for column in after.columns
        }
    )
    return joined.filter(
        (change_kind != "updated") | (F.size(changed_columns) > 0)
    ).select(
        *[F.coalesce(new[key], old[key]).alias(key) for key in keys],
        change_kind.alias("change_kind"),
        changed_columns.alias("changed_columns"),
        old,
        new,
    )


def _prefilter_changed_records(
    before: DataFrame, after: DataFrame, keys: Sequence[str], store: Store
) -> list[DataFrame]:
    """Remove nearly all unchanged records from both sides, shuffling only keys and row digests.

    The Bloom filter is applied to the key, so a record is either kept on both sides or dropped from both.
    """
    digests = union_all(df.select(*keys, row_digest()) for df in (before, after))
    changed_keys = store(
        digests.groupBy(*digests.columns)
        .count()
        .filter(F.col("count") == 1)
        .select(*keys)
    )
    return [bloom_split_by_keys(df, changed_keys)[0] for df in (before, after)]


def _stage_changes(warehouse: Warehouse, snapshot: Change, refresh_id: int) -> Change:
    keys = RECORD_KEYS[snapshot.table.removeprefix("feed.")]
    with scratch_space(warehouse.spark) as store:
        before, after = _prefilter_changed_records(
            warehouse.read(snapshot.table), warehouse.read_staged(snapshot), keys, store
        )
        changed_records = diff_records(before, after, keys, AVERAGE_COLUMNS)
        return warehouse.stage(
            f"{snapshot.table}_changes",
            changed_records.withColumn("refresh_id", F.lit(refresh_id)),
        )


def _stage_records(warehouse: Warehouse, as_of: date) -> list[Change]:
    catalogue = Catalogue(warehouse.spark, warehouse.root)
    builders = get_unsorted_model_builders(as_of)

    def stage_snapshot(name: str) -> Change:
        df = builders[f"model.{name}"](catalogue)
        # Drop course rows with a NULL reference, since they cannot be uniquely identified.
        return warehouse.stage(
            f"feed.{name}",
            df.dropna(subset=REF) if name == "courses" else df,
            replace=True,
        )

    return map_concurrently(warehouse.spark, stage_snapshot, RECORD_KEYS)


def model_change_feed(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    as_of: date | None = None,
) -> DataFrame:
    """Ingest newly landed data and report the resulting changes to courses, runs, providers and trainers.

    ``feed.<model>`` holds the last published snapshot, and ``feed.<model>_changes`` holds every change
    with its ``refresh_id``. Both are committed atomically, so a crash or rerun neither loses nor duplicates
    a change. Returns the changes from the most recent refresh that had any.
    """
    source = Catalogue(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    as_of = date_or_today(as_of)
    if warehouse.mark(_LAST_REFRESH_MARKER) is None:
        validate_inputs(source, Catalogue(spark, warehouse.root), "extract")
        source.seed(warehouse, RAW_TABLES)
        compact_tables(warehouse, SHARED_LOGS)
        warehouse.commit(_stage_records(warehouse, as_of), {_LAST_REFRESH_MARKER: 0})
    refresh_catalogue(spark, data_dir, warehouse.root, stage="extract")

    last_refresh_id, snapshots = warehouse.mark(_LAST_REFRESH_MARKER), _stage_records(
        warehouse, as_of
    )
    changes = map_concurrently(
        spark,
        lambda snapshot: _stage_changes(warehouse, snapshot, last_refresh_id + 1),
        snapshots,
    )
    last_refresh_id += any(
        not warehouse.read_staged(change).isEmpty() for change in changes
    )
    warehouse.commit([*snapshots, *changes], {_LAST_REFRESH_MARKER: last_refresh_id})

    latest_changes = union_all(
        warehouse.read(f"feed.{name}_changes")
        .filter(F.col("refresh_id") == last_refresh_id)
        .select(
            F.col(key).alias("record_key"),
            *other_keys,
            "change_kind",
            "changed_columns",
        )
        .withColumn("table_name", F.lit(name))
        for name, (key, *other_keys) in RECORD_KEYS.items()
    )
    return latest_changes.select(
        "table_name", "record_key", PROVIDER_NAME, "change_kind", "changed_columns"
    )
