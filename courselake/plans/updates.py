"""Incrementally update the five models from the raw tables, rebuilding only the records affected by new rows.

Each update records the warehouse version it was built from. ``LoadImpact`` maps raw rows appended since
then (by a load, a stream or new source log data) to the affected records. These are rebuilt by the
models' own builders, and all others are retained. All five models commit atomically, so a failed
update leaves the previous models in place and the next update reprocesses the same rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass, field, replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courselake.functions.dates import load_timestamp, date_or_today
from courselake.functions.measures import row_digest
from courselake.models import courses, locations, providers, runs, trainers
from courselake.operators.bloom import should_use_bloom_filter, bloom_split_by_keys
from courselake.operators.joins import null_safe_semi_join, skew_join, union_all
from courselake.parallel import map_concurrently
from courselake.plans.reach import VENUE, LoadImpact, Revision, RebuildScope
from courselake.schemas import (
    ADDRESSES,
    COURSE_DETAILS,
    COURSE_RUNS,
    COURSES,
    RAW_TABLES,
    RUN,
    TRAINER,
    TRAINERS,
    UEN,
)
from courselake.sources.buckets import get_bucket_count, prune_buckets, stage_bucketed
from courselake.sources.catalogue import Catalogue
from courselake.sources.scratch import Store, scratch_space
from courselake.sources.upkeep import compact_recent_segments
from courselake.sources.warehouse import Change, Contents, Warehouse

# Audit tables: each update's deleted and rebuilt row counts per model, and the runs it added or changed.
UPDATES_TABLE = "audit.model_updates"
RUN_CHANGES_TABLE = "audit.run_changes"

# The models read the current rows of these tables repeatedly, so they are best compacted first.
SHARED_LOGS = (COURSES, COURSE_DETAILS, COURSE_RUNS, TRAINERS)

_LAST_BUILD_MARKER = "models.built"
_BUCKET_KEYS = {
    courses.TABLE: courses.SOURCE_KEY,
    runs.TABLE: RUN,
    providers.TABLE: UEN,
    locations.TABLE: VENUE,
    trainers.TABLE: TRAINER,
}
_RUN_CHANGES_SCHEMA = (
    StructType()
    .add(RUN, "string")
    .add("update_number", "integer")
    .add("load", "string")
)


def get_model_builders(
    as_of: date | None = None,
) -> dict[str, Callable[[Catalogue], DataFrame]]:
    """Return the builder for each of the five models, keyed by table name."""
    builders = {
        model.TABLE: model.build for model in (courses, runs, providers, locations)
    }
    return {
        **builders,
        trainers.TABLE: partial(trainers.build, as_of=date_or_today(as_of)),
    }


def get_unsorted_model_builders(
    as_of: date | None = None,
) -> dict[str, Callable[[Catalogue], DataFrame]]:
    """Like ``get_model_builders`` but without the final sort, for rows that are only compared or merged."""
    builders = {model.TABLE: model.records for model in (runs, providers, locations)}
    return {
        courses.TABLE: courses.build,
        **builders,
        trainers.TABLE: partial(trainers.records, as_of=date_or_today(as_of)),
    }


def update_models(
    warehouse: Warehouse,
    as_of: date | None = None,
    *,
    load: str = "refresh",
    rebuild: bool = False,
) -> list[str]:
    """Update the five models to match a full rebuild from the warehouse tables, and return their names.

    A model is fully rebuilt on the first run, if ``rebuild`` is set, if another job overwrote it, or if the
    bucket layout or another dependency changed (the year for ages, the address lookup for venues). All models
    are fully rebuilt if the rows appended since the last update can no longer be identified. ``load`` labels
    the update in the audit tables.
    """
    spark = warehouse.spark
    version = warehouse.version()
    as_of = date_or_today(as_of)
    catalogue = Catalogue(spark, warehouse.root)
    last_build = warehouse.mark(_LAST_BUILD_MARKER, {"number": 0, "seals": {}})
    lookup_hash = catalogue.read(ADDRESSES).agg(
        F.sum(F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(20)"))
    )
    dependencies = {trainers.TABLE: as_of.year, locations.TABLE: lookup_hash.first()[0]}

    def compute_fingerprint(model: str, contents: Contents) -> str:
        hash_inputs = (
            contents.segments,
            get_bucket_count(warehouse),
            dependencies.get(model),
        )
        return hashlib.sha256(repr(hash_inputs).encode()).hexdigest()

    models = {
        model: contents
        for model, contents in warehouse.tables().items()
        if model in _BUCKET_KEYS
    }
    valid_models = {
        model
        for model, contents in models.items()
        if last_build["seals"].get(model) == compute_fingerprint(model, contents)
    }
    # The other three models rely on these two for change detection.
    is_incremental = not rebuild and {courses.TABLE, runs.TABLE} <= valid_models
    new_data = is_incremental and warehouse.arrivals_since(
        last_build["version"], [table.full_name for table in RAW_TABLES]
    )

    with scratch_space(spark) as store:
        builders = {**get_model_builders(as_of), courses.TABLE: courses.traceable}
        incremental_builders = {
            **get_unsorted_model_builders(as_of),
            courses.TABLE: courses.traceable,
        }
        update = _StagedUpdate(
            warehouse,
            builders,
            incremental_builders,
            store,
            last_build["number"] + 1,
            load,
        )
        stale_models = [
            model for model in builders if not new_data or model not in valid_models
        ]
        map_concurrently(spark, partial(update.build_whole, catalogue), stale_models)
        if new_data and any(contents.segments for contents in new_data.values()):
            loaded_dfs = {
                table: new_data[table.full_name].read(spark) for table in RAW_TABLES
            }
            update.follow(LoadImpact(catalogue, loaded_dfs, store))

    models |= {
        change.table: change.added
        for change in update.changes
        if change.table in builders
    }
    fingerprints = {
        model: compute_fingerprint(model, contents)
        for model, contents in models.items()
    }
    warehouse.commit(
        update.with_report(),
        {
            _LAST_BUILD_MARKER: {
                "number": update.number,
                "version": version,
                "seals": fingerprints,
            }
        },
    )
    compact_recent_segments(
        warehouse, [UPDATES_TABLE, RUN_CHANGES_TABLE], update.number
    )
    return list(builders)


@dataclass
class _StagedUpdate:
    """The staged, uncommitted changes of a single model update."""

    warehouse: Warehouse
    builders: dict[str, Callable[[Catalogue], DataFrame]]
    revisers: dict[str, Callable[[Catalogue], DataFrame]]
    store: Store
    number: int
    load: str
    changes: list[Change] = field(default_factory=list)
    # (deleted, rebuilt) row counts per model; deleted is None for a full rebuild.
    counts: dict[str, tuple[int | None, int]] = field(default_factory=dict)

    def build_whole(self, catalogue: Catalogue, model: str) -> None:
        with catalogue.bucketed(
            courses.SOURCE_TABLES if model == courses.TABLE else ()
        ) as source:
            staged_contents = self._stage(model, self.builders[model](source))
        self.counts[model] = (None, staged_contents.read(self.warehouse.spark).count())

    def follow(self, impact: LoadImpact) -> None:
        """Incrementally update the models that were not fully rebuilt."""
        course_revision = self._revise(courses.TABLE, impact.courses)
        changed_refs = impact.moved_courses(course_revision)

        def update_runs_and_venues() -> None:
            run_revision = self._revise(runs.TABLE, partial(impact.runs, changed_refs))
            old_df, new_df = (df.select(RUN, row_digest()) for df in run_revision)
            self.changes.append(
                self.warehouse.stage(
                    RUN_CHANGES_TABLE,
                    new_df.subtract(old_df).select(RUN, *self._label()),
                )
            )
            self._revise(locations.TABLE, partial(impact.venues, run_revision))

        tasks = [
            update_runs_and_venues,
            partial(
                self._revise,
                providers.TABLE,
                partial(impact.providers, course_revision),
            ),
            partial(
                self._revise, trainers.TABLE, partial(impact.trainers, changed_refs)
            ),
        ]
        map_concurrently(self.warehouse.spark, lambda task: task(), tasks)

    def with_report(self) -> list[Change]:
        def build_audit_entry(model: str) -> Column:
            num_deleted, num_rebuilt = self.counts.get(model, (0, 0))
            return F.struct(
                F.lit(model.removeprefix("model.")).alias("table_name"),
                F.lit(num_deleted is None).alias("is_whole"),
                F.lit(num_deleted).cast("long").alias("count_withdrawn"),
                F.lit(num_rebuilt).cast("long").alias("count_rebuilt"),
            )

        entries_df = self.warehouse.spark.tvf.inline(
            F.array(*map(build_audit_entry, self.builders))
        )
        report_df = entries_df.select(
            *self._label(), "*", load_timestamp().alias("updated_at")
        )
        empty_run_changes = Change(RUN_CHANGES_TABLE, Contents(_RUN_CHANGES_SCHEMA))
        return [
            *self.changes,
            empty_run_changes,
            self.warehouse.stage(UPDATES_TABLE, report_df),
        ]

    def _revise(
        self, model: str, get_scope: Callable[[], RebuildScope]
    ) -> Revision | None:
        """Delete and rebuild all rows for the affected keys, so records with no remaining source rows are removed."""
        if model in self.counts:
            return None
        keys, catalogue = get_scope()
        contents = self.warehouse.contents(model)
        if model == courses.TABLE:
            contents = replace(
                contents, schema=StructType([*contents.schema, *courses.LINEAGE_SCHEMA])
            )
        affected_contents, unchanged_segments = prune_buckets(
            contents, keys, _BUCKET_KEYS[model]
        )
        existing_df = affected_contents.read(self.warehouse.spark)
        if keys.isEmpty():
            return Revision(existing_df.limit(0), existing_df.limit(0))
        deleted_df, retained_df = self._split(existing_df, keys)
        revision = Revision(deleted_df, self.store(self.revisers[model](catalogue)))
        self._stage(model, retained_df.unionByName(revision.new), unchanged_segments)
        self.counts[model] = (revision.old.count(), revision.new.count())
        return revision

    def _split(self, df: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into the rows matching ``keys`` (materialised) and the unmatched rows.

        When the Bloom filter is used, its few false positives are the only unmatched rows shuffled.
        """
        if not should_use_bloom_filter(keys):
            return self.store(null_safe_semi_join(df, keys)), skew_join(
                df, keys, keys.columns, "anti", nulls_match=True
            )
        candidates_df, unmatched_df = bloom_split_by_keys(df, keys)
        flagged_keys = keys.withColumn("_reached", F.lit(True))
        joined_df = self.store(
            skew_join(
                candidates_df, flagged_keys, keys.columns, "left", nulls_match=True
            )
        )
        false_positives_df = joined_df.filter(F.isnull("_reached")).drop("_reached")
        return joined_df.filter("_reached").drop("_reached"), union_all(
            [unmatched_df, false_positives_df]
        )

    def _stage(
        self, model: str, df: DataFrame, unchanged_segments: tuple[str, ...] = ()
    ) -> Contents:
        """Stage a model overwrite. Course lineage columns stay in the files for updates, but not in the table schema."""
        staged_contents = stage_bucketed(
            self.warehouse, model, df, _BUCKET_KEYS[model], unchanged_segments
        )
        public_contents = replace(
            staged_contents, schema=df.drop(*courses.LINEAGE_SCHEMA.names).schema
        )
        self.changes.append(
            replace(
                self.warehouse.emptied(model, public_contents.schema),
                added=public_contents,
            )
        )
        return public_contents

    def _label(self) -> list[Column]:
        return [
            F.lit(self.number).alias("update_number"),
            F.lit(self.load).alias("load"),
        ]
