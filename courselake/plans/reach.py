"""Determine the model records affected by newly loaded rows, and the raw rows needed to rebuild them.

A loaded row directly identifies its course, run or trainer. Changes to the rebuilt courses then
propagate through the joins of the other models:

    course: provider or area   -> its runs, and the trainers who teach it
    course: scorecard metrics  -> its old and its new provider
    run:    course or address  -> its old and its new venue

For example, a fee change rebuilds one course and one provider, but none of the course's runs or trainers.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselake.functions.geo import venue_key
from courselake.functions.text import is_non_empty
from courselake.models.courses import IS_LISTED, SOURCE_KEY, SOURCE_TABLES
from courselake.models.providers import PROVIDER_COLUMNS
from courselake.operators.bloom import bloom_semi_join
from courselake.operators.joins import null_safe_semi_join, union_all
from courselake.schemas import (
    AREA,
    AREA_TEXT,
    ATTENDEES,
    COURSE_DETAILS,
    COURSE_RUNS,
    COURSES,
    RATING,
    REF,
    RUN,
    TRAINER,
    TRAINERS,
    TRAINING_AREAS,
    Table,
)
from courselake.sources.catalogue import Catalogue
from courselake.sources.scratch import Store

VENUE = "address_room_uuid"

_CONTEXT_COLUMNS = (SOURCE_KEY, *PROVIDER_COLUMNS, AREA, AREA_TEXT)
_METRIC_COLUMNS = (
    "course_created_date",
    "course_fees_sgd",
    "count_quality_respondents",
    RATING,
    ATTENDEES,
)


class RebuildScope(NamedTuple):
    """The distinct ``keys`` to rebuild, and a catalogue filtered so that a model builder produces only those records."""

    keys: DataFrame
    catalogue: Catalogue


class Revision(NamedTuple):
    """The affected rows before and after a rebuild."""

    old: DataFrame
    new: DataFrame

    def differences(self, *columns: str) -> DataFrame:
        """Return the null-safe symmetric difference of the old and new rows on ``columns``."""
        tagged_df = union_all(
            df.select(*columns, F.lit(side).alias("side"))
            for side, df in enumerate(self)
        )
        return (
            tagged_df.groupBy(*columns)
            .agg((F.min("side") == F.max("side")).alias("alone"))
            .filter("alone")
            .drop("alone")
        )


@dataclass(frozen=True)
class LoadImpact:
    """Computes each model's rebuild scope from the ``loaded`` raw rows, which ``catalogue`` must already include."""

    catalogue: Catalogue
    loaded: Mapping[Table, DataFrame]
    store: Store

    def courses(self) -> RebuildScope:
        keys = self._distinct(REF, *[self.loaded[table] for table in SOURCE_TABLES])
        source_dfs = {
            table: self.catalogue.look_up(table, keys) for table in SOURCE_TABLES
        }
        return RebuildScope(keys.toDF(SOURCE_KEY), self.catalogue.with_rows(source_dfs))

    def moved_courses(self, courses: Revision) -> DataFrame:
        """Return the course references whose provider or area changed. Runs and trainers inherit both."""
        return self._distinct(SOURCE_KEY, courses.differences(*_CONTEXT_COLUMNS)).toDF(
            REF
        )

    def runs(self, changed_refs: DataFrame) -> RebuildScope:
        affected_runs = self.catalogue.look_up(COURSE_RUNS, changed_refs)
        keys = self._distinct(
            RUN, self.loaded[COURSE_RUNS], self.loaded[TRAINERS], affected_runs
        )
        trainer_overrides = {TRAINERS: self.catalogue.look_up(TRAINERS, keys)}
        return RebuildScope(
            keys,
            self._with_context(COURSE_RUNS, keys, COURSES, TRAINING_AREAS).with_rows(
                trainer_overrides
            ),
        )

    def trainers(self, changed_refs: DataFrame) -> RebuildScope:
        keys = self._distinct(
            TRAINER,
            self.loaded[TRAINERS],
            self.catalogue.look_up(TRAINERS, changed_refs),
        )
        keys = keys.filter(is_non_empty(TRAINER))
        return RebuildScope(
            keys, self._with_context(TRAINERS, keys, COURSES, TRAINING_AREAS)
        )

    def providers(self, courses: Revision) -> RebuildScope:
        """Return the providers to re-aggregate in full, since min/max and floating-point sums are not reversible."""
        changed_df = courses.differences(
            SOURCE_KEY, IS_LISTED, *PROVIDER_COLUMNS, *_METRIC_COLUMNS
        ).filter(IS_LISTED)
        keys = self.store(changed_df.select(*PROVIDER_COLUMNS).distinct())
        return RebuildScope(keys, self._with_context(COURSES, keys, COURSE_DETAILS))

    def venues(self, runs: Revision) -> RebuildScope:
        """Return the scope covering the old and new venues of every loaded run.

        Two addresses can share a venue key, so a run's address may have changed even if its venue key has not.
        """
        loaded_runs = null_safe_semi_join(
            union_all(runs), self.loaded[COURSE_RUNS].select(RUN)
        )
        keys = self._distinct(VENUE, loaded_runs).dropna()
        venue_runs = bloom_semi_join(
            self.catalogue.current(COURSE_RUNS).select("*", venue_key()), keys
        ).drop(VENUE)
        return RebuildScope(keys, self.catalogue.with_rows({COURSE_RUNS: venue_runs}))

    def _distinct(self, key: str, *dfs: DataFrame) -> DataFrame:
        """Materialise the distinct keys so Spark knows their size and can broadcast a small set to avoid a shuffle."""
        return self.store(union_all(df.select(key) for df in dfs).distinct())

    def _with_context(
        self, table: Table, keys: DataFrame, *context_tables: Table
    ) -> Catalogue:
        """Return a catalogue with ``table`` filtered to ``keys`` and ``context_tables`` filtered to the same courses."""
        matched_df = self.store(self.catalogue.look_up(table, keys))
        references = self._distinct(REF, matched_df)
        context_dfs = {
            other: self.catalogue.look_up(other, references) for other in context_tables
        }
        return self.catalogue.with_rows({table: matched_df, **context_dfs})
