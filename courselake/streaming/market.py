"""Streaming views of the course catalogue: provider totals, fee changes and new runs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courselake.functions.readers import cast_raw_columns
from courselake.functions.text import is_non_empty
from courselake.models.providers import PROVIDER_COLUMNS
from courselake.normalise.details import flatten_runs
from courselake.normalise.responses import parse_documents
from courselake.operators.joins import null_safe_semi_join, skew_join
from courselake.operators.latest import get_first_per_key, latest_first_sort_key
from courselake.operators.sequences import with_previous_row
from courselake.schemas import (
    COURSE_RUNS,
    COURSES,
    DETAIL_RESPONSES,
    FEE,
    POSTAL_CODE,
    RATING,
    REF,
    RESPONDENTS,
    RUN,
    RUN_START,
    ACCESSED_AT,
    UEN,
)
from courselake.sources.catalogue import FILES_PER_BATCH, Catalogue
from courselake.sources.scratch import stored
from courselake.sources.warehouse import Warehouse
from courselake.streaming.live import SIGN, LiveTable, LiveAggregate, with_sign
from courselake.streaming.state import select_part, with_history


class _Scorecard(LiveAggregate):
    def remember(self, stream_df: DataFrame) -> DataFrame:
        snapshots_df = stream_df.select(
            latest_first_sort_key(*COURSES.value_columns, REF).alias("snapshot")
        ).select("snapshot.*")
        return with_history(snapshots_df, [REF], smallest_only=True)

    def journalled(self, batch_df: DataFrame) -> DataFrame:
        """Add each changed course's new metrics to its current provider and retract the old ones from its previous provider."""
        courses = cast_raw_columns(
            with_sign(select_part(batch_df, "after"), 1).unionByName(
                with_sign(select_part(batch_df, "before"), -1)
            )
        )
        terms = [
            _exact_sum_term("courses", F.lit(1), F.lit(0)),
            _exact_sum_term("respondents", F.col(RESPONDENTS), F.lit(0)),
            _float_term("stars", F.col(RESPONDENTS) * F.col(RATING)),
            _float_term("fees", F.col(FEE)),
        ]
        non_null_terms_df = courses.select(
            *PROVIDER_COLUMNS, F.col(SIGN).alias("count"), F.inline(F.array(*terms))
        ).dropna(subset="units")
        return non_null_terms_df.withColumn("units", F.col("units") * F.col("count"))


def _exact_sum_term(measure: str, significand: Column, exponent: Column) -> Column:
    """Encode a number as ``significand * 2 ** exponent``.

    Integer significands sum exactly, so retracting a value leaves no rounding error.
    """
    return F.struct(F.lit(measure), exponent, significand).cast(
        "struct<measure: string, exponent: int, units: decimal(20)>"
    )


def _float_term(measure: str, value: Column) -> Column:
    """Decompose a double into an integer significand and a base-2 exponent.

    A double has 53 bits of precision and a minimum step of 2 ** -1074. Infinity is encoded as
    2 ** 1024, which exceeds every finite double.
    """
    is_infinite = F.abs(value) == float("inf")
    exponent = F.when(is_infinite, 1024).otherwise(
        F.greatest(F.floor(F.log2(F.abs(value))) - 54, F.lit(-1074))
    )
    significand = F.when(is_infinite, F.signum(value)).otherwise(
        value / F.pow(2, exponent)
    )
    return _exact_sum_term(measure, significand.cast("long"), exponent)


def course_snapshots(courses: DataFrame) -> DataFrame:
    return courses.filter(is_non_empty(REF))


def summed_terms(terms: DataFrame) -> DataFrame:
    """Sum terms by provider, measure and exponent.

    This leaves a few rows per provider regardless of its course count, and none once it has no courses.
    """
    sums = [F.sum(name).alias(name) for name in ("units", "count")]
    return (
        terms.groupBy(*PROVIDER_COLUMNS, "measure", "exponent")
        .agg(*sums)
        .filter("units != 0 OR count != 0")
    )


def live_totals(terms: DataFrame) -> DataFrame:
    """Compute the provider scorecard metrics that depend only on current listing rows."""
    term_value = F.col("units") * F.pow(2, "exponent")

    def sum_measure(measure: str, value: Column = term_value) -> Column:
        return F.sum(F.when(F.col("measure") == measure, value))

    return terms.groupBy(*PROVIDER_COLUMNS).agg(
        sum_measure("courses", F.col("count")).alias("count_courses"),
        sum_measure("respondents", F.col("units"))
        .try_cast("long")
        .alias("count_quality_respondents"),
        F.try_divide(sum_measure("stars"), sum_measure("respondents")).alias(
            "average_rating_out_of_5"
        ),
        (sum_measure("fees") / sum_measure("fees", F.col("count"))).alias(
            "average_course_fees_sgd"
        ),
    )


PROVIDER_SCORECARD = _Scorecard(
    "provider_scorecard",
    [COURSES],
    PROVIDER_COLUMNS,
    course_snapshots,
    summed_terms,
    live_totals,
)


def stream_provider_scorecard(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Maintain provider totals as course snapshots arrive, including when a course is updated or changes provider.

    Returns one row per provider (UEN and name) that still has at least one course.
    """
    catalogue = Catalogue(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    return PROVIDER_SCORECARD.follow(catalogue, warehouse, files_per_batch, interval)


def readable_fees(courses: DataFrame) -> DataFrame:
    return cast_raw_columns(
        course_snapshots(courses).select(REF, ACCESSED_AT, FEE)
    ).dropna()


def fee_readings(fees: DataFrame) -> DataFrame:
    """Return the minimum fee per course and timestamp."""
    return fees.groupBy(REF, ACCESSED_AT).agg(F.min(FEE).alias(FEE))


def fee_changes(readings: DataFrame) -> DataFrame:
    """Return one row for each time a course's fee differs from its previous value."""
    old_fee = F.col(f"previous.{FEE}")
    new_fee = F.col(FEE)
    return (
        with_previous_row(readings, [REF], [FEE])
        .filter(old_fee != new_fee)
        .select(
            REF,
            F.col(ACCESSED_AT).alias("changed_at"),
            old_fee.alias("old_fee"),
            new_fee.alias("new_fee"),
            F.try_divide(new_fee - old_fee, old_fee).alias("change_ratio"),
        )
    )


FEE_CHANGES = LiveTable(
    "fee_changes", [COURSES], [REF], readable_fees, fee_readings, fee_changes
)


def stream_fee_changes(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Maintain a feed of fee changes. A late-arriving snapshot can correct or retract entries.

    Returns one row per course and load in which the parsed fee differs from the previous parseable fee.
    """
    return FEE_CHANGES.follow(
        Catalogue(spark, data_dir),
        Warehouse(spark, warehouse_dir),
        files_per_batch,
        interval,
    )


def sighted_runs(responses: DataFrame) -> DataFrame:
    return (
        flatten_runs(parse_documents(responses))
        .filter(is_non_empty(RUN))
        .select(*COURSE_RUNS.columns)
    )


def first_sightings(runs: DataFrame) -> DataFrame:
    """Return the earliest raw row for each run."""
    return get_first_per_key(runs, [RUN], [ACCESSED_AT, *COURSE_RUNS.value_columns])


def announcements(
    sightings: DataFrame, known: DataFrame, courses: DataFrame, positions: DataFrame
) -> DataFrame:
    """Return the runs in ``sightings`` that are not in ``known``, enriched with provider and coordinates.

    The stored tables are first filtered to the batch's keys, so a small batch does not shuffle them.
    """
    known = null_safe_semi_join(known.select(RUN), sightings.select(RUN)).distinct()
    courses = null_safe_semi_join(courses, sightings.select(REF))
    new_runs_df = cast_raw_columns(sightings.join(known, RUN, "anti"))
    geocoded_df = skew_join(
        new_runs_df,
        positions.withColumnRenamed("postal_code", POSTAL_CODE),
        POSTAL_CODE,
        "left",
    )
    return skew_join(geocoded_df, courses, REF, "left").select(
        RUN,
        F.col(ACCESSED_AT).alias("first_seen_at"),
        REF,
        RUN_START,
        UEN,
        "latitude",
        "longitude",
    )


class _NewRuns(LiveTable):
    def remember(self, stream_df: DataFrame) -> DataFrame:
        return with_history(
            stream_df.select(ACCESSED_AT, *COURSE_RUNS.value_columns, RUN),
            [RUN],
            smallest_only=True,
        )

    def revisions(self, batch_df: DataFrame, warehouse: Warehouse) -> list[DataFrame]:
        """Return inserts for new runs and retractions for any rows they replace.

        The stored tables may have changed since a run was emitted, so replaced rows, which are rare,
        are looked up instead of recomputed.
        """
        inserts_df = with_sign(self.derive(select_part(batch_df, "after")), 1)
        return [
            inserts_df,
            *self.withdrawals(select_part(batch_df, "before"), warehouse),
        ]


def stream_new_runs(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Maintain a deduplicated feed of landed runs that are not in the stored catalogue.

    Returns one row per run ID, from its earliest record. An earlier record that arrives late replaces the row.
    """
    catalogue = Catalogue(spark, data_dir)
    derive_new_runs = partial(
        announcements,
        known=catalogue.read(COURSE_RUNS),
        courses=stored(catalogue.courses(UEN)),
        positions=catalogue.positions(),
    )
    live_table = _NewRuns(
        "new_runs",
        [DETAIL_RESPONSES],
        [RUN],
        sighted_runs,
        first_sightings,
        derive_new_runs,
    )
    return live_table.follow(
        catalogue, Warehouse(spark, warehouse_dir), files_per_batch, interval
    )
