"""Reports on changes between loads, using the history that compaction discards.

These read the raw append-only logs. On compacted tables they see only one snapshot per record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courselake.functions.dates import days_between, utc_date, utc_month
from courselake.functions.measures import sum_positive
from courselake.functions.readers import cast_raw_columns
from courselake.functions.text import is_non_empty, true_condition_names
from courselake.models.providers import scorecard_measures
from courselake.normalise.listings import flatten_courses, read_landed_pages
from courselake.operators.intervals import as_of_join
from courselake.operators.latest import (
    current_rows,
    get_latest_per_period,
    get_snapshots,
)
from courselake.operators.sequences import with_previous_row, with_running_aggregates
from courselake.schemas import (
    ADDRESS,
    AREA,
    ATTENDEES,
    COURSE_DETAILS,
    COURSE_RUNS,
    COURSES,
    FEE,
    PROVIDER_NAME,
    RATING,
    REF,
    REGISTRATION_START,
    RESPONDENTS,
    RUN,
    RUN_START,
    ACCESSED_AT,
    TITLE,
    UEN,
)
from courselake.sources.catalogue import Catalogue
from courselake.sources.scratch import checkpoint
from courselake.sources.warehouse import Warehouse

HISTORY_TABLE = "mart.course_history"

TRACKED_COLUMNS = (TITLE, FEE, UEN, PROVIDER_NAME)


def build_course_versions(course_log: DataFrame) -> DataFrame:
    """Collapse a course's consecutive snapshots with the same title, fee and provider into one version."""
    snapshots = with_previous_row(
        cast_raw_columns(
            get_snapshots(
                course_log.filter(is_non_empty(REF)), COURSES, TRACKED_COLUMNS
            )
        ),
        [REF],
        TRACKED_COLUMNS,
    )
    is_new_version = F.col("starts")
    flagged_df = checkpoint(
        snapshots.withColumn(
            "starts", ~F.struct(*TRACKED_COLUMNS).eqNullSafe(F.col("previous"))
        ).drop("previous")
    )
    versioned_df = with_running_aggregates(
        flagged_df,
        [REF],
        before={"earlier_versions": (F.sum, is_new_version.cast("long"))},
        after={"valid_to": (F.min, F.when(is_new_version, F.col(ACCESSED_AT)))},
    )
    version_number = F.zeroifnull("earlier_versions") + is_new_version.cast("long")
    return (
        versioned_df.groupBy(
            REF, version_number.alias("version_number"), *TRACKED_COLUMNS
        )
        .agg(
            F.min(ACCESSED_AT).alias("valid_from"),
            F.max("valid_to").alias("valid_to"),
            F.count("*").alias("count_snapshots"),
        )
        .withColumnRenamed(FEE, "course_fees_sgd")
    )


def course_change_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the SCD Type 2 history of each course's title, fee and provider.

    One row per version. A course's validity periods have no overlaps or gaps, and the latest is
    open-ended. Reverting to earlier values creates a new version.
    """
    versions = build_course_versions(Catalogue(spark, data_dir).read(COURSES))
    return Warehouse(spark, warehouse_dir).replace(HISTORY_TABLE, versions)


def build_month_end_scorecards(course_log: DataFrame) -> DataFrame:
    """Compute month-end provider metrics for each month with a load, forward-filling courses not reloaded."""
    load_months = course_log.agg(F.collect_set(utc_month(ACCESSED_AT))).scalar()
    monthly_snapshots = get_latest_per_period(
        course_log.filter(is_non_empty(REF)),
        COURSES,
        [UEN, FEE, RATING, RESPONDENTS],
        utc_month(ACCESSED_AT),
    )
    next_period = F.lead("period").over(Window.partitionBy(REF).orderBy("period"))
    effective_months = F.filter(
        "load_months",
        lambda month: (month >= F.col("period"))
        & F.coalesce(month < F.col("replaced"), F.lit(True)),
    )
    return (
        cast_raw_columns(monthly_snapshots)
        .withColumn("replaced", next_period)
        .filter(is_non_empty(UEN))
        .withColumn("load_months", load_months)
        .withColumn("month_start", F.explode(effective_months))
        .groupBy("month_start", UEN)
        .agg(
            *scorecard_measures(
                "count_courses", "average_course_fees_sgd", "average_rating_out_of_5"
            )
        )
    )


def provider_month_end_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider's course count, mean fee and rating as of every month end.

    One row per UEN and month with a load. Later loads never change an earlier month.
    """
    return build_month_end_scorecards(Catalogue(spark, data_dir).read(COURSES))


def get_fees_at_registration(runs: DataFrame, course_log: DataFrame) -> DataFrame:
    """Join each run to its course's fee as of the registration opening date, and to the current fee."""
    daily_snapshots = get_latest_per_period(
        course_log.filter(is_non_empty(REF)), COURSES, [FEE], utc_date(ACCESSED_AT)
    )
    fees = cast_raw_columns(daily_snapshots).withColumnRenamed(
        "period", REGISTRATION_START
    )
    return as_of_join(
        runs.filter(F.col(REGISTRATION_START).isNotNull()),
        fees,
        REF,
        REGISTRATION_START,
    ).select(
        RUN,
        REF,
        REGISTRATION_START,
        F.col(f"then.{ACCESSED_AT}").alias("fee_seen_at"),
        F.col(f"then.{FEE}").alias("fee_at_opening"),
        F.col(f"latest.{FEE}").alias("current_fee"),
    )


def run_fee_at_registration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fee advertised when each run's registration opened, alongside the current fee.

    One row per run with a parseable opening date. An unparseable fee stays NULL instead of falling back
    to an older one.
    """
    catalogue = Catalogue(spark, data_dir)
    return get_fees_at_registration(
        catalogue.runs(REF, REGISTRATION_START), catalogue.read(COURSES)
    )


def compare_listings(landed_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Diff two raw course tables and classify each course. Both must be unique by course reference."""

    def prepare_join_side(df: DataFrame, name: str) -> DataFrame:
        values = F.struct(*COURSES.value_columns)
        return df.filter(is_non_empty(REF)).select(
            REF, values.alias(name), F.col(ACCESSED_AT).alias(f"{name}_at")
        )

    change_kind = (
        F.when(F.col("stored").isNull(), "new")
        .when(F.col("landed").isNull(), "unseen")
        .when(F.col("landed_at") <= F.col("stored_at"), "stale")
        .when(F.col("landed") != F.col("stored"), "changed")
        .otherwise("unchanged")
    )
    change_conditions = {
        name: ~F.col("landed")[name].eqNullSafe(F.col("stored")[name])
        for name in COURSES.value_columns
    }
    changed_columns = F.when(
        F.col("change_kind") == "changed", true_condition_names(change_conditions)
    ).otherwise(F.array())
    return (
        prepare_join_side(landed_df, "landed")
        .join(prepare_join_side(stored_df, "stored"), REF, "full")
        .withColumn("change_kind", change_kind)
        .select(
            REF,
            "change_kind",
            changed_columns.alias("changed_columns"),
            "landed_at",
            "stored_at",
        )
    )


def listing_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the landed listings with the stored catalogue: new, changed, unchanged, stale or unseen.

    One row per non-blank course reference. A course is "stale" if the landed row is no newer than the
    stored one. A "changed" row lists the columns that differ.
    """
    catalogue = Catalogue(spark, data_dir)
    landed_df = current_rows(flatten_courses(read_landed_pages(catalogue)), COURSES)
    return compare_listings(landed_df, catalogue.current(COURSES))


def compute_monthly_attendance(details_log: DataFrame, areas: DataFrame) -> DataFrame:
    """Sum the increases and count the decreases in cumulative course attendance, per area and month."""
    snapshots = (
        cast_raw_columns(
            details_log.filter(is_non_empty(REF)).select(REF, ATTENDEES, ACCESSED_AT)
        )
        .groupBy(REF, ACCESSED_AT)
        .agg(F.max(ATTENDEES).alias(ATTENDEES))
        .dropna()
    )
    delta = F.col(ATTENDEES).cast("decimal(20, 0)") - F.col(f"previous.{ATTENDEES}")
    return (
        with_previous_row(snapshots, [REF], [ATTENDEES])
        .filter(F.col("previous").isNotNull())
        .groupBy(REF, utc_month(ACCESSED_AT).alias("month_start"))
        .agg(sum_positive(delta).alias("added"), F.count_if(delta < 0).alias("drops"))
        .join(areas, REF, "left")
        .groupBy(AREA, "month_start")
        .agg(
            F.count("*").alias("count_courses"),
            F.sum("added").try_cast("long").alias("attendees_added"),
            F.sum("drops").alias("count_drops"),
        )
    )


def attendance_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new attendees per training area and month.

    The source reports a cumulative total that sometimes decreases. Increases are summed in the month
    they were observed; decreases are counted but not subtracted.
    """
    catalogue = Catalogue(spark, data_dir)
    return compute_monthly_attendance(catalogue.read(COURSE_DETAILS), catalogue.areas())


def find_reschedules(run_log: DataFrame) -> DataFrame:
    """Return the snapshots in which a run's start date or address differs from its previous snapshot."""
    snapshots = get_snapshots(
        run_log.filter(is_non_empty(RUN)), COURSE_RUNS, [REF, RUN_START, *ADDRESS]
    )
    snapshots = cast_raw_columns(snapshots).select(
        RUN, REF, RUN_START, F.struct(*ADDRESS).alias("venue"), ACCESSED_AT
    )
    return (
        with_previous_row(snapshots, [RUN], [RUN_START, "venue"])
        .select(
            RUN,
            F.col(ACCESSED_AT).alias("changed_at"),
            REF,
            F.col(f"previous.{RUN_START}").alias("old_start_date"),
            F.col(RUN_START).alias("new_start_date"),
            days_between(f"previous.{RUN_START}", RUN_START).alias("days_moved"),
            (F.col("venue") != F.col("previous.venue")).alias("venue_changed"),
        )
        .filter((F.col("days_moved") != 0) | F.col("venue_changed"))
    )


def run_reschedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs whose start date or venue changed between crawls.

    One row per run and load that differs from the previous load. The same date in a different format
    does not count as a change.
    """
    return find_reschedules(Catalogue(spark, data_dir).read(COURSE_RUNS))
