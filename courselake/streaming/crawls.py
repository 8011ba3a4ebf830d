"""Streaming crawler metrics: hourly failures, retry sessions and listing-to-detail lag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courselake.functions.dates import SECONDS_PER_HOUR, time_bucket
from courselake.functions.text import is_non_empty
from courselake.normalise.listings import explode_result_groups
from courselake.normalise.responses import (
    is_accepted,
    parse_documents,
    parse_pages,
    without_copies,
)
from courselake.operators.joins import union_all
from courselake.operators.sequences import with_running_aggregates
from courselake.schemas import DETAIL_RESPONSES, LANDING_TABLES, REF, ACCESSED_AT
from courselake.sources.catalogue import FILES_PER_BATCH, Catalogue
from courselake.sources.warehouse import Warehouse
from courselake.streaming.live import LiveTable, LiveAggregate

# A gap longer than this between two fetches of a course starts a new session.
SESSION_GAP_SECONDS = 600
# Maximum lag for matching a detail fetch to a listing.
MAX_LAG_SECONDS = 72 * SECONDS_PER_HOUR

_MICROS_PER_SECOND = 1_000_000
_HOUR_KEY = ("endpoint", "window_start")
_HEALTH_COUNTS = (
    "count_responses",
    "count_rejected",
    "count_throttled",
    "count_unanswered",
)


def judged_responses(pages: DataFrame, documents: DataFrame) -> DataFrame:
    """Return the responses from both endpoints with their hourly window and a 0/1 indicator per health metric."""
    window_start = F.timestamp_seconds(
        time_bucket(ACCESSED_AT, SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    ).alias("window_start")
    conditions = (
        F.lit(True),
        ~is_accepted(),
        F.col("status").eqNullSafe(429),
        F.col("status").isNull(),
    )
    indicators = [
        condition.cast("long").alias(name)
        for name, condition in zip(_HEALTH_COUNTS, conditions)
    ]
    parsed_dfs = (parse_pages(pages), parse_documents(documents))
    return union_all(
        df.select("endpoint", window_start, "response_id", *indicators)
        for df in parsed_dfs
    )


def hourly_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_HOUR_KEY).agg(
        *[F.sum(name).alias(name) for name in _HEALTH_COUNTS]
    )


def hourly_health(counts: DataFrame) -> DataFrame:
    return counts.withColumn(
        "reject_rate", F.col("count_rejected") / F.col("count_responses")
    )


class _FetchHealth(LiveAggregate):
    def remember(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.dropDuplicates(["endpoint", "response_id"])

    def journalled(self, batch_df: DataFrame) -> DataFrame:
        return batch_df


FETCH_HEALTH = _FetchHealth(
    "fetch_health",
    LANDING_TABLES,
    _HOUR_KEY,
    judged_responses,
    hourly_counts,
    hourly_health,
)


def stream_fetch_health(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Maintain hourly counts of total, rejected and throttled responses for both endpoints.

    Returns one row per endpoint and UTC hour. Redelivered responses are deduplicated however late they arrive.
    """
    return FETCH_HEALTH.follow(
        Catalogue(spark, data_dir),
        Warehouse(spark, warehouse_dir),
        files_per_batch,
        interval,
    )


def attempts(responses: DataFrame) -> DataFrame:
    """Convert each response with a non-blank request key into a single-attempt session."""
    return parse_documents(responses.filter(is_non_empty("request_key"))).select(
        "response_id",
        "request_key",
        F.col(ACCESSED_AT).alias("session_start"),
        F.col(ACCESSED_AT).alias("session_end"),
        F.lit(1).cast("long").alias("count_attempts"),
        (~is_accepted()).cast("long").alias("count_rejected"),
    )


def merge_attempts_by_window(sessions: DataFrame) -> DataFrame:
    """Pre-aggregate each key's attempts into tumbling windows the length of the session gap.

    Attempts in one window always share a session. This leaves at most 144 rows per key and day,
    however often the key is fetched.
    """
    return _merged(
        sessions.withColumn("part", time_bucket("session_start", SESSION_GAP_SECONDS))
    )


def retry_sessions(sessions: DataFrame) -> DataFrame:
    """Sessionise each key's attempts by inactivity gap and label each session with its outcome."""
    key_window = Window.partitionBy("request_key").orderBy("session_start")
    gap_micros = F.unix_micros("session_start") - F.unix_micros(
        F.lag("session_end").over(key_window)
    )
    sessionised_df = (
        merge_attempts_by_window(sessions)
        .withColumn("pause", gap_micros)
        .withColumn(
            "part",
            F.count_if(F.col("pause") > SESSION_GAP_SECONDS * _MICROS_PER_SECOND).over(
                key_window
            ),
        )
    )
    rejected_count = F.col("count_rejected")
    outcome = (
        F.when(rejected_count == 0, "clean")
        .when(rejected_count == F.col("count_attempts"), "failed")
        .otherwise("mixed")
    )
    return _merged(sessionised_df).withColumn("outcome", outcome)


def _merged(sessions: DataFrame) -> DataFrame:
    aggregations = {
        "session_start": F.min,
        "session_end": F.max,
        "count_attempts": F.sum,
        "count_rejected": F.sum,
    }
    merged_df = sessions.groupBy("request_key", "part").agg(
        *[agg_fn(name).alias(name) for name, agg_fn in aggregations.items()]
    )
    return merged_df.drop("part")


RETRY_SESSIONS = LiveTable(
    "retry_sessions",
    [DETAIL_RESPONSES],
    ["request_key"],
    attempts,
    without_copies,
    retry_sessions,
)


def stream_retry_sessions(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Maintain sessions of repeated fetches for each course. A late-arriving row can merge two sessions.

    Returns one row per session. ``outcome`` is "clean" if no attempt was rejected, "failed" if all
    were, and "mixed" otherwise.
    """
    return RETRY_SESSIONS.follow(
        Catalogue(spark, data_dir),
        Warehouse(spark, warehouse_dir),
        files_per_batch,
        interval,
    )


def course_events(pages: DataFrame, documents: DataFrame) -> DataFrame:
    """Return one event for each time a course was ``listed`` or its details were ``fetched``."""
    listed_df = explode_result_groups(parse_pages(pages)).select(
        REF, ACCESSED_AT, F.lit(True).alias("listed")
    )
    accepted_df = parse_documents(documents).filter(is_accepted())
    fetched_df = accepted_df.select(
        F.col("request_key").alias(REF), ACCESSED_AT, F.lit(True).alias("fetched")
    )
    return union_all([listed_df, fetched_df]).filter(is_non_empty(REF))


def moments(events: DataFrame) -> DataFrame:
    return events.groupBy(REF, ACCESSED_AT).agg(
        F.bool_or("listed").alias("listed"), F.bool_or("fetched").alias("fetched")
    )


def detail_lags(timeline: DataFrame) -> DataFrame:
    """Return each listing event with its next detail fetch within ``MAX_LAG_SECONDS``.

    Uses a running aggregate to avoid joining listings to fetches.
    """
    fetched_at = F.when(F.col("fetched"), F.col(ACCESSED_AT))
    next_fetch = F.coalesce(fetched_at, "later_fetch")
    lag_micros = F.unix_micros(next_fetch) - F.unix_micros(ACCESSED_AT)
    within_max_lag = lag_micros <= MAX_LAG_SECONDS * _MICROS_PER_SECOND
    return (
        with_running_aggregates(
            timeline, [REF], after={"later_fetch": (F.min, fetched_at)}
        )
        .filter("listed")
        .select(
            REF,
            F.col(ACCESSED_AT).alias("listed_at"),
            F.when(within_max_lag, next_fetch).alias("detailed_at"),
            F.when(within_max_lag, F.floor(lag_micros / _MICROS_PER_SECOND)).alias(
                "lag_seconds"
            ),
        )
    )


DETAIL_LAG = LiveTable(
    "detail_lag", LANDING_TABLES, [REF], course_events, moments, detail_lags
)


def stream_listing_detail_lag(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Track the lag from each course listing to its detail fetch, including courses that are never fetched.

    Returns one row per course and listing timestamp. The fetch time and lag stay NULL until a valid
    document is fetched within 72 hours of the listing.
    """
    return DETAIL_LAG.follow(
        Catalogue(spark, data_dir),
        Warehouse(spark, warehouse_dir),
        files_per_batch,
        interval,
    )
