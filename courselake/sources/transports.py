"""Transports that fetch or replay responses to requests.

A transport takes a DataFrame with one request per row and adds ``status``, ``body``,
``error_message`` and the response timestamp, ``_accessed_at``. Requests for which the endpoint
has no response are omitted.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from datetime import datetime, timezone
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courselake.functions.dates import load_timestamp
from courselake.operators.latest import get_first_per_key
from courselake.schemas import DETAIL_RESPONSES, ACCESSED_AT

Transport = Callable[[DataFrame], DataFrame]

# Takes a request's columns as keyword arguments; returns the status and the body.
Sender = Callable[..., tuple[int, str | None]]

RESPONSE_COLUMNS = ("status", "body", "error_message", ACCESSED_AT)

# HTTP status codes that indicate a temporary, retryable failure.
TRANSIENT_STATUSES = frozenset({429, 500, 502, 503, 504})

# Internal tracking columns that the crawler adds to each request.
_ID_COLUMNS = ("batch_id", "response_id")


def with_default_timestamp(responses_df: DataFrame) -> DataFrame:
    """Fill NULL response timestamps with the load timestamp."""
    return responses_df.withColumn(
        ACCESSED_AT, F.coalesce(ACCESSED_AT, load_timestamp())
    )


@dataclass(frozen=True)
class BatchTransport:
    """A transport that can process up to ``batches_at_once`` batches of keys in one Spark job.

    Responses are grouped by batch only after all of them have been fetched, so a plain function receives
    one batch at a time. Wrap it in this class if repeating its requests after a crash is cheap.
    """

    answer: Transport
    batches_at_once: int = 1

    @classmethod
    def of(cls, transport: Transport) -> BatchTransport:
        return transport if isinstance(transport, cls) else cls(transport)

    def __call__(self, requests_df: DataFrame) -> DataFrame:
        return self.answer(requests_df)

    def answer_batches(self, planned_df: DataFrame, count: int) -> DataFrame:
        """Fetch responses for ``count`` consecutive batches, with one partition per batch."""
        requests_df = planned_df.drop(*_ID_COLUMNS)
        # Keep responses on the left to prevent a broadcast; Spark estimates them to be as small as the requests.
        return _repartition_by_batch(
            self(requests_df).join(planned_df, requests_df.columns, "left"), count
        )


class _LiveTransport(BatchTransport):
    """A transport that sends requests from their partition's task, so each batch completes even if others fail."""

    def __call__(self, requests_df: DataFrame) -> DataFrame:
        return self.answer(
            requests_df.repartition(self.batches_at_once, *requests_df.columns)
        )

    def answer_batches(self, planned_df: DataFrame, count: int) -> DataFrame:
        return self.answer(
            _repartition_by_batch(planned_df, count).sortWithinPartitions("response_id")
        )


def _repartition_by_batch(df: DataFrame, count: int) -> DataFrame:
    return df.repartitionById(count, (F.col("batch_id") % count).cast("int"))


def live_transport(
    send: Sender,
    *,
    concurrency: int = 8,
    attempts: int = 3,
    backoff_seconds: float = 1.0,
) -> Transport:
    """Create a transport that calls ``send`` for each request on the executors, at most ``concurrency`` at a time.

    Exceptions and transient statuses are retried with exponential backoff. An exception on the last
    attempt produces a row with a NULL status, so one bad request never fails the others.
    """
    if attempts < 1 or concurrency < 1:
        raise ValueError("attempts and concurrency must be at least 1")

    def send_with_retries(
        request: dict,
    ) -> tuple[int | None, str | None, str | None, datetime]:
        for attempt in range(attempts):
            if attempt:
                time.sleep(backoff_seconds * 2 ** (attempt - 1))
            try:
                result = (*send(**request), None)
            except Exception as error:
                result = (None, None, f"{type(error).__name__}: {error}")
            if result[0] is not None and result[0] not in TRANSIENT_STATUSES:
                break
        return *result, datetime.now(timezone.utc)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Responses are much larger than requests, so yield them in small chunks.
        chunk_size = 64
        types = (pa.int32(), pa.string(), pa.string(), pa.timestamp("us", "UTC"))
        for batch in batches:
            for start in range(0, batch.num_rows, chunk_size):
                chunk = batch.slice(start, chunk_size)
                requests = chunk.select(
                    [name for name in chunk.schema.names if name not in _ID_COLUMNS]
                )
                columns = zip(
                    *[send_with_retries(request) for request in requests.to_pylist()]
                )
                for name, values, data_type in zip(RESPONSE_COLUMNS, columns, types):
                    chunk = chunk.append_column(name, pa.array(values, data_type))
                yield chunk

    def transport(requests_df: DataFrame) -> DataFrame:
        schema = StructType(
            [
                *requests_df.schema,
                *[DETAIL_RESPONSES.schema[name] for name in RESPONSE_COLUMNS],
            ]
        )
        return requests_df.mapInArrow(fetch_partition, schema)

    return _LiveTransport(transport, concurrency)


def http_get(
    url_template: str,
    *,
    headers: Mapping[str, str] | None = None,
    timeout_seconds: float = 30,
) -> Sender:
    """A sender that fills a URL such as ``https://host/courses/{request_key}`` and fetches it."""

    def send(**request: object) -> tuple[int, str]:
        url = url_template.format(
            **{name: quote(str(value), safe="") for name, value in request.items()}
        )
        try:
            response = urlopen(
                Request(url, headers=dict(headers or {})), timeout=timeout_seconds
            )
        except HTTPError as http_error:
            response = http_error
        with response:
            # Responses from a local mirror (file: URL) have no status code.
            status = response.status or 200
            return status, response.read().decode(
                response.headers.get_content_charset() or "utf-8", "replace"
            )

    return send


def replay_transport(
    recorded_df: DataFrame, *, missing_status: int | None = None
) -> Transport:
    """Create a transport that replays recorded responses to rerun a crawl offline.

    Each request gets its latest recorded response with the original timestamp. Unmatched requests
    get ``missing_status`` and a NULL timestamp, or are dropped if ``missing_status`` is None.
    """

    def transport(requests_df: DataFrame) -> DataFrame:
        keys = [
            column for column in requests_df.columns if column in recorded_df.columns
        ]
        latest_df = get_first_per_key(
            recorded_df.join(requests_df, keys, "semi"),
            keys,
            [F.desc(ACCESSED_AT), F.desc("response_id")],
        )
        joined_df = requests_df.join(
            latest_df, keys, "inner" if missing_status is None else "left"
        )
        status = F.when(F.col("response_id").isNotNull(), F.col("status")).otherwise(
            F.lit(missing_status)
        )
        return joined_df.withColumn("status", status).select(
            *requests_df.columns, *RESPONSE_COLUMNS
        )

    return transport
