"""Write a stream to a warehouse with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from courselake.parallel import map_concurrently
from courselake.plans.compaction import compact_table
from courselake.schemas import RAW_TABLES
from courselake.sources.catalogue import FILES_PER_BATCH, SourceStream
from courselake.sources.files import HadoopPath, file_stream_reader, literal
from courselake.sources.scratch import persisted
from courselake.sources.warehouse import Change, Warehouse, empty_frame

# An idempotent function that reduces a table's rows to an equivalent, smaller form.
Reducer = Callable[[DataFrame], DataFrame]

# Fully compact a table when its appended segments reach this fraction of its base segment's size.
FOLD_SHARE = 0.25
# Below that size, compact only the appended segments, once their count exceeds this threshold.
COMPACTION_SEGMENT_THRESHOLD = 32

_RAW_TABLES_BY_NAME = {table.full_name: table for table in RAW_TABLES}


def run_stream(
    name: str,
    stream: DataFrame,
    warehouse: Warehouse,
    stage_batch: Callable[[DataFrame], Iterable[Change]],
    reducers: Mapping[str, Reducer],
    interval: str | None = None,
    upstream_query: StreamingQuery | None = None,
) -> None:
    """Process all available data, or keep running if given a trigger ``interval`` such as "1 minute".

    The changes from ``stage_batch`` are committed together with the batch ID, so a batch that Spark
    replays after a crash is not applied twice. After each batch, the tables in ``reducers`` are
    compacted if needed. The stream stops when ``upstream_query`` terminates.
    """
    batch_id_key = f"stream.{name}"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        committed_id = warehouse.mark(batch_id_key, -1)
        if batch_id < committed_id:
            raise RuntimeError(
                f"The checkpoint of {name} is at batch {batch_id}, behind its tables at {committed_id}"
            )
        # Spark commits a partition's state only after all its rows are read, even in a replayed batch.
        with persisted(batch_df) as cached_df:
            # A stream reading its own warehouse sees its own commits. Skip empty batches to avoid a commit loop.
            if cached_df.isEmpty():
                return
            if batch_id > committed_id:
                warehouse.commit(stage_batch(cached_df), {batch_id_key: batch_id})
        tables = filter(warehouse.exists, reducers)
        map_concurrently(
            warehouse.spark,
            lambda table: fold_if_due(warehouse, table, reducers[table]),
            tables,
        )

    with _managed_query(
        stream, process_batch, f"{warehouse.root}/_streams/{name}", interval
    ) as query:
        while not query.awaitTermination(1) and not (
            upstream_query and upstream_query.awaitTermination(0.001)
        ):
            continue


@contextmanager
def extracted(
    name: str,
    arrivals: SourceStream,
    extract: Callable[..., DataFrame],
    warehouse: Warehouse,
    interval: str | None,
) -> Iterator[tuple[DataFrame, StreamingQuery | None]]:
    """Apply ``extract`` to the source tables' new rows, yielding the stream and any running upstream query.

    A warehouse source emits commits rather than rows, so it cannot drive row-level stateful operations.
    In that case an upstream query writes the extracted rows to a staging directory, which is read back
    as a file stream. Those writes are at-least-once: a crash may produce duplicates.
    """

    def extract_rows(batch_df: DataFrame) -> DataFrame:
        return extract(
            *[arrivals.rows_of(table, batch_df) for table in arrivals.tables]
        )

    def write_to_staging(batch_df: DataFrame, _: int) -> None:
        if not batch_df.isEmpty():
            extract_rows(batch_df).write.parquet(f"{staging_dir}/rows", mode="append")

    if arrivals.carries_rows:
        yield extract_rows(arrivals.stream), None
        return
    staging_dir = f"{warehouse.root}/_streams/{name}.feeder"
    spark = warehouse.spark
    schema = extract(
        *[empty_frame(spark, table.schema) for table in arrivals.tables]
    ).schema
    with _managed_query(
        arrivals.stream, write_to_staging, f"{staging_dir}/checkpoint", interval
    ) as upstream_query:
        if not interval:
            upstream_query.awaitTermination()
        staged_df = file_stream_reader(spark, schema, FILES_PER_BATCH).parquet(
            f"{literal(staging_dir)}/rows/*.parquet"
        )
        yield staged_df, upstream_query if interval else None


@contextmanager
def _managed_query(
    stream: DataFrame, process: Callable, checkpoint: str, interval: str | None
) -> Iterator[StreamingQuery]:
    writer = stream.writeStream.foreachBatch(process).option(
        "checkpointLocation", checkpoint
    )
    query = writer.trigger(
        **({"processingTime": interval} if interval else {"availableNow": True})
    ).start()
    try:
        yield query
    finally:
        query.stop()


def fold_if_due(warehouse: Warehouse, table: str, reducer: Reducer) -> None:
    """Compact a table into a single reduced segment once enough data has been appended.

    Compacting after every batch would rewrite the whole table each time. Waiting until the appended
    data reaches a fixed fraction of the table keeps the cost proportional to the input volume.
    """
    contents = warehouse.contents(table)
    base_sizes, appended_sizes = (
        [_segment_size(warehouse.spark, segment) for segment in part.segments]
        for part in (contents.base, contents.appended)
    )
    needs_full_compaction = appended_sizes and sum(appended_sizes) >= FOLD_SHARE * sum(
        base_sizes
    )
    if needs_full_compaction and table in _RAW_TABLES_BY_NAME:
        compact_table(warehouse, _RAW_TABLES_BY_NAME[table])
    elif needs_full_compaction or len(appended_sizes) > COMPACTION_SEGMENT_THRESHOLD:
        to_compact = contents if needs_full_compaction else contents.appended
        warehouse.rewrite(table, to_compact, reducer(to_compact.read(warehouse.spark)))


@lru_cache(maxsize=1024)
def _segment_size(spark: SparkSession, segment: str) -> int:
    return HadoopPath(spark, segment).size()
