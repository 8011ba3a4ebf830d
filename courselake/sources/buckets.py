"""Tables hash-bucketed by key, with one directory per Spark bucket.

Each bucket directory is a separate segment, so updating a few keys reads and rewrites only the affected
buckets. Tables with the same bucket count can be joined on the key without a shuffle. The bucket count
is a warehouse setting; if it is unset, tables are written unbucketed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from courselake.sources.files import HadoopPath
from courselake.sources.warehouse import Contents, Warehouse

MAX_BUCKETS = 4096

_BUCKET = "_bucket"
_SETTING = "layout.buckets"


def get_bucket_count(warehouse: Warehouse) -> int:
    return warehouse.mark(_SETTING, 0)


def set_bucket_count(warehouse: Warehouse, buckets: int | None) -> None:
    """Set the bucket count, effective from each table's next rewrite. 0 disables bucketing; None is a no-op."""
    if buckets is not None and buckets != get_bucket_count(warehouse):
        if not 0 <= buckets <= MAX_BUCKETS:
            raise ValueError(f"buckets must be from 0 to {MAX_BUCKETS}")
        warehouse.commit([], {_SETTING: buckets})


def prune_buckets(
    contents: Contents, keys_df: DataFrame, key: str
) -> tuple[Contents, tuple[str, ...]]:
    """Return the table contents that may match a ``key`` value in ``keys_df``, and the pruned bucket segments."""
    if not contents.buckets:
        return contents, ()
    bucket_ids = {
        bucket_id
        for (bucket_id,) in keys_df.select(_bucket_id(key, contents.buckets))
        .distinct()
        .collect()
    }
    pruned_segments = {
        segment
        for segment in contents.segments[: contents.compact_base]
        if _parse_bucket_id(segment) not in bucket_ids
    }
    affected_segments = tuple(
        segment for segment in contents.segments if segment not in pruned_segments
    )
    return Contents(contents.schema, affected_segments), tuple(sorted(pruned_segments))


def stage_bucketed(
    warehouse: Warehouse,
    table: str,
    df: DataFrame,
    key: str,
    unchanged_segments: tuple[str, ...] = (),
    pre_write_transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> Contents:
    """Stage compacted rows in the warehouse's layout. ``df`` and ``unchanged_segments`` make up the full table.

    ``pre_write_transform`` runs in the write tasks, after the last shuffle. A skewed bucket is split
    across multiple tasks.
    """
    spark = warehouse.spark
    buckets = get_bucket_count(warehouse)
    if not buckets:
        return warehouse.stage(table, pre_write_transform(df), compact=True).added
    folder = warehouse.new_segment(table)
    bucketed_df = pre_write_transform(
        df.withColumn(_BUCKET, _bucket_id(key, buckets)).hint("rebalance", _BUCKET)
    )
    schema = StructType(
        [
            StructField(field.name, field.dataType)
            for field in bucketed_df.drop(_BUCKET).schema
        ]
    )
    with _temporary_bucketed_table(spark, folder, schema, key, buckets) as name:
        bucketed_df.select(*schema.names, _BUCKET).write.insertInto(name)
    segments = tuple(
        sorted(
            [*unchanged_segments, *HadoopPath(spark, folder).find(f"{_BUCKET}=*")],
            key=_parse_bucket_id,
        )
    )
    return Contents(schema, segments, compact_base=len(segments), buckets=buckets)


@contextmanager
def read_bucketed(
    spark: SparkSession, contents: Contents, key: str
) -> Iterator[DataFrame]:
    """Read a compacted table with its bucketing metadata. The DataFrame is only valid inside the ``with`` block."""
    paths = {
        f"path{_parse_bucket_id(segment)}": segment for segment in contents.segments
    }
    partitions = " ".join(
        f"PARTITION ({_BUCKET} = {_parse_bucket_id(path)}) LOCATION :{name}"
        for name, path in paths.items()
    )
    with _temporary_bucketed_table(
        spark,
        contents.segments[0].rpartition("/")[0],
        contents.schema,
        key,
        contents.buckets,
    ) as name:
        spark.sql(f"ALTER TABLE {name} ADD {partitions}", paths)
        # Alias columns to drop the table qualifier: a union loses bucketing if its inputs' qualifiers differ.
        yield spark.table(name).select(
            *[F.col(column).alias(column) for column in contents.schema.names]
        )


@contextmanager
def _temporary_bucketed_table(
    spark: SparkSession, folder: str, schema: StructType, key: str, buckets: int
) -> Iterator[str]:
    """Register an external table, since bucketing requires a catalog entry. Dropping it on exit keeps the files."""
    name = f"courselake_{uuid4().hex}"
    spark.sql(
        f"CREATE TABLE {name} ({schema.toDDL()}, {_BUCKET} INT) USING parquet PARTITIONED BY ({_BUCKET})"
        f" CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS LOCATION :folder",
        {"folder": folder},
    )
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE {name}")


def _bucket_id(key: str, buckets: int) -> Column:
    """Compute the same bucket ID that Spark assigns to a key."""
    return F.pmod(F.hash(key), F.lit(buckets))


def _parse_bucket_id(segment: str) -> int:
    return int(segment.rpartition("=")[2])
