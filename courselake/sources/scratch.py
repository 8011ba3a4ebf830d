"""Materialize intermediate results in ways that tolerate executor loss."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from courselake.sources.files import HadoopPath, literal, parquet_codec

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Takes a DataFrame and partition columns, writes the data and reads it back.
Store = Callable[..., DataFrame]

_temporary_store: ContextVar[Store | None] = ContextVar("temporary_store", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the shared directory configured by ``spark.checkpoint.dir`` or on the SparkContext.

    If none is set, use a temporary directory in local mode. Raise on a cluster, where a local
    directory would not be accessible to every executor.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
            )
        folder = tempfile.mkdtemp(prefix="courselake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def unique_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/courselake/{label}-{uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared directory, truncating its lineage."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize the DataFrame as Parquet in the shared directory and read it back.

    This costs slightly more than a checkpoint but gives Spark accurate size statistics, so a join can
    broadcast a small result and avoid shuffling the large side. The files are not cleaned up, so use
    this for data that a returned result depends on, and ``scratch_space`` for intermediate steps.
    """
    if store := _temporary_store.get():
        return store(rows, *partition_by)
    return _written(
        rows.sparkSession,
        rows,
        unique_scratch_path(rows.sparkSession, "rows"),
        partition_by,
    )


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like ``stored`` whose files are deleted on exit."""
    with HadoopPath(
        spark, f"{shared_folder(spark)}/courselake"
    ).temporary_folder() as folder:
        yield lambda rows, *partition_by: _written(
            spark, rows, f"{folder}/{uuid4().hex}", partition_by
        )


@contextmanager
def stored_temporarily(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the files this thread wrote with ``stored`` in the block. Use for blocks that write their output."""
    with scratch_space(spark) as store:
        token = _temporary_store.set(store)
        try:
            yield
        finally:
            _temporary_store.reset(token)


def _written(
    spark: SparkSession, rows: DataFrame, folder: str, partition_by: Sequence[str]
) -> DataFrame:
    rows.write.partitionBy(*partition_by).parquet(
        folder, compression=parquet_codec(spark)
    )
    return spark.read.schema(rows.schema).parquet(literal(folder))


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame for reuse across writes and unpersist it on exit. Lost blocks are recomputed."""
    rows = rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()
