"""Running vectorised Python inside Spark tasks, a bounded amount of data at a time."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from typing import Generic, TypeVar
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from courselake.operators.joins import spread
from courselake.sources.files import HadoopPath
from courselake.sources.scratch import unique_scratch_path

Model = TypeVar("Model")
Columns = Sequence[np.ndarray | pa.Array]

# Text is worked on in slices of about this size. The arrays made from one take some 15 times as much.
SLICE_BYTES = 1_500_000
# A batch is held several times outside the heap on its way to Python, so Spark's default is too large for texts.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_ship_lock = threading.Lock()
_shipped_app_ids: set[str] = set()
_worker_model_cache: dict[str, object] = {}


def prepare_session(spark: SparkSession) -> None:
    """Send this library to the executors, and keep Arrow batches small unless the session says otherwise."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, SLICE_BYTES * 9 // 10)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, whether or not it is installed there."""
    context = spark.sparkContext
    package = Path(__file__).parent.parent
    with _ship_lock:
        # A library that runs from an archive came with ``--py-files`` and is there already.
        if context.applicationId in _shipped_app_ids or not package.is_dir():
            return
        content = io.BytesIO()
        with zipfile.ZipFile(content, "w") as archive:
            for module in package.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package.parent).as_posix(), module.read_bytes()
                )
        target = HadoopPath(
            spark, f"{unique_scratch_path(spark, 'library')}/{package.name}-tasks.zip"
        )
        target.create(content.getvalue())
        context.addPyFile(target.uri())
        _shipped_app_ids.add(context.applicationId)


class WorkerModel(Generic[Model]):
    """A model that each Python worker builds once from a broadcast definition, and keeps from task to task.

    A worker holds one model at a time, so a chain of jobs does not pile them up.
    """

    def __init__(
        self, spark: SparkSession, build: Callable[..., Model], definition: object
    ):
        self._name = uuid4().hex
        self._build = build
        self._definition = spark.sparkContext.broadcast(definition)

    def get(self) -> Model:
        if self._name not in _worker_model_cache:
            _worker_model_cache.clear()
            _worker_model_cache[self._name] = self._build(self._definition.value)
        return _worker_model_cache[self._name]


def slices(values: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Cut texts or lists, none of them NULL, into runs of about ``size`` bytes or elements. No value is cut.

    Structs are measured by their first field.
    """
    measured = values.field(0) if pa.types.is_struct(values.type) else values
    lengths = (
        pc.list_value_length(measured)
        if pa.types.is_list(measured.type)
        else pc.binary_length(measured)
    )
    starts = np.flatnonzero(
        np.diff(np.cumsum(lengths.to_numpy()) // size, prepend=-1)
    ).tolist()
    for start, end in zip(starts, [*starts[1:], len(values)]):
        yield values[start:end]
        # Arrow's allocator would otherwise sit on its own peak while numpy's reaches another.
        pa.default_memory_pool().release_unused()


def sliced_udf(
    function: Callable[[pa.Array], pa.Array], return_type: str, size: int = SLICE_BYTES
) -> Callable[[Column], Column]:
    """An Arrow UDF that hands ``function`` one of the ``slices`` of a column at a time."""
    prepare_session(SparkSession.active())

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(function, slices(batch, size))

    apply.__name__ = function.__name__
    return F.arrow_udf(apply, return_type)


def map_slices(
    rows: DataFrame, function: Callable[..., Iterable[Columns]], schema: str
) -> DataFrame:
    """Call ``function`` with the columns of one of the ``slices`` at a time; it yields the columns of ``schema``."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence[pa.Array]]:
        return (
            part.flatten()
            for batch in batches
            for part in slices(batch.to_struct_array())
        )

    return _map_parts(rows, parts, function, schema)


def map_sorted_groups(
    rows: DataFrame, function: Callable[..., Iterable[Columns]], schema: str
) -> DataFrame:
    """Like ``map_slices``, but rows with one integer in their first column meet in one call, with other such groups."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence[pa.Array]]:
        unfinished: list[pa.RecordBatch] = []
        for batch in batches:
            keys = batch.column(0).to_numpy()
            if last_group := int(np.searchsorted(keys, keys[-1])):
                yield pa.concat_batches([*unfinished, batch[:last_group]]).columns
                unfinished = []
            unfinished.append(batch[last_group:])
        if unfinished:
            yield pa.concat_batches(unfinished).columns

    key = rows.columns[0]
    return _map_parts(
        rows.repartition(key).sortWithinPartitions(key), parts, function, schema
    )


def _map_parts(
    rows: DataFrame,
    parts: Callable,
    function: Callable[..., Iterable[Columns]],
    schema: str,
) -> DataFrame:
    prepare_session(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches):
            yield from (
                pa.record_batch(list(columns), schema=arrow_schema)
                for columns in function(*part)
            )

    apply.__name__ = function.__name__
    return rows.mapInArrow(apply, schema)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.Table], Sequence[np.ndarray]],
    schema: str,
) -> DataFrame:
    """Call ``function`` on each group of bounded size; it returns the columns of ``schema``. Keys are integers.

    ``applyInArrow`` pays for a round trip to Python per group, which dominates when most groups
    have a few rows. Here many groups travel in one batch. The results are gathered into partitions
    of the usual size, or writing them would make a tiny file per task.
    """
    prepare_session(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def results(groups: list[pa.Table]) -> pa.RecordBatch:
        columns = [np.concatenate(parts) for parts in zip(*map(function, groups))]
        return pa.record_batch(columns, schema=arrow_schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unfinished: list[pa.RecordBatch] = []
        for batch in batches:
            table = pa.Table.from_batches([*unfinished, batch])
            changes = np.any([np.diff(table[key].to_numpy()) for key in keys], axis=0)
            starts = [0, *(np.flatnonzero(changes) + 1).tolist()]
            unfinished = table[starts[-1] :].to_batches()
            if len(starts) > 1:
                yield results(
                    [table[start:end] for start, end in zip(starts, starts[1:])]
                )
        if unfinished:
            yield results([pa.Table.from_batches(unfinished)])

    apply.__name__ = function.__name__
    return (
        spread(rows, *keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(apply, schema)
        .hint("rebalance")
    )
