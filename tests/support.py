"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import itertools
import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from courselake.schemas import ADDRESSES, INPUT_TABLES, ACCESSED_AT, Table

EPOCH = datetime(2025, 1, 1, tzinfo=timezone.utc)


def at(days: float = 0, seconds: float = 0) -> datetime:
    """Return a UTC timestamp offset from the start of 2025."""
    return EPOCH + timedelta(days=days, seconds=seconds)


def create_df(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def records(columns: Sequence[str], *rows: tuple) -> list[dict]:
    return [dict(zip(columns, row, strict=True)) for row in rows]


def arrow_table(table: Table, rows: Iterable[Mapping]) -> pa.Table:
    """Build an input table in Arrow. Omitted columns are NULL, except ``ACCESSED_AT``, which defaults to ``EPOCH``."""
    arrow = pa.Table.from_pylist(
        [{ACCESSED_AT: EPOCH, **row} for row in rows], to_arrow_schema(table.schema)
    )
    return arrow.drop_columns("latitude") if table is ADDRESSES else arrow


def add_parquet_file(folder: Path | str, table: Table, rows: Iterable[Mapping]) -> None:
    """Add one Parquet file to a table's directory."""
    directory = Path(folder) / f"{table.name}.parquet"
    directory.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table(table, rows),
        directory / f"part-{len(list(directory.iterdir())):04d}.parquet",
    )


def write_catalogue(folder: Path, **rows: Iterable[Mapping]) -> str:
    """Write all input tables, leaving unspecified tables empty."""
    for table in INPUT_TABLES:
        add_parquet_file(folder, table, rows.pop(table.name, ()))
    assert not rows, f"unknown tables: {list(rows)}"
    return str(folder)


def read_input_rows(data_dir: str, table: Table) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table.name}.parquet").to_pylist()


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def rows_of(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the result's rows as tuples in a deterministic order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    names = columns or table.column_names
    return sort_rows(tuple(row[name] for name in names) for row in table.to_pylist())


def physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


@contextmanager
def spark_work(spark: SparkSession) -> Iterator[Counter]:
    """Yield metrics populated on exit: the ``jobs`` count and the ``read``, ``shuffled`` and ``wrote`` row counts."""
    sc, metrics = spark.sparkContext, Counter()
    scheduler = sc._jsc.sc().dagScheduler()
    first_job_id = scheduler.numTotalJobs()
    yield metrics
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    jobs = [
        sc.statusTracker().getJobInfo(job_id)
        for job_id in range(first_job_id, scheduler.numTotalJobs())
    ]
    metrics["jobs"] = len(jobs)
    # Ignore stages missing from the status store; Spark evicts skipped stages first.
    stage_ids = filter(
        sc.statusTracker().getStageInfo,
        {stage_id for job in jobs for stage_id in job.stageIds},
    )
    for stage in map(sc._jsc.sc().statusStore().lastStageAttempt, stage_ids):
        metrics.update(
            read=stage.inputRecords(),
            shuffled=stage.shuffleWriteRecords(),
            wrote=stage.outputRecords(),
        )


def fail_on_call(
    monkeypatch, target: object, name: str, nth: int = 1, when: Callable | None = None
) -> None:
    """Patch a function to raise ``OSError`` on the ``nth`` call whose arguments satisfy ``when``."""
    original = getattr(target, name)
    call_counter = itertools.count(1)

    def inject_failure(*args, **kwargs):
        if (when is None or when(*args, **kwargs)) and next(call_counter) == nth:
            raise OSError(f"{name} was made to fail")
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, inject_failure)


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by their non-float values, nulls first, using floats only to break ties."""

    def to_sortable(value: object) -> tuple:
        if isinstance(value, dict):
            value = list(value.values())
        if isinstance(value, (list, tuple)):
            return (1, [to_sortable(item) for item in value])
        return (0,) if value is None or value != value else (1, value)

    def sort_key(row: tuple) -> tuple:
        non_float_values = [
            None if isinstance(value, float) else value for value in row
        ]
        return to_sortable(non_float_values), to_sortable(row)

    return sorted(rows, key=sort_key)


def assert_same_rows(actual: list[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, comparing floats within a tolerance."""

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
                left != left and right != right
            )
        return left == right

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that a DataFrame has the same column names, types and rows as a DuckDB query result."""
    actual = df.toArrow()
    expected = run_sql(data_dir, query)
    assert actual.column_names == expected.column_names
    assert [_normalize_type(field.type) for field in actual.schema] == [
        _normalize_type(field.type) for field in expected.schema
    ]
    assert_same_rows(rows_of(actual), rows_of(expected))


def _normalize_type(data_type: pa.DataType) -> object:
    if pa.types.is_list(data_type):
        return [_normalize_type(data_type.value_type)]
    if pa.types.is_struct(data_type):
        return {field.name: _normalize_type(field.type) for field in data_type}
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)
