"""Readers for the catalogue tables and the courses, runs and trainers derived from them."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from copy import copy
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courselake.functions.readers import cast_raw_columns
from courselake.functions.text import is_non_empty
from courselake.operators.bloom import bloom_join, bloom_semi_join
from courselake.operators.joins import MAX_BROADCAST_IDS, skew_join, union_all
from courselake.operators.latest import current_rows, get_latest_per_key
from courselake.schemas import (
    ADDRESSES,
    AREA,
    COURSE_DETAILS,
    COURSE_RUNS,
    COURSES,
    JOB_ROLES,
    MODE_OF_TRAININGS,
    PLACEHOLDER_TRAINER,
    REF,
    ROLE,
    RUN,
    ACCESSED_AT,
    TRAINER,
    TRAINER_NAME,
    TRAINERS,
    TRAINING_AREAS,
    Table,
)
from courselake.sources.buckets import read_bucketed, prune_buckets
from courselake.sources.files import HadoopPath, file_stream_reader, literal
from courselake.sources.ledger import FileDiscovery
from courselake.sources.scratch import stored
from courselake.sources.warehouse import Change, Contents, MissingTableError, Warehouse

# Maximum number of files per micro-batch when a stream processes a backlog.
FILES_PER_BATCH = 10_000


class SourceStream(NamedTuple):
    """A stream over ``tables``, with a function that extracts one table's new rows from a micro-batch."""

    stream: DataFrame
    tables: Sequence[Table]
    rows_of: Callable[[Table, DataFrame], DataFrame]
    # True if the stream contains the data rows, so ``rows_of`` can also be applied to the stream directly.
    carries_rows: bool


class Catalogue:
    """The input tables in ``data_dir``, either a directory of ``<table>.parquet`` entries or a warehouse.

    Warehouse reads use the snapshot taken when the catalogue was opened. Methods that accept column
    names read only the columns they need.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self._warehouse = Warehouse(spark, data_dir)
        self._published = self._warehouse.tables()
        self.root = self._warehouse.root
        self._given: dict[Table, DataFrame] = {}

    def exists(self, table: Table) -> bool:
        return (
            table.full_name in self._published
            or HadoopPath(self.spark, self._plain_path(table)).exists()
        )

    def contents(self, table: Table) -> Contents:
        if not self.exists(table):
            raise MissingTableError(f"{table.name} is missing in {self.root}")
        return self._published.get(table.full_name) or Contents(
            table.schema, (self._plain_path(table),)
        )

    def require_rows(self, table: Table) -> None:
        """Raise ``MissingTableError`` if the table is missing or empty."""
        if self.read(table).isEmpty():
            raise MissingTableError(f"{table.name} is empty in {self.root}")

    def read(self, table: Table) -> DataFrame:
        """Read a table with its declared schema, including historical and duplicate rows."""
        return (
            self._given[table]
            if table in self._given
            else self.contents(table).read(self.spark)
        )

    def with_rows(self, overrides: Mapping[Table, DataFrame]) -> Catalogue:
        """Return a copy of this catalogue with some tables overridden. Each override must be unique by key."""
        catalogue = copy(self)
        catalogue._given = {**self._given, **overrides}
        return catalogue

    @contextmanager
    def bucketed(self, tables: Iterable[Table]) -> Iterator[Catalogue]:
        """Yield a catalogue that exposes bucket metadata to Spark for those ``tables`` that are bucketed and compacted."""
        with ExitStack() as stack:
            yield self.with_rows(
                {
                    table: stack.enter_context(
                        read_bucketed(self.spark, contents, table.key[0])
                    )
                    for table in tables
                    if (contents := self.contents(table)).buckets
                    and contents.segments
                    and contents.compact
                }
            )

    def look_up(self, table: Table, keys_df: DataFrame) -> DataFrame:
        """Return the current rows that match ``keys_df``, using bucket pruning where possible."""
        if not set(keys_df.columns) <= set(table.key):
            return bloom_semi_join(self.current(table), keys_df)
        contents = self.contents(table)
        pruned = (
            prune_buckets(contents, keys_df, table.key[0])[0]
            if table.key[0] in keys_df.columns
            else contents
        )
        matched_df = bloom_semi_join(pruned.read(self.spark), keys_df)
        return matched_df if contents.compact else current_rows(matched_df, table)

    def deliveries(self, table: Table, *columns: str) -> DataFrame:
        """Return the row count (``copies``) and minimum position hash (``first``) per response ID and ``columns``.

        The extra columns are shuffled as grouping keys, so they should be narrow.
        """
        row_count = F.count("*").alias("copies")
        first_position = F.min("place").alias("first")
        return (
            self._placed(table)
            .groupBy("response_id", *columns)
            .agg(row_count, first_position)
        )

    def responses(
        self, table: Table, deliveries_df: DataFrame | None = None, how: str = "left"
    ) -> DataFrame:
        """Read a landing table, deduplicated by response ID.

        Duplicates are detected from the ID column and dropped by file position. Response bodies are not
        shuffled unless there are too many IDs to broadcast, and then only those that pass a Bloom filter.

        A custom ``deliveries_df`` may have extra columns. It must cover every duplicated response and may
        include others. If ``how`` is "inner", it lists only the responses to return, and bodies are read
        only from files that contain them.
        """
        if deliveries_df is None:
            deliveries_df = (
                self.deliveries(table).filter(F.col("copies") > 1).drop("copies")
            )
        df = self._placed(table)
        if how == "inner" and self.contents(table).segments:
            deliveries_df = stored(deliveries_df)
            df = _filter_by_file_paths(df, deliveries_df)
        joined_df = bloom_join(
            df,
            deliveries_df,
            "response_id",
            how,
            at_most=MAX_BROADCAST_IDS,
            known_bound=df.count(),
        )
        return joined_df.filter(F.col("place") == F.nvl("first", "place")).drop(
            "place", "first"
        )

    def stream(
        self, tables: Sequence[Table], files_per_batch: int = FILES_PER_BATCH
    ) -> SourceStream:
        """Stream new rows from the given tables with their declared schemas.

        Plain directories are streamed directly. Warehouse directories also contain failed and in-progress
        writes, so the stream follows the commit log instead and reads only committed segments.
        """

        def build_table_stream(table: Table) -> DataFrame:
            if table.full_name in self._published:
                return self._warehouse.stream_arrivals(files_per_batch).filter(
                    F.col("table") == table.full_name
                )
            reader = file_stream_reader(
                self.spark, self.contents(table).schema, files_per_batch
            )
            # A glob can match a single file or a directory, whereas a plain stream path must be a directory.
            df = reader.parquet(
                f"{literal(self.root)}/{{{table.name}}}.parquet",
                recursiveFileLookup=True,
            )
            return df.withColumn("table", F.lit(table.full_name))

        def get_new_rows(table: Table, batch_df: DataFrame) -> DataFrame:
            table_df = batch_df.filter(F.col("table") == table.full_name)
            if table.full_name not in self._published:
                return table_df.select(*table.columns)
            segments = tuple(
                row.segment for row in table_df.select("segment").collect()
            )
            # If a segment was compacted and vacuumed, fall back to the current table, which contains its rows.
            if not all(
                HadoopPath(self.spark, segment).exists() for segment in segments
            ):
                segments = self._warehouse.contents(table.full_name).segments
            return Contents(table.schema, segments).read(batch_df.sparkSession)

        has_data_rows = not any(table.full_name in self._published for table in tables)
        return SourceStream(
            union_all(map(build_table_stream, tables)),
            tables,
            get_new_rows,
            has_data_rows,
        )

    def seed(self, warehouse: Warehouse, tables: Iterable[Table]) -> list[Table]:
        """Register the files that ``warehouse`` has not yet ingested and return the tables that changed.

        Files are referenced rather than copied. The ledger tracks each file, so source logs can keep growing
        and it is safe if another job created the table first. A table missing from both sides is created empty.
        """
        tables = list(tables)
        existing_tables = warehouse.tables()
        changes = {}
        source_tables = (
            filter(self.exists, tables) if self.root != warehouse.root else ()
        )
        logs = {table.full_name: self.contents(table) for table in source_tables}
        discovery = FileDiscovery(warehouse, logs)
        for table in tables:
            name = table.full_name
            change = (
                discovery.adoption(name)
                if name in logs
                else Change(name, Contents(table.schema))
            )
            if (
                change.added.segments
                or change.superseded
                or name not in existing_tables
            ):
                changes[table] = change
        if changes:
            discovery.commit(changes.values(), logs)
        return list(changes)

    def share(self, warehouse: Warehouse, table: Table) -> None:
        """Point ``warehouse`` at this catalogue's files for an externally managed table."""
        previous = warehouse.tables().get(table.full_name, Contents(table.schema))
        if self.exists(table) and self.contents(table) != previous:
            warehouse.commit(
                [Change(table.full_name, self.contents(table), previous.segments)]
            )

    def current(self, table: Table, *columns: str) -> DataFrame:
        """Return the latest row per key as raw strings, including blank keys. Defaults to all columns."""
        df = self.read(table)
        columns = columns or table.columns
        is_compact = table in self._given or self.contents(table).compact
        return df.select(*columns) if is_compact else current_rows(df, table, columns)

    def courses(self, *columns: str) -> DataFrame:
        """Return one typed row per non-blank course reference, with the given listing columns."""
        return cast_raw_columns(
            self.current(COURSES, REF, *columns).filter(is_non_empty(REF))
        )

    def details(self, *columns: str) -> DataFrame:
        """Return one typed detail row per non-blank course reference, with the given columns."""
        return cast_raw_columns(
            self.current(COURSE_DETAILS, REF, *columns).filter(is_non_empty(REF))
        )

    def runs(self, *columns: str) -> DataFrame:
        """Return one typed row per non-blank run ID, with the given columns."""
        return cast_raw_columns(
            self.current(COURSE_RUNS, RUN, *columns).filter(is_non_empty(RUN))
        )

    def areas(self, *columns: str) -> DataFrame:
        """Return the latest training area per course reference. Ties go to the lexicographically smallest ID."""
        areas_df = self.read(TRAINING_AREAS).select(REF, AREA, *columns, ACCESSED_AT)
        return get_latest_per_key(areas_df, [REF]).drop(ACCESSED_AT)

    def modes(self) -> DataFrame:
        """Return the latest training mode per course reference. Ties go to the smallest value."""
        return get_latest_per_key(self.read(MODE_OF_TRAININGS), [REF]).drop(ACCESSED_AT)

    def roles(self) -> DataFrame:
        """Return distinct (course reference, job role) pairs across all history, where neither is blank."""
        return (
            self.read(JOB_ROLES)
            .filter(is_non_empty(REF) & is_non_empty(ROLE))
            .select(REF, ROLE)
            .distinct()
        )

    def people(self) -> DataFrame:
        """Return current and historical trainer rows, excluding blank UUIDs and placeholder trainers."""
        is_placeholder = F.col(TRAINER_NAME).eqNullSafe(PLACEHOLDER_TRAINER)
        return self.read(TRAINERS).filter(is_non_empty(TRAINER) & ~is_placeholder)

    def teaching(self, key_column: str) -> DataFrame:
        """Return distinct (trainer, ``key_column``) pairs across all history. ``key_column`` is ``RUN`` or ``REF``."""
        return (
            self.people()
            .filter(is_non_empty(key_column))
            .select(TRAINER, key_column)
            .distinct()
        )

    def addresses(self) -> DataFrame:
        """Return geocoded postal codes, including duplicates, with the misspelled column coalesced into ``latitude``."""
        return (
            self.read(ADDRESSES)
            .withColumn("latitude", F.coalesce("latitude", "latitutde"))
            .drop("latitutde")
        )

    def positions(self) -> DataFrame:
        """Return the smallest valid (latitude, longitude) pair per postal code."""
        has_valid_coordinates = F.col("latitude").between(-90, 90) & F.col(
            "longitude"
        ).between(-180, 180)
        return (
            self.addresses()
            .filter(is_non_empty("postal_code") & has_valid_coordinates)
            .groupBy("postal_code")
            .agg(F.min(F.struct("latitude", "longitude")).alias("position"))
            .select("postal_code", "position.*")
        )

    def _placed(self, table: Table) -> DataFrame:
        hash_columns = (
            ("_metadata.file_path", "_metadata.row_index")
            if self.contents(table).segments
            else table.key
        )
        return self.read(table).withColumn("place", F.xxhash64(*hash_columns))

    def _plain_path(self, table: Table) -> str:
        return f"{self.root}/{table.name}.parquet"


def _filter_by_file_paths(df: DataFrame, deliveries_df: DataFrame) -> DataFrame:
    """Filter to the files containing the given deliveries. Spark prunes the other files without opening them."""
    path = F.col("_metadata.file_path")
    matched_df = skew_join(
        df.select(F.col("place").alias("first"), path), deliveries_df, "first", "semi"
    )
    return df.filter(
        path.isin(
            [
                row.file_path
                for row in matched_df.select("file_path").distinct().collect()
            ]
        )
    )
