"""Track which files of a growing source log a warehouse has ingested.

The ledger has one row per ingested file and target table. Files are identified by path, size and
modification time, so an overwritten file is ingested again. Ledger rows are committed atomically
with the change that ingests the files, so a crash cannot skip a file or ingest it twice.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courselake.sources.files import HadoopPath, literal
from courselake.sources.upkeep import compact_recent_segments
from courselake.sources.warehouse import Change, Contents, Warehouse

LEDGER = "state.adopted_files"

_LAST_RUN = "ledger.last_run"
_FILE_COLUMNS = ["file_path", "file_size", "file_modification_time"]


class FileDiscovery:
    """One run's listing of source logs, keyed by target table name. Files are listed once without being opened."""

    def __init__(self, warehouse: Warehouse, logs: Mapping[str, Contents]):
        self.run_number = warehouse.mark(_LAST_RUN, 0) + 1
        self._warehouse, self._logs = warehouse, logs
        # Table name -> file path -> whether the file is new.
        self._files: dict[str, dict[str, bool]] = {table: {} for table in logs}
        self._folder_columns: dict[str, set[str]] = {table: set() for table in logs}
        table_by_uri = {
            HadoopPath(warehouse.spark, path).uri(): table
            for table, log in logs.items()
            for path in log.segments
        }
        if not table_by_uri:
            return
        files_df = _list_files(warehouse.spark, table_by_uri)
        run_number = F.lit(self.run_number)
        if warehouse.exists(LEDGER):
            files_df = files_df.join(warehouse.read(LEDGER), _FILE_COLUMNS, "left")
            run_number = F.nvl("run_number", run_number)
        entries = files_df.select(
            *_FILE_COLUMNS, run_number.alias("run_number")
        ).toArrow()
        file_runs = zip(
            entries["file_path"].to_pylist(), entries["run_number"].to_pylist()
        )
        tables = [
            self._assign(path, run == self.run_number, table_by_uri)
            for path, run in file_runs
        ]
        self._entries = entries.add_column(
            0, "table_name", pa.array(tables, pa.string())
        )

    def adoption(self, table: str) -> Change:
        """Build the change that syncs a table with its source log, referencing new files rather than copying them.

        References to source files that have since been deleted or overwritten are dropped.
        """
        log, files = self._logs[table], self._files[table]
        table_segments = (
            self._warehouse.contents(table).segments
            if self._warehouse.exists(table)
            else ()
        )
        prefixes = tuple(f"{segment}/" for segment in log.segments)
        stale_paths = tuple(
            path
            for path in table_segments
            if f"{path}/".startswith(prefixes) and files.get(path, True)
        )
        return Change(table, self.new_rows(table), stale_paths)

    def new_rows(self, table: str) -> Contents:
        """Return a table's new source files, or a staged copy if some columns come from partition directories."""
        log = self._logs[table]
        paths = tuple(
            sorted(path for path, is_new in self._files[table].items() if is_new)
        )
        if not paths or not set(log.schema.names) & self._folder_columns[table]:
            return Contents(log.schema, paths)
        reader = self._warehouse.spark.read.schema(log.schema).option(
            "basePath", log.segments[0]
        )
        return self._warehouse.stage(
            table, reader.parquet(*map(literal, paths)).select(*log.schema.names)
        ).added

    def commit(self, changes: Iterable[Change], tables: Collection[str]) -> None:
        """Atomically commit the changes and record the new files of ``tables`` as ingested by this run."""
        ingested_tables = [
            table for table in tables if any(self._files[table].values())
        ]
        if ingested_tables:
            is_ingested = (pc.field("run_number") == self.run_number) & pc.field(
                "table_name"
            ).isin(ingested_tables)
            entries_df = self._warehouse.spark.createDataFrame(
                self._entries.filter(is_ingested).combine_chunks()
            )
            changes = [*changes, self._warehouse.stage(LEDGER, entries_df.coalesce(1))]
        self._warehouse.commit(changes, {_LAST_RUN: self.run_number})
        compact_recent_segments(self._warehouse, [LEDGER], self.run_number)

    def _assign(
        self, path: str, is_new: bool, table_by_uri: Mapping[str, str]
    ) -> str | None:
        """Register a file and return its table name. Like Spark's reader, ignore non-partition subdirectories."""
        segment = path
        while segment and segment not in table_by_uri:
            segment = segment.rpartition("/")[0]
        table = table_by_uri[segment]
        subdirs = path.removeprefix(segment).split("/")[1:-1]
        if not all("=" in subdir for subdir in subdirs):
            return None
        self._files[table][path] = is_new
        self._folder_columns[table].update(
            subdir.partition("=")[0] for subdir in subdirs
        )
        return table


def _list_files(spark: SparkSession, segments: Iterable[str]) -> DataFrame:
    """Return one metadata row per file. A Parquet scan would open every file and miss empty or corrupt ones."""
    files_df = spark.read.load(
        list(map(literal, segments)), "binaryFile", recursiveFileLookup=True
    )
    return files_df.selectExpr(
        "path AS file_path", "_metadata.file_size", "_metadata.file_modification_time"
    )
