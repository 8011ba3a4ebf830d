"""Result tables that are maintained incrementally from a stream and corrected for late-arriving rows.

A watermark would drop late rows, and Spark's complete output mode would rewrite the full result for
each micro-batch. Instead, each key's rows are held in Spark's state store. Results for the changed keys
are computed before and after the batch, and only the delta is written, as inserts (+1) and retractions
(-1). The cost of a batch is therefore independent of how many other keys the stream has seen.

Running totals, and the few hot keys with too many rows for the state store, are stored in a journal
table. Journal and result files are sorted by slot, a hash bucket of the key columns. Each batch filters
on its own slots, so Parquet statistics let the reader skip the row groups and pages of all other slots.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courselake.operators.joins import null_safe_semi_join, union_all
from courselake.schemas import Table
from courselake.sources.catalogue import Catalogue
from courselake.sources.scratch import Store, scratch_space
from courselake.sources.warehouse import Change, Warehouse, empty_frame
from courselake.streaming.runner import Reducer, extracted, run_stream
from courselake.streaming.state import select_part, with_history

SIGN = "_sign"
SLOT = "_slot"
SLOTS = 4096


def with_sign(df: DataFrame, sign: int) -> DataFrame:
    return df.withColumn(SIGN, F.lit(sign))


def consolidate_changes(df: DataFrame) -> DataFrame:
    """Net inserts against retractions, dropping rows whose signs sum to zero."""
    columns = [column for column in df.columns if column != SIGN]
    return (
        df.groupBy(*columns)
        .agg(F.sum(SIGN).cast("int").alias(SIGN))
        .filter(F.col(SIGN) != 0)
    )


def read_consolidated(warehouse: Warehouse, table: str) -> DataFrame:
    """Read any warehouse table, excluding retracted rows if it is a live table."""
    contents = warehouse.contents(table)
    df = contents.read(warehouse.spark)
    return (
        df if contents.compact or SIGN not in df.columns else consolidate_changes(df)
    ).drop(SIGN, SLOT)


def sort_by_slot(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Add the slot column and sort each partition by it, ready for writing."""
    return df.withColumn(SLOT, _slot(key_columns)).sortWithinPartitions(SLOT)


def look_up(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter ``df`` to the slots of ``keys_df``, then apply ``null_safe_semi_join``.

    ``df`` must have been written with ``sort_by_slot`` on the columns of ``keys_df``.
    """
    slots = ", ".join(
        str(slot)
        for (slot,) in keys_df.select(_slot(keys_df.columns)).distinct().collect()
    )
    return null_safe_semi_join(
        df.filter(f"{SLOT} IN ({slots or 'NULL'})").drop(SLOT), keys_df
    )


def _slot(key_columns: Sequence[str]) -> Column:
    return F.pmod(F.hash(*key_columns), F.lit(SLOTS))


@dataclass(frozen=True)
class LiveTable:
    """Definition of the incrementally maintained table ``live.<name>``.

    ``extract`` is a row-wise transform that selects the relevant data from ``sources``. ``summarise``
    reduces its output, or earlier summaries, to the state the result needs. ``derive`` computes the
    result rows for a set of ``keys`` from their complete summary.
    """

    name: str
    sources: Sequence[Table]
    keys: Sequence[str]
    extract: Callable[..., DataFrame]
    summarise: Reducer
    derive: Callable[[DataFrame], DataFrame]

    @property
    def table(self) -> str:
        return f"live.{self.name}"

    @property
    def journal(self) -> str:
        return f"state.{self.name}"

    def remember(self, stream_df: DataFrame) -> DataFrame:
        """Apply the stateful operator, whose output the other methods receive as ``batch_df``."""
        return with_history(stream_df, self.keys)

    def revisions(self, batch_df: DataFrame, warehouse: Warehouse) -> list[DataFrame]:
        """Return the inserts and retractions that can be computed from the micro-batch alone."""
        signs = {"after": 1, "before": -1}
        return [
            with_sign(self.derive(self.summarise(select_part(batch_df, part))), sign)
            for part, sign in signs.items()
        ]

    def journalled(self, batch_df: DataFrame) -> DataFrame:
        """Return the rows for keys whose summary is stored in the journal."""
        return select_part(batch_df, "overflow")

    def withdrawals(self, keys_df: DataFrame, warehouse: Warehouse) -> list[DataFrame]:
        """Return retractions for all existing result rows with the given keys."""
        if not warehouse.exists(self.table):
            return []
        return [
            look_up(warehouse.read(self.table), keys_df.select(*self.keys)).withColumn(
                SIGN, -F.col(SIGN)
            )
        ]

    def follow(
        self,
        catalogue: Catalogue,
        warehouse: Warehouse,
        files_per_batch: int,
        interval: str | None = None,
    ) -> DataFrame:
        """Update the table by streaming from the catalogue's source tables, and return its contents."""

        def stage_batch(batch_df: DataFrame) -> list[Change]:
            # Materialise the batch so Spark knows its size and can use adaptive query execution.
            with scratch_space(warehouse.spark) as materialise:
                return self._stage(materialise(batch_df), warehouse, materialise)

        reducers = {self.journal: self._journal_entry, self.table: self._table_entry}
        source = catalogue.stream(self.sources, files_per_batch)
        with extracted(self.name, source, self.extract, warehouse, interval) as (
            stream_df,
            upstream_query,
        ):
            stateful_df = self.remember(stream_df)
            run_stream(
                self.name,
                stateful_df,
                warehouse,
                stage_batch,
                reducers,
                interval,
                upstream_query,
            )
        if not warehouse.exists(self.table):
            return self.derive(
                self.summarise(
                    self.journalled(empty_frame(warehouse.spark, stateful_df.schema))
                )
            )
        return read_consolidated(warehouse, self.table)

    def _stage(
        self, batch_df: DataFrame, warehouse: Warehouse, materialise: Store
    ) -> list[Change]:
        changes = []
        delta_dfs = self.revisions(batch_df, warehouse)
        entries_df = self.journalled(batch_df)
        if not entries_df.isEmpty():
            changes.append(
                warehouse.stage(self.journal, self._journal_entry(entries_df))
            )
            staged_df = journal_df = warehouse.read_staged(changes[0])
            if warehouse.exists(self.journal):
                journal_df = warehouse.read(self.journal).unionByName(staged_df)
            summary_df = materialise(
                self.summarise(look_up(journal_df, staged_df.select(*self.keys)))
            )
            delta_dfs += [
                with_sign(self.derive(summary_df), 1),
                *self.withdrawals(staged_df, warehouse),
            ]
        if delta_dfs:
            changes.append(
                warehouse.stage(
                    self.table, self._table_entry(union_all(delta_dfs)), compact=True
                )
            )
        return changes

    def _journal_entry(self, df: DataFrame) -> DataFrame:
        return sort_by_slot(self.summarise(df.drop(SLOT)), self.keys)

    def _table_entry(self, df: DataFrame) -> DataFrame:
        return sort_by_slot(consolidate_changes(df.drop(SLOT)), self.keys)


class LiveAggregate(LiveTable):
    """A live table of sums over large groups. Each micro-batch appends only its partial sums to the journal."""

    def revisions(self, batch_df: DataFrame, warehouse: Warehouse) -> list[DataFrame]:
        return []
