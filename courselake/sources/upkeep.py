"""Compaction that keeps frequently appended tables from accumulating small segments."""

from __future__ import annotations

from collections.abc import Sequence

from courselake.parallel import map_concurrently
from courselake.sources.warehouse import Change, Contents, Warehouse

MERGE_FACTOR = 16


def compact_recent_segments(
    warehouse: Warehouse, tables: Sequence[str], commit_count: int
) -> None:
    """Run tiered compaction. Call after every commit that appends a segment to each table.

    Every 16th commit merges the last 16 segments, every 256th merges 16 of those results, and so on.
    After a million commits, a table has fewer than 80 segments and each row has been written up to
    five times. The data itself is unchanged.
    """

    def stage_compaction(table: str) -> Change:
        contents = warehouse.contents(table)
        recent = Contents(contents.schema, contents.segments[-MERGE_FACTOR:])
        return Change(
            table,
            warehouse.stage(table, recent.read(warehouse.spark)).added,
            recent.segments,
            True,
        )

    while commit_count and commit_count % MERGE_FACTOR == 0:
        warehouse.commit(
            map_concurrently(
                warehouse.spark, stage_compaction, filter(warehouse.exists, tables)
            )
        )
        commit_count //= MERGE_FACTOR
