"""Expose warehouse tables as SQL views."""

from __future__ import annotations

from courselake.schemas import RAW_TABLES
from courselake.sources.catalogue import Catalogue
from courselake.sources.warehouse import Warehouse
from courselake.streaming.live import read_consolidated


def register_views(warehouse: Warehouse) -> list[str]:
    """Register each ``namespace.table`` as the temporary view ``namespace_table`` and return the view names.

    Each view is a snapshot of the table's current state, excluding superseded and deleted rows.
    """
    catalogue = Catalogue(warehouse.spark, warehouse.root)
    raw_tables = {table.full_name: table for table in RAW_TABLES}
    tables_by_view = {table.replace(".", "_"): table for table in warehouse.tables()}
    for view, table in tables_by_view.items():
        df = (
            catalogue.current(raw_tables[table])
            if table in raw_tables
            else read_consolidated(warehouse, table)
        )
        df.createOrReplaceTempView(view)
    return list(tables_by_view)
