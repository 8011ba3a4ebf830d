"""Data sources and sinks: endpoints, table directories and the warehouse."""
