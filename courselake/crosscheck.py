"""Independent DuckDB SQL reference queries for cross-checking job results.

A job ``package.module.name`` may have a reference query in ``package/sql/name.sql``. The query favours
simplicity over scalability, and the tests compare its result with the job's. Queries expect the input
tables to be registered as views of the same name and may use the shared views and macros listed here.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import cache
from importlib.resources import files
from importlib.resources.abc import Traversable

from courselake.schemas import RAW_TABLES, ACCESSED_AT

# Shared SQL definition files as (package, name) pairs. A view may depend on earlier views.
MACROS = ("functions", "value_readers")
VIEWS = (
    ("sources", "catalogue_entities"),
    ("normalise", "parsed_rows"),
    ("models", "model_parts"),
    ("plans", "load_effects"),
)


def get_expected_sql(job: Callable) -> str | None:
    """Return a job's self-contained reference query, or None if it has no SQL equivalent."""
    package = job.__module__.removeprefix("courselake.").partition(".")[0]
    return (
        load_sql(package, job.__name__)
        if _get_sql_path(package, job.__name__).is_file()
        else None
    )


def load_sql(package: str, query_name: str) -> str:
    """Load a query, prepend the shared views it depends on as CTEs, and expand the shared macros."""
    query = _read_sql_file(package, query_name)
    ctes: list[str] = []
    for name, body in reversed(_load_views().items()):
        if re.search(rf"\b{name}\b", "\n".join([query, *ctes])):
            ctes.insert(0, f"{name} AS ({body}\n)")
    statement = (
        "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{query})" if ctes else query
    )
    for name, parameter, body in reversed(_load_macros()):
        statement = re.sub(
            rf"\b{name}\(([^()]*)\)", _make_macro_expander(body, parameter), statement
        )
    return statement


def _make_macro_expander(body: str, parameter: str) -> Callable[[re.Match], str]:
    return (
        lambda match: "("
        + f"({match[1]})".join(re.split(rf"\b{parameter}\b", body))
        + ")"
    )


@cache
def _load_views() -> dict[str, str]:
    views = {}
    for table in RAW_TABLES:
        order_by = ", ".join(
            [
                f"{ACCESSED_AT} DESC",
                *[f"{column} NULLS FIRST" for column in table.columns],
            ]
        )
        for prefix, key_columns in (
            ("current", table.key),
            ("snapshot", (*table.key, ACCESSED_AT)),
        ):
            is_first_row = f"row_number() OVER (PARTITION BY {', '.join(key_columns)} ORDER BY {order_by}) = 1"
            views[f"{prefix}_{table.name}"] = (
                f"SELECT * FROM {table.name} QUALIFY {is_first_row}"
            )
    for sql_file in VIEWS:
        views.update(
            re.findall(
                r"CREATE VIEW (\w+) AS(.*?);\n", _read_sql_file(*sql_file), re.DOTALL
            )
        )
    return views


@cache
def _load_macros() -> list[tuple[str, str, str]]:
    return re.findall(
        r"CREATE MACRO (\w+)\((\w+)\) AS(.*?);\n", _read_sql_file(*MACROS), re.DOTALL
    )


def _get_sql_path(package: str, name: str) -> Traversable:
    return files("courselake") / package / "sql" / f"{name}.sql"


def _read_sql_file(package: str, name: str) -> str:
    return _get_sql_path(package, name).read_text(encoding="utf-8")
