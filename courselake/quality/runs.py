"""Course run validation and quarantine of invalid rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courselake.functions.readers import read_date
from courselake.functions.text import is_non_empty, true_condition_names
from courselake.operators.joins import skew_join
from courselake.schemas import COURSE_RUNS, COURSES, REF, RUN, RUN_DATES
from courselake.sources.catalogue import Catalogue
from courselake.sources.scratch import persisted
from courselake.sources.warehouse import Warehouse

CLEAN_TABLE = "clean.course_runs"
QUARANTINE_TABLE = "quarantine.course_runs"


def with_rule_violations(runs: DataFrame, courses: DataFrame) -> DataFrame:
    """Add a ``reasons`` array of violated rules to raw runs. Date order rules skip unparseable dates."""
    course_keys = (
        courses.filter(is_non_empty(REF))
        .select(REF, F.lit(True).alias("known"))
        .distinct()
    )
    parsed_dates = {
        name: read_date(F.col(column))
        for name, column in zip(("starts", "ends", "opens", "closes"), RUN_DATES)
    }
    run_start, run_end, registration_start, registration_end = map(F.col, parsed_dates)
    rules = {
        "blank_run_id": ~is_non_empty(RUN),
        "unknown_course": F.col("known").isNull(),
        "unreadable_date": run_start.isNull()
        | run_end.isNull()
        | registration_start.isNull()
        | registration_end.isNull(),
        "ends_before_start": run_end < run_start,
        "registration_reversed": registration_end < registration_start,
        "registration_after_end": registration_end > run_end,
    }
    enriched_runs = skew_join(runs, course_keys, REF, "left").withColumns(parsed_dates)
    return enriched_runs.select(
        *runs.columns, true_condition_names(rules).alias("reasons")
    )


def run_quarantine(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Split current runs into clean and quarantine tables; return the quarantined runs with their violations.

    Both tables keep the raw values, and together they hold every current run row exactly once.
    """
    catalogue = Catalogue(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    is_valid = F.size("reasons") == 0
    with persisted(
        with_rule_violations(catalogue.current(COURSE_RUNS), catalogue.read(COURSES))
    ) as checked_runs:
        tables = {
            CLEAN_TABLE: checked_runs.filter(is_valid).drop("reasons"),
            QUARANTINE_TABLE: checked_runs.filter(~is_valid),
        }
        warehouse.commit(warehouse.stage_all(tables, replace=True))
    return warehouse.read(QUARANTINE_TABLE).select(RUN, REF, "reasons")
