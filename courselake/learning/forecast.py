"""Forecast the number of course runs starting each month in each training area.

Areas have their own seasonality but share the catalogue's overall trend, and a single area's monthly
count is too noisy to use alone. Each forecast is therefore a recency-weighted average of the area's
counts around the same month in prior years, scaled by the growth rate across all areas. The seasonal
window width and yearly decay are selected by backtesting.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courselake.functions.dates import month_index
from courselake.functions.text import is_non_empty
from courselake.learning.evaluation import report_quality
from courselake.schemas import AREA, REF, RUN_START
from courselake.sources.catalogue import Catalogue
from courselake.sources.scratch import checkpoint
from courselake.sources.warehouse import Warehouse

DEFAULT_FIRST_MONTH = date(2025, 1, 1)

MONTHS_PER_YEAR = 12
# Backtest origins as month offsets from the first forecast month. Only months before that month are scored.
BACK_TEST_ORIGINS = (-3, -6, -9)
# Clip yearly growth between this factor and its inverse to avoid extrapolating a new catalogue's rapid growth.
MAX_GROWTH = 2.0
# Trend lookback in months. The catalogue size is assumed constant before this window.
_TREND_MONTHS = 10 * MONTHS_PER_YEAR


class SmoothingParams(NamedTuple):
    """Weighting of past months. Weight falls with seasonal distance and is negligible from ``reach`` months away.

    The weight is also multiplied by ``decay`` for each year of age.
    """

    reach: int
    decay: float


# The first entry is the default when the history is too short to backtest.
SMOOTHING_GRID = [
    SmoothingParams(*params) for params in product((2, 1, 3, 4, 6), (0.6, 0.3, 0.9))
]


def count_monthly_runs(
    runs_df: DataFrame, areas_df: DataFrame, first_month: date
) -> DataFrame:
    """Count ``runs`` by area and start month, where ``step`` is the month offset from ``first_month``."""
    step = month_index(RUN_START) - month_index(F.lit(first_month))
    return (
        runs_df.groupBy(REF, step.alias("step"))
        .count()
        .join(areas_df.filter(is_non_empty(AREA)), REF)
        .groupBy(AREA, "step")
        .agg(F.sum("count").alias("runs"))
        .dropna()
    )


def forecast_runs(counts_df: DataFrame, horizon: int) -> DataFrame:
    """Forecast steps 0 to ``horizon`` - 1 for each area with history, using only the negative steps.

    The result includes ``forecast_runs``, ``actual_runs`` and ``runs_year_before``.
    """
    history_df = counts_df.filter(F.col("step") < 0)
    totals = dict(history_df.groupBy("step").sum("runs").collect())
    backtest_df = _compute_forecasts(
        history_df, totals, horizon, BACK_TEST_ORIGINS, SMOOTHING_GRID
    ).filter(F.col("step") < 0)
    abs_error = F.round(F.sum(F.abs(F.col("actual_runs") - F.col("forecast_runs"))), 6)
    errors = {
        SmoothingParams(*row[:-1]): row[-1]
        for row in backtest_df.groupBy(*SmoothingParams._fields)
        .agg(abs_error)
        .collect()
    }
    return _compute_forecasts(
        counts_df,
        totals,
        horizon,
        [0],
        [min(SMOOTHING_GRID, key=lambda params: errors.get(params, 0))],
    )


def _compute_forecasts(
    counts_df: DataFrame,
    totals: dict[int, int],
    horizon: int,
    origins: Sequence[int],
    param_grid: Sequence[SmoothingParams],
) -> DataFrame:
    """Forecast ``horizon`` months for each origin and parameter set, using only data before that origin."""
    step = F.col("step")
    past_step = F.col("past")
    origin = F.col("origin")
    param_structs = [
        f"({origin_step}, {reach}, {decay}D, {_estimate_yearly_growth(totals, origin_step, decay)}D)"
        for origin_step, (reach, decay) in product(origins, param_grid)
    ]
    param_columns = F.inline(F.expr(f"array({', '.join(param_structs)})")).alias(
        "origin", *SmoothingParams._fields, "growth"
    )

    def get_run_count(month: Column) -> Column:
        return F.zeroifnull(F.try_element_at("by_step", month))

    seasonal_distance = F.least(
        F.pmod(step - past_step, F.lit(MONTHS_PER_YEAR)),
        F.pmod(past_step - step, F.lit(MONTHS_PER_YEAR)),
    )
    # Minimum weights provide a fallback to off-season and older months when no better history exists.
    seasonal_weight = F.greatest(F.col("reach") - seasonal_distance, F.lit(1e-6))
    weight = seasonal_weight * F.greatest(
        F.pow("decay", (origin - past_step) / MONTHS_PER_YEAR), F.lit(1e-12)
    )
    trend_factor = F.pow(
        "growth", F.greatest(past_step - step, F.lit(-_TREND_MONTHS)) / MONTHS_PER_YEAR
    )
    return (
        counts_df.groupBy(AREA)
        .agg(
            F.min(step).alias("first"),
            F.map_from_entries(F.collect_list(F.struct(step, "runs"))).alias("by_step"),
        )
        .select("*", param_columns)
        .filter(F.col("first") < origin)
        .withColumn("step", F.explode(F.sequence(origin, origin + horizon - 1)))
        .withColumn(
            "past",
            F.explode(
                F.expr(
                    f"array({', '.join(map(str, _get_recorded_months(totals) or [-1]))})"
                )
            ),
        )
        .filter(past_step < origin)
        .withColumns(
            {
                "actual_runs": get_run_count(step),
                "runs_year_before": get_run_count(step - MONTHS_PER_YEAR),
            }
        )
        .groupBy(
            AREA,
            step,
            origin,
            *SmoothingParams._fields,
            "actual_runs",
            "runs_year_before",
        )
        .agg(
            (
                F.sum(weight * get_run_count(past_step)) / F.sum(weight * trend_factor)
            ).alias("forecast_runs")
        )
    )


def _get_recorded_months(totals: dict[int, int]) -> list[int]:
    """Return all months since the first run. Years with no runs are excluded as missing data, not counted as zero."""
    years = {step // MONTHS_PER_YEAR for step in totals}
    return [
        step
        for step in range(min(totals, default=0), 0)
        if step // MONTHS_PER_YEAR in years
    ]


def _estimate_yearly_growth(totals: dict[int, int], origin: int, decay: float) -> float:
    """Estimate year-over-year growth from months before the origin that have runs in both years."""
    weights = {
        step: decay ** ((origin - step) / MONTHS_PER_YEAR)
        for step in totals
        if step < origin and step - MONTHS_PER_YEAR in totals
    }
    current_total, prior_total = (
        math.fsum(weight * totals[step - lag] for step, weight in weights.items())
        for lag in (0, MONTHS_PER_YEAR)
    )
    return (
        min(max(current_total / prior_total, 1 / MAX_GROWTH), MAX_GROWTH)
        if prior_total
        else 1.0
    )


def run_supply_forecast(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    first_month: date = DEFAULT_FIRST_MONTH,
    months: int = 6,
) -> DataFrame:
    """Forecast monthly runs per area and evaluate against a seasonal naive (prior-year) baseline.

    Return one row per area and month, starting at ``first_month``, with actual and forecast counts.
    """
    if months < 1:
        raise ValueError("months must be at least 1")
    catalogue = Catalogue(spark, data_dir)
    counts_df = checkpoint(
        count_monthly_runs(
            catalogue.runs(REF, RUN_START), catalogue.areas(), first_month
        )
    )
    forecast_df = forecast_runs(counts_df, months)
    report_quality(
        Warehouse(spark, warehouse_dir),
        "run_supply",
        "sum_of_absolute_errors",
        forecast_df,
        model=F.sum(F.abs(F.col("actual_runs") - F.col("forecast_runs"))),
        baseline=F.sum(F.abs(F.col("actual_runs") - F.col("runs_year_before"))),
    )
    month_start = F.add_months(F.lit(first_month.replace(day=1)), "step")
    return forecast_df.select(
        AREA, month_start.alias("month_start"), "actual_runs", "forecast_runs"
    )
