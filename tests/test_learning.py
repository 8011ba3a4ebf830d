from __future__ import annotations

import hashlib
import math
import random
from collections import Counter

import pytest
from courselake.learning.forecast import forecast_runs
from courselake.learning.substitutes import substitute_trainer_suggestions
from courselake.schemas import AREA, REF, TRAINER
from tests.support import create_df, rows_of, write_catalogue


def held_out(*keys: str) -> bool:
    return hashlib.md5("|".join(keys).encode()).hexdigest()[0] in "012"


def forecasts(spark, run_counts: list[tuple]) -> dict[tuple, float]:
    forecast_df = forecast_runs(
        create_df(spark, f"{AREA} string, step int, runs long", run_counts), 2
    )
    return {
        row[:2]: row[2] for row in rows_of(forecast_df, AREA, "step", "forecast_runs")
    }


def test_forecast_extrapolates_steady_growth_and_ignores_future_data(spark):
    history = [
        ("growing", step, round(1e6 * 1.5 ** (step / 12))) for step in range(-48, 0)
    ] + [("gone", -36, 5)]
    predictions = forecasts(spark, [*history, ("growing", 0, 1), ("new", 1, 10**9)])
    assert predictions == pytest.approx(forecasts(spark, history))
    assert (
        0 < predictions.pop(("gone", 0)) < 5 and 0 <= predictions.pop(("gone", 1)) < 5
    )
    assert predictions == pytest.approx(
        {("growing", 0): 1e6, ("growing", 1): 1e6 * 1.5 ** (1 / 12)}, rel=1e-5
    )


def test_backtest_preserves_seasonal_spikes(spark):
    history = [
        ("exams", step, 1000 if step % 12 == 0 else 10 + step % 12 * 7 % 30)
        for step in range(-36, 0)
    ]
    predictions = forecasts(spark, [*history, ("exams", -24_000, 1)])
    assert predictions == pytest.approx(
        {("exams", 0): 1000, ("exams", 1): 17}, rel=1e-3
    )


def test_course_gets_fewer_substitutes_only_when_candidates_are_exhausted(
    spark, tmp_path
):
    all_ids = [f"t-{index}" for index in range(40)]
    trainer_ids = [
        trainer
        for trainer in all_ids
        if not held_out(trainer, "mass") and not held_out(trainer, "own")
    ]
    pairs = [(trainer, "mass") for trainer in trainer_ids[2:]] + [
        (trainer, "own") for trainer in trainer_ids[:2]
    ]
    data_dir = write_catalogue(
        tmp_path,
        trainers=[{TRAINER: trainer, REF: course} for trainer, course in pairs],
    )
    assert Counter(rows_of(substitute_trainer_suggestions(spark, data_dir), REF)) == {
        ("mass",): 2,
        ("own",): 5,
    }
