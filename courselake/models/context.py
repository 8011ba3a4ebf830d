"""Enrich run and trainer rows with course-level attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from courselake.operators.joins import skew_join
from courselake.schemas import REF


def with_course_context(
    df: DataFrame, providers_df: DataFrame, areas_df: DataFrame
) -> DataFrame:
    """Left join the provider and area columns on the course reference, leaving NULLs where unmatched.

    The two small tables are joined first, so the large table needs only one join and one split
    of its skewed course key.
    """
    return skew_join(df, areas_df.join(providers_df, REF, "full"), REF, "left")
