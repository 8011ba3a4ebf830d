"""Corpus table readers and column helpers shared by all operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courselake.sources.files import literal


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(literal(f"{data_dir}/documents.parquet"))


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table: ``vec_id`` and ``embedding``."""
    return spark.read.parquet(literal(f"{data_dir}/embeddings.parquet"))


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the conversations table, with one row per turn: ``conv_id``, ``turn``, ``role`` and ``text``."""
    return spark.read.parquet(literal(f"{data_dir}/conversations.parquet"))


def sanitise_text(text: Column | str = "text") -> Column:
    """Replace NULL with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it at each use in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def nest_columns(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with the working columns."""
    return df.select(
        F.struct("*").alias("row"),
        *[column.alias(name) for name, column in working_cols.items()],
    )


def unnest_columns(df: DataFrame, *result_cols: str) -> DataFrame:
    """Restore the columns nested by ``nest_columns`` and append ``result_cols``, replacing any with the same name."""
    original_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(
        *[F.col("row")[name].alias(name) for name in original_cols], *result_cols
    )
