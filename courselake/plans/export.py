"""Export the five models as JSON Lines with a data dictionary, excluding trainer PII.

A release is a folder with one subfolder per model, ``data_dictionary`` and ``column_types.json``.
It becomes the current release only after all of these have been written and read back.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from datetime import date
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courselake.operators.joins import union_all
from courselake.operators.latest import upsert_by_key_range
from courselake.parallel import map_concurrently
from courselake.plans.updates import SHARED_LOGS, get_model_builders
from courselake.schemas import ID_NUMBER, TRAINER_NAME, Table
from courselake.sources.catalogue import Catalogue
from courselake.sources.files import HadoopPath, literal
from courselake.sources.scratch import Store, scratch_space
from courselake.sources.warehouse import Warehouse

# Progress marker that stores the path of the warehouse's current release.
CURRENT_RELEASE = "release"
PII_COLUMNS = {"trainers": (ID_NUMBER, TRAINER_NAME, "emails", "experiences")}

_TYPES_FILE = "column_types.json"


def profile_columns(df: DataFrame) -> DataFrame:
    """Return the row count, NULL count, distinct count and total length of each column.

    Distinct counts are omitted for doubles, and lengths apply only to strings and arrays. The columns are
    unpivoted and counted by value, which takes one scan and one shuffle for any number of columns.
    """

    def build_cell_struct(name: str, data_type: str) -> Column:
        is_array = data_type.startswith("array")
        length = (
            F.array_size(name)
            if is_array
            else F.length(name) if data_type == "string" else F.lit(None)
        )
        value = F.to_json(name) if is_array else F.col(name).cast("string")
        return F.struct(
            F.lit(name).alias("column_name"),
            value.alias("value"),
            length.cast("long").alias("length"),
        )

    unpivoted = df.select(
        F.inline(F.array(*[build_cell_struct(*column) for column in df.dtypes]))
    )
    column_names = df.sparkSession.tvf.explode(F.lit(df.columns)).toDF("column_name")
    value_counts = union_all(
        [
            unpivoted.groupBy(*unpivoted.columns).count(),
            column_names.withColumn("count", F.lit(0)),
        ]
    )
    is_double = F.col("column_name").isin(
        [name for name, data_type in df.dtypes if data_type == "double"]
    )
    return value_counts.groupBy("column_name").agg(
        F.sum("count").alias("count_rows"),
        F.sum(F.when(F.isnull("value"), F.col("count"))).alias("count_nulls"),
        F.when(~is_double, F.count("value")).alias("count_distinct"),
        F.sum(F.col("count") * F.col("length")).alias("total_length"),
    )


def write_release(
    spark: SparkSession, tables: Mapping[str, DataFrame], release_dir: str
) -> DataFrame:
    """Write the tables to a new folder and return a data dictionary built by reading the files back."""

    def write_table(name: str, df: DataFrame) -> None:
        df.write.json(f"{release_dir}/{name}", ignoreNullFields=False, encoding="UTF-8")

    map_concurrently(spark, lambda item: write_table(*item), tables.items())
    column_types = {name: dict(df.dtypes) for name, df in tables.items()}
    HadoopPath(spark, f"{release_dir}/{_TYPES_FILE}").create_text(
        json.dumps(column_types, indent=2)
    )
    data_dictionary = union_all(
        profile_columns(df).select(F.lit(name).alias("table_name"), "*")
        for name, df in read_release(spark, release_dir).items()
    )
    write_table("data_dictionary", data_dictionary)
    return spark.read.json(
        literal(f"{release_dir}/data_dictionary"), data_dictionary.schema
    )


def read_release(spark: SparkSession, release_dir: str) -> dict[str, DataFrame]:
    """Read a release's tables with their declared schemas, failing on malformed records."""
    column_types = json.loads(
        HadoopPath(spark, f"{release_dir}/{_TYPES_FILE}").read_text()
    )
    schemas = {
        name: ", ".join(map(" ".join, columns.items()))
        for name, columns in column_types.items()
    }
    return {
        name: spark.read.json(
            literal(f"{release_dir}/{name}"), schemas[name], mode="FAILFAST"
        )
        for name in schemas
    }


def _compact_catalogue(catalogue: Catalogue, materialise: Store) -> Catalogue:
    """Return the catalogue with its large logs deduplicated up front, so each model does not repeat the work."""

    def deduplicate(table: Table) -> DataFrame:
        return materialise(
            upsert_by_key_range(None, catalogue.read(table), table).select(
                *table.columns
            )
        )

    logs = {table: catalogue.contents(table) for table in SHARED_LOGS}
    large_tables = [
        table
        for table, log in logs.items()
        if not log.compact and log.is_large(catalogue.spark)
    ]
    return catalogue.with_rows(
        dict(
            zip(
                large_tables,
                map_concurrently(catalogue.spark, deduplicate, large_tables),
            )
        )
    )


def export_open_dataset(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    as_of: date | None = None,
) -> DataFrame:
    """Export the five models as one release of portable files and return its data dictionary.

    Trainer identity numbers, names, emails and biographies are dropped. If the export fails, the
    previous release remains current.
    """
    catalogue = Catalogue(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    builders = {
        table.removeprefix("model."): build
        for table, build in get_model_builders(as_of).items()
    }
    release_dir = f"{warehouse.root}/releases/{uuid4().hex}"
    with scratch_space(spark) as materialise:
        compacted = _compact_catalogue(catalogue, materialise)
        tables = {
            name: build(compacted).drop(*PII_COLUMNS.get(name, ()))
            for name, build in builders.items()
        }
        data_dictionary = write_release(spark, tables, release_dir)
    warehouse.commit([], {CURRENT_RELEASE: release_dir})
    return data_dictionary
