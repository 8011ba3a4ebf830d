"""Job results do not depend on executor-local state."""

from __future__ import annotations

import pytest

from courselake.crosscheck import get_expected_sql
from courselake.plans.worklists import detail_refetch_worklist
from courselake.reports.networks import trainer_identity_clusters
from courselake.reports.pricing import fee_outliers
from tests.support import assert_matches_sql


def simulate_executor_loss(spark) -> None:
    """Discard all shuffle outputs and cached blocks, as Spark does when their executors are lost."""
    spark_env = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark.sparkContext._jsc.getPersistentRDDs().keySet()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    "job", [detail_refetch_worklist, fee_outliers, trainer_identity_clusters]
)
def test_result_with_truncated_lineage_survives_executor_loss(spark, messy_dir, job):
    result_df = job(spark, messy_dir)
    simulate_executor_loss(spark)
    assert_matches_sql(result_df, messy_dir, get_expected_sql(job))
