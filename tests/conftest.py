from __future__ import annotations

import os
import sys
from functools import partial
from pathlib import Path

import pytest

from courselake.session import build_session
from tests.messy import generate_messy_tables
from tests.support import write_catalogue


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("spark-warehouse")),
            # Without its native library, Hadoop spawns processes for each local file; these settings cut the overhead.
            "spark.driver.extraJavaOptions": "-Djdk.lang.Process.launchMechanism=VFORK"
            * (sys.platform == "linux"),
            "spark.sql.streaming.checkpointFileManagerClass": (
                "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
            ),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a realistic catalogue of about 700 courses."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    """Return the path to a small catalogue with many blank keys, ties and malformed values."""
    return write_catalogue(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_catalogue(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def catalogue(tmp_path):
    """Return a function that writes a catalogue and returns its path. Tables not passed by name are written empty."""
    return partial(write_catalogue, tmp_path / "in")


@pytest.fixture
def warehouse_dir(tmp_path) -> str:
    return str(tmp_path / "warehouse")


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def set_conf(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def many_partitions(configure):
    """Disable automatic broadcast joins and partition coalescing to mimic query plans for large data."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
