from __future__ import annotations
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from courselake.sources.files import HadoopPath
from courselake.sources.scratch import (
    CHECKPOINT_SETTING,
    scratch_space,
    shared_folder,
    stored,
)
from tests.support import rows_of


def create_failing_df(spark):
    """Return a DataFrame whose write fails after some tasks have finished."""
    return spark.range(0, 8, 1, 4).select(
        F.when(F.col("id") == 7, F.raise_error("lost"))
        .otherwise(F.col("id"))
        .alias("id")
    )


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    path = HadoopPath(spark, str(tmp_path / "a b" / "note.json"))
    path.create_text("première")
    with pytest.raises(FileExistsError):
        path.create_text("second")
    assert path.read_text() == "première"


def session_stub(master, checkpoint_dir):
    recorded_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=recorded_dirs.append,
    )
    return (
        SimpleNamespace(
            sparkContext=context, conf={CHECKPOINT_SETTING: checkpoint_dir}
        ),
        recorded_dirs,
    )


def test_shared_folder_uses_configured_checkpoint_directory():
    session, recorded_dirs = session_stub("yarn", "hdfs:///scratch")
    assert shared_folder(session) == "hdfs:///scratch" and recorded_dirs == [
        "hdfs:///scratch"
    ]


def test_scratch_space_handles_glob_characters_in_path(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "courselake.sources.scratch.shared_folder", lambda _: str(tmp_path / "run[1]")
    )
    with scratch_space(spark) as materialize:
        materialized_df = stored(materialize(spark.range(2)))
    assert rows_of(materialized_df) == [(0,), (1,)]


def test_shared_folder_falls_back_to_temp_directory_only_in_local_mode():
    session, recorded_dirs = session_stub("local[2]", None)
    assert [shared_folder(session)] == recorded_dirs
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        shared_folder(session_stub("yarn", None)[0])
