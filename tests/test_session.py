"""Tests for the shared checkpoint folder and concurrent job execution."""

import pytest

from strongroom.session import materialize, run_concurrently, get_shared_folder


def test_materialize_writes_to_configured_checkpoint_folder(spark):
    folder = spark.conf.get("spark.checkpoint.dir")
    assert get_shared_folder(spark) == folder
    assert all(folder in file for file in materialize(spark.range(3)).inputFiles())


def test_cluster_without_shared_folder_raises(spark, monkeypatch):
    monkeypatch.setattr("strongroom.session.SHARED_FOLDER_SETTING", "never.set")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        get_shared_folder(spark)


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, lambda n: spark.range(n).count(), [3, 1, 2]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda n: 1 / n, [1, 0, 2], threads=2)
