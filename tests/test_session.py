"""Scratch data is written to shared storage accessible to every executor."""

from types import SimpleNamespace

import pytest

from stayledger.session import (
    SHARED_FOLDER_SETTING,
    checkpointed,
    run_concurrently,
    scratch_path,
    get_shared_folder,
)


def fake_cluster_session(settings: dict[str, str]) -> SimpleNamespace:
    return SimpleNamespace(
        conf=settings,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_scratch_paths_are_unique_and_under_shared_folder():
    session = fake_cluster_session({SHARED_FOLDER_SETTING: "hdfs:///shared/"})
    first_path = scratch_path(session, "trial")
    second_path = scratch_path(session, "trial")
    assert first_path != second_path
    assert first_path.startswith("hdfs:///shared/stayledger/trial-")


def test_get_shared_folder_raises_on_cluster_when_not_configured():
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(fake_cluster_session({}))


def test_checkpoints_are_written_to_shared_folder(spark):
    assert checkpointed(spark.range(3)).count() == 3
    assert get_shared_folder(spark) in spark.sparkContext.getCheckpointDir()


def test_run_concurrently_preserves_result_order_and_propagates_exceptions(spark):
    assert run_concurrently(spark, spark.range(2).count, spark.range(5).count) == [2, 5]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(2).count, lambda: 1 // 0)
