from unittest.mock import Mock

import pytest

from tacklewise.session import (
    CHECKPOINT_SETTING,
    Scratch,
    checkpoint,
    path_exists,
    run_concurrently,
    session_builder,
    get_shared_dir,
)
from tacklewise.sources.output import Output


def mock_cluster_session(conf: dict) -> Mock:
    """Return a mock SparkSession with a YARN master and no checkpoint directory on its context."""
    session = Mock(conf=conf)
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_default_output_is_unique_path_under_checkpoint_dir(spark):
    assert spark.conf.get(CHECKPOINT_SETTING) in Output(spark).location
    assert Output(spark).location != Output(spark).location


def test_shared_dir_uses_checkpoint_dir_from_latest_builder(spark, tmp_path):
    original_dir = spark.conf.get(CHECKPOINT_SETTING)
    try:
        session_builder().config(
            CHECKPOINT_SETTING, f"{tmp_path.as_uri()}/"
        ).getOrCreate()
        assert str(tmp_path) in get_shared_dir(spark)
        assert get_shared_dir(spark) == get_shared_dir(spark)
    finally:
        session_builder().config(CHECKPOINT_SETTING, original_dir).getOrCreate()
    assert original_dir in get_shared_dir(spark)


def test_cluster_uses_configured_checkpoint_dir():
    session = mock_cluster_session({CHECKPOINT_SETTING: "/shared/checkpoints"})
    get_shared_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("/shared/checkpoints")


def test_cluster_raises_instead_of_falling_back_to_local_dir():
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_dir(mock_cluster_session({}))


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(2).count) == [3, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)


def test_scratch_tables_are_deleted_on_exit_but_checkpoints_persist(spark):
    with Scratch(spark) as scratch:
        scratch_df = scratch.store(spark.range(5))
        files = scratch_df.inputFiles()
        checkpointed_df = checkpoint(scratch_df)
        assert files and all(path_exists(spark, path) for path in files)
    assert checkpointed_df.count() == 5 and not any(
        path_exists(spark, path) for path in files
    )
