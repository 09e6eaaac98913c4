"""Tests for session helpers: work directories, partition counts and default settings."""

from __future__ import annotations

from unittest.mock import Mock

import pytest

from shelfcast.session import (
    SHUFFLE_PARTITIONS,
    default_setting,
    get_num_partitions,
    new_work_dir,
)


def make_mock_session(master: str, **settings: str) -> Mock:
    context = Mock(master=master, **{"getCheckpointDir.return_value": None})
    return Mock(conf=settings, sparkContext=context)


def test_work_dirs_are_unique_and_under_checkpoint_dir():
    spark = make_mock_session(
        "yarn", **{"spark.checkpoint.dir": "hdfs://lake/scratch/"}
    )
    first = new_work_dir(spark, "models")
    second = new_work_dir(spark, "models")
    assert first.startswith("hdfs://lake/scratch/models-") and first != second
    spark.sparkContext.setCheckpointDir.assert_not_called()


@pytest.mark.parametrize(
    "master", ["yarn", "spark://master:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_work_dir(make_mock_session(master), "models")


def test_local_session_defaults_to_temporary_checkpoint_dir():
    spark = make_mock_session("local[2]")
    work_dir = new_work_dir(spark, "models")
    spark.sparkContext.setCheckpointDir.assert_called_once_with(
        work_dir.rpartition("/")[0]
    )


def test_local_partition_count_uses_default_parallelism_unless_configured(
    spark, configure
):
    configure({SHUFFLE_PARTITIONS: 1000})
    assert get_num_partitions(spark) == 1000
    spark.conf.unset(SHUFFLE_PARTITIONS)
    assert get_num_partitions(spark) == spark.sparkContext.defaultParallelism


def test_default_setting_is_temporary_and_preserves_existing_value(spark):
    conf_key = "spark.sql.files.minPartitionNum"
    with default_setting(spark, conf_key, 3):
        with default_setting(spark, conf_key, 5):
            assert spark.conf.get(conf_key) == "3"
        assert spark.conf.get(conf_key) == "3"
    assert spark.conf.get(conf_key, None) is None
