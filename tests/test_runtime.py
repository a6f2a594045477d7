"""Tests for the shared directory, bounded collects, scoped settings and concurrent actions."""

import threading
from functools import partial
from unittest import mock

import pytest

from staycast.runtime import collect_bounded, run_concurrently, get_shared_dir
from staycast.session import case_sensitive


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock(
        **{
            "sparkContext.master": "yarn",
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_spark)
    mock_spark.conf.get.return_value = "hdfs:///shared"
    get_shared_dir(mock_spark)
    mock_spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "numbers")) == 3
    with pytest.raises(ValueError, match="more than 2 numbers"):
        collect_bounded(spark.range(3), 2, "numbers")


def test_scoped_settings_are_restored_after_exception(spark):
    with pytest.raises(KeyError), case_sensitive(spark):
        raise KeyError
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def test_concurrent_actions_inherit_isolated_copies_of_local_properties(spark):
    sc = spark.sparkContext
    write_barrier = threading.Barrier(3, timeout=60)

    def set_owner(name):
        inherited_owner = sc.getLocalProperty("owner")
        sc.setLocalProperty("owner", name)
        write_barrier.wait()
        return inherited_owner, sc.getLocalProperty("owner")

    sc.setLocalProperty("owner", "caller")
    assert run_concurrently(*(partial(set_owner, name) for name in "abc")) == [
        ("caller", name) for name in "abc"
    ]
