"""Tests for the storage and partitioning of intermediate data."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from shardlearn import runtime


def make_cluster_session(conf):
    spark = Mock()
    spark.conf.get = conf.get
    spark.sparkContext.master = "yarn"
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_cluster_uses_configured_checkpoint_dir():
    spark = make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
    assert runtime.new_temp_path(spark, "job").startswith("hdfs:///shared/job-")
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_does_not_fall_back_to_local_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.shared_folder(make_cluster_session({}))


def test_staging_cleans_up_only_its_own_files(spark):
    df = spark.range(4).selectExpr("id", "id % 2 AS half")
    with runtime.staged(df, "half") as outer_df:
        with runtime.staged(df, "half") as inner_df:
            inner_files = [Path(urlparse(file).path) for file in inner_df.inputFiles()]
        assert inner_files and not any(file.exists() for file in inner_files)
        assert outer_df.count() == 4


def test_ensure_min_partitions_repartitions_only_when_needed(spark):
    parallelism = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(100, numPartitions=parallelism)
    assert runtime.ensure_min_partitions(partitioned_df) is partitioned_df
    assert (
        runtime.ensure_min_partitions(
            spark.range(100, numPartitions=1)
        ).rdd.getNumPartitions()
        == parallelism
    )
