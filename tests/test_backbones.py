"""Tests for feature extraction with frozen backbones: outputs, image batching and partition balance."""

import pickle

import numpy as np
import pytest
from pyspark.sql import functions as F

from shardlearn.models.layers import Conv, Relu
from shardlearn.models.learner import Model
from shardlearn.models.network import Network
from shardlearn.operators.scoring import extract_image_features
from shardlearn.runtime import repartition_evenly

FIRST_CONV_BLOCK = (Conv("first", (3, 3, 3, 64)), Relu())
SECOND_CONV_BLOCK = (Conv("second", (3, 3, 64, 128)), Relu())
THIRD_CONV_BLOCK = (Conv("third", (3, 3, 128, 64), use_bias=False), Relu())


def make_model_and_images(size, layers, n_images):
    network = Network((*size, 3), layers)
    rng = np.random.default_rng(0)
    return Model(network, rng.normal(0, 0.05, network.n_weights)), rng.random(
        (n_images, network.n_features)
    )


@pytest.mark.parametrize(
    ("per_call", "sizes"), [(None, [1, 1, 1, 1]), (3, [3, 3, 3, 1])]
)
def test_backbone_receives_requested_batch_size(spark, per_call, sizes):
    def backbone(images):
        return np.column_stack(
            [np.rint(images[:, 0] * 255), np.full(len(images), len(images))]
        )

    if per_call:
        backbone.pictures_per_call = per_call
    grey_levels, sizes = [None, 10, 20, None, 30, 40, None], iter(sizes)
    pixels_rdd = spark.sparkContext.parallelize(
        [(grey and bytes([grey] * 3),) for grey in grey_levels], 1
    )
    results = extract_image_features(
        spark.createDataFrame(pixels_rdd, "pixels binary"), backbone
    ).collect()
    assert [row.features for row in results] == [
        grey and [grey, next(sizes)] for grey in grey_levels
    ]


def test_repartition_evenly_balances_skewed_partitions_across_cores(spark):
    n_cores = spark.sparkContext.defaultParallelism
    skewed_df = spark.range(0, 1000 * (n_cores + 1), 1, n_cores + 1).filter(
        F.col("id") < 1000
    )
    partition_sizes = repartition_evenly(skewed_df).rdd.glom().map(len).collect()
    assert sum(partition_sizes) == 1000
    assert len(partition_sizes) % n_cores == 0
    assert max(partition_sizes) - min(partition_sizes) <= 1
