"""Save and load models with their settings, and read initial models from a table of tensors."""

from __future__ import annotations

import dataclasses
import json
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from functools import partial
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardlearn.models.layers import Conv, Dense, Flatten, Layer, MaxPool, Relu, Rescale
from shardlearn.models.learner import Model, check_weight_bytes
from shardlearn.models.least_squares import LeastSquares
from shardlearn.models.metrics import BUILT_IN_METRICS
from shardlearn.models.network import Network, set_trainable
from shardlearn.models.optimizers import Adam, GradientDescent
from shardlearn.runtime import run_concurrently
from shardlearn.sources import files
from shardlearn.sources.tables import BACKBONE_BLOCK_ENDS, BACKBONE_SHAPE, PICTURE_SHAPE
from shardlearn.sources.versioned import latest_commit, new_commit
from shardlearn.training.settings import TrainingSettings

_BLOCK_VALUES = 1 << 18
_OPTIONAL_TABLES = ("classes", "optimizers")
_BUILT_IN_TYPES = (
    *(Network, LeastSquares, Conv, Dense, Flatten, MaxPool, Relu, Rescale),
    *(TrainingSettings, Adam, GradientDescent, *map(type, BUILT_IN_METRICS.values())),
)


class SavedModel(NamedTuple):
    """A model with its training settings, training history and label-to-class-id mapping.

    ``optimizers`` has one row per ``shard`` whose optimizer state persists across rounds, so a run can be resumed.
    """

    model: Model
    settings: TrainingSettings | None = None
    history: Sequence[dict] = ()
    classes: DataFrame | None = None
    optimizers: DataFrame | None = None


def save_model(spark: SparkSession, folder: str, saved: SavedModel) -> None:
    """Write architecture, frozen flags, weights and settings as one commit, which supersedes earlier saves."""
    weights = saved.model.weights.astype(np.float64)
    blocks = np.split(weights, range(_BLOCK_VALUES, len(weights), _BLOCK_VALUES))
    metadata = {
        "learner": saved.model.learner,
        "settings": saved.settings,
        "history": list(saved.history),
    }
    with new_commit(spark, folder) as commit_path:
        metadata_json = json.dumps(metadata, default=_describe, indent=1)
        files.write_bytes(
            spark, files.subpath(commit_path, "model.json"), metadata_json.encode()
        )
        # One Arrow batch per block keeps serialized tasks small regardless of model size.
        block_tables = [
            pa.table({"block": [index], "values": [block]})
            for index, block in enumerate(blocks)
        ]
        tables = {"weights": spark.createDataFrame(pa.concat_tables(block_tables))}
        tables |= {
            name: table
            for name in _OPTIONAL_TABLES
            if (table := getattr(saved, name)) is not None
        }
        run_concurrently(
            spark,
            [
                partial(df.write.parquet, files.subpath(commit_path, name))
                for name, df in tables.items()
            ],
        )


def load_model(
    spark: SparkSession, folder: str, custom_types: Sequence[type] = ()
) -> SavedModel:
    """Load the latest committed model. No code is loaded, so pass custom learners or optimizers in ``custom_types``."""
    commit_path = latest_commit(spark, folder)
    if commit_path is None:
        raise FileNotFoundError(f"No complete model has been saved to {folder}")
    type_registry = {cls.__name__: cls for cls in (*_BUILT_IN_TYPES, *custom_types)}
    metadata_json = files.read_bytes(spark, files.subpath(commit_path, "model.json"))
    metadata = json.loads(
        metadata_json,
        object_hook=lambda value: _deserialize_object(value, type_registry),
    )
    blocks = spark.read.schema("block bigint, values array<double>").parquet(
        files.subpath(commit_path, "weights")
    )
    check_weight_bytes(8 * _BLOCK_VALUES * (blocks.count() - 1))
    weights = (
        blocks.toArrow()
        .sort_by("block")["values"]
        .combine_chunks()
        .flatten()
        .to_numpy()
    )
    paths = [files.subpath(commit_path, name) for name in _OPTIONAL_TABLES]
    tables = [
        spark.read.parquet(path) if files.exists(spark, path) else None
        for path in paths
    ]
    return SavedModel(
        Model(metadata["learner"], weights),
        metadata["settings"],
        metadata["history"],
        *tables,
    )


def _describe(value: Any) -> Any:
    if isinstance(value, np.generic):
        return value.item()
    field_names = (
        [field.name for field in dataclasses.fields(value)]
        if dataclasses.is_dataclass(value)
        else vars(value)
    )
    return {
        "@type": type(value).__name__,
        **{name: getattr(value, name) for name in field_names},
    }


def _deserialize_object(value: dict, type_registry: Mapping[str, type]) -> Any:
    type_name = value.pop("@type", None)
    if type_name is None:
        return value
    if type_name not in type_registry:
        raise ValueError(
            f"The saved model needs the class {type_name}; pass it in custom_types"
        )
    return type_registry[type_name](
        **{
            key: tuple(item) if isinstance(item, list) else item
            for key, item in value.items()
        }
    )


def read_networks(
    model_weights: DataFrame,
    input_shape: tuple[int, ...] = PICTURE_SHAPE,
    pool_after: Collection[str] = (),
) -> dict[str, Model]:
    """Build models, keyed by name, from a table with one row per tensor. Its size is checked before collecting.

    A model's tensors must be in layer order, kernel before bias. Max pooling follows the last convolution and any
    other named in ``pool_after``. The convolutions are followed by a flatten layer and any dense layers. Every
    convolution and dense layer has a ReLU activation, except the last dense layer.
    """
    check_weight_bytes(
        8 * (model_weights.agg(F.sum(F.array_size("weights"))).first()[0] or 0)
    )
    table = model_weights.toArrow().sort_by(
        [("model", "ascending"), ("tensor", "ascending")]
    )
    tensors_by_model = defaultdict(list)
    weights_by_model = defaultdict(list)
    for tensor, weights in zip(
        table.drop_columns("weights").to_pylist(), table["weights"]
    ):
        tensors_by_model[tensor["model"]].append(tensor)
        weights_by_model[tensor["model"]].append(weights.values.to_numpy())
    networks = {
        name: Network(input_shape, _build_layers(tensors, pool_after))
        for name, tensors in tensors_by_model.items()
    }
    return {
        name: Model(network, np.concatenate(weights_by_model[name], dtype=np.float64))
        for name, network in networks.items()
    }


def read_network(
    model_weights: DataFrame,
    name: str,
    input_shape: tuple[int, ...] = PICTURE_SHAPE,
    pool_after: Collection[str] = (),
) -> Model:
    """Read one model by name from a weights table. See ``read_networks`` for the format."""
    models = read_networks(
        model_weights.filter(F.col("model") == name), input_shape, pool_after
    )
    if name not in models:
        raise ValueError(f"There is no model named {name!r}")
    return models[name]


def read_backbone(backbone_weights: DataFrame) -> Model:
    """Read the full-size ``backbone`` model from a weights table and freeze all its convolutions."""
    backbone = read_network(
        backbone_weights, "backbone", BACKBONE_SHAPE, BACKBONE_BLOCK_ENDS
    )
    return set_trainable(
        backbone,
        [layer.name for layer in backbone.learner.layers if layer.learns],
        trainable=False,
    )


def _build_layers(
    tensors: list[dict], pool_after: Collection[str]
) -> tuple[Layer, ...]:
    tensor_names = {tensor["name"] for tensor in tensors}
    stages: dict[type, list[Layer]] = {Conv: [], Dense: []}
    for tensor in tensors:
        layer_name, _, param_name = tensor["name"].rpartition("/")
        if param_name == "kernel":
            layer_type = Conv if len(tensor["shape"]) == 4 else Dense
            layer = layer_type(
                layer_name,
                tuple(tensor["shape"]),
                tensor["trainable"],
                f"{layer_name}/bias" in tensor_names,
            )
            stages[layer_type] += (
                [layer, Relu(), MaxPool()]
                if layer_name in pool_after
                else [layer, Relu()]
            )
    final_pooling = [MaxPool()] if stages[Conv][-1:] == [Relu()] else []
    return (*stages[Conv], *final_pooling, Flatten(), *stages[Dense][:-1])
