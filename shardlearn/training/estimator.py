"""Sharded training as a ``pyspark.ml`` estimator, for use in ML pipelines and hyperparameter tuning."""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator
from pyspark.ml import Model as FittedStage
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasLabelCol,
    HasPredictionCol,
    HasProbabilityCol,
)
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardlearn.functions.tensors import argmax
from shardlearn.models.learner import Model
from shardlearn.operators.scoring import probabilities
from shardlearn.sources.files import subpath
from shardlearn.sources.model_store import SavedModel, load_model, save_model
from shardlearn.training.experiment import Experiment
from shardlearn.training.settings import TrainingSettings


class _ColumnParams(HasFeaturesCol, HasLabelCol, HasPredictionCol, HasProbabilityCol):
    def _features(self, dataset: DataFrame) -> Column:
        col_name = self.getFeaturesCol()
        return (
            vector_to_array(col_name)
            if dataset.schema[col_name].dataType == VectorUDT()
            else F.col(col_name)
        )


class ShardedClassifier(Estimator, _ColumnParams):
    """Trains ``initialModel`` with ``settings``. Features may be arrays or vectors."""

    initialModel = Param(
        Params._dummy(), "initialModel", "the model that training starts from"
    )
    settings = Param(Params._dummy(), "settings", "the training settings")
    idCol = Param(
        Params._dummy(),
        "idCol",
        "the name of a unique integer column that orders the examples",
    )

    @keyword_only
    def __init__(
        self,
        *,
        initialModel: Model,
        settings: TrainingSettings | None = None,
        idCol: str = "row_id",
        featuresCol: str = "features",
        labelCol: str = "label",
        predictionCol: str = "prediction",
        probabilityCol: str = "probability",
    ) -> None:
        super().__init__()
        self._setDefault(settings=TrainingSettings(), idCol="row_id")
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> ShardedClassifierModel:
        settings = self.getOrDefault(self.settings)
        examples = dataset.select(
            F.col(self.getOrDefault(self.idCol)).alias("row_id"),
            F.col(self.getLabelCol()).alias("label"),
            self._features(dataset).alias("features"),
            *(["shard"] if settings.layout == "given" else []),
        )
        run = Experiment(self.getOrDefault(self.initialModel), examples).fit(settings)
        return self._copyValues(
            ShardedClassifierModel(SavedModel(run.model, run.settings, run.history))
        )


class ShardedClassifierModel(FittedStage, _ColumnParams, MLWritable, MLReadable):
    """Adds probability vector and predicted label columns. ``trained`` holds the model and its settings."""

    def __init__(self, trained: SavedModel) -> None:
        super().__init__()
        self.trained = trained

    def _transform(self, dataset: DataFrame) -> DataFrame:
        name = self.getProbabilityCol()
        features = self._features(dataset)
        scored = dataset.withColumn(
            name, probabilities(dataset.sparkSession, self.trained.model, features)
        )
        return scored.withColumns(
            {
                self.getPredictionCol(): argmax(name).cast("double"),
                name: array_to_vector(name),
            }
        )

    def write(self) -> MLWriter:
        return _Writer(self)

    @classmethod
    def read(cls, custom_types: tuple[type, ...] = ()) -> MLReader:
        return _Reader(custom_types)


class _Writer(MLWriter):
    def __init__(self, stage: ShardedClassifierModel) -> None:
        super().__init__()
        self._stage = stage

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self._stage, path, self.sparkSession)
        save_model(self.sparkSession, subpath(path, "model"), self._stage.trained)


class _Reader(MLReader):
    def __init__(self, custom_types: tuple[type, ...]) -> None:
        super().__init__()
        self._custom_types = custom_types

    def load(self, path: str) -> ShardedClassifierModel:
        stage = ShardedClassifierModel(
            load_model(self.sparkSession, subpath(path, "model"), self._custom_types)
        )
        DefaultParamsReader.getAndSetParams(
            stage, DefaultParamsReader.loadMetadata(path, self.sparkSession)
        )
        return stage
