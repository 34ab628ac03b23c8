"""Training state passed between Spark jobs: a table with one row per shard, never collected to the driver."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql.pandas.types import from_arrow_schema

from shardlearn.functions.arrow import to_list_array, to_matrix
from shardlearn.training.settings import TrainingSettings
from shardlearn.training.tallies import MetricAggregator

_VECTOR_COLUMNS = ("trained", "validated", "delta", "optimizer", "waiting")
_STATE_ARROW_SCHEMA = pa.schema(
    {"slot": pa.int32(), "steps": pa.int64(), "delta_l2": pa.float64()}
    | dict.fromkeys(_VECTOR_COLUMNS, pa.list_(pa.float64()))
)
SHARD_STATE_SCHEMA = from_arrow_schema(_STATE_ARROW_SCHEMA)
# The only state carried over between rounds.
OPTIMIZER_COLUMNS = ["steps", "optimizer"]


@dataclass
class ShardState:
    """One shard's training state within a task. Weights are serialized as a ``delta`` from the shared weights.

    ``trained`` and ``validated`` are ``MetricAggregator`` sums. ``waiting`` buffers an incomplete batch, storing each
    example as its label followed by its features; for a large batch it holds the accumulated gradient instead.
    """

    settings: TrainingSettings
    start: np.ndarray
    weights: np.ndarray
    optimizer: np.ndarray
    steps: int
    trained: np.ndarray
    validated: np.ndarray
    waiting: np.ndarray

    def __post_init__(self) -> None:
        self._stepper = self.settings.optimizer.stepper(self.weights, self.optimizer)

    @classmethod
    def take_over(
        cls,
        state_row: pa.Table | None,
        shared_weights: np.ndarray,
        aggregator: MetricAggregator,
        settings: TrainingSettings,
    ) -> ShardState:
        """Resume from a full state row, or start a round with a saved (``OPTIMIZER_COLUMNS``) or new optimizer."""
        start = shared_weights.astype(settings.precision)

        def read_vector(column: str) -> np.ndarray:
            return to_matrix(state_row[column])[0].copy()

        optimizer = (
            read_vector("optimizer").astype(start.dtype)
            if state_row
            else settings.optimizer.initial_state(start)
        )
        steps = state_row["steps"][0].as_py() if state_row else 0
        if state_row and "delta" in state_row.column_names:
            weights = (start - read_vector("delta")).astype(start.dtype)
            return cls(
                settings,
                start,
                weights,
                optimizer,
                steps,
                *map(read_vector, ("trained", "validated", "waiting")),
            )
        return cls(
            settings,
            start,
            start.copy(),
            optimizer,
            steps,
            *np.zeros((2, aggregator.size)),
            np.zeros(0),
        )

    def step(self, gradient: np.ndarray) -> None:
        """Apply one optimizer step."""
        self.steps += 1
        self._stepper(gradient, self.steps)

    def hand_over(self, slot: int, with_optimizer: bool = True) -> pa.Table:
        """Serialize the state to a single-row Arrow table for the next job."""
        delta = self.start.astype(np.float64) - self.weights
        vectors = [
            self.trained,
            self.validated,
            delta,
            self.optimizer if with_optimizer else np.zeros(0),
            self.waiting,
        ]
        arrays = [
            to_list_array(vector.astype(np.float64, copy=False).reshape(1, -1))
            for vector in vectors
        ]
        return pa.table(
            [[slot], [self.steps], [np.linalg.norm(delta)], *arrays],
            schema=_STATE_ARROW_SCHEMA,
        )
