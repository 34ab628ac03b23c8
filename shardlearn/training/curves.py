"""Learning curves: loss and accuracy across versions of a model's weights."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shardlearn.functions.arrow import to_list_array, unpack_rows
from shardlearn.models.learner import row_chunks
from shardlearn.runtime import materialize, parallelism
from shardlearn.training.exchange import (
    assemble_vector,
    broadcast_weights,
    reduce_vector_blocks,
)
from shardlearn.training.tallies import MetricAggregator, MetricSummary

# Weight versions are buffered until they reach this size, then evaluated together.
PENDING_BYTES = 64 << 20


def evaluate_versions(
    examples: DataFrame, aggregator: MetricAggregator, versions: Sequence[np.ndarray]
) -> list[MetricSummary]:
    """Compute metrics for each weight version in a single pass over examples with packed features."""
    learner = aggregator.learner
    spark = examples.sparkSession

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch], stacked_weights: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(stacked_weights), aggregator.size))
        for batch in batches:
            features = unpack_rows(batch["features"], learner.n_features).astype(
                np.float64, copy=False
            )
            labels = batch["label"].to_numpy()
            for chunk in row_chunks(features):
                for version_sums, weights in zip(sums, stacked_weights):
                    version_sums += aggregator.sums(
                        learner.scores(weights, features[chunk]), labels[chunk]
                    )
        yield pa.record_batch(
            {"slot": [0], "vector": to_list_array(sums.reshape(1, -1))}
        )

    n_tasks = parallelism(spark)
    length = len(versions) * aggregator.size
    with broadcast_weights(spark, np.stack(versions)) as broadcast:
        df = examples.select("label", "features").coalesce(n_tasks)
        partial_sums = df.mapInArrow(
            lambda batches: aggregate_partition(batches, broadcast.value),
            "slot long, vector array<double>",
        )
        totals = assemble_vector(
            reduce_vector_blocks(partial_sums, n_tasks, length).toArrow(), length
        )
    return [aggregator.read(sums) for sums in totals.reshape(len(versions), -1)]


class LearningCurve:
    """Collects one row per round and evaluates the rounds' weights in as few passes as memory allows."""

    def __init__(
        self, aggregator: MetricAggregator, test_examples: DataFrame | None
    ) -> None:
        self._tallier = aggregator
        self._test_examples = test_examples
        self._pending: list[tuple[dict, np.ndarray]] = []
        self._tested: list[tuple[dict, MetricSummary]] = []

    def add(self, row: dict, weights: np.ndarray) -> None:
        """Queue a round for evaluation. Its output row adds ``n_test``, ``test_loss`` and ``test_accuracy``."""
        self._pending.append((row, weights))
        if len(self._pending) * weights.nbytes >= PENDING_BYTES:
            self._test_pending()

    def rows(self) -> list[dict]:
        """Return the rows for all rounds so far, including their test metrics."""
        return [
            row
            | {
                "n_test": summary.n,
                "test_loss": summary.loss,
                "test_accuracy": summary.accuracy,
            }
            for row, summary in self.tested()
        ]

    def tested(self) -> list[tuple[dict, MetricSummary]]:
        """Return each original row paired with its full test metric summary."""
        if self._pending:
            self._test_pending()
        return list(self._tested)

    def _test_pending(self) -> None:
        rows, versions = zip(*self._pending)
        summaries = [self._tallier.read(None)] * len(rows)
        if self._test_examples is not None:
            if self._tested:
                # A second pass usually means more will follow, so materialize the examples to avoid recomputing them.
                self._test_examples = materialize(self._test_examples)
            summaries = evaluate_versions(self._test_examples, self._tallier, versions)
        self._tested += zip(rows, summaries)
        self._pending.clear()
