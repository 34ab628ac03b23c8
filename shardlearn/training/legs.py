"""Small-batch data layout: each shard is split into contiguous, task-sized *segments*, indexed by ``leg``."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import (
    AbstractContextManager,
    ExitStack,
    closing,
    contextmanager,
    nullcontext,
)
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shardlearn.functions.arrow import pack_rows
from shardlearn.functions.hashing import seeded_digest
from shardlearn.models.learner import Model
from shardlearn.operators import sharding
from shardlearn.operators.scoring import pack_features
from shardlearn.runtime import cached, shared_folder, staged_folder
from shardlearn.sources import files
from shardlearn.training.feature_files import read_features, stored_features
from shardlearn.training.placement import Placement
from shardlearn.training.settings import HOGWILD, LARGE_BATCH

# Number of segments a task reads sequentially before its state is checkpointed.
LEGS_PER_STINT = 16
# Up to this many epochs, the outputs of frozen layers that widen the features are recomputed rather than stored.
FEW_EPOCHS = 8
LEG_ORDER = [("held_out", "ascending"), ("position", "ascending")]

_COLUMNS = ["slot", "row_id", "held_out", "position", "label", "features"]
_ROWS_PER_READ = 4096
# Number of example keys a task can sort without spilling.
_KEYS_PER_TASK = 1 << 22


class _StagedSegments(NamedTuple):
    """A staging folder partitioned by ``leg`` and ``slot``, its rows, and the largest shard's segment count."""

    folder: str
    rows: DataFrame
    n_legs: int


class _EpochPrefetcher:
    """Stages the next epoch's segments in the background while the current epoch runs."""

    def __init__(
        self,
        spark: SparkSession,
        store: Callable[[int], AbstractContextManager[_StagedSegments]],
        last_epoch: int,
    ) -> None:
        self._spark = spark
        self._store = store
        self._last_epoch = last_epoch
        self._pool = ThreadPoolExecutor(1)
        self._begun: dict[int, Future[_StagedSegments]] = {}
        self._folders: dict[Future[_StagedSegments], ExitStack] = {}

    @contextmanager
    def legs(self, epoch: int) -> Iterator[_StagedSegments]:
        """Yield an epoch's staged segments and delete them on exit."""
        future = self._begun.pop(epoch, None) or self._begin(epoch)
        staged = future.result()
        with self._folders.pop(future):
            if epoch < self._last_epoch and epoch + 1 not in self._begun:
                self._begun[epoch + 1] = self._begin(epoch + 1)
            yield staged

    def close(self) -> None:
        """Stop prefetching and delete any unused segments."""
        self._pool.shutdown(cancel_futures=True)
        for stack in self._folders.values():
            stack.close()

    def _begin(self, epoch: int) -> Future[_StagedSegments]:
        stack = ExitStack()
        future = self._pool.submit(
            inheritable_thread_target(self._spark)(stack.enter_context),
            self._store(epoch),
        )
        self._folders[future] = stack
        return future


class SegmentPlacement(Placement):
    """Splits shards into segments capped at ``values_per_task``. With reshuffling, the cap holds only on average."""

    @property
    def fits_one_leg(self) -> bool:
        """Whether every shard fits in a single segment."""
        return self.largest <= self._leg_rows

    @property
    def fits_one_stint(self) -> bool:
        """Whether a single task is guaranteed to process all segments of a shard."""
        has_few_segments = (
            self.largest <= LEGS_PER_STINT * self._leg_rows
            and not self._settings.reshuffle
        )
        return self.fits_one_leg or (
            has_few_segments and files.opens_in_python(self._shared_folder)
        )

    @property
    def unapplied_layers(self) -> Model | None:
        """The frozen layers that tasks must still apply, because the segments store their much smaller inputs."""
        frozen = self._examples.frozen
        settings = self._settings
        if (
            frozen is None
            or self.fits_one_leg
            or settings.reshuffle
            or settings.epochs > FEW_EPOCHS
        ):
            return None
        input_bytes = frozen.learner.n_features * np.dtype("float32").itemsize
        return (
            frozen
            if self._examples.n_features * np.dtype(settings.precision).itemsize
            > 2 * input_bytes
            else None
        )

    @contextmanager
    def legs(self, epoch: int) -> Iterator[list[DataFrame]]:
        """Yield a list with one DataFrame per segment index, each covering all shards and partitioned by ``slot``.

        Sort a shard's segment by ``held_out`` and ``position`` to get its examples in processing order.
        """
        if self.fits_one_leg:
            # With a single segment, reshuffling moves no rows between tasks, so only the sort key changes.
            segment_df = self._keep(self._in_one_leg)
            yield [
                (
                    segment_df.withColumn("position", self._digest(epoch))
                    if self._settings.reshuffle
                    else segment_df
                )
            ]
        else:
            with self._stored_for(epoch) as staged:
                yield [
                    self.by_slot(staged.rows.filter(f"leg = {i}").drop("leg"))
                    for i in range(staged.n_legs)
                ]

    @contextmanager
    def stints(self, epoch: int) -> Iterator[list[DataFrame]]:
        """Yield the input of each Spark job in an epoch, partitioned by ``slot``, for ``read_segments``.

        Inputs contain only the paths of staged segments, which avoids shuffling the data each epoch or caching it in
        executor memory. If Python cannot open the shared folder, the DataFrames from ``legs`` are used instead. If the
        folder is mounted, reshuffled segments store only the addresses of their features.
        """
        if self.fits_one_leg or not files.opens_in_python(self._shared_folder):
            with self.legs(epoch) as segments:
                yield segments
            return
        slots_df = self.by_slot(
            self.spark.range(0, len(self.shards), 1, 1).select(
                F.col("id").cast("int").alias("slot")
            )
        )
        if self._settings.reshuffle and files.is_mounted(self._shared_folder):
            keys_df, folder = self._keep(self._in_feature_files, "addresses")
            staging, slots_df = self._reshuffled_keys(
                keys_df, epoch
            ), slots_df.withColumn("feature_folder", F.lit(folder))
        else:
            staging, slots_df = self._stored_for(epoch), slots_df.withColumn(
                "in_order", F.lit(not self._settings.reshuffle)
            )
        with staging as staged:
            folders = [
                files.subpath(staged.folder, f"leg={i}") for i in range(staged.n_legs)
            ]
            starts = range(0, staged.n_legs, LEGS_PER_STINT)
            yield [
                slots_df.withColumn(
                    "folders", F.lit(folders[start : start + LEGS_PER_STINT])
                )
                for start in starts
            ]

    @property
    def _shared_folder(self) -> str:
        return files.qualify_path(self.spark, shared_folder(self.spark))

    @property
    def _leg_rows(self) -> int:
        batch_size = self._settings.batch_size
        max_rows = self._settings.values_per_task // self._examples.n_features
        # Large batches use gradient accumulation, so they may span segments.
        return (
            max(1, max_rows)
            if batch_size >= LARGE_BATCH
            else max(1, max_rows // batch_size) * batch_size
        )

    def _digest(self, epoch: int) -> Column:
        return seeded_digest(epoch, "row_id", self._settings.seed)

    def _in_one_leg(self) -> AbstractContextManager[DataFrame]:
        """Rank and cache each shard as one segment. A window is safe because every shard is known to fit in a task."""
        window = Window.partitionBy("slot").orderBy(
            *sharding.example_order(self._settings.shuffle, self._settings.seed)
        )
        ranked_df = self.by_slot(self.slotted(self._examples.rows)).withColumn(
            "position", F.row_number().over(window) - 1
        )
        held_out = F.col("position") >= F.get(F.lit(self.training_sizes), "slot")
        return cached(ranked_df.withColumn("held_out", held_out).select(*_COLUMNS))

    def _stored_for(self, epoch: int) -> AbstractContextManager[_StagedSegments]:
        staged = self._keep(self._in_lasting_legs)
        return (
            self._in_digest_ranges(staged.rows, epoch)
            if self._settings.reshuffle
            else nullcontext(staged)
        )

    def _dealt_to_legs(self) -> DataFrame:
        """Return the packed examples with a ``leg`` column, in one partition per shard and segment.

        Rows are range-partitioned by sort key, so the features are shuffled once and never joined to their ranks.
        """
        (key,) = sharding.example_order(self._settings.shuffle, self._settings.seed)
        segment_bounds, validation_bounds = self._first_keys(key)
        n_segments = -(-(self.training_sizes + self.tail_sizes) // self._leg_rows)
        start, end = (
            F.get(F.lit(offsets), "slot")
            for offsets in (n_segments.cumsum() - n_segments, n_segments.cumsum())
        )
        df = self.slotted(self._examples.dealt()).filter(F.col("row_id").isNotNull())
        df = df.withColumn(
            "task", sharding.range_partition_id(key, segment_bounds, start, end)
        )
        segmented_df = df.repartitionById(len(segment_bounds), "task").withColumns(
            {"leg": F.col("task") - start, "position": key}
        )
        held_out = F.coalesce(
            F.col("position") >= F.get(F.lit(validation_bounds), "slot"), F.lit(False)
        )
        segmented_df = segmented_df.withColumn("held_out", held_out).select(
            *_COLUMNS, "leg"
        )
        frozen = self.unapplied_layers
        return (
            self._examples.pack(segmented_df)
            if frozen is None
            else pack_features(segmented_df, frozen.learner.n_features)
        )

    def _first_keys(self, key: Column) -> tuple[list, list]:
        """Return the first sort key of each segment and of each validation split (None if absent), in slot order."""
        is_validation_start = F.col("position") == F.get(
            F.lit(self.training_sizes), "slot"
        )
        bounds_df = self.slotted(self._examples.places()).filter(
            (F.col("position") % self._leg_rows == 0) | is_validation_start
        )
        keys = {
            (slot, position): value
            for slot, position, value in bounds_df.select(
                "slot", "position", key
            ).collect()
        }
        segment_bounds = [
            keys[slot, position]
            for slot, position in sorted(keys)
            if position % self._leg_rows == 0
        ]
        return segment_bounds, [
            keys.get(split_start)
            for split_start in enumerate(self.training_sizes.tolist())
        ]

    def _in_lasting_legs(self) -> AbstractContextManager[_StagedSegments]:
        sorted_df = self._dealt_to_legs().sortWithinPartitions(
            "leg", "slot", "position"
        )
        return self._store(sorted_df, -(-self.largest // self._leg_rows))

    def _in_feature_files(self) -> AbstractContextManager[tuple[DataFrame, str]]:
        return stored_features(
            self._dealt_to_legs().drop("leg", "position"), self._examples.n_features
        )

    def _reshuffled_keys(
        self, keys: DataFrame, epoch: int
    ) -> AbstractContextManager[_StagedSegments]:
        """Stage an epoch's reshuffled keys, prefetching the next epoch if enough cores (at least half) are idle."""
        idle_cores = self.spark.sparkContext.defaultParallelism - len(self.shards)
        if self._settings.mode == HOGWILD or idle_cores < max(
            len(self.shards), sum(self.sizes.values()) / _KEYS_PER_TASK
        ):
            return self._in_digest_ranges(keys, epoch)
        stage_epoch = partial(self._in_digest_ranges, keys.coalesce(idle_cores))
        prefetcher = self._keep(
            lambda: closing(
                _EpochPrefetcher(self.spark, stage_epoch, self._settings.epochs)
            ),
            "orders",
        )
        return prefetcher.legs(epoch)

    def _in_digest_ranges(
        self, rows: DataFrame, epoch: int
    ) -> AbstractContextManager[_StagedSegments]:
        """Stage an epoch's segments by hash range. Digests are uniform, so segments are balanced without ranking."""
        training_counts, validation_counts = (
            -(-sizes // self._leg_rows)
            for sizes in (self.training_sizes, self.tail_sizes)
        )
        n_training = F.get(F.lit(training_counts), "slot")
        n_validation = F.get(F.lit(validation_counts), "slot")
        fraction = F.conv(F.substring("position", 1, 8), 16, 10).cast("double") / 16**8
        segment = F.when(
            F.col("held_out"), n_training + fraction * n_validation
        ).otherwise(fraction * n_training)
        segmented_df = (
            rows.withColumn("position", self._digest(epoch))
            .withColumn("leg", F.floor(segment))
            .drop("row_id")
        )
        return self._store(
            segmented_df.withColumn("position", F.unhex("position")),
            max(training_counts + validation_counts),
        )

    @contextmanager
    def _store(self, rows: DataFrame, n_segments: int) -> Iterator[_StagedSegments]:
        # Segments are decompressed in every epoch, and LZ4 does that in about half the time of Snappy.
        with staged_folder(rows, "leg", "slot", compression="lz4_raw") as folder:
            yield _StagedSegments(
                folder, self.spark.read.schema(rows.schema).parquet(folder), n_segments
            )


def read_segments(task_input: pa.Table) -> Iterator[pa.Table]:
    """Read the non-empty segments of one shard's task input, in order. A segment may be returned in chunks."""
    if "folders" not in task_input.column_names:
        return filter(len, [task_input])
    (manifest,) = task_input.to_pylist()
    folders = [
        files.subpath(folder, f"slot={manifest['slot']}")
        for folder in manifest["folders"]
    ]
    segments = chain.from_iterable(
        _read_segment(folder, manifest.get("in_order", False)) for folder in folders
    )
    if "feature_folder" in manifest:
        return chain.from_iterable(
            map(partial(_with_features, manifest["feature_folder"]), segments)
        )
    return segments


def _with_features(folder: str, leg: pa.Table) -> Iterator[pa.Table]:
    leg = leg.combine_chunks().sort_by(LEG_ORDER)
    features = read_features(folder, leg["address"].to_numpy())
    for start in range(0, len(leg), _ROWS_PER_READ):
        chunk = slice(start, start + _ROWS_PER_READ)
        yield leg[chunk].append_column("features", pack_rows(features[chunk]))


def _read_segment(folder: str, in_order: bool) -> Iterator[pa.Table]:
    """Read a segment as one table, or stream it in chunks if it is a single file already in training order.

    A shard may have no data for a segment, but the root staging folder must exist.
    """
    filesystem, path = files.resolve_arrow_path(folder)
    if filesystem.get_file_info(path.rpartition("/leg=")[0]).type == FileType.NotFound:
        raise FileNotFoundError(f"This executor cannot reach {folder}")
    file_infos = filesystem.get_file_info(FileSelector(path, allow_not_found=True))
    paths = [file.path for file in file_infos if file.extension == "parquet"]
    chunks = chain.from_iterable(map(partial(_read_parquet_chunks, filesystem), paths))
    if in_order and len(paths) == 1:
        return chunks
    tables = list(chunks)
    return iter([pa.concat_tables(tables)] if tables else [])


def _read_parquet_chunks(system: FileSystem, path: str) -> Iterator[pa.Table]:
    with pq.ParquetFile(path, filesystem=system, buffer_size=1 << 20) as parquet_file:
        columns = [name for name in parquet_file.schema_arrow.names if name != "row_id"]
        for batch in parquet_file.iter_batches(
            _ROWS_PER_READ, columns=columns, use_threads=False
        ):
            yield pa.Table.from_batches([batch])
