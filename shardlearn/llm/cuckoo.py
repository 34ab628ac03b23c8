"""Sharded cuckoo filters (Fan et al., 2014) for compact, approximate set membership with deletion support."""

from __future__ import annotations

import math
import random
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardlearn.llm.texts import prepare_workers
from shardlearn.operators import skew
from shardlearn.runtime import materialize, parallelism

BUCKETS = 1 << 12
SLOTS = 4
SHARD_BYTES = BUCKETS * SLOTS * 2

_MAX_EVICTIONS = 500
_SHARDS = "shard int, slots binary"


class CuckooFilter:
    """A filter for uniformly random 64-bit keys, with no false negatives and about 1 in 10,000 false positives.

    Each key is stored as a 16-bit fingerprint (tag) in one of two buckets. Either bucket index can be derived
    from the other and the tag.
    """

    def __init__(self, slots: bytes = bytes(SHARD_BYTES)) -> None:
        self.slots = np.frombuffer(slots, "<u2").reshape(BUCKETS, SLOTS).copy()

    def add(self, keys: np.ndarray) -> bool:
        """Insert keys, which must not already be present. Return False if the filter is full and no longer usable."""
        randrange = random.Random(0).randrange
        for tag, bucket, alt_bucket in zip(
            *(values.tolist() for values in _places(keys))
        ):
            inserted = self._swap(bucket, 0, tag) or self._swap(alt_bucket, 0, tag)
            for _ in range(_MAX_EVICTIONS):
                if inserted:
                    break
                slot = randrange(SLOTS)
                tag, self.slots[bucket, slot] = int(self.slots[bucket, slot]), tag
                bucket = _alternate_bucket(bucket, tag)
                inserted = self._swap(bucket, 0, tag)
            if not inserted:
                return False
        return True

    def remove(self, keys: np.ndarray) -> None:
        """Delete keys, which must be present. Deleting an absent key could remove the tag of a colliding key."""
        for tag, bucket, alt_bucket in zip(
            *(values.tolist() for values in _places(keys))
        ):
            if not (self._swap(bucket, tag, 0) or self._swap(alt_bucket, tag, 0)):
                raise KeyError("The filter does not hold a key that is to be removed")

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys that may be present."""
        return _contains(self.slots[np.newaxis], 0, keys)

    def _swap(self, bucket: int, old_tag: int, new_tag: int) -> bool:
        tags = self.slots[bucket].tolist()
        if old_tag in tags:
            self.slots[bucket, tags.index(old_tag)] = new_tag
        return old_tag in tags


@dataclass(frozen=True)
class ShardedFilter:
    """A sharded cuckoo filter for 128-bit keys: column ``high`` selects the shard and ``low`` is the key within it.

    Shards have a fixed size, so the shard count grows with the number of keys. Shards never written to have no row.
    """

    shards: DataFrame
    n_shards: int

    @classmethod
    def of(cls, keys: DataFrame) -> ShardedFilter:
        """Build a filter from distinct keys, with a load factor of at most 0.5."""
        empty_shards = keys.sparkSession.createDataFrame([], _SHARDS).limit(0)
        n_shards = max(1, math.ceil(2 * keys.count() / (BUCKETS * SLOTS)))
        while (
            sharded_filter := cls(empty_shards, n_shards).changed(
                keys.withColumn("added", F.lit(True))
            )
        ) is None:
            n_shards *= 2
        return sharded_filter

    def changed(self, changes: DataFrame) -> ShardedFilter | None:
        """Return a new filter with keys inserted or deleted according to ``added``, or None if a shard overflows."""
        prepare_workers(changes.sparkSession)
        edits = changes.select(self._shard(), "low", "added").groupBy("shard")
        shards = materialize(
            self.shards.groupBy("shard")
            .cogroup(edits)
            .applyInArrow(_update_shard, _SHARDS)
        )
        return (
            ShardedFilter(shards, self.n_shards)
            if shards.filter("slots IS NULL").isEmpty()
            else None
        )

    def probe(self, df: DataFrame, salt_by: str) -> DataFrame:
        """Return the rows whose key may be in the filter.

        Filters of up to ``BROADCAST_BYTES`` are broadcast. For larger filters, rows are repartitioned by shard
        and salted on the ``salt_by`` column so that a hot key does not overload one task.
        """
        prepare_workers(df.sparkSession)
        if self.n_shards * SHARD_BYTES <= skew.BROADCAST_BYTES:
            return self._probe_in_place(df)
        n_salts = math.isqrt(parallelism(df.sparkSession))
        shard_replicas = self.shards.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
        )
        salted = df.select(
            self._shard(), F.pmod(F.hash(salt_by), F.lit(n_salts)).alias("salt"), "*"
        )
        partitioned = salted.unionByName(
            shard_replicas, allowMissingColumns=True
        ).repartition("shard", "salt")
        ordered = partitioned.sortWithinPartitions("shard", F.col("slots").isNull())
        return ordered.mapInArrow(_probe_sorted, ordered.schema).select(*df.columns)

    def _probe_in_place(self, df: DataFrame) -> DataFrame:
        slots = np.zeros((self.n_shards, BUCKETS, SLOTS), np.uint16)
        for shard in self.shards.toArrow().to_pylist():
            slots[shard["shard"]] = CuckooFilter(shard["slots"]).slots
        slots_bc = df.sparkSession.sparkContext.broadcast(slots)

        @F.arrow_udf("boolean")
        def might_contain(shards: pa.Array, keys: pa.Array) -> pa.Array:
            return pa.array(
                _contains(slots_bc.value, shards.to_numpy(), keys.to_numpy())
            )

        return df.filter(might_contain(self._shard(), "low"))

    def _shard(self) -> Column:
        return F.pmod("high", F.lit(self.n_shards)).cast("int").alias("shard")


def _places(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    # Tag 0 is reserved for empty slots.
    tags = (keys >> 32) % 0xFFFF + 1
    buckets = keys % BUCKETS
    return tags, buckets, _alternate_bucket(buckets, tags)


def _alternate_bucket[T: (int, np.ndarray)](bucket: T, tag: T) -> T:
    return bucket ^ (tag * 0x5BD1E995 >> 16) % BUCKETS


def _contains(
    slots: np.ndarray, shards: np.ndarray | int, keys: np.ndarray
) -> np.ndarray:
    tags, buckets, alt_buckets = _places(keys)
    return (
        np.hstack([slots[shards, buckets], slots[shards, alt_buckets]])
        == tags[:, np.newaxis]
    ).any(axis=1)


def _update_shard(
    shard: tuple[pa.Scalar], stored: pa.Table, edits: pa.Table
) -> pa.Table:
    shard_filter = CuckooFilter(*stored["slots"].to_pylist())
    keys = edits["low"].to_numpy()
    is_insert = edits["added"].to_numpy()
    shard_filter.remove(np.sort(keys[~is_insert]))
    slots = (
        shard_filter.slots.tobytes()
        if shard_filter.add(np.sort(keys[is_insert]))
        else None
    )
    return pa.table(
        {"shard": pa.array(shard, pa.int32()), "slots": pa.array([slots], pa.binary())}
    )


def _probe_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    loaded_shard, shard_filter = None, CuckooFilter()
    for batch in batches:
        shards, starts, sizes = np.unique(
            batch["shard"].to_numpy(), return_index=True, return_counts=True
        )
        for shard, start, size in zip(shards, starts, sizes):
            shard_batch = batch.slice(start, size)
            if shard_batch["slots"][0].is_valid:
                loaded_shard = shard
                shard_filter = CuckooFilter(shard_batch["slots"][0].as_py())
            if shard == loaded_shard:
                probe_rows = shard_batch.filter(shard_batch["slots"].is_null())
                yield probe_rows.filter(
                    shard_filter.contains(probe_rows["low"].to_numpy())
                )
