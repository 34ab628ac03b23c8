"""Exact substring deduplication across documents using a distributed suffix sort.

Suffixes are range-partitioned by prefix using sampled splitters. Each task sorts one bucket with multikey
quicksort. Unresolved windows at either end of a bucket are then compared across bucket boundaries, so a heavily
duplicated passage can be spread over any number of buckets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardlearn.llm.arrays import sizes_to_bounds, segment_sums, merge_spans
from shardlearn.llm.suffixes import (
    MATCHES_SCHEMA,
    SortKeyLayout,
    Suffixes,
    anchored_suffixes,
    as_binary,
    as_strings,
    find_bucket_matches,
)
from shardlearn.llm.texts import (
    Columns,
    split_bytes,
    flatten_bytes,
    select_id_and_bytes,
    map_batches,
    span_lists,
)
from shardlearn.operators.skew import skew_aware_join, number_rows
from shardlearn.runtime import materialize, materialize_and_release

# Limits how many splitters are collected and broadcast at once: 4 MB for 50-byte windows.
BUCKETS_PER_WAVE = 1 << 17

_SAMPLES_PER_BUCKET = 64


def remove_repeated_passages(
    documents: DataFrame,
    min_bytes: int = 50,
    bucket_size: int = 1 << 18,
    min_waves: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every byte covered by a ``min_bytes``-long substring that also occurs in a document with a smaller id.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal ``removed`` spans as half-open byte offsets,
    and the ``kept`` bytes. ``kept`` is binary because a span can end inside a multi-byte character. Substrings are
    matched against the original input and never span documents. Repeats within a single document are kept.

    Null texts are treated as empty, and long texts are never truncated. Rows with a null id are excluded from
    matching and keep all their bytes. Rows with the same id must have the same text, and get the same result.

    Each task sorts about ``bucket_size`` suffixes, using roughly 500 bytes of memory per suffix. Buckets are sorted
    in at least ``min_waves`` waves; each wave rescans the texts but needs only its share of the shuffle space.
    Neither setting affects the result.
    """
    layout = SortKeyLayout(min_bytes)
    texts = select_id_and_bytes(documents, id_col, text_col)
    matches = _sort_in_waves(
        texts.filter(F.col("doc_id").isNotNull()), layout, bucket_size, min_waves
    )
    spans = matches.filter(F.col("undecided").isNull()).unionByName(
        _compare_across_boundaries(matches)
    )
    packed_span = F.shiftleft(F.col("start").cast("bigint"), 32) + F.col("end")
    spans_by_doc = spans.groupBy("doc_id").agg(
        F.collect_list(packed_span).alias("spans")
    )
    return map_batches(
        texts.join(spans_by_doc.hint("merge"), "doc_id", "left"),
        _remove_spans,
        "doc_id bigint, n_bytes bigint, removed array<struct<start int, end int>>, kept binary",
    )


def _sort_in_waves(
    texts: DataFrame, layout: SortKeyLayout, bucket_size: int, min_waves: int
) -> DataFrame:
    splitters = _sample_splitters(texts, layout, bucket_size)
    n_buckets = splitters.count() + 1
    wave_size = min(BUCKETS_PER_WAVE, math.ceil(n_buckets / min_waves))

    def sort_bucket(blocks: pa.Table) -> pa.Table:
        suffixes = Suffixes.concatenate(
            Suffixes.unpack(block.as_py(), layout) for block in blocks["block"]
        )
        return pa.Table.from_batches(find_bucket_matches(suffixes))

    wave_results = []
    for first_bucket in range(0, n_buckets, wave_size):
        # Splitter i is the lower bound of bucket i. Bucket 0 has no splitter.
        keys = (
            splitters.filter(
                F.col("bucket").between(first_bucket, first_bucket + wave_size)
            )
            .toArrow()["key"]
            .to_pylist()
        )
        lower_bounds = texts.sparkSession.sparkContext.broadcast(
            np.array(sorted(keys if first_bucket else [b"", *keys]))
        )
        partition_fn = partial(
            _partition_suffixes,
            layout=layout,
            lows=lower_bounds,
            n_buckets=wave_size,
            buffer_size=bucket_size,
        )
        blocks = texts.mapInArrow(
            partition_fn, "bucket int, block binary"
        ).repartitionById(wave_size, "bucket")
        wave_results.append(
            materialize_and_release(
                blocks.groupBy("bucket").applyInArrow(sort_bucket, MATCHES_SCHEMA)
            )
        )
        lower_bounds.unpersist()
    return reduce(DataFrame.union, wave_results)


def _sample_splitters(
    texts: DataFrame, layout: SortKeyLayout, bucket_size: int
) -> DataFrame:
    stride = max(1, bucket_size // _SAMPLES_PER_BUCKET)

    def sample_keys(batch: pa.RecordBatch) -> Iterator[Columns]:
        samples = [
            suffixes.take(
                np.flatnonzero(suffixes.place_hashes() % stride == 0)
            ).range_keys()
            for suffixes in anchored_suffixes(batch, layout)
        ]
        if samples:
            yield {"key": as_binary(np.concatenate(samples))}

    ranked = number_rows(
        materialize(map_batches(texts, sample_keys, "key binary")), ["key"]
    )
    position = F.col("position")
    step = bucket_size // stride
    splitters = ranked.filter((position > 0) & (position % step == 0))
    return materialize(
        splitters.select((position / step).cast("bigint").alias("bucket"), "key")
    )


def _partition_suffixes(
    batches: Iterator[pa.RecordBatch],
    layout: SortKeyLayout,
    lows: Broadcast,
    n_buckets: int,
    buffer_size: int,
) -> Iterator[pa.RecordBatch]:
    buffer: list[tuple[Suffixes, np.ndarray]] = []
    n_buffered = 0
    for batch in batches:
        for suffixes in anchored_suffixes(batch, layout):
            buckets = (
                np.searchsorted(lows.value, as_strings(suffixes.range_keys()), "right")
                - 1
            )
            in_wave = np.flatnonzero((buckets >= 0) & (buckets < n_buckets))
            buffer.append((suffixes.take(in_wave), buckets[in_wave].astype(np.int32)))
            n_buffered += len(in_wave)
            if n_buffered >= buffer_size:
                yield _pack_by_bucket(buffer)
                buffer, n_buffered = [], 0
    if n_buffered:
        yield _pack_by_bucket(buffer)


def _pack_by_bucket(parts: list[tuple[Suffixes, np.ndarray]]) -> pa.RecordBatch:
    suffixes = Suffixes.concatenate(part for part, _ in parts)
    buckets = np.concatenate([part for _, part in parts])
    order = np.argsort(buckets, kind="stable")
    unique_buckets, starts = np.unique(buckets[order], return_index=True)
    blocks = [suffixes.take(rows).pack() for rows in np.split(order, starts[1:])]
    return pa.record_batch(
        {"bucket": unique_buckets, "block": pa.array(blocks, pa.binary())}
    )


def _compare_across_boundaries(matches: DataFrame) -> DataFrame:
    windows = materialize(matches.filter(F.col("undecided").isNotNull()))
    doc_id_ranges = windows.groupBy("undecided").agg(
        F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest")
    )
    shared_windows = skew_aware_join(
        windows,
        doc_id_ranges.filter("earliest < latest"),
        ["undecided"],
        salt_by="start",
    )
    return shared_windows.filter("doc_id > earliest").select(*matches.columns)


def _remove_spans(batch: pa.RecordBatch) -> Iterator[Columns]:
    data, bounds = flatten_bytes(batch["text"])
    packed = batch["spans"].flatten().to_numpy()
    rows = np.repeat(
        np.arange(len(batch)), batch["spans"].value_lengths().fill_null(0).to_numpy()
    )
    # Leave a one-position gap after each text so that spans from adjacent texts are not merged.
    padded_bounds = bounds + np.arange(len(bounds))
    sizes = np.diff(bounds)
    starts, ends = merge_spans(
        *(
            padded_bounds[rows] + np.minimum(offsets, sizes[rows])
            for offsets in (packed >> 32, packed & 0xFFFFFFFF)
        )
    )
    span_bounds = np.searchsorted(starts, padded_bounds)
    rows = np.repeat(np.arange(len(batch)), np.diff(span_bounds))
    split_points = np.concatenate(
        [[0], np.column_stack([starts - rows, ends - rows]).ravel(), [len(data)]]
    )
    keep_mask = np.repeat(
        np.arange(len(split_points) - 1) % 2 == 0, np.diff(split_points)
    )
    yield {
        "doc_id": batch["doc_id"],
        "n_bytes": sizes,
        "removed": span_lists(
            starts - padded_bounds[rows], ends - padded_bounds[rows], span_bounds
        ),
        "kept": split_bytes(
            data[keep_mask],
            sizes_to_bounds(sizes - segment_sums(ends - starts, span_bounds)),
        ),
    }
