"""Byte-level BPE encoding and decoding with a given vocabulary. Rows are independent, so no shuffle is needed."""

from __future__ import annotations

import base64
import heapq
from array import array
from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardlearn.llm.arrays import sizes_to_bounds
from shardlearn.llm.pretokenize import piece_starts
from shardlearn.llm.texts import (
    Columns,
    split_bytes,
    split_lists,
    flatten_bytes,
    select_id_and_bytes,
    map_batches,
    prepare_workers,
    iter_batch_slices,
)
from shardlearn.operators.skew import BROADCAST_BYTES
from shardlearn.sources import files

_CACHED_PIECES = 1 << 18
_CACHED_PIECE_BYTES = 64


class Vocabulary:
    """BPE tokens ordered by rank, which is also the token id. Must include all 256 single-byte tokens."""

    def __init__(self, tokens: Sequence[bytes]) -> None:
        if sum(len(token) == 1 for token in set(tokens)) != 256:
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.tokens = pa.array(tokens, pa.binary())
        self._recent: dict[bytes, bytes] = {}
        self._older: dict[bytes, bytes] = {}

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Vocabulary:
        """Load a ``.tiktoken`` file, where each line contains a Base64-encoded token and its rank."""
        fields = files.read_bytes(spark, path).split()
        by_rank = {
            int(rank): base64.b64decode(token)
            for token, rank in zip(fields[::2], fields[1::2], strict=True)
        }
        if sorted(by_rank) != list(range(len(by_rank))):
            raise ValueError(f"The ranks in {path} do not count from 0 without gaps")
        return cls([by_rank[rank] for rank in range(len(by_rank))])

    @cached_property
    def ranks(self) -> dict[bytes, int]:
        """Mapping from token to rank."""
        return {token: rank for rank, token in enumerate(self.tokens.to_pylist())}

    @cached_property
    def lengths(self) -> np.ndarray:
        """The number of bytes in each token."""
        return np.diff(flatten_bytes(self.tokens)[1])

    def packed_ids(self, piece: bytes) -> bytes:
        """Return the result of ``merge`` as packed 32-bit integers, using a bounded two-generation cache."""
        ids = self._recent.get(piece)
        if ids is None:
            ids = (
                self._older.pop(piece, None) or array("i", self.merge(piece)).tobytes()
            )
            if len(self._recent) >= _CACHED_PIECES:
                self._older, self._recent = self._recent, {}
            if len(piece) <= _CACHED_PIECE_BYTES:
                self._recent[piece] = ids
        return ids

    def merge(self, piece: bytes) -> list[int]:
        """Apply BPE merges in rank order, leftmost first on ties, and return the token ids.

        Uses a heap over a linked list to stay fast on long pieces.
        """
        ranks, n = self.ranks, len(piece)
        if piece in ranks:
            return [ranks[piece]]
        # The segment starting at i ends at ends[i] (0 if merged away); its predecessor starts at prev[i].
        ends = [*range(1, n + 1), 0]
        prev = list(range(-1, n))
        heap = [
            (rank, i, i + 2)
            for i in range(n - 1)
            if (rank := ranks.get(piece[i : i + 2])) is not None
        ]
        heapq.heapify(heap)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = ends[start]
            if not middle or ends[middle] != end:
                continue
            ends[start], ends[middle], prev[end] = end, 0, start
            if start and (rank := ranks.get(piece[prev[start] : end])) is not None:
                heapq.heappush(heap, (rank, prev[start], end))
            if end < n and (rank := ranks.get(piece[start : ends[end]])) is not None:
                heapq.heappush(heap, (rank, start, ends[end]))
        return [ranks[piece[start:end]] for start, end in enumerate(ends) if end]


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, the token ``ids`` and their starting byte ``offsets``.

    Special tokens are treated as ordinary text. Null or empty text produces no tokens, and long text is never
    truncated. The document id is passed through, so it may be null or duplicated.
    """
    vocab_bc = _broadcast_vocabulary(documents.sparkSession, vocabulary)

    def encode_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        for row_slice in iter_batch_slices(batch["text"]):
            yield {
                "doc_id": batch["doc_id"][row_slice],
                **_encode_texts(batch["text"][row_slice], vocab_bc.value),
            }

    texts = select_id_and_bytes(documents, id_col, text_col)
    return map_batches(
        texts, encode_batch, "doc_id bigint, ids array<int>, offsets array<int>"
    )


def with_decoded(
    encoded: DataFrame,
    vocabulary: Vocabulary,
    ids_col: str = "ids",
    offsets_col: str | None = "offsets",
    output: str = "decoded",
) -> DataFrame:
    """Decode token ids into the ``output`` column, replacing any existing column of that name.

    The result is binary because a token sequence can end mid-character. A null list decodes to empty bytes.
    Decoding fails on a null or out-of-vocabulary id, or on a mismatch with the stored offsets, which indicates
    that the text was encoded with a different vocabulary. Pass ``offsets_col=None`` if there are no offsets.
    """
    vocab_bc = _broadcast_vocabulary(encoded.sparkSession, vocabulary)

    @F.arrow_udf("binary")
    def decode(ids: pa.Array, offsets: pa.Array) -> pa.Array:
        return _decode_lists(ids, offsets if offsets_col else None, vocab_bc.value)

    return encoded.withColumn(output, decode(ids_col, offsets_col or F.lit(0)))


def round_trip(
    documents: DataFrame,
    vocabulary: Vocabulary,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``ids`` and ``decoded``, as produced by ``encode`` followed by ``with_decoded``.

    Both steps run in one pass, so a task needs one Python worker and one vocabulary instead of two.
    """
    vocab_bc = _broadcast_vocabulary(documents.sparkSession, vocabulary)

    def round_trip_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        for row_slice in iter_batch_slices(batch["text"]):
            encoded = _encode_texts(batch["text"][row_slice], vocab_bc.value)
            decoded = _decode_lists(encoded["ids"], encoded["offsets"], vocab_bc.value)
            yield {
                "doc_id": batch["doc_id"][row_slice],
                "ids": encoded["ids"],
                "decoded": decoded,
            }

    texts = select_id_and_bytes(documents, id_col, text_col)
    return map_batches(
        texts, round_trip_batch, "doc_id bigint, ids array<int>, decoded binary"
    )


def _broadcast_vocabulary(spark: SparkSession, vocabulary: Vocabulary) -> Broadcast:
    if vocabulary.tokens.nbytes > BROADCAST_BYTES:
        raise ValueError(
            f"Every task needs the whole vocabulary, so it may take at most {BROADCAST_BYTES} bytes"
        )
    prepare_workers(spark)
    return spark.sparkContext.broadcast(vocabulary)


def _encode_texts(texts: pa.BinaryArray, vocabulary: Vocabulary) -> Columns:
    data, bounds = flatten_bytes(texts)
    starts = piece_starts(data, bounds)
    pieces = split_bytes(data, np.append(starts, len(data))).dictionary_encode()
    piece_ids = pa.array(
        [vocabulary.packed_ids(piece) for piece in pieces.dictionary.to_numpy(False)],
        pa.binary(),
    )
    packed, packed_bounds = flatten_bytes(piece_ids.take(pieces.indices))
    ids = packed.view(np.int32)
    id_bounds = packed_bounds[np.searchsorted(starts, bounds)] // 4
    offsets = _offsets_in_texts(
        sizes_to_bounds(vocabulary.lengths.take(ids)), id_bounds
    )
    return {
        "ids": split_lists(ids, id_bounds),
        "offsets": split_lists(offsets.astype(np.int32), id_bounds),
    }


def _decode_lists(
    ids: pa.ListArray, offsets: pa.ListArray | None, vocabulary: Vocabulary
) -> pa.BinaryArray:
    tokens = vocabulary.tokens.take(ids.flatten())
    if tokens.null_count:
        raise ValueError("A token id is null")
    data, token_bounds = flatten_bytes(tokens)
    id_bounds = sizes_to_bounds(ids.value_lengths().fill_null(0).to_numpy())
    if offsets is not None and not np.array_equal(
        offsets.flatten(), _offsets_in_texts(token_bounds, id_bounds)
    ):
        raise ValueError(
            "The tokens do not fit their offsets; were they encoded with another vocabulary?"
        )
    return split_bytes(data, token_bounds[id_bounds])


def _offsets_in_texts(token_bounds: np.ndarray, id_bounds: np.ndarray) -> np.ndarray:
    return token_bounds[:-1] - np.repeat(
        token_bounds[id_bounds[:-1]], np.diff(id_bounds)
    )
