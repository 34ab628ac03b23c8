"""URL fetchers backed by HTTP requests, a user-supplied function or recorded responses."""

from __future__ import annotations

import urllib.error
import urllib.parse
import urllib.request
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shardlearn.functions.images import looks_intact, bytes_look_intact
from shardlearn.operators.skew import (
    skew_aware_join,
    broadcast_if_small,
    prefilter_by_keys,
)
from shardlearn.runtime import materialize, parallelism, ship_package

TIMEOUT = 30.0

_RESPONSE_SCHEMA = pa.schema(
    {"url": pa.string(), "status": pa.int32(), "body": pa.binary()}
)


class FetchResponse(NamedTuple):
    """An HTTP status and body; both are None if no response was received."""

    status: int | None = None
    body: bytes | None = None


class Fetcher(ABC):
    """Interface that jobs use to download URLs."""

    @abstractmethod
    def fetch(self, urls: DataFrame) -> DataFrame:
        """Request each ``url`` and return ``url``, ``status`` and ``body``. Input URLs must be unique."""

    @abstractmethod
    def fetch_until_enough(self, candidates: DataFrame) -> DataFrame:
        """Fetch each class's photos in ``attempt_order`` until ``lacking`` of them look intact.

        A ``settled`` photo is not requested, and counts toward the quota if ``is_held`` is true. Returns the photos
        processed, with their ``status``, if any, and their ``body`` if it looks like an intact image.
        """


def http_get(url: str, timeout: float = TIMEOUT) -> FetchResponse:
    """Send one GET request with an inactivity timeout of ``timeout`` seconds and no size or total time limit.

    Schemes other than HTTP(S) are rejected so that an index cannot reference an executor's local files.
    """
    if urllib.parse.urlsplit(url).scheme not in ("http", "https"):
        raise ValueError(f"Not a web address: {url!r}")
    try:
        with urllib.request.urlopen(
            urllib.parse.quote(url, safe="%/:=&?~#+!$,;'@()*[]"), timeout=timeout
        ) as response:
            return FetchResponse(response.status, response.read())
    except urllib.error.HTTPError as error:
        return FetchResponse(error.code)


@dataclass(frozen=True)
class UrlFetcher(Fetcher):
    """Calls ``get(url) -> (status, body)`` on several threads per task, without retries.

    Any exception raised by ``get`` is treated as no response.
    """

    get: Callable[[str], tuple[int | None, bytes | None]] = http_get
    threads: int = 16

    def fetch(self, urls: DataFrame) -> DataFrame:
        ship_package(urls.sparkSession)
        return urls.select("url").mapInArrow(
            self._answer_batches, "url string, status int, body binary"
        )

    def fetch_until_enough(self, candidates: DataFrame) -> DataFrame:
        """Fetch each class within one task, in batches sized to the number of images it still needs."""
        ship_package(candidates.sparkSession)
        schema = StructType(
            [*candidates.schema, *StructType.fromDDL("status int, body binary")]
        )
        by_class = candidates.repartition(
            parallelism(candidates.sparkSession), "landmark_id"
        )
        sorted_df = by_class.sortWithinPartitions("landmark_id", "attempt_order")
        return sorted_df.mapInArrow(
            partial(self._answer_classes, schema=to_arrow_schema(schema)), schema
        )

    def _answer_classes(
        self, batches: Iterator[pa.RecordBatch], schema: pa.Schema
    ) -> Iterator[pa.RecordBatch]:
        photos = (photo for batch in batches for photo in batch.to_pylist())
        classes = groupby(photos, itemgetter("landmark_id", "lacking"))
        results = (
            row
            for (_, n_needed), candidates in classes
            for row in self._run_waves(candidates, n_needed)
        )
        while rows := list(islice(results, 8 * self.threads)):
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _run_waves(self, candidates: Iterator[dict], n_needed: int) -> Iterator[dict]:
        while batch := list(islice(candidates, n_needed)):
            responses = iter(
                self._answer_all([photo for photo in batch if photo["settled"] is None])
            )
            for photo in batch:
                status, body = FetchResponse() if photo["settled"] else next(responses)
                looks_valid = status == 200 and bytes_look_intact(body)
                if looks_valid or photo["is_held"]:
                    n_needed -= 1
                yield photo | {"status": status, "body": body if looks_valid else None}

    def _answer_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        chunk_size = 8 * self.threads
        for batch in batches:
            for start in range(0, batch.num_rows, chunk_size):
                requests = batch.slice(start, chunk_size).to_pylist()
                responses = self._answer_all(requests)
                rows = [
                    request | response._asdict()
                    for request, response in zip(requests, responses)
                ]
                yield pa.RecordBatch.from_pylist(rows, _RESPONSE_SCHEMA)

    def _answer_all(self, requests: list[dict]) -> list[FetchResponse]:
        with ThreadPoolExecutor(self.threads) as pool:
            return list(pool.map(self._answer, requests))

    def _answer(self, request: dict) -> FetchResponse:
        try:
            return FetchResponse(*self.get(request["url"]))
        except Exception:
            return FetchResponse()


class RecordedFetcher(Fetcher):
    """Serves responses from a table of ``url``, ``status`` and ``body``, such as a previous crawl.

    URLs must be unique in the table and are matched exactly; an unmatched URL is treated as no response.
    """

    def __init__(self, responses: DataFrame) -> None:
        self.responses = responses.select("url", "status", "body")

    def fetch(self, urls: DataFrame) -> DataFrame:
        return urls.select("url").join(
            prefilter_by_keys(self.responses, urls, ["url"], or_bloom=True),
            "url",
            "left",
        )

    def fetch_until_enough(self, candidates: DataFrame) -> DataFrame:
        """Find each class's cutoff with a running count over narrow rows, and only then join the response bodies."""
        is_pending = F.col("settled").isNull()
        looks_valid = (F.col("status") == 200) & looks_intact(F.col("body"))
        # Checkpoint the candidates: they are read up to three times, and may be a small subset of a long queue.
        candidates = materialize(candidates)
        responses = prefilter_by_keys(
            self.responses, candidates.where(is_pending), ["url"], or_bloom=True
        )
        response_metadata = responses.withColumn("promising", looks_valid).drop("body")
        joined = skew_aware_join(
            candidates, response_metadata, ["url"], salt_by="id", how="left"
        ).withColumns(
            {
                "status": F.when(is_pending, F.col("status")),
                "promising": (is_pending & F.col("promising")).eqNullSafe(True),
            }
        )
        preceding_window = (
            Window.partitionBy("landmark_id")
            .orderBy("attempt_order")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        with_counts = joined.withColumn(
            "found",
            F.count_if(F.col("promising") | F.col("is_held")).over(preceding_window),
        )
        processed = materialize(with_counts.where("found < lacking").drop("found"))
        downloads = self.responses.drop("status").join(
            broadcast_if_small(processed.where("promising")), "url"
        )
        # Decoding is expensive relative to the input size, so Spark would use too few tasks by default.
        downloads = downloads.repartition(parallelism(candidates.sparkSession), "id")
        return downloads.unionByName(
            processed.where("NOT promising"), allowMissingColumns=True
        ).drop("promising")
