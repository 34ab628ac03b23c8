"""Write pages to deduplicated ``.warc.gz`` archives and read them back with digest verification."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shardlearn.llm.texts import prepare_workers, utf8
from shardlearn.llm.warc_records import encode_record, read_records
from shardlearn.operators.skew import skew_aware_join, broadcast_if_small, number_rows
from shardlearn.runtime import materialize
from shardlearn.sources import files
from shardlearn.sources.versioned import latest_commit, new_commit

# Standard WARC profile for a revisit record whose payload is stored in another record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_PAGE_ID_HEADER = "Page-Id"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_URL_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"
_MANIFEST = "manifest"
_MANIFEST_SCHEMA = "path string, n_records bigint"
_BATCH_BYTES = 4 << 20
_BATCH_RECORDS = 4096


def write_archives(
    pages_df: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 1 << 30,
    level: int = 6,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html``, and return each archive's ``path``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is written as a
    response and the rest as revisits. A task rolls over to a new archive once it reaches ``archive_bytes``. Retries
    are safe because each task attempt uses unique file names and only successful attempts enter the manifest.

    Null html is written as an empty payload, and payload size is unlimited. URLs are percent-encoded as needed,
    and null or empty URLs become ``about:blank``. A page with a null id is always a response. Duplicate rows are
    all written, with the same record type. Other columns are ignored.
    """
    spark = pages_df.sparkSession
    prepare_workers(spark)
    df = pages_df.select(
        F.col("page_id").cast("bigint"), "url", utf8("html").alias("payload")
    )
    df = df.withColumn("digest", F.sha2("payload", 256))
    duplicate_digests_df = (
        df.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.max("page_id").alias("last"))
        .where("original < last")
    )
    df = skew_aware_join(
        df, duplicate_digests_df.drop("last"), ["digest"], salt_by="page_id", how="left"
    )
    df = df.withColumn(
        "original", F.when(F.col("original") < F.col("page_id"), F.col("original"))
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    with new_commit(spark, folder) as commit:
        write_partition = partial(
            _write_warc_files,
            folder=files.qualify_path(spark, commit),
            size=archive_bytes,
            level=level,
            date=date,
        )
        df.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
            files.subpath(commit, _MANIFEST)
        )
    return list_archives(spark, folder)


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return each archive ``path`` in the latest commit, falling back to a recursive listing of ``.warc.gz`` files."""
    commit = latest_commit(spark, folder)
    if commit is not None:
        return (
            spark.read.schema(_MANIFEST_SCHEMA)
            .parquet(files.subpath(commit, _MANIFEST))
            .select("path")
        )
    options = {"pathGlobFilter": "*.warc.gz", "recursiveFileLookup": "true"}
    return spark.read.load(str(folder), "binaryFile", **options).select("path")


def read_archives(archives_df: DataFrame) -> DataFrame:
    """Read the archives in the ``path`` column into one row per record, streaming each file in its own task.

    Each row has the ``path`` and ``offset`` of its gzip member, a ``status`` (see ``Record``), all ``headers``,
    common headers as separate columns, and the ``payload`` without HTTP headers. Corrupt records never fail the
    job, and empty files produce no rows.
    """
    prepare_workers(archives_df.sparkSession)
    schema = StructType.fromDDL(
        "path string, offset bigint, status string, headers map<string,string>, payload binary"
    )
    paths_df = materialize(
        archives_df.select("path").where(F.col("path").isNotNull()).distinct()
    )
    partitioned_df = number_rows(paths_df, ["path"]).repartitionById(
        max(1, paths_df.count()), F.col("position").cast("int")
    )
    headers = F.col("headers")
    return partitioned_df.mapInArrow(
        partial(_read_warc_files, schema=to_arrow_schema(schema)), schema
    ).withColumns(
        {
            "record_type": headers["warc-type"],
            "record_id": headers["warc-record-id"],
            "refers_to_id": headers["warc-refers-to"],
            "url": headers["warc-target-uri"],
            "page_id": headers[_PAGE_ID_HEADER.lower()].try_cast("bigint"),
        }
    )


def describe_pages(records_df: DataFrame) -> DataFrame:
    """Return ``page_id``, ``record_type`` and the full payload's size and SHA-256 for each valid response or revisit.

    A revisit takes its size and digest from the referenced response, whose page id is in ``refers_to``. These
    values are null if that response is missing or corrupt.
    """
    pages_df = records_df.where(
        (F.col("status") == "ok") & F.col("record_type").isin("response", "revisit")
    )
    payload_metadata = F.struct(
        F.length("payload").cast("bigint").alias("size"),
        F.sha2("payload", 256).alias("digest"),
    )
    pages_df = materialize(
        pages_df.select(
            "page_id",
            "record_type",
            "record_id",
            "refers_to_id",
            payload_metadata.alias("facts"),
        )
    )
    responses_df, revisits_df = (
        pages_df.where(F.col("record_type") == record_type)
        for record_type in ("response", "revisit")
    )
    originals_df = responses_df.select("record_id", "page_id", "facts").toDF(
        "refers_to_id", "refers_to", "facts"
    )
    referenced_df = originals_df.join(
        broadcast_if_small(revisits_df.select("refers_to_id").distinct()),
        "refers_to_id",
        "left_semi",
    )
    resolved_df = skew_aware_join(
        revisits_df.drop("facts"),
        referenced_df.dropDuplicates(["refers_to_id"]),
        ["refers_to_id"],
        "record_id",
        how="left",
    )
    return responses_df.unionByName(resolved_df, allowMissingColumns=True).select(
        "page_id",
        F.col("facts.size").alias("payload_bytes"),
        F.col("facts.digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def _write_warc_files(
    batches: Iterator[pa.RecordBatch], folder: str, size: int, level: int, date: str
) -> Iterator[pa.RecordBatch]:
    records = (
        _encode_page_record(page, date, level)
        for batch in batches
        for page in batch.to_pylist()
    )
    filesystem, fs_folder = files.resolve_arrow_path(folder)
    for first_record in records:
        filename = f"{uuid.uuid4().hex}.warc.gz"
        filesystem.create_dir(fs_folder)
        n_records = 0
        with filesystem.open_output_stream(
            files.subpath(fs_folder, filename), None, _BATCH_BYTES
        ) as archive:
            for record in chain([first_record], records):
                archive.write(record)
                n_records += 1
                if archive.tell() >= size:
                    break
        yield pa.record_batch(
            {"path": [files.subpath(folder, filename)], "n_records": [n_records]}
        )


def _encode_page_record(page: dict, date: str, level: int) -> bytes:
    is_revisit = page["original"] is not None
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["digest"], date),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", _URL_PUNCTUATION),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
        _PAGE_ID_HEADER: page["page_id"],
    }
    http_headers = _HTTP_HEAD % len(page["payload"])
    if not is_revisit:
        return encode_record(headers, http_headers + page["payload"], level)
    revisit_headers = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(page["original"], page["digest"], date),
    }
    return encode_record(headers | revisit_headers, http_headers, level)


def _record_id(page_id: int | None, digest: str, date: str) -> str:
    # Use a deterministic id so that a revisit can reference a response written by another task.
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{page_id}/{digest}').urn}>"


def _read_warc_files(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows, n_bytes = [], 0
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        filesystem, fs_path = files.resolve_arrow_path(path)
        with filesystem.open_input_file(fs_path) as archive:
            for record in read_records(archive):
                rows.append({"path": path, **record._asdict()})
                n_bytes += len(record.payload or b"")
                if n_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_RECORDS:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)
