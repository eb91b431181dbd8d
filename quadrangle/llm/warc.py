"""Read and write sharded WARC archives whose bytes are reproducible on any cluster.

Pages are sorted by id and range-partitioned into shards by exact cumulative size rather than by
sampling. A task writes each shard as one gzip member per record and rolls over to a new file before
exceeding the size limit. Files are renamed to their final name, which includes their checksum, only
once complete, so task retries are idempotent. The latest committed manifest defines the archive.

Tasks access the target through ``pyarrow.fs``: a shared mount, HDFS or an object store. An
inaccessible target raises ``OSError`` before any work is done.
"""

import hashlib
import io
import json
import math
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quadrangle.llm.corpus import fingerprint, or_empty
from quadrangle.llm.frames import with_running_totals
from quadrangle.llm.warc_records import (
    build_warcinfo_record,
    build_page_record,
    read_pages,
)
from quadrangle.llm.words import SLICE_BYTES, text_slices
from quadrangle.operators.joins import lookup_join, union_all
from quadrangle.sources.folders import output_folder
from quadrangle.sources.scratch import materialize_with_metrics
from quadrangle.sources.task_files import task_file_system
from quadrangle.sources.versioned import WRITE_ID, VersionedTable

MAX_SHARDS = 1 << 16
"""Maximum shard count, which bounds the list of shard boundaries. Shards exceed ``shard_bytes`` if necessary."""

_HEADER_BYTES = 500
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_PAGE_KEY = ["page_id", "url", "fingerprint"]
_MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "shard": pa.int32(),
        "n_pages": pa.int64(),
        "n_bytes": pa.int64(),
        "sha256": pa.string(),
    }
)
_PAGES_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "file": pa.string(),
    }
)

Folder = tuple[FileSystem, str]


def write_warc(
    pages_df: DataFrame,
    target: str,
    *,
    shard_bytes: int = 64 << 20,
    file_bytes: int = 16 << 20,
    revisit_bytes: int = 0,
    captured_at: datetime = datetime(1970, 1, 1),
) -> DataFrame:
    """Write ``page_id, url, html`` rows to an archive at ``target`` and return its manifest, one row per file.

    Each shard holds about ``shard_bytes`` of pages. Each file holds at most ``file_bytes`` after compression,
    unless a single record is larger, since records are never split. Payloads of at least ``revisit_bytes``
    are deduplicated: the first page by id and URL is written as a response record and the rest as revisit
    records. All records use ``captured_at`` as their UTC timestamp.

    Null HTML becomes an empty payload. Null ids sort first, and null ids and URLs round-trip as null.
    Spaces, control characters and non-ASCII characters in URLs are percent-encoded. Duplicate rows produce
    one record, other columns are ignored, and empty input produces an empty manifest. Files from previous
    runs are not deleted.
    """
    spark = pages_df.sparkSession
    target = output_folder(spark, target)
    warc_date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    resolved_target = task_file_system(target)
    payloads_df = pages_df.select(
        "page_id",
        "url",
        fingerprint("html"),
        or_empty("html").cast("binary").alias("payload"),
    )
    metadata_df, metrics = materialize_with_metrics(
        payloads_df.select(
            *_PAGE_KEY, F.octet_length("payload").cast("bigint").alias("size")
        ),
        total=F.sum(F.col("size") + _HEADER_BYTES),
    )
    start_ids = _shard_starts(
        metadata_df, max(shard_bytes, math.ceil((metrics["total"] or 0) / MAX_SHARDS))
    )

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row_slice in text_slices(batch["payload"])
            for row in batch[row_slice].to_pylist()
        )
        for shard, shard_rows in groupby(rows, itemgetter("shard")):
            entries = _write_shard(
                resolved_target,
                shard,
                _generate_records(shard_rows, warc_date),
                file_bytes,
                warc_date,
            )
            yield pa.RecordBatch.from_pylist(list(entries), _MANIFEST_SCHEMA)

    # Each revisit marker row sorts immediately before its page, so payloads are shuffled only once.
    manifest_df = (
        union_all([payloads_df, _find_revisits(metadata_df, revisit_bytes)])
        .withColumn("shard", _find_shard(F.col("page_id"), start_ids))
        .repartitionById(max(len(start_ids), 1), "shard")
        .sortWithinPartitions("shard", *_PAGE_KEY, F.col("original").isNull())
        .mapInArrow(write_shards, from_arrow_schema(_MANIFEST_SCHEMA))
    )
    return VersionedTable(spark, f"{target}/manifest").replace(manifest_df)


def read_warc(spark: SparkSession, target: str) -> DataFrame:
    """Stream the files in an archive's manifest, validating record digests and per-file page counts.

    Returns ``page_id, url, record_type, record_id, refers_to, payload_bytes, payload_digest, payload,
    file``. Revisit records have a null payload and report the size and digest of the original payload.
    """
    target = output_folder(spark, target)
    resolved_target = task_file_system(target)
    manifest_df = (
        VersionedTable(spark, f"{target}/manifest")
        .read(from_arrow_schema(_MANIFEST_SCHEMA))
        .drop(WRITE_ID)
    )

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from _read_file(resolved_target, entry)

    n_partitions = min(max(manifest_df.count(), 1), MAX_SHARDS)
    return manifest_df.repartitionByRange(n_partitions, "file").mapInArrow(
        read_files, from_arrow_schema(_PAGES_SCHEMA)
    )


def _find_revisits(metadata_df: DataFrame, revisit_bytes: int) -> DataFrame:
    page = F.struct("page_id", "url")
    eligible_df = metadata_df.where(F.col("size") >= revisit_bytes)
    groups_df = eligible_df.groupBy("fingerprint").agg(
        F.min(page).alias("original"), F.count("*").alias("n_pages")
    )
    duplicates_df = lookup_join(
        eligible_df, groups_df.where("n_pages > 1"), ["fingerprint"]
    )
    return duplicates_df.where(page != F.col("original")).select(*_PAGE_KEY, "original")


def _shard_starts(metadata_df: DataFrame, shard_bytes: int) -> list[int]:
    """Return the first page id of each shard."""
    grouped = metadata_df.where("page_id IS NOT NULL").groupBy("page_id")
    sizes_df = grouped.agg(F.sum(F.col("size") + _HEADER_BYTES).alias("size"))
    cumulative_df = with_running_totals(sizes_df, ["page_id"], {"reached": "size"})
    shards_df = cumulative_df.groupBy(
        F.expr(f"(reached - size) div {shard_bytes}")
    ).agg(F.min("page_id").alias("start"))
    return sorted(row.start for row in shards_df.collect())


def _find_shard(page_id: Column, start_ids: list[int]) -> Column:
    """Binary search for the last shard whose start id is at most ``page_id``."""
    boundaries = F.from_json(F.lit(json.dumps(start_ids)), "array<bigint>")
    steps = F.lit([1 << bit for bit in range(len(start_ids).bit_length(), -1, -1)])
    return F.aggregate(
        steps,
        F.lit(0),
        lambda idx, step: F.when(
            F.get(boundaries, idx + step) <= page_id, idx + step
        ).otherwise(idx),
    )


def _generate_records(rows: Iterable[dict], warc_date: str) -> Iterator[bytes]:
    for (page_id, url, _), page_rows in groupby(rows, itemgetter(*_PAGE_KEY)):
        original = None
        for row in page_rows:
            original = original or row["original"]
            payload = row["payload"]
        yield build_page_record(page_id, url, payload, original, warc_date)


def _gzip_member(record: bytes) -> bytes:
    compressor = zlib.compressobj(wbits=_GZIP_WBITS)
    return compressor.compress(record) + compressor.flush()


def _write_shard(
    target: Folder,
    shard: int,
    records: Iterable[bytes],
    file_bytes: int,
    warc_date: str,
) -> Iterator[dict]:
    """Write one shard and yield a manifest entry for each output file."""
    file_system, folder = target
    file_system.create_dir(folder)
    members = map(_gzip_member, records)
    member, file_index = next(members, None), 0
    while member is not None:
        stem = f"part-{shard:05d}-{file_index:05d}"
        temp_path = f"{folder}/.{stem}-{uuid.uuid4().hex}.open"
        warcinfo = _gzip_member(build_warcinfo_record(stem, warc_date))
        checksum = hashlib.sha256(warcinfo)
        n_bytes = len(warcinfo)
        n_pages = 0
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=SLICE_BYTES
        ) as stream:
            stream.write(warcinfo)
            while member is not None and (
                not n_pages or n_bytes + len(member) <= file_bytes
            ):
                stream.write(member)
                checksum.update(member)
                n_bytes, n_pages, member = (
                    n_bytes + len(member),
                    n_pages + 1,
                    next(members, None),
                )
        filename = f"{stem}-{checksum.hexdigest()[:16]}.warc.gz"
        file_system.move(temp_path, f"{folder}/{filename}")
        yield {
            "file": filename,
            "shard": shard,
            "n_pages": n_pages,
            "n_bytes": n_bytes,
            "sha256": checksum.hexdigest(),
        }
        file_index += 1


def _read_file(target: Folder, entry: dict) -> Iterator[pa.RecordBatch]:
    file_system, folder = target
    pages, buffered_bytes, n_pages = [], 0, 0
    with file_system.open_input_stream(
        f"{folder}/{entry['file']}", compression="gzip"
    ) as stream:
        for n_pages, page in enumerate(
            read_pages(io.BufferedReader(stream, SLICE_BYTES)), start=1
        ):
            pages.append(page | {"file": entry["file"]})
            buffered_bytes += page["payload_bytes"] + _HEADER_BYTES
            if buffered_bytes >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(pages, _PAGES_SCHEMA)
                pages, buffered_bytes = [], 0
    if n_pages != entry["n_pages"]:
        raise ValueError(
            f"{entry['file']} holds {n_pages} pages, but the manifest lists {entry['n_pages']}"
        )
    yield pa.RecordBatch.from_pylist(pages, _PAGES_SCHEMA)
