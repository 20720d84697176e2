"""Read WARC files and reassemble segmented records."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    count_if,
    greatest,
    lit,
    octet_length,
    sort_array,
    struct,
    when,
)

from watchmart.llm import files
from watchmart.llm.corpus import FINGERPRINT_COLUMNS, fingerprint, concat_binary
from watchmart.llm.tasks import (
    SLICE_BYTES,
    Batches,
    Columns,
    rows_to_columns,
    map_batches,
    slice_batches,
)
from watchmart.llm.warc_format import (
    FramingError,
    http_payload,
    parse_records,
    drain_parts,
    stream_http_payload,
)
from watchmart.llm.warc_writer import PAGE_ID_FIELD
from watchmart.operators.joins import lookup_join
from watchmart.workspace import materialize

MAX_RECORD_BYTES = 256 << 20

# Maps each metadata column to its source WARC header.
_METADATA_HEADERS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "content_type": "content-type",
    "refers_to": "warc-refers-to",
    "declared_digest": "warc-payload-digest",
    "page_id": PAGE_ID_FIELD.lower(),
}
_SEGMENT_HEADERS = {
    "origin": "warc-segment-origin-id",
    "number": "warc-segment-number",
    "total_length": "warc-segment-total-length",
    "segment_length": "content-length",
}
_METADATA_COLUMNS = ("file", *_METADATA_HEADERS)
_PAYLOAD_HEADER_COLUMNS = ("record_type", "content_type", "declared_digest")
_PAYLOAD_SCHEMA = (
    "status string, payload_bytes long, payload_digest string, payload binary"
)
_FIELD_BYTES = 512
# Minimum memory cost of collecting a segment, even an empty one.
_MIN_SEGMENT_BYTES = 64


def read_archives(
    spark: SparkSession,
    folder: str,
    pattern: str = "*.{warc,warc.gz}",
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Recursively read the plain or gzipped WARC files in a folder, returning one row per logical record.

    Segments are grouped by origin record id across files, deduplicated and concatenated in segment number order.
    Segment numbers and lengths are validated first, so that only segments of valid records are shuffled. The files
    are scanned twice: eagerly for segments, and lazily for unsegmented records.

    The columns are `file`, `record_id`, `record_type`, `url`, `date`, `content_type`, `refers_to`, `declared_digest`,
    `page_id`, `payload` (without HTTP headers or chunk framing), `payload_digest` (base32 SHA-1), `status` and
    `payload_bytes`. Revisit records have no payload. A record larger than the per-row limit `max_record_bytes`,
    segmented or not, is validated as a stream: its length, digest and status are set, but `payload` is null.

    Corrupt records never fail the job or get dropped. They have a null payload and, instead of `complete`, the status

    - `missing_segments`, `conflicting_segments` (different segments share a number) or `length_mismatch`;
    - `bad_framing` (malformed HTTP message or chunks) or `digest_mismatch`;
    - `unreadable`: a single row representing the remainder of a truncated or corrupt file.
    """
    files_df = spark.read.format("binaryFile").load(
        folder, pathGlobFilter=pattern, recursiveFileLookup=True
    )
    paths_df = files_df.select(col("_metadata.file_path").alias("path"))
    scan = partial(_scan_files, max_record_bytes=max_record_bytes)
    record_schema = f"{_build_string_schema(_METADATA_COLUMNS)}, {_PAYLOAD_SCHEMA}"
    unsegmented_df = map_batches(
        paths_df, partial(scan, segmented=False), record_schema
    )
    segment_schema = f"{_build_string_schema((*_METADATA_COLUMNS, *_SEGMENT_HEADERS))}, part long, block binary"
    reassembled_df, oversized_df = _reassemble_segments(
        map_batches(paths_df, partial(scan, segmented=True), segment_schema),
        max_record_bytes,
    )
    extracted_df = map_batches(
        reassembled_df,
        lambda batches: map(_extract_payloads, slice_batches(batches, "block")),
        record_schema,
    )
    records_df = unsegmented_df.union(extracted_df).union(
        map_batches(oversized_df, _stream_segmented_records, record_schema)
    )
    records_df = records_df.select(
        *_METADATA_COLUMNS, "payload", "payload_digest", "status", "payload_bytes"
    )
    return records_df.withColumn("page_id", col("page_id").try_cast("long"))


def list_captures(records_df: DataFrame) -> DataFrame:
    """List responses and revisits with their payload size and digest, resolving each revisit to its original response.

    Returns `page_id`, `payload_bytes`, `payload_digest`, `record_type`, `refers_to` (the `page_id` of the response),
    `url` and `status`. A revisit whose original is missing or corrupt has the status `unresolved`.
    """
    metadata_df = materialize(records_df.drop("payload"), "captures")
    captures_df = metadata_df.filter(
        col("record_type").isin("response", "revisit") | (col("status") != "complete")
    )
    responses_df = metadata_df.filter(
        "record_type = 'response' AND status = 'complete'"
    )
    original = F.max(struct("page_id", "payload_bytes", "payload_digest")).alias(
        "original"
    )
    originals_df = responses_df.groupBy(col("record_id").alias("refers_to")).agg(
        original
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits_df = lookup_join(
        captures_df.filter(is_revisit), originals_df, ["refers_to"], "left"
    )
    return revisits_df.unionByName(
        captures_df.filter(~is_revisit), allowMissingColumns=True
    ).select(
        "page_id",
        coalesce("payload_bytes", "original.payload_bytes").alias("payload_bytes"),
        coalesce("payload_digest", "original.payload_digest").alias("payload_digest"),
        "record_type",
        col("original.page_id").alias("refers_to"),
        "url",
        when(is_revisit & col("original").isNull(), "unresolved")
        .otherwise(col("status"))
        .alias("status"),
    )


def _build_string_schema(columns: tuple[str, ...]) -> str:
    return ", ".join(f"{name} string" for name in columns)


def _scan_files(
    paths: Batches, segmented: bool, max_record_bytes: int
) -> Iterator[Columns]:
    """Yield size-bounded batches of segment parts if `segmented` is set, otherwise of parsed unsegmented records."""
    rows, batch_bytes = [], 0
    for path in (path for batch in paths for path in batch["path"].to_pylist()):
        for row in _read_file_rows(unquote(path), segmented, max_record_bytes):
            rows.append(row)
            batch_bytes += len(row[-1] or b"") + _FIELD_BYTES
            if batch_bytes >= SLICE_BYTES:
                yield rows_to_columns(rows, len(row))
                rows, batch_bytes = [], 0
    if rows:
        yield rows_to_columns(rows, len(rows[0]))


def _read_file_rows(
    path: str, segmented: bool, max_record_bytes: int
) -> Iterator[tuple]:
    with files.open_file(path) as file:
        stream = io.BufferedReader(file, SLICE_BYTES)
        if stream.peek(2).startswith(b"\x1f\x8b"):
            stream = gzip.GzipFile(fileobj=stream)
        try:
            for headers, parts in parse_records(stream):
                if (
                    _SEGMENT_HEADERS["number"] in headers
                    or headers.get("warc-type") == "continuation"
                ) != segmented:
                    continue
                metadata = path, *map(headers.get, _METADATA_HEADERS.values())
                if segmented:
                    for part_index, part in enumerate(parts):
                        yield *metadata, *map(
                            headers.get, _SEGMENT_HEADERS.values()
                        ), part_index, part
                else:
                    block = (
                        b"".join(parts)
                        if int(headers["content-length"]) <= max_record_bytes
                        else parts
                    )
                    payload_fields = _extract_payload(
                        block,
                        "complete",
                        *(
                            headers.get(_METADATA_HEADERS[name])
                            for name in _PAYLOAD_HEADER_COLUMNS
                        ),
                    )
                    drain_parts(parts)
                    yield *metadata, *payload_fields
        except (FramingError, EOFError, gzip.BadGzipFile, zlib.error):
            if not segmented:
                yield path, *[None] * len(
                    _METADATA_HEADERS
                ), "unreadable", None, None, None


def _reassemble_segments(
    segments_df: DataFrame, max_record_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return one row per reassembled or corrupt record, and oversized records' sorted parts, partitioned by origin."""
    normalized_df = segments_df.select(
        coalesce("origin", "record_id").alias("origin"),
        coalesce(col("number").try_cast("long"), lit(0)).alias("number"),
        col("total_length").try_cast("long").alias("total_length"),
        col("segment_length").try_cast("long").alias("segment_length"),
        "part",
        struct(*_METADATA_COLUMNS).alias("described"),
        octet_length("block").alias("length"),
        *fingerprint("block"),
        "block",
    )
    staged_df = materialize(normalized_df, "segments", compression="zstd")
    excluded_df = materialize(
        _validate_segments(staged_df, max_record_bytes).filter("status <> 'complete'"),
        "ungathered",
    )
    corrupt_df = excluded_df.filter("status <> 'too_large'")
    too_large_df = excluded_df.filter("status = 'too_large'")
    valid_df = lookup_join(
        staged_df, excluded_df.select("origin"), ["origin"], "left_anti", null_safe=True
    )
    block = concat_binary(
        sort_array(collect_set(struct("number", "part", "block")))["block"]
    )
    reassembled_df = valid_df.groupBy("origin").agg(
        _first_segment_metadata(), block.alias("block"), lit("complete").alias("status")
    )
    records_df = reassembled_df.unionByName(
        corrupt_df, allowMissingColumns=True
    ).select("origin", "described.*", "block", "status")
    sort_keys = ["origin", "number", "part", "described"]
    oversized_df = lookup_join(
        staged_df,
        too_large_df.select("origin"),
        ["origin"],
        "left_semi",
        null_safe=True,
    )
    oversized_df = (
        oversized_df.select(*sort_keys, "block")
        .repartition("origin")
        .sortWithinPartitions(*sort_keys)
    )
    return (
        records_df.withColumn("record_id", col("origin")).drop("origin"),
        oversized_df,
    )


def _validate_segments(segments_df: DataFrame, max_record_bytes: int) -> DataFrame:
    """Compute the `status` of each origin record using fixed-size aggregates, without reading the `block` column."""
    signature = struct("length", "segment_length", "total_length", *FINGERPRINT_COLUMNS)
    parts_df = segments_df.groupBy("origin", "number", "part").agg(
        F.min("described").alias("described"),
        F.max("length").alias("length"),
        F.max("total_length").alias("total_length"),
        (F.min(signature) != F.max(signature)).alias("conflicting"),
    )
    is_too_large = F.sum(greatest("length", lit(_MIN_SEGMENT_BYTES))) > max_record_bytes
    n_segments = count_if(col("part") == 0)
    has_gaps = (
        (F.min("number") != 1)
        | (F.max("number") != n_segments)
        | F.max("total_length").isNull()
    )
    status = (
        when(bool_or("conflicting"), "conflicting_segments")
        .when(has_gaps, "missing_segments")
        .when(F.sum("length") != F.max("total_length"), "length_mismatch")
        .when(is_too_large, "too_large")
        .otherwise("complete")
    )
    return parts_df.groupBy("origin").agg(
        _first_segment_metadata(), status.alias("status")
    )


def _first_segment_metadata() -> Column:
    return F.min(struct("number", "described"))["described"].alias("described")


def _stream_segmented_records(batches: Batches) -> Iterator[Columns]:
    """Validate each segmented record by streaming its sorted parts, which may span multiple batches."""
    rows = (
        row for batch in slice_batches(batches, "block") for row in batch.to_pylist()
    )
    unique_rows = (
        next(duplicates)
        for _, duplicates in groupby(rows, itemgetter("origin", "number", "part"))
    )
    for origin_id, parts in groupby(unique_rows, itemgetter("origin")):
        first_part = next(parts)
        metadata = first_part["described"] | {"record_id": origin_id}
        blocks = (part["block"] for part in chain([first_part], parts))
        payload_fields = _extract_payload(
            blocks, "complete", *map(metadata.get, _PAYLOAD_HEADER_COLUMNS)
        )
        yield [
            [value]
            for value in (*map(metadata.get, _METADATA_COLUMNS), *payload_fields)
        ]


def _extract_payloads(batch: pa.RecordBatch) -> Columns:
    inputs = (
        batch[name].to_pylist()
        for name in ("block", "status", *_PAYLOAD_HEADER_COLUMNS)
    )
    return *(batch[name] for name in _METADATA_COLUMNS), *rows_to_columns(
        list(map(_extract_payload, *inputs)), 4
    )


def _extract_payload(
    block: bytes | Iterable[bytes],
    status: str,
    record_type: str | None,
    content_type: str | None,
    declared_digest: str | None,
) -> tuple[str, int | None, str | None, bytes | None]:
    """Return a record's status, payload length, digest and payload. The payload is None if `block` is streamed."""
    if status != "complete" or record_type == "revisit":
        return status, None, None, None
    is_http = (content_type or "").lower().startswith("application/http")
    payload, length, sha1 = None, 0, hashlib.sha1()
    try:
        if isinstance(block, bytes):
            parts = [payload := http_payload(block) if is_http else block]
        else:
            parts = stream_http_payload(block) if is_http else block
        for part in parts:
            sha1.update(part)
            length += len(part)
    except FramingError:
        return "bad_framing", None, None, None
    digest = base64.b32encode(sha1.digest()).decode()
    algorithm, _, expected_digest = (declared_digest or "").upper().partition(":")
    if algorithm == "SHA1" and expected_digest not in (
        digest,
        sha1.hexdigest().upper(),
    ):
        return "digest_mismatch", None, None, None
    return status, length, digest, payload
