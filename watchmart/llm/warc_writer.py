"""Write web pages to WARC files, deduplicating identical payloads."""

from __future__ import annotations

import base64
import gzip
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from uuid import NAMESPACE_URL, uuid5

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length, sha1, unhex, xxhash64

from watchmart.llm import files
from watchmart.llm.corpus import deduplicate_by_id, sanitize_text, exclude_ids
from watchmart.llm.tasks import Batches, Columns, map_batches, slice_batches
from watchmart.llm.warc_format import encode_chunks, format_record, sha1_base32
from watchmart.operators.joins import lookup_join
from watchmart.workspace import materialize, materialized

# The standard WARC revisit profile for duplicate payloads.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID_FIELD = "Page-ID"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"


@dataclass(frozen=True)
class ArchiveLayout:
    """Size settings for WARC records and files.

    Payloads are encoded as HTTP chunks of `chunk_bytes`. Messages longer than `segment_bytes` are split into
    continuation records, which may span files because the writer rolls over as soon as a file reaches `file_bytes`.
    Payloads shorter than `min_revisit_bytes` are not deduplicated.
    """

    chunk_bytes: int = 4 << 10
    segment_bytes: int = 16 << 10
    file_bytes: int = 128 << 20
    min_revisit_bytes: int = 0

    def __post_init__(self) -> None:
        if min(self.chunk_bytes, self.segment_bytes, self.file_bytes) < 1:
            raise ValueError("chunks, segments and files hold at least one byte")


@materialized
def write_archives(
    pages: DataFrame,
    folder: str,
    layout: ArchiveLayout = ArchiveLayout(),
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write pages to `.warc.gz` files in a new folder and return a manifest of `file`, `records` and `bytes`.

    The payload is the UTF-8 encoded `html`, or empty if null. Among pages with identical payloads, the one with the
    highest `page_id` is written as a response and the rest as revisit records that reference it. The id is stored in
    the `Page-ID` header. A missing `url` defaults to `about:blank`.

    Rows with a null id are dropped, and the rest are deduplicated by id, keeping the greatest `html`. Empty input
    produces no files. Other columns are ignored.
    """
    folder = files.create_empty_folder(pages.sparkSession, folder)
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    pages = pages.select(
        col("page_id").cast("long").alias("page_id"),
        sanitize_text("url"),
        sanitize_text("html"),
    )
    pages = deduplicate_by_id(pages, "page_id", "html")
    revisits_df = _find_revisits(pages, layout.min_revisit_bytes)
    responses_df = exclude_ids(pages, revisits_df, "page_id").withColumn(
        "html", col("html").cast("binary")
    )

    def write_partition(batches: Batches) -> Iterator[Columns]:
        rows = (
            page
            for batch in slice_batches(batches, "html")
            for page in batch.to_pylist()
        )
        members = (
            gzip.compress(record, 1, mtime=0)
            for page in rows
            for record in _build_page_records(page, date, layout)
        )
        for file_index, first_member in enumerate(members):
            path = f"{folder}/part-{TaskContext.get().partitionId():06d}-{file_index:04d}.warc.gz"
            with files.create_file(path) as stream:
                n_records, n_bytes = 1, stream.write(first_member)
                while n_bytes < layout.file_bytes and (member := next(members, None)):
                    n_records, n_bytes = n_records + 1, n_bytes + stream.write(member)
            yield [path], [n_records], [n_bytes]

    captures_df = responses_df.unionByName(
        revisits_df, allowMissingColumns=True
    ).sortWithinPartitions("page_id")
    return map_batches(
        captures_df, write_partition, "file string, records long, bytes long"
    )


@materialized
def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    # A second hash guards against crafted SHA-1 collisions.
    payload_keys = {
        "sha1": unhex(sha1("html")),
        "size": octet_length("html"),
        "check": xxhash64("html"),
    }
    digests_df = materialize(
        pages.withColumns(payload_keys).drop("html"), "digests"
    ).filter(col("size") >= min_bytes)
    groups_df = digests_df.groupBy(*payload_keys).agg(
        F.max("page_id").alias("original"), count("*").alias("copies")
    )
    originals_df = materialize(groups_df.filter("copies > 1"), "originals")
    duplicates_df = lookup_join(digests_df, originals_df, list(payload_keys)).filter(
        "page_id <> original"
    )
    return duplicates_df.select("page_id", "url", "sha1", "size", "original")


def _record_id(page_id: int, date: str, segment: int = 1) -> str:
    return f"<{uuid5(NAMESPACE_URL, f'page:{page_id}/{date}/{segment}').urn}>"


def _build_page_records(
    page: dict, date: str, layout: ArchiveLayout
) -> Iterator[bytes]:
    origin_id = _record_id(page["page_id"], date)
    common_headers = {
        "WARC-Date": date,
        "WARC-Target-URI": page["url"] or "about:blank",
    }
    is_revisit = page["original"] is not None
    digest = (
        base64.b32encode(page["sha1"]).decode()
        if is_revisit
        else sha1_base32(page["html"])
    )
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": origin_id,
        **common_headers,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        PAGE_ID_FIELD: page["page_id"],
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(page["original"], date),
        }
        yield format_record(
            headers, _HTTP_HEADER + b"Content-Length: %d\r\n\r\n" % page["size"]
        )
        return

    message = (
        _HTTP_HEADER
        + b"Transfer-Encoding: chunked\r\n\r\n"
        + encode_chunks(page["html"], layout.chunk_bytes)
    )
    # Every segment must repeat the URL, so use the URL length as a lower bound on the segment size.
    segment_bytes = max(layout.segment_bytes, len(page["url"]))
    starts = range(0, len(message), segment_bytes)
    for segment_number, start in enumerate(starts, 1):
        if segment_number > 1:
            headers = {
                "WARC-Type": "continuation",
                "WARC-Record-ID": _record_id(page["page_id"], date, segment_number),
                **common_headers,
                "WARC-Segment-Origin-ID": origin_id,
                "WARC-Segment-Total-Length": (
                    len(message) if segment_number == len(starts) else None
                ),
            }
        headers["WARC-Segment-Number"] = segment_number if len(starts) > 1 else None
        yield format_record(headers, message[start : start + segment_bytes])
