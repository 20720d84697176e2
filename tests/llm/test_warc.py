import base64
import gzip
import hashlib

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import (
    collect_by_id,
    create_df,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_rows, get_physical_plan
from watchmart.llm import jobs
from watchmart.llm.warc_format import (
    FramingError,
    decode_chunks,
    encode_chunks,
    stream_http_payload,
)
from watchmart.llm.warc_reader import list_captures, read_archives
from watchmart.llm.warc_writer import ArchiveLayout, write_archives

PAGES_SCHEMA = "page_id long, url string, html string"
CAPTURE_COLUMNS = [
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
]
# Synthetic response with a chunk extension and a trailer field.
CHUNKED_HTTP_RESPONSE = (
    b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
    b"4;x=y\r\nhell\r\nA\r\no\r\n\r\nworld\r\n0\r\nEnd: 1\r\n\r\n"
)


def expected_captures(pages, min_revisit_bytes=0):
    payloads = {
        page_id: (html or "").encode() for page_id, html in sorted(pages.items())
    }
    canonical_ids = {
        payload: page_id
        for page_id, payload in payloads.items()
        if len(payload) >= min_revisit_bytes
    }
    for page_id, payload in payloads.items():
        type_and_reference = (
            ("response", None)
            if canonical_ids.get(payload, page_id) == page_id
            else ("revisit", canonical_ids[payload])
        )
        yield page_id, len(payload), base64.b32encode(
            hashlib.sha1(payload).digest()
        ).decode(), *type_and_reference


def build_warc_record(block, *headers):
    return (
        "\r\n".join(
            ["WARC/1.0", *headers, f"content-length: {len(block)}", "", ""]
        ).encode()
        + block
        + b"\r\n\r\n"
    )


def build_response_record(record_id, block, *headers):
    folded_header = "Content-Type:\r\n application/http"
    return build_warc_record(
        block,
        "WARC-Type: response",
        f"WARC-Record-ID: {record_id}",
        folded_header,
        *headers,
    )


def build_segmented_records(record_id, total=len(CHUNKED_HTTP_RESPONSE)):
    def build_continuation_record(segment_number, block, *headers):
        segment_headers = (
            f"WARC-Segment-Origin-ID: {record_id}",
            f"WARC-Segment-Number: {segment_number}",
        )
        return build_warc_record(
            block,
            "WARC-Type: continuation",
            f"WARC-Record-ID: {record_id}-{segment_number}",
            *segment_headers,
            *headers,
        )

    first, *middle, last = (
        CHUNKED_HTTP_RESPONSE[start : start + 8]
        for start in range(0, len(CHUNKED_HTTP_RESPONSE), 8)
    )
    return [
        build_response_record(record_id, first, "WARC-Segment-Number: 1"),
        *(
            build_continuation_record(segment_number, block)
            for segment_number, block in enumerate(middle, 2)
        ),
        build_continuation_record(
            len(middle) + 2, last, f"WARC-Segment-Total-Length: {total}"
        ),
    ]


@settings(deadline=None, database=None)
@given(st.binary(max_size=200), st.integers(1, 50))
def test_chunked_encoding_round_trips(payload, chunk_size):
    assert decode_chunks(encode_chunks(payload, chunk_size)) == payload


@pytest.mark.parametrize(
    "body",
    [
        b"",
        b"5\r\nabc",
        b"2\r\nabc\r\n0\r\n\r\n",
        b"zz\r\n",
        b"1\r\na\r\n",
        b"f" * 40 + b"\n",
    ],
)
def test_malformed_chunks_raise_framing_error(body):
    with pytest.raises(FramingError):
        decode_chunks(body)
    with pytest.raises(FramingError):
        list(
            stream_http_payload(
                [b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n", body]
            )
        )


def test_reassembles_segments_across_files_and_reports_corruption(spark, rng, tmp_path):
    # The corrupt records are synthetic test data.
    records = [
        *build_segmented_records("good") * 2,
        *build_segmented_records("headless")[1:],
        *build_segmented_records("endless")[:-1],
        *build_segmented_records("gapped")[::2]
        + build_segmented_records("gapped")[-1:],
        *build_segmented_records("miscounted", total=7),
        *build_segmented_records("forked")
        + [build_response_record("forked", b"other", "WARC-Segment-Number: 1")],
        *build_segmented_records("huge")[1:]
        + [build_response_record("huge", bytes(5000), "WARC-Segment-Number: 1")],
        build_response_record("plain", b"HTTP/1.0 200 OK\n\n4\r\n"),
        build_response_record("torn", CHUNKED_HTTP_RESPONSE[:-20]),
        build_response_record(
            "forged", CHUNKED_HTTP_RESPONSE, "WARC-Payload-Digest: sha1:" + "A" * 32
        ),
    ]
    rng.shuffle(records)
    (tmp_path / "one 100%.warc").write_bytes(
        b"".join(records[::2])
        + build_response_record("cut", CHUNKED_HTTP_RESPONSE)[:-30]
    )
    (tmp_path / "two.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records[1::2])) + b"not gzip"
    )
    assert_rows(
        read_archives(spark, str(tmp_path), max_record_bytes=1000).select(
            "record_id", "status", "payload"
        ),
        ("good", "complete", b"hello\r\n\r\nworld"),
        ("plain", "complete", b"4\r\n"),
        *(
            (record_id, "missing_segments", None)
            for record_id in ("headless", "endless", "gapped")
        ),
        ("miscounted", "length_mismatch", None),
        ("forked", "conflicting_segments", None),
        ("huge", "length_mismatch", None),
        ("torn", "bad_framing", None),
        ("forged", "digest_mismatch", None),
        *[(None, "unreadable", None)] * 2,
    )


def test_skewed_and_oversized_records_are_not_buffered(
    spark, rng, tmp_path, in_small_pieces
):
    # Synthetic data: a record with thousands of empty segments, an oversized one, and many duplicates of a valid one.
    hot_key_headers = ("WARC-Type: continuation", "WARC-Segment-Origin-ID: hot")
    records = [
        *(
            build_warc_record(
                b"", *hot_key_headers, f"WARC-Segment-Number: {segment_number}"
            )
            for segment_number in range(3000)
        ),
        *build_segmented_records("good") * 300,
        build_response_record("long", bytes(5000)),
        build_response_record("short", CHUNKED_HTTP_RESPONSE),
        build_warc_record(b"x", "WARC-Type: continuation"),
    ]
    rng.shuffle(records)
    for file_index in range(4):
        (tmp_path / f"{file_index}.warc").write_bytes(b"".join(records[file_index::4]))
    records_df = read_archives(spark, str(tmp_path), max_record_bytes=1000)
    assert_rows(
        records_df.select("record_id", "status", "payload"),
        *(
            (record_id, "complete", b"hello\r\n\r\nworld")
            for record_id in ("good", "short")
        ),
        ("hot", "missing_segments", None),
        ("long", "bad_framing", None),
        (None, "missing_segments", None),
    )
    assert "Window" not in get_physical_plan(records_df)


@pytest.mark.parametrize("segment_bytes", [700, 1_200_000])
def test_reports_length_and_digest_for_oversized_pages_and_revisits(
    spark, rng, tmp_path, segment_bytes
):
    pages = {1: "small", 2: generate_prose(rng, 900)} | dict.fromkeys(
        (3, 4), generate_prose(rng, 2000) * 100
    )
    pages_df = create_df(
        spark, [(page_id, None, html) for page_id, html in pages.items()], PAGES_SCHEMA
    )
    write_archives(pages_df, str(tmp_path), ArchiveLayout(300, segment_bytes, 400_000))
    records_df = read_archives(spark, str(tmp_path), max_record_bytes=1000)
    assert_rows(
        list_captures(records_df).select(CAPTURE_COLUMNS), *expected_captures(pages)
    )


def test_validates_streamed_records_without_retaining_payload(spark, rng, tmp_path):
    # The duplicate segments and the mismatched digest are synthetic test data.
    records = [
        *build_segmented_records("good") * 3,
        build_response_record(
            "forged", CHUNKED_HTTP_RESPONSE, "WARC-Payload-Digest: sha1:" + "A" * 32
        ),
    ]
    rng.shuffle(records)
    (tmp_path / "a.warc").write_bytes(
        b"".join(records) + build_response_record("cut", CHUNKED_HTTP_RESPONSE)[:-8]
    )
    records_df = read_archives(spark, str(tmp_path), max_record_bytes=10)
    assert_rows(
        records_df.select("record_id", "status", "payload_bytes", "payload"),
        ("good", "complete", 14, None),
        ("forged", "digest_mismatch", None, None),
        (None, "unreadable", None, None),
    )


def test_revisit_of_missing_record_is_unresolved(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(
        build_warc_record(
            b"", "WARC-Type: revisit", "WARC-Refers-To: elsewhere", "Page-ID: 4"
        )
    )
    assert_rows(
        list_captures(read_archives(spark, str(tmp_path))).select("page_id", "status"),
        (4, "unresolved"),
    )


@pytest.mark.parametrize("min_revisit_bytes", [0, 4])
def test_edge_case_pages_round_trip(
    spark, rng, odd_texts, tmp_path, min_revisit_bytes, in_small_pieces
):
    pages = odd_texts | dict.fromkeys(range(100, 140), generate_prose(rng, 400))
    pages |= {50: "one", 51: "\r\n\r\nWARC/1.1\r\n0\r\n\r\n"}
    rows = [
        (page_id, rng.choice([None, "http://é.example/\r\nWARC-Type: x"]), html)
        for page_id, html in pages.items()
    ]
    pages_df = with_conflicting_columns(
        create_df(
            spark, [*rows, *rows[:3], (-5, None, None), (None, "x", "y")], PAGES_SCHEMA
        )
    )
    archive_dir = tmp_path / "some archives"
    written_files = write_archives(
        pages_df, str(archive_dir), ArchiveLayout(300, 1000, 5000, min_revisit_bytes)
    ).collect()
    assert sorted(row.bytes for row in written_files) == sorted(
        path.stat().st_size for path in archive_dir.iterdir()
    )

    records_df = read_archives(spark, str(archive_dir))
    assert_rows(
        list_captures(records_df).select(CAPTURE_COLUMNS),
        *expected_captures(pages, min_revisit_bytes),
    )
    for page_id, row in collect_by_id(
        records_df.filter("record_type = 'response'"), "page_id"
    ).items():
        assert row.payload == (pages[page_id] or "").encode()


def test_handles_empty_input(spark, tmp_path):
    assert (
        write_archives(create_df(spark, [], PAGES_SCHEMA), str(tmp_path)).collect()
        == []
    )
    assert list_captures(read_archives(spark, str(tmp_path))).collect() == []


def test_job_round_trips_all_pages(spark, sample_dir):
    page_columns = pq.read_table(f"{sample_dir}/pages.parquet").to_pydict()
    expected = expected_captures(
        dict(zip(page_columns["page_id"], page_columns["html"]))
    )
    assert_rows(
        jobs.archived_pages(spark, sample_dir).select(CAPTURE_COLUMNS), *expected
    )
