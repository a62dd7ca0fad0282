"""Test WARC round trips, third-party archives and corruption handling. All data is synthetic."""

import base64
import hashlib
import io
import struct

import duckdb
import pytest
import zstandard

from ridewait.llm import definitions, queries, warc
from ridewait.llm.kernels.warc_records import parse_record
from ridewait.llm.kernels.zstd_frames import ArchiveError, read_frames
from ridewait.llm.tables import TABLE_SCHEMAS
from ridewait.primitives import skew
from ridewait.sources.scratch import stored
from tests.compare import assert_same_table
from tests.llm.corpus import (
    LONG_TEXT,
    sort_null_safe,
    make_text,
    with_conflicting_columns,
)
from tests.samples import table

WARC_RECORD = (
    b"WARC/1.0\r\nWARC-Type: resource\r\nwarc-record-id: <urn:a>\r\n"
    b"WARC-Date: 2020-01-02T03:04:05Z\r\nWARC-Target-URI:\r\n http://example.com/\r\n"
    b"WARC-Block-Digest: md5:5d41402abc4b2a76b9719d911017c592\r\n"
    b"Content-Length: 5\r\n\r\nhello\r\n\r\n"
)
DICTIONARY = zstandard.train_dictionary(
    1_024, [WARC_RECORD + make_text(n).encode() for n in range(50)]
)


def skippable(magic, content):
    return struct.pack("<II", magic, len(content)) + content


def compress_frames(*contents, **options):
    compressor = zstandard.ZstdCompressor(
        dict_data=DICTIONARY, write_checksum=True, **options
    )
    return [compressor.compress(content) for content in contents]


def archive(*frames, dictionary=DICTIONARY.as_bytes()):
    return b"".join([skippable(0x184D2A5D, dictionary), *frames])


def read_frame_results(content, max_bytes=2**20):
    frames = read_frames(io.BytesIO(content), max_bytes)
    return [frame.content or frame.error.partition(":")[0] for frame in frames]


def test_reads_archives_with_raw_compressed_or_no_dictionary():
    repeated_bytes = b"a" * 300_000
    frames = [
        *compress_frames(WARC_RECORD, write_content_size=False),
        skippable(0x184D2A50, b"x"),
        *compress_frames(repeated_bytes),
    ]
    compressed = zstandard.compress(DICTIONARY.as_bytes())
    assert read_frame_results(archive(*frames)) == [WARC_RECORD, repeated_bytes]
    assert read_frame_results(archive(*frames, dictionary=compressed)) == [
        WARC_RECORD,
        repeated_bytes,
    ]
    assert read_frame_results(zstandard.compress(WARC_RECORD)) == [WARC_RECORD]
    assert read_frame_results(b"") == []


def test_corruption_invalidates_one_frame_or_rest_of_file():
    (valid,) = compress_frames(WARC_RECORD)
    corrupt = valid[:-1] + bytes([valid[-1] ^ 1])
    assert read_frame_results(archive(corrupt, valid)) == ["frame", WARC_RECORD]
    assert read_frame_results(
        archive(*compress_frames(b"a" * 5_000), valid), max_bytes=2_000
    ) == ["frame", WARC_RECORD]
    assert read_frame_results(valid) == ["frame"]
    assert read_frame_results(archive(valid, valid[:-1])) == [
        WARC_RECORD,
        "rest of file",
    ]
    assert read_frame_results(archive(valid, b"junk", valid)) == [
        WARC_RECORD,
        "rest of file",
    ]
    assert read_frame_results(archive(valid, dictionary=b"no dictionary")) == [
        "rest of file"
    ]


@pytest.mark.parametrize(
    ("old", "new", "fault"),
    [
        (b"WARC/1.0", b"WARC/2.0", "unknown version"),
        (b"WARC-Type:", b"WARC Type", "not a named field"),
        (b"warc-record-id", b"other", "warc-record-id is missing"),
        (b"resource", b"revisit", "warc-profile is missing"),
        (b"2020-01", b"2020-13", "not a date"),
        (b"<urn:a>", b"\xff", "not UTF-8"),
        (b"Length: 5", b"Length: 6", "6 declared, 5 found"),
        (b"Length: 5", b"Length: five", "length"),
        (b"hello\r\n\r\n", b"hello\n\n\n\n", "two line ends"),
        (b"hello\r\n\r\n", b"hello\r\n\r\n" + WARC_RECORD, "length"),
        (b"hello", b"jello", "digest"),
        (b"\r\n\r\n", b"", "no end"),
    ],
)
def test_malformed_record_raises_descriptive_error(old, new, fault):
    with pytest.raises(ArchiveError, match=fault):
        parse_record(WARC_RECORD.replace(old, new))


def test_reads_past_malformed_record_in_third_party_archive(spark, tmp_path):
    frames = compress_frames(WARC_RECORD.replace(b"hello", b"hell"), WARC_RECORD)
    (tmp_path / "a b+%20c.warc.zst").write_bytes(archive(*frames))
    records_df = warc.read_archives(warc.find_archives(spark, str(tmp_path)))
    malformed, valid = records_df.orderBy("offset").collect()
    assert (malformed.error, malformed.payload) == ("length: 5 declared, 4 found", None)
    assert (valid.error, valid.url, valid.payload) == (
        None,
        "http://example.com/",
        b"hello",
    )
    assert archive(*frames)[valid.offset :] == frames[1] and valid.frame_bytes == len(
        frames[1]
    )


@pytest.mark.parametrize("min_bytes", [0, 1])
def test_edge_case_pages_round_trip(spark, tmp_path, monkeypatch, min_bytes):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 2)
    warc_like_html = "\r\n\r\nWARC/1.1\r\né語"
    cases = [
        (1, None, None, None if min_bytes else 2),
        (2, "", "", None),
        (3, "http://example.com/a b\r\nWARC-Type: x", warc_like_html, 9),
        (None, "http://example.com/é", warc_like_html, 9),
        *[
            (4, "http://example.com/", warc_like_html, 9),
            (9, "http://example.com/", warc_like_html, None),
        ]
        * 2,
        *((n, "http://example.com/", f"{n} {LONG_TEXT}", None) for n in range(10, 18)),
    ]
    pages = with_conflicting_columns(
        table(spark, TABLE_SCHEMAS["pages"], [c[:3] for c in cases])
    )
    files = warc.write_archives(
        pages, str(tmp_path), min_revisit_bytes=min_bytes, file_bytes=1
    )
    records = warc.resolve_revisits(stored(warc.read_archives(files))).collect()

    assert sort_null_safe(
        (r.page_id, r.payload.decode(), r.refers_to) for r in records
    ) == sort_null_safe(
        (page_id, html or "", original_id) for page_id, _, html, original_id in cases
    )
    for record in records:
        assert record.record_type == ("revisit" if record.refers_to else "response")
        assert record.payload_bytes == len(record.payload)
        assert (
            base64.b32decode(record.payload_digest)
            == hashlib.sha1(record.payload).digest()
        )
    urls = {record.url for record in records}
    assert {"about:blank", "http://example.com/a%20b%0D%0AWARC-Type:%20x"} < urls


def test_written_archives_start_with_standard_zstd_dictionary(spark, tmp_path):
    rows = [(n, "http://example.com/", f"<p>{make_text(n)}</p>") for n in range(60)]
    warc.write_archives(
        table(spark, TABLE_SCHEMAS["pages"], rows).coalesce(1), str(tmp_path)
    )
    (content,) = (path.read_bytes() for path in tmp_path.glob("*.warc.zst"))
    magic, size = struct.unpack_from("<II", content)
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(content[8 : 8 + size])
    )
    reader = zstandard.ZstdDecompressor(dictionary).stream_reader(
        content, read_across_frames=True
    )
    assert magic == 0x184D2A5D and reader.read().count(b"WARC/1.1\r\n") == 60


def test_empty_input_returns_no_records(spark, tmp_path):
    files = warc.write_archives(table(spark, TABLE_SCHEMAS["pages"], []), str(tmp_path))
    assert warc.resolve_revisits(warc.read_archives(files)).collect() == []


def test_query_matches_reference_sql(spark, data_dirs):
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dirs['sf0.01']}/pages.parquet").create_view("pages")
    expected = connection.sql(definitions.WEB_ARCHIVES).to_arrow_table()
    assert_same_table(queries.web_archives(spark, data_dirs["sf0.01"]), expected)
