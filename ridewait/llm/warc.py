"""Read and write Zstandard-compressed WARC files: a shared dictionary, then one frame per record."""

import base64
import io
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ridewait.llm.documents import (
    KEY_COLUMNS,
    key_columns,
    text_or_empty,
    join_sparse_results,
)
from ridewait.llm.kernels.warc_records import format_record, parse_record, sha1_base32
from ridewait.llm.kernels.zstd_frames import (
    ArchiveError,
    Frame,
    read_frames,
    start_file,
)
from ridewait.llm.task_files import (
    create_file,
    qualify_path,
    open_file,
    read_manifest,
    write_manifest,
)
from ridewait.llm.tasks import Batches, map_batches, slice_batches
from ridewait.primitives.skew import salted_join
from ridewait.session import task_count
from ridewait.sources.scratch import Materializer, scratch_tables

RECORD_SCHEMA = (
    "path string, offset bigint, frame_bytes bigint, record_id string, record_type string, "
    "date string, url string, page_id bigint, refers_to_record string, payload_digest string, "
    "payload_bytes bigint, payload binary, error string"
)
FILE_BYTES = 2**28
MAX_RECORD_BYTES = 2**28
UNKNOWN_DATE = datetime(1970, 1, 1, tzinfo=UTC)

_BATCH_BYTES = 2**19
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADERS = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_INVALID_URL_CHARS = re.compile(r"[\x00-\x20\x7f]")
_PAGE_ID_PATTERN = re.compile(r"-?[0-9]{1,19}")


def find_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``path`` of each ``.warc.zst`` file in an externally written folder."""
    options = {"pathGlobFilter": "*.warc.zst", "recursiveFileLookup": "true"}
    return spark.read.load(folder, "binaryFile", **options).select("path")


def read_archives(
    files_df: DataFrame, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Read the archive at each ``path`` in ``files_df`` into one ``RECORD_SCHEMA`` row per frame.

    Files are distributed across tasks and streamed one record at a time. The frame checksum and the
    record's version, mandatory fields, date, length, terminator and digests are all validated. A
    record that is invalid or exceeds ``max_record_bytes`` yields a row with its location and an
    ``error``, with all other columns null; reading continues at the next frame. If the framing
    itself is corrupt, a single error row covers the rest of the file.

    ``payload`` is the HTTP message body, or the entire block for non-HTTP records.
    ``payload_digest`` is its Base32-encoded SHA-1. A revisit has only its declared digest and no
    payload; see :func:`resolve_revisits`. Empty files and null paths produce no rows, duplicate
    paths are read again, and other columns are ignored.
    """
    paths_df = (
        files_df.select("path").dropna().repartition(task_count(files_df.sparkSession))
    )
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))
    return map_batches(
        paths_df,
        partial(_read, schema=schema, max_bytes=max_record_bytes),
        RECORD_SCHEMA,
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Populate each revisit's payload columns from its response and add ``refers_to``.

    ``refers_to`` is the response's ``page_id``. It is null for other record types and for revisits
    whose response is missing from ``records``. The input is scanned several times, so pass a
    materialized table, and drop ``payload`` first if it is not needed.
    """
    payload_cols = [
        name for name in ("payload_bytes", "payload") if name in records.columns
    ]
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits_df = records.where(is_revisit).drop(*payload_cols, "refers_to")
    responses_df = (
        records.where(F.col("record_type") == "response")
        .groupBy(F.col("record_id").alias("refers_to_record"))
        .agg(
            F.max("page_id").alias("refers_to"),
            *(F.max(name).alias(name) for name in payload_cols),
        )
    )
    resolved_df = salted_join(
        revisits_df, responses_df, "refers_to_record", row_id="offset", how="left"
    )
    non_revisits_df = records.where(~is_revisit).withColumn(
        "refers_to", F.lit(None).cast("bigint")
    )
    return non_revisits_df.unionByName(resolved_df)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime = UNKNOWN_DATE,
    min_revisit_bytes: int = 0,
    file_bytes: int = FILE_BYTES,
    level: int = 3,
) -> DataFrame:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row and return the file manifest.

    The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the largest id is written as a response,
    and the rest as revisits of it. Null ids rank lowest; rows tied for the largest id are all
    responses. A null or empty URL is written as ``about:blank``, and spaces and control characters
    in URLs are percent-encoded. Other columns are ignored, and empty input produces no archives.

    ``folder`` must not have been written to before; see :mod:`.task_files` for the commit protocol.
    """
    spark = pages.sparkSession
    folder = qualify_path(spark, folder)
    normalized_df = pages.select(
        F.col("page_id").cast("bigint"), "url", text_or_empty("html")
    )
    date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    write_partition = partial(
        _write, folder=folder, date=date, file_bytes=file_bytes, level=level
    )
    with scratch_tables(spark) as materialize:
        revisits_df = _find_revisits(normalized_df, min_revisit_bytes, materialize)
        joined_df = join_sparse_results(normalized_df, revisits_df, "page_id", "html")
        payload = F.when(F.col("digest").isNull(), F.col("html").cast("binary"))
        records_df = joined_df.withColumn("html", payload)
        manifest_df = map_batches(
            records_df, write_partition, "file string, records bigint"
        )
        write_manifest(manifest_df, folder)
    return read_manifest(spark, folder)


def _find_revisits(
    pages: DataFrame, min_bytes: int, materialize: Materializer
) -> DataFrame:
    """Return the pages to write as revisits, with their payload ``digest`` and ``original`` page id."""
    digests_df = materialize(
        pages.where(F.octet_length("html") >= min_bytes).select(
            *key_columns("page_id", "html"),
            "page_id",
            F.unhex(F.sha1("html")).alias("digest"),
        )
    )
    originals_df = materialize(
        digests_df.groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )
    return materialize(
        salted_join(
            digests_df, originals_df, "digest", row_id="doc_order", counted="copies"
        )
        .where(~F.col("page_id").eqNullSafe(F.col("original")))
        .select(*KEY_COLUMNS, "digest", "original")
        .distinct()
    )


def _write(
    batches: Batches, folder: str, date: str, file_bytes: int, level: int
) -> Iterator[pa.RecordBatch]:
    pages = (
        page
        for batch in slice_batches(batches, _BATCH_BYTES, "html")
        for page in batch.to_pylist()
    )
    chunks = _batch_by_size((_format_page_record(page, date) for page in pages), len)
    for file_index, first_chunk in enumerate(chunks):
        name, stream = create_file(folder, file_index, ".warc.zst")
        with stream:
            compressor, num_records = start_file(stream, first_chunk, level), 0
            for chunk in chain([first_chunk], chunks):
                stream.write(b"".join(map(compressor.compress, chunk)))
                num_records += len(chunk)
                if stream.tell() >= file_bytes:
                    break
        yield pa.RecordBatch.from_pylist([{"file": name, "records": num_records}])


def _format_page_record(page: dict, date: str) -> bytes:
    is_revisit = page["digest"] is not None
    digest = (
        base64.b32encode(page["digest"]).decode()
        if is_revisit
        else sha1_base32(page["html"])
    )
    url = _INVALID_URL_CHARS.sub(
        lambda match: quote(match[0]), page["url"] or "about:blank"
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(page["original"], digest)
    return format_record(fields, _HTTP_HEADERS + (page["html"] or b""))


def _record_id(page_id: int | None, digest: str) -> str:
    """Build a deterministic record id so that revisits can reference it without a lookup."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}')}>"


def _read(
    batches: Batches, schema: pa.Schema, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        with io.BufferedReader(open_file(path), _BATCH_BYTES) as stream:
            frames = read_frames(stream, max_bytes)
            for chunk in _batch_by_size(
                frames, lambda frame: frame.size + len(frame.content or b"")
            ):
                rows = [
                    {"path": path, "offset": frame.offset, "frame_bytes": frame.size}
                    | _record_columns(frame)
                    for frame in chunk
                ]
                yield pa.RecordBatch.from_pylist(rows, schema)


def _record_columns(frame: Frame) -> dict:
    if frame.error:
        return {"error": frame.error}
    try:
        fields, payload, digest = parse_record(frame.content)
    except ArchiveError as error:
        return {"error": str(error)}
    page_id = fields.get("warc-page-id", "")
    is_valid_id = (
        _PAGE_ID_PATTERN.fullmatch(page_id) and -(2**63) <= int(page_id) < 2**63
    )
    return {
        "record_id": fields["warc-record-id"],
        "record_type": fields["warc-type"],
        "date": fields["warc-date"],
        "url": fields.get("warc-target-uri"),
        "page_id": int(page_id) if is_valid_id else None,
        "refers_to_record": fields.get("warc-refers-to"),
        "payload_digest": digest,
        "payload_bytes": None if payload is None else len(payload),
        "payload": payload,
    }


def _batch_by_size[Item](
    items: Iterable[Item], get_size: Callable[[Item], int]
) -> Iterator[list[Item]]:
    """Group consecutive items into batches, yielding each as soon as it reaches ``_BATCH_BYTES``."""
    batch, total_bytes = [], 0
    for item in items:
        batch.append(item)
        total_bytes += get_size(item)
        if total_bytes >= _BATCH_BYTES:
            yield batch
            batch, total_bytes = [], 0
    if batch:
        yield batch
