"""Store web pages as WARC 1.1 records in seekable Zstandard bundles, indexed by record ID.

An archive is a directory containing ``bundles/*.warc.zst`` and a Parquet table ``index``. Tasks
write bundles under unique names and Spark commits the index, so bundles from failed or duplicate
task attempts are never read. The directory must be accessible to all executors through PyArrow.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from twofold.llm.seekable import FrameReader, FrameWriter
from twofold.llm.texts import slice_batches, text_or_empty
from twofold.operators.joins import skew_join
from twofold.runtime import materialize, parallelism
from twofold.sources.folders import file_uri

MIN_REVISIT_BYTES = 100
FRAME_BYTES = 256 << 10
BUNDLE_BYTES = 256 << 20
BUNDLE_RECORDS = 100_000
COMPRESSION_LEVEL = 3

# Values defined by the WARC and HTTP specifications.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BLOCK_TYPE = "application/http;msgtype=response"
HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}"
)
BLANK_LINE = b"\r\n\r\n"

INDEX_SCHEMA = (
    "record_id string, page_id long, record_type string, "
    "bundle string, frame int, offset long, size long"
)
RECORD_SCHEMA = (
    "record_id string, page_id long, record_type string, url string, date string, "
    "payload_bytes long, payload_digest string, refers_to string, payload binary"
)
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")


def _record_id(page_id: int, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{digest}')}>"


def _build_record(page: dict, date: str) -> tuple[dict, bytes]:
    """Return the index entry and serialized WARC record for a page."""
    page_id = page["page_id"]
    payload = page["payload"]
    original_id = page["original"]
    digest = hashlib.sha256(payload).hexdigest()
    is_revisit = original_id not in (None, page_id)
    block = (
        HTTP_HEAD.format(len(payload)).encode()
        + BLANK_LINE
        + (b"" if is_revisit else payload)
    )
    entry = {
        "record_id": _record_id(page_id, digest),
        "page_id": page_id,
        "record_type": "revisit" if is_revisit else "response",
    }
    headers = {
        "WARC-Type": entry["record_type"],
        "WARC-Record-ID": entry["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": _INVALID_URI_CHARS.sub(lambda m: quote(m[0]), page["url"])
        or "about:blank",
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": BLOCK_TYPE,
        "Content-Length": len(block),
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original_id, digest),
        }
    header_text = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items())]
    )
    return entry, b"".join([header_text.encode(), BLANK_LINE, block, BLANK_LINE])


def _split_headers_and_body(message: bytes) -> tuple[dict[str, str], bytes]:
    header_bytes, _, body = message.partition(BLANK_LINE)
    return (
        dict(line.split(": ", 1) for line in header_bytes.decode().split("\r\n")[1:]),
        body,
    )


def _parse_record(record: bytes) -> dict:
    """Parse a WARC record.

    A response's size and digest are computed from its payload. A revisit's are read from its
    headers and describe the original payload.
    """
    headers, body = _split_headers_and_body(record)
    http_headers, payload = _split_headers_and_body(
        body[: int(headers["Content-Length"])]
    )
    if headers["WARC-Type"] == "revisit":
        size = int(http_headers["Content-Length"])
        digest = headers["WARC-Payload-Digest"]
        payload = None
    else:
        size = len(payload)
        digest = hashlib.sha256(payload).hexdigest()
    return {
        "record_id": headers["WARC-Record-ID"],
        "page_id": int(headers["WARC-Page-ID"]),
        "record_type": headers["WARC-Type"],
        "url": headers["WARC-Target-URI"],
        "date": headers["WARC-Date"],
        "payload_bytes": size,
        "payload_digest": digest.removeprefix("sha256:"),
        "refers_to": headers.get("WARC-Refers-To"),
        "payload": payload,
    }


def _with_original_ids(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add an ``original`` column holding the smallest ``page_id`` with the same payload.

    It is null for payloads that are unique or smaller than ``min_revisit_bytes``.
    """
    digest = F.when(
        F.length("payload") >= min_revisit_bytes, F.unhex(F.sha2("payload", 256))
    )
    keyed_df = (
        pages.where(F.col("page_id").isNotNull()).select(
            F.col("page_id").cast("long"),
            text_or_empty("url").alias("url"),
            text_or_empty("html").cast("binary").alias("payload"),
        )
        # Key small pages by page_id to avoid skew if the join requires a shuffle.
        .withColumn("key", F.coalesce(digest, F.expr("binary(string(page_id))")))
    )
    duplicates_df = (
        keyed_df.groupBy("key")
        .agg(F.min("page_id").alias("original"), F.max("page_id").alias("last"))
        .where("original < last")
    )
    return skew_join(
        keyed_df, materialize(duplicates_df.drop("last")), ["key"], "left"
    ).drop("key")


def write_archive(
    pages: DataFrame,
    archive_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    frame_bytes: int = FRAME_BYTES,
    bundle_bytes: int = BUNDLE_BYTES,
) -> None:
    """Write one record per ``page_id, url, html`` row to a new archive.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest ``page_id``
    is written as a response and the rest as revisits. Null html becomes an empty payload, a null
    or empty url becomes ``about:blank``, and spaces and control characters in a url are
    percent-encoded. Rows with a null ``page_id`` are dropped, duplicate rows are kept, and extra
    columns are ignored. Empty input produces an empty archive. Records are timestamped with
    ``captured_at``, which defaults to the current time.
    """
    uri = file_uri(pages.sparkSession, f"{archive_dir}/bundles")
    date = (
        (captured_at or datetime.now()).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    schema = to_arrow_schema(StructType.fromDDL(INDEX_SCHEMA))

    def write_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, bundle_dir = FileSystem.from_uri(uri)
        page_iter = (
            page
            for batch in slice_batches(batches, "payload")
            for page in batch.to_pylist()
        )
        for first_page in page_iter:
            name, entries = f"{uuid.uuid4().hex}.warc.zst", []
            file_system.create_dir(bundle_dir)
            with file_system.open_output_stream(
                f"{bundle_dir}/{name}", compression=None
            ) as sink:
                writer = FrameWriter(sink, frame_bytes, COMPRESSION_LEVEL)
                for page in chain([first_page], page_iter):
                    entry, record = _build_record(page, date)
                    entry["frame"], entry["offset"] = writer.add(record)
                    entries.append(entry | {"bundle": name, "size": len(record)})
                    if writer.written >= bundle_bytes or len(entries) >= BUNDLE_RECORDS:
                        break
                writer.finish()
            yield pa.RecordBatch.from_pylist(entries, schema)

    index_df = _with_original_ids(pages, min_revisit_bytes).mapInArrow(
        write_bundles, INDEX_SCHEMA
    )
    index_df.write.parquet(f"{archive_dir}/index")


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read each record's ``bundle``, ``frame``, and ``offset`` and ``size`` within the frame."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{archive_dir}/index")


def read_records(
    spark: SparkSession, archive_dir: str, record_ids: DataFrame | None = None
) -> DataFrame:
    """Read archive records, optionally filtered by the ``record_id`` column of ``record_ids``.

    Only frames containing the requested records are decompressed, and unknown IDs are ignored. A
    revisit has a null ``payload``, the original response's record ID in ``refers_to``, and that
    response's size and digest.
    """
    uri = file_uri(spark, f"{archive_dir}/bundles")
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, bundle_dir = FileSystem.from_uri(uri)
        entries = (entry for batch in batches for entry in batch.to_pylist())
        for name, bundle_entries in groupby(entries, itemgetter("bundle")):
            with file_system.open_input_file(f"{bundle_dir}/{name}") as source:
                reader = FrameReader(source)
                for frame_idx, frame_entries in groupby(
                    bundle_entries, itemgetter("frame")
                ):
                    frame = reader.frame(frame_idx)
                    records = [
                        frame[e["offset"] : e["offset"] + e["size"]]
                        for e in frame_entries
                    ]
                    yield pa.RecordBatch.from_pylist(
                        list(map(_parse_record, records)), schema
                    )

    index_df = read_index(spark, archive_dir)
    if record_ids is not None:
        index_df = index_df.join(
            record_ids.select("record_id").distinct(), "record_id", "semi"
        )
    return (
        index_df.select("bundle", "frame", "offset", "size")
        .repartition(parallelism(spark), "bundle", F.expr("frame DIV 16"))
        .sortWithinPartitions("bundle", "frame", "offset")
        .mapInArrow(read_bundles, RECORD_SCHEMA)
    )


def read_pages(
    spark: SparkSession, archive_dir: str, record_ids: DataFrame | None = None
) -> DataFrame:
    """Read ``page_id, url, html`` for all records, or only those in ``record_ids``.

    Revisits resolve to the original response's html. Each original is fetched once for all its
    revisits and need not be in ``record_ids``. Duplicate records are kept, and html that was null
    on write is returned as an empty string.
    """
    index_df = read_index(spark, archive_dir)
    if record_ids is not None:
        index_df = index_df.join(
            record_ids.select("record_id").distinct(), "record_id", "semi"
        )
    responses, revisits = (
        read_records(
            spark, archive_dir, index_df.where(F.col("record_type") == record_type)
        )
        for record_type in ("response", "revisit")
    )
    revisits = materialize(
        revisits.selectExpr("page_id", "url", "refers_to AS record_id")
    )
    originals = (
        read_records(spark, archive_dir, revisits)
        .select("record_id", "payload")
        .distinct()
    )
    resolved_df = skew_join(revisits, materialize(originals), ["record_id"])
    page_exprs = "page_id", "url", "string(payload) AS html"
    return responses.selectExpr(*page_exprs).union(resolved_df.selectExpr(*page_exprs))
