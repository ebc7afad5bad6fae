import io
import shutil
from datetime import UTC, datetime

import pytest
import zstandard

from tests.compare import assert_same_table, run_duckdb_query
from tests.llm.made_up import collect_sorted, generate_text
from twofold.errors import InputError
from twofold.llm.queries import ARCHIVED_PAGES_SQL, archived_pages
from twofold.llm.seekable import FrameReader, FrameWriter
from twofold.llm.warc import read_index, read_pages, read_records, write_archive
from twofold.runtime import create_local_dataframe

PAGE_SCHEMA = "page_id long, url string, html string"
# Synthetic pages, including an HTML body and a URL that mimic WARC record headers.
PAGE_ROWS = [
    (0, None, None),
    (1, "", ""),
    (2, "http://example.org/a b\r\nWARC-Type: revisit", "\r\n\r\nWARC/1.1\r\n\r\n"),
    *[(n, "http://example.org/é", "é" * 49 + "a") for n in (3, 4)],
    *[(n, "http://example.org/", "é" * 50) for n in (7, 5, 6, 6)],
    (8, "http://example.org/long", generate_text("long", 200_000)),
    *[(n, f"http://example.org/{n}", generate_text(n)) for n in range(9, 60)],
]


def write(spark, archive_dir):
    pages_df = create_local_dataframe(
        spark, [*PAGE_ROWS, (None, "x", "y")], PAGE_SCHEMA
    ).selectExpr("*", "1 AS payload")
    timestamp = datetime(2020, 1, 2, tzinfo=UTC)
    write_archive(
        pages_df.coalesce(2),
        str(archive_dir),
        timestamp,
        frame_bytes=3000,
        bundle_bytes=4000,
    )


@pytest.mark.parametrize("large", [False, True])
def test_records_round_trip(spark, tmp_path, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    write(spark, tmp_path / "an archive")
    records = collect_sorted(
        read_records(spark, str(tmp_path / "an archive")), "page_id"
    )
    for record, (page_id, _, html) in zip(records, sorted(PAGE_ROWS), strict=True):
        payload = (html or "").encode()
        is_revisit = page_id in (6, 7)
        assert record["record_type"] == ("revisit" if is_revisit else "response")
        assert record["payload"] == (None if is_revisit else payload)
        assert record["refers_to"] == (records[5]["record_id"] if is_revisit else None)
        assert (record["payload_bytes"], record["date"]) == (
            len(payload),
            "2020-01-02T00:00:00Z",
        )
    assert records[0]["url"] == "about:blank"
    assert records[2]["url"] == "http://example.org/a%20b%0D%0AWARC-Type:%20revisit"


def test_index_locates_records_in_standard_zstd_frames(spark, tmp_path):
    write(spark, tmp_path)
    index_df = read_index(spark, str(tmp_path))
    entries = index_df.collect()
    assert len({entry.bundle for entry in entries}) > 2
    assert any(entry.frame and entry.offset for entry in entries)
    for entry in entries:
        content = (tmp_path / "bundles" / entry.bundle).read_bytes()
        record = FrameReader(io.BytesIO(content)).frame(entry.frame)[entry.offset :][
            : entry.size
        ]
        assert record.startswith(b"WARC/1.1\r\n") and entry.record_id.encode() in record
        zstd_reader = zstandard.ZstdDecompressor().stream_reader(
            content, read_across_frames=True
        )
        assert record in zstd_reader.read()

    # Simulate an orphan file left by a failed task, which the index does not reference.
    shutil.copy(
        tmp_path / "bundles" / entries[0].bundle, tmp_path / "bundles" / "lost.warc.zst"
    )
    filtered_index_df = index_df.filter("page_id IN (2, 33)")
    assert [
        r["page_id"]
        for r in collect_sorted(
            read_records(spark, str(tmp_path), filtered_index_df), "page_id"
        )
    ] == [
        2,
        33,
    ]


def test_frame_reader_detects_corruption():
    sink = io.BytesIO()
    writer = FrameWriter(sink, 10, 3)
    writer.add(b"stored as it is")
    writer.finish()
    # Both files are corrupted on purpose.
    with pytest.raises(InputError, match="does not match"):
        FrameReader(io.BytesIO(sink.getvalue().replace(b"stored", b"stoned"))).frame(0)
    with pytest.raises(InputError, match="seek table"):
        FrameReader(io.BytesIO(sink.getvalue()[:-1]))


def test_empty_input_writes_empty_archive(spark, tmp_path):
    write_archive(create_local_dataframe(spark, [], PAGE_SCHEMA), str(tmp_path))
    assert read_records(spark, str(tmp_path)).count() == 0


def test_archived_pages_report_matches_duckdb(spark, small_tables, tmp_path):
    sample_df = spark.read.parquet(f"{small_tables}/pages.parquet")
    pages_df = create_local_dataframe(spark, PAGE_ROWS, PAGE_SCHEMA).union(
        sample_df.selectExpr("page_id + 100", "url", "html")
    )
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    actual = archived_pages(spark, str(tmp_path)).toArrow()
    assert_same_table(actual, run_duckdb_query(ARCHIVED_PAGES_SQL, tmp_path))


def test_read_pages_resolves_revisit_records_to_original_html(spark, tmp_path):
    write(spark, tmp_path)
    pages = collect_sorted(read_pages(spark, str(tmp_path)), "page_id")
    expected = sorted((page_id, html or "") for page_id, _, html in PAGE_ROWS)
    assert [(page["page_id"], page["html"]) for page in pages] == expected
    revisit_index_df = read_index(spark, str(tmp_path)).filter("page_id = 7")
    assert read_pages(spark, str(tmp_path), revisit_index_df).collect() == [
        PAGE_ROWS[5]
    ]
