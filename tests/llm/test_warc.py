"""All pages and archives in this file, including the corrupt ones, are synthetic test data."""

import gzip
from datetime import UTC, datetime
from hashlib import sha1

import pytest
from pyspark.sql import functions as F

from starledger.llm import queries
from starledger.llm.warc_reader import read_warc
from starledger.llm.warc_writer import write_warc
from starledger.session import create_local_df
from tests.llm.support import (
    sort_rows,
    run_reference_sql,
    table_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def record(payload: bytes, length: int | None = None) -> bytes:
    return (
        b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n"
        % (length or len(payload), payload)
    )


def stored_member(content: bytes) -> bytes:
    return gzip.compress(content, compresslevel=0)


def pages(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "page_id long, url string, html string")
    )


@pytest.mark.parametrize("range_bytes", [97, 2**20])
def test_ignores_records_embedded_in_payloads(spark, tmp_path, range_bytes):
    expected = []
    for name, encode in (
        ("plain 100%.warc", bytes),
        ("members.warc.gz", stored_member),
    ):
        embedded = encode(record(b"quoted"))
        # The third payload embeds a false record that appears to be followed by the next real record.
        payloads = [
            b"",
            embedded * 20,
            embedded[:-4],
            b"WARC/1.0\r\n" * 9,
            record(b"x", length=10**9),
            b"\xff\0",
        ] * 2
        members = [encode(record(payload)) for payload in payloads]
        (tmp_path / name).write_bytes(b"".join(members))
        expected += [
            (sum(map(len, members[:i])), payload, False)
            for i, payload in enumerate(payloads)
        ]
    (tmp_path / "empty.warc").touch()
    records_df = read_warc(spark, str(tmp_path), range_bytes)
    assert table_rows(records_df, "offset", "payload", "damaged") == sort_rows(expected)


def test_reports_offset_of_corrupt_record(spark, tmp_path):
    valid_record = record(b"good")
    (tmp_path / "cut.warc").write_bytes(
        valid_record * 3 + record(valid_record * 2)[:-9]
    )
    (tmp_path / "junk.warc").write_bytes(b"junk" + valid_record)
    actual = table_rows(
        read_warc(spark, str(tmp_path), range_bytes=100), "offset", "payload", "damaged"
    )
    valid_rows = [(i * len(valid_record), b"good", False) for i in range(3)]
    assert actual == sort_rows(
        [*valid_rows, (3 * len(valid_record), None, True), (0, None, True)]
    )


def test_gzip_member_must_contain_exactly_one_complete_record(spark, tmp_path):
    large_member = gzip.compress(record(b"x" * 2_000_000))
    (tmp_path / "whole file.warc.gz").write_bytes(
        gzip.compress(record(b"one") + record(b"two"))
    )
    (tmp_path / "cut.warc.gz").write_bytes(large_member + large_member[:-3])
    actual = table_rows(
        read_warc(spark, str(tmp_path)), "offset", F.length("payload"), "damaged"
    )
    assert actual == [
        (0, None, True),
        (0, 2_000_000, False),
        (len(large_member), None, True),
    ]


@pytest.mark.parametrize("compress", [False, True], ids=["plain", "gzipped"])
def test_round_trip_preserves_pages(spark, tmp_path, compress):
    html = ["é😀\r\n\r\n", record(b"quoted").decode() * 3, "x" * 3_000_000, "", None]
    rows = [
        (page_id, "http://example.org/a b\r\nContent-Length: 0", text)
        for page_id, text in enumerate(html)
    ]
    write_warc(
        pages(spark, rows),
        f"{tmp_path}/out",
        datetime(2024, 1, 2, tzinfo=UTC),
        compress=compress,
    )
    fields = [
        F.col("fields")[name]
        for name in ("warc-page-id", "warc-target-uri", "warc-date")
    ]
    url = "http://example.org/a%20b%0D%0AContent-Length:%200"
    assert table_rows(
        read_warc(spark, f"{tmp_path}/out", 2**20), *fields, "payload"
    ) == [
        (str(page_id), url, "2024-01-02T00:00:00Z", (text or "").encode())
        for page_id, text in enumerate(html)
    ]


def test_gzip_output_matches_uncompressed_and_does_not_overwrite(spark, tmp_path):
    pages_df = pages(
        spark, [(page_id, None, "same " * 300) for page_id in range(5)]
    ).coalesce(1)
    now = datetime.now(UTC)
    write_warc(pages_df, f"{tmp_path}/plain", now)
    write_warc(pages_df, f"{tmp_path}/100% gzipped", now, compress=True)
    with pytest.raises(FileExistsError):
        write_warc(pages_df, f"{tmp_path}/100% gzipped", now, compress=True)
    (plain_path,), (gzip_path,) = tmp_path.glob("plain/part-*"), tmp_path.rglob(
        "*.warc.gz"
    )
    assert gzip.decompress(gzip_path.read_bytes()) == plain_path.read_bytes()
    assert [path.name for path in gzip_path.parent.glob("_*")] == ["_SUCCESS"]


def test_large_duplicate_payloads_become_revisit_records(
    spark, tmp_path, each_lookup_method
):
    large = "é" * 500
    small = "x" * 999
    tied = "y" * 1000
    cases = [
        *[
            (1, large, "revisit", 9),
            (9, large, "response", None),
            (None, large, "revisit", 9),
        ],
        *[
            (2, small, "response", None),
            (3, small, "response", None),
            (4, None, "response", None),
        ],
        *[
            (5, tied, "revisit", 6),
            (5, tied, "revisit", 6),
            (6, tied, "response", None),
            (6, tied, "response", None),
        ],
    ]
    pages(spark, [(page_id, None, html) for page_id, html, *_ in cases]).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    assert table_rows(queries.warc_round_trip(spark, str(tmp_path))) == sort_rows(
        (
            page_id,
            len(payload := (html or "").encode()),
            sha1(payload).hexdigest(),
            record_type,
            original_id,
        )
        for page_id, html, record_type, original_id in cases
    )


def test_empty_table(spark, tmp_path):
    pages(spark, []).write.parquet(f"{tmp_path}/pages.parquet")
    assert queries.warc_round_trip(spark, str(tmp_path)).isEmpty()
    write_warc(
        pages(spark, []), f"{tmp_path}/gzipped", datetime.now(UTC), compress=True
    )
    assert read_warc(spark, f"{tmp_path}/gzipped").isEmpty()


def test_query_matches_reference_sql(spark, folder):
    assert_same_rows(
        queries.warc_round_trip(spark, folder),
        run_reference_sql(folder, "warc_round_trip"),
    )
