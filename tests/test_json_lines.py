"""Test JSON Lines parsing and raw zone ingestion. The malformed lines and corrupt archives are synthetic."""

import gzip
from unittest.mock import patch

import pytest
from py4j.protocol import Py4JJavaError

from starledger.operators.quality import json_field_drift
from starledger.plans.raw_zone import land_raw_files
from starledger.sources import json_lines
from starledger.sources.json_lines import read_metadata, read_reviews
from tests.support import review, collect_rows, settings, write_lines

MALFORMED_LINES = [
    "upstream timed out",
    '{"rating": 5, "title": "cut',
    '{"rating": 5, "title": "no closing brace"',
    '{"rating": 5} trailing words',
    '{"rating": 5}{"rating": 4}',
    '{"rating":5,"title":"t"},null] junk',
    '{"rating":5,"title":"t"},null]',
    '{"rating":5},{"rating":4}]',
    '{"rating":5},{"images":[1',
    '{"rating": 5}], "asin": "head cut off"}',
    '{"rating": 5, "images": [{"url": }]}',
    '[{"rating": 5}, {"rating": 4}]',
    "[]",
    "null",
    "5",
    "{'rating': 5}",
    '{"rating": NaN, "title": "not standard"}',
]


def test_returns_null_row_per_malformed_line_and_skips_blank_lines(spark, tmp_path):
    parsed_df = read_reviews(
        spark, write_lines(tmp_path, *MALFORMED_LINES, "", "  ", "\t")
    )
    assert collect_rows(parsed_df) == [(None,) * 10] * len(MALFORMED_LINES)


@pytest.mark.parametrize(
    ("member", "values"),
    [
        ("rating", ["five", "4.0", "NaN", [5], True]),
        ("helpful_vote", [1.5, "3", 2**31, ""]),
        ("timestamp", ["2022-05-17", 2**63]),
        ("verified_purchase", [1, "Y"]),
        ("images", ["none", {"url": "x"}]),
    ],
)
def test_type_mismatch_nulls_only_affected_field(spark, tmp_path, member, values):
    parsed_df = read_reviews(
        spark, write_lines(tmp_path, *(review(**{member: value}) for value in values))
    )
    assert [row.asDict() for row in parsed_df.collect()] == [
        review(**{member: None})
    ] * len(values)


def test_serializes_non_string_values_in_string_fields_as_json(spark, tmp_path):
    line = '{"images":[{"url":"x"},null],"title":1999,"text":" caf\\u00e9 ","Rating":5,"device":{}}'
    parsed_df = read_reviews(spark, write_lines(tmp_path, line))
    assert collect_rows(parsed_df, "images", "title", "text", "rating") == [
        (['{"url":"x"}', None], "1999", " café ", None)
    ]


def test_read_metadata_preserves_nested_fields(spark, tmp_path):
    line = '{"price":"None","details":{"Rank":{"Novels":3},"Pages":null},"images":[{"large":"x"}]}'
    row = read_metadata(spark, write_lines(tmp_path, line)).first()
    assert (row.price, row.images) == (None, [{"large": "x"}])
    assert row.details == {"Rank": '{"Novels":3}', "Pages": None}


def test_ingestion_overwrites_existing_data_and_copies_lines_verbatim(
    spark, warehouse, tmp_path
):
    archive = tmp_path / "reviews.jsonl.gz"
    lines = ["  ", "not json", '{"title": "Книга"}', '{"title": "Книга"}']
    for content in ("earlier", "\n".join(lines)):
        archive.write_bytes(gzip.compress(content.encode()))
        land_raw_files(warehouse, {"reviews": str(archive)})
    raw_df = spark.read.text(warehouse.raw_path("reviews"))
    assert collect_rows(raw_df) == [(line,) for line in lines]
    assert all(path.endswith(".txt") for path in raw_df.inputFiles())
    assert all(
        spark.catalog.databaseExists(warehouse.database(zone))
        for zone in ("raw", "curated")
    )


def test_corrupt_archive_fails_ingestion_and_preserves_existing_data(
    spark, warehouse, tmp_path
):
    archive = tmp_path / "reviews.jsonl.gz"
    archive.write_bytes(gzip.compress(b"earlier"))
    land_raw_files(warehouse, {"reviews": str(archive)})
    archive.write_bytes(gzip.compress(str(list(range(10_000))).encode())[:5_000])
    with settings(spark, {"spark.sql.files.ignoreCorruptFiles": "true"}), pytest.raises(
        Py4JJavaError
    ):
        land_raw_files(warehouse, {"reviews": str(archive)})
    assert collect_rows(spark.read.text(warehouse.raw_path("reviews"))) == [
        ("earlier",)
    ]


def test_ingestion_decompresses_archive_once(warehouse, tmp_path):
    archive = tmp_path / "reviews.jsonl.gz"
    archive.write_bytes(gzip.compress(b"line"))
    with patch.object(
        json_lines, "read_archives", wraps=json_lines.read_archives
    ) as read_archives_spy:
        land_raw_files(warehouse, {"reviews": str(archive)})
    read_archives_spy.assert_called_once()


def test_schema_drift_report_ignores_malformed_lines(spark, tmp_path):
    assert json_field_drift(
        spark.read.text(write_lines(tmp_path, *MALFORMED_LINES)), ["rating"]
    ).isEmpty()
