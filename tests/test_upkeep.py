"""Tests for merging, replaying, relabelling and compacting stored tables."""

import pytest
from pyspark.sql import functions as F
from starledger.plans import compaction, merge, refresh, relabel
from starledger.queries import upkeep
from starledger.queries.dataset import ADMISSION
from starledger.sources import files, tables
from starledger.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    crash_while_writing,
    list_data_files,
    make_df,
    product,
    products,
    review,
    reviews,
    collect_rows,
    run_reference_sql,
)

INITIAL_REVIEWS = [
    review(user_id="moves", at="2020-01-10"),
    review(user_id="stale", at="2021-05-10"),
    review(user_id="resent", at="2021-06-10"),
    review(user_id="loses tie", at="2021-06-10"),
    review(user_id="wins tie", at="2023-07-10", rating=4.0),
    review(user_id="neighbour", at="2023-10-10"),
    review(user_id="same second", at="2023-10-10 00:00:00.500"),
]
INCREMENTAL_REVIEWS = [
    review(user_id="moves", at="2023-10-20", rating=1.0, parent_asin="PARENT0002"),
    review(user_id="stale", at="2019-01-01", rating=1.0),
    review(user_id="resent", at="2021-06-10"),
    review(user_id="same second", at="2023-10-10 00:00:00.100", text="zzz"),
    review(user_id="loses tie", at="2021-06-10", rating=4.0),
    review(user_id="wins tie", at="2023-07-10"),
    review(user_id="new", at="2023-11-01"),
    review(user_id="invalid", rating=7.0),
]
CURATED_TABLES = (tables.BASE, *tables.SUMMARIES)


@pytest.fixture
def fresh(warehouse):
    """Return a separate warehouse for running a full load."""
    return Warehouse(
        warehouse.spark, f"{warehouse.root}-fresh", f"{warehouse.prefix}fresh_"
    )


def upsert_batch(warehouse, records, batch_name="delivery", downstream=None):
    merge.upsert_silver(
        warehouse,
        ADMISSION.check(reviews(warehouse.spark, *records)),
        batch_name,
        downstream,
    )


def assert_same_tables(warehouse, expected_warehouse, tables_to_compare):
    for table in tables_to_compare:
        assert_same_rows(warehouse.read(table), expected_warehouse.read(table))


def get_parent_dirs(paths):
    return {path.rpartition("/")[0] for path in paths}


@pytest.fixture
def appended(spark, warehouse):
    """Create a table with four files in the March partition and one in the April partition."""
    reviews_df = ADMISSION.valid(reviews(spark, *[review()] * 50))
    for batch_df in (*[reviews_df] * 4, reviews_df.withColumn("month", F.lit(4))):
        warehouse.write(tables.INGESTED_REVIEWS, batch_df, "append")
    return tables.INGESTED_REVIEWS


def test_compaction_recovers_from_crash_and_skips_compacted_partitions(
    warehouse, appended
):
    expected_rows = warehouse.read_files(appended).toArrow()
    files_before = list_data_files(warehouse.path(appended))
    with crash_while_writing(appended):
        compaction.compact(warehouse, appended)
    assert collect_rows(
        compaction.compact(warehouse, appended), "month", "files_after"
    ) == [(3, 1), (4, 1)]
    assert_same_rows(warehouse.read(appended), expected_rows)
    assert get_parent_dirs(
        files_before & list_data_files(warehouse.path(appended))
    ) == {"year=2023/month=4"}


def test_compaction_writes_multiple_files_when_partition_exceeds_target_size(
    warehouse, appended
):
    partition_bytes = (
        compaction.get_file_statistics(warehouse, appended)
        .filter("month = 3")
        .first()
        .bytes
    )
    report_df = compaction.compact(
        warehouse, appended, target_bytes=partition_bytes // 2 + 1
    )
    assert collect_rows(report_df) == [(2023, 3, 4, 2), (2023, 4, 1, 1)]


def test_compaction_returns_empty_report_for_empty_table(warehouse):
    warehouse.create_if_missing(tables.SILVER)
    assert compaction.compact(warehouse, tables.SILVER).isEmpty()


def test_compaction_handles_string_and_null_partition_values(spark, warehouse):
    table = tables.PRODUCT_SUMMARY
    partition_values = [None, "0", "7"]
    df = make_df(
        spark,
        table.schema,
        [{"first_letter_parent_asin": value} for value in partition_values],
    )
    for _ in range(2):
        warehouse.write(table, df, "append")
    assert collect_rows(compaction.compact(warehouse, table)) == [
        (value, 2, 1) for value in partition_values
    ]
    assert_same_rows(warehouse.read(table), df.union(df))


def test_compact_reviews_preserves_rows_and_writes_one_file_per_month(spark, folder):
    report_df = upkeep.compact_reviews(spark, folder)
    assert_same_rows(
        report_df.drop("files_before", "files_after"),
        run_reference_sql(folder, "compacted_totals"),
    )
    assert collect_rows(
        report_df.agg(F.max("files_before").alias("b"), F.max("files_after").alias("a"))
    ) == [(6, 1)]
