"""Test each streaming job across incremental runs, including recovery from a crash after a write."""

from datetime import datetime
from functools import partial
from itertools import count
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from starledger import schemas
from starledger.operators import validation
from starledger.operators.products import UNKNOWN_LABELS, prepare_metadata
from starledger.operators.validation import Admission
from starledger.plans.processed_zone import store_reviews
from starledger.queries.dataset import ADMISSION, Dataset
from starledger.sources import files, tables
from starledger.streaming.category_daily import start_category_daily
from starledger.streaming.ingest import start_ingest
from starledger.streaming.micro_batches import (
    await_all,
    read_feed_stream,
    read_review_stream,
)
from starledger.streaming.monthly_stats import start_monthly_stats
from starledger.streaming.sentiment import start_sentiment
from starledger.streaming.silver import start_silver
from tests.support import (
    Crash,
    crash_while_writing,
    make_df,
    product,
    products,
    review,
    reviews,
    collect_rows,
    write_lines,
)


@pytest.fixture
def run(spark, warehouse, tmp_path: Path):
    """Return a helper that writes reviews to one feed file, then runs a streaming job over all available input."""
    landing_dir = str(tmp_path / "feed")
    feed_ids = count(1)

    def write_feed_and_run(start_job, *records, admission=ADMISSION):
        if records:
            delivery_metadata = {"batch_no": 1, "arrived_at": datetime(2023, 3, 15)}
            rows = [
                {"feed_id": next(feed_ids), **delivery_metadata, **record}
                for record in records
            ]
            make_df(spark, schemas.FEED, rows).coalesce(1).write.mode("append").parquet(
                landing_dir
            )
        await_all(
            [start_job(warehouse, read_feed_stream(spark, landing_dir), admission)]
        )

    return write_feed_and_run


def test_ingest_appends_each_line_once(spark, warehouse, tmp_path):
    for lines in (
        ["not json"],
        [review(), review(), review(rating=9.0)],
        [],
        [review(at="2022-01-01")],
    ):
        landing_dir = write_lines(tmp_path / "lines", *lines)
        await_all(
            [start_ingest(warehouse, read_review_stream(spark, landing_dir), ADMISSION)]
        )
    assert collect_rows(warehouse.read(tables.INGESTED_REVIEWS), "year") == [
        (2022,),
        (2023,),
        (2023,),
    ]
    assert collect_rows(
        warehouse.read(tables.INGESTED_REJECTS), "validation_error"
    ) == [("Invalid Rating",)]


def test_ingest_is_idempotent_after_crash_between_table_writes(
    spark, warehouse, tmp_path
):
    stream_df = read_review_stream(
        spark, write_lines(tmp_path / "lines", review(), review(rating=9.0))
    )
    original_publish = files.publish_files

    def crash_on_rejects(session, staging, target):
        if target == warehouse.path(tables.INGESTED_REJECTS):
            raise Crash
        original_publish(session, staging, target)

    with patch.object(files, "publish_files", crash_on_rejects), pytest.raises(
        StreamingQueryException
    ):
        await_all([start_ingest(warehouse, stream_df, ADMISSION)])
    await_all([start_ingest(warehouse, stream_df, ADMISSION)])
    assert (
        warehouse.read(tables.INGESTED_REVIEWS).count()
        == warehouse.read(tables.INGESTED_REJECTS).count()
        == 1
    )


def test_ingest_without_as_of_uses_same_validation_time_for_both_tables(
    spark, warehouse, tmp_path
):
    stream_df = read_review_stream(
        spark, write_lines(tmp_path / "lines", review(), review(at="2999-01-01"))
    )
    with patch.object(validation, "instant", wraps=validation.instant) as instant_spy:
        await_all(
            [start_ingest(warehouse, stream_df, Admission(as_of=None, last_year=3000))]
        )
    (as_of,) = {call.args[0] for call in instant_spy.call_args_list}
    assert as_of is not None
    assert (
        warehouse.read(tables.INGESTED_REVIEWS).count()
        == warehouse.read(tables.INGESTED_REJECTS).count()
        == 1
    )


@pytest.mark.parametrize(
    "start_job",
    [start_silver, start_monthly_stats, start_category_daily, start_sentiment],
)
def test_feed_stream_logs_out_of_range_timestamps_once(
    spark, small_folder, warehouse, run, caplog, start_job
):
    warehouse.store(tables.PRODUCT_LABELS, prepare_metadata(products(spark, product())))
    if start_job is start_sentiment:
        start_job = partial(
            start_job, model=Dataset(spark, small_folder).sentiment_model()
        )
    run(
        start_job,
        review(),
        review(at="1980-01-01"),
        review(at="2999-01-01"),
        admission=Admission(as_of=None),
    )
    assert [
        record.args for record in caplog.records if record.name == validation.__name__
    ] == [(2,)]


def test_stream_replays_feed_after_silver_rebuild(spark, warehouse, run):
    for feed_records in ([review(user_id="bob")], []):
        store_reviews(warehouse, reviews(spark, review()), ADMISSION)
        run(start_silver, *feed_records)
        assert collect_rows(warehouse.read(tables.SILVER), "user_id") == [
            ("ann",),
            ("bob",),
        ]


def test_monthly_stats_update_state_only_for_keys_in_batch(spark, warehouse, tmp_path):
    landing_dir = str(tmp_path / "feed")
    records = [review(user_id=str(i)) for i in range(20)]
    make_df(spark, schemas.FEED, records).coalesce(1).write.option(
        "maxRecordsPerFile", 5
    ).parquet(landing_dir)
    query = start_monthly_stats(
        warehouse, read_feed_stream(spark, landing_dir, batch_bytes=1), ADMISSION
    )
    await_all([query])
    state_metrics = [progress.stateOperators[0] for progress in query.recentProgress]
    assert [(m.numRowsUpdated, m.numRowsTotal) for m in state_metrics] == [
        (5, 5),
        (5, 10),
        (5, 15),
        (5, 20),
    ]


def test_silver_keeps_latest_version_regardless_of_arrival_order(warehouse, run):
    run(start_silver, review(rating=2.0), review(user_id="bob"))
    with crash_while_writing(tables.SILVER):
        run(
            start_silver,
            review(at="2015-01-01"),
            review(user_id="cy"),
            review(user_id="dee", rating=0.0),
        )
    run(start_silver)
    assert collect_rows(warehouse.read(tables.SILVER), "user_id", "rating") == [
        ("ann", 2.0),
        ("bob", 5.0),
        ("cy", 5.0),
    ]
    assert collect_rows(warehouse.read(tables.DELIVERY_QUARANTINE), "user_id") == [
        ("dee",)
    ]


def test_stream_can_validate_against_current_time(warehouse, run):
    current_time_rules = Admission(as_of=None, last_year=3000)
    run(
        start_silver,
        review(at="2024-06-01"),
        review(at="2999-01-01"),
        admission=current_time_rules,
    )
    assert collect_rows(warehouse.read(tables.SILVER), "year") == [(2024,)]


def test_update_retracts_previous_version_from_monthly_stats(warehouse, run):
    run(
        start_monthly_stats,
        review(at="2020-01-01", helpful_vote=7),
        review(user_id="bob", rating=4.0),
    )
    with crash_while_writing(tables.FEED_MONTHLY_STATS):
        run(
            start_monthly_stats,
            review(at="2021-01-01"),
            review(user_id="bob", rating=4.0),
        )
    run(
        start_monthly_stats,
        review(rating=1.0, helpful_vote=2),
        review(user_id="bob", at="2019-01-01"),
    )
    assert collect_rows(warehouse.read(tables.FEED_MONTHLY_STATS)) == [
        (2023, 3, 2, 2.5, 2)
    ]


def test_submission_is_late_only_if_earliest_arrival_is_late(spark, warehouse, run):
    warehouse.store(tables.PRODUCT_LABELS, prepare_metadata(products(spark, product())))
    at_cutoff = datetime(2023, 3, 16)
    after_cutoff = datetime(2023, 3, 16, microsecond=1)
    unmatched_review = review(
        user_id="cy", parent_asin=None, rating=3.0, arrived_at=after_cutoff
    )
    run(
        start_category_daily,
        review(arrived_at=after_cutoff),
        review(user_id="bob"),
        unmatched_review,
    )
    updated_review = review(rating=2.0, arrived_at=after_cutoff)
    with crash_while_writing(tables.FEED_CATEGORY_DAILY):
        run(
            start_category_daily,
            review(arrived_at=at_cutoff),
            updated_review,
            unmatched_review,
        )
    run(start_category_daily, review(), review(user_id="bob", arrived_at=after_cutoff))
    assert collect_rows(warehouse.read(tables.FEED_CATEGORY_DAILY)) == [
        ("2023-03-15", "Books", 3, 4.0, 1),
        ("2023-03-15", UNKNOWN_LABELS["main_category"], 1, 3.0, 1),
    ]


def test_every_valid_feed_row_is_scored_once(spark, small_folder, warehouse, run):
    start_job = partial(
        start_sentiment, model=Dataset(spark, small_folder).sentiment_model()
    )
    run(start_job, review(text="Wonderful"), review(rating=0.0))
    with crash_while_writing(tables.FEED_SENTIMENT):
        run(start_job, review(text="Wonderful"), review(text="Tedious"))
    run(start_job)
    assert collect_rows(
        warehouse.read(tables.FEED_SENTIMENT), "feed_id", "sentiment_label"
    ) == [
        (1, "positive"),
        (3, "positive"),
        (4, "negative"),
    ]
