from starledger import schemas
from starledger.queries.dataset import ADMISSION
from starledger.sources import tables
from starledger.streaming import monthly_stats
from starledger.streaming.micro_batches import await_all, read_feed_stream
from tests.support import make_df, review, collect_rows


def test_reviews_in_same_state_bucket_are_updated_independently(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(monthly_stats, "_STATE_BUCKETS", 2, raising=False)
    landing_dir = str(tmp_path / "feed")
    inserts = [
        review(user_id=str(i), at="2020-01-01", helpful_vote=1) for i in range(30)
    ]
    updates = [
        review(user_id=str(i), at="2021-02-01", rating=r, helpful_vote=2)
        for r in (1.0, 2.0)
        for i in range(10)
    ]
    for records in (
        inserts,
        [*updates, inserts[20], review(user_id="21", at="2019-01-01")],
    ):
        make_df(spark, schemas.FEED, records).write.mode("append").parquet(landing_dir)
        query = monthly_stats.start_monthly_stats(
            warehouse, read_feed_stream(spark, landing_dir), ADMISSION
        )
        await_all([query])
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2
    assert collect_rows(warehouse.read(tables.FEED_MONTHLY_STATS)) == [
        (2020, 1, 20, 5.0, 20),
        (2021, 2, 10, 2.0, 20),
    ]
