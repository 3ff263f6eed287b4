from unittest.mock import patch

from starledger.operators.summaries import product_monthly
from starledger.plans import merge, refresh
from starledger.queries.dataset import ADMISSION
from starledger.sources import tables
from tests.shuffles import count_shuffled_rows
from tests.support import assert_same_rows, review, reviews, silver


def test_incremental_refresh_shuffles_only_affected_groups(
    spark, warehouse, no_broadcasts
):
    existing = [review(asin=f"VARIANT{i:03}") for i in range(200)]
    existing += [
        review(user_id="bob", parent_asin=None),
        review(user_id="cy", parent_asin=""),
    ]
    incoming = [
        review(user_id="bob", parent_asin="", at="2023-03-16"),
        review(user_id="dee", rating=1.0),
    ]
    silver_df = warehouse.store(tables.SILVER, silver(spark, *existing))
    shuffled_row_counts = []
    warehouse.store(tables.PRODUCT_MONTHLY, product_monthly(silver_df))

    def refresh_and_record_shuffle(rewrite, merged):
        with patch.object(
            rewrite, "replace_partitions", wraps=rewrite.replace_partitions
        ) as replace_spy:
            refresh.refresh_product_monthly(rewrite, merged)
        shuffled_row_counts.append(
            count_shuffled_rows(replace_spy.call_args.args[2], "total_reviews")
        )

    merge.upsert_silver(
        warehouse,
        ADMISSION.check(reviews(spark, *incoming)),
        "delivery",
        refresh_and_record_shuffle,
    )
    assert_same_rows(
        warehouse.read(tables.PRODUCT_MONTHLY),
        product_monthly(silver(spark, *existing, *incoming)),
    )
    assert shuffled_row_counts == [2]
