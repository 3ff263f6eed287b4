from unittest.mock import patch

import pytest

from starledger.operators.products import prepare_metadata
from starledger.plans.relabel import refresh_metadata
from starledger.sources import tables
from starledger.sources.rewrite import Rewrite
from tests.shuffles import count_shuffled_rows
from tests.support import base, product, products, review


@pytest.mark.usefixtures("no_broadcasts")
def test_metadata_refresh_without_broadcast_shuffles_only_affected_reviews(
    spark, warehouse
):
    unaffected_reviews = [review(user_id=str(i)) for i in range(50)]
    warehouse.store(
        tables.BASE, base(spark, review(parent_asin="PARENT0002"), *unaffected_reviews)
    )
    warehouse.store(tables.PRODUCT_LABELS, prepare_metadata(products(spark, product())))
    original_replace = Rewrite.replace_partitions
    shuffled_row_counts = []

    def record_shuffle_and_replace(rewrite, table, partitions, df):
        shuffled_row_counts.append(count_shuffled_rows(df, "text_processed"))
        return original_replace(rewrite, table, partitions, df)

    with patch.object(Rewrite, "replace_partitions", record_shuffle_and_replace):
        refresh_metadata(
            warehouse, products(spark, product(parent_asin="PARENT0002", title="Found"))
        )
    assert dict(
        warehouse.read(tables.BASE).groupBy("parent_title").count().collect()
    ) == {"A Book": 50, "Found": 1}
    assert shuffled_row_counts == [2]
