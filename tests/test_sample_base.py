from unittest.mock import patch

from starledger.queries import samples
from starledger.queries.dataset import Dataset
from starledger.sources.warehouse import Warehouse
from tests.shuffles import count_shuffled_rows
from tests.support import assert_same_rows, product, products, review, reviews


def test_sample_base_table_shuffles_only_reviews_with_duplicate_keys(spark, tmp_path):
    records = [
        *(review(user_id=str(i)) for i in range(200)),
        review(user_id="0", at="2023-11-01"),
    ]
    reviews(spark, *records).write.parquet(str(tmp_path / "raw_reviews.parquet"))
    products(spark, product()).write.parquet(str(tmp_path / "raw_products.parquet"))
    dataset = Dataset(spark, str(tmp_path))
    with patch.object(Warehouse, "store") as store_mock:
        samples._create_warehouse_with_base(dataset)
    _, stored_df = store_mock.call_args.args
    assert_same_rows(stored_df, dataset.base())
    assert 0 < count_shuffled_rows(stored_df, "text_processed") <= 2
