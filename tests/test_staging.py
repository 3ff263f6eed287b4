from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from starledger.sources import warehouse as storage
from starledger.sources.rewrite import rewriting
from starledger.sources.tables import Table
from tests.support import assert_same_rows

PARTITIONED_TABLE = Table(
    "curated", "shelved", {"id": "bigint", "shelf": "int"}, ("shelf",)
)


@pytest.mark.parametrize(
    ("shelf", "layout"), [("id div 10", "as is"), ("id % 10", "rebalanced")]
)
def test_staged_rows_are_rebalanced_unless_clustered_by_partition_key(
    spark, warehouse, shelf, layout
):
    df = spark.range(100, numPartitions=10).withColumn(
        "shelf", F.expr(shelf).cast("int")
    )
    warehouse.create_if_missing(PARTITIONED_TABLE)
    with (
        patch.object(
            storage, "write_partitioned", wraps=storage.write_partitioned
        ) as write_spy,
        rewriting(warehouse) as rewrite,
    ):
        rewrite.replace_partitions(PARTITIONED_TABLE, {(i,) for i in range(10)}, df)
    assert write_spy.call_args.args[-1] == layout
    assert_same_rows(warehouse.read(PARTITIONED_TABLE), df)
