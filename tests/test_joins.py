import pytest
from pyspark.sql import functions as F

from starledger.operators import joins
from starledger.session import create_local_df
from tests.support import assert_same_rows, explain_plan, collect_rows, settings

ROWS = 30_000


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: a third of the rows share a hot key and another third have a null key."""
    join_key = F.expr(
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN NULL ELSE string(id % 1000) END"
    )
    return spark.range(ROWS).select(join_key.alias("key"), "id")


@pytest.fixture
def lookup(spark):
    rows = [
        ("hot", "best seller"),
        (None, "matches nothing"),
        *((str(i), "other") for i in range(500)),
    ]
    return create_local_df(spark, rows, "key string, label string")


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(facts, lookup, how):
    joined_df = joins.lookup_join(facts, lookup, "key", how, spread_by=["id"])
    assert "SortMergeJoin" in explain_plan(joined_df)
    assert_same_rows(joined_df, facts.join(lookup, "key", how))


def test_salting_distributes_hot_keys_across_partitions(spark, facts):
    with settings(spark, {"spark.sql.shuffle.partitions": "60"}):
        hot_keys_df = joins.find_hot_keys(facts, "key")
    assert collect_rows(hot_keys_df) == [(None, 120), ("hot", 120)]
    shuffled_df = joins.salt_facts(facts, "key", ["id"], hot_keys_df).repartition(
        60, "key", "salt"
    )
    max_partition_rows = (
        shuffled_df.groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_partition_rows < ROWS / 25


def test_broadcast_threshold_uses_bytes_not_row_count(spark, lookup):
    wide_row_df = create_local_df(
        spark, [("hot", ["x" * 100_000])], "key string, label array<string>"
    )
    with settings(spark, {joins.BROADCAST_LIMIT_SETTING: "50000"}):
        assert joins.fits_broadcast(lookup)
        assert not joins.fits_broadcast(wide_row_df)


@pytest.mark.usefixtures("no_broadcasts")
def test_lookup_join_handles_empty_inputs(facts, lookup):
    assert joins.lookup_join(facts.limit(0), lookup, "key", spread_by=["id"]).isEmpty()
    assert (
        joins.lookup_join(facts, lookup.limit(0), "key", spread_by=["id"]).count()
        == ROWS
    )
