import pytest
from pyspark.sql import functions as F

from starledger.functions import key_filter
from starledger.sources import tables
from starledger.sources.warehouse import apply_edits
from tests.shuffles import count_shuffled_rows
from tests.support import assert_same_rows, make_df, collect_rows


@pytest.mark.parametrize("word_bits", [1, 20])
def test_filter_by_keys_matches_semi_join_regardless_of_filter_saturation(
    spark, monkeypatch, word_bits
):
    monkeypatch.setattr(key_filter, "_WORD_BITS", word_bits)
    df = spark.range(600).select(
        "id", F.nullif(F.col("id") % 300, F.lit(0)).alias("key")
    )
    keys_df = df.filter("id % 3 = 0").select("key")
    assert_same_rows(
        key_filter.filter_by_keys(df, keys_df, ["key"]),
        df.join(keys_df, "key", "left_semi"),
    )
    candidates_df, unmatched_df = key_filter.split_by_keys(df, keys_df, ["key"])
    assert_same_rows(candidates_df.union(unmatched_df), df)


@pytest.mark.usefixtures("no_broadcasts")
def test_apply_edits_shuffles_only_edited_reviews(spark):
    records = [
        {"user_id": f"{i:03}", "asin": "VARIANT001", "text_processed": "old"}
        for i in range(200)
    ]
    edits_df = make_df(
        spark,
        tables.SILVER.edits.schema,
        [records[0] | {"text_processed": "new", tables.EDIT_NO: 1}],
    )
    merged_df = apply_edits(
        tables.SILVER, make_df(spark, tables.SILVER.file_schema, records), edits_df
    )
    assert collect_rows(merged_df, "text_processed") == [("new",)] + [("old",)] * 199
    assert count_shuffled_rows(merged_df, "text_processed") <= 2
