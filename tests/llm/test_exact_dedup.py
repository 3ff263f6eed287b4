from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from starledger.llm import queries
from starledger.llm.bloom import BloomSettings
from starledger.llm.exact_dedup import (
    drop_exact_duplicates,
    find_duplicates,
    split_by_bloom_filter,
)
from tests.llm.support import (
    documents,
    get_executed_plan,
    sort_rows,
    run_reference_sql,
    table_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

LONG_TEXT = "Long Text " * 200_000
ROWS = [
    *[
        (1, "Hello World"),
        (7, "hello WORLD"),
        (None, "HELLO world"),
        (2, "hello  world"),
    ],
    *[(3, "École A"), (4, "école a"), (5, "ÉCOLE a")],
    *[(8, None), (9, ""), (10, "twin"), (10, "twin"), (None, "no id")],
    *[(11, LONG_TEXT + "a"), (12, LONG_TEXT + "b"), (13, LONG_TEXT.lower() + "A")],
]


@pytest.mark.parametrize(
    "bloom", [BloomSettings(), BloomSettings(bits_per_row=1, max_blocks=1)]
)
def test_groups_are_exact_regardless_of_bloom_filter_saturation(spark, bloom):
    result_df = find_duplicates(with_conflicting_columns(documents(spark, ROWS)), bloom)
    assert table_rows(
        result_df, "doc_id", "keep_id", "group_size", "kept"
    ) == sort_rows(
        [
            *[(1, 7, 3, False), (7, 7, 3, True), (None, 7, 3, False), (2, 2, 1, True)],
            *[(3, 5, 2, False), (4, 4, 1, True), (5, 5, 2, True)],
            *[
                (8, 9, 2, False),
                (9, 9, 2, True),
                (10, 10, 2, True),
                (10, 10, 2, False),
                (None, None, 1, True),
            ],
            *[(11, 13, 2, False), (12, 12, 1, True), (13, 13, 2, True)],
        ]
    )
    digests = dict(table_rows(result_df, "doc_id", "text_sha256"))
    assert (digests[3], digests[8]) == (
        sha256("École a".encode()).hexdigest(),
        sha256(b"").hexdigest(),
    )


def test_deduplication_keeps_one_intact_row_per_text(spark):
    docs_df = with_conflicting_columns(documents(spark, ROWS))
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    rows = table_rows(deduped_df)
    assert [row[0] for row in rows] == [None, 2, 4, 5, 7, 9, 10, 12, 13]
    assert set(rows) <= set(table_rows(docs_df))


def test_bloom_filter_flags_all_duplicates_with_few_false_positives(spark):
    row_id = F.col("id")
    value = (
        F.when(row_id < 3000, -1)
        .when(row_id < 3200, row_id % 100)
        .when(row_id < 3500, row_id % 100 + 100)
    )
    df = spark.range(10_000).select(
        "id", F.sha2(value.otherwise(row_id).cast("string"), 256).alias("digest")
    )
    candidates, unique = (
        split_df.toArrow()["id"].to_pylist()
        for split_df in split_by_bloom_filter(df, BloomSettings())
    )
    assert sorted(candidates + unique) == list(range(10_000))
    assert min(unique) >= 3500
    assert len(unique) > 0.95 * 6500


def test_unique_rows_skip_shuffle_and_python_udfs(spark, folder):
    docs_df = queries.read_table(spark, folder, "documents").withColumn(
        "digest", F.md5("text")
    )
    plan = get_executed_plan(split_by_bloom_filter(docs_df, BloomSettings())[1])
    assert not any(
        keyword in plan for keyword in ("hashpartitioning", "Python", "Arrow")
    )


def test_empty_table(spark):
    assert find_duplicates(documents(spark, [])).isEmpty()
    assert drop_exact_duplicates(documents(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, folder):
    assert_same_rows(
        queries.exact_dedup(spark, folder), run_reference_sql(folder, "exact_dedup")
    )
