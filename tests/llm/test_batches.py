from pyspark.sql import functions as F

from starledger.llm import queries
from starledger.llm.batches import with_batch_columns
from starledger.llm.pii import pseudonymize
from starledger.llm.substring_dedup import (
    SubstringSettings,
    remove_duplicate_substrings,
)
from tests.llm.support import documents, table_rows
from tests.support import settings


def test_columns_of_any_type_pass_through_unchanged(spark):
    extra_exprs = (
        "timestamp'2020-01-02 03:04:05' AS seen",
        "map('a', array(1, NULL)) AS `odd.name`",
        "1.5 AS exact",
    )
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        docs_df = documents(spark, [(1, "a"), (None, None)]).selectExpr(
            "*", *extra_exprs, "'mine' AS ROWS"
        )
        result_df = with_batch_columns(
            docs_df, lambda batch: [[0] * len(batch)], "rows long"
        )
        assert result_df.columns == [*docs_df.columns[:-1], "rows"]
        assert result_df.drop("rows").collect() == docs_df.drop("rows").collect()


def test_invalid_utf8_does_not_fail_job(spark):
    # The invalid bytes are synthetic test data.
    docs_df = spark.range(2).select(
        F.col("id").alias("doc_id"),
        F.lit(b"a \xff1 \xc3 b").cast("string").alias("text"),
    )
    assert table_rows(queries.encode_and_verify(docs_df), "lossless") == [(True,)] * 2
    assert table_rows(pseudonymize(docs_df, b"made-up secret"), "pii") == [([],)] * 2
    assert table_rows(
        remove_duplicate_substrings(docs_df, SubstringSettings(window=3)), "n_removed"
    ) == [(0,), (4,)]
