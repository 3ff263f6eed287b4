"""Top-N selection and deduplication."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group, with a 1-based row number in ``place``.

    Spark applies the limit before and after the shuffle, so each task shuffles at most ``n``
    rows per group, even for very large groups.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, sorting by the ``order_by`` columns descending, nulls last."""
    return top_per_group(df, keys, [F.desc(name) for name in order_by], 1).drop("place")


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the row that sorts first for each key. Unlike ``dropDuplicates``, this is deterministic."""
    non_key_cols = [name for name in df.columns if name not in keys]
    return top_per_group(df, keys, non_key_cols, 1).drop("place")


def top_n_rows(
    df: DataFrame, order_by: Sequence[Column | str], n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows overall, numbered from 1. Each task emits at most ``n`` rows."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(row_number.alias(rank_col), "*")
