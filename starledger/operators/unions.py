"""Union helpers for DataFrames with the same columns."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_source_label(
    label_col: str, dfs_by_label: Mapping[str, DataFrame]
) -> DataFrame:
    """Like :func:`union_all`, but prepend a column that identifies each row's source DataFrame."""
    return union_all(
        df.select(F.lit(label).alias(label_col), "*")
        for label, df in dfs_by_label.items()
    )
