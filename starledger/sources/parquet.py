"""Read and write partitioned and unpartitioned Parquet tables, Snappy-compressed by default."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.schemas import Schema, to_ddl
from starledger.session import preferred_setting

WriteMode = Literal["static", "dynamic", "append"]
Layout = Literal["rebalanced", "ranges", "as is"]
Partition = tuple[int | str | None, ...]

# Opening a file costs more than writing a few rows to it, so even a small table benefits
# from being written on all cores when it has many partitions.
SMALL_WRITE_PARALLELISM_CONF = (
    "spark.sql.adaptive.coalescePartitions.minPartitionSize",
    "1k",
)


def scan_parquet(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read a Parquet directory with partition discovery. Fails if the directory does not exist.

    The schema is required: inference fails on an empty table and would read a string partition
    value such as ``first_letter_parent_asin=7`` as a number.
    """
    return spark.read.schema(to_ddl(schema)).parquet(path).select(*schema)


def write_table(df: DataFrame, path: str, compression: str = "snappy") -> None:
    """Overwrite ``path`` with ``df`` as unpartitioned Parquet."""
    df.write.parquet(path, mode="overwrite", compression=compression)


def write_partitioned(
    df: DataFrame,
    path: str,
    by: Sequence[str],
    mode: WriteMode = "static",
    sort_by: Sequence[str] = (),
    layout: Layout = "rebalanced",
) -> None:
    """Write ``df`` as Parquet, partitioned by the ``by`` columns.

    ``static`` overwrites the whole table, ``dynamic`` overwrites only the partitions present in
    ``df``, and ``append`` keeps existing data. Sorting enables Parquet data skipping on ``sort_by``.

    The ``rebalanced`` layout writes one file per small partition and splits large partitions across
    tasks. ``ranges`` uses range partitioning to balance tasks regardless of partition skew, but
    evaluates ``df`` an extra time to sample the range boundaries.
    """
    if mode not in ("static", "dynamic", "append"):
        raise ValueError(f"unknown write mode {mode!r}")
    if layout == "rebalanced":
        df = df.hint("rebalance", *by)
    elif layout == "ranges":
        df = df.repartitionByRange(*by, *sort_by)
    writer = (
        df.sortWithinPartitions(*by, *sort_by)
        .write.mode("append" if mode == "append" else "overwrite")
        .option("partitionOverwriteMode", "dynamic" if mode == "dynamic" else "static")
    )
    with preferred_setting(df.sparkSession, *SMALL_WRITE_PARALLELISM_CONF):
        writer.parquet(path, partitionBy=list(by), compression="snappy")


def collect_partitions(df: DataFrame, by: Sequence[str]) -> set[Partition]:
    """Collect the distinct partition values in ``df`` to the driver, one tuple per partition."""
    return {tuple(row) for row in df.select(*by).distinct().collect()}


def build_partition_filter(by: Sequence[str], partitions: set[Partition]) -> Column:
    """Build a predicate on partition columns only, so Spark can prune all other partitions."""
    if not partitions:
        return F.lit(False)
    clauses = (
        " AND ".join(
            f"`{name}` <=> {sql_literal(value)}" for name, value in zip(by, partition)
        )
        for partition in partitions
    )
    return F.expr(" OR ".join(f"({clause})" for clause in sorted(clauses)))


def sql_literal(value: int | str | None) -> str:
    """Format a partition value or path as a Spark SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return str(value)
