"""Compact the small files produced by appends into fewer, larger files."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.schemas import to_ddl
from starledger.session import create_local_df
from starledger.sources import files
from starledger.sources.parquet import Partition, build_partition_filter
from starledger.sources.rewrite import FILE_NO, compact_edits, rewriting
from starledger.sources.tables import Table
from starledger.sources.warehouse import Warehouse

TARGET_FILE_BYTES = 128 * 2**20


def get_file_statistics(warehouse: Warehouse, table: Table) -> DataFrame:
    """Return the data file count (``files``) and total size (``bytes``) per partition."""
    return (
        files.list_files(warehouse.spark, warehouse.path(table), table.partition_schema)
        .groupBy(*table.partition_by)
        .agg(F.count("*").alias("files"), F.sum("length").alias("bytes"))
    )


def compact(
    warehouse: Warehouse, table: Table, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Apply pending edits, then compact partitions whose mean file size is under half the target.

    Each output file is written by a separate task, so large partitions do not become a bottleneck.
    Returns ``files_before`` and ``files_after`` for all partitions.
    """
    spark = warehouse.spark
    partition_cols = table.partition_by
    compact_edits(warehouse, table)
    with rewriting(warehouse) as rewrite:
        stats_df = get_file_statistics(warehouse, table)
        stats_before = stats_df.collect()
        target_file_counts = {
            tuple(partition): math.ceil(total_bytes / target_bytes)
            for *partition, file_count, total_bytes in stats_before
            if file_count > 1 and total_bytes / file_count < target_bytes / 2
        }
        if target_file_counts:
            assigned_df = _assign_files(warehouse, table, target_file_counts)
            rewrite.replace_partitions(
                table,
                set(target_file_counts),
                assigned_df,
                file_count=sum(target_file_counts.values()),
            )

    before_df = create_local_df(spark, stats_before, stats_df.schema).withColumnRenamed(
        "files", "files_before"
    )
    after_df = get_file_statistics(warehouse, table).withColumnRenamed(
        "files", "files_after"
    )
    return (
        before_df.unionByName(after_df, allowMissingColumns=True)
        .groupBy(*partition_cols)
        .agg(*(F.max(name).alias(name) for name in ("files_before", "files_after")))
    )


def _assign_files(
    warehouse: Warehouse, table: Table, target_file_counts: dict[Partition, int]
) -> DataFrame:
    """Allocate a range of output file numbers to each partition and assign each row to one of them."""
    file_ranges, first_file = [], 0
    for partition, file_count in target_file_counts.items():
        file_ranges.append(
            (dict(zip(table.partition_by, partition)), first_file, file_count)
        )
        first_file += file_count
    schema = f"partition struct<{to_ddl(table.partition_schema)}>, first_file int, file_count int"
    # Hash the row's position rather than its values so that duplicate rows do not cause skew.
    position_hash = F.xxhash64("_metadata.file_name", "_metadata.row_index")
    return (
        warehouse.read_files(table)
        .filter(build_partition_filter(table.partition_by, set(target_file_counts)))
        .withColumns(
            {"partition": F.struct(*table.partition_by), "place": position_hash}
        )
        .join(
            F.broadcast(create_local_df(warehouse.spark, file_ranges, schema)),
            "partition",
        )
        .withColumn(
            FILE_NO, (F.col("first_file") + F.pmod("place", "file_count")).cast("int")
        )
    )
