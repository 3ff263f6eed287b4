"""Manage external tables and views in the session catalog without modifying data files."""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from starledger.schemas import Schema, to_ddl
from starledger.sources.parquet import sql_literal


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a registered table or view."""
    return spark.table(name)


def create_database(spark: SparkSession, name: str, path: str) -> None:
    """Create the database if it does not exist."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {sql_literal(path)}")


def register_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: Schema,
    partition_cols: Sequence[str] = (),
) -> None:
    """Register an external Parquet table and its partitions, replacing any existing table or view."""
    unregister(spark, name)
    partition_clause = (
        f"PARTITIONED BY ({', '.join(partition_cols)})" if partition_cols else ""
    )
    spark.sql(
        f"CREATE EXTERNAL TABLE {name} ({to_ddl(schema)}) USING PARQUET "
        f"OPTIONS (compression 'snappy') {partition_clause} LOCATION {sql_literal(path)}"
    )
    if partition_cols:
        spark.catalog.recoverPartitions(name)


def register_view(spark: SparkSession, name: str, sql: str) -> None:
    """Create or replace the view."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {sql}")


def unregister(spark: SparkSession, name: str) -> None:
    """Drop the external table or view if it exists, preserving its data files."""
    if not spark.catalog.tableExists(name):
        return
    table_type = spark.catalog.getTable(name).tableType
    if table_type == "MANAGED":
        raise ValueError(
            f"{name} is a managed table; dropping it would delete its data"
        )
    spark.sql(f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {name}")


def registered_partitions(spark: SparkSession, name: str) -> set[tuple[str, ...]]:
    """Return the values of each partition registered in the catalog, as strings."""
    return {
        tuple(
            unquote(segment.partition("=")[2]) for segment in row.partition.split("/")
        )
        for row in spark.sql(f"SHOW PARTITIONS {name}").collect()
    }


def recover_partitions(spark: SparkSession, name: str) -> set[tuple[str, ...]]:
    """Register partitions that exist in storage but not in the catalog, and return their values."""
    existing_partitions = registered_partitions(spark, name)
    spark.catalog.recoverPartitions(name)
    return registered_partitions(spark, name) - existing_partitions
