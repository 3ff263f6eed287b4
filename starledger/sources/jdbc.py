"""JDBC reads and exports for the relational database that serves dashboards."""

import logging
from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field
from functools import partial
from typing import Literal, NamedTuple, get_args
from uuid import uuid4

from py4j.java_gateway import is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.session import is_local, run_concurrently, create_local_df
from starledger.sources import files
from starledger.sources.scratch import materialized, create_scratch_folder

log = logging.getLogger(__name__)

SETTINGS_PREFIX = "spark.starledger.jdbc."
# Let the server infer string parameter types so JSON text can go into jsonb columns; use multi-row INSERTs.
_POSTGRES_OPTIONS = {"stringtype": "unspecified", "reWriteBatchedInserts": "true"}
# SQLSTATE codes for a missing table in PostgreSQL, Derby (table, schema) and most other databases.
_TABLE_NOT_FOUND_SQLSTATES = ("42P01", "42X05", "42Y07", "42S02")
_CHUNK_COLUMN = "export_chunk"
_MAX_ATTEMPTS = 3

SaveMode = Literal["overwrite", "append", "ignore", "error"]


@dataclass(frozen=True)
class Database:
    """Connection settings. ``properties`` are Spark JDBC options, such as user and password.

    ``chunk_rows`` limits the rows per export transaction, and ``connections`` limits concurrent connections.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    chunk_rows: int = 250_000

    @property
    def is_derby(self) -> bool:
        """Whether this is Derby, whose SQL dialect differs for a few statements."""
        return self.url.startswith("jdbc:derby:")

    @property
    def is_postgres(self) -> bool:
        """Whether this is PostgreSQL, which unlike most databases supports array columns."""
        return self.url.startswith("jdbc:postgresql:")

    @property
    def options(self) -> dict[str, str]:
        """The JDBC reader and writer options, excluding the table name."""
        defaults = {
            "numPartitions": str(self.connections),
            "batchsize": "5000",
            "fetchsize": "5000",
        }
        if self.is_postgres:
            defaults |= _POSTGRES_OPTIONS
        return {**defaults, **self.properties, "url": self.url}

    def rename_statement(self, table: str, new_name: str) -> str:
        """Build the SQL statement that renames a table within its schema."""
        unqualified = new_name.rpartition(".")[2]
        return (
            f"RENAME TABLE {table} TO {unqualified}"
            if self.is_derby
            else f"ALTER TABLE {table} RENAME TO {unqualified}"
        )


class ExportResult(NamedTuple):
    """Row counts of the source and of the target table after an export."""

    rows_read: int
    rows_stored: int


class TableExistsError(RuntimeError):
    """Raised when the target table already exists and the save mode is ``error``."""


class IncompleteExportError(RuntimeError):
    """Raised when the staging table's row counts still do not match the source after all retries."""


def get_configured_database(spark: SparkSession) -> Database | None:
    """Return the database at ``spark.starledger.jdbc.url``, if set, with same-prefix settings as properties."""
    settings = {
        key.removeprefix(SETTINGS_PREFIX): value
        for key, value in spark.conf.getAll.items()
        if key.startswith(SETTINGS_PREFIX)
    }
    return Database(settings.pop("url"), settings) if "url" in settings else None


def create_embedded_database(spark: SparkSession) -> Database:
    """Create a temporary embedded Derby database for testing exports in local mode."""
    if not is_local(spark):
        raise RuntimeError(
            f"executors cannot reach an embedded database; set {SETTINGS_PREFIX}url"
        )
    scheme, _, folder = files.qualify_path(
        spark, create_scratch_folder(spark, "serving")
    ).partition(":")
    if scheme != "file":
        return Database(f"jdbc:derby:memory:{uuid4().hex};create=true")
    system_properties = spark._jvm.java.lang.System.getProperties()
    system_properties.putIfAbsent("derby.stream.error.file", f"{folder}/derby.log")
    return Database(f"jdbc:derby:{folder}/database;create=true")


def export_jdbc(
    df: DataFrame, database: Database, table: str, mode: SaveMode = "overwrite"
) -> ExportResult | None:
    """Export a DataFrame to a database table. Return ``None`` if it exists and the mode is ``ignore``.

    Rows are loaded into a staging table in bounded chunks, one transaction each. When every chunk
    is loaded exactly once, a final transaction swaps in or appends the staging table. The target
    table is unchanged unless that transaction commits. With ``truncate=true``, an overwrite
    reloads the existing table instead, preserving its column types and indexes.
    """
    if mode not in get_args(SaveMode):
        raise ValueError(f"unknown save mode {mode!r}")
    spark = df.sparkSession
    staging = f"{table}_{uuid4().hex[:12]}"
    exists = table_exists(spark, database, table)
    if exists and mode == "ignore":
        return None
    if exists and mode == "error":
        raise TableExistsError(f"{table} exists already")

    reuse_table = exists and (
        mode == "append" or database.options.get("truncate", "").lower() == "true"
    )
    if reuse_table:
        create_staging_sql = (
            f"CREATE TABLE {staging} AS SELECT * FROM {table} WITH NO DATA"
        )
        _execute(
            spark,
            database,
            create_staging_sql,
            f'ALTER TABLE {staging} ADD COLUMN "{_CHUNK_COLUMN}" INTEGER',
        )
        columns = ", ".join(f'"{name}"' for name in df.columns)
        publish_sql = [f"DELETE FROM {table}"] if mode == "overwrite" else []
        publish_sql += [
            f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging}",
            f"DROP TABLE {staging}",
        ]
    else:
        _write_chunk(
            create_local_df(spark, [], df.schema.toNullable()), 0, database, staging
        )
        publish_sql = [f'ALTER TABLE {staging} DROP COLUMN "{_CHUNK_COLUMN}"']
        publish_sql += [f"DROP TABLE {table}"] if exists else []
        publish_sql += [database.rename_statement(staging, table)]
    try:
        rows_read = _load_in_chunks(df, database, staging)
        _execute(spark, database, *publish_sql)
    except Exception:
        _execute(spark, database, f"DROP TABLE {staging}")
        raise
    return ExportResult(rows_read, count_jdbc(spark, database, table))


def table_exists(spark: SparkSession, database: Database, table: str) -> bool:
    """Return whether the table exists. Errors other than a missing table are re-raised."""
    try:
        _query(spark, database, f"SELECT 1 AS one FROM {table}")
    except Py4JJavaError as error:
        cause = error.java_exception
        while cause is not None and not is_instance_of(
            spark.sparkContext._gateway, cause, "java.sql.SQLException"
        ):
            cause = cause.getCause()
        if cause is None or not str(cause.getSQLState()).startswith(
            _TABLE_NOT_FOUND_SQLSTATES
        ):
            raise
        return False
    return True


def count_jdbc(spark: SparkSession, database: Database, table: str) -> int:
    """Return the table's row count, pushing the aggregation down to the database."""
    return int(_query(spark, database, f"SELECT COUNT(*) AS n FROM {table}").first()[0])


def read_jdbc(
    spark: SparkSession, database: Database, table: str, split_by: str
) -> DataFrame:
    """Read a table in parallel, partitioning by modulo on an integer column or a timestamp's seconds.

    Unlike equal-width range partitioning, this avoids skew when most rows are recent.
    """
    split_expr, num_partitions = f'"{split_by}"', int(database.options["numPartitions"])
    if (
        _query(spark, database, f"SELECT {split_expr} FROM {table}")
        .dtypes[0][1]
        .startswith("timestamp")
    ):
        seconds_expr = (
            f"SECOND({split_expr})"
            if database.is_derby
            else f"EXTRACT(SECOND FROM {split_expr})"
        )
        split_expr = f"CAST({seconds_expr} AS INTEGER)"
    predicates = [
        f"ABS(MOD(COALESCE({split_expr}, 0), {num_partitions})) = {i}"
        for i in range(num_partitions)
    ]
    return spark.read.jdbc(
        database.url, table, predicates=predicates, properties=database.options
    )


def _load_in_chunks(df: DataFrame, database: Database, staging: str) -> int:
    """Load the staging table in chunks and return the total row count.

    Each chunk is materialized as a file, so retries are deterministic. A task that fails just after
    committing duplicates its chunk; row counts detect this, and only that chunk is reloaded.
    """
    spark = df.sparkSession
    with materialized(df, "export-chunks", database.chunk_rows) as materialized_df:
        paths = sorted(materialized_df.inputFiles())
        counts_by_file = dict(
            materialized_df.groupBy("_metadata.file_name").count().collect()
        )
        expected_counts = [
            counts_by_file.get(path.rpartition("/")[2], 0) for path in paths
        ]

        def load_chunk(chunk_id: int) -> None:
            _write_chunk(
                spark.read.schema(df.schema).parquet(paths[chunk_id]),
                chunk_id,
                database,
                staging,
            )

        pending = [i for i, count in enumerate(expected_counts) if count]
        for _ in range(_MAX_ATTEMPTS):
            load_actions = [partial(load_chunk, chunk_id) for chunk_id in pending]
            run_concurrently(
                spark, *load_actions, at_once=int(database.options["numPartitions"])
            )
            count_sql = f'SELECT "{_CHUNK_COLUMN}", COUNT(*) AS n FROM {staging} GROUP BY "{_CHUNK_COLUMN}"'
            actual_counts = dict(_query(spark, database, count_sql).collect())
            if not (
                pending := [
                    i
                    for i, count in enumerate(expected_counts)
                    if actual_counts.get(i, 0) != count
                ]
            ):
                return sum(expected_counts)
            log.warning("chunks %s of %s are not there exactly once", pending, staging)
            _execute(
                spark,
                database,
                f'DELETE FROM {staging} WHERE "{_CHUNK_COLUMN}" IN ({", ".join(map(str, pending))})',
            )
    raise IncompleteExportError(
        f"{staging} does not match its source after {_MAX_ATTEMPTS} attempts"
    )


def _write_chunk(
    rows: DataFrame, number: int, database: Database, staging: str
) -> None:
    chunk_df = rows.withColumn(_CHUNK_COLUMN, F.lit(number)).coalesce(1)
    chunk_df.write.format("jdbc").options(**database.options, dbtable=staging).mode(
        "append"
    ).save()


def _execute(spark: SparkSession, database: Database, *statements: str) -> None:
    """Execute the statements in a single transaction."""
    properties = spark._jvm.java.util.Properties()
    for name, value in database.properties.items():
        properties.setProperty(name, value)
    with closing(
        spark._jvm.java.sql.DriverManager.getConnection(database.url, properties)
    ) as connection:
        connection.setAutoCommit(False)
        try:
            for sql in statements:
                connection.createStatement().execute(sql)
            connection.commit()
        except Exception:
            connection.rollback()
            raise


def _query(spark: SparkSession, database: Database, sql: str) -> DataFrame:
    return spark.read.format("jdbc").options(**database.options, query=sql).load()
