"""Manage warehouse table storage and catalog entries."""

import re
from collections.abc import Iterable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starledger.functions.key_filter import split_by_keys
from starledger.schemas import to_ddl
from starledger.session import create_local_df
from starledger.sources import catalog, files
from starledger.sources.parquet import (
    Layout,
    WriteMode,
    scan_parquet,
    write_partitioned,
    write_table,
)
from starledger.sources.tables import EDIT_NO, ZONES, Table


class StaleTableError(LookupError):
    """Raised when reading a table that was written by an earlier build but not by the current one."""


class Warehouse:
    """A warehouse with three zones under one root, each backed by a directory and a catalog database.

    ``prefix`` is prepended to database names so that multiple warehouses can share a catalog.
    Concurrent writes to a table are not supported; the job scheduler must prevent them.

    Pending edits are merged on read. While a table has any, it is registered in the catalog as
    a view that merges them with its base files.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        if not re.fullmatch(r"\w*", prefix, re.ASCII):
            raise ValueError(
                f"a prefix may hold only letters, digits and underscores: {prefix!r}"
            )
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self.prefix = prefix

    def database(self, zone: str) -> str:
        """Return the catalog database name for a zone."""
        return f"{self.prefix}{zone}"

    def name(self, table: Table) -> str:
        """Return the table's qualified catalog name."""
        return f"{self.database(table.zone)}.{table.name}"

    def path(self, table: Table) -> str:
        """Return the table's storage path."""
        return f"{self.root}/{table.zone}/{table.name}"

    def raw_path(self, dataset: str) -> str:
        """Return the raw zone path of a downloaded dataset."""
        return f"{self.root}/raw/{dataset}"

    def state_path(self, name: str) -> str:
        """Return a path for job state that persists between runs."""
        return f"{self.root}/state/{name}"

    def create_zones(self, zones: tuple[str, ...] = ZONES) -> None:
        """Create each zone's directory and database if they do not exist."""
        for zone in zones:
            files.make_folder(self.spark, f"{self.root}/{zone}")
            catalog.create_database(
                self.spark, self.database(zone), f"{self.root}/{zone}"
            )

    def has(self, table: Table) -> bool:
        """Return whether the table's directory exists and the table is not retired."""
        return files.exists(self.spark, self.path(table)) and not self._state(
            table
        ).get("retired")

    def generation(self, table: Table) -> str:
        """Return a keyed table's generation ID, which changes on full overwrites but not on edits."""
        return self._state(table).get("generation", "first")

    def pending_edits(self, table: Table) -> list[int]:
        """Return the sequence numbers of edits not yet compacted into the table's base files."""
        dir_names = (
            files.list_subfolders(self.spark, self.path(table.edits))
            if table.key
            else []
        )
        return [
            int(name.partition("=")[2])
            for name in dir_names
            if name.startswith(f"{EDIT_NO}=")
        ]

    def is_registered(self, table: Table) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.name(table))

    def write(
        self,
        table: Table,
        df: DataFrame,
        mode: WriteMode = "static",
        layout: Layout | None = None,
    ) -> None:
        """Write the table's data files without updating the catalog."""
        if mode == "append" and not table.partition_by:
            raise ValueError(
                f"{table.name} has no partitions and is only ever replaced"
            )
        if mode == "static" and table.key:
            self._update_state(table, generation=uuid4().hex)
        if self.pending_edits(table):
            if mode != "static":
                raise ValueError(
                    f"compact {table.name} first, or its pending edits would hide the new rows"
                )
            self.write(table.edits, self.no_rows(table.edits))
        df = df.select(*table.file_schema)
        path = self.path(table)
        if table.partition_by:
            write_partitioned(
                df,
                path,
                table.partition_by,
                mode,
                table.sort_by,
                layout or table.layout,
            )
        else:
            write_table(df, path)
        if self._state(table).get("retired"):
            self._update_state(table, retired=False)

    def register(self, table: Table) -> None:
        """Create or replace the table's catalog entry based on its current files."""
        self.create_zones((table.zone,))
        name, path = self.name(table), self.path(table)
        base_name = f"{name}_folded"
        edits_name = f"{name}_edits"
        if self.pending_edits(table):
            catalog.register_table(
                self.spark, base_name, path, table.schema, table.partition_by
            )
            catalog.register_table(
                self.spark,
                edits_name,
                self.path(table.edits),
                table.edits.schema,
                [EDIT_NO],
            )
            catalog.unregister(self.spark, name)
            catalog.register_view(
                self.spark,
                name,
                _build_apply_edits_sql(table, table.schema, base_name, edits_name),
            )
            return
        catalog.register_table(self.spark, name, path, table.schema, table.partition_by)
        if table.key:
            catalog.unregister(self.spark, base_name)
            catalog.unregister(self.spark, edits_name)

    def refresh(self, table: Table) -> None:
        """Sync new files and partitions to the catalog. A table without edits stays registered throughout."""
        has_had_edits = table.key and (
            self.pending_edits(table) or self.is_registered(table.edits)
        )
        if has_had_edits or not self.is_registered(table):
            self.register(table)
        elif table.partition_by:
            self.spark.catalog.recoverPartitions(self.name(table))
        else:
            self.spark.catalog.refreshTable(self.name(table))

    def store(
        self,
        table: Table,
        df: DataFrame,
        mode: WriteMode = "static",
        layout: Layout | None = None,
    ) -> DataFrame:
        """Write and register the table, then read it back."""
        self.write(table, df, mode, layout)
        if mode == "static":
            self.register(table)
        else:
            self.refresh(table)
        return self.read(table)

    def read(self, table: Table) -> DataFrame:
        """Read the table through the catalog, registering it first if needed."""
        self._refuse_if_retired(table)
        if not self.is_registered(table) and self.has(table):
            self.register(table)
        return catalog.scan_table(self.spark, self.name(table)).select(*table.schema)

    def read_files(self, table: Table) -> DataFrame:
        """Read the table directly from storage, including pending edits and bookkeeping columns."""
        base_df = self.read_folded(table)
        return (
            apply_edits(table, base_df, self.read_folded(table.edits))
            if self.pending_edits(table)
            else base_df
        )

    def read_folded(self, table: Table) -> DataFrame:
        """Read the table's base files without applying pending edits."""
        self._refuse_if_retired(table)
        return scan_parquet(self.spark, self.path(table), table.file_schema)

    def no_rows(self, table: Table) -> DataFrame:
        """Return an empty DataFrame with the table's file schema."""
        return create_local_df(self.spark, [], to_ddl(table.file_schema))

    def create_if_missing(self, table: Table) -> None:
        """Create an empty table if it does not exist."""
        if not self.has(table):
            self.store(table, self.no_rows(table))

    def retire(self, table: Table) -> None:
        """Truncate and unregister a stale table. Reads fail until it is written again."""
        catalog.unregister(self.spark, self.name(table))
        if files.exists(self.spark, self.path(table)):
            self._update_state(table, retired=True)
            write_partitioned(
                self.no_rows(table),
                self.path(table),
                table.partition_by,
                layout="as is",
            )

    def _refuse_if_retired(self, table: Table) -> None:
        if self._state(table).get("retired"):
            raise StaleTableError(
                f"{table.name} is missing: the last build did not store it"
            )

    def _state(self, table: Table) -> dict:
        return files.read_record(
            self.spark, self.state_path(f"tables/{table.name}.json")
        )

    def _update_state(self, table: Table, **updates: str | bool) -> None:
        files.write_record(
            self.spark,
            self.state_path(f"tables/{table.name}.json"),
            self._state(table) | updates,
        )


def apply_edits(
    table: Table, folded: DataFrame, edits: DataFrame, grouped: bool = False
) -> DataFrame:
    """Merge ``edits`` into the base rows in ``folded`` and return the latest version of each key.

    Base rows with no matching edit are not shuffled. If ``grouped`` is set, the remaining rows are
    rebalanced by the partition columns in preparation for writing.
    """
    matched_df, unmatched_df = split_by_keys(folded, edits, table.key)
    sql = _build_apply_edits_sql(table, table.file_schema, "{folded}", "{edits}")
    merged_df = folded.sparkSession.sql(sql, folded=matched_df, edits=edits)
    return unmatched_df.unionByName(
        merged_df.hint("rebalance", *table.partition_by) if grouped else merged_df
    )


def _build_apply_edits_sql(
    table: Table, columns: Iterable[str], folded: str, edits: str
) -> str:
    select_list = ", ".join(f"`{name}`" for name in columns)
    key_list = ", ".join(table.key)
    return f"""
        SELECT {select_list} FROM {folded} LEFT ANTI JOIN {edits} USING ({key_list})
        UNION ALL
        SELECT {select_list}
        FROM (SELECT *, row_number() OVER (PARTITION BY {key_list} ORDER BY {EDIT_NO} DESC) AS age FROM {edits})
        WHERE age = 1
    """
