"""Crash-safe overwrites and upserts for warehouse tables.

Overwriting a Parquet partition is not atomic, and the new rows are usually derived from the old ones.
The new data is therefore fully staged, recorded in a write-ahead journal, and only then copied to
the target. A crash before the journal write changes nothing; after it, the next job replays the
copy. Tables staged in the same block therefore end up either all updated or all unchanged.

A small upsert to a keyed table does not overwrite any partition. Its rows are written once, and the
staged files become the table's next edit (merge-on-read). Edits are compacted into the base files
once they exceed 10% of the table size, which amortizes each partition rewrite over many upserts.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.schemas import Schema
from starledger.session import preferred_setting, run_concurrently
from starledger.sources import files
from starledger.sources.parquet import (
    Partition,
    build_partition_filter,
    collect_partitions,
    scan_parquet,
    sql_literal,
    write_table,
)
from starledger.sources.tables import EDIT_NO, Table
from starledger.sources.warehouse import Warehouse, apply_edits

FILE_NO = "file_no"
_JOURNAL_FILE = "rewrite.json"
_MAX_EDIT_RATIO = 0.1
_MAX_EDITS = 50
# Staged rows are copied without a shuffle if the number of output files would be at most
# this factor times (partition count + staged file count).
_MAX_SCATTER = 3
# Use small input splits: staged files are highly compressed and each copy task sorts its entire input.
_COPY_SPLIT_SIZE_CONF = ("spark.sql.files.maxPartitionBytes", "48m")


@dataclass
class _JournalEntry:
    """A staged change to one table: an edit, an overwrite of ``partitions``, or a full overwrite.

    ``grouped`` indicates that the staged files are already clustered by partition.
    """

    table: Table
    path: str
    partitions: list[Partition] | None = None
    file_count: int | None = None
    emptied: list[Partition] = field(default_factory=list)
    edit_no: int | None = None
    grouped: bool = False

    @property
    def schema(self) -> Schema:
        if self.edit_no is not None:
            return self.table.edits.schema
        return {
            **self.table.file_schema,
            **({FILE_NO: "int"} if self.file_count else {}),
        }

    def staged_rows(self, spark: SparkSession) -> DataFrame:
        return scan_parquet(spark, self.path, self.schema)


class Rewrite:
    """Changes staged in a :func:`rewriting` block. Each table can be staged only once."""

    def __init__(self, warehouse: Warehouse, folder: str):
        self._warehouse = warehouse
        self._folder = folder
        self.steps: dict[str, _JournalEntry] = {}

    def read(self, table: Table) -> DataFrame:
        """Read the table, including any changes staged so far."""
        step = self.steps.get(table.name)
        if step is None:
            return self._warehouse.read_files(table)
        if step.edit_no is not None:
            return apply_edits(
                table, self._warehouse.read_folded(table), self._edits(table)
            )
        staged_df = step.staged_rows(self._warehouse.spark).drop(FILE_NO)
        if step.partitions is None:
            return staged_df
        is_replaced = build_partition_filter(table.partition_by, set(step.partitions))
        return (
            self._warehouse.read_folded(table)
            .filter(~is_replaced)
            .unionByName(staged_df)
        )

    def upsert(self, table: Table, df: DataFrame) -> None:
        """Stage an upsert. ``df`` needs one row per key, with its previous partition, if any, in ``replaces``."""
        warehouse = self._warehouse
        spark = self._warehouse.spark
        pending_edits = warehouse.pending_edits(table)
        step = _JournalEntry(
            table,
            f"{self._folder}/{table.edits.name}",
            edit_no=max(pending_edits, default=0) + 1,
        )
        self._claim(step)
        write_table(
            df.select(*table.file_schema, "replaces"),
            f"{step.path}/{EDIT_NO}={step.edit_no}",
        )

        edit_bytes = files.get_total_bytes(spark, step.path) + files.get_total_bytes(
            spark, warehouse.path(table.edits)
        )
        table_bytes = files.get_total_bytes(spark, warehouse.path(table))
        if (
            len(pending_edits) >= _MAX_EDITS
            or edit_bytes > _MAX_EDIT_RATIO * table_bytes
        ):
            edited_partitions = self._edited_partitions(table)
            merged_df = self._folded(table, edited_partitions)
            del self.steps[table.name]
            self.replace_partitions(table, edited_partitions, merged_df)

    def replace_table(self, table: Table, df: DataFrame) -> DataFrame:
        """Stage a full table overwrite and return the staged rows."""
        return self._stage(_JournalEntry(table, f"{self._folder}/{table.name}"), df)

    def replace_partitions(
        self,
        table: Table,
        partitions: set[Partition],
        df: DataFrame,
        file_count: int | None = None,
    ) -> DataFrame:
        """Stage an overwrite of the given partitions and return the staged rows.

        Listed partitions with no rows are truncated, and any pending edits are compacted as well.
        If ``file_count`` is set, the table must have no pending edits, and the ``file_no`` column
        assigns each row to an output file, from 0 to ``file_count - 1``.
        """
        if extra_partitions := self._edited_partitions(table) - partitions:
            merged_df = self._folded(table, extra_partitions)
            partitions = partitions | extra_partitions
            df = df.select(*table.file_schema).unionByName(merged_df)
        step = _JournalEntry(
            table, f"{self._folder}/{table.name}", list(partitions), file_count
        )
        staged_df = self._stage(step, df)
        files_df = staged_df.select(*table.partition_by, F.input_file_name()).distinct()
        file_counts = {
            tuple(values): n
            for *values, n in files_df.groupBy(*table.partition_by).count().collect()
        }
        staged_partitions = set(file_counts)
        if unlisted := staged_partitions - partitions:
            raise ValueError(
                f"rows would overwrite unlisted partitions of {table.name}: {unlisted}"
            )
        step.emptied = list(partitions - staged_partitions)
        step.grouped = sum(file_counts.values()) <= _MAX_SCATTER * (
            len(staged_partitions) + len(staged_df.inputFiles())
        )
        return staged_df

    def _folded(self, table: Table, partitions: set[Partition]) -> DataFrame:
        """Read the given partitions with all edits applied, clustered by partition for writing."""
        merged_df = apply_edits(
            table, self._warehouse.read_folded(table), self._edits(table), grouped=True
        )
        return merged_df.filter(build_partition_filter(table.partition_by, partitions))

    def _stage(self, step: _JournalEntry, df: DataFrame) -> DataFrame:
        self._claim(step)
        write_table(df.select(*step.schema), step.path, compression="zstd")
        return step.staged_rows(self._warehouse.spark)

    def _claim(self, step: _JournalEntry) -> None:
        if self.steps.setdefault(step.table.name, step) is not step:
            raise ValueError(f"{step.table.name} is already staged")

    def _edits(self, table: Table) -> DataFrame | None:
        """Return the union of the table's pending and staged edits, or None if there are none."""
        edit_dfs = (
            [self._warehouse.read_folded(table.edits)]
            if self._warehouse.pending_edits(table)
            else []
        )
        if (step := self.steps.get(table.name)) and step.edit_no is not None:
            edit_dfs.append(step.staged_rows(self._warehouse.spark))
        return reduce(DataFrame.unionByName, edit_dfs) if edit_dfs else None

    def _edited_partitions(self, table: Table) -> set[Partition]:
        if (edits_df := self._edits(table)) is None:
            return set()
        old_partitions_df = edits_df.filter("replaces IS NOT NULL").select("replaces.*")
        return collect_partitions(
            edits_df.select(*table.partition_by).union(old_partitions_df),
            table.partition_by,
        )


@contextmanager
def rewriting(warehouse: Warehouse) -> Iterator[Rewrite]:
    """Stage changes inside the ``with`` block and publish them on successful exit.

    Read tables inside the block, because entering it first recovers any interrupted rewrite.
    """
    finish_interrupted_rewrite(warehouse)
    staging_folder = files.ManagedFolder(
        warehouse.spark, warehouse.state_path("staging"), "rewrite"
    )
    rewrite = Rewrite(warehouse, staging_folder.path)
    try:
        yield rewrite
    except BaseException:
        staging_folder.remove()
        raise
    if steps := list(rewrite.steps.values()):
        _write_journal(warehouse, steps)
        _publish(warehouse, steps)
    staging_folder.remove()


def compact_edits(warehouse: Warehouse, table: Table) -> None:
    """Compact pending edits into the affected partitions, leaving a plain Parquet table."""
    with rewriting(warehouse) as rewrite:
        if warehouse.pending_edits(table):
            rewrite.replace_partitions(table, set(), warehouse.no_rows(table))


def finish_interrupted_rewrite(warehouse: Warehouse) -> None:
    """Replay any journal entries left by an interrupted run.

    That run's staging directory is not removed; it is safe to delete once this function returns.
    """
    if steps := _read_journal(warehouse):
        _publish(warehouse, steps)


def is_being_rewritten(warehouse: Warehouse, table: Table) -> bool:
    """Return whether the table may be incomplete due to an in-progress or interrupted rewrite."""
    return any(step.table.name == table.name for step in _read_journal(warehouse))


def _read_journal(warehouse: Warehouse) -> list[_JournalEntry]:
    entries = files.read_record(
        warehouse.spark, warehouse.state_path(_JOURNAL_FILE)
    ).get("steps", [])
    return [
        _JournalEntry(**entry | {"table": Table(**entry["table"])}) for entry in entries
    ]


def _write_journal(warehouse: Warehouse, steps: list[_JournalEntry]) -> None:
    record = {"steps": [asdict(step) for step in steps]}
    files.write_record(warehouse.spark, warehouse.state_path(_JOURNAL_FILE), record)


def _publish(warehouse: Warehouse, steps: list[_JournalEntry]) -> None:
    run_concurrently(
        warehouse.spark, *(partial(_publish_entry, warehouse, step) for step in steps)
    )
    _write_journal(warehouse, [])


def _publish_entry(warehouse: Warehouse, step: _JournalEntry) -> None:
    if step.edit_no is not None:
        files.publish_files(
            warehouse.spark, step.path, warehouse.path(step.table.edits)
        )
        warehouse.register(step.table)
        return
    if warehouse.pending_edits(step.table):
        # Clear the pending edits, which are already merged into the staged rows.
        warehouse.write(step.table.edits, warehouse.no_rows(step.table.edits))
    staged_df = step.staged_rows(warehouse.spark)
    if step.file_count:
        staged_df = staged_df.repartitionById(step.file_count, FILE_NO)
    mode = "static" if step.partitions is None else "dynamic"
    with preferred_setting(warehouse.spark, *_COPY_SPLIT_SIZE_CONF):
        warehouse.store(
            step.table,
            staged_df,
            mode,
            layout="as is" if step.file_count or step.grouped else None,
        )
    for partition in step.emptied:
        _truncate_partition(warehouse, step.table, partition)


def _truncate_partition(
    warehouse: Warehouse, table: Table, partition: Partition
) -> None:
    """Truncate and drop a partition explicitly, since dynamic overwrite skips partitions with no new rows."""
    partition_values = dict(zip(table.partition_by, partition))
    partition_spec = ", ".join(
        f"`{name}` = {sql_literal(value)}" for name, value in partition_values.items()
    )
    nulls = ", ".join("NULL" for name in table.schema if name not in partition_values)
    warehouse.spark.sql(
        f"INSERT OVERWRITE TABLE {warehouse.name(table)} PARTITION ({partition_spec}) SELECT {nulls} LIMIT 0"
    )
    warehouse.spark.sql(
        f"ALTER TABLE {warehouse.name(table)} DROP IF EXISTS PARTITION ({partition_spec})"
    )
