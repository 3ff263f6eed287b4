from dataclasses import replace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from starledger.plans.enrichment import store_monthly_sentiment
from starledger.session import create_local_df
from starledger.sources import catalog, files
from starledger.sources.parquet import build_partition_filter
from starledger.sources.rewrite import finish_interrupted_rewrite, rewriting
from starledger.sources.tables import Table
from starledger.sources.warehouse import Warehouse
from tests.support import (
    Crash,
    crash_while_writing,
    list_data_files,
    collect_rows,
    settings,
)

NOTES_TABLE = Table(
    "curated", "notes", {"shelf": "string", "note": "string"}, partition_by=("shelf",)
)
UNPARTITIONED_TABLE = replace(NOTES_TABLE, name="copy", partition_by=())


def notes(spark, *rows):
    return create_local_df(spark, rows, "shelf string, note string")


@pytest.mark.parametrize(
    ("mode", "expected"),
    [
        ("static", [("a", "new")]),
        ("dynamic", [("a", "new"), ("b", "old")]),
        ("append", [("a", "new"), ("a", "old"), ("b", "old")]),
    ],
)
def test_write_mode_overrides_session_partition_overwrite_mode(
    spark, warehouse, mode, expected
):
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        warehouse.store(NOTES_TABLE, notes(spark, ("a", "old"), ("b", "old")))
        assert (
            collect_rows(warehouse.store(NOTES_TABLE, notes(spark, ("a", "new")), mode))
            == expected
        )
    assert all(
        name.endswith(".snappy.parquet")
        for name in list_data_files(warehouse.path(NOTES_TABLE))
    )


def test_special_partition_values_round_trip(spark, warehouse):
    values = [None, "\t", "%", "'", "/", "07", "=", "Q", "\\", "_", "q", "é"]
    stored_df = warehouse.store(
        NOTES_TABLE, notes(spark, *((value, "x") for value in values))
    )
    for df in (stored_df, warehouse.read_files(NOTES_TABLE)):
        assert collect_rows(
            df.filter(build_partition_filter(["shelf"], set(zip(values)))), "shelf"
        ) == list(zip(values))


def test_skewed_partition_is_written_by_multiple_tasks(spark, warehouse):
    skewed_df = spark.range(60_000, numPartitions=8).select(
        F.expr("if(id % 3 = 0, 'hot', string(id % 20))").alias("shelf"),
        F.sha1(F.bin("id")).alias("note"),
    )
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k"}):
        warehouse.write(NOTES_TABLE, skewed_df)
    assert len(list_data_files(f"{warehouse.path(NOTES_TABLE)}/shelf=hot")) >= 4


def test_range_layout_splits_skewed_partition_regardless_of_size(spark, warehouse):
    table = replace(NOTES_TABLE, sort_by=("note",), layout="ranges")
    skewed_df = spark.range(8_000).select(
        F.expr("if(id < 10, 'a', 'hot') AS shelf"), F.bin("id").alias("note")
    )
    assert warehouse.store(table, skewed_df).count() == 8_000
    assert len(list_data_files(f"{warehouse.path(table)}/shelf=hot")) > 1
    assert len(list_data_files(f"{warehouse.path(table)}/shelf=a")) == 1


def test_empty_table_is_readable_and_missing_table_raises(spark, warehouse):
    assert warehouse.store(NOTES_TABLE, notes(spark)).isEmpty()
    assert warehouse.read_files(NOTES_TABLE).isEmpty()
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        store_monthly_sentiment(warehouse)


def test_unregistered_partitions_are_visible_after_recovery(spark, warehouse):
    warehouse.store(NOTES_TABLE, notes(spark, ("a", "x")))
    warehouse.write(NOTES_TABLE, notes(spark, ("b/c", "x")), "append")
    assert warehouse.read(NOTES_TABLE).count() == 1
    assert catalog.recover_partitions(spark, warehouse.name(NOTES_TABLE)) == {("b/c",)}
    assert catalog.recover_partitions(spark, warehouse.name(NOTES_TABLE)) == set()
    assert warehouse.read(NOTES_TABLE).count() == 2


def test_unregistering_table_preserves_data_files(spark, warehouse):
    warehouse.store(NOTES_TABLE, notes(spark, ("a", "x")))
    catalog.unregister(spark, warehouse.name(NOTES_TABLE))
    assert collect_rows(warehouse.read(NOTES_TABLE)) == [("a", "x")]


def test_registering_table_replaces_view_but_not_managed_table(spark, warehouse):
    warehouse.create_zones()
    catalog.register_view(spark, warehouse.name(NOTES_TABLE), "SELECT 1 AS one")
    assert warehouse.store(NOTES_TABLE, notes(spark, ("a", "x"))).count() == 1
    managed_table = f"{warehouse.database('raw')}.managed"
    spark.range(3).write.saveAsTable(managed_table)
    with pytest.raises(ValueError, match="managed"):
        catalog.register_table(
            spark, managed_table, warehouse.path(NOTES_TABLE), NOTES_TABLE.schema
        )
    assert spark.table(managed_table).count() == 3


def test_warehouse_allows_special_characters_in_root_but_not_prefix(
    spark, warehouse, tmp_path
):
    other_warehouse = Warehouse(spark, str(tmp_path / "ann's books"), warehouse.prefix)
    assert other_warehouse.store(NOTES_TABLE, notes(spark, ("a", "x"))).count() == 1
    with pytest.raises(ValueError, match="prefix"):
        Warehouse(spark, str(tmp_path), "a b")


def test_truncated_record_reads_as_empty(spark, tmp_path):
    (tmp_path / "record.json").write_text('{"steps": [')
    assert files.read_record(spark, str(tmp_path / "record.json")) == {}


@pytest.mark.parametrize("written", [0, 9])
def test_partially_written_record_falls_back_to_previous_version(
    spark, tmp_path, written
):
    path = str(tmp_path / "record.json")
    for stage in range(4):
        files.write_record(spark, path, {"stage": stage})
    (latest_file,) = [
        file
        for file in tmp_path.glob("record.json*")
        if '"stage": 3' in file.read_text()
    ]
    latest_file.write_bytes(latest_file.read_bytes()[:written])
    assert files.read_record(spark, path) == {"stage": 2}
    files.write_record(spark, path, {"stage": 4})
    assert files.read_record(spark, path) == {"stage": 4}


def test_rewrite_replaces_or_clears_only_listed_partitions(spark, warehouse):
    warehouse.store(
        NOTES_TABLE,
        notes(spark, ("changed", "x"), ("emptied", "x"), (None, "x"), ("spared", "x")),
    )
    untouched_files = list_data_files(f"{warehouse.path(NOTES_TABLE)}/shelf=spared")
    expected = [("changed", "y"), ("spared", "x")]
    with rewriting(warehouse) as rewrite:
        rewrite.replace_partitions(
            NOTES_TABLE,
            {("changed",), ("emptied",), (None,)},
            notes(spark, expected[0]),
        )
        assert collect_rows(rewrite.read(NOTES_TABLE)) == expected
    assert (
        collect_rows(warehouse.read(NOTES_TABLE))
        == collect_rows(warehouse.read_files(NOTES_TABLE))
        == expected
    )
    assert (
        list_data_files(f"{warehouse.path(NOTES_TABLE)}/shelf=spared")
        == untouched_files
    )
    assert not list_data_files(warehouse.state_path("staging"))


def test_rewrite_leaves_table_unchanged_on_staging_failure(spark, warehouse):
    warehouse.store(NOTES_TABLE, notes(spark, ("a", "x")))
    with pytest.raises(Crash), rewriting(warehouse) as rewrite:
        rewrite.replace_table(NOTES_TABLE, notes(spark))
        raise Crash
    with pytest.raises(ValueError, match="unlisted"), rewriting(warehouse) as rewrite:
        rewrite.replace_partitions(NOTES_TABLE, {("b",)}, notes(spark, ("a", "stray")))
    finish_interrupted_rewrite(warehouse)
    assert collect_rows(warehouse.read(NOTES_TABLE)) == [("a", "x")]


def test_rewrite_is_recoverable_after_crash_during_publish(spark, warehouse):
    warehouse.store(NOTES_TABLE, notes(spark, ("a", "x"), ("b", "x")))
    with crash_while_writing(NOTES_TABLE), rewriting(warehouse) as rewrite:
        uppercased_df = (
            rewrite.read(NOTES_TABLE)
            .filter("shelf = 'a'")
            .withColumn("note", F.upper("note"))
        )
        rewrite.replace_partitions(NOTES_TABLE, {("a",), ("b",)}, uppercased_df)
        rewrite.replace_table(UNPARTITIONED_TABLE, rewrite.read(NOTES_TABLE))
    assert collect_rows(warehouse.read_files(NOTES_TABLE)) == [("a", None), ("b", "x")]
    finish_interrupted_rewrite(warehouse)
    assert (
        collect_rows(warehouse.read(NOTES_TABLE))
        == collect_rows(warehouse.read(UNPARTITIONED_TABLE))
        == [("a", "X")]
    )
