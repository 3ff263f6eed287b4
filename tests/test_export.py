"""Test JDBC exports against an embedded Derby database."""

from dataclasses import replace
from unittest.mock import patch

import pytest
from starledger.sources import jdbc, tables
from tests.support import base, settings


@pytest.fixture(scope="module")
def database(spark):
    return jdbc.create_embedded_database(spark)


def read_exported_ids(spark, database, table):
    return [
        row.id for row in spark.read.jdbc(database.url, table).orderBy("id").collect()
    ]


def test_export_retries_only_duplicated_chunk(spark, database):
    original_write = jdbc._write_chunk
    sent_chunk_ids = []

    def duplicate_chunk_once(df, chunk_id, *args):
        if df.count():
            sent_chunk_ids.append(chunk_id)
        for _ in range(2 if chunk_id == 1 and sent_chunk_ids.count(1) == 1 else 1):
            original_write(df, chunk_id, *args)

    with patch.object(jdbc, "_write_chunk", duplicate_chunk_once):
        assert jdbc.export_jdbc(
            spark.range(5).coalesce(1), replace(database, chunk_rows=2), "numbers"
        ) == (5, 5)
    assert sorted(sent_chunk_ids) == [0, 1, 1, 2]
    assert read_exported_ids(spark, database, "numbers") == [0, 1, 2, 3, 4]


@pytest.mark.parametrize("mode", ["overwrite", "append"])
def test_failed_export_leaves_target_table_unchanged(spark, database, mode):
    jdbc.export_jdbc(spark.range(2), database, "spared")
    original_write = jdbc._write_chunk
    with patch.object(
        jdbc, "_write_chunk", lambda df, *args: original_write(df.union(df), *args)
    ):
        with pytest.raises(jdbc.IncompleteExportError):
            jdbc.export_jdbc(spark.range(7, 8), database, "spared", mode)
    assert read_exported_ids(spark, database, "spared") == [0, 1]
    assert (
        spark.read.jdbc(database.url, "SYS.SYSTABLES")
        .filter("TABLENAME LIKE 'SPARED%'")
        .count()
        == 1
    )


def test_save_modes_handle_missing_and_existing_tables(spark, database):
    for mode in ("append", "ignore", "error"):
        assert jdbc.export_jdbc(spark.range(2), database, f"by_{mode}", mode) == (2, 2)
    assert jdbc.export_jdbc(spark.range(1, 3), database, "by_append", "append") == (
        2,
        4,
    )
    assert jdbc.export_jdbc(spark.range(9), database, "by_append", "ignore") is None
    with pytest.raises(jdbc.TableExistsError):
        jdbc.export_jdbc(spark.range(9), database, "by_append", "error")
    assert read_exported_ids(spark, database, "by_append") == [0, 1, 1, 2]
    assert jdbc.export_jdbc(
        spark.range(1), replace(database, properties={"truncate": "true"}), "by_append"
    ) == (1, 1)


def test_reads_connection_options_from_session_and_hides_password_in_repr(spark):
    assert jdbc.get_configured_database(spark) is None
    # The URL and password are dummy test values.
    options = {
        "url": "jdbc:postgresql://serving.example/reviews",
        "password": "not-a-real-password",
    }
    with settings(
        spark, {jdbc.SETTINGS_PREFIX + key: value for key, value in options.items()}
    ):
        database = jdbc.get_configured_database(spark)
    assert database.is_postgres
    assert options.items() <= database.options.items()
    assert options["password"] not in repr(database)
