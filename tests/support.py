"""Helpers for building small test inputs and comparing results. All reviews and products are synthetic."""

import json
import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import duckdb
import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger import schemas
from starledger.functions.calendar import epoch_millis
from starledger.operators.products import base_reviews, prepare_metadata
from starledger.operators.silver import silver_reviews
from starledger.queries import plain_sql
from starledger.queries.dataset import ADMISSION
from starledger.session import create_local_df
from starledger.sources.tables import Table
from starledger.sources.warehouse import Warehouse


def iso_to_millis(timestamp: str) -> int:
    return epoch_millis(datetime.fromisoformat(timestamp))


def review(**overrides) -> dict:
    """Build a valid raw review. Pass ``at`` to set its timestamp from an ISO 8601 string."""
    return {
        "rating": 5.0,
        "title": "Fine",
        "text": "A fine book",
        "images": [],
        "asin": "VARIANT001",
        "parent_asin": "PARENT0001",
        "user_id": "ann",
        "timestamp": iso_to_millis(overrides.pop("at", "2023-03-15")),
        "verified_purchase": True,
        "helpful_vote": 0,
    } | overrides


def product(**overrides) -> dict:
    return {
        "parent_asin": "PARENT0001",
        "title": "A Book",
        "main_category": "Books",
        "categories": ["Books", "Novels"],
    } | overrides


def make_df(
    spark: SparkSession, schema: schemas.Schema, records: Iterable[dict]
) -> DataFrame:
    rows = [[record.get(name) for name in schema] for record in records]
    return create_local_df(spark, rows, schemas.to_ddl(schema))


def reviews(spark: SparkSession, *records: dict) -> DataFrame:
    return make_df(spark, schemas.REVIEW, records)


def products(spark: SparkSession, *records: dict) -> DataFrame:
    return make_df(spark, schemas.PRODUCT, records)


def write_lines(path: Path, *records: dict | str) -> str:
    """Write records or raw text lines to a new JSON Lines file under ``path`` and return the directory."""
    path.mkdir(parents=True, exist_ok=True)
    lines = [
        record if isinstance(record, str) else json.dumps(record) for record in records
    ]
    (path / f"{uuid4().hex}.jsonl").write_text(
        "\n".join(lines) + "\n", encoding="utf-8"
    )
    return str(path)


def silver(spark: SparkSession, *records: dict) -> DataFrame:
    return silver_reviews(reviews(spark, *records), ADMISSION)


def base(spark: SparkSession, *records: dict) -> DataFrame:
    return base_reviews(
        silver(spark, *records), prepare_metadata(products(spark, product()))
    )


def texts(spark: SparkSession, *review_texts: str) -> DataFrame:
    """Build reviews with only key and text columns. User IDs sort in input order."""
    rows = [(f"user{i:05}", "VARIANT001", text) for i, text in enumerate(review_texts)]
    return create_local_df(
        spark, rows, "user_id string, asin string, text_processed string"
    )


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as plain tuples in a deterministic order."""
    return _normalize_rows(df.select(*columns or df.columns).toArrow())


def collect_values(df: DataFrame, column: str, order_by: str = "user_id") -> list:
    return [
        value
        for _, value in collect_rows(df.select(df[order_by].alias("position"), column))
    ]


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and tolerating floating-point error in sums."""
    expected_table = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert actual.columns == expected_table.column_names
    actual_rows = collect_rows(actual)
    expected_rows = _normalize_rows(expected_table)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for left, right in zip(actual_rows, expected_rows):
        assert _is_close(left, right), f"{left} != {right}"


def run_sql(folder: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def run_reference_sql(folder: str, query_name: str) -> pa.Table:
    return run_sql(folder, plain_sql.build_statement(query_name))


def explain_plan(df: DataFrame) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def list_data_files(folder: str) -> set[str]:
    """Return the relative paths of Parquet files under a directory. Each write generates new file names."""
    root = Path(folder.removeprefix("file:"))
    return {str(path.relative_to(root)) for path in root.rglob("*.parquet")}


class Crash(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def crash_while_writing(table: Table) -> Iterator[None]:
    """Simulate a crash during the first write to the table, losing all rows that the write replaces."""
    original_write = Warehouse.write

    def corrupt_and_crash(
        warehouse: Warehouse, target_table: Table, df: DataFrame, *args, **kwargs
    ) -> None:
        if target_table.name != table.name:
            return original_write(warehouse, target_table, df, *args, **kwargs)
        null_columns = {
            name: F.lit(None).cast(sql_type)
            for name, sql_type in table.file_schema.items()
            if name not in table.partition_by
        }
        original_write(
            warehouse,
            target_table,
            df.withColumns(null_columns).distinct(),
            *args,
            **kwargs,
        )
        raise Crash

    with patch.object(Warehouse, "write", corrupt_and_crash), pytest.raises(
        (Crash, StreamingQueryException)
    ):
        yield


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _normalize_rows(table: pa.Table) -> list[tuple]:
    columns = (
        [_normalize_value(value) for value in column.to_pylist()]
        for column in table.columns
    )
    return sorted(zip(*columns), key=_sort_key)


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(value) -> tuple:
    if isinstance(value, list | tuple):
        return 1, [_sort_key(element) for element in value]
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, round(value, 6))
    return (0,) if value is None else (1, value)


def _is_close(left, right) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right
