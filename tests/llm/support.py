"""Small test corpora and brute-force reference implementations. All text here is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.llm.queries import get_reference_sql
from starledger.session import create_local_df

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row key digest rank size count node group block slot salt salts tokens ticket origin place label fold "
    "score start end stays epoch weight kept keep_id component_id lang_pred piece_ids pii findings spans "
    "payload capture vector shard dimensions"
).split()
_FOLD_CASE = str.maketrans(ascii_uppercase, ascii_lowercase)

Row = tuple[int | None, str | None]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], extra_columns: str = ""
) -> DataFrame:
    schema = ", ".join(filter(None, ["doc_id long, text string", extra_columns]))
    return create_local_df(spark, rows, schema).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(f"my {name}") for name in CONFLICTING_COLUMNS})


def generate_words(seed: int, length: int, vocabulary: int = 10**6) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def fold_case(text: str | None) -> str:
    return (text or "").translate(_FOLD_CASE)


def table_rows(df: DataFrame, *columns: str) -> list[tuple]:
    table = df.select(*columns or df.columns).toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def run_reference_sql(folder: str, query_name: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        return connection.sql(get_reference_sql(query_name)).to_arrow_table()


def get_shingles(text: str | None, shingle_size: int = 5) -> set[tuple[str, ...]]:
    words = split_on_whitespace(fold_case(text))
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def brute_force_groups(
    rows: Sequence[Row], threshold_percent: int = 80, shingle_size: int = 5
) -> list[tuple]:
    """Return each row's id and shingle count, and the minimum id and size of its connected component."""
    shingle_sets = [get_shingles(text, shingle_size) for _, text in rows]
    components = [{i} for i in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        overlap = components[left] is not components[right] and len(
            shingle_sets[left] & shingle_sets[right]
        )
        if overlap and 100 * overlap >= threshold_percent * len(
            shingle_sets[left] | shingle_sets[right]
        ):
            merged = components[left] | components[right]
            for member in merged:
                components[member] = merged
    ids = [
        [rows[member][0] for member in component if rows[member][0] is not None]
        for component in components
    ]
    return sort_rows(
        (row[0], len(shingles), min(member_ids, default=None), len(component))
        for row, shingles, member_ids, component in zip(
            rows, shingle_sets, ids, components
        )
    )
