"""Synthetic input tables sampled from a few edge-case values to produce many ties and boundary cases."""

import random
import shutil
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starledger.queries.dataset import INPUT_TABLES
from tests.support import iso_to_millis

PARENTS = [
    None,
    "",
    " ",
    "P1",
    " P1",
    "p1",
    *(f"{prefix}x" for prefix in "\t/%._*[{:?=#'\"\\7é📚"),
]
BOUNDARY_TIMESTAMPS = [
    iso_to_millis(f"{year}-01-01") + offset
    for year in (1990, 2024, 2025, 2026)
    for offset in (-1, 999, 1000)
]
TYPICAL_TIMESTAMPS = [
    iso_to_millis(day) + offset
    for day in ("2022-05-01", "2023-02-01")
    for offset in (-1, 0, 1)
]

REVIEW_VALUES = {
    "rating": [None, 0.0, float("inf"), 1.1, 3.0, 4.5, *[1.0, 2.0, 4.0, 5.0] * 6],
    "title": [None, "", " ", "A", "a ", "B"],
    "text": [
        None,
        " ",
        "\t",
        "the",
        *["Good\vbook", "tedious\xa0e-book", " ÜBER 📚 leaves\r\n"] * 5,
    ],
    "images": [None, [], [None], [""], ["a"], ["a", None]],
    "asin": [
        None,
        "",
        "SHORT",
        " VARIANT001",
        "📚123456789",
        *(f"VARIANT{i:03}" for i in range(40)),
    ],
    "parent_asin": [*PARENTS, *["P1", ""] * 6],
    "user_id": [None, " ", "u1 ", "U1", *(f"u{i}" for i in range(25))],
    "timestamp": [None, 0, 2**63 - 1, *BOUNDARY_TIMESTAMPS, *TYPICAL_TIMESTAMPS * 8],
    "verified_purchase": [None, True, False],
    "helpful_vote": [None, -1, 1, 2**31 - 1, *[0] * 6],
}
PRODUCT_VALUES = {
    "main_category": [None, "", " B", "B", "b"],
    "title": [None, "", " T", "T", "📚", "\uffff"],
    "categories": [None, [], [None], [""], ["a", None], [None, "b"], ["a", " b "]],
    "parent_asin": [*PARENTS, "unreviewed"],
}
TIEBREAKER_COLUMNS = ("text", "title", "parent_asin", "verified_purchase", "images")


def write_edge_case_tables(source_dir: str, target_dir: Path) -> str:
    """Copy a directory of input tables, replacing the raw tables and the feed with edge-case data."""
    rng = random.Random(1)

    def generate_rows(column_values: dict[str, list], count: int) -> list[dict]:
        return [
            {name: rng.choice(options) for name, options in column_values.items()}
            for _ in range(count)
        ]

    def make_near_duplicates(originals: list[dict]) -> list[dict]:
        changed_columns = rng.choices(TIEBREAKER_COLUMNS, k=len(originals))
        return [
            row | {name: rng.choice(REVIEW_VALUES[name])}
            for row, name in zip(originals, changed_columns)
        ]

    reviews = generate_rows(REVIEW_VALUES, 2_000)
    arrived_at = datetime(2023, 2, 2, tzinfo=UTC)
    tables = {
        "raw_reviews": reviews + make_near_duplicates(reviews),
        "raw_products": generate_rows(PRODUCT_VALUES, 50),
        "review_feed": [
            row
            | {
                "feed_id": -i,
                "batch_no": rng.choice([-3, 0, 99]),
                "arrived_at": arrived_at,
            }
            for i, row in enumerate(
                generate_rows(REVIEW_VALUES, 500) + make_near_duplicates(reviews)
            )
        ],
    }
    for name in INPUT_TABLES:
        source = Path(source_dir, f"{name}.parquet")
        target = target_dir / f"{name}.parquet"
        if name in tables:
            pq.write_table(
                pa.Table.from_pylist(tables[name], pq.read_schema(source)), target
            )
        else:
            shutil.copyfile(source, target)
    return str(target_dir)
