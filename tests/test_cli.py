import gzip
import json
from pathlib import Path

import pytest

from starledger import schemas
from starledger.cli import main
from starledger.queries.index import get_all_queries
from starledger.sources import tables
from tests.support import base, make_df, product, review, collect_values


def run(warehouse, command, *args):
    return main([command, warehouse.root, *args, "--prefix", warehouse.prefix])


def test_trains_on_streamed_reviews_and_scores_stream(spark, warehouse, tmp_path):
    feed_path = str(tmp_path / "feed")
    model_path = str(tmp_path / "model")
    examples = [("great", 5.0), ("awful", 1.0)] * 5
    records = [
        review(feed_id=i, user_id=str(i), text=text, rating=rating)
        for i, (text, rating) in enumerate(examples)
    ]
    make_df(spark, schemas.FEED, records).write.parquet(feed_path)
    assert run(warehouse, "stream", "silver", "--source", feed_path) == 0
    assert run(warehouse, "train", "--model", model_path) == 0
    assert (
        run(
            warehouse,
            "stream",
            "sentiment",
            "--source",
            feed_path,
            "--trained-model",
            model_path,
        )
        == 0
    )
    labels = collect_values(
        warehouse.read(tables.FEED_SENTIMENT), "sentiment_label", order_by="feed_id"
    )
    assert labels == ["positive", "negative"] * 5


def test_query_command_prints_or_writes_results(spark, small_folder, tmp_path, capsys):
    assert main(["query", "cleaning_funnel", small_folder]) == 0
    assert "superseded" in capsys.readouterr().out
    assert (
        main(
            [
                "query",
                "cleaning_funnel",
                small_folder,
                "--output",
                str(tmp_path / "funnel"),
            ]
        )
        == 0
    )
    assert "fate" in spark.read.parquet(str(tmp_path / "funnel")).columns


def test_readme_lists_every_query():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in get_all_queries() if f"| `{name}` |" not in readme] == []
