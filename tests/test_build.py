from dataclasses import replace
from unittest.mock import Mock, patch

import pytest
from pyspark import Broadcast

from starledger.operators.summaries import USER_DIM
from starledger.operators.terms import Lexicon
from starledger.operators.text_reports import topic_sentiment_monthly
from starledger.operators.topics import TopicSettings
from starledger.operators.trained_sentiment import TrainedSentiment
from starledger.plans import build
from starledger.plans.enrichment import (
    enrich,
    refresh_enrichment,
    store_enriched_reviews,
    store_monthly_sentiment,
)
from starledger.plans.processed_zone import get_view_name
from starledger.plans.stages import run_stages
from starledger.queries.dataset import ADMISSION, Dataset
from starledger.sources import catalog, jdbc, scratch, tables
from tests.support import (
    Crash,
    base,
    crash_while_writing,
    list_data_files,
    product,
    products,
    review,
    reviews,
    collect_rows,
    write_lines,
)


@pytest.fixture(scope="module")
def enrichment(spark, small_folder):
    return replace(
        Dataset(spark, small_folder).enrichment(),
        topics=TopicSettings(topics=2, iterations=2),
    )


def test_enrichment_drops_reviews_without_terms_and_flags_missing_topics(
    spark, warehouse, enrichment
):
    review_texts = ["wonderful dragon"] * 18 + ["the and of", "?!", "unheardof"]
    warehouse.store(
        tables.BASE,
        base(
            spark, *(review(user_id=str(i), text=t) for i, t in enumerate(review_texts))
        ),
    )
    enriched_df = store_enriched_reviews(warehouse, enrichment)
    no_topic, topic = (
        topic_sentiment_monthly(enriched_df).orderBy("dominant_topic").collect()
    )
    assert (
        no_topic.dominant_topic,
        no_topic.topic_keywords,
        no_topic.neutral_reviews,
    ) == (-1, "N/A", 1)
    assert (set(topic.topic_keywords.split(", ")), topic.positive_reviews) == (
        {"wonderful", "dragon"},
        18,
    )
    assert collect_rows(store_monthly_sentiment(warehouse)) == [
        (2023, 3, "neutral", 1),
        (2023, 3, "positive", 18),
    ]


def test_enrichment_cleans_up_scratch_files_and_broadcasts(
    spark, warehouse, enrichment, tmp_path
):
    warehouse.store(
        tables.BASE, base(spark, *(review(user_id=str(i)) for i in range(20)))
    )
    with patch.object(scratch, "shared_root", return_value=str(tmp_path / "scratch")):
        with patch.object(Broadcast, "unpersist") as mock_unpersist:
            store_enriched_reviews(warehouse, enrichment)
    assert not list((tmp_path / "scratch").iterdir())
    assert mock_unpersist.call_count == 2


def test_refresh_updates_sampled_parent_products_and_is_idempotent(
    spark, warehouse, enrichment
):
    def store_base(**review_counts):
        month_by_parent = dict(
            zip(review_counts, ("2022-01-01", "2022-02-01", "2023-03-01"))
        )
        records = [
            review(
                user_id=f"{parent}{n}", parent_asin=parent, at=month_by_parent[parent]
            )
            for parent, count in review_counts.items()
            for n in range(count)
        ]
        warehouse.store(
            tables.BASE,
            base(
                spark,
                *records,
                review(user_id="terse", parent_asin="stays", text="the"),
            ),
        )

    store_base(leaves=20, enters=19, stays=20)
    enrich(warehouse, enrichment)
    unaffected_files = list_data_files(f"{warehouse.path(tables.ENRICHED)}/year=2023")
    store_base(leaves=19, enters=20, stays=20)
    refresh_enrichment(warehouse, enrichment)
    assert (
        collect_rows(warehouse.read(tables.ENRICHED), "parent_asin")
        == [("enters",)] * 20 + [("stays",)] * 20
    )
    assert collect_rows(
        warehouse.read(tables.MONTHLY_SENTIMENT), "month", "review_count"
    ) == [(2, 20), (3, 20)]
    assert (
        list_data_files(f"{warehouse.path(tables.ENRICHED)}/year=2023")
        == unaffected_files
    )
    assert catalog.registered_partitions(spark, warehouse.name(tables.ENRICHED)) == {
        ("2022", "2"),
        ("2023", "3"),
    }
    files_after_refresh = list_data_files(warehouse.root)
    refresh_enrichment(warehouse, enrichment)
    with pytest.raises(ValueError, match="threshold"):
        refresh_enrichment(warehouse, replace(enrichment, threshold=0.9))
    assert list_data_files(warehouse.root) == files_after_refresh


def test_changing_model_or_lexicon_invalidates_completed_stages(
    spark, warehouse, enrichment, tmp_path
):
    inputs = write_lines(tmp_path / "reviews", review()), write_lines(
        tmp_path / "products", product()
    )
    overrides = [
        {},
        {},
        {"sentiment": TrainedSentiment(spark, None)},
        {"lexicon": Lexicon.english(spark)},
    ]
    with patch.object(build, "run_stages", side_effect=Crash) as mock_run_stages:
        for override in overrides:
            with pytest.raises(Crash):
                build.rebuild_warehouse(
                    warehouse,
                    *inputs,
                    ADMISSION,
                    replace(enrichment, **override),
                    resume=True,
                )
    baseline_params, *rerun_params = [
        call.args[2] for call in mock_run_stages.call_args_list
    ]
    assert baseline_params == rerun_params[0] and len(set(rerun_params)) == 3


def test_interrupted_rebuild_resumes_after_last_completed_stage(warehouse, tmp_path):
    inputs = write_lines(tmp_path / "reviews", review()), write_lines(
        tmp_path / "products", product()
    )
    with crash_while_writing(tables.BASE):
        build.rebuild_warehouse(warehouse, *inputs, ADMISSION, None)
    silver_files = list_data_files(warehouse.path(tables.SILVER))
    build.rebuild_warehouse(warehouse, *inputs, ADMISSION, None, resume=True)
    assert list_data_files(warehouse.path(tables.SILVER)) == silver_files
    assert collect_rows(warehouse.read(tables.BASE), "user_id", "parent_title") == [
        ("ann", "A Book")
    ]

    write_lines(tmp_path / "reviews", review(user_id="bob"))
    build.rebuild_warehouse(warehouse, *inputs, ADMISSION, None, resume=True)
    assert warehouse.read(tables.BASE).count() == 2


def test_changing_build_parameters_invalidates_completed_stages(warehouse):
    passing_stages = {"only": Mock()}
    failing_stages = {"only": Mock(side_effect=Crash)}
    assert run_stages(warehouse, passing_stages, "january", resume=True) == {
        "only": "built"
    }
    assert run_stages(warehouse, passing_stages, "january", resume=True) == {
        "only": "reused"
    }
    with pytest.raises(Crash):
        run_stages(warehouse, failing_stages, "february", resume=True)
    assert run_stages(warehouse, passing_stages, "january", resume=True) == {
        "only": "built"
    }
    assert run_stages(warehouse, passing_stages, "january", resume=False) == {
        "only": "built"
    }
