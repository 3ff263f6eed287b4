import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from starledger.llm import mixing, queries
from starledger.llm.mixing import MixSettings, choose_exponent, mix_sources
from tests.llm.support import (
    documents,
    table_rows,
    with_conflicting_columns,
    split_on_whitespace,
)

TOTALS = np.array([100.0, 1000.0, 20_000.0])
SOURCES = np.array([2.0, 1.0, 1.0])
CORPUS = SOURCES @ TOTALS
SKEWED_ROWS = [
    (
        doc_id,
        "word " * (5 + doc_id % 11),
        "large" if doc_id % 10 else "small" if doc_id % 50 else None,
    )
    for doc_id in range(1000)
]


def compute_weights(settings, budget=CORPUS):
    raw_weights = TOTALS ** choose_exponent(TOTALS, SOURCES, budget, settings)
    return raw_weights / (SOURCES @ raw_weights)


def test_bisection_meets_the_target_entropy():
    weights = compute_weights(MixSettings(target_entropy=0.8, max_epochs=None))
    assert -(SOURCES @ (weights * np.log(weights))) == pytest.approx(0.8 * math.log(4))


def test_max_epochs_overrides_target_entropy():
    assert (
        compute_weights(MixSettings(target_entropy=1, max_epochs=3)) * CORPUS / TOTALS
    ).max() == pytest.approx(3)


def test_weights_are_unchanged_when_target_entropy_is_already_met():
    assert compute_weights(MixSettings(target_entropy=0.1)) == pytest.approx(
        TOTALS / CORPUS
    )


def test_rejects_infeasible_budget():
    with pytest.raises(ValueError, match="epochs"):
        compute_weights(MixSettings(max_epochs=2), budget=3 * CORPUS)


def test_each_source_gets_its_budget_in_whole_blocks(spark, each_lookup_method):
    docs_df = documents(spark, SKEWED_ROWS, "source string")
    settings = MixSettings(
        target_entropy=0.8, max_epochs=None, budget=12_000, block_tokens=100
    )
    columns = (
        "document.source",
        "document.doc_id",
        "weight",
        "exponent",
        "epoch",
        "block",
        "position",
    )
    samples = table_rows(mix_sources(docs_df, settings), *columns)
    token_counts = {
        doc_id: len(split_on_whitespace(text)) for doc_id, text, _ in SKEWED_ROWS
    }
    ids_by_source = {
        source: [row[0] for row in SKEWED_ROWS if row[2] == source]
        for source in ("large", "small", None)
    }
    raw_weights = {
        source: sum(map(token_counts.get, ids)) ** samples[0][3]
        for source, ids in ids_by_source.items()
    }

    for source, ids in ids_by_source.items():
        source_samples = [sample[1:] for sample in samples if sample[0] == source]
        weight = raw_weights[source] / sum(raw_weights.values())
        assert source_samples[0][1] == pytest.approx(weight)
        assert (
            abs(
                sum(token_counts[sample[0]] for sample in source_samples)
                - weight * 12_000
            )
            <= 15 / 2 + 0.5
        )
        sample_counts = Counter(sample[0] for sample in source_samples)
        assert (
            max(sample_counts.values()) - min(sample_counts[doc_id] for doc_id in ids)
            <= 1
        )
        if len(sample_counts) == len(ids):
            block_sizes = Counter(
                (epoch, block) for *_, epoch, block, _ in source_samples
            )
            assert (
                sum(
                    size < block_sizes[0, block]
                    for (_, block), size in block_sizes.items()
                )
                <= 1
            )
        epochs_in_order = [
            epoch
            for *_, epoch, _, _ in sorted(source_samples, key=lambda sample: sample[-1])
        ]
        assert epochs_in_order == sorted(epochs_in_order)


def test_sampling_depends_on_seed_not_partitioning(spark):
    def sample_rows(docs_df, seed):
        mixed_df = mix_sources(
            docs_df, MixSettings(block_tokens=100, seed=seed), tokens=F.length("text")
        )
        return table_rows(mixed_df, "document.doc_id", "epoch")

    docs_df = documents(spark, SKEWED_ROWS, "source string")
    assert (
        sample_rows(docs_df.repartition(5), 1)
        == sample_rows(docs_df, 1)
        != sample_rows(docs_df, 2)
    )


def test_sampling_is_unchanged_when_many_blocks_share_a_range(spark, monkeypatch):
    def sample_rows():
        mixed_df = mix_sources(
            documents(spark, SKEWED_ROWS, "source string"), MixSettings(block_tokens=20)
        )
        return table_rows(mixed_df, "document.doc_id", "epoch")

    baseline = sample_rows()
    monkeypatch.setattr(mixing, "_STRETCH_BITS", 2)
    assert sample_rows() == baseline


def test_proportional_mix_preserves_edge_case_rows(spark):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (None, "c", None),
        (2, None, "x"),
        (3, "w " * 300_000, "y"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*rows, (4, "", "wordless")], "source string")
    )
    mixed_df = mix_sources(docs_df, MixSettings(target_entropy=0)).select("document.*")
    assert table_rows(mixed_df) == [row for row in table_rows(docs_df) if row[0] != 4]


def test_empty_table(spark):
    assert mix_sources(documents(spark, [], "source string")).isEmpty()


def test_query_sample_matches_corpus_word_count(spark, small_folder):
    docs = table_rows(
        queries.read_table(spark, small_folder, "documents"), "doc_id", "text"
    )
    word_counts = {doc_id: len(split_on_whitespace(text)) for doc_id, text in docs}
    samples = table_rows(
        queries.temperature_mix(spark, small_folder), "doc_id", "source", "weight"
    )
    assert sum(word_counts[doc_id] for doc_id, *_ in samples) == pytest.approx(
        sum(word_counts.values()), rel=0.1
    )
    assert sum(
        {source: weight for _, source, weight in samples}.values()
    ) == pytest.approx(1)
