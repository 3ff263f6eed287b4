"""Language identification tests using two synthetic toy languages."""

import random
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starledger.llm import queries
from starledger.llm.char_ngrams import SparseRows, count_char_ngrams
from starledger.llm.ftrl import FtrlOptimizer, fit_temperature, softmax
from starledger.llm.language_id import (
    LanguageSettings,
    identify_language,
    filter_by_language_score,
    train_language_model,
)
from tests.llm.support import documents, table_rows, with_conflicting_columns

SYLLABLES = {"ka": ["ka", "ki", "to", "na"], "ru": ["ру", "ло", "to", "na"]}
SETTINGS = LanguageSettings(examples_per_language=50, epochs=2)


def generate_sentence(language, seed, words=12):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(words)
    )


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        (seed, generate_sentence(language, seed), language)
        for seed in range(80)
        for language in SYLLABLES
    ]
    rows += [(None, None, "ka"), (1, "123", "digits"), (2, "kaki", None), rows[0]]
    return with_conflicting_columns(documents(spark, rows, "lang string"))


@pytest.fixture(scope="module")
def model(training):
    return train_language_model(training, SETTINGS)


def test_edge_case_rows(spark, model):
    mostly_ru_text = (
        generate_sentence("ka", 1, words=2000)
        + " "
        + generate_sentence("ru", 1, words=100_000)
    )
    texts = [
        generate_sentence("ka", 500),
        generate_sentence("ru", 500).upper(),
        mostly_ru_text,
        None,
        "",
        " 12 ?! 😀",
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*enumerate(texts), (0, texts[0]), (None, texts[1])])
    )
    predictions = table_rows(
        identify_language(docs_df, model), "doc_id", "lang_pred", "score", "label"
    )
    assert [row[1] for row in predictions] == [
        "ru",
        "ka",
        "ka",
        "ru",
        "ru",
        "und",
        "und",
        "und",
    ]
    assert all(0.5 < score <= 1 for *_, score, _ in predictions[:5]) and {
        row[2] for row in predictions[5:]
    } == {0}
    assert predictions[1] == predictions[2] and {row[3] for row in predictions} == {
        "my label"
    }
    assert (
        table_rows(filter_by_language_score(docs_df, model)) == table_rows(docs_df)[:5]
    )


def test_filters_out_low_confidence_texts(spark, model):
    docs_df = documents(spark, [(1, generate_sentence("ka", 500)), (2, "ζζζ ξξξ ψψψ")])
    assert table_rows(
        filter_by_language_score(docs_df, model, min_score=0.75), "doc_id"
    ) == [(1,)]


def test_model_is_independent_of_partitioning(training, model):
    retrained = train_language_model(training.repartition(5), SETTINGS)
    assert retrained.languages == model.languages == ("ka", "ru")
    assert (
        retrained.weights == model.weights
    ).all() and retrained.temperature == model.temperature


def test_empty_or_minimal_training_data(spark):
    def train_and_predict(rows):
        docs_df = documents(spark, rows, "lang string")
        return table_rows(
            identify_language(docs_df, train_language_model(docs_df, SETTINGS)),
            "lang_pred",
            "score",
        )

    assert train_and_predict([]) == []
    assert train_and_predict([(1, "kaki", None)]) == [("und", 0)]
    assert train_and_predict([(1, "kaki", "ka")]) == [("ka", 1)]


def test_ngram_counts_are_independent_of_adjacent_texts():
    offsets, buckets, counts = count_char_ngrams(pa.array(["xy", "Abab\né", None]), 3)
    bucket_counts = dict(
        zip(buckets[offsets[1] : offsets[2]], counts[offsets[1] : offsets[2]])
    )
    assert bucket_counts == dict(zip(*count_char_ngrams(pa.array(["abab é"]), 3)[1:]))
    padded = " abab é "
    expected = Counter(
        padded[i : i + size]
        for size in (1, 2, 3)
        for i in range(len(padded) - size + 1)
    )
    assert sorted(count for bucket, count in bucket_counts.items() if bucket) == sorted(
        expected.values()
    )


def test_l1_penalty_zeroes_noise_feature_weights():
    labels = np.arange(200) % 2
    noise = 2 + np.arange(200) // 2 % 20
    features = SparseRows(
        np.arange(201) * 2, np.column_stack([labels, noise]).ravel(), np.ones(400)
    )
    optimizer = FtrlOptimizer(l1=1.0)
    weights = optimizer.weights(optimizer.learn(np.zeros((2, 22, 2)), features, labels))
    assert weights[0, 0] > 0 > weights[0, 1] and weights[1, 1] > 0 > weights[1, 0]
    assert not weights[2:].any()


def test_calibration_recovers_a_known_temperature():
    rng = np.random.default_rng(0)
    logits = rng.normal(scale=6, size=(5000, 3))
    labels = (softmax(logits / 3).cumsum(axis=1) < rng.random((5000, 1))).sum(axis=1)
    assert fit_temperature(logits, labels) == pytest.approx(3, rel=0.1)


def test_query_is_accurate_on_held_out_documents_without_label_leakage(
    spark, folder, tmp_path
):
    docs_df = queries.read_table(spark, folder, "documents")
    true_labels = dict(table_rows(docs_df, "doc_id", "lang"))
    held_out_ids = [
        doc_id for doc_id in true_labels if crc32(str(doc_id).encode()) % 4 == 2
    ]
    corrupted_lang = F.when(F.col("doc_id").isin(held_out_ids), "wrong").otherwise(
        F.col("lang")
    )
    docs_df.withColumn("lang", corrupted_lang).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result_df = queries.language_id(spark, str(tmp_path))
    assert result_df.columns == ["doc_id", "held_out", "lang_pred", "score"]
    held_out = [row for row in table_rows(result_df) if row[1]]
    assert [row[0] for row in held_out] == held_out_ids
    accuracy = np.mean(
        [true_labels[doc_id] == language for doc_id, _, language, _ in held_out]
    )
    assert accuracy > 0.95
    assert np.mean([score for *_, score in held_out]) == pytest.approx(
        accuracy, abs=0.05
    )
