"""Language identification by sparse logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all labelled texts. The weights are fitted on a bounded
sample split into folds. In each epoch, every training fold runs FTRL from the broadcast state in
its own task, and the updates are averaged. The held-out folds are used to calibrate the temperature.
Training is deterministic for the same rows, regardless of partitioning or cluster size.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starledger.llm.batches import (
    BatchColumns,
    list_array,
    map_batches,
    map_text_batches,
    lengths_to_offsets,
    with_batch_columns,
)
from starledger.llm.char_ngrams import NgramVocabulary, SparseRows, fit_ngram_vocabulary
from starledger.llm.frames import Workspace, pack_columns
from starledger.llm.ftrl import FtrlOptimizer, fit_temperature, softmax

UNDETERMINED_LANGUAGE = "und"
_LETTER_PATTERN = r"\p{L}"
_FOLDS, _TRAINING_FOLDS = 10, 8
_MAX_LANGUAGES = 500


@dataclass(frozen=True)
class LanguageSettings:
    """Training settings. ``examples_per_language`` caps the sample used to fit the weights and temperature."""

    examples_per_language: int = 2000
    longest_ngram: int = 3
    max_features: int = 50_000
    epochs: int = 3
    optimizer: FtrlOptimizer = FtrlOptimizer()


@dataclass(frozen=True)
class LanguageModel:
    """Classifier with ``weights`` of shape (features, languages). An empty model always predicts ``und``."""

    languages: tuple[str, ...] = ()
    vocabulary: NgramVocabulary | None = None
    weights: np.ndarray | None = None
    temperature: float = 1.0

    def predict(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return each text's most likely language and its probability. Ties are broken alphabetically."""
        predicted_labels = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        has_letter = (
            pc.match_substring_regex(texts, _LETTER_PATTERN)
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        if self.languages and has_letter.any():
            logits = self.vocabulary.vectors(texts.filter(has_letter)).times(
                self.weights
            )
            predicted_labels[has_letter] = logits.argmax(axis=1)
            scores[has_letter] = softmax(logits / self.temperature).max(axis=1)
        return (
            pa.array([*self.languages, UNDETERMINED_LANGUAGE]).take(predicted_labels),
            scores,
        )


def train_language_model(
    docs_df: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Train a classifier on ``text`` and ``lang``, skipping rows with a null label or no letters.

    If no rows remain, return an empty model that classifies every text as undetermined.
    """
    labelled_df = docs_df.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER_PATTERN)
    ).select("text", "lang")
    language_counts = dict(
        labelled_df.groupBy("lang").count().orderBy("lang").take(_MAX_LANGUAGES + 1)
    )
    if len(language_counts) > _MAX_LANGUAGES:
        raise ValueError(f"lang has more than {_MAX_LANGUAGES} different values")
    if not language_counts:
        return LanguageModel()
    vocabulary = fit_ngram_vocabulary(
        labelled_df, settings.longest_ngram, settings.max_features
    )
    with Workspace() as workspace:
        sample_df = _balanced_sample(
            labelled_df, language_counts, settings.examples_per_language
        )
        examples_df = workspace.store(
            _vectorize_sample(sample_df, vocabulary), "language-examples"
        )
        state = np.zeros((2, len(vocabulary.idf), len(language_counts)))
        for _ in range(settings.epochs):
            state = _train_epoch(
                examples_df.filter(F.col("fold") < _TRAINING_FOLDS),
                state,
                settings.optimizer,
            )
        weights = np.asfortranarray(settings.optimizer.weights(state))
        temperature = _calibrate(
            examples_df.filter(F.col("fold") >= _TRAINING_FOLDS), weights
        )
    return LanguageModel(tuple(language_counts), vocabulary, weights, temperature)


def identify_language(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its calibrated ``score``, using the full ``text`` as the only input.

    Texts that are null or have no letters get ``und`` with score 0. Existing ``lang_pred`` and
    ``score`` columns are overwritten; all other columns and the row count are preserved.
    """
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(model)
    return with_batch_columns(
        docs_df,
        lambda batch: broadcast_model.value.predict(batch["text"]),
        "lang_pred string, score double",
    )


def filter_by_language_score(
    docs_df: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows, unchanged, that score at least ``min_score`` for one of the model's languages."""
    scored_df = identify_language(pack_columns(docs_df, text=F.col("text")), model)
    return scored_df.filter(
        (F.col("score") > 0) & (F.col("score") >= min_score)
    ).select("row.*")


def _balanced_sample(
    labelled_df: DataFrame, language_counts: dict[str, int], max_per_language: int
) -> DataFrame:
    """Sample up to ``max_per_language`` distinct texts per language by smallest hash, and assign folds."""
    label = (
        F.array_position(F.lit(list(language_counts)), F.col("lang")).cast("int") - 1
    )
    # Downsample first so that only roughly the target number of texts is shuffled.
    sample_rate = F.lit(
        [1.25 * max_per_language / count for count in language_counts.values()]
    )[F.col("label")]
    row_index = F.row_number().over(Window.partitionBy("label").orderBy("ticket")) - 1
    return (
        labelled_df.select(
            "text", label.alias("label"), F.xxhash64("text").alias("ticket")
        )
        .filter(F.col("ticket") / 2.0**64 + 0.5 <= sample_rate)
        .dropDuplicates(["label", "ticket"])
        .withColumn("place", row_index)
        .filter(F.col("place") < max_per_language)
        .select(
            (F.col("place") % _FOLDS).alias("fold"),
            F.xxhash64("ticket").alias("turn"),
            "label",
            "text",
        )
    )


def _vectorize_sample(sample_df: DataFrame, vocabulary: NgramVocabulary) -> DataFrame:
    def vectorize(batch: pa.RecordBatch) -> BatchColumns:
        offsets, features, values = vocabulary.vectors(batch["text"])
        vectors = list_array(features.astype(np.int32), offsets), list_array(
            values.astype(np.float32), offsets
        )
        return batch["fold"], batch["turn"], batch["label"], *vectors

    return map_text_batches(
        sample_df,
        vectorize,
        "fold int, turn long, label int, features array<int>, values array<float>",
    )


def _train_epoch(
    train_df: DataFrame, state: np.ndarray, optimizer: FtrlOptimizer
) -> np.ndarray:
    broadcast_state = train_df.sparkSession.sparkContext.broadcast(state)

    def train_fold(fold: pa.Table) -> pa.Table:
        (batch,) = (
            fold.sort_by([("turn", "ascending"), ("label", "ascending")])
            .combine_chunks()
            .to_batches()
        )
        updated_state = optimizer.learn(
            broadcast_state.value, _to_sparse_rows(batch), batch["label"].to_numpy()
        )
        delta = (updated_state - broadcast_state.value).ravel()
        return pa.table({"cell": np.flatnonzero(delta), "change": delta[delta != 0]})

    # Sum as decimals so that the result does not depend on task completion order.
    total_delta = F.sum(F.col("change").cast("decimal(28, 12)")).cast("double")
    deltas_df = (
        train_df.groupBy("fold")
        .applyInArrow(train_fold, "cell long, change double")
        .groupBy("cell")
        .agg(total_delta)
    )
    try:
        flat_indices, delta_sums = (
            column.to_numpy() for column in deltas_df.toArrow().columns
        )
    finally:
        broadcast_state.destroy()
    return (
        state
        + np.bincount(flat_indices, delta_sums, state.size).reshape(state.shape)
        / _TRAINING_FOLDS
    )


def _calibrate(holdout_df: DataFrame, weights: np.ndarray) -> float:
    def compute_logits(batch: pa.RecordBatch) -> Iterator[BatchColumns]:
        yield batch["turn"], batch["label"], _to_sparse_rows(batch).times(
            weights
        ).tolist()

    scored_table = (
        map_batches(
            holdout_df, compute_logits, "turn long, label int, logits array<double>"
        )
        .toArrow()
        .sort_by("turn")
    )
    logits = (
        pc.list_flatten(scored_table["logits"]).to_numpy().reshape(-1, weights.shape[1])
    )
    return fit_temperature(logits, scored_table["label"].to_numpy())


def _to_sparse_rows(batch: pa.RecordBatch) -> SparseRows:
    features = batch["features"]
    values = batch["values"]
    offsets = lengths_to_offsets(features.value_lengths().to_numpy())
    return SparseRows(
        offsets, features.flatten().to_numpy(), values.flatten().to_numpy()
    )
