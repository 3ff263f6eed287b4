"""Sparse TF-IDF vectorization of text using hashed character n-grams."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.llm.batches import (
    BatchColumns,
    map_batches,
    lengths_to_offsets,
    run_starts,
    slice_batch,
)

_BUCKET_BITS = 20
_MULTIPLIER = np.uint32(0x9E3779B1)
# Bucket for n-grams that extend past the end of a text. Every text has this feature, so it acts as an intercept.
_END_BUCKET = 0


class SparseRows(NamedTuple):
    """CSR matrix. Row ``i`` has the features and values at ``offsets[i]:offsets[i + 1]`` and is never empty."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix with one row per feature."""
        products = (column[self.features] * self.values for column in weights.T)
        return np.column_stack(
            [np.add.reduceat(product, self.offsets[:-1]) for product in products]
        )


@dataclass(frozen=True)
class NgramVocabulary:
    """Hash bucket to ``feature`` mapping with ``idf`` weights. The last feature is out-of-vocabulary, with zero IDF."""

    longest: int
    feature: np.ndarray
    idf: np.ndarray

    def vectors(self, texts: pa.Array) -> SparseRows:
        """Return an L2-normalized TF-IDF vector for each full text, using log-scaled term frequencies."""
        offsets, buckets, counts = count_char_ngrams(texts, self.longest)
        features = self.feature[buckets].astype(np.int64)
        tfidf = (1 + np.log(counts)) * self.idf[features]
        norms = np.sqrt(np.add.reduceat(tfidf * tfidf, offsets[:-1]))
        return SparseRows(offsets, features, tfidf / np.repeat(norms, np.diff(offsets)))


def fit_ngram_vocabulary(
    docs: DataFrame, max_n: int, max_features: int
) -> NgramVocabulary:
    """Build a vocabulary of the n-grams with the highest document frequency across the full corpus."""

    def count_doc_freqs(batch: pa.RecordBatch) -> Iterator[BatchColumns]:
        doc_freqs = np.zeros(2**_BUCKET_BITS, np.int64)
        for chunk in slice_batch(batch):
            np.add.at(doc_freqs, count_char_ngrams(chunk["text"], max_n).features, 1)
        yield np.flatnonzero(doc_freqs), doc_freqs[doc_freqs > 0]

    top_buckets = (
        map_batches(docs.select("text"), count_doc_freqs, "bucket long, holders long")
        .groupBy("bucket")
        .agg(F.sum("holders").alias("holders"))
        .orderBy(F.desc("holders"), "bucket")
        .limit(max_features)
        .toArrow()
    )
    buckets, doc_freqs = (column.to_numpy() for column in top_buckets.columns)
    bucket_to_feature = np.full(
        2**_BUCKET_BITS, len(buckets), np.min_scalar_type(len(buckets))
    )
    bucket_to_feature[buckets] = np.arange(len(buckets))
    num_docs = doc_freqs[bucket_to_feature[_END_BUCKET]]
    return NgramVocabulary(
        max_n,
        bucket_to_feature,
        np.append(1 + np.log((1 + num_docs) / (1 + doc_freqs)), 0),
    )


def count_char_ngrams(texts: pa.Array, max_n: int) -> SparseRows:
    """Count n-grams of 1 to ``max_n`` characters by hash bucket in each lowercased text."""
    encoded = texts.cast(pa.binary()).fill_null(b"").to_pylist()
    padded = [f" {text.decode(errors='replace').lower()} " for text in encoded]
    code_points = np.frombuffer(
        "".join([*padded, " " * max_n]).encode("utf-32-le"), "<u4"
    )
    code_points = np.maximum(
        code_points, ord(" ")
    )  # Treat line breaks and tabs as spaces.
    lengths = np.array([len(text) for text in padded])
    offsets = lengths_to_offsets(lengths)

    # Key each n-gram by text index (high bits) and bucket (low bits), so sorting groups equal n-grams per text.
    base_keys = (
        np.arange(len(offsets), dtype=np.min_scalar_type(len(offsets) << _BUCKET_BITS))
        << _BUCKET_BITS
    )
    keys = np.tile(np.repeat(base_keys[:-1], lengths), (max_n, 1))
    hashes = np.zeros(offsets[-1], np.uint32)
    for char_index in range(max_n):
        hashes = (
            hashes + code_points[char_index : char_index + len(hashes)]
        ) * _MULTIPLIER
        buckets = hashes >> (32 - _BUCKET_BITS)
        for offset_from_end in range(1, char_index + 1):
            buckets[np.maximum(offsets[1:] - offset_from_end, offsets[:-1])] = (
                _END_BUCKET
            )
        keys[char_index] |= buckets
    keys = keys.ravel()
    keys.sort()
    starts = run_starts(keys)
    unique_keys = keys[starts]
    buckets = (unique_keys & (2**_BUCKET_BITS - 1)).astype(np.int64)
    return SparseRows(
        np.searchsorted(unique_keys, base_keys),
        buckets,
        np.diff(starts, append=len(keys)),
    )
