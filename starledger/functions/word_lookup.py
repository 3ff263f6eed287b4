"""Look up each word of a text in a broadcast dictionary, without a shuffle.

Spark map lookups are linear scans, which are too slow for thousands of words, and a join would have
to explode and reaggregate every review. These functions use hash lookups on whole Arrow batches
instead. They take strings, which are cheaper to serialize than token arrays. The UDFs do not
depend on this package at runtime, so executors need only NumPy and PyArrow.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column
from pyspark.sql import functions as F

from starledger.functions.text import (
    ASCII_NON_WORD_PATTERN,
    ASCII_NON_WORD_BYTES,
    lower_case,
    normalize,
)


def _prepare_tokenization(
    text: Column, unwanted: str | None
) -> tuple[Column, Callable[[pa.Array], pa.Array]]:
    """Return the UDF input column and a function that tokenizes an Arrow batch of it.

    The default pattern skips the regex, because deleting the matching bytes in the UDF is much cheaper.
    """
    use_byte_filter = unwanted == ASCII_NON_WORD_PATTERN

    def tokenize_batch(texts: pa.Array) -> pa.Array:
        if use_byte_filter:
            encoded = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
            texts = pa.array(
                [value.translate(None, ASCII_NON_WORD_BYTES) for value in encoded],
                texts.type,
            )
        return pc.ascii_split_whitespace(texts)

    if unwanted is not None:
        text = lower_case(text) if use_byte_filter else normalize(text, unwanted)
    return text, tokenize_batch


def replace_words(
    text: Column, table: Broadcast, unwanted: str | None = None
) -> Column:
    """Tokenize the text and replace each ``word`` found in ``table`` with its ``term``, dropping null terms.

    Word order is preserved. If an ``unwanted`` character pattern is given, the text is normalized first.
    """
    text, tokenize_batch = _prepare_tokenization(text, unwanted)

    @F.arrow_udf("array<string>")
    def replace_words_udf(texts: pa.Array) -> pa.Array:
        vocabulary, terms = (
            table.value[name].combine_chunks() for name in ("word", "term")
        )
        tokenized = tokenize_batch(texts)
        words = tokenized.flatten()
        vocab_indices = pc.index_in(words, vocabulary)
        replaced = pc.if_else(
            vocab_indices.is_valid(), terms.take(vocab_indices), words
        )
        keep_mask = pc.and_(replaced.is_valid(), pc.not_equal(words, ""))
        text_indices = pc.list_parent_indices(tokenized).filter(keep_mask).to_numpy()
        offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(offsets, replaced.filter(keep_mask))

    return replace_words_udf(text)


def sum_word_vectors(
    text: Column,
    table: Broadcast,
    dimensions: int,
    scaled: bool = False,
    unwanted: str | None = None,
) -> Column:
    """Return a struct with the number of words that have an ``embedding`` and the sum of their vectors as doubles.

    If ``scaled`` is true, nonzero sums are L2-normalized. If an ``unwanted`` character pattern
    is given, the text is normalized first.
    """
    text, tokenize_batch = _prepare_tokenization(text, unwanted)

    @F.arrow_udf("struct<known_tokens: int, vector_sum: array<double>>")
    def sum_vectors_udf(texts: pa.Array) -> pa.Array:
        vocabulary, vectors = (
            table.value[name].combine_chunks() for name in ("word", "embedding")
        )
        embeddings = vectors.flatten().to_numpy().reshape(len(vocabulary), dimensions)
        tokenized = tokenize_batch(texts)
        words = tokenized.flatten()
        vocab_indices = pc.index_in(words, vocabulary)
        in_vocab = pc.and_(vocab_indices.is_valid(), pc.not_equal(words, ""))
        text_indices = pc.list_parent_indices(tokenized).filter(in_vocab).to_numpy()
        word_ids = vocab_indices.filter(in_vocab).to_numpy().astype(np.intp)
        # Sum one dimension at a time to avoid O(words * dimensions) memory use.
        sums = np.zeros((len(texts), dimensions))
        for dim in range(dimensions):
            sums[:, dim] = np.bincount(
                text_indices,
                embeddings[:, dim].astype(float).take(word_ids),
                len(texts),
            )
        if scaled:
            norms = np.sqrt(sum(values * values for values in sums.T))[:, None]
            sums = np.divide(sums, norms, out=np.zeros_like(sums), where=norms != 0)
        counts = pa.array(np.bincount(text_indices, minlength=len(texts)), pa.int32())
        vector_sums = pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * dimensions, sums.ravel()
        )
        return pa.StructArray.from_arrays(
            [counts, vector_sums], ["known_tokens", "vector_sum"]
        )

    return sum_vectors_udf(text)
