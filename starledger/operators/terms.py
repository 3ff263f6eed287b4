"""Text preprocessing for topic models: tokenization, lemmatization and stop word removal."""

from collections.abc import Sequence
from typing import Self

from pyspark import Broadcast
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from starledger.functions.arrays import evaluate_once
from starledger.functions.text import ASCII_NON_WORD_PATTERN, normalize, split_words
from starledger.functions.word_lookup import replace_words
from starledger.operators.joins import fits_broadcast, find_hot_keys, salted_join
from starledger.schemas import TEXT_COLUMN
from starledger.session import create_local_df


def tokenize(
    reviews: DataFrame,
    column: str = TEXT_COLUMN,
    unwanted: str = ASCII_NON_WORD_PATTERN,
) -> DataFrame:
    """Add ``tokens``: the full text split into lowercase words, with ``unwanted`` characters removed."""
    return reviews.withColumn("tokens", split_words(normalize(F.col(column), unwanted)))


class BroadcastDictionary:
    """A dictionary that is lazily broadcast as an Arrow table. The caller must check that it is small enough."""

    def __init__(self, dictionary: DataFrame):
        self._context = dictionary.sparkSession.sparkContext
        self._table = dictionary.toArrow().combine_chunks()
        self._broadcast: Broadcast | None = None

    def broadcast(self) -> Broadcast:
        """Return the broadcast variable, creating a new one on first use or after a release."""
        if self._broadcast is None:
            self._broadcast = self._context.broadcast(self._table)
        return self._broadcast

    def release(self) -> None:
        """Unpersist the broadcast variable from the executors.

        A released broadcast is never reused: a Python worker that has registered it but not yet
        loaded it would try to read a file that its executor has already deleted.
        """
        old_broadcast, self._broadcast = self._broadcast, None
        if old_broadcast is not None:
            old_broadcast.unpersist()


def aggregate_words(
    reviews: DataFrame,
    text: Column,
    dictionary: DataFrame,
    aggregates: Sequence[Column],
) -> DataFrame:
    """Add aggregates over each text's words, which can reference ``position`` and the dictionary columns.

    Scales to dictionaries of any size. Words are grouped by a hash of their source text, so rows
    need no unique key and duplicate texts are tokenized only once. The aggregates are null for
    texts with no words.
    """
    hashed_df = reviews.withColumn("text_digest", F.unhex(F.sha2(text, 256)))
    words = (
        hashed_df.select("text_digest", text.alias("text"))
        .distinct()
        .select(
            "text_digest",
            F.posexplode(split_words(F.col("text"))).alias("position", "word"),
        )
    )
    entries = salted_join(
        words,
        dictionary,
        "word",
        "left",
        ["text_digest", "position"],
        find_hot_keys(words, "word"),
    )
    aggregated_df = entries.groupBy("text_digest").agg(*aggregates)
    atomic_cols = [
        field.name for field in reviews.schema if isinstance(field.dataType, AtomicType)
    ]
    hot_keys = find_hot_keys(hashed_df, "text_digest")
    joined_df = salted_join(
        hashed_df,
        aggregated_df,
        "text_digest",
        "left",
        ["text_digest", *atomic_cols],
        hot_keys,
    )
    return joined_df.drop("text_digest")


def compute_fingerprint(dictionary: DataFrame) -> str:
    """Return an order-independent checksum of the rows."""
    return str(dictionary.agg(F.sum(F.xxhash64("*").cast("decimal(20)"))).first()[0])


class Lexicon:
    """A lemma dictionary (``form``, ``lemma``) and a list of stop words (``word``).

    Both are merged into one replacement table, so each word is looked up once. A form with several
    lemmas maps to the first in sort order. Stop words are matched case-insensitively after lemmatization.
    """

    def __init__(self, lemma_forms: DataFrame, stop_words: DataFrame):
        lemmas = lemma_forms.groupBy(F.col("form").alias("word")).agg(
            F.min("lemma").alias("lemma")
        )
        lowercase_stop_words = stop_words.select(
            F.lower("word").alias("stop")
        ).distinct()
        lemma_entries = lemmas.join(
            lowercase_stop_words, F.lower("lemma") == F.col("stop"), "left"
        ).select("word", F.when(F.col("stop").isNull(), F.col("lemma")).alias("term"))
        stop_word_entries = lowercase_stop_words.toDF("word").join(
            lemmas, "word", "left_anti"
        )
        self._replacements = lemma_entries.unionByName(
            stop_word_entries, allowMissingColumns=True
        )
        can_broadcast = fits_broadcast(
            lemma_forms.unionByName(stop_words, allowMissingColumns=True)
        )
        self._shipped = (
            BroadcastDictionary(self._replacements) if can_broadcast else None
        )

    @classmethod
    def english(cls, spark: SparkSession) -> Self:
        """Create a fallback lexicon with MLlib's English stop words and no lemmas."""
        words = create_local_df(
            spark, zip(StopWordsRemover.loadDefaultStopWords("english")), "word string"
        )
        return cls(
            _create_empty_lemma_df(spark),
            words.select(normalize(F.col("word")).alias("word")),
        )

    def add_terms(
        self, reviews: DataFrame, text: Column, unwanted: str | None = None
    ) -> DataFrame:
        """Add ``terms``: the lemmatized words of the text, in order, with stop words removed.

        If an ``unwanted`` character pattern is given, the text is normalized first. A lexicon too
        large to broadcast falls back to a join, with the same result.
        """
        if self._shipped:
            return reviews.withColumn(
                "terms",
                evaluate_once(replace_words(text, self._shipped.broadcast(), unwanted)),
            )
        if unwanted is not None:
            text = normalize(text, unwanted)
        entries = self._replacements.withColumn("listed", F.lit(True))
        term = F.when(F.col("listed"), F.col("term")).otherwise(F.col("word"))
        term_with_position = F.when(
            term.isNotNull(), F.struct("position", term.alias("term"))
        )
        terms = F.sort_array(F.collect_list(term_with_position))["term"].alias("terms")
        joined_df = aggregate_words(reviews, text, entries, [terms])
        return joined_df.select(
            *reviews.columns, F.coalesce("terms", F.array()).alias("terms")
        )

    def fingerprint(self) -> str:
        """Return a checksum of the replacement table, for detecting lexicon changes."""
        return compute_fingerprint(self._replacements)

    def release(self) -> None:
        """Unpersist the lexicon from the executors. It is rebroadcast on next use."""
        if self._shipped:
            self._shipped.release()


def extract_review_terms(
    reviews: DataFrame, lexicon: Lexicon, unwanted: str = ASCII_NON_WORD_PATTERN
) -> DataFrame:
    """Add each review's ``terms`` and drop reviews that have none."""
    return lexicon.add_terms(reviews, F.col(TEXT_COLUMN), unwanted).filter(
        F.size("terms") > 0
    )


def lemmatize(reviews: DataFrame, lemma_forms: DataFrame) -> DataFrame:
    """Replace each word in ``tokens`` with its lemma, leaving unknown words unchanged."""
    empty_stop_words = create_local_df(reviews.sparkSession, [], "word string")
    return _rewrite_tokens(reviews, Lexicon(lemma_forms, empty_stop_words))


def remove_stopwords(reviews: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Remove stop words from ``tokens``."""
    return _rewrite_tokens(
        reviews, Lexicon(_create_empty_lemma_df(reviews.sparkSession), stop_words)
    )


def _create_empty_lemma_df(spark: SparkSession) -> DataFrame:
    return create_local_df(spark, [], "form string, lemma string")


def _rewrite_tokens(reviews: DataFrame, lexicon: Lexicon) -> DataFrame:
    terms_df = lexicon.add_terms(reviews, F.array_join("tokens", " "))
    return terms_df.withColumn("tokens", F.col("terms")).drop("terms")
