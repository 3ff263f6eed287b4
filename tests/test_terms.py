import pytest

from starledger.functions.text import UNICODE_NON_WORD_PATTERN
from starledger.operators import terms
from starledger.operators.vocabulary import Vocabulary, fit_vocabulary
from starledger.session import create_local_df
from tests.support import collect_rows, settings, texts, collect_values


@pytest.fixture
def lemma_forms(spark):
    forms = [
        ("was", "be"),
        ("leaves", "leave"),
        ("leaves", "leaf"),
        ("leaf", "page"),
        ("its", "It's"),
    ]
    return create_local_df(spark, forms * 2, "form string, lemma string")


@pytest.fixture
def stop_words(spark):
    return create_local_df(
        spark, zip(["BE", "The", "the", "its", "wasn't"]), "word string"
    )


def test_tokenize_splits_on_ascii_whitespace_and_keeps_word_characters(spark):
    reviews_df = texts(
        spark, "Wasn't  an\te-book\v5_stars", "café no\xa0break", "?! …", None
    )
    assert collect_values(terms.tokenize(reviews_df), "tokens") == [
        ["wasnt", "an", "ebook", "5_stars"],
        ["caf", "nobreak"],
        [],
        [],
    ]


def test_tokenize_with_unicode_pattern_keeps_non_ascii_letters(spark):
    tokens_df = terms.tokenize(
        texts(spark, "Café, Книга!"), unwanted=UNICODE_NON_WORD_PATTERN
    )
    assert collect_values(tokens_df, "tokens") == [["café", "книга"]]


@pytest.mark.usefixtures("each_lookup_method")
def test_terms_are_lemmatized_once_before_stop_word_removal(
    spark, lemma_forms, stop_words
):
    reviews_df = texts(
        spark,
        "\tthe leaves was\vleaf, leaves\n",
        "the was",
        "!",
        "its wasn't",
        "word " * 10_000,
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        terms_df = terms.extract_review_terms(
            reviews_df.coalesce(1), terms.Lexicon(lemma_forms, stop_words)
        )
        assert collect_values(terms_df, "terms") == [
            ["leaf", "page", "leaf"],
            ["It's", "wasnt"],
            ["word"] * 10_000,
        ]


def test_lemmatization_and_stop_word_removal_work_independently(
    spark, lemma_forms, stop_words
):
    tokens_df = terms.tokenize(texts(spark, "the book was"))
    assert collect_values(terms.lemmatize(tokens_df, lemma_forms), "tokens") == [
        ["the", "book", "be"]
    ]
    assert collect_values(terms.remove_stopwords(tokens_df, stop_words), "tokens") == [
        ["book", "was"]
    ]
    assert collect_values(
        terms.lemmatize(tokens_df, lemma_forms.limit(0)), "tokens"
    ) == [["the", "book", "was"]]


def test_default_lexicon_matches_stop_words_without_apostrophes(spark):
    terms_df = terms.extract_review_terms(
        texts(spark, "It wasn't the dragons"), terms.Lexicon.english(spark)
    )
    assert collect_values(terms_df, "terms") == [["dragons"]]


def test_vocabulary_applies_min_document_frequency_before_ranking(spark):
    documents = [["once"] * 9 + ["b", "a"], ["c", "c", "b", "a", "d"], ["c", "d"]]
    vocabulary_df = fit_vocabulary(
        create_local_df(spark, zip(documents), "terms array<string>"), 3, min_reviews=2
    )
    assert collect_rows(vocabulary_df) == [
        (0, "c", 3, 2),
        (1, "a", 2, 2),
        (2, "b", 2, 2),
    ]


def test_count_vectorize_ignores_out_of_vocabulary_terms(spark):
    reviews_df = create_local_df(
        spark, zip([["c", "x", "a", "c"], ["x"]]), "terms array<string>"
    )
    vectors_df = Vocabulary(["a", "b", "c"]).count_vectorize(reviews_df)
    assert collect_rows(vectors_df, "term_indices", "term_counts") == [
        ([], []),
        ([0, 2], [1, 2]),
    ]
    assert collect_rows(Vocabulary([]).count_vectorize(reviews_df), "term_indices") == [
        ([],),
        ([],),
    ]


@pytest.mark.usefixtures("each_lookup_method")
def test_terms_are_extracted_per_row_with_duplicate_or_null_keys(
    spark, lemma_forms, stop_words
):
    rows = [
        ("ann", "A", "the leaves"),
        ("ann", "A", "dull"),
        ("ann", "A", "dull"),
        (None, None, "leaf"),
    ]
    reviews_df = create_local_df(
        spark,
        [*rows, ("bob", "A", None)],
        "user_id string, asin string, text_processed string",
    )
    terms_df = terms.extract_review_terms(
        reviews_df, terms.Lexicon(lemma_forms, stop_words)
    )
    assert collect_values(terms_df, "terms", order_by="text_processed") == [
        ["dull"],
        ["dull"],
        ["page"],
        ["leaf"],
    ]
