import pytest

from starledger.functions.text import ASCII_NON_WORD_PATTERN, UNICODE_NON_WORD_PATTERN
from starledger.operators.terms import Lexicon, extract_review_terms, tokenize
from starledger.session import create_local_df
from tests.support import explain_plan, collect_rows, texts

# Synthetic inputs: control characters, non-ASCII text, and letters that lowercase to ASCII.
EDGE_CASE_TEXTS = [
    "a".join(map(chr, range(400))),
    "Kelvin İs",
    "Wasn't it?\x0b\U0001f600 ok_1",
    "?!",
    "",
    None,
]


@pytest.mark.parametrize("unwanted", [ASCII_NON_WORD_PATTERN, UNICODE_NON_WORD_PATTERN])
def test_terms_match_tokens_and_default_pattern_skips_regexp_replace(spark, unwanted):
    lexicon = Lexicon(
        create_local_df(spark, [], "form string, lemma string"),
        create_local_df(spark, [], "word string"),
    )
    reviews_df = texts(spark, *EDGE_CASE_TEXTS).repartition(2)
    terms_df = extract_review_terms(reviews_df, lexicon, unwanted)
    tokens_df = tokenize(reviews_df, unwanted=unwanted)
    assert collect_rows(terms_df, "user_id", "terms") == collect_rows(
        tokens_df.filter("size(tokens) > 0"), "user_id", "tokens"
    )
    assert ("regexp_replace" in explain_plan(terms_df)) == (
        unwanted != ASCII_NON_WORD_PATTERN
    )
