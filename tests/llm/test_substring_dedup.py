from hashlib import sha256

import pytest

from starledger.llm import queries
from starledger.llm.substring_dedup import (
    SubstringSettings,
    remove_duplicate_substrings,
)
from tests.llm.support import (
    documents,
    sort_rows,
    generate_words,
    run_reference_sql,
    table_rows,
    with_conflicting_columns,
    split_on_whitespace,
)
from tests.support import assert_same_rows


def brute_force_substring_dedup(rows, window_size):
    """Yield (doc_id, word count, removed word count, retained words) for each row."""

    def get_ngrams(text):
        words = split_on_whitespace(text)
        return [
            tuple(words[i : i + window_size])
            for i in range(len(words) - window_size + 1)
        ]

    first_doc_ids = {}
    for doc_id, text in sort_rows(row for row in rows if row[0] is not None):
        for ngram in get_ngrams(text):
            first_doc_ids.setdefault(ngram, doc_id)
    for doc_id, text in rows:
        starts = [
            i
            for i, ngram in enumerate(get_ngrams(text))
            if doc_id is not None and first_doc_ids[ngram] < doc_id
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(window_size)
        }
        retained_words = [
            word
            for i, word in enumerate(split_on_whitespace(text))
            if i not in removed_positions
        ]
        yield doc_id, len(retained_words) + len(removed_positions), len(
            removed_positions
        ), retained_words


def assert_matches_brute_force(docs, rows, settings):
    result = table_rows(
        remove_duplicate_substrings(docs, settings),
        "doc_id",
        "n_words",
        "n_removed",
        "text",
    )
    actual = sort_rows((*counts, split_on_whitespace(text)) for *counts, text in result)
    assert actual == sort_rows(brute_force_substring_dedup(rows, settings.window))


def test_edge_case_rows(spark, each_lookup_method):
    passage = generate_words(1, 70)
    other_passage = generate_words(2, 60)
    long_passage = generate_words(3, 120_000)
    tokenized_rows = [
        *[
            (5, generate_words(4, 20) + passage),
            (6, passage[:49] + ["end"]),
            (7, passage[10:60]),
            (4, passage[20:]),
        ],
        *[
            (8, other_passage + other_passage),
            (8, other_passage + other_passage),
            (8, other_passage + ["same id"]),
            (None, other_passage),
            (None, other_passage),
        ],
        *[
            (9, long_passage),
            (10, generate_words(5, 30) + long_passage[-80:]),
            (11, [word.upper() for word in passage]),
        ],
        *[(12, ["la"] * 400), (13, ["la"] * 51 + ["di"] + ["la"] * 49)],
    ]
    rows = [(doc_id, " ".join(words)) for doc_id, words in tokenized_rows] + [
        (14, None),
        (15, ""),
        (16, " \n"),
    ]
    assert_matches_brute_force(
        with_conflicting_columns(documents(spark, rows)), rows, SubstringSettings()
    )


@pytest.mark.parametrize("crowded", [2000, 2], ids=["anchored", "dissolved"])
def test_removes_overlapping_duplicates_across_shards(spark, crowded):
    rows = [
        (i * 37 % 101, " ".join(generate_words(i, 5 + i, vocabulary=3)))
        for i in range(80)
    ]
    settings = SubstringSettings(window=9, shard_words=500, crowded=crowded)
    assert_matches_brute_force(documents(spark, rows), rows, settings)


def test_merges_spans_and_preserves_remaining_whitespace(spark):
    rows = [
        (1, "a b c"),
        (2, "c d e"),
        (3, "Hi\n\na\tb c d e so\tlong a b c"),
        (4, None),
    ]
    result = (
        remove_duplicate_substrings(documents(spark, rows), SubstringSettings(window=3))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in result] == ["a b c", "c d e", "Hi\n\nso\tlong ", None]
    assert [[tuple(span) for span in row.removed] for row in result] == [
        [],
        [],
        [(1, 6), (8, 11)],
        [],
    ]


def test_empty_table(spark):
    assert remove_duplicate_substrings(documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, folder):
    rows = table_rows(queries.read_table(spark, folder, "documents"), "doc_id", "text")
    expected = [
        (*counts, sha256(" ".join(words).encode()).hexdigest())
        for *counts, words in brute_force_substring_dedup(rows, 50)
    ]
    assert table_rows(queries.substring_dedup(spark, folder)) == expected


def test_query_matches_reference_sql(spark, folder):
    assert_same_rows(
        queries.substring_dedup(spark, folder),
        run_reference_sql(folder, "substring_dedup"),
    )
