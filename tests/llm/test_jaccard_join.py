import random
from itertools import combinations

import pytest

from starledger.llm import heavy_light, queries
from starledger.llm.jaccard_join import (
    JaccardSettings,
    drop_near_duplicates,
    cluster_near_duplicates,
    find_similar_pairs,
)
from starledger.session import create_local_df
from tests.llm.support import (
    documents,
    brute_force_groups,
    sort_rows,
    generate_words,
    get_shingles,
    run_reference_sql,
    table_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def text(words):
    return " ".join(words)


def make_edge_case_rows():
    base_words = generate_words(1, 104)
    long_doc_words = generate_words(2, 60_000)
    return [
        # Sharing 80 of 100 shingles meets the similarity threshold; 63 of 80 does not.
        *[
            (1, text(base_words)),
            (2, text(base_words[:84])),
            (3, text(base_words[:67])),
        ],
        *[
            (4, "One\ttwo  THREE"),
            (5, "one two three"),
            (6, "one two"),
            (7, "É"),
            (8, "é"),
        ],
        *[(9, None), (10, ""), (11, " \n"), (11, " \n")],
        *[
            (12, "twin row"),
            (12, "twin row"),
            (12, "same id, other text"),
            (None, "twin row"),
            (None, "alone"),
        ],
        *[
            (13, text(long_doc_words)),
            (14, text(long_doc_words[:-9000] + generate_words(3, 2000))),
        ],
    ]


def generate_near_duplicate_sets(seed):
    """Generate small-vocabulary word sets, mostly by mutating earlier ones, so many pairs are near the threshold."""
    rng, word_sets = random.Random(seed), []
    for _ in range(300):
        if word_sets and rng.random() < 0.85:
            words = set(rng.choice(word_sets))
            words ^= {
                rng.randrange(70) for _ in range(rng.randint(0, 2 + len(words) // 3))
            }
        else:
            words = set(rng.sample(range(70), rng.randint(1, 40)))
        word_sets.append(sorted(words))
    return [(doc_id, text(map(str, words))) for doc_id, words in enumerate(word_sets)]


def brute_force_jaccard_join(rows, shingle_size):
    """Return the expected pair rows and member rows for a Jaccard similarity threshold of 0.8."""
    sets = [frozenset(get_shingles(doc_text, shingle_size)) for _, doc_text in rows]

    def is_similar(left, right):
        return bool(left) and 100 * len(left & right) >= 80 * len(left | right)

    def get_class_id(shingles):
        return min(
            (
                row[0]
                for row, other in zip(rows, sets)
                if other == shingles and row[0] is not None
            ),
            default=None,
        )

    pairs = [
        (
            *sorted([get_class_id(left), get_class_id(right)]),
            len(left & right),
            len(left & right) / len(left | right),
        )
        for left, right in combinations(set(sets), 2)
        if is_similar(left, right)
    ]
    members = [
        (
            doc_id,
            len(shingles),
            get_class_id(shingles) if shingles else doc_id,
            sum(is_similar(shingles, other) for other in sets) - bool(shingles),
        )
        for (doc_id, _), shingles in zip(rows, sets)
    ]
    return [sort_rows(pairs), sort_rows(members)]


def test_edge_case_pairs_match_brute_force(spark, no_broadcasts):
    rows = make_edge_case_rows()
    pairs, members = map(
        table_rows, find_similar_pairs(with_conflicting_columns(documents(spark, rows)))
    )
    assert [pairs, members] == brute_force_jaccard_join(rows, 5)
    assert (1, 2, 80, 0.8) in pairs
    assert {(2, 80, 2, 1), (5, 1, 4, 1), (9, 0, 9, 0), (None, 1, 12, 2)} <= set(members)


def test_finds_all_pairs_with_long_posting_lists(spark):
    rows = generate_near_duplicate_sets(seed=7)
    result_dfs = find_similar_pairs(
        documents(spark, rows), JaccardSettings(shingle_words=1, crowded=3, boundary=5)
    )
    assert list(map(table_rows, result_dfs)) == brute_force_jaccard_join(rows, 1)


def test_edge_case_clusters_match_brute_force(spark, each_lookup_method):
    rows = make_edge_case_rows()
    actual = table_rows(
        cluster_near_duplicates(with_conflicting_columns(documents(spark, rows)))
    )
    assert actual == brute_force_groups(rows)
    assert {
        (2, 80, 1, 2),
        (3, 63, 3, 1),
        (5, 1, 4, 2),
        (9, 0, 9, 1),
        (None, 1, 12, 3),
    } <= set(actual)


@pytest.mark.parametrize(
    ("percent", "crowded", "boundary"),
    [(80, 1000, 0), (80, 1000, 1000), (80, 3, 5), (60, 3, None)],
    ids=["all heavy", "all light", "mixed with hubs", "chosen by cost"],
)
def test_clusters_are_independent_of_heavy_light_split(
    spark, percent, crowded, boundary
):
    rows = generate_near_duplicate_sets(seed=crowded + percent)
    settings = JaccardSettings(
        percent, shingle_words=1, crowded=crowded, boundary=boundary
    )
    assert table_rows(
        cluster_near_duplicates(documents(spark, rows), settings)
    ) == brute_force_groups(rows, percent, 1)


def test_large_near_duplicate_cluster_generates_no_candidate_pairs(spark, monkeypatch):
    pair_counts = []
    original_candidate_pairs = heavy_light.candidate_pairs

    def spy_candidate_pairs(*args):
        pairs_df = original_candidate_pairs(*args)
        pair_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(heavy_light, "candidate_pairs", spy_candidate_pairs)
    base_words = generate_words(1, 200)
    rows = [
        (i, text([*base_words[: i % 200], f"edit{i}", *base_words[i % 200 :]]))
        for i in range(600)
    ]
    assert set(
        table_rows(cluster_near_duplicates(documents(spark, rows)), "component_id")
    ) == {(0,)}
    assert pair_counts == [0]


def test_sets_are_light_when_posting_lists_are_long_but_subsets_are_rare(spark):
    def make_prefixes_df(scan_cost, shingles_fn):
        rows = [
            ([(shingle, True) for shingle in shingles_fn(node)], scan_cost)
            for node in range(50)
        ]
        return create_local_df(
            spark,
            rows,
            "prefix array<struct<shingle: long, outsider: boolean>>, scan_cost long",
        )

    assert (
        heavy_light.choose_light_threshold(
            make_prefixes_df(300, lambda node: range(node, node + 6))
        )
        == 6
    )
    assert (
        heavy_light.choose_light_threshold(
            make_prefixes_df(12, lambda node: range(node, node + 6))
        )
        == 0
    )
    assert (
        heavy_light.choose_light_threshold(make_prefixes_df(300, lambda node: range(6)))
        == 0
    )


def test_deduplication_keeps_first_row_of_each_cluster_intact(spark):
    docs_df = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    rows = table_rows(deduped_df)
    assert [row[0] for row in rows] == [
        None,
        1,
        3,
        4,
        6,
        7,
        8,
        9,
        10,
        11,
        11,
        12,
        12,
        13,
    ]
    assert set(rows) <= set(table_rows(docs_df))


def test_empty_table(spark):
    assert cluster_near_duplicates(documents(spark, [])).isEmpty()
    assert all(df.isEmpty() for df in find_similar_pairs(documents(spark, [])))


def test_rejects_threshold_reachable_with_one_shared_shingle():
    with pytest.raises(ValueError):
        JaccardSettings(percent=50)


def test_query_matches_brute_force(spark, small_folder):
    rows = table_rows(
        queries.read_table(spark, small_folder, "documents"), "doc_id", "text"
    )
    assert table_rows(queries.jaccard_join(spark, small_folder)) == brute_force_groups(
        rows
    )


def test_query_matches_reference_sql(spark, folder):
    assert_same_rows(
        queries.jaccard_join(spark, folder), run_reference_sql(folder, "jaccard_join")
    )
