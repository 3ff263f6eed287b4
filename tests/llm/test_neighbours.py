import math

import numpy as np
import pytest

from starledger.llm import queries
from starledger.llm.frames import store_result
from starledger.llm.neighbours import (
    HnswSettings,
    build_index,
    recall,
    search_brute_force,
    search_index,
)
from starledger.session import create_local_df
from tests.llm.support import table_rows, with_conflicting_columns


def embeddings(spark, rows):
    return create_local_df(spark, rows, "vec_id long, embedding array<float>")


def brute_force_neighbours(rows, query_ids, k):
    vectors = {
        vec_id: np.array(vector) / np.linalg.norm(vector) for vec_id, vector in rows
    }
    for query_id in query_ids:
        ranked = sorted(
            (-vectors[query_id] @ vector, vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        )
        for rank, (distance, vec_id) in enumerate(ranked[:k], 1):
            yield query_id, rank, vec_id, pytest.approx(-distance, abs=1e-12)


def test_recall_with_a_dense_cluster_among_scattered_vectors(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3000, 24))
    vectors[::3] = vectors[0] + 0.01 * rng.normal(size=(1000, 24))
    df = embeddings(spark, enumerate(vectors.tolist()))
    settings = HnswSettings(shard_rows=1500, degree=8, beam=40)
    index = store_result(build_index(df, settings), "index")
    query_df = df.filter("vec_id % 20 = 0")
    assert (
        recall(
            search_index(index, query_df, 5, beam=40, block_rows=100),
            search_brute_force(index, query_df, 5),
        )
        >= 0.95
    )

    nodes = table_rows(index, "vec_ids", "level", "neighbours", "shard")
    assert [ids for ids, *_ in nodes] == [[vec_id] for vec_id in range(3000)]
    assert all(
        len(neighbours) == (level + 2) * settings.degree
        for _, level, neighbours, _ in nodes
    )
    assert max(level for _, level, *_ in nodes) >= 2 and {
        shard for *_, shard in nodes
    } == {0, 1}


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [0.0, 3e38]),
        (3, [-1e-40, 0.0]),
        (3, [-1.0, 1.0]),
    ]
    rows += [(None, [1.0, 0.0]), (4, [1.0, 0.0, 0.0]), *enumerate(invalid_vectors, 10)]
    df = with_conflicting_columns(embeddings(spark, rows))
    result_df = search_index(
        store_result(build_index(df), "index"), df.filter("vec_id NOT IN (2, 3)"), 5
    )
    assert table_rows(result_df) == [
        (1, 1, 2, 0.0),
        (1, 2, 3, pytest.approx(-(0.5**0.5))),
    ]


def test_ties_among_duplicate_vectors_are_broken_by_smallest_id(spark):
    df = embeddings(
        spark,
        [
            (vec_id, [1.0, 2.0] if vec_id % 2 else [1.0, -vec_id])
            for vec_id in range(900)
        ],
    )
    index = store_result(build_index(df, HnswSettings(shard_rows=300)), "index")
    result_df = search_index(index, df.filter("vec_id = 5"), 5)
    assert table_rows(result_df, "rank", "vec_id") == list(
        enumerate([1, 3, 7, 9, 11], 1)
    )


def test_empty_table(spark):
    df = embeddings(spark, [])
    assert search_index(store_result(build_index(df), "index"), df, 5).isEmpty()


def test_query_matches_brute_force(spark, folder):
    rows = table_rows(
        queries.read_table(spark, folder, "embeddings"), "vec_id", "embedding"
    )
    result_df = queries.nearest_neighbours(spark, folder)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert table_rows(result_df) == list(
        brute_force_neighbours(rows, [row[0] for row in rows if row[0] % 50 == 0], 5)
    )
