"""Approximate nearest neighbours by cosine, from one HNSW graph per shard.

Vectors are dealt into shards of bounded size by a hash of their id, so a dense cluster or a very
common vector spreads over all of them. The index is a plain table with one row per graph node,
which can be stored and searched again. Each block of queries searches each shard in a task of its
own, and the shards' best results are merged.

A vector takes no part if it or its id is null, or if it is zero or has a null or non-finite
component. Vectors are only compared with those of the same length. An id with several rows is
reported once, with its best score; as a query it stands for the smallest of its vectors. Columns
other than ``vec_id`` and ``embedding`` are ignored, and empty tables give an empty result.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starledger.llm.batches import (
    list_array,
    lengths_to_offsets,
    ranges,
    run_starts,
    distribute_library,
)
from starledger.llm.hnsw import NO_NODE, Graph

_NODE_SCHEMA = (
    "dimensions int, shard int, node long, level long, "
    "vec_ids array<long>, vector array<double>, neighbours array<int>"
)
_HIT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_QUERIES_PER_STEP = 256

CandidateSelector = Callable[[pa.Table, np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class HnswSettings:
    """``degree`` links per node and layer, twice that on the bottom one, found with a search of width ``beam``."""

    shard_rows: int = 8192
    degree: int = 16
    beam: int = 64
    seed: int = 0


def build_index(
    vectors: DataFrame, settings: HnswSettings = HnswSettings()
) -> DataFrame:
    """One row per node: its shard, level, vector, the ids that have this vector, and its flat ``neighbours``."""

    def build(shard: pa.Table) -> pa.Table:
        distinct, node_of = np.unique(
            _to_matrix(shard["vector"]), axis=0, return_inverse=True
        )
        random = np.random.default_rng(settings.seed)
        order = random.permutation(len(distinct))
        distinct = distinct[order]
        node_of = np.argsort(order)[node_of]
        levels = -np.sort(1 - random.geometric(1 - 1 / settings.degree, len(distinct)))
        graph = Graph.build(
            _l2_normalize(distinct), levels, settings.degree, settings.beam
        )
        nodes, ids = np.unique([node_of, shard["vec_id"].to_numpy()], axis=1)
        return pa.table(
            {
                "dimensions": shard["dimensions"][: len(distinct)],
                "shard": shard["shard"][: len(distinct)],
                "node": np.arange(len(distinct)),
                "level": levels,
                "vec_ids": list_array(ids, lengths_to_offsets(np.bincount(nodes))),
                "vector": list_array(
                    distinct.ravel(), np.arange(len(distinct) + 1) * distinct.shape[1]
                ),
                "neighbours": list_array(graph.neighbours, graph.offsets),
            }
        )

    distribute_library(vectors.sparkSession)
    shards = max(1, math.ceil(vectors.count() / settings.shard_rows))
    return (
        _filter_valid_vectors(vectors)
        .distinct()
        .withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
        # Building costs far more than a shard's bytes suggest, so each one gets a task of its own.
        .repartitionById(shards, "shard")
        .groupBy("dimensions", "shard")
        .applyInArrow(build, _NODE_SCHEMA)
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    beam: int = 160,
    block_rows: int = 8192,
) -> DataFrame:
    """Each query's ``k`` nearest found in a stored index, other than its own id.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the cosine of the original
    vectors in double precision. Ties go to the smaller id. A wider ``beam`` finds more and costs more.
    """

    def shortlist(
        nodes: pa.Table, vectors: np.ndarray, wanted: np.ndarray
    ) -> np.ndarray:
        levels = nodes["level"].to_numpy()
        neighbours = pc.list_flatten(nodes["neighbours"]).to_numpy()
        graph = Graph(
            vectors, levels, len(neighbours) // (levels + 2).sum(), neighbours
        )
        return graph.search(wanted, max(beam, k + 1))

    return _search_top_k(index, queries, k, block_rows, shortlist)


def search_brute_force(
    index: DataFrame, queries: DataFrame, k: int, block_rows: int = 8192
) -> DataFrame:
    """Like :func:`search_index`, but by brute force, to measure it against."""
    return _search_top_k(
        index,
        queries,
        k,
        block_rows,
        lambda _, vectors, wanted: np.argsort(-(wanted @ vectors.T)),
    )


def recall(found: DataFrame, exact: DataFrame) -> float:
    """The share of the exact neighbours that were found; 1 if there are none."""
    hits = found.select("query_id", "vec_id", F.lit(1.0).alias("hit"))
    share = (
        exact.join(hits, ["query_id", "vec_id"], "left")
        .agg(F.avg(F.coalesce("hit", F.lit(0.0))))
        .first()[0]
    )
    return 1.0 if share is None else share


def _search_top_k(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    block_rows: int,
    shortlist: CandidateSelector,
) -> DataFrame:
    def search(nodes: pa.Table, block: pa.Table) -> pa.Table:
        if not len(nodes) or not len(block):
            return _HIT_SCHEMA.empty_table()
        nodes = nodes.sort_by("node")
        vectors = _l2_normalize(_to_matrix(nodes["vector"]))
        members = nodes["vec_ids"].combine_chunks()
        hits = []
        for part in block.to_batches(_QUERIES_PER_STEP):
            wanted = _l2_normalize(_to_matrix(part["vector"]))
            # Some more nodes than are needed leave room for the query's own row and for ties.
            found = shortlist(nodes, vectors, wanted)[:, : 4 * (k + 1)]
            query = np.nonzero(found != NO_NODE)[0]
            node = found[found != NO_NODE]
            scores = (wanted[query] * vectors[node]).sum(axis=1)
            hits.append(
                _top_k_ids(part["vec_id"].to_numpy()[query], members, node, scores, k)
            )
        return pa.concat_tables(hits)

    distribute_library(index.sparkSession)
    distinct = (
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min(F.struct("vector", "dimensions")).alias("query"))
    )
    last_shard = index.agg(F.max("shard")).first()[0] or 0
    blocks = max(1, math.ceil(queries.count() / block_rows))
    sent = distinct.select(
        "vec_id",
        "query.*",
        F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(last_shard))).alias("shard"),
    )
    cell = ("dimensions", "shard", "block")
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return (
        index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        .groupBy(*cell)
        .cogroup(sent.groupBy(*cell))
        .applyInArrow(search, "query_id long, vec_id long, score double")
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(F.col("rank") <= k)
    )


def _top_k_ids(
    query: np.ndarray,
    members: pa.ListArray,
    node: np.ndarray,
    score: np.ndarray,
    k: int,
) -> pa.Table:
    """From scored pairs of a query id and a node, each query's ``k`` best other ids."""
    bounds = members.offsets.to_numpy()
    counts = np.minimum(np.diff(bounds)[node], k + 1)
    ids = members.values.to_numpy()[ranges(bounds[node], counts)]
    query = np.repeat(query, counts)
    score = np.repeat(score, counts)
    order = np.lexsort([-score, ids, query])
    order = order[run_starts(query[order], ids[order])]
    order = order[ids[order] != query[order]]
    order = order[np.lexsort([ids[order], -score[order], query[order]])]
    first = run_starts(query[order])
    best = order[ranges(first, np.minimum(np.diff(first, append=len(order)), k))]
    return pa.table([query[best], ids[best], score[best]], schema=_HIT_SCHEMA)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    # NaN compares as larger than infinity, and a null component makes the test null.
    finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    return vectors.filter(
        F.col("vec_id").isNotNull()
        & finite
        & F.exists(vector, lambda value: value != 0)
    ).select(
        F.col("vec_id").cast("long"),
        vector.alias("vector"),
        F.size(vector).alias("dimensions"),
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """The vectors at length 1. Scaling by the largest component first keeps the squares in range."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))
