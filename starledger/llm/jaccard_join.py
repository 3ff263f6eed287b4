"""Near-duplicate pairs and clusters from an exact Jaccard self-join on word shingles.

1. Collapse documents with identical shingle sets into one node.
2. Prefilter nodes that provably have too many unique shingles to match any other node.
3. Sort each remaining node's shared shingles by ascending frequency and take a prefix.
4. When only clusters are needed, first compare each node in a long posting list with the list's
   hub node, so a large cluster can be connected without generating all its pairs.
5. Generate all candidate pairs not yet connected with the heavy-light join, then verify each one.

No step drops a pair that could change a cluster. Shingles are compared by their 64-bit hashes.

A text that is null or has no words has an empty set and matches nothing. Rows with null or
duplicate ids are processed normally, but a cluster's id is null only if all its ids are null.
Columns other than ``doc_id`` and ``text`` are ignored, and empty input returns an empty result.
"""

from dataclasses import dataclass
from hashlib import blake2b
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.llm import heavy_light
from starledger.llm.batches import BatchColumns, map_text_batches
from starledger.llm.frames import (
    KEY_FIELD,
    Workspace,
    join_stored_lookup,
    document_key,
    pack_columns,
    store_result,
)
from starledger.llm.shingles import sets_to_arrow, shingle_sets
from starledger.operators.families import find_connected_components


@dataclass(frozen=True)
class JaccardSettings:
    """Join settings. Two documents match if their Jaccard similarity is at least ``percent`` / 100.

    The last two settings affect only performance. Posting lists longer than ``crowded`` get a hub node.
    ``boundary`` is the maximum prefix length for light sets; None chooses it by estimated cost.
    """

    percent: int = 80
    shingle_words: int = 5
    crowded: int = 16
    boundary: int | None = None

    def __post_init__(self) -> None:
        # A threshold above 50% guarantees that distinct matching sets share at least two shingles.
        if not 50 < self.percent <= 100:
            raise ValueError("percent must be above 50 and at most 100")

    def least_overlap(self, size: Column) -> Column:
        """Return the minimum number of shingles a set of this size must share with any matching set."""
        return F.ceil(size * self.percent / 100)


class SimilarPairs(NamedTuple):
    """Similarity join result. Documents with identical sets form one class, identified by its smallest ``doc_id``.

    ``pairs`` has one row per pair of matching classes: ``left_id`` <= ``right_id``, their shared
    shingle count ``n_shared``, and their ``jaccard`` similarity. ``members`` has one row per
    document: ``doc_id``, ``n_shingles``, ``class_id``, and ``n_links``, the number of other
    documents it matches, including those in its own class.
    """

    pairs: DataFrame
    members: DataFrame


def find_similar_pairs(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> SimilarPairs:
    """Find all matching pairs of distinct sets and their similarity. Duplicates are counted, not expanded into pairs.

    A cluster of n distinct near duplicates can have n * (n - 1) / 2 pairs, making the cost
    quadratic. Use :func:`cluster_near_duplicates` to avoid this when only connectivity is needed.
    """
    texts = docs.select(document_key().alias("key"), "text")
    with Workspace() as workspace:
        members, candidates = _prefilter_candidates(texts, settings, workspace)
        sets = _build_shared_shingle_sets(texts, candidates, settings, workspace)
        entries = workspace.store(
            _build_prefix_entries(sets, settings, workspace), "prefix-entries"
        )
        edges = _find_cross_group_edges(
            entries.withColumn("group", F.col("node")), sets, settings, workspace
        )
        class_stats = F.struct(F.min("key.id").alias("id"), F.count("*").alias("rows"))
        classes = workspace.store(
            members.groupBy("node").agg(class_stats.alias("class")), "classes"
        )
        for side in ("high", "low"):
            edges = edges.join(classes.toDF(side, f"{side}_class"), side)
        edges = store_result(edges, "links")
        members = store_result(
            _with_degrees(members, classes, edges, workspace), "linked-members"
        )
    ids = F.sort_array(F.array("high_class.id", "low_class.id"))
    pairs = edges.select(
        ids[0].alias("left_id"), ids[1].alias("right_id"), "n_shared", "jaccard"
    )
    return SimilarPairs(pairs, members)


def cluster_near_duplicates(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Return each document's ``doc_id`` and ``n_shingles``, and its cluster's ``component_id`` and ``component_size``.

    The cluster id is the smallest ``doc_id`` in the connected component, including the document's own.
    """
    return _assign_clusters(docs, settings).select(
        F.col("key.id").alias("doc_id"),
        F.col("size").alias("n_shingles"),
        F.col("first.id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Keep exactly one row per cluster, the one with the smallest id, with all columns unchanged."""
    keep_flags = (
        _assign_clusters(docs, settings)
        .filter(F.col("component_size") > 1)
        .select("key", (F.col("key") == F.col("first")).alias("stays"))
        .distinct()
    )
    flagged = join_stored_lookup(
        pack_columns(docs, key=document_key()),
        store_result(keep_flags, "near-copies"),
        "key",
        "left",
    )
    representatives = flagged.filter("stays").dropDuplicates(["key"])
    return (
        flagged.filter(F.col("stays").isNull()).union(representatives).select("row.*")
    )


def _assign_clusters(docs: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Return each row's ``key`` and ``size``, with its cluster's representative key (``first``) and row count."""
    texts = docs.select(document_key().alias("key"), "text")
    with Workspace() as workspace:
        members, candidates = _prefilter_candidates(texts, settings, workspace)
        components = _find_connected_components(
            _build_shared_shingle_sets(texts, candidates, settings, workspace),
            settings,
            workspace,
        )
        clustered = store_result(_with_groups(members, components), "group-members")
    representative_key = F.min(F.struct(F.col("key.id").isNull(), "key"))["key"]
    clusters = clustered.groupBy("group").agg(
        representative_key.alias("first"), F.count("*").alias("rows")
    )
    return clustered.join(
        store_result(clusters.filter(F.col("rows") > 1), "groups"), "group", "left"
    ).select(
        "key",
        "size",
        F.coalesce("first", "key").alias("first"),
        F.coalesce("rows", F.lit(1)).alias("component_size"),
    )


def _prefilter_candidates(
    texts: DataFrame, settings: JaccardSettings, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return every row with its ``node``, and one representative row per node that may still match another.

    Only shingles in a fixed fraction of the hash range are counted. That fraction is 1.5 times the
    maximum proportion of unique shingles in a matching set, which is enough to rule out most sets
    while shuffling much less data.
    """
    probe_limit = 2**64 * 3 * (100 - settings.percent) // 200

    def summarize_batch(batch: pa.RecordBatch) -> BatchColumns:
        sets = shingle_sets(batch["text"], settings.shingle_words)
        digests = [blake2b(shingles, digest_size=16).digest() for shingles in sets]
        probes = sets_to_arrow([shingles[shingles < probe_limit] for shingles in sets])
        return batch["key"], [len(shingles) for shingles in sets], digests, probes

    with Workspace() as temp_workspace:
        summaries = map_text_batches(
            texts,
            summarize_batch,
            f"{KEY_FIELD}, size long, digest binary, probes array<long>",
        )
        df = temp_workspace.store(
            summaries.withColumn("row", F.monotonically_increasing_id()),
            "shingle-probes",
        )
        duplicates = (
            df.filter(F.col("size") > 0)
            .groupBy("digest")
            .agg(F.min("row").alias("node"), F.count("*").alias("copies"))
            .filter(F.col("copies") > 1)
        )
        df = join_stored_lookup(
            df,
            temp_workspace.store(duplicates, "equal-sets"),
            "digest",
            "left",
            spread_by=["row"],
        )
        df = df.withColumn("node", F.coalesce("node", "row"))
        nodes = df.filter(
            (F.col("node") == F.col("row")) & (F.col("size") >= heavy_light.SUBSET_SIZE)
        )
        unique_shingle_counts = (
            nodes.select("node", F.explode("probes").alias("shingle"))
            .groupBy("shingle")
            .agg(F.min("node").alias("node"), F.count("*").alias("holders"))
            .filter(F.col("holders") == 1)
            .groupBy("node")
            .agg(F.count("*").alias("own"))
        )
        candidates = nodes.join(unique_shingle_counts, "node", "left").filter(
            F.col("size") - F.coalesce("own", F.lit(0))
            >= settings.least_overlap(F.col("size"))
        )
        return (
            workspace.store(df.select("node", "key", "size"), "set-members"),
            workspace.store(candidates.select("key", "node"), "survivors"),
        )


def _build_shared_shingle_sets(
    texts: DataFrame,
    candidates: DataFrame,
    settings: JaccardSettings,
    workspace: Workspace,
) -> DataFrame:
    """Return ``size``, shared ``shingles`` (rarest first) and mean log frequency (``typical``) per matchable node."""

    def shingle_batch(batch: pa.RecordBatch) -> BatchColumns:
        return batch["node"], sets_to_arrow(
            shingle_sets(batch["text"], settings.shingle_words)
        )

    with Workspace() as temp_workspace:
        candidate_texts = join_stored_lookup(texts, candidates, "key", "inner").select(
            "node", "text"
        )
        full_sets = temp_workspace.store(
            map_text_batches(
                candidate_texts, shingle_batch, "node long, shingles array<long>"
            ),
            "shingle-sets",
        )
        postings = full_sets.select(
            "node",
            F.size("shingles").alias("size"),
            F.explode("shingles").alias("shingle"),
        )
        shared_shingles = temp_workspace.store(
            postings.groupBy("shingle").count().filter(F.col("count") > 1),
            "shared-shingles",
        )
        sets = (
            postings.join(shared_shingles, "shingle")
            .groupBy("node", F.col("size").cast("long").alias("size"))
            .agg(
                F.sort_array(F.collect_set(F.struct("count", "shingle")))[
                    "shingle"
                ].alias("shingles"),
                F.sum(F.log("count") / F.col("size")).alias("typical"),
            )
            .filter(F.size("shingles") >= settings.least_overlap(F.col("size")))
        )
        return workspace.store(sets, "shared-sets")


def _find_connected_components(
    sets: DataFrame, settings: JaccardSettings, workspace: Workspace
) -> DataFrame:
    """Map each matched node (``high``) to the smallest node in its connected component (``low``)."""
    entries = workspace.store(
        _build_prefix_entries(sets, settings, workspace), "prefix-entries"
    )
    hub_pairs = entries.filter(F.col("hub") != F.col("node")).select(
        F.greatest("node", "hub").alias("high"), F.least("node", "hub").alias("low")
    )
    hub_components = find_connected_components(
        _verify_pairs(hub_pairs.distinct(), sets, settings).select("high", "low")
    )
    edges = _find_cross_group_edges(
        _with_groups(entries, hub_components), sets, settings, workspace
    )
    return find_connected_components(edges.select("high", "low").union(hub_components))


def _find_cross_group_edges(
    entries: DataFrame, sets: DataFrame, settings: JaccardSettings, workspace: Workspace
) -> DataFrame:
    """Run the heavy-light join to find all edges between nodes with different ``group`` values."""
    prefixes = workspace.store(
        heavy_light.open_prefixes(entries, workspace), "open-prefixes"
    )
    boundary = (
        heavy_light.choose_light_threshold(prefixes)
        if settings.boundary is None
        else settings.boundary
    )
    return _verify_pairs(
        heavy_light.candidate_pairs(prefixes, boundary), sets, settings
    )


def _with_degrees(
    members: DataFrame, classes: DataFrame, edges: DataFrame, workspace: Workspace
) -> DataFrame:
    """Add each document's degree, counting the other members of its class and all members of adjacent classes."""
    neighbour_counts = (
        classes.select("node", "class.id", (F.col("class.rows") - 1).alias("rows"))
        .union(edges.select("high", "high_class.id", "low_class.rows"))
        .union(edges.select("low", "low_class.id", "high_class.rows"))
    )
    degrees = neighbour_counts.groupBy("node", F.col("id").alias("class_id")).agg(
        F.sum("rows").alias("n_links")
    )
    joined = join_stored_lookup(
        members,
        workspace.store(degrees, "link-counts"),
        "node",
        "inner",
        spread_by=["key"],
    )
    return joined.select(
        F.col("key.id").alias("doc_id"),
        F.col("size").alias("n_shingles"),
        "class_id",
        "n_links",
    )


def _build_prefix_entries(
    sets: DataFrame, settings: JaccardSettings, workspace: Workspace
) -> DataFrame:
    """Return the prefix entries that satisfy their posting list's size bounds, with a ``hub`` for long lists."""
    n_shared, size = F.size("shingles"), F.col("size")
    prefix = F.slice(
        "shingles",
        1,
        (n_shared - settings.least_overlap(size) + heavy_light.SUBSET_SIZE).cast("int"),
    )
    max_overlap = F.col("shared") - F.col("place") + heavy_light.SUBSET_SIZE - 1
    max_match_size = (
        F.floor(max_overlap.cast("long") * (100 + settings.percent) / settings.percent)
        - size
    )
    entries = sets.select(
        "node",
        "size",
        "typical",
        n_shared.alias("shared"),
        F.posexplode(prefix).alias("place", "shingle"),
    ).withColumn("reach", max_match_size)
    list_stats = (
        entries.groupBy("shingle")
        .agg(
            F.count("*").alias("members"),
            F.min("size").alias("least_size"),
            F.max("reach").alias("most_reach"),
            F.max_by("node", "typical").alias("hub"),
        )
        .filter(F.col("members") > 1)
    )
    hub = F.when(F.col("members") > settings.crowded, F.col("hub"))
    return (
        entries.join(workspace.store(list_stats, "prefix-lists"), "shingle")
        .filter((F.col("reach") >= F.col("least_size")) & (size <= F.col("most_reach")))
        .select("shingle", "node", "size", "reach", hub.alias("hub"))
    )


def _verify_pairs(
    pairs: DataFrame, sets: DataFrame, settings: JaccardSettings
) -> DataFrame:
    def alias_sets(side: str) -> DataFrame:
        return sets.select(
            F.col("node").alias(side), F.struct("size", "shingles").alias(f"{side}_set")
        )

    overlap = F.size(F.array_intersect("high_set.shingles", "low_set.shingles")).cast(
        "long"
    )
    total_size = F.col("high_set.size") + F.col("low_set.size")
    return (
        pairs.join(alias_sets("high"), "high")
        .join(alias_sets("low"), "low")
        .filter(overlap * (100 + settings.percent) >= total_size * settings.percent)
        .select(
            "high",
            "low",
            overlap.alias("n_shared"),
            (overlap / (total_size - overlap)).alias("jaccard"),
        )
    )


def _with_groups(df: DataFrame, components: DataFrame) -> DataFrame:
    return df.join(components.toDF("node", "group"), "node", "left").withColumn(
        "group", F.coalesce("group", "node")
    )
