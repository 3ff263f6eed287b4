"""Size-aware set similarity join that generates candidate pairs of shingle sets.

With shingles sorted by ascending frequency, two similar sets share two shingles within short
prefixes. Deng, Tao and Li ("Overlap Set Similarity Joins with Theoretical Guarantees", 2018) find
such overlaps in two ways. A light set, here one with a short prefix, enumerates all its 2-subsets,
and light sets are joined on those subsets. A heavy set scans the posting list of each of its
shingles and counts its overlap with every other set. The boundary is chosen by estimated cost.

Each set has a ``group`` identifying the sets it is already known to be connected to, and pairs
within a group are skipped. Entries outside a posting list's largest group are flagged ``outsider``.
Every cross-group pair includes such an entry, so only those entries need to probe.
"""

import logging
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starledger.llm.frames import Workspace

log = logging.getLogger(__name__)

SUBSET_SIZE = 2
_MAX_LIGHT_PREFIX_LENGTH = 128
_ENTRIES_PER_BLOCK = 256


def open_prefixes(entries: DataFrame, workspace: Workspace) -> DataFrame:
    """Return each set's ``prefix``, limited to posting lists that span multiple groups, and its scan cost.

    ``entries`` has ``shingle``, ``node``, ``size``, ``group`` and ``reach``, which is the maximum
    size of a set that could still be similar if this were the second shared shingle.
    """
    list_stats = (
        entries.groupBy("shingle", "group")
        .count()
        .groupBy("shingle")
        .agg(
            F.max(F.struct("count", "group")).alias("main"),
            F.sum("count").alias("members"),
        )
        .filter(F.col("members") > F.col("main.count"))
    )
    outside_main_group = F.col("group") != F.col("main.group")
    n_blocks = F.ceil(F.col("members") / _ENTRIES_PER_BLOCK)
    entry = F.struct(
        "reach",
        "shingle",
        outside_main_group.alias("outsider"),
        n_blocks.alias("blocks"),
    )
    return (
        entries.join(workspace.store(list_stats, "open-lists"), "shingle")
        .groupBy("node", "size", "group")
        .agg(
            F.sort_array(F.collect_list(entry), asc=False).alias("prefix"),
            F.sum(
                F.col("members")
                - F.when(outside_main_group, 0).otherwise(F.col("main.count") - 1)
            ).alias("scan_cost"),
        )
        .filter(F.size("prefix") >= SUBSET_SIZE)
    )


def choose_light_threshold(prefixes: DataFrame) -> int:
    """Choose the maximum prefix length for light sets that minimizes estimated cost.

    Scan cost is the total length of the posting lists. Enumeration cost is the number of subsets
    times the matches per subset. Matches are estimated from one subset per set, sampled so that
    similar sets tend to pick the same one.
    """
    by_sample = Window.partitionBy("sample")
    n_non_probing = F.col("sets") - F.col("outsiders")
    n_matches = F.col("outsiders") * F.sum("sets").over(by_sample) + n_non_probing * (
        1 + F.sum("outsiders").over(by_sample)
    )
    savings_by_length = (
        prefixes.groupBy(
            F.slice(F.sort_array("prefix.shingle"), 1, SUBSET_SIZE).alias("sample"),
            F.least(F.size("prefix"), F.lit(_MAX_LIGHT_PREFIX_LENGTH + 1)).alias(
                "length"
            ),
        )
        .agg(
            F.count("*").alias("sets"),
            F.count_if(F.array_contains("prefix.outsider", True)).alias("outsiders"),
            F.sum("scan_cost").alias("scan_cost"),
        )
        .withColumn(
            "saving",
            F.col("scan_cost")
            - F.col("length") * (F.col("length") - 1) / 2 * n_matches,
        )
        .filter(F.col("length") <= _MAX_LIGHT_PREFIX_LENGTH)
        .groupBy("length")
        .agg(F.sum("saving"))
    )
    lengths, savings = zip((0, 0.0), *sorted(savings_by_length.collect()))
    max_saving, boundary = max(zip(accumulate(savings), lengths))
    log.info(
        "prefixes of up to %d shingles are light, which saves about %.0f steps",
        boundary,
        max_saving,
    )
    return boundary


def candidate_pairs(prefixes: DataFrame, boundary: int) -> DataFrame:
    """Return cross-group pairs (``high``, ``low``) sharing at least two entries within the ``reach`` size bound."""
    sets = prefixes.withColumn("heavy", F.size("prefix") > boundary)
    is_heavy = F.col("heavy")
    outside_main_group = F.col("outsider")
    entries = sets.select("*", F.inline("prefix"))
    subsets = (
        sets.filter(~is_heavy)
        .select("*", F.posexplode("prefix").alias("place", "first"))
        .withColumn(
            "second", F.explode(F.slice("prefix", F.col("place") + 2, F.size("prefix")))
        )
        .select("*", "second.reach", "first.outsider", "first.blocks")
    )
    postings = (
        _build_postings(
            subsets,
            "subsets",
            F.xxhash64("first.shingle", "second.shingle"),
            outside_main_group,
            F.lit(True),
        ).union(
            _build_postings(
                entries,
                "all sets",
                F.col("shingle"),
                is_heavy & outside_main_group,
                F.lit(True),
            )
        )
        # Heavy sets in a list's largest group do not scan, so light sets from other groups must probe them.
        .union(
            _build_postings(
                entries,
                "heavy sets",
                F.col("shingle"),
                ~is_heavy & outside_main_group,
                is_heavy & ~outside_main_group,
            )
        )
    )
    overlap = F.when(F.col("list_of") == "subsets", SUBSET_SIZE).otherwise(1)
    return (
        _join_postings(postings)
        .groupBy(
            F.greatest("a.node", "b.node").alias("high"),
            F.least("a.node", "b.node").alias("low"),
        )
        .agg(F.sum(overlap).alias("shared"))
        .filter(F.col("shared") >= SUBSET_SIZE)
        .select("high", "low")
    )


def _build_postings(
    df: DataFrame, list_type: str, key: Column, is_probe: Column, is_indexed: Column
) -> DataFrame:
    return df.select(
        F.lit(list_type).alias("list_of"),
        key.alias("key"),
        is_probe.alias("probes"),
        is_indexed.alias("listed"),
        *("node", "size", "group", "reach", "blocks"),
    )


def _join_postings(postings: DataFrame) -> DataFrame:
    """Join probes (``a``) to indexed entries (``b``), salting long lists into blocks to spread them across tasks."""
    probes = postings.filter("probes").withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    indexed = postings.filter("listed").withColumn(
        "block", F.pmod(F.xxhash64("node"), "blocks")
    )
    return (
        probes.alias("a")
        .join(indexed.alias("b"), ["list_of", "key", "block"])
        .filter(F.col("a.group") != F.col("b.group"))
        .filter(
            (F.col("a.reach") >= F.col("b.size"))
            & (F.col("b.reach") >= F.col("a.size"))
        )
        .filter(~F.col("b.probes") | (F.col("a.node") < F.col("b.node")))
    )
