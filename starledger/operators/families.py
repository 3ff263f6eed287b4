"""Group parents into product families, connecting any two that share a variant.

Families are connected components, found with the alternating large-star and small-star steps of
Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
grows, and a path graph converges in a number of iterations roughly logarithmic in its length.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.operators.joins import lookup_join
from starledger.sources.scratch import RollingCheckpoint, materialize


def product_families(silver: DataFrame) -> DataFrame:
    """Return each parent's family ID (the family's smallest ``parent_asin``) and family size."""
    listings = materialize(
        silver.filter(F.col("parent_asin") != "")
        .groupBy("parent_asin", "asin")
        .count(),
        "listings",
    )
    roots = find_connected_components(_build_edges(listings).distinct()).toDF(
        "parent_asin", "root"
    )
    parents = (
        listings.groupBy("parent_asin")
        .agg(F.sum("count").alias("reviews"))
        .join(roots, "parent_asin", "left")
        .select(
            "parent_asin",
            "reviews",
            F.coalesce("root", "parent_asin").alias("family_id"),
        )
    )
    families = parents.groupBy("family_id").agg(
        F.count("*").alias("members"), F.sum("reviews").alias("member_reviews")
    )
    # Most parents are singletons, so the lookup includes only families with multiple members.
    return lookup_join(
        parents,
        families.filter(F.col("members") > 1),
        "family_id",
        spread_by=["parent_asin"],
    ).select(
        "parent_asin",
        "family_id",
        F.coalesce("members", F.lit(1)).alias("family_parents"),
        F.coalesce("member_reviews", "reviews").alias("family_reviews"),
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return an edge from every non-root node to its root, the smallest node in its component.

    Input and output edges have the columns ``high`` and ``low``, with ``high > low``.
    """
    checkpoint = RollingCheckpoint("links")
    edges = checkpoint.replace(edges)
    while not _is_star_forest(edges):
        edges = checkpoint.replace(_small_star(_large_star(edges)).distinct())
    return edges


def _build_edges(listings: DataFrame) -> DataFrame:
    """Connect each variant's parents to its smallest parent, avoiding an edge for every pair."""
    shared_variants = (
        listings.groupBy("asin")
        .agg(F.min("parent_asin").alias("low"), F.count("*").alias("parents"))
        .filter(F.col("parents") > 1)
    )
    return (
        lookup_join(
            listings, shared_variants, "asin", "inner", spread_by=["parent_asin"]
        )
        .select(F.col("parent_asin").alias("high"), "low")
        .filter(F.col("high") > F.col("low"))
    )


def _with_smallest_neighbour(edges: DataFrame, of: str) -> DataFrame:
    smallest_neighbours = edges.groupBy(F.col("high").alias("node")).agg(
        F.min("low").alias("smallest")
    )
    return lookup_join(
        edges,
        smallest_neighbours.withColumnRenamed("node", of),
        of,
        spread_by=["high", "low"],
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that node's smallest lower neighbour, if any."""
    new_low = F.coalesce("smallest", "low").alias("low")
    return _with_smallest_neighbour(edges, of="low").select("high", new_low)


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the smallest of those neighbours."""
    new_high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    return _with_smallest_neighbour(edges, of="high").select(
        new_high.alias("high"), F.col("smallest").alias("low")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a lower neighbour has degree 1."""
    endpoints = edges.select(F.posexplode(F.array("high", "low")).alias("end", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.min("end").alias("end"), F.count("*").alias("links")
    )
    return degrees.filter((F.col("end") == 0) & (F.col("links") > 1)).isEmpty()
