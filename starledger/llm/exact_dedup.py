"""Exact deduplication with a two-pass Bloom filter, using only DataFrame functions.

The first pass inserts each text into a blocked Bloom filter and records which bits were set more
than once. The second pass probes those bits for every text. A text with a bit that was set only
once is guaranteed unique and bypasses deduplication; only the remaining rows are shuffled.

Texts are duplicates if they are identical after ASCII lowercasing, with null treated as empty.
The row with the largest ``doc_id`` is kept from each duplicate group. Null ids rank lowest, and
exactly one row is kept on ties. Empty input returns an empty result.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starledger.llm.bloom import BloomFilter, BloomSettings
from starledger.llm.frames import pack_columns, store_result


def text_digest(text: Column) -> Column:
    """Return the hex SHA-256 digest of the text after ASCII lowercasing."""
    text = F.coalesce(text, F.lit(""))
    # lower() is much faster than translate(), and the two are equivalent on ASCII.
    is_ascii = F.octet_length(text) == F.length(text)
    normalized = F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )
    return F.sha2(normalized, 256)


def find_duplicates(
    docs: DataFrame, bloom: BloomSettings = BloomSettings()
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Columns other than ``doc_id`` and ``text`` are ignored.
    """
    rank = F.struct("doc_id", F.monotonically_increasing_id().alias("row_number"))
    digests = store_result(
        docs.select(rank.alias("rank"), text_digest(F.col("text")).alias("digest")),
        "digests",
    )
    candidates, unique = split_by_bloom_filter(digests, bloom)
    groups = candidates.groupBy("digest").agg(
        F.max("rank").alias("winner"), F.count("*").alias("group_size")
    )
    # Materialize before joining so AQE can split partitions skewed by a very common text.
    annotated = candidates.join(
        store_result(groups, "copy-groups"), "digest"
    ).unionByName(
        unique.withColumns(
            {"winner": F.col("rank"), "group_size": F.lit(1).cast("long")}
        )
    )
    return annotated.select(
        "rank.doc_id",
        F.col("winner.doc_id").alias("keep_id"),
        "group_size",
        (F.col("rank.row_number") == F.col("winner.row_number")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, bloom: BloomSettings = BloomSettings()
) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest ``doc_id`` with all columns unchanged."""
    candidates, unique = split_by_bloom_filter(
        pack_columns(docs, digest=text_digest(F.col("text"))), bloom
    )
    # Each task shuffles only its top-ranked row per text, however many duplicates it holds.
    row_number = F.row_number().over(
        Window.partitionBy("digest").orderBy(F.desc_nulls_last("row.doc_id"))
    )
    deduplicated = candidates.withColumn("place", row_number).filter(
        F.col("place") == 1
    )
    return unique.select("row").union(deduplicated.select("row")).select("row.*")


def split_by_bloom_filter(
    df: DataFrame, bloom: BloomSettings
) -> tuple[DataFrame, DataFrame]:
    """Split rows by hex ``digest`` into candidate duplicates and rows that are guaranteed unique."""
    bloom_filter = BloomFilter("digest", df.count(), bloom)
    return bloom_filter.split(df, _repeated_bits(bloom_filter.insertions(df)))


def _repeated_bits(insertions: DataFrame) -> DataFrame:
    """Return a mask per block covering every bit set more than once, using three mergeable aggregates.

    A set bit with even parity was set at least twice. If those second hits account for all extra
    hits, no other bit was repeated. Otherwise, some bit was set three or more times, and all set
    bits in the block are conservatively treated as repeated.
    """
    block_stats = insertions.groupBy("block").agg(
        F.bit_or("bits").alias("seen"),
        F.bit_xor("bits").alias("odd"),
        F.sum(F.bit_count("bits")).alias("hits"),
    )
    even_bits = F.col("seen").bitwiseXOR(F.col("odd"))
    is_exact = F.col("hits") == F.bit_count("seen") + F.bit_count(even_bits)
    repeated = F.when(is_exact, even_bits).otherwise(F.col("seen"))
    return block_stats.select("block", repeated.alias("bits")).filter(
        F.col("bits") != 0
    )
