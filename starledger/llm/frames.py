"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.llm.bloom import BloomFilter, BloomSettings
from starledger.operators.joins import fits_broadcast, find_hot_keys, salted_join
from starledger.session import preferred_setting
from starledger.sources.scratch import materialize, materialized

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
KEY_FIELD = "key struct<id: long, text_hash: long>"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Tasks that hold batches of whole documents have little memory to spare for a lookup table.
_MAX_BROADCAST_BYTES = 16 * 2**20


class Workspace(ExitStack):
    """Context manager for a job's intermediate tables in the shared directory. Deletes them on exit."""

    def store(self, df: DataFrame, label: str) -> DataFrame:
        """Materialize the DataFrame and clean up the shuffle files used to compute it."""
        with preferred_setting(df.sparkSession, _SHUFFLE_CLEANUP_SETTING, "true"):
            return self.enter_context(materialized(df, label))


def store_result(df: DataFrame, label: str) -> DataFrame:
    """Materialize like :meth:`Workspace.store`, but retain the table to back a DataFrame returned to the caller."""
    with preferred_setting(df.sparkSession, _SHUFFLE_CLEANUP_SETTING, "true"):
        return materialize(df, label)


def pack_columns(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct so the extra columns can be added without name collisions."""
    aliased_columns = [column.alias(name) for name, column in extra_columns.items()]
    return df.select(F.struct("*").alias("row"), *aliased_columns)


def join_stored_lookup(
    df: DataFrame,
    lookup: DataFrame,
    join_key: str,
    how: str,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join a large or wide DataFrame to a materialized lookup with unique keys (inner, left or left_semi).

    A small enough lookup is broadcast to avoid a shuffle. Otherwise, only rows that pass a Bloom
    filter of its keys are shuffled. Hot keys are then salted by the ``spread_by`` columns; if no
    column distinguishes rows with the same key, skew handling is left to AQE.
    """
    if fits_broadcast(lookup, at_most=_MAX_BROADCAST_BYTES):
        return df.join(F.broadcast(lookup), join_key, how)
    bloom_filter = BloomFilter(join_key, lookup.count(), BloomSettings(bits_per_row=16))
    candidates, unmatched = bloom_filter.split(df, bloom_filter.insertions(lookup))
    if spread_by:
        joined = salted_join(
            candidates,
            lookup,
            join_key,
            how,
            spread_by,
            find_hot_keys(candidates, join_key),
        )
    else:
        joined = candidates.join(lookup, join_key, how)
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if how == "left"
        else joined
    )


def document_key() -> Column:
    """Build a composite key from ``doc_id`` and a text hash, since ids may be null or duplicated."""
    return F.struct(
        F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("text_hash")
    )
