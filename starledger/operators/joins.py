"""Skew-aware joins between fact and lookup tables.

A lookup table is broadcast only after its size has been measured. Larger tables use a shuffle
join, with each hot key salted in proportion to its share of the rows.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    NumericType,
    StringType,
    StructField,
)

from starledger.schemas import REVIEW_KEY
from starledger.session import create_local_df

BROADCAST_LIMIT_SETTING = "spark.starledger.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 2**20
_SLOT_BYTES = 8
_BUCKETS_PER_TASK = 6


def measure_size_bytes(df: DataFrame) -> int:
    """Return the uncompressed size in bytes, using a full scan rather than an estimate."""
    row_bytes = sum((_field_bytes(field) for field in df.schema), F.lit(_SLOT_BYTES))
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def fits_broadcast(df: DataFrame, at_most: float = math.inf) -> bool:
    """Return whether the DataFrame fits within both the broadcast limit and ``at_most`` bytes."""
    limit = df.sparkSession.conf.get(
        BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
    )
    return measure_size_bytes(df) <= min(int(limit), at_most)


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    join_key: str,
    how: str = "left",
    spread_by: Sequence[str] = REVIEW_KEY,
    key_source: DataFrame | None = None,
    can_broadcast: bool | None = None,
) -> DataFrame:
    """Join facts to a lookup table with one row per key (left, inner, left_semi or left_anti).

    ``spread_by`` names the columns hashed for salting, which should distinguish rows sharing a key.
    Detecting hot keys takes an extra scan; if ``facts`` is expensive to compute, pass a cheaper
    DataFrame with a similar key distribution as ``key_source``. Pass ``can_broadcast`` to reuse an
    earlier :func:`fits_broadcast` result for ``lookup``.
    """
    if can_broadcast is None:
        can_broadcast = fits_broadcast(lookup)
    if can_broadcast:
        return facts.join(F.broadcast(lookup), join_key, how)
    hot_keys = find_hot_keys(facts if key_source is None else key_source, join_key)
    return salted_join(facts, lookup, join_key, how, spread_by, hot_keys)


def find_hot_keys(
    facts: DataFrame, join_key: str, num_tasks: int | None = None
) -> DataFrame:
    """Return the keys that would overload a shuffle task, with the number of ``salts`` each needs.

    The total row count is divided into a few equal-sized buckets per task. A key is hot if it
    exceeds one bucket, so there are always fewer hot keys than buckets, regardless of data size.
    """
    spark = facts.sparkSession
    num_buckets = _BUCKETS_PER_TASK * (
        num_tasks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    counts = facts.groupBy(join_key).count()
    fill_ratio = F.col("count") * num_buckets / counts.agg(F.sum("count")).scalar()
    hot_keys = (
        counts.select(join_key, fill_ratio.alias("filled"))
        .filter(F.col("filled") > 1)
        .collect()
    )
    schema = facts.select(join_key, F.lit(1).alias("salts")).schema
    return create_local_df(
        spark, [(value, math.ceil(ratio)) for value, ratio in hot_keys], schema
    )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    join_key: str,
    how: str,
    spread_by: Sequence[str],
    hot_keys: DataFrame,
) -> DataFrame:
    """Perform a salted shuffle join, replicating lookup rows only for ``hot_keys``."""
    salted = salt_facts(facts, join_key, spread_by, hot_keys)
    return salted.join(
        salt_lookup(lookup, join_key, hot_keys), [join_key, "salt"], how
    ).drop("salt")


def salt_facts(
    facts: DataFrame, join_key: str, spread_by: Sequence[str], hot_keys: DataFrame
) -> DataFrame:
    """Add a ``salt`` to each fact row, using a hash so that task retries are deterministic."""
    salt = F.pmod(F.xxhash64(*spread_by), F.col("salts")).cast("int")
    return (
        _with_salt_counts(facts, join_key, hot_keys)
        .withColumn("salt", salt)
        .drop("salts")
    )


def salt_lookup(lookup: DataFrame, join_key: str, hot_keys: DataFrame) -> DataFrame:
    """Replicate each lookup row once per ``salt`` value of its key."""
    salt = F.explode(F.sequence(F.lit(0), F.col("salts") - 1))
    return (
        _with_salt_counts(lookup, join_key, hot_keys)
        .withColumn("salt", salt)
        .drop("salts")
    )


def _with_salt_counts(df: DataFrame, join_key: str, hot_keys: DataFrame) -> DataFrame:
    # Use a null-safe join: null keys never match a lookup row, but can still cause skew.
    salt_counts = F.broadcast(hot_keys.withColumnRenamed(join_key, "hot_key"))
    joined = df.join(salt_counts, F.col(join_key).eqNullSafe(F.col("hot_key")), "left")
    return joined.drop("hot_key").fillna({"salts": 1})


def _field_bytes(field: StructField) -> Column:
    column = F.col(field.name)
    data_type = field.dataType
    if isinstance(data_type, StringType):
        payload_bytes = F.octet_length(column)
    elif isinstance(data_type, AtomicType):
        payload_bytes = F.lit(0)
    elif isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        payload_bytes = F.array_size(column) * _SLOT_BYTES
    else:
        payload_bytes = F.octet_length(F.to_json(column))
    return F.coalesce(payload_bytes, F.lit(0)).cast("bigint") + _SLOT_BYTES
