"""Product ratings adjusted for user rating bias.

A rating is modelled as the global mean plus a parent offset and a user offset (the bias terms). The
offsets are fitted alternately, with regularization shrinking those based on few reviews towards zero.
"""

from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.operators.joins import find_hot_keys, salt_facts, salt_lookup
from starledger.session import compute_task_count
from starledger.sources.scratch import (
    RollingCheckpoint,
    cache_stage,
    materialize,
    materialized,
)

_PAIR_KEY = ("user_id", "parent_asin")
_PAIRS_PER_TASK = 2_000_000
_ITERATIONS_PER_CHECKPOINT = 2


def debiased_ratings(
    silver: DataFrame, iterations: int = 10, damping: float = 5.0
) -> DataFrame:
    """Compute each parent's average and bias-adjusted rating.

    The user-parent pairs are shuffled only at the start, into one copy partitioned by user and one
    by parent, both with hot keys salted. After that, only the offsets are shuffled.
    """
    if iterations < 1:
        raise ValueError("at least one iteration is needed")
    pair_totals = (
        silver.filter(F.col("parent_asin").isNotNull())
        .groupBy(*_PAIR_KEY)
        .agg(F.count("*").alias("reviews"), F.sum("rating").alias("rating_sum"))
    )
    mean_rating = F.try_divide(F.sum("rating_sum"), F.sum("reviews"))
    with materialized(pair_totals, "rating-pairs") as pairs, closing(
        RollingCheckpoint("parent-offsets")
    ) as checkpoint:
        pair_count, global_mean = pairs.agg(
            F.count("*"), F.coalesce(mean_rating, F.lit(0.0))
        ).first()
        num_tasks = compute_task_count(pairs.sparkSession, pair_count, _PAIRS_PER_TASK)
        predicted_rating = global_mean + F.col("offset")
        residual_sum = F.sum(F.col("rating_sum") - F.col("reviews") * predicted_rating)
        new_offset = (residual_sum / (F.sum("reviews") + damping)).alias("offset")

        with _partition_pairs(
            pairs, "user_id", num_tasks
        ) as pairs_by_user, _partition_pairs(
            pairs, "parent_asin", num_tasks
        ) as pairs_by_parent:
            parent_offsets = (
                pairs.withColumn("offset", F.lit(0.0))
                .groupBy("parent_asin")
                .agg(new_offset)
            )
            for iteration in range(1, iterations):
                if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
                    parent_offsets = checkpoint.replace(parent_offsets)
                user_offsets = (
                    pairs_by_parent.join(parent_offsets)
                    .groupBy("user_id")
                    .agg(new_offset)
                )
                parent_offsets = (
                    pairs_by_user.join(user_offsets)
                    .groupBy("parent_asin")
                    .agg(new_offset)
                )

            raw_ratings = pairs.groupBy("parent_asin").agg(
                F.sum("reviews").alias("total_reviews"), mean_rating.alias("avg_rating")
            )
            adjusted_ratings = parent_offsets.select(
                "parent_asin", predicted_rating.alias("adjusted_rating")
            )
            return materialize(
                raw_ratings.join(adjusted_ratings, "parent_asin"), "debiased-ratings"
            )


@dataclass(frozen=True)
class _PartitionedPairs:
    """User-parent pairs partitioned and sorted by a salted join key, so joins shuffle only the other side."""

    pairs: DataFrame
    key: str
    hot: DataFrame

    def join(self, offsets: DataFrame) -> DataFrame:
        return self.pairs.join(
            salt_lookup(offsets, self.key, self.hot), [self.key, "salt"]
        )


@contextmanager
def _partition_pairs(
    pairs: DataFrame, key: str, tasks: int
) -> Iterator[_PartitionedPairs]:
    hot_keys = find_hot_keys(pairs, key, tasks)
    partitioned = salt_facts(pairs, key, _PAIR_KEY, hot_keys).repartition(
        tasks, key, "salt"
    )
    with cache_stage(
        partitioned.sortWithinPartitions(key, "salt"), f"pairs by {key}"
    ) as cached:
        yield _PartitionedPairs(cached, key, hot_keys)
