"""Temperature mixing: sample a token budget from a corpus using smoothed source weights.

A source with token share ``p`` gets a weight proportional to ``p ** exponent``. An exponent of 1
keeps the natural distribution and 0 weights all sources equally; bisection finds the value in
between that meets a target entropy or a repetition limit.

Each source's documents are hashed into blocks, and each epoch reads the blocks in a new seeded
permutation. A source is read for as many full epochs as its budget allows, followed by a partial
epoch that uses the remainder. This gives one cutoff per source that each document can be compared
against independently, which avoids sorting or ranking the texts.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starledger.llm.frames import (
    WORD_PATTERN,
    Workspace,
    join_stored_lookup,
    pack_columns,
    store_result,
)

_BISECTION_STEPS = 50
_STRETCH_BITS = 12


@dataclass(frozen=True)
class MixSettings:
    """Sampling settings. The repetition limit takes precedence over the target entropy.

    ``target_entropy`` is the entropy of the weights as a fraction of the uniform entropy; a corpus
    that already exceeds it keeps its natural distribution. ``max_epochs`` caps the passes over any
    source, or is None for no limit. ``budget`` is a token count and defaults to the corpus total.
    """

    target_entropy: float = 0.95
    max_epochs: float | None = 4.0
    budget: int | None = None
    block_tokens: int = 2**20
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 <= self.target_entropy <= 1:
            raise ValueError("target_entropy must lie between 0 and 1")


def word_count() -> Column:
    """Count the words in ``text``, returning 0 for null. Used as the default token count."""
    return F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )


def mix_sources(
    docs_df: DataFrame,
    settings: MixSettings = MixSettings(),
    tokens: Column | None = None,
) -> DataFrame:
    """Return one row per sampled document and epoch, with the input columns in the ``document`` struct.

    Each row also has the source's ``weight``, the ``exponent``, the zero-based ``epoch``, the ``block``
    and its ``position``. Reading blocks in ascending position spreads each source evenly over the run.
    A source deviates from its budget by at most half a document.

    A null source is treated like any other. Zero-token documents use no budget and are sampled with
    their block; a source with no tokens has no weight and is excluded. Rows with the same id, text
    and source are sampled together as one document. Empty input produces an empty result.
    Raises ValueError if even the natural distribution would exceed ``max_epochs``.
    """
    packed_df = pack_columns(
        docs_df,
        origin=F.struct("source"),
        ticket=F.xxhash64(F.lit(settings.seed), "doc_id", "text"),
        tokens=(
            word_count()
            if tokens is None
            else F.coalesce(tokens, F.lit(0)).cast("long")
        ),
    )
    with Workspace() as workspace:
        token_counts_df = workspace.store(packed_df.drop("row"), "token-counts")
        totals_df = (
            token_counts_df.groupBy("origin")
            .agg(F.sum("tokens").alias("total"))
            .filter(F.col("total") > 0)
        )
        budgets_df = workspace.store(
            _compute_token_budgets(
                workspace.store(totals_df, "source-totals"), settings
            ),
            "source-budgets",
        )
        plan_df = store_result(
            _with_cutoffs(budgets_df, token_counts_df, settings.seed, workspace),
            "mix-plan",
        )

    assigned_df = _assign_blocks(packed_df.drop("tokens"), plan_df, settings.seed)
    in_partial_epoch = F.coalesce(
        F.struct("turn", "ticket") <= F.col("cutoff"), F.lit(False)
    )
    num_epochs = F.col("whole_epochs") + in_partial_epoch.cast("long")
    epoch_progress = (
        F.col("epoch") + 0.5 + _epoch_sort_key(F.col("epoch"), settings.seed) / 2.0**64
    )
    return (
        assigned_df.filter(num_epochs > 0)
        .withColumn(
            "epoch", F.explode(F.sequence(F.lit(0).cast("long"), num_epochs - 1))
        )
        .select(
            F.col("row").alias("document"),
            "weight",
            "exponent",
            "epoch",
            "block",
            (epoch_progress * F.col("total") / F.col("budget")).alias("position"),
        )
    )


def choose_exponent(
    token_totals: np.ndarray,
    source_counts: np.ndarray,
    budget: float,
    settings: MixSettings,
) -> float:
    """Return the exponent for a corpus in which ``source_counts[i]`` sources each have ``token_totals[i]`` tokens."""

    def compute_weights(exponent: float) -> np.ndarray:
        return token_totals**exponent / (source_counts @ token_totals**exponent)

    def is_below_target_entropy(exponent: float) -> bool:
        weights = compute_weights(exponent)
        return -(
            source_counts @ (weights * np.log(weights))
        ) < settings.target_entropy * math.log(source_counts.sum())

    def is_within_epoch_limit(exponent: float) -> bool:
        epochs = (compute_weights(exponent) * budget / token_totals).max()
        return settings.max_epochs is None or epochs <= settings.max_epochs * (
            1 + 1e-12
        )

    if not len(token_totals):
        return 1.0
    if not is_within_epoch_limit(1.0):
        raise ValueError(
            f"a budget of {budget:.0f} tokens needs more than {settings.max_epochs} epochs"
        )
    return max(
        _bisect_exponent(is_below_target_entropy),
        _bisect_exponent(is_within_epoch_limit),
    )


def _bisect_exponent(predicate: Callable[[float], bool]) -> float:
    """Find the smallest exponent in [0, 1] that satisfies ``predicate`` by bisection; return 1 if none does."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_STEPS):
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high


def _compute_token_budgets(totals_df: DataFrame, settings: MixSettings) -> DataFrame:
    # Safe to collect for any number of sources: n tokens yield fewer than sqrt(2n) distinct totals.
    histogram = totals_df.groupBy("total").count().toArrow().sort_by("total")
    token_totals, source_counts = (
        column.to_numpy().astype(float) for column in histogram.columns
    )
    budget = (
        float(source_counts @ token_totals)
        if settings.budget is None
        else settings.budget
    )
    exponent = choose_exponent(token_totals, source_counts, budget, settings)
    return (
        totals_df.withColumn("exponent", F.lit(exponent))
        .withColumn(
            "weight",
            F.pow("total", "exponent") / float(source_counts @ token_totals**exponent),
        )
        .withColumn("budget", F.round(F.col("weight") * budget).cast("long"))
        .withColumn("whole_epochs", F.expr("budget div total"))
        .withColumn("blocks", F.ceil(F.col("total") / settings.block_tokens))
    )


def _epoch_sort_key(epoch: Column, seed: int) -> Column:
    """Return the sort key that orders blocks in an epoch's permutation."""
    return F.xxhash64(F.lit(seed), "origin", epoch, "block")


def _assign_blocks(docs_df: DataFrame, budgets_df: DataFrame, seed: int) -> DataFrame:
    """Join each row to its source's budget, then add its block and the block's sort key in the partial epoch."""
    return (
        join_stored_lookup(docs_df, budgets_df, "origin", "inner", spread_by=["ticket"])
        .withColumn("block", F.pmod("ticket", "blocks"))
        .withColumn("turn", _epoch_sort_key(F.col("whole_epochs"), seed))
    )


def _with_cutoffs(
    budgets_df: DataFrame, token_counts_df: DataFrame, seed: int, workspace: Workspace
) -> DataFrame:
    """Add ``cutoff``, the last (``turn``, ``ticket``) in each source's partial epoch, or null if it has none.

    Three cumulative sums locate the cutoff: over the 4,096 sort key ranges, over the blocks in one range,
    and over the documents in one block. This avoids a window over all blocks of a source.
    """

    def sum_preceding_tokens(order_col: str) -> Column:
        return F.sum("tokens").over(
            Window.partitionBy("origin").orderBy(order_col)
        ) - F.col("tokens")

    def find_cutoff_group(df: DataFrame, group_col: str) -> DataFrame:
        """Return the group that exhausts each source's remaining budget (``left``), and the budget at its start."""
        return (
            df.groupBy("origin", group_col, "left")
            .agg(F.sum("tokens").alias("tokens"))
            .withColumn("left", F.col("left") - sum_preceding_tokens(group_col))
            .filter((F.col("left") > 0) & (F.col("left") <= F.col("tokens")))
            .drop("tokens")
        )

    assigned_df = _assign_blocks(token_counts_df, budgets_df, seed).withColumn(
        "stretch", F.shiftright("turn", 64 - _STRETCH_BITS)
    )
    cutoff_ranges_df = find_cutoff_group(
        assigned_df.withColumn("left", F.col("budget") % F.col("total")), "stretch"
    )
    cutoff_blocks_df = find_cutoff_group(
        assigned_df.join(
            workspace.store(cutoff_ranges_df, "last-stretches"), ["origin", "stretch"]
        ),
        "turn",
    )
    cutoff_blocks_df = cutoff_blocks_df.select(
        F.struct("origin", "turn").alias("last_block"), "left"
    )
    block_docs_df = assigned_df.select(
        F.struct("origin", "turn").alias("last_block"), "ticket", "tokens"
    )
    cutoff_hash = F.max(F.when(F.col("fits"), F.col("ticket")))
    cutoffs_df = (
        join_stored_lookup(
            block_docs_df,
            workspace.store(cutoff_blocks_df, "last-blocks"),
            "last_block",
            "inner",
            spread_by=["ticket"],
        )
        .groupBy("last_block.origin", "last_block.turn", "left", "ticket")
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn(
            "fits",
            sum_preceding_tokens("ticket") + F.col("tokens") / 2 <= F.col("left"),
        )
        .groupBy("origin", "turn")
        .agg(F.struct("turn", cutoff_hash.alias("ticket")).alias("cutoff"))
    )
    return budgets_df.join(cutoffs_df.drop("turn"), "origin", "left")
