"""A blocked Bloom filter, built and probed with DataFrame functions only."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.sources.scratch import materialize


@dataclass(frozen=True)
class BloomSettings:
    """Sizing parameters for a Bloom filter with 64-bit blocks.

    During the build, the filter stays distributed and has ``bits_per_row`` bits per row. For probing,
    its non-empty blocks are merged into at most ``max_blocks`` blocks to bound the broadcast size.
    An undersized filter produces more false positives, but never false negatives.
    """

    bits_per_row: int = 48
    probes: int = 4
    max_blocks: int = 2**21


class BloomFilter:
    """Bloom filter layout for the ``key`` column, sized for ``num_rows`` rows."""

    def __init__(
        self, key: str, num_rows: int, settings: BloomSettings = BloomSettings()
    ):
        one = F.lit(1).cast("long")
        bit_positions = [
            F.pmod(F.hash(F.lit(probe), key), F.lit(64))
            for probe in range(settings.probes)
        ]
        self._bits = reduce(
            lambda a, b: a.bitwiseOR(b),
            [F.call_function("shiftleft", one, n) for n in bit_positions],
        )
        self._block = F.pmod(
            F.xxhash64(key), F.lit(max(1, num_rows * settings.bits_per_row // 64))
        )
        self._max_blocks = settings.max_blocks

    def insertions(self, df: DataFrame) -> DataFrame:
        """Return the ``block`` index and ``bits`` mask for each row's key."""
        return df.select(self._block.alias("block"), self._bits.alias("bits"))

    def split(self, df: DataFrame, blocks_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Probe ``blocks_df`` (``block``, ``bits``) and return candidates and non-matches, without shuffling ``df``."""
        slot = (F.col("block") % self._max_blocks).alias("slot")
        bloom_df = materialize(
            blocks_df.groupBy(slot).agg(F.bit_or("bits").alias("set_bits")),
            "bloom-filter",
        )
        probed_df = df.withColumn("slot", self._block % self._max_blocks).join(
            F.broadcast(bloom_df), "slot", "left"
        )
        might_match = (
            F.coalesce("set_bits", F.lit(0)).bitwiseAND(self._bits) == self._bits
        )
        return probed_df.filter(might_match).select(df.columns), probed_df.filter(
            ~might_match
        ).select(df.columns)
