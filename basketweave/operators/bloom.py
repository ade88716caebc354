"""Pre-filter a large table with a Bloom filter of another table's join keys, without shuffling it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    shiftrightunsigned,
    xxhash64,
)

# A Bloom filter of 2^20 64-bit words has a false positive rate of about 1% at five million keys.
BLOOM_WORD_BITS = 20
BLOOM_PROBES = 4


def likely_members(df: DataFrame, members: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` is in ``members``, plus some false positives, without shuffling ``df``.

    Builds a blocked Bloom filter from ``members`` as a table of at most ``2 ** BLOOM_WORD_BITS`` rows. Its size
    is bounded, but the false positive rate grows with the number of keys, so an exact join must follow.
    """
    key_hash = xxhash64(key).alias("_code")
    word_index = shiftrightunsigned("_code", 64 - BLOOM_WORD_BITS)
    probes = (
        expr(f"shiftleft(1L, int(shiftright(_code, {6 * n}) & 63))")
        for n in range(BLOOM_PROBES)
    )
    bitmask = reduce(lambda acc, probe: acc.bitwiseOR(probe), probes)
    bloom_filter = (
        members.select(key_hash)
        .groupBy(word_index.alias("_word"))
        .agg(bit_or(bitmask).alias("_bits"))
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(bitmask) == bitmask
    )
    return (
        df.select("*", key_hash)
        .join(broadcast(bloom_filter), might_contain)
        .drop("_code", "_word", "_bits")
    )
