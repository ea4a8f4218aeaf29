"""SimHash by grouping: terms vote on the 64 bits of their hashes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 64
HALF = BITS // 2
#: Bits 0 and 32: two 32-bit counters share each 64-bit sum.
PAIR = (1 << HALF) | 1


def vote(terms: DataFrame, keys: list[str], hash_col: str, weight: Column | None = None) -> DataFrame:
    """One row per key with ``fingerprint``: a bit is 1 if terms of over half the weight set it.

    ``terms`` has a row per term with the term's 64-bit hash.  A null hash has no vote; keys
    without votes get 0.  Sums combine before the shuffle, so a key with very many terms
    reaches it as one row per task.  Repeating all terms of a key equally often leaves its
    fingerprint as it is.  The weights of a key's terms may add up to 2**31.
    """
    value, share = F.col(hash_col), F.lit(1) if weight is None else weight
    share = F.when(value.isNotNull(), share.cast("long"))
    sums = [F.sum(F.shiftright(value, bit).bitwiseAND(F.lit(PAIR)) * share).alias(f"_votes{bit}")
            for bit in range(HALF)]
    counted = terms.groupBy(*keys).agg(F.sum(share).alias("_weight"), *sums)

    def bit_set(bit: int) -> Column:
        both = F.col(f"_votes{bit % HALF}")
        votes = both.bitwiseAND(F.lit((1 << HALF) - 1)) if bit < HALF else F.shiftright(both, HALF)
        return F.shiftleft((votes * 2 > F.col("_weight")).cast("long"), bit)

    fingerprint = reduce(Column.bitwiseOR, map(bit_set, range(BITS)))
    return counted.select(*keys, F.coalesce(fingerprint, F.lit(0)).cast("long").alias("fingerprint"))


def hex_digits(fingerprint: Column) -> Column:
    """The fingerprint as 16 lower-case hex digits."""
    return F.lpad(F.lower(F.hex(fingerprint)), BITS // 4, "0")


def distance(a: Column, b: Column) -> Column:
    """The number of bits in which two fingerprints differ."""
    return F.bit_count(a.bitwiseXOR(b))
