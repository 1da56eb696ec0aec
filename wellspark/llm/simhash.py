"""SimHash fingerprints: texts that share most of their terms differ in few bits.

A term is a pair of neighbouring words. Its hash votes on every bit of the fingerprint, up or
down, with a weight that grows with the length of its words: long words say more than articles
do. To find the fingerprints within a Hamming radius, the bits are cut into blocks. Two such
fingerprints agree in some combination of blocks, and each combination is the key of one
permuted table.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 64
#: Two vote counters share a long: those of a bit and of the bit 32 places above it.
_LANES = (1 << 32) + 1
#: The most that one term weighs. Counters hold the votes of texts of up to 250 million words.
MOST_WEIGHT = 16


def terms(text: Column) -> Column:
    """The hash and the weight of every term of a text; a last word stands alone."""
    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[^\x20\x09-\x0D]++"), F.lit(0))
    return F.transform(
        F.arrays_zip(words.alias("a"), F.slice(words, 2, F.greatest(F.size(words), F.lit(1))).alias("b")),
        lambda w: F.struct(
            F.xxhash64(w["a"], w["b"]).alias("hash"),
            F.least(F.length(w["a"]) + F.coalesce(F.length(w["b"]), F.lit(0)), F.lit(MOST_WEIGHT)).alias("weight"),
        ),
    )


def fingerprints(texts: DataFrame, keys: list[str], column: str) -> DataFrame:
    """The columns `keys` and the fingerprint, a long, of every row of texts.

    keys must tell rows apart; rows that agree in them count as one text. Equal texts have equal
    fingerprints. A text without words has the fingerprint 0.
    """
    each = texts.select(*keys, F.explode_outer(terms(F.col(column))).alias("term")).select(*keys, "term.hash", "term.weight")
    votes = each.groupBy(*keys).agg(
        F.sum("weight").alias("_weight"),
        *(F.sum(F.shiftrightunsigned("hash", k).bitwiseAND(_LANES) * F.col("weight")).alias(f"_{k}") for k in range(32)),
    )
    bit = lambda votes, k: F.when(2 * votes > F.col("_weight"), F.lit(1 << k if k < 63 else -(1 << 63))).otherwise(F.lit(0))
    value = F.lit(0).cast("long")
    for k in range(32):
        value = value.bitwiseOR(bit(F.col(f"_{k}").bitwiseAND((1 << 32) - 1), k)).bitwiseOR(bit(F.shiftrightunsigned(f"_{k}", 32), k + 32))
    return votes.select(*keys, value.alias("fingerprint"))


def distance(a: Column, b: Column) -> Column:
    """The number of bits in which two fingerprints differ."""
    return F.bit_count(a.bitwiseXOR(b))


def likeness(a: Column, b: Column) -> Column:
    """The share of equal bits of two fingerprints."""
    return 1 - distance(a, b) / BITS


def near_fingerprints(queries: DataFrame, fingerprints: DataFrame, radius: int = 3, spare: int = 2) -> DataFrame:
    """query, fingerprint: all fingerprints within `radius` bits of every distinct query.

    Both tables have a column fingerprint; nulls are left out. The bits are cut into radius +
    spare blocks, of which at least `spare` agree; every choice of `spare` blocks is one table.
    """
    count = radius + spare
    edges = [BITS * k // count for k in range(count + 1)]
    blocks = [((1 << b) - (1 << a)) for a, b in zip(edges, edges[1:], strict=False)]
    masks = [sum(chosen) for chosen in combinations(blocks, spare)]
    masks = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]

    def keyed(df: DataFrame, name: str) -> DataFrame:
        one = df.select(F.col("fingerprint").alias(name)).where(F.col(name).isNotNull()).distinct()
        keys = F.array(*(F.col(name).bitwiseAND(F.lit(mask)) for mask in masks))
        return one.select(name, F.posexplode(keys).alias("table", "key"))

    differs = F.col("query").bitwiseXOR(F.col("fingerprint"))
    first = F.array_position(F.array(*(differs.bitwiseAND(F.lit(mask)) for mask in masks)), F.lit(0).cast("long")) - 1
    return (
        keyed(queries, "query").join(keyed(fingerprints, "fingerprint"), ["table", "key"])
        .where((F.bit_count(differs) <= radius) & (first == F.col("table")))  # a pair comes from one table only
        .select("query", "fingerprint")
    )
