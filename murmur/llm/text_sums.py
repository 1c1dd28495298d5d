"""Document fingerprints that add up.

A fingerprint is the sum of wide vectors hashed from the paragraphs of a text,
each number modulo a power of two. It doesn't depend on the order of the
paragraphs, and adding or taking away a paragraph's vector updates it. All of
it runs as Spark expressions inside the row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A long holds three counters of 20 bits, each with a spare bit that takes the carry.
WIDTH = 21
ONES = sum(1 << WIDTH * k for k in range(3))
CARRY = ONES << WIDTH - 1
COUNTERS = CARRY - ONES
#: Hashes of a paragraph; each gives 63 bits to as many counters.
SEEDS = (0, 1)
#: Paragraphs end at line feeds. Long ones are cut after sentences, so that a text of one paragraph can be partly alike.
PARAGRAPH = r"\n|(?<=[.!?] )"


def sums(text: Column) -> Column:
    """The fingerprint of a whole text, null counting as empty: packed counters, sums over whole paragraphs, then the number of pieces.

    Each counter holds how many pieces have a 1 in one bit of their hash. The sums of the
    paragraphs' hashes tell texts apart that have the same sentences in different paragraphs.
    """
    pieces = F.split(F.coalesce(text, F.lit("")), PARAGRAPH)
    hashes = F.transform(pieces, lambda p: F.struct(*[F.xxhash64(p, F.lit(seed)).alias(f"h{seed}") for seed in SEEDS]))

    def count(hashes: Column, seed: int, bit: int) -> Column:
        return F.aggregate(hashes, F.lit(0).cast("long"), lambda total, h: (
            total + F.shiftright(h[f"h{seed}"], bit).bitwiseAND(ONES)).bitwiseAND(COUNTERS))

    def whole(seed: int) -> Column:
        return F.aggregate(F.split(F.coalesce(text, F.lit("")), "\n"), F.lit(0).cast("long"), lambda total, p: (
            total + F.xxhash64(p, F.lit(seed)).bitwiseAND(COUNTERS)).bitwiseAND(COUNTERS))

    # The one-element array makes Spark hash the pieces once for all counters.
    return F.flatten(F.transform(F.array(hashes), lambda h: F.array(
        *[count(h, seed, bit) for seed in SEEDS for bit in range(WIDTH)], *map(whole, SEEDS), F.size(h).cast("long"))))


def plus(a: Column, b: Column) -> Column:
    """The fingerprint of both texts' paragraphs together."""
    return F.zip_with(a, b, lambda x, y: (x + y).bitwiseAND(COUNTERS))


def minus(a: Column, b: Column) -> Column:
    """The fingerprint of the first text without the second one's paragraphs."""
    return F.zip_with(a, b, lambda x, y: (x.bitwiseOR(CARRY) - y).bitwiseAND(COUNTERS))


def as_text(fingerprint: Column) -> Column:
    """The fingerprint as hexadecimal digits, 16 for each number."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 16, "0")), ""))


def _signs(fingerprint: Column) -> Column:
    """Each counter as the sum of +1 for a 1 and -1 for a 0."""
    packed, low = F.slice(fingerprint, 1, WIDTH * len(SEEDS)), (1 << WIDTH - 1) - 1
    pieces = F.element_at(fingerprint, -1)
    return F.flatten(F.transform(packed, lambda x: F.array(*[
        (F.shiftright(x, WIDTH * k).bitwiseAND(low) * 2 - pieces).cast("double") for k in range(3)])))


def likeness(a: Column, b: Column) -> Column:
    """An estimate of the share of paragraphs that two fingerprints have in common, 0 to 1; 1 for equal ones.

    Vectors of different paragraphs are nearly at right angles, so that the
    product of two sums counts the common ones.
    """
    products = F.zip_with(_signs(a), _signs(b), lambda x, y: F.struct((x * y).alias("both"), (x * x + y * y).alias("each")))
    total = F.aggregate(products, F.struct(F.lit(0.0).alias("both"), F.lit(0.0).alias("each")),
                        lambda t, p: F.struct((t.both + p.both).alias("both"), (t.each + p.each).alias("each")),
                        lambda t: F.when(t.each > 0, 2 * t.both / t.each).otherwise(0.0))
    return F.when(a == b, 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), total)))


def with_fingerprint(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of a text column. Every row stays, repeated rows too."""
    return docs.withColumn(name, sums(F.col(text)))
