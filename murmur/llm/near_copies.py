"""SimHash near-duplicate detection.

Each text gets a 64-bit fingerprint that similar texts share up to a few bits.
Two fingerprints that differ in at most two bits agree on at least four of six
blocks, so that joining on every choice of four blocks finds all close pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from murmur.llm.common import WORD, ascii_lower, scratch, written

BITS = 64
#: Blocks of more fingerprints than this are linked through shared neighbours instead of by pairs.
CROWDED = 64


def majority_bits(hashes: np.ndarray) -> int:
    """The number whose bits are set where over half of the 64-bit hashes have a 1."""
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    ones = bits.sum(0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


@F.arrow_udf(LongType())
def _majority(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for lists in batches:
        hashes, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
        yield pa.array([majority_bits(hashes[a:b]) if b > a else 0 for a, b in zip(ends, ends[1:])], pa.int64())


def with_fingerprint(docs: DataFrame, name: str = "fingerprint", shingle: int = 3) -> DataFrame:
    """Add the SimHash of each text as a signed 64-bit number.

    Words are compared after lower-casing A to Z. Shingles of ``shingle`` words
    are hashed with XXH64 (seed 42), repeats included; a text of fewer words is
    one shingle, and a null text or one without words gets 0.
    """
    words = F.regexp_extract_all(ascii_lower(F.coalesce("text", F.lit(""))), F.lit(WORD), 0)
    last = F.greatest(F.size("words") - shingle + 1, F.lit(1))
    hashes = F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(F.array_join(F.slice("words", i, shingle), " ")))
    hashed = docs.select(F.struct("*").alias("doc"), words.alias("words"))
    hashed = hashed.select("doc", F.when(F.size("words") > 0, hashes).otherwise(F.array().cast("array<bigint>")).alias("hashes"))
    return hashed.select(*[F.col("doc")[c].alias(c) for c in docs.columns if c != name], _majority("hashes").alias(name))


def _masks(bits: int) -> list[int]:
    """Every choice of blocks on which two fingerprints within ``bits`` bits can agree."""
    blocks = bits + 4
    cuts = [BITS * k // blocks for k in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    return [sum(chosen) for chosen in combinations(parts, blocks - bits)]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _neighbours(value: Column, bits: int) -> Column:
    """The fingerprint and every value within half of ``bits`` bits of it."""
    flips = [0] + [sum(1 << k for k in chosen) for n in range(1, bits // 2 + 1) for chosen in combinations(range(BITS), n)]
    return F.transform(F.array(*[F.lit(_signed(x)).cast("long") for x in flips]), lambda x: x.bitwiseXOR(value))


def close_pairs(values: DataFrame, bits: int, folder: str, crowded: int = CROWDED) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``bits`` bits, an even number.

    Fingerprints are joined on blocks and checked by their Hamming distance. A
    block with many fingerprints would give the square of its size in pairs;
    there, each fingerprint is linked to the smallest one that shares a value
    halfway between them. These links are within the distance too and connect
    the same fingerprints.
    """
    masks = F.array(*[F.struct(F.lit(i).alias("choice"), F.lit(_signed(m)).cast("long").alias("bits"))
                      for i, m in enumerate(_masks(bits))])
    keyed = values.select(F.col("fingerprint").alias("a"), F.explode(masks).alias("m"))
    keyed = keyed.select("a", F.col("m.choice").alias("choice"), F.col("a").bitwiseAND(F.col("m.bits")).alias("block"))
    sizes = keyed.groupBy("choice", "block").agg(F.count("*").alias("size")).where("size > 1")
    members = written(keyed.join(sizes.hint("merge"), ["choice", "block"]), folder, "blocks")
    few = members.where(F.col("size") <= crowded)
    pairs = few.join(few.withColumnRenamed("a", "b"), ["choice", "block"]).where("a > b")
    pairs = pairs.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= bits).select("a", "b").distinct()
    near = members.where(F.col("size") > crowded).select("a").distinct().select("a", F.explode(_neighbours(F.col("a"), bits)).alias("near"))
    first = near.groupBy("near").agg(F.min("a").alias("b"), F.count("*").alias("size")).where("size > 1")
    return pairs.union(near.join(first, "near").where("a > b").select("a", "b").distinct())


def components(links: DataFrame, folder: str) -> DataFrame:
    """The smallest member of each linked node's component. Columns: a (node), b (smallest).

    Links are rewired to ever smaller neighbours, in two alternating steps,
    until each node points at the smallest node it can reach. A node with many
    links is reduced to its minimum before the join.
    """
    edges, before, step = written(links.select("a", "b"), folder, "links-0"), None, 0
    while (state := edges.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first()) != before:
        before, step = state, step + 1
        both = edges.union(edges.select(F.col("b"), F.col("a")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("to"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("to").alias("b"))
        larger = written(larger.where("a > b").distinct(), folder, f"larger-{step}")
        least = larger.groupBy("a").agg(F.min("b").alias("to"))
        smaller = larger.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("to").alias("b"))
        edges = written(smaller.where("a > b").distinct(), folder, f"links-{step}")
    return edges


def link_copies(marked: DataFrame, bits: int = 2, folder: str | None = None) -> DataFrame:
    """Add component, the smallest fingerprint reachable over links of at most ``bits`` bits."""
    folder = folder or scratch(marked, "near-copies")
    roots = components(close_pairs(marked.select("fingerprint").distinct(), bits, folder), folder)
    roots = roots.select(F.col("a").alias("fingerprint"), F.col("b").alias("component"))
    return marked.join(roots.hint("merge"), "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))


def near_copies(docs: DataFrame, bits: int = 2, shingle: int = 3) -> DataFrame:
    """The near-duplicate group of every document.

    Columns: doc_id, fingerprint (16 hexadecimal digits) and component_id, the
    smallest doc_id that can be reached from the document over fingerprints at
    most ``bits`` bits apart, null where no member has an id. Every row gives
    one row, repeated rows too; other columns of the input are ignored.
    """
    folder = scratch(docs, "near-copies")
    marked = written(with_fingerprint(docs.select("doc_id", "text"), shingle=shingle).select("doc_id", "fingerprint"),
                     folder, "fingerprints")
    linked = link_copies(marked, bits, folder)
    first = linked.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return linked.join(first, "component").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame, bits: int = 2, shingle: int = 3) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest doc_id; columns stay.

    Only ids and fingerprints go through the linking; each text is shuffled
    once, to meet the list of rows that stay.
    """
    folder = scratch(docs, "near-copies")
    names = [f"c{i}" for i in range(len(docs.columns))]
    at = {c.lower(): n for c, n in zip(docs.columns, names)}
    rows = docs.select(F.col("text"), *[F.col(c).alias(n) for c, n in zip(docs.columns, names) if c != "text"])
    rows = written(with_fingerprint(rows, shingle=shingle), folder, "documents")
    rows = rows.withColumnRenamed("text", at["text"])
    doc_id = at["doc_id"]
    linked = link_copies(rows.select(F.col(doc_id).alias("id"), "fingerprint"), bits, folder)
    stays = linked.groupBy("component").agg(F.min(F.struct(F.isnull("id"), "id", "fingerprint")).alias("row"))
    stays = stays.select(F.col("row.id").alias("id"), F.col("row.fingerprint").alias("value"))
    kept = rows.join(stays.hint("merge"), (F.col("fingerprint") == F.col("value")) & F.col(doc_id).eqNullSafe(F.col("id")))
    nth = F.row_number().over(Window.partitionBy("fingerprint", doc_id).orderBy(F.lit(0)))
    return kept.withColumn("nth", nth).where("nth = 1").select(*[F.col(n).alias(c) for c, n in zip(docs.columns, names)])


def documents_near_copies(spark, base: str) -> DataFrame:
    """The near-duplicate group of every document, over three-word shingles and two bits."""
    return near_copies(spark.read.parquet(f"{base}/documents.parquet"))
