"""Exact de-duplication by most-significant-digit radix partitioning.

Documents are split by the first characters of their text, then each group by
the next characters, and so on. A document that is alone in its group has no
copy; documents that share a group when their text ends are equal. Texts are
compared as they are, so equality rests on no digest.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from murmur.llm.common import ascii_lower, scratch, written

ADDED = ("keep_id", "group_size", "kept")


def mark_copies(docs: DataFrame, digit: int = 64) -> DataFrame:
    """Each row with the copy of its text that stays.

    Texts are equal when identical after lower-casing A to Z; a null text
    counts as empty. Adds keep_id (the largest doc_id among equal texts; null
    if none has an id), group_size (how many rows have the text) and kept (true
    for one row of each text, also where rows repeat that doc_id). Input
    columns stay, except those with the added names.

    The first digit is ``digit`` characters long and each next one 16 times as
    long, so that long copies need few rounds. Only groups of two or more go on
    to the next round. A group that holds much of the data costs one row per
    task in the count and is split by the join that follows.
    """
    folder = scratch(docs, "exact-copies")
    names = [c for c in docs.columns if c.lower() not in ADDED]
    own = {c: f"c{i}" for i, c in enumerate(names)}
    doc_id, text = (next(own[c] for c in names if c.lower() == wanted) for wanted in ("doc_id", "text"))
    rows = docs.select(*[F.col(f"`{c}`").alias(k) for c, k in own.items()]).withColumn("branch", F.lit(0).cast("long"))
    alone, shared, start, level = [], [], 1, 0
    while level == 0 or not rows.isEmpty():
        split = rows.withColumn("digit", ascii_lower(F.substring(F.coalesce(text, F.lit("")), start, digit)))
        groups = split.groupBy("branch", "digit").agg(F.count("*").alias("size"), F.max(doc_id).alias("keep"))
        # Written once, so that every reader sees the same branch numbers.
        groups = written(groups.where("size > 1").withColumn("next", F.monotonically_increasing_id()), folder, f"groups-{level}")
        # No bound on the groups is known, so they are never broadcast.
        found = split.join(groups.hint("merge"), ["branch", "digit"], "left")
        ended = F.char_length("digit") < digit
        alone.append(found.where("size is null"))
        shared.append(found.where(F.col("size").isNotNull() & ended).withColumn("level", F.lit(level)))
        rows = written(found.where(F.col("size").isNotNull() & ~ended).select(*own.values(), F.col("next").alias("branch")),
                       folder, f"rows-{level}")
        start, digit, level = start + digit, digit * 16, level + 1
    rows = [F.col(k).alias(c) for c, k in own.items()]
    single = reduce(DataFrame.union, alone).select(
        *rows, F.col(doc_id).alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"))
    # Rows that repeat the id that stays are told apart by their order; the others spread by their id.
    stays = F.col(doc_id).eqNullSafe(F.col("keep"))
    order = Window.partitionBy("level", "next", F.when(~stays, F.col(doc_id))).orderBy(stays.desc())
    copies = reduce(DataFrame.union, shared).select("*", (F.row_number().over(order) == 1).alias("first"))
    return single.union(copies.select(*rows, "keep", "size", stays & F.col("first")))


def drop_copies(docs: DataFrame) -> DataFrame:
    """One row of each text, the one with the largest doc_id; columns stay as they are."""
    names = [c if c.lower() in ("doc_id", "text") else f"column{i}" for i, c in enumerate(docs.columns)]
    return mark_copies(docs.toDF(*names)).where("kept").select(*names).toDF(*docs.columns)


def documents_copies(spark, base: str) -> DataFrame:
    """The copies among all documents, with a digest of each normalised text."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    marked = mark_copies(docs.withColumn("text_sha256", F.sha2(ascii_lower(F.coalesce("text", F.lit(""))), 256)))
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
